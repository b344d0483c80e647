"""Test topic publishing and database exports."""

import json
from collections import Counter
from datetime import datetime, timezone
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from adloom.runtime import get_checkpoint_dir
from adloom.schemas import UNIFIED_SCHEMA
from adloom.sources.database import embedded_database
from adloom.sources.topics import FileBroker, from_kafka_records, to_kafka_records
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    collect_tuples,
    make_unified_row,
    write_table,
)

EDGE_CASE_ROW = make_unified_row(
    ad_id=' "é\n😀\\ ',
    timestamp_utc=datetime(2024, 3, 10, 2, 30, 0, 500),
    impressions=2**62,
    clicks=None,
    spend="-123456789012.000001",
    device_type=None,
)


def make_numbered_messages(spark, start: int, end: int):
    """Build synthetic messages whose value is a sequence number followed by text that compresses poorly."""
    value_expr = "binary(concat(id, ' ', sha2(string(id), 512))) AS msg_value"
    key_expr = "binary(string(nullif(id % 97, 0))) AS msg_key"
    return spark.range(start, end, numPartitions=3).selectExpr(
        "if(id % 2 = 0, 'a', '007') AS topic", key_expr, value_expr
    )


def test_publish_does_not_sort_messages_or_leave_checkpoint_copies(
    spark, warehouse, monkeypatch
):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_parquet = DataFrameWriter.parquet
    writer_limits = []

    def parquet_spy(writer, *args, **kwargs):
        if "msg_value" in writer._df.columns:
            assert (
                "Sort" not in writer._df._jdf.queryExecution().executedPlan().toString()
            )
            writer_limits.append(int(spark.conf.get(conf_key)))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    checkpoint_dir = Path(get_checkpoint_dir(spark).removeprefix("file:"))
    files_before = set(checkpoint_dir.rglob("part-*"))
    assert (
        FileBroker(warehouse)
        .publish(make_numbered_messages(spark, 0, 20_000), ["a", "007"])
        .count()
        == 20_000
    )
    assert (
        sum(
            path.stat().st_size
            for path in set(checkpoint_dir.rglob("part-*")) - files_before
            if path.exists()
        )
        < 20_000
    )
    assert min(writer_limits) > 6 and spark.conf.get(conf_key, None) is None


@pytest.mark.parametrize("partitions", [3, 20])
def test_offsets_follow_publish_order(spark, warehouse, partitions):
    broker = FileBroker(warehouse, partitions)
    for start, end in ((0, 0), (0, 600), (600, 600), (600, 900)):
        assert (
            broker.publish(
                make_numbered_messages(spark, start, end), ["a", "007"]
            ).count()
            == end - start
        )
    messages = collect_tuples(
        broker.read(), "msg_value", "topic", "msg_partition", "msg_offset"
    )
    end_offsets = Counter()
    for _, topic, partition, offset in sorted(
        messages, key=lambda row: int(row[0].split()[0])
    ):
        assert offset == end_offsets[topic, partition]
        end_offsets[topic, partition] += 1
    assert end_offsets.total() == 900


def test_kafka_record_conversion_round_trips(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    messages_df = from_kafka_records(
        make_df(
            spark,
            schema,
            [(b"k", b"v", "t", 2, 7, at(1.5).replace(tzinfo=timezone.utc))],
        )
    )
    assert collect_tuples(
        messages_df, "msg_key", "msg_partition", "msg_offset", "arrived_at"
    ) == [(b"k", 2, 7, at(1.5))]
    assert collect_tuples(to_kafka_records(messages_df), "topic", "key", "value") == [
        ("t", b"k", b"v")
    ]


def test_database_round_trip_preserves_rows(spark):
    df = make_df(
        spark,
        UNIFIED_SCHEMA,
        [
            EDGE_CASE_ROW,
            EDGE_CASE_ROW,
            make_unified_row(ad_id="x" * 50000, timestamp_utc=None, currency=""),
        ],
    )
    with embedded_database(spark) as database:
        database.replace("ads", df)
        database.replace("ads", df, keep_definition=True)
        database.append("ads", df)
        assert_same_rows(
            collect_tuples(database.read(spark, "ads", split_by=("clicks", 0, 10))),
            collect_tuples(df) * 2,
        )
        assert collect_tuples(
            database.query(spark, 'SELECT MAX("impressions") AS most FROM ads')
        ) == [(2**62,)]
