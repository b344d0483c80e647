"""Test batch load persistence: output tables, surrogate key stability and idempotency."""

import json
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from adloom import Warehouse, runtime
from adloom.operators.merges import TieredFacts, DailyHistory, HourlyFacts
from adloom.operators.star import FACT_TABLE, Star
from adloom.plans import loads, unify
from adloom.quality import warehouse as checks
from adloom.schemas import FX_QUOTES, STAGED_ADS, UNIFIED_COLUMNS, UNIFIED_SCHEMA
from adloom.sources.feeds import META, Feed
from adloom.sources.warehouse import MissingTableError
from tests.support import (
    QUOTE_SCHEMA,
    assert_matches_sql,
    assert_same_rows,
    at,
    make_df,
    collect_tuples,
    make_unified_row,
    write_table,
)


def test_standardize_prefers_cleaned_feeds_and_skips_missing_feeds(
    spark, tmp_path, warehouse
):
    schema = "meta_ad_id string, hour_start_local string, device_type string"
    write_table(
        tmp_path, "raw_meta_ads_hourly", schema, [("raw", "2024-01-01 00:00", "tv")]
    )
    write_table(
        tmp_path,
        "clean_meta_ads_hourly",
        schema,
        [("clean", "2024-01-01 00:00", "tv"), ("bad", "soon", "tv")],
    )
    unified_df = unify.standardize_feeds(
        spark, write_table(tmp_path, FX_QUOTES, QUOTE_SCHEMA, []), warehouse.root
    )
    assert collect_tuples(unified_df, "ad_id", "device_type") == [("clean", "tv")]
    assert collect_tuples(warehouse.read("ads_quarantine"), "ad_id", "reason") == [
        ("bad", "time")
    ]
    exported_df = spark.read.csv(warehouse.path("unified_ads", "csv"), header=True)
    assert collect_tuples(exported_df, "ad_id", "timestamp_utc") == [
        ("clean", "2024-01-01 00:00:00")
    ]


def test_full_rules_write_nothing_and_sql_rules_raise_without_feeds(
    spark, tmp_path, warehouse
):
    assert unify.standardize_feeds(spark, str(tmp_path), warehouse.root).isEmpty()
    with pytest.raises(MissingTableError):
        unify.transform_feeds_sql(spark, str(tmp_path), warehouse.root)
    assert not Path(warehouse.root).exists()


def test_rejected_rows_preserve_full_raw_record(spark, small_dir):
    rejected_df = unify.sql_rejected_rows(spark, small_dir)
    assert_matches_sql(rejected_df, "rejection_reasons", small_dir)
    raw_rows = (
        Warehouse(spark, small_dir).read("raw_meta_ads_hourly").toArrow().to_pylist()
    )
    records = collect_tuples(rejected_df.filter("platform = 'meta'"), "raw_record")
    assert records and all(
        json.loads(record, parse_float=Decimal) in raw_rows for (record,) in records
    )


def test_star_schema_loads_staged_rows_with_one_to_one_surrogate_keys(spark, small_dir):
    facts_df = loads.build_star(spark, small_dir)
    assert_matches_sql(facts_df, "star_facts", small_dir)
    facts_arrow = facts_df.toArrow()
    assert sorted(facts_arrow["fact_id"].to_pylist()) == list(
        range(1, facts_arrow.num_rows + 1)
    )
    dimension_keys = {
        "platform_id": "platform",
        "time_id": "timestamp_utc",
        "status_id": "ad_lifecycle_status",
        "device_id": "device_type",
    }
    for surrogate_key, natural_key in dimension_keys.items():
        pairs = set(collect_tuples(facts_arrow, surrogate_key, natural_key))
        assert len(pairs) == len(dict(pairs)) == len({value for _, value in pairs})
        assert all((member_id is None) == (value is None) for member_id, value in pairs)
    assert spark.table("fact_denorm").count() == facts_arrow.num_rows


def test_reload_replaces_facts_but_preserves_dimension_members_and_keys(
    spark, warehouse
):
    star = Star(warehouse)
    star.load(
        make_df(
            spark,
            UNIFIED_SCHEMA,
            [
                make_unified_row(device_type="tv"),
                make_unified_row(timestamp_utc=None, device_type="TV "),
            ],
        )
    )
    initial_keys = dict(collect_tuples(star.device.read(), "device_type", "device_id"))
    second_batch = [
        make_unified_row(device_type="a", timestamp_utc=at(-0.5)),
        make_unified_row(device_type=None, ad_lifecycle_status=None),
    ]
    for rows in (second_batch, []):
        star.load(make_df(spark, UNIFIED_SCHEMA, rows))
    assert dict(
        collect_tuples(star.device.read(), "device_type", "device_id")
    ) == initial_keys | {"a": 3}
    assert sorted(collect_tuples(star.facts(), "fact_id")) == [(1,), (2,)]
    assert_same_rows(
        collect_tuples(star.serving_view()),
        [tuple(row[name] for name in UNIFIED_COLUMNS) for row in second_batch],
    )


def test_checks_detect_faults_injected_into_star_schema(spark, warehouse):
    star = Star(warehouse)
    staged_df = make_df(
        spark, UNIFIED_SCHEMA, [make_unified_row(), make_unified_row(platform="x")]
    )
    star.load(staged_df)
    assert checks.check_load(staged_df, star).filter("NOT passed").isEmpty()

    facts = star.facts().toArrow().to_pylist()
    corrupted_df = spark.createDataFrame(
        [*facts, facts[0] | {"time_id": 99}], star.facts().schema
    )
    warehouse.replace(FACT_TABLE, corrupted_df, partition_by=["platform_id"])
    star.device.table.write(
        make_df(spark, star.device.table.schema, [(7, "mobile")]), 2
    )
    failed_checks = collect_tuples(
        checks.check_load(staged_df, star).filter("NOT passed"),
        "check_name",
        "observed",
    )
    assert dict(failed_checks) == {
        "rows_lost": -1,
        "unjoined_facts": 1,
        "platform_totals_differ": 1,
    }
    violations = collect_tuples(
        checks.count_key_violations(star).filter("violations > 0"), "rule", "violations"
    )
    assert dict(violations) == {
        "fact_id_unique": 1,
        "time_id_reference": 1,
        "device_type_unique": 1,
    }


def test_dim_time_upsert_assigns_increasing_ids_and_is_idempotent(
    spark, small_dir, warehouse
):
    merged_df = loads.dim_time_upsert(spark, small_dir, warehouse.root)
    assert_matches_sql(merged_df, "time_members", small_dir)
    ids = sorted(collect_tuples(merged_df, "is_new", "time_id"))
    assert [time_id for _, time_id in ids] == sorted({time_id for _, time_id in ids})
    rerun_df = loads.dim_time_upsert(spark, small_dir, warehouse.root)
    assert_same_rows(
        collect_tuples(rerun_df.drop("is_new")),
        collect_tuples(merged_df.drop("is_new")),
    )


def test_label_keys_increase_by_load_and_are_stable_on_rerun(
    spark, small_dir, warehouse
):
    members_df = loads.label_dims_upsert(spark, small_dir, warehouse.root)
    assert_matches_sql(members_df, "label_members", small_dir)
    keys = [
        (dimension, key)
        for dimension, _, key in sorted(
            collect_tuples(members_df, "dimension", "first_load", "member_key")
        )
    ]
    assert keys == sorted(set(keys)) and min(key for _, key in keys) == 1
    assert_same_rows(
        collect_tuples(loads.label_dims_upsert(spark, small_dir, warehouse.root)),
        collect_tuples(members_df),
    )


def test_incremental_label_load_adds_member_and_preserves_existing_keys(
    spark, tmp_path, warehouse
):
    def upsert_labels(rows: list[dict]) -> set[tuple]:
        source_dir = write_table(
            tmp_path / str(len(rows)), STAGED_ADS, UNIFIED_SCHEMA, rows
        )
        return set(
            collect_tuples(loads.label_dims_upsert(spark, source_dir, warehouse.root))
        )

    initial_members = upsert_labels(
        [make_unified_row(), make_unified_row(device_type="tv", timestamp_utc=None)]
    )
    assert upsert_labels([make_unified_row(device_type="car")]) == initial_members | {
        ("device", "car", 3, 3)
    }


def test_feeds_are_scanned_once_for_unified_and_quarantine_tables(spark, warehouse):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    schema = "meta_ad_id string, hour_start_local string, spend int, currency string, pipeline_status string"
    quotes_df = make_df(spark, QUOTE_SCHEMA, [("2024-01-01 00:00", "EUR", Decimal(2))])
    for statuses in (["VAL", "QRN"], ["VAL"], ["QRN"]):
        feed_df = make_df(
            spark,
            schema,
            [("a", "2024-01-01 00:00", 8, "EUR", status) for status in statuses],
        )
        unify.write_with_full_rules(
            [Feed(META, feed_df.mapInArrow(count_rows, schema))], quotes_df, warehouse
        )
        assert collect_tuples(warehouse.read("unified_ads"), "spend", "currency") == [
            (4, "USD")
        ] * ("VAL" in statuses)
        quarantined = collect_tuples(
            warehouse.read("ads_quarantine"), "spend", "currency", "reason"
        )
        assert quarantined == [(8, "EUR", "status")] * ("QRN" in statuses)
    assert rows_read.value == 4


def test_build_star_writes_fact_table_once(spark, small_dir, monkeypatch):
    original_replace = Warehouse.replace
    replaced_tables = []
    monkeypatch.setattr(
        Warehouse,
        "replace",
        lambda *args, **kwargs: replaced_tables.append(args[1])
        or original_replace(*args, **kwargs),
    )
    loads.build_star(spark, small_dir)
    assert replaced_tables == [FACT_TABLE]


def test_incremental_archiving_preserves_totals_across_interruptions_and_reruns(
    spark, tmp_path, warehouse
):
    rows = [
        make_unified_row(),
        make_unified_row(timestamp_utc=at(23), clicks=None),
        make_unified_row(device_type=None, clicks=None),
    ]
    rows += [
        make_unified_row(timestamp_utc=ts) for ts in (at(24), at(48), at(48), None)
    ]
    source_dir = write_table(tmp_path, STAGED_ADS, UNIFIED_SCHEMA, rows)
    loads.archive_old_facts(spark, source_dir, warehouse.root, date(2024, 1, 2))
    facts = TieredFacts(warehouse)
    facts.archive(date(2024, 1, 9))
    Path(facts.hourly.folder(2), "_SUCCESS").unlink()
    assert sum(count for (count,) in collect_tuples(facts.read(), "facts")) == 6
    expected_daily = [
        ("day", at(0), "mobile", 2, 5, 2),
        ("day", at(0), None, 1, None, 1),
        ("day", at(24), "mobile", 1, 5, 1),
    ]
    for _ in range(2):
        stored_df = loads.archive_old_facts(
            spark, "unused", warehouse.root, date(2024, 1, 3)
        )
        actual = collect_tuples(
            stored_df,
            "grain",
            "period_start",
            "device_type",
            "facts",
            "clicks",
            "spend",
        )
        assert_same_rows(
            actual, expected_daily + [("hour", at(48), "mobile", 1, 5, 1)] * 2
        )


def test_quarantine_replay_releases_each_corrected_row_once(spark, tmp_path, warehouse):
    ts = "2024-01-01 00:00"
    feed_rows = [
        ("fine", ts, "VAL"),
        ("twice", ts, "QRN"),
        ("twice", ts, "QRN"),
        (None, "soon", "VAL"),
    ]
    feed_rows += [("still", ts, "ERROR"), ("timeless", None, "QRN")]
    feed_schema = "meta_ad_id string, hour_start_local string, pipeline_status string, spend int, currency string"
    write_table(
        tmp_path,
        "raw_meta_ads_hourly",
        feed_schema,
        [(*row, 8, "EUR") for row in feed_rows],
    )
    source_dir = write_table(
        tmp_path, FX_QUOTES, QUOTE_SCHEMA, [("2024-01-01 05:00", "EUR", Decimal(2))]
    )
    corrections = [
        ("fine", ts, "QRN", None),
        ("twice", ts, "ERROR", None),
        ("twice", ts, " pub", None),
    ]
    corrections += [
        ("twice", ts, None, "never"),
        (None, "soon", None, "2024-01-01 07:30+02:00"),
        (None, "soon", None, "?"),
    ]
    corrections += [("timeless", None, "val", None), ("still ", ts, "VAL", None)]
    correction_schema = (
        "correction_id bigint, received_at timestamp_ntz, platform string, ad_id string, reported_time string, "
        "new_status string, new_time string, reported_hour int, impressions bigint"
    )
    expected = [("twice", at(0), 8, "USD", "PUBLISHED", "released", 3)] * 2 + [
        ("UNKNOWN", at(5.5), 4, "USD", "VALIDATED", "released", 2),
        ("still", at(0), 8, "EUR", "ERROR", "held_status", 0),
        ("timeless", None, 8, "EUR", "VALIDATED", "held_time", 1),
    ]
    columns = (
        "ad_id",
        "timestamp_utc",
        "spend",
        "currency",
        "pipeline_status",
        "outcome",
        "corrections",
    )
    for late_corrections in ([], [("twice", ts, "QRN", None)]):
        rows = [
            (correction_id, at(0), "meta", *row, 7, None)
            for correction_id, row in enumerate(corrections + late_corrections)
        ]
        write_table(tmp_path, "feed_corrections", correction_schema, rows)
        assert_same_rows(
            collect_tuples(
                unify.quarantine_replay(spark, source_dir, warehouse.root), *columns
            ),
            expected,
        )
        unified_df = warehouse.read("unified_ads")
        assert tuple(unified_df.columns) == UNIFIED_COLUMNS
        assert sorted(collect_tuples(unified_df, "ad_id")) == [
            ("UNKNOWN",),
            ("fine",),
            ("twice",),
            ("twice",),
        ]
        quarantined = collect_tuples(
            warehouse.read("ads_quarantine"), "ad_id", "reason"
        )
        assert dict(quarantined) == {"still": "status", "timeless": "time"}


def test_replace_days_does_not_rewrite_other_partitions(spark, warehouse):
    history = DailyHistory(warehouse)
    initial_rows = [
        make_unified_row(ad_id="replaced"),
        make_unified_row(platform="x"),
        make_unified_row(timestamp_utc=at(24)),
    ]
    history.replace_days(make_df(spark, UNIFIED_SCHEMA, initial_rows))
    files_before = set(history.read().inputFiles())
    for _ in range(2):
        history.replace_days(
            make_df(
                spark,
                UNIFIED_SCHEMA,
                [make_unified_row(ad_id="new", timestamp_utc=at(23))] * 2,
            )
        )
    history_df = history.read()
    assert sorted(collect_tuples(history_df, "ad_id")) == [
        ("a",),
        ("a",),
        ("new",),
        ("new",),
    ]
    assert len(files_before & set(history_df.inputFiles())) == 2


def test_merge_upserts_restated_hour_and_recovers_from_interrupted_write(
    spark, warehouse
):
    facts = HourlyFacts(warehouse)
    initial_rows = [
        make_unified_row(device_type=None),
        make_unified_row(device_type=None),
        make_unified_row(device_type="unknown"),
        make_unified_row(),
    ]
    facts.merge(make_df(spark, UNIFIED_SCHEMA, initial_rows))
    update_df = make_df(
        spark, UNIFIED_SCHEMA, [make_unified_row(clicks=None, currency="EUR")]
    )
    Path(facts.table.changes.folder(facts.merge(update_df)), "_SUCCESS").unlink()
    assert_same_rows(
        collect_tuples(facts.read(), "device_type", "clicks", "spend_usd"),
        [("unknown", 10, 2), ("mobile", 5, 1)],
    )
    for _ in range(2):
        facts.merge(update_df)
        assert_same_rows(
            collect_tuples(facts.read(), "device_type", "clicks", "spend_usd"),
            [("unknown", 10, 2), ("mobile", 0, 0)],
        )


def test_hourly_facts_merge_and_read_bound_partition_size(
    spark, tmp_path, warehouse, monkeypatch
):
    monkeypatch.setattr(runtime, "GROUPED_BYTES_PER_TASK", 16 * 1024, raising=False)
    num_hours = 20_000
    single_ad_rows = [
        make_unified_row(timestamp_utc=at(hour)) for hour in range(num_hours)
    ]
    staged_df = Warehouse(
        spark, write_table(tmp_path, STAGED_ADS, UNIFIED_SCHEMA, single_ad_rows)
    ).read(STAGED_ADS)
    facts = HourlyFacts(warehouse)
    facts.merge(staged_df)
    facts.merge(staged_df.withColumn("clicks", F.col("clicks") + 1))
    for df, task_col in (
        (facts.table.changes.read(), F.input_file_name()),
        (facts.read(), F.spark_partition_id()),
    ):
        assert (
            max(
                row_count
                for _, row_count in collect_tuples(
                    df.groupBy(task_col.alias("task")).count()
                )
            )
            < num_hours / 10
        )
    merged = collect_tuples(
        facts.read(), "timestamp_utc", "clicks", "first_load", "last_load"
    )
    assert_same_rows(merged, [(at(hour), 6, 1, 2) for hour in range(num_hours)])


def test_merge_accepts_dataframe_without_size_estimate(spark, warehouse):
    facts = HourlyFacts(warehouse)
    facts.merge(
        spark.createDataFrame(
            [make_unified_row(), make_unified_row(clicks=1)], UNIFIED_SCHEMA
        )
    )
    assert collect_tuples(facts.read(), "clicks") == [(6,)]
