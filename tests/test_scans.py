"""Tests for block-wise scans, lookups and connected components against brute-force results on skewed data."""

import random

import pytest
from pyspark.sql import functions as F

from adloom.operators import scans
from adloom.operators.components import connected_components
from adloom.operators.lookups import join_lookup
from adloom.runtime import MAX_BROADCAST_BYTES, fixed_file_splits
from tests.support import assert_same_rows, at, make_df, collect_tuples


def test_preceding_aggregates_span_blocks_and_include_initial_state(
    spark, many_partitions
):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot"] * 5 + ["b", None]), position, rng.randint(-9, 9))
        for position in range(500)
    ]
    blocks_df = scans.with_range_block(
        make_df(spark, "key string, place int, value bigint", rows), "key", "place"
    )
    initial_df = make_df(
        spark,
        "key string, total bigint, highest bigint",
        [("b", 100, 3), ("gone", 1, 1)],
    )
    measures = {"total": (F.sum, F.col("value")), "highest": (F.max, F.col("value"))}
    result_df = scans.with_preceding_aggregates(
        blocks_df, ["key"], F.col(scans.RANGE_BLOCK), ["place"], measures, initial_df
    )

    def get_expected_row(key, position, _value) -> tuple:
        preceding = [value for row_key, _, value in rows[:position] if row_key == key]
        if key == "b":
            return position, 100 + sum(preceding), max([3, *preceding])
        return (
            position,
            sum(preceding) if preceding else None,
            max(preceding, default=None),
        )

    assert_same_rows(
        collect_tuples(result_df, "place", "total", "highest"),
        (get_expected_row(*row) for row in rows),
    )
    assert (
        blocks_df.filter("key = 'hot'").select(scans.RANGE_BLOCK).distinct().count()
        >= 3
    )


def test_asof_join_matches_latest_row_at_or_before_timestamp(spark):
    rng = random.Random(2)
    left = [(rng.choice("aaabc"), at(rng.randrange(200))) for _ in range(300)]
    right = {
        (rng.choice("abd"), at(rng.randrange(200))): rng.choice([1, 2, None])
        for _ in range(30)
    }

    def get_expected_row(key, time) -> tuple:
        matched_time = max(
            (
                right_time
                for right_key, right_time in right
                if right_key == key and right_time <= time
            ),
            default=None,
        )
        return key, time, matched_time, right.get((key, matched_time))

    right_df = make_df(
        spark,
        "key string, since timestamp_ntz, value int",
        [(*key, value) for key, value in right.items()],
    )
    joined_df = scans.asof_join(
        make_df(spark, "key string, time timestamp_ntz", left),
        right_df,
        ["key"],
        "time",
        "since",
    )
    assert_same_rows(
        collect_tuples(joined_df), (get_expected_row(*row) for row in left)
    )


def test_duplicate_rows_get_consecutive_ids(spark, warehouse):
    stored_df = warehouse.replace("copies", make_df(spark, "value int", [(1,)] * 100))
    assert sorted(collect_tuples(scans.with_row_ids(stored_df, "id"))) == [
        (n, 1) for n in range(1, 101)
    ]


def test_filtered_table_gets_consecutive_ids_and_raises_if_file_splits_change(
    spark, warehouse
):
    filtered_df = warehouse.replace(
        "numbers", spark.range(300, numPartitions=30)
    ).filter("id % 3 > 0")
    with fixed_file_splits(spark):
        numbered_df = scans.with_row_ids(filtered_df, "number")
        assert sorted(collect_tuples(numbered_df, "number")) == list(zip(range(1, 201)))
        assert (
            "Exchange hashpartitioning"
            not in numbered_df._jdf.queryExecution().executedPlan().toString()
        )
        spark.conf.set("spark.sql.files.maxPartitionBytes", "400")
        try:
            with pytest.raises(Exception, match="split differently"):
                numbered_df.select("id", "number").collect()
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_salts_skewed_keys_when_lookup_is_too_large_to_broadcast(
    spark, many_partitions, how
):
    rows = (
        [("hot", 0)] * 300
        + [("hot", n) for n in range(300)]
        + [("absent", n) for n in range(50)]
        + [
            ("b", 1),
            (None, 1),
        ]
    )
    lookup = {"hot": "H", "b": "B", "unused": "U"}
    input_dfs = make_df(spark, "key string, n int", rows), make_df(
        spark, "key string, name string", lookup.items()
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined_df = join_lookup(
            *input_dfs, ["key"], how, max_broadcast_rows=1, rows_per_salt=20
        )
        actual = collect_tuples(joined_df.withColumn("task", F.spark_partition_id()))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    expected = [
        (key, n, lookup.get(key)) for key, n in rows if how == "left" or key in lookup
    ]
    assert_same_rows((row[:3] for row in actual), expected)
    assert (
        len({partition_id for key, _, _, partition_id in actual if key == "hot"}) == 4
    )


@pytest.mark.parametrize(
    ("name_bytes", "is_broadcast"), [(10, True), (MAX_BROADCAST_BYTES // 100, False)]
)
def test_lookup_broadcast_respects_byte_limit(spark, name_bytes, is_broadcast):
    lookup_df = spark.range(100).select(
        "id", F.array(F.repeat(F.lit("x"), name_bytes)).alias("names")
    )
    joined_df = join_lookup(spark.range(3), lookup_df, ["id"]).select(
        "id", F.length(F.col("names")[0])
    )
    assert (
        "_salt" not in joined_df._jdf.queryExecution().analyzed().toString()
    ) == is_broadcast
    assert_same_rows(
        collect_tuples(joined_df), [(row_id, name_bytes) for row_id in range(3)]
    )


def test_connected_components_handles_long_chains_and_large_star_graphs(spark):
    rng = random.Random(3)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (1001, 1000),
        (1000, 1001),
        (2000, 2000),
    ]
    expected = (
        dict.fromkeys(range(1, 300), 0)
        | dict.fromkeys([*range(501, 600), 999], 500)
        | {1001: 1000}
    )
    assert_same_rows(
        collect_tuples(
            connected_components(make_df(spark, "one int, other int", edges))
        ),
        expected.items(),
    )
