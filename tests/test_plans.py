"""Tests for the physical plan properties that the jobs rely on at scale."""

import pytest
from pyspark.sql import DataFrame

from adloom import Warehouse, catalog
from adloom.operators import events
from adloom.plans.unify import read_standardized_rows
from adloom.runtime import (
    broadcast_if_small,
    repartition_for_write,
    repartition_if_small,
)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_standardization_shuffles_only_fx_rates(spark, small_dir):
    plan = get_physical_plan(read_standardized_rows(Warehouse(spark, small_dir)))
    assert (
        plan.count("Exchange hashpartitioning") == 1
        and "hashpartitioning(currency" in plan
    )
    assert plan.count("BroadcastHashJoin") == 2 and "Python" not in plan


def test_small_fx_table_is_broadcast_with_auto_broadcast_disabled(spark, small_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert (
        get_physical_plan(read_standardized_rows(Warehouse(session, small_dir))).count(
            "BroadcastHashJoin"
        )
        == 2
    )


@pytest.mark.parametrize(
    "name",
    ["csv_typed_scan", "csv_infer_types", "conform_custom_feed", "csv_header_drift"],
)
def test_uploads_are_parsed_once_without_shuffle(spark, small_dir, name):
    plan = get_physical_plan(catalog.discover_jobs()[name](spark, small_dir))
    assert plan.count("regexp_extract_all(content") == 1
    assert "Exchange hashpartitioning" not in plan and "Python" not in plan


def test_messages_are_parsed_once_with_topic_filter_pushdown(spark, small_dir):
    plan = get_physical_plan(
        events.get_state_updates(Warehouse(spark, small_dir).read("topic_messages"))
    )
    assert plan.count("parseJson") == 1 and "EqualTo(topic,ad_lifecycle_events)" in plan


def test_broadcast_if_small_respects_max_rows(spark):
    def has_broadcast_hint(df: DataFrame) -> bool:
        return "broadcast" in df._jdf.queryExecution().analyzed().toString()

    assert has_broadcast_hint(broadcast_if_small(spark.range(5), max_rows=5))
    assert not has_broadcast_hint(broadcast_if_small(spark.range(6), max_rows=5))


def test_round_robin_repartition_applies_only_to_small_inputs(spark):
    small_df = spark.range(10**5)
    large_df = spark.range(10**13)
    assert (
        "RoundRobin" in get_physical_plan(repartition_if_small(small_df))
        and repartition_if_small(large_df) is large_df
    )
    assert "REBALANCE" in get_physical_plan(repartition_for_write(large_df, "id"))


def test_reports_use_filter_pushdown_column_pruning_and_partial_aggregation(
    spark, small_dir
):
    plan = get_physical_plan(
        catalog.discover_jobs()["rolling_ad_spend"](spark, small_dir)
    )
    assert (
        "EqualTo(currency,USD)" in plan
        and "impressions" not in plan
        and "partial_sum" in plan
    )


@pytest.mark.parametrize("name", ["top_ads_by_month", "audit_sample"])
def test_top_n_uses_partial_window_group_limit(spark, small_dir, name):
    plan = get_physical_plan(catalog.discover_jobs()[name](spark, small_dir))
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )
    assert "Cartesian" not in plan and "NestedLoop" not in plan
