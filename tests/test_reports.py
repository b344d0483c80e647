"""Tests for reports on edge cases: ties, nulls, duplicates, negative spend, unusual timestamps and a skewed ad ID."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from adloom import Warehouse, catalog
from adloom.quality.staging import stratified_sample
from adloom.reports import jobs, sketches
from adloom.schemas import STAGED_ADS, UNIFIED_SCHEMA
from tests.support import (
    assert_matches_sql,
    at,
    make_df,
    run_sql,
    collect_tuples,
    make_unified_row,
    write_table,
)

EXACT_JOBS = (
    "views_by_platform_device",
    "platform_scorecard",
    "clicks_by_month",
    "calendar_rollup",
    "kpi_cube",
    "top_ads_by_month",
    "rolling_ad_spend",
    "weekly_platform_change",
    "spend_anomalies",
    "spend_concentration",
    "budget_reallocation",
    "lifecycle_history",
    "delivery_gaps",
    "ad_fatigue_cohorts",
    "spend_response_curves",
    "daypart_profile",
    "lifecycle_outlook",
    "device_domain_check",
)


@pytest.fixture(scope="module")
def awkward_dir(spark, tmp_path_factory) -> str:
    choice = random.Random(1).choice
    rows = [
        make_unified_row(
            ad_id=choice(
                ["hot"] * 15 + [*map(str, range(26)), " 1", "é", "😀", "\uffff"]
            ),
            platform=choice(["meta", "meta", "x"]),
            timestamp_utc=choice(
                [at(days=choice(range(-3, 75)), hours=choice([0, 0, 2.5, 23.9999]))]
                * 20
                + [None]
            ),
            impressions=choice([None, 0, 10, 2**40]),
            clicks=choice([None, 0, 1, 1, 30]),
            spend=choice([None, 0, -1, 1, 1, 1, 2, "0.000001", 40]),
            currency=choice(["USD"] * 6 + ["usd", None]),
            ad_lifecycle_status=choice(["ACTIVE", " active\t", "PAUSED", "", None]),
            video_views=choice([None, 3]),
            device_type=choice(["mobile", "tv", " tv", "", None]),
        )
        for _ in range(3000)
    ]
    null_metrics_row = make_unified_row(
        platform="tiktok", impressions=None, clicks=None, spend=None, video_views=None
    )
    return write_table(
        tmp_path_factory.mktemp("awkward"),
        STAGED_ADS,
        UNIFIED_SCHEMA,
        [*rows, *rows[:200], null_metrics_row],
    )


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_report_matches_reference_sql_on_edge_cases(
    spark, many_partitions, awkward_dir, name
):
    assert_matches_sql(
        catalog.discover_jobs()[name](spark, awkward_dir), name, awkward_dir
    )


def test_active_ad_estimates_are_exact_at_low_cardinality(spark, awkward_dir):
    assert_matches_sql(
        jobs.approx_active_ads(spark, awkward_dir), "exact_active_ads", awkward_dir
    )


def test_high_cardinality_ad_estimates_are_within_tolerance_and_ignore_duplicates(
    spark,
):
    df = spark.range(100_000).selectExpr(
        "string(id) AS ad_id",
        "'meta' AS platform",
        "make_timestamp_ntz(2024, 1, id % 2 + 1, 0, 0, 0) AS timestamp_utc",
    )

    def collect_estimates(facts_df) -> list[tuple]:
        estimates_df = sketches.estimate_active_ads(
            sketches.build_daily_ad_sketches(facts_df)
        ).filter("platform IS NULL")
        return sorted(collect_tuples(estimates_df, "grain", "period_start", "ads"))

    baseline = collect_estimates(df)
    assert [ad_count for _, _, ad_count in baseline] == pytest.approx(
        [50_000, 50_000, 100_000, 100_000], rel=0.03
    )
    assert collect_estimates(df.union(df).repartition(5)) == baseline


def test_cpc_quantiles_are_observed_values_within_rank_tolerance(spark, medium_dir):
    cpcs_by_group = defaultdict(list)
    staged_df = Warehouse(spark, medium_dir).read(STAGED_ADS)
    eligible_df = staged_df.filter(
        "currency = 'USD' AND spend IS NOT NULL AND clicks > 0"
    )
    for platform, device, spend, clicks in collect_tuples(
        eligible_df, "platform", "device_type", "spend", "clicks"
    ):
        cpcs_by_group[platform, device].append(float(spend) / clicks)
    quantiles = collect_tuples(jobs.approx_cpc_quantiles(spark, medium_dir))
    assert len(quantiles) == 3 * len(cpcs_by_group)
    for platform, device, percentile, count, cpc in quantiles:
        group_cpcs = cpcs_by_group[platform, device]
        assert count == len(group_cpcs) and cpc in group_cpcs
        assert (
            sum(value < cpc for value in group_cpcs)
            <= (percentile / 100 + 0.005) * count
        )
        assert (
            sum(value <= cpc for value in group_cpcs)
            >= (percentile / 100 - 0.005) * count
        )


def test_stratified_sample_fills_each_stratum_and_is_deterministic_per_seed(
    spark, awkward_dir
):
    staged_df = (
        Warehouse(spark, awkward_dir)
        .read(STAGED_ADS)
        .withColumn("pipeline_status", F.col("currency"))
    )
    columns = (
        "platform",
        "pipeline_status",
        "ad_id",
        "timestamp_utc",
        "impressions",
        "spend",
    )
    sample = stratified_sample(staged_df, 25, seed=1).toArrow()
    stratum_sizes = Counter(collect_tuples(staged_df, *columns[:2]))
    sample_counts = Counter(collect_tuples(sample, *columns))
    assert Counter(collect_tuples(sample, *columns[:2], "stratum_rows", "weight")) == {
        (*stratum, size, size / min(size, 25)): min(size, 25)
        for stratum, size in stratum_sizes.items()
    }
    assert sample_counts <= Counter(collect_tuples(staged_df, *columns))
    assert (
        Counter(
            collect_tuples(
                stratified_sample(staged_df.repartition(7), 25, seed=1), *columns
            )
        )
        == sample_counts
    )
    assert (
        Counter(collect_tuples(stratified_sample(staged_df, 25, seed=2), *columns))
        != sample_counts
    )


def test_duplicates_are_sampled_with_same_probability_as_unique_rows(spark):
    ad_ids = ["copy"] * 40 + [*map(str, range(80))]
    rows = [
        make_unified_row(pipeline_status=str(stratum), ad_id=ad_id)
        for stratum in range(200)
        for ad_id in ad_ids
    ]
    sample_df = stratified_sample(make_df(spark, UNIFIED_SCHEMA, rows), 25, seed=1)
    assert sample_df.filter("ad_id = 'copy'").count() / (200 * 25) == pytest.approx(
        1 / 3, abs=0.02
    )


def test_edge_case_data_covers_rare_branches(awkward_dir):
    assert run_sql("spend_anomalies", awkward_dir).num_rows > 0
    assert (
        max(
            filter(
                None,
                run_sql("top_ads_by_month", awkward_dir)[
                    "previous_position"
                ].to_pylist(),
            )
        )
        > 10
    )
    budgets = collect_tuples(
        run_sql("budget_reallocation", awkward_dir), "spend", "new_budget"
    )
    assert any(budget == 2 * float(spend) for spend, budget in budgets)
