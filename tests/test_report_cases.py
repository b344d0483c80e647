"""Tests for reports and exact models on small inputs with hand-computed expected results."""

import math
from datetime import date, timedelta
from decimal import Decimal

import pytest

from adloom import catalog
from adloom.models.traffic import evaluate_thresholds
from adloom.schemas import MESSAGE_SCHEMA, STAGED_ADS, TOPIC_MESSAGES, UNIFIED_SCHEMA
from tests.support import (
    make_lifecycle_message,
    assert_same_rows,
    at,
    make_df,
    collect_tuples,
    make_unified_row,
    write_table,
)

NULL_TIMESTAMP_ROW = make_unified_row(timestamp_utc=None)
EUR_ROW = make_unified_row(currency="EUR")


@pytest.fixture
def run(spark, tmp_path):
    def run_job(name: str, rows: list[dict]):
        return catalog.discover_jobs()[name](
            spark, write_table(tmp_path, STAGED_ADS, UNIFIED_SCHEMA, rows)
        )

    return run_job


def date_at(day_offset: int) -> date:
    return at(days=day_offset).date()


def make_spend_rows(*entries: tuple[str, int, float]) -> list[dict]:
    """Build one row per (ad ID, day offset, spend) entry, plus two rows that spend reports must ignore."""
    rows = [
        make_unified_row(ad_id=ad_id, timestamp_utc=at(days=day), spend=spend)
        for ad_id, day, spend in entries
    ]
    return [*rows, NULL_TIMESTAMP_ROW, EUR_ROW]


def test_views_report_sorts_null_totals_first_and_null_devices_last(run):
    views = [
        ("x", "tv", 1),
        ("meta", None, 5),
        ("meta", "tv", 2),
        ("meta", "tv", 3),
        ("meta", "TV", 5),
    ]
    views += [("meta", "car", None), ("meta", "tv", None)]
    rows = [
        make_unified_row(platform=platform, device_type=device, video_views=n)
        for platform, device, n in views
    ]
    expected = [
        ("meta", "car", None),
        ("meta", "TV", 5),
        ("meta", "tv", 5),
        ("meta", None, 5),
        ("x", "tv", 1),
    ]
    assert collect_tuples(
        run("views_by_platform_device", [*rows, NULL_TIMESTAMP_ROW])
    ) == [(*row, rank) for rank, row in enumerate(expected, 1)]


def test_scorecard_ranks_by_spend_rounded_after_aggregation(run):
    amounts = [
        ("x", "0.003"),
        ("x", "0.011"),
        ("meta", "0.005"),
        ("tiktok", "-0.005"),
        ("youtube", None),
    ]
    rows = [
        make_unified_row(platform=platform, spend=spend, currency="EUR")
        for platform, spend in amounts
    ]
    assert collect_tuples(run("platform_scorecard", [*rows, NULL_TIMESTAMP_ROW])) == [
        ("youtube", 1, 100, 10, None, None, 1),
        ("meta", 1, 100, 10, Decimal("0.005"), Decimal("0.01"), 2),
        ("x", 2, 200, 20, Decimal("0.014"), Decimal("0.01"), 3),
        ("tiktok", 1, 100, 10, Decimal("-0.005"), Decimal("-0.01"), 4),
    ]


def test_monthly_clicks_use_utc_and_omit_empty_months(run):
    rows = [
        make_unified_row(timestamp_utc=at(-0.01)),
        make_unified_row(),
        make_unified_row(),
        NULL_TIMESTAMP_ROW,
    ]
    rows.append(make_unified_row(timestamp_utc=at(days=70), clicks=None))
    assert collect_tuples(run("clicks_by_month", rows)) == [
        (2023, 12, 5, 1),
        (2024, 1, 10, 2),
        (2024, 3, None, 3),
    ]


def test_rollup_counts_distinct_ads_at_every_level(run):
    rows = [
        EUR_ROW,
        make_unified_row(timestamp_utc=at(24), clicks=None),
        make_unified_row(platform="x"),
        NULL_TIMESTAMP_ROW,
    ]
    periods = [
        ("month", 2024, 1, None),
        ("year", 2024, None, None),
        ("all", None, None, None),
    ]
    daily_rows = [
        ("day", 2024, 1, 1, 2, 2, 200, 10, 20, 1),
        ("day", 2024, 1, 2, 1, 1, 100, 0, 10, 1),
    ]
    total_rows = [(*period, 3, 2, 300, 10, 30, 2) for period in periods]
    assert_same_rows(
        collect_tuples(run("calendar_rollup", rows)), daily_rows + total_rows
    )


def test_cube_uses_ratios_of_sums_and_distinguishes_nulls_from_subtotals(run):
    rows = [
        make_unified_row(),
        make_unified_row(device_type=None, impressions=300, clicks=0, spend=3),
        EUR_ROW,
    ]
    cube = collect_tuples(run("kpi_cube", [*rows, make_unified_row(clicks=None)]))
    assert len(cube) == 12
    assert (0, "meta", None, "ACTIVE", 1, 300, 0, 3, 0.0, None, 10.0) in cube
    assert (2, "meta", None, "ACTIVE", 2, 400, 5, 4, 0.0125, 0.8, 10.0) in cube


def test_daypart_profile_covers_every_weekday_and_hour(run):
    rows = [
        make_unified_row(),
        make_unified_row(timestamp_utc=at(-1), device_type="Mobile", clicks=15),
    ]
    profile_df = run(
        "daypart_profile", [*rows, make_unified_row(platform="x", clicks=None)]
    )
    assert (
        profile_df.count() == 336 and profile_df.filter("share IS NULL").count() == 168
    )
    expected = [
        ("meta", 0, 0, 5, 0, 0, 0, 0, 0.25),
        ("meta", 6, 23, 0, 0, 0, 0, 15, 0.75),
    ]
    assert_same_rows(collect_tuples(profile_df.filter("share > 0")), expected)


def test_top_ads_break_ties_by_id_and_report_previous_ranks_outside_top_ten(run):
    rows = make_spend_rows(
        *((ad_id, 0, 1) for ad_id in "abcdefghijk"),
        ("k", 31, 3),
        ("new", 31, 1),
        ("a", 91, 0),
    )
    top_ads = collect_tuples(run("top_ads_by_month", rows).drop("platform"))
    january = [
        (date_at(0), position, ad_id, 1, 1 / 11, None)
        for position, ad_id in enumerate("abcdefghij", 1)
    ]
    later_months = [
        (date_at(31), 1, "k", 3, 0.75, 11),
        (date_at(31), 2, "new", 1, 0.25, None),
        (date_at(91), 1, "a", 0, None, None),
    ]
    assert_same_rows(top_ads, january + later_months)


def test_rolling_spend_fills_missing_days_and_uses_seven_day_window(run):
    rolling_df = run(
        "rolling_ad_spend", make_spend_rows(("a", 0, 5), ("a", 0, -1), ("a", 7, 2))
    ).drop("platform", "ad_id")
    filled_rows = [(date_at(day), 0, 0, 4, 4, 1) for day in range(1, 7)]
    assert_same_rows(
        collect_tuples(rolling_df),
        [(date_at(0), 2, 4, 4, 4, 1), *filled_rows, (date_at(7), 1, 2, 2, 6, 1)],
    )


def test_weekly_change_splits_into_started_stopped_and_continued(run):
    rows = make_spend_rows(
        ("stays", 6, 3),
        ("stops", 0, 2),
        ("stays", 7, 4),
        ("starts", 13, 7),
        ("stays", 21, 1),
    )
    expected = [
        (date_at(0), 5, 0, 2, 5, 0, 0, 0),
        (date_at(7), 11, 5, 1, 7, 1, 2, 1),
        (date_at(21), 1, 0, 1, 1, 0, 0, 0),
    ]
    assert_same_rows(
        collect_tuples(run("weekly_platform_change", rows).drop("platform")), expected
    )


def test_spend_anomalies_must_exceed_five_deviations(run):
    spend_by_ad = {
        "a": [4, 9, 10, 10, 10, 11, 15],
        "short": [1, 2, 3, 4, 5, 99],
        "flat": [1, 1, 1, 1, 1, 1, 99],
    }
    rows = make_spend_rows(
        *(
            (ad_id, day, spend)
            for ad_id, amounts in spend_by_ad.items()
            for day, spend in enumerate(amounts)
        )
    )
    assert collect_tuples(run("spend_anomalies", rows)) == [
        ("meta", "a", date_at(0), 4, 10.0, 1.0, -6.0)
    ]


def test_spend_tiers_change_at_cumulative_share_boundaries(run):
    ranked_df = run(
        "spend_concentration",
        make_spend_rows(
            ("b", 0, 40), ("a", 0, 40), ("c", 0, 15), ("d", 0, 5), ("e", 0, -9)
        ),
    )
    expected = [
        ("a", 1, 40, 40, 0.4, "A"),
        ("b", 2, 40, 80, 0.8, "A"),
        ("c", 3, 15, 95, 0.95, "B"),
    ]
    assert_same_rows(
        collect_tuples(ranked_df.drop("platform")),
        [*expected, ("d", 4, 5, 100, 1.0, "C")],
    )


def test_budget_above_ad_cap_is_redistributed(run):
    ads = [("a", 10, 60), ("b", 20, 30), ("c", 70, 10), ("unclicked", 50, 0)]
    budgets_df = run(
        "budget_reallocation",
        [
            make_unified_row(ad_id=ad_id, spend=spend, clicks=n)
            for ad_id, spend, n in ads
        ],
    )
    assert dict(collect_tuples(budgets_df, "ad_id", "new_budget")) == pytest.approx(
        {"a": 20, "b": 40, "c": 40}
    )


def make_lifecycle_rows(
    *entries: tuple[float, str | None], ad_id: str = "a"
) -> list[dict]:
    return [
        make_unified_row(
            ad_id=ad_id, timestamp_utc=at(hour), ad_lifecycle_status=status
        )
        for hour, status in entries
    ]


def test_lifecycle_history_starts_new_version_on_status_change(run):
    rows = make_lifecycle_rows(
        (0, " active"),
        (1, "PAUSED"),
        (1, "ACTIVE"),
        (2, None),
        (90, "paused"),
        (91, "ACTIVE"),
    )
    expected = [
        (1, "ACTIVE", at(0), at(90), False, 2),
        (2, "PAUSED", at(90), at(91), False, 1),
    ]
    history_df = run("lifecycle_history", rows).drop("platform", "ad_id")
    assert_same_rows(
        collect_tuples(history_df), [*expected, (3, "ACTIVE", at(91), None, True, 1)]
    )


def test_delivery_gap_requires_over_24_hours_after_active_record(run):
    rows = make_lifecycle_rows(
        (0, "ACTIVE"),
        (24, "PAUSED"),
        (24, "active "),
        (48.025, None),
        (99, "PAUSED"),
        (200, "ACTIVE"),
    )
    assert collect_tuples(run("delivery_gaps", rows)) == [
        ("meta", "a", at(24), at(48) + timedelta(seconds=90), 1441)
    ]


def test_cohort_ctr_is_indexed_to_launch_week(run):
    clicks = [("a", 0, 30), ("b", 6, 10), ("a", 7, 5), ("b", 21, None)]
    rows = [
        make_unified_row(ad_id=ad_id, timestamp_utc=at(days=day), clicks=n)
        for ad_id, day, n in clicks
    ]
    expected = [
        (0, 2, 2, 200, 40, 0.2, 1.0),
        (1, 2, 1, 100, 5, 0.05, 0.25),
        (3, 2, 1, 0, 0, None, None),
    ]
    assert_same_rows(
        collect_tuples(run("ad_fatigue_cohorts", rows)),
        [("meta", date_at(0), *row) for row in expected],
    )


def test_spend_uses_announced_status_as_of_its_timestamp(run, tmp_path):
    status_updates = [(2, "ACTIVE"), (2, "paused"), (5, "ACTIVE")]
    messages = [
        make_lifecycle_message(offset, "a", at(hour), status)
        for offset, (hour, status) in enumerate(status_updates)
    ]
    write_table(tmp_path, TOPIC_MESSAGES, MESSAGE_SCHEMA, messages)
    result_df = run(
        "spend_by_announced_status",
        make_lifecycle_rows((1, "ACTIVE"), (2, "ACTIVE"), (4, None), (900, "active")),
    )
    assert_same_rows(
        collect_tuples(result_df.drop("platform")),
        [(None, 1, 1, 0), ("PAUSED", 2, 2, 1), ("ACTIVE", 1, 1, 0)],
    )


def test_response_curves_require_ten_points_and_two_distinct_spend_values(run):
    points = [("root", n * n, 3 * n) for n in range(1, 11)] + [
        ("flat", n, 2) for n in range(1, 11)
    ]
    points += [("few", n, n) for n in range(10)] + [
        ("same", 1, n) for n in range(1, 11)
    ]
    curves_df = run(
        "spend_response_curves",
        [
            make_unified_row(ad_id=ad_id, spend=spend, clicks=n)
            for ad_id, spend, n in points
        ],
    )
    expected = [
        ("root", 10, math.log(3), 0.5, 1.0),
        ("flat", 10, math.log(2), 0.0, None),
    ]
    assert_same_rows(collect_tuples(curves_df.drop("platform")), expected)


def test_lifecycle_outlook_uses_transitions_between_consecutive_days(run):
    rows = make_lifecycle_rows(
        (0, "ACTIVE"), (24, "ACTIVE"), (48, "PAUSED")
    ) + make_lifecycle_rows((0, "PAUSED"), (48, "active"), ad_id="b")
    active = [(step, "ACTIVE", 0.5**step) for step in range(15)]
    paused = [(step, "PAUSED", 2 - 0.5**step) for step in range(15)]
    assert_same_rows(
        collect_tuples(run("lifecycle_outlook", rows).drop("platform")), active + paused
    )


def test_thresholds_are_evaluated_against_latest_non_null_labels(spark):
    key_schema = "platform string, ad_id string, day date"
    scores = {"caught": 7.0, "cleared": 1.0, "missed": 0.9, "unreviewed": 1.5}
    labels = [("caught", True), ("caught", None), ("cleared", True), ("cleared", False)]
    labels += [("missed", True), ("no such ad", True)]
    reviews = [
        ("x", ad_id, date_at(0), review_id, at(0), is_invalid)
        for review_id, (ad_id, is_invalid) in enumerate(labels)
    ]
    report_df = evaluate_thresholds(
        make_df(
            spark,
            f"{key_schema}, score double",
            [("x", ad_id, date_at(0), score) for ad_id, score in scores.items()],
        ),
        make_df(
            spark,
            f"{key_schema}, review_id bigint, reviewed_at timestamp_ntz, is_invalid boolean",
            reviews,
        ),
        highest_threshold=2,
    )
    expected = [
        (0, 4, 2, 1, 0, 2 / 3, 1.0),
        (1, 3, 1, 1, 1, 0.5, 0.5),
        (2, 1, 1, 0, 1, 1.0, 0.5),
    ]
    assert_same_rows(collect_tuples(report_df), expected)
