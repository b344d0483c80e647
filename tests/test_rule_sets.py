"""Tests for conforming feeds with the full and SQL rule sets."""

from datetime import datetime, timedelta, timezone
from decimal import Decimal
from zoneinfo import ZoneInfo

import pytest

from adloom import FeedSpec
from adloom.operators import full_rules, fx, sql_rules
from adloom.operators.zones import with_utc_time
from adloom.schemas import UNIFIED_SCHEMA
from adloom.sources.feeds import LINKEDIN, META, PINTEREST, TIKTOK, YOUTUBE, Feed
from tests.support import (
    QUOTE_SCHEMA,
    assert_same_rows,
    at,
    make_df,
    collect_tuples,
    make_unified_row,
)


def make_text_feed(spark, spec: FeedSpec, *rows: dict) -> Feed:
    """Build a feed of string columns. Each row overrides default values and is keyed by FeedSpec field name."""
    time_defaults = (
        {"time": "2024-01-01", "hour": "8"}
        if spec.hour
        else {"time": "2024-01-01 08:00"}
    )
    defaults = {
        "ad": "a",
        "status": "VAL",
        "currency": "USD",
        "spend": "100",
        **time_defaults,
    }
    schema = ", ".join(
        f"{name} string"
        for name in spec.source_columns
        if name not in spec.other_names.values()
    )
    return Feed(
        spec,
        make_df(
            spark,
            schema,
            [
                {
                    getattr(spec, field): value
                    for field, value in (defaults | row).items()
                }
                for row in rows
            ],
        ),
    )


@pytest.fixture
def no_quotes(spark):
    return make_df(spark, QUOTE_SCHEMA, [])


def test_local_to_utc_conversion_matches_zoneinfo(spark):
    zones = [
        "America/New_York",
        "Australia/Lord_Howe",
        "America/Santiago",
        "Antarctica/Troll",
        "Asia/Kathmandu",
        "EST",
    ]
    cases = [
        (zone, at(hours=step / 2)) for zone in zones for step in range(2 * 24 * 366)
    ]
    cases += [
        ("Pacific/Apia", datetime(2011, 12, 29) + timedelta(hours=step))
        for step in range(72)
    ]

    def get_expected_row(zone: str, local_time: datetime) -> tuple:
        utc_fold0, utc_fold1 = (
            local_time.replace(tzinfo=ZoneInfo(zone), fold=fold).astimezone(
                timezone.utc
            )
            for fold in (0, 1)
        )
        if utc_fold0 == utc_fold1:
            return (
                zone.swapcase(),
                local_time,
                "converted",
                utc_fold0.replace(tzinfo=None),
            )
        return (
            zone.swapcase(),
            local_time,
            "repeated" if utc_fold0 < utc_fold1 else "skipped",
            local_time,
        )

    df = make_df(
        spark,
        "zone string, clock_time timestamp_ntz, time_text string",
        [(tz.swapcase(), ts, "") for tz, ts in cases],
    )
    converted = collect_tuples(
        with_utc_time(df), "zone", "clock_time", "zone_outcome", "timestamp_utc"
    )
    assert_same_rows(converted, (get_expected_row(*case) for case in cases))


def test_time_zone_corrections_are_platform_specific(spark):
    zones = ["Asai/Manila", " Asia/Tokyo ", "-03:30", "PST", None]
    feeds = [
        make_text_feed(
            spark, spec, *({"ad": str(zone), "zone": zone} for zone in zones)
        )
        for spec in (META, PINTEREST, YOUTUBE)
    ]
    rows = collect_tuples(
        full_rules.conform(feeds), "platform", "ad_id", "timestamp_utc"
    )
    converted_times = {
        (platform, zone): time for platform, zone, time in rows if time != at(8)
    }
    assert len(rows) == 15
    assert converted_times == {
        ("meta", "Asai/Manila"): at(0),
        ("youtube", " Asia/Tokyo "): at(-1),
        **{
            (platform, "-03:30"): at(11.5)
            for platform in ("meta", "pinterest", "youtube")
        },
    }


def test_explicit_offset_overrides_time_zone_and_hours_roll_over(spark):
    feeds = [
        make_text_feed(
            spark,
            META,
            {"ad": "offset", "time": "2024-01-01T08:00+02:00", "zone": "Asia/Tokyo"},
        ),
        make_text_feed(
            spark,
            PINTEREST,
            {"ad": "rolls", "hour": "25.0"},
            {"ad": "fraction", "hour": "1.5"},
            {"ad": "not a date", "time": "2024-01-01 08:00"},
        ),
    ]
    expected = [
        ("offset", at(6), None),
        ("rolls", at(25), None),
        ("fraction", None, "time"),
        ("not a date", None, "time"),
    ]
    assert_same_rows(
        collect_tuples(full_rules.conform(feeds), "ad_id", "timestamp_utc", "reason"),
        expected,
    )


def test_rule_sets_differ_on_statuses(spark, no_quotes):
    statuses = [" val ", "PUB", " quar", "QUARANTINED", "error", None]
    feeds = [
        make_text_feed(
            spark, spec, *({"ad": str(status), "status": status} for status in statuses)
        )
        for spec in (META, TIKTOK)
    ]
    full_rules_df = full_rules.standardize(full_rules.conform(feeds), no_quotes)
    assert_same_rows(
        collect_tuples(full_rules_df, "ad_id", "pipeline_status"),
        [(" val ", "VALIDATED"), ("PUB", "PUBLISHED"), ("None", None)] * 2,
    )
    assert_same_rows(
        collect_tuples(
            sql_rules.transform(feeds, no_quotes), "platform", "pipeline_status"
        ),
        [("meta", status) for status in (" VAL ", "PUBLISHED", " QUAR")]
        + [("tiktok", status) for status in (" VAL ", "PUB", " QUAR", "QUARANTINED")],
    )
    assert_same_rows(
        collect_tuples(sql_rules.get_rejected_rows(feeds), "pipeline_status", "reason"),
        [("QUARANTINED", "status"), *[("error", "status"), (None, "no_status")] * 2],
    )


def test_rule_sets_differ_on_metrics_ids_and_devices(spark, no_quotes):
    feeds = [
        make_text_feed(
            spark,
            META,
            {"clicks": "12.7", "device": "tablet"},
            {"ad": None, "device": "Moblie"},
        )
    ]
    columns = ("ad_id", "clicks", "impressions", "device_type")
    assert_same_rows(
        collect_tuples(full_rules.conform(feeds), *columns),
        [("a", 12, 0, "tablet"), ("UNKNOWN", 0, 0, "mobile")],
    )
    assert collect_tuples(sql_rules.transform(feeds, no_quotes), *columns) == [
        ("a", 13, None, "unknown")
    ]


def test_rule_sets_differ_on_fx_rates(spark):
    hour = "2024-01-01 08:00"
    quotes = [
        (hour, "PHP", "56.1"),
        (hour, "NUL", None),
        (hour, "ZER", "0"),
        ("2024-01-01 08:15", "OFF", "50"),
    ]
    quotes += [
        (hour, "TWO", "40"),
        (hour, "TWO", "50"),
        (hour, "TWO", "50"),
        (hour, "USD", "2"),
    ]
    quotes_df = make_df(
        spark,
        QUOTE_SCHEMA,
        [(time, currency, rate and Decimal(rate)) for time, currency, rate in quotes],
    )
    # Input currency -> (full rules spend, SQL rules spend, SQL rules currency).
    expected = {
        "USD": (100, 100, "USD"),
        "PHP": (Decimal("1.782531"), Decimal("1.782531"), "USD"),
        " php": (Decimal("1.782531"), 100, " php"),
        "XXX": (100, 100, "XXX"),
        "NUL": (100, None, "USD"),
        "ZER": (100, 100, "ZER"),
        "OFF": (100, 2, "USD"),
        "TWO": (2, 2, "USD"),
    }
    feeds = [
        make_text_feed(
            spark,
            TIKTOK,
            *({"ad": currency, "currency": currency} for currency in expected),
        )
    ]
    full_rules_rows = collect_tuples(
        full_rules.standardize(full_rules.conform(feeds), quotes_df),
        "ad_id",
        "spend",
        "currency",
    )
    sql_rules_rows = collect_tuples(
        sql_rules.transform(feeds, quotes_df), "ad_id", "spend", "currency"
    )
    assert_same_rows(
        full_rules_rows,
        [(currency, values[0], "USD") for currency, values in expected.items()],
    )
    assert_same_rows(
        sql_rules_rows,
        [(currency, *values[1:]) for currency, values in expected.items()],
    )


def test_convert_at_latest_rate_ignores_future_quotes(spark):
    quotes = [
        ("2023-06-01 00:10", 2),
        ("2024-01-01 09:00+01:00", 4),
        ("2024-01-01 08:00", 5),
        ("2024-01-01 09:00", 0),
    ]
    quotes_df = make_df(
        spark, QUOTE_SCHEMA, [(time, "eur ", Decimal(rate)) for time, rate in quotes]
    )
    expected = {
        None: None,
        datetime(2023, 6, 1): None,
        at(7.99): 10,
        at(8): 4,
        at(days=400): 4,
    }
    rows = [
        make_unified_row(timestamp_utc=time, currency=" EUR", spend=20)
        for time in expected
    ]
    rows.append(make_unified_row(currency="usd"))
    converted_df = fx.convert_at_latest_rate(
        make_df(spark, UNIFIED_SCHEMA, rows), quotes_df
    )
    assert_same_rows(
        collect_tuples(converted_df, "timestamp_utc", "spend_usd"), expected.items()
    )


def test_conform_accepts_column_aliases(spark):
    df = make_df(
        spark,
        "creative string, timeRange_start_utc string",
        [("007", "2024-01-01T08:00:00Z")],
    )
    assert collect_tuples(
        full_rules.conform([Feed(LINKEDIN, df)]), "ad_id", "timestamp_utc", "spend"
    ) == [("007", at(8), 0)]


def test_device_normalization_preserves_other_columns_and_handles_missing_device(spark):
    df = make_df(spark, "`odd.name` int, device_platform string", [(1, " Phone")])
    assert full_rules.normalize_feed_devices(Feed(META, df)).rows.first().asDict() == {
        "odd.name": 1,
        "device_type": "mobile",
    }
    assert (
        full_rules.normalize_feed_devices(Feed(YOUTUBE, df)).rows.first().device_type
        == "unknown"
    )
