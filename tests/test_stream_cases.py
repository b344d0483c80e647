"""Test streaming consumers on small synthetic inputs against manually computed results."""

from datetime import timedelta

import pytest

from adloom import catalog
from adloom.schemas import LIFECYCLE_TOPIC, MESSAGE_SCHEMA, TOPIC_MESSAGES
from tests.support import (
    START,
    make_lifecycle_message,
    assert_same_rows,
    at,
    make_message,
    collect_tuples,
    write_table,
)


@pytest.fixture
def run(spark, tmp_path):
    def run_job(name: str, messages: list[dict]):
        return catalog.discover_jobs()[name](
            spark, write_table(tmp_path, TOPIC_MESSAGES, MESSAGE_SCHEMA, messages)
        )

    return run_job


def make_messages(*values) -> list[dict]:
    return [make_message(offset, value) for offset, value in enumerate(values)]


def make_event(**fields) -> dict:
    return {"ad_id": "a", "source_platform": "x", "timestamp": str(START)} | fields


def test_classification_matches_exact_statuses_and_falls_back_to_arrival_time(run):
    values = [
        {"status": "PROCESSED", "timestamp": "soon"},
        {"status": "QRN", "timestamp": ""},
    ]
    values += [{"status": "ERROR"}, "[]"]
    expected = [
        ("error", "2024-01-01T00:00:02.000Z"),
        ("neutral", "2024-01-01T00:00:01.000Z"),
        ("ok", "soon"),
    ]
    assert (
        collect_tuples(
            run("classify_events", make_messages(*values)), "severity", "shown_time"
        )
        == expected
    )


def test_recent_event_aggregates_exclude_null_devices_and_platforms(run):
    evicted_event = make_event(
        full_record={"device_type": "tablet", "video_views": 100}
    )
    records = [
        {"device_type": "tv", "video_views": views}
        for views in (2.9, " 3 ", True, "4.5")
    ] + [{}] * 4
    null_key_event = make_event(
        source_platform=7, full_record={"device_type": None, "video_views": 100}
    )
    messages = make_messages(
        evicted_event,
        *(make_event(full_record=record) for record in records),
        *[null_key_event] * 12,
        "{broken"
    )
    assert collect_tuples(run("recent_device_counts", messages)) == [
        ("tv", 4, 1),
        ("unknown", 4, 2),
    ]
    assert collect_tuples(run("recent_views_by_platform", messages)) == [("x", 6)]


def test_hourly_metrics_group_by_utc_event_time(run):
    values = [
        {
            "timestamp": "2024-01-01T02:59+02:00",
            "metrics": {"impressions": 1.9, "clicks": "5"},
        },
        {
            "timestamp": "2024/01/01 00:00",
            "metrics": {"impressions": 2, "video_views": float("nan")},
        },
        {"timestamp": "2024-01-01 01:00", "device_type": "tv"},
        {"timestamp": "never", "metrics": {"impressions": 9}},
    ]
    messages = [
        make_message(offset, value, LIFECYCLE_TOPIC)
        for offset, value in enumerate(values)
    ]
    expected = [(at(0), None, 2, 3, 0, 0), (at(1), "tv", 1, 0, 0, 0)]
    assert_same_rows(collect_tuples(run("stream_hourly_metrics", messages)), expected)


def test_lateness_band_upper_bounds_are_exclusive(run):
    delays = [-0.5, 0, 3 * 3600 - 0.5, 3 * 3600, 24 * 3600, 168 * 3600]
    messages = [
        make_message(n, make_event(), arrived_at=START + timedelta(seconds=delay))
        for n, delay in enumerate(delays)
    ]
    expected = [
        ("early", 1, 0),
        ("on_time", 2, 10799),
        ("same_day", 1, 10800),
        ("same_week", 1, 86400),
    ]
    bands = collect_tuples(
        run("stream_lateness", messages), "band", "events", "max_delay_seconds"
    )
    assert_same_rows(bands, [*expected, ("older", 1, 604800)])


def test_alert_requires_ten_events_and_twenty_percent_quarantine_rate(run):
    arrivals = [(0, "QRN"), (0, "ERROR"), *[(0, "error")] * 7, (1, None), (2, None)]
    messages = [
        make_message(n, make_event(status=status), arrived_at=at(hour))
        for n, (hour, status) in enumerate(arrivals)
    ]
    windows = [
        (9, 2, False),
        (10, 2, True),
        *[(11, 2, False)] * 4,
        (2, 0, False),
        (1, 0, False),
    ]
    expected = [("x", at(hour), *window) for hour, window in enumerate(windows, -5)]
    assert_same_rows(
        collect_tuples(run("stream_quarantine_alerts", messages)), expected
    )


def test_current_lifecycle_uses_latest_event_with_arrival_as_tiebreaker(run):
    states = [(5, "ACTIVE"), (5, " paused"), (1, "ARCHIVED"), (9, None)]
    messages = [
        make_lifecycle_message(offset, "a", at(hour), status)
        for offset, (hour, status) in enumerate(states)
    ]
    expected = ("a", "PAUSED", at(5), START + timedelta(seconds=1), at(1), 3)
    assert collect_tuples(run("stream_current_lifecycle", messages)) == [expected]


def test_reconciliation_reports_only_count_mismatches(run):
    messages = make_messages(
        *(make_event(ad_id=ad_id) for ad_id in ("even", "status", "uneven", "uneven"))
    )
    messages += [
        make_lifecycle_message(n, ad_id, START, "ACTIVE")
        for n, ad_id in enumerate(("even", "lifecycle", "uneven"))
    ]
    mismatches = collect_tuples(
        run("stream_topic_reconciliation", messages).drop("event_time")
    )
    expected = [
        ("status", 1, 0, "status_only", 1),
        ("lifecycle", 0, 1, "lifecycle_only", 1),
    ]
    expected.append(("uneven", 2, 1, "uneven", 3))
    assert_same_rows(
        mismatches,
        [
            (*row, START + timedelta(seconds=last_arrival))
            for *row, last_arrival in expected
        ],
    )


def test_upsert_keeps_latest_valid_message_including_nulls(run):
    messages = make_messages(
        make_event(full_record={"clicks": 1, "impressions": 9}),
        make_event(full_record={"clicks": 2, "device_type": "unknown"}),
        make_event(full_record={"clicks": 3}, status="QRN"),
        make_event(full_record=[]),
    )
    assert collect_tuples(run("stream_fact_upsert", messages)) == [
        ("x", "a", START, "unknown", None, 2, None, None, None, 2)
    ]
