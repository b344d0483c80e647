"""Test audit jobs on small inputs against hand-computed results. All data quality issues are synthetic."""

from decimal import Decimal

import pytest

from adloom import catalog
from adloom.schemas import (
    CSV_FILES,
    FX_QUOTES,
    MESSAGE_SCHEMA,
    STAGED_ADS,
    STATUS_TOPIC,
    STORED_DIM_TIME,
    TOPIC_MESSAGES,
    UNIFIED_SCHEMA,
    UPLOAD_SCHEMA,
)
from tests.support import (
    QUOTE_SCHEMA,
    START,
    assert_same_rows,
    at,
    make_message,
    collect_tuples,
    make_unified_row,
    write_table,
)

META_TABLE = "raw_meta_ads_hourly"
SCHEMAS = {
    META_TABLE: (
        "meta_ad_id string, hour_start_local string, account_timezone string, impressions bigint, clicks_all bigint, "
        "spend decimal(18,6), currency string, pipeline_status string, device_platform string"
    ),
    "raw_tiktok_ads_hourly": "ad_id string, clicks bigint",
    "raw_youtube_ads_hourly": "ad_id string",
    CSV_FILES: UPLOAD_SCHEMA,
    FX_QUOTES: QUOTE_SCHEMA,
    STAGED_ADS: UNIFIED_SCHEMA,
    STORED_DIM_TIME: "time_id bigint, timestamp_utc timestamp_ntz",
    TOPIC_MESSAGES: MESSAGE_SCHEMA,
}


@pytest.fixture
def run(spark, tmp_path):
    def run_job(name: str, **tables: list):
        for table, rows in tables.items():
            write_table(tmp_path, table, SCHEMAS[table], rows)
        return catalog.discover_jobs()[name](spark, str(tmp_path))

    return run_job


def make_meta_row(
    status="VAL", hour=0, ad="a", zone=None, clicks=1, currency="USD", device="mobile"
) -> tuple:
    """Build a Meta feed row with 10 impressions and a spend of 8. `hour=None` gives an unparseable timestamp."""
    return (
        ad,
        "soon" if hour is None else str(at(hour)),
        zone,
        10,
        clicks,
        Decimal(8),
        currency,
        status,
        device,
    )


def quotes(*entries: tuple[float, int]) -> list[tuple]:
    return [(str(at(hour)), "EUR", Decimal(rate)) for hour, rate in entries]


def make_upload_rows(contents: dict[str, str | None]) -> list[tuple]:
    return [(path, START, content) for path, content in contents.items()]


def test_typed_scan_truncates_counts_and_reports_invalid_numbers(run):
    content = 'clicks,promoted_tweet_id,billed_charge_local_micro,impressions\n12.7, 007,1500000.5,NA\n\n--,,"1,2"'
    typed_df = run(
        "csv_typed_scan",
        csv_files=make_upload_rows({"f/RAW_x_ads_hourly.csv": content}),
    ).drop("file_path")
    expected = [
        (1, "x", " 007", None, 0, 12, Decimal("1.500001"), 0, 0),
        (2, "x", None, None, 0, 0, 0, 0, 2),
    ]
    assert_same_rows(collect_tuples(typed_df), expected)


def test_loadable_cleaned_feed_takes_precedence_even_when_empty(run):
    contents = {
        f"a/{META_TABLE}.csv": "n\n1",
        "a/clean_meta_ads_hourly.csv": "n",
        "a/clean_x_ads_hourly.csv": "n\n1",
    }
    contents |= {
        f"b/{META_TABLE}.csv": "n\n1\n1",
        "b/clean_meta_ads_hourly.csv": None,
        "c/notes.txt": "",
    }
    sources_df = run("resolve_feed_sources", csv_files=make_upload_rows(contents))
    assert sources_df.count() == 21
    assert_same_rows(
        collect_tuples(sources_df.dropna()),
        [("a", "meta", "clean_meta_ads_hourly", 0), ("b", "meta", META_TABLE, 2)],
    )


def test_header_drift_reports_renamed_columns_as_missing_and_unexpected(run):
    headers = {
        "same": "\ufeffad_id,clicks",
        "swapped": "clicks,ad_id",
        "renamed": "z,ad_id,Clicks",
    }
    uploads = make_upload_rows(
        {
            f"{folder}/raw_tiktok_ads_hourly.csv": header
            for folder, header in headers.items()
        }
    )
    drift_df = run(
        "csv_header_drift", csv_files=uploads, raw_tiktok_ads_hourly=[]
    ).drop("file_path", "table_name")
    expected = [
        ("", "", False, True),
        ("", "", True, False),
        ("clicks", "Clicks,z", False, False),
    ]
    assert_same_rows(collect_tuples(drift_df), expected)


def test_schema_report_lists_empty_and_missing_tables(run):
    rows = collect_tuples(run("schema_report", raw_fx_rates_hourly=[]))
    expected_columns = [
        (1, "fx_hour_utc", "string"),
        (2, "quote_currency", "string"),
        (3, "rate", "decimal(18,8)"),
    ]
    assert [row[1:4] for row in rows if row[4]] == expected_columns
    assert [row[1:] for row in rows if not row[4]] == [(0, None, None, False)] * 9


def test_column_profile_computes_type_specific_statistics(run):
    rows = [("é", 3), ("é\xa0", -1), ("é", None)]
    expected = [
        ("tiktok", "ad_id", 3, 0, 2, 1, 2, None, None),
        ("tiktok", "clicks", 3, 1, 2, None, None, -1, 3),
    ]
    profile_df = run(
        "feed_column_profile", raw_tiktok_ads_hourly=rows, raw_youtube_ads_hourly=[]
    )
    assert_same_rows(
        collect_tuples(profile_df),
        [*expected, ("youtube", "ad_id", 0, 0, 0, 0, None, None, None)],
    )


def test_exact_duplicates_and_key_conflicts_are_counted_separately(run):
    rows = [make_meta_row(ad=None)] * 3 + [
        make_meta_row(ad=None, clicks=2),
        make_meta_row(ad=None, device="tv"),
    ]
    assert collect_tuples(run("feed_duplicate_audit", **{META_TABLE: rows})) == [
        ("meta", 5, 2, 20, 2, 1, 2)
    ]


def test_feed_health_alerts_only_above_twice_the_prior_rate(run):
    rows = [
        make_meta_row("qrn "),
        make_meta_row(ad=None),
        make_meta_row(clicks=None),
        make_meta_row(clicks=11),
    ]
    rows += [
        make_meta_row("ERROR", 24),
        make_meta_row(hour=24),
        make_meta_row("ERROR", 48),
        make_meta_row("ERROR", 240),
        make_meta_row(hour=None),
    ]
    expected = [
        (at(0).date(), 4, 1, 1, 1, 1, 0.25, None, False),
        (at(24).date(), 2, 1, 0, 0, 0, 0.5, 0.25, False),
        (at(48).date(), 1, 1, 0, 0, 0, 1.0, 1 / 3, True),
        (at(240).date(), 1, 1, 0, 0, 0, 1.0, None, False),
        (None, 1, 0, 0, 0, 0, 0.0, None, False),
    ]
    assert_same_rows(
        collect_tuples(run("daily_feed_health", **{META_TABLE: rows}).drop("platform")),
        expected,
    )


def test_status_domains_are_validated_per_output_table(run):
    rows = [
        make_meta_row("VAL"),
        make_meta_row("VAL"),
        make_meta_row(" valid"),
        make_meta_row(None),
        make_meta_row("quar"),
        make_meta_row("PUB", hour=None),
    ]
    accepted = [
        ("unified_ads", "VALIDATED", 3, 2, True),
        ("unified_ads", None, 1, 0, False),
    ]
    quarantined = [
        ("ads_quarantine", "QUARANTINED", 1, 1, True),
        ("ads_quarantine", "PUBLISHED", 1, 1, False),
    ]
    assert_same_rows(
        collect_tuples(run("status_domains", **{META_TABLE: rows})),
        accepted + quarantined,
    )


def test_quarantine_losses_exclude_rows_with_an_accepted_match(run):
    rows = [
        make_meta_row(),
        make_meta_row("QRN", device="phone"),
        make_meta_row("QRN", device="tv"),
        make_meta_row(hour=None),
    ]
    expected = [("meta", START.date(), 2, 1, 10, 1, 0), ("meta", None, 1, 0, 10, 1, 0)]
    assert_same_rows(
        collect_tuples(run("quarantine_losses", **{META_TABLE: rows})), expected
    )


def test_device_alias_is_suggested_only_within_edit_distance_threshold(run):
    rows = [
        make_meta_row(device=device)
        for device in (" Tablett", "tablett", "pc", "Phone", "unknown", "", None)
    ]
    expected = [("tablett", 2, 1, "tablet", 1, "tablet"), ("pc", 1, 1, "tv", 2, None)]
    assert_same_rows(
        collect_tuples(run("device_alias_suggestions", **{META_TABLE: rows})), expected
    )


def test_rule_sets_differ_in_dates_devices_and_unconverted_spend(run):
    feeds = {
        META_TABLE: [
            make_meta_row(zone="Asia/Tokyo", device="tablet"),
            make_meta_row(currency="GBP"),
        ],
        FX_QUOTES: [],
    }
    reconciliation_df = run(
        "rule_set_reconciliation",
        **feeds,
        raw_tiktok_ads_hourly=[],
        raw_youtube_ads_hourly=[],
    )
    expected = [
        ("meta", at(-9).date(), 1, 0, 8, 0, 8, 0, 0, 0),
        ("meta", START.date(), 1, 2, 8, 8, 0, 0, 1, 1),
    ]
    assert_same_rows(collect_tuples(reconciliation_df), expected)


def test_fx_coverage_and_gaps_use_only_hour_aligned_rates(run):
    rows = [
        *(make_meta_row(hour=hour, currency=" eur") for hour in (0.5, 1, 2.9, 3, 9)),
        make_meta_row(),
        make_meta_row(currency=None),
    ]
    tables = {
        META_TABLE: rows,
        FX_QUOTES: quotes((0, 2), (0, 3), (1, 0), (2.5, 2), (3, 4)),
    }
    expected_eur = [
        ("EUR", "converted", 2, 16, Decimal("4.666667")),
        ("EUR", "no_rate", 3, 24, 24),
    ]
    expected_other = [("USD", "usd", 1, 8, 8), (None, "no_rate", 1, 8, 8)]
    assert_same_rows(
        collect_tuples(run("fx_coverage", **tables).drop("platform")),
        expected_eur + expected_other,
    )
    assert collect_tuples(run("fx_rate_gaps")) == [("EUR", at(1), at(3), 2, 2, 16)]


def test_constraint_audit_flags_values_just_beyond_limits(run):
    valid_row = make_unified_row(
        ad_id="é" * 255, currency="c" * 10, impressions=2**31 - 1, clicks=-(2**31)
    )
    invalid_row = make_unified_row(
        ad_id="é" * 256,
        device_type="d" * 51,
        impressions=2**31,
        clicks=2**31,
        timestamp_utc=at(1),
    )
    rows = [valid_row, invalid_row, make_unified_row(ad_id=None, timestamp_utc=None)]
    dim_time_rows = [(1, START), (2, START)]
    audit = collect_tuples(
        run("constraint_audit", staged_ads=rows, stored_dim_time=dim_time_rows)
    )
    violated_rules = (
        "ad_id_null",
        "timestamp_null",
        "ad_id_length",
        "device_length",
        "count_range",
        "time_reference",
    )
    assert len(audit) == 12
    assert_same_rows(
        [row for row in audit if row[1]],
        [*((rule, 1, 3) for rule in violated_rules), ("timestamp_unique", 1, 2)],
    )


def test_device_domain_check_uses_exact_match_and_ignores_nulls(run):
    rows = [
        make_unified_row(device_type=device) for device in ("tv", "tv", "TV", "", None)
    ]
    rows.append(make_unified_row(device_type="tv", platform="x", timestamp_utc=None))
    expected = [("tv", True, 3, 2), ("TV", False, 1, 1), ("", False, 1, 1)]
    assert_same_rows(
        collect_tuples(run("device_domain_check", staged_ads=rows)), expected
    )


def test_offset_gaps_are_detected_per_partition(run):
    messages = [
        *(make_message(offset, None) for offset in (3, 4, 7, 2_000_000)),
        make_message(5, None) | {"msg_partition": 1},
    ]
    gaps = collect_tuples(
        run("topic_offset_gaps", topic_messages=messages),
        "topic",
        "first_missing",
        "missing_offsets",
    )
    assert_same_rows(gaps, [(STATUS_TOPIC, 5, 2), (STATUS_TOPIC, 8, 1_999_992)])


def test_publication_audit_reports_unpublished_days(run):
    facts = [make_unified_row(timestamp_utc=at(days=day)) for day in range(4)]
    payloads = [
        {"ad_id": "a", "source_platform": "meta", "timestamp": str(at(days=day))}
        for day in (1, 3, 3)
    ]
    audit_df = run(
        "publication_audit",
        staged_ads=facts,
        topic_messages=[make_message(*entry) for entry in enumerate(payloads)],
    )
    expected = [
        (1, 0, 1, 0, True),
        (1, 1, 0, 0, False),
        (1, 0, 1, 0, False),
        (1, 2, 0, 1, False),
    ]
    assert [row[2:] for row in sorted(collect_tuples(audit_df))] == expected
