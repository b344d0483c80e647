"""Tests for reports, publishing and audits on a warehouse loaded by an earlier Spark session."""

from decimal import Decimal
from pathlib import Path

import pytest

from adloom import Star, Warehouse, cli
from adloom.operators.star import FACT_TABLE
from adloom.plans import loads, serving
from adloom.quality import jobs as quality
from adloom.schemas import CSV_FILES, FX_QUOTES, TOPICS, UNIFIED_SCHEMA, UPLOAD_SCHEMA
from adloom.sources.warehouse import MissingTableError
from tests.support import (
    QUOTE_SCHEMA,
    START,
    assert_same_rows,
    at,
    make_df,
    collect_tuples,
    make_unified_row,
    write_table,
)

UPLOADS = {
    "meta": """meta_ad_id,hour_start_local,pipeline_status,impressions,clicks_all,spend,video_view_2s,device_platform
a,2024-01-31 23:00,VAL,10,1,1.002,5,mobile
a,2024-02-01 00:00,VAL,20,2,2.003,7,desktop
a,2024-02-01 01:00,QRN,40,4,4,9,desktop""",
    "tiktok": "ad_id,stat_time_hour,pipe_state,clicks\nb,2024-02-02 00:00,VAL,8",
    "youtube": "ad_id",
}


def get_modification_times(folder: str) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*")}


@pytest.fixture(scope="module")
def loaded_once(spark, tmp_path_factory) -> str:
    source_dir = tmp_path_factory.mktemp("input")
    target_dir = str(tmp_path_factory.mktemp("warehouse"))
    files = [
        (f"x/raw_{platform}_ads_hourly.csv", START, content)
        for platform, content in UPLOADS.items()
    ]
    write_table(source_dir, CSV_FILES, UPLOAD_SCHEMA, files)
    loads.run_elt(
        spark.newSession(),
        write_table(source_dir, FX_QUOTES, QUOTE_SCHEMA, []),
        target_dir,
    )
    return target_dir


@pytest.fixture
def location(loaded_once):
    """Yield the shared warehouse path and verify on teardown that the test did not modify it."""
    mtimes_before = get_modification_times(loaded_once)
    yield loaded_once
    assert get_modification_times(loaded_once) == mtimes_before


def test_new_session_can_query_and_preview_view_by_name(
    spark, location, monkeypatch, capsys
):
    session = spark.newSession()
    Star.open(Warehouse(session, location))
    assert collect_tuples(session.sql("SELECT sum(clicks) FROM fact_denorm")) == [(11,)]
    monkeypatch.setattr(cli, "build_session", lambda master: spark.newSession())
    for table, row_limit, expected_text in (
        ("fact_denorm", "10", "desktop"),
        ("dim_platform", "5", "tiktok"),
    ):
        assert (
            cli.main(["preview", table, "--data", location, "--rows", row_limit]) == 0
        )
        assert expected_text in capsys.readouterr().out


def test_serving_returns_all_reports_and_both_topics(spark, location):
    totals = (3, 30, 11, 12, Decimal("3.005"))
    expected = [
        ("views", 1, "meta", "desktop", None, None, 1, 20, 2, 7, Decimal("2.003")),
        ("views", 2, "meta", "mobile", None, None, 1, 10, 1, 5, Decimal("1.002")),
        ("views", 3, "tiktok", "unknown", None, None, 1, None, 8, None, None),
        ("scorecard", 1, "tiktok", None, None, None, 1, None, 8, None, None),
        ("scorecard", 2, "meta", None, None, None, 2, 30, 3, 12, Decimal("3.01")),
        ("months", 1, None, None, 2024, 1, 1, 10, 1, 5, Decimal("1.002")),
        ("months", 2, None, None, 2024, 2, 2, 20, 10, 7, Decimal("2.003")),
        *((topic, 1, None, None, None, None, *totals) for topic in TOPICS),
    ]
    assert_same_rows(
        collect_tuples(serving.serve_stored_warehouse(spark, location)), expected
    )


def test_serving_and_warehouse_check_fail_without_star_schema(spark, tmp_path):
    with pytest.raises(MissingTableError):
        serving.serve_stored_warehouse(spark, str(tmp_path), str(tmp_path / "topics"))
    report = collect_tuples(
        quality.check_stored_warehouse(spark, str(tmp_path)),
        "table_name",
        "check_name",
        "passed",
    )
    assert len(report) == 4 and [row for row in report if not row[2]] == [
        (FACT_TABLE, "rows", False)
    ]
    assert not get_modification_times(str(tmp_path))


def test_valid_warehouse_passes_audits(spark, location):
    assert (
        quality.check_stored_warehouse(spark, location).filter("NOT passed").isEmpty()
    )
    assert quality.star_key_audit(spark, location).filter("violations > 0").isEmpty()
    latest_rows = [
        (1, "b", "tiktok", at(days=32), "unknown", None, None),
        (2, "a", "meta", at(days=31), "desktop"),
    ]
    preview_rows = collect_tuples(quality.star_join_preview(spark, location, count=2))
    assert preview_rows == [latest_rows[0], (*latest_rows[1], Decimal("2.003"), 20)]


def test_audits_report_injected_violations_without_modifying_data(
    spark, small_dir, warehouse
):
    star = Star(warehouse)
    star.load(
        make_df(
            spark,
            UNIFIED_SCHEMA,
            [make_unified_row(), make_unified_row(platform="x", video_views=None)],
        )
    )
    facts = star.facts().orderBy("video_views").toArrow().to_pylist()
    corrupted_df = spark.createDataFrame(
        [*facts, facts[1] | {"time_id": 99}], star.facts().schema
    )
    warehouse.replace(FACT_TABLE, corrupted_df, partition_by=["platform_id"])
    unified_rows = [
        make_unified_row(pipeline_status="QRN", device_type="TV"),
        make_unified_row(platform="x", video_views=0),
    ]
    warehouse.replace("unified_ads", make_df(spark, UNIFIED_SCHEMA, unified_rows))
    warehouse.replace(
        "ads_quarantine",
        make_df(spark, UNIFIED_SCHEMA, [make_unified_row(pipeline_status=None)]),
    )
    mtimes_before = get_modification_times(warehouse.root)

    violations_df = quality.star_key_audit(spark, small_dir, warehouse.root).filter(
        "violations > 0"
    )
    assert dict(collect_tuples(violations_df, "rule", "violations")) == {
        "fact_id_unique": 1,
        "time_id_reference": 1,
    }
    failed_checks_df = (
        quality.check_stored_warehouse(spark, warehouse.root)
        .filter("NOT passed")
        .drop("passed")
    )
    expected = [
        ("unified_ads", "status", "QRN", 1, 1, 10),
        ("unified_ads", "device", "TV", 1, 1, 10),
        ("unified_ads", "platform", "meta", 1, 1, 10),
        ("ads_quarantine", "status", None, 1, 1, 10),
        (FACT_TABLE, "platform", "meta", 2, 2, 20),
        (FACT_TABLE, "unjoined", None, 1, 1, 10),
    ]
    assert_same_rows(collect_tuples(failed_checks_df), expected)
    assert get_modification_times(warehouse.root) == mtimes_before


def test_rerun_with_all_rows_quarantined_empties_fact_table(spark, tmp_path, warehouse):
    schema = "meta_ad_id string, hour_start_local string, pipeline_status string"
    source_dir = write_table(tmp_path, FX_QUOTES, QUOTE_SCHEMA, [])
    cases = {
        "raw": (["VAL", None, "QRN"], (3, 2, 2, 1, True)),
        "clean": ([" error"], (1, 0, 0, 1, False)),
    }
    for prefix, (statuses, expected_counts) in cases.items():
        rows = [(None, "2024-01-01 00:00", status) for status in statuses]
        write_table(tmp_path, f"{prefix}_meta_ads_hourly", schema, rows)
        report = {
            row[0]: row[1:]
            for row in collect_tuples(
                quality.row_count_reconciliation(spark, source_dir, warehouse.root)
            )
        }
        assert (
            len(report) == 8
            and report["all"] == report["meta"] == expected_counts
            and report["x"] == (0, 0, 0, 0, False)
        )
