"""Job entry points that run data quality audits on a directory of tables."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from adloom.operators import full_rules, sql_rules
from adloom.operators.star import Star, read_facts
from adloom.plans.loads import load_star_from_staging
from adloom.plans.unify import read_conformed_rows, write_with_full_rules
from adloom.quality import feeds, rates, staging, topics, uploads, warehouse
from adloom.quality.verdicts import log_check_result
from adloom.runtime import repartition_if_small
from adloom.schemas import FX_QUOTES, STAGED_ADS, STORED_DIM_TIME, TOPIC_MESSAGES
from adloom.sources.feeds import (
    ALL_SPECS,
    DEVICE_SPECS,
    ZONE_SPECS,
    find_feeds,
    require_feeds,
)
from adloom.sources.uploads import read_uploads
from adloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# The last table intentionally does not exist, so the report always includes an example of a missing table.
REPORTED_TABLES = (
    *(spec.raw_table for spec in ALL_SPECS),
    FX_QUOTES,
    STAGED_ADS,
    "raw_absent_ads_hourly",
)


def verify_clean_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each upload folder has all three cleaned feeds and that they contain only allowed device types."""
    report_df = uploads.check_clean_feeds(read_uploads(Warehouse(spark, data_dir)))
    return log_check_result("verify_clean_feeds", report_df)


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift in upload headers before mismatched columns are loaded as nulls."""
    source = Warehouse(spark, data_dir)
    expected_columns = {spec.raw_table: df.columns for spec, df in find_feeds(source)}
    return uploads.detect_header_drift(read_uploads(source), expected_columns)


def overlapping_file_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group uploads that share records to avoid double-counting overlapping exports."""
    return uploads.group_overlapping_files(read_uploads(Warehouse(spark, data_dir)))


def schema_report(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = REPORTED_TABLES
) -> DataFrame:
    """List the schemas of the raw and staging tables, tolerating missing tables."""
    return warehouse.describe_tables(Warehouse(spark, data_dir), tables)


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the raw feeds before they are loaded."""
    return feeds.profile_columns(find_feeds(Warehouse(spark, data_dir)))


def feed_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much exact duplicates inflate each feed and how often records with the same key conflict."""
    return feeds.audit_duplicates(find_feeds(Warehouse(spark, data_dir)))


def daily_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track daily data quality issues per feed and flag days with over twice the prior week's quarantine rate."""
    return feeds.compute_daily_health(find_feeds(Warehouse(spark, data_dir)))


def status_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the statuses of accepted and quarantined rows and flag unexpected values."""
    return feeds.status_domains(find_feeds(Warehouse(spark, data_dir)))


def quarantine_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data loss per platform and day from quarantined rows that have no matching accepted row."""
    return feeds.quarantine_losses(read_conformed_rows(Warehouse(spark, data_dir)))


def timezone_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report UTC conversion outcomes, including fallbacks, for each raw time zone value."""
    return feeds.summarize_timezone_conversions(
        find_feeds(Warehouse(spark, data_dir), ZONE_SPECS)
    )


def device_alias_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest device aliases for raw values that currently normalize to unknown."""
    return feeds.device_alias_suggestions(
        find_feeds(Warehouse(spark, data_dir), DEVICE_SPECS)
    )


def rule_set_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the daily output of the full rules and the SQL rules on the same three feeds."""
    source = Warehouse(spark, data_dir)
    raw_feeds = require_feeds(source, sql_rules.SPECS)
    quotes_df = source.read(FX_QUOTES)
    preferred_feeds = find_feeds(source, sql_rules.SPECS, prefer_cleaned=True)
    full_rules_df = full_rules.standardize(
        full_rules.conform(preferred_feeds), quotes_df
    )
    return feeds.compare_rule_sets(
        full_rules_df, sql_rules.transform(raw_feeds, quotes_df)
    )


def fx_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much standardized spend was converted to USD and how much was only labelled as USD."""
    source = Warehouse(spark, data_dir)
    return rates.compute_fx_coverage(
        full_rules.filter_accepted(read_conformed_rows(source)), source.read(FX_QUOTES)
    )


def fx_rate_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the hourly exchange rates and count the rows left unconverted by each gap."""
    source = Warehouse(spark, data_dir)
    return rates.find_rate_gaps(
        full_rules.filter_accepted(read_conformed_rows(source)), source.read(FX_QUOTES)
    )


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count star schema constraint violations in the staging table before a load is accepted."""
    source = Warehouse(spark, data_dir)
    return staging.count_constraint_violations(
        source.read(STAGED_ADS), source.read(STORED_DIM_TIME)
    )


def device_domain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag device values in the staging table that are not in the allowed set."""
    return staging.check_device_domain(read_facts(Warehouse(spark, data_dir)))


def audit_sample(
    spark: SparkSession, data_dir: str, size: int = 25, seed: int = 1
) -> DataFrame:
    """Draw a reproducible random sample of staging rows, stratified by platform and status, for manual review."""
    return staging.stratified_sample(read_facts(Warehouse(spark, data_dir)), size, seed)


def verify_warehouse(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the staging table and check row counts, quarantine leaks, joins, platform totals and devices."""
    source = Warehouse(spark, data_dir)
    return warehouse.check_load(
        source.read(STAGED_ADS),
        load_star_from_staging(source, Warehouse(spark, out_dir)),
    )


def check_stored_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run read-only checks on the warehouse in ``data_dir`` to detect a partial load."""
    return warehouse.check_stored_tables(Warehouse(spark, data_dir))


def star_key_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count primary, unique and foreign key violations in the stored star schema without modifying it.

    Uses the star schema in ``out_dir``, falling back to ``data_dir``. If neither has one, the staging table
    is loaded into a temporary directory and audited there.
    """
    return warehouse.count_key_violations(_get_or_build_star(spark, data_dir, out_dir))


def star_join_preview(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, count: int = 10
) -> DataFrame:
    """Preview the latest facts with their dimension values to verify the joins.

    The star schema is located as in :func:`star_key_audit` and is not modified.
    """
    return warehouse.get_latest_facts(
        _get_or_build_star(spark, data_dir, out_dir), count
    )


def row_count_reconciliation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run a full load and check that the fact and quarantine tables account for every feed row."""
    source = Warehouse(spark, data_dir)
    star = Star(Warehouse(spark, out_dir))
    inputs = find_feeds(source, prefer_cleaned=True)
    star.load(
        write_with_full_rules(inputs, source.read(FX_QUOTES), star.warehouse),
        as_stored=True,
        allow_empty=True,
    )
    return log_check_result(
        "row_count_reconciliation", warehouse.reconcile_counts(inputs, star)
    )


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset gaps in the stored topics, which may indicate message loss."""
    return topics.find_offset_gaps(Warehouse(spark, data_dir).read(TOPIC_MESSAGES))


def publication_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the status topic with the facts by day to find unpublished facts."""
    source = Warehouse(spark, data_dir)
    return topics.compute_publication_coverage(
        read_facts(source), repartition_if_small(source.read(TOPIC_MESSAGES))
    )


def _get_or_build_star(spark: SparkSession, data_dir: str, out_dir: str | None) -> Star:
    for folder in filter(None, (out_dir, data_dir)):
        if (star := Star(Warehouse(spark, folder))).exists():
            return star
    log.warning(
        "No star is stored in %s, so a trial load of the staging table is examined",
        out_dir or data_dir,
    )
    return load_star_from_staging(Warehouse(spark, data_dir), Warehouse(spark))
