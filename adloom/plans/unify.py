"""Jobs that conform the raw feeds to the unified schema using the full or the SQL rule set."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from adloom.operators import full_rules, fx, sql_rules
from adloom.operators.replay import replay_quarantine
from adloom.operators.roles import map_feed_columns
from adloom.runtime import run_concurrently
from adloom.schemas import (
    ADS_QUARANTINE,
    FEED_CORRECTIONS,
    FX_QUOTES,
    STAGED_ADS,
    UNIFIED_ADS,
    UNIFIED_SCHEMA,
)
from adloom.sources.feeds import DEVICE_SPECS, Feed, find_feeds, require_feeds
from adloom.sources.literals import empty_table
from adloom.sources.warehouse import Warehouse


def clean_feed_devices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Normalize ``device_type`` in the feeds that report devices, export them as CSV, and return their rows."""
    target = Warehouse(spark, out_dir)
    cleaned = [
        full_rules.normalize_feed_devices(feed)
        for feed in find_feeds(Warehouse(spark, data_dir), DEVICE_SPECS)
    ]
    run_concurrently(
        spark,
        (partial(target.export_csv, spec.clean_table, df) for spec, df in cleaned),
    )
    mapped = map_feed_columns(cleaned, keep=["ad_name"])
    return mapped.selectExpr(
        "platform", "ad_id", "string(ad_name)", "impressions", "device_type"
    )


def union_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all conformed feed rows before quarantine and currency conversion, as a dry run that writes nothing."""
    return read_conformed_rows(Warehouse(spark, data_dir))


def standardize_feeds(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Conform all feeds to UTC and USD, quarantine invalid rows, and return the unified table.

    Overwrites ``unified_ads``, its CSV export and ``ads_quarantine``. Cleaned feeds take precedence over
    raw ones, and missing feeds are skipped. If there are no feeds, nothing is written.
    """
    source = Warehouse(spark, data_dir)
    target = Warehouse(spark, out_dir)
    feeds = find_feeds(source, prefer_cleaned=True)
    if not feeds:
        return empty_table(spark, UNIFIED_SCHEMA)
    unified = write_with_full_rules(feeds, source.read(FX_QUOTES), target)
    target.export_csv(UNIFIED_ADS, unified)
    return unified


def standardize_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite ``ads_quarantine`` with the rows rejected by standardization, in their original currency."""
    conformed = read_conformed_rows(Warehouse(spark, data_dir))
    return Warehouse(spark, out_dir).replace(
        ADS_QUARANTINE, full_rules.quarantined(conformed)
    )


def quarantine_replay(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay quarantined rows into the unified table once corrected statuses or timestamps have arrived.

    ``out_dir`` should hold the standardized output of these feeds; if it is missing, they are standardized first.
    """
    source = Warehouse(spark, data_dir)
    target = Warehouse(spark, out_dir)
    feeds = find_feeds(source, prefer_cleaned=True)
    quotes = source.read(FX_QUOTES)
    if not target.exists(UNIFIED_ADS):
        write_with_full_rules(feeds, quotes, target)
    return replay_quarantine(feeds, source.read(FEED_CORRECTIONS), quotes, target)


def transform_feeds_sql(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite ``unified_ads`` using the SQL rules. Fails if the meta, tiktok or youtube feed is missing."""
    source = Warehouse(spark, data_dir)
    unified = sql_rules.transform(
        require_feeds(source, sql_rules.SPECS), source.read(FX_QUOTES)
    )
    return Warehouse(spark, out_dir).replace(UNIFIED_ADS, unified)


def sql_rejected_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite ``ads_quarantine`` with the rows rejected by the SQL rules, each with its raw record."""
    feeds = require_feeds(Warehouse(spark, data_dir), sql_rules.SPECS)
    return Warehouse(spark, out_dir).replace(
        ADS_QUARANTINE, sql_rules.get_rejected_rows(feeds)
    )


def fx_rates_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce the raw FX quotes to one rate per currency and timestamp."""
    return fx.prepare_rates(Warehouse(spark, data_dir).read(FX_QUOTES))


def fx_convert_latest_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert staged spend that is still in local currency, using the latest rate as of each row's timestamp."""
    source = Warehouse(spark, data_dir)
    return fx.convert_at_latest_rate(source.read(STAGED_ADS), source.read(FX_QUOTES))


def read_conformed_rows(source: Warehouse) -> DataFrame:
    """Return the conformed feed rows from ``source`` before the quarantine split, preferring cleaned feeds."""
    return full_rules.conform(find_feeds(source, prefer_cleaned=True))


def read_standardized_rows(source: Warehouse) -> DataFrame:
    """Standardize the feeds in ``source`` using the full rules, without writing the result."""
    return full_rules.standardize(read_conformed_rows(source), source.read(FX_QUOTES))


def write_with_full_rules(
    feeds: Sequence[Feed], quotes: DataFrame, target: Warehouse
) -> DataFrame:
    """Overwrite the unified and quarantine tables in one pass using the full rules; return the unified table."""
    converted = full_rules.convert_accepted_to_usd(full_rules.conform(feeds), quotes)
    return target.replace_split(
        converted, "reason", if_null=UNIFIED_ADS, otherwise=ADS_QUARANTINE
    )


def write_with_sql_rules(
    feeds: Sequence[Feed], quotes: DataFrame, target: Warehouse
) -> DataFrame:
    """Overwrite the unified and quarantine tables using the SQL rules; return the unified table."""
    # Write separately: the schemas differ, and only the quarantine table needs the feeds' long text columns.
    tables = {
        UNIFIED_ADS: sql_rules.transform(feeds, quotes),
        ADS_QUARANTINE: sql_rules.get_rejected_rows(feeds),
    }
    return run_concurrently(
        target.spark, (partial(target.replace, *table) for table in tables.items())
    )[0]
