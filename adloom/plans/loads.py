"""Jobs that load the star schema, its dimensions and the history tables."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adloom.functions.numbers import sum_money, total, usd_spend
from adloom.functions.times import is_before
from adloom.operators import full_rules, sql_rules
from adloom.operators.dimensions import TimeDimension
from adloom.operators.merges import TieredFacts, DailyHistory, HourlyFacts
from adloom.operators.raw_tables import RAW_AREA, replace_raw_tables
from adloom.operators.scans import union_all
from adloom.operators.star import Star
from adloom.plans.unify import (
    read_standardized_rows,
    write_with_full_rules,
    write_with_sql_rules,
)
from adloom.runtime import materialize, run_concurrently
from adloom.schemas import FX_QUOTES, STAGED_ADS, STORED_DIM_TIME, UNIFIED_COLUMNS
from adloom.sources.feeds import find_feeds, require_feeds
from adloom.sources.uploads import read_uploads
from adloom.sources.warehouse import Warehouse


def build_star(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the staging table into the star schema and return the facts joined to their dimensions."""
    star = load_star_from_staging(Warehouse(spark, data_dir), Warehouse(spark, out_dir))
    keys = (
        "fact_id",
        "platform_id",
        "time_id",
        "status_id",
        "device_id",
        "source_account_id",
    )
    return (
        star.joined()
        .join(star.account.read(), "account_id")
        .select(*keys, *UNIFIED_COLUMNS, "day_of_week")
    )


def run_elt(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load uploads into the raw, unified and star schema tables using the SQL rules; return denormalized facts."""
    source = Warehouse(spark, data_dir)
    target = Warehouse(spark, out_dir)
    replace_raw_tables(read_uploads(source), target)
    star = load_star_with_sql_rules(source, target, raw_tables=target.area(RAW_AREA))
    return star.joined().select(*UNIFIED_COLUMNS, "day_of_week")


def feeds_to_views_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean, standardize and load all feeds, then report video views by platform and device."""
    source = Warehouse(spark, data_dir)
    star = open_star(source, Warehouse(spark, out_dir))
    feeds = [
        full_rules.normalize_feed_devices(feed) if feed.spec.device else feed
        for feed in find_feeds(source)
    ]
    star.load(
        write_with_full_rules(feeds, source.read(FX_QUOTES), star.warehouse),
        as_stored=True,
    )
    by_device = star.serving_view().groupBy("platform", "device_type")
    return by_device.agg(
        F.count("*").alias("facts"),
        total("video_views").alias("total_views"),
        sum_money("spend").alias("spend_usd"),
        F.min("timestamp_utc").alias("first_time"),
        F.max("timestamp_utc").alias("last_time"),
    )


def dim_time_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert new timestamps from the staging table into the time dimension, with Sunday as day 0."""
    source = Warehouse(spark, data_dir)
    dimension = TimeDimension(Warehouse(spark, out_dir), sunday_first=True)
    dimension.start_from(source.find(STORED_DIM_TIME))
    load_id = dimension.next_load()
    dimension.extend(source.read(STAGED_ADS), load_id)
    date_parts = ("year", "month", "day", "hour", "day_of_week")
    is_new = F.col("first_load") == load_id
    return dimension.read_with_loads().select(
        "timestamp_utc", "time_id", *date_parts, is_new.alias("is_new")
    )


def label_dims_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    second_load_from: date = date(2024, 2, 1),
) -> DataFrame:
    """Upsert the label dimensions in two loads, split at a date, and return their members and surrogate keys.

    Load IDs continue from the last load that added a member to the stored dimensions.
    """
    staged = Warehouse(spark, data_dir).read(STAGED_ADS)
    star = Star(Warehouse(spark, out_dir))
    label_dims = {
        "platform": star.platform,
        "device": star.device,
        "status": star.status,
    }
    in_first_load = is_before("timestamp_utc", second_load_from)
    first_load_id = max(dimension.next_load() for dimension in label_dims.values())
    for load_id, batch in enumerate(
        (staged.filter(in_first_load), staged.filter(~in_first_load)),
        start=first_load_id,
    ):
        upsert_tasks = [
            partial(dimension.extend, batch, load_id)
            for dimension in label_dims.values()
        ]
        run_concurrently(spark, [*upsert_tasks, star.account.ensure_default])
    members = [
        dimension.read_with_loads()
        .select(
            F.lit(name),
            dimension.member,
            dimension.key,
            F.col("first_load").cast("int"),
        )
        .toDF("dimension", "member", "member_key", "first_load")
        for name, dimension in {**label_dims, "account": star.account}.items()
    ]
    return union_all(members)


def reload_overlapping_days(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the history for each platform and day in the feeds, and return a summary of all stored days.

    A missing history table is initialized from the staging table.
    """
    source = Warehouse(spark, data_dir)
    history = DailyHistory(Warehouse(spark, out_dir))
    if not history.exists():
        history.replace_days(source.read(STAGED_ADS))
    counts_before = materialize(
        history.read().groupBy("platform", "day").agg(F.count("*").alias("rows_before"))
    )
    load_id = history.replace_days(read_standardized_rows(source))
    by_day = history.read().groupBy("platform", "day")
    totals_after = by_day.agg(
        F.count("*").alias("rows_after"),
        total("impressions").alias("impressions"),
        sum_money(usd_spend()).alias("spend_usd"),
        F.max("load").alias("load"),
    )
    action = _label_load_action(
        F.col("load") == load_id, F.col("rows_before") > 0, "replaced", "added"
    )
    return (
        totals_after.join(counts_before, ["platform", "day"], "left")
        .fillna({"rows_before": 0})
        .select(
            "platform",
            "day",
            action,
            "rows_before",
            "rows_after",
            "impressions",
            "spend_usd",
        )
    )


def upsert_hourly_facts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the feeds into the hourly fact table, initialized from staging if missing, and return all its rows."""
    source = Warehouse(spark, data_dir)
    facts = HourlyFacts(Warehouse(spark, out_dir))
    if not facts.exists():
        facts.merge(source.read(STAGED_ADS))
    load_id = facts.merge(read_standardized_rows(source))
    action = _label_load_action(
        F.col("last_load") == load_id,
        F.col("first_load") < load_id,
        "updated",
        "inserted",
    )
    return facts.read().select("*", action).drop("first_load", "last_load")


def archive_old_facts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cut_off: date = date(2024, 2, 1),
) -> DataFrame:
    """Move hourly facts before ``cut_off`` into a daily rollup that preserves totals, and return both tables.

    A missing hourly table is initialized from the staging table.
    """
    facts = TieredFacts(Warehouse(spark, out_dir))
    if not facts.exists():
        facts.start_from(Warehouse(spark, data_dir).read(STAGED_ADS))
    facts.archive(cut_off)
    return facts.read()


def load_star_from_staging(source: Warehouse, target: Warehouse) -> Star:
    """Load the star schema from the staging table."""
    star = open_star(source, target)
    star.load(source.read(STAGED_ADS), as_stored=True)
    return star


def load_star_with_sql_rules(
    source: Warehouse, target: Warehouse, raw_tables: Warehouse | None = None
) -> Star:
    """Apply the SQL rules to the three feeds, write the result and load it into the star schema, even if empty."""
    feeds = require_feeds(raw_tables or source, sql_rules.SPECS)
    star = open_star(source, target, sunday_first=True)
    star.load(
        write_with_sql_rules(feeds, source.read(FX_QUOTES), target),
        as_stored=True,
        allow_empty=True,
    )
    return star


def open_star(source: Warehouse, target: Warehouse, sunday_first: bool = False) -> Star:
    """Open the star schema in ``target``, seeding a new time dimension from the one in ``source``, if any."""
    star = Star(target, sunday_first)
    star.time.start_from(source.find(STORED_DIM_TIME))
    return star


def _label_load_action(
    in_current_load: Column, existed: Column, existing_label: str, new_label: str
) -> Column:
    return (
        F.when(~in_current_load, "kept")
        .when(existed, existing_label)
        .otherwise(new_label)
        .alias("action")
    )
