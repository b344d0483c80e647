"""Replay quarantined rows into the unified table once the platforms have corrected them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adloom.functions.evaluation import with_pushdown_barrier
from adloom.functions.labels import is_quarantine_code, normalize_status
from adloom.functions.text import quoted
from adloom.functions.times import utc_time
from adloom.operators import full_rules
from adloom.operators.fx import convert_hourly
from adloom.operators.lookups import join_lookup
from adloom.runtime import materialize
from adloom.schemas import ADS_QUARANTINE, UNIFIED_ADS, UNIFIED_COLUMNS, UNIFIED_SCHEMA
from adloom.sources.feeds import Feed
from adloom.sources.warehouse import Warehouse

_REPORT_TYPE = (
    "struct<platform string, ad_id string, time string, hour int, impressions bigint>"
)
# Released rows are written to separate files with extra columns that record the original quarantined
# row, so a row and the record of its release are committed in the same write.
_RELEASED_FILE_PREFIX = "released"
_RELEASED_SCHEMA = f"{UNIFIED_SCHEMA}, corrections bigint, was struct<{UNIFIED_SCHEMA}, report {_REPORT_TYPE}>"


def replay_quarantine(
    feeds: Sequence[Feed],
    corrections: DataFrame,
    quotes: DataFrame,
    warehouse: Warehouse,
) -> DataFrame:
    """Apply corrections to the rows quarantined when loading ``feeds`` into ``warehouse``, and write the results.

    The latest corrected status and latest parseable corrected timestamp are applied independently. Rows that
    become valid are converted to USD and appended to the unified table, where later corrections do not affect
    them. The quarantine table is overwritten with the rest. Returns every row that was ever quarantined, with
    its ``outcome`` and ``corrections`` count.
    """
    conformed = full_rules.conform(
        [_with_report_key(feed) for feed in feeds], keep=["report"]
    )
    quarantined = full_rules.quarantined(conformed).select(*UNIFIED_COLUMNS, "report")
    pending = materialize(
        quarantined.exceptAll(_read_released_rows(warehouse).select("was.*"))
    ).withColumn("was", F.struct("*"))
    corrected_columns = {
        "pipeline_status": F.coalesce("new_status", "pipeline_status"),
        "timestamp_utc": F.coalesce("new_time", "timestamp_utc"),
        "corrections": F.coalesce("corrections", F.lit(0)),
    }
    reason = F.when(is_quarantine_code("pipeline_status"), "status").when(
        F.isnull("timestamp_utc"), "time"
    )
    joined = join_lookup(
        pending, _aggregate_corrections(corrections, feeds), ["report"], "left"
    )
    corrected = materialize(
        joined.withColumns(corrected_columns).withColumn("reason", reason)
    )

    accepted = full_rules.filter_accepted(corrected)
    still_quarantined = full_rules.quarantined(corrected)
    if not accepted.isEmpty():
        converted = convert_hourly(accepted, quotes).select(
            *UNIFIED_COLUMNS, "corrections", "was"
        )
        warehouse.add_files(UNIFIED_ADS, converted, prefix=f"{_RELEASED_FILE_PREFIX}-")
    warehouse.replace(
        ADS_QUARANTINE, still_quarantined.select(*UNIFIED_COLUMNS, "reason")
    )

    def select_output(df: DataFrame, outcome: Column) -> DataFrame:
        return df.select(*UNIFIED_COLUMNS, outcome.alias("outcome"), "corrections")

    return select_output(_read_released_rows(warehouse), F.lit("released")).union(
        select_output(still_quarantined, F.concat(F.lit("held_"), "reason"))
    )


def _read_released_rows(warehouse: Warehouse) -> DataFrame:
    reader = warehouse.spark.read.schema(_RELEASED_SCHEMA)
    return reader.parquet(
        warehouse.path(UNIFIED_ADS), pathGlobFilter=f"{_RELEASED_FILE_PREFIX}-*"
    )


def _with_report_key(feed: Feed) -> Feed:
    """Add the ``report`` join key of raw values that corrections match on. Using a struct makes the join null-safe."""
    spec, df = feed

    def get_raw_column(name: str | None, data_type: str) -> Column:
        headers = [
            quoted(header)
            for header in (name, spec.other_names.get(name))
            if header in df.columns
        ]
        return F.coalesce(*headers, F.lit(None)).try_cast(data_type)

    key_fields = (
        get_raw_column(spec.ad, "string"),
        get_raw_column(spec.time, "string"),
        get_raw_column(spec.hour, "int"),
        get_raw_column(spec.impressions, "bigint"),
    )
    return Feed(
        spec,
        df.withColumn(
            "report", F.struct(F.lit(spec.platform), *key_fields).cast(_REPORT_TYPE)
        ),
    )


def _aggregate_corrections(corrections: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    def get_latest_non_null(name: str) -> Column:
        return F.max_by(
            name, F.when(F.isnotnull(name), F.struct("received_at", "correction_id"))
        ).alias(name)

    hour = F.when(
        F.col("platform").isin([spec.platform for spec, _ in feeds if spec.hour]),
        F.col("reported_hour"),
    )
    report_key = F.struct(
        "platform", "ad_id", "reported_time", hour, "impressions"
    ).cast(_REPORT_TYPE)
    return (
        corrections.withColumn("new_time", with_pushdown_barrier(utc_time("new_time")))
        .groupBy(report_key.alias("report"))
        .agg(
            F.count("*").alias("corrections"),
            get_latest_non_null("new_status"),
            get_latest_non_null("new_time"),
        )
        .withColumn("new_status", normalize_status("new_status"))
    )
