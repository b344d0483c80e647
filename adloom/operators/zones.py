"""Convert local timestamps to UTC using a per-row time zone, which may be misspelled."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adloom.functions.evaluation import with_pushdown_barrier
from adloom.functions.times import (
    hours,
    minutes,
    parse_offset_minutes,
    extract_offset_minutes,
)
from adloom.sources.literals import create_literal_df

# IANA names missing from Java's available zone IDs, mapped to equivalent zones.
_ZONE_ALIASES = {
    "EST": "-05:00",
    "MST": "-07:00",
    "HST": "-10:00",
    "ROC": "Asia/Taipei",
    "GMT+0": "UTC",
    "GMT-0": "UTC",
}


def get_supported_timezones(spark: SparkSession) -> DataFrame:
    """Return the roughly 600 IANA time zones this Spark supports, as lowercase ``zone_key`` and ``zone_id``."""
    java = spark._jvm.java
    java_zone_ids = java.lang.String.join(
        ",", java.time.ZoneId.getAvailableZoneIds()
    ).split(",")
    zones = _ZONE_ALIASES | {
        name: name for name in sorted(java_zone_ids) if not name.startswith("SystemV/")
    }
    return create_literal_df(
        spark, zone_key=[name.lower() for name in zones], zone_id=zones.values()
    )


def with_utc_time(df: DataFrame) -> DataFrame:
    """Add ``timestamp_utc`` and ``zone_outcome``, derived from ``time_text``, ``clock_time`` and ``zone``.

    An offset embedded in the timestamp takes precedence over the zone. The local time is treated as
    UTC if the zone is unknown or the time falls in a DST gap or overlap.
    """
    local_time = F.col("clock_time")
    zone = F.col("zone")
    zone_id = F.col("zone_id")
    embedded_offset, fixed_offset, earliest_utc, dst_shift = map(
        F.col, ("_own", "_fixed", "_earliest", "_change")
    )
    utc = F.lit("UTC")
    zero_interval = hours(0)
    one_day = hours(24)

    def to_local_time(instant: Column) -> Column:
        return F.convert_timezone(utc, zone_id, instant)

    # Spark resolves a time in a DST gap or overlap with the offset from before the transition. Only rows
    # whose zone has a different offset one day later can be affected, so only those are checked.
    outcome = (
        F.when(local_time.isNull(), "unreadable")
        .when(embedded_offset.isNotNull(), "own_offset")
        .when(zone.isNull() | (zone == ""), "no_zone")
        .when(zone_id.isNull() & fixed_offset.isNull(), "unknown_zone")
        .when(
            (dst_shift > zero_interval) & (to_local_time(earliest_utc) != local_time),
            "skipped",
        )
        .when(
            (dst_shift < zero_interval)
            & (to_local_time(earliest_utc - dst_shift) == local_time),
            "repeated",
        )
        .otherwise("converted")
    )
    utc_from_offset = local_time - minutes(F.coalesce(embedded_offset, fixed_offset))
    utc_from_zone = F.when(F.col("zone_outcome") == "converted", earliest_utc)
    return (
        df.join(
            F.broadcast(get_supported_timezones(df.sparkSession)),
            F.lower(zone) == F.col("zone_key"),
            "left",
        )
        .withColumns(
            {
                "_own": extract_offset_minutes("time_text"),
                "_fixed": parse_offset_minutes(zone),
                "_earliest": F.convert_timezone(zone_id, utc, local_time),
            }
        )
        .withColumn(
            "_change", to_local_time(earliest_utc + one_day) - local_time - one_day
        )
        .withColumn("zone_outcome", outcome)
        .withColumn(
            "timestamp_utc",
            with_pushdown_barrier(
                F.coalesce(utc_from_offset, utc_from_zone, local_time)
            ),
        )
        .select(*df.columns, "zone_outcome", "timestamp_utc")
    )
