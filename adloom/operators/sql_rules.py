"""The SQL rule set: three feeds, no time zone conversion, no trimming, and per-platform aliases.

It is deliberately simpler than the full rules and produces different results. For example, tiktok and
youtube rows marked QUARANTINED are accepted, and a tablet on meta is an unknown device.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom.functions.labels import DEVICE_ALIASES, STATUS_CODES, UNKNOWN_DEVICE
from adloom.functions.numbers import round_count
from adloom.functions.text import lookup_value, replace_aliases
from adloom.operators.fx import convert_by_clock_hour
from adloom.operators.roles import map_feed_columns, with_clock_time
from adloom.operators.scans import union_all
from adloom.schemas import UNIFIED_COLUMNS
from adloom.sources.feeds import META, TIKTOK, YOUTUBE, Feed

SPECS = (META, TIKTOK, YOUTUBE)


@dataclass(frozen=True)
class PlatformRules:
    """A platform's rejected statuses and its recognized status codes and device aliases."""

    refused: tuple[str, ...]
    short_codes: tuple[str, ...]
    devices: tuple[str, ...]


PLATFORM_RULES = {
    "meta": PlatformRules(
        refused=("QRN", "QUAR", "ERROR", "QUARANTINED"),
        short_codes=("VAL", "VALID", "PUB"),
        devices=("mobile", "moblie", "desktop", "deskotp"),
    ),
    "tiktok": PlatformRules(
        refused=("QRN", "QUAR", "ERROR"),
        short_codes=("VAL", "VALID"),
        devices=("mobile", "phone", "ph0ne", "desktop", "tablet"),
    ),
    "youtube": PlatformRules(
        refused=("QRN", "QUAR", "ERROR"),
        short_codes=("VAL", "VALID"),
        devices=("mobile", "mobil", "desktop", "tablet", "tv"),
    ),
}


def transform(feeds: Sequence[Feed], quotes: DataFrame) -> DataFrame:
    """Return the accepted rows in the unified schema, converted to USD where their hour has an FX quote."""
    accepted = union_all([_get_accepted_rows(feed) for feed in feeds])
    return convert_by_clock_hour(accepted, quotes)


def get_rejected_rows(feeds: Sequence[Feed]) -> DataFrame:
    """Return the rows that fail validation, each with its ``reason`` and full ``raw_record`` as JSON."""
    feeds_with_raw = (
        Feed(spec, df.withColumn("raw_row", F.struct("*"))) for spec, df in feeds
    )
    rejected = (
        _validate_feed(feed, keep=["raw_row"]).filter(F.isnotnull("reason"))
        for feed in feeds_with_raw
    )
    raw_record = F.to_json("raw_row", {"ignoreNullFields": "false"}).alias("raw_record")
    columns = (
        "ad_id",
        "platform",
        "timestamp_utc",
        "pipeline_status",
        "reason",
        raw_record,
    )
    return union_all([df.select(*columns) for df in rejected])


def _validate_feed(feed: Feed, keep: Sequence[str] = ()) -> DataFrame:
    reason = (
        F.when(F.isnull("ad_id"), "no_ad")
        .when(F.isnull("pipeline_status"), "no_status")
        .when(
            F.upper("pipeline_status").isin(
                *PLATFORM_RULES[feed.spec.platform].refused
            ),
            "status",
        )
        .when(F.isnull("clock_time"), "time")
    )
    df = with_clock_time(map_feed_columns([feed], to_count=round_count, keep=keep))
    return df.withColumn("reason", reason).withColumnRenamed(
        "clock_time", "timestamp_utc"
    )


def _get_accepted_rows(feed: Feed) -> DataFrame:
    rules = PLATFORM_RULES[feed.spec.platform]
    device = lookup_value(
        F.lower("device_type"), _select_keys(DEVICE_ALIASES, rules.devices)
    )
    labels = {
        "pipeline_status": replace_aliases(
            F.upper("pipeline_status"), _select_keys(STATUS_CODES, rules.short_codes)
        ),
        "device_type": F.coalesce(device, F.lit(UNKNOWN_DEVICE)),
    }
    return (
        _validate_feed(feed)
        .filter(F.isnull("reason"))
        .withColumns(labels)
        .select(*UNIFIED_COLUMNS)
    )


def _select_keys(mapping: Mapping[str, str], keys: Sequence[str]) -> dict[str, str]:
    return {key: mapping[key] for key in keys}
