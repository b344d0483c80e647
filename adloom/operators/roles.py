"""Map each platform's feed columns to canonical names (roles), before label values are normalized."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adloom.functions.evaluation import with_pushdown_barrier
from adloom.functions.numbers import (
    cut_count,
    is_number,
    micros_to_money,
    parse_number,
    to_money,
)
from adloom.functions.text import quoted, replace_aliases, trim
from adloom.functions.times import clock_time, hours
from adloom.operators.scans import union_all
from adloom.sources.feeds import Feed, FeedSpec
from adloom.sources.warehouse import MissingTableError

Conversion = Callable[[Column], Column]


def map_feed_columns(
    feeds: Sequence[Feed],
    missing_metric: int | None = None,
    to_count: Conversion = cut_count,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Map typed or all-string feeds to a common schema and union them, preserving every row.

    The output has the unified columns except ``timestamp_utc``, plus ``time_text``, ``added_hours``,
    ``zone_text`` (raw), ``zone`` (normalized) and the source columns in ``keep``. Missing, null or
    non-numeric metrics default to ``missing_metric``.
    """
    if not feeds:
        raise MissingTableError("None of the feeds was found")
    return union_all(
        [_map_single_feed(feed, missing_metric, to_count, keep) for feed in feeds]
    )


def with_clock_time(mapped: DataFrame) -> DataFrame:
    """Add each row's wall-clock time as ``clock_time``, ignoring time zone and offset; null if unparseable."""
    return mapped.withColumn(
        "clock_time",
        with_pushdown_barrier(clock_time("time_text") + hours(F.col("added_hours"))),
    )


def parse_metric(
    text: Column | str, convert: Conversion, missing: int | None
) -> Column:
    """Parse a metric from a string column, defaulting to ``missing`` for null or non-numeric values."""
    return F.when(is_number(text), convert(parse_number(text))).otherwise(missing)


def _map_single_feed(
    feed: Feed, missing_metric: int | None, to_count: Conversion, keep: Sequence[str]
) -> DataFrame:
    spec, headers = feed.spec, feed.rows.columns

    def build_source_sql(name: str | None) -> str:
        source_columns = [
            quoted(header)
            for header in (name, spec.other_names.get(name))
            if header in headers
        ]
        return f"coalesce({', '.join(source_columns)})" if source_columns else "NULL"

    renamed = feed.rows.selectExpr(
        *(
            f"string({build_source_sql(name)}) AS {role}"
            for role, name in spec.label_columns.items()
        ),
        *(
            f"{build_source_sql(name)} AS {role}"
            for role, name in spec.metric_columns.items()
        ),
        f"{build_source_sql(spec.hour) if spec.hour else 0} AS added_hours",
        *(f"{build_source_sql(name)} AS {quoted(name)}" for name in keep),
    )
    string_columns = {
        role for role, data_type in renamed.dtypes if data_type == "string"
    }
    to_spend = micros_to_money if spec.spend_in_micros else to_money

    def convert_metric(role: str) -> Column:
        convert = to_spend if role == "spend" else to_count
        if role in string_columns:
            return parse_metric(role, convert, missing_metric)
        return convert(F.coalesce(role, F.lit(missing_metric)))

    columns = {"platform": F.lit(spec.platform), "zone": _normalize_timezone(spec)}
    columns |= {role: convert_metric(role) for role in spec.metric_columns}
    if spec.hour:
        added_hours = (
            parse_number("added_hours")
            if "added_hours" in string_columns
            else F.col("added_hours")
        )
        columns["added_hours"] = F.when(
            added_hours % 1 == 0, added_hours.try_cast("int")
        )
        columns["time_text"] = F.concat(trim("time_text"), F.lit(" 00:00"))
    return renamed.withColumns(columns)


def _normalize_timezone(spec: FeedSpec) -> Column:
    zone = trim("zone_text") if spec.trim_zone else F.col("zone_text")
    return replace_aliases(zone, spec.zone_repairs) if spec.zone_repairs else zone
