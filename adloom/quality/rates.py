"""Exchange rate coverage audits for the feeds."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adloom.functions.labels import USD
from adloom.functions.numbers import sum_money, total
from adloom.functions.times import floor_hour, hours, interval_to_units
from adloom.operators.fx import convert_hourly, get_hourly_rates


def compute_fx_coverage(accepted_df: DataFrame, quotes_df: DataFrame) -> DataFrame:
    """Aggregate row counts and spend by platform, original currency and conversion status."""
    return (
        convert_hourly(accepted_df, quotes_df)
        .groupBy("platform", F.col("local_currency").alias("currency"), "fx_status")
        .agg(
            F.count("*").alias("row_count"),
            sum_money("local_spend").alias("local_spend"),
            sum_money("spend").alias("reported_spend"),
        )
    )


def find_rate_gaps(accepted_df: DataFrame, quotes_df: DataFrame) -> DataFrame:
    """Find ranges of consecutive hours without a usable rate, with the affected row count and spend.

    Rows are pre-aggregated by currency and hour, so each currency's window partition has one row per hour.
    """
    hourly_spend_df = (
        accepted_df.filter(F.col("currency") != USD)
        .groupBy("currency", floor_hour("timestamp_utc").alias("rate_hour"))
        .agg(F.count("*").alias("rows"), F.sum("spend").alias("spend"))
    )
    is_missing_rate = F.isnull("rate")
    running_window = Window.partitionBy("currency").orderBy("rate_hour")
    intervals_df = (
        get_hourly_rates(quotes_df)
        .join(hourly_spend_df, ["currency", "rate_hour"], "full")
        .withColumn(
            "covered_hour",
            F.max(F.when(~is_missing_rate, F.col("rate_hour"))).over(running_window),
        )
        .groupBy("currency", "covered_hour")
        .agg(
            total(F.when(is_missing_rate, F.col("rows"))).alias("affected_rows"),
            sum_money(F.when(is_missing_rate, F.col("spend"))).alias("local_spend"),
        )
    )
    return (
        intervals_df.withColumn("gap_start", F.col("covered_hour") + hours(1))
        .withColumn(
            "gap_end",
            F.lead("covered_hour").over(
                Window.partitionBy("currency").orderBy("covered_hour")
            ),
        )
        .withColumn(
            "hours", interval_to_units(F.col("gap_end") - F.col("gap_start"), "hour")
        )
        .filter(F.col("hours") > 0)
        .select(
            "currency", "gap_start", "gap_end", "hours", "affected_rows", "local_spend"
        )
    )
