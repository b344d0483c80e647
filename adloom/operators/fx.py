"""Prepare exchange rates and convert spend to USD. Rates are in units of the quote currency per dollar.

Quotes are deduplicated on the join key first, so duplicate quotes never fan out ad rows. The
hourly joins broadcast the rates when the quote files are small enough.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adloom.functions.evaluation import with_pushdown_barrier
from adloom.functions.labels import USD, normalize_currency
from adloom.functions.numbers import divide_money
from adloom.functions.times import clock_time, floor_hour, utc_time
from adloom.operators.lookups import join_lookup
from adloom.operators.scans import asof_join
from adloom.runtime import broadcast_if_files_small
from adloom.schemas import RATE_TYPE


def prepare_rates(quotes: DataFrame) -> DataFrame:
    """Deduplicate quotes by currency and UTC timestamp, keeping the highest ``rate``.

    ``usable`` flags the rates eligible for hourly conversion: on the hour, non-null and non-zero.
    """
    is_usable = (F.col("rate_time") == floor_hour("rate_time")) & (F.col("rate") != 0)
    return (
        quotes.withColumn("rate_time", with_pushdown_barrier(utc_time("fx_hour_utc")))
        .select(
            normalize_currency("quote_currency").alias("currency"),
            "rate_time",
            _cast_rate().alias("rate"),
        )
        .dropna(subset=["currency", "rate_time"])
        .groupBy("currency", "rate_time")
        .agg(F.max("rate").alias("rate"), F.count("*").alias("quotes"))
        .withColumn("usable", F.coalesce(is_usable, F.lit(False)))
    )


def get_hourly_rates(quotes: DataFrame) -> DataFrame:
    """Return the usable ``rate`` for each non-USD ``currency`` and ``rate_hour``."""
    usable_rates = prepare_rates(quotes).filter(
        F.col("usable") & (F.col("currency") != USD)
    )
    return usable_rates.select(
        "currency", F.col("rate_time").alias("rate_hour"), "rate"
    )


def convert_hourly(df: DataFrame, quotes: DataFrame) -> DataFrame:
    """Convert spend using the rate at the start of each row's UTC hour, and set every row's currency to USD.

    Without a usable rate, the amount is unchanged. Adds the audit columns ``fx_status`` (``usd``,
    ``converted`` or ``no_rate``), ``local_currency`` and ``local_spend``.
    """
    currency = F.col("currency")
    spend = F.col("spend")
    rate = F.col("rate")
    return (
        _join_hourly_rate(df, get_hourly_rates(quotes))
        .withColumns(
            {
                "fx_status": F.when(currency == USD, "usd")
                .when(rate.isNull(), "no_rate")
                .otherwise("converted"),
                "local_currency": currency,
                "local_spend": spend,
                "currency": F.lit(USD),
                "spend": F.when(rate.isNull(), spend).otherwise(
                    divide_money(spend, rate)
                ),
            }
        )
        .drop("rate")
    )


def convert_by_clock_hour(df: DataFrame, quotes: DataFrame) -> DataFrame:
    """Convert spend using the latest quote in each row's wall-clock hour, matching currency codes exactly.

    Rows with no quote or a zero rate keep their amount and currency. A null rate yields null spend.
    """
    latest_quote = F.max(F.struct("quoted_at", "rate"))
    rates = (
        quotes.filter(F.col("quote_currency") != USD)
        .select(
            "quote_currency",
            with_pushdown_barrier(clock_time("fx_hour_utc")).alias("quoted_at"),
            _cast_rate().alias("rate"),
        )
        .groupBy(
            F.col("quote_currency").alias("currency"),
            floor_hour("quoted_at").alias("rate_hour"),
        )
        .agg(latest_quote["rate"].alias("rate"), F.lit(True).alias("is_quoted"))
        .filter(~F.col("rate").eqNullSafe(0))
    )
    is_quoted = F.col("is_quoted")
    spend = F.col("spend")
    converted_columns = {
        "spend": F.when(is_quoted, divide_money(spend, F.col("rate"))).otherwise(spend),
        "currency": F.when(is_quoted, USD).otherwise(F.col("currency")),
    }
    return (
        _join_hourly_rate(df, rates).withColumns(converted_columns).select(*df.columns)
    )


def convert_at_latest_rate(unified: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return the non-USD rows with ``spend_usd`` at the latest positive rate as of their timestamp.

    The as-of join runs on distinct currency and timestamp pairs rather than on every row.
    """
    join_keys = ["currency", "timestamp_utc"]
    non_usd = unified.withColumn("currency", normalize_currency("currency")).filter(
        F.col("currency") != USD
    )
    rates = (
        prepare_rates(quotes)
        .filter(F.col("rate") > 0)
        .select("currency", "rate_time", "rate")
    )
    effective_rates = asof_join(
        non_usd.select(join_keys).dropna().distinct(),
        rates,
        ["currency"],
        "timestamp_utc",
        "rate_time",
    )
    return (
        join_lookup(non_usd, effective_rates, join_keys, "left")
        .select(
            "ad_id",
            "platform",
            "timestamp_utc",
            "currency",
            "spend",
            "rate_time",
            "rate",
        )
        .withColumn("spend_usd", divide_money(F.col("spend"), F.col("rate")))
    )


def _cast_rate() -> Column:
    return F.col("rate").try_cast(RATE_TYPE)


def _join_hourly_rate(df: DataFrame, rates: DataFrame) -> DataFrame:
    keyed = df.withColumn("rate_hour", floor_hour("timestamp_utc"))
    return keyed.join(
        broadcast_if_files_small(rates), ["currency", "rate_hour"], "left"
    ).drop("rate_hour")
