"""USD spend reports per ad: rankings, trends, outliers and budgets."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adloom.functions.numbers import sum_money, safe_divide, total
from adloom.functions.times import month_start, week_start
from adloom.operators.scans import (
    RANGE_BLOCK,
    with_range_block,
    with_preceding_aggregates,
)
from adloom.reports.facts import (
    aggregate_daily_spend,
    filter_usd_spend,
    aggregate_spend_per_ad,
    filter_timestamped,
)
from adloom.runtime import broadcast_if_small, materialize
from adloom.schemas import AD_KEY, MONEY_TOTAL_TYPE


def top_ads_by_month(unified_ads: DataFrame, top_k: int = 10) -> DataFrame:
    """Return the top ads by spend per platform and month, with their spend share and previous month's rank.

    Only the top ads are ranked, using a top-k limit that each task applies locally first. Their previous
    rank is computed by counting the ads at or above them, which avoids a full sort of any month.
    """
    monthly_spend = materialize(
        aggregate_spend_per_ad(
            unified_ads, month_start("timestamp_utc").alias("month")
        ).drop("facts")
    )
    rank_window = Window.partitionBy("platform", "month").orderBy(
        F.desc("spend"), "ad_id"
    )
    top_ads = monthly_spend.withColumn(
        "position", F.row_number().over(rank_window)
    ).filter(F.col("position") <= top_k)

    previous_month_keys = top_ads.select(
        *AD_KEY, F.add_months("month", -1).alias("month")
    )
    rank_targets = monthly_spend.join(
        previous_month_keys, [*AD_KEY, "month"], "left_semi"
    ).toDF("platform", "mark_id", "month", "mark_spend")
    spend = F.col("spend")
    target_spend = F.col("mark_spend")
    ranks_at_or_above = (spend > target_spend) | (
        (spend == target_spend) & (F.col("ad_id") <= F.col("mark_id"))
    )
    previous_ranks = (
        monthly_spend.join(broadcast_if_small(rank_targets), ["platform", "month"])
        .groupBy(
            "platform",
            F.col("mark_id").alias("ad_id"),
            F.add_months("month", 1).alias("month"),
        )
        .agg(F.count_if(ranks_at_or_above).cast("int").alias("previous_position"))
    )
    month_totals = monthly_spend.groupBy("platform", "month").agg(
        F.sum("spend").alias("month_spend")
    )
    return (
        top_ads.join(month_totals, ["platform", "month"])
        .join(previous_ranks, [*AD_KEY, "month"], "left")
        .withColumn("share", safe_divide("spend", "month_spend"))
        .select(
            "platform",
            "month",
            "position",
            "ad_id",
            "spend",
            "share",
            "previous_position",
        )
    )


def compute_rolling_spend(unified_ads: DataFrame) -> DataFrame:
    """Compute rolling seven-day and cumulative spend for every day from each ad's first to its last."""
    ad_window = Window.partitionBy(*AD_KEY).orderBy("day")
    rolling_window = ad_window.rowsBetween(-6, Window.currentRow)
    cumulative_window = ad_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    fill_end_date = F.coalesce(F.date_sub(F.lead("day").over(ad_window), 1), "day")
    is_reported = F.col("days_silent") == 0
    return (
        aggregate_daily_spend(unified_ads)
        .withColumn("until", fill_end_date)
        .select(
            *AD_KEY,
            F.posexplode(F.sequence("day", "until")).alias("days_silent", "day"),
            "facts",
            "spend",
        )
        .withColumns(
            {
                name: F.when(is_reported, F.col(name)).otherwise(0)
                for name in ("facts", "spend")
            }
        )
        .select(
            *AD_KEY,
            "day",
            "facts",
            "spend",
            F.sum("spend")
            .over(rolling_window)
            .try_cast(MONEY_TOTAL_TYPE)
            .alias("spend_7d"),
            F.sum("spend")
            .over(cumulative_window)
            .try_cast(MONEY_TOTAL_TYPE)
            .alias("spend_to_date"),
            F.count_if(is_reported)
            .over(rolling_window)
            .cast("int")
            .alias("active_days_7d"),
        )
    )


def compute_weekly_change(unified_ads: DataFrame) -> DataFrame:
    """Break down each platform's week-over-week spend change by ads that started, stopped or continued."""
    current_spend = F.col("now")
    previous_spend = F.col("then")
    # Emit each weekly row twice: once for its own week and once as the next week's baseline.
    day_offsets = F.explode(F.array(F.lit(0), F.lit(7)))
    week_over_week = (
        aggregate_spend_per_ad(unified_ads, week_start("timestamp_utc").alias("week"))
        .withColumn("days_later", day_offsets)
        .groupBy(*AD_KEY, F.date_add("week", "days_later").alias("week_start"))
        .agg(
            F.sum(F.when(F.col("days_later") == 0, F.col("spend"))).alias("now"),
            F.sum(F.when(F.col("days_later") == 7, F.col("spend"))).alias("then"),
        )
    )
    return (
        week_over_week.groupBy("platform", "week_start")
        .agg(
            F.count(current_spend).alias("present_ads"),
            sum_money(current_spend).alias("spend"),
            sum_money(previous_spend).alias("previous_spend"),
            F.count_if(previous_spend.isNull()).alias("started_ads"),
            sum_money(F.when(previous_spend.isNull(), current_spend)).alias(
                "started_spend"
            ),
            F.count_if(current_spend.isNull()).alias("stopped_ads"),
            sum_money(F.when(current_spend.isNull(), previous_spend)).alias(
                "stopped_spend"
            ),
            sum_money(current_spend - previous_spend).alias("continued_change"),
        )
        .filter(F.col("present_ads") > 0)
        .drop("present_ads")
    )


def detect_anomalies(
    unified_ads: DataFrame, min_days: int = 7, threshold: int = 5
) -> DataFrame:
    """Return days whose spend is more than ``threshold`` median absolute deviations (MAD) from the ad's median.

    Medians use a decimal type with two extra digits of scale, so the comparison is exact.
    """

    def with_median(df: DataFrame, value: Column, output_col: str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*AD_KEY).orderBy(value))
        ranked = df.withColumn("in_middle", F.abs(rank * 2 - F.col("days") - 1) <= 1)
        median = F.avg(F.when(F.col("in_middle"), value)).over(
            Window.partitionBy(*AD_KEY)
        )
        return ranked.withColumn(output_col, median.cast("decimal(31,8)"))

    residual = F.col("spend") - F.col("median_spend")
    mad = F.col("deviation")
    daily_spend = aggregate_daily_spend(unified_ads).withColumn(
        "days", F.count("*").over(Window.partitionBy(*AD_KEY))
    )
    spend_with_median = with_median(
        daily_spend.filter(F.col("days") >= min_days), F.col("spend"), "median_spend"
    )
    return (
        with_median(spend_with_median, F.abs(residual), "deviation")
        .filter((mad > 0) & (F.abs(residual) > mad * threshold))
        .select(
            *AD_KEY,
            "day",
            "spend",
            F.col("median_spend").cast("double"),
            mad.cast("double"),
            safe_divide(residual, mad).alias("score"),
        )
    )


def compute_concentration(unified_ads: DataFrame) -> DataFrame:
    """Rank ads with positive spend and assign ABC tiers with cutoffs at 80% and 95% of cumulative spend."""
    order_by = [F.desc("spend"), *AD_KEY]
    ads = with_range_block(
        aggregate_spend_per_ad(unified_ads).drop("facts").filter(F.col("spend") > 0),
        *order_by,
    )
    preceding_aggs = {
        "ads_ahead": (F.sum, F.lit(1)),
        "spend_ahead": (F.sum, F.col("spend")),
    }
    preceding_spend = F.coalesce("spend_ahead", F.lit(0)).cast(MONEY_TOTAL_TYPE)
    running_spend = preceding_spend + F.col("spend")
    total_spend = F.col("overall")
    tier = (
        F.when(preceding_spend * 100 < total_spend * 80, "A")
        .when(preceding_spend * 100 < total_spend * 95, "B")
        .otherwise("C")
    )
    return (
        with_preceding_aggregates(ads, [], F.col(RANGE_BLOCK), order_by, preceding_aggs)
        .withColumn("overall", ads.agg(sum_money("spend")).scalar())
        .select(
            *AD_KEY,
            (F.coalesce("ads_ahead", F.lit(0)) + 1).alias("position"),
            "spend",
            running_spend.cast(MONEY_TOTAL_TYPE).alias("running_spend"),
            safe_divide(running_spend, total_spend).alias("running_share"),
            tier.alias("tier"),
        )
    )


def reallocate_budgets(unified_ads: DataFrame, max_growth: int = 2) -> DataFrame:
    """Reallocate each platform's spend in proportion to clicks, capping each ad at ``max_growth`` times its spend.

    Ads reach their cap in ascending order of cost per click. For each ad, assume all preceding ads
    are capped and compute the price per click that exhausts the budget. An incorrect assumption
    underestimates the price, so the correct price is the maximum, found in a single ordered scan.
    """
    order_by = ["cost_per_click", "ad_id"]
    eligible_ads = (
        filter_timestamped(filter_usd_spend(unified_ads))
        .filter(F.isnotnull("clicks"))
        .groupBy(*AD_KEY)
        .agg(F.sum("spend").alias("spend"), total("clicks").alias("clicks"))
        .filter((F.col("spend") > 0) & (F.col("clicks") > 0))
        .withColumn("cost_per_click", safe_divide("spend", "clicks"))
    )
    ads = with_range_block(eligible_ads, "platform", *order_by)
    clicks = F.col("clicks").cast("decimal(19,0)")
    platform_totals = ads.groupBy("platform").agg(
        F.sum("spend").alias("budget"), F.sum(clicks).alias("all_clicks")
    )
    preceding_aggs = {
        "capped_spend": (F.sum, F.col("spend")),
        "capped_clicks": (F.sum, clicks),
    }
    remaining_budget = (
        F.col("budget") - F.coalesce("capped_spend", F.lit(0)) * max_growth
    )
    candidate_price = safe_divide(
        remaining_budget, F.col("all_clicks") - F.coalesce("capped_clicks", F.lit(0))
    )
    platform_prices = (
        with_preceding_aggregates(
            ads, ["platform"], F.col(RANGE_BLOCK), order_by, preceding_aggs
        )
        .join(broadcast_if_small(platform_totals), "platform")
        .groupBy("platform")
        .agg(F.max(candidate_price).alias("price"))
    )
    new_budget = F.least(
        (F.col("spend") * max_growth).cast("double"), F.col("price") * F.col("clicks")
    )
    ads_with_price = ads.join(broadcast_if_small(platform_prices), "platform")
    return ads_with_price.select(
        *AD_KEY, "spend", "clicks", new_budget.alias("new_budget")
    )
