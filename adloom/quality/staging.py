"""Data quality audits for unified rows before they are loaded."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adloom.functions.labels import ALLOWED_DEVICES
from adloom.schemas import COUNT_COLUMNS

# Rule name -> (column, maximum length), matching the column widths in the relational copy of the star schema.
LENGTH_RULES = {
    "ad_id_length": ("ad_id", 255),
    "currency_length": ("currency", 10),
    "platform_length": ("platform", 50),
    "status_length": ("pipeline_status", 50),
    "lifecycle_length": ("ad_lifecycle_status", 50),
    "device_length": ("device_type", 50),
}


def count_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Evaluate each rule's violation count expression in a single aggregation and return one row per rule."""
    counts_df = df.agg(
        F.count("*").alias("checked"),
        *(count.alias(rule) for rule, count in rules.items())
    )
    return counts_df.unpivot("checked", None, "rule", "violations").select(
        "rule", "violations", "checked"
    )


def count_duplicates(column: str) -> Column:
    """Return an aggregate expression that counts duplicate non-null values, excluding first occurrences."""
    return F.count(column) - F.count_distinct(column)


def count_constraint_violations(
    unified_df: DataFrame, dim_time: DataFrame
) -> DataFrame:
    """Count violations of the star schema's unique, not-null, foreign key, length and range constraints."""
    known_times_df = dim_time.select(
        "timestamp_utc", F.lit(True).alias("is_known")
    ).distinct()
    row_rules = {
        "ad_id_null": F.isnull("ad_id"),
        "timestamp_null": F.isnull("timestamp_utc"),
        **{
            rule: F.length(column) > max_length
            for rule, (column, max_length) in LENGTH_RULES.items()
        },
        "count_range": (F.least(*COUNT_COLUMNS) < -(2**31))
        | (F.greatest(*COUNT_COLUMNS) >= 2**31),
        "time_reference": F.isnotnull("timestamp_utc") & F.isnull("is_known"),
    }
    row_violations_df = count_violations(
        unified_df.join(known_times_df, "timestamp_utc", "left"),
        {rule: F.count_if(is_violated) for rule, is_violated in row_rules.items()},
    )
    unique_rules = {
        "time_id_unique": count_duplicates("time_id"),
        "timestamp_unique": count_duplicates("timestamp_utc"),
    }
    return row_violations_df.unionByName(count_violations(dim_time, unique_rules))


def check_device_domain(unified_df: DataFrame) -> DataFrame:
    """Count rows and platforms for each non-null device type and flag whether it is allowed."""
    return (
        unified_df.filter(F.isnotnull("device_type"))
        .groupBy(
            "device_type",
            F.col("device_type").isin(*ALLOWED_DEVICES).alias("is_expected"),
        )
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("platform").alias("platforms"),
        )
    )


def stratified_sample(df: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Uniformly sample up to ``sample_size`` rows per platform and status, independent of input order.

    Each row gets an exponentially distributed priority from a hash of its values, and the lowest are selected.
    Duplicate rows need independent draws. The smallest of n draws can be generated directly as cumulative sums
    of exponential spacings, so even a heavily duplicated row yields at most ``sample_size`` candidates.
    """
    strata_cols = ("platform", "pipeline_status")
    columns = (*strata_cols, "ad_id", "timestamp_utc", "impressions", "spend")
    occurrences, one = F.col("count"), F.lit(1)

    def compute_spacing(rank: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64("row_hash", rank), 12) + 0.5) / 2**52
        return -F.log(uniform) / (occurrences - rank + 1)

    def compute_priority(rank: Column) -> Column:
        return F.aggregate(
            F.sequence(one, rank), F.lit(0.0), lambda acc, i: acc + compute_spacing(i)
        )

    # xxhash64 skips nulls, so include each column's null indicator in the hash.
    row_hash = F.xxhash64(F.lit(seed), *columns, *map(F.isnull, columns))
    priority_window = Window.partitionBy(*strata_cols).orderBy(
        compute_priority(F.col("copy")), *columns
    )
    sample_df = (
        df.groupBy(*columns)
        .count()
        .withColumn("row_hash", row_hash)
        .withColumn(
            "copy", F.explode(F.sequence(one, F.least(occurrences, F.lit(sample_size))))
        )
        .withColumn("rank", F.row_number().over(priority_window))
        .filter(F.col("rank") <= sample_size)
    )
    # Use a struct as the join key because struct fields are compared with null-safe equality.
    strata_df = (
        df.groupBy(*strata_cols)
        .count()
        .select(F.struct(*strata_cols), "count")
        .toDF("stratum", "stratum_rows")
    )
    join_cond = F.struct(*strata_cols) == F.col("stratum")
    weight = F.col("stratum_rows") / F.least("stratum_rows", F.lit(sample_size))
    return sample_df.join(strata_df, join_cond).select(
        *strata_cols, "stratum_rows", weight.alias("weight"), *columns[2:]
    )
