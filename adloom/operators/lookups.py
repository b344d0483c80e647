"""Join a DataFrame with potentially skewed keys to a lookup table with one row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom.runtime import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    fits_broadcast,
    materialize,
)

ROWS_PER_SALT = 1_000_000


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Inner or left join ``df`` to ``lookup``, avoiding skew by broadcasting or salting.

    A small lookup is broadcast. Otherwise an extra scan of ``df`` counts the rows per key, each hot
    key is salted into buckets of about ``rows_per_salt`` rows, and its lookup row is replicated for
    every salt value.
    """
    join_keys = list(join_keys)
    lookup = materialize(lookup)
    if fits_broadcast(lookup, max_broadcast_rows):
        return df.join(F.broadcast(lookup), join_keys, how)

    salt_counts = df.groupBy(join_keys).agg(
        F.ceil(F.count("*") / rows_per_salt).alias("_salts")
    )
    hot_keys = broadcast_if_small(salt_counts.filter(F.col("_salts") > 1))
    num_salts = F.coalesce("_salts", F.lit(1))
    # Hashing the partition ID spreads exact duplicates too. Unlike a random salt, it is stable across retries.
    row_salt = F.pmod(F.xxhash64(F.spark_partition_id(), *df.columns), num_salts)
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    salted = (
        df.join(hot_keys, join_keys, "left")
        .withColumn("_salt", row_salt)
        .drop("_salts")
    )
    replicated_lookup = (
        lookup.join(hot_keys, join_keys, "left")
        .withColumn("_salt", all_salts)
        .drop("_salts")
    )
    return salted.join(replicated_lookup, [*join_keys, "_salt"], how).drop("_salt")
