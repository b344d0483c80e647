"""Small constant DataFrames that Spark plans as local relations, without starting Python workers."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def create_literal_df(spark: SparkSession, **columns: Sequence) -> DataFrame:
    """Create a DataFrame from equal-length sequences, one per column."""
    return spark.createDataFrame(
        pa.table({name: list(values) for name, values in columns.items()})
    )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from joins and unions."""
    return (
        spark.range(0)
        .select(F.lit(None).cast(f"struct<{schema}>").alias("row"))
        .select("row.*")
        .limit(0)
    )
