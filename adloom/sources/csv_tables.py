"""Read and write CSV tables with headers using Spark's built-in CSV data source."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adloom.functions.csv_text import infer_type, null_if_missing
from adloom.functions.text import quoted, trim

# Unlike Spark's default dialect, escape quotes by doubling them and preserve surrounding whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite the directory at ``path`` with one CSV file per task, each with a header."""
    # Cast timestamps to strings so fractional seconds are written only when nonzero.
    timestamp_casts = {
        name: df[quoted(name)].cast("string")
        for name, dtype in df.dtypes
        if dtype == "timestamp_ntz"
    }
    df.withColumns(timestamp_casts).write.options(**_CSV_OPTIONS).csv(
        path, mode="overwrite"
    )


def read_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read a CSV file, or a directory of files with the same header, as strings with missing values as null.

    Pass ``multi_line=False`` if no value contains a newline, so that Spark can split large files.
    """
    df = spark.read.options(
        **_CSV_OPTIONS, multiLine=multi_line, enforceSchema=False
    ).csv(path)
    return df.select(
        [null_if_missing(df[quoted(name)]).alias(name) for name in df.columns]
    )


def with_inferred_types(df: DataFrame, keep_text: Collection[str] = ()) -> DataFrame:
    """Cast each string column to the type inferred from all its values. Inference requires one full scan.

    List ID columns in ``keep_text`` to preserve their leading zeros.
    """

    def infer_column_type(column: Column) -> Column:
        return infer_type(
            F.count(column),
            lambda predicate: F.bool_and(column.isNull() | predicate(column)),
        )

    dtypes = (
        df.agg(
            *(infer_column_type(df[quoted(name)]).alias(name) for name in df.columns)
        )
        .first()
        .asDict()
    )
    casts = {
        name: dtype
        for name, dtype in dtypes.items()
        if dtype not in ("empty", "string") and name not in keep_text
    }
    return cast_columns(df, casts)


def cast_columns(df: DataFrame, dtypes: Mapping[str, str]) -> DataFrame:
    """Trim and cast string columns to known compatible types. Columns that remain strings are not trimmed."""
    return df.withColumns(
        {
            name: trim(quoted(name)).cast(dtype)
            for name, dtype in dtypes.items()
            if dtype != "string"
        }
    )
