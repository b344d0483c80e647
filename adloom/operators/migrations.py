"""Additive schema changes on catalog tables."""

from pyspark.sql import SparkSession

from adloom.functions.text import quoted


def add_column(
    spark: SparkSession, table: str, column: str, data_type: str, default_sql: str
) -> bool:
    """Add a column if it does not already exist, and return whether it was added.

    This is a metadata-only change: files written without the column return the default on read,
    while nulls written later stay null.
    """
    if column.lower() in (name.lower() for name in spark.table(table).columns):
        return False
    definition = f"{quoted(column)} {data_type} DEFAULT {default_sql}"
    spark.sql(
        f"ALTER TABLE IDENTIFIER(:table) ADD COLUMNS ({definition})",
        args={"table": table},
    )
    return True
