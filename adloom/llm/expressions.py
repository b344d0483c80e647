"""Column expressions shared by several operators."""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(r"\S+"), 0)


def index_range(count: Column) -> Column:
    """Return the integers in ``[0, count)``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions inside a lambda, so an array indexed by a lambda
    would otherwise be rebuilt for every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def large_literal(items: Iterable, data_type: str) -> Column:
    """Build an array literal of nested constants, sending them to the JVM in one call.

    The literal is stored in Spark's binary row format. An object tree would be printed in full in every
    query plan string and serialized object by object for every stage.
    """
    spark = SparkSession.active()
    encoder = json.JSONEncoder(ensure_ascii=False, separators=(",", ":"))
    parsed = F.from_json(F.lit(f"[{','.join(map(encoder.encode, items))}]"), data_type)
    jdf = spark.sql("VALUES (0)").select(parsed.alias("items"))._jdf
    array_data = jdf.queryExecution().executedPlan().executeCollect()[0].getArray(0)
    jvm_sql = spark._jvm.org.apache.spark.sql
    literal = jvm_sql.catalyst.expressions.Literal(
        array_data, jdf.schema().head().dataType()
    )
    return Column(jvm_sql.classic.ExpressionUtils.column(literal))
