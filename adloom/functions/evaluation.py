"""Helpers that prevent repeated evaluation of an expression."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap an expensive expression in a generator to block predicate pushdown from downstream filters.

    Spark pushes a filter below a plain projection by inlining the projected expression, which would
    evaluate it several times per row. A filter cannot be pushed below the generator that produces its column.
    """
    return F.explode(F.array(value))
