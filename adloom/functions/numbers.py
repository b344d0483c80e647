"""Expressions for parsing, rounding and summing metrics.

Monetary amounts stay decimal throughout and round half away from zero. A value that overflows its
type becomes null instead of failing the job.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from adloom.functions.labels import USD
from adloom.functions.text import PADDING, as_column, trim
from adloom.schemas import MONEY_TYPE, MONEY_TOTAL_TYPE

_MANTISSA = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_NUMBER = rf"^{PADDING}{_MANTISSA}(?:[eE][+-]?\d++)?{PADDING}\z"
_SMALL_EXPONENT_NUMBER = rf"^{PADDING}{_MANTISSA}(?:[eE][+-]?[01]?\d)?{PADDING}\z"
_INTEGER = rf"^{PADDING}[+-]?\d++{PADDING}\z"
_EXACT_DECIMAL_TYPE = "decimal(38,18)"


def is_number(text: Column | str) -> Column:
    """Return whether the trimmed text is a decimal number with an optional sign, fraction and exponent."""
    return as_column(text).rlike(_NUMBER)


def parse_number(text: Column | str) -> Column:
    """Parse a numeric string as a decimal, returning null on failure."""
    trimmed = trim(text)
    exact = F.when(
        as_column(text).rlike(_SMALL_EXPONENT_NUMBER),
        trimmed.try_cast(_EXACT_DECIMAL_TYPE),
    )
    # Casting a value like 1e-9999999 directly takes seconds, so extreme exponents are cast via double.
    return exact.when(
        is_number(text), trimmed.try_cast("double").try_cast(_EXACT_DECIMAL_TYPE)
    )


def parse_integer(text: Column | str) -> Column:
    """Parse trimmed, optionally signed digits as a bigint, returning null for other text or on overflow."""
    return F.when(as_column(text).rlike(_INTEGER), trim(text).try_cast("bigint"))


def cut_count(number: Column) -> Column:
    """Truncate toward zero: 12.7 becomes 12."""
    return number.try_cast("bigint")


def round_count(number: Column) -> Column:
    """Round half to even: 12.5 becomes 12 and 12.7 becomes 13."""
    return F.bround(number).try_cast("bigint")


def to_money(number: Column) -> Column:
    """Cast to ``MONEY_TYPE``, rounding to six decimal places."""
    return number.try_cast(MONEY_TYPE)


def micros_to_money(micros: Column) -> Column:
    """Convert micros to currency units, rounding fractional micros."""
    return to_money(micros.try_cast("decimal(18,0)") * F.expr("0.000001"))


def divide_money(amount: Column, rate: Column) -> Column:
    """Return ``amount / rate``, or null if the rate is zero."""
    # At this precision the quotient has a scale of exactly six, which avoids double rounding.
    return to_money(F.try_divide(amount.cast("decimal(38,6)"), rate))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if the denominator is zero."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def total(value: Column | str) -> Column:
    """Sum a column, treating nulls as 0 so that an all-null group sums to 0."""
    return F.try_sum(F.coalesce(value, F.lit(0)))


def sum_money(amount: Column | str) -> Column:
    """Sum monetary amounts with :func:`total` and cast the result to ``MONEY_TOTAL_TYPE``."""
    return total(amount).try_cast(MONEY_TOTAL_TYPE)


def sum_columns(*names: str) -> list[Column]:
    """Return a :func:`total` aggregate for each column, aliased to the column's name."""
    return [total(name).alias(name) for name in names]


def usd_spend() -> Column:
    """Return a unified row's spend if its currency is exactly ``USD``, otherwise null."""
    return F.when(F.col("currency") == USD, F.col("spend"))
