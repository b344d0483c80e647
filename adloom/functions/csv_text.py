"""Expressions for parsing CSV text stored in a column.

Spark's CSV reader aligns all files in a read by column position and cannot isolate a failure to one
file. Uploads need per-file column mapping and error handling, so they are parsed with these expressions.

Fields are comma-delimited and records end in LF or CRLF. A field that starts with a double quote may
contain commas, line breaks and doubled quotes. Backslash is not an escape character.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from adloom.functions.numbers import is_number, parse_integer

ValuePredicate = Callable[[Column], Column]

# Null markers written by spreadsheets and DataFrame libraries.
MISSING_VALUES = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# All quantifiers are possessive, so matching takes linear time and long fields cannot overflow the stack.
_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_UNQUOTED = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD = rf'(?:"{_INSIDE_QUOTES}"|(?!")){_UNQUOTED}'
_OPEN_ENDED_FIELD = rf'(?:"{_INSIDE_QUOTES}"?+)?+{_UNQUOTED}'
_NEXT_RECORD = (
    rf"\G(?:\A\x{{FEFF}})?+({_OPEN_ENDED_FIELD}(?:,{_OPEN_ENDED_FIELD})*+)(?:\r?\n|\z)"
)


def split_records(content: Column | str) -> Column:
    """Split CSV content into records, dropping a leading byte order mark and empty lines."""
    return F.array_remove(F.regexp_extract_all(content, F.lit(_NEXT_RECORD), 1), "")


def has_unclosed_quote(record: Column) -> Column:
    """Return whether the record contains an unterminated quoted field."""
    return ~record.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z")


def split_fields(record: Column) -> Column:
    """Split a record into fields and unquote them."""
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(rf"\G,({_FIELD})"), 1
    )
    return F.when(record.contains('"'), F.transform(fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def _unquote(field: Column) -> Column:
    pattern = rf'\A"({_INSIDE_QUOTES})"'
    unescaped = F.replace(F.regexp_extract(field, pattern, 1), F.lit('""'), F.lit('"'))
    return F.when(
        field.startswith('"'), F.concat(unescaped, F.regexp_replace(field, pattern, ""))
    ).otherwise(field)


def null_if_missing(value: Column) -> Column:
    """Replace missing-value markers with null."""
    return F.when(~value.isin(*MISSING_VALUES), value)


def infer_type(
    value_count: Column, all_values_match: Callable[[ValuePredicate], Column]
) -> Column:
    """Infer a column's type, trying ``empty``, ``bigint``, ``double``, ``boolean`` and ``string`` in order."""
    return (
        F.when(value_count == 0, "empty")
        .when(
            all_values_match(lambda value: parse_integer(value).isNotNull()), "bigint"
        )
        .when(all_values_match(is_number), "double")
        .when(
            all_values_match(lambda value: F.lower(value).isin("true", "false")),
            "boolean",
        )
        .otherwise("string")
    )


def common_type(inferred_type: Column | str) -> Column:
    """Aggregate the :func:`infer_type` results for subsets of a column into their narrowest common type."""
    distinct_types = F.sort_array(F.array_remove(F.collect_set(inferred_type), "empty"))
    return (
        F.when(
            F.size(distinct_types) <= 1,
            F.coalesce(F.get(distinct_types, 0), F.lit("empty")),
        )
        .when(distinct_types == F.lit(["bigint", "double"]), "double")
        .otherwise("string")
    )
