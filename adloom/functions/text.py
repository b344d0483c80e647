"""Expressions for trimming, normalizing and mapping strings."""

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# The code points with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_ASCII_WHITE_SPACE = "".join(filter(str.isascii, WHITE_SPACE))
# Regex matching zero or more Unicode whitespace characters.
PADDING = r"\p{IsWhite_Space}*+"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, passing an existing Column through."""
    return F.col(value) if isinstance(value, str) else value


def trim(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's built-in ``trim`` strips only spaces."""
    # Trim cost scales with the size of the character set, and most strings need only the ASCII subset.
    is_ascii = F.length(text) == F.octet_length(text)
    return F.btrim(text, F.when(is_ascii, _ASCII_WHITE_SPACE).otherwise(WHITE_SPACE))


def normalize_code(text: Column | str) -> Column:
    """Trim and uppercase a currency or status code for comparison."""
    return F.upper(trim(text))


def lookup_value(text: Column | str, mapping: Mapping[str, str | None]) -> Column:
    """Look up ``text`` in a small mapping, returning null if the key is missing."""
    return F.try_element_at(
        F.from_json(F.lit(json.dumps(dict(mapping))), "map<string,string>"), text
    )


def replace_aliases(text: Column | str, aliases: Mapping[str, str]) -> Column:
    """Replace aliases with their canonical values, leaving other values unchanged."""
    return F.coalesce(lookup_value(text, aliases), text)


def quoted(column_name: str) -> str:
    """Quote a column name so that dots, spaces and backticks are treated literally."""
    return "`" + column_name.replace("`", "``") + "`"
