"""Strict integer parsing: digits with an optional sign and nothing else.

``try_cast`` alone trims blanks and accepts ' 5', which the log formats
treat as malformed, so the text is checked with an anchored pattern first.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# An optional sign followed by decimal digits, anchored at both ends (\z so a
# trailing newline is not accepted).
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def strict_long(text: Column) -> Column:
    """bigint from text, or null unless it is a plain decimal that fits 64 bits."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def strict_int(text: Column) -> Column:
    """int from text, or null unless it is a plain decimal that fits 32 bits."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


# What lies between two number literals of a JSON text, strings included, and the next number.
_TO_NEXT_NUMBER = (r'\G([^"0-9-]*+(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"[^"0-9-]*+)*+)'
                   r'(-?[0-9]++(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)')


def quote_numbers(json_text: Column) -> Column:
    """JSON text with each number literal as a string, so that ``12.50`` is read as written."""
    return F.regexp_replace(json_text, _TO_NEXT_NUMBER, '$1"$2"')


def json_integer(value: Column, kind: str = "bigint") -> Column:
    """Integer from a variant JSON value: a JSON integer or a string of digits.

    Floats, booleans, objects and strings with other characters give null.
    """
    text = F.try_variant_get(value, "$", "string")
    # A number such as 5.0 has a decimal type, although its text is "5".
    whole = F.schema_of_variant(value).isin("BIGINT", "STRING")
    return F.when(whole & text.rlike(INTEGER_PATTERN), text.try_cast(kind))
