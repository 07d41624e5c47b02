"""Tokenising text lines on single spaces."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def space_tokens(line: Column) -> Column:
    """Words of a line split on every single space (U+0020).

    Trailing spaces are removed first, so trailing empty tokens vanish while
    leading and inner empty tokens stay as ''.  An empty line gives one ''
    token and a non-empty line of only spaces gives no token.  Tabs and any
    other characters are part of words.
    """
    trimmed = F.rtrim(line)
    return F.when((F.length(line) > 0) & (F.length(trimmed) == 0),
                  F.array().cast("array<string>")).otherwise(F.split(trimmed, " "))
