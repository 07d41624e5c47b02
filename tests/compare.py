"""Collect DataFrames into comparable Python values."""

from __future__ import annotations

import json
from collections import Counter

from pyspark.sql import DataFrame, functions as F, types as T


def plain(df: DataFrame) -> list[tuple]:
    """Rows as tuples: timestamps as epoch microseconds, maps as sorted item tuples."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.TimestampType):
            c = F.unix_micros(c)
        cols.append(c.alias(field.name))
    out = []
    for row in df.select(*cols).collect():
        out.append(tuple(freeze(v) for v in row))
    return out


def freeze(v):
    if isinstance(v, dict):
        return tuple(sorted((k, freeze(x)) for k, x in v.items()))
    if isinstance(v, list):
        return tuple(freeze(x) for x in v)
    return v


def json_value(text):
    """Parsed JSON text made hashable (None stays None)."""
    if text is None:
        return None
    return json.dumps(json.loads(text), sort_keys=True)


def same_rows(actual, expected) -> None:
    a, e = Counter(actual), Counter(expected)
    missing, extra = e - a, a - e
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}")
