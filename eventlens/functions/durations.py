"""Parse human duration strings such as '1 hour' or '500 milliseconds'."""

from __future__ import annotations

import re

_UNIT_US = {
    "microsecond": 1, "us": 1, "u": 1,
    "millisecond": 1_000, "ms": 1_000,
    "second": 1_000_000, "s": 1_000_000, "sec": 1_000_000,
    "minute": 60_000_000, "min": 60_000_000, "m": 60_000_000,
    "hour": 3_600_000_000, "h": 3_600_000_000,
    "day": 86_400_000_000, "d": 86_400_000_000,
    "week": 604_800_000_000,
}

_PART = re.compile(r"(\d+)\s*([a-z]+)")


def duration_us(text: str | int) -> int:
    """Microseconds in a duration such as '10 minutes' or '1 hour 30 minutes'.

    An int is taken as microseconds already.
    """
    if isinstance(text, int):
        return text
    total = 0
    parts = _PART.findall(text.strip().lower())
    if not parts:
        raise ValueError(f"not a duration: {text!r}")
    for amount, unit in parts:
        key = unit[:-1] if unit.endswith("s") and unit[:-1] in _UNIT_US else unit
        if key not in _UNIT_US:
            raise ValueError(f"unknown time unit {unit!r} in {text!r}")
        total += int(amount) * _UNIT_US[key]
    return total
