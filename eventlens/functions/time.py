"""Time conversions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

MS_PER_DAY = 86_400_000


def epoch_ms_to_ts(ms: Column) -> Column:
    """Timestamp from epoch milliseconds."""
    return F.timestamp_millis(ms)


def utc_day_of_ms(ms: Column) -> Column:
    """UTC calendar date of an epoch-millisecond instant."""
    return F.date_from_unix_date(F.floor(ms / MS_PER_DAY).cast("int"))


def day_end_ms(day: Column) -> Column:
    """Epoch milliseconds of the UTC midnight that ends ``day``."""
    return (F.unix_date(day).cast("bigint") + 1) * MS_PER_DAY


def utc_text(ts: Column) -> Column:
    """A timestamp as UTC 'yyyy-MM-dd HH:mm:ss' text, whatever the session time zone.

    Built from epoch seconds (days since 1970 for the date, the remainder
    for the clock) so no time-zone rule is involved.
    """
    seconds = F.unix_seconds(ts)
    day = F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))
    of_day = F.pmod(seconds, F.lit(86400))
    return F.format_string("%s %02d:%02d:%02d", day.cast("string"),
                           F.floor(of_day / 3600).cast("int"),
                           F.floor(F.pmod(of_day, F.lit(3600)) / 60).cast("int"),
                           F.pmod(of_day, F.lit(60)).cast("int"))
