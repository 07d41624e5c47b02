"""Web access log: ``ip - - dd/MM/yyyy:HH:mm:ss zone METHOD url ...``."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from eventlens.sources.files import accepted

ACCESS_COLUMNS = ["log_offset", "url", "ts"]

# dd/MM/yyyy:HH:mm:ss, two digits per field and a four-digit year.
CLOCK_PATTERN = r"^(\d{2})/(\d{2})/(\d{4}):(\d{2}):(\d{2}):(\d{2})\z"


def parse_access_lines(lines: DataFrame) -> DataFrame:
    """Parse every access line into ``url`` and UTC ``ts``, flagging malformed ones.

    Fields are separated by single spaces and trailing empty fields do not
    count, so a line needs seven fields after its trailing spaces.  Field 3
    is the clock, read as UTC whatever zone field 4 names; a day past the
    month's end is moved back to the month's last day.
    """
    split = lines.select("log_offset", "line", F.rtrim(F.col("line")).alias("_trimmed")).select(
        "log_offset", "line", "_trimmed", F.split(F.col("_trimmed"), " ").alias("_fields"))
    fields = F.col("_fields")
    n_fields = F.when(F.length(F.col("_trimmed")) == 0, F.lit(0)).otherwise(F.size(fields))
    clock = F.get(fields, 3)
    part = [F.regexp_extract(clock, CLOCK_PATTERN, i).try_cast("int") for i in range(1, 7)]
    day, month, year, hour, minute, second = part
    shaped = clock.rlike(CLOCK_PATTERN)
    in_range = (shaped & month.between(1, 12) & day.between(1, 31) & (year >= 1)
                & hour.between(0, 23) & minute.between(0, 59) & second.between(0, 59))
    safe_year = F.when(in_range, year).otherwise(F.lit(2000))
    safe_month = F.when(in_range, month).otherwise(F.lit(1))
    month_days = F.dayofmonth(F.last_day(F.make_date(safe_year, safe_month, F.lit(1))))
    ts = F.try_make_timestamp(year, month, F.least(day, month_days), hour, minute,
                              second.cast("decimal(16,6)"), F.lit("UTC"))
    error = (F.when(n_fields < 7, F.lit("fewer than seven fields"))
             .when(~in_range, F.lit("bad time")))
    return split.select(
        "log_offset", "line",
        F.when(error.isNull(), F.get(fields, 6)).alias("url"),
        F.when(error.isNull() & in_range, ts).alias("ts"),
        error.alias("error"))


def ingest_access_log(lines: DataFrame, on_error: str = "quarantine") -> DataFrame:
    """URL hits of the well-formed access lines (repeated lines kept)."""
    return accepted(parse_access_lines(lines), ACCESS_COLUMNS, on_error)
