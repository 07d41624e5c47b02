"""Behaviour log: headerless CSV ``user_id,item_id,category_id,behavior,epoch_seconds``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventlens.functions.numbers import strict_int, strict_long
from eventlens.sources.files import accepted, read_numbered_lines, rejected

BEHAVIOR_COLUMNS = ["log_offset", "user_id", "item_id", "category_id", "behavior", "ts"]

# Behaviour kinds after lower-casing and the names they are stored under.
BEHAVIOR_KINDS = {"pv": "PV", "buy": "BUY", "cart": "CART", "fav": "FAV"}

# Latest instant a timestamp may hold: 9999-12-31 23:59:59 UTC, in seconds.
MAX_EPOCH_SECONDS = 253402300799


def parse_behavior_lines(lines: DataFrame) -> DataFrame:
    """Parse every line; malformed ones keep their text and get an ``error``.

    Fields 1-5 are read and later fields ignored.  Ids and seconds must be
    plain decimal integers fitting 64 bits (category 32 bits) and the
    seconds must lie in years 1970-9999.  The behaviour is matched after
    lower-casing, without trimming; unknown kinds become null, which is not
    an error.
    """
    split = lines.select("log_offset", "line", F.split(F.col("line"), ",").alias("_fields"))
    fields = F.col("_fields")
    f = [F.get(fields, i) for i in range(5)]
    user_id, item_id, category_id = strict_long(f[0]), strict_long(f[1]), strict_int(f[2])
    seconds = strict_long(f[4])
    kind = F.lower(f[3])
    behavior = F.lit(None).cast("string")
    for raw, name in BEHAVIOR_KINDS.items():
        behavior = F.when(kind == raw, F.lit(name)).otherwise(behavior)
    error = (F.when(F.size(fields) < 5, F.lit("fewer than five fields"))
             .when(user_id.isNull(), F.lit("bad user_id"))
             .when(item_id.isNull(), F.lit("bad item_id"))
             .when(category_id.isNull(), F.lit("bad category_id"))
             .when(seconds.isNull(), F.lit("bad time"))
             .when((seconds < 0) | (seconds > MAX_EPOCH_SECONDS), F.lit("time out of range")))
    return split.select(
        "log_offset", "line",
        user_id.alias("user_id"), item_id.alias("item_id"),
        category_id.alias("category_id"), behavior.alias("behavior"),
        F.when(error.isNull(), F.timestamp_seconds(seconds)).alias("ts"),
        error.alias("error"))


def import_behavior_files(spark: SparkSession, path: str, quarantine: str | None = None) -> DataFrame:
    """Typed rows of a behaviour log in text files, each with its ``line_no``.

    Malformed lines go to the Parquet table ``quarantine`` with number, text and error.
    """
    parsed = parse_behavior_lines(read_numbered_lines(spark, path).withColumnRenamed("line_no", "log_offset"))
    if quarantine:
        (rejected(parsed, ["log_offset", "line"]).withColumnRenamed("log_offset", "line_no")
         .write.mode("errorifexists").parquet(quarantine))
    return accepted(parsed, BEHAVIOR_COLUMNS).withColumnRenamed("log_offset", "line_no")


def ingest_behavior_log(lines: DataFrame, on_error: str = "quarantine") -> DataFrame:
    """Typed behaviour rows of the well-formed lines (one per line, repeats kept)."""
    return accepted(parse_behavior_lines(lines), BEHAVIOR_COLUMNS, on_error)
