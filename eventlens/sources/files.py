"""Table and text readers, and the accept/quarantine split of parsed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from eventlens.operators.files import exists


# Tables that hold the lines of a log, with their number and text columns.
LOGS = {"behavior_log": ("log_offset", "line"), "access_log": ("log_offset", "line"), "text_lines": ("line_no", "line"),
        "login_events": ("log_offset", "payload"), "page_events": ("log_offset", "payload")}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` stored as ``<tables_dir>/<name>.parquet``.

    A log can also be the text file or folder of text files ``<name>.log``.
    """
    path = f"{tables_dir.rstrip('/')}/{name}"
    if name in LOGS and exists(spark, f"{path}.log"):
        return read_numbered_lines(spark, f"{path}.log").toDF(*LOGS[name])
    return spark.read.parquet(f"{path}.parquet")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``line_no`` (from 0) and ``line`` of text files that follow each other in name order.

    Only a line feed ends a line; a carriage return before it is dropped. Files can
    be compressed. Every task numbers its own part of a file, and one count per
    part says where it starts, so no lines are sorted or sent to one task.
    """
    part = ["_metadata.file_name", "_metadata.file_block_start"]
    # Rows of one part are read one after another by one task, and so have consecutive ids.
    lines = spark.read.text(path, lineSep="\n").select(
        F.struct(*part).alias("part"), F.monotonically_increasing_id().alias("id"), F.regexp_replace("value", r"\r\z", "").alias("line"))
    parts = lines.groupBy("part").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", "first", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    return lines.join(starts, "part").select((F.col("start") + F.col("id") - F.col("first")).alias("line_no"), "line")


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a scan over at least ``min_partitions`` tasks before CPU-heavy parsing.

    A small input stored as one or two row groups would otherwise be parsed
    by one or two tasks.  A large input already scans as many splits and is
    returned unchanged, so this adds no shuffle at scale.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def read_raw_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a raw log table, spread for parsing (see :func:`spread`)."""
    return spread(read_table(spark, tables_dir, name))


def accepted(parsed: DataFrame, columns: list[str], on_error: str = "quarantine") -> DataFrame:
    """Well-formed rows of a parsed input, projected to ``columns``.

    ``on_error='fail'`` makes the job fail on the first malformed row instead
    of leaving it out; ``'quarantine'`` and ``'drop'`` leave it out (the
    quarantine rows come from :func:`rejected`).

    The rows are kept by exploding a zero-or-one element array rather than
    by a filter: a filter on ``error`` would be pushed below the parsing
    projection with the whole validation expression inlined, re-evaluating
    it per reference, while the generator reads the computed columns.
    """
    if on_error not in ("quarantine", "drop", "fail"):
        raise ValueError(f"on_error must be 'quarantine', 'drop' or 'fail', not {on_error!r}")
    error = F.col("error")
    if on_error == "fail":
        error = F.when(error.isNotNull(),
                       F.raise_error(F.concat(F.lit("malformed input: "), error)))
    keep = F.when(error.isNull(), F.array(F.struct(*columns)))
    return parsed.select(F.explode(keep).alias("_row")).select("_row.*")


def rejected(parsed: DataFrame, raw_columns: list[str]) -> DataFrame:
    """Quarantine rows: the raw columns of each malformed row and its error."""
    return parsed.where(F.col("error").isNotNull()).select(*raw_columns, "error")
