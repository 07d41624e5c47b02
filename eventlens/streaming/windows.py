"""Event-time window streams that tolerate bounded disorder.

A row is late for a window when the window ends at or before ``M - delay``,
where ``M`` is the largest event time among rows that arrived before it.
Spark's own watermark advances once per micro-batch, so it would keep some
of those rows; here each batch computes every row's ``M`` exactly (the
carried maximum of earlier batches, then a running maximum in arrival
order) and drops each row only from its late windows.  Window counts
accumulate in a small table of open windows per batch, and a window is
emitted once, as soon as no later row can reach it; the end of the input
closes the rest.

A row counts in a range of successive windows.  Counts stay such ranges while
they are shuffled, summed and kept in memory, and become one row per window
only where they are written or ranked.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from eventlens.functions.durations import duration_us
from eventlens.operators.scan import prior_max
from eventlens.operators.reports import ranked_line, window_reports
from eventlens.operators.topn import contenders
from eventlens.operators.traffic import top_n_per_window, unique_visitors_early
from eventlens.sources.access import parse_access_lines
from eventlens.sources.behavior import parse_behavior_lines
from eventlens.sources.files import accepted
from eventlens.streaming.runner import (
    StreamDirs, read_batches, read_state, latest_state, run_until_done, table_stream, write_batch,
)

CLOCK_SCHEMA = StructType([StructField("max_us", LongType())])
BLOCK_US = 3_600_000_000  # of one key's windows that a task sums


@dataclass
class WindowSpec:
    """Sliding (or tumbling, when size == slide) windows with a disorder bound."""

    size: str
    slide: str
    delay: str

    @property
    def size_us(self) -> int:
        return duration_us(self.size)

    @property
    def slide_us(self) -> int:
        return duration_us(self.slide)

    @property
    def delay_us(self) -> int:
        return duration_us(self.delay)


def with_prior_max(rows: DataFrame, carried: int | None, order: str = "log_offset",
                   ts_us: str = "_ts_us") -> DataFrame:
    """Add ``_m``: the largest event time of all rows before each row, this batch or earlier."""
    within = prior_max(rows, ts_us, order, out="_m_in_batch")
    carried_col = F.lit(carried).cast("bigint")
    return within.withColumn("_m", F.greatest(F.col("_m_in_batch"), carried_col)).drop("_m_in_batch")


def window_ends(rows: DataFrame, spec: WindowSpec, group: list[str]) -> DataFrame:
    """(*group, _first, _last, _n): rows per range of window ends, each row only in windows not late for it.

    Rows sharing a pane and a first open window are counted together.
    """
    size, slide, delay = spec.size_us, spec.slide_us, spec.delay_us
    pane = F.col("_ts_us") - F.pmod(F.col("_ts_us"), F.lit(slide))
    cutoff = F.col("_m") - delay
    first_open = cutoff - F.pmod(cutoff, F.lit(slide)) + slide
    start = F.when(F.col("_m").isNull(), pane + slide).otherwise(F.greatest(pane + slide, first_open))
    return (rows.groupBy(*[F.col(g) for g in group], (pane + size - size % slide).alias("_last"), start.alias("_first"))
            .agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_first") <= F.col("_last")).select(*group, "_first", "_last", "_n"))


def each_end(ranges: DataFrame, spec: WindowSpec) -> DataFrame:
    """One row per window end of every range, as ``_end``."""
    ends = F.sequence("_first", "_last", F.lit(spec.slide_us).cast("bigint"))
    return ranges.select(F.explode(ends).alias("_end"), *[c for c in ranges.columns if c not in ("_first", "_last")])


def sum_ranges(ranges: DataFrame, spec: WindowSpec, key: str) -> DataFrame:
    """Sums the counts of a key's ranges; those of the result do not overlap.

    A range adds its count at its first window and takes it back after its last
    one, and the running sum of both is the count of the windows up to the next
    change.  Ranges are cut into blocks of time, so a hot key is spread over many tasks.
    """
    slide = spec.slide_us
    block = max(BLOCK_US - BLOCK_US % slide, slide)
    blocks = F.sequence(F.col("_first") - F.pmod("_first", F.lit(block)), F.col("_last"), F.lit(block).cast("bigint"))
    cut = ranges.select(key, "_first", "_last", "_n", F.explode(blocks).alias("_blk"))
    stop = F.least(F.col("_last") + slide, F.col("_blk") + block)
    changes = cut.select(key, "_blk", F.explode(F.array(
        F.struct(F.greatest("_first", "_blk").alias("at"), F.col("_n").alias("by")),
        F.struct(stop.alias("at"), (-F.col("_n")).alias("by")))).alias("_change")).select(key, "_blk", "_change.*")
    inside = Window.partitionBy(key, "_blk").orderBy("at")
    return (changes.withColumns({"_n": F.sum("by").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
                                 "_next": F.lead("at").over(inside)})
            .where((F.col("_n") > 0) & (F.col("_next") > F.col("at")))
            .select(key, F.col("at").alias("_first"), (F.col("_next") - slide).alias("_last"), "_n"))


class WatermarkedWindows:
    """Per-batch processing of exact-watermark window aggregates.

    ``parse`` turns a raw micro-batch into rows with ``log_offset``,
    ``_ts_us`` (event time in microseconds), the grouping column and
    ``_counted`` (whether the row counts, as opposed to only moving the
    clock).  ``mode='count'`` counts rows per (window, key); ``'distinct'``
    counts distinct keys per window; ``'first_seen'`` keeps each key's first
    time per tumbling window and reports cumulative distinct counts at every
    ``every`` tick.  With ``rank`` set, each batch also writes the top ``n`` of
    the windows it closes and their printed report blocks.
    """

    def __init__(self, spark: SparkSession, dirs: StreamDirs, key: str, key_type, spec: WindowSpec,
                 parse: Callable[[DataFrame], DataFrame], mode: str = "count",
                 rank: Callable[[DataFrame], DataFrame] | None = None, n: int | None = None,
                 every: str = "5 minutes"):
        if mode not in ("count", "distinct", "first_seen"):
            raise ValueError("mode must be 'count', 'distinct' or 'first_seen'")
        if mode == "first_seen" and spec.size_us != spec.slide_us:
            raise ValueError("first_seen windows must be tumbling")
        self.spark, self.dirs, self.key, self.spec = spark, dirs, key, spec
        self.parse, self.mode, self.rank, self.n = parse, mode, rank, n
        self.every_us = duration_us(every)
        fields = [StructField("_end", LongType()), StructField(key, key_type)]
        if mode == "count":
            fields.append(StructField("_n", LongType()))
        if mode == "first_seen":
            fields.append(StructField("_first_us", LongType()))
        self.open_schema = StructType(fields)

    def _hits(self, rows: DataFrame) -> DataFrame:
        if self.mode != "first_seen":
            return window_ends(rows, self.spec, [self.key])
        size = self.spec.size_us
        end = F.col("_ts_us") - F.pmod(F.col("_ts_us"), F.lit(size)) + size
        late = F.col("_m").isNotNull() & (end <= F.col("_m") - self.spec.delay_us)
        return (rows.where(~late).groupBy(end.alias("_end"), F.col(self.key))
                .agg(F.min("_ts_us").alias("_first_us")))

    def _merge(self, opened: DataFrame, hits: DataFrame) -> DataFrame:
        if self.mode == "first_seen":
            return (opened.unionByName(hits).groupBy("_end", self.key)
                    .agg(F.min("_first_us").alias("_first_us")))
        if self.mode == "distinct":
            seen = each_end(hits, self.spec).select("_end", self.key)
            return opened.unionByName(seen).dropDuplicates(["_end", self.key])
        kept = opened.select(self.key, F.col("_end").alias("_first"), F.col("_end").alias("_last"), "_n")
        return sum_ranges(kept.unionByName(hits), self.spec, self.key)

    def _windows(self, merged: DataFrame, clock_us: int | None, closed: bool) -> DataFrame:
        """The merged windows that are closed at ``clock_us``, or those still open, in the form of the open state."""
        if clock_us is None:
            return self.spark.createDataFrame([], self.open_schema)
        bound = F.lit(clock_us - self.spec.delay_us)
        if self.mode == "count":
            merged = each_end(merged.where(F.col("_first") <= bound if closed else F.col("_last") > bound), self.spec)
        return merged.where(F.col("_end") <= bound if closed else F.col("_end") > bound).select(*self.open_schema.names)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        clock = read_state(self.spark, self.dirs.state("clock"), batch_id, CLOCK_SCHEMA).first()
        carried = clock["max_us"] if clock else None
        rows = with_prior_max(self.parse(batch), carried).persist()
        try:
            batch_max = rows.agg(F.max("_ts_us")).first()[0]
            known = [v for v in (carried, batch_max) if v is not None]
            new_max = max(known) if known else None
            hits = self._hits(rows.where(F.col("_counted")))
            merged = self._merge(read_state(self.spark, self.dirs.state("open"), batch_id,
                                            self.open_schema), hits).persist()
            write_batch(self._windows(merged, new_max, closed=True), self.dirs.output("closed"), batch_id)
            if self.rank is not None:
                leading = contenders(merged, self.key, self.n, self.spec.size_us, self.spec.slide_us)
                ranked = self.rank(self._finish(self._windows(leading, new_max, closed=True))).persist()
                write_batch(ranked, self.dirs.output("ranked"), batch_id)
                write_batch(window_reports(ranked, ranked_line(self.key)), self.dirs.output("reports"), batch_id)
                ranked.unpersist()
            opened = self._windows(merged, new_max, closed=False)
            self.dirs.keep(opened, "open", batch_id)
            if self.mode == "first_seen" and new_max is not None:
                write_batch(self._early(opened, new_max), self.dirs.output("early"), batch_id)
            self.dirs.keep(self.spark.createDataFrame([(new_max,)], CLOCK_SCHEMA), "clock", batch_id)
            merged.unpersist()
        finally:
            rows.unpersist()

    def _early(self, opened: DataFrame, clock_us: int) -> DataFrame:
        """Provisional counts of open windows as of the clock's last passed tick."""
        every = self.every_us
        tick = clock_us - clock_us % every
        return (opened.where(F.col("_first_us") < F.lit(tick)).groupBy("_end")
                .agg(F.count(F.lit(1)).alias("visitors"))
                .select(F.timestamp_micros("_end").alias("window_end"),
                        F.timestamp_micros(F.lit(tick)).alias("as_of"), "visitors"))

    def _finish(self, windows: DataFrame) -> DataFrame:
        if self.mode == "first_seen":
            views = windows.select(F.col(self.key), F.timestamp_micros("_first_us").alias("ts"))
            return unique_visitors_early(views, self.spec.size, f"{self.every_us} us", user=self.key)
        if self.mode == "distinct":
            return (windows.groupBy("_end").agg(F.count(F.lit(1)).alias("visitors"))
                    .select(F.timestamp_micros("_end").alias("window_end"), "visitors"))
        return windows.select(F.timestamp_micros("_end").alias("window_end"), F.col(self.key),
                              F.col("_n").alias("views"))

    def pending(self) -> DataFrame:
        """Windows still open when the input ended; the end of input closes them."""
        return latest_state(self.spark, self.dirs.state("open"), self.open_schema)

    def result(self) -> DataFrame:
        """Every window, closed during the stream or by the end of the input.

        The report blocks of windows that the end of the input closes are written
        to ``closing_reports``; a later run replaces them, as it may add to those windows.
        """
        if self.rank is not None:
            closing = self.rank(self._finish(self.pending()))
            (window_reports(closing, ranked_line(self.key)).write.mode("overwrite")
             .parquet(self.dirs.output("closing_reports")))
            emitted = read_batches(self.spark, self.dirs.output("ranked"), closing.schema)
            return emitted.select(*closing.columns).unionByName(closing)
        closed = read_batches(self.spark, self.dirs.output("closed"), self.open_schema)
        return self._finish(closed.select(*self.open_schema.names).unionByName(self.pending()))


def _behavior_rows(batch: DataFrame) -> DataFrame:
    parsed = accepted(parse_behavior_lines(batch), ["log_offset", "user_id", "item_id", "behavior", "ts"])
    return parsed.select("log_offset", "user_id", "item_id", F.unix_micros("ts").alias("_ts_us"),
                         (F.coalesce(F.col("behavior"), F.lit("")) == "PV").alias("_counted"))


def _access_rows(batch: DataFrame) -> DataFrame:
    parsed = accepted(parse_access_lines(batch), ["log_offset", "url", "ts"])
    return parsed.select("log_offset", "url", F.unix_micros("ts").alias("_ts_us"),
                         F.lit(True).alias("_counted"))


ITEM_WINDOWS = WindowSpec("1 hour", "5 minutes", "500 milliseconds")
URL_WINDOWS = WindowSpec("10 minutes", "5 seconds", "1 second")
VISITOR_WINDOWS = WindowSpec("1 hour", "1 hour", "500 milliseconds")


def run_windows(spark: SparkSession, source_dir: str, table: str, job: WatermarkedWindows,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Run a window job over the stream of ``table`` and return its windows."""
    stream = table_stream(spark, source_dir, table, max_files_per_trigger)
    run_until_done(stream, job.process, job.dirs.checkpoint, every=job.dirs.every)
    return job.result()


def item_views_job(spark, dirs, spec=ITEM_WINDOWS, n: int | None = None) -> WatermarkedWindows:
    """Sliding page views per item; with ``n``, the top-n items per closed window."""
    rank = (lambda c: top_n_per_window(c, "item_id", n, key_descending=True)) if n else None
    return WatermarkedWindows(spark, dirs, "item_id", LongType(), spec, _behavior_rows, rank=rank, n=n)


def url_hits_job(spark, dirs, spec=URL_WINDOWS, n: int | None = None) -> WatermarkedWindows:
    """Sliding hits per URL; with ``n``, the top-n URLs per closed window."""
    rank = (lambda c: top_n_per_window(c, "url", n, key_descending=False)) if n else None
    return WatermarkedWindows(spark, dirs, "url", StringType(), spec, _access_rows, rank=rank, n=n)


def visitors_job(spark, dirs, spec=VISITOR_WINDOWS) -> WatermarkedWindows:
    """Distinct page-view users per tumbling window."""
    return WatermarkedWindows(spark, dirs, "user_id", LongType(), spec, _behavior_rows, mode="distinct")


def early_visitors_job(spark, dirs, spec=VISITOR_WINDOWS, every: str = "5 minutes") -> WatermarkedWindows:
    """Distinct page-view users per tumbling window at every ``every`` tick.

    When a window closes, its cumulative counts at every tick are emitted;
    they are final, whatever the batches.  Each batch also writes
    provisional counts of the open windows as of the clock's last tick.
    """
    return WatermarkedWindows(spark, dirs, "user_id", LongType(), spec, _behavior_rows,
                              mode="first_seen", every=every)


def watermarked_item_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item view counts of the behaviour-log table read as a stream."""
    job = item_views_job(spark, StreamDirs.fresh(spark, "item-counts"))
    return run_windows(spark, tables_dir, "behavior_log", job)


def watermarked_url_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """URL hit counts of the access-log table read as a stream."""
    job = url_hits_job(spark, StreamDirs.fresh(spark, "url-counts"))
    return run_windows(spark, tables_dir, "access_log", job)


def rank_items(spark: SparkSession, source_dir: str, dirs: StreamDirs, n: int = 3,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Top ``n`` items per window of the behaviour log, with their report blocks."""
    return run_windows(spark, source_dir, "behavior_log", item_views_job(spark, dirs, n=n), max_files_per_trigger)


def rank_urls(spark: SparkSession, source_dir: str, dirs: StreamDirs, n: int = 5,
              max_files_per_trigger: int | None = None) -> DataFrame:
    """Top ``n`` URLs per window of the access log, with their report blocks."""
    return run_windows(spark, source_dir, "access_log", url_hits_job(spark, dirs, n=n), max_files_per_trigger)


def count_visitors(spark: SparkSession, source_dir: str, dirs: StreamDirs,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct page-view users per hour of the behaviour log."""
    return run_windows(spark, source_dir, "behavior_log", visitors_job(spark, dirs), max_files_per_trigger)


def count_visitors_early(spark: SparkSession, source_dir: str, dirs: StreamDirs, every: str = "5 minutes",
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Cumulative distinct page-view users of each hour at every ``every`` tick."""
    return run_windows(spark, source_dir, "behavior_log", early_visitors_job(spark, dirs, every=every),
                       max_files_per_trigger)


def hot_items_stream(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Top ``n`` items per window, emitted as each window closes."""
    return rank_items(spark, tables_dir, StreamDirs.fresh(spark, "hot-items"), n)


def hot_urls_stream(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Top ``n`` URLs per window, emitted as each window closes."""
    return rank_urls(spark, tables_dir, StreamDirs.fresh(spark, "hot-urls"), n)


def unique_visitors_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly distinct page-view users of the behaviour-log table read as a stream."""
    return count_visitors(spark, tables_dir, StreamDirs.fresh(spark, "visitors"))


def unique_visitors_early_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative hourly visitors every five minutes from the behaviour-log stream."""
    return count_visitors_early(spark, tables_dir, StreamDirs.fresh(spark, "early-visitors"))
