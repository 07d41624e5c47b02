"""Exact top-n per sliding window without counting every (window, key) pair.

The windows ending within one group of ``G`` (a whole number of slides
that divides the window size) share their sub-chunks of length ``G``: the
chunks lying inside every window of the group give each key a lower bound
on its count in each of those windows, and the chunks touching any of them
an upper bound.  The n-th largest lower bound ``L`` of a group is at most
the n-th largest count of each of its windows, so a key whose upper bound
is below ``L`` cannot rank in any of them.  Only the remaining candidates
are counted exactly, from their pane counts.  Long-tail keys fall away
after a pass over per-chunk counts instead of being expanded into every
window they touch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from eventlens.functions.durations import duration_us
from eventlens.operators.traffic import sliding_counts, top_n_per_window


def _floor(c, step: int):
    return c - F.pmod(c, F.lit(step))


def chunk_length(size_us: int, slide_us: int) -> int:
    """A chunk length for the bounds: a multiple of the slide dividing the size into about four chunks.

    Longer chunks mean fewer groups to rank; four still keeps a key only if
    its upper bound reaches the n-th lower bound, which covers three of the
    five chunks a window touches.
    """
    steps = size_us // slide_us
    options = [k for k in range(2, steps + 1) if steps % k == 0]
    if not options:
        raise ValueError("the window must span at least two slides")
    best = min(options, key=lambda k: (abs(steps // k - 4), k))
    return best * slide_us


def pruned_top_n(rows: DataFrame, key: str, n: int, size: str, slide: str, group: str | None = None,
                 ts: str = "ts", count_name: str = "views", key_descending: bool = False) -> DataFrame:
    """Top ``n`` keys per sliding window: (window_end, rank, key, count), exact.

    Same result as counting every window and ranking; ``group`` sets the
    chunk length used for the bounds (chosen from the window shape when
    omitted).
    """
    size_us, slide_us = duration_us(size), duration_us(slide)
    if size_us % slide_us or size_us == slide_us:  # such windows share no whole chunks to prune by
        counts = sliding_counts(rows, key, size, slide, ts=ts).withColumnRenamed("views", count_name)
        return top_n_per_window(counts, key, n, count_name=count_name, key_descending=key_descending)
    us = F.unix_micros(F.col(ts))
    panes = (rows.groupBy(F.col(key), _floor(us, slide_us).alias("_pane"))
             .agg(F.count(F.lit(1)).alias("_n")))
    return top_n_from_panes(panes, key, n, size_us, slide_us,
                            duration_us(group) if group else None, count_name, key_descending)


def top_n_from_panes(panes: DataFrame, key: str, n: int, size_us: int, slide_us: int,
                     g_us: int | None = None, count_name: str = "views",
                     key_descending: bool = False) -> DataFrame:
    """As :func:`pruned_top_n`, from per-pane counts (key, _pane, _n)."""
    g_us = g_us or chunk_length(size_us, slide_us)
    if g_us % slide_us or size_us % g_us or g_us <= slide_us:
        raise ValueError("group must be a multiple of slide, longer than it, and divide size")
    k_max = size_us // g_us
    chunks = (panes.groupBy(F.col(key), _floor(F.col("_pane"), g_us).alias("_chunk"))
              .agg(F.sum("_n").alias("_c")))
    spread = chunks.select(
        F.col(key), "_c", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(k_max).cast("bigint"))).alias("_k"),
        "_chunk")
    bounds = (spread.groupBy(F.col(key), (F.col("_chunk") + F.col("_k") * g_us).alias("_g"))
              .agg(F.sum("_c").alias("_upper"),
                   F.sum(F.when((F.col("_k") >= 1) & (F.col("_k") <= k_max - 1), F.col("_c"))
                         .otherwise(0)).alias("_lower")))
    by_lower = Window.partitionBy("_g").orderBy(F.col("_lower").desc())
    nth = (bounds.withColumn("_r", F.row_number().over(by_lower)).where(F.col("_r") == n)
           .select("_g", F.col("_lower").alias("_bar")))
    candidates = (bounds.join(nth, "_g", "left")
                  .where(F.col("_bar").isNull() | (F.col("_upper") >= F.col("_bar")))
                  .select(F.col(key), "_g"))
    first_group = _floor(F.col("_pane"), g_us)
    per_group = panes.select(
        F.col(key), "_pane", "_n",
        F.explode(F.sequence(first_group, F.col("_pane") + size_us - 1, F.lit(g_us).cast("bigint")))
        .alias("_g"))
    kept = per_group.join(candidates, [key, "_g"], "left_semi")
    start = F.greatest(F.col("_g") + slide_us, F.col("_pane") + slide_us)
    stop = F.least(F.col("_g") + g_us, F.col("_pane") + size_us)
    counts = (kept.where(start <= stop)
              .select(F.col(key), "_n", F.explode(F.sequence(start, stop, F.lit(slide_us).cast("bigint"))).alias("_e"))
              .groupBy(F.timestamp_micros(F.col("_e")).alias("window_end"), F.col(key))
              .agg(F.sum("_n").cast("bigint").alias(count_name)))
    return top_n_per_window(counts, key, n, count_name=count_name, key_descending=key_descending)


def contenders(ranges: DataFrame, key: str, n: int, size_us: int, slide_us: int) -> DataFrame:
    """The parts of ``ranges`` that can rank among the top ``n`` of their windows.

    A row (key, _first, _last, _n) gives a key's count in the windows that end from
    ``_first`` to ``_last``; a key's ranges do not overlap.  In a group of successive
    windows the ``n`` keys of the largest minimum reach at least the smallest of these
    minima in every window, so smaller counts cannot rank there.
    """
    group_us = slide_us * max(1, size_us // slide_us // 4)
    groups = F.sequence(_floor(F.col("_first"), group_us), F.col("_last"), F.lit(group_us).cast("bigint"))
    parts = ranges.select(key, "_first", "_last", "_n", F.explode(groups).alias("_g")).withColumns({
        "_first": F.greatest("_first", "_g"), "_last": F.least("_last", F.col("_g") + (group_us - slide_us))})
    minima = (parts.groupBy("_g", key)
              .agg(F.min("_n").alias("_least"), F.sum(F.col("_last") - F.col("_first") + slide_us).alias("_covered"))
              .where(F.col("_covered") == group_us))
    bars = (top_n_per_window(minima, key, n, count_name="_least", window_col="_g").where(F.col("rank") == n)
            .select("_g", F.col("_least").alias("_bar")))
    # There is one bar per group of windows, however many rows or keys they hold.
    return (parts.join(F.broadcast(bars), "_g", "left").where(F.col("_n") >= F.coalesce("_bar", F.lit(0)))
            .select(*ranges.columns))
