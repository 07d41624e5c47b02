"""Traffic analytics over event time: sliding counts, top-n, unique visitors.

Windows are half-open ``[end - size, end)``, aligned to the Unix epoch and
labelled by their end.  Sliding counts first count per pane (one slide
long) and only then fan each pane out to the windows that contain it, so
the ``size / slide`` fan-out applies to pre-aggregated rows rather than to
raw events; hot keys shrink to one row per pane before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from eventlens.functions.durations import duration_us

# Fan-out (windows per pane) above which counts are swept rather than
# expanded; also the block width of the sweep's ordered scans.
SWEEP_FANOUT = 24
SWEEP_BLOCK_US = 86_400_000_000


def filter_behavior(events: DataFrame, kind: str = "PV") -> DataFrame:
    """Rows of one behaviour kind (page views by default); null kinds drop out."""
    return events.where(F.col("behavior") == F.lit(kind))


def _micros(ts: str | Column) -> Column:
    return F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)


def _floor_to(us: Column, step_us: int) -> Column:
    return us - F.pmod(us, F.lit(step_us))


def sliding_counts(rows: DataFrame, key: str, size: str, slide: str,
                   ts: str = "ts", count_name: str = "views", method: str = "auto") -> DataFrame:
    """Rows per (window_end, key) over sliding windows; no zero counts.

    A row at ``t`` counts in every window with ``end - size <= t < end``.
    ``method='expand'`` copies each pane count into its ``size / slide``
    windows and sums them; ``'sweep'`` walks each key's change points
    instead (see :func:`_swept_counts`), which costs the number of panes
    plus the number of output rows rather than the fan-out times the panes.
    ``'auto'`` sweeps when a pane falls in more than ``SWEEP_FANOUT`` windows.
    """
    size_us, slide_us = duration_us(size), duration_us(slide)
    if size_us % slide_us:
        w = F.window(F.col(ts), size, slide)
        return (rows.groupBy(w.end.alias("window_end"), F.col(key))
                .agg(F.count(F.lit(1)).alias(count_name)))
    panes = (rows.groupBy(_floor_to(_micros(ts), slide_us).alias("_pane"), F.col(key))
             .agg(F.count(F.lit(1)).alias("_n")))
    fanout = size_us // slide_us
    if method == "sweep" or (method == "auto" and fanout > SWEEP_FANOUT):
        return _swept_counts(panes, key, size_us, slide_us, count_name)
    if method not in ("auto", "expand"):
        raise ValueError(f"method must be 'auto', 'expand' or 'sweep', not {method!r}")
    per_window = panes.select(
        F.col(key), "_n",
        F.explode(F.sequence(F.lit(1).cast("bigint"), F.lit(fanout).cast("bigint"))).alias("_k"),
        "_pane")
    return (per_window
            .groupBy(F.timestamp_micros(F.col("_pane") + F.col("_k") * slide_us).alias("window_end"),
                     F.col(key))
            .agg(F.sum("_n").cast("bigint").alias(count_name)))


def _swept_counts(panes: DataFrame, key: str, size_us: int, slide_us: int,
                  count_name: str) -> DataFrame:
    """Sliding counts from pane counts by a sweep over each key's change points.

    A pane starting at ``p`` enters the window ending at ``p + slide`` and
    leaves after the one ending at ``p + size``.  Summing +n and -n change
    points per key in window-end order gives each key's count, which stays
    constant until the key's next change point; every such run with a
    positive count expands into its window ends.

    The running sum and the next change point come from one blocked scan:
    each key's points are cut into day blocks, scanned per (key, block),
    and one summary row per block carries the sum so far and the next
    block's first point, so a hot key is spread over many tasks.
    """
    blk = F.floor(F.col("_e") / F.lit(SWEEP_BLOCK_US)).cast("bigint")
    enter = panes.select(F.col(key), (F.col("_pane") + slide_us).alias("_e"), F.col("_n").alias("_d"))
    leave = panes.select(F.col(key), (F.col("_pane") + size_us + slide_us).alias("_e"),
                         (-F.col("_n")).alias("_d"))
    points = (enter.unionByName(leave).groupBy(F.col(key), "_e")
              .agg(F.sum("_d").alias("_delta"))
              .withColumn("_blk", blk))
    inside = Window.partitionBy(key, "_blk").orderBy("_e")
    scanned = (points
               .withColumn("_cum", F.sum("_delta").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
               .withColumn("_next_e", F.lead("_e").over(inside)))
    blocks = (scanned.groupBy(key, "_blk")
              .agg(F.sum("_delta").alias("_total"), F.min("_e").alias("_first")))
    across = Window.partitionBy(key).orderBy("_blk")
    carried = blocks.select(
        F.col(key), "_blk",
        F.coalesce(F.sum("_total").over(across.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_carry"),
        F.lead("_first").over(across).alias("_next_first"))
    runs = (scanned.join(carried, [key, "_blk"])
            .select(F.col(key), "_e", (F.col("_carry") + F.col("_cum")).alias("_w"),
                    F.coalesce(F.col("_next_e"), F.col("_next_first")).alias("_until")))
    ends = F.sequence(F.col("_e"), F.col("_until") - slide_us, F.lit(slide_us).cast("bigint"))
    return (runs.where(F.col("_w") > 0)
            .select(F.col(key), F.explode(ends).alias("_we"), F.col("_w"))
            .select(F.timestamp_micros(F.col("_we")).alias("window_end"), F.col(key),
                    F.col("_w").cast("bigint").alias(count_name)))


def top_n_per_window(counts: DataFrame, key: str, n: int, count_name: str = "views",
                     key_descending: bool = False, window_col: str = "window_end") -> DataFrame:
    """The ``n`` largest counts per window with unshared ranks 1..n.

    Ties are broken by the key, ascending or descending.  The rank filter
    right after ``row_number`` lets Spark keep only ``n`` rows per window
    before the shuffle (a group limit), so each window ships at most ``n``
    rows per task.
    """
    key_order = F.col(key).desc() if key_descending else F.col(key).asc()
    w = Window.partitionBy(window_col).orderBy(F.col(count_name).desc(), key_order)
    return (counts.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n)
            .select(window_col, "rank", key, count_name))


def tumbling_end(ts: str, size: str) -> Column:
    """End of the epoch-aligned tumbling window holding ``ts``."""
    size_us = duration_us(size)
    return F.timestamp_micros(_floor_to(_micros(ts), size_us) + size_us)


def unique_visitors(views: DataFrame, size: str = "1 hour", user: str = "user_id",
                    ts: str = "ts") -> DataFrame:
    """Exact distinct users per tumbling window (window_end, visitors).

    Spark plans a single distinct count as two aggregations - distinct
    (window, user) pairs first, then a count - so both are partial
    aggregates and no window's users gather in one task.
    """
    return (views.groupBy(tumbling_end(ts, size).alias("window_end"))
            .agg(F.count_distinct(F.col(user)).alias("visitors")))


def approx_unique_visitors(views: DataFrame, size: str = "1 hour", user: str = "user_id",
                           ts: str = "ts", rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per tumbling window.

    Memory per window is fixed by ``rsd`` (about 2^14 registers at 1%), not by
    the number of users; repeated rows cannot raise the estimate.
    """
    return (views.groupBy(tumbling_end(ts, size).alias("window_end"))
            .agg(F.approx_count_distinct(F.col(user), rsd).cast("double").alias("visitors_estimate")))


def unique_visitors_early(views: DataFrame, size: str = "1 hour", every: str = "5 minutes",
                          user: str = "user_id", ts: str = "ts") -> DataFrame:
    """Cumulative distinct users per tumbling window, re-emitted every ``every``.

    Ticks are the multiples of ``every`` strictly after the window's first
    view, up to and including its end; each tick counts the users seen
    before it.  Each user contributes once, at the first tick after its
    first view, and a running sum over at most ``size / every`` ticks per
    window gives the counts.
    """
    size_us, every_us = duration_us(size), duration_us(every)
    first_seen = (views.groupBy(tumbling_end(ts, size).alias("window_end"), F.col(user))
                  .agg(F.min(_micros(ts)).alias("_first_us")))
    first_tick = _floor_to(F.col("_first_us"), every_us) + every_us
    arrivals = (first_seen.groupBy("window_end", first_tick.alias("_tick"))
                .agg(F.count(F.lit(1)).alias("_new")))
    bounds = arrivals.groupBy("window_end").agg(F.min("_tick").alias("_from"))
    ticks = bounds.select(
        "window_end",
        F.explode(F.sequence(F.col("_from"), _micros("window_end"), F.lit(every_us))).alias("_tick"))
    w = (Window.partitionBy("window_end").orderBy("_tick")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (ticks.join(arrivals, ["window_end", "_tick"], "left")
            .select("window_end", F.timestamp_micros(F.col("_tick")).alias("as_of"),
                    F.sum(F.coalesce(F.col("_new"), F.lit(0))).over(w).cast("bigint").alias("visitors")))


def retention(views: DataFrame, user: str = "user_id") -> DataFrame:
    """Of the users first seen on each UTC day, how many return on later days.

    Columns: (first_day, days_later, users, returned, share); days without any return have no row.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("ts") / 86400).cast("int"))
    seen = views.select(user, day.alias("day")).distinct()
    first = seen.groupBy(user).agg(F.min("day").alias("first_day"))
    returned = (seen.join(first, user).groupBy("first_day", F.datediff("day", "first_day").alias("days_later"))
                .agg(F.count("*").alias("returned")))
    users = returned.where("days_later = 0").select("first_day", F.col("returned").alias("users"))
    return returned.join(users, "first_day").select(
        "first_day", "days_later", "users", "returned", (F.col("returned") / F.col("users")).alias("share"))
