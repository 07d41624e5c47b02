"""Ordered scans that stay parallel when one key holds most of the rows.

A window partitioned by the grouping key alone sorts all of a key's rows in
one task; if one day or one user holds a third of the data, that task holds
a third of the job.  These helpers cut each key's order into blocks, scan
every block in its own task, and carry a small per-block summary across
blocks with a second window over one row per block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

# Default block width in units of the order column (log positions).
DEFAULT_BLOCK = 1 << 20


def _block_of(order: str, block: int) -> Column:
    return F.floor(F.col(order) / F.lit(block)).cast("bigint")


def running_reset_counts(facts: DataFrame, keys: list[str], order: str = "seq",
                         delta: str = "_delta", reset: str = "_reset",
                         out: str = "running", block: int = DEFAULT_BLOCK) -> DataFrame:
    """Running total per key in ``order``, where a reset row sets it to 0.

    Each row adds ``delta``; a row with ``reset`` true sets the total to 0
    (its own delta is ignored).  Adds ``out``: the total right after the row.
    Rows are scanned in blocks of ``block`` order units per key; the
    per-block summary (did it reset, what it adds afterwards) is carried
    across blocks with a window over one row per block.
    """
    b = "_blk"
    rows = facts.withColumn(b, _block_of(order, block))
    inside = (Window.partitionBy(*keys, b).orderBy(order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    eff = F.when(F.col(reset), F.lit(0)).otherwise(F.col(delta)).cast("bigint")
    rows = rows.withColumn("_cum", F.sum(eff).over(inside))
    rows = rows.withColumn("_at_reset", F.last(F.when(F.col(reset), F.col("_cum")), ignorenulls=True)
                           .over(inside))
    rows = rows.withColumn("_local", F.col("_cum") - F.coalesce(F.col("_at_reset"), F.lit(0)))
    summary = (rows.groupBy(*keys, b)
               .agg(F.max_by(F.struct(F.col("_at_reset").isNotNull().alias("has_reset"),
                                      F.col("_local").alias("local")), F.col(order)).alias("_s"))
               .select(*keys, b, "_s.has_reset", "_s.local"))
    before = (Window.partitionBy(*keys).orderBy(b)
              .rowsBetween(Window.unboundedPreceding, -1))
    summary = summary.withColumn("_prefix", F.coalesce(F.sum("local").over(before), F.lit(0)))
    upto = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summary = summary.withColumn(
        "_prefix_at_reset",
        F.last(F.when(F.col("has_reset"), F.col("_prefix")), ignorenulls=True).over(upto))
    summary = summary.withColumn(
        "_carry_incl", F.col("_prefix") + F.col("local")
        - F.coalesce(F.col("_prefix_at_reset"), F.lit(0)))
    summary = summary.withColumn(
        "_carry", F.coalesce(F.lag("_carry_incl").over(Window.partitionBy(*keys).orderBy(b)), F.lit(0)))
    carried = rows.join(summary.select(*keys, b, "_carry"), [*keys, b], "left")
    value = F.when(F.col("_at_reset").isNotNull(), F.col("_local")).otherwise(
        F.col("_carry") + F.col("_local"))
    return carried.withColumn(out, value.cast("bigint")).drop(
        b, "_cum", "_at_reset", "_local", "_carry")


def prior_max(rows: DataFrame, value: str, order: str, out: str = "prior_max",
              block: int = DEFAULT_BLOCK) -> DataFrame:
    """Largest ``value`` among rows earlier in ``order`` (all rows together).

    Adds ``out`` (null for the first row).  The global running maximum is
    computed per block, and the maxima of earlier blocks come from one row
    per block.
    """
    b = "_blk"
    blocked = rows.withColumn(b, _block_of(order, block))
    inside = Window.partitionBy(b).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    blocked = blocked.withColumn("_in_block", F.max(value).over(inside))
    maxima = blocked.groupBy(b).agg(F.max(value).alias("_block_max"))
    earlier = Window.orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carry = maxima.select(b, F.max("_block_max").over(earlier).alias("_carry"))
    joined = blocked.join(carry, b, "left")
    return joined.withColumn(out, F.greatest(F.col("_in_block"), F.col("_carry"))).drop(
        b, "_in_block", "_carry")


def next_in_order(rows: DataFrame, key: str, order: list[str], ts: str, carry: list[str],
                  bucket_us: int, prefix: str = "next_") -> DataFrame:
    """Add the next row's ``carry`` columns within each ``key``, in ``order``.

    Rows are bucketed by ``ts`` (``bucket_us`` wide) per key; the next row is
    found inside the bucket, and for a bucket's last row it is the first row
    of the key's next non-empty bucket, looked up from one row per bucket.
    """
    bk = "_bucket"
    us = F.unix_micros(F.col(ts))
    rows = rows.withColumn(bk, F.floor(us / F.lit(bucket_us)).cast("bigint"))
    w = Window.partitionBy(key, bk).orderBy(*order)
    for c in carry:
        rows = rows.withColumn(prefix + c, F.lead(c).over(w))
    rows = rows.withColumn("_is_last", F.lead(F.lit(True)).over(w).isNull())
    firsts = (rows.groupBy(key, bk)
              .agg(F.min_by(F.struct(*carry), F.struct(*order)).alias("_first")))
    nb = Window.partitionBy(key).orderBy(bk)
    firsts = firsts.select(key, bk, F.lead("_first").over(nb).alias("_next_first"))
    joined = rows.join(firsts, [key, bk], "left")
    for c in carry:
        joined = joined.withColumn(
            prefix + c, F.when(F.col("_is_last"), F.col("_next_first")[c]).otherwise(F.col(prefix + c)))
    return joined.drop(bk, "_is_last", "_next_first")


def last_before(rows: DataFrame, changes: DataFrame, key: str, at: str, out: str, width: int) -> DataFrame:
    """Add ``out``: the ``value`` of the latest change of each row's ``key`` at or before ``at``.

    ``changes`` has the columns ``key``, ``at``, ``seq`` (which orders changes of one
    instant) and ``value``. Rows and changes are merged in time order, so the work
    grows with their sum, however often a key changes. Keys are scanned in blocks
    of ``width``, and each block's last value is carried to the next ones. ``out`` is a
    struct that holds the value, or null if there is no change before.
    """
    value = F.struct(F.col("value").alias("value"))
    merged = rows.select(F.col(key).alias("_key"), F.col(at).alias("_at"), F.struct(*rows.columns).alias("_row")).unionByName(
        changes.where(F.col("key").isNotNull()).select(
            F.col("key").alias("_key"), F.col("at").alias("_at"), "seq", value.alias("_value")), allowMissingColumns=True)
    merged = merged.withColumn("_blk", F.floor(F.col("_at") / F.lit(width)))
    order = [F.col("_at"), F.col("_row").isNotNull(), F.col("seq")]
    inside = Window.partitionBy("_key", "_blk").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    changed_at = F.when(F.col("_row").isNull(), F.struct("_at", "seq"))
    blocks = merged.groupBy("_key", "_blk").agg(F.max_by("_value", changed_at).alias("_last"))
    earlier = Window.partitionBy("_key").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carried = (blocks.select("_key", "_blk", F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))
               .where("_carried is not null"))
    return (merged.withColumn("_value", F.last("_value", ignorenulls=True).over(inside)).where("_row is not null")
            .join(carried, ["_key", "_blk"], "left").select("_row.*", F.coalesce("_value", "_carried").alias(out)))


def numbered(rows: DataFrame, key: str, order: list[str], ts: str, bucket_us: int, out: str = "position") -> DataFrame:
    """Add ``out``: each row's place (from 1) within its ``key``, in ``order``, which begins with ``ts``.

    Rows are numbered per bucket of time; one count a bucket says where the next begins.
    """
    rows = rows.withColumn("_bucket", F.floor(F.unix_micros(ts) / F.lit(bucket_us)))
    before = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(key, "_bucket").agg(F.count("*").alias("_n"))
              .select(key, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    place = F.row_number().over(Window.partitionBy(key, "_bucket").orderBy(*order))
    return (rows.withColumn("_place", place).join(starts, [key, "_bucket"])
            .withColumn(out, F.col("_start") + F.col("_place")).drop("_bucket", "_start", "_place"))
