"""Order counters over change facts: daily totals and per-product boards.

Going through a group's facts in ``seq`` order, an INSERT adds 1, a DELETE
subtracts 1 and an UPDATE either resets the count to 0 (``'reset'``) or
leaves it alone (``'ignore'``).  Final counts need no ordered pass: the
count is the sum of the deltas after the group's last UPDATE, so two
partial aggregates and a join give it.  Counts after every fact use the
blocked scan of ``eventlens.operators.scan``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from eventlens.operators.scan import DEFAULT_BLOCK, running_reset_counts

MISSING = "null"


def delta(op: str = "op") -> Column:
    """+1 for INSERT, -1 for DELETE, 0 otherwise."""
    return (F.when(F.col(op) == "INSERT", F.lit(1))
            .when(F.col(op) == "DELETE", F.lit(-1)).otherwise(F.lit(0)))


def _check(on_update: str) -> None:
    if on_update not in ("reset", "ignore"):
        raise ValueError(f"on_update must be 'reset' or 'ignore', not {on_update!r}")


def final_counts(facts: DataFrame, keys: list[str], on_update: str = "reset",
                 order: str = "seq", out: str = "orders") -> DataFrame:
    """Count per group after all its facts: one row per group with any fact.

    With resets, the last UPDATE per group is found first (one small row per
    group, joined back by broadcast or, when large, a skew-split shuffle),
    then the later deltas are summed.
    """
    _check(on_update)
    d = delta()
    if on_update == "ignore":
        return facts.groupBy(*keys).agg(F.sum(d).cast("bigint").alias(out))
    resets = (facts.where(F.col("op") == "UPDATE").groupBy(*keys)
              .agg(F.max(order).alias("_reset_at")))
    counted = F.when(F.col("_reset_at").isNull() | (F.col(order) > F.col("_reset_at")), d).otherwise(0)
    return (facts.join(resets, keys, "left").groupBy(*keys)
            .agg(F.sum(counted).cast("bigint").alias(out)))


def running_counts(facts: DataFrame, keys: list[str], on_update: str = "reset",
                   order: str = "seq", out: str = "orders", block: int = DEFAULT_BLOCK,
                   start: DataFrame | None = None) -> DataFrame:
    """Each fact with its group's count right after it.

    ``start`` (``keys`` and ``orders``) gives the counts before the first fact; log
    positions are not negative.
    """
    _check(on_update)
    reset = (F.col("op") == "UPDATE") if on_update == "reset" else F.lit(False)
    prepared = facts.withColumn("_delta", delta()).withColumn("_reset", reset)
    if start is not None:
        before = start.select(*keys, F.lit(-1).cast("bigint").alias(order), F.col("orders").alias("_delta"),
                              F.lit(False).alias("_reset"))
        prepared = prepared.unionByName(before, allowMissingColumns=True)
    counted = running_reset_counts(prepared, keys, order, out=out, block=block).drop("_delta", "_reset")
    return counted if start is None else counted.where(F.col(order) >= 0)


def with_group_name(facts: DataFrame, name: str = "product_name") -> DataFrame:
    """Group lookup misses (null names) under the text 'null'."""
    return facts.withColumn(name, F.coalesce(F.col(name), F.lit(MISSING)))


def counter_mutations(named_facts: DataFrame, block: int = DEFAULT_BLOCK, days: DataFrame | None = None,
                      products: DataFrame | None = None) -> DataFrame:
    """What a live counter publishes after each fact: two key-value mutations.

    Key 'all_count' (kind STRING) gets the day's count as text; sorted set
    'product_count' (kind ZSET) gets the (day, product_name) count as the
    member's score.  Columns: (seq, key, kind, member, value, score).  ``days`` and
    ``products`` hold the counts (``orders``) from which they go on.
    """
    facts = with_group_name(named_facts)
    day = running_counts(facts, ["day"], out="_day_count", block=block, start=days)
    both = running_counts(day, ["day", "product_name"], out="_product_count", block=block, start=products)
    total = both.select("seq", F.lit("all_count").alias("key"), F.lit("STRING").alias("kind"),
                        F.lit(None).cast("string").alias("member"),
                        F.col("_day_count").cast("string").alias("value"),
                        F.lit(None).cast("double").alias("score"))
    board = both.select("seq", F.lit("product_count").alias("key"), F.lit("ZSET").alias("kind"),
                        F.col("product_name").alias("member"),
                        F.lit(None).cast("string").alias("value"),
                        F.col("_product_count").cast("double").alias("score"))
    return total.unionByName(board)


def last_total(named_facts: DataFrame, key: str = "all_count") -> DataFrame:
    """Final string state of the day-total key: (key, value).

    The last SET comes from the last fact (largest seq), and the running
    count right after a day's last fact is that day's final count.
    """
    last_day = named_facts.agg(F.max_by("day", "seq").alias("day"))
    daily = final_counts(named_facts, ["day"])
    return (daily.join(last_day, "day")
            .select(F.lit(key).alias("key"), F.col("orders").cast("string").alias("value")))


def final_board(named_facts: DataFrame, key: str = "product_count") -> DataFrame:
    """Final sorted-set state when each fact republishes its day's board.

    After a fact, every name seen that day so far is written with its
    running count, so a member's last write happens at the last fact of the
    latest-ending day it appears in, with that day's final count.  Columns:
    (key, member, score).
    """
    facts = with_group_name(named_facts)
    per_name = final_counts(facts, ["day", "product_name"])
    day_last = facts.groupBy("day").agg(F.max("seq").alias("_day_last"))
    return (per_name.join(day_last, "day").groupBy("product_name")
            .agg(F.max_by("orders", "_day_last").alias("score"))
            .select(F.lit(key).alias("key"), F.col("product_name").alias("member"),
                    F.col("score").cast("double").alias("score")))


def batch_summary(facts: DataFrame, keys: list[str], order: str = "seq") -> DataFrame:
    """What one batch of facts does to each group's counter.

    Per group: ``_reset`` (the batch holds an UPDATE), ``_add`` (the deltas
    after the batch's last UPDATE, or all of them) and ``_last_ts`` (the
    latest ``ts_ms``).  A counter ``c`` becomes ``_add`` after the batch if
    ``_reset``, else ``c + _add``.
    """
    resets = (facts.where(F.col("op") == "UPDATE").groupBy(*keys)
              .agg(F.max(order).alias("_reset_at")))
    after = F.when(F.col("_reset_at").isNull() | (F.col(order) > F.col("_reset_at")), delta()).otherwise(0)
    return (facts.join(resets, keys, "left").groupBy(*keys)
            .agg(F.max(F.col("_reset_at").isNotNull()).alias("_reset"),
                 F.sum(after).cast("bigint").alias("_add"),
                 F.max("ts_ms").alias("_last_ts")))
