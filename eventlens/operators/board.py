"""The product board key as of an instant, with rename-set expiry.

The live board is one sorted-set key.  Each order change writes its
product's (day, name) count.  A rename clears the key, republishes the
rename day's board with the counts moved to the new name, and sets the key
to expire at 23:59:59 that day; the expiry clears it again, and later
writes start a fresh key without expiry.  Reading the key at instant ``T``
therefore needs only the facts since it was last cleared:

* before the last rename's deadline: the rename day's facts up to ``T``;
* after it (or with no rename): the facts after the deadline up to ``T``.

Names are those known at ``T`` (at the end of a fact's day for earlier
days), and each member's score is the count of its latest day in scope.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from eventlens.functions.time import MS_PER_DAY, day_end_ms, utc_day_of_ms
from eventlens.operators import counters, enrich
from eventlens.operators.changes import current_image

BOARD_KEY = "product_count"


def board_as_of(facts: DataFrame, history: DataFrame, as_of_ms: int) -> DataFrame:
    """Members of the board key at ``as_of_ms``: (key, member, score, expire_at).

    ``expire_at`` is the key's deadline in epoch seconds while one is set.
    """
    last = (enrich.renames(history).where(F.col("ts_ms") <= F.lit(as_of_ms))
            .agg(F.max_by("ts_ms", F.struct("ts_ms")).alias("ts_ms")).first()["ts_ms"])
    if last is not None:
        rename_day = last // MS_PER_DAY
        deadline_ms = (rename_day + 1) * MS_PER_DAY - 1000
    upto = facts.where(F.col("ts_ms") <= F.lit(as_of_ms))
    if last is not None and as_of_ms < deadline_ms:
        scope = upto.where(F.unix_date("day") == F.lit(rename_day))
        expire_at = F.lit(deadline_ms // 1000).cast("bigint")
    else:
        scope = upto if last is None else upto.where(F.col("ts_ms") > F.lit(deadline_ms))
        expire_at = F.lit(None).cast("bigint")
    label_time = F.least(F.lit(as_of_ms).cast("bigint"), day_end_ms(F.col("day")) - 1)
    days = scope.select("day").distinct()
    day_facts = upto.join(days, "day", "left_semi")
    labelled = enrich.labels_at(day_facts, label_time, history)
    counts = counters.final_counts(labelled, ["day", "product_name"])
    in_scope = (enrich.labels_at(scope, label_time, history)
                .groupBy("product_name").agg(F.max("day").alias("day")))
    return (in_scope.join(counts, ["day", "product_name"])
            .select(F.lit(BOARD_KEY).alias("key"), F.col("product_name").alias("member"),
                    F.col("orders").cast("double").alias("score"), expire_at.alias("expire_at")))


def latest_fact_time(facts: DataFrame) -> int | None:
    """The largest ``ts_ms`` among facts (one aggregate row)."""
    return facts.agg(F.max("ts_ms")).first()[0]


def board_writes(board: DataFrame, facts: DataFrame, renames: DataFrame, changes: DataFrame) -> DataFrame:
    """What a live store must be told after a batch of labelled ``facts`` and product ``changes``.

    Each (day, name) that the facts touch gets its score from ``board``. A day on which
    one of the changes renamed a product is cleared, written whole under the new
    names, and set to expire at 23:59:59. Columns: (key, op, member, score,
    expire_at, pos, seq), to be applied in order of ``pos`` and ``seq``.
    """
    image = current_image()
    batch = changes.select(F.try_element_at(image, F.lit("product_id")).alias("product_id"), "ts_ms")
    renamed = renames.join(batch, ["product_id", "ts_ms"], "left_semi").select(utc_day_of_ms(F.col("ts_ms")).alias("day")).distinct()
    touched = facts.select("day", "product_name").distinct().join(renamed, "day", "left_anti")
    scores = board.join(touched, ["day", "product_name"], "left_semi").unionByName(board.join(renamed, "day", "left_semi"))

    def step(rows: DataFrame, op: str, order: int, **values) -> DataFrame:
        return rows.select(F.lit(BOARD_KEY).alias("key"), F.lit(op).alias("op"),
                           *(values.get(n, F.lit(None)).cast(t).alias(n)
                             for n, t in (("member", "string"), ("score", "double"), ("expire_at", "bigint"))),
                           F.unix_date("day").cast("bigint").alias("pos"), F.lit(order).cast("bigint").alias("seq"))
    return (step(renamed, "DELETE", 0)
            .unionByName(step(scores, "SET", 1, member=F.col("product_name"), score=F.col("orders")))
            .unionByName(step(renamed, "EXPIRE", 2, expire_at=day_end_ms(F.col("day")) / 1000 - 1)))
