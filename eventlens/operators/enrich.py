"""Attach product names to order-item facts.

Three ways to name a fact's product: a lookup in the key-value store's
product hashes (``lookup_enrich``), the name known at the fact's time from
the product change feed (``changelog_enrich``), and the name valid at the
end of the fact's day (``end_of_day_labels``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from eventlens.functions.time import day_end_ms, utc_day_of_ms
from eventlens.operators.changes import current_image
from eventlens.operators.scan import last_before

MISSING = "null"
BLOCK_MS = 3_600_000  # of one product's facts and changes that a task sorts


def order_facts(order_item_changes: DataFrame, *more: Column) -> DataFrame:
    """Facts of order-item changes: (seq, op, ts_ms, product_id, day), and ``more`` columns.

    ``product_id`` comes from the after image, or the before image when after
    is null; ``day`` is the UTC date of ``ts_ms``.
    """
    return order_item_changes.select(
        "seq", "op", "ts_ms",
        F.try_element_at(current_image(), F.lit("product_id")).alias("product_id"),
        utc_day_of_ms(F.col("ts_ms")).alias("day"), *more)


def product_names_from_hashes(kv: DataFrame, prefix: str = "shop_product_") -> DataFrame:
    """(lookup_key, product_name) of the product hashes in a key-value dump."""
    return (kv.where((F.col("field") == "product_name") & F.col("key").startswith(prefix))
            .select(F.col("key").alias("_lookup_key"), F.col("value").alias("product_name"))
            .dropDuplicates(["_lookup_key"]))


def lookup_enrich(facts: DataFrame, kv: DataFrame, prefix: str = "shop_product_") -> DataFrame:
    """Add ``product_name`` from the hash at ``<prefix><product_id>_``; a miss gives null."""
    names = product_names_from_hashes(kv, prefix)
    keyed = facts.withColumn("_lookup_key", F.concat(F.lit(prefix), F.col("product_id"), F.lit("_")))
    return keyed.join(names, "_lookup_key", "left").drop("_lookup_key")


def name_history(product_changes: DataFrame) -> DataFrame:
    """Validity intervals of product names: (product_id, valid_from, valid_to, name, seq).

    Each change sets its product's name to the after image's name, or the
    before image's for a delete (a delete removes nothing).  A name holds
    from its change's ``ts_ms`` until the product's next change in
    (ts_ms, seq) order; a superseded change in the same millisecond gets an
    empty interval.
    """
    image = current_image()
    changes = product_changes.select(
        F.try_element_at(image, F.lit("product_id")).alias("product_id"),
        "ts_ms", "seq",
        F.try_element_at(image, F.lit("product_name")).alias("name"))
    w = Window.partitionBy("product_id").orderBy("ts_ms", "seq")
    return changes.select(
        "product_id", F.col("ts_ms").alias("valid_from"),
        F.lead("ts_ms").over(w).alias("valid_to"), "name", "seq")


def names_at(rows: DataFrame, history: DataFrame, at: str, out: str) -> DataFrame:
    """Add ``out``, a struct of the name that ``product_id`` had at instant ``at`` (epoch ms); null if it had none yet."""
    changes = history.select(F.col("product_id").alias("key"), F.col("valid_from").alias("at"), "seq",
                             F.col("name").alias("value"))
    return last_before(rows, changes, "product_id", at, out, BLOCK_MS)


def changelog_enrich(facts: DataFrame, history: DataFrame, out: str = "product_name") -> DataFrame:
    """Add the product name known at each fact's ``ts_ms`` (dimension first on ties).

    A fact with no earlier dimension change gets the text 'null'.
    """
    named = names_at(facts, history, "ts_ms", "_name")
    return named.withColumn(out, F.coalesce("_name.value", F.lit(MISSING))).drop("_name")


def labels_at(facts: DataFrame, at: F.Column, history: DataFrame, out: str = "product_name") -> DataFrame:
    """Label each fact with its product's name as of instant ``at`` (epoch ms).

    A fact whose product is unknown at its own time is labelled 'null'; the
    others take the name of the latest change at or before ``at``, so a
    rename moves the counts of earlier facts to the new name.  Facts share few
    instants (such as the ends of days), so names are found once for each
    product and instant.
    """
    timed = facts.withColumn("_label_at", at)
    first = history.groupBy("product_id").agg(F.min("valid_from").alias("_known_from"))
    names = names_at(timed.select("product_id", "_label_at").distinct(), history, "_label_at", "_name")
    named = timed.join(names.join(first, "product_id"), ["product_id", "_label_at"], "left")
    label = F.when(F.col("_known_from") <= F.col("ts_ms"), F.col("_name.value"))
    return named.select(*facts.columns, F.coalesce(label, F.lit(MISSING)).alias(out))


def end_of_day_labels(facts: DataFrame, history: DataFrame, out: str = "product_name") -> DataFrame:
    """Label each fact with its product's name at the end of its UTC day.

    A fact whose product is unknown at its own time is labelled 'null'; the
    others take the name of the latest change before the next UTC midnight,
    so a rename moves that day's count to the new name while earlier days
    keep the old one.
    """
    return labels_at(facts, day_end_ms(F.col("day")) - 1, history, out)


def renames(history: DataFrame) -> DataFrame:
    """Changes that give an already named product a different name: (product_id, ts_ms, name)."""
    w = Window.partitionBy("product_id").orderBy("valid_from", "seq")
    prev = history.withColumn("_prev", F.lag("name").over(w)).withColumn(
        "_has_prev", F.lag(F.lit(True)).over(w))
    return (prev.where(F.col("_has_prev") & ~F.col("_prev").eqNullSafe(F.col("name")))
            .select("product_id", F.col("valid_from").alias("ts_ms"), "name"))
