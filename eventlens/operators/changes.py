"""Change rows to target actions: table filters, row images, documents, hashes.

All expressions work on the ``before``/``after`` maps and ``keys`` array of
decoded change rows, so no row leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from eventlens.functions.hashing import java_string_hash

# Order of operations sharing one millisecond when applying changes:
# deletes first, then inserts, then updates.
OP_RANK = {"DELETE": 1, "INSERT": 2, "UPDATE": 3}


def table_patterns(tables: str) -> list[str]:
    """Entries of a comma-separated ``db.table`` list; spaces around entries ignored."""
    return [t.strip() for t in tables.split(",") if t.strip()]


def filter_tables(changes: DataFrame, tables: str) -> DataFrame:
    """Changes whose ``db.tbl`` fully matches one of the listed regular expressions."""
    name = F.concat_ws(".", F.col("db"), F.col("tbl"))
    patterns = table_patterns(tables)
    if not patterns:
        return changes.where(F.lit(False))
    anchored = "|".join(f"(?:{p})" for p in patterns)
    return changes.where(name.rlike(f"^(?:{anchored})\\z") & F.col("db").isNotNull()
                         & F.col("tbl").isNotNull())


def current_image() -> Column:
    """The after image, or the before image when after is null."""
    return F.when(F.col("after").isNotNull(), F.col("after")).otherwise(F.col("before"))


def current_row_image(changes: DataFrame, columns: list[str]) -> DataFrame:
    """Add each named column read from the current row image (text, null if absent)."""
    image = current_image()
    return changes.select("*", *[F.try_element_at(image, F.lit(c)).alias(c) for c in columns])


def _key_values(image: Column, names: Column) -> Column:
    return F.transform(names, lambda k: F.coalesce(F.try_element_at(image, k), F.lit("null")))


def document_actions(changes: DataFrame) -> DataFrame:
    """Search-index actions: (index, id, body, op, ts_ms, seq).

    ``index`` is ``db_tbl``; ``id`` is '_' then the key values joined by '_'
    in key order, read from the before image of a DELETE and the after
    image otherwise (null values written 'null', '_' not escaped).  ``body``
    is the after image as JSON without null-valued columns, value types
    kept; a DELETE has no body.
    """
    image = F.when(F.col("op") == "DELETE", F.col("before")).otherwise(F.col("after"))
    doc_id = F.concat(F.lit("_"), F.array_join(_key_values(image, F.col("keys")), "_"))
    fields = F.from_json(F.col("after_json"), "map<string,variant>")
    body = F.to_json(F.map_filter(fields, lambda k, v: ~F.is_variant_null(v)))
    return changes.select(
        F.concat(F.col("db"), F.lit("_"), F.col("tbl")).alias("index"),
        doc_id.alias("id"),
        F.when(F.col("op") != "DELETE", body).alias("body"),
        "op", "ts_ms", "seq")


def hash_key_order(keys: Column) -> Column:
    """Key column names sorted by Java string hash, ties kept in key order."""
    tagged = F.transform(keys, lambda k, i: F.struct(java_string_hash(k).alias("h"),
                                                     i.alias("i"), k.alias("k")))
    return F.transform(F.array_sort(tagged), lambda x: x["k"])


def hash_mutations(changes: DataFrame) -> DataFrame:
    """Key-value hash mutations: (tbl, seq, key, kind, fields, op, ts_ms).

    ``key`` is ``db_tbl_`` followed by each key value and '_', the columns
    ordered by the Java hash of their names; values come from the before
    image unless it is null or empty.  ``fields`` is the after image as
    text with nulls written 'null'; a DELETE has none.
    """
    image = F.when(F.col("before").isNull() | (F.size(F.col("before")) == 0),
                   F.col("after")).otherwise(F.col("before"))
    values = _key_values(image, hash_key_order(F.col("keys")))
    key = F.concat(F.col("db"), F.lit("_"), F.col("tbl"), F.lit("_"),
                   F.array_join(F.transform(values, lambda v: F.concat(v, F.lit("_"))), ""))
    fields = F.transform_values(F.col("after"), lambda k, v: F.coalesce(v, F.lit("null")))
    return changes.select(
        "tbl", "seq", key.alias("key"), F.lit("HASH").alias("kind"),
        F.when(F.col("op") != "DELETE", fields).alias("fields"),
        "op", "ts_ms")


def apply_position(op: str = "op", ts_ms: str = "ts_ms") -> Column:
    """pos = ts_ms * 10 + r, with r 1 for DELETE, 2 for INSERT, 3 for UPDATE."""
    rank = F.lit(None).cast("bigint")
    for name, r in OP_RANK.items():
        rank = F.when(F.col(op) == name, F.lit(r)).otherwise(rank)
    return F.col(ts_ms) * 10 + rank


def apply_sequence(order: str = "pos") -> list[Column]:
    """Sort key of actions on one target: (pos, seq), or seq alone for ``order='seq'``."""
    if order == "pos":
        return [F.col("pos"), F.col("seq")]
    if order == "seq":
        return [F.col("seq")]
    raise ValueError(f"order must be 'pos' or 'seq', not {order!r}")


def order_change_batches(actions: DataFrame, target: list[str] | None = None,
                         order: str = "pos") -> DataFrame:
    """Number each target's actions in apply order (apply_order 1, 2, ...).

    One target's actions are few (one row's changes), so the window per
    target key spreads evenly; a hot table does not gather in one task.
    """
    target = target or ["index", "id"]
    with_pos = actions.withColumn("pos", apply_position())
    w = Window.partitionBy(*target).orderBy(*apply_sequence(order))
    return with_pos.withColumn("apply_order", F.row_number().over(w))
