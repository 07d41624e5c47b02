"""Fold ordered mutations into target tables: documents, hashes, strings, scores.

Each target row depends only on the last mutation(s) touching its key, so
every fold is a ``max_by`` aggregation over a (position, seq) order key:
partial aggregates run map-side and no key's history is sorted in one task.
Applying the same mutations twice gives the same target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from eventlens.operators.changes import apply_position


def _order_key(order: str) -> F.Column:
    if order == "pos":
        return F.struct(F.col("pos").alias("pos"), F.col("seq").alias("seq"))
    if order == "seq":
        return F.struct(F.col("seq").alias("seq"))
    raise ValueError(f"order must be 'pos' or 'seq', not {order!r}")


def _with_pos(df: DataFrame) -> DataFrame:
    return df if "pos" in df.columns else df.withColumn("pos", apply_position())


def last_document_actions(actions: DataFrame, order: str = "pos") -> DataFrame:
    """The last action per (index, id): (index, id, op, body, last)."""
    acts = _with_pos(actions)
    last = F.max_by(F.struct(F.col("op"), F.col("body")), _order_key(order))
    return (acts.groupBy("index", "id")
            .agg(last.alias("_last"), F.max(_order_key(order)).alias("last"))
            .select("index", "id", "_last.op", "_last.body", "last"))


def apply_documents(actions: DataFrame, target: DataFrame | None = None,
                    order: str = "pos") -> DataFrame:
    """Documents after applying actions: (index, id, body).

    INSERT and UPDATE replace the whole document and DELETE removes it.  With
    a ``target``, documents no action touches stay as they are.
    """
    last = last_document_actions(actions, order)
    applied = last.where(F.col("op") != "DELETE").select("index", "id", "body")
    if target is None:
        return applied
    untouched = target.join(last.select("index", "id"), ["index", "id"], "left_anti")
    return untouched.select("index", "id", "body").unionByName(applied)


def _hash_state(mutations: DataFrame, order: str):
    muts = _with_pos(mutations)
    okey = _order_key(order)
    deletes = (muts.where(F.col("op") == "DELETE").groupBy("key")
               .agg(F.max(okey).alias("_deleted_at")))
    writes = (muts.where(F.col("op") != "DELETE")
              .select("key", okey.alias("_at"), F.explode("fields").alias("field", "value"))
              .groupBy("key", "field")
              .agg(F.max_by("value", "_at").alias("value"), F.max("_at").alias("_written_at")))
    return deletes, writes


def apply_hashes(mutations: DataFrame, target: DataFrame | None = None,
                 order: str = "pos") -> DataFrame:
    """Hash fields after applying mutations: (key, field, value).

    INSERT and UPDATE merge their fields into the key's hash (equal names
    overwritten, others kept); DELETE removes the whole key.  A field is
    present when its last write comes after the key's last delete.  With a
    ``target``, its fields survive unless the key was deleted or the field
    rewritten.
    """
    deletes, writes = _hash_state(mutations, order)
    live = (writes.join(deletes, "key", "left")
            .where(F.col("_deleted_at").isNull() | (F.col("_written_at") > F.col("_deleted_at")))
            .select("key", "field", "value"))
    if target is None:
        return live
    kept = (target.select("key", "field", "value")
            .join(deletes.select("key"), "key", "left_anti")
            .join(writes.select("key", "field"), ["key", "field"], "left_anti"))
    return kept.unionByName(live)


def apply_strings(mutations: DataFrame, order: str = "seq") -> DataFrame:
    """String keys after SET mutations (last write wins) and deletes: (key, value)."""
    okey = _order_key(order)
    last = mutations.groupBy("key").agg(F.max_by(F.struct("op", "value"), okey).alias("_l"))
    return last.where(F.col("_l.op") != "DELETE").select("key", F.col("_l.value").alias("value"))


def apply_scores(mutations: DataFrame, order: str = "seq") -> DataFrame:
    """Sorted-set members after ZADD mutations: (key, member, score).

    A write overwrites the member's score; members stay until their key is
    deleted (a DELETE row with a null member removes the key).
    """
    okey = _order_key(order)
    deletes = (mutations.where(F.col("op") == "DELETE").groupBy("key")
               .agg(F.max(okey).alias("_deleted_at")))
    writes = (mutations.where(F.col("op") != "DELETE").groupBy("key", "member")
              .agg(F.max_by("score", okey).alias("score"), F.max(okey).alias("_at")))
    return (writes.join(deletes, "key", "left")
            .where(F.col("_deleted_at").isNull() | (F.col("_at") > F.col("_deleted_at")))
            .select("key", "member", "score"))


ORDER_KEY = StructType([StructField("pos", LongType()), StructField("seq", LongType())])
DOCUMENT_UPDATES = StructType([StructField(n, StringType()) for n in ("index", "id", "op", "body")]
                              + [StructField("last", ORDER_KEY)])
HASH_UPDATES = StructType([StructField(n, StringType()) for n in ("key", "field", "value")]
                          + [StructField("last", ORDER_KEY)])


def last_documents(updates: DataFrame) -> DataFrame:
    """The last of each document's updates (index, id, op, body, last), whatever order they came in."""
    return (updates.groupBy("index", "id")
            .agg(F.max_by(F.struct("op", "body"), "last").alias("_w"), F.max("last").alias("last"))
            .select("index", "id", "_w.op", "_w.body", "last"))


def live_documents(updates: DataFrame) -> DataFrame:
    return updates.where(F.col("op") != "DELETE").select("index", "id", "body")


def hash_updates(mutations: DataFrame, order: str = "pos") -> DataFrame:
    """Net effect of hash mutations (key, field, value, last); a null field stands for a delete of the key."""
    deletes, writes = _hash_state(mutations, order)
    return (writes.select("key", "field", "value", F.col("_written_at").alias("last"))
            .unionByName(deletes.select("key", F.col("_deleted_at").alias("last")), allowMissingColumns=True))


def last_fields(updates: DataFrame) -> DataFrame:
    """The last write of each field that no later delete of its key removed, and each key's last delete."""
    last = updates.groupBy("key", "field").agg(F.max_by("value", "last").alias("value"), F.max("last").alias("last"))
    gone = last.where("field is null").select("key", F.col("last").alias("_gone"))
    return (last.join(gone, "key", "left").where("field is null or _gone is null or last > _gone").drop("_gone"))


def live_fields(updates: DataFrame) -> DataFrame:
    return updates.where("field is not null").select("key", "field", "value")


def expire_keys(mutations: DataFrame, as_of_ms: int, ts: str = "ts_ms") -> DataFrame:
    """Mutations as of ``as_of_ms`` with key expiry turned into deletes.

    A non-DELETE mutation with a positive ``expire_at`` (epoch seconds) gives
    its key that deadline; later writes keep it, except a STRING write
    (``kind='STRING'``) or a DELETE, which clear it, and a newer deadline,
    which replaces it.  A deadline reached by ``as_of_ms`` with nothing
    clearing or replacing it first acts as a DELETE at that instant.
    Returns the mutations up to ``as_of_ms`` plus those synthetic deletes
    (op 'DELETE', ``seq`` null), ready for the folds above when ordered by
    (``ts``, seq).

    Only deadline-setting and clearing mutations are windowed per key;
    ordinary writes, however many a key gets, are not.
    """
    upto = mutations.where(F.col(ts) <= F.lit(as_of_ms))
    sets_deadline = (F.col("op") != "DELETE") & (F.coalesce(F.col("expire_at"), F.lit(0)) > 0)
    clears = (F.col("op") == "DELETE") | (F.col("kind") == "STRING")
    events = upto.where(sets_deadline | clears).select(
        "key", F.col(ts).alias("_t"), "seq",
        F.when(sets_deadline, F.col("expire_at") * 1000).alias("_deadline_ms"))
    w = Window.partitionBy("key").orderBy("_t", "seq")
    nxt = events.withColumn("_next_t", F.lead("_t").over(w))
    fired = nxt.where(F.col("_deadline_ms").isNotNull() & (F.col("_deadline_ms") <= F.lit(as_of_ms))
                      & (F.col("_next_t").isNull() | (F.col("_next_t") > F.col("_deadline_ms"))))
    expiries = fired.select("key", F.col("_deadline_ms").alias(ts))
    filler = {c: F.lit(None).cast(t) for c, t in upto.dtypes if c not in ("key", ts)}
    filler["op"] = F.lit("DELETE")
    synthetic = expiries.select("key", ts, *[v.alias(c) for c, v in filler.items()]).select(*upto.columns)
    return upto.unionByName(synthetic)
