"""Database change feeds landed as ``topic, key, value, seq`` envelopes.

``topic`` is ``server.db.table``, ``key`` the JSON of the primary-key
columns in declared order, and ``value`` the JSON envelope
``{before, after, source, op, ts_ms}`` (null for a tombstone after a delete).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from eventlens.functions.numbers import quote_numbers
from eventlens.sources.files import accepted

ENVELOPE_COLUMNS = ["topic", "key", "value", "seq"]
CHANGE_COLUMNS = ["op", "before", "after", "ts_ms", "db", "tbl", "keys", "after_json", "seq"]

# Envelope op codes and the change kinds they stand for: snapshot reads and
# creates insert, 'u' updates and 'd' deletes.
OP_KINDS = {"r": "INSERT", "c": "INSERT", "u": "UPDATE", "d": "DELETE"}

_ENVELOPE_SCHEMA = "op string, ts_ms variant, before variant, after variant"


def live_envelopes(*feeds: DataFrame) -> DataFrame:
    """Union of feeds without tombstones; redelivered copies still included."""
    union = reduce(lambda a, b: a.unionByName(b), [f.select(*ENVELOPE_COLUMNS) for f in feeds])
    return union.where(F.col("value").isNotNull())


def unique_envelopes(*feeds: DataFrame) -> DataFrame:
    """Union of feeds without tombstones, one envelope per (topic, seq).

    Equal envelopes of one table and ``seq`` are redelivered copies. Snapshot
    rows have no ``seq``, or share the one of the log position they were read
    at, and are told apart by their content.
    """
    return live_envelopes(*feeds).dropDuplicates(ENVELOPE_COLUMNS)


def read_change_feed(*feeds: DataFrame, startup: str = "initial", start: int = 0) -> DataFrame:
    """Envelopes of the feeds from a start position.

    ``startup='initial'`` returns every envelope: the snapshot reads and all
    later changes.  ``'latest'`` returns only envelopes whose ``ts_ms`` is
    after ``start`` (epoch milliseconds).  Tombstones are skipped and a
    repeated ``seq`` of one table counts once.
    """
    envelopes = unique_envelopes(*feeds)
    if startup == "initial":
        return envelopes
    if startup != "latest":
        raise ValueError(f"startup must be 'initial' or 'latest', not {startup!r}")
    ts_ms = F.get_json_object(F.col("value"), "$.ts_ms").try_cast("bigint")
    return envelopes.where(ts_ms > F.lit(start))


def _is_object_or_null(image, as_map):
    """True for an absent image, a JSON null or a JSON object (one that reads as a map)."""
    return image.isNull() | F.is_variant_null(image) | as_map.isNotNull()


def snapshot_envelopes(snapshot: DataFrame, topic: str, keys: list[str], ts_ms: int,
                       position: str | None = None) -> DataFrame:
    """Envelopes for a table snapshot: one 'r' (read) envelope per row.

    ``snapshot`` is the table as read from the database (``spark.read.jdbc``)
    or from Parquet; ``keys`` are its primary-key columns in declared order.
    ``seq`` comes from ``position`` when given, else it is null; every
    envelope carries ``ts_ms``.  Unioned with a log read from a later
    position, it gives the 'initial' startup: all rows, then the changes.
    """
    after = F.struct(*[F.col(c) for c in snapshot.columns])
    value = F.to_json(F.struct(F.lit(None).cast("string").alias("before"), after.alias("after"),
                               F.lit("r").alias("op"), F.lit(ts_ms).cast("bigint").alias("ts_ms")),
                      {"ignoreNullFields": "false"})
    return snapshot.select(
        F.lit(topic).alias("topic"),
        F.to_json(F.struct(*[F.col(k) for k in keys])).alias("key"),
        value.alias("value"),
        (F.col(position).cast("bigint") if position else F.lit(None).cast("bigint")).alias("seq"))


def parse_change_envelopes(envelopes: DataFrame) -> DataFrame:
    """Decode every envelope into a change row, flagging malformed ones.

    ``db`` and ``tbl`` are the second and third parts of the topic; ``keys``
    lists the key JSON's field names in order.  ``before`` and ``after`` map
    column names to JSON values as text, and ``after_json`` keeps the after
    image as JSON so value types survive.  Any op other than r, c, u, d, or
    a value that is not an envelope object, is an error.
    """
    env = F.from_json(F.col("value"), _ENVELOPE_SCHEMA)
    image_type = "map<string,string>"
    # Parsed numbers lose trailing zeros and exponents; where there may be any, a second parse reads them as text.
    written = F.from_json(F.when(F.col("value").rlike(r"[:,\[]\s*-?[0-9]+[.eE]"), quote_numbers(F.col("value"))),
                          f"before {image_type}, after {image_type}")

    def image(name: str) -> Column:
        parsed = F.try_variant_get(env[name], "$", image_type)
        exact = F.transform_values(parsed, lambda k, v: F.when(
            v.rlike(r"^-?[0-9]"), F.coalesce(F.try_element_at(written[name], k), v)).otherwise(v))
        return F.when(written.isNotNull(), exact).otherwise(parsed)

    before, after = image("before"), image("after")
    ts_ms = F.try_variant_get(env["ts_ms"], "$", "bigint")
    op = env["op"]
    kind = F.lit(None).cast("string")
    for code, name in OP_KINDS.items():
        kind = F.when(op == code, F.lit(name)).otherwise(kind)
    topic_parts = F.split(F.col("topic"), r"\.")
    error = (F.when(env.isNull(), F.lit("value is not a JSON object"))
             .when(kind.isNull(), F.concat(F.lit("unknown op "), F.coalesce(op, F.lit("null"))))
             .when(ts_ms.isNull(), F.lit("bad ts_ms"))
             .when(~_is_object_or_null(env["before"], before) | ~_is_object_or_null(env["after"], after),
                   F.lit("row image is not an object")))
    return envelopes.select(
        *ENVELOPE_COLUMNS,
        kind.alias("op"), before.alias("before"), after.alias("after"), ts_ms.alias("ts_ms"),
        F.get(topic_parts, 1).alias("db"), F.get(topic_parts, 2).alias("tbl"),
        F.json_object_keys(F.col("key")).alias("keys"),
        F.when(~F.is_variant_null(env["after"]), F.to_json(env["after"])).alias("after_json"),
        error.alias("error"))


def decode_change_feed(envelopes: DataFrame, on_error: str = "quarantine",
                       unique: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed change rows of the well-formed envelopes (see parse_change_envelopes).

    With ``unique``, redelivered copies (equal in topic, seq and content) are dropped
    after decoding: copies decode alike, and deduplicating the decoded rows
    lets every consumer of the result share one shuffle instead of decoding
    the JSON again behind it.  ``keep`` names envelope columns to return as well.
    """
    rows = accepted(parse_change_envelopes(envelopes), [*CHANGE_COLUMNS, "topic", *keep], on_error)
    if unique:
        rows = rows.dropDuplicates(["topic", "seq", "op", "ts_ms", "after_json"])
    return rows.select(*CHANGE_COLUMNS, *keep)
