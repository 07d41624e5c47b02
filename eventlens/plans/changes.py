"""Change-feed jobs: reading, decoding and shaping database changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventlens.operators import changes as ops
from eventlens.sources.position import FeedCopy
from eventlens.sources import decode_change_feed as decode, live_envelopes, read_change_feed as read_feed, read_raw_table

FEED_TABLES = ("order_changes", "product_changes")


def feeds(spark: SparkSession, tables_dir: str, names=FEED_TABLES) -> list[DataFrame]:
    """The landed change-feed tables."""
    return [read_raw_table(spark, tables_dir, n) for n in names]


def read_change_feed(spark: SparkSession, tables_dir: str, startup: str = "initial",
                     start: int = 0) -> DataFrame:
    """Envelopes of both feeds from a start position (topic, key, value, seq)."""
    return read_feed(*feeds(spark, tables_dir), startup=startup, start=start)


def copy_new_changes(spark: SparkSession, tables_dir: str, copied: str) -> DataFrame:
    """Add the envelopes that came since the last run to the copy at ``copied``; returns these."""
    return FeedCopy(spark, copied).advance(dict(zip(FEED_TABLES, feeds(spark, tables_dir))))


def live_changes(spark: SparkSession, tables_dir: str, names=FEED_TABLES, startup: str = "initial",
                 start: int = 0) -> DataFrame:
    """Envelopes of the named feeds from a start position, copies not yet removed."""
    envelopes = live_envelopes(*feeds(spark, tables_dir, names))
    if startup == "latest":
        ts_ms = F.get_json_object(F.col("value"), "$.ts_ms").try_cast("bigint")
        return envelopes.where(ts_ms > F.lit(start))
    if startup != "initial":
        raise ValueError(f"startup must be 'initial' or 'latest', not {startup!r}")
    return envelopes


def decoded_changes(spark: SparkSession, tables_dir: str, names=FEED_TABLES,
                    on_error: str = "quarantine", startup: str = "initial",
                    start: int = 0) -> DataFrame:
    """Typed change rows of the named feeds, one per envelope."""
    return decode(live_changes(spark, tables_dir, names, startup, start), on_error, unique=True)


def table_changes(spark: SparkSession, tables_dir: str, tables: str, names=FEED_TABLES) -> DataFrame:
    """Typed changes of the named tables only; the JSON of others is not parsed."""
    parts = F.split("topic", r"\.")
    named = live_changes(spark, tables_dir, names).withColumns({"db": F.get(parts, 1), "tbl": F.get(parts, 2)})
    return decode(ops.filter_tables(named, tables), unique=True)


def decode_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed change rows of both feeds, malformed envelopes quarantined."""
    return decoded_changes(spark, tables_dir)


def filter_change_tables(spark: SparkSession, tables_dir: str,
                         tables: str = " shop.order_items , shop.cart_.* ") -> DataFrame:
    """Changes of the tables matching a comma-separated list of db.table patterns."""
    return table_changes(spark, tables_dir, tables)


def order_item_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded changes of shop.order_items."""
    return table_changes(spark, tables_dir, "shop.order_items", ("order_changes",))


def current_row_image(spark: SparkSession, tables_dir: str,
                      columns: tuple[str, ...] = ("product_id",)) -> DataFrame:
    """Order-item changes with named columns read from the current row image."""
    rows = ops.current_row_image(order_item_changes(spark, tables_dir), list(columns))
    return rows.select("seq", "op", "ts_ms", *columns)


def document_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search-index actions of every change (index, id, body, op, ts_ms, seq)."""
    return ops.document_actions(decoded_changes(spark, tables_dir))


def hash_mutations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key-value hash mutations of every change."""
    return ops.hash_mutations(decoded_changes(spark, tables_dir))


def order_change_batches(spark: SparkSession, tables_dir: str, order: str = "pos") -> DataFrame:
    """Document actions numbered in apply order per (index, id)."""
    ordered = ops.order_change_batches(document_actions(spark, tables_dir), order=order)
    return ordered.select("index", "id", "seq", "op", "ts_ms", "pos",
                          F.col("apply_order").cast("int").alias("apply_order"))
