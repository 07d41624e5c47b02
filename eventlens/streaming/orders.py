"""Live order streams: expiring counters, the rename-following board, refreshed lookups."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from eventlens.functions.durations import duration_us
from eventlens.functions.time import utc_day_of_ms
from eventlens.operators import counters, enrich
from eventlens.operators import changes as ops
from eventlens.operators import sinks
from eventlens.operators.board import board_writes
from eventlens.sources.changes import decode_change_feed, live_envelopes
from eventlens.sources.files import read_table
from eventlens.streaming import schemas
from eventlens.streaming.dimension import ProductStore
from eventlens.streaming.landing import run_changes
from eventlens.streaming.outbox import Outbox
from eventlens.streaming.runner import (
    StreamDirs, latest_state, read_batches, read_state, write_batch,
)

COUNTER_SCHEMA = schemas.COUNTERS
CLOCK_SCHEMA = schemas.FEED_CLOCK


def _order_item_facts(batch: DataFrame) -> DataFrame:
    return enrich.order_facts(ops.filter_tables(decode_change_feed(batch), "shop.order_items"))


def _scoped(summary: DataFrame, scope: str) -> DataFrame:
    name = F.col("product_name") if "product_name" in summary.columns else F.lit(None).cast("string")
    return summary.select("day", F.lit(scope).alias("scope"), name.alias("product_name"),
                          "_reset", "_add", "_last_ts")


def live_counters(spark: SparkSession, source_dir: str, dirs: StreamDirs, kv: DataFrame,
                  ttl: str = "2 days", max_files_per_trigger: int | None = None,
                  client: Callable | None = None) -> DataFrame:
    """Daily order counters ('all' per day, 'product' per day and looked-up name).

    The counters live in a state table carried from batch to batch; each
    batch publishes the counters it changed.  An entry expires ``ttl`` after
    its last write, measured on the feed's ``ts_ms``.  The named changes are
    written to ``enriched``, and both counters after every single change to the
    outbox, which ``client`` sends to a key-value store.  Returns the final
    counters (day, scope, product_name, orders).
    """
    ttl_ms, outbox = duration_us(ttl) // 1000, Outbox(dirs, client)

    def process(batch: DataFrame, batch_id: int) -> None:
        # Snapshot rows without a log position come before all changes.
        items = _order_item_facts(batch).withColumn("seq", F.coalesce("seq", F.lit(0)))
        facts = counters.with_group_name(enrich.lookup_enrich(items, kv)).persist()
        summary = _scoped(counters.batch_summary(facts, ["day"]), "all").unionByName(
            _scoped(counters.batch_summary(facts, ["day", "product_name"]), "product"))
        counted = read_state(spark, dirs.state("counters"), batch_id, COUNTER_SCHEMA)
        write_batch(facts, dirs.output("enriched"), batch_id)
        outbox.publish(counters.counter_mutations(
            facts, days=counted.where("scope = 'all'"), products=counted.where("scope = 'product'"))
            .withColumns({"op": F.lit("SET"), "pos": F.col("seq")}), batch_id)
        prev = counted.alias("p")
        s = summary.alias("s")
        on = ((F.col("p.day") == F.col("s.day")) & (F.col("p.scope") == F.col("s.scope"))
              & F.col("p.product_name").eqNullSafe(F.col("s.product_name")))
        joined = prev.join(s, on, "full_outer")
        count = F.when(F.col("s._reset"), F.col("s._add")).otherwise(
            F.coalesce(F.col("p.orders"), F.lit(0)) + F.coalesce(F.col("s._add"), F.lit(0)))
        merged = joined.select(
            F.coalesce("p.day", "s.day").alias("day"), F.coalesce("p.scope", "s.scope").alias("scope"),
            F.when(F.col("p.scope").isNotNull(), F.col("p.product_name")).otherwise(F.col("s.product_name"))
            .alias("product_name"),
            count.cast("bigint").alias("orders"),
            F.greatest("p.last_ts", "s._last_ts").alias("last_ts"),
            F.col("s.scope").isNotNull().alias("_touched")).persist()
        clock = read_state(spark, dirs.state("clock"), batch_id, CLOCK_SCHEMA).first()
        batch_max = facts.agg(F.max("ts_ms")).first()[0]
        known = [v for v in ((clock["max_ts"] if clock else None), batch_max) if v is not None]
        now = max(known) if known else None
        live = merged if now is None else merged.where(F.col("last_ts") > F.lit(now - ttl_ms))
        write_batch(merged.where("_touched").drop("_touched"), dirs.output("published"), batch_id)
        dirs.keep(live.drop("_touched"), "counters", batch_id)
        dirs.keep(spark.createDataFrame([(now,)], CLOCK_SCHEMA), "clock", batch_id)
        merged.unpersist()
        facts.unpersist()

    run_changes(spark, source_dir, dirs, process, ("order_changes",), max_files_per_trigger)
    return latest_state(spark, dirs.state("counters"), COUNTER_SCHEMA).drop("last_ts")


def count_live_orders(spark: SparkSession, source_dir: str, dirs: StreamDirs, **options) -> DataFrame:
    """Live counters whose names come from the key-value dump beside the feeds."""
    return live_counters(spark, source_dir, dirs, read_table(spark, source_dir, "kv_export"), **options)


def name_live_orders(spark: SparkSession, source_dir: str, dirs: StreamDirs, **options) -> DataFrame:
    """Order-item changes named from the product hashes, which are reloaded as they age."""
    store = ProductStore(spark, source_dir, dirs.state("store"))
    return refreshing_enrich(spark, source_dir, dirs, store.refresh, **options)


def live_order_counters_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expiring live counters of the order-change table read as a stream."""
    return live_counters(spark, tables_dir, StreamDirs.fresh(spark, "live-counters"),
                         read_table(spark, tables_dir, "kv_export"))


CHANGE_SCHEMA = schemas.CHANGE
FACT_SCHEMA = schemas.FACT
BOARD_SCHEMA = schemas.BOARD


def rename_following_board(spark: SparkSession, source_dir: str, dirs: StreamDirs,
                           max_files_per_trigger: int | None = None, client: Callable | None = None) -> DataFrame:
    """Daily order board labelled by end-of-day product names, from both feeds as streams.

    Facts are kept by day.  Each batch recomputes, and reads, the days of its
    facts and those that its product changes can affect: the day of a change
    and later ones.  So the result does not depend on which batch a change
    arrives in.  ``client``
    gets the scores that a batch changed, and the whole day's board with its
    expiry after a rename.  Returns the final board (day, product_name, orders).
    """
    outbox = Outbox(dirs, client)

    def process(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_change_feed(batch).persist()
        facts = enrich.order_facts(ops.filter_tables(decoded, "shop.order_items"))
        products = ops.filter_tables(decoded, "shop.product").select(*CHANGE_SCHEMA.names)
        write_batch(facts.select(*FACT_SCHEMA.names), dirs.state("facts"), batch_id, by=("day",))
        write_batch(products, dirs.state("products"), batch_id)
        days = [row["day"] for row in facts.select("day").distinct().collect()]
        renamed_from = products.agg(F.min(utc_day_of_ms(F.col("ts_ms")))).first()[0]
        if not days and renamed_from is None:
            decoded.unpersist()
            write_batch(spark.createDataFrame([], BOARD_SCHEMA), dirs.output("board"), batch_id)
            return
        affected = F.col("day").isin(days) | (F.col("day") >= F.lit(renamed_from) if renamed_from else F.lit(False))
        all_facts = read_batches(spark, dirs.state("facts"), FACT_SCHEMA).where(affected)
        history = enrich.name_history(read_batches(spark, dirs.state("products"), CHANGE_SCHEMA))
        labelled = enrich.end_of_day_labels(all_facts.select(*FACT_SCHEMA.names), history)
        board = counters.final_counts(labelled, ["day", "product_name"])
        write_batch(board.select(*BOARD_SCHEMA.names), dirs.output("board"), batch_id)
        written = read_state(spark, dirs.output("board"), batch_id + 1, BOARD_SCHEMA)
        outbox.publish(board_writes(written, enrich.end_of_day_labels(facts, history),
                                    enrich.renames(history), products), batch_id)
        decoded.unpersist()

    run_changes(spark, source_dir, dirs, process, max_files_per_trigger=max_files_per_trigger)
    batch = StructField("batch", LongType())
    boards = spark.read.schema(StructType(BOARD_SCHEMA.fields + [batch])).parquet(dirs.output("board"))
    # A batch writes every day that it recomputes, so a day's last batch holds its final counts.
    latest = boards.groupBy("day").agg(F.max("batch").alias("batch"))
    return boards.join(latest, ["day", "batch"]).select(*BOARD_SCHEMA.names)


def order_leaderboard_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rename-following order board of both change-feed tables read as streams."""
    return rename_following_board(spark, tables_dir, StreamDirs.fresh(spark, "board"))


def product_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current product hashes: the key-value dump with the product feed's hash sync applied.

    This is what the store holds after the product table's changes are
    synced into it, read fresh on every call.
    """
    products = ops.filter_tables(decode_change_feed(live_envelopes(read_table(spark, tables_dir, "product_changes"))),
                                 "shop.product")
    return sinks.apply_hashes(ops.hash_mutations(products),
                              target=read_table(spark, tables_dir, "kv_export").dropDuplicates(["key", "field"]))


def refreshing_enrich(spark: SparkSession, source_dir: str, dirs: StreamDirs,
                      load_dimension: Callable[[], DataFrame], max_age: str = "10 seconds",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Order-item facts named from a dimension refreshed when older than ``max_age``.

    The dimension is cached across batches; a batch that finds it older than
    ``max_age`` (processing time; '0 seconds' means every batch) asks
    ``load_dimension`` for the current one, which stays cached if it is the
    same DataFrame.  Returns the enriched facts.
    """
    max_age_s = duration_us(max_age) / 1_000_000
    cached: dict = {"dim": None, "at": 0.0}

    def dimension() -> DataFrame:
        now = time.monotonic()
        if cached["dim"] is None or now - cached["at"] >= max_age_s:
            current = load_dimension()
            if current is not cached["dim"]:
                if cached["dim"] is not None:
                    cached["dim"].unpersist()
                cached["dim"] = current.persist()
            cached["at"] = now
        return cached["dim"]

    def process(batch: DataFrame, batch_id: int) -> None:
        named = enrich.lookup_enrich(_order_item_facts(batch), dimension())
        write_batch(named.select("seq", "op", "ts_ms", "product_id", "product_name"),
                    dirs.output("enriched"), batch_id)

    run_changes(spark, source_dir, dirs, process, ("order_changes",), max_files_per_trigger)
    if cached["dim"] is not None:
        cached["dim"].unpersist()
    return spark.read.parquet(dirs.output("enriched")).select("seq", "op", "ts_ms", "product_id", "product_name")


def refreshing_lookup(spark: SparkSession, tables_dir: str, max_age: str = "10 seconds") -> DataFrame:
    """Order-item changes of the order table read as a stream, named from the refreshed store."""
    return name_live_orders(spark, tables_dir, StreamDirs.fresh(spark, "refreshing-lookup"), max_age=max_age)
