"""Live-order jobs: enriched order-item facts, daily counters and product boards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventlens.operators import counters, enrich
from eventlens.operators import changes as ops
from eventlens.plans.changes import decoded_changes, live_changes
from eventlens.sources import decode_change_feed as decode
from eventlens.sources import read_table

FACT_COLUMNS = ["seq", "op", "ts_ms", "product_id", "product_name"]


def order_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts of shop.order_items changes: (seq, op, ts_ms, product_id, day).

    Copies decode to identical facts, so they are removed with a distinct
    over the projected columns: a hash aggregate whose shuffle every branch of
    a counter plan reuses, so the JSON is decoded once.  A hash of the envelope
    tells snapshot rows apart, which can come without a log position.
    """
    # The topic is tested before decoding, so that other tables' JSON is never parsed.
    envelopes = live_changes(spark, tables_dir, ("order_changes",)).where(F.col("topic").endswith(".shop.order_items"))
    items = ops.filter_tables(decode(envelopes, keep=("key", "value")), "shop.order_items")
    return enrich.order_facts(items, F.xxhash64("key", "value").alias("envelope")).distinct().drop("envelope")


def product_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name validity intervals from the product change feed."""
    products = ops.filter_tables(decoded_changes(spark, tables_dir, ("product_changes",)),
                                 "shop.product")
    return enrich.name_history(products)


def looked_up_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts with product names looked up in the key-value dump (misses null)."""
    return enrich.lookup_enrich(order_facts(spark, tables_dir), read_table(spark, tables_dir, "kv_export"))


def lookup_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order-item facts with product names from the key-value store's product hashes."""
    return looked_up_facts(spark, tables_dir).select(*FACT_COLUMNS)


def changelog_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order-item facts with the product name known at their time ('null' if none)."""
    named = enrich.changelog_enrich(order_facts(spark, tables_dir), product_history(spark, tables_dir))
    return named.select(*FACT_COLUMNS)


def relabeled_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts labelled with their product's name at the end of their day."""
    return enrich.end_of_day_labels(order_facts(spark, tables_dir), product_history(spark, tables_dir))


def relabel_counts(spark: SparkSession, tables_dir: str, on_update: str = "reset") -> DataFrame:
    """Daily order-line counts per end-of-day product name (day, product_name, orders)."""
    return counters.final_counts(relabeled_facts(spark, tables_dir), ["day", "product_name"], on_update)


def order_leaderboard_changelog(spark: SparkSession, tables_dir: str,
                                on_update: str = "reset") -> DataFrame:
    """The rename-following daily product board (day, product_name, orders)."""
    return relabel_counts(spark, tables_dir, on_update)


def daily_order_count(spark: SparkSession, tables_dir: str, on_update: str = "reset") -> DataFrame:
    """Order lines per day (day, orders)."""
    return counters.final_counts(order_facts(spark, tables_dir), ["day"], on_update)


def daily_order_count_ignore_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net order lines per day, updates leaving the count alone."""
    return daily_order_count(spark, tables_dir, on_update="ignore")


def daily_order_count_running(spark: SparkSession, tables_dir: str,
                              on_update: str = "reset") -> DataFrame:
    """The day's count right after every fact (seq, day, orders)."""
    running = counters.running_counts(order_facts(spark, tables_dir), ["day"], on_update)
    return running.select("seq", "day", "orders")


def daily_product_count(spark: SparkSession, tables_dir: str, on_update: str = "reset") -> DataFrame:
    """Order lines per day and looked-up product name (day, product_name, orders)."""
    facts = counters.with_group_name(looked_up_facts(spark, tables_dir))
    return counters.final_counts(facts, ["day", "product_name"], on_update)


def counter_mutations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-total and product-score mutations published after every fact."""
    return counters.counter_mutations(looked_up_facts(spark, tables_dir))


def order_leaderboard_lookup(spark: SparkSession, tables_dir: str,
                             on_update: str = "reset") -> DataFrame:
    """Daily totals (scope 'all') and per-product counts (scope 'product')."""
    facts = counters.with_group_name(looked_up_facts(spark, tables_dir))
    totals = counters.final_counts(facts, ["day"], on_update).select(
        "day", F.lit("all").alias("scope"), F.lit(None).cast("string").alias("product_name"), "orders")
    board = counters.final_counts(facts, ["day", "product_name"], on_update).select(
        "day", F.lit("product").alias("scope"), "product_name", "orders")
    return totals.unionByName(board)


def apply_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final value of the day-total string key (key, value)."""
    return counters.last_total(looked_up_facts(spark, tables_dir))


def apply_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final product-board sorted set (key, member, score)."""
    return counters.final_board(looked_up_facts(spark, tables_dir))


def apply_expiry(spark: SparkSession, tables_dir: str, as_of: int | None = None) -> DataFrame:
    """The product board key at ``as_of`` (epoch ms; default the feed's last order change).

    Renames clear the board, republish the day's counts under the new name
    and make the key expire at 23:59:59 that day.  Columns: (key, member,
    score, expire_at).
    """
    from eventlens.operators import board
    facts = order_facts(spark, tables_dir)
    at = as_of if as_of is not None else board.latest_fact_time(facts)
    return board.board_as_of(facts, product_history(spark, tables_dir), at)
