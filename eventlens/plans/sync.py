"""Table sync jobs: keep document indexes and key-value hashes equal to the database.

The batch forms fold the whole feed (snapshot, then changes) into the
target's final state; ``merge_*`` fold changes after a start position into
an existing target; the streaming forms in ``eventlens.streaming.sync`` do
the same batch by batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventlens.operators import changes as ops
from eventlens.operators import sinks
from eventlens.operators.targets import DOCUMENTS, HASHES, Target
from eventlens.plans.changes import live_changes
from eventlens.sources import decode_change_feed

ALL_TABLES = ".*\\..*"


def _changes(spark: SparkSession, tables_dir: str, tables: str) -> DataFrame:
    """Changes of the named tables. Copies stay: the folds give the same result with them."""
    return ops.filter_tables(decode_change_feed(live_changes(spark, tables_dir)), tables)


def sync_to_search_index(spark: SparkSession, tables_dir: str, tables: str = ALL_TABLES,
                         order: str = "pos") -> DataFrame:
    """Documents after the full then incremental copy: (index, id, body)."""
    actions = ops.document_actions(_changes(spark, tables_dir, tables))
    return sinks.apply_documents(actions, order=order)


def sync_to_search_index_log_order(spark: SparkSession, tables_dir: str,
                                   tables: str = ALL_TABLES) -> DataFrame:
    """Documents when changes apply in true log (seq) order."""
    return sync_to_search_index(spark, tables_dir, tables, order="seq")


def sync_to_kv_hashes(spark: SparkSession, tables_dir: str, tables: str = ALL_TABLES,
                      order: str = "pos") -> DataFrame:
    """Hash fields after the full then incremental copy: (key, field, value)."""
    mutations = ops.hash_mutations(_changes(spark, tables_dir, tables))
    return sinks.apply_hashes(mutations, order=order)


def _between(changes: DataFrame, start: int | None, until: int | None) -> DataFrame:
    """Changes after ``start`` and not after ``until`` (epoch ms); null sets no limit."""
    after = F.lit(True) if start is None else F.col("ts_ms") > F.lit(start)
    return changes.where(after if until is None else after & (F.col("ts_ms") <= F.lit(until)))


def merge_documents(spark: SparkSession, tables_dir: str, target_path: str, start: int | None = None,
                    until: int | None = None, tables: str = ALL_TABLES, buckets: int = 64) -> DataFrame:
    """Merge the changes after ``start`` into the document target at ``target_path``, in place.

    A target that does not exist yet is created. Only buckets with a changed
    document are written again; documents whose last action is a delete are gone.
    """
    target = Target(spark, target_path, DOCUMENTS, buckets)
    actions = ops.document_actions(_between(_changes(spark, tables_dir, tables), start, until))
    target.apply(sinks.last_document_actions(actions))
    target.merge()
    return target.read()


def merge_hashes(spark: SparkSession, tables_dir: str, target_path: str, start: int | None = None,
                 until: int | None = None, tables: str = ALL_TABLES, buckets: int = 64) -> DataFrame:
    """Merge the changes after ``start`` into the hash target at ``target_path``, as ``merge_documents`` does."""
    target = Target(spark, target_path, HASHES, buckets)
    mutations = ops.hash_mutations(_between(_changes(spark, tables_dir, tables), start, until))
    target.apply(sinks.hash_updates(mutations))
    target.merge()
    return target.read()
