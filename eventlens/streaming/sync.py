"""Streaming table sync into document and hash targets.

Each micro-batch reduces its changes to one update per document or field, tagged
with the order key of its action, and applies them to the target. An action so
never overrides a later one, whatever batches they arrive in. The target can be
read while the stream runs. With a client, what a batch changed is also sent to a
live store; a batch that is replayed sends the same state again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventlens.operators import changes as ops
from eventlens.operators import sinks, writers
from eventlens.operators.targets import DOCUMENTS, HASHES, Kind, Target
from eventlens.sources.changes import decode_change_feed
from eventlens.streaming.landing import change_stream
from eventlens.streaming.runner import StreamDirs, run_until_done

ALL_TABLES = ".*\\..*"


def _sync(spark: SparkSession, source_dir: str, dirs: StreamDirs, tables: str, max_files_per_trigger: int | None,
          kind: Kind, updates_of: Callable[[DataFrame], DataFrame], send: Callable[[DataFrame], None] | None) -> DataFrame:
    target = Target(spark, dirs.output("target"), kind)

    def process(batch: DataFrame, batch_id: int) -> None:
        changes = ops.filter_tables(decode_change_feed(batch.where("value is not null")), tables)
        updates = updates_of(changes).persist()
        target.apply(updates, batch_id)
        if send:
            send(target.latest(updates))
        updates.unpersist()

    stream = change_stream(spark, source_dir, max_files_per_trigger=max_files_per_trigger)
    run_until_done(stream, process, dirs.checkpoint, every=dirs.every)
    return target.read()


def sync_documents(spark: SparkSession, source_dir: str, dirs: StreamDirs, tables: str = ALL_TABLES,
                   max_files_per_trigger: int | None = None, client: Callable | None = None) -> DataFrame:
    """Keep document indexes equal to the fed tables; returns the target (index, id, body).

    ``client`` opens a connection to a live index (see ``eventlens.operators.writers``).
    """
    return _sync(spark, source_dir, dirs, tables, max_files_per_trigger, DOCUMENTS,
                 lambda changes: sinks.last_document_actions(ops.document_actions(changes)),
                 client and (lambda documents: writers.send_documents(documents.select("*", "last.*"), client)))


def hash_writes(fields: DataFrame) -> DataFrame:
    """One mutation a key from its last fields: a DELETE where none is left, else all that it holds."""
    held = F.map_from_entries(F.collect_list(F.when(F.col("field").isNotNull(), F.struct("field", "value"))))
    return fields.groupBy("key").agg(held.alias("fields")).select(
        "key", F.when(F.size("fields") == 0, "DELETE").otherwise("REPLACE").alias("op"), "fields")


def sync_hashes(spark: SparkSession, source_dir: str, dirs: StreamDirs, tables: str = ALL_TABLES,
                max_files_per_trigger: int | None = None, client: Callable | None = None) -> DataFrame:
    """Keep key-value hashes equal to the fed tables; returns the target (key, field, value).

    ``client`` opens a connection to a live store. It gets each changed hash whole
    (op REPLACE), so fields that a delete removed are gone there too.
    """
    return _sync(spark, source_dir, dirs, tables, max_files_per_trigger, HASHES,
                 lambda changes: sinks.hash_updates(ops.hash_mutations(changes)),
                 client and (lambda fields: writers.send_mutations(hash_writes(fields), client)))


def sync_to_search_index_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document sync of both change-feed tables read as streams."""
    return sync_documents(spark, tables_dir, StreamDirs.fresh(spark, "document-sync"))


def sync_to_kv_hashes_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hash sync of both change-feed tables read as streams."""
    return sync_hashes(spark, tables_dir, StreamDirs.fresh(spark, "hash-sync"))
