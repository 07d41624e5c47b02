"""Publishes what a stream writes to a live store, in order and once a batch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from eventlens.operators import writers
from eventlens.operators.files import exists, write_text
from eventlens.streaming.runner import StreamDirs, write_batch


class Outbox:
    """Stores each batch's mutations, sends them, and notes that they were sent.

    A replayed batch is not sent again. Only if a job stops while it sends, the
    store gets that batch's mutations twice; they carry ``pos`` and ``seq``, by which a
    client can tell. Without a ``client`` the mutations are only stored.
    """

    def __init__(self, dirs: StreamDirs, client: Callable | None):
        self.dirs, self.client = dirs, client

    def publish(self, mutations: DataFrame, batch_id: int) -> None:
        """Send mutations (``key``, ``op``, ``pos``, ``seq`` and values), those of one key in order of ``pos`` and ``seq``."""
        spark, sent = mutations.sparkSession, f"{self.dirs.root}/sent/{batch_id:012d}"
        if exists(spark, sent):
            return
        write_batch(mutations, self.dirs.output("outbox"), batch_id)
        if self.client:
            writers.send_mutations(spark.read.parquet(f"{self.dirs.output('outbox')}/batch={batch_id}"), self.client)
            write_text(spark, sent, "")
