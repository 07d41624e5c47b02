"""Copies a change feed run by run, each going on where the last one stopped."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventlens.operators.files import children, read_text, write_text
from eventlens.sources.changes import ENVELOPE_COLUMNS, unique_envelopes


class FeedCopy:
    """Envelopes copied to ``path`` so far, and the log position that each feed was read to.

    A run first writes its envelopes and then a note of its folder and positions.
    A run that stops before the note leaves nothing that counts, and the next one
    reads the same envelopes again. Feeds must grow in the order of ``seq``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _notes(self) -> list[dict]:
        names = sorted(n for n in children(self.spark, f"{self.path}/runs") if n.endswith(".json"))
        return [json.loads(read_text(self.spark, f"{self.path}/runs/{name}")) for name in names]

    def advance(self, feeds: dict[str, DataFrame]) -> DataFrame:
        """Copy what came since the last run, each envelope once and without tombstones; returns it.

        Rows without a log position are snapshot reads, which only a feed's first run copies.
        """
        notes = self._notes()
        passed = notes[-1]["passed"] if notes else {}
        reached = {name: feed.agg(F.max("seq")).first()[0] for name, feed in feeds.items()}
        new = []
        for name, feed in feeds.items():
            upto = F.lit(reached[name]).cast("bigint")
            new.append(feed.where(F.col("seq").isNull() | (F.col("seq") <= upto)) if name not in passed
                       else feed.where((F.col("seq") > F.lit(passed[name]).cast("bigint")) & (F.col("seq") <= upto)))
        folder = f"envelopes-{uuid.uuid4().hex}"
        unique_envelopes(*new).write.parquet(f"{self.path}/{folder}")
        write_text(self.spark, f"{self.path}/runs/{len(notes):09d}.json", json.dumps(
            {"folder": folder, "passed": {**passed, **{n: -1 if p is None else p for n, p in reached.items()}}}))
        return self.spark.read.parquet(f"{self.path}/{folder}")

    def read(self) -> DataFrame:
        """All envelopes copied by finished runs."""
        folders = [f"{self.path}/{note['folder']}" for note in self._notes()]
        if not folders:
            return self.spark.createDataFrame([], "topic string, key string, value string, seq bigint")
        return self.spark.read.parquet(*folders).select(*ENVELOPE_COLUMNS)
