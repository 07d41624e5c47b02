"""The key-value store's product hashes, kept current by what the product feed adds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventlens.operators import changes as ops
from eventlens.operators import sinks
from eventlens.operators.targets import HASHES, Target
from eventlens.sources.changes import decode_change_feed, live_envelopes
from eventlens.sources.files import read_table

# Fields of the dump are older than every change: below any time and log position.
BEFORE_ALL = -(1 << 62)


class ProductStore:
    """A copy of the store below ``path``, made from its dump and brought up to date change by change.

    The target's manifest holds the log position that it has reached, so position and
    content change together, and a job that stops midway repeats or loses nothing.
    The feed must grow in the order of ``seq``.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, path: str):
        self.spark, self.tables_dir = spark, tables_dir
        self.target = Target(spark, path, HASHES)
        self._current: DataFrame | None = None

    def refresh(self) -> DataFrame:
        """The hashes as of now (key, field, value); the same DataFrame as before if nothing came in."""
        feed = read_table(self.spark, self.tables_dir, "product_changes")
        passed, latest = self.target.manifest()["batch"], feed.agg(F.max("seq")).first()[0]
        latest = -1 if latest is None else latest
        if passed is None:
            self.target.apply(self._dump().unionByName(self._updates(feed)), latest)
        elif latest > passed:
            self.target.apply(self._updates(feed.where(F.col("seq") > passed)), latest)
        elif self._current is not None:
            return self._current
        self._current = self.target.read()
        return self._current

    def _dump(self) -> DataFrame:
        oldest = F.struct(*[F.lit(BEFORE_ALL).alias(name) for name in sinks.ORDER_KEY.names])
        return read_table(self.spark, self.tables_dir, "kv_export").select("key", "field", "value", oldest.alias("last"))

    @staticmethod
    def _updates(feed: DataFrame) -> DataFrame:
        products = ops.filter_tables(decode_change_feed(live_envelopes(feed)), "shop.product")
        return sinks.hash_updates(ops.hash_mutations(products))
