"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.shared import stored


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id it reaches, for every id in ``links`` (``a``, ``b``).

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, over to its smallest neighbour. Links turn
    into stars around the smallest ids in a number of rounds that grows with the
    logarithm of the longest path. Each round is stored, so lost executors do not
    bring back earlier rounds.
    """
    def summary(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.coalesce(F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.lit(0))).first())

    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    before, now = None, summary(edges)
    while now != before and now[0]:
        both = edges.union(edges.select("b", "a"))
        least = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("m")), "least-neighbours")
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(larger.where("a != b").distinct(), "links")
        least = stored(edges.groupBy("a").agg(F.min("b").alias("m")), "least-neighbours")
        smaller = edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(smaller.union(least.select("a", "m")).where("a != b").distinct(), "links")
        before, now = now, summary(edges)
    return edges.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("component"))
