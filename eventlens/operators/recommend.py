"""Item recommendations: items that go with what a user viewed, filled up with popular ones.

An item's score for a user is its share of all viewed items, plus the chance that one of the
items that the user has viewed leads to it.
Items go together if users view them shortly after one another more often than
chance explains. Where the views show no such ties, users get the most popular items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from eventlens.session import written

# A view is paired with this many views of the same user that follow it within the hour.
FOLLOWING_VIEWS = 3

# Standard deviations by which a pair must exceed chance, and related items kept per item.
MIN_SURPRISE = 4.0
MAX_RELATED = 20

# Items of equal popularity are numbered in this many buckets.
TIE_BUCKETS = 64

# Viewed items, of all its users together, for which one task finds recommendations.
VIEWED_PER_TASK = 100_000


def related_items(views: DataFrame) -> DataFrame:
    """Items viewed together more often than chance explains (item_id, related_id, gain).

    ``gain`` is the share of ``related_id`` among the neighbours of ``item_id`` that
    chance is very unlikely to explain. Only nearby views form pairs, so their
    number grows with the views, not with the square of a user's history.
    """
    visit = Window.partitionBy("user_id", F.floor(F.unix_seconds("ts") / 3600)).orderBy("ts", "item_id")
    following = F.array(*[F.lead("item_id", k).over(visit) for k in range(1, FOLLOWING_VIEWS + 1)])
    near = views.select("item_id", following.alias("next")).select("item_id", F.explode("next").alias("other"))
    one_way = near.where("item_id != other").groupBy("item_id", "other").agg(F.count("*").alias("n"))
    both_ways = (one_way.select("n", F.explode(F.array(F.struct("item_id", F.col("other").alias("related_id")),
                                                       F.struct(F.col("other").alias("item_id"),
                                                                F.col("item_id").alias("related_id")))).alias("p"))
                 .groupBy("p.item_id", "p.related_id").agg(F.sum("n").alias("n")))
    pairs = written(both_ways, "item-pairs")
    totals = pairs.groupBy("item_id").agg(F.sum("n").alias("total"))
    everything = pairs.agg(F.sum("n")).first()[0] or 1
    expected = F.col("total") * F.col("related_total") / F.lit(float(everything))
    surprising = (pairs.where("n > 2").join(totals, "item_id")
                  .join(totals.select(F.col("item_id").alias("related_id"), F.col("total").alias("related_total")), "related_id")
                  .withColumn("excess", F.col("n") - expected - MIN_SURPRISE * F.sqrt(expected + 1))
                  .where("excess > 0"))
    best = Window.partitionBy("item_id").orderBy(F.desc("excess"), "related_id")
    return (surprising.withColumn("place", F.row_number().over(best)).where(F.col("place") <= MAX_RELATED)
            .select("item_id", "related_id", (F.col("excess") / F.col("total")).alias("gain")))


def by_popularity(seen: DataFrame) -> DataFrame:
    """Every item with its number of viewers and its ``place`` (from 1) by that number.

    Places are counted per bucket of equally popular items; a sum over one row a
    bucket says where each begins.
    """
    items = (seen.groupBy("item_id").agg(F.count("*").alias("viewers"))
             .withColumn("bucket", F.pmod(F.xxhash64("item_id"), F.lit(TIE_BUCKETS))))
    before = Window.orderBy(F.desc("viewers"), "bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (items.groupBy("viewers", "bucket").agg(F.count("*").alias("n"))
              .select("viewers", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
    inside = Window.partitionBy("viewers", "bucket").orderBy("item_id")
    return (items.withColumn("k", F.row_number().over(inside)).join(starts, ["viewers", "bucket"])
            .select("item_id", "viewers", (F.col("start") + F.col("k")).alias("place")))


def related_lists(related: DataFrame, items: DataFrame) -> DataFrame:
    """One row per item with the list of items that go with it, at most ``MAX_RELATED`` (item_id, related)."""
    known = items.select(F.col("item_id").alias("related_id"), "viewers", "place")
    return (related.join(known, "related_id").groupBy("item_id")
            .agg(F.collect_list(F.struct(F.col("related_id").alias("item_id"), F.lit(False).alias("viewed"),
                                         F.log1p(-F.col("gain")).alias("miss"), "viewers", "place")).alias("related")))


def known_places(seen: DataFrame, front: DataFrame, related: DataFrame) -> DataFrame:
    """Per user, the items they viewed or that go with those (user_id, item_id, viewed, gain, viewers, place).

    Viewed items outside ``front`` are left out. A row without an item, at place 0, begins each user's places.
    """
    own = F.struct("item_id", F.lit(True).alias("viewed"), F.lit(0.0).alias("miss"),
                   F.lit(None).cast("bigint").alias("viewers"), "place")
    no_item = F.lit(None).cast(seen.schema["item_id"].dataType)
    start = F.struct(no_item.alias("item_id"), F.lit(False).alias("viewed"), F.lit(0.0).alias("miss"),
                     F.lit(None).cast("bigint").alias("viewers"), F.lit(0).cast("bigint").alias("place"))
    found = F.when(F.col("related").isNull(), F.array(own, start)).otherwise(F.concat(F.array(own, start), "related"))
    return (seen.join(front.select("item_id", "place"), "item_id", "left").join(related, "item_id", "left")
            .select("user_id", F.explode(found).alias("c")).groupBy("user_id", "c.item_id")
            .agg(F.max("c.viewed").alias("viewed"), (1 - F.exp(F.sum("c.miss"))).alias("gain"),
                 F.max("c.viewers").alias("viewers"), F.max("c.place").alias("place"))
            .where("place is not null"))


def unseen_candidates(places: DataFrame, front: DataFrame, n: int) -> DataFrame:
    """Related items and the ``n`` most popular ones that each user has not viewed (user_id, item_id, viewers, gain).

    The popular ones fill the gaps between a user's known places: at place p, a user who
    viewed v of the items before it has p - v items left to choose from.
    """
    by_place = Window.partitionBy("user_id").orderBy("place")
    taken = F.count(F.when(F.col("viewed") & (F.col("place") > 0), 1)).over(
        by_place.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    gaps = (places.withColumn("first", F.col("place") + 1)
            .withColumn("last", F.least(F.lead("place").over(by_place) - 1, taken + n)))
    free = F.when(F.col("first") <= F.col("last"), F.sequence("first", "last")).otherwise(F.array().cast("array<bigint>"))
    related = F.when(~F.col("viewed") & (F.col("place") > 0), F.array("place")).otherwise(F.array().cast("array<bigint>"))
    popular = front.select(F.col("place").alias("choice"), F.col("item_id").alias("popular_id"),
                           F.col("viewers").alias("popular_viewers"))
    itself = F.col("choice") == F.col("place")
    return (gaps.withColumn("choice", F.explode(F.concat(free, related))).join(popular, "choice", "left")
            .select("user_id", F.when(itself, F.col("item_id")).otherwise(F.col("popular_id")).alias("item_id"),
                    F.when(itself, F.col("viewers")).otherwise(F.col("popular_viewers")).alias("viewers"),
                    F.when(itself, F.col("gain")).otherwise(0.0).alias("gain"))
            .where("viewers is not null"))


def recommend_items(views: DataFrame, n: int = 10) -> DataFrame:
    """``n`` items for every user that the user has not viewed (user_id, rank, item_id).

    ``views`` holds (user_id, item_id, ts). Users get fewer items only if no more exist.
    What is learned is written below ``spark.checkpoint.dir``, so the views are read only twice.
    Users are dealt out by the number of viewed items, so a task's memory does not grow with the views.
    """
    seen = written(views.select("user_id", "item_id").distinct(), "viewed-items")
    items = written(by_popularity(seen), "items-by-popularity")
    size = (seen.groupBy("user_id").agg(F.count("*").alias("n"))
            .agg(F.sum("n").alias("all"), F.max("n").alias("most")).first())
    total, most = size["all"] or 0, size["most"] or 0
    # A user who viewed v items finds n others among the first n + v places.
    front = written(items.where(F.col("place") <= most + n), "front-items")
    related = written(related_lists(related_items(views), items), "related-items")
    dealt = seen.repartition(total // VIEWED_PER_TASK + 1, "user_id")
    score = F.col("viewers") / F.lit(float(max(1, total))) + F.col("gain")
    ranked = Window.partitionBy("user_id").orderBy(F.desc("score"), "item_id")
    return (unseen_candidates(known_places(dealt, front, related), front, n)
            .withColumn("score", score).withColumn("rank", F.row_number().over(ranked))
            .where(F.col("rank") <= n).select("user_id", "rank", "item_id"))
