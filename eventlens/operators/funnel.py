"""Conversion from viewing an item to setting it aside to buying it."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def purchase_funnel(events: DataFrame) -> DataFrame:
    """Viewed, kept and bought items per category, each step at or after the one before.

    A case is a user and an item that the user viewed; its first view gives the
    category. It is bought if a purchase follows an item set aside after that view,
    that is, if an item was set aside between the first view and the last purchase.
    """
    kind, pair = F.col("behavior"), ["user_id", "item_id"]
    set_aside = kind.isin("CART", "FAV")
    cases = (events.groupBy(*pair)
             .agg(F.min_by(F.when(kind == "PV", F.col("category_id")),
                           F.when(kind == "PV", F.struct("ts", "log_offset"))).alias("category_id"),
                  F.min(F.when(kind == "PV", F.col("ts"))).alias("view"),
                  F.max(F.when(set_aside, F.col("ts"))).alias("last_aside"),
                  F.max(F.when(kind == "BUY", F.col("ts"))).alias("last_buy"))
             .where("view is not null"))
    possible = cases.where("last_aside >= view and last_buy >= view").select(*pair, "view", "last_buy")
    bought = (events.where(set_aside).select(*pair, "ts").join(possible, pair)
              .where("ts between view and last_buy").select(*pair).distinct().withColumn("bought", F.lit(1)))
    return (cases.join(bought, pair, "left").groupBy("category_id")
            .agg(F.count("*").alias("viewed"), F.count_if(F.col("last_aside") >= F.col("view")).alias("kept"),
                 F.count("bought").alias("bought"))
            .withColumn("conversion", F.col("bought") / F.col("viewed")))
