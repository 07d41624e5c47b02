"""Recommendations: whole lists of new items, as useful as popular ones, and personal where tastes differ."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from eventlens.operators.recommend import by_popularity, recommend_items
from eventlens.plans import traffic

SPLIT = datetime(2024, 3, 10, tzinfo=timezone.utc).timestamp()


@pytest.fixture(params=["sf001", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def lists(found):
    by_user = defaultdict(dict)
    for r in found.collect():
        assert r["rank"] not in by_user[r["user_id"]]
        by_user[r["user_id"]][r["rank"]] = r["item_id"]
    assert all(sorted(places) == list(range(1, len(places) + 1)) for places in by_user.values())
    return {user: [places[k] for k in sorted(places)] for user, places in by_user.items()}


def test_every_user_gets_new_items_as_useful_as_popular_ones(spark, tables):
    views = traffic.page_view_events(spark, tables).select("user_id", "item_id", F.unix_seconds("ts").alias("s")).collect()
    seen, later = defaultdict(set), defaultdict(set)
    for r in views:
        (seen if r["s"] < SPLIT else later)[r["user_id"]].add(r["item_id"])
    viewers = Counter(item for items in seen.values() for item in items)
    order = sorted(viewers, key=lambda item: (-viewers[item], item))
    found = lists(traffic.item_recommendations(spark, tables))
    assert set(found) == set(seen)
    hits = plain_hits = 0
    for user, items in found.items():
        assert len(set(items)) == len(items) == min(10, len(order) - len(seen[user]))
        assert not seen[user] & set(items) and set(items) <= set(viewers)
        plain = [item for item in order if item not in seen[user]][:10]
        hits += len(later[user] & set(items))
        plain_hits += len(later[user] & set(plain))
    assert hits >= 0.7 * plain_hits


def views_of(spark, rows):
    return spark.createDataFrame(rows, "user_id bigint, item_id bigint, s bigint").select(
        "user_id", "item_id", F.timestamp_seconds("s").alias("ts"))


def test_tastes_decide_before_popularity(spark):
    # Made up: even users view items 0 to 9, odd users 10 to 19, and all of them view 100 to 104 at other times.
    rows = []
    for user in range(600):
        taste = [10 * (user % 2) + (user // 2 + k) % 10 for k in range(6)]
        rows += [(user, item, 60 * k) for k, item in enumerate(taste)]
        rows += [(user, 100 + k, 7200 * (k + 1)) for k in range(5) if (user + k) % 3]
    found = lists(recommend_items(views_of(spark, rows), 3))
    assert len(found) == 600
    right = sum(items[0] // 10 == user % 2 for user, items in found.items())
    assert right >= 570


def test_users_who_saw_nearly_everything_get_the_rest(spark):
    rows = [(1, item, item) for item in range(5000)] + [(2, 5000, 1), (2, 5001, 2), (2, 7, 3)]
    found = lists(recommend_items(views_of(spark, rows), 10))
    assert sorted(found[1]) == [5000, 5001] and len(found[2]) == 10
    assert lists(recommend_items(views_of(spark, []), 10)) == {}


def test_one_task_serves_a_bounded_number_of_users(spark):
    # Made up: 40,000 users with eight viewed items each. Spark's own setting would give all of them to one task.
    views = spark.range(320_000).selectExpr("id div 8 as user_id", "id % 8 + id div 8 % 50 as item_id",
                                            "timestamp_seconds(id % 8 * 7200) as ts")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        tasks = (recommend_items(views, 3).groupBy(F.spark_partition_id().alias("task"))
                 .agg(F.countDistinct("user_id").alias("users")).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sum(r["users"] for r in tasks) == 40_000
    assert max(r["users"] for r in tasks) <= 15_000


def test_places_follow_the_number_of_viewers(spark):
    rows = [(user, item, 0) for item in range(300) for user in range(item % 4 + 1)]
    items = sorted(by_popularity(views_of(spark, rows)).collect(), key=lambda r: r["place"])
    assert [r["place"] for r in items] == list(range(1, 301))
    assert [r["viewers"] for r in items] == sorted((i % 4 + 1 for i in range(300)), reverse=True)
