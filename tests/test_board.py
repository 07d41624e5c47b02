"""The product board key as of an instant, with rename-set expiry."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from eventlens.operators.board import board_as_of

DAY1 = int(dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc).timestamp() * 1000)
HOUR = 3_600_000


def _history(spark, rows):
    # Made-up product name changes: (product_id, ts_ms, seq, name).
    df = spark.createDataFrame(rows, "product_id string, ts_ms long, seq long, name string")
    from pyspark.sql import Window
    w = Window.partitionBy("product_id").orderBy("ts_ms", "seq")
    return df.select("product_id", F.col("ts_ms").alias("valid_from"),
                     F.lead("ts_ms").over(w).alias("valid_to"), "name", "seq")


def _facts(spark, rows):
    # Made-up order-item facts: (seq, op, ts_ms, product_id).
    df = spark.createDataFrame(rows, "seq long, op string, ts_ms long, product_id string")
    return df.withColumn("day", F.date_from_unix_date(F.floor(F.col("ts_ms") / 86_400_000).cast("int")))


def test_rename_republishes_and_expires(spark):
    history = _history(spark, [("p1", DAY1, 1, "A"), ("p1", DAY1 + 12 * HOUR, 2, "B")])
    facts = _facts(spark, [(10, "INSERT", DAY1 + HOUR, "p1"), (11, "INSERT", DAY1 + 2 * HOUR, "p1"),
                           (12, "INSERT", DAY1 + 3 * HOUR, "p2"), (13, "INSERT", DAY1 + 13 * HOUR, "p1"),
                           (14, "INSERT", DAY1 + 25 * HOUR, "p1")])
    before = {(r.member, r.score, r.expire_at) for r in board_as_of(facts, history, DAY1 + 14 * HOUR).collect()}
    deadline = (DAY1 + 24 * HOUR) // 1000 - 1
    assert before == {("B", 3.0, deadline), ("null", 1.0, deadline)}
    after = {(r.member, r.score, r.expire_at) for r in board_as_of(facts, history, DAY1 + 26 * HOUR).collect()}
    assert after == {("B", 1.0, None)}


def test_without_rename_every_member_stays(spark):
    history = _history(spark, [("p1", DAY1, 1, "A")])
    facts = _facts(spark, [(10, "INSERT", DAY1 + HOUR, "p1"), (11, "INSERT", DAY1 + 25 * HOUR, "p2"),
                           (12, "UPDATE", DAY1 + 26 * HOUR, "p2")])
    got = {(r.member, r.score, r.expire_at) for r in board_as_of(facts, history, DAY1 + 30 * HOUR).collect()}
    assert got == {("A", 1.0, None), ("null", 0.0, None)}
