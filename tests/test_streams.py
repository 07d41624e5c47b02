"""Streaming jobs: equal to their batch forms, also when stopped and restarted."""

from __future__ import annotations

import json
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from eventlens.plans import changes, text
from eventlens.streaming import windows
from eventlens.streaming.runner import StreamDirs
from tests import models
from tests.compare import plain, same_rows
from tests.streams import release, split_table


@pytest.fixture()
def dirs(spark, scratch_dir):
    return StreamDirs(f"{scratch_dir}/job")


def staged(scratch_dir, tables_dir, name, order, parts=4):
    source = tempfile.mkdtemp(prefix="src-", dir=scratch_dir)
    return source, split_table(tables_dir, name, source, parts, order)


@pytest.mark.parametrize("tables_name", ["sf001", "odd_dir"])
def test_item_counts_with_disorder(spark, request, scratch_dir, dirs, tables_name):
    tables = request.getfixturevalue(tables_name)
    source, files = staged(scratch_dir, tables, "behavior_log", "log_offset", parts=3)
    release(files[:2])
    windows.run_windows(spark, source, "behavior_log", windows.item_views_job(spark, dirs), 1)
    release(files[2:])
    got = windows.run_windows(spark, source, "behavior_log", windows.item_views_job(spark, dirs), 1)
    want = models.watermarked(models.behavior_items(tables), 3_600_000_000, 300_000_000, 500_000,
                              lambda it: it["kind"] == "PV", "item")
    same_rows(plain(got), want)


def test_hot_items_stream_single_batch(spark, sf001):
    want_counts = models.watermarked(models.behavior_items(sf001), 3_600_000_000, 300_000_000, 500_000,
                                     lambda it: it["kind"] == "PV", "item")
    same_rows(plain(windows.hot_items_stream(spark, sf001)), models.top_n(want_counts, 3, True))


def test_url_counts_with_disorder(spark, sf001, scratch_dir, dirs):
    source, files = staged(scratch_dir, sf001, "access_log", "log_offset", parts=3)
    release(files)
    job = windows.url_hits_job(spark, dirs, n=5)
    got = windows.run_windows(spark, source, "access_log", job, 1)
    counts = models.watermarked(models.access_items(sf001), 600_000_000, 5_000_000, 1_000_000,
                                lambda it: True, "url")
    same_rows(plain(got), models.top_n(counts, 5, False))


def test_unique_visitors_stream(spark, sf001, scratch_dir, dirs):
    source, files = staged(scratch_dir, sf001, "behavior_log", "log_offset", parts=2)
    release(files)
    got = windows.run_windows(spark, source, "behavior_log", windows.visitors_job(spark, dirs), 1)
    want = models.watermarked(models.behavior_items(sf001), 3_600_000_000, 3_600_000_000, 500_000,
                              lambda it: it["kind"] == "PV", None, distinct="user")
    same_rows(plain(got), want)


def test_sync_streams_survive_restart(spark, odd_dir, scratch_dir):
    from eventlens.plans import sync as batch_sync
    from eventlens.streaming import sync as stream_sync
    from tests.compare import json_value
    source, files = staged(scratch_dir, odd_dir, "order_changes", "seq", parts=3)
    more = split_table(odd_dir, "product_changes", source, 2, "seq")
    docs, hashes = StreamDirs(f"{scratch_dir}/docs"), StreamDirs(f"{scratch_dir}/hashes")
    release(files[:1] + more[:1])
    stream_sync.sync_documents(spark, source, docs, max_files_per_trigger=1)
    stream_sync.sync_hashes(spark, source, hashes, max_files_per_trigger=1)
    release(files[1:] + more[1:])
    got_docs = stream_sync.sync_documents(spark, source, docs, max_files_per_trigger=1)
    got_hashes = stream_sync.sync_hashes(spark, source, hashes, max_files_per_trigger=1)
    norm = lambda rows: [(i, d, json_value(b)) for i, d, b in rows]
    same_rows(norm(plain(got_docs)), norm(plain(batch_sync.sync_to_search_index(spark, odd_dir))))
    same_rows(plain(got_hashes), plain(batch_sync.sync_to_kv_hashes(spark, odd_dir)))


def test_live_counters_and_board_survive_restart(spark, odd_dir, scratch_dir):
    from pyspark.sql import functions as F
    from eventlens.plans import orders as batch_orders
    from eventlens.sources import read_table
    from eventlens.streaming import orders as so
    source, files = staged(scratch_dir, odd_dir, "order_changes", "seq", parts=3)
    more = split_table(odd_dir, "product_changes", source, 2, "seq")
    counters_dirs, board_dirs = StreamDirs(f"{scratch_dir}/counters"), StreamDirs(f"{scratch_dir}/board")
    kv = read_table(spark, odd_dir, "kv_export")
    release(files[:1] + more[:1])
    so.live_counters(spark, source, counters_dirs, kv, max_files_per_trigger=1)
    so.rename_following_board(spark, source, board_dirs, max_files_per_trigger=1)
    release(files[1:] + more[1:])
    got = so.live_counters(spark, source, counters_dirs, kv, max_files_per_trigger=1)
    board = so.rename_following_board(spark, source, board_dirs, max_files_per_trigger=1)
    facts = batch_orders.order_facts(spark, odd_dir)
    max_ts = facts.agg(F.max("ts_ms")).first()[0]
    last = facts.groupBy("day").agg(F.max("ts_ms").alias("last"))
    named = batch_orders.looked_up_facts(spark, odd_dir).withColumn(
        "product_name", F.coalesce("product_name", F.lit("null")))
    last_named = named.groupBy("day", "product_name").agg(F.max("ts_ms").alias("last"))
    full = batch_orders.order_leaderboard_lookup(spark, odd_dir)
    alive_all = full.where("scope = 'all'").join(last, "day").where(F.col("last") > max_ts - 2 * 86400000)
    alive_prod = full.where("scope = 'product'").join(last_named, ["day", "product_name"]).where(
        F.col("last") > max_ts - 2 * 86400000)
    want = alive_all.select(full.columns).unionByName(alive_prod.select(full.columns))
    same_rows(plain(got), plain(want))
    same_rows(plain(board), plain(batch_orders.order_leaderboard_changelog(spark, odd_dir)))


def test_early_visitor_ticks_are_final(spark, odd_dir, scratch_dir, dirs):
    source, files = staged(scratch_dir, odd_dir, "behavior_log", "log_offset", parts=3)
    release(files[:1])
    windows.run_windows(spark, source, "behavior_log", windows.early_visitors_job(spark, dirs), 1)
    release(files[1:])
    got = windows.run_windows(spark, source, "behavior_log", windows.early_visitors_job(spark, dirs), 1)
    kept = []
    m = None
    for it in models.behavior_items(odd_dir):
        end = it["ts"] - it["ts"] % 3_600_000_000 + 3_600_000_000
        if it["kind"] == "PV" and (m is None or end > m - 500_000):
            kept.append(it)
        m = it["ts"] if m is None else max(m, it["ts"])
    per_window = {}
    for it in kept:
        end = it["ts"] - it["ts"] % 3_600_000_000 + 3_600_000_000
        per_window.setdefault(end, []).append((it["ts"], it["user"]))
    want = []
    for end, vs in per_window.items():
        first = min(t for t, _ in vs)
        tick = first - first % 300_000_000 + 300_000_000
        while tick <= end:
            want.append((end, tick, len({u for t, u in vs if t < tick})))
            tick += 300_000_000
    same_rows(plain(got), want)


def test_ranking_stream_writes_report_blocks(spark, sf001, scratch_dir, dirs):
    source, files = staged(scratch_dir, sf001, "behavior_log", "log_offset", parts=2)
    release(files)
    ranked = windows.run_windows(spark, source, "behavior_log", windows.item_views_job(spark, dirs, n=3), 1)
    reports = spark.read.parquet(dirs.output("reports"))
    closing = spark.read.parquet(dirs.output("closing_reports"))
    assert reports.count() > 0 and closing.count() > 0
    assert reports.count() + closing.count() == ranked.select("window_end").distinct().count()
    sample = reports.first()["report"].split("\n")
    assert sample[0].startswith("==== window end:") and sample[1].startswith("No.1: item_id=")


def envelopes(rows):
    """Made-up order lines from (id, op, seq), all of one product and time."""
    image = lambda i: {"id": i, "product_id": "p_1"}
    return pa.table({
        "topic": ["mall.shop.order_items"] * len(rows), "key": [json.dumps({"id": i}) for i, _, _ in rows],
        "value": [json.dumps({"before": None, "after": image(i), "op": op, "ts_ms": 1000}) for i, op, _ in rows],
        "seq": pa.array([seq for _, _, seq in rows], pa.int64())})


def test_snapshot_rows_without_a_position_all_count(spark, scratch_dir):
    from eventlens.plans import orders as batch_orders
    from eventlens.streaming import orders as so
    first = [(1, "r", None), (2, "r", None), (2, "r", None), (3, "c", 1), (6, "r", 1)]
    second = [(1, "r", None), (3, "c", 1), (4, "c", 2), (5, "r", None), (7, "r", 1)]
    source, whole = (tempfile.mkdtemp(prefix="src-", dir=scratch_dir) for _ in range(2))
    pq.write_table(envelopes(first + second), f"{whole}/order_changes.parquet")
    assert [r["orders"] for r in batch_orders.daily_order_count(spark, whole).collect()] == [7]
    for part, rows in enumerate((first, second)):
        pq.write_table(envelopes(rows), f"{source}/order_changes-{part}.parquet.tmp")
    release([f"{source}/order_changes-{part}.parquet" for part in (0, 1)])
    names = spark.createDataFrame([], "key string, field string, value string")
    got = so.live_counters(spark, source, StreamDirs(f"{scratch_dir}/snapshot"), names, max_files_per_trigger=1)
    assert {(r["scope"], r["orders"]) for r in got.collect()} == {("all", 7), ("product", 7)}


def test_counts_stay_ranges_of_windows_until_they_are_written(spark, dirs):
    job = windows.url_hits_job(spark, dirs, n=5)
    # Made-up hits: a minute before a full hour, the second one six seconds later, and a row without a URL.
    hour = 1_700_000_000_000_000 // 3_600_000_000 * 3_600_000_000
    rows = spark.createDataFrame([("a", hour - 60_000_000, None), ("a", hour - 54_000_000, None), (None, hour, None)],
                                 "url string, _ts_us bigint, _m bigint")
    carried = spark.createDataFrame([(hour, "a", 4), (hour, "b", 1)], job.open_schema)
    merged = job._merge(carried, job._hits(rows))
    assert merged.count() <= 9
    ends = windows.each_end(merged, job.spec)
    want = {}
    for url, first in (("a", hour - 55_000_000), ("a", hour - 50_000_000), (None, hour + 5_000_000)):
        for k in range(120):
            want[url, first + k * 5_000_000] = want.get((url, first + k * 5_000_000), 0) + 1
    want["a", hour] += 4
    want["b", hour] = 1
    same_rows(plain(ends.select("url", "_end", "_n")), [(*k, n) for k, n in want.items()])


def test_only_counts_that_can_rank_are_ranked(spark):
    from eventlens.operators.topn import contenders
    # Windows end at 1 to 8 and form groups of two: (0, 1), (2, 3), ...
    ranges = [("a", 1, 8, 9), ("b", 2, 4, 5), ("b", 5, 7, 3), ("c", 2, 3, 5), ("d", 2, 6, 4), (None, 4, 5, 1)]
    found = contenders(spark.createDataFrame(ranges, "url string, _first bigint, _last bigint, _n bigint"), "url", 2, 8, 1)
    assert {tuple(r) for r in found.collect()} == {
        ("a", 1, 1, 9), ("a", 2, 3, 9), ("a", 4, 5, 9), ("a", 6, 7, 9), ("a", 8, 8, 9),
        ("b", 2, 3, 5), ("c", 2, 3, 5), ("b", 4, 4, 5), ("d", 4, 5, 4), ("b", 6, 7, 3), ("d", 6, 6, 4)}
