"""Hand-derived cases on small made-up inputs, one rule at a time."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from eventlens.operators import changes as ops
from eventlens.operators import counters, enrich, sinks, text, traffic
from eventlens.sources import (
    decode_change_feed, ingest_access_log, ingest_behavior_log, unique_envelopes,
)


def _lines(spark, lines):
    return spark.createDataFrame(list(enumerate(lines)), "log_offset long, line string")


def test_sample_words(spark):
    lines = spark.createDataFrame([("red fish blue fish",), ("one fish",), ("Red one",)], "line string")
    got = {r.word: r.n for r in text.word_count(lines).collect()}
    assert got == {"fish": 3, "one": 2, "red": 1, "Red": 1, "blue": 1}


def test_word_edge_lines(spark):
    lines = spark.createDataFrame([("",), ("   ",), (" a  b  ",), ("x\ty",)], "line string")
    got = {r.word: r.n for r in text.word_count(lines).collect()}
    assert got == {"": 3, "a": 1, "b": 1, "x\ty": 1}


BEHAVIOR = ["1,10,1,pv,1704067200", "2,10,1,PV,1704067260", "1,20,2,pv,1704067320",
            "3,30,3,pv,1704067500", "3,40,4,pv,1704067560", "4,10,1,buy,1704067570",
            "5,10,1,share,1704067580"]


def test_sample_behavior_log(spark):
    rows = ingest_behavior_log(_lines(spark, BEHAVIOR))
    assert [r.behavior for r in rows.orderBy("log_offset").collect()] == ["PV"] * 5 + ["BUY", None]
    views = traffic.filter_behavior(rows)
    top = traffic.top_n_per_window(traffic.sliding_counts(views, "item_id", "1 hour", "5 minutes"),
                                   "item_id", 3, key_descending=True)
    at = lambda s: [(r["rank"], r["item_id"], r["views"]) for r in
                    top.where(F.unix_seconds("window_end") == s).orderBy("rank").collect()]
    assert at(1704067500) == [(1, 10, 2), (2, 20, 1)]
    assert at(1704067800) == [(1, 10, 2), (2, 40, 1), (3, 30, 1)]
    uv = traffic.unique_visitors_early(views)
    ticks = [(r["as_of"].minute, r["visitors"]) for r in uv.orderBy("as_of").collect()]
    assert ticks[0] == (5, 2) and len(ticks) == 12 and all(v == 3 for _, v in ticks[1:])


@pytest.mark.parametrize("line", ["", "user_id,item_id,category_id,behavior,timestamp", "1,2,3,pv",
                                  "1, 2,3,pv,1704067200", "1,2,3,pv,1704067200000",
                                  "1,2,99999999999,pv,1704067200", "1,2,3,pv,17040672OO"])
def test_malformed_behavior_lines(spark, line):
    df = _lines(spark, [line])
    assert ingest_behavior_log(df).count() == 0
    with pytest.raises(Exception):
        ingest_behavior_log(df, on_error="fail").collect()


def test_sample_access_log(spark):
    lines = ["192.0.2.1 - - 01/01/2024:00:00:01 +0000 GET /b",
             "192.0.2.2 - - 01/01/2024:00:00:02 +0800 POST /a",
             "192.0.2.1 - - 01/01/2024:00:00:05 +0000 GET /b",
             "192.0.2.1 - - 31/02/2024:10:00:00 +0000 GET /c",
             "192.0.2.1 -  - 01/01/2024:00:00:05 +0000 GET /d",
             "192.0.2.1 - - 01/01/2024:00:00:05 +0000 GET   "]
    hits = ingest_access_log(_lines(spark, lines))
    assert sorted(r.url for r in hits.collect()) == ["/a", "/b", "/b", "/c"]
    clamped = hits.where("url = '/c'").first().ts
    assert (clamped.month, clamped.day, clamped.hour) == (2, 29, 10)
    top = traffic.top_n_per_window(traffic.sliding_counts(hits, "url", "10 minutes", "5 seconds"), "url", 5)
    at = lambda s: [(r["url"], r["views"]) for r in top.where(F.unix_seconds("window_end") == s).orderBy("rank").collect()]
    assert at(1704067205) == [("/a", 1), ("/b", 1)]
    assert at(1704067210) == [("/b", 2), ("/a", 1)]


# Made-up visits: one that goes on after four seconds, one that ends, one that goes on too late.
PAGES = [
    '{"common":{"mid":"phone"},"page":{"page_id":"search"},"ts":500}',
    '{"common":{"mid":"phone"},"page":{"page_id":"basket","last_page_id":"search"},"ts":4500}',
    '{"common":{"mid":"tablet"},"page":{"page_id":"offer"},"ts":7000}',
    '{"common":{"mid":"laptop"},"page":{"page_id":"offer"},"ts":9000}',
    '{"common":{"mid":"laptop"},"page":{"page_id":"terms","last_page_id":"offer"},"ts":52000}',
]


def _envelopes(spark, rows):
    # Made-up change envelopes: (topic, key, value, seq).
    return spark.createDataFrame(rows, "topic string, key string, value string, seq long")


def _env(op, before, after, ts):
    return json.dumps({"before": before, "after": after, "source": {}, "op": op, "ts_ms": ts})


def test_key_formats(spark):
    env = _envelopes(spark, [("s.shop.items", '{"order_id":7,"line_no":2}',
                              _env("c", None, {"order_id": 7, "line_no": 2, "note": None}, 1), 1)])
    changes = decode_change_feed(env)
    doc = ops.document_actions(changes).first()
    assert (doc["index"], doc["id"], json.loads(doc["body"])) == ("shop_items", "_7_2", {"order_id": 7, "line_no": 2})
    mut = ops.hash_mutations(changes).first()
    assert mut.key == "shop_items_2_7_" and mut.fields["note"] == "null"
    signed = _envelopes(spark, [("s.db.li", '{"l_orderkey":5,"l_linenumber":9}',
                                 _env("c", None, {"l_orderkey": 5, "l_linenumber": 9}, 1), 1)])
    assert ops.hash_mutations(decode_change_feed(signed)).first().key == "db_li_9_5_"


def test_same_millisecond_insert_then_delete(spark):
    row = {"id": 1, "v": "a"}
    env = _envelopes(spark, [("s.d.t", '{"id":1}', _env("c", None, row, 100), 1),
                             ("s.d.t", '{"id":1}', _env("d", row, None, 100), 2)])
    actions = ops.document_actions(decode_change_feed(env))
    assert sinks.apply_documents(actions).count() == 1
    assert sinks.apply_documents(actions, order="seq").count() == 0


def test_merge_or_replace(spark):
    env = _envelopes(spark, [("s.d.t", '{"id":1}', _env("c", None, {"id": 1, "a": 1, "b": 2}, 100), 1),
                             ("s.d.t", '{"id":1}', _env("u", {"id": 1}, {"id": 1, "a": 3}, 200), 2)])
    changes = decode_change_feed(env)
    docs = sinks.apply_documents(ops.document_actions(changes)).collect()
    assert json.loads(docs[0].body) == {"id": 1, "a": 3}
    fields = {r.field: r.value for r in sinks.apply_hashes(ops.hash_mutations(changes)).collect()}
    assert fields == {"id": "1", "a": "3", "b": "2"}
    twice = ops.hash_mutations(changes).unionByName(ops.hash_mutations(changes))
    assert sorted(sinks.apply_hashes(twice).collect()) == sorted(sinks.apply_hashes(ops.hash_mutations(changes)).collect())


def test_unknown_op_fails_or_is_left_out(spark):
    env = _envelopes(spark, [("s.d.t", '{"id":1}', _env("t", None, {"id": 1}, 1), 1)])
    assert decode_change_feed(env).count() == 0
    with pytest.raises(Exception):
        decode_change_feed(env, on_error="fail").collect()


def _facts(spark, ops_list, product="p"):
    # Made-up order facts on one day: (seq, op) with one product.
    rows = [(i + 1, op, 1709510400000 + i * 1000, product) for i, op in enumerate(ops_list)]
    return enrich.order_facts(spark.createDataFrame(
        [(s, op, ts, {"product_id": p}, None) for s, op, ts, p in rows],
        "seq long, op string, ts_ms long, after map<string,string>, before map<string,string>"))


@pytest.mark.parametrize("mode,expected", [("reset", [1, 2, 0, 1, 0, -1]), ("ignore", [1, 2, 2, 3, 2, 1])])
def test_counter_resets(spark, mode, expected):
    facts = _facts(spark, ["INSERT", "INSERT", "UPDATE", "INSERT", "DELETE", "DELETE"])
    running = counters.running_counts(facts, ["day"], mode, block=2)
    assert [r.orders for r in running.orderBy("seq").collect()] == expected
    assert counters.final_counts(facts, ["day"], mode).first().orders == expected[-1]


def _history(spark, rows):
    # Made-up product changes: (seq, ts_ms, op, product_id, name).
    df = spark.createDataFrame(
        [(s, ts, op, {"product_id": p, "product_name": n}) for s, ts, op, p, n in rows],
        "seq long, ts_ms long, op string, img map<string,string>")
    changes = df.select("seq", "ts_ms", "op",
                        F.when(F.col("op") != "DELETE", F.col("img")).alias("after"),
                        F.when(F.col("op") == "DELETE", F.col("img")).alias("before"))
    return enrich.name_history(changes)


def test_rename_moves_the_day(spark):
    t0 = 1709510400000
    facts = _facts(spark, ["INSERT", "INSERT"]).unionByName(
        enrich.order_facts(spark.createDataFrame(
            [(10, "INSERT", t0 + 5000, {"product_id": "p"}, None)],
            "seq long, op string, ts_ms long, after map<string,string>, before map<string,string>")))
    history = _history(spark, [(1, t0 - 1, "INSERT", "p", "A"), (2, t0 + 3000, "UPDATE", "p", "B")])
    board = counters.final_counts(enrich.end_of_day_labels(facts, history), ["day", "product_name"])
    assert {(r.product_name, r.orders) for r in board.collect()} == {("B", 3)}


def test_late_dimension_and_delete(spark):
    t0 = 1709510400000
    facts = _facts(spark, ["INSERT", "INSERT", "INSERT"])
    late = _history(spark, [(1, t0 + 500, "INSERT", "p", "A")])
    named = enrich.changelog_enrich(facts, late)
    assert [r.product_name for r in named.orderBy("seq").collect()] == ["null", "A", "A"]
    deleted = _history(spark, [(1, t0 - 10, "INSERT", "p", "A"), (2, t0 - 5, "DELETE", "p", "A")])
    assert {r.product_name for r in enrich.changelog_enrich(facts, deleted).collect()} == {"A"}


def test_unique_envelopes_skip_tombstones_and_copies(spark):
    env = _envelopes(spark, [("s.d.t", '{"id":1}', _env("c", None, {"id": 1}, 1), 1),
                             ("s.d.t", '{"id":1}', _env("c", None, {"id": 1}, 1), 1),
                             ("s.d.t", '{"id":1}', None, 2)])
    assert unique_envelopes(env).count() == 1


def _score_mutations(spark, rows):
    # Made-up sorted-set mutations: (seq, ts_ms, op, kind, member, score, expire_at).
    return spark.createDataFrame(
        [("board", *r) for r in rows],
        "key string, seq long, ts_ms long, op string, kind string, member string, score double, expire_at long")


def _scores_as_of(muts, as_of):
    expired = sinks.expire_keys(muts, as_of)
    ordered = expired.withColumn("seq", F.struct(F.col("ts_ms"), F.coalesce(F.col("seq"), F.lit(-1))))
    scores = ordered.where(F.coalesce(F.col("kind"), F.lit("")) != "STRING")
    return {(r.member, r.score) for r in sinks.apply_scores(scores).collect()}


def test_expiry_acts_as_delete(spark):
    day_end_s = 86_399
    muts = _score_mutations(spark, [
        (1, 1_000, "INSERT", "ZSET", "a", 1.0, None),
        (2, 2_000, "DELETE", "ZSET", None, None, None),
        (3, 3_000, "INSERT", "ZSET", "b", 2.0, day_end_s),
        (4, 4_000, "INSERT", "ZSET", "c", 1.0, None),
        (5, 90_000_000, "INSERT", "ZSET", "d", 5.0, None),
    ])
    assert _scores_as_of(muts, 50_000) == {("b", 2.0), ("c", 1.0)}
    assert _scores_as_of(muts, 86_399_000) == set()
    assert _scores_as_of(muts, 90_000_000) == {("d", 5.0)}


def test_string_write_clears_the_deadline(spark):
    muts = _score_mutations(spark, [
        (1, 1_000, "INSERT", "ZSET", "a", 1.0, 10),
        (2, 2_000, "INSERT", "STRING", None, None, None),
        (3, 3_000, "INSERT", "ZSET", "b", 1.0, None),
    ])
    assert _scores_as_of(muts, 20_000) == {("a", 1.0), ("b", 1.0)}


def test_snapshot_then_log(spark):
    from eventlens.sources import snapshot_envelopes
    # A made-up table snapshot and a later change of one of its rows.
    table = spark.createDataFrame([(1, "a", None), (2, "b", 5)], "id int, name string, qty int")
    snap = snapshot_envelopes(table, "srv.shop.items", ["id"], ts_ms=1000, position="id")
    log = _envelopes(spark, [("srv.shop.items", '{"id":2}',
                              _env("u", {"id": 2, "name": "b", "qty": 5}, {"id": 2, "name": "c", "qty": 5}, 2000), 10)])
    changes = decode_change_feed(snap.unionByName(log))
    docs = {r["id"]: json.loads(r["body"]) for r in sinks.apply_documents(ops.document_actions(changes)).collect()}
    assert docs == {"_1": {"id": 1, "name": "a"}, "_2": {"id": 2, "name": "c", "qty": 5}}
    assert {r.op for r in changes.where("seq < 10").collect()} == {"INSERT"}


def test_report_text_is_utc_in_any_session_zone(spark):
    from eventlens.operators.reports import visitor_line
    df = spark.createDataFrame([(1709510400,)], "s long").select(
        F.timestamp_seconds("s").alias("window_end"), F.lit(3).alias("visitors"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert df.select(visitor_line()).first()[0] == "window end 2024-03-04 00:00:00: 3 unique visitors"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_snapshot_rows_without_a_position_are_all_kept(spark):
    from eventlens.sources.changes import read_change_feed, snapshot_envelopes
    users = spark.createDataFrame([(1, "ann"), (2, "bo"), (3, "cy")], "user_id long, nick string")
    snapshot = snapshot_envelopes(users, "x.shop.users", ["user_id"], ts_ms=1)
    assert read_change_feed(snapshot).count() == 3
    assert decode_change_feed(read_change_feed(snapshot), unique=True).count() == 3


def test_approximate_ranking_keeps_a_url_that_is_never_the_largest_of_its_moment(spark, scratch_dir):
    from eventlens.plans import traffic as jobs
    # Made-up hits: 70 URLs each five seconds; "steady" comes every time, the others once but twice.
    lines = [f"192.0.2.1 - - 01/01/2024:00:{s // 60:02d}:{s % 60:02d} +0000 GET /{url}"
             for s in range(0, 300, 5) for url in ["steady"] + [f"a{s}-{i}" for i in range(70)] * 2]
    _lines(spark, lines).write.parquet(f"{scratch_dir}/access_log.parquet")
    top = jobs.approx_hot_urls(spark, scratch_dir).where("rank = 1")
    assert top.agg(F.max("views_estimate")).first()[0] == 60


def test_hot_keys_of_windows_that_do_not_overlap(spark):
    from eventlens.operators.topn import pruned_top_n
    rows = spark.createDataFrame([(k, s) for s, k in [(1, "a"), (2, "a"), (3, "b"), (70, "b")]], "k string, s long")
    rows = rows.select("k", F.timestamp_seconds("s").alias("ts"))
    got = pruned_top_n(rows, "k", 1, "1 minute", "1 minute").orderBy("window_end").collect()
    assert [(r["k"], r["views"]) for r in got] == [("a", 2), ("b", 1)]


def test_stream_of_a_table_stored_as_a_folder(spark, scratch_dir):
    from eventlens.streaming.runner import StreamDirs, run_until_done, table_stream
    _lines(spark, ["a", "b", "c"]).repartition(3).write.parquet(f"{scratch_dir}/log.parquet")
    _lines(spark, ["other"]).write.parquet(f"{scratch_dir}/log_old.parquet")
    dirs, seen = StreamDirs.fresh(spark, "folder-test"), []

    def run():
        run_until_done(table_stream(spark, scratch_dir, "log"),
                       lambda df, _: seen.extend(r["line"] for r in df.collect()), dirs.checkpoint)

    run()
    assert sorted(seen) == ["a", "b", "c"]
    _lines(spark, ["d"]).write.mode("append").parquet(f"{scratch_dir}/log.parquet")
    run()
    assert sorted(seen) == ["a", "b", "c", "d"]
