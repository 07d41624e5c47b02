"""Change-feed, sync and counter jobs against the brute-force models."""

from __future__ import annotations

import json

import pytest

from eventlens.plans import changes, orders, sync
from tests import models
from tests.compare import json_value, plain, same_rows


@pytest.fixture(scope="module", params=["sf001", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_decode_change_feed(spark, tables):
    got = [(op, b, a, ts, db, tbl, k, json_value(aj), seq)
           for op, b, a, ts, db, tbl, k, aj, seq in plain(changes.decode_change_feed(spark, tables))]
    freeze = lambda m: None if m is None else tuple(sorted(m.items()))
    want = [(c["op"], freeze(c["before"]), freeze(c["after"]), c["ts_ms"], c["db"], c["tbl"],
             tuple(c["keys"]), None if c["after_raw"] is None else json.dumps(c["after_raw"], sort_keys=True),
             c["seq"]) for c in models.changes(tables)]
    same_rows(got, want)


def test_read_change_feed_counts_each_envelope_once(spark, tables):
    got = plain(changes.read_change_feed(spark, tables))
    assert len({(r[0], r[3]) for r in got}) == len(got)
    assert all(r[2] is not None for r in got)


def test_filter_change_tables(spark, tables):
    got = {(r[5], r[8]) for r in plain(changes.filter_change_tables(spark, tables))}
    want = {(c["tbl"], c["seq"]) for c in models.changes(tables)
            if c["db"] == "shop" and (c["tbl"] == "order_items" or c["tbl"].startswith("cart_"))}
    assert got == want


def test_document_actions(spark, tables):
    got = [(i, d, json_value(b), op, ts, seq) for i, d, b, op, ts, seq in
           plain(changes.document_actions(spark, tables))]
    want = [(i, d, None if b is None else json.dumps(b, sort_keys=True), op, ts, seq)
            for i, d, b, op, ts, seq in map(models.doc_action, models.changes(tables))]
    same_rows(got, want)


def test_hash_mutations(spark, tables):
    want = [(t, s, k, kind, None if f is None else tuple(sorted(f.items())), op, ts)
            for t, s, k, kind, f, op, ts in map(models.hash_mutation, models.changes(tables))]
    same_rows(plain(changes.hash_mutations(spark, tables)), want)


def test_order_change_batches(spark, tables):
    acts = [models.doc_action(c) for c in models.changes(tables)]
    per_doc = {}
    for a in acts:
        per_doc.setdefault((a[0], a[1]), []).append(a)
    want = []
    for (index, doc_id), items in per_doc.items():
        items.sort(key=lambda a: (models.pos(a[3], a[4]), a[5]))
        for n, a in enumerate(items, 1):
            want.append((index, doc_id, a[5], a[3], a[4], models.pos(a[3], a[4]), n))
    same_rows(plain(changes.order_change_batches(spark, tables)), want)


def _docs(rows):
    return [(i, d, json_value(b)) for i, d, b in rows]


def test_sync_to_search_index(spark, tables):
    want = [(i, d, json.dumps(b, sort_keys=True)) for i, d, b in models.sync_documents(models.changes(tables))]
    same_rows(_docs(plain(sync.sync_to_search_index(spark, tables))), want)


def test_sync_to_search_index_log_order(spark, tables):
    want = [(i, d, json.dumps(b, sort_keys=True))
            for i, d, b in models.sync_documents(models.changes(tables), by="seq")]
    same_rows(_docs(plain(sync.sync_to_search_index_log_order(spark, tables))), want)


def test_sync_to_kv_hashes(spark, tables):
    same_rows(plain(sync.sync_to_kv_hashes(spark, tables)), models.sync_hashes(models.changes(tables)))


def test_merges_equal_full_sync(spark, tables, scratch_dir):
    start = 1709812800000
    docs_path, hash_path = f"{scratch_dir}/docs", f"{scratch_dir}/hashes"
    sync.merge_documents(spark, tables, docs_path, until=start)
    sync.merge_hashes(spark, tables, hash_path, until=start)
    merged_docs = sync.merge_documents(spark, tables, docs_path, start)
    merged_hashes = sync.merge_hashes(spark, tables, hash_path, start)
    same_rows(_docs(plain(merged_docs)), _docs(plain(sync.sync_to_search_index(spark, tables))))
    same_rows(plain(merged_hashes), plain(sync.sync_to_kv_hashes(spark, tables)))


def test_current_row_image(spark, tables):
    want = [(f["seq"], f["op"], f["ts_ms"], f["product_id"]) for f in models.facts(tables)]
    same_rows(plain(changes.current_row_image(spark, tables)), want)


def test_lookup_enrich(spark, tables):
    want = [(f["seq"], f["op"], f["ts_ms"], f["product_id"], f["product_name"]) for f in models.lookup(tables)]
    same_rows(plain(orders.lookup_enrich(spark, tables)), want)


def test_changelog_enrich(spark, tables):
    want = [(f["seq"], f["op"], f["ts_ms"], f["product_id"], f["product_name"]) for f in models.changelog(tables)]
    same_rows(plain(orders.changelog_enrich(spark, tables)), want)


def test_relabel_counts(spark, tables):
    same_rows(plain(orders.relabel_counts(spark, tables)), models.relabel(tables))


@pytest.mark.parametrize("reset", [True, False])
def test_daily_order_count(spark, tables, reset):
    counts, _ = models.running(models.facts(tables), lambda f: f["day"], reset)
    job = orders.daily_order_count if reset else orders.daily_order_count_ignore_updates
    same_rows(plain(job(spark, tables)), list(counts.items()))


def test_daily_order_count_running(spark, tables):
    _, steps = models.running(models.facts(tables), lambda f: f["day"])
    same_rows(plain(orders.daily_order_count_running(spark, tables)),
              [(f["seq"], f["day"], n) for f, n in steps])


def test_running_counts_across_blocks(spark, tables):
    from eventlens.operators import counters
    facts = orders.order_facts(spark, tables)
    small = counters.running_counts(facts, ["day"], block=7).select("seq", "day", "orders")
    same_rows(plain(small), plain(orders.daily_order_count_running(spark, tables)))


def _named(tables):
    return [{**f, "product_name": f["product_name"] if f["product_name"] is not None else "null"}
            for f in models.lookup(tables)]


def test_daily_product_count(spark, tables):
    counts, _ = models.running(_named(tables), lambda f: (f["day"], f["product_name"]))
    same_rows(plain(orders.daily_product_count(spark, tables)), [(d, n, c) for (d, n), c in counts.items()])


def test_order_leaderboard_lookup(spark, tables):
    named = _named(tables)
    days, _ = models.running(named, lambda f: f["day"])
    board, _ = models.running(named, lambda f: (f["day"], f["product_name"]))
    want = [(d, "all", None, c) for d, c in days.items()] + [(d, "product", n, c) for (d, n), c in board.items()]
    same_rows(plain(orders.order_leaderboard_lookup(spark, tables)), want)


def test_counter_mutations(spark, tables):
    named = _named(tables)
    _, days = models.running(named, lambda f: f["day"])
    _, board = models.running(named, lambda f: (f["day"], f["product_name"]))
    want = [(f["seq"], "all_count", "STRING", None, str(n), None) for f, n in days]
    want += [(f["seq"], "product_count", "ZSET", f["product_name"], None, float(n)) for f, n in board]
    got = orders.counter_mutations(spark, tables)
    same_rows(plain(got), want)
    from eventlens.operators import counters
    small = counters.counter_mutations(orders.looked_up_facts(spark, tables), block=5)
    same_rows(plain(small), want)


def test_apply_strings_and_scores(spark, tables):
    named = _named(tables)
    strings, scores, day_counts, per_name = {}, {}, {}, {}
    seen_today = {}
    for f in named:
        day_counts[f["day"]] = models.apply_counter(day_counts.get(f["day"], 0), f["op"])
        k = (f["day"], f["product_name"])
        per_name[k] = models.apply_counter(per_name.get(k, 0), f["op"])
        seen_today.setdefault(f["day"], []).append(f["product_name"])
        strings["all_count"] = str(day_counts[f["day"]])
        for name in set(seen_today[f["day"]]):
            scores[name] = float(per_name[(f["day"], name)])
    same_rows(plain(orders.apply_strings(spark, tables)), list(strings.items()))
    same_rows(plain(orders.apply_scores(spark, tables)),
              [("product_count", m, s) for m, s in scores.items()])


def test_names_follow_a_product_that_changes_thousands_of_times(spark):
    from eventlens.operators import enrich
    from pyspark.sql import functions as F
    hour = 3_600_000
    changes = spark.range(5000).select(
        F.lit("p").alias("product_id"), (F.col("id") * 10_000).alias("valid_from"), F.lit(None).cast("long").alias("valid_to"),
        F.when(F.col("id") % 7 != 0, F.concat(F.lit("n"), F.col("id"))).alias("name"), F.col("id").alias("seq"))
    more = spark.createDataFrame([("q", 5 * hour, None, "late", 1), ("q", 5 * hour, None, "later", 2), (None, 0, None, "x", 3)],
                                 "product_id string, valid_from long, valid_to long, name string, seq long")
    facts = spark.createDataFrame([(i, "p", i * 977) for i in range(3000)] + [(-1, "p", 90 * hour), (-2, "q", 5 * hour - 1),
                                  (-3, "q", 5 * hour), (-4, "r", 9), (-5, None, 9)], "seq long, product_id string, ts_ms long")
    named = {r["seq"]: r["product_name"] for r in enrich.changelog_enrich(facts, changes.unionByName(more)).collect()}
    name = lambda change: f"n{change}" if change % 7 else "null"
    assert named == {**{i: name(i * 977 // 10_000) for i in range(3000)}, -1: name(4999), -2: "null", -3: "later", -4: "null", -5: "null"}


def test_a_second_run_reads_only_later_envelopes(spark, odd_dir, scratch_dir, monkeypatch):
    from eventlens.sources import read_table
    from eventlens.sources.position import FeedCopy
    feed, copy = read_table(spark, odd_dir, "order_changes"), FeedCopy(spark, f"{scratch_dir}/copy")
    whole = changes.read_feed(feed)
    snapshot = spark.createDataFrame([("t", "k", "v", None)], feed.schema)
    early = feed.where("seq <= 900").unionByName(snapshot)
    assert copy.advance({"orders": early}).count() == whole.where("seq <= 900").count() + 1
    monkeypatch.setattr("eventlens.sources.position.write_text", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
    with pytest.raises(OSError):
        copy.advance({"orders": feed.unionByName(snapshot)})
    monkeypatch.undo()
    assert copy.advance({"orders": feed.unionByName(snapshot)}).count() == whole.where("seq > 900").count()
    assert copy.advance({"orders": feed}).count() == 0
    same_rows(plain(copy.read()), plain(whole.unionByName(snapshot)))
