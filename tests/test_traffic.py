"""Traffic jobs against the brute-force models."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventlens.plans import text, traffic
from tests import models
from tests.compare import plain, same_rows


@pytest.fixture(scope="module", params=["sf001", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_ingest_behavior_log(spark, tables):
    actual = plain(traffic.behavior_events(spark, tables))
    same_rows(actual, models.behavior(tables))


def test_page_view_events(spark, tables):
    same_rows(plain(traffic.page_view_events(spark, tables)), models.page_views(tables))


def test_sliding_item_views(spark, tables):
    same_rows(plain(traffic.sliding_item_views(spark, tables)), models.sliding_item_views(tables))


def test_hot_items(spark, tables):
    same_rows(plain(traffic.hot_items(spark, tables)), models.hot_items(tables))


def test_hot_items_report_lists_ranking(spark, tables):
    ranked = {(r[0], r[1]): r for r in models.hot_items(tables)}
    for end, report in plain(traffic.hot_items_report(spark, tables)):
        lines = report.split("\n")
        assert len(lines) >= 2
        for rank, line in enumerate(lines[1:], 1):
            _, _, item, views = ranked[(end, rank)]
            assert f"item_id={item} views={views}" in line


def test_ingest_access_log(spark, tables):
    same_rows(plain(traffic.url_hits(spark, tables)), models.access(tables))


def test_hot_urls(spark, tables):
    same_rows(plain(traffic.hot_urls(spark, tables)), models.hot_urls(tables))


def test_sliding_url_views(spark, sf001):
    same_rows(plain(traffic.sliding_url_views(spark, sf001)), models.sliding_url_views(sf001))


def test_unique_visitors(spark, tables):
    same_rows(plain(traffic.unique_visitors(spark, tables)), models.unique_visitors(tables))


def test_unique_visitors_early(spark, tables):
    same_rows(plain(traffic.unique_visitors_early(spark, tables)), models.unique_visitors_early(tables))


def test_approx_unique_visitors_within_five_percent(spark, tables):
    exact = dict(models.unique_visitors(tables))
    approx = dict(plain(traffic.approx_unique_visitors(spark, tables)))
    assert approx.keys() == exact.keys()
    for end, n in exact.items():
        assert abs(approx[end] - n) <= 0.05 * n


def test_approx_hot_urls_bounds(spark, sf001):
    exact = {(e, k): n for e, k, n in models.sliding_url_views(sf001)}
    ranked = {}
    for e, rank, url, n in models.hot_urls(sf001):
        ranked[(e, rank)] = n
    got = plain(traffic.approx_hot_urls(spark, sf001))
    per_window = {}
    for e, rank, url, est in got:
        per_window.setdefault(e, []).append(url)
        assert abs(est - exact[(e, url)]) <= 0.05 * exact[(e, url)]
    for e, urls in per_window.items():
        assert len(set(urls)) == len(urls)
        kth = ranked[(e, len(urls))]
        assert all(exact[(e, u)] >= 0.95 * kth for u in urls)


def test_word_frequencies(spark, tables):
    same_rows(plain(text.word_frequencies(spark, tables)), models.word_frequencies(tables))


def test_sliding_counts_window_edges(spark):
    # Made-up views: the row at exactly 00:05 belongs to windows ending after it.
    t0 = 1704067200
    rows = [(10, t0), (10, t0 + 60), (20, t0 + 120), (30, t0 + 300), (40, t0 + 360)]
    df = spark.createDataFrame(rows, "item_id long, s long").select(
        "item_id", F.timestamp_seconds("s").alias("ts"))
    from eventlens.operators.traffic import sliding_counts, top_n_per_window
    counts = sliding_counts(df, "item_id", "1 hour", "5 minutes")
    first = {r["item_id"]: r["views"] for r in counts.where(F.unix_seconds("window_end") == t0 + 300).collect()}
    assert first == {10: 2, 20: 1}
    top = top_n_per_window(counts, "item_id", 3, key_descending=True)
    second = [(r["rank"], r["item_id"]) for r in
              top.where(F.unix_seconds("window_end") == t0 + 600).orderBy("rank").collect()]
    assert second == [(1, 10), (2, 40), (3, 30)]


@pytest.mark.parametrize("size,slide", [("1 hour", "5 minutes"), ("10 minutes", "5 seconds"),
                                        ("30 minutes", "10 minutes")])
def test_sweep_equals_expand(spark, tables, size, slide):
    from eventlens.operators.traffic import sliding_counts
    views = traffic.page_view_events(spark, tables)
    swept = sliding_counts(views, "item_id", size, slide, method="sweep")
    expanded = sliding_counts(views, "item_id", size, slide, method="expand")
    same_rows(plain(swept), plain(expanded))


@pytest.mark.parametrize("n,group", [(1, None), (3, "10 minutes"), (5, "30 minutes")])
def test_pruned_top_n_equals_full_ranking(spark, tables, n, group):
    from eventlens.operators.topn import pruned_top_n
    from eventlens.operators.traffic import sliding_counts, top_n_per_window
    views = traffic.page_view_events(spark, tables)
    full = top_n_per_window(sliding_counts(views, "item_id", "1 hour", "5 minutes"), "item_id", n,
                            key_descending=True)
    pruned = pruned_top_n(views, "item_id", n, "1 hour", "5 minutes", group=group, key_descending=True)
    same_rows(plain(pruned), plain(full))


@pytest.mark.parametrize("slide", ["7 minutes", "40 minutes"])
def test_hot_items_take_slides_that_do_not_fit_the_window(spark, sf001, slide):
    from eventlens.operators.traffic import top_n_per_window
    counts = traffic.sliding_item_views(spark, sf001, slide=slide)
    same_rows(plain(traffic.hot_items(spark, sf001, slide=slide)), plain(top_n_per_window(counts, "item_id", 3, key_descending=True)))


def test_hot_urls_report_lists_the_ranking(spark, sf001):
    ranked = {}
    for row in traffic.hot_urls(spark, sf001).orderBy("window_end", "rank").collect():
        ranked.setdefault(row["window_end"], []).append((row["url"], row["views"]))
    reports = {r["window_end"]: r["report"] for r in traffic.hot_urls_report(spark, sf001).collect()}
    assert reports.keys() == ranked.keys()
    for end, lines in ranked.items():
        assert all(f"No.{i}: url={url}" in reports[end] and str(n) in reports[end] for i, (url, n) in enumerate(lines, 1))
