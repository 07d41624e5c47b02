"""Products, order lines, visits and the funnel against plain Python over the same decoded rows."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, timedelta, timezone

import pytest
from eventlens.plans import traffic
from tests.compare import plain, same_rows


@pytest.fixture(params=["sf001", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_purchase_funnel(spark, tables):
    pairs = defaultdict(list)
    for r in traffic.behavior_events(spark, tables).collect():
        pairs[r["user_id"], r["item_id"]].append((r["ts"], r["log_offset"], r["behavior"], r["category_id"]))
    totals = defaultdict(lambda: [0, 0, 0])
    for rows in pairs.values():
        views = [r for r in rows if r[2] == "PV"]
        if views:
            view = min(views, key=lambda r: r[:2])
            aside = [r[0] for r in rows if r[2] in ("CART", "FAV") and r[0] >= view[0]]
            buys = [r for r in rows if r[2] == "BUY" and aside and r[0] >= min(aside)]
            for i, met in enumerate((True, aside, buys)):
                totals[view[3]][i] += bool(met)
    assert any(t[2] for t in totals.values())
    same_rows(plain(traffic.purchase_funnel(spark, tables)), [(c, *t, t[2] / t[0]) for c, t in totals.items()])


def test_user_retention(spark, tables):
    days = defaultdict(set)
    for r in traffic.page_view_events(spark, tables).collect():
        days[r["user_id"]].add(r["ts"].date())
    returned = Counter((min(seen), (day - min(seen)).days) for seen in days.values() for day in seen)
    same_rows(plain(traffic.user_retention(spark, tables)),
              [(first, later, returned[first, 0], n, n / returned[first, 0]) for (first, later), n in returned.items()])
