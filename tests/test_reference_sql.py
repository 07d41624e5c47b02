"""Jobs against their reference SQL, run with DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from eventlens.plans import orders, reference_sql, text, traffic
from tests.compare import plain, same_rows

JOBS = {
    "parsed_behavior_log": traffic.behavior_events,
    "page_view_events": traffic.page_view_events,
    "sliding_item_views": traffic.sliding_item_views,
    "hot_items": traffic.hot_items,
    "unique_visitors": traffic.unique_visitors,
    "word_frequencies": text.word_frequencies,
    "order_item_facts": orders.order_facts,
    "current_row_image": __import__("eventlens.plans.changes", fromlist=["x"]).current_row_image,
    "daily_order_count": orders.daily_order_count,
    "daily_order_count_ignore_updates": orders.daily_order_count_ignore_updates,
}

TABLES = ["behavior_log", "access_log", "text_lines", "order_changes", "product_changes", "kv_export"]


def duck_rows(tables_dir, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    out = []
    for row in con.execute(sql).fetchall():
        out.append(tuple(_micros(v) if isinstance(v, dt.datetime) else v for v in row))
    return out


def _micros(v):
    return int((v - dt.datetime(1970, 1, 1)).total_seconds()) * 1_000_000 + v.microsecond


def test_every_sql_file_has_a_job():
    assert set(reference_sql.names()) == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("tables_name", ["sf001", "odd_dir"])
def test_job_matches_reference_sql(spark, request, name, tables_name):
    tables = request.getfixturevalue(tables_name)
    same_rows(plain(JOBS[name](spark, tables)), duck_rows(tables, reference_sql.reference_sql(name)))
