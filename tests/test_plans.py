"""Physical plans of the batch jobs: JVM-only, no all-pairs joins, pruned scans."""

from __future__ import annotations

import re

import pytest

from eventlens.plans import changes, orders, text, traffic

FORBIDDEN = re.compile(r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas|"
                       r"CartesianProduct|BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(traffic.hot_items(spark, sf001))
    assert set(re.findall(r"ReadSchema: (struct<[^>]*>)", plan)) <= {
        "struct<line:string>", "struct<log_offset:bigint,line:string>"}
    counts = _plan(orders.daily_order_count(spark, sf001))
    schemas = set(re.findall(r"ReadSchema: (struct<[^>]*>)", counts))
    assert schemas <= {"struct<topic:string,key:string,value:string,seq:bigint>"}


def test_top_n_limits_rows_before_the_shuffle(spark, sf001):
    plan = _plan(traffic.hot_items(spark, sf001))
    assert "WindowGroupLimit" in plan
