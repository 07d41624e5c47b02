"""Logs in text files, and numbers read as written. All lines are made up for the tests."""

from __future__ import annotations

import gzip
import json
import os

import pytest

from eventlens.plans import traffic
from eventlens.sources import decode_change_feed, read_numbered_lines, read_table
from eventlens.sources.behavior import import_behavior_files
from tests.compare import plain, same_rows


def write_files(folder, parts, compressed=False):
    os.makedirs(folder)
    for i, part in enumerate(parts):
        data = "".join(f"{line}\n" for line in part).encode()
        with open(f"{folder}/part-{i:03d}.txt{'.gz' if compressed else ''}", "wb") as file:
            file.write(gzip.compress(data) if compressed else data)


@pytest.mark.parametrize("compressed", [False, True])
def test_lines_are_numbered_through_all_files(spark, scratch_dir, compressed):
    lines = [f"line {i}" + " é" * (i % 50) for i in range(5000)] + ["", "a\rb", "\r", "last"]
    write_files(f"{scratch_dir}/log", [lines[:10], [], lines[10:4000], [x + "\r" for x in lines[4000:]]], compressed)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20k")  # cuts a file into several parts
    try:
        found = plain(read_numbered_lines(spark, f"{scratch_dir}/log"))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(found) == list(enumerate(lines))


def test_import_sets_malformed_lines_aside(spark, scratch_dir):
    write_files(f"{scratch_dir}/log", [["1,2,3,pv,1709510400", ""], ["x", "1,2,3,PV,1709510400"]])
    found = import_behavior_files(spark, f"{scratch_dir}/log", f"{scratch_dir}/bad")
    assert [(r["line_no"], r["behavior"]) for r in found.orderBy("line_no").collect()] == [(0, "PV"), (3, "PV")]
    bad = spark.read.parquet(f"{scratch_dir}/bad").orderBy("line_no").collect()
    assert [(r["line_no"], r["line"]) for r in bad] == [(1, ""), (2, "x")]


def test_jobs_run_on_text_logs(spark, sf001, scratch_dir):
    log = read_table(spark, sf001, "behavior_log").orderBy("log_offset").select("line")
    log.write.text(f"{scratch_dir}/tables/behavior_log.log")
    same_rows(plain(traffic.hot_items_report(spark, f"{scratch_dir}/tables")), plain(traffic.hot_items_report(spark, sf001)))


def test_numbers_in_row_images_stay_as_written(spark):
    image = '{"price": 12.50, "big":1e3,"neg":-0.10,"text":"a: 1.50, \\"b\\" 2.0 \\\\","n":7,"none":null,"nested":{"k":1}, "long":"%s"}' % ("x1.0 " * 30_000)
    value = '{"before":null,"after":%s,"op":"c","ts_ms":5}' % image
    rows = decode_change_feed(spark.createDataFrame([("s.d.t", '{"n":7}', value, 1)], "topic string, key string, value string, seq long"))
    after = rows.first()["after"]
    assert {k: after[k] for k in ("price", "big", "neg", "text", "n", "none")} == {
        "price": "12.50", "big": "1e3", "neg": "-0.10", "text": json.loads(image)["text"], "n": "7", "none": None}
    assert json.loads(after["nested"]) == {"k": 1} and after["long"] == "x1.0 " * 30_000
