"""What live-order streams send to a key-value store. All orders and names are made up for the tests."""

from __future__ import annotations

import json
import os
import tempfile
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from eventlens.plans import orders as batch_orders
from eventlens.sources import read_table
from eventlens.streaming import orders
from eventlens.streaming.runner import StreamDirs
from tests.compare import plain, same_rows
from tests.fake_store import Factory, accepted
from tests.streams import copy_table, release, split_table

DAY = 1_709_510_400_000  # 2024-03-04


def test_every_counter_write_is_sent_once_and_in_order(spark, odd_dir, scratch_dir):
    source, store = tempfile.mkdtemp(dir=scratch_dir), tempfile.mkdtemp(dir=scratch_dir)
    files, dirs = split_table(odd_dir, "order_changes", source, 3, "seq"), StreamDirs(f"{scratch_dir}/counters")
    names = read_table(spark, odd_dir, "kv_export")
    release(files[:1])
    orders.live_counters(spark, source, dirs, names, ttl="30 days", client=Factory(store))
    release(files[1:])
    orders.live_counters(spark, source, dirs, names, ttl="30 days", max_files_per_trigger=1, client=Factory(store))
    sent = [(m["seq"], m["key"], m["kind"], m["member"], m["value"], m["score"]) for m in accepted(store)]
    same_rows(sent, plain(batch_orders.counter_mutations(spark, odd_dir)))
    for name in os.listdir(store):
        with open(os.path.join(store, name)) as log:
            order = [(m["key"], m["pos"]) for m in map(json.loads, log)]
        assert order == sorted(order)
    enriched = spark.read.parquet(dirs.output("enriched"))
    assert enriched.count() == batch_orders.lookup_enrich(spark, odd_dir).count()


def write_feed(folder, part, lines, products):
    item = lambda i, product, ts, seq: ("mall.shop.order_items", {"id": i}, {"id": i, "product_id": product}, ts, seq)
    name = lambda product, name, ts, seq: ("mall.shop.product", {"product_id": product}, {"product_id": product, "product_name": name}, ts, seq)
    for table, rows in (("order_changes", [item(*r) for r in lines]), ("product_changes", [name(*r) for r in products])):
        values = [json.dumps({"before": None, "after": image, "op": "c", "ts_ms": ts}) for _, _, image, ts, _ in rows]
        pq.write_table(pa.table({"topic": pa.array([r[0] for r in rows], pa.string()),
                                 "key": pa.array([json.dumps(r[1]) for r in rows], pa.string()),
                                 "value": pa.array(values, pa.string()), "seq": pa.array([r[4] for r in rows], pa.int64())}),
                       f"{folder}/{table}-{part}.parquet.tmp")
    release([f"{folder}/{table}-{part}.parquet" for table in ("order_changes", "product_changes")])


def test_a_rename_clears_writes_and_expires_the_board(spark, scratch_dir):
    source, store = tempfile.mkdtemp(dir=scratch_dir), tempfile.mkdtemp(dir=scratch_dir)
    dirs = StreamDirs(f"{scratch_dir}/board")
    batches = [([(1, "p", DAY + 5, 1), (2, "q", DAY + 6, 2)], [("p", "old", DAY, 1)]),
               ([(3, "p", DAY + 20, 3)], [("p", "new", DAY + 10, 2)]),
               ([(4, "q", DAY + 30, 4)], [])]
    sent, before = [], Counter()
    for part, (lines, products) in enumerate(batches):
        write_feed(source, part, lines, products)
        orders.rename_following_board(spark, source, dirs, client=Factory(store))
        now = Counter((m["seq"], m["op"], m["member"] or "", m["score"], m["expire_at"]) for m in accepted(store))
        sent.append(sorted((now - before).elements()))
        before = now
    assert sent == [[(1, "SET", "null", 1.0, None), (1, "SET", "old", 1.0, None)],
                    [(0, "DELETE", "", None, None), (1, "SET", "new", 2.0, None),
                     (1, "SET", "null", 1.0, None), (2, "EXPIRE", "", None, DAY // 1000 + 86399)],
                    [(1, "SET", "null", 2.0, None)]]


def test_a_sent_batch_is_not_sent_again(spark, scratch_dir):
    from eventlens.streaming.outbox import Outbox
    store, dirs = tempfile.mkdtemp(dir=scratch_dir), StreamDirs(f"{scratch_dir}/outbox")
    writes = spark.createDataFrame([("k", "SET", "v", i, 0) for i in range(5)], "key string, op string, value string, pos long, seq long")

    def broken():
        raise ConnectionError("store is away")
    with pytest.raises(Exception, match="store is away"):
        Outbox(dirs, broken).publish(writes, 0)
    for _ in range(2):
        Outbox(dirs, Factory(store)).publish(writes, 0)
    assert [m["pos"] for m in accepted(store)] == list(range(5))


def test_refreshed_names_equal_a_full_reload(spark, odd_dir, scratch_dir):
    from eventlens.operators import enrich
    dirs = StreamDirs(f"{scratch_dir}/names")
    found = orders.name_live_orders(spark, odd_dir, dirs, max_age="0 seconds")
    expected = enrich.lookup_enrich(batch_orders.order_facts(spark, odd_dir), orders.product_dimension(spark, odd_dir))
    assert found.where("product_name is not null").count() > 0
    same_rows(plain(found), plain(expected.select(found.columns)))


def test_names_take_only_later_product_changes(spark, odd_dir, scratch_dir):
    from eventlens.streaming.dimension import ProductStore
    source = tempfile.mkdtemp(dir=scratch_dir)
    feed = pq.read_table(f"{odd_dir}/product_changes.parquet").sort_by("seq")
    copy_table(odd_dir, "kv_export", source)

    def land(rows):
        pq.write_table(feed.slice(0, rows), f"{source}/product_changes.parquet")
        spark.catalog.refreshByPath(f"{source}/product_changes.parquet")
    store = ProductStore(spark, source, f"{scratch_dir}/store")
    for rows in (feed.num_rows // 3, feed.num_rows // 2, feed.num_rows):
        land(rows)
        found = store.refresh()
        same_rows(plain(found), plain(orders.product_dimension(spark, source)))
        assert store.refresh() is found
    changed = store.target.manifest()
    again = ProductStore(spark, source, f"{scratch_dir}/store")
    same_rows(plain(again.refresh()), plain(found))
    assert again.target.manifest() == changed
