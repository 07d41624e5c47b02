"""Sync targets: changed in place, readable at any time, and copied to a live store."""

from __future__ import annotations

import random
import tempfile
import threading
import time

import pytest

from eventlens.operators.files import children, exists
from eventlens.operators.targets import DOCUMENTS, HASHES, Target
from eventlens.plans import sync as batch_sync
from eventlens.streaming import sync as stream_sync
from eventlens.streaming.runner import StreamDirs
from tests.compare import plain, same_rows
from tests.fake_store import Factory, accepted
from tests.streams import release, split_table


def documents(spark, rows):
    """Updates from (id, op, body, pos)."""
    return spark.createDataFrame([("i", d, op, body, (pos, pos)) for d, op, body, pos in rows], DOCUMENTS.schema)


def test_batches_in_any_order_leave_the_last_update(spark, scratch_dir):
    pick = random.Random(2)
    target = Target(spark, f"{scratch_dir}/docs", DOCUMENTS, buckets=4, fanout=2)
    history = [(f"d{pick.randrange(30)}", pick.choice(["INSERT", "UPDATE", "DELETE"]), str(pos), pos) for pos in range(300)]
    pick.shuffle(history)
    for batch in range(9):
        rows = history[batch::9]
        updates = batch_sync.sinks.last_documents(documents(spark, rows))
        target.apply(updates, batch)
        target.apply(documents(spark, [("d0", "INSERT", "repeated batch", 999)]), batch)
        last = {d: (op, body) for d, op, body, _ in sorted((r for b in range(batch + 1) for r in history[b::9]), key=lambda r: r[3])}
        assert {(r["id"], r["body"]) for r in target.read().collect()} == {(d, b) for d, (op, b) in last.items() if op != "DELETE"}
    assert len(target.manifest()["runs"]) < 9


def test_a_merge_only_writes_the_buckets_it_touches(spark, scratch_dir):
    target = Target(spark, f"{scratch_dir}/docs", DOCUMENTS, buckets=16)
    target.apply(documents(spark, [(f"d{i}", "INSERT", "old", i) for i in range(200)]))
    target.merge()
    before = target.manifest()["base"]
    target.apply(documents(spark, [("d7", "UPDATE", "new", 500), ("d8", "DELETE", None, 501)]))
    target.merge()
    changed = {b for b, path in target.manifest()["base"].items() if before[b] != path}
    assert len(before) == 16 and 1 <= len(changed) <= 2
    found = {r["id"]: r["body"] for r in target.read().collect()}
    assert len(found) == 199 and found["d7"] == "new" and "d8" not in found


def test_a_job_that_stops_midway_leaves_the_old_target(spark, scratch_dir, monkeypatch):
    path = f"{scratch_dir}/docs"
    target = Target(spark, path, DOCUMENTS)
    target.apply(documents(spark, [("a", "INSERT", "old", 1)]), 0)
    monkeypatch.setattr("eventlens.operators.targets.write_text", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
    with pytest.raises(OSError):
        target.apply(documents(spark, [("a", "UPDATE", "new", 2)]), 1)
    with pytest.raises(OSError):
        target.merge()
    monkeypatch.undo()
    assert [r["body"] for r in Target(spark, path, DOCUMENTS).read().collect()] == ["old"]
    again = Target(spark, path, DOCUMENTS)
    again.apply(documents(spark, [("a", "UPDATE", "new", 2)]), 1)
    assert [r["body"] for r in again.read().collect()] == ["new"]


def test_unused_files_of_the_same_job_are_removed(spark, scratch_dir):
    target = Target(spark, f"{scratch_dir}/docs", DOCUMENTS, buckets=1, fanout=2)
    for batch in range(8):
        target.apply(documents(spark, [("a", "INSERT", str(batch), batch)]), batch)
    assert all(exists(spark, f"{target.path}/{f}") for f in target._files(target.manifest()))
    files = [n for name in children(spark, target.path) if name != "manifests"
             for n in (children(spark, f"{target.path}/{name}") if name.startswith("base") else [name]) if not n.startswith(("_", "."))]
    assert len(files) <= 5


def test_a_deleted_hash_loses_earlier_fields_only(spark, scratch_dir):
    target = Target(spark, f"{scratch_dir}/hashes", HASHES)
    rows = [("k", "a", "1", 1), ("k", None, None, 5), ("k", "b", "2", 7), ("j", "a", "3", 2)]
    for batch, part in enumerate([rows[2:], rows[:2]]):
        target.apply(spark.createDataFrame([(*r[:3], (r[3], r[3])) for r in part], HASHES.schema), batch)
    same_rows(plain(target.read()), [("k", "b", "2"), ("j", "a", "3")])
    target.merge()
    same_rows(plain(target.read()), [("k", "b", "2"), ("j", "a", "3")])


def test_live_stores_end_up_like_the_target(spark, odd_dir, scratch_dir):
    source, store, hashes = (tempfile.mkdtemp(dir=scratch_dir) for _ in range(3))
    files = split_table(odd_dir, "order_changes", source, 3, "seq")
    release(split_table(odd_dir, "product_changes", source, 1, "seq") + files[:1])
    dirs, hash_dirs = StreamDirs(f"{scratch_dir}/sync"), StreamDirs(f"{scratch_dir}/hash-sync")
    stream_sync.sync_documents(spark, source, dirs, client=Factory(store))
    release(files[1:])
    found = stream_sync.sync_documents(spark, source, dirs, max_files_per_trigger=1, client=Factory(store))
    stream_sync.sync_hashes(spark, source, hash_dirs, client=Factory(hashes))
    last = {}
    for item in accepted(store):
        state = (item["pos"], item["seq"], item["op"], item["body"])
        last[item["index"], item["id"]] = max(last.get((item["index"], item["id"]), (0, 0)), state)
    assert {(*k, s[3]) for k, s in last.items() if s[2] != "DELETE"} == set(plain(found))
    held = [(i["key"], f, v) for i in accepted(hashes) for f, v in i["fields"].items()]
    same_rows(held, plain(batch_sync.sync_to_kv_hashes(spark, odd_dir)))


def test_a_running_stream_keeps_the_target_current(spark, odd_dir, scratch_dir):
    source, dirs = tempfile.mkdtemp(dir=scratch_dir), StreamDirs(f"{scratch_dir}/running", every="1 second")
    files = split_table(odd_dir, "order_changes", source, 2, "seq")
    release(split_table(odd_dir, "product_changes", source, 1, "seq") + files[:1])
    job = threading.Thread(target=stream_sync.sync_documents, args=(spark, source, dirs))
    job.start()
    try:
        target, counts = Target(spark, dirs.output("target"), DOCUMENTS), []
        for batch in (0, 1):
            until = time.monotonic() + 60
            while (target.manifest()["batch"] or 0) < batch or not target.manifest()["runs"]:
                assert job.is_alive() and time.monotonic() < until
                time.sleep(0.2)
            counts.append(target.read().count())
            release(files[1:] if batch == 0 else [])
        assert job.is_alive() and 0 < counts[0] < counts[1]
    finally:
        for query in spark.streams.active:
            query.stop()
        job.join(60)
