"""Live-store writers and the command line."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile
from pathlib import Path

import pytest

from eventlens.operators import sinks, writers
from eventlens.plans import changes
from tests.fake_store import Factory, accepted

REPO = Path(__file__).resolve().parents[1]


def test_send_documents_retries_rejections(spark, odd_dir, scratch_dir):
    folder = tempfile.mkdtemp(dir=scratch_dir)
    actions = changes.document_actions(spark, odd_dir)
    last = sinks.last_document_actions(actions).select("index", "id", "op", "body")
    writers.send_documents(last, Factory(folder), batch_size=50, retries=2, backoff_s=0)
    got = sorted((a["index"], a["id"], a["op"]) for a in accepted(folder))
    want = sorted((r["index"], r["id"], r["op"]) for r in last.collect())
    assert got == want


def test_send_gives_up_after_retries():
    calls = []

    def always_reject(items):
        calls.append(len(items))
        return items

    with pytest.raises(writers.RejectedWrites):
        writers.send_with_retry(always_reject, [1, 2], retries=2, backoff_s=0)
    assert calls == [2, 2, 2]


def test_command_line_runs_a_job(sf001, scratch_dir):
    out = tempfile.mkdtemp(dir=scratch_dir)
    env = {**os.environ, "PYTHONPATH": str(REPO)}
    subprocess.run([sys.executable, "-m", "eventlens", "run", "word_frequencies", "--tables", sf001,
                    "--out", out, "--master", "local[2]", "--conf", "spark.ui.enabled=false"],
                   check=True, cwd=REPO, env=env, capture_output=True, timeout=600)
    import pyarrow.parquet as pq
    table = pq.read_table(f"{out}/result")
    assert table.num_rows > 0 and set(table.column_names) == {"word", "n"}
