"""Helpers to feed a table to a stream in several files and restart midway."""

from __future__ import annotations

import os
import time

import pyarrow.parquet as pq
import pyarrow.compute as pc


def split_table(tables_dir: str, name: str, out_dir: str, parts: int, order: str) -> list[str]:
    """Write table ``name`` as ``parts`` files cut by ``order`` ranges; returns their paths."""
    table = pq.read_table(f"{tables_dir}/{name}.parquet")
    table = table.sort_by(order)
    n = table.num_rows
    paths = []
    for i in range(parts):
        lo, hi = n * i // parts, n * (i + 1) // parts
        path = f"{out_dir}/{name}-{i:03d}.parquet"
        paths.append(path)
        pq.write_table(table.slice(lo, hi - lo), path + ".tmp")
    return paths


def release(paths: list[str]) -> None:
    """Make files visible to the stream, in order, with rising modification times."""
    for i, p in enumerate(paths):
        os.rename(p + ".tmp", p)
        t = time.time() + i
        os.utime(p, (t, t))


def copy_table(tables_dir: str, name: str, out_dir: str) -> None:
    table = pq.read_table(f"{tables_dir}/{name}.parquet")
    pq.write_table(table, f"{out_dir}/{name}.parquet")


def rows_where(table, mask):
    return table.filter(pc.field(mask))
