"""Sync targets as tables that can be read at any time and changed in place.

A target's rows lie in hash buckets. Small batches of updates are first added as
runs of their own; runs are folded together in tiers, and once they are large
enough, into the buckets that they touch. The other buckets keep their files. A
manifest names the files that count. It is written last, so a job that stops
midway leaves the old target, and a batch applied twice counts once.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from eventlens.operators import sinks
from eventlens.operators.files import children, delete, read_text, size_of, write_text


@dataclass(frozen=True)
class Kind:
    """What a target holds: its updates, and how they become rows.

    ``fold`` keeps the last update of everything, deletes included, as an earlier
    one may still arrive. ``view`` gives the rows that a reader sees.
    """
    schema: StructType
    keys: tuple[str, ...]
    fold: Callable[[DataFrame], DataFrame]
    view: Callable[[DataFrame], DataFrame]


DOCUMENTS = Kind(sinks.DOCUMENT_UPDATES, ("index", "id"), sinks.last_documents, sinks.live_documents)
HASHES = Kind(sinks.HASH_UPDATES, ("key",), sinks.last_fields, sinks.live_fields)


class Target:
    """A target below ``path``, which belongs to one writing job at a time.

    ``buckets`` only counts when the target is new. Files that this object wrote
    are removed when neither the current manifest nor the one before names them,
    so a reader has time until the second next change.
    """

    def __init__(self, spark: SparkSession, path: str, kind: Kind, buckets: int = 64, fanout: int = 8):
        self.spark, self.path, self.kind = spark, path.rstrip("/"), kind
        self.buckets, self.fanout = buckets, fanout
        self._written: set[str] = set()

    def manifest(self) -> dict:
        """The newest manifest: ``version``, last ``batch``, ``buckets``, files of the ``base`` and ``runs`` with tiers."""
        versions = [name for name in children(self.spark, f"{self.path}/manifests") if name.endswith(".json")]
        if not versions:
            return {"version": 0, "batch": None, "buckets": self.buckets, "base": {}, "runs": []}
        return json.loads(read_text(self.spark, f"{self.path}/manifests/{max(versions)}"))

    @staticmethod
    def _files(manifest: dict) -> list[str]:
        return [*manifest["base"].values(), *(run for run, _ in manifest["runs"])]

    def _swap(self, before: dict, **changes) -> dict:
        after = {**before, **changes, "version": before["version"] + 1}
        write_text(self.spark, f"{self.path}/manifests/{after['version']:012d}.json", json.dumps(after))
        for unused in self._written - set(self._files(before)) - set(self._files(after)):
            delete(self.spark, f"{self.path}/{unused}")
            self._written.remove(unused)
        return after

    def _load(self, files: list[str]) -> DataFrame:
        if not files:
            return self.spark.createDataFrame([], self.kind.schema)
        return self.spark.read.schema(self.kind.schema).parquet(*(f"{self.path}/{f}" for f in files))

    def _bucket(self, manifest: dict) -> F.Column:
        return F.pmod(F.xxhash64(*self.kind.keys), F.lit(manifest["buckets"]))

    def latest(self, touched: DataFrame | None = None) -> DataFrame:
        """The last update of everything, or of what the updates ``touched`` name."""
        manifest = self.manifest()
        rows = self._load(self._files(manifest))
        if touched is not None:
            rows = rows.join(touched.select(*self.kind.keys).distinct(), list(self.kind.keys), "left_semi")
        return self.kind.fold(rows) if manifest["runs"] else rows

    def read(self) -> DataFrame:
        """The target's rows as of now."""
        return self.kind.view(self.latest())

    def apply(self, updates: DataFrame, batch: int | None = None) -> None:
        """Add updates. A ``batch`` not above the last one applied has been added before and is skipped."""
        manifest = self.manifest()
        if batch is not None and manifest["batch"] is not None and batch <= manifest["batch"]:
            return
        manifest = self._swap(manifest, runs=[*manifest["runs"], [self._write_run(updates), 0]],
                              batch=manifest["batch"] if batch is None else batch)
        full = next((tier for tier, n in Counter(t for _, t in manifest["runs"]).items() if n >= self.fanout), None)
        if full is None:
            return
        base, runs = (sum(size_of(self.spark, f"{self.path}/{f}") for f in files)
                      for files in (manifest["base"].values(), [run for run, _ in manifest["runs"]]))
        if 4 * runs >= base:
            self.merge()
        else:
            folded = self._write_run(self.kind.fold(self._load([run for run, t in manifest["runs"] if t == full])))
            self._swap(manifest, runs=[*([run, t] for run, t in manifest["runs"] if t != full), [folded, full + 1]])

    def _write_run(self, updates: DataFrame) -> str:
        name = f"run-{uuid.uuid4().hex}"
        updates.select(*self.kind.schema.names).write.parquet(f"{self.path}/{name}")
        self._written.add(name)
        return name

    def merge(self) -> None:
        """Fold all runs into the buckets that they touch; the others keep their files."""
        manifest = self.manifest()
        bucket, runs = self._bucket(manifest), self._load([run for run, _ in manifest["runs"]])
        touched = [str(row[0]) for row in runs.select(bucket).distinct().collect()]  # at most one row a bucket
        if not touched:
            return
        old = self._load([manifest["base"][b] for b in touched if b in manifest["base"]])
        name = f"base-{uuid.uuid4().hex}"
        (self.kind.fold(old.unionByName(runs)).withColumn("bucket", bucket).hint("rebalance", "bucket")
         .write.partitionBy("bucket").parquet(f"{self.path}/{name}"))
        new = {b: f"{name}/bucket={b}" for b in touched}
        self._written.update(new.values())
        self._swap(manifest, base={**manifest["base"], **new}, runs=[])
