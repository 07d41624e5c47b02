"""Stream sources, per-batch outputs and per-batch state."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from eventlens.operators.files import children, delete, exists, file_system
from eventlens.session import checkpoint_root


def table_stream(spark: SparkSession, source_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` landing in ``source_dir``.

    These are the files of the folder ``<name>.parquet``, as Spark writes large
    tables, or else ``<name>.parquet`` and ``<name>-*.parquet``. Files are taken in arrival order; ``max_files_per_trigger`` bounds how
    many one micro-batch reads.
    """
    folder = f"{source_dir}/{name}.parquet"
    fs, path = file_system(spark, folder)
    if fs.exists(path) and fs.getFileStatus(path).isDirectory():
        source_dir, pattern = folder, "*.parquet"
    else:
        pattern = f"{{{name},{name}-*}}.parquet"
    schema = spark.read.option("pathGlobFilter", pattern).parquet(source_dir).schema
    reader = (spark.readStream.schema(schema).option("pathGlobFilter", pattern)
              .option("recursiveFileLookup", "false"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def batch_ids(spark: SparkSession, base: str) -> list[int]:
    """Ids of the batches written under ``base`` (folders ``batch=<id>``), ascending."""
    return sorted(int(name.split("=", 1)[1]) for name in children(spark, base) if name.startswith("batch="))


@dataclass
class StreamDirs:
    """Folders of one streaming job (checkpoint, outputs, state) and its trigger.

    ``every`` is the processing-time trigger interval, such as '1 second'
    for change batches of about one second; with ``None`` the job processes
    the data landed so far and stops.
    """

    root: str
    every: str | None = None
    _kept: dict[str, list[int]] = field(default_factory=dict, repr=False)

    @classmethod
    def fresh(cls, spark: SparkSession, job: str) -> "StreamDirs":
        """A new folder for ``job`` under the session's checkpoint folder."""
        return cls(f"{checkpoint_root(spark)}/streams/{job}-{uuid.uuid4().hex}")

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def output(self, name: str = "out") -> str:
        return f"{self.root}/{name}"

    def state(self, name: str = "state") -> str:
        return f"{self.root}/{name}"

    def keep(self, df: DataFrame, name: str, batch_id: int) -> None:
        """Write ``df`` as the state ``name`` after a batch.

        A batch that is replayed reads the state before it, so the last two are
        kept. Older ones are removed if this run wrote them.
        """
        write_batch(df, self.state(name), batch_id)
        written = self._kept.setdefault(name, [])
        if batch_id not in written:
            written.append(batch_id)
        while len(written) > 2:
            delete(df.sparkSession, f"{self.state(name)}/batch={written.pop(0)}")


def write_batch(df: DataFrame, base: str, batch_id: int, by: tuple[str, ...] = ()) -> None:
    """Write ``df`` as batch ``batch_id`` of ``base``, in folders ``by`` column, replacing an earlier attempt."""
    df.write.mode("overwrite").partitionBy(*by).parquet(f"{base}/batch={batch_id}")


def read_batches(spark: SparkSession, base: str, schema: StructType) -> DataFrame:
    """All batches written under ``base`` (without the batch column)."""
    if not exists(spark, base):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(base)


def read_state(spark: SparkSession, base: str, batch_id: int, schema: StructType) -> DataFrame:
    """State left by the latest batch before ``batch_id`` (empty if there is none).

    A batch replayed after a failure reads its predecessor's state, never a
    partial write of its own.
    """
    earlier = [i for i in batch_ids(spark, base) if i < batch_id]
    if not earlier:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{base}/batch={earlier[-1]}")


def latest_state(spark: SparkSession, base: str, schema: StructType) -> DataFrame:
    """The most recent state written under ``base`` (empty if none)."""
    ids = batch_ids(spark, base)
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{base}/batch={ids[-1]}")


def run_until_done(stream: DataFrame, process: Callable[[DataFrame, int], None],
                   checkpoint: str, name: str | None = None, every: str | None = None,
                   output_mode: str = "append") -> int:
    """Run ``process`` on every micro-batch, then return the last batch id (-1 if none).

    Without ``every`` the query processes the data available now and stops;
    with it, the query triggers every ``every`` until it is stopped.
    Running again with the same checkpoint resumes after the last committed
    batch.
    """
    seen = []

    def handle(df: DataFrame, batch_id: int) -> None:
        process(df, batch_id)
        seen.append(batch_id)

    writer = (stream.writeStream.foreachBatch(handle).outputMode(output_mode)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    return max(seen) if seen else -1
