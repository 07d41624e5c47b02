"""Best-fit packing of tokenized documents into training sequences.

Documents are ranked within their token length, in parallel. Equal lengths and
equal gaps are interchangeable, so matching works on runs: in rounds from the
longest documents down, a sweep finds for a run of documents the successor among
the gaps (the smallest that is large enough), ranks decide which document gets
which sequence, the gaps shrink, and the next round starts. Runs number at most a
few thousand for any corpus, as lengths end at the sequence capacity. A join on
length and rank then places every document.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.byte_pairs import SPLIT_PATTERN, read_json_ranks
from eventlens.llm.shared import slices, stored, table, text_or_empty

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLAN = "length long, first_rank long, end_rank long, first_sequence long, offset long"


@lru_cache(maxsize=2)
def _encoding(ranks: frozenset, special: frozenset) -> tiktoken.Encoding:
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=dict(ranks),
                             special_tokens=dict(special))


def cut_documents(documents: DataFrame, tokenizer_path: str, capacity: int, end_id: int,
                  with_ids: bool = False) -> DataFrame:
    """Token pieces of at most ``capacity`` ids, each document closed by ``end_id``.

    Only longer documents are cut: into full pieces, after a first piece that
    takes the remainder. A null or empty text is the end id alone. Columns other
    than ``doc_id`` and ``text`` are ignored; ``with_ids`` adds the ids.
    """
    ranks, special = (frozenset(x.items()) for x in read_json_ranks(tokenizer_path))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoding(ranks, special).encode_to_numpy
        for batch in slices(batches):
            rows, ids = [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                tokens = np.append(encode(text, allowed_special="all").astype("<u4"), np.uint32(end_id))
                first = len(tokens) % capacity or capacity
                for piece, end in enumerate(range(first, len(tokens) + 1, capacity)):
                    start = max(0, end - capacity) if piece else 0
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(tokens[start:end].tobytes())))
                    if with_ids:
                        ids.append(tokens[start:end].astype(np.int32))
            columns = [pa.array(c, t) for c, t in zip(
                zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                columns, names = [*columns, pa.array(ids, pa.list_(pa.int32()))], [*names, "ids"]
            yield pa.RecordBatch.from_arrays(columns, names)

    return documents.select("doc_id", text_or_empty().alias("text")).mapInArrow(
        cut, PIECES + ", ids array<int>" * with_ids)


def match_runs(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best fit over runs: where the documents of each length and rank go.

    ``counts`` has the number of documents of each length. A row of the result
    says that documents of ``length`` with ranks from ``first_rank`` up to
    ``end_rank`` go to as many sequences from ``first_sequence`` on, at ``offset``.
    """
    plan, gaps, sequences = [], [], 0  # gaps: (size, first sequence, sequences), by size
    for length in sorted(counts, reverse=True):
        rank, total = 0, counts[length]
        while rank < total:
            at = bisect_left(gaps, (length,))
            if at < len(gaps):
                size, first, free = gaps.pop(at)
                taken = min(free, total - rank)
                if taken < free:
                    insort(gaps, (size, first + taken, free - taken))
            else:
                # No gap is left: open the sequences that this length fills by itself.
                size, first = capacity, sequences
                taken = -(-(total - rank) // (capacity // length))
                sequences += taken
            plan.append((length, rank, rank + taken, first, capacity - size))
            rank += taken
            if size > length:
                insort(gaps, (size - length, first, taken))
    return plan


def place(pieces: DataFrame, capacity: int, rows_per_shard: int = 500_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces, in as few sequences as best fit needs.

    Ranks within a length come from shards of bounded size plus the sizes of the
    shards before, so that a length shared by a third of all pieces is still
    spread over many tasks. Needs pieces that read the same each time.
    """
    spark = pieces.sparkSession
    shards = max(64, pieces.count() // rows_per_shard)
    sharded = pieces.withColumn("shard", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shards)))
    sizes = sharded.groupBy("length", "shard").agg(F.count("*").alias("size"))
    counts = {r["length"]: r["size"] for r in sizes.groupBy("length").agg(F.sum("size").alias("size")).collect()}
    plan = spark.createDataFrame(match_runs(counts, capacity), PLAN)

    before = Window.partitionBy("length").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("ahead"))
    within = Window.partitionBy("length", "shard").orderBy("doc_id", "piece")
    ranked = (sharded.withColumn("rank", F.row_number().over(within))
              .join(starts, ["length", "shard"])
              .withColumn("rank", F.col("rank") - 1 + F.col("ahead")).drop("shard", "ahead"))
    # One plan row holds for any number of pieces, so the plan stays a few thousand rows.
    fits = (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank"))
    return (ranked.join(F.broadcast(plan.withColumnRenamed("length", "plan_length")),
                        (F.col("length") == F.col("plan_length")) & fits)
            .select(*pieces.columns, (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"),
                    "offset"))


def sequences(documents: DataFrame, placed: DataFrame, tokenizer_path: str, capacity: int, end_id: int) -> DataFrame:
    """The packed sequences themselves: ``sequence_id`` and its ``ids`` in order.

    ``doc_id`` must be unique.
    """
    ids = cut_documents(documents, tokenizer_path, capacity, end_id, with_ids=True).select("doc_id", "piece", "ids")
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return (placed.select("doc_id", "piece", "sequence_id", "offset").join(ids, ["doc_id", "piece"])
            .groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids")))


def pack_documents(documents: DataFrame, tokenizers: str | None = None, capacity: int = 1024,
                   end_id: int = 2) -> DataFrame:
    """Cut and place ``documents``: one row per piece with its sequence and offset."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return place(stored(cut_documents(documents, path, capacity, end_id), "pieces"), capacity)


def pack_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens."""
    return pack_documents(table(spark, folder, "documents"))
