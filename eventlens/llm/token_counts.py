"""Token counts without token ids.

A text's tokens are counted from its pre-tokens: each distinct pre-token is cut
into pieces once, the piece counts are joined to each document's pre-token
frequencies, and the products are summed. The join happens inside a task, on
dictionary codes; pre-tokens themselves are never shuffled, because they take
several times the space of the texts.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventlens.llm.byte_pairs import SPLIT_PATTERN
from eventlens.llm.shared import slices, table, text_or_empty


class PieceCounts:
    """Pieces per distinct pre-token of one tokenizer, kept for up to ``max_words``."""

    def __init__(self, saved: str, max_words: int = 400_000):
        self.tokenizer = Tokenizer.from_str(saved)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # A special string inside a text is one token and splits the text around it.
        self.around = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.max_words, self.index, self.counts = max_words, {}, np.zeros(0, np.int64)

    def words(self, text: str) -> tuple[list[str], int]:
        """Pre-tokens of a text, and the number of special strings in it."""
        parts = self.around.split(text)
        return (self.split(text) if len(parts) == 1 else [w for p in parts for w in self.split(p)]), len(parts) - 1

    def look_up(self, words: list[str]) -> np.ndarray:
        """The dictionary code of each pre-token; new ones are counted first."""
        if len(self.index) > self.max_words:
            self.index, self.counts = {}, np.zeros(0, np.int64)
        new = list({w for w in words if w not in self.index})
        if new:
            self.index.update(zip(new, range(len(self.index), len(self.index) + len(new))))
            pieces = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
            self.counts = np.append(self.counts, np.fromiter(map(len, pieces), np.int64, len(new)))
        return np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))


@lru_cache(maxsize=2)
def _piece_counts(saved: str) -> PieceCounts:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
    return PieceCounts(saved)


def count_tokens(documents: DataFrame, tokenizer_json: str) -> DataFrame:
    """``doc_id``, UTF-8 bytes and tokens of every whole text.

    ``tokenizer_json`` is the content of a byte-level BPE tokenizer file. Null
    and empty texts have no bytes and no tokens; repeated rows each give a row;
    columns other than ``doc_id`` and ``text`` are ignored.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _piece_counts(tokenizer_json)
        for batch in slices(batches):
            found = [known.words(text) for text in batch.column("text").to_pylist()]
            codes = known.look_up([w for words, _ in found for w in words])
            bounds = np.append(0, np.cumsum([len(words) for words, _ in found]))
            sums = np.append(0, np.cumsum(known.counts[codes]))[bounds]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"),
                 pa.array(np.diff(sums) + np.array([special for _, special in found]), pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"])

    text = text_or_empty()
    return (documents.select("doc_id", text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
            .mapInArrow(count, "doc_id long, n_bytes long, n_tokens long"))


def corpus_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None,
                        limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens."""
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as saved:
        counted = count_tokens(table(spark, folder, "documents"), saved.read())
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
