"""Byte-level BPE encoding and decoding of whole texts.

Texts are split into pre-tokens by a pattern. Each distinct pre-token is
encoded once, in numpy matrices that hold pre-tokens of similar length: in every
round each row merges its leftmost pair of lowest rank.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.shared import slices, table, text_or_empty

# The split pattern the public rank files were made for.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

NO_PAIR = np.int32(2**31 - 1)
LONG_WORD = 128


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks of a ``.tiktoken`` file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def read_json_ranks(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Ranks and special tokens of a byte-level BPE tokenizer saved as JSON.

    Such files write each byte as a character: visible Latin-1 bytes as
    themselves, the others as the code points from 256 on.
    """
    with open(path, encoding="utf-8") as text:
        saved = json.load(text)
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(visible)]
    byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {t["content"]: t["id"] for t in saved["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i
             for token, i in saved["model"]["vocab"].items() if token not in special}
    return ranks, special


class BytePairs:
    """Encodes many pre-tokens at a time with one set of ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        size = max(ranks.values()) + 1
        texts = [b""] * size
        for token, i in ranks.items():
            texts[i] = token
        self.token_sizes = np.array([len(t) for t in texts], np.int64)
        self.token_starts = np.cumsum(self.token_sizes) - self.token_sizes
        self.token_bytes = np.frombuffer(b"".join(texts), np.uint8)
        pairs = {(ranks[t[:k]] << 32) | ranks[t[k:]]: i for t, i in ranks.items()
                 for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks}
        self._build(np.fromiter(pairs, np.uint64, len(pairs)),
                    np.fromiter(pairs.values(), np.int32, len(pairs)))

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def _build(self, keys: np.ndarray, merged: np.ndarray) -> None:
        """An open-addressing table: a pair lies in its slot or one of the next."""
        bits = max(8, int(len(keys) * 4).bit_length())
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys = np.full(1 << bits, np.uint64(2**64 - 1))
        self.merged = np.full(1 << bits, NO_PAIR)
        self.probes, slots = 0, self._slot(keys)
        while len(keys):
            self.probes += 1
            free = self.merged[slots] == NO_PAIR
            taken, first = np.unique(slots[free], return_index=True)
            placed = np.flatnonzero(free)[first]
            self.keys[taken], self.merged[taken] = keys[placed], merged[placed]
            rest = np.ones(len(keys), bool)
            rest[placed] = False
            keys, merged, slots = keys[rest], merged[rest], (slots[rest] + 1) & self.mask

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token each pair merges into, or NO_PAIR. Negative ids are padding."""
        shape, left, right = left.shape, left.ravel(), right.ravel()
        keys = (left.astype(np.uint64) << np.uint64(32)) | (right.astype(np.uint64) & np.uint64(0xFFFFFFFF))
        slots = self._slot(keys)
        out = np.where(self.keys[slots] == keys, self.merged[slots], NO_PAIR)
        open_ = np.flatnonzero((out == NO_PAIR) & (self.merged[slots] != NO_PAIR) & (right >= 0))
        for step in range(1, self.probes):
            if not len(open_):
                break
            at = (slots[open_] + step) & self.mask
            hit = self.keys[at] == keys[open_]
            out[open_[hit]] = self.merged[at[hit]]
            open_ = open_[~hit & (self.merged[at] != NO_PAIR)]
        return out.reshape(shape)

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words one after another, and the number of ids of each."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        flat = self.of_byte[np.frombuffer(b"".join(words), np.uint8)]
        starts = np.cumsum(sizes) - sizes
        found_words, found_ids, counts = [], [], np.zeros(len(words), np.int64)

        def finish(rows: np.ndarray, matrix: np.ndarray) -> None:
            kept = matrix >= 0
            counts[rows] = kept.sum(axis=1)
            found_words.append(np.repeat(rows, counts[rows]))
            found_ids.append(matrix[kept])

        bucket = np.ceil(np.log2(np.maximum(sizes, 1)) * 2).astype(np.int64)
        for b in np.unique(bucket[sizes <= LONG_WORD]):
            rows = np.flatnonzero((bucket == b) & (sizes <= LONG_WORD) & (sizes > 0))
            if not len(rows):
                continue
            column = np.arange(sizes[rows].max())
            inside = column < sizes[rows, None]
            matrix = np.where(inside, flat[np.where(inside, starts[rows, None] + column, 0)], np.int32(-1))
            self._merge(rows, matrix, finish)
        for row in np.flatnonzero(sizes > LONG_WORD):
            ids = self._merge_long(flat[starts[row]: starts[row] + sizes[row]])
            finish(np.array([row]), ids[None, :])
        if not found_ids:
            return np.zeros(0, np.int32), counts
        order = np.argsort(np.concatenate(found_words), kind="stable")
        return np.concatenate(found_ids)[order], counts

    def _merge(self, rows: np.ndarray, matrix: np.ndarray, finish) -> None:
        """Merge one pair per row and round; finished rows leave the matrix.

        Each remaining row loses one cell a round, so the matrix narrows by one
        column, and only the two pairs beside a merge get new ranks.
        """
        ranks = self.pair_ranks(matrix[:, :-1], matrix[:, 1:])
        while matrix.shape[1] > 1:
            at = ranks.argmin(axis=1)
            best = np.take_along_axis(ranks, at[:, None], 1)[:, 0]
            done = best == NO_PAIR
            if done.any():
                finish(rows[done], matrix[done])
                rows, matrix, ranks, at, best = (x[~done] for x in (rows, matrix, ranks, at, best))
                if not len(rows):
                    return
            every, column = np.arange(len(rows)), np.arange(matrix.shape[1] - 1)
            matrix[every, at] = best
            matrix = np.take_along_axis(matrix, column + (column > at[:, None]), 1)
            ranks = np.take_along_axis(ranks, column[:-1] + (column[:-1] >= at[:, None]), 1)
            left, right = np.flatnonzero(at > 0), np.flatnonzero(at < matrix.shape[1] - 1)
            ranks[left, at[left] - 1] = self.pair_ranks(matrix[left, at[left] - 1], matrix[left, at[left]])
            ranks[right, at[right]] = self.pair_ranks(matrix[right, at[right]], matrix[right, at[right] + 1])
        finish(rows, matrix)

    def _merge_long(self, ids: np.ndarray) -> np.ndarray:
        """One long word: every separate copy of its lowest pair merges at once.

        A token made by a merge ranks after its parts, so the copies would be
        merged one after another anyway.
        """
        while len(ids) > 1:
            ranks = self.pair_ranks(ids[:-1], ids[1:])
            best = ranks.min()
            if best == NO_PAIR:
                break
            at = np.flatnonzero(ranks == best)
            run = np.cumsum(np.diff(at, prepend=at[0] - 2) > 1)
            first = at[np.searchsorted(run, run)]
            at = at[(at - first) % 2 == 0]
            ids = ids.copy()
            ids[at] = best
            ids = np.delete(ids, at + 1)
        return ids

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all ids one after another, and the number of bytes of each."""
        sizes = self.token_sizes[ids]
        return self.token_bytes[ragged(self.token_starts[ids], sizes)], sizes


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions start, start + 1, ... of every range, one range after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


class WordIds:
    """Ids of every pre-token met so far, up to a bound, then forgotten."""

    def __init__(self, pairs: BytePairs, max_words: int = 300_000):
        self.pairs, self.max_words = pairs, max_words
        self.clear()

    def clear(self) -> None:
        self.index: dict[str, int] = {}
        self.sizes = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def look_up(self, words: list[str]) -> np.ndarray:
        """The number under which each word's ids are kept."""
        if len(self.index) > self.max_words:
            self.clear()
        new = list({w for w in words if w not in self.index})
        if new:
            ids, sizes = self.pairs.encode([w.encode() for w in new])
            self.index.update(zip(new, range(len(self.index), len(self.index) + len(new))))
            self.sizes, self.ids = np.append(self.sizes, sizes), np.append(self.ids, ids)
        return np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))


@lru_cache(maxsize=2)
def _word_ids(ranks: frozenset) -> WordIds:
    return WordIds(BytePairs(dict(ranks)))


def encode_texts(documents: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Each document's BPE ids, and the bytes these ids decode to.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored. Null
    and empty texts have no ids and decode to nothing. Repeated rows each give a
    row. Special tokens are not looked for.
    """
    packed = frozenset(ranks.items())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, split = _word_ids(packed), regex.compile(pattern).findall
        for batch in slices(batches):
            words = [split(text) for text in batch.column("text").to_pylist()]
            at = known.look_up([w for ws in words for w in ws])
            starts = np.cumsum(known.sizes) - known.sizes
            ids = known.ids[ragged(starts[at], known.sizes[at])]
            id_ends = np.append(0, np.cumsum(known.sizes[at]))
            bounds = id_ends[np.append(0, np.cumsum([len(ws) for ws in words]))]
            text, sizes = known.pairs.decode(ids)
            byte_bounds = np.append(0, np.cumsum(sizes))[bounds]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"),
                pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids)),
                pa.Array.from_buffers(pa.binary(), len(words), [
                    None, pa.py_buffer(byte_bounds.astype(np.int32)), pa.py_buffer(text)]),
            ], ["doc_id", "ids", "decoded"])

    return documents.select("doc_id", text_or_empty().alias("text")).mapInArrow(
        encode, "doc_id long, ids array<int>, decoded binary")


def encode_corpus(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's ids and of the text they decode to."""
    ranks = read_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoded = encode_texts(table(spark, folder, "documents"), ranks)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
