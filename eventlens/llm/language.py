"""Language identification by word, with spans for mixed-language texts.

The scripts of a word narrow its candidate languages; character trigrams score
the candidates; a Viterbi path over the words, with a penalty for every switch,
labels spans. A document gets the language that holds most of its letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.shared import id_remainder, slices, table

# First code points of script blocks, in order; letters up to the next one share a script.
SCRIPTS = {
    0x0000: "latin", 0x0370: "greek", 0x0400: "cyrillic", 0x0530: "armenian", 0x0590: "hebrew", 0x0600: "arabic",
    0x0900: "devanagari", 0x0980: "bengali", 0x0A00: "other indic", 0x0E00: "thai", 0x0E80: "other asian",
    0x10A0: "georgian", 0x1100: "hangul", 0x1200: "other", 0x1E00: "latin", 0x1F00: "greek", 0x2000: "other",
    0x3040: "kana", 0x3100: "han", 0xAC00: "hangul", 0xD7B0: "other", 0xF900: "han", 0xFB00: "other",
}
SCRIPT_STARTS = np.array(list(SCRIPTS))
SCRIPT_NAMES = sorted(set(SCRIPTS.values()))
SCRIPT_OF_BLOCK = np.array([SCRIPT_NAMES.index(s) for s in SCRIPTS.values()])
BUCKETS = 1 << 15
UNDETERMINED = "und"
find_words = regex.compile(r"\p{L}+").findall


def trigrams(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed trigrams of all words with a blank on both sides, where each word's begin, and word scripts."""
    points = np.frombuffer((" " + " ".join(words) + " ").encode("utf-32-le"), np.uint32).astype(np.uint64)
    mixed = points[:-2] * np.uint64(0x9E3779B1) ^ points[1:-1] * np.uint64(0x85EBCA77) ^ points[2:] * np.uint64(0xC2B2AE3D)
    buckets = ((mixed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - 15)).astype(np.int64)
    starts = np.append(0, np.flatnonzero(points[1:-1] == 32) + 1)
    scripts = SCRIPT_OF_BLOCK[np.searchsorted(SCRIPT_STARTS, points[starts + 1], side="right") - 1]
    # The trigram around a blank between words says nothing about either.
    buckets[starts[1:] - 1] = BUCKETS
    return buckets, starts, scripts


@dataclass(frozen=True)
class Profiles:
    """Languages, their trigram log-probabilities and the scripts each is written in."""
    languages: list[str]
    weights: np.ndarray  # trigram bucket x language; the last row is zero
    scripts: np.ndarray  # script x language, true where the language uses the script

    def score(self, words: list[str]) -> np.ndarray:
        """Log-likelihood of each word in each language; impossible scripts score very low."""
        buckets, starts, scripts = trigrams(words)
        scores = np.add.reduceat(self.weights[buckets], starts, axis=0)
        possible = self.scripts[scripts]
        return np.where(possible | ~possible.any(axis=1)[:, None], scores, np.float32(-1000))


def learn_profiles(labelled: DataFrame, rows_per_language: int = 2000) -> Profiles:
    """Profiles from ``text`` and ``lang`` of about ``rows_per_language`` rows of each language.

    A hash of the text decides which rows are used. Null texts and languages are left out.
    """
    known = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("text", "lang")
    counts = known.groupBy("lang").agg((F.lit(rows_per_language) / F.count("*") * 1_000_000).cast("long").alias("share"))
    sample = known.join(F.broadcast(counts), "lang").where(
        F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.col("share"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in slices(batches):
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                if words := find_words(text.lower()):
                    buckets, _, scripts = trigrams(words)
                    total = totals.setdefault(lang, np.zeros(BUCKETS + 1 + len(SCRIPT_NAMES), np.int64))
                    total[: BUCKETS + 1] += np.bincount(buckets, minlength=BUCKETS + 1)
                    total[BUCKETS + 1:] += np.bincount(scripts, minlength=len(SCRIPT_NAMES))
        for lang, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used),
                                              pa.array(total[used])], ["lang", "bucket", "n"])

    rows = (sample.select("lang", "text").mapInArrow(count, "lang string, bucket long, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).collect())
    languages = sorted({r["lang"] for r in rows})
    totals = np.zeros((BUCKETS + 1 + len(SCRIPT_NAMES), len(languages)))
    for r in rows:
        totals[r["bucket"], languages.index(r["lang"])] = r["n"]
    grams, scripts = totals[:BUCKETS] + 0.1, totals[BUCKETS + 1:]
    weights = np.vstack([np.log(grams / grams.sum(axis=0)), np.zeros((1, len(languages)))])
    return Profiles(languages, weights.astype(np.float32), scripts > 0.02 * scripts.sum(axis=0))


def best_paths(scores: np.ndarray, sizes: np.ndarray, penalty: float) -> np.ndarray:
    """The best language of every word, for many texts at once.

    ``scores`` has the words of all texts one after another, ``sizes`` the words
    of each text. Texts are taken from the longest down, so that the ones still
    running at a word position are always the first.
    """
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = (np.cumsum(sizes) - sizes)[order], sizes[order]
    running = np.searchsorted(-sizes, -np.arange(sizes[0] if len(sizes) else 0), side="left")
    every, came_from = np.arange(scores.shape[1], dtype=np.int16), []
    best = np.zeros((len(sizes), scores.shape[1]), np.float64)
    for step, n in enumerate(running):
        now = best[:n]
        top = now.argmax(axis=1)
        switched = now[np.arange(n), top] - penalty
        stays = now >= switched[:, None]
        came_from.append(np.where(stays, every, top[:, None].astype(np.int16)))
        best[:n] = np.where(stays, now, switched[:, None]) + scores[starts[:n] + step]
    path, at = np.zeros(len(scores), np.int16), best.argmax(axis=1)
    for step in range(len(running) - 1, -1, -1):
        n = running[step]
        path[starts[:n] + step] = at[:n]
        at[:n] = came_from[step][np.arange(n), at[:n]]
    return path


def identify(documents: DataFrame, profiles: Profiles, penalty: float = 12.0) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``spans`` of every whole text.

    ``score`` is the share of letters in spans of the predicted language. A span
    has its language and its number of words. Null texts and texts without a
    letter are undetermined, with score 0 and no spans, and so is everything if ``profiles`` has
    no language. Repeated rows each give a row.
    """
    languages = np.array([*profiles.languages, UNDETERMINED], dtype=object)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index: dict[str, int] = {}
        known = np.zeros((0, len(profiles.languages)), np.float32)
        for batch in slices(batches, max_bytes=6_000_000):
            words = [find_words((text or "").lower()) for text in batch.column("text").to_pylist()]
            flat = [w for ws in words for w in ws]
            if len(index) > 400_000:
                index, known = {}, known[:0]
            if new := list({w for w in flat if w not in index}):
                index.update(zip(new, range(len(index), len(index) + len(new))))
                known = np.concatenate([known, profiles.score(new)])
            sizes = np.array([len(ws) for ws in words])
            path = best_paths(known[np.fromiter(map(index.__getitem__, flat), np.int64, len(flat))], sizes, penalty)
            letters = np.fromiter(map(len, flat), np.int64, len(flat))
            text = np.repeat(np.arange(len(words)), sizes)
            share = np.zeros((len(words), len(languages)))
            np.add.at(share, (text, path), letters)
            share[sizes == 0, -1] = 1
            best = share.argmax(axis=1)
            score = np.where(sizes > 0, share.max(axis=1) / share.sum(axis=1), 0.0)
            first = np.flatnonzero(np.append(True, (path[1:] != path[:-1]) | (text[1:] != text[:-1]))[: len(path)])
            spans = pa.StructArray.from_arrays(
                [pa.array(languages[path[first]], pa.string()), pa.array(np.diff(np.append(first, len(path))))],
                ["lang", "words"])
            bounds = np.searchsorted(text[first], np.arange(len(words) + 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(languages[best], pa.string()), pa.array(score),
                 pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), spans)],
                ["doc_id", "lang_pred", "score", "spans"])

    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    spans = "array<struct<lang string, words long>>"
    if not profiles.languages:
        return texts.select("doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"),
                            F.array().cast(spans).alias("spans"))
    return texts.mapInArrow(label, f"doc_id long, lang_pred string, score double, spans {spans}")


def label_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the documents."""
    documents = table(spark, folder, "documents")
    held_out = id_remainder("doc_id", 4) == 2
    found = identify(documents, learn_profiles(documents.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")
