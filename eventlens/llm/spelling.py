"""Spelling variants: words one edit apart, grouped under the most usual form.

Two words that differ by one edit have almost the same letters: the squared
distance of their letter counts is at most two. Within blocks of words of equal or
adjacent length, one product of count matrices gives the distances of all pairs;
the few near ones are then compared letter by letter. One edit leaves the first or
the last half of a word as it is, so blocks only hold words whose halves fall into
the same bucket, and the work grows with the number of words and not with its square.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.shared import stored

BLOCK = 1000  # words a bucket holds on average
CELLS = 2_000_000  # letters that a task compares at once
COLUMNS = 64  # of a count matrix; letters that share one only look nearer than they are
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` for every run of Latin letters, with A-Z in lower case. Null texts have none."""
    return documents.select("doc_id", F.explode(F.regexp_extract_all(
        F.translate("text", UPPER, LOWER), F.lit("[a-zÀ-ÿ]+"), F.lit(0))).alias("word"))


def one_edit_apart(words: list[str], by_head: bool, tiles: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of the pairs that differ by one edit and whose shorter word comes first.

    ``words`` have the shortest length or one letter more. Only pairs whose first
    halves are equal (``by_head``) or differ count, and if the words' ``tiles`` are
    given, only pairs of two tiles.
    """
    sizes = np.array([len(w) for w in words])
    short, half = int(sizes.min()), int(sizes.min()) // 2
    codes = np.array(words, f"<U{short + 1}").view(np.uint32).reshape(len(words), short + 1)
    cells = np.arange(len(words))[:, None] * COLUMNS + codes % COLUMNS
    counts = np.bincount(cells.ravel(), (codes != 0).ravel(), len(words) * COLUMNS)
    counts = counts.reshape(len(words), COLUMNS).astype(np.float32)
    norms = (counts ** 2).sum(1)
    shorter = np.flatnonzero(sizes == short)
    rows, pairs = max(1, CELLS // len(words)), max(1, CELLS // (short + 1))
    for start in range(0, len(shorter), rows):
        some = shorter[start:start + rows]
        gram = counts[some] @ counts.T
        left, right = np.nonzero(norms[some][:, None] + norms - 2 * gram <= 2)
        left = some[left]
        wanted = (sizes[right] > short) | (left < right)
        if tiles is not None:
            wanted &= tiles[left] != tiles[right]
        left, right = left[wanted], right[wanted]
        for at in range(0, len(left), pairs):
            i, j = left[at:at + pairs], right[at:at + pairs]
            a, b = codes[i, :short], codes[j]
            same, shifted = a == b[:, :short], a == b[:, 1:]
            leading = np.logical_and.accumulate(same, axis=1).sum(1)
            trailing = np.logical_and.accumulate(shifted[:, ::-1], axis=1).sum(1)
            near = np.where(sizes[j] > short, leading + trailing >= short, same.sum(1) == short - 1)
            near &= (leading >= half) == by_head
            yield i[near], j[near]


def near_words(counted: DataFrame, block_words: int = BLOCK) -> DataFrame:
    """Both directions of every pair of words one edit apart: ``word``, ``near`` and ``n`` of the near word.

    ``counted`` has distinct words (``word``, ``n``). A bucket of over four times
    ``block_words`` is cut into tiles, and each pair of tiles is a group of its own.
    """
    def compare(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        size, side, _, low, high = key
        words, n = block["word"].to_numpy(object), block["n"].to_numpy()
        found = [np.empty((2, 0), int)]
        if min(map(len, words)) == size:
            tiles = None if low == high else block["tile"].to_numpy()
            found += [np.stack(pair) for pair in one_edit_apart(list(words), side == 0, tiles)]
        i, j = np.concatenate(found, axis=1)
        return pd.DataFrame({"word": np.append(words[i], words[j]), "near": np.append(words[j], words[i]),
                             "n": np.append(n[j], n[i])})

    size = F.length("word")
    # Every word is compared as the shorter one, and as the longer one with words of one letter less.
    members = counted.select("word", "n", F.explode(F.array(size, size - 1)).alias("size")).where("size > 0")
    buckets = members.groupBy("size").agg(F.ceil(F.count("*") / block_words).alias("buckets"))
    half = F.floor(F.col("size") / 2).cast("int")
    halves = F.array(F.substring("word", F.lit(1), half), F.substring("word", size - half + 1, half))
    blocks = stored(members.join(buckets, "size").select("word", "n", "size", "buckets", F.posexplode(halves).alias("side", "half"))
                    .select("word", "n", "size", "side", F.pmod(F.xxhash64("half"), "buckets").alias("bucket")), "word-blocks")
    key = ["size", "side", "bucket"]
    most = F.greatest(F.lit(2), F.least(F.lit(4 * block_words), F.floor(F.lit(CELLS) / F.col("size"))))
    shorter = F.max(F.length("word") == F.col("size"))
    crowds = (blocks.groupBy(*key).agg(F.count("*").alias("members"), shorter.alias("any_shorter"))
              .where("members > 1 and any_shorter").select(*key, F.ceil(F.col("members") / most).cast("int").alias("tiles")))
    tile = F.pmod(F.xxhash64("word", F.lit(1)), "tiles").cast("int")
    meets = F.transform(F.sequence(F.lit(0), F.col("tiles") - 1),
                        lambda other: F.struct(F.least(other, "tile").alias("low"), F.greatest(other, "tile").alias("high")))
    tiled = (blocks.join(crowds, key).withColumn("tile", tile)
             .select(*key, "word", "n", "tile", F.explode(meets).alias("pair")).select("*", "pair.*").drop("pair"))
    return tiled.groupBy(*key, "low", "high").applyInPandas(compare, "word string, near string, n long")


def follow(links: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word that ``links`` (``word``, ``form``) lead to.

    Each round doubles the steps taken, so their number grows with the logarithm
    of the longest chain. Links must not form a circle.
    """
    reached = stored(links.select("word", F.col("form").alias("root")), "variant-roots")
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = stored(reached.join(onward, "root", "left").select("word", "root", "next"), "variant-roots")
        reached = step.select("word", F.coalesce("next", "root").alias("root"))
        if step.where("next is not null").isEmpty():
            return reached


def group_variants(words: DataFrame, min_letters: int = 5, min_count: int = 3, times: int = 2) -> DataFrame:
    """Every word (``word``, one row an occurrence) with its usual ``form`` and the ``root`` of its group.

    Words of fewer than ``min_letters`` or occurrences are left out. The form is the
    most frequent word one edit away, ties to the first in code-point order, if
    it occurs at least ``times`` (over 1) as often; else null. ``root`` follows forms to
    the last one. ``n_near`` counts the words one edit away. Null words count as none.
    """
    counted = stored(words.where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n"))
                     .where(F.col("n") >= min_count), "word-counts")
    best = F.min(F.struct((-F.col("n")).alias("minus_n"), "near"))
    nearest = near_words(counted).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = -F.col("best.minus_n") >= times * F.col("n")
    known = stored(counted.join(nearest, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best.near")).alias("form"),
        F.when(usual, -F.col("best.minus_n")).alias("form_n")), "nearest-words")
    roots = follow(known.where("form is not null"))
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
