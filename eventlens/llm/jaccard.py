"""Exact similarity join of documents on word shingles, in Jaccard's metric space.

The Jaccard distance is a metric, but unrelated texts all lie at distance 1, where
distances to a few global pivots tell nothing. So pivots are found first: two
similar sets must share one of their rarest shingles, and of the sets that hold
such a shingle one becomes its pivot. A set belongs to the region of every pivot
it meets this way, so each similar pair shares a region. Large regions are cut
into blocks, and all pairs of blocks are joined: first on small bit signatures,
which prove that most members have no partner there, then on the whole sets of
the members that are left. In a block, pivots are taken
until their balls cover it; by the triangle inequality only the windows between
two balls can still hold links between them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.components import components
from eventlens.llm.shared import slices, stored, table, text_or_empty

WORDS = 5
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BLANK = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
MULTIPLIER = 0x9E3779B97F4A7C15


def _powers(count: int) -> np.ndarray:
    """Powers of an odd multiplier, modulo 2**64."""
    return np.append(np.uint64(1), np.cumprod(np.full(count, MULTIPLIER, np.uint64)))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def shingle_sets(texts: list[str]) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A-Z become lower case; words are separated by ASCII white space. A text of
    fewer than five words has one shingle, the whole sequence; without words it
    has none.
    """
    encoded = [text.encode() for text in texts]
    data = LOWER[np.frombuffer(b"\n".join(encoded) + b"\n", np.uint8)]
    blank = BLANK[data]
    edges = np.flatnonzero(np.diff(blank, prepend=True))
    starts, ends = edges[::2], edges[1::2]
    words = np.zeros(0, np.uint64)
    if len(starts):
        sizes = ends - starts
        letters = np.flatnonzero(~blank)
        place = letters - np.repeat(starts, sizes)
        terms = (data[letters].astype(np.uint64) + np.uint64(1)) * _powers(int(sizes.max()))[place]
        words = _mixed(np.add.reduceat(terms, np.cumsum(sizes) - sizes))
    powers = _powers(WORDS)
    long = np.zeros(max(0, len(words) - WORDS + 1), np.uint64)
    for k in range(WORDS):
        long += words[k: k + len(long)] * powers[k]
    long = _mixed(long).view(np.int64)
    bounds = np.searchsorted(starts, np.append(0, np.cumsum([len(e) + 1 for e in encoded])))
    out = []
    for first, end in zip(bounds[:-1], bounds[1:]):
        if end - first >= WORDS:
            out.append(np.unique(long[first: end - WORDS + 1]))
        else:
            short = words[first:end]
            out.append(_mixed((short * powers[: len(short)]).sum(keepdims=True) + np.uint64(len(short)))
                       .view(np.int64)[: len(short)])
    return out


def set_id(shingles: np.ndarray) -> int:
    """One number for a whole set, equal for equal sets."""
    places = np.arange(1, len(shingles) + 1, dtype=np.uint64)
    return int(_mixed((_mixed(shingles.view(np.uint64) + places)).sum(keepdims=True)).view(np.int64)[0])


def signature(shingles: np.ndarray) -> bytes:
    """A bit for each shingle's lowest hash bits, in 4 to 8 bits a shingle (64 at least)."""
    width = max(64, 4 << (len(shingles) - 1).bit_length())
    bits = np.zeros(width, bool)
    bits[shingles & (width - 1)] = True
    return np.packbits(bits).tobytes()


def may_have_partner(sizes: np.ndarray, signatures: list[bytes], percent: int) -> np.ndarray:
    """Which sets of a block may be similar to another one there; it misses none.

    A bit that only one of two signatures has comes from a shingle that the other
    set lacks, which bounds what they share. Similar sets have signatures of equal
    width, or one is twice as wide; that one is folded.
    """
    widths = np.array([len(s) for s in signatures])
    found = np.zeros(len(sizes), bool)
    for width in np.unique(widths):
        level = np.flatnonzero((widths == width) | (widths == 2 * width))
        bits = np.stack([np.bitwise_or.reduce(np.frombuffer(signatures[k], np.uint64).reshape(-1, width // 8))
                         for k in level])
        n, ones = sizes[level], np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
        for row, k in enumerate(level):
            if not found[k]:
                both = np.bitwise_count(bits & bits[row]).sum(axis=1, dtype=np.int64)
                shared = np.minimum(n[row] - ones[row], n - ones) + both
                near = 100 * shared >= percent * (n + n[row] - shared)
                near[row] = False
                found[level[near]] = True
                found[k] = near.any()
    return found


def _texts(documents: DataFrame) -> DataFrame:
    return documents.select("doc_id", text_or_empty().alias("text"))


def measure(documents: DataFrame) -> DataFrame:
    """Each document's set: its size, its number, and shingles seen repeatedly in the same batch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, max_bytes=8_000_000):
            # Hashing takes many times a text's size for a moment, so it goes by smaller slices.
            sets = [s for part in slices(iter([batch]), max_bytes=1_000_000)
                    for s in shingle_sets(part.column("text").to_pylist())]
            found = list({s.tobytes(): s for s in sets}.values())
            values, counts = np.unique(np.concatenate(found), return_counts=True)
            often = counts > 1
            first = [values[often]] + [values[:0]] * (len(sets) - 1)
            times = [counts[often]] + [counts[:0]] * (len(sets) - 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([set_id(s) for s in sets], pa.int64()), pa.array(first, pa.list_(pa.int64())),
                 pa.array(times, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "set_id", "often", "times"])

    return _texts(documents).mapInArrow(
        run, "doc_id long, n_shingles long, set_id long, often array<long>, times array<long>")


def rarest_shingles(documents: DataFrame, frequent: np.ndarray, percent: int, extra: int = 5) -> DataFrame:
    """``set_id`` and the first of its ``shingles`` in an order common to all sets.

    Sets of n shingles with ``percent`` similarity share at least that part of n,
    so they meet among the first ``meeting`` shingles, one more than the rest. By
    the same count they share ``needed`` of all shingles given here, which are
    ``extra`` percent of n more; a set that shares fewer has no similar one.
    Each set's ``signature`` is given as well. Frequent shingles come last in the order, the others go by hash. A set
    repeated within a batch is given once.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = {set_id(s): s for s in shingle_sets(batch.column("text").to_pylist()) if len(s)}
            rare, meeting, needed = [], [], []
            for s in sets.values():
                last = np.isin(s, frequent, assume_unique=True) if len(frequent) else np.zeros(len(s), bool)
                meeting.append(len(s) - (percent * len(s) + 99) // 100 + 1)
                rare.append(np.concatenate([s[~last], s[last]])[: meeting[-1] + extra * len(s) // 100])
                # The other set may be smaller, down to the same percentage.
                needed.append(1 + extra * percent * len(s) // 10_000)
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(sets), pa.int64()), pa.array(meeting, pa.int32()), pa.array(needed, pa.int32()),
                 pa.array(rare, pa.list_(pa.int64())), pa.array([signature(s) for s in sets.values()], pa.binary())],
                ["set_id", "meeting", "needed", "shingles", "signature"])

    return _texts(documents).mapInArrow(
        run, "set_id long, meeting int, needed int, shingles array<long>, signature binary")


def block_pairs(regions: DataFrame, block_shingles: int) -> DataFrame:
    """``pivot``, ``set_id``, ``i``, ``j``: each member in every pair of its region's blocks that holds its own.

    Blocks hold about ``block_shingles`` shingles, so a large region becomes many small tasks.
    """
    blocks = stored(regions.groupBy("pivot").agg(F.ceil(F.sum("n_shingles") / block_shingles).alias("parts")),
                    "region-blocks")
    part = F.pmod(F.xxhash64("set_id"), F.col("parts"))
    return (regions.join(blocks, "pivot").select("pivot", "set_id", part.alias("part"), F.explode(
        F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other"))
        .select("pivot", "set_id", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j")))


def with_possible_partner(regions: DataFrame, signatures: DataFrame, percent: int, block_shingles: int) -> DataFrame:
    """The members of ``regions`` that may be similar to another member of the region."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pivots, kept = [], []
            for pivot, sets in zip(batch.column("pivot").to_pylist(), batch.column("sets")):
                ids, sizes, bits = (sets.values.field(k) for k in range(3))
                near = may_have_partner(sizes.to_numpy(), bits.to_pylist(), percent)
                kept.append(ids.to_numpy()[near])
                pivots.append(np.full(len(kept[-1]), pivot, np.int64))
            none = [np.zeros(0, np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x + none)) for x in (pivots, kept)],
                                             ["pivot", "set_id"])

    compared = regions.groupBy("set_id").agg(F.first("n_shingles").alias("n_shingles"))
    compared = (signatures.join(compared, "set_id").groupBy("set_id")
                .agg(F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature")))
    blocks = (block_pairs(regions, block_shingles).join(compared, "set_id").groupBy("pivot", "i", "j")
              .agg(F.collect_list(F.struct("set_id", "n_shingles", "signature")).alias("sets"))
              .where(F.size("sets") > 1).select("pivot", "sets"))
    near = blocks.mapInArrow(run, "pivot long, set_id long").distinct()
    return regions.join(near, ["pivot", "set_id"], "left_semi")


def link_block(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect the similar sets of a block as all their links would.

    Takes central sets as pivots until each set lies in a pivot's ball. Two balls
    that are not yet connected can only be linked by members of one that lie
    within two radii of the other's pivot.
    """
    sizes = np.array([len(s) for s in sets])
    _, codes, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    starts = np.cumsum(sizes) - sizes
    marked = np.zeros(len(counts), bool)
    parent = list(range(len(sets)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    def similarity(i: int) -> tuple[np.ndarray, np.ndarray]:
        own = codes[starts[i]: starts[i] + sizes[i]]
        marked[own] = True
        shared = np.add.reduceat(marked[codes], starts, dtype=np.int64)
        marked[own] = False
        union = sizes + sizes[i] - shared
        return shared / union, 100 * shared >= percent * union

    links, balls, covered = [], [], np.zeros(len(sets), bool)

    def connect(i: int, others: np.ndarray) -> None:
        for j in others:
            if root(i) != root(int(j)):
                parent[root(int(j))] = root(i)
                links.append((i, int(j)))

    central = np.argsort(-np.add.reduceat(counts[codes], starts) / sizes, kind="stable")
    for pivot in map(int, central):
        if not covered[pivot]:
            near, linked = similarity(pivot)
            covered |= linked
            connect(pivot, np.flatnonzero(linked))
            if linked.sum() > 1:
                balls.append((pivot, near, linked))
    window = 1 - 2 * (100 - percent) / 100 - 1e-9
    for b, (pivot, near, ball) in enumerate(balls):
        for other, near_other, ball_other in balls[:b]:
            if root(pivot) != root(other):
                for member in map(int, np.flatnonzero(ball & (near_other >= window))):
                    found = similarity(member)[1] & ball_other & (near >= window)
                    if found.any():
                        connect(member, np.flatnonzero(found)[:1])
                        break
    return links


def group_similar(documents: DataFrame, percent: int = 80, block_shingles: int = 1_000_000) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable by links.

    Documents link when their sets share at least ``percent`` of their union.
    ``doc_id`` must be unique. Null texts and texts without words have no
    shingles and link with nothing.
    """
    sizes = stored(measure(documents), "shingle-sets")
    total = sizes.count()
    # A shingle in more than a thousandth of the documents; so at most a thousand times a text's shingles.
    frequent = (sizes.select(F.explode(F.arrays_zip("often", "times")).alias("x")).groupBy("x.often")
                .agg(F.sum("x.times").alias("n")).where(F.col("n") > max(20, total // 1000)))
    frequent = np.sort(np.array([r["often"] for r in frequent.collect()], np.int64))

    found = stored(rarest_shingles(documents, frequent, percent), "rarest-shingles")
    rare = found.select("set_id", "meeting", "needed", F.posexplode("shingles").alias("place", "shingle"))
    shared = stored(rare.groupBy("shingle").count().where("count > 1").select("shingle"), "shared-shingles")
    members = stored(rare.select("set_id", "needed", (F.col("place") < F.col("meeting")).alias("meets"), "shingle")
                     .join(shared, "shingle"), "members")
    possible = members.groupBy("set_id").agg(F.count("*").alias("n"), F.max("needed").alias("needed")).where("n >= needed")
    members = stored(members.where("meets").join(possible, "set_id").select("shingle", "set_id"), "members")
    pivots = stored(members.groupBy("shingle").agg(F.min("set_id").alias("pivot"), F.max("set_id").alias("last"))
                    .where("pivot != last").select("shingle", "pivot"), "pivots")
    first = sizes.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"))
    first = stored(first, "distinct-sets")
    # Similar sets are of similar size: one whose neighbours in size are too far off has no partner here.
    by_size, n = Window.partitionBy("pivot").orderBy("n_shingles"), F.col("n_shingles")
    fits = ((F.lag(n).over(by_size) * 100 >= n * percent) | (n * 100 >= F.lead(n).over(by_size) * percent))
    regions = stored(members.join(pivots, "shingle").select("pivot", "set_id").distinct().join(first, "set_id")
                     .select("pivot", "set_id", "n_shingles", fits.alias("fits")).where("fits").drop("fits"), "regions")
    regions = stored(with_possible_partner(regions, found.select("set_id", "signature"), percent, block_shingles),
                     "near-regions")
    needed = stored(regions.select("set_id").distinct().join(first, "set_id"), "compared-sets")
    pairs = block_pairs(regions, block_shingles)

    def read_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("set_id"),
                 pa.array(shingle_sets(batch.column("text").to_pylist()), pa.list_(pa.int64()))],
                ["doc_id", "set_id", "shingles"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for ids, flat in zip(batch.column("ids"), batch.column("sets")):
                ids, lists = ids.values.to_numpy(), flat.values
                bounds, values = lists.offsets.to_numpy(), lists.values.to_numpy()
                sets = [values[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
                found += [(int(ids[a]), int(ids[b])) for a, b in link_block(sets, percent)]
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    texts = _texts(documents).join(needed.select(F.col("first_id").alias("doc_id"), "set_id"), "doc_id")
    sets = texts.mapInArrow(read_sets, "doc_id long, set_id long, shingles array<long>")
    grouped = (pairs.join(sets, "set_id").groupBy("pivot", "i", "j")
               .agg(F.collect_list(F.struct("doc_id", "shingles")).alias("sets")).where(F.size("sets") > 1)
               .select(F.col("sets.doc_id").alias("ids"), F.col("sets.shingles").alias("sets")))
    reached = components(grouped.mapInArrow(link, "a long, b long"))

    labelled = stored(first.join(reached, F.col("first_id") == F.col("id"), "left")
                      .select("set_id", F.coalesce("component", "first_id").alias("component_id")), "components")
    alone = F.when(F.col("n_shingles") == 0, F.col("doc_id"))
    return (sizes.join(labelled, "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce(alone, "component_id").alias("component_id")))


def group_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents: at least 80% of all shingles in common."""
    return group_similar(table(spark, folder, "documents"))
