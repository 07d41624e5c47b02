"""Exact top-k inner-product search over the blocks of a cover tree.

Queries and candidates are sorted into the leaves of one cover tree, fitted on a
bounded sample; leaves are cut into blocks of bounded size. A block's centre and
covering radius bound every inner product with it, so a pair of a query block and
a candidate block is skipped when its bound lies below the worst k-th score that
the query block has already reached. All other pairs are scored in full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.shared import stored, table

MAX_BLOCKS = 50_000


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    """A list column of numbers as a float matrix; short rows are filled with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if (sizes == dims).all():
        return flat.reshape(-1, dims)
    out = np.zeros((len(sizes), dims))
    out[np.repeat(np.arange(len(sizes)), sizes), np.concatenate([np.arange(n) for n in sizes])] = flat
    return out


def fit_cover_tree(sample: np.ndarray, max_leaves: int = 128) -> list[tuple[np.ndarray, list[int]]]:
    """Nodes as ``(centres of the children, their node numbers)``; a leaf has no children.

    Children cover their parent's points within half its radius and lie further
    apart than that. The tree grows level by level until it has ``max_leaves``.
    """
    nodes, open_, leaves = [(np.zeros((0, sample.shape[1])), [])], [(0, sample)], 1
    while open_:
        node, points = open_.pop(0)
        if len(points) < 2 or leaves >= max_leaves:
            continue
        distance = np.linalg.norm(points - points[0], axis=1)
        radius, centres, nearest = distance.max() / 2, [points[0]], np.zeros(len(points), int)
        while distance.max() > radius and len(centres) <= max_leaves - leaves:
            centres.append(points[distance.argmax()])
            to_new = np.linalg.norm(points - centres[-1], axis=1)
            nearest[to_new < distance] = len(centres) - 1
            distance = np.minimum(distance, to_new)
        if len(centres) > 1:
            children = list(range(len(nodes), len(nodes) + len(centres)))
            nodes[node] = (np.array(centres), children)
            nodes += [(np.zeros((0, sample.shape[1])), []) for _ in children]
            open_ += [(child, points[nearest == i]) for i, child in enumerate(children)]
            leaves += len(centres) - 1
    return nodes


def find_leaves(tree: list[tuple[np.ndarray, list[int]]], vectors: np.ndarray) -> np.ndarray:
    """The leaf each vector reaches by going to the nearest child."""
    at = np.zeros(len(vectors), np.int32)
    for node, (centres, children) in enumerate(tree):  # children come after their parent
        rows = np.flatnonzero(at == node)
        if children and len(rows):
            far = (centres ** 2).sum(axis=1) - 2 * vectors[rows] @ centres.T
            at[rows] = np.array(children)[far.argmin(axis=1)]
    return at


def _blocks(placed: DataFrame, rows_per_block: int, name: str) -> DataFrame:
    """Rows of each leaf in blocks of about ``rows_per_block``: ``block``, ``ids``, ``vectors``."""
    sizes = placed.groupBy("leaf").agg(F.ceil(F.count("*") / rows_per_block).alias("parts"))
    members = F.collect_list(F.struct("vec_id", "vector"))
    return stored(placed.join(F.broadcast(sizes), "leaf")  # a row per leaf of the tree
                  .groupBy("leaf", F.pmod(F.xxhash64("vec_id"), "parts").alias("part")).agg(members.alias("rows"))
                  .select(F.concat_ws("-", "leaf", "part").alias("block"), F.col("rows.vec_id").alias("ids"),
                          F.col("rows.vector").alias("vectors")), name)


def _each(function: Callable[..., pa.RecordBatch | None]) -> Callable:
    """Apply ``function`` to the rows of all batches, one block (or pair of blocks) at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield function(batch.slice(i, 1))
    return run


def _best(row: pa.RecordBatch, dims: int, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, and the ids and scores of each one's best ``k`` in the candidate block."""
    def block(ids: str, vectors: str) -> tuple[np.ndarray, np.ndarray]:
        return row.column(ids).flatten().to_numpy(), _matrix(row.column(vectors).flatten(), dims)

    (query_ids, queries), (ids, vectors) = block("query_ids", "queries"), block("ids", "vectors")
    order = np.argsort(ids, kind="stable")
    ids, scores = ids[order], queries @ vectors[order].T
    scores[query_ids[:, None] == ids] = -np.inf
    best = np.argsort(-scores, axis=1, kind="stable")[:, :k]  # equal scores keep the order of ids
    return query_ids, ids[best], np.take_along_axis(scores, best, 1)


def search(vectors: DataFrame, is_query: Column, k: int, rows_per_block: int = 1024,
           sample_rows: int = 5000) -> DataFrame:
    """The ``k`` highest inner products of each query with all rows but its own.

    ``vectors`` has unique ``vec_id`` and ``vector``, an array of whole numbers;
    a missing component counts as 0. Returns ``query_id``, ``rank``, ``vec_id``
    and ``score``; ties go to the smaller id. A query alone in its table has no row.
    """
    vectors = stored(vectors.select("vec_id", "vector", is_query.alias("is_query")), "vectors")
    total, dims = vectors.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    dims, rows_per_block = max(1, dims), max(rows_per_block, total // MAX_BLOCKS)
    share = int(min(1.0, sample_rows / max(1, total)) * 1_000_000)
    sample = [r["vector"] + [0] * (dims - len(r["vector"])) for r in
              vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < share).select("vector").collect()]
    tree = fit_cover_tree(np.array(sample or [[0] * dims], dtype=np.float64).reshape(-1, dims))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = pa.array(find_leaves(tree, _matrix(batch.column("vector"), dims)))
            yield pa.RecordBatch.from_arrays([*batch.columns, leaf], [*batch.schema.names, "leaf"])

    placed = vectors.mapInArrow(place, "vec_id long, vector array<long>, is_query boolean, leaf int")
    blocks = _blocks(placed, rows_per_block, "candidate-blocks")
    queries = _blocks(placed.where("is_query"), rows_per_block // 4, "query-blocks").select(
        F.col("block").alias("query_block"), F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"))

    def summarise(row: pa.RecordBatch) -> pa.RecordBatch:
        points = _matrix(row.column("vectors").flatten(), dims)
        centre = points.mean(axis=0)
        radius = np.linalg.norm(points - centre, axis=1).max()
        return pa.RecordBatch.from_arrays([row.column("block"), pa.array([centre]), pa.array([radius])],
                                          ["block", "centre", "radius"])

    # At most about MAX_BLOCKS rows plus one per leaf, whatever the table's size.
    summary = blocks.mapInArrow(_each(summarise), "block string, centre array<double>, radius double").collect()
    names = np.array([r["block"] for r in summary], dtype=object)
    centres = np.array([r["centre"] for r in summary]).reshape(-1, dims)
    radii = np.array([r["radius"] for r in summary])

    def bounds(row: pa.RecordBatch) -> np.ndarray:
        """No inner product of the query block with each candidate block exceeds these."""
        points = _matrix(row.column("queries").flatten(), dims)
        centre = points.mean(axis=0)
        radius = np.linalg.norm(points - centre, axis=1).max()
        return (centres @ centre + radius * np.linalg.norm(centres, axis=1)
                + radii * np.linalg.norm(centre) + radii * radius)

    def nearest(row: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([row.column("query_block"), pa.array([names[bounds(row).argmax()]])],
                                          ["query_block", "block"])

    def worst(row: pa.RecordBatch) -> pa.RecordBatch:
        _, _, scores = _best(row, dims, k)
        low = scores[:, -1].min() if scores.shape[1] == k else -np.inf
        return pa.RecordBatch.from_arrays([row.column("query_block"), pa.array([low])], ["query_block", "worst"])

    def unpruned(row: pa.RecordBatch) -> pa.RecordBatch:
        # The small allowance covers rounding in the bound; scores are whole numbers.
        kept = names[bounds(row) >= row.column("worst")[0].as_py() - 0.5]
        return pa.RecordBatch.from_arrays([pa.array([row.column("query_block")[0].as_py()] * len(kept), pa.string()),
                                           pa.array(kept, pa.string())], ["query_block", "block"])

    def top(row: pa.RecordBatch) -> pa.RecordBatch:
        query_ids, ids, scores = _best(row, dims, k)
        found = np.isfinite(scores)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(query_ids, found.sum(axis=1))), pa.array(ids[found]),
             pa.array(scores[found].astype(np.int64))], ["query_id", "vec_id", "score"])

    pair = "query_block string, block string"
    first = queries.mapInArrow(_each(nearest), pair).join(queries, "query_block").join(blocks, "block")
    reached = stored(first.mapInArrow(_each(worst), "query_block string, worst double"), "worst-scores")
    pairs = stored(queries.join(reached, "query_block").mapInArrow(_each(unpruned), pair), "block-pairs")
    scored = (pairs.join(queries, "query_block").join(blocks, "block")
              .mapInArrow(_each(top), "query_id long, vec_id long, score long"))
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (scored.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def search_corpus(spark: SparkSession, folder: str, k: int = 20, scale: int = 64, every: int = 20) -> DataFrame:
    """The nearest ``k`` embeddings of every ``every``-th one, by inner product of digitized vectors.

    Vectors that are null or hold a null, infinite or undefined component take no part.
    """
    x = F.col("embedding")
    broken = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    vectors = table(spark, folder, "embeddings").where(x.isNotNull() & ~broken).select(
        "vec_id", F.transform(x, lambda v: F.floor(v.cast("double") * scale)).alias("vector"))
    return search(vectors, F.col("vec_id") % every == 0, k)
