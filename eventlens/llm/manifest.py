"""Merkle manifests: one digest for a whole table, and short proofs for each of its rows.

Rows are the leaves of hash trees, one tree per group of rows, and the groups' roots
are the leaves of a last tree. Two neighbouring nodes make the node above them; a
node without a neighbour is hashed alone. Only every ``STRIDE``-th level is stored.
A proof needs the levels between as well: they are computed again, one aligned
subtree at a time, from the stored nodes below, and dropped once their siblings
are handed out. A task so holds one subtree of ``2 ** STRIDE`` nodes, however many
rows a group has.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.shared import stored

STRIDE = 10
NODE = ["tree", "position", "width", "digest"]


def encode_fields(*columns: str | Column) -> Column:
    """Values as one text that no other values share: ``-`` for null, else byte count, ``:`` and value."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def number_leaves(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Adds each row's ``position`` in its ``tree`` by ``order``, and the tree's ``width`` in leaves.

    Rows are sorted in ranges, so a tree that holds most rows is spread over many
    tasks. Only one count per range and tree meets the others. Equal rows are
    told apart by a number of their own; which comes first changes nothing.
    """
    order = [*order, "copy"]
    ranged = stored(stored(leaves.withColumn("copy", F.monotonically_increasing_id()), "leaves")
                    .repartitionByRange("tree", *order).withColumn("part", F.spark_partition_id()), "ordered-leaves")
    counts = ranged.groupBy("tree", "part").agg(F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    starts = counts.select("tree", "part", F.sum("n").over(tree).alias("width"),
                           (F.sum("n").over(tree.orderBy("part")) - F.col("n")).alias("start"))
    place = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order)) - 1
    return (ranged.withColumn("position", place).join(starts, ["tree", "part"])
            .withColumn("position", F.col("position") + F.col("start")).drop("start", "part", "copy"))


def _subtree(digests: list[str], width: int, stride: int) -> list[list[str]]:
    """Levels above the given nodes, up to ``stride`` or to the root of a tree of ``width`` nodes."""
    levels = [digests]
    for _ in range(min(stride, (width - 1).bit_length())):
        below = levels[-1]
        levels.append([sha256("".join(below[i:i + 2]).encode()).hexdigest() for i in range(0, len(below), 2)])
    return levels


@dataclass(frozen=True)
class Trees:
    """Every ``stride``-th level of some trees, leaves first. The last one holds the roots."""
    levels: list[DataFrame]
    stride: int

    @property
    def roots(self) -> DataFrame:
        return self.levels[-1].select("tree", "digest")


def grow_trees(leaves: DataFrame, stride: int = STRIDE) -> Trees:
    """Hashes upwards from ``leaves``: ``tree``, ``position``, ``width``, ``digest`` and any more columns."""
    def climb(nodes: pd.DataFrame) -> pd.DataFrame:
        nodes = nodes.sort_values("position")
        tree, position, width, _ = nodes.iloc[0]
        top = _subtree(list(nodes["digest"]), int(width), stride)[-1]
        return pd.DataFrame([(tree, position >> stride, -(-width >> stride), top[0])], columns=NODE)

    levels = [stored(leaves, "tree-level")]
    widest = levels[0].agg(F.max("width")).first()[0] or 0
    while widest > 1:
        nodes = levels[-1].select(*NODE).groupBy("tree", F.shiftright("position", stride))
        levels.append(stored(nodes.applyInPandas(climb, "tree string, position long, width long, digest string"),
                             "tree-level"))
        widest = -(-widest >> stride)
    return Trees(levels, stride)


def prove(trees: Trees, above: DataFrame | None = None) -> DataFrame:
    """The leaves with their proofs: what stands ``before`` and ``after`` each node up to the root.

    Both are lists with one text a level, empty where there is no sibling on that
    side. ``above`` (``tree``, ``before``, ``after``) continues the proofs of each
    tree's root, where the roots are leaves of another tree.
    """
    stride = trees.stride

    def descend(nodes: pd.DataFrame, upper: pd.DataFrame) -> pd.DataFrame:
        nodes = nodes.sort_values("position", ignore_index=True)
        levels = _subtree(list(nodes["digest"]), int(nodes["width"].iloc[0]), stride)[:-1]
        before, after = ([[level[(i >> k) + step] if (i >> k) % 2 == odd and (i >> k) + step < len(level) else ""
                           for k, level in enumerate(levels)] for i in range(len(nodes))]
                         for odd, step in ((1, -1), (0, 1)))
        rest_before, rest_after = list(upper["before"].iloc[0]), list(upper["after"].iloc[0])
        return nodes.assign(before=[own + rest_before for own in before], after=[own + rest_after for own in after])

    nothing = F.array().cast("array<string>")
    proven = (trees.roots.select("tree", nothing.alias("before"), nothing.alias("after")) if above is None
              else above.select("tree", "before", "after")).withColumn("position", F.lit(0).cast("long"))
    below = trees.levels[:-1] or trees.levels
    for nodes in reversed(below):
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
        proven = (nodes.groupBy("tree", F.shiftright("position", stride).alias("block"))
                  .cogroup(proven.select("tree", "position", "before", "after").groupBy("tree", "position"))
                  .applyInPandas(descend, f"{fields}, before array<string>, after array<string>"))
    return proven


def fold(leaf: str | Column, before: str = "before", after: str = "after") -> Column:
    """The root that a leaf and its proof lead to."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(F.arrays_zip(F.col(before).alias("l"), F.col(after).alias("r")), leaf,
                       lambda node, side: digest(F.concat(side["l"], node, side["r"])))


def siblings(before: str = "before", after: str = "after") -> Column:
    """All siblings of a proof as one text, from the leaf up, left to right."""
    return F.array_join(F.zip_with(before, after, lambda left, right: F.concat(left, right)), "")


def prove_table(rows: DataFrame, group: str, order: str, stride: int = STRIDE) -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and the proof (``before``, ``after``) of each row's ``leaf``.

    ``leaf`` is a row's digest. Rows of one ``group`` form a tree, sorted by
    ``order`` and then by leaf; the groups' trees follow each other bytewise, that
    of null first. A row that stands alone has its leaf as root and an empty
    proof. Equal rows each keep a place of their own. An empty table gives no
    rows. Columns named ``tree``, ``position``, ``width``, ``digest`` or ``copy``
    are not allowed beside these.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))
    groups = grow_trees(number_leaves(rows.withColumns({"tree": tree, "digest": F.col("leaf")}), [order, "leaf"]), stride)
    subroots = groups.roots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    whole = grow_trees(number_leaves(subroots, ["name"]), stride)
    above = stored(prove(whole).select(F.col("name").alias("tree"), F.col("digest").alias("subroot"), "before", "after"),
                   "subroot-proofs")
    root = whole.roots.first()
    return (prove(groups, above).join(above.select("tree", "subroot"), "tree")
            .withColumn("root", F.lit(root["digest"] if root else None).cast("string"))
            .drop("tree", "position", "width", "digest"))
