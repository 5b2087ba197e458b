"""A Merkle manifest: one root digest for a data set, and a proof for each of its documents.

Documents of a source are the leaves of one tree, in order of their ids, and the roots of
the sources' trees are the leaves of a last tree. Every ``FANOUT`` consecutive nodes become
the digest of their digests. Whoever holds the root can check a single document with its
proof, without the other documents.

Trees are cut into superblocks, the leaves below one node some levels up. Going up, each superblock is
reduced to its top node, and the tops are the leaves of the next round. Going down, the
nodes of a superblock are cogrouped with the outer nodes that its proofs need, and one task
reduces the superblock, joins the proofs and folds them. So no task holds more than one
superblock, whatever share of the documents one source has, and only digests are shuffled.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from staffload.llm.tables import partitions, stored

#: Nodes that share a parent.
FANOUT = 3
#: Levels of a superblock, which has up to ``FANOUT ** DEPTH`` leaves.
DEPTH = 7
OUTER = "lefts array<string>, rights array<string>, subroot string, root string"


def digest(*columns: Column | str) -> Column:
    """The hex SHA-256 of a row: each value as its byte count, a colon and its text, or ``-`` if it is null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.when(t.isNull(), F.lit("-")).otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]), 256)


def hashed(*digests: str) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def height(size: int) -> int:
    """Levels above ``size`` leaves."""
    levels = 0
    while FANOUT**levels < size:
        levels += 1
    return levels


def reduced(nodes: list[str], levels: int) -> list[list[str]]:
    """The nodes of each level, from the given ones up."""
    made = [nodes]
    for _ in range(levels):
        below = made[-1]
        made.append([hashed(*below[k : k + FANOUT]) for k in range(0, len(below), FANOUT)])
    return made


def siblings(nodes: list[str]) -> list[tuple[str, str]]:
    """For each node, the digests to its left and right that share its parent."""
    found = []
    for k in range(len(nodes)):
        first = k - k % FANOUT
        found.append(("".join(nodes[first:k]), "".join(nodes[k + 1 : first + FANOUT])))
    return found


def fold(leaf: str, lefts: list[str], rights: list[str]) -> str:
    """The root that a leaf and its proof lead to."""
    for left, right in zip(lefts, rights):
        leaf = hashed(left, leaf, right)
    return leaf


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """Stored ``rows`` with their place ``pos`` in their ``tree``, by ``order``, and the tree's ``size``.

    Rows are numbered within range partitions, and only each partition's first number and count
    are added up, so a tree may be spread over any number of tasks.
    """
    rows = stored(rows, "leaves")  # range partitioning reads its input twice
    ordered = rows.repartitionByRange(partitions(rows.sparkSession), "tree", *order).sortWithinPartitions("tree", *order)
    ordered = stored(ordered.withColumn("row", F.monotonically_increasing_id()), "ordered")
    part = F.shiftright("row", 33)
    counts = ordered.groupBy("tree", part.alias("part")).agg(F.min("row").alias("first"), F.count("*").alias("n"))
    tree = W.partitionBy("tree")
    counts = counts.withColumn("ahead", F.sum("n").over(tree.orderBy("part")) - F.col("n")).withColumn("size", F.sum("n").over(tree))
    found = ordered.withColumn("part", part).join(counts.drop("n"), ["tree", "part"])
    return found.withColumn("pos", F.col("row") - F.col("first") + F.col("ahead")).drop("row", "part", "first", "ahead")


def _tops(nodes: DataFrame, depth: int) -> DataFrame:
    """The top node of every superblock, placed like the leaves of a smaller tree."""

    def top(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        size = int(block["size"].iat[0])
        made = reduced(block.sort_values("pos")["node"].tolist(), min(depth, height(size)))
        return pd.DataFrame({"tree": [key[0]], "pos": [key[1]], "size": [-(-size // FANOUT**depth)], "node": made[-1]})

    return nodes.groupBy("tree", F.floor(F.col("pos") / FANOUT**depth).alias("block")).applyInPandas(top, "tree string, pos long, size long, node string")


def _climbed(nodes: DataFrame, depth: int) -> list[DataFrame]:
    """``nodes(tree, pos, size, node)`` and the rounds above them, up to one node for each tree."""
    rounds = [nodes]
    while (rounds[-1].agg(F.max("size")).first()[0] or 0) > 1:
        rounds.append(stored(_tops(rounds[-1].select("tree", "pos", "size", "node"), depth), "tops"))
    return rounds


def _proofs(nodes: DataFrame, outer: DataFrame, depth: int) -> DataFrame:
    """``nodes`` with their whole proofs, from ``outer``: the proof (``lefts``, ``rights``) of each superblock's top.

    ``folded_root`` is what the proof makes of the node's ``received`` digest.
    """
    kept = [c for c in nodes.columns if c not in ("tree", "pos", "size")]

    def finish(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("pos").reset_index(drop=True)
        levels = reduced(block["node"].tolist(), min(depth, height(int(block["size"].iat[0]))))
        beside = [siblings(nodes) for nodes in levels[:-1]]
        lefts, rights = above["lefts"].iat[0], above["rights"].iat[0]
        paths = [[around[k // FANOUT**level] for level, around in enumerate(beside)] for k in range(len(block))]
        made = block[["tree", "pos", *kept]].copy()
        made["lefts"] = [[left for left, _ in path] + list(lefts) for path in paths]
        made["rights"] = [[right for _, right in path] + list(rights) for path in paths]
        made["subroot"], made["root"] = above["subroot"].iat[0], above["root"].iat[0]
        made["folded_root"] = [fold(*row) for row in zip(block["received"], made["lefts"], made["rights"])]
        return made

    types = {field.name: field.dataType.simpleString() for field in nodes.schema}
    schema = ", ".join([f"{c} {types[c]}" for c in ("tree", "pos", *kept)] + [OUTER, "folded_root string"])
    blocks = nodes.groupBy("tree", F.floor(F.col("pos") / FANOUT**depth).alias("block"))
    return blocks.cogroup(outer.groupBy("tree", "pos")).applyInPandas(finish, schema)


def _descended(rounds: list[DataFrame], outer: DataFrame, depth: int) -> DataFrame:
    """Proofs of the first of ``rounds`` from those of the last one's single nodes."""
    for nodes in reversed(rounds[1:-1]):
        outer = stored(_proofs(nodes.withColumn("received", F.col("node")), outer, depth), "outer").select("tree", "pos", "lefts", "rights", "subroot", "root")
    return _proofs(rounds[0], outer, depth)


def manifest(leaves: DataFrame, depth: int = DEPTH) -> DataFrame:
    """``(source, key, leaf, subroot, root, lefts, rights, folded_root, verified)`` for ``leaves(source, key, leaf, received)``.

    ``leaf`` is the digest of a document and ``received`` that of the copy to check, the same if
    there is none. A source's leaves are ordered by key (null first), then by digest, so repeated
    rows are leaves of their own. Sources are ordered by name (null first), and a source with one
    leaf has it as ``subroot``. ``lefts`` and ``rights`` are the proof: the digests beside the path to ``root``, one
    text per level. ``folded_root`` is what the proof makes of ``received``; the copy is ``verified``
    if that is the root. An empty table gives an empty result.
    """
    # A prefix keeps null apart from empty names and first in order.
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    rows = _placed(leaves.select(tree.alias("tree"), "key", F.col("leaf").alias("node"), "received"), ["key", "node", "received"])
    rows = stored(rows.withColumn("key", F.col("key").cast("string")), "placed")
    sources = _climbed(rows, depth)
    subroots = sources[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node", F.col("node").alias("received"))
    tops = _climbed(stored(_placed(subroots, ["name"]), "placed"), depth)
    empty = F.array().cast("array<string>")
    whole = tops[-1].select("tree", "pos", empty.alias("lefts"), empty.alias("rights"), F.lit("").alias("subroot"), F.col("node").alias("root"))
    outer = _descended(tops, whole, depth)
    outer = stored(outer.select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("pos"), "lefts", "rights", F.col("node").alias("subroot"), "root"), "outer")
    found = _descended(sources, outer, depth)
    source = F.when(F.col("tree") != "", F.expr("substring(tree, 2)"))
    key = F.col("key").cast(leaves.schema["key"].dataType)
    return found.select(source.alias("source"), key.alias("key"), F.col("node").alias("leaf"), "subroot", "root", "lefts", "rights", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
