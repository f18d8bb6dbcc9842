"""Merkle manifest of a dataset: one root hash, and for every row a proof that it belongs there.

Rows are leaves of one tree for each value of a column, in the order of another; the roots of
these trees are the leaves of the tree above.  Every 8 neighbouring nodes become one parent,
the hash of their hashes, until one node remains.

Aligned blocks of 512 leaves are folded on their own.  Each level of a block is one string of
joined hexadecimal hashes: parents are hashes of its pieces of fixed width, and a node's
siblings are the two pieces beside it.  The blocks' roots are again nodes of a tree with one
512th as many leaves, which is folded in the same way.  So no task holds more than a block,
however many rows a tree has.

A null tree value comes first and has a tree of its own, as has the empty string.  Null order
values come first; rows with equal ones stand in the order of their hashes, so repeated rows
give the same root in any order.  Without rows there are no roots.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm.tables import stored
from starsift.operators.ordinal import with_ordinal

FANOUT = 8
LEVELS = 3
BLOCK = FANOUT**LEVELS
WIDTH = 64  # characters of a hash
BROADCAST_TREES = 100_000  # rows of a few dozen bytes


def row_hash(*columns: Column) -> Column:
    """Hash of a row: of each value's bytes with their number before them, or of ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its siblings."""
    return F.aggregate(path, leaf, lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]), 256))


def siblings(path: Column) -> Column:
    """All hashes of a path, from the leaf up and from left to right."""
    return F.array_join(F.transform(path, lambda beside: F.concat(beside["left"], beside["right"])), "")


def _parents(level: Column) -> Column:
    run = FANOUT * WIDTH
    runs = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / run).cast("int"))
    return F.array_join(F.transform(runs, lambda i: F.sha2(F.substring(level, i * run + 1, F.lit(run)), 256)), "")


def _is_folded(level: int) -> Column:
    """Whether the nodes of this level of a block get parents: not if one is left of the whole tree."""
    return (F.col("size") > BLOCK) | (F.length(f"level{level}") > WIDTH)


def _beside(level: int, place: Column) -> Column:
    """The pieces before and after a leaf's ancestor in its run of siblings."""
    at = F.floor(place / FANOUT**level).cast("int")
    start = at - at % FANOUT
    text = F.col(f"level{level}")
    return F.when(_is_folded(level), F.struct(
        F.substring(text, start * WIDTH + 1, (at - start) * WIDTH).alias("left"),
        F.substring(text, (at + 1) * WIDTH + 1, (start + FANOUT - 1 - at) * WIDTH).alias("right")))


def _folded(nodes: DataFrame, largest: int) -> DataFrame:
    """Blocks of ``nodes`` with their levels, the ``path`` above them and the ``root`` of their tree.

    ``nodes`` has ``tree``, its number of nodes ``size``, the place ``at`` in it, the hash
    ``node`` and anything else in ``row``; ``largest`` is the greatest ``size``.
    """
    blocks = (nodes.groupBy("tree", "size", F.floor(F.col("at") / BLOCK).alias("block"))
              .agg(F.array_sort(F.collect_list(F.struct("at", "node", "row"))).alias("leaves"))
              .withColumn("level0", F.array_join("leaves.node", "")))
    for level in range(LEVELS):
        text = F.col(f"level{level}")
        blocks = blocks.withColumn(f"level{level + 1}", F.when(_is_folded(level), _parents(text)).otherwise(text))
    blocks = stored(blocks, "merkle-blocks")
    top = F.col(f"level{LEVELS}")
    if largest <= BLOCK:
        return blocks.withColumn("root", top).withColumn(
            "path", F.array().cast("array<struct<left:string,right:string>>"))
    above = _leaves(_folded(blocks.select(
        "tree", F.ceil(F.col("size") / BLOCK).alias("size"), F.col("block").alias("at"), top.alias("node"),
        F.lit(None).cast("int").alias("row")), -(-largest // BLOCK)))
    return blocks.join(above.select("tree", F.col("at").alias("block"), "path", "root"), ["tree", "block"])


def _leaves(blocks: DataFrame) -> DataFrame:
    """One row for each leaf, with its whole path."""
    others = [c for c in blocks.columns if c not in ("leaves", "path", "block", "size") and not c.startswith("level")]
    own = F.array_compact(F.array(*[_beside(level, F.col("place")) for level in range(LEVELS)]))
    return (blocks.select("*", F.posexplode("leaves").alias("place", "leaf"))
            .select(*others, "leaf.*", F.concat(own, "path").alias("path")))


def _numbered(rows: DataFrame, order: list[str]) -> tuple[DataFrame, int]:
    """``rows`` with their place ``at`` in their ``tree`` and its ``size``; and the greatest size."""
    placed = with_ordinal(rows, ["tree", *order, "node"], "_nth")
    trees = stored(placed.groupBy("tree").agg(F.min("_nth").alias("_first"), F.count("*").alias("size")), "merkle-trees")
    count, largest = trees.agg(F.count("*"), F.max("size")).first()
    if count <= BROADCAST_TREES:
        trees = F.broadcast(trees)
    return placed.join(trees, "tree").withColumn("at", F.col("_nth") - F.col("_first")), largest or 0


def with_proofs(rows: DataFrame, tree: str, order: str, leaf: str) -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``path``, the siblings of their hashes up to the root.

    ``leaf`` names the column with the rows' hashes.  All columns are moved several times, so
    leave long texts out; those named like a new one go.
    """
    # Trees are told apart by strings without nulls that sort like their values, nulls first.
    key = F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit(""))
    kept = [c for c in rows.columns if c not in ("subroot", "root", "path")]
    slim = stored(rows.select(key.alias("tree"), F.col(leaf).alias("node"), F.col(order).alias("nth"),
                              F.struct(*kept).alias("row")), "merkle-leaves")
    numbered, largest = _numbered(slim, ["nth"])
    blocks = _folded(numbered, largest)
    subroots = blocks.where("block = 0").select(
        F.lit(0).alias("tree"), F.col("root").alias("node"), F.col("tree").alias("row"))
    numbered, count = _numbered(subroots, ["row"])
    tops = _leaves(_folded(numbered, count)).select(
        F.col("row").alias("tree"), F.col("root").alias("_root"), F.col("path").alias("_above"))
    if count <= BROADCAST_TREES:
        tops = F.broadcast(tops)
    return (_leaves(blocks.join(tops, "tree"))
            .select("row.*", F.col("root").alias("subroot"), F.col("_root").alias("root"),
                    F.concat("path", "_above").alias("path")))
