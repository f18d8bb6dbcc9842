"""Hard negatives: rows of other labels that score close below each positive of an anchor.

Every positive opens a window of scores, from a low to a high share of its own score, and
wants the best negatives inside.  The windows of an anchor overlap, so they aren't searched one
by one: the positives' upper limits cut the scores into disjoint slots, every task keeps the
best few negatives of each slot, and a window is then answered from its own slot and all lower
ones.  A window's lower limit only cuts the end of that ranking.

Anchors meet rows in blocks: one task holds a block of each, so its memory doesn't grow with
the tables.  All rows are compared with all anchors, and no candidate is left out.

Rows without an id, label or vector, or with a null, infinite or NaN component, take no part.
Short vectors count as padded with zeros.  Equal scores rank by the smaller id.  A repeated row
can be chosen as often as it occurs; of anchors with the same id, the smallest by label and
vector counts.  Scores that don't fit 64 bits wrap around.  Other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.llm.tables import stored
from starsift.session import ship_package

SCALE = 256  # components are multiplied by this and rounded down, so that scores are whole numbers
BLOCK_ROWS = 65_536  # rows, and anchors, that one task holds
BATCH_SCORES = 4_000_000  # scores that one task holds at a time
NO_LIMIT = 2**63 - 1


def usable(rows: DataFrame) -> DataFrame:
    """``vec_id, label, embedding`` of the rows that can take part."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return (rows.select(F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding")
            .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite))


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Whole-number components, one row for each vector, padded with zeros."""
    lists = vectors.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    values = np.floor(lists.flatten().to_numpy().astype(float) * SCALE)
    matrix = np.zeros((len(lists), width))
    matrix[np.arange(width) < sizes[:, None]] = values
    return matrix


def _width(vectors: pa.ChunkedArray) -> int:
    return int(np.diff(vectors.combine_chunks().offsets.to_numpy()).max(initial=0))


def _products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products; in 64-bit integers where floating point would round them."""
    largest = np.abs(anchors).max(initial=0) * np.abs(rows).max(initial=0) * rows.shape[1]
    if largest < 2**53:
        return anchors @ rows.T
    ends = (-2.0**63, 2.0**63 - 1024)
    return anchors.clip(*ends).astype(np.int64) @ rows.clip(*ends).astype(np.int64).T


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, best first; equal ones in their order."""
    places = np.arange(len(scores))
    if len(scores) > k:
        places = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    return places[np.argsort(-scores[places], kind="stable")[:k]]


def _search_block(k: int, same_label: bool):
    """A function that finds the ``k`` best rows of a block in each slot of each anchor."""

    def search(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found: dict[str, list] = {"anchor_id": [], "slot": [], "vec_id": [], "score": []}
        rows = rows.sort_by("vec_id")
        ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        width = max(_width(rows["embedding"]), _width(anchors["embedding"]))
        matrix, queries = _matrix(rows["embedding"], width), _matrix(anchors["embedding"], width)
        asked = list(zip(anchors["vec_id"].to_pylist(), anchors["label"].to_pylist(), anchors["limits"].to_pylist()))
        step = max(1, BATCH_SCORES // max(1, len(ids)))
        for start in range(0, len(asked) if len(ids) else 0, step):
            products = _products(queries[start:start + step], matrix)
            for scores, (anchor, label, limits) in zip(products, asked[start:start + step]):
                allowed = ((labels == label) == same_label) & (ids != anchor)
                for slot, (high, low) in enumerate(zip(limits, [*limits[1:], None])):
                    inside = allowed & (scores <= high)
                    if low is not None:
                        inside &= scores > low
                    places = np.flatnonzero(inside)
                    places = places[_best(scores[places], k)]
                    found["anchor_id"] += [anchor] * len(places)
                    found["slot"] += [slot] * len(places)
                    found["vec_id"] += ids[places].tolist()
                    found["score"] += scores[places].astype(np.int64).tolist()
        return pa.table({name: pa.array(values, pa.int32() if name == "slot" else pa.int64())
                         for name, values in found.items()})

    return search


def best_in_slots(rows: DataFrame, anchors: DataFrame, k: int, same_label: bool,
                  block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``anchor_id, slot, vec_id, score, place``: the ``k`` best rows in each slot of each anchor.

    ``anchors`` has the descending upper ends of its slots in ``limits``; the last slot has no
    lower end.  Rows have the anchor's label, or any other label if not ``same_label``.
    """
    spark = rows.sparkSession
    ship_package(spark)
    row_blocks = max(-(-rows.count() // block_rows), spark.sparkContext.defaultParallelism)
    anchor_blocks = max(-(-anchors.count() // block_rows), 1)

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def one_of(count: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")

    keys = ["row_block", "anchor_block", *(["label"] if same_label else [])]
    dealt_rows = rows.withColumn("row_block", one_of(row_blocks)).withColumn("anchor_block", every(anchor_blocks))
    dealt_anchors = anchors.withColumn("anchor_block", one_of(anchor_blocks)).withColumn("row_block", every(row_blocks))
    found = dealt_rows.groupBy(*keys).cogroup(dealt_anchors.groupBy(*keys)).applyInArrow(
        _search_block(k, same_label), "anchor_id long, slot int, vec_id long, score long")
    ranking = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("place", F.row_number().over(ranking)).where(F.col("place") <= k)


def _percent(score: str, share: int) -> Column:
    """A hundred times a share of a score, which may not fit 64 bits."""
    return F.col(score).cast("decimal(19,0)") * share


def mine_hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10,
                        lowest: int = 30, highest: int = 90, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The best negatives for each anchor and each of its best positives.

    Both tables have ``vec_id, label, embedding``.  The positives are the best rows of the
    anchor's label; a negative scores from ``lowest`` to ``highest`` per cent of the positive.
    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``; a
    positive without such negatives has no rows.
    """
    rows = usable(rows)
    anchors = (usable(anchors).groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row"))
               .select("vec_id", "row.*"))
    chosen = stored(best_in_slots(rows, anchors.withColumn("limits", F.array(F.lit(NO_LIMIT))), positives, True,
                                  block_rows), "positives")
    upper = F.floor(_percent("score", highest) / 100).cast("long")
    limits = (chosen.groupBy(F.col("anchor_id").alias("vec_id"))
              .agg(F.sort_array(F.collect_list(upper), asc=False).alias("limits")))
    found = best_in_slots(rows, anchors.join(limits, "vec_id"), negatives, False, block_rows)
    # At most a few dozen for each anchor, best first: slots descend with their scores.
    ranked = found.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct(
        F.col("slot"), F.col("place"), F.col("vec_id").alias("negative_id"),
        F.col("score").alias("negative_score")))).alias("found"))
    window = F.slice(F.filter("found", lambda n: n["slot"] >= F.col("place") - 1), 1, negatives)
    return (chosen.join(ranked, "anchor_id")
            .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"),
                    F.posexplode(window).alias("at", "negative"))
            .select("anchor_id", "positive_id", (F.col("at") + 1).alias("rank"), "negative.negative_id",
                    "positive_score", "negative.negative_score")
            .where(_percent("positive_score", lowest) <= _percent("negative_score", 100)))
