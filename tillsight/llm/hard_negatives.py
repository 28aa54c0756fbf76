"""Hard negatives for contrastive training, scored by Kronecker-packed products.

An anchor's positives are the vectors of its own label with the largest inner
products.  Its hard negatives for a positive are the best vectors of other
labels whose products lie within a band below the positive's: close enough to
teach something, but not so close that they may be positives without a label.

To score one anchor against many vectors, components are made non-negative by a
bias and those of several vectors are packed into separate fields of one wide
integer.  A field is wide enough for the whole sum, so a single multiplication
per anchor component serves all its fields, and the exact scores are read off
the sum.  Up to 53 bits the integers stand in doubles, which hold them exactly
and have the fastest matrix product; larger components use integers of any
width.

Vectors are dealt to parts and anchors to blocks, whatever their labels, so a
label that holds most rows is spread like any other.  Each pair of a part and a
block is one task's work, of bounded size.

Rows without an id, a label or components take no part, and only vectors of one
length are compared.  Of rows repeating an id, the one with the smallest label
and components counts.  Scores must fit 64 bits.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.workspace import Workspace

PART_VECTORS = 8192
BLOCK_ANCHORS = 2048
# Bits that a double holds exactly, and fields per integer beyond them.
DOUBLE_BITS = 53
LONG_FIELDS = 8
# Anchors scored at once against a part.
SCORED_ANCHORS = 256


def packed_scores(vectors: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Inner products of all ``vectors`` with all ``anchors``, one column per anchor."""
    n, length = vectors.shape
    if not n or not len(anchors) or not length:
        return np.zeros((n, len(anchors)), np.int64)
    bias, anchor_bias = int(vectors.min()), int(anchors.min())
    largest = length * (int(vectors.max()) - bias) * (int(anchors.max()) - anchor_bias)
    width = max(largest.bit_length(), 1)
    fields, kind = (DOUBLE_BITS // width, np.float64) if width <= DOUBLE_BITS else (LONG_FIELDS, object)
    groups = -(-n // fields)
    raised = np.zeros((groups * fields, length), object if kind is object else np.int64)
    raised[:n] = vectors.astype(raised.dtype) - bias
    wide = sum(raised[j * groups:(j + 1) * groups] << (width * j) for j in range(fields)).astype(kind)
    multipliers = anchors.astype(raised.dtype) - anchor_bias
    sums = (wide @ multipliers.astype(kind).T).astype(raised.dtype)
    products = np.concatenate([(sums >> (width * j)) & ((1 << width) - 1) for j in range(fields)])[:n]
    # (x + bias) * (a + anchor_bias) summed: what the biases add is known from the sums of x and a.
    return (products + anchor_bias * raised[:n].sum(1)[:, None] + bias * multipliers.sum(1)[None, :] + length * bias * anchor_bias).astype(np.int64)


def best_of(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` largest scores, best first, ties to the earlier place."""
    places = np.arange(len(scores))
    if len(scores) > k:
        places = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    return places[np.argsort(-scores[places], kind="stable")][:k]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)


def _scored(vectors: pa.Table, anchors: pa.Table, pick: Callable) -> list[tuple]:
    """Score a part's vectors, in the order of their ids, for some anchors at a time; ``pick`` chooses rows per anchor."""
    found = []
    if len(vectors) and len(anchors):
        vectors = vectors.sort_by("vec_id")
        ids, labels, components = vectors["vec_id"].to_numpy(), vectors["label"].to_numpy(), _matrix(vectors["components"])
        asked, asked_labels = _matrix(anchors["components"]), anchors["label"].to_numpy()
        for start in range(0, len(anchors), SCORED_ANCHORS):
            scores = packed_scores(components, asked[start:start + SCORED_ANCHORS])
            for i, column in enumerate(scores.T, start):
                found += pick(anchors, i, ids, labels == asked_labels[i], column)
    return found


def _positives(vectors: pa.Table, anchors: pa.Table, k: int) -> pa.Table:
    anchor_ids = anchors["vec_id"].to_pylist()

    def pick(_, i, ids, same, scores):
        others = np.flatnonzero(same & (ids != anchor_ids[i]))
        best = others[best_of(scores[others], k)]
        return [(anchor_ids[i], a, s) for a, s in zip(ids[best].tolist(), scores[best].tolist())]

    columns = list(zip(*_scored(vectors, anchors, pick))) or [[]] * 3
    return pa.table([pa.array(c, pa.int64()) for c in columns], names=["anchor_id", "positive_id", "positive_score"])


def _negatives(vectors: pa.Table, anchors: pa.Table, k: int, lowest: int, highest: int) -> pa.Table:
    anchor_ids, positives = anchors["vec_id"].to_pylist(), anchors["positives"].to_pylist()

    def pick(_, i, ids, same, scores):
        # The band in whole scores: lowest * p <= 100 * s <= highest * p.
        bands = [(-(-lowest * p["positive_score"] // 100), highest * p["positive_score"] // 100, p) for p in positives[i]]
        near = np.flatnonzero(~same & (scores >= min(b[0] for b in bands)) & (scores <= max(b[1] for b in bands)))
        near = near[np.argsort(-scores[near], kind="stable")]
        falling = -scores[near]
        rows = []
        for low, high, p in bands:
            first, end = np.searchsorted(falling, -high), np.searchsorted(falling, -low, side="right")
            chosen = near[first:min(end, first + k)]
            rows += [(anchor_ids[i], p["positive_id"], p["positive_score"], a, s) for a, s in zip(ids[chosen].tolist(), scores[chosen].tolist())]
        return rows

    columns = list(zip(*_scored(vectors, anchors, pick))) or [[]] * 5
    return pa.table([pa.array(c, pa.int64()) for c in columns], names=["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, lowest: int = 30, highest: int = 90) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for the anchors among ``vectors``.

    ``vectors`` has ``vec_id``, a whole-number ``label`` and integer
    ``components``.  Each anchor has up to ``positives`` positives, and each of
    those up to ``negatives`` negatives with ``lowest`` to ``highest`` percent of
    its score.  Ties go to the smaller id.
    """
    work = Workspace(vectors.sparkSession, "hard-negatives")
    usable = vectors.where("vec_id is not null and label is not null and components is not null")
    one = usable.select(F.col("vec_id").cast("long").alias("vec_id"), is_anchor.alias("is_anchor"), F.col("label").cast("long").alias("label"), "components") \
                .groupBy("vec_id").agg(F.min(F.struct("label", "components", "is_anchor")).alias("row"))
    rows = work.keep(one.select("vec_id", "row.*", F.size("row.components").alias("length")), "vectors")
    counts = rows.agg(F.count("*"), F.count_if("is_anchor")).first()
    parts, blocks = counts[0] // PART_VECTORS + 1, counts[1] // BLOCK_ANCHORS + 1
    deal = lambda name, n: F.pmod(F.xxhash64(F.lit(name), "vec_id"), F.lit(n)).cast("int").alias(name)
    copies = lambda name, n: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)
    key, content = ["length", "part", "block"], ["vec_id", "label", "components"]
    candidates = rows.select("length", deal("part", parts), copies("block", blocks), *content).groupBy(*key)
    spread = lambda anchors, *more: anchors.select("length", copies("part", parts), deal("block", blocks), *content, *more).groupBy(*key)
    anchors = rows.where("is_anchor")

    by_score = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    found = candidates.cogroup(spread(anchors)).applyInArrow(
        lambda some, asked: _positives(some, asked, positives), "anchor_id long, positive_id long, positive_score long")
    best = found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= positives)
    listed = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    asked = work.keep(anchors.join(listed, "vec_id"), "anchors")

    by_score = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    found = candidates.cogroup(spread(asked, "positives")).applyInArrow(
        lambda some, asked: _negatives(some, asked, negatives, lowest, highest),
        "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= negatives) \
                .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
