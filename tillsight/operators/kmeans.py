"""Euclidean K-Means over points of any number, as Spark jobs.

* Candidates: in each of a few passes over all points, one job draws points
  with probability proportional to their squared distance from the candidates
  so far.  A point far from all others is thus drawn almost surely, however
  rare it is.
* Start: every point counts for its nearest candidate.  Restarts run on these
  weighted candidates, a small set whose size does not depend on the data.
* Refinement: the best different starts move together, one pass over all
  points per step, until no centre moves; the one with the lowest cost stays.

Each pass sends back one row per task and cluster.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DRAWS = 250
PASSES = 4
STARTS = 4
# Centres rest when none moves further than this, in standardised units.
RESTING = 1e-7
_COARSE = 1e-3
_UNUSED = 1e100


def squared_distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Distances of rows ``x`` to ``centres`` (last two axes), summed per coordinate to stay exact near zero."""
    total = np.zeros((*centres.shape[:-2], len(x), centres.shape[-2]))
    for i in range(x.shape[1]):
        total += (x[:, i, None] - centres[..., None, :, i]) ** 2
    return total


def _rows(batch: pa.RecordBatch, columns: tuple[str, ...]) -> np.ndarray:
    return np.column_stack([batch.column(c).to_numpy(zero_copy_only=False) for c in columns])


def draw_candidates(points: DataFrame, columns: tuple[str, ...], seed: int) -> np.ndarray:
    """Points drawn in ``PASSES`` passes, about ``DRAWS`` in each, far ones first."""
    first = points.orderBy(F.xxhash64(F.lit(seed), *columns)).limit(1).select(*columns).collect()
    candidates = np.array([list(first[0])], dtype=float)
    for turn in range(PASSES):
        def cost(batches: Iterator[pa.RecordBatch], candidates=candidates) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                near = squared_distances(_rows(batch, columns), candidates).min(1)
                yield pa.record_batch([*(batch.column(c) for c in columns), pa.array(near)], names=[*columns, "near"])

        schema = ", ".join(f"{c} double" for c in columns) + ", near double"
        far = points.select(*columns).mapInArrow(cost, schema)
        total = far.agg(F.sum("near")).first()[0]
        if not total:
            break
        # Equal points share one draw, weighted by how many they are.
        distinct = far.groupBy(*columns, "near").agg(F.count("*").alias("n"))
        chance = F.col("near") * F.col("n") * DRAWS / total
        draw = F.pmod(F.xxhash64(F.lit(seed), F.lit(turn), *columns), F.lit(1 << 40)) / float(1 << 40)
        drawn = distinct.filter(draw < chance).select(*columns).collect()
        candidates = np.unique(np.vstack([candidates, *[[list(r)] for r in drawn]]), axis=0)
    return candidates


def partial_sums(points: DataFrame, columns: tuple[str, ...], centres: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Members, coordinate sums and cost per start and centre, and the farthest point per start."""
    starts, k, width = centres.shape

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums, cost = np.zeros((starts, k)), np.zeros((starts, k, width)), np.zeros((starts, k))
        most, farthest = np.full(starts, -1.0), np.zeros((starts, width))
        for batch in batches:
            x = _rows(batch, columns)
            if not len(x):
                continue
            away = squared_distances(x, centres)
            own, near = away.argmin(2), away.min(2)
            for s in range(starts):
                n[s] += np.bincount(own[s], minlength=k)
                cost[s] += np.bincount(own[s], near[s], k)
                for i in range(width):
                    sums[s, :, i] += np.bincount(own[s], x[:, i], k)
                far = near[s].argmax()
                if near[s][far] > most[s]:
                    most[s], farthest[s] = near[s][far], x[far]
        flat = np.concatenate([n.ravel(), sums.ravel(), cost.ravel(), most, farthest.ravel()])
        yield pa.record_batch([pa.array([flat.tolist()])], names=["sums"])

    parts = np.array([r.sums for r in points.select(*columns).mapInArrow(gather, "sums array<double>").collect()])
    cuts = np.cumsum([starts * k, starts * k * width, starts * k, starts])
    n, sums, cost, most, farthest = np.split(parts, cuts, axis=1)
    best = most.argmax(0)
    far = farthest.reshape(len(parts), starts, width)[best, np.arange(starts)]
    return n.sum(0).reshape(starts, k), sums.sum(0).reshape(starts, k, width), cost.sum(0).reshape(starts, k), far


def _weighted_start(x: np.ndarray, w: np.ndarray, k: int, rng: np.random.Generator) -> tuple[float, np.ndarray]:
    """One k-means++ start on weighted points, refined there."""
    centres = x[[rng.choice(len(x), p=w / w.sum())]]
    while len(centres) < k:
        near = squared_distances(x, centres).min(1) * w
        if near.sum() <= 0:
            break
        tries = rng.choice(len(x), size=2 + int(math.log(k)), p=near / near.sum())
        costs = [(squared_distances(x, np.vstack([centres, x[t]])).min(1) * w).sum() for t in tries]
        centres = np.vstack([centres, x[tries[int(np.argmin(costs))]]])
    for _ in range(100):
        own = squared_distances(x, centres).argmin(1)
        mass = np.bincount(own, w, len(centres))
        moved = np.column_stack([np.bincount(own, w * x[:, i], len(centres)) for i in range(x.shape[1])])
        moved = np.where(mass[:, None] > 0, moved / np.maximum(mass, 1e-300)[:, None], centres)
        if np.allclose(moved, centres, atol=1e-9, rtol=0):
            break
        centres = moved
    return float((squared_distances(x, centres).min(1) * w).sum()), centres


def _refine(points: DataFrame, columns: tuple[str, ...], centres: np.ndarray, rest: float, max_iter: int) -> tuple[np.ndarray, np.ndarray]:
    for _ in range(max_iter):
        n, sums, cost, farthest = partial_sums(points, columns, centres)
        moved = np.where(n[..., None] > 0, sums / np.maximum(n, 1)[..., None], centres)
        for s in range(len(centres)):
            empty = np.flatnonzero(n[s] == 0)
            if len(empty) and cost[s].sum() > 0:
                moved[s, empty[0]] = farthest[s]
        step = np.sqrt(((moved - centres) ** 2).sum(-1)).max()
        centres = moved
        if step <= rest:
            return centres, cost.sum(1)
    raise RuntimeError(f"K-Means centres still move after {max_iter} steps")


def compare_counts(points: DataFrame, columns: tuple[str, ...], most: int, seed: int, restarts: int, max_iter: int) -> list[tuple[int, float, int]]:
    """``(k, within_ss, smallest)`` of a split into ``k`` clusters, for each ``k`` from 1 to ``most``.

    ``within_ss`` sums the squared distances of all points to the mean of their
    cluster; ``smallest`` is the size of the smallest cluster that has points.

    The splits of all ``k`` move together, so a step costs one pass over the
    points for all of them.  Places that a split does not use hold a centre too
    far away to win a point.
    """
    candidates = draw_candidates(points, columns, seed)
    weights = partial_sums(points, columns, candidates[None])[0][0]
    candidates, weights = candidates[weights > 0], weights[weights > 0]
    rng = np.random.default_rng(seed)
    centres = np.full((most, most, len(columns)), _UNUSED)
    for k in range(1, most + 1):
        _, start = min((_weighted_start(candidates, weights, min(k, len(candidates)), rng) for _ in range(restarts)), key=lambda s: s[0])
        centres[k - 1, :len(start)] = start

    def split(centres: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Members and means of each cluster, the sum of squares around the means, and the farthest points."""
        n, sums, cost, farthest = partial_sums(points, columns, centres)
        means = np.where(n[..., None] > 0, sums / np.maximum(n, 1)[..., None], centres)
        moved = np.where(n > 0, ((means - centres) ** 2).sum(-1), 0.0)
        return n, means, np.maximum((cost - n * moved).sum(1), 0.0), farthest

    for _ in range(max_iter):
        n, means, within, farthest = split(centres)
        for i in range(most):
            if (n[i] > 0).sum() <= i and within[i] > _COARSE ** 3:
                means[i, np.flatnonzero(n[i] == 0)[0]] = farthest[i]
        step = np.sqrt(((means - centres) ** 2).sum(-1)).max()
        if step <= _COARSE:
            break
        centres = means
    for k in range(2, most + 1):
        # A split that lost to a smaller one starts from that one and its farthest point.
        if within[k - 1] > within[k - 2]:
            free = np.flatnonzero(n[k - 2] == 0)[0]
            better = means[k - 2].copy()
            better[free] = farthest[k - 2]
            one_n, one_means, one_within, one_farthest = split(better[None])
            n[k - 1], means[k - 1], within[k - 1], farthest[k - 1] = one_n[0], one_means[0], min(one_within[0], within[k - 2]), one_farthest[0]
    return [(k, float(within[k - 1]), int(n[k - 1][n[k - 1] > 0].min())) for k in range(1, most + 1)]


def fit_centres(points: DataFrame, columns: tuple[str, ...], k: int, seed: int, restarts: int, max_iter: int) -> np.ndarray:
    """At most ``k`` centres, each the mean of the points nearest to it; fewer if there are fewer different points."""
    candidates = draw_candidates(points, columns, seed)
    weights = partial_sums(points, columns, candidates[None])[0][0]
    candidates, weights = candidates[weights > 0], weights[weights > 0]
    k = min(k, len(candidates))
    rng = np.random.default_rng(seed)
    starts = sorted((_weighted_start(candidates, weights, k, rng) for _ in range(max(restarts, STARTS))), key=lambda s: s[0])
    different: list[tuple[float, np.ndarray]] = []
    for cost, centres in starts:
        if len(centres) == k and all(abs(cost - other) > 1e-6 * max(cost, 1e-12) for other, _ in different):
            different.append((cost, centres))
    centres, costs = _refine(points, columns, np.stack([c for _, c in different[:STARTS]]), _COARSE, max_iter)
    best, _ = _refine(points, columns, centres[[int(np.argmin(costs))]], RESTING, max_iter)
    return best[0]
