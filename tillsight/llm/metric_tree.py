"""Exact inner-product search with M-trees.

An inner product is no distance, but one more coordinate makes it one: with
``sqrt(M^2 - |x|^2)`` added to every candidate x and 0 to the query, where M is
the largest norm, nearer means a larger product.  In that space each tree holds
its vectors in pages.  A page knows its routing vector, its covering radius and
its distance to the parent's routing vector.  The search takes pages by their
least possible distance and ends when none can hold a better vector; stored
distances to the parent rule out pages and vectors by the triangle inequality
before any product is computed.  Scores are exact integer products.

Vectors are dealt to regions by their nearest of a few drawn vectors, and each
region to trees of bounded size.  A query first searches its own region.  The
last of the rows found there is a bound, and only regions whose covering radius
reaches within it are searched after that.  Each pair of a tree and a block of
its queries is one task's work, of bounded size.  The best rows of all trees
then meet per query.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.workspace import Workspace
from tillsight.operators.joins import bounded_broadcast

PAGE = 1024
FAN_OUT = 32
TREE_VECTORS = 8192
BLOCK_QUERIES = 4096
MAX_REGIONS = 4096


@dataclass
class Page:
    """A node: its routing vector, radius and distance to the parent's routing vector.

    A leaf holds the vectors from ``first`` on, sorted by their distances to its
    routing vector (``to_centre``); an inner page has ``children``.
    """

    centre: np.ndarray
    radius: float
    to_parent: float
    first: int | None = None
    to_centre: np.ndarray | None = None
    children: list[Page] = field(default_factory=list)

    def link(self) -> Page:
        """Gather the children's values into arrays for the search."""
        self.centres = np.stack([c.centre for c in self.children])
        self.radii = np.array([c.radius for c in self.children])
        self.to_centre = np.array([c.to_parent for c in self.children])
        return self


class MTree:
    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        points = vectors.astype(np.float64)
        squares = (points ** 2).sum(1)
        self.top = squares.max(initial=0)
        self.points = np.column_stack([points, np.sqrt(self.top - squares)])
        self.leaf_rows, self.placed = [], 0
        self.root = self._page(np.argsort(ids, kind="stable"), self.points[0], None)
        # Leaves lie one after the other, so a search reads slices.
        order = np.concatenate(self.leaf_rows)
        # Products below 2^53 are exact in floating point, which has the faster matrix product.
        largest = float(np.abs(points).max(initial=0))
        self.ids, self.exact = ids[order], (points if largest ** 2 * max(vectors.shape[1], 1) < 2 ** 52 else vectors)[order]

    def _page(self, rows: np.ndarray, centre: np.ndarray, parent: np.ndarray | None) -> Page:
        away = np.sqrt(((self.points[rows] - centre) ** 2).sum(1))
        page = Page(centre, away.max(), 0.0 if parent is None else float(np.sqrt(((centre - parent) ** 2).sum())))
        if len(rows) <= PAGE:
            by_distance = np.argsort(away, kind="stable")
            page.first, page.to_centre = self.placed, away[by_distance]
            self.leaf_rows.append(rows[by_distance])
            self.placed += len(rows)
            return page
        routes = self.points[rows[np.linspace(0, len(rows) - 1, FAN_OUT).astype(int)]]
        nearest = ((routes ** 2).sum(1) - 2 * self.points[rows] @ routes.T).argmin(1)
        if (nearest == nearest[0]).all():  # equal vectors: any even cut will do
            nearest = np.arange(len(rows)) % FAN_OUT
        page.children = [self._page(rows[nearest == i], routes[i], centre) for i in range(FAN_OUT) if (nearest == i).any()]
        return page.link()

    def search(self, query_id: int, query: np.ndarray, k: int, at_least: float = -np.inf) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` largest products, ties to the smaller id, without the query's own id.

        Rows scoring less than ``at_least`` may be missing.
        """
        q = np.append(query.astype(np.float64), 0.0)
        norm = (q ** 2).sum() + self.top
        product = query.astype(self.exact.dtype)
        slack = 1e-7 * (1 + np.sqrt(norm))
        best, scores, worst = np.zeros(0, np.int64), np.zeros(0, self.exact.dtype), np.sqrt(max(norm - 2 * at_least, 0)) + slack
        waiting = [(0.0, 0, self.root, float(np.sqrt(((q - self.root.centre) ** 2).sum())))]
        pushed = 0
        while waiting:
            least, _, page, distance = heapq.heappop(waiting)
            if least > worst:
                break
            if page.first is None:
                open_ = np.flatnonzero(np.abs(distance - page.to_centre) - page.radii <= worst)
                away = np.sqrt(((page.centres[open_] - q) ** 2).sum(1))
                for i, d in zip(open_, away):
                    pushed += 1
                    heapq.heappush(waiting, (max(least, d - page.radii[i]), pushed, page.children[i], d))
                continue
            low, high = page.first + np.searchsorted(page.to_centre, [distance - worst, distance + worst + slack])
            products = self.exact[low:high] @ product
            good = np.flatnonzero(products >= scores[-1]) if len(best) == k else np.arange(high - low)
            found = self.ids[low + good]
            other = found != query_id
            best, scores = np.concatenate([best, found[other]]), np.concatenate([scores, products[good[other]]])
            keep = np.lexsort((best, -scores))[:k]
            best, scores = best[keep], scores[keep]
            if len(best) == k:
                worst = min(worst, np.sqrt(max(norm - 2 * float(scores[-1]), 0)) + slack)
        return best, scores.astype(np.int64)


class Regions:
    """Drawn vectors, the centres of regions, in the space in which nearer means a larger product.

    ``top`` is the largest squared norm of all vectors.  Regions are numbered
    by their centres; vectors without a centre of their length are in region -1.
    """

    def __init__(self, centres: list[np.ndarray], top: float):
        self.top, self.radii = top, np.zeros(len(centres))
        lengths = np.array([len(c) for c in centres], int)
        self.by_length = {n: (np.flatnonzero(lengths == n), self.raised(np.stack([c for c in centres if len(c) == n]))) for n in set(lengths.tolist())}

    def raised(self, vectors: np.ndarray) -> np.ndarray:
        points = vectors.astype(np.float64)
        return np.column_stack([points, np.sqrt(np.maximum(self.top - (points ** 2).sum(1), 0))])

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The region of each vector and the distance to its centre."""
        if vectors.shape[1] not in self.by_length:
            return np.full(len(vectors), -1), np.zeros(len(vectors))
        numbers, centres = self.by_length[vectors.shape[1]]
        points = self.raised(vectors)
        own = ((centres ** 2).sum(1) - 2 * points @ centres.T).argmin(1)
        return numbers[own], np.sqrt(((points - centres[own]) ** 2).sum(1))

    def within_reach(self, query: np.ndarray, at_least: float) -> np.ndarray:
        """The regions that may hold a product of ``at_least`` with ``query``."""
        if len(query) not in self.by_length:
            return np.zeros(0, int)
        numbers, centres = self.by_length[len(query)]
        q = np.append(query.astype(np.float64), 0.0)
        norm = (q ** 2).sum() + self.top
        reach = np.sqrt(max(norm - 2 * at_least, 0)) + 1e-7 * (1 + np.sqrt(norm))
        return numbers[np.sqrt(((centres - q) ** 2).sum(1)) - self.radii[numbers] <= reach]


def _place(regions: Regions):
    def place(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for _, rows in part.groupby("length"):
                region, away = regions.nearest(np.stack(rows["components"].to_numpy()))
                yield rows.assign(region=region, away=away)
    return place


def _other_regions(regions: Regions):
    def others(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            bounds = part["at_least"].astype(float).fillna(-np.inf)
            reached = [np.setdiff1d(regions.within_reach(q, bound), [own]) for q, bound, own in zip(part["components"], bounds, part["region"])]
            yield part.assign(region=reached).explode("region").dropna(subset="region")
    return others


def _search(k: int):
    def search(some: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(some) and len(asked):
            tree = MTree(some["vec_id"].to_numpy(), np.stack(some["components"].to_numpy()))
            for query_id, query, at_least in zip(asked["vec_id"], asked["components"], asked["at_least"].astype(float).fillna(-np.inf)):
                ids, scores = tree.search(query_id, np.asarray(query), k, at_least)
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)
    return search


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def top_products(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` largest inner products of each query row with all other rows.

    ``vectors`` has ``vec_id`` and integer ``components``.  Rows without an id
    take no part, and only vectors of one length are compared.  Rows that repeat
    an id are one vector, the one with the smallest components.
    """
    work = Workspace(vectors.sparkSession, "metric-tree")
    rows = work.keep(vectors.filter("vec_id is not null and components is not null").select("vec_id", "components", is_query.alias("is_query"))
                     .groupBy("vec_id").agg(F.min("components").alias("components"), F.bool_or("is_query").alias("is_query"))
                     .withColumn("length", F.size("components")), "vectors")
    square = F.aggregate("components", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    count, top = rows.agg(F.count("*"), F.max(square)).first()
    drawn = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(min(count // TREE_VECTORS + 1, MAX_REGIONS)).select("components").collect()
    regions = Regions([np.array(r.components, np.int64) for r in drawn], top or 0.0)
    schema = "vec_id long, components array<long>, is_query boolean, length int, region int"
    placed = work.keep(rows.mapInPandas(_place(regions), schema + ", away double"), "placed")
    sizes = work.keep(placed.groupBy("length", "region").agg(F.floor(F.count("*") / TREE_VECTORS + 1).alias("trees"), F.max("away").alias("radius")), "regions")
    for r in sizes.filter("region >= 0").collect():  # at most one row per centre
        regions.radii[r.region] = r.radius
    trees = bounded_broadcast(sizes.select("length", "region", "trees"))
    deal = lambda name, parts: F.pmod(F.xxhash64(F.lit(name), "vec_id"), F.col(parts))
    copies = lambda parts: F.explode(F.sequence(F.lit(0).cast("long"), F.col(parts) - 1))

    def ask(queries: DataFrame) -> DataFrame:
        """The best rows for each query in its ``region``."""
        blocks = queries.groupBy("length", "region").agg(F.floor(F.count("*") / BLOCK_QUERIES + 1).alias("blocks")).join(trees, ["length", "region"])
        blocks = bounded_broadcast(blocks)
        key = ["length", "region", "tree", "block"]
        some = placed.join(blocks, ["length", "region"]).select("length", "region", deal("tree", "trees").alias("tree"), copies("blocks").alias("block"), "vec_id", "components")
        asked = queries.join(blocks, ["length", "region"]).select("length", "region", copies("trees").alias("tree"), deal("block", "blocks").alias("block"), "vec_id", "components", "at_least")
        return some.groupBy(*key).cogroup(asked.groupBy(*key)).applyInPandas(_search(k), "query_id long, vec_id long, score long")

    queries = work.keep(placed.filter("is_query").drop("away").withColumn("at_least", F.lit(None).cast("long")), "queries")
    near = work.keep(_best(ask(queries), k), "near")
    bounds = near.filter(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("at_least"))
    others = work.keep(queries.drop("at_least").join(bounds, "vec_id", "left").select("vec_id", "components", "is_query", "length", "region", "at_least")
                       .mapInPandas(_other_regions(regions), schema + ", at_least long"), "other-regions")
    return _best(near.drop("rank").union(ask(others)), k)


def scaled_components(embedding: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of every component; null if the vector holds a null, NaN or infinite one."""
    bad = F.exists(embedding, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale).cast("long")))
