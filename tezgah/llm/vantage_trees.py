"""Approximate nearest neighbours by inner product, with a vantage-point tree per shard.

An extra component gives all vectors the same length, so the largest inner
product is the smallest distance, for which the triangle inequality holds. A
tree splits its points by their distance from a vantage point. The inequality
then says how near a query can be to the points of a branch. Branches are
skipped when `stretch` times that bound exceeds the distance of the worst
neighbour found so far: 1 is exact, more is faster and may miss some.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tezgah.llm.topk import matrix, ranked

SHARD = 8192
"""Vectors in a tree, about."""
TURN = 8192
"""Queries that meet a shard at once, about."""
LEAF = 128
STRETCH = 1.5


class VantageTree:
    """Tree over the rows of `points`, which all have the length `norm` once extended."""

    def __init__(self, points: np.ndarray, norm: float, leaf: int = LEAF):
        short = norm**2 - (points**2).sum(axis=1)
        self.points, self.norm, self.leaf = points, norm, leaf
        self.unit = max(norm**2, 1e-300) * 2.0**-42
        self.extended = np.hstack([points, np.sqrt(np.maximum(short, 0))[:, None]])
        self.root = self._split(np.arange(len(points)), np.random.default_rng(len(points)))

    def _split(self, rows: np.ndarray, rng: np.random.Generator):
        if len(rows) > self.leaf:
            point = self.extended[rng.choice(rows)]
            far = np.sqrt(((self.extended[rows] - point)**2).sum(axis=1))
            inner = far <= np.median(far)
            if not inner.all():
                sides = [(far[s].min(), far[s].max(), self._split(rows[s], rng)) for s in (inner, ~inner)]
                return point, sides
        return rows

    def search(self, queries: np.ndarray, own: np.ndarray, k: int, stretch: float) -> tuple[np.ndarray, np.ndarray]:
        """Rows and inner products of the k nearest found; own is the row to leave out, or -1."""
        size = (queries**2).sum(axis=1) + self.norm**2
        score = np.full((len(queries), k), -np.inf)
        found = np.full((len(queries), k), -1)

        def visit(node, who: np.ndarray) -> None:
            if not len(who):
                return
            if not isinstance(node, tuple):
                new = queries[who] @ self.points[node].T
                new[own[who][:, None] == node] = -np.inf
                new = np.hstack([score[who], new])
                rows = np.hstack([found[who], np.broadcast_to(node, (len(who), len(node)))])
                # Equal vectors can differ in the last bits of their products; rows are in order of their ids.
                best = np.lexsort((rows, -np.round(new / self.unit)), axis=1)[:, :k]
                score[who] = np.take_along_axis(new, best, axis=1)
                found[who] = np.take_along_axis(rows, best, axis=1)
                return
            point, sides = node
            far = np.sqrt(np.maximum(size[who] - 2 * queries[who] @ point[:-1], 0))
            bound = [np.maximum(np.maximum(low - far, far - high), 0) for low, high, _ in sides]
            first = far <= sides[0][1]
            visit(sides[0][2], who[first])
            visit(sides[1][2], who[~first])
            for side, late in ((1, first), (0, ~first)):
                worst = np.sqrt(np.maximum(size[who] - 2 * score[who].min(axis=1), 0))
                visit(sides[side][2], who[late & (stretch * bound[side] <= worst * (1 + 1e-9))])

        visit(self.root, np.arange(len(queries)))
        return found, score


def nearest_products(queries: DataFrame, data: DataFrame, k: int, stretch: float = STRETCH) -> DataFrame:
    """(query_id, rank, vec_id, score): about the k largest inner products of each query with rows of data.

    Both tables have (vec_id, vector), vectors as doubles, none null. Every row
    is in the index, every query visits every shard. A row is never its own
    query's result; ties go to the smaller vec_id. Shorter vectors count as
    ending in zeros. With fewer than k other rows all are returned. An empty
    table gives an empty result.
    """
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    about = data.agg(F.count("*"), F.max(F.size("vector")), F.max(square)).first()
    asked = queries.agg(F.count("*"), F.max(F.size("vector"))).first()
    shards, turns = max(1, -(-about[0] // SHARD)), max(1, -(-asked[0] // TURN))
    width, norm = max(about[1] or 1, asked[1] or 1), float(np.sqrt(about[2] or 0.0))
    left = queries.select(F.col("vec_id").alias("query_id"), "vector",
                          F.pmod(F.xxhash64("vec_id"), F.lit(turns).cast("long")).alias("turn"),
                          F.explode(F.expr(f"sequence(0L, {shards - 1}L)")).alias("shard"))
    right = data.select("vec_id", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(shards).cast("long")).alias("shard"),
                        F.explode(F.expr(f"sequence(0L, {turns - 1}L)")).alias("turn"))

    def search(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(rows):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype(
                {"query_id": "int64", "vec_id": "int64", "score": "float64"})
        rows = rows.sort_values("vec_id", kind="stable")
        ids = rows["vec_id"].to_numpy()
        at = np.minimum(np.searchsorted(ids, asked["query_id"]), len(ids) - 1)
        own = np.where(ids[at] == asked["query_id"], at, -1)
        vectors = matrix(asked["vector"], width)
        points = matrix(rows["vector"], width)
        found, score = VantageTree(points, norm).search(vectors, own, min(k, len(ids)), stretch)
        query, place = np.nonzero(np.isfinite(score))
        at = found[query, place]
        return pd.DataFrame({"query_id": asked["query_id"].to_numpy()[query], "vec_id": ids[at],
                             "score": np.einsum("ij,ij->i", vectors[query], points[at])})

    keys = ["shard", "turn"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(
        search, "query_id long, vec_id long, score double")
    return ranked(found, k)
