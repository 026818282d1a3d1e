"""Exact top-k inner products by a join over the cells of a Voronoi diagram.

A few vectors serve as pivots and every vector belongs to the cell of its
nearest pivot. The summary of a cell is its radius. A query first meets the
cells nearest to it; the k-th best score there is a floor for its result. It
then goes only to the other cells that could hold something better: with pivot
p and radius r, no member scores more than q.p + |q| r.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tezgah.llm.storage import stored
from tezgah.llm.topk import best_in_block, matrix, ranked

PIVOTS = 64
BLOCK = 4096
"""Vectors of a cell, and queries to it, that meet in one task."""
EXACT = 2.0**52


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, without rounding."""
    reach = np.abs(queries).sum(axis=1).max() * np.abs(vectors).max()
    if reach < EXACT:
        return (queries @ vectors.T).astype(np.int64)
    return queries.astype(np.int64) @ vectors.astype(np.int64).T


def _meet(visits: DataFrame, cells: DataFrame, k: int, width: int) -> DataFrame:
    """Best scores of each query among the cells it visits, a block of each side at a time."""
    parts = cells.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    turns = visits.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).alias("turns"))
    grid = F.broadcast(parts.join(turns, "cell"))
    left = (visits.join(grid, "cell").withColumn("turn", F.pmod(F.xxhash64("query_id"), "turns"))
            .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .select("cell", "turn", "part", "query_id", "vector"))
    right = (cells.join(grid, "cell").withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts"))
             .withColumn("turn", F.explode(F.sequence(F.lit(0), F.col("turns") - 1)))
             .select("cell", "turn", "part", "vec_id", "vector"))

    def solve(queries: pd.DataFrame, data: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(data):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        data = data.sort_values("vec_id", kind="stable")
        scores = _products(matrix(queries["vector"], width), matrix(data["vector"], width))
        return best_in_block(queries["query_id"].to_numpy(), data["vec_id"].to_numpy(), scores, k)

    keys = ["cell", "turn", "part"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(
        solve, "query_id long, vec_id long, score long")


def exact_top_products(queries: DataFrame, data: DataFrame, k: int, pivots: int = PIVOTS) -> DataFrame:
    """(query_id, rank, vec_id, score): the k largest inner products of each query with rows of data.

    Both tables have (vec_id, vector) with whole-number components as doubles,
    none null. A row is never its own query's result; ties go to the smaller
    vec_id. Shorter vectors count as ending in zeros. With fewer than k other
    rows all are returned. Repeated rows are results of their own. An empty
    table gives an empty result.
    """
    chosen = data.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).toPandas()
    width = data.agg(F.max(F.size("vector"))).first()[0] or 1
    width = max(width, queries.agg(F.max(F.size("vector"))).first()[0] or 1)
    points = matrix(chosen["vector"], width) if len(chosen) else np.zeros((1, width))

    def away(vectors: np.ndarray) -> np.ndarray:
        squares = (vectors**2).sum(axis=1)[:, None] + (points**2).sum(axis=1) - 2 * vectors @ points.T
        return np.sqrt(np.maximum(squares, 0))

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            far = away(matrix(batch["vector"], width))
            cell = far.argmin(axis=1)
            yield batch.assign(cell=cell, far=far[np.arange(len(cell)), cell])

    cells = stored(data.select("vec_id", "vector").mapInPandas(
        assign, "vec_id long, vector array<double>, cell long, far double"), "cells")
    radius = {r[0]: r[1] for r in cells.groupBy("cell").agg(F.max("far")).collect()}
    live = np.array(sorted(radius), np.int64)
    reach = np.array([radius[c] for c in live])

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The nearest cell of a query without a floor, else the others that can beat its floor."""
        for batch in batches:
            vectors = matrix(batch["vector"], width)
            home = away(vectors)[:, live].argmin(axis=1)
            size = np.sqrt((vectors**2).sum(axis=1))[:, None]
            most = vectors @ points[live].T + size * reach
            most += 1e-9 * (1 + np.abs(most) + size * (reach + np.sqrt((points[live]**2).sum(axis=1))))
            own = home[:, None] == np.arange(len(live))
            first = batch["stage"].to_numpy()[:, None] == 0
            floor = batch["floor"].fillna(-np.inf).to_numpy()[:, None]
            row, cell = np.nonzero(np.where(first, own, ~own & (most >= floor)))
            yield pd.DataFrame({"query_id": batch["query_id"].to_numpy()[row], "cell": live[cell],
                                "vector": batch["vector"].to_numpy()[row]})

    asked = queries.select(F.col("vec_id").alias("query_id"), "vector")
    schema = "query_id long, cell long, vector array<double>"
    if not len(live):
        return ranked(asked.select("query_id", F.lit(0).cast("long").alias("vec_id"),
                                   F.lit(0).cast("long").alias("score")).limit(0), k)
    near = asked.withColumns({"stage": F.lit(0), "floor": F.lit(None).cast("double")}).mapInPandas(visit, schema)
    first = stored(ranked(_meet(near, cells, k, width), k), "near-results")
    floors = first.where(F.col("rank") == k).select("query_id", F.col("score").cast("double").alias("floor"))
    far = (asked.join(floors, "query_id", "left").withColumn("stage", F.lit(1))
           .select("query_id", "vector", "stage", "floor").mapInPandas(visit, schema))
    rest = _meet(stored(far, "far-visits"), cells, k, width)
    return ranked(first.drop("rank").union(rest), k)
