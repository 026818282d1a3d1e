"""Best-scoring candidates per query, within a block and over all blocks."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def usable(vector: str) -> Column:
    """Whether a vector column is neither null nor empty and has only finite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~bad, F.lit(False))


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows of a block as one array; shorter vectors end in zeros."""
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector
    return out


def best_in_block(query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> pd.DataFrame:
    """(query_id, vec_id, score) of each query's k best, ties to smaller ids, never the query itself.

    `ids` are in ascending order; `scores` has a row for each query.
    """
    k = min(k + 1, len(ids))
    least = np.partition(scores, len(ids) - k, axis=1)[:, len(ids) - k]
    query, at = np.nonzero(scores >= least[:, None])
    other = query_ids[query] != ids[at]
    query, at = query[other], at[other]
    return pd.DataFrame({"query_id": query_ids[query], "vec_id": ids[at], "score": scores[query, at]})


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The k best rows of each query over all blocks, with their rank from 1."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
