"""Which of many short texts occur in which long ones.

All needles go into one automaton that reads each text once, whatever their
number. It is built from the distinct needles, which are configuration
(keywords, place names) and have to fit the driver: more than ``MOST`` are an
error, not a slower plan.
"""

from __future__ import annotations

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST = 1_000_000


def contains_join(texts: DataFrame, text_col: str, needles: DataFrame,
                  needle_col: str) -> DataFrame:
    """Every (text row, needle row) pair where the text contains the needle.

    Returns the columns of both sides, each pair once; empty and null needles
    match nothing, nor do null texts.
    """
    words = [r[0] for r in needles.where(F.length(needle_col) > 0).select(needle_col).distinct().limit(MOST + 1).collect()]
    if len(words) > MOST:
        raise ValueError(f"more than {MOST} different texts to search for")
    tree = ahocorasick.Automaton()
    for word in words:
        tree.add_word(word, word)
    tree.make_automaton()

    @F.pandas_udf("array<string>")
    def found(column: pd.Series) -> pd.Series:
        return column.map(lambda text: sorted({word for _, word in tree.iter(text)}) if text and words else [])

    hits = texts.select("*", F.explode(found(text_col)).alias("_needle"))
    pairs = hits.join(needles, F.col("_needle") == needles[needle_col]).drop("_needle")
    return pairs.dropDuplicates()
