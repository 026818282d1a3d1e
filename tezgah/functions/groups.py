"""Groups of rows that agree in several columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F


def group_rows(df: DataFrame, *keys: str) -> GroupedData:
    """Groups for aggregates of whole rows, such as ``min_by`` of a struct; they have a column ``_hash`` as well.

    Spark sorts the rows for such aggregates. By a hash of the keys first, it
    compares numbers and hardly ever the keys themselves, which begin alike.
    """
    return df.groupBy(F.xxhash64(*keys).alias("_hash"), *keys)
