"""Typed, date-bounded scans of the stored tables.

A table lives at ``{root}/{name}.parquet`` (a file or a folder of part files,
possibly partitioned by its date column). The scan always applies the declared
schema, so no schema inference runs, and a date bound becomes a parquet
filter (or partition filter) that Catalyst pushes to the reader.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tezgah.schemas import DATE_COLUMNS, TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _as_date(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, (dt.date, dt.datetime)):
        value = value.isoformat()[:10]
    return F.lit(value).cast("date")


def read_table(spark: SparkSession, root: str, name: str, start=None, end=None) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema.

    ``start`` (inclusive) and ``end`` (exclusive) bound the table's date
    column; either may be None for an open bound.
    """
    schema = TABLE_SCHEMAS[name]
    df = spark.read.parquet(table_path(root, name))
    # Cast to the declared types by name: tolerant of column order and of
    # partition columns that the reader appends at the end.
    df = df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    if start is not None or end is not None:
        col = F.col(DATE_COLUMNS[name])
        if start is not None:
            df = df.where(col >= _as_date(start))
        if end is not None:
            df = df.where(col < _as_date(end))
    return df


def read_payloads(spark: SparkSession, root: str, kinds=None, start=None, end=None) -> DataFrame:
    """Landed payloads, optionally only some kinds (a pushed-down IN filter)."""
    df = read_table(spark, root, "payloads", start, end)
    if kinds is not None:
        if isinstance(kinds, str):
            kinds = [kinds]
        df = df.where(F.col("kind").isin(list(kinds)))
    return df
