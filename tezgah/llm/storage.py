"""Intermediate tables written to the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tezgah.session import fresh_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    The result no longer depends on the tasks that made it, so a lost executor
    costs a reread instead of a recomputation.
    """
    spark = df.sparkSession
    path = f"{fresh_dir(spark, name)}/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def expect_long_texts(spark: SparkSession, rows: int = 2000) -> None:
    """Have the session hand Python workers fewer rows at a time, so that a batch of long texts fits."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)
