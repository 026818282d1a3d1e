"""Streaming jobs: the incremental payload loader and the anomaly feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tezgah.session import fresh_dir
from tezgah.sources.tables import read_table
from tezgah.sources.warehouse import Warehouse
from tezgah.streaming import feeds


def run_stream_anomaly_feed(spark: SparkSession, root: str) -> DataFrame:
    """Grocery anomalies computed as snapshot rows arrive; the final lists."""
    out = fresh_dir(spark, "anomaly_feed")
    feeds.anomaly_feed(spark, root, read_table(spark, root, "market_products"), out)
    return feeds.read_anomaly_feed(spark, out)


def run_ingest_incremental_stream(spark: SparkSession, root: str) -> DataFrame:
    """Every fact the landed payloads add, loaded micro-batch by micro-batch."""
    wh = Warehouse(spark, root, fresh_dir(spark, "warehouse"))
    feeds.payload_loader(spark, root, wh, f"{wh.root}/_checkpoint")
    return feeds.read_loaded_facts(wh)
