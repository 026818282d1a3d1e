"""Incremental jobs on Structured Streaming.

Both jobs read a stored table as a file stream and do their work in
``foreachBatch``, with the stream's checkpoint under the shared folder, so a
stopped job resumes where it left off. A micro-batch either overwrites a folder
keyed by its id or counts only once its whole load has finished, so a batch that
runs twice after a failure neither loses nor doubles rows.

* :func:`anomaly_feed` keeps the snapshot rows seen so far and, per
  micro-batch, recomputes the anomaly list of each day the batch touches and
  of the day after (a late row changes both), replacing those days in the
  output (dynamic partition overwrite).
* :func:`payload_loader` runs the three daily loads on each micro-batch of
  landed payloads. What it stored is read back by micro-batch from the tables
  themselves: :func:`read_loaded_facts` and :func:`read_loaded_runs`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tezgah.operators import anomalies
from tezgah.schemas import TABLE_SCHEMAS
from tezgah.sources.tables import table_path
from tezgah.sources.warehouse import Warehouse, _exists


def _stream(spark: SparkSession, root: str, name: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # A glob, so that a table stored as one file and one stored as a folder
    # of part files both stream (a file stream needs a folder or a pattern).
    return reader.parquet(table_path(root, name) + "*")


def anomaly_feed(spark: SparkSession, root: str, products: DataFrame, out: str,
                 max_files: int | None = None) -> None:
    """Run the grocery anomaly feed over the snapshots under ``root`` until
    every available file is processed; results accumulate in ``out``."""
    seen_dir = f"{out}/seen"
    result_dir = f"{out}/anomalies"

    def batch(rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{seen_dir}/batch={batch_id}")
        seen = spark.read.parquet(seen_dir).drop("batch")
        touched = rows.select(F.col("snapshot_date").alias("d")).distinct()
        days = touched.unionByName(touched.select(F.date_add("d", 1).alias("d"))).distinct()
        near = days.unionByName(days.select(F.date_sub("d", 1).alias("d"))).distinct()
        window = seen.join(F.broadcast(near), seen["snapshot_date"] == near["d"], "left_semi")
        fresh = anomalies.market_anomalies(window, products)
        fresh = fresh.join(F.broadcast(days), fresh["date"] == days["d"], "left_semi")
        # Days whose list became empty must be cleared too: write a marker
        # row per recomputed day and drop markers when reading.
        marker = days.select(F.col("d").alias("date"), F.lit(True).alias("_marker"))
        part = fresh.withColumn("_marker", F.lit(False)).unionByName(
            marker, allowMissingColumns=True)
        part.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("date").parquet(result_dir)

    query = (_stream(spark, root, "price_snapshots", max_files).writeStream
             .foreachBatch(batch)
             .option("checkpointLocation", f"{out}/_checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def read_anomaly_feed(spark: SparkSession, out: str) -> DataFrame:
    result_dir = f"{out}/anomalies"
    if not _exists(spark, result_dir):
        return spark.createDataFrame(
            [], "date date, market string, market_sku string, identifier string, "
                "yesterday decimal(10,2), today decimal(10,2), change_pct decimal(8,1), "
                "severity string")
    df = spark.read.parquet(result_dir).where(~F.col("_marker"))
    return df.select("date", "market", "market_sku", "identifier", "yesterday", "today",
                     "change_pct", "severity")


def _key_text(*cols) -> F.Column:
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def payload_loader(spark: SparkSession, root: str, wh: Warehouse, checkpoint: str,
                   max_files: int | None = None) -> None:
    """Load every landed payload not seen before into the facts of ``wh``."""
    from tezgah.plans import fuel_jobs, grocery_jobs, household_jobs
    from tezgah.sources.tables import read_table

    aliases = read_table(spark, root, "chain_aliases")
    basket = read_table(spark, root, "basket_slots")
    sites = read_table(spark, root, "fuel_sites")

    name = f"payloads-{uuid.uuid4().hex}"

    def batch(payloads: DataFrame, batch_id: int) -> None:
        stream = next(str(q.id) for q in spark.streams.active if q.name == name)
        done = wh.finished_loads().where((F.col("stream") == stream) & (F.col("batch_id") == batch_id))
        if not done.isEmpty():
            return  # stopped after its load had finished
        load = wh.open_load()
        payloads = payloads.persist()
        grocery_jobs.ingest_grocery_day(load, payloads, aliases)
        household_jobs.ingest_household_tracked(load, payloads, basket, heal=False)
        fuel_jobs.ingest_fuel_day(load, payloads, sites)
        load.finish(stream, batch_id)
        wh.settle("market_products")
        payloads.unpersist()

    query = (_stream(spark, root, "payloads", max_files).writeStream
             .queryName(name)
             .foreachBatch(batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def read_loaded_facts(wh: Warehouse) -> DataFrame:
    """Every fact row that streamed payloads added, as kind, joined key and price."""
    keys = {"price_snapshots": ("snapshot", ["market", "market_sku", "snapshot_date", "location"]),
            "appliance_prices": ("appliance", ["source", "sku", "date"]),
            "fuel_prices": ("fuel", ["provider", "city", "fuel_type", "date"])}
    facts = [wh.loaded(table).select(F.lit(fact).alias("fact"), _key_text(*cols).alias("key_text"),
                                     F.col("price").cast("decimal(12,3)").alias("price"))
             for table, (fact, cols) in keys.items()]
    return facts[0].unionByName(facts[1]).unionByName(facts[2])


def read_loaded_runs(wh: Warehouse) -> DataFrame:
    """Run log rows of streamed payloads, with the stream and batch_id that wrote them."""
    return wh.loaded("scrape_runs")
