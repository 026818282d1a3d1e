"""Fuel jobs: pump prices from the landed fuel pages into the fuel fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tezgah.operators import fuel_pages, loaders, runlog
from tezgah.session import fresh_dir
from tezgah.sources.tables import read_payloads, read_table
from tezgah.sources.warehouse import Warehouse

FUEL_KINDS = ["fuel_city_text", "fuel_district_text", "fuel_grid_json", "lpg_text"]


def _inputs(spark, root):
    return read_payloads(spark, root, FUEL_KINDS), read_table(spark, root, "fuel_sites")


def ordered_quotes(payloads: DataFrame, sites: DataFrame) -> DataFrame:
    """All positive quotes with the configured order of their district."""
    ordered = fuel_pages.ordered_sites(sites).select("city", "district", "site_order")
    quotes = fuel_pages.fuel_quotes(payloads, sites).where(F.col("price") > 0)
    return quotes.join(ordered, ["city", "district"], "left")


def fuel_pages_by_provider(payloads: DataFrame) -> DataFrame:
    """Fuel pages with the provider they report for (LPG pages complete the
    district provider)."""
    provider = F.when(F.col("kind") == "lpg_text", F.lit(fuel_pages.LPG_PROVIDER)) \
        .otherwise(F.col("source"))
    return payloads.where(F.col("kind").isin(FUEL_KINDS)).select(
        provider.alias("provider"), F.col("run_date").alias("date"), "fetched_at")


def ingest_fuel_day(wh: Warehouse, payloads: DataFrame, sites: DataFrame) -> DataFrame:
    """Load pump prices; returns the inserted rows and appends one run log
    row per provider and day."""
    quotes = ordered_quotes(payloads, sites).checkpoint()
    inserted = wh.append("fuel_prices", loaders.new_fuel_prices(quotes, wh.read_days("fuel_prices", quotes)))
    runs = runlog.fuel_runs(fuel_pages_by_provider(payloads),
                            quotes.select("provider", "date", F.lit(True).alias("valid")))
    wh.append("scrape_runs", runlog.as_scrape_runs(runs))
    return inserted.select("provider", "city", "district", "fuel_type", "price", "date")


def run_ingest_fuel_day(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root, fresh_dir(spark, "warehouse"))
    return ingest_fuel_day(wh, *_inputs(spark, root))


def run_append_fuel_prices(spark: SparkSession, root: str) -> DataFrame:
    """Pump prices inserted where (provider, city, fuel_type, date) is new."""
    wh = Warehouse(spark, root, fresh_dir(spark, "warehouse"))
    quotes = ordered_quotes(*_inputs(spark, root))
    inserted = wh.append("fuel_prices", loaders.new_fuel_prices(quotes, wh.read("fuel_prices")))
    return inserted.select("provider", "city", "fuel_type", "date", "district", "price")
