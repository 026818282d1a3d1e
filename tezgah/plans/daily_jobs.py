"""A whole collection day, the check of one day, the reconciliation of stored
facts with landed payloads, and the price tables derived from the facts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tezgah.functions.groups import group_rows
from tezgah.operators import basket as bk
from tezgah.operators import health, loaders, price_index
from tezgah.operators import household_pages as hp
from tezgah.operators.history import written_first
from tezgah.plans import fuel_jobs, grocery_jobs, household_jobs, more_jobs
from tezgah.plans.health_reports import write_health_reports
from tezgah.plans.history_reports import DEDUPE_SNAPSHOTS_SQL
from tezgah.session import fresh_dir, shared_dir
from tezgah.sources.tables import read_payloads
from tezgah.sources.warehouse import Warehouse


def _warehouse(spark: SparkSession, root: str) -> Warehouse:
    shared_dir(spark)
    return Warehouse(spark, root, fresh_dir(spark, "warehouse"))


def day_report(wh: Warehouse, basket: DataFrame, day) -> DataFrame:
    """The three module reports of one day, stored as that day's health document."""
    reports = health.module_health(
        wh.read("price_snapshots"), wh.read("market_products"), wh.read("scrape_runs"), wh.read("appliance_prices"),
        basket, wh.read("fuel_sites"), wh.read("fuel_prices"), day).checkpoint()
    write_health_reports(reports, f"{wh.root}/health")
    return reports


def run_health_check_day(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Every finding of one day (default: the last with grocery prices)."""
    wh = _warehouse(spark, root)
    if day is None:
        day = wh.read("price_snapshots").agg(F.max("snapshot_date")).first()[0]
    return health.findings(day_report(wh, wh.read("basket_slots"), day))


def daily_run(wh: Warehouse, payloads: DataFrame, day) -> DataFrame:
    """Purge expired months, load the day's payloads into all facts and report on the day.

    A second run of the same day adds no fact. The healed basket serves from the
    next run on.
    """
    more_jobs.retention_archive_purge(wh, f"{wh.root}/archive", as_of=day)
    landed = payloads.where(F.col("run_date") == F.lit(day))
    basket = wh.read("basket_slots")
    added = {
        health.MARKET_MODULE: grocery_jobs.ingest_grocery_day(wh, landed, wh.read("chain_aliases")).count(),
        health.APPLIANCE_MODULE: household_jobs.ingest_household_tracked(
            wh, landed, basket, sitemaps=payloads.where(F.col("run_date") <= F.lit(day))).count(),
        health.FUEL_MODULE: fuel_jobs.ingest_fuel_day(wh, landed, wh.read("fuel_sites")).count(),
    }
    rows_added = F.element_at(F.create_map(*[F.lit(x) for pair in added.items() for x in pair]), F.col("module_code"))
    return day_report(wh, basket, day).select(
        "date", "module_code", rows_added.cast("bigint").alias("rows_added"), "status", "records_today",
        "records_yesterday", "expected", F.size("missing").alias("missing_count"),
        F.size("anomalies").alias("anomaly_count"))


def run_daily_run(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Load and report one collection day (default: the last with payloads)."""
    payloads = read_payloads(spark, root)
    if day is None:
        day = payloads.agg(F.max("run_date")).first()[0]
    return daily_run(_warehouse(spark, root), payloads, day)


def _compared(stored: DataFrame, landed: DataFrame, fact: str, keys: list[str], date: str) -> DataFrame:
    """One row per key of a fact: the prices that are stored and those that landed, NULL where there are none."""
    def prices(row: str | None = None) -> Column:
        price, discount = (F.col(f"{row}.{c}" if row else c) if c in stored.columns else F.lit(None)
                           for c in ("price", "discounted_price"))
        return F.struct(price.cast("decimal(12,3)").alias("price"), discount.cast("decimal(12,3)").alias("discounted_price"))

    first = fact == "snapshot"  # a repeated key counts as in dedupe_snapshots
    sides = stored.select(*keys, date, (written_first() if first else prices()).alias("stored")).unionByName(
        landed.select(*keys, date, prices().alias("landed")), allowMissingColumns=True)
    both = group_rows(sides, *keys, date).agg(
        (F.min if first else F.max)("stored").alias("stored"), F.max("landed").alias("landed"))
    keys = keys + [None] * (3 - len(keys))
    return both.select(F.lit(fact).alias("fact"), F.col(date).alias("date"),
                       *[(F.col(k) if k else F.lit(None).cast("string")).alias(f"key_{i}") for i, k in enumerate(keys)],
                       F.when(F.col("stored").isNotNull(), prices("stored")).alias("stored"), "landed")


def landed_facts(wh: Warehouse, payloads: DataFrame, offers: DataFrame) -> dict[str, DataFrame]:
    """What the loads would insert from the payloads, and the valid offers in them, into empty facts, by table."""
    basket = wh.read("basket_slots")
    tracked = household_jobs.tracked_rows(hp.listing_rows(payloads), hp.price_checks(payloads, basket), basket)
    tracked = bk.validate_appliances(tracked).where("valid").withColumn(
        "order", F.struct("entry_pos", "slot", "seq", "item_pos"))
    quotes = fuel_jobs.ordered_quotes(payloads, wh.read("fuel_sites"))
    return {"price_snapshots": loaders.new_snapshots(offers, wh.read("price_snapshots").limit(0)),
            "appliance_prices": loaders.new_appliance_prices(tracked, wh.read("appliance_prices").limit(0)),
            "fuel_prices": loaders.new_fuel_prices(quotes, wh.read("fuel_prices").limit(0))}


def reconcile_facts(wh: Warehouse, payloads: DataFrame) -> DataFrame:
    """Per fact and day, how many stored keys agree with what the payloads hold.

    Keys that differ or were never stored go to ``unreconciled_facts`` with both
    sides' prices; no fact table changes.
    """
    offers = grocery_jobs.validated_offers(payloads, wh.read("chain_aliases")).where("valid")
    landed = landed_facts(wh, payloads, offers)
    facts = [("snapshot", ["market", "market_sku", "location"], "snapshot_date", "price_snapshots"),
             ("appliance", ["source", "sku"], "date", "appliance_prices"),
             ("fuel", ["provider", "city", "fuel_type"], "date", "fuel_prices")]
    compared = reduce(DataFrame.unionByName, [
        _compared(wh.read(table), landed[table], fact, keys, date) for fact, keys, date, table in facts])
    state = (F.when(F.col("landed").isNull(), "no_payload").when(F.col("stored").isNull(), "not_stored")
             .when(F.col("stored") == F.col("landed"), "same").otherwise("different"))
    compared = compared.withColumn("state", state).checkpoint()
    wh.append("unreconciled_facts", compared.where(F.col("state").isin("different", "not_stored")))
    return compared.groupBy("fact", "date").agg(*[
        F.count_if(F.col("state") == s).alias(s) for s in ("same", "different", "not_stored", "no_payload")])


def run_reconcile_facts(spark: SparkSession, root: str) -> DataFrame:
    return reconcile_facts(_warehouse(spark, root), read_payloads(spark, root))


def run_compact_price_history(spark: SparkSession, root: str) -> DataFrame:
    """The snapshots as price periods, written as a table."""
    wh = _warehouse(spark, root)
    return wh.replace("price_periods", price_index.price_periods(wh.read("price_snapshots")))


def run_inflation_drivers(spark: SparkSession, root: str) -> DataFrame:
    """What each chain, household class and fuel adds to a month's overall price change."""
    wh = _warehouse(spark, root)
    return price_index.inflation_drivers(*[wh.read(t) for t in ("price_snapshots", "appliance_prices", "fuel_prices")])


def run_monthly_price_index(spark: SparkSession, root: str) -> DataFrame:
    wh = _warehouse(spark, root)
    return price_index.monthly_price_index(*[wh.read(t) for t in ("price_snapshots", "appliance_prices", "fuel_prices")])


# Price periods: a new one starts wherever the day before is absent or differs.
COMPACT_PRICE_HISTORY_SQL = f"""
WITH d AS ({DEDUPE_SNAPSHOTS_SQL}), s AS (
  SELECT *, lag(snapshot_date) OVER w IS NOT DISTINCT FROM snapshot_date - 1
      AND lag(price) OVER w = price AND lag(discounted_price) OVER w IS NOT DISTINCT FROM discounted_price
      AND lag(is_available) OVER w = is_available AS goes_on
  FROM d WINDOW w AS (PARTITION BY market, market_sku, location ORDER BY snapshot_date)
), p AS (
  SELECT *, count(*) FILTER (WHERE goes_on IS NOT TRUE) OVER (
    PARTITION BY market, market_sku, location ORDER BY snapshot_date) AS period FROM s
)
SELECT market, market_sku, location, min(snapshot_date) AS valid_from, max(snapshot_date) AS valid_to,
  CAST(count(*) AS INTEGER) AS days, any_value(price) AS price, any_value(discounted_price) AS discounted_price,
  any_value(is_available) AS is_available
FROM p GROUP BY market, market_sku, location, period
"""
