"""Repair of stored facts from the landed payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tezgah.functions.groups import group_rows
from tezgah.operators import loaders
from tezgah.operators.history import written_first
from tezgah.plans.daily_jobs import landed_facts
from tezgah.plans.grocery_jobs import validated_offers
from tezgah.session import fresh_dir, shared_dir
from tezgah.sources.tables import read_payloads
from tezgah.sources.warehouse import Warehouse

# Fact, its table, date column, and the columns reported as source, item and location.
FACTS = [("snapshot", "price_snapshots", "snapshot_date", "market", "market_sku", "location"),
         ("appliance", "appliance_prices", "date", "source", "sku", None),
         ("fuel", "fuel_prices", "date", "provider", "fuel_type", "city")]


def _within(column: str, start, end):
    inside = F.col(column).isNotNull()
    inside = inside if start is None else inside & (F.col(column) >= F.lit(start))
    return inside if end is None else inside & (F.col(column) <= F.lit(end))


def _paired(stored: DataFrame, landed: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key: the stored row that counts, how many there are, the landed row and the row to keep.

    These rows are without the key.
    """
    columns, snapshots = [c for c in stored.columns if c not in keys], "location" in keys
    order = written_first() if snapshots else F.struct(*[
        F.col(c) for c in ("price", "discounted_price") if c in columns])
    landed = landed.select([F.col(f.name).cast(f.dataType) for f in stored.schema])
    sides = stored.select(*keys, F.struct(*columns).alias("old"), order.alias("order")).unionByName(
        landed.select(*keys, F.struct(*columns).alias("new")), allowMissingColumns=True)
    # Reconciliation compares the greatest price where a key without a rule for repeats has several rows.
    old = F.min_by("old", "order") if snapshots else F.max_by("old", "order")
    pairs = group_rows(sides, *keys).agg(old.alias("old"), F.count("old").alias("copies"), F.max("new").alias("new")).drop("_hash")
    prices = [c for c in ("price", "discounted_price") if c in columns]
    same = F.lit(True)
    for c in prices:
        same &= F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNotNull() & ~same, "corrected")
    pairs = pairs.withColumn("change", change)
    corrected = F.struct(*[F.col(f"{'new' if c in prices else 'old'}.{c}").alias(c) for c in columns])
    kept = F.when(F.col("change") == "added", F.col("new")).when(F.col("change") == "corrected", corrected)
    return pairs.withColumn("kept", F.coalesce(kept, F.col("old")))


def repair_facts(wh: Warehouse, payloads: DataFrame, start=None, end=None) -> DataFrame:
    """Give stored facts the prices of the landed payloads, from ``start`` to ``end``; returns the changed keys.

    A stored key whose price or discount differs takes the landed ones and keeps its
    other columns; a key that was never stored is added, with its listing if that is
    unknown. Keys without a payload stay. Only days with a change or with repeated
    keys are written anew, and then hold one row per key. A second run changes
    nothing. Months that were archived and purged count as never stored: begin after them.
    """
    shared_dir(wh.spark)
    payloads = payloads.where(_within("run_date", start, end))
    offers = validated_offers(payloads, wh.read("chain_aliases")).where("valid").checkpoint()
    landed, changes = landed_facts(wh, payloads, offers), None
    for fact, table, date, source, item, location in FACTS:
        keys = [k for k in (source, item, location, date) if k]
        pairs = _paired(wh.read(table).where(_within(date, start, end)),
                        landed[table].where(_within(date, start, end)), keys).checkpoint()
        changed = pairs.where(F.col("change").isNotNull())
        if fact == "snapshot":
            products = wh.read("market_products")
            added = changed.where(F.col("change") == "added").select("market", "market_sku").distinct()
            unknown = added.join(products, ["market", "market_sku"], "left_anti")
            wh.append("market_products", loaders.upsert_listings(
                offers.join(unknown, ["market", "market_sku"], "left_semi"), products.limit(0)))
        # At most one row for each calendar day.
        days = [r[0] for r in pairs.where(F.col("change").isNotNull() | (F.col("copies") > 1)).select(date).distinct().collect()]
        wh.replace_days(table, pairs.where(F.col(date).isin(days)).select(*keys, "kept.*").select(*landed[table].columns), days)
        discount = "discounted_price" in landed[table].columns
        report = changed.select(
            F.lit(fact).alias("fact"), F.col(source).alias("source"), F.col(item).alias("item"),
            (F.col(location) if location else F.lit(None).cast("string")).alias("location"), F.col(date).alias("date"),
            "change", *[(F.col(f"{side}.{c}") if c == "price" or discount else F.lit(None)).cast("decimal(13,3)").alias(f"{side}_{c}")
                        for c in ("price", "discounted_price") for side in ("old", "new")])
        changes = report if changes is None else changes.unionByName(report)
    return changes


def run_repair_facts(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Repair the facts of all days, or of those from ``start`` to ``end``."""
    shared_dir(spark)
    return repair_facts(Warehouse(spark, root, fresh_dir(spark, "warehouse")), read_payloads(spark, root), start, end)
