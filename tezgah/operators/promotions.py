"""Grocery promotions against what the same listing cost before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tezgah.operators.history import dedupe_snapshots


def audit_discounts(snapshots: DataFrame, days: int = 30) -> DataFrame:
    """One row per promotion of a listing in a city, with the lowest price paid in the ``days`` before it.

    A promotion is a run of discounted snapshots; days without one don't end it.
    It is genuine if it undercuts every price of the days before.
    """
    item = ["market", "market_sku", "location"]
    off = (F.col("discounted_price") > 0) & (F.col("discounted_price") < F.col("price"))
    rows = dedupe_snapshots(snapshots).where("price > 0").withColumn("off", F.coalesce(off, F.lit(False)))
    paid = F.when(F.col("off"), F.col("discounted_price")).otherwise(F.col("price"))
    order = Window.partitionBy(*item).orderBy("snapshot_date")
    recent = Window.partitionBy(*item).orderBy(F.unix_date("snapshot_date")).rangeBetween(-days, -1)
    rows = rows.withColumns({"prior_low": F.min(paid).over(recent),
                             "begins": F.col("off") & ~F.coalesce(F.lag("off").over(order), F.lit(False))})
    rows = rows.withColumn("promotion", F.count_if("begins").over(order)).where("off")
    first = F.min_by(F.struct("price", F.col("discounted_price").alias("promo_price"), "prior_low"), "snapshot_date")
    found = rows.groupBy(*item, "promotion").agg(
        F.min("snapshot_date").alias("first_day"), F.max("snapshot_date").alias("last_day"), first.alias("first"))
    found = found.select(*item, "first_day", "last_day", "first.*")

    def below(price: str) -> Column:
        high, low = F.col(price).cast("double"), F.col("promo_price").cast("double")
        return 100 * (high - low) / high

    return found.select(*item, "first_day", "last_day", "price", "promo_price", below("price").alias("claimed_pct"),
                        "prior_low", below("prior_low").alias("real_pct"),
                        (F.col("promo_price") < F.col("prior_low")).alias("genuine"))
