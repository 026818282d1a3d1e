"""Day-over-day price anomalies.

A price on ``day`` is paired with the price of the same item on the calendar
day before; a pair whose relative move exceeds ``limit`` is an anomaly, and a
move above ``error`` makes it an error. Thresholds are tested in exact
decimals as ``|today - yesterday| > limit * yesterday``.

Each row looks back one day within its item's rows, sorted by date, so the fact
is shuffled once. The per-day top-k uses a window with ``row_number() <= k``,
which Spark executes as a group limit applied before the shuffle as well as
after it, so no task ever sorts more than ``k`` rows per day and partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def change_pct(today: Column, yesterday: Column) -> Column:
    """(today - yesterday) / yesterday x 100, rounded half-up to one place."""
    return F.round((today - yesterday) * F.lit(100) / yesterday, 1).cast("decimal(8,1)")


def _moved(today: Column, yesterday: Column, limit: float) -> Column:
    lim = F.lit(str(limit)).cast("decimal(6,4)")
    return (yesterday > 0) & (F.abs(today - yesterday) > lim * yesterday)


def _severity(today: Column, yesterday: Column, error: float) -> Column:
    err = F.lit(str(error)).cast("decimal(6,4)")
    return F.when(F.abs(today - yesterday) > err * yesterday, "error").otherwise("warning")


def _pair_days(facts: DataFrame, keys: list[str], date_col: str, null_safe: set[str],
               day=None) -> DataFrame:
    """Each price on a day with each different price of the same item on the day before.

    Returns keys, ``date``, ``today``, ``yesterday``. ``day`` limits the
    output to one date; both sides are then pruned to the two dates involved.
    """
    prices = facts.select(*keys, F.col(date_col).alias("date"), "price").where(
        F.col("price").isNotNull())
    if day is not None:
        d = F.lit(str(day)).cast("date")
        prices = prices.where((F.col("date") == d) | (F.col("date") == F.date_sub(d, 1)))
    for key in set(keys) - null_safe:
        prices = prices.where(F.col(key).isNotNull())
    day_before = Window.partitionBy(*keys).orderBy(F.unix_date("date")).rangeBetween(-1, -1)
    pairs = prices.withColumn("yesterday", F.collect_set("price").over(day_before))
    if day is not None:
        pairs = pairs.where(F.col("date") == F.lit(str(day)).cast("date"))
    return pairs.select(*keys, "date", F.col("price").alias("today"), F.explode("yesterday").alias("yesterday"))


def _top_k(df: DataFrame, k: int | None, tie_keys: list[str]) -> DataFrame:
    if k is None:
        return df
    ratio = F.abs(F.col("today") - F.col("yesterday")) / F.col("yesterday")
    w = Window.partitionBy("date").orderBy(ratio.desc(), *[F.col(c).asc() for c in tie_keys])
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k).drop("_rank")


def market_anomalies(snapshots: DataFrame, products: DataFrame, day=None,
                     same_location: bool = True, k: int = 20,
                     limit: float = 0.15, error: float = 0.50) -> DataFrame:
    """Grocery listings whose price moved more than ``limit`` since yesterday.

    Pairs are formed per (market, market_sku) and, with ``same_location``,
    per city (NULL city equal to NULL city); without it, a listing's rows in
    different cities pair up too. Over the kept pairs the greatest today and
    the greatest yesterday price are taken independently per listing and day.
    The top ``k`` per day by relative move are returned, ties by market then
    SKU. ``identifier`` is the chain and the first 40 characters of the title.
    """
    keys = ["market", "market_sku"] + (["location"] if same_location else [])
    pairs = _pair_days(snapshots, keys, "snapshot_date", {"location"}, day)
    kept = pairs.where(_moved(F.col("today"), F.col("yesterday"), limit))
    per_item = kept.groupBy("date", "market", "market_sku").agg(
        F.max("today").alias("today"), F.max("yesterday").alias("yesterday"))
    top = _top_k(per_item, k, ["market", "market_sku"])
    names = products.select("market", "market_sku", "market_name") \
        .dropDuplicates(["market", "market_sku"])
    out = top.join(names, ["market", "market_sku"], "left")
    return out.select(
        "date", "market", "market_sku",
        F.concat(F.col("market"), F.lit(" / "),
                 F.coalesce(F.substring("market_name", 1, 40), F.lit(""))).alias("identifier"),
        F.col("yesterday").cast("decimal(10,2)").alias("yesterday"),
        F.col("today").cast("decimal(10,2)").alias("today"),
        change_pct(F.col("today"), F.col("yesterday")).alias("change_pct"),
        _severity(F.col("today"), F.col("yesterday"), error).alias("severity"))


def appliance_anomalies(prices: DataFrame, day=None, k: int = 20,
                        limit: float = 0.10, error: float = 0.30) -> DataFrame:
    """Household SKUs whose price moved more than ``limit`` since the previous
    calendar day; top ``k`` per day, ties by source then SKU. ``identifier``
    is the brand and the first 35 characters of today's model."""
    pairs = _pair_days(prices, ["source", "sku"], "date", set(), day)
    kept = pairs.where(_moved(F.col("today"), F.col("yesterday"), limit))
    per_item = kept.groupBy("date", "source", "sku").agg(
        F.max("today").alias("today"), F.max("yesterday").alias("yesterday"))
    top = _top_k(per_item, k, ["source", "sku"])
    labels = prices.select(F.col("date"), "source", "sku",
                           F.concat_ws(" ", F.col("brand"), F.substring("model", 1, 35))
                           .alias("identifier")) \
        .groupBy("date", "source", "sku").agg(F.min("identifier").alias("identifier"))
    out = top.join(labels, ["date", "source", "sku"], "left")
    return out.select(
        "date", "source", "sku", "identifier",
        F.col("yesterday").cast("decimal(12,2)").alias("yesterday"),
        F.col("today").cast("decimal(12,2)").alias("today"),
        change_pct(F.col("today"), F.col("yesterday")).alias("change_pct"),
        _severity(F.col("today"), F.col("yesterday"), error).alias("severity"))


def fuel_anomalies(prices: DataFrame, day=None, limit: float = 0.05,
                   error: float = 0.20) -> DataFrame:
    """Every pump price that moved more than ``limit`` since the previous day;
    no top-k limit."""
    keys = ["provider", "city", "fuel_type"]
    pairs = _pair_days(prices, keys, "date", set(), day)
    kept = pairs.where(_moved(F.col("today"), F.col("yesterday"), limit))
    per_item = kept.groupBy("date", *keys).agg(
        F.max("today").alias("today"), F.max("yesterday").alias("yesterday"))
    return per_item.select(
        "date", *keys,
        F.concat_ws(" / ", *keys).alias("identifier"),
        F.col("yesterday").cast("decimal(8,3)").alias("yesterday"),
        F.col("today").cast("decimal(8,3)").alias("today"),
        change_pct(F.col("today"), F.col("yesterday")).alias("change_pct"),
        _severity(F.col("today"), F.col("yesterday"), error).alias("severity"))
