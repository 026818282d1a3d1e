"""Grocery offer preparation: canonical chain names, one offer per listing,
city and day, validation with every failure reason, and price-jump checks
against the stored history.

All steps are declarative. The per-key "first offer" is a ``min_by``
aggregate, which Spark runs as a partial aggregate on each map task before
the shuffle, so a chain or city holding a third of the offers still sends
only one row per key and task across the network. The alias table is fixed
configuration and small; it is joined without a hint, so the planner's own
size check decides whether to broadcast it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tezgah.functions.groups import group_rows
from tezgah.functions.text import chain_key
from tezgah.schemas import MONEY

MAX_GROCERY_PRICE = 10000
PRICE_JUMP_LIMIT = 0.5

_ORDER = ["seq", "item_pos", "depot_pos"]


def canonical_chain(df: DataFrame, aliases: DataFrame, raw: str = "market",
                    out: str = "market") -> DataFrame:
    """Replace ``raw`` by the canonical chain name in column ``out``.

    The lookup key is the raw name Turkish-lower-cased and trimmed; an alias
    maps it to its chain, unknown names pass through as the key itself.
    """
    a = aliases.select(F.col("alias").alias("_key"), F.col("market").alias("_canonical"))
    keyed = df.withColumn("_key", chain_key(F.col(raw)))
    joined = keyed.join(a, "_key", "left")
    return joined.withColumn(out, F.coalesce("_canonical", "_key")).drop("_key", "_canonical")


def canonicalize_chains(offers: DataFrame, aliases: DataFrame) -> DataFrame:
    """Raw and canonical chain name of each offer."""
    df = offers.withColumn("raw_market", F.col("market"))
    return canonical_chain(df, aliases).select(*_ORDER, "raw_market", "market")


def first_by(df: DataFrame, keys: list[str], order: list[str], more: dict[str, Column] | None = None) -> DataFrame:
    """The first row of each ``keys`` group by ``order`` (NULL keys group
    together), as a partial-aggregating ``min_by``. ``more`` names further
    aggregates over the whole group."""
    more = more or {}
    rest = [c for c in df.columns if c not in keys]
    first = F.min_by(F.struct(*rest), F.struct(*order))
    return group_rows(df, *keys).agg(first.alias("_f"), *[c.alias(n) for n, c in more.items()]).select(*keys, "_f.*", *more)


def dedup_offers(offers: DataFrame, more: dict[str, Column] | None = None) -> DataFrame:
    """The first offer per (module, location, day, chain, sku) by load order."""
    return first_by(offers, ["module", "location", "snapshot_date", "market", "market_sku"], _ORDER, more)


DEDUP_COLUMNS = ["market", "market_sku", "location", "snapshot_date", "seq", "item_pos",
                 "depot_pos", "market_name", "price", "discounted_price"]


def _errors(*checks: Column) -> Column:
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def validate_offers(offers: DataFrame, max_price=MAX_GROCERY_PRICE) -> DataFrame:
    """Add ``errors`` (every failed rule, in order) and ``valid``.

    Comparisons are exact decimals; a NULL discount breaks no rule.
    """
    p, d = F.col("price"), F.col("discounted_price")
    top = F.lit(str(max_price)).cast(MONEY)
    errors = _errors(
        F.when(p <= 0, F.lit("price_not_positive")),
        F.when(p > top, F.lit("price_above_max")),
        F.when(d <= 0, F.lit("discount_not_positive")),
        F.when(d >= p, F.lit("discount_not_below_price")))
    return offers.withColumn("errors", errors).withColumn("valid", F.size("errors") == 0)


VALIDATED_COLUMNS = ["market", "market_sku", "location", "snapshot_date", "price",
                     "discounted_price", "errors", "valid"]


def batch_days(df: DataFrame, date_col: str, shift: int = 0) -> DataFrame:
    """Distinct days of a batch (shifted by ``shift``): one row per calendar
    day, so its size is bounded by the span of the batch, not its rows."""
    return df.select(F.date_add(F.col(date_col), shift).alias("_day")).distinct()


def stored_on_days(stored: DataFrame, date_col: str, days: DataFrame) -> DataFrame:
    """Stored rows on the given days only. The day list is broadcast (one row
    per day), so the stored fact is filtered in its scan tasks and, when it is
    partitioned by day, pruned before it is read."""
    return stored.join(F.broadcast(days), stored[date_col] == days["_day"], "left_semi")


def previous_prices(offers: DataFrame, stored: DataFrame) -> DataFrame:
    """Attach ``previous_price``: the greatest stored price of the same listing
    and city (NULL city equal NULL) on the day before."""
    prev = stored_on_days(stored, "snapshot_date", batch_days(offers, "snapshot_date", -1))
    prev = prev.groupBy("market", "market_sku", "location", "snapshot_date").agg(
        F.max("price").alias("previous_price")).select(
        F.col("market").alias("_m"), F.col("market_sku").alias("_s"),
        F.col("location").alias("_l"), F.date_add("snapshot_date", 1).alias("_d"),
        "previous_price")
    cond = ((offers["market"] == prev["_m"]) & (offers["market_sku"] == prev["_s"])
            & offers["location"].eqNullSafe(prev["_l"]) & (offers["snapshot_date"] == prev["_d"]))
    return offers.join(prev, cond, "left").drop("_m", "_s", "_l", "_d")


def reject_price_jumps(offers: DataFrame, stored: DataFrame, limit=PRICE_JUMP_LIMIT) -> DataFrame:
    """Flag offers that moved more than ``limit`` from yesterday's stored price."""
    df = previous_prices(offers, stored)
    lim = F.lit(str(limit)).cast("decimal(6,4)")
    prev = F.col("previous_price")
    moved = (prev > 0) & (F.abs(F.col("price") - prev) > lim * prev)
    return df.withColumn("rejected", F.coalesce(moved, F.lit(False)))


PRICE_JUMP_COLUMNS = ["market", "market_sku", "location", "snapshot_date", "price",
                      "previous_price", "rejected"]
