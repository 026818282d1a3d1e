"""Idempotent loads into the stored tables.

Facts are insert-only: a batch row goes in when its key is new, both against
the stored table (an anti-join) and within the batch (first row by load
order). The stored side is first narrowed to the days present in the batch
with a broadcast day list, so a daily load reads one day of a fact that is
partitioned by day rather than the whole history. Loading the same batch a
second time finds every key stored and inserts nothing.

The listing dimension is merged with a full outer join on its key; applying the
same batch twice gives the same table. A load only writes the listings that it
adds or changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tezgah.operators.offers import batch_days, first_by, stored_on_days


def _new_keys(batch: DataFrame, stored: DataFrame, keys: list[str], null_safe: set[str],
              date_col: str) -> DataFrame:
    """Batch rows whose key has no stored row."""
    stored = stored_on_days(stored, date_col, batch_days(batch, date_col))
    s = stored.select(*[F.col(k).alias(f"_s_{k}") for k in keys])
    # Sorted by a hash first, both sides compare numbers instead of texts that begin alike.
    cond = F.xxhash64(*[batch[k] for k in keys]) == F.xxhash64(*[s[f"_s_{k}"] for k in keys])
    for k in keys:
        cond &= batch[k].eqNullSafe(s[f"_s_{k}"]) if k in null_safe else batch[k] == s[f"_s_{k}"]
    return batch.join(s, cond, "left_anti")


def new_snapshots(offers: DataFrame, stored: DataFrame) -> DataFrame:
    """Snapshot rows to insert from valid offers (with ``fetched_at``).

    Key (market, market_sku, snapshot_date, location), NULL location equal
    NULL; the first offer by load order wins a key; prices are stored with
    two places (half-up) and a zero discount is stored as NULL.
    """
    keys = ["market", "market_sku", "snapshot_date", "location"]
    first = first_by(offers.select(*keys, "seq", "item_pos", "depot_pos", "price",
                                   "discounted_price", "is_available", "fetched_at"),
                     keys, ["seq", "item_pos", "depot_pos"])
    fresh = _new_keys(first, stored, keys, {"location"}, "snapshot_date")
    return fresh.select(
        *keys[:3], "location",
        F.col("price").cast("decimal(10,2)").alias("price"),
        F.when(F.col("discounted_price") != 0, F.col("discounted_price"))
        .cast("decimal(10,2)").alias("discounted_price"),
        F.coalesce(F.col("is_available"), F.lit(True)).alias("is_available"),
        F.col("fetched_at").alias("scraped_at"))


SNAPSHOT_COLUMNS = ["market", "market_sku", "snapshot_date", "location", "price",
                    "discounted_price", "is_available", "scraped_at"]


def upsert_listings(offers: DataFrame, products: DataFrame) -> DataFrame:
    """The listing dimension after merging a batch of valid offers.

    New keys are inserted as active with no URL or catalog link; known keys
    take the batch's name, brand and volume (even NULL) and keep the rest.
    """
    keys = ["market", "market_sku"]
    incoming = first_by(offers.select(*keys, "seq", "item_pos", "depot_pos", "market_name",
                                      "brand", "volume"),
                        keys, ["seq", "item_pos", "depot_pos"]).select(
        *keys, F.lit(True).alias("_in"),
        F.col("market_name").alias("_name"), F.col("brand").alias("_brand"),
        F.col("volume").alias("_volume"))
    merged = products.withColumn("_old", F.lit(True)).join(incoming, keys, "full_outer")
    hit = F.col("_in").isNotNull()
    return merged.select(
        *keys,
        F.when(hit, F.col("_name")).otherwise(F.col("market_name")).alias("market_name"),
        F.col("market_url"),
        F.when(hit, F.col("_brand")).otherwise(F.col("brand")).alias("brand"),
        F.when(hit, F.col("_volume")).otherwise(F.col("volume")).alias("volume"),
        F.when(F.col("_old").isNull(), F.lit(True)).otherwise(F.col("is_active")).alias("is_active"),
        F.col("product_id"))


def changed_listings(offers: DataFrame, products: DataFrame) -> DataFrame:
    """Only those rows of :func:`upsert_listings` that a batch of valid offers adds or changes."""
    keys = offers.select("market", "market_sku").distinct()
    known = products.join(keys, ["market", "market_sku"], "left_semi")
    return upsert_listings(offers, known).exceptAll(known.select(*products.columns))


def new_appliance_prices(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Household price rows to insert: first per (source, sku, date) by the
    batch's ``order`` column, and only keys not stored yet."""
    keys = ["source", "sku", "date"]
    first = first_by(rows, keys, ["order"])
    fresh = _new_keys(first, stored, keys, set(), "date")
    disc = F.col("discounted_price")
    return fresh.select(
        "source", "sku", "date", "coicop_code", "brand", "model", "category",
        F.col("price").cast("decimal(12,2)").alias("price"),
        F.when((disc != 0) & (disc < F.col("price")), disc).cast("decimal(12,2)")
        .alias("discounted_price"),
        F.col("fetched_at").alias("scraped_at"))


def new_fuel_prices(quotes: DataFrame, stored: DataFrame) -> DataFrame:
    """Pump prices to insert: first quote per (provider, city, fuel_type, date)
    by payload seq then district order, and only keys not stored yet."""
    keys = ["provider", "city", "fuel_type", "date"]
    first = first_by(quotes.select(*keys, "seq", "site_order", "district", "price"),
                     keys, ["seq", "site_order"])
    fresh = _new_keys(first, stored, keys, set(), "date")
    return fresh.select("provider", "city", "district", "fuel_type",
                        F.col("price").cast("decimal(8,3)").alias("price"), "date")
