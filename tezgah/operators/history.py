"""Range scans, exports, retention and data-quality views of the snapshot fact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tezgah.functions.groups import group_rows

SNAPSHOT_KEY = ["market", "market_sku", "snapshot_date", "location"]


def _date(value) -> Column:
    return value if isinstance(value, Column) else F.lit(str(value)).cast("date")


def listings(products: DataFrame) -> DataFrame:
    """The listing dimension with one row per (market, market_sku)."""
    return products.dropDuplicates(["market", "market_sku"])


def snapshot_id(*cols) -> Column:
    """Stable 64-bit id of a snapshot key, for exports."""
    return F.xxhash64(*cols)


def joined_history(snapshots: DataFrame, products: DataFrame) -> DataFrame:
    """Snapshot rows with their listing's title, brand and volume, in any order.

    Rows whose listing is unknown are left out; repeated rows are kept.
    """
    p = listings(products).select("market", "market_sku", "market_name", "brand", "volume")
    return snapshots.join(p, ["market", "market_sku"], "inner").select(
        snapshot_id("market", "market_sku", "snapshot_date", "location").alias("id"),
        "snapshot_date", "price", "discounted_price", "is_available", "location", "scraped_at",
        "market", "market_sku", "market_name", "brand", "volume")


def price_history(snapshots: DataFrame, products: DataFrame, start=None, end=None) -> DataFrame:
    """The :func:`joined_history` of [start, end), ordered by date, chain, SKU
    and city, so that tasks share a large chain's day."""
    s = snapshots
    if start is not None:
        s = s.where(F.col("snapshot_date") >= _date(start))
    if end is not None:
        s = s.where(F.col("snapshot_date") < _date(end))
    return joined_history(s, products).orderBy("snapshot_date", "market", "market_sku", "location")


def prices_on(snapshots: DataFrame, market: str, day) -> DataFrame:
    """Price per SKU of one chain on exactly ``day``: the price at the greatest
    city (NULL lowest), the greatest among repeated rows there."""
    s = snapshots.where((F.col("market") == market) & (F.col("snapshot_date") == _date(day)))
    order = F.struct(F.col("location").isNotNull(), F.col("location"), F.col("price"))
    return s.groupBy("market_sku").agg(F.max_by("price", order).alias("price"))


def expired_months(snapshots: DataFrame, as_of, days: int = 60) -> DataFrame:
    """Calendar months holding any snapshot older than ``as_of - days``, with
    their first day and the first day of the next month."""
    cutoff = F.date_sub(_date(as_of), days)
    months = snapshots.where(F.col("snapshot_date") < cutoff).select(
        F.trunc("snapshot_date", "month").alias("month_start")).distinct()
    return months.select("month_start", F.add_months("month_start", 1).alias("month_end"))


def retained(snapshots: DataFrame, months: DataFrame) -> DataFrame:
    """Snapshot rows outside the given months (all columns, repeats kept)."""
    m = F.broadcast(months.select("month_start"))
    return snapshots.join(m, F.trunc(snapshots["snapshot_date"], "month") == m["month_start"],
                          "left_anti")


def removed_per_month(snapshots: DataFrame, months: DataFrame) -> DataFrame:
    """Rows of each given month that retention removes."""
    per = snapshots.groupBy(F.trunc("snapshot_date", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("rows_removed"))
    return months.select("month_start").join(per, "month_start", "left").select(
        "month_start", F.coalesce("rows_removed", F.lit(0)).cast("bigint").alias("rows_removed"))


def listing_gaps(snapshots: DataFrame) -> DataFrame:
    """Runs of consecutive days without an observation, strictly between a
    listing's first and last observed day in a city."""
    days = snapshots.select("market", "market_sku", "location", "snapshot_date")  # repeated days leave no gap
    w = Window.partitionBy("market", "market_sku", "location").orderBy("snapshot_date")
    prev = days.withColumn("prev", F.lag("snapshot_date").over(w))
    gaps = prev.where(F.datediff("snapshot_date", "prev") > 1)
    return gaps.select("market", "market_sku", "location",
                       F.date_add("prev", 1).alias("gap_start"),
                       F.date_sub("snapshot_date", 1).alias("gap_end"),
                       (F.datediff("snapshot_date", "prev") - 1).cast("int").alias("days"))


def snapshot_orphans(snapshots: DataFrame, products: DataFrame) -> DataFrame:
    """Listings present in the snapshot fact but absent from the dimension,
    compared exactly, with their row count and date range."""
    per = snapshots.groupBy("market", "market_sku").agg(
        F.count(F.lit(1)).alias("rows"), F.min("snapshot_date").alias("first_date"),
        F.max("snapshot_date").alias("last_date"))
    keys = products.select("market", "market_sku").distinct()
    return per.join(keys, ["market", "market_sku"], "left_anti")


def written_first() -> Column:
    """The order in which snapshots of one key are preferred; the least counts."""
    return F.struct(F.col("scraped_at"), F.col("price"), F.col("discounted_price").isNull(),
                    F.col("discounted_price"), ~F.col("is_available"))


def dedupe_snapshots(snapshots: DataFrame) -> DataFrame:
    """One row per (market, market_sku, snapshot_date, location), NULL city a
    key of its own: the earliest written row; ties by smallest price, then a
    present and smaller discount, then available first."""
    cols = snapshots.columns
    rest = [c for c in cols if c not in SNAPSHOT_KEY]
    best = group_rows(snapshots, *SNAPSHOT_KEY).agg(F.min_by(F.struct(*rest), written_first()).alias("r"))
    return best.select(*SNAPSHOT_KEY, "r.*").select(*cols)


HISTORY_COLUMNS = ["market", "market_sku", "snapshot_date", "location", "market_name", "brand", "volume", "price",
                   "discounted_price", "is_available", "scraped_at"]


def full_price_history(archived: DataFrame | None, live: DataFrame, products: DataFrame) -> DataFrame:
    """One row per snapshot key over archived and live months.

    A key that both hold, or one of them twice, is resolved as by
    :func:`dedupe_snapshots`. Archived rows keep the title they were archived with.
    """
    rows = joined_history(live, products).select(*HISTORY_COLUMNS)
    if archived is not None:
        rows = rows.union(archived.select(*HISTORY_COLUMNS))
    return dedupe_snapshots(rows)


def late_payloads(payloads: DataFrame) -> DataFrame:
    """Payloads fetched after their collection day, per source, kind and day."""
    delay = F.datediff(F.to_date("fetched_at"), F.col("run_date"))
    return payloads.groupBy("source", "kind", "run_date").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(delay > 0).alias("late"),
        F.coalesce(F.max(F.when(delay > 0, delay)), F.lit(0)).cast("int").alias("max_delay_days"))


PAYLOAD_CONTENT = ["source", "kind", "run_date", "module", "location", "keyword", "coicop",
                   "sku", "page"]


def repeated_payloads(payloads: DataFrame) -> DataFrame:
    """Groups of payloads with identical content (NULL equal NULL, body
    byte-exact): the earliest seq, the group size and the later seqs.

    Bodies are grouped by their SHA-256 digest and length, so the shuffle
    carries 32-byte keys instead of whole documents."""
    body_key = F.struct(F.sha2(F.col("body"), 256).alias("h"), F.length("body").alias("n"))
    groups = payloads.groupBy(*PAYLOAD_CONTENT, body_key.alias("b")).agg(
        F.count(F.lit(1)).alias("copies"), F.sort_array(F.collect_list("seq")).alias("seqs"))
    rep = groups.where(F.col("copies") > 1)
    return rep.select(F.col("seqs")[0].alias("first_seq"), F.col("copies").cast("bigint"),
                      F.slice("seqs", 2, F.col("copies").cast("int") - 1).alias("later_seqs"))
