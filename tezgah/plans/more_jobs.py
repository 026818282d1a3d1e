"""Name matching across chains, branch lookup, run summaries, dry runs and
the monthly archive with retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tezgah.operators import archive, branches, history, names, offers, runlog
from tezgah.operators import basket as bk
from tezgah.operators import household_pages as hp
from tezgah.operators.health import FUEL_TYPES
from tezgah.plans import fuel_jobs, grocery_jobs, household_jobs
from tezgah.plans.history_reports import RETENTION_DAYS, default_as_of
from tezgah.session import fresh_dir
from tezgah.sources.tables import read_payloads, read_table
from tezgah.sources.warehouse import Warehouse, now_mark


def run_similar_names(spark: SparkSession, root: str) -> DataFrame:
    """Listing pairs of different chains with near-identical titles."""
    return names.similar_names(read_table(spark, root, "market_products"))


def run_best_name_match(spark: SparkSession, root: str) -> DataFrame:
    """Best pool-chain title for each candidate-chain listing."""
    return names.best_name_match(read_table(spark, root, "market_products"))


def run_cross_chain_price_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Daily price gaps between matched listings in the same city."""
    matches = names.best_name_match(read_table(spark, root, "market_products"))
    path = f"{fresh_dir(spark, 'title-matches')}/table"
    matches.write.parquet(path)  # so that their size is known when the prices are looked up
    matches = spark.read.schema(matches.schema).parquet(path)
    return names.cross_chain_price_gaps(matches, read_table(spark, root, "price_snapshots"))


def _depots(spark, root):
    return read_payloads(spark, root, "depot_json"), read_table(spark, root, "chain_aliases")


def run_discover_branches(spark: SparkSession, root: str) -> DataFrame:
    return branches.discover_branches(*_depots(spark, root))


def run_nearest_branches(spark: SparkSession, root: str) -> DataFrame:
    return branches.nearest_branches(*_depots(spark, root))


def run_resolve_depots(spark: SparkSession, root: str) -> DataFrame:
    """Branch ids to query per city and chain."""
    return branches.resolve_depots(*_depots(spark, root), read_table(spark, root, "pinned_branches"))


def attempt_runs(payloads: DataFrame, aliases: DataFrame, basket: DataFrame,
                 sites: DataFrame) -> DataFrame:
    """Run rows of every collection attempt in the payloads (grocery,
    household, fuel), from the same validated rows the loads use."""
    canon = grocery_jobs.canonical_offers(payloads, aliases)
    checked = offers.validate_offers(offers.dedup_offers(canon))
    grocery = runlog.grocery_runs(canon, checked)
    listing = hp.listing_rows(payloads)
    checks = hp.price_checks(payloads, basket)
    tracked = bk.validate_appliances(household_jobs.tracked_rows(listing, checks, basket))
    ent = bk.entries(basket)
    pages = payloads.where(F.col("kind") == "listing_html").select(
        "source", "coicop", "keyword", F.col("run_date").alias("date"), "fetched_at") \
        .join(ent, ["source", "coicop", "keyword"])
    household = runlog.household_runs(pages, tracked.select("entry_pos", "date", "valid"))
    quotes = fuel_jobs.ordered_quotes(payloads, sites)
    fuel = runlog.fuel_runs(fuel_jobs.fuel_pages_by_provider(payloads),
                            quotes.select("provider", "date", F.lit(True).alias("valid")))
    return grocery.unionByName(household).unionByName(fuel)


def _all_inputs(spark, root):
    return (read_payloads(spark, root), read_table(spark, root, "chain_aliases"),
            read_table(spark, root, "basket_slots"), read_table(spark, root, "fuel_sites"))


def run_summarize_runs(spark: SparkSession, root: str) -> DataFrame:
    """One run row per attempt, appended to the run log as a batch."""
    wh = Warehouse(spark, root, fresh_dir(spark, "warehouse"))
    runs = attempt_runs(*_all_inputs(spark, root))
    written = wh.append("scrape_runs", runlog.as_scrape_runs(runs))
    return written.select(F.col("market").alias("run_key"), "run_date", "started_at",
                          "finished_at", "status", "products_scraped", "errors_count")


# Rows shown per run in a dry run; fuel runs show more.
PREVIEW_ROWS = 3
PREVIEW_FUEL_ROWS = 5


def dry_run_preview(payloads: DataFrame, aliases: DataFrame, basket: DataFrame,
                    sites: DataFrame) -> DataFrame:
    """What the three loads would insert into empty facts, per run: the first
    rows as 'sku price' and how many more there are. Writes nothing."""
    keys = ["market", "market_sku", "snapshot_date", "location"]
    order = ["seq", "item_pos", "depot_pos"]
    canon = grocery_jobs.canonical_offers(payloads, aliases)
    valid = offers.validate_offers(offers.dedup_offers(canon)).where("valid")
    g = offers.first_by(valid.select(*keys, *order, "price"), keys, order)
    g = g.select(F.concat(F.lit("m01:"), F.coalesce("location", F.lit("")), F.lit(":"), "market")
                 .alias("run_key"), F.col("snapshot_date").alias("run_date"),
                 F.concat_ws(" ", "market_sku", F.col("price").cast("decimal(10,2)").cast("string"))
                 .alias("text"),
                 F.struct(*order).alias("o"), F.lit(PREVIEW_ROWS).alias("n"))
    listing = hp.listing_rows(payloads)
    checks = hp.price_checks(payloads, basket)
    h = bk.validate_appliances(household_jobs.tracked_rows(listing, checks, basket)).where("valid")
    ent = bk.entries(basket).select("entry_pos", F.concat_ws(
        ":", F.lit("m05"), "source", "coicop", "keyword").alias("run_key"))
    h = offers.first_by(h.select("source", "sku", "date", "entry_pos", "slot", "seq", "item_pos", "price"),
                        ["source", "sku", "date"], ["entry_pos", "slot", "seq", "item_pos"])
    h = h.join(ent, "entry_pos").select(
        "run_key", F.col("date").alias("run_date"),
        F.concat_ws(" ", "sku", F.col("price").cast("decimal(12,2)").cast("string")).alias("text"),
        F.struct("seq", "item_pos", F.lit(0).alias("depot_pos")).alias("o"),
        F.lit(PREVIEW_ROWS).alias("n"))
    q = fuel_jobs.ordered_quotes(payloads, sites)
    q = offers.first_by(q.select("provider", "city", "fuel_type", "date", "seq", "site_order", "price"),
                        ["provider", "city", "fuel_type", "date"], ["seq", "site_order"])
    f = q.select(F.concat(F.lit("m07:"), "provider").alias("run_key"), F.col("date").alias("run_date"),
                 F.concat_ws(" ", F.concat_ws("/", "city", "fuel_type"),
                             F.col("price").cast("decimal(8,3)").cast("string")).alias("text"),
                 F.struct("seq", F.col("site_order").cast("int").alias("item_pos"),
                          F.array_position(F.array(*map(F.lit, FUEL_TYPES)), F.col("fuel_type"))
                          .cast("int").alias("depot_pos")).alias("o"),
                 F.lit(PREVIEW_FUEL_ROWS).alias("n"))
    rows = g.unionByName(h).unionByName(f)
    w = Window.partitionBy("run_key", "run_date").orderBy("o")
    rows = rows.withColumn("r", F.row_number().over(w))
    agg = rows.groupBy("run_key", "run_date").agg(
        F.sort_array(F.collect_list(F.when(F.col("r") <= F.col("n"), F.struct("r", "text"))))
        .alias("shown"),
        F.sum(F.when(F.col("r") > F.col("n"), 1).otherwise(0)).cast("bigint").alias("more"))
    agg = agg.select("run_key", "run_date", F.transform("shown", lambda s: s["text"]).alias("shown"),
                     "more")
    attempts = attempt_runs(payloads, aliases, basket, sites).select("run_key", "run_date") \
        .distinct()
    out = attempts.join(agg, ["run_key", "run_date"], "full_outer")
    return out.select("run_key", "run_date",
                      F.coalesce("shown", F.array().cast("array<string>")).alias("shown"),
                      F.coalesce("more", F.lit(0).cast("bigint")).alias("more"))


def run_dry_run_preview(spark: SparkSession, root: str) -> DataFrame:
    return dry_run_preview(*_all_inputs(spark, root))


def _months(snaps: DataFrame, as_of, days: int) -> list:
    months = history.expired_months(snaps, as_of if as_of is not None else default_as_of(snaps),
                                    days)
    return [r[0] for r in months.orderBy("month_start").collect()]


def run_archive_months(spark: SparkSession, root: str, as_of=None,
                       days: int = RETENTION_DAYS) -> DataFrame:
    """Write or complete the CSV archive of each expired month."""
    snaps = read_table(spark, root, "price_snapshots")
    return archive.archive_months(spark, snaps, read_table(spark, root, "market_products"),
                                  _months(snaps, as_of, days), fresh_dir(spark, "archive"))


def retention_archive_purge(wh: Warehouse, archive_root: str, as_of=None,
                            days: int = RETENTION_DAYS) -> DataFrame:
    """Archive the expired months, then retire them from the snapshot fact.

    Returns the rows removed per archived month; a second run removes none.
    Without expired months nothing is written.
    """
    spark = wh.spark
    before = now_mark()  # rows loaded from now on are left for the next run
    snaps = wh.read("price_snapshots")
    months = _months(snaps, as_of, days)
    removed = []
    if months:
        archive.archive_months(spark, snaps, wh.read("market_products"), months, archive_root)
        per_month = archive.in_months(snaps, months).groupBy(F.trunc("snapshot_date", "month")).count()
        removed = [tuple(r) for r in per_month.collect()]
        wh.retire("price_snapshots", months, before)
    return spark.createDataFrame(removed, "month_start date, rows_removed bigint")


def run_full_price_history(spark: SparkSession, root: str, as_of=None, days: int = RETENTION_DAYS) -> DataFrame:
    """Archive and purge the expired months, then read archives and table as one history."""
    wh = Warehouse(spark, root, fresh_dir(spark, "warehouse"))
    retention_archive_purge(wh, f"{wh.root}/archive", as_of, days)
    return history.full_price_history(archive.read_archive(spark, f"{wh.root}/archive"),
                                      wh.read("price_snapshots"), wh.read("market_products"))


def run_apply_retention(spark: SparkSession, root: str, as_of=None,
                        days: int = RETENTION_DAYS) -> DataFrame:
    """The snapshot fact after its expired months were archived and removed.

    The removed rows per month are stored as ``retention_counts``.
    """
    wh = Warehouse(spark, root, fresh_dir(spark, "warehouse"))
    wh.append("retention_counts", retention_archive_purge(wh, f"{wh.root}/archive", as_of, days))
    return wh.read("price_snapshots")


def run_retention_archive_purge(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root, fresh_dir(spark, "warehouse"))
    return retention_archive_purge(wh, f"{wh.root}/archive")
