"""Household jobs: tracked-basket prices from listing pages and shop price
checks, basket coverage, discovery and healing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tezgah.operators import basket as bk
from tezgah.operators import household_pages as hp
from tezgah.operators import loaders, runlog
from tezgah.operators.health import day_list
from tezgah.session import fresh_dir
from tezgah.sources.tables import read_payloads, read_table
from tezgah.sources.warehouse import Warehouse

HOUSEHOLD_KINDS = ["listing_html", "price_check_json"]

_ROW_COLUMNS = ["source", "sku", "date", "coicop_code", "brand", "model", "category", "price",
                "discounted_price", "fetched_at", "seq", "item_pos", "entry_pos", "slot"]


def _listing(spark, root):
    return hp.listing_rows(read_payloads(spark, root, "listing_html"))


def _basket(spark, root):
    return read_table(spark, root, "basket_slots")


def price_rows(listing: DataFrame, checks: DataFrame) -> DataFrame:
    """All listing rows and shop price checks as household price rows."""
    a = listing.select("source", "sku", "date", F.col("coicop").alias("coicop_code"), "brand",
                       "model", "category", "price", "discounted_price", "fetched_at", "seq",
                       "item_pos", F.lit(None).cast("int").alias("entry_pos"),
                       F.lit(None).cast("int").alias("slot"))
    b = checks.select("source", "sku", "date", F.col("coicop").alias("coicop_code"), "brand",
                      "model", F.lit(None).cast("string").alias("category"), "price",
                      F.lit(None).cast("decimal(18,6)").alias("discounted_price"), "fetched_at",
                      "seq", F.lit(0).alias("item_pos"), "entry_pos", "slot")
    return a.unionByName(b)


def tracked_rows(listing: DataFrame, checks: DataFrame, basket: DataFrame) -> DataFrame:
    """Tracked marketplace rows (per entry and day) and the shop's checks."""
    ent = bk.entries(basket).select("entry_pos", F.col("coicop").alias("coicop_code"))
    t = bk.track_basket(listing, basket).join(ent, "entry_pos").select(
        F.lit(bk.MARKETPLACE).alias("source"), "sku", "date", "coicop_code", "brand", "model",
        "category", "price", "discounted_price", "fetched_at", "seq", "item_pos", "entry_pos",
        "slot")
    c = price_rows(listing.limit(0), checks)
    return t.unionByName(c.select(*_ROW_COLUMNS))


def run_validate_appliances(spark: SparkSession, root: str) -> DataFrame:
    """Listing rows and price checks split by the household price range."""
    rows = price_rows(_listing(spark, root),
                      hp.price_checks(read_payloads(spark, root, "price_check_json"),
                                      _basket(spark, root)))
    return bk.validate_appliances(rows).select("seq", "item_pos", "source", "sku", "price",
                                               "errors", "valid")


def run_relevant_listings(spark: SparkSession, root: str) -> DataFrame:
    """Listing rows relevant to their search keyword."""
    return bk.relevant_listings(_listing(spark, root)).select(
        "seq", "item_pos", "keyword", "sku", "model")


def run_track_basket(spark: SparkSession, root: str) -> DataFrame:
    """Observed row of every tracked marketplace SKU per entry and day."""
    return bk.track_basket(_listing(spark, root), _basket(spark, root)).select(*bk.TRACK_COLUMNS)


def run_basket_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Tracked, found and brands per entry and day of the household fact."""
    prices = read_table(spark, root, "appliance_prices")
    return bk.basket_coverage(_basket(spark, root), prices, day_list(prices, "date"))


def run_discover_basket(spark: SparkSession, root: str) -> DataFrame:
    """Brand-capped best-seller candidates per keyword and day."""
    return bk.discover_basket(_listing(spark, root))


def run_discover_from_sitemap(spark: SparkSession, root: str) -> DataFrame:
    """Sitemap candidates per tracked shop keyword."""
    sitemap = hp.sitemap_products(read_payloads(spark, root, "sitemap_xml"))
    return bk.discover_from_sitemap(sitemap, _basket(spark, root))


def marketplace_candidates(listing: DataFrame) -> DataFrame:
    """Ranked candidates from the marketplace's own best-seller pages."""
    return bk.ranked_candidates(listing.where(F.col("source") == bk.MARKETPLACE))


def basket_discovery_marketplace(payloads: DataFrame, basket: DataFrame) -> DataFrame:
    """A fresh basket per marketplace entry from the search pages of its latest day.

    That day counts even if none of its pages holds a valid price.
    """
    ent = bk.entries(basket).where(F.col("source") == bk.MARKETPLACE).select("coicop", "keyword").distinct()
    pages = payloads.where((F.col("kind") == "listing_html") & (F.col("source") == bk.MARKETPLACE)
                           & F.col("page").isNotNull())
    latest = pages.join(ent, ["coicop", "keyword"]).groupBy("coicop", "keyword").agg(
        F.max("run_date").alias("date"))
    rows = hp.listing_rows(pages).join(latest, ["coicop", "keyword", "date"])
    return bk.discover_basket(rows).select("coicop", "keyword", "rank", "sku", "brand", "model")


def run_basket_discovery_marketplace(spark: SparkSession, root: str) -> DataFrame:
    """The new marketplace basket, written as a new table version."""
    wh = Warehouse(spark, root, fresh_dir(spark, "warehouse"))
    fresh = basket_discovery_marketplace(read_payloads(spark, root, "listing_html"), _basket(spark, root))
    return wh.replace("discovered_basket", fresh)


def heal_on(spark: SparkSession, root: str, basket: DataFrame, day) -> DataFrame:
    listing = _listing(spark, root)
    sitemap = hp.sitemap_products(read_payloads(spark, root, "sitemap_xml"))
    return bk.heal_basket(basket, read_table(spark, root, "appliance_prices"),
                          read_table(spark, root, "scrape_runs"),
                          marketplace_candidates(listing), bk.sitemap_candidates(sitemap, basket),
                          day)


def run_heal_basket(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Basket slots after healing on ``day`` (default: the last priced day)."""
    prices = read_table(spark, root, "appliance_prices")
    if day is None:
        day = prices.agg(F.max("date")).first()[0]
    return heal_on(spark, root, _basket(spark, root), day)


def ingest_household_tracked(wh: Warehouse, payloads: DataFrame, basket: DataFrame, heal: bool = True,
                             sitemaps: DataFrame | None = None) -> DataFrame:
    """Load tracked-basket prices; returns the inserted rows.

    Rejected prices go to ``quarantine_appliances``; one run log row per
    basket entry and day is appended to ``scrape_runs``. The basket, healed on
    the last collected day, becomes the version that the next load tracks
    (unless ``heal`` is false). The shop's sitemap lands seldom: ``sitemaps``
    are payloads of any day to find its replacements in (default: ``payloads``).
    """
    listing = hp.listing_rows(payloads)
    checks = hp.price_checks(payloads, basket)
    checked = bk.validate_appliances(tracked_rows(listing, checks, basket)).checkpoint()
    valid = checked.where("valid").withColumn(
        "order", F.struct("entry_pos", "slot", "seq", "item_pos"))
    wh.write_side("quarantine_appliances", checked.where(~F.col("valid")))
    inserted = wh.append("appliance_prices",
                         loaders.new_appliance_prices(valid, wh.read_days("appliance_prices", valid)))
    ent = bk.entries(basket)
    pages = payloads.where(F.col("kind") == "listing_html").select(
        "source", "coicop", "keyword", F.col("run_date").alias("date"), "fetched_at") \
        .join(ent, ["source", "coicop", "keyword"])
    wh.append("scrape_runs", runlog.as_scrape_runs(runlog.household_runs(
        pages, checked.select("entry_pos", "date", "valid"))))
    last = heal and payloads.where(F.col("kind").isin(HOUSEHOLD_KINDS)).agg(F.max("run_date")).first()[0]
    if last:
        sitemaps = payloads if sitemaps is None else sitemaps
        sitemap = hp.sitemap_products(sitemaps.where(F.col("kind") == "sitemap_xml"))
        healed = bk.heal_basket(basket, wh.read("appliance_prices"), wh.read("scrape_runs"),
                                marketplace_candidates(listing), bk.sitemap_candidates(sitemap, basket), last)
        kept = basket.select("entry_pos", "slot", "source", "coicop", "keyword")
        wh.replace("basket_slots", kept.join(healed.select("entry_pos", "slot", "sku", "brand", "model"),
                                             ["entry_pos", "slot"]))
    return inserted.select("source", "sku", "date", "coicop_code", "brand", "model", "category",
                           "price", "discounted_price")


def run_ingest_household_tracked(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root, fresh_dir(spark, "warehouse"))
    basket = _basket(spark, root)
    out = ingest_household_tracked(wh, read_payloads(spark, root, HOUSEHOLD_KINDS + ["sitemap_xml"]),
                                   basket)
    return out


def run_append_appliance_prices(spark: SparkSession, root: str) -> DataFrame:
    """Household prices inserted where (source, sku, date) is new."""
    wh = Warehouse(spark, root, fresh_dir(spark, "warehouse"))
    rows = price_rows(_listing(spark, root),
                      hp.price_checks(read_payloads(spark, root, "price_check_json"),
                                      _basket(spark, root)))
    valid = bk.validate_appliances(rows).where("valid").withColumn(
        "order", F.struct("seq", "item_pos"))
    inserted = wh.append("appliance_prices",
                         loaders.new_appliance_prices(valid, wh.read("appliance_prices")))
    return inserted.select("source", "sku", "date", "brand", "model", "price", "discounted_price")


def run_basket_evolution(spark: SparkSession, root: str) -> DataFrame:
    """The basket in force after each day's healing, over the whole span."""
    prices = read_table(spark, root, "appliance_prices")
    basket = _basket(spark, root)
    listing = _listing(spark, root)
    sitemap = hp.sitemap_products(read_payloads(spark, root, "sitemap_xml"))
    return bk.basket_evolution(basket, prices, read_table(spark, root, "scrape_runs"),
                               marketplace_candidates(listing), bk.sitemap_candidates(sitemap, basket),
                               day_list(prices, "date"))
