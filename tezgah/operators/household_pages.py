"""Household-goods prices read from marketplace listing pages, the furniture
shop's sitemap and its direct price checks.

Like the grocery readers these are projections of ``payloads``: the embedded
page state is parsed with ``from_json`` as a whole object, so brackets inside
product names cannot cut the product list short, and sitemap URLs are taken
with ``regexp_extract_all`` and ``posexplode``. The only join is the price
checks' lookup of their basket slot, which is pre-aggregated to one row per
(keyword, sku) so it can never multiply payload rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tezgah.functions.text import blank_to_null, strip, to_money
from tezgah.schemas import MONEY

# The page state object: only the product list is read.
LISTING_SCHEMA = (
    "products array<struct<id string, contentId string, name string, brand string, "
    "price struct<current string, discountedPrice string>, category struct<name string>>>")

# A script's text must be at least this long to hold the page state.
MIN_STATE_SCRIPT = 1000

PRICE_CHECK_SCHEMA = "d struct<StatusCode string, Data string>"

# Product URLs of the shop: /urun/{slug}-{digits}, optional trailing slash.
PRODUCT_URL = r"/urun/(.+?)-(\d+)/?$"
MODEL_CHARS = 100


def _state_script(body: Column) -> Column:
    """Text of the first script element long enough and holding the product
    list and the numerised-price flag."""
    scripts = F.regexp_extract_all(body, F.lit(r"(?is)<script[^>]*>(.*?)</script>"), F.lit(1))
    chosen = F.filter(scripts, lambda s: (F.length(s) >= MIN_STATE_SCRIPT)
                      & s.contains("sellingPriceNumerized") & s.contains('"products"'))
    return F.get(chosen, 0)


def _state_object(script: Column) -> Column:
    """The JSON object of a script such as ``window.__STATE__={...};``."""
    start = F.instr(script, "{")
    end = F.length(script) - F.instr(F.reverse(script), "}") + 1
    return F.when(start > 0, F.substring(script, start, end - start + 1))


def listing_rows(payloads: DataFrame) -> DataFrame:
    """Valid household price rows of the listing pages, in page order.

    A row needs a non-blank SKU (``id``, else ``contentId``), name and brand
    and a current price above zero; the discount is kept only when it is
    above zero and below the price.
    """
    pages = payloads.where(F.col("kind") == "listing_html").select(
        "seq", "source", "coicop", "keyword", "page", "run_date", "fetched_at", "location",
        F.col("sku").alias("query_sku"),
        F.from_json(_state_object(_state_script(F.col("body"))), LISTING_SCHEMA)["products"]
        .alias("products"))
    items = pages.select("*", F.posexplode("products").alias("item_pos", "p")).drop("products")
    sku = strip(F.coalesce(F.when(F.col("p.id") != "", F.col("p.id")), F.col("p.contentId")))
    brand = strip(F.col("p.brand"))
    price = to_money(F.col("p.price.current"))
    disc = to_money(F.col("p.price.discountedPrice"))
    out = items.select(
        "seq", "item_pos", "source", "coicop", "keyword", "page",
        sku.alias("sku"), brand.alias("brand"), F.col("p.name").alias("model"),
        blank_to_null(strip(F.col("p.category.name"))).alias("category"),
        price.alias("price"),
        F.when((disc > 0) & (disc < price), disc).alias("discounted_price"),
        F.col("run_date").alias("date"), "fetched_at", "location", "query_sku")
    return out.where((F.coalesce(F.col("sku"), F.lit("")) != "")
                     & (F.coalesce(strip(F.col("model")), F.lit("")) != "")
                     & (F.coalesce(F.col("brand"), F.lit("")) != "")
                     & (F.col("price") > 0))


LISTING_COLUMNS = ["seq", "item_pos", "source", "coicop", "keyword", "page", "sku", "brand",
                   "model", "category", "price", "discounted_price", "date"]


def sitemap_products(payloads: DataFrame) -> DataFrame:
    """Product URLs of the shop sitemap with their SKU and model text."""
    maps = payloads.where(F.col("kind") == "sitemap_xml").select(
        "seq", "source", "run_date",
        F.regexp_extract_all("body", F.lit(r"(?s)<loc>(.*?)</loc>"), F.lit(1)).alias("locs"))
    urls = maps.select("seq", "source", "run_date",
                       F.posexplode("locs").alias("url_pos", "url"))
    slug = F.regexp_extract("url", PRODUCT_URL, 1)
    model = F.substring(strip(F.regexp_replace(slug, "-", " ")), 1, MODEL_CHARS)
    return urls.where(F.col("url").rlike(PRODUCT_URL)).select(
        "seq", "url_pos", "url",
        F.regexp_extract("url", PRODUCT_URL, 2).alias("sku"),
        model.alias("model"),
        F.col("source").alias("brand"),
        "run_date")


SITEMAP_COLUMNS = ["seq", "url_pos", "url", "sku", "model", "brand"]


def tracked_slot_details(basket: DataFrame, source: str) -> DataFrame:
    """Per (keyword, sku) tracked at ``source``, the brand, model and coicop of
    its last slot by (entry_pos, slot). NULL source means the marketplace."""
    slots = basket.where(F.coalesce(F.col("source"), F.lit("carsim")) == source)
    last = F.max_by(F.struct("brand", "model", "coicop", "entry_pos", "slot"),
                    F.struct("entry_pos", "slot"))
    return slots.groupBy("keyword", "sku").agg(last.alias("s")).select(
        "keyword", "sku", F.col("s.brand").alias("brand"), F.col("s.model").alias("model"),
        F.col("s.coicop").alias("coicop"), F.col("s.entry_pos").alias("entry_pos"),
        F.col("s.slot").alias("slot"))


def price_checks(payloads: DataFrame, basket: DataFrame) -> DataFrame:
    """The shop's direct price checks of tracked SKUs.

    A check counts when its status is 200 and its comma-decimal price is
    above zero; a price written with a dot is not read.
    """
    checks = payloads.where(F.col("kind") == "price_check_json").select(
        "seq", "source", "sku", "keyword", "run_date", "fetched_at",
        F.from_json("body", PRICE_CHECK_SCHEMA)["d"].alias("d"))
    data = strip(F.col("d.Data"))
    price = F.when(~data.contains("."), F.replace(data, F.lit(","), F.lit(".")).try_cast(MONEY))
    checks = checks.where((strip(F.col("d.StatusCode")) == "200")).withColumn("price", price) \
        .where(F.col("price") > 0)
    slots = tracked_slot_details(basket, "evdekor")
    joined = checks.join(slots, ["keyword", "sku"], "inner")
    return joined.select("seq", "source", "sku", "coicop", "keyword", "brand", "model",
                         "price", F.col("run_date").alias("date"), "fetched_at",
                         "entry_pos", "slot")


PRICE_CHECK_COLUMNS = ["seq", "source", "sku", "coicop", "keyword", "brand", "model", "price",
                       "date"]
