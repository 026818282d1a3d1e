"""Grocery offers read from landed search responses, product documents and
product pages.

Every reader is a projection of the ``payloads`` table: ``from_json`` with a
fixed schema (no inference), ``posexplode`` for nested lists and regular
expressions for HTML. Nothing leaves the JVM and nothing shuffles, so the
extraction runs in the scan's own tasks and scales with the number of
payload files. Prices are read as JSON text and then cast, so a number, a
dot-decimal string and garbage all pass through one path: garbage becomes
NULL rather than failing the batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tezgah.functions.text import is_blank, lira_amount, strip, to_money
from tezgah.schemas import MONEY

# Search response: numbers are read as their JSON text.
SEARCH_SCHEMA = (
    "numberOfFound string, content array<struct<id string, title string, brand string, "
    "refinedVolumeOrWeight string, productDepotInfoList array<struct<depotId string, "
    "depotName string, price string, marketAdi string, discount string, "
    "discountRatio string>>>>")

# Single-product document.
DOCUMENT_SCHEMA = (
    "data struct<name string, inStock string, price struct<value string, "
    "normalPrice string, campaignPrice string, discountedPrice string>>")


def _null_if_empty(c: Column) -> Column:
    return F.when(c != "", c)


def search_depot_rows(payloads: DataFrame) -> DataFrame:
    """Every (item, depot price) of the search responses, before any price rule.

    ``price`` is the parsed depot price (NULL when unreadable, possibly <= 0)
    and ``discounted_price`` applies the discount ratio whenever the depot is
    flagged as discounted and the ratio is a number, including a ratio of 0.
    Extra columns ``ratio``, ``module``, ``keyword`` and ``fetched_at`` are
    carried for the loaders.
    """
    parsed = payloads.where(F.col("kind") == "search_json").select(
        "seq", "module", "location", "keyword", "fetched_at",
        F.col("run_date").alias("snapshot_date"),
        F.from_json("body", SEARCH_SCHEMA)["content"].alias("content"))
    items = parsed.select("*", F.posexplode("content").alias("item_pos", "item")).drop("content")
    depots = items.select(
        "*", F.posexplode("item.productDepotInfoList").alias("depot_pos", "depot"))
    price = to_money(F.col("depot.price"))
    ratio = to_money(F.col("depot.discountRatio"))
    flagged = F.lower(strip(F.col("depot.discount"))) == "true"
    off = F.lit(1) - ratio / F.lit(100)
    discounted = F.when(flagged & ratio.isNotNull(), F.bround(price * off, 2).cast(MONEY))
    sku = F.col("item.id")
    return depots.select(
        "seq", "item_pos", "depot_pos",
        F.col("depot.marketAdi").alias("market"),
        sku.alias("market_sku"),
        F.when(is_blank(F.col("item.title")), sku).otherwise(F.col("item.title")).alias("market_name"),
        _null_if_empty(F.col("item.brand")).alias("brand"),
        _null_if_empty(F.col("item.refinedVolumeOrWeight")).alias("volume"),
        price.alias("price"),
        discounted.alias("discounted_price"),
        F.lit(True).alias("is_available"),
        "snapshot_date", "location",
        ratio.alias("ratio"), "module", "keyword", "fetched_at")


SEARCH_OFFER_COLUMNS = ["seq", "item_pos", "depot_pos", "market", "market_sku", "market_name",
                        "brand", "volume", "price", "discounted_price", "is_available",
                        "snapshot_date", "location"]


def search_offers(payloads: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One offer per search item and depot price with a positive price.

    A discount ratio of 0 means no discount. ``extra`` names carried columns
    of :func:`search_depot_rows` to keep (for example ``fetched_at``).
    """
    rows = search_depot_rows(payloads).where(F.col("price") > 0)
    rows = rows.withColumn(
        "discounted_price", F.when(F.col("ratio") != 0, F.col("discounted_price")))
    return rows.select(*SEARCH_OFFER_COLUMNS, *extra)


def offer_contract_check(payloads: DataFrame) -> DataFrame:
    """The record rules of an offer, checked on every depot row.

    Failures in order: market_missing, sku_missing, price_not_positive,
    discount_not_below_price. An unreadable ratio is no discount, not an error.
    """
    rows = search_depot_rows(payloads)
    p, d = F.col("price"), F.col("discounted_price")
    checks = [
        F.when(is_blank(F.col("market")), F.lit("market_missing")),
        F.when(is_blank(F.col("market_sku")), F.lit("sku_missing")),
        F.when(p.isNull() | (p <= 0), F.lit("price_not_positive")),
        F.when(d.isNotNull() & p.isNotNull() & (d >= p), F.lit("discount_not_below_price")),
    ]
    errors = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return rows.select("seq", "item_pos", "depot_pos", errors.alias("errors")).withColumn(
        "valid", F.size("errors") == 0)


def _nonzero_money(c: Column) -> Column:
    v = to_money(c)
    return F.when(v != 0, v)


def product_documents(payloads: DataFrame) -> DataFrame:
    """One offer per single-product JSON document with a positive price.

    Price is ``value``, else ``normalPrice``; the discount is
    ``campaignPrice``, else ``discountedPrice``; 0 or NULL falls through.
    """
    doc = payloads.where(F.col("kind") == "product_json").select(
        "seq", "source", "sku", "run_date", "fetched_at",
        F.from_json("body", DOCUMENT_SCHEMA)["data"].alias("d"))
    price = F.coalesce(_nonzero_money(F.col("d.price.value")),
                       _nonzero_money(F.col("d.price.normalPrice")))
    discounted = F.coalesce(_nonzero_money(F.col("d.price.campaignPrice")),
                            _nonzero_money(F.col("d.price.discountedPrice")))
    in_stock = F.lower(strip(F.col("d.inStock")))
    return doc.where(F.col("d").isNotNull()).select(
        "seq",
        F.col("source").alias("market"),
        F.col("sku").alias("market_sku"),
        F.coalesce(F.col("d.name"), F.lit("")).alias("market_name"),
        price.alias("price"),
        discounted.alias("discounted_price"),
        F.when(in_stock == "false", False).otherwise(True).alias("is_available"),
        F.col("run_date").alias("snapshot_date"),
    ).where(F.col("price") > 0)


def _class_text(html: Column, name: str) -> Column:
    """Text of the first element whose class attribute contains ``name``, with
    that of the tags inside it (NULL when there is none)."""
    opening = r"""<([a-zA-Z][a-zA-Z0-9]*)\b[^>]*\bclass\s*=\s*["'][^"']*""" + name + r"""[^"']*["'][^>]*>"""
    # Text, an inner element of the same tag, or any tag but the closing one.
    inner = r"((?:[^<]+|<\1\b[^>]*>[^<]*</\1\s*>|<(?!/\1\b)[^>]*>)*+)"
    found = F.regexp_replace(F.regexp_extract(html, opening + inner, 2), "<[^>]*>", "")
    return F.when(html.rlike(opening), found)


def _first_h1_title(html: Column) -> Column:
    pattern = r"""<h1\b[^>]*\bclass\s*=\s*["'][^"']*title[^"']*["'][^>]*>(.*?)</h1>"""
    inner = F.regexp_replace(F.regexp_extract(html, "(?s)" + pattern, 1), "<[^>]*>", "")
    return F.when(html.rlike("(?s)" + pattern), strip(inner))


def _page_title(html: Column) -> Column:
    inner = F.regexp_extract(html, r"(?is)<title[^>]*>(.*?)</title>", 1)
    return strip(inner)


def product_pages(payloads: DataFrame) -> DataFrame:
    """One offer per single-product HTML page, by the chain's page layout.

    With an old (list) price shown, that is the price and the shown price is
    the discount; otherwise the shown price is the price.
    """
    pages = payloads.where(F.col("kind") == "product_html")
    html = F.col("body")
    taze = F.col("source") == "tazecik"
    shown_text = F.when(taze, _class_text(html, "selling-price")).otherwise(
        F.coalesce(_class_text(html, "selling-price"), _class_text(html, "currentPrice")))
    old_text = F.when(taze, F.coalesce(_class_text(html, "old-price"), _class_text(html, "list-price"))
                      ).otherwise(F.coalesce(_class_text(html, "old-price"), _class_text(html, "listPrice")))
    name = F.when(taze, F.coalesce(_first_h1_title(html), F.col("sku"))).otherwise(_page_title(html))
    shown = lira_amount(shown_text)
    old = lira_amount(old_text)
    out = pages.select(
        "seq",
        F.col("source").alias("market"),
        F.col("sku").alias("market_sku"),
        name.alias("market_name"),
        F.when(old.isNotNull(), old).otherwise(shown).alias("price"),
        F.when(old.isNotNull(), shown).alias("discounted_price"),
        F.col("run_date").alias("snapshot_date"),
        shown.alias("_shown"),
    )
    return out.where(F.col("_shown").isNotNull()).drop("_shown")

