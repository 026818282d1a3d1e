"""The tracked household basket: finding its SKUs on listing pages, coverage,
validation, discovery of candidates and healing of missing slots.

A basket entry is one (coicop, keyword) search at one source with its
tracked SKUs in slots. Every per-entry choice ("first row of a SKU",
"first three of a brand", "first thirty") is a window over a bounded group
(one entry's pages of one day) or a partial-aggregating ``min_by``, never a
collect of a whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tezgah.functions.text import slugify, turkish_lower
from tezgah.operators.offers import first_by
from tezgah.operators.textjoin import contains_join
from tezgah.schemas import MONEY

MARKETPLACE = "carsim"
SHOP = "evdekor"
MAX_APPLIANCE_PRICE = 100000
SEARCH_PAGES = 5          # tracked SKUs are looked up on search pages 0-4
DISCOVERY_PAGES = 3       # best-seller pages 0-2 feed discovery
PER_BRAND = 3
TOP_N = 30
SITEMAP_TOP_N = 15

# Letters dropped from the end of a keyword token to get its stem.
STEM_SUFFIX_LETTERS = "ıiuüsşnNğ"
# Final consonants softened when a suffix follows: k→ğ, t→d, p→b, ç→c.
SOFTEN_FROM = "ktpç"
SOFTEN_TO = "ğdbc"


def entry_source(c: Column) -> Column:
    """The source of a basket slot; NULL means the marketplace."""
    return F.coalesce(c, F.lit(MARKETPLACE))


def entries(basket: DataFrame) -> DataFrame:
    """One row per basket entry: entry_pos, source, coicop, keyword."""
    slots = basket.select("entry_pos", entry_source(F.col("source")).alias("source"),
                          "coicop", "keyword", "slot")
    first = F.min_by(F.struct("source", "coicop", "keyword"), F.col("slot"))
    return slots.groupBy("entry_pos").agg(first.alias("e")).select("entry_pos", "e.*")


def _stem(token: Column) -> Column:
    cut = F.regexp_replace(token, f"[{STEM_SUFFIX_LETTERS}]+$", "")
    return F.when(F.length(cut) < 3, token).otherwise(cut)


def _soften(stem: Column) -> Column:
    n = F.length(stem)
    head = F.substring(stem, F.lit(1), n - 1)
    return F.concat(head, F.translate(F.substring(stem, n, 1), SOFTEN_FROM, SOFTEN_TO))


def is_relevant(model: Column, keyword: Column) -> Column:
    """Whether the model text mentions a word of the keyword (by stem, also
    with its final consonant softened); keywords without a word longer than
    two letters accept everything."""
    m = turkish_lower(model)
    tokens = F.filter(F.split(turkish_lower(keyword), r"\s+"), lambda t: F.length(t) > 2)
    stems = F.transform(tokens, _stem)
    hit = F.exists(stems, lambda s: m.contains(s) | m.contains(_soften(s)))
    return (F.size(tokens) == 0) | hit


def relevant_listings(rows: DataFrame) -> DataFrame:
    """Listing rows whose model is relevant to their search keyword."""
    return rows.where(is_relevant(F.col("model"), F.col("keyword")))


def track_basket(listing: DataFrame, basket: DataFrame) -> DataFrame:
    """Observed listing row of every tracked marketplace SKU per entry and day.

    A SKU takes its first row by (seq, item_pos) on the entry's search pages
    0-4; a SKU not seen there takes the first row of a direct search for it.
    """
    slots = basket.where(entry_source(F.col("source")) == MARKETPLACE).select(
        "entry_pos", "slot", "coicop", "keyword", "sku")
    rows = listing.where(F.col("source") == MARKETPLACE)
    cols = ["seq", "item_pos", "brand", "model", "category", "price", "discounted_price",
            "fetched_at"]
    search = rows.where(F.col("page").between(0, SEARCH_PAGES - 1)).join(
        slots, ["coicop", "keyword", "sku"]).select("entry_pos", "slot", "date", "sku", *cols)
    direct = rows.where(F.col("page").isNull() & (F.col("query_sku") == F.col("sku"))).join(
        slots, ["coicop", "keyword", "sku"]).select("entry_pos", "slot", "date", "sku", *cols)
    keys = ["entry_pos", "date", "sku"]
    found = first_by(search, keys, ["seq", "item_pos"])
    missing = first_by(direct, keys, ["seq", "item_pos"]).join(found.select(*keys), keys,
                                                               "left_anti")
    return found.withColumn("via_direct", F.lit(False)).unionByName(
        missing.withColumn("via_direct", F.lit(True)))


TRACK_COLUMNS = ["entry_pos", "date", "sku", "brand", "model", "price", "discounted_price",
                 "via_direct"]


def validate_appliances(rows: DataFrame, max_price=MAX_APPLIANCE_PRICE) -> DataFrame:
    """Add ``errors`` (price_not_positive, price_above_max) and ``valid``."""
    p = F.col("price")
    top = F.lit(str(max_price)).cast(MONEY)
    errors = F.filter(F.array(F.when(p <= 0, F.lit("price_not_positive")),
                              F.when(p > top, F.lit("price_above_max"))),
                      lambda x: x.isNotNull())
    return rows.withColumn("errors", errors).withColumn("valid", F.size("errors") == 0)


def basket_coverage(basket: DataFrame, prices: DataFrame, days: Column) -> DataFrame:
    """Tracked, found and distinct found brands per entry and day, plus a
    total row per day (entry_pos NULL). ``days`` is an array of the dates."""
    slots = basket.select("entry_pos", entry_source(F.col("source")).alias("source"),
                          "sku").distinct()
    tracked = slots.groupBy("entry_pos").agg(F.count("*").alias("tracked"))
    seen = prices.select("date", "source", "sku", turkish_lower(F.col("brand")).alias("b"))
    found_rows = slots.join(seen, ["source", "sku"])
    per = found_rows.groupBy("date", "entry_pos").agg(
        F.countDistinct("sku").alias("found"), F.countDistinct("b").alias("brands"))
    grid = tracked.select("entry_pos", "tracked", F.explode(days).alias("date"))
    rows = grid.join(per, ["date", "entry_pos"], "left").select(
        "date", "entry_pos", "tracked", F.coalesce("found", F.lit(0)).alias("found"),
        F.coalesce("brands", F.lit(0)).alias("brands"))
    totals = rows.groupBy("date").agg(F.sum("tracked").alias("tracked"),
                                      F.sum("found").alias("found"))
    all_brands = found_rows.groupBy("date").agg(F.countDistinct("b").alias("brands"))
    totals = totals.join(all_brands, "date", "left").select(
        "date", F.lit(None).cast("int").alias("entry_pos"), "tracked", "found",
        F.coalesce("brands", F.lit(0)).alias("brands"))
    return rows.unionByName(totals).select(
        "date", "entry_pos", F.col("tracked").cast("bigint"), F.col("found").cast("bigint"),
        F.col("brands").cast("bigint"))


def ranked_candidates(listing: DataFrame, per_brand: int = PER_BRAND) -> DataFrame:
    """Discovery ranking of best-seller rows per (coicop, keyword, date),
    without a length cap: pages 0-2 up to the first page without rows,
    relevant rows only, first row per SKU, at most ``per_brand`` per brand."""
    rows = listing.where(F.col("page").between(0, DISCOVERY_PAGES - 1))
    group = ["coicop", "keyword", "date"]
    present = rows.groupBy(*group).agg(F.collect_set("page").alias("pages"))
    cutoff = F.lit(DISCOVERY_PAGES)
    for p in reversed(range(DISCOVERY_PAGES)):
        cutoff = F.when(~F.array_contains("pages", p), F.lit(p)).otherwise(cutoff)
    present = present.select(*group, cutoff.alias("cutoff"))
    rows = rows.join(present, group).where(F.col("page") < F.col("cutoff"))
    rows = relevant_listings(rows)
    rows = first_by(rows.select(*group, "sku", "page", "item_pos", "seq", "brand", "model"),
                    group + ["sku"], ["page", "item_pos", "seq"])
    by_brand = Window.partitionBy(*group, turkish_lower(F.col("brand"))).orderBy(
        "page", "item_pos", "seq")
    rows = rows.withColumn("_b", F.row_number().over(by_brand)).where(F.col("_b") <= per_brand)
    order = Window.partitionBy(*group).orderBy("page", "item_pos", "seq")
    return rows.withColumn("rank", F.row_number().over(order)).select(
        *group, "rank", "sku", "brand", "model")


def discover_basket(listing: DataFrame, top_n: int = TOP_N, per_brand: int = PER_BRAND) -> DataFrame:
    """The brand-capped candidate list per keyword and day, ranks 1..top_n."""
    return ranked_candidates(listing, per_brand).where(F.col("rank") <= top_n)


def sitemap_candidates(sitemap: DataFrame, basket: DataFrame) -> DataFrame:
    """Shop SKUs per tracked shop keyword, in sitemap order, without a cap:
    distinct SKUs whose lower-cased URL contains the keyword's slug."""
    keywords = basket.where(entry_source(F.col("source")) == SHOP).select("keyword").distinct() \
        .withColumn("slug", slugify(F.col("keyword")))
    urls = sitemap.select("seq", "url_pos", "sku", "model", F.lower("url").alias("lurl"))
    hits = contains_join(urls, "lurl", keywords, "slug")
    firsts = first_by(hits.select("keyword", "sku", "seq", "url_pos", "model"),
                      ["keyword", "sku"], ["seq", "url_pos"])
    order = Window.partitionBy("keyword").orderBy("seq", "url_pos")
    return firsts.withColumn("rank", F.row_number().over(order)).select(
        "keyword", "rank", "sku", "model")


def discover_from_sitemap(sitemap: DataFrame, basket: DataFrame,
                          top_n: int = SITEMAP_TOP_N) -> DataFrame:
    return sitemap_candidates(sitemap, basket).where(F.col("rank") <= top_n)


def heal_basket(basket: DataFrame, prices: DataFrame, runs: DataFrame,
                market_candidates: DataFrame, shop_candidates: DataFrame,
                day) -> DataFrame:
    """Slots of every entry after healing on ``day``.

    Entries with a successful or partial run that day replace each slot
    whose SKU has no valid price that day by the next discovery candidate not
    already in the entry (the i-th missing slot takes the i-th candidate);
    other slots, and slots beyond the candidates, keep their SKU.
    """
    d = F.lit(str(day)).cast("date")
    ent = entries(basket)
    run_key = F.concat_ws(":", F.lit("m05"), "source", "coicop", "keyword")
    ran = runs.where((F.col("run_date") == d) & F.col("status").isin("success", "partial")) \
        .select(F.col("market").alias("run_key")).distinct()
    active = ent.withColumn("run_key", run_key).join(ran, "run_key", "left_semi")
    slots = basket.select("entry_pos", "slot", "sku", "brand", "model")
    ok = prices.where((F.col("date") == d) & (F.col("price") > 0)).select("source", "sku") \
        .distinct().withColumn("_ok", F.lit(True))
    s = slots.join(ent.select("entry_pos", "source"), "entry_pos").join(
        ok, ["source", "sku"], "left").join(active.select("entry_pos", F.lit(True).alias("_on")),
                                            "entry_pos", "left")
    missing = s.where(F.col("_on") & F.col("_ok").isNull())
    mwin = Window.partitionBy("entry_pos").orderBy("slot")
    missing = missing.withColumn("i", F.row_number().over(mwin))
    m_count = missing.groupBy("entry_pos").agg(F.count("*").alias("m"))

    market = market_candidates.where(F.col("date") == d).select(
        "coicop", "keyword", "rank", "sku", "brand", "model")
    shop = shop_candidates.select("keyword", "rank", "sku", F.lit(SHOP).alias("brand"), "model")
    cand_m = ent.where(F.col("source") == MARKETPLACE).join(market, ["coicop", "keyword"])
    cand_s = ent.where(F.col("source") == SHOP).join(shop, "keyword")
    cols = ["entry_pos", "source", "rank", "sku", "brand", "model"]
    cand = cand_m.select(*cols).unionByName(cand_s.select(*cols))
    top_n = F.when(F.col("source") == SHOP, F.lit(SITEMAP_TOP_N)).otherwise(F.lit(TOP_N))
    cand = cand.join(m_count, "entry_pos").where(F.col("rank") <= top_n + F.col("m"))
    cand = cand.join(slots.select("entry_pos", "sku"), ["entry_pos", "sku"], "left_anti")
    cwin = Window.partitionBy("entry_pos").orderBy("rank")
    cand = cand.withColumn("i", F.row_number().over(cwin)).select(
        "entry_pos", "i", F.col("sku").alias("new_sku"), F.col("brand").alias("new_brand"),
        F.col("model").alias("new_model"))
    swaps = missing.select("entry_pos", "slot", "i").join(cand, ["entry_pos", "i"])
    out = slots.join(swaps.drop("i"), ["entry_pos", "slot"], "left")
    hit = F.col("new_sku").isNotNull()
    return out.select(
        "entry_pos", "slot",
        F.when(hit, F.col("new_sku")).otherwise(F.col("sku")).alias("sku"),
        F.when(hit, F.col("new_brand")).otherwise(F.col("brand")).alias("brand"),
        F.when(hit, F.col("new_model")).otherwise(F.col("model")).alias("model"),
        hit.alias("replaced"))


EVOLUTION_SCHEMA = "date date, entry_pos int, slot int, sku string, replaced boolean"


def _make_replay():
    # Built in a function so that Spark ships the code to its Python workers
    # with the UDF instead of importing this package there.
    import pandas as pd

    def replay(days: pd.DataFrame, slots: pd.DataFrame) -> pd.DataFrame:
        """Heal one entry day by day; ``days`` has one row per date with
        ``active``, ``found`` (SKUs with a valid price) and ``cands``
        (rank-ordered candidates already cut to top_n + number of slots) and
        ``top_n``; ``slots`` is the entry's starting basket."""
        out = []
        if days.empty or slots.empty:
            return pd.DataFrame(out, columns=["date", "entry_pos", "slot", "sku", "replaced"])
        entry = int(slots["entry_pos"].iloc[0])
        basket = {int(r.slot): r.sku for r in slots.sort_values("slot").itertuples()}
        for day in days.sort_values("date").itertuples():
            changed = set()
            if bool(day.active):
                found = set(day.found if day.found is not None else [])
                missing = [s for s in sorted(basket) if basket[s] not in found]
                limit = int(day.top_n) + len(missing)
                held = set(basket.values())
                cands = sorted(day.cands if day.cands is not None else [],
                               key=lambda c: c["rank"])
                free = [c["sku"] for c in cands if c["rank"] <= limit and c["sku"] not in held]
                for s, sku in zip(missing, free):
                    basket[s] = sku
                    changed.add(s)
            for s in sorted(basket):
                out.append((day.date, entry, s, basket[s], s in changed))
        return pd.DataFrame(out, columns=["date", "entry_pos", "slot", "sku", "replaced"])

    return replay


def basket_evolution(basket: DataFrame, prices: DataFrame, runs: DataFrame,
                     market_candidates: DataFrame, shop_candidates: DataFrame,
                     days: Column) -> DataFrame:
    """Replay healing over every day of ``days`` in order, each day's healed
    basket feeding the next.

    All per-day inputs are joined and aggregated in Spark to one row per
    (entry, day), restricted to the SKUs an entry can ever hold; only the
    sequential replay itself runs per entry in a cogrouped pandas function.
    """
    ent = entries(basket)
    nslots = basket.groupBy("entry_pos").agg(F.count("*").alias("nslots"))
    ent = ent.join(nslots, "entry_pos").withColumn(
        "top_n", F.when(F.col("source") == SHOP, F.lit(SITEMAP_TOP_N)).otherwise(F.lit(TOP_N)))
    grid = ent.select("entry_pos", "source", "coicop", "keyword", "top_n", "nslots",
                      F.explode(days).alias("date"))
    market = grid.where(F.col("source") == MARKETPLACE).join(
        market_candidates, ["coicop", "keyword", "date"])
    shop = grid.where(F.col("source") == SHOP).join(shop_candidates, "keyword")
    cols = ["entry_pos", "date", "top_n", "nslots", "rank", "sku"]
    cands = market.select(*cols).unionByName(shop.select(*cols)).where(
        F.col("rank") <= F.col("top_n") + F.col("nslots"))
    universe = basket.select("entry_pos", "sku").unionByName(cands.select("entry_pos", "sku")) \
        .distinct().join(ent.select("entry_pos", "source"), "entry_pos")
    ok = prices.where(F.col("price") > 0).select("date", "source", "sku").distinct()
    found = universe.join(ok, ["source", "sku"]).groupBy("entry_pos", "date").agg(
        F.collect_set("sku").alias("found"))
    run_key = F.concat_ws(":", F.lit("m05"), "source", "coicop", "keyword")
    ran = runs.where(F.col("status").isin("success", "partial")).select(
        F.col("market").alias("run_key"), F.col("run_date").alias("date")).distinct()
    active = ent.withColumn("run_key", run_key).join(ran, "run_key").select(
        "entry_pos", "date", F.lit(True).alias("active"))
    lists = cands.groupBy("entry_pos", "date").agg(
        F.collect_list(F.struct("rank", "sku")).alias("cands"))
    per_day = grid.select("entry_pos", "date", "top_n") \
        .join(active, ["entry_pos", "date"], "left") \
        .join(found, ["entry_pos", "date"], "left") \
        .join(lists, ["entry_pos", "date"], "left") \
        .select("entry_pos", "date", "top_n", F.coalesce("active", F.lit(False)).alias("active"),
                "found", "cands")
    # Fresh column identities on both sides, as both derive from the basket.
    slots = basket.select(F.col("entry_pos").alias("entry_pos"), "slot", "sku")
    per_day = per_day.select(F.col("entry_pos").alias("entry_pos"), "date", "top_n", "active",
                             "found", "cands")
    return per_day.groupBy("entry_pos").cogroup(slots.groupBy("entry_pos")).applyInPandas(
        _make_replay(), EVOLUTION_SCHEMA)
