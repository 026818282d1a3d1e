"""Stored tables, archives and baskets over several runs."""

import tempfile

from conftest import data_dir, rows
from pyspark.sql import Window
from pyspark.sql import functions as F

from tezgah.operators import health
from tezgah.plans import household_jobs as hj
from tezgah.plans import more_jobs as mj
from tezgah.sources.tables import read_payloads, read_table
from tezgah.sources.warehouse import Warehouse


def _warehouse(spark, root):
    return Warehouse(spark, root, tempfile.mkdtemp(prefix="tezgah-wh-"))


def test_a_rewrite_holds_earlier_batches_once(spark):
    wh = _warehouse(spark, data_dir("sf0.001"))
    stored = wh.read("fuel_prices")
    count = stored.count()
    wh.append("fuel_prices", stored.limit(10))
    wh.replace("fuel_prices", wh.read("fuel_prices"))
    assert wh.read("fuel_prices").count() == count + 10
    wh.append("fuel_prices", stored.limit(3))
    assert wh.read("fuel_prices").count() == count + 13
    wh.replace("fuel_prices", wh.read("fuel_prices").limit(5))
    assert wh.read("fuel_prices").count() == 5


def test_purge_after_a_load_stays_purged(spark):
    wh = _warehouse(spark, data_dir("sf0.001"))
    wh.append("price_snapshots", wh.read("price_snapshots").orderBy("snapshot_date").limit(20))
    before = wh.read("price_snapshots").count()
    removed = rows(mj.retention_archive_purge(wh, f"{wh.root}/archive"))
    left = wh.read("price_snapshots").count()
    assert left == before - sum(r[1] for r in removed) < before
    assert rows(mj.retention_archive_purge(wh, f"{wh.root}/archive")) == []


def test_an_empty_appliance_day_lists_every_tracked_item(spark):
    root = data_dir("sf0.001")
    names = ["price_snapshots", "market_products", "scrape_runs", "appliance_prices",
             "basket_slots", "fuel_sites", "fuel_prices"]
    tables = {name: read_table(spark, root, name) for name in names}
    day = tables["appliance_prices"].agg(F.max("date")).first()[0]
    tables["appliance_prices"] = tables["appliance_prices"].where(F.col("date") != F.lit(day))
    report = health.module_health(*tables.values()).where(
        (F.col("date") == F.lit(day)) & (F.col("module_code") == health.APPLIANCE_MODULE)).first()
    assert len(report["missing"]) == report["expected"] > 0


def test_discovery_covers_every_listing_source(spark):
    root = data_dir("sf0.01")
    found = hj.run_discover_basket(spark, root).select("keyword").distinct()
    pages = hj._listing(spark, root).where(F.col("page") == 0).select("keyword", "source").distinct()
    assert {r[0] for r in pages.join(found, "keyword").select("source").distinct().collect()} \
        == {r[0] for r in pages.select("source").distinct().collect()}


def test_the_next_load_tracks_the_healed_basket(spark):
    root = data_dir("sf0.01")
    wh = _warehouse(spark, root)
    payloads = read_payloads(spark, root)
    day = payloads.where((F.col("kind") == "listing_html") & (F.col("source") == "carsim")
                         & (F.col("page") == 0)).agg(F.max("run_date")).first()[0]
    # Made up for the test: the first item of each entry is one that no page lists.
    basket = read_table(spark, root, "basket_slots").withColumn(
        "sku", F.when(F.col("slot") == F.min("slot").over(Window.partitionBy("entry_pos")), F.lit("0-gone"))
        .otherwise(F.col("sku")))
    hj.ingest_household_tracked(wh, payloads.where(F.col("run_date") == F.lit(day)), basket)
    healed = wh.read("basket_slots")
    assert healed.columns == basket.columns
    slots = ["entry_pos", "slot", "source", "coicop", "keyword"]
    assert sorted(rows(healed.select(*slots)), key=repr) == sorted(rows(basket.select(*slots)), key=repr)
    gone = F.col("sku") == "0-gone"
    assert healed.where(gone).count() < basket.where(gone).count()


def test_preview_with_sites_in_several_files(spark):
    root = data_dir("sf0.001")
    payloads, aliases, basket, sites = mj._all_inputs(spark, root)
    folder = tempfile.mkdtemp(prefix="tezgah-sites-") + "/sites"
    sites.repartition(5).write.parquet(folder)
    split = mj.dry_run_preview(payloads, aliases, basket, spark.read.parquet(folder))
    want = mj.dry_run_preview(payloads, aliases, basket, sites)
    keys = ["run_key", "run_date"]
    count = (F.size("shown") + F.col("more")).alias("rows")
    assert sorted(rows(split.select(*keys, count)), key=repr) == sorted(rows(want.select(*keys, count)), key=repr)


def test_a_city_with_pins_uses_only_its_pins(spark):
    root = data_dir("sf0.001")
    pins = rows(read_table(spark, root, "pinned_branches").select("city", "market", "depot_id"))
    got = rows(mj.run_resolve_depots(spark, root))
    pinned = {p[0] for p in pins}
    assert sorted(r for r in got if r[0] in pinned) == sorted(p for p in pins if p[2] and p[2].strip())
    near = rows(mj.run_nearest_branches(spark, root))
    assert sorted(r for r in got if r[0] not in pinned) == sorted(r for r in near if r[0] not in pinned)
