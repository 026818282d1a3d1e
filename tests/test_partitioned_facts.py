"""Facts stored by day, months retired from them, archives and the history over both."""

import datetime as dt
import os
import re
import tempfile

from conftest import data_dir, rows
from pyspark.sql import functions as F

from tezgah.operators import history, loaders
from tezgah.plans import more_jobs as mj
from tezgah.sources.tables import read_table
from tezgah.sources.warehouse import MOST_CHANGES, Warehouse

DAY = dt.date(2025, 12, 30)


def _warehouse(spark, root=None):
    return Warehouse(spark, root or data_dir("sf0.001"), tempfile.mkdtemp(prefix="tezgah-wh-"))


def _files(folder):
    return {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.startswith("part-")}


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_load_reads_the_files_of_its_days(spark):
    wh = _warehouse(spark)
    wh.append("price_snapshots", wh.read("price_snapshots"))
    assert {f.split("snapshot_date=")[1][:10] for f in _files(wh.root)} \
        == {str(r[0]) for r in wh.read("price_snapshots").select("snapshot_date").distinct().collect()}
    one = wh.read("price_snapshots").where(F.col("snapshot_date") == F.lit(DAY))
    day = wh.read_days("price_snapshots", one)
    assert rows(day.select(F.count("*"))) == rows(one.select(F.count("*")))
    assert re.search(r"PartitionFilters: \[[^\]]*snapshot_date", _plan(day))
    assert wh.read_days("price_snapshots", one.limit(0)).count() == 0


def test_a_purge_writes_no_remaining_row(spark):
    wh = _warehouse(spark)
    first = wh.read("price_snapshots").agg(F.min("snapshot_date")).first()[0]
    assert rows(mj.retention_archive_purge(wh, f"{wh.root}/archive", as_of=first)) == []
    assert not _files(wh.root)
    before = wh.read("price_snapshots").count()
    removed = rows(mj.retention_archive_purge(wh, f"{wh.root}/archive"))
    left = wh.read("price_snapshots")
    assert 0 < left.count() == before - sum(n for _, n in removed)
    assert left.where(F.trunc("snapshot_date", "month").isin([m for m, _ in removed])).count() == 0
    assert {f.split("/")[-3] for f in _files(wh.root)} <= {"archive", "retired"}
    # A row that arrives later for a retired month counts until the next purge.
    late = read_table(spark, wh.base, "price_snapshots").where(F.col("snapshot_date") == F.lit(first)).limit(1)
    wh.append("price_snapshots", late)
    assert wh.read("price_snapshots").count() == left.count() + 1
    assert rows(mj.retention_archive_purge(wh, f"{wh.root}/archive")) == [(dt.date(first.year, first.month, 1), 1)]
    assert wh.read("price_snapshots").count() == left.count()


def test_loads_write_only_changed_listings(spark):
    wh = _warehouse(spark)
    given = wh.read("market_products").dropDuplicates(["market", "market_sku"])
    count = given.count()
    some = given.orderBy("market", "market_sku").limit(3).collect()
    offers = [(r.market, r.market_sku, i, 0, 0, r.market_name + " yeni" * (i > 0), r.brand, r.volume) for i, r in enumerate(some)]
    offers.append(("m", "new", 9, 0, 0, "n", None, None))
    offers = spark.createDataFrame(offers, "market string, market_sku string, seq long, item_pos int, depot_pos int, "
                                           "market_name string, brand string, volume string")
    changed = wh.append("market_products", loaders.changed_listings(offers, wh.read("market_products")))
    assert sorted(r.market_sku for r in changed.collect()) == sorted([some[1].market_sku, some[2].market_sku, "new"])
    assert loaders.changed_listings(offers, wh.read("market_products")).count() == 0
    want = sorted(rows(loaders.upsert_listings(offers, given)), key=repr)
    assert len(want) == count + 1 and sorted(rows(wh.read("market_products")), key=repr) == want
    wh.settle("market_products")
    assert wh.current_version("market_products") is None
    for _ in range(MOST_CHANGES):
        wh.append("market_products", changed.limit(0).union(changed.limit(1)))
    wh.settle("market_products")
    assert wh.current_version("market_products")
    assert sorted(rows(wh.read("market_products")), key=repr) == want


def test_the_full_history_does_not_depend_on_the_purge(spark):
    for scale in ("sf0.001", "odd"):
        root = data_dir(scale)
        snaps, products = read_table(spark, root, "price_snapshots"), read_table(spark, root, "market_products")
        whole = sorted(rows(history.full_price_history(None, snaps, products)), key=repr)
        assert sorted(rows(mj.run_full_price_history(spark, root)), key=repr) == whole
        assert sorted(rows(mj.run_full_price_history(spark, root, days=5)), key=repr) == whole


def test_history_rows_travel_once_and_unsorted(spark):
    snaps, products = (read_table(spark, data_dir("sf0.001"), t) for t in ("price_snapshots", "market_products"))
    assert "rangepartitioning" not in _plan(history.full_price_history(None, snaps, products))


def test_gaps_deal_the_days_once(spark):
    day = dt.date(2025, 1, 1)  # made-up days, one of them stored twice
    days = spark.createDataFrame([("a", "1", None, day + dt.timedelta(n)) for n in (0, 3, 3, 4, 6)],
                                 "market string, market_sku string, location string, snapshot_date date")
    gaps = history.listing_gaps(days)
    assert _plan(gaps).count("Exchange ") == 1
    assert sorted(r.days for r in gaps.collect()) == [1, 2]
