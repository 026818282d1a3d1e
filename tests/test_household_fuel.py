"""Basket rules on small built rows, and the fuel and household loads."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from conftest import data_dir, rows
from pyspark.sql import functions as F

from tezgah.operators import basket as bk
from tezgah.plans import fuel_jobs as fj
from tezgah.plans import household_jobs as hj
from tezgah.sources.tables import read_payloads, read_table
from tezgah.sources.warehouse import Warehouse

D = dt.date(2025, 10, 1)


def test_relevance_by_stem_and_softening(spark):
    df = spark.createDataFrame(
        [("Çamaşır Makinesi X", "çamaşır makinesi"), ("Köşe Koltuğu", "koltuk"),
         ("Buzdolabı 500 L", "buzdolabı"), ("Lamba", "tv"), ("Lamba", "koltuk")],
        "model string, keyword string")
    out = [r[0] for r in rows(df.select(bk.is_relevant(F.col("model"), F.col("keyword"))))]
    assert out == [True, True, True, True, False]


def _listing(spark, data):
    return spark.createDataFrame(
        [("carsim", "c", "kw", 0, seq, i, sku, brand, "kw " + sku, D) for seq, i, sku, brand in data],
        "source string, coicop string, keyword string, page int, seq bigint, item_pos int, "
        "sku string, brand string, model string, date date")


def test_brand_cap_then_top_n(spark):
    rows_in = [(1, 0, "1", "A"), (1, 1, "2", "a"), (1, 2, "3", "A"), (1, 3, "4", "A"),
               (1, 4, "5", "B"), (1, 5, "1", "A")]
    out = rows(bk.discover_basket(_listing(spark, rows_in), top_n=4).select("rank", "sku"))
    assert sorted(out) == [(1, "1"), (2, "2"), (3, "3"), (4, "5")]


def test_heal_takes_next_candidates_in_slot_order(spark):
    basket = spark.createDataFrame(
        [(0, "carsim", "c", "kw", 0, "a", "A", "ma"), (0, "carsim", "c", "kw", 1, "b", "B", "mb"),
         (0, "carsim", "c", "kw", 2, "c", "C", "mc")],
        "entry_pos int, source string, coicop string, keyword string, slot int, sku string, "
        "brand string, model string")
    prices = spark.createDataFrame([("carsim", "b", D, Decimal("5"))],
                                   "source string, sku string, date date, price decimal(12,2)")
    runs = spark.createDataFrame([("m05:carsim:c:kw", D, "success")],
                                 "market string, run_date date, status string")
    cands = spark.createDataFrame(
        [("c", "kw", D, 1, "b", "B", "mb"), ("c", "kw", D, 2, "x", "X", "mx"),
         ("c", "kw", D, 3, "a", "A", "ma")],
        "coicop string, keyword string, date date, rank int, sku string, brand string, model string")
    shop = spark.createDataFrame([], "keyword string, rank int, sku string, model string")
    out = sorted(rows(bk.heal_basket(basket, prices, runs, cands, shop, D)))
    assert out == [(0, 0, "x", "X", "mx", True), (0, 1, "b", "B", "mb", False),
                   (0, 2, "c", "C", "mc", False)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_fuel_and_household_loads_are_idempotent(spark, scale):
    root = data_dir(scale)
    wh = Warehouse(spark, root, tempfile.mkdtemp(prefix="tezgah-wh-"))
    fuel_in = fj._inputs(spark, root)
    first = fj.ingest_fuel_day(wh, *fuel_in)
    keys = ["provider", "city", "fuel_type", "date"]
    assert first.select(*keys).distinct().count() == first.count()
    stored = read_table(spark, root, "fuel_prices")
    assert first.join(stored, keys, "left_semi").count() == 0
    assert fj.ingest_fuel_day(wh, *fuel_in).count() == 0

    payloads = read_payloads(spark, root, hj.HOUSEHOLD_KINDS)
    basket = read_table(spark, root, "basket_slots")
    got = hj.ingest_household_tracked(wh, payloads, basket)
    hkeys = ["source", "sku", "date"]
    assert got.select(*hkeys).distinct().count() == got.count()
    assert got.join(read_table(spark, root, "appliance_prices"), hkeys, "left_semi").count() == 0
    assert hj.ingest_household_tracked(wh, payloads, basket).count() == 0


def test_evolution_feeds_each_day_into_the_next(spark):
    d2 = D + dt.timedelta(days=1)
    basket = spark.createDataFrame(
        [(0, "carsim", "c", "kw", 0, "a", "A", "ma"), (0, "carsim", "c", "kw", 1, "b", "B", "mb"),
         (0, "carsim", "c", "kw", 2, "c", "C", "mc")],
        "entry_pos int, source string, coicop string, keyword string, slot int, sku string, "
        "brand string, model string")
    prices = spark.createDataFrame(
        [("carsim", "b", D, Decimal("5")), ("carsim", "x", d2, Decimal("5")),
         ("carsim", "b", d2, Decimal("5"))],
        "source string, sku string, date date, price decimal(12,2)")
    runs = spark.createDataFrame([("m05:carsim:c:kw", D, "success"), ("m05:carsim:c:kw", d2, "partial")],
                                 "market string, run_date date, status string")
    cands = spark.createDataFrame(
        [("c", "kw", D, 1, "b", "B", "mb"), ("c", "kw", D, 2, "x", "X", "mx"),
         ("c", "kw", D, 3, "a", "A", "ma"), ("c", "kw", d2, 1, "y", "Y", "my")],
        "coicop string, keyword string, date date, rank int, sku string, brand string, model string")
    shop = spark.createDataFrame([], "keyword string, rank int, sku string, model string")
    days = F.array(F.lit(D), F.lit(d2))
    out = sorted(rows(bk.basket_evolution(basket, prices, runs, cands, shop, days)))
    # Day 1 heals a to x; day 2 starts from x, b, c and heals c to y.
    assert out == [(D, 0, 0, "x", True), (D, 0, 1, "b", False), (D, 0, 2, "c", False),
                   (d2, 0, 0, "x", False), (d2, 0, 1, "b", False), (d2, 0, 2, "y", True)]
