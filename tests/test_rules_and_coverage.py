"""Record rules, basket coverage and the history export on rows with known results."""

import datetime as dt
import json
from decimal import Decimal

from conftest import  rows
from pyspark.sql import functions as F

from tezgah.operators import basket, grocery_pages

DAY = dt.date(2025, 3, 1)


def test_offer_rules_name_every_failure_in_order(spark):
    # Made-up search response: one depot row for each rule, and one that breaks three of them.
    def item(sku, *depots):
        return {"id": sku, "title": "Süt 1 L", "productDepotInfoList": [
            {"marketAdi": m, "price": p, "discount": d is not None, "discountRatio": d} for m, p, d in depots]}

    body = {"content": [item("a", ("x", "10.0", None), (" ", "10.0", None), ("x", "0", None), ("x", "n/a", None),
                             ("x", "10.0", 20), ("x", "10.0", 0), ("x", "10.0", "?")),
                        item(None, (None, "-1", None))]}
    payload = spark.createDataFrame(
        [(1, "search_json", "m", "c", "k", None, DAY, json.dumps(body)), (2, "search_json", "m", "c", "k", None, DAY, "{"),
         (3, "search_json", "m", "c", "k", None, DAY, None)],
        "seq long, kind string, module string, location string, keyword string, fetched_at timestamp, run_date date, body string")
    got = {(r.item_pos, r.depot_pos): (r.errors, r.valid) for r in grocery_pages.offer_contract_check(payload).collect()}
    assert got == {(0, 0): ([], True), (0, 1): (["market_missing"], False), (0, 2): (["price_not_positive"], False),
                   (0, 3): (["price_not_positive"], False), (0, 4): ([], True),
                   (0, 5): (["discount_not_below_price"], False), (0, 6): ([], True),
                   (1, 0): (["market_missing", "sku_missing", "price_not_positive"], False)}


def test_appliance_prices_must_lie_in_the_range(spark):
    prices = [Decimal("-1"), Decimal("0"), Decimal("0.01"), Decimal("500"), Decimal("500.01")]
    table = spark.createDataFrame([(p,) for p in prices], "price decimal(12,2)")
    got = [(r.errors, r.valid) for r in basket.validate_appliances(table, 500).orderBy("price").collect()]
    assert got == [(["price_not_positive"], False)] * 2 + [([], True)] * 2 + [(["price_above_max"], False)]


def test_basket_coverage_counts_entries_and_days(spark):
    slots = spark.createDataFrame([(1, None, "a"), (1, None, "b"), (1, None, "b"), (2, "shop", "a"), (3, "shop", "z")],
                                  "entry_pos int, source string, sku string")
    later = DAY + dt.timedelta(1)
    prices = spark.createDataFrame(
        [(DAY, basket.MARKETPLACE, "a", "IŞIK"), (DAY, basket.MARKETPLACE, "a", "IŞIK"), (DAY, basket.MARKETPLACE, "b", "ışık"),
         (DAY, "shop", "a", "Other"), (DAY, "shop", "b", "Untracked")], "date date, source string, sku string, brand string")
    days = F.array(F.lit(DAY), F.lit(later))
    got = {(r.date, r.entry_pos): (r.tracked, r.found, r.brands)
           for r in basket.basket_coverage(slots, prices, days).collect()}
    assert got == {(DAY, 1): (2, 2, 1), (DAY, 2): (1, 1, 1), (DAY, 3): (1, 0, 0), (DAY, None): (4, 3, 2),
                   (later, 1): (2, 0, 0), (later, 2): (1, 0, 0), (later, 3): (1, 0, 0), (later, None): (4, 0, 0)}
