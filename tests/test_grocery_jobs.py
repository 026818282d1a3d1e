"""Offer preparation and the grocery load: small built rows plus the tables."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from conftest import rows

from tezgah.operators import loaders, offers

D = dt.date(2025, 9, 2)


def _aliases(spark):
    return spark.createDataFrame([("yildiz pazar", "yildizpazar"), ("köşeci", "koseci")],
                                 "alias string, market string")


def test_chain_names_ignore_case_and_outer_space(spark):
    df = spark.createDataFrame(
        [(1, 0, 0, "  YILDIZ PAZAR "), (1, 0, 1, "yildiz pazar"), (1, 0, 2, "KÖŞECİ"),
         (1, 0, 3, "Yeni Zincir"), (1, 0, 4, "İNCİ")],
        "seq bigint, item_pos int, depot_pos int, market string")
    out = {r[2]: r[4] for r in rows(offers.canonicalize_chains(df, _aliases(spark)))}
    # Dotted capital I lowers to i and plain I to dotless ı, as in Turkish.
    assert out == {0: "yıldız pazar", 1: "yildizpazar", 2: "koseci", 3: "yeni zincir", 4: "inci"}


def _offer_rows(spark, data):
    return spark.createDataFrame(
        [(m, s, loc, D, seq, i, j, "n", Decimal(p), None if d is None else Decimal(d), "m01")
         for m, s, loc, seq, i, j, p, d in data],
        "market string, market_sku string, location string, snapshot_date date, seq bigint, "
        "item_pos int, depot_pos int, market_name string, price decimal(18,6), "
        "discounted_price decimal(18,6), module string")


def test_first_copy_wins_even_when_invalid(spark):
    df = _offer_rows(spark, [("a", "1", "c", 5, 0, 0, "20000", None),
                             ("a", "1", "c", 7, 0, 0, "10", None),
                             ("a", "1", None, 9, 0, 0, "10", None),
                             ("a", "1", None, 8, 1, 0, "11", None)])
    out = sorted(rows(offers.dedup_offers(df).select("location", "seq", "price")), key=repr)
    assert out == sorted([("c", 5, Decimal("20000")), (None, 8, Decimal("11"))], key=repr)


def test_validation_limits_are_exact(spark):
    df = _offer_rows(spark, [("a", "1", "c", 1, 0, 0, "10000.00", None),
                             ("a", "2", "c", 1, 0, 1, "10000.01", None),
                             ("a", "3", "c", 1, 0, 2, "0", "0"),
                             ("a", "4", "c", 1, 0, 3, "5", "5"),
                             ("a", "5", "c", 1, 0, 4, "5", "4.99")])
    out = {r[1]: r[6] for r in rows(offers.validate_offers(df).select(*offers.VALIDATED_COLUMNS))}
    assert out == {"1": [], "2": ["price_above_max"],
                   "3": ["price_not_positive", "discount_not_positive", "discount_not_below_price"],
                   "4": ["discount_not_below_price"], "5": []}


def test_price_jump_uses_greatest_previous(spark):
    stored = spark.createDataFrame(
        [("a", "1", D - dt.timedelta(days=1), None, Decimal("10.00")),
         ("a", "1", D - dt.timedelta(days=1), None, Decimal("12.00")),
         ("a", "2", D - dt.timedelta(days=1), "c", Decimal("10.00"))],
        "market string, market_sku string, snapshot_date date, location string, price decimal(10,2)")
    df = _offer_rows(spark, [("a", "1", None, 1, 0, 0, "18.00", None),
                             ("a", "2", "c", 1, 0, 1, "15.01", None),
                             ("a", "3", "c", 1, 0, 2, "99", None)])
    out = {r[1]: (r[5], r[6]) for r in rows(
        offers.reject_price_jumps(df, stored).select(*offers.PRICE_JUMP_COLUMNS))}
    assert out == {"1": (Decimal("12"), False), "2": (Decimal("10"), True), "3": (None, False)}


def test_upsert_keeps_link_and_overwrites_names(spark):
    products = spark.createDataFrame(
        [("a", "1", "old", "u1", "b", "v", False, 7), ("a", "2", "keep", "u2", "b", None, True, None)],
        "market string, market_sku string, market_name string, market_url string, brand string, "
        "volume string, is_active boolean, product_id bigint")
    batch = spark.createDataFrame(
        [("a", "1", 1, 0, 0, "new", None, None), ("a", "3", 1, 0, 1, "fresh", "x", "1 kg"),
         ("a", "3", 2, 0, 0, "later", "y", None)],
        "market string, market_sku string, seq bigint, item_pos int, depot_pos int, "
        "market_name string, brand string, volume string")
    once = loaders.upsert_listings(batch, products)
    twice = loaders.upsert_listings(batch, once)
    want = sorted([("a", "1", "new", "u1", None, None, False, 7),
                   ("a", "2", "keep", "u2", "b", None, True, None),
                   ("a", "3", "fresh", None, "x", "1 kg", True, None)], key=repr)
    assert sorted(rows(once), key=repr) == want
    assert sorted(rows(twice), key=repr) == want
