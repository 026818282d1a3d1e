"""Anomaly reports against their SQL statements, and threshold boundaries."""

import datetime as dt
from decimal import Decimal

import pytest
from conftest import assert_matches_sql, data_dir, rows

from tezgah.operators import anomalies
from tezgah.plans import anomaly_reports as ar

CASES = [
    (ar.run_market_anomalies, ar.MARKET_ANOMALIES_SQL),
    (ar.run_market_anomalies_any_city, ar.MARKET_ANOMALIES_ANY_CITY_SQL),
    (ar.run_appliance_anomalies, ar.APPLIANCE_ANOMALIES_SQL),
    (ar.run_fuel_anomalies, ar.FUEL_ANOMALIES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, run, sql, scale):
    root = data_dir(scale)
    assert_matches_sql(run(spark, root), sql, root)


def _snap(spark, data):
    return spark.createDataFrame(
        [(m, s, dt.date.fromisoformat(d), loc, Decimal(p)) for m, s, d, loc, p in data],
        "market string, market_sku string, snapshot_date date, location string, price decimal(10,2)")


def test_market_thresholds(spark):
    data = []
    for sku, today in [("a", "115.00"), ("b", "115.01"), ("c", "150.00"), ("d", "150.01")]:
        data += [("x", sku, "2025-01-01", "c1", "100.00"), ("x", sku, "2025-01-02", "c1", today)]
    products = spark.createDataFrame([("x", "b", "Bee")], "market string, market_sku string, market_name string")
    out = {r[2]: r for r in rows(anomalies.market_anomalies(_snap(spark, data), products))}
    assert set(out) == {"b", "c", "d"}
    assert out["b"][7] == "warning" and out["c"][7] == "warning" and out["d"][7] == "error"
    assert out["b"][3] == "x / Bee" and out["c"][3] == "x / "
    assert out["d"][6] == Decimal("50.0") and out["b"][6] == Decimal("15.0")


def test_cities_pair_only_when_asked(spark):
    data = [("x", "a", "2025-01-01", "c1", "100.00"), ("x", "a", "2025-01-01", "c2", "150.00"),
            ("x", "a", "2025-01-02", "c1", "100.00"), ("x", "a", "2025-01-02", "c2", "150.00")]
    products = spark.createDataFrame([], "market string, market_sku string, market_name string")
    assert anomalies.market_anomalies(_snap(spark, data), products).count() == 0
    out = rows(anomalies.market_anomalies(_snap(spark, data), products, same_location=False))
    # Independent maxima over kept pairs: today 150, yesterday 150 -> 0.0%.
    assert [(r[4], r[5], r[6], r[7]) for r in out] == [
        (Decimal("150"), Decimal("150"), Decimal("0"), "warning")]


def test_two_days_apart_gives_nothing(spark):
    df = spark.createDataFrame(
        [("s", "1", "b", "m", Decimal("100"), dt.date(2025, 1, 1)),
         ("s", "1", "b", "m", Decimal("200"), dt.date(2025, 1, 3))],
        "source string, sku string, brand string, model string, price decimal(12,2), date date")
    assert anomalies.appliance_anomalies(df).count() == 0
