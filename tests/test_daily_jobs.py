"""Whole collection days, one-day checks, reconciliation, price periods and the index."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from conftest import assert_matches_sql, data_dir, rows
from pyspark.sql import functions as F

from tezgah.operators import price_index
from tezgah.plans import daily_jobs, health_reports
from tezgah.sources.tables import read_payloads, read_table
from tezgah.sources.warehouse import Warehouse


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_price_periods(spark, scale):
    root = data_dir(scale)
    assert_matches_sql(daily_jobs.run_compact_price_history(spark, root), daily_jobs.COMPACT_PRICE_HISTORY_SQL, root)


def test_one_day_findings_follow_the_full_report(spark):
    root = data_dir("sf0.001")
    full = health_reports.run_module_health(spark, root)
    found = daily_jobs.run_health_check_day(spark, root).collect()
    day = found[0]["date"]
    for report in full.where(F.col("date") == F.lit(day)).collect():
        mine = [f for f in found if f["module_code"] == report["module_code"]]
        assert len([f for f in mine if f["severity"] == "error"]) == len(report["errors"])
        assert len([f for f in mine if f["severity"] == "warning"]) == len(report["warnings"])


def test_a_day_runs_twice_and_then_reconciles(spark):
    root = data_dir("sf0.001")
    wh = Warehouse(spark, root, tempfile.mkdtemp(prefix="tezgah-wh-"))
    payloads = read_payloads(spark, root)
    day = payloads.agg(F.max("run_date")).first()[0]
    first = {r["module_code"]: r for r in daily_jobs.daily_run(wh, payloads, day).collect()}
    again = {r["module_code"]: r for r in daily_jobs.daily_run(wh, payloads, day).collect()}
    assert len(first) == len(again) == 3
    for module, report in again.items():
        assert report["rows_added"] == 0
        assert report["records_today"] == first[module]["records_today"]
    days = daily_jobs.reconcile_facts(wh, payloads).where(F.col("date") == F.lit(day)).collect()
    assert days and all(r["not_stored"] == 0 for r in days if r["fact"] != "appliance")


def test_repeated_snapshots_reconcile_in_one_shuffle(spark):
    """Made-up prices: of a repeated key, the row written first counts."""
    def row(sku, price, hour, off=None):
        return "m", sku, dt.date(2025, 1, 1), None, Decimal(price), off and Decimal(off), True, dt.datetime(2025, 1, 1, hour)
    schema = read_table(spark, data_dir("sf0.001"), "price_snapshots").schema
    columns = ["market", "market_sku", "snapshot_date", "location", "price", "discounted_price", "is_available", "scraped_at"]
    stored, landed = (spark.createDataFrame([dict(zip(columns, r)) for r in part], schema) for part in (
        [row("a", 5, 9), row("a", 7, 8, 6), row("b", 3, 8)], [row("a", 7, 9, 6), row("c", 1, 9)]))
    both = daily_jobs._compared(stored, landed, "snapshot", ["market", "market_sku", "location"], "snapshot_date")
    assert both._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert sorted((r.key_1, r.stored and tuple(r.stored), r.landed and tuple(r.landed)) for r in both.collect()) == [
        ("a", (7, 6), (7, 6)), ("b", (3, None), None), ("c", None, (1, None))]


def test_index_of_made_up_prices(spark):
    def day(month, n=1):
        return dt.date(2025, month, n)
    at = dt.datetime(2025, 1, 1)
    # Made up: one item doubles, one halves and has no March; nothing links March to February but the first.
    snaps = [("m", "a", day(1), None, 10, None), ("m", "a", day(2), None, 30, 20), ("m", "a", day(3), None, 40, 0),
             ("m", "b", day(1), "x", 8, None), ("m", "b", day(2), "x", 4, None)]
    snapshots = spark.createDataFrame(
        [(m, s, d, c, Decimal(p), None if q is None else Decimal(q), True, at) for m, s, d, c, p, q in snaps],
        "market string, market_sku string, snapshot_date date, location string, price decimal(10,2), "
        "discounted_price decimal(10,2), is_available boolean, scraped_at timestamp")
    appliances = spark.createDataFrame([], "source string, sku string, date date, price decimal(12,2), "
                                           "discounted_price decimal(12,2)")
    fuel = spark.createDataFrame([("p", "c", "lpg", day(1), Decimal(5)), ("p", "c", "lpg", day(3), Decimal(9))],
                                 "provider string, city string, fuel_type string, date date, price decimal(8,3)")
    got = {(r["division"], r["month"].month): (r["index_value"], r["ratio"], r["items"])
           for r in price_index.monthly_price_index(snapshots, appliances, fuel).collect()}
    whole = (24.44 * 200 + 16.62 * 100) / (24.44 + 16.62)
    want = {("01", 1): (100, None, 0), ("01", 2): (100, 1, 2), ("01", 3): (200, 2, 1),
            ("07", 1): (100, None, 0), ("07", 2): (100, 1, 0), ("07", 3): (100, 1, 0),
            ("all", 1): (100, None, 0), ("all", 2): (100, 1, 2), ("all", 3): (whole, whole / 100, 1)}
    assert got.keys() == want.keys()
    for key, values in want.items():
        assert got[key] == pytest.approx(values), key
