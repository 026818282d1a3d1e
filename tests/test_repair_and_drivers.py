"""Repaired facts agree with the payloads, and drivers add up to the change of the index."""

import datetime as dt
import math
import tempfile
from collections import Counter, defaultdict

import pytest
from conftest import data_dir, rows
from pyspark.sql import functions as F

from tezgah.operators.history import dedupe_snapshots
from tezgah.plans import daily_jobs, repair_jobs
from tezgah.plans.repair_jobs import repair_facts
from tezgah.sources.tables import read_payloads, read_table
from tezgah.sources.warehouse import Warehouse


def _warehouse(spark, root):
    return Warehouse(spark, root, tempfile.mkdtemp(prefix="tezgah-wh-"))


def _state(wh, payloads):
    days = daily_jobs.reconcile_facts(wh, payloads).collect()
    return {(r["fact"], r["date"]): (r["different"], r["not_stored"], r["same"] + r["no_payload"]) for r in days}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_a_repair_leaves_nothing_to_reconcile(spark, scale):
    wh = _warehouse(spark, data_dir(scale))
    payloads = read_payloads(spark, wh.base).checkpoint()
    end = payloads.agg(F.max("run_date")).first()[0]
    start = end - dt.timedelta(days=3)
    before = _state(wh, payloads)
    snaps = wh.read("price_snapshots")
    outside = Counter(rows(snaps.where((F.col("snapshot_date") < F.lit(start)) | (F.col("snapshot_date") > F.lit(end)))))
    changed = repair_facts(wh, payloads, start, end).collect()
    assert len({(r["fact"], r["source"], r["item"], r["location"], r["date"]) for r in changed}) == len(changed)
    found = Counter((r["fact"], r["date"], r["change"]) for r in changed)
    after = _state(wh, payloads)
    for (fact, day), (different, missing, others) in before.items():
        if day is not None and start <= day <= end:
            assert (found[fact, day, "corrected"], found[fact, day, "added"]) == (different, missing), (fact, day)
            assert after[fact, day] == (0, 0, others + different + missing), (fact, day)
        else:
            assert after[fact, day] == (different, missing, others), (fact, day)
    assert changed and repair_facts(wh, payloads, start, end).count() == 0
    snaps = wh.read("price_snapshots")
    assert Counter(rows(snaps.where((F.col("snapshot_date") < F.lit(start)) | (F.col("snapshot_date") > F.lit(end))))) == outside
    inside = snaps.where(F.col("snapshot_date").between(start, end))
    assert inside.groupBy("market", "market_sku", "snapshot_date", "location").count().where("count > 1").count() == 0
    added = inside.join(wh.read("market_products"), ["market", "market_sku"], "left_anti")
    known = read_table(spark, wh.base, "price_snapshots").join(
        read_table(spark, wh.base, "market_products"), ["market", "market_sku"], "left_anti")
    assert added.join(known, ["market", "market_sku"], "left_anti").count() == 0


def test_replaced_days_count_at_once_and_can_be_replaced_again(spark):
    wh = _warehouse(spark, data_dir("sf0.001"))
    first, last = wh.read("fuel_prices").agg(F.min("date"), F.max("date")).first()
    days = [first, first + dt.timedelta(days=1), last]
    whole = wh.read("fuel_prices").count()
    held = wh.read("fuel_prices").where(F.col("date").isin(days)).checkpoint()
    wh.replace_days("fuel_prices", held.limit(2), days)
    assert wh.read("fuel_prices").count() == whole - held.count() + 2
    wh.append("fuel_prices", held.limit(1))
    assert wh.read("fuel_prices").count() == whole - held.count() + 3
    wh.replace_days("fuel_prices", held, days)
    assert wh.read("fuel_prices").count() == whole
    wh.replace_days("fuel_prices", held, [])
    assert wh.read("fuel_prices").count() == whole


def _month(day, back=0):
    months = day.year * 12 + day.month - 1 - back
    return dt.date(months // 12, months % 12 + 1, 1)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_drivers_add_up_to_the_change_of_the_index(spark, scale):
    root = data_dir(scale)
    index = {(r["division"], r["month"]): r for r in daily_jobs.run_monthly_price_index(spark, root).collect()}
    drivers = daily_jobs.run_inflation_drivers(spark, root).collect()
    points, items = defaultdict(float), Counter()
    for r in drivers:
        points[r["month"]] += r["points"]
        items[r["division"], r["month"]] += r["items"]
    assert points
    for month, total in points.items():
        assert total == pytest.approx(100 * (index["all", month]["ratio"] - 1), abs=1e-4)
    assert all(index[key]["items"] == count for key, count in items.items())


def test_fuel_drivers_match_plain_means(spark):
    root = data_dir("sf0.001")
    logs = defaultdict(list)
    for r in read_table(spark, root, "fuel_prices").collect():
        if r["price"] and r["price"] > 0:
            logs[r["provider"], r["city"], r["fuel_type"], _month(r["date"])].append(math.log(r["price"]))
    mean = {k: sum(v) / len(v) for k, v in logs.items()}
    moves = defaultdict(list)
    for (*item, month), now in mean.items():
        if (*item, _month(month, 1)) in mean:
            moves[month, item[2]].append(now - mean[(*item, _month(month, 1))])
    got = {(r["month"], r["group_name"]): (r["items"], r["ratio"])
           for r in daily_jobs.run_inflation_drivers(spark, root).where("division = '07'").collect()}
    assert got.keys() == moves.keys()
    for key, found in moves.items():
        assert got[key] == (len(found), pytest.approx(math.exp(sum(found) / len(found))))


def test_keys_are_paired_by_their_hash(spark):
    stored = read_table(spark, data_dir("sf0.001"), "price_snapshots")
    pairs = repair_jobs._paired(stored, dedupe_snapshots(stored), ["market", "market_sku", "location", "snapshot_date"])
    assert "Sort [_groupingexpression" in pairs._jdf.queryExecution().executedPlan().toString()
    assert pairs.where("change is not null").isEmpty()
