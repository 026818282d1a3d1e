"""Product groups, price levels, listing changes and promotions against plain Python."""

import datetime as dt
import math
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from conftest import data_dir, rows

from tezgah.operators import history, promotions
from tezgah.session import shared_dir
from tezgah.sources.tables import read_table

LISTING = "market string, market_sku string, market_name string, brand string, volume string, product_id long"


@pytest.fixture(autouse=True)
def folder(spark):
    shared_dir(spark)


def test_promotions_against_earlier_prices(spark):
    rng = random.Random(2)
    data = []
    for item in range(12):
        for day in sorted(rng.sample(range(100), 50)):
            price = Decimal(rng.randint(10, 20))
            data.append(("m", str(item), dt.date(2025, 9, 1) + dt.timedelta(day), rng.choice(["x", None]), price,
                         rng.choice([None, Decimal(0), price - rng.randint(0, 5)]), True, dt.datetime(2025, 1, 1)))
    schema = ("market string, market_sku string, snapshot_date date, location string, price decimal(10,2), "
              "discounted_price decimal(10,2), is_available boolean, scraped_at timestamp_ntz")
    got = rows(promotions.audit_discounts(spark.createDataFrame(data, schema)))
    want, items = [], defaultdict(list)
    for r in data:
        items[r[0], r[1], r[3]].append((r[2], r[4], r[5] if r[5] and 0 < r[5] < r[4] else None))
    for item, days in items.items():
        for i, (day, price, off) in enumerate(days):
            if off is None or i and days[i - 1][2] is not None:
                continue
            last = next((j for j in range(i, len(days)) if j + 1 == len(days) or days[j + 1][2] is None))
            low = min((o or p for d, p, o in days if 0 < (day - d).days <= 30), default=None)
            want.append((*item, day, days[last][0], price, off, round(100 * float(price - off) / float(price), 6), low,
                         low and round(100 * float(low - off) / float(low), 6), low and off < low))
    first = lambda r: repr(r[:4])
    assert sorted(got, key=first) == sorted(want, key=first)


def test_repeated_snapshots_are_found_by_their_hash(spark):
    snaps = read_table(spark, data_dir("sf0.001"), "price_snapshots")
    found = history.dedupe_snapshots(snaps.union(snaps))
    assert "Sort [_groupingexpression" in found._jdf.queryExecution().executedPlan().toString()
    assert found.columns == snaps.columns and found.count() == snaps.select(*history.SNAPSHOT_KEY).distinct().count()
