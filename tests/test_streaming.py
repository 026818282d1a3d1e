"""Streaming jobs end equal to their batch counterparts and resume cleanly."""

import os
import tempfile

import pytest
from conftest import data_dir

from tezgah.plans import anomaly_reports as ar
from tezgah.sources.tables import read_table
from tezgah.streaming import feeds


def test_anomaly_feed_equals_batch_and_resumes(spark):
    root = data_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="tezgah-feed-")
    products = read_table(spark, root, "market_products")
    feeds.anomaly_feed(spark, root, products, out)
    got = feeds.read_anomaly_feed(spark, out)
    want = ar.run_market_anomalies(spark, root)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    # A restart finds nothing new and leaves the lists as they are.
    feeds.anomaly_feed(spark, root, products, out)
    assert feeds.read_anomaly_feed(spark, out).count() == want.count()
