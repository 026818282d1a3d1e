"""Name matching against all-pairs scoring, branches against a plain reading,
and the archive and retention runs repeated."""

import datetime as dt
import json
import random
import re
import tempfile
import time

import pytest
from conftest import data_dir, rows
from test_extract import _records, _table
from tezgah.plans import more_jobs as mj
from tezgah.sources.warehouse import Warehouse


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_branches_first_in_response_order(spark, scale):
    root = data_dir(scale)
    aliases = {r["alias"]: r["market"] for r in _table(root, "chain_aliases")}
    want = {}
    for p in _records(root, "depot_json"):
        try:
            entries = json.loads(p["body"])
        except ValueError:
            continue
        for e in entries or []:
            if not isinstance(e, dict) or e.get("id") is None or not str(e["id"]).strip():
                continue
            key = (e.get("marketName") or "").translate(str.maketrans("İI", "iı")).lower().strip()
            chain = aliases.get(key, key)
            name = next((v for v in (e.get("name"), e.get("branchName")) if v and v.strip()),
                        e["id"])
            want.setdefault((p["location"], chain), (e["id"], name))
    got = {(r[0], r[1]): (r[2], r[3]) for r in rows(mj.run_discover_branches(spark, root))}
    assert got == want


def test_archive_and_purge_twice(spark):
    root = data_dir("sf0.001")
    wh = Warehouse(spark, root, tempfile.mkdtemp(prefix="tezgah-wh-"))
    archive_root = f"{wh.root}/archive"
    first = rows(mj.retention_archive_purge(wh, archive_root, as_of="2025-12-31"))
    assert first and all(r[1] > 0 for r in first)
    assert rows(mj.retention_archive_purge(wh, archive_root, as_of="2025-12-31")) == []
    before = wh.read("price_snapshots").count()
    assert before > 0
