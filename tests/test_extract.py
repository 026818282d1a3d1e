"""Payload readers against plain-Python readings of the same payloads."""

import datetime as dt
import json
import re
from decimal import Decimal, InvalidOperation, ROUND_HALF_EVEN

import duckdb
import pytest

from tezgah.operators import grocery_pages

SCALES = ["sf0.001", "odd"]


def _payloads(root, kind):
    con = duckdb.connect()
    return con.sql(f"SELECT * FROM read_parquet('{root}/payloads.parquet') WHERE kind = '{kind}' "
                   "ORDER BY seq").fetchall(), [d[0] for d in con.sql(
                       f"DESCRIBE SELECT * FROM read_parquet('{root}/payloads.parquet')").fetchall()]


def _table(root, name):
    con = duckdb.connect()
    rel = con.sql(f"SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return [dict(zip(rel.columns, r)) for r in rel.fetchall()]


def _records(root, kind):
    data, cols = _payloads(root, kind)
    return [dict(zip(cols, r)) for r in data]


def _num(v):
    if v is None or isinstance(v, bool):
        return None
    try:
        d = Decimal(str(v).strip())
    except InvalidOperation:
        return None
    return d if d.is_finite() else None


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return v if isinstance(v, str) else json.dumps(v)


def _same(got, want):
    norm = lambda rs: sorted((tuple((x.normalize() if isinstance(x, Decimal) else x) for x in r)
                              for r in rs), key=repr)
    g, w = norm(got), norm(want)
    assert len(g) == len(w), (len(g), len(w))
    for a, b in zip(g, w):
        assert a == b, (a, b)


def _search_offers(root):
    out = []
    for p in _records(root, "search_json"):
        try:
            body = json.loads(p["body"])
        except ValueError:
            continue
        for i, item in enumerate(body.get("content") or []):
            sku = _text(item.get("id"))
            title = item.get("title")
            name = sku if title is None or not title.strip() else title
            for j, d in enumerate(item.get("productDepotInfoList") or []):
                price = _num(d.get("price"))
                if price is None or price <= 0:
                    continue
                disc = None
                ratio = _num(d.get("discountRatio"))
                if d.get("discount") is True and ratio is not None and ratio != 0:
                    disc = (price * (1 - ratio / 100)).quantize(Decimal("0.01"), ROUND_HALF_EVEN)
                out.append((p["seq"], i, j, d.get("marketAdi"), sku, name,
                            item.get("brand") or None, item.get("refinedVolumeOrWeight") or None,
                            price, disc, True, p["run_date"], p["location"]))
    return out


def _nz(v):
    d = _num(v)
    return d if d is not None and d != 0 else None


def _lira(t):
    if t is None:
        return None
    return _num(re.sub(r"[₺\s.]", "", t).replace(",", "."))


def _cls(html, name):
    m = re.search(r"<[a-zA-Z][^>]*class=\"[^\"]*" + name + r"[^\"]*\"[^>]*>([^<]*)", html)
    return m.group(1) if m else None


def test_prices_inside_inner_tags(spark):
    """Made-up pages whose price sits in, or next to, another tag."""
    bodies = ['<p class="selling-price"><b>12,50</b> ₺</p>',
              '<span class="old-price">20,00</span><span class="selling-price"><span>₺</span>1.012,50</span><b>7</b>',
              '<div class="selling-price">3,25', '<div class="price">3,25</div>']
    pages = spark.createDataFrame(
        [(i, "product_html", "tazecik", "s", dt.date(2025, 1, 1), b) for i, b in enumerate(bodies)],
        "seq long, kind string, source string, sku string, run_date date, body string")
    got = {r["seq"]: (float(r["price"]), r["discounted_price"] and float(r["discounted_price"]))
           for r in grocery_pages.product_pages(pages).collect()}
    assert got == {0: (12.5, None), 1: (20.0, 1012.5), 2: (3.25, None)}


def _cells(line):
    return [c.strip() for c in re.split(r"\t| {2,}", line) if c.strip()]


def _pump(cell):
    if cell is None:
        return None
    m = re.search(r"(\d+)[,.](\d+)", cell)
    if not m:
        return None
    v = Decimal(f"{m.group(1)}.{m.group(2)}")
    return v if v > 0 else None


def _fold(s):
    return s.upper().translate(str.maketrans("ÇĞİÖŞÜ", "CGIOSU"))


def _at(cells, i):
    return cells[i] if i < len(cells) else None


def _sites(root):
    return _table(root, "fuel_sites")


def _city_fuel(root):
    sites = _sites(root)
    cities = {}
    for s in sites:
        if s["city_label"] is not None and s["city"] not in cities:
            cities[s["city"]] = (s["district"], s["city_label"].strip().upper())
    out = []
    for p in _records(root, "fuel_city_text"):
        lines = p["body"].splitlines()
        head = next((i for i, l in enumerate(lines)
                     if "V/Max" in l or "Kurşunsuz" in l or "KURSUN" in l.upper()), None)
        if head is None:
            continue
        for city, (district, label) in cities.items():
            line = next((l for l in lines[head + 1:] if label and label in l.upper()), None)
            if line is None:
                continue
            cells = _cells(line)
            for fuel, i in (("gasoline_95", 1), ("diesel", 2), ("lpg", 6)):
                v = _pump(_at(cells, i))
                if v is not None:
                    out.append((p["seq"], p["source"], city, district, fuel, v, p["run_date"]))
    return out


def _district_fuel(root):
    sites = {(s["city"], s["district"]): s for s in _sites(root)}
    out = []
    for p in _records(root, "fuel_district_text"):
        site = sites.get((p["location"], p["keyword"]))
        if site is None:
            continue
        target = _fold(site["district"].strip())
        lines = p["body"].splitlines()

        def prices(line):
            cells = _cells(line)
            return [(f, _pump(_at(cells, i))) for f, i in (("gasoline_95", 2), ("diesel", 3))
                    if _pump(_at(cells, i)) is not None]

        chosen, fallback = None, False
        for line in lines:
            if _fold(line).startswith(target) and prices(line):
                chosen = line
                break
        if chosen is None:
            for line in lines:
                if ("KDV'li" in line or "TL/L" in line) and prices(line):
                    chosen, fallback = line, True
                    break
        if chosen is None:
            continue
        for f, v in prices(chosen):
            out.append((p["seq"], p["source"], p["location"], p["keyword"], f, v, fallback,
                        p["run_date"]))
    return out


def _grid(root):
    sites = {(s["city"], s["district"]): s for s in _sites(root) if s["province_code"] is not None}
    out = []
    for p in _records(root, "fuel_grid_json"):
        site = sites.get((p["location"], p["keyword"]))
        if site is None:
            continue
        try:
            grid = json.loads(p["body"])
        except ValueError:
            continue
        if not isinstance(grid, list):
            continue
        county = _fold(site["county_name"].strip())
        found = {}
        lpg = None
        for row in grid:
            cells = [_text(c) for c in row] if isinstance(row, list) else []
            if cells and cells[0] is not None and _fold(cells[0].strip()) == county:
                for f, i in (("gasoline_95", 1), ("diesel", 2)):
                    v = _pump(_at(cells, i))
                    if v is not None:
                        found[f] = v
            if lpg is None and _pump(_at(cells, 7)) is not None and _pump(_at(cells, 1)) is None:
                lpg = _pump(_at(cells, 7))
        if lpg is not None:
            found["lpg"] = lpg
        for f, v in found.items():
            out.append((p["seq"], p["source"], p["location"], p["keyword"], f, v, p["run_date"]))
    return out


def _lpg(root):
    sites = {(s["city"], s["district"]) for s in _sites(root) if s["lpg_slug"] is not None}
    out = []
    for p in _records(root, "lpg_text"):
        if (p["location"], p["keyword"]) not in sites:
            continue
        for m in re.finditer(r"(\d+[.,]\d+)", p["body"]):
            v = Decimal(m.group(1).replace(",", "."))
            if 10 <= v <= 100:
                out.append((p["seq"], "denizpetrol", p["location"], p["keyword"], "lpg", v,
                            p["run_date"]))
                break
    return out
