"""Pump prices read from the four kinds of fuel pages.

* city table text (one national table, a line per city),
* district text (a page per district),
* price grid JSON (a page per district, rows of cells),
* LPG supplier text (a page per district).

Pages are split into lines with ``split`` + ``posexplode`` and into cells
with :func:`tezgah.functions.text.table_cells`, all JVM-side. District pages
meet their site by an equi-join on (city, district). The city table is read
once per city: a line is matched to a city label by substring with
:func:`tezgah.operators.textjoin.contains_join`, so neither side is ever
paired with every row of the other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tezgah.functions.text import PUMP_NUMBER, place_fold, pump_price, strip, table_cells
from tezgah.operators.textjoin import contains_join
from tezgah.schemas import MONEY

# Cell positions of each fuel in the city table line, 0-based.
CITY_TABLE_CELLS = {"gasoline_95": 1, "diesel": 2, "lpg": 6}
# Cell positions in a district line.
DISTRICT_CELLS = {"gasoline_95": 2, "diesel": 3}
# Cell positions in a price grid row.
GRID_CELLS = {"gasoline_95": 1, "diesel": 2}
GRID_LPG_CELL = 7
# Markers of a fallback district line.
DISTRICT_FALLBACK_MARKERS = ("KDV'li", "TL/L")
# The LPG quote is the first decimal number within this range.
LPG_RANGE = (10, 100)
# The district provider that the LPG supplier's quotes complete.
LPG_PROVIDER = "denizpetrol"

QUOTE_COLUMNS = ["seq", "provider", "city", "district", "fuel_type", "price", "date"]



def ordered_sites(sites: DataFrame) -> DataFrame:
    """Fuel sites with ``site_order``, their position in the configured list."""
    file, row = F.input_file_name(), F.monotonically_increasing_id()
    placed = sites.withColumn("_place", F.struct(file.alias("file"), row.alias("row")))
    # One row per place: the list is small, so one task can number it.
    return placed.withColumn("site_order", F.row_number().over(Window.orderBy("_place"))).drop("_place")


def _lines(pages: DataFrame) -> DataFrame:
    return pages.select("*", F.posexplode(F.split("body", r"\r?\n")).alias("line_no", "line"))


def _fuel_rows(df: DataFrame, cells: Column, positions: dict[str, int]) -> DataFrame:
    """One row per fuel whose cell holds a price (``fuel_type``, ``price``)."""
    fuels = F.array(*[F.struct(F.lit(name).alias("fuel_type"),
                               pump_price(F.get(cells, pos)).alias("price"))
                      for name, pos in positions.items()])
    out = df.select("*", F.inline(fuels))
    return out.where(F.col("price").isNotNull())


def city_fuel(payloads: DataFrame, sites: DataFrame) -> DataFrame:
    """Gasoline, diesel and LPG per listed city from the national city table."""
    pages = payloads.where(F.col("kind") == "fuel_city_text").select(
        "seq", "source", "run_date", "body")
    lines = _lines(pages).drop("body")
    header = (F.col("line").contains("V/Max") | F.col("line").contains("Kurşunsuz")
              | F.upper("line").contains("KURSUN"))
    heads = lines.where(header).groupBy("seq").agg(F.min("line_no").alias("header_no"))
    body = lines.join(heads, "seq").where(F.col("line_no") > F.col("header_no")) \
        .select("seq", "source", "run_date", "line_no", "line",
                F.upper("line").alias("upper_line"))

    s = ordered_sites(sites).where(F.col("city_label").isNotNull())
    first = F.min_by(F.struct("district", F.upper(strip("city_label")).alias("label")),
                     F.col("site_order"))
    cities = s.groupBy("city").agg(first.alias("f")).select(
        "city", F.col("f.district").alias("district"), F.col("f.label").alias("label"))
    lines_up = body.select("seq", "line_no", "upper_line")
    hits = contains_join(lines_up, "upper_line", cities, "label") \
        .groupBy("seq", "city", "district").agg(F.min("line_no").alias("line_no"))
    chosen = hits.join(body, ["seq", "line_no"])
    rows = _fuel_rows(chosen, table_cells(F.col("line")), CITY_TABLE_CELLS)
    return rows.select("seq", F.col("source").alias("provider"), "city", "district",
                       "fuel_type", F.col("price").cast(MONEY), F.col("run_date").alias("date"))


def _site_pages(payloads: DataFrame, sites: DataFrame, kind: str) -> DataFrame:
    """Pages of ``kind`` with the fuel_sites row of their (city, district)."""
    pages = payloads.where(F.col("kind") == kind).select(
        "seq", "source", "run_date", "body", F.col("location").alias("city"),
        F.col("keyword").alias("district"))
    return pages.join(sites.drop("site_order") if "site_order" in sites.columns else sites,
                      ["city", "district"])


def district_fuel(payloads: DataFrame, sites: DataFrame) -> DataFrame:
    """Gasoline and diesel for a district from the district price page.

    The district's own line is the first whose folded text starts with the
    folded district name and holds a price; failing that, the first priced
    line marked as a price line is used and flagged ``is_fallback``.
    """
    pages = _site_pages(payloads, sites, "fuel_district_text")
    lines = _lines(pages).drop("body")
    cells = table_cells(F.col("line"))
    priced = F.exists(F.array(*[pump_price(F.get(cells, p)) for p in DISTRICT_CELLS.values()]),
                      lambda v: v.isNotNull())
    own = place_fold(F.col("line")).startswith(place_fold(strip(F.col("district"))))
    marked = F.col("line").contains(DISTRICT_FALLBACK_MARKERS[0]) | F.col("line").contains(
        DISTRICT_FALLBACK_MARKERS[1])
    lines = lines.where(priced & (own | marked)).withColumn("is_own", own)
    # Own lines rank before marked lines; then by line number.
    best = F.min_by(F.struct("line", "is_own"), F.struct((~F.col("is_own")).alias("k"), "line_no"))
    chosen = lines.groupBy("seq", "source", "run_date", "city", "district").agg(best.alias("b"))
    chosen = chosen.select("*", F.col("b.line").alias("line"),
                           (~F.col("b.is_own")).alias("is_fallback")).drop("b")
    rows = _fuel_rows(chosen, table_cells(F.col("line")), DISTRICT_CELLS)
    return rows.select("seq", F.col("source").alias("provider"), "city", "district",
                       "fuel_type", F.col("price").cast(MONEY), "is_fallback",
                       F.col("run_date").alias("date"))


def fuel_grid(payloads: DataFrame, sites: DataFrame) -> DataFrame:
    """County gasoline and diesel and province LPG from the price grid."""
    pages = _site_pages(payloads, sites.where(F.col("province_code").isNotNull()),
                        "fuel_grid_json")
    grid = pages.select("seq", "source", "run_date", "city", "district", "county_name",
                        F.from_json("body", "array<array<string>>").alias("grid"))
    county = place_fold(strip(F.col("county_name")))
    own_rows = F.filter("grid", lambda r: place_fold(strip(F.get(r, 0))) == county)

    def last_value(pos: int) -> Column:
        vals = F.filter(F.transform(own_rows, lambda r: pump_price(F.get(r, pos))),
                        lambda v: v.isNotNull())
        return F.get(vals, F.size(vals) - 1)

    lpg_rows = F.filter("grid", lambda r: pump_price(F.get(r, GRID_LPG_CELL)).isNotNull()
                        & pump_price(F.get(r, 1)).isNull())
    lpg = pump_price(F.get(F.get(lpg_rows, 0), GRID_LPG_CELL))
    values = [F.struct(F.lit(name).alias("fuel_type"), last_value(pos).alias("price"))
              for name, pos in GRID_CELLS.items()]
    values.append(F.struct(F.lit("lpg").alias("fuel_type"), lpg.alias("price")))
    rows = grid.select("*", F.inline(F.array(*values))).where(F.col("price").isNotNull())
    return rows.select("seq", F.col("source").alias("provider"), "city", "district",
                       "fuel_type", F.col("price").cast(MONEY), F.col("run_date").alias("date"))


def lpg_quotes(payloads: DataFrame, sites: DataFrame) -> DataFrame:
    """The LPG supplier's price, filed under the district provider."""
    pages = _site_pages(payloads, sites.where(F.col("lpg_slug").isNotNull()), "lpg_text")
    numbers = F.regexp_extract_all("body", F.lit(PUMP_NUMBER), F.lit(1))
    values = F.transform(numbers, lambda n: F.replace(n, F.lit(","), F.lit(".")).try_cast(MONEY))
    lo, hi = LPG_RANGE
    in_range = F.filter(values, lambda v: (v >= lo) & (v <= hi))
    out = pages.select("seq", "city", "district", "run_date", F.get(in_range, 0).alias("price"))
    return out.where(F.col("price").isNotNull()).select(
        "seq", F.lit(LPG_PROVIDER).alias("provider"), "city", "district",
        F.lit("lpg").alias("fuel_type"), "price", F.col("run_date").alias("date"))


def fuel_quotes(payloads: DataFrame, sites: DataFrame) -> DataFrame:
    """All quotes of the four page kinds as one bag of rows."""
    parts = [city_fuel(payloads, sites), district_fuel(payloads, sites).drop("is_fallback"),
             fuel_grid(payloads, sites), lpg_quotes(payloads, sites)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*QUOTE_COLUMNS)


