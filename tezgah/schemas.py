"""Explicit schemas of the stored tables and the working record types."""

from __future__ import annotations

from pyspark.sql import types as T

# Working money type while validating; tables store their own scale.
MONEY = T.DecimalType(18, 6)


_TYPES = {
    "string": T.StringType(), "bigint": T.LongType(), "int": T.IntegerType(),
    "date": T.DateType(), "timestamp_ntz": T.TimestampNTZType(), "boolean": T.BooleanType(),
    "double": T.DoubleType(), "decimal(10,2)": T.DecimalType(10, 2),
    "decimal(12,2)": T.DecimalType(12, 2), "decimal(8,3)": T.DecimalType(8, 3),
    "decimal(18,6)": MONEY,
}


def _schema(columns: str) -> T.StructType:
    """A flat schema from 'name type, name type, ...' with the types above."""
    fields = []
    for part in columns.split(", "):
        name, type_name = part.strip().split(" ")
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


TABLE_SCHEMAS = {
    "payloads": _schema(
        "seq bigint, source string, kind string, run_date date, fetched_at timestamp_ntz, "
        "module string, location string, keyword string, coicop string, sku string, "
        "page int, body string"),
    "market_products": _schema(
        "market string, market_sku string, market_name string, market_url string, "
        "brand string, volume string, is_active boolean, product_id bigint"),
    "price_snapshots": _schema(
        "market string, market_sku string, snapshot_date date, location string, "
        "price decimal(10,2), discounted_price decimal(10,2), is_available boolean, "
        "scraped_at timestamp_ntz"),
    "appliance_prices": _schema(
        "coicop_code string, source string, sku string, brand string, model string, "
        "category string, price decimal(12,2), discounted_price decimal(12,2), date date, "
        "scraped_at timestamp_ntz"),
    "fuel_prices": _schema(
        "provider string, city string, district string, fuel_type string, "
        "price decimal(8,3), date date"),
    "scrape_runs": _schema(
        "market string, run_date date, started_at timestamp_ntz, finished_at timestamp_ntz, "
        "status string, products_scraped int, errors_count int, error_details string"),
    "basket_slots": _schema(
        "entry_pos int, source string, coicop string, keyword string, slot int, "
        "sku string, brand string, model string"),
    "fuel_sites": _schema(
        "city string, district string, city_label string, district_slug string, "
        "lpg_slug string, province_code string, county_name string"),
    "chain_aliases": _schema("alias string, market string"),
    "pinned_branches": _schema("city string, market string, depot_id string, name string"),
}

# The date column each fact is partitioned and range-scanned by.
DATE_COLUMNS = {
    "payloads": "run_date",
    "price_snapshots": "snapshot_date",
    "appliance_prices": "date",
    "fuel_prices": "date",
    "scrape_runs": "run_date",
}
