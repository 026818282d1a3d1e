"""Anomaly reports over the stored fact tables, every day at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tezgah.operators import anomalies
from tezgah.plans.sqlparts import pct_sql
from tezgah.sources.tables import read_table


def run_market_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Top 20 grocery listings per day whose price moved more than 15% in the same city."""
    return anomalies.market_anomalies(read_table(spark, root, "price_snapshots"),
                                      read_table(spark, root, "market_products"))


def run_market_anomalies_any_city(spark: SparkSession, root: str) -> DataFrame:
    """The same list when a listing's rows pair across cities."""
    return anomalies.market_anomalies(read_table(spark, root, "price_snapshots"),
                                      read_table(spark, root, "market_products"),
                                      same_location=False)


def run_appliance_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Top 20 household SKUs per day that moved more than 10%."""
    return anomalies.appliance_anomalies(read_table(spark, root, "appliance_prices"))


def run_fuel_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Every pump price that moved more than 5% since the day before."""
    return anomalies.fuel_anomalies(read_table(spark, root, "fuel_prices"))


def _market_sql(same_location: bool) -> str:
    loc = "AND t.location IS NOT DISTINCT FROM y.location" if same_location else ""
    return f"""
WITH p AS (
  SELECT DISTINCT market, market_sku, location, snapshot_date AS d, price
  FROM price_snapshots WHERE price IS NOT NULL
), kept AS (
  SELECT t.d AS date, t.market, t.market_sku, t.price AS today, y.price AS yesterday
  FROM p t JOIN p y
    ON t.market = y.market AND t.market_sku = y.market_sku {loc} AND y.d = t.d - 1
  WHERE y.price > 0 AND abs(t.price - y.price) > 0.15 * y.price
), agg AS (
  SELECT date, market, market_sku, max(today) AS today, max(yesterday) AS yesterday
  FROM kept GROUP BY date, market, market_sku
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY date
      ORDER BY abs(today - yesterday) / yesterday DESC, market, market_sku) AS rn
  FROM agg
), names AS (SELECT DISTINCT market, market_sku, market_name FROM market_products)
SELECT r.date, r.market, r.market_sku,
       r.market || ' / ' || coalesce(substring(n.market_name, 1, 40), '') AS identifier,
       CAST(r.yesterday AS DECIMAL(10,2)) AS yesterday,
       CAST(r.today AS DECIMAL(10,2)) AS today,
       {pct_sql('r.today', 'r.yesterday', 2)} AS change_pct,
       CASE WHEN abs(r.today - r.yesterday) > 0.50 * r.yesterday
            THEN 'error' ELSE 'warning' END AS severity
FROM ranked r LEFT JOIN names n ON r.market = n.market AND r.market_sku = n.market_sku
WHERE rn <= 20
"""


# Top 20 same-city grocery price moves above 15% per day.
MARKET_ANOMALIES_SQL = _market_sql(True)

# Top 20 grocery price moves above 15% per day, pairing rows across cities.
MARKET_ANOMALIES_ANY_CITY_SQL = _market_sql(False)

# Top 20 household price moves above 10% per day.
APPLIANCE_ANOMALIES_SQL = f"""
WITH p AS (SELECT DISTINCT source, sku, date, price FROM appliance_prices WHERE price IS NOT NULL),
kept AS (
  SELECT t.date, t.source, t.sku, t.price AS today, y.price AS yesterday
  FROM p t JOIN p y ON t.source = y.source AND t.sku = y.sku AND y.date = t.date - 1
  WHERE y.price > 0 AND abs(t.price - y.price) > 0.10 * y.price
), agg AS (
  SELECT date, source, sku, max(today) AS today, max(yesterday) AS yesterday
  FROM kept GROUP BY date, source, sku
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY date
      ORDER BY abs(today - yesterday) / yesterday DESC, source, sku) AS rn
  FROM agg
), labels AS (
  SELECT date, source, sku, min(concat_ws(' ', brand, substring(model, 1, 35))) AS identifier
  FROM appliance_prices GROUP BY date, source, sku
)
SELECT r.date, r.source, r.sku, l.identifier,
       CAST(r.yesterday AS DECIMAL(12,2)) AS yesterday, CAST(r.today AS DECIMAL(12,2)) AS today,
       {pct_sql('r.today', 'r.yesterday', 2)} AS change_pct,
       CASE WHEN abs(r.today - r.yesterday) > 0.30 * r.yesterday
            THEN 'error' ELSE 'warning' END AS severity
FROM ranked r LEFT JOIN labels l ON r.date = l.date AND r.source = l.source AND r.sku = l.sku
WHERE rn <= 20
"""

# Every pump price move above 5% per day.
FUEL_ANOMALIES_SQL = f"""
WITH p AS (SELECT DISTINCT provider, city, fuel_type, date, price FROM fuel_prices
           WHERE price IS NOT NULL),
kept AS (
  SELECT t.date, t.provider, t.city, t.fuel_type, t.price AS today, y.price AS yesterday
  FROM p t JOIN p y ON t.provider = y.provider AND t.city = y.city
    AND t.fuel_type = y.fuel_type AND y.date = t.date - 1
  WHERE y.price > 0 AND abs(t.price - y.price) > 0.05 * y.price
), agg AS (
  SELECT date, provider, city, fuel_type, max(today) AS today, max(yesterday) AS yesterday
  FROM kept GROUP BY date, provider, city, fuel_type
)
SELECT date, provider, city, fuel_type,
       provider || ' / ' || city || ' / ' || fuel_type AS identifier,
       CAST(yesterday AS DECIMAL(8,3)) AS yesterday, CAST(today AS DECIMAL(8,3)) AS today,
       {pct_sql('today', 'yesterday', 3)} AS change_pct,
       CASE WHEN abs(today - yesterday) > 0.20 * yesterday THEN 'error' ELSE 'warning' END
         AS severity
FROM agg
"""
