"""Daily health checks over the stored tables: volumes, run failures, missing
items, the per-module report, its digest and the stored JSON documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tezgah.operators import health
from tezgah.plans.sqlparts import pct_sql
from tezgah.session import fresh_dir
from tezgah.sources.tables import read_table


def _tables(spark, root, *names):
    return [read_table(spark, root, n) for n in names]


def run_daily_volume(spark: SparkSession, root: str) -> DataFrame:
    """Rows per day of each fact against the day before, with the volume finding."""
    s, a, f = _tables(spark, root, "price_snapshots", "appliance_prices", "fuel_prices")
    return health.daily_volume(s, a, f)


def run_runs_without_success(spark: SparkSession, root: str) -> DataFrame:
    """Grocery and chain run keys that ran on a day but never succeeded."""
    return health.runs_without_success(read_table(spark, root, "scrape_runs"))


def run_expected_skus(spark: SparkSession, root: str) -> DataFrame:
    """The tracked basket as one expected row per (source, sku)."""
    return health.expected_skus(read_table(spark, root, "basket_slots"))


def run_missing_skus(spark: SparkSession, root: str) -> DataFrame:
    """Tracked SKUs without a price, for every day of the household fact."""
    b, a = _tables(spark, root, "basket_slots", "appliance_prices")
    return health.missing_skus(b, a)


def run_missing_fuel_cells(spark: SparkSession, root: str) -> DataFrame:
    """Expected (city, provider, fuel) cells without a pump price, every day."""
    s, f = _tables(spark, root, "fuel_sites", "fuel_prices")
    return health.missing_fuel_cells(s, f)


def run_tally_runs(spark: SparkSession, root: str) -> DataFrame:
    """Successful and failed runs per module and day."""
    return health.tally_runs(read_table(spark, root, "scrape_runs"))


def run_module_run_health(spark: SparkSession, root: str) -> DataFrame:
    """Products collected and failed runs per module and run date."""
    return health.module_run_health(read_table(spark, root, "scrape_runs"))


def module_reports(spark: SparkSession, root: str) -> DataFrame:
    return health.module_health(*_tables(
        spark, root, "price_snapshots", "market_products", "scrape_runs", "appliance_prices",
        "basket_slots", "fuel_sites", "fuel_prices"))


def run_module_health(spark: SparkSession, root: str) -> DataFrame:
    """One health report row per module and day."""
    return module_reports(spark, root)


def run_overall_health(spark: SparkSession, root: str) -> DataFrame:
    """Worst module status per day."""
    return health.overall_health(module_reports(spark, root))


def run_health_digest(spark: SparkSession, root: str) -> DataFrame:
    """Short text digest of each module report."""
    return health.health_digest(module_reports(spark, root))


def write_health_reports(reports: DataFrame, path: str) -> None:
    """Store one nested JSON document per day under ``path``, partitioned by
    day; rewriting a day replaces only that day's document."""
    docs = health.health_documents(reports)
    (docs.withColumn("day", F.col("date").cast("string")).repartition("day")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").json(path))


def read_health_reports(spark: SparkSession, path: str) -> DataFrame:
    """Stored documents as date, overall status and per-module counts."""
    schema = ("date date, overall_status string, modules array<struct<module_code:string,"
              "status:string,missing_count:int,anomaly_count:int>>, day string")
    docs = spark.read.schema(schema).json(path)
    return docs.select(
        "date", "overall_status",
        F.transform("modules", lambda m: m["module_code"]).alias("module_codes"),
        F.transform("modules", lambda m: m["missing_count"]).alias("missing_counts"),
        F.transform("modules", lambda m: m["anomaly_count"]).alias("anomaly_counts"))


def run_write_health_reports(spark: SparkSession, root: str) -> DataFrame:
    """Write the daily health documents to a new folder and read them back."""
    path = fresh_dir(spark, "health-reports")
    write_health_reports(module_reports(spark, root), path)
    return read_health_reports(spark, path)


# Rows per day of each fact over its whole date span, with the market finding.
DAILY_VOLUME_SQL = f"""
WITH c AS (
  SELECT 'market' AS fact, snapshot_date AS date, count(*) AS n FROM price_snapshots GROUP BY 2
  UNION ALL
  SELECT 'appliance', date, count(DISTINCT (source, sku)) FROM appliance_prices GROUP BY 2
  UNION ALL
  SELECT 'fuel', date, count(*) FROM fuel_prices GROUP BY 2
), spine AS (
  SELECT fact, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
  FROM c GROUP BY fact
), v AS (
  SELECT s.fact, s.date, coalesce(t.n, 0) AS today, coalesce(y.n, 0) AS yesterday
  FROM spine s LEFT JOIN c t ON t.fact = s.fact AND t.date = s.date
  LEFT JOIN c y ON y.fact = s.fact AND y.date = s.date - 1
)
SELECT fact, date, CAST(today AS BIGINT) AS today, CAST(yesterday AS BIGINT) AS yesterday,
  CASE WHEN yesterday > 0 THEN {pct_sql('today', 'yesterday', 0)} END AS change_pct,
  CASE WHEN fact <> 'market' THEN NULL WHEN today = 0 THEN 'error'
       WHEN yesterday > 0 AND abs(today - yesterday) > 0.20 * yesterday THEN 'warning'
       ELSE 'ok' END AS finding
FROM v
"""

# Grocery and chain run keys with runs on a day but none successful.
RUNS_WITHOUT_SUCCESS_SQL = """
SELECT run_date, market AS run_key FROM scrape_runs
WHERE (starts_with(market, 'm01:') OR starts_with(market, 'm05:'))
  AND NOT starts_with(market, 'm05:carsim')
GROUP BY run_date, market HAVING NOT bool_or(status = 'success')
"""

_EXPECTED = """
  SELECT source, sku, keyword, brand, model FROM (
    SELECT coalesce(source, 'carsim') AS source, sku, keyword,
           coalesce(brand, '?') AS brand, coalesce(model, '?') AS model,
           row_number() OVER (PARTITION BY coalesce(source, 'carsim'), sku
                              ORDER BY entry_pos DESC, slot DESC) AS rn
    FROM basket_slots) WHERE rn = 1
"""

# The basket as one expected row per (source, sku), last slot winning.
EXPECTED_SKUS_SQL = _EXPECTED

# Expected SKUs without a price on each day of appliance_prices.
MISSING_SKUS_SQL = f"""
WITH e AS ({_EXPECTED}), d AS (SELECT DISTINCT date FROM appliance_prices),
s AS (SELECT DISTINCT date, source, sku FROM appliance_prices)
SELECT d.date, e.source, e.sku,
  '[' || e.source || ':' || e.keyword || '] ' || e.brand || ' ' || substring(e.model, 1, 40)
    || ' (SKU ' || e.sku || ')' AS label
FROM e CROSS JOIN d
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.date = d.date AND s.source = e.source AND s.sku = e.sku)
"""

# Expected (city, provider, fuel) cells without a price on each day of fuel_prices.
MISSING_FUEL_CELLS_SQL = """
WITH p AS (SELECT * FROM (VALUES ('akyakit'), ('denizpetrol'), ('yolgaz')) t(provider)),
f AS (SELECT * FROM (VALUES ('gasoline_95'), ('diesel'), ('lpg')) t(fuel_type)),
c AS (SELECT DISTINCT city FROM fuel_sites), d AS (SELECT DISTINCT date FROM fuel_prices),
s AS (SELECT DISTINCT date, provider, city, fuel_type FROM fuel_prices)
SELECT d.date, p.provider, c.city, f.fuel_type,
  p.provider || ' / ' || c.city || ' / ' || f.fuel_type AS label
FROM d CROSS JOIN p CROSS JOIN c CROSS JOIN f
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.date = d.date AND s.provider = p.provider
                  AND s.city = c.city AND s.fuel_type = f.fuel_type)
"""

# Successful and failed runs per module prefix and day.
TALLY_RUNS_SQL = """
SELECT split_part(market, ':', 1) AS module, run_date,
  count(*) FILTER (WHERE status = 'success') AS successes,
  count(*) FILTER (WHERE status = 'failed') AS failures
FROM scrape_runs GROUP BY 1, 2
"""

# Per module and run date: runs, products, failed runs and a status.
MODULE_RUN_HEALTH_SQL = """
WITH d AS (SELECT DISTINCT run_date FROM scrape_runs),
m AS (SELECT * FROM (VALUES ('m01'), ('m05'), ('m07')) t(module)),
r AS (
  SELECT split_part(market, ':', 1) AS module, run_date, count(*) AS runs,
         sum(coalesce(products_scraped, 0)) AS products,
         count(*) FILTER (WHERE status = 'failed') AS failed_runs
  FROM scrape_runs WHERE position(':' IN market) > 0 GROUP BY 1, 2
)
SELECT m.module, d.run_date, CAST(coalesce(r.runs, 0) AS BIGINT) AS runs,
  CAST(coalesce(r.products, 0) AS BIGINT) AS products,
  CAST(coalesce(r.failed_runs, 0) AS BIGINT) AS failed_runs,
  CASE WHEN coalesce(r.failed_runs, 0) > 0 THEN 'error'
       WHEN coalesce(r.runs, 0) = 0 THEN 'warning' ELSE 'ok' END AS status
FROM m CROSS JOIN d LEFT JOIN r ON r.module = m.module AND r.run_date = d.run_date
"""
