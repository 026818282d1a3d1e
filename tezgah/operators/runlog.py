"""Run log rows of collection attempts, as appended to ``scrape_runs``.

Each attempt is one (run key, run_date): grocery per city and chain,
household per basket entry, fuel per provider. Counts come from grouped
aggregates of the validated rows; the attempt's time span is the first and
last ``fetched_at`` of its payloads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUN_COLUMNS = ["run_key", "run_date", "started_at", "finished_at", "status",
               "products_scraped", "errors_count"]


def _status(errors: Column, empty_status: str, rows: Column) -> Column:
    return (F.when(rows == 0, F.lit(empty_status))
            .when(errors > 0, F.lit("partial")).otherwise(F.lit("success")))


def _counts(checked: DataFrame, keys: list[str]) -> DataFrame:
    return checked.groupBy(*keys).agg(
        F.count_if(F.col("valid")).cast("int").alias("products_scraped"),
        F.count_if(~F.col("valid")).cast("int").alias("errors_count"))


def _finish(attempts: DataFrame, counts: DataFrame, keys: list[str], null_safe: set[str],
            empty_status: str) -> DataFrame:
    c = counts.select(*[F.col(k).alias(f"_c_{k}") for k in keys], "products_scraped",
                      "errors_count")
    cond = None
    for k in keys:
        e = attempts[k].eqNullSafe(c[f"_c_{k}"]) if k in null_safe else attempts[k] == c[f"_c_{k}"]
        cond = e if cond is None else cond & e
    df = attempts.join(c, cond, "left")
    ok = F.coalesce("products_scraped", F.lit(0)).cast("int")
    bad = F.coalesce("errors_count", F.lit(0)).cast("int")
    return df.select("run_key", "run_date", "started_at", "finished_at",
                     _status(bad, empty_status, ok + bad).alias("status"),
                     ok.alias("products_scraped"), bad.alias("errors_count"))


def grocery_runs(canonical: DataFrame, checked: DataFrame) -> DataFrame:
    """One row per (run_date, city, chain) of the search offers."""
    keys = ["snapshot_date", "location", "market"]
    attempts = canonical.groupBy(*keys).agg(
        F.min("fetched_at").alias("started_at"), F.max("fetched_at").alias("finished_at"))
    attempts = attempts.withColumn(
        "run_key", F.concat(F.lit("m01:"), F.coalesce("location", F.lit("")), F.lit(":"), "market")
    ).withColumn("run_date", F.col("snapshot_date"))
    return _finish(attempts, _counts(checked, keys), keys, {"location"}, "success")


def household_runs(pages: DataFrame, checked: DataFrame) -> DataFrame:
    """One row per basket entry and run_date with listing pages.

    ``pages`` has entry_pos, source, coicop, keyword, date and fetched_at;
    ``checked`` has entry_pos, date and valid.
    """
    keys = ["entry_pos", "date"]
    attempts = pages.groupBy(*keys, "source", "coicop", "keyword").agg(
        F.min("fetched_at").alias("started_at"), F.max("fetched_at").alias("finished_at"))
    attempts = attempts.withColumn(
        "run_key", F.concat_ws(":", F.lit("m05"), "source", "coicop", "keyword")
    ).withColumn("run_date", F.col("date"))
    return _finish(attempts, _counts(checked, keys), keys, set(), "success")


def fuel_runs(pages: DataFrame, quotes: DataFrame) -> DataFrame:
    """One row per provider and run_date with fuel pages; no quote is partial.

    ``pages`` has provider, date and fetched_at; ``quotes`` has provider,
    date and valid.
    """
    keys = ["provider", "date"]
    attempts = pages.groupBy(*keys).agg(
        F.min("fetched_at").alias("started_at"), F.max("fetched_at").alias("finished_at"))
    attempts = attempts.withColumn("run_key", F.concat(F.lit("m07:"), "provider")) \
        .withColumn("run_date", F.col("date"))
    return _finish(attempts, _counts(quotes, keys), keys, set(), "partial")


def as_scrape_runs(runs: DataFrame) -> DataFrame:
    """Run rows in the stored run log's columns."""
    return runs.select(
        F.col("run_key").alias("market"), "run_date", "started_at", "finished_at", "status",
        "products_scraped", "errors_count", F.lit(None).cast("string").alias("error_details"))
