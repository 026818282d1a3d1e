"""Daily completeness checks, run-log summaries and the module health report.

Everything is computed for all days in one pass: each check produces a
per-day table, and the report is a join of those tables on the day. The set
of days is small (one row per calendar day), so where a check must list
"expected but absent" combinations it expands the expected items by the day
list, which is evaluated once as a scalar subquery and exploded in place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tezgah.operators import anomalies

# Providers and fuels whose pump prices are expected in every city, per day.
FUEL_PROVIDERS = ["akyakit", "denizpetrol", "yolgaz"]
FUEL_TYPES = ["gasoline_95", "diesel", "lpg"]

# Health report module codes, in report order, and what each one covers.
MARKET_MODULE = "01+05p1"
APPLIANCE_MODULE = "05p2+3"
FUEL_MODULE = "07"
MODULE_ORDER = [MARKET_MODULE, APPLIANCE_MODULE, FUEL_MODULE]

# Run-key prefixes of the collection modules.
RUN_MODULES = ["m01", "m05", "m07"]

DEFAULT_SOURCE = "carsim"


def day_list(df: DataFrame, date_col: str) -> Column:
    """Sorted distinct dates of ``df`` as one array, evaluated once."""
    return df.select(F.sort_array(F.collect_set(F.col(date_col)))).scalar()


def date_spine(df: DataFrame, date_col: str) -> DataFrame:
    """Every calendar day from the first to the last date of ``df``."""
    bounds = df.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi"))
    return bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias("date"))


def _pct_counts(today: Column, yesterday: Column) -> Column:
    t = today.cast("decimal(20,0)")
    y = yesterday.cast("decimal(20,0)")
    return F.when(yesterday > 0, F.round((t - y) * 100 / y, 1)).cast("decimal(8,1)")


def volume_by_day(facts: DataFrame, date_col: str, distinct_keys: list[str] | None = None,
                  days: DataFrame | None = None) -> DataFrame:
    """Rows per day (or distinct keys per day) over ``days`` (by default the table's
    whole date span), with the previous day's figure; empty days count 0."""
    if distinct_keys:
        counts = facts.groupBy(F.col(date_col).alias("date")).agg(
            F.count_distinct(*[F.col(k) for k in distinct_keys]).alias("n"))
    else:
        counts = facts.groupBy(F.col(date_col).alias("date")).agg(F.count(F.lit(1)).alias("n"))
    spine = date_spine(facts, date_col) if days is None else days
    prev = counts.select(F.date_add("date", 1).alias("date"), F.col("n").alias("prev_n"))
    out = spine.join(counts, "date", "left").join(prev, "date", "left")
    return out.select("date", F.coalesce("n", F.lit(0)).alias("today"),
                      F.coalesce("prev_n", F.lit(0)).alias("yesterday"))


def daily_volume(snapshots: DataFrame, appliances: DataFrame, fuel: DataFrame,
                 warn_change: float = 0.20, days: DataFrame | None = None) -> DataFrame:
    """Daily counts of each fact against the previous day, with the market
    volume finding: error on an empty day, warning on a move above 20%."""
    market = volume_by_day(snapshots, "snapshot_date", days=days).withColumn("fact", F.lit("market"))
    appl = volume_by_day(appliances, "date", ["source", "sku"], days).withColumn("fact", F.lit("appliance"))
    fuels = volume_by_day(fuel, "date", days=days).withColumn("fact", F.lit("fuel"))
    allv = market.unionByName(appl).unionByName(fuels)
    lim = F.lit(str(warn_change)).cast("decimal(6,4)")
    finding = F.when(F.col("fact") != "market", F.lit(None).cast("string")) \
        .when(F.col("today") == 0, "error") \
        .when((F.col("yesterday") > 0)
              & (F.abs(F.col("today") - F.col("yesterday")) > lim * F.col("yesterday")), "warning") \
        .otherwise("ok")
    return allv.select("fact", "date", F.col("today").cast("bigint"),
                       F.col("yesterday").cast("bigint"),
                       _pct_counts(F.col("today"), F.col("yesterday")).alias("change_pct"),
                       finding.alias("finding"))


def runs_without_success(runs: DataFrame, include=("m01:", "m05:"),
                         exclude=("m05:carsim",)) -> DataFrame:
    """Run keys with at least one run on a day and none with status 'success'."""
    key = F.col("market")
    keep = F.lit(False)
    for p in include:
        keep = keep | key.startswith(p)
    for p in exclude:
        keep = keep & ~key.startswith(p)
    per_key = runs.where(keep).groupBy("run_date", key.alias("run_key")).agg(
        F.bool_or(F.col("status") == "success").alias("ok"))
    return per_key.where(~F.col("ok")).select("run_date", "run_key")


def expected_skus(basket: DataFrame) -> DataFrame:
    """One expected row per (source, sku); the last slot by (entry_pos, slot)
    gives keyword, brand and model. Missing source means the marketplace,
    missing brand or model '?'."""
    slots = basket.select(
        F.coalesce("source", F.lit(DEFAULT_SOURCE)).alias("source"), "sku", "entry_pos", "slot",
        F.struct("keyword", F.coalesce("brand", F.lit("?")).alias("brand"),
                 F.coalesce("model", F.lit("?")).alias("model")).alias("v"))
    last = slots.groupBy("source", "sku").agg(
        F.max_by("v", F.struct("entry_pos", "slot")).alias("v"))
    return last.select("source", "sku", "v.keyword", "v.brand", "v.model")


def missing_skus(basket: DataFrame, prices: DataFrame, days: Column | None = None) -> DataFrame:
    """Expected SKUs without a price row of the same source on each of ``days``
    (an array of dates; by default the days of ``prices``); ``label`` names
    the item for the report."""
    exp = expected_skus(basket)
    days = day_list(prices, "date") if days is None else days
    grid = exp.select("*", F.explode(days).alias("date"))
    seen = prices.select("date", "source", "sku").distinct()
    missing = grid.join(seen, ["date", "source", "sku"], "left_anti")
    label = F.concat(F.lit("["), F.col("source"), F.lit(":"), F.col("keyword"), F.lit("] "),
                     F.col("brand"), F.lit(" "), F.substring("model", 1, 40),
                     F.lit(" (SKU "), F.col("sku"), F.lit(")"))
    return missing.select("date", "source", "sku", label.alias("label"))


def expected_fuel_cells(sites: DataFrame) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(p).alias("provider"), F.lit(f).alias("fuel_type"))
                      for p in FUEL_PROVIDERS for f in FUEL_TYPES])
    cities = sites.select("city").distinct()
    return cities.select("city", F.explode(pairs).alias("pf")).select(
        "pf.provider", "city", "pf.fuel_type")


def missing_fuel_cells(sites: DataFrame, prices: DataFrame) -> DataFrame:
    """(city, provider, fuel) combinations expected but absent on each day."""
    grid = expected_fuel_cells(sites).select("*", F.explode(day_list(prices, "date")).alias("date"))
    seen = prices.select("date", "provider", "city", "fuel_type").distinct()
    missing = grid.join(seen, ["date", "provider", "city", "fuel_type"], "left_anti")
    return missing.select("date", "provider", "city", "fuel_type",
                          F.concat_ws(" / ", "provider", "city", "fuel_type").alias("label"))


def tally_runs(runs: DataFrame) -> DataFrame:
    """Successful and failed runs per module (run key up to the first ':')
    and day; partial and pending runs count in neither."""
    return runs.groupBy(F.substring_index("market", ":", 1).alias("module"), "run_date").agg(
        F.count_if(F.col("status") == "success").alias("successes"),
        F.count_if(F.col("status") == "failed").alias("failures"))


def module_run_health(runs: DataFrame, modules=tuple(RUN_MODULES)) -> DataFrame:
    """Per module and every run date: runs, products collected (NULL as 0),
    failed runs and a status (error on a failure, warning with no runs)."""
    prefix = F.substring_index("market", ":", 1)
    per = runs.where(F.col("market").contains(":") & prefix.isin(list(modules))).groupBy(
        prefix.alias("module"), "run_date").agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum(F.coalesce("products_scraped", F.lit(0))).cast("bigint").alias("products"),
        F.count_if(F.col("status") == "failed").alias("failed_runs"))
    grid = runs.select("run_date").distinct().select(
        "run_date", F.explode(F.array(*[F.lit(m) for m in modules])).alias("module"))
    out = grid.join(per, ["module", "run_date"], "left")
    runs_c = F.coalesce("runs", F.lit(0)).cast("bigint")
    failed = F.coalesce("failed_runs", F.lit(0)).cast("bigint")
    return out.select("module", "run_date", runs_c.alias("runs"),
                      F.coalesce("products", F.lit(0)).cast("bigint").alias("products"),
                      failed.alias("failed_runs"),
                      F.when(failed > 0, "error").when(runs_c == 0, "warning")
                      .otherwise("ok").alias("status"))


def _ranked_anomalies(df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Anomaly rows as report structs, ordered by relative move then key."""
    ratio = F.abs(F.col("today") - F.col("yesterday")) / F.col("yesterday")
    return df.select(
        "date", "severity",
        F.struct(
            F.struct((-ratio).alias("r"), *[F.col(k) for k in key_cols]).alias("order"),
            F.struct("identifier",
                     F.col("yesterday").cast("decimal(12,3)").alias("yesterday"),
                     F.col("today").cast("decimal(12,3)").alias("today"),
                     "change_pct").alias("item")).alias("a"))


def _anomaly_lists(ranked: DataFrame) -> DataFrame:
    sev_item = F.struct(F.col("a.order"), F.col("severity"), F.col("a.item.identifier"),
                        F.col("a.item.change_pct"))
    return ranked.groupBy("date").agg(
        F.sort_array(F.collect_list("a")).alias("_a"),
        F.sort_array(F.collect_list(sev_item)).alias("_f"))


def _finding(code: str, text: Column) -> Column:
    return F.concat(F.lit(code + ": "), text)


def _signed_pct(c: Column) -> Column:
    """A one-place decimal percentage with its sign, such as '+5.7%' or '-16.6%'."""
    text = c.cast("decimal(8,1)").cast("string")
    return F.concat(F.when(c >= 0, F.lit("+")).otherwise(F.lit("")), text, F.lit("%"))


def module_health(snapshots: DataFrame, products: DataFrame, runs: DataFrame,
                  appliances: DataFrame, basket: DataFrame, sites: DataFrame,
                  fuel: DataFrame, day=None) -> DataFrame:
    """One report row per module and day, or the three rows of ``day`` alone,
    which read that day and the one before.

    Findings are codes followed by the item they concern: ``empty_day``,
    ``volume_change``, ``run_failed``, ``missing_sku``, ``missing_fuel``,
    ``price_change``. An empty day is an error (for the appliance and fuel
    modules only when items are expected) and suppresses the other findings,
    except missing appliance SKUs. Status is the worst finding.
    """
    only = None
    if day is not None:
        today = F.lit(str(day)).cast("date")
        snapshots = snapshots.where(F.col("snapshot_date").between(F.date_sub(today, 1), today))
        appliances, fuel = (df.where(F.col("date").between(F.date_sub(today, 1), today)) for df in (appliances, fuel))
        runs = runs.where(F.col("run_date") == today)
        only = runs.sparkSession.range(1).select(today.alias("date"))
    vol = daily_volume(snapshots, appliances, fuel, days=only)
    days = vol.select("date").distinct()

    # One number each from the configuration-sized basket and site tables.
    n_expected_skus = expected_skus(basket).count()
    n_expected_fuel = expected_fuel_cells(sites).count()

    failed = runs_without_success(runs).groupBy(F.col("run_date").alias("date")).agg(
        F.sort_array(F.collect_list("run_key")).alias("_missing"))
    miss_sku = missing_skus(basket, appliances, day_list(days, "date")).groupBy("date").agg(
        F.sort_array(F.collect_list("label")).alias("_missing"))
    miss_fuel = missing_fuel_cells(sites, fuel).groupBy("date").agg(
        F.sort_array(F.collect_list("label")).alias("_missing"))

    m_anom = _anomaly_lists(_ranked_anomalies(
        anomalies.market_anomalies(snapshots, products), ["market", "market_sku"]))
    a_anom = _anomaly_lists(_ranked_anomalies(
        anomalies.appliance_anomalies(appliances), ["source", "sku"]))
    f_anom = _anomaly_lists(_ranked_anomalies(
        anomalies.fuel_anomalies(fuel), ["provider", "city", "fuel_type"]))

    def build(code, fact, expected, missing_df, anom_df, missing_code, missing_severity,
              keep_missing_when_empty):
        v = vol.where(F.col("fact") == fact).select(
            "date", F.col("today").alias("records_today"),
            F.col("yesterday").alias("records_yesterday"), F.col("finding").alias("vol_finding"),
            F.col("change_pct").alias("vol_pct"))
        df = days.join(v, "date", "left").join(missing_df, "date", "left") \
            .join(anom_df, "date", "left")
        rec_today = F.coalesce("records_today", F.lit(0))
        exp = F.lit(expected).cast("bigint")
        empty = (rec_today == 0) if code == MARKET_MODULE else ((rec_today == 0) & (exp > 0))
        missing = F.coalesce("_missing", F.array().cast("array<string>"))
        missing = F.when(empty & F.lit(not keep_missing_when_empty),
                         F.array().cast("array<string>")).otherwise(missing)
        anoms = F.when(empty, F.array()).otherwise(
            F.coalesce(F.transform("_a", lambda a: a["item"]), F.array()))
        anom_f = F.when(empty, F.array()).otherwise(F.coalesce("_f", F.array()))
        anom_err = F.transform(F.filter(anom_f, lambda x: x["severity"] == "error"),
                               lambda x: _finding("price_change", F.concat(
                                   x["identifier"], F.lit(" "), _signed_pct(x["change_pct"]))))
        anom_warn = F.transform(F.filter(anom_f, lambda x: x["severity"] == "warning"),
                                lambda x: _finding("price_change", F.concat(
                                    x["identifier"], F.lit(" "), _signed_pct(x["change_pct"]))))
        missing_findings = F.transform(missing, lambda m: _finding(missing_code, m))
        empty_f = F.when(empty, F.array(F.lit("empty_day: no rows"))).otherwise(F.array())
        vol_warn = F.when(~empty & (F.col("vol_finding") == "warning"),
                          F.array(_finding("volume_change", _signed_pct(F.col("vol_pct"))))) \
            .otherwise(F.array()) if code == MARKET_MODULE else F.array().cast("array<string>")
        if missing_severity == "error":
            errors = F.concat(empty_f, missing_findings, anom_err)
            warnings = F.concat(vol_warn, anom_warn)
        else:
            errors = F.concat(empty_f, anom_err)
            warnings = F.concat(vol_warn, missing_findings, anom_warn)
        status = F.when(F.size(errors) > 0, "error").when(F.size(warnings) > 0, "warning") \
            .otherwise("ok")
        return df.select(
            "date", F.lit(code).alias("module_code"), status.alias("status"),
            rec_today.cast("bigint").alias("records_today"),
            F.coalesce("records_yesterday", F.lit(0)).cast("bigint").alias("records_yesterday"),
            exp.alias("expected"), missing.alias("missing"),
            anoms.cast("array<struct<identifier:string,yesterday:decimal(12,3),"
                       "today:decimal(12,3),change_pct:decimal(8,1)>>").alias("anomalies"),
            warnings.cast("array<string>").alias("warnings"),
            errors.cast("array<string>").alias("errors"))

    market = build(MARKET_MODULE, "market", 0, failed, m_anom, "run_failed", "error", False)
    appl = build(APPLIANCE_MODULE, "appliance", n_expected_skus, miss_sku, a_anom,
                 "missing_sku", "warning", True)
    fuels = build(FUEL_MODULE, "fuel", n_expected_fuel, miss_fuel, f_anom,
                  "missing_fuel", "warning", False)
    return market.unionByName(appl).unionByName(fuels)


def findings(reports: DataFrame) -> DataFrame:
    """One row per finding of the module reports."""
    def finding(severity, kind, identifier=None, change=None):
        return F.struct(severity.alias("severity"), F.lit(kind).alias("kind") if isinstance(kind, str) else kind.alias("kind"),
                        (F.lit(None) if identifier is None else identifier).cast("string").alias("identifier"),
                        (F.lit(None) if change is None else change).cast("decimal(8,1)").alias("change_pct"))

    error, warning = F.lit("error"), F.lit("warning")
    market = F.col("module_code") == MARKET_MODULE
    empty = F.transform(F.filter("errors", lambda e: e.startswith("empty_day:")), lambda e: finding(error, "empty_day"))
    volume = F.transform(F.filter("warnings", lambda w: w.startswith("volume_change:")),
                         lambda w: finding(warning, "volume"))
    missing = F.transform("missing", lambda m: finding(
        F.when(market, error).otherwise(warning), F.when(market, "no_success").otherwise("missing"), m))
    moved = F.transform("anomalies", lambda a: finding(
        F.when(F.array_contains("errors", _finding("price_change", F.concat(
            a["identifier"], F.lit(" "), _signed_pct(a["change_pct"])))), error).otherwise(warning),
        "anomaly", a["identifier"], a["change_pct"]))
    return reports.select("date", "module_code", F.explode(F.concat(empty, volume, missing, moved)).alias("f")) \
        .select("date", "module_code", "f.*")


def overall_health(reports: DataFrame) -> DataFrame:
    """Worst module status per day and the number of module rows. A module
    row without a known status means its check could not be computed, and
    the job fails rather than leaving it out."""
    rank = severity_rank(F.col("status"))
    per = reports.groupBy("date").agg(F.max(rank).alias("r"),
                                      F.count_if(rank.isNull()).alias("unknown"),
                                      F.count(F.lit(1)).alias("modules"))
    status = F.when(F.col("unknown") > 0, F.raise_error(F.lit("a module check has no status"))) \
        .when(F.col("r") == 2, "error").when(F.col("r") == 1, "warning").otherwise("ok")
    return per.select("date", status.cast("string").alias("status"), F.col("modules").cast("int"))


def health_digest(reports: DataFrame, n_missing: int = 5, n_anomalies: int = 3) -> DataFrame:
    """Short text digest of each module report."""
    coverage = F.when(F.col("expected") == 0, F.col("records_today").cast("string")).otherwise(
        F.concat(F.col("records_today").cast("string"), F.lit("/"),
                 F.col("expected").cast("string")))
    change = F.when((F.col("records_today") > 0) & (F.col("records_yesterday") > 0),
                    F.col("records_today") - F.col("records_yesterday"))
    first_anoms = F.transform(F.slice("anomalies", 1, n_anomalies), lambda a: F.concat(
        a["identifier"], F.lit(" "), _signed_pct(a["change_pct"])))
    return reports.select(
        "date", "module_code", "status", coverage.alias("coverage"),
        change.cast("bigint").alias("count_change"),
        F.slice("missing", 1, n_missing).alias("first_missing"),
        F.greatest(F.lit(0), F.size("missing") - n_missing).cast("int").alias("more_missing"),
        first_anoms.alias("first_anomalies"),
        F.greatest(F.lit(0), F.size("anomalies") - n_anomalies).cast("int").alias("more_anomalies"))


def health_documents(reports: DataFrame) -> DataFrame:
    """One nested document per day: overall status and the module reports in
    report order, each with its missing and anomaly counts."""
    order = F.when(F.col("module_code") == MARKET_MODULE, 0) \
        .when(F.col("module_code") == APPLIANCE_MODULE, 1).otherwise(2)
    mod = reports.select(
        "date", "status",
        F.struct(order.alias("pos"), F.struct(
            "module_code", "status", "records_today", "records_yesterday", "expected",
            "missing", "anomalies", "warnings", "errors",
            F.size("missing").alias("missing_count"),
            F.size("anomalies").alias("anomaly_count")).alias("m")).alias("mm"))
    rank = F.when(F.col("status") == "error", 2).when(F.col("status") == "warning", 1).otherwise(0)
    per = mod.groupBy("date").agg(F.max(rank).alias("r"),
                                  F.sort_array(F.collect_list("mm")).alias("mods"))
    return per.select(
        "date",
        F.when(F.col("r") == 2, "error").when(F.col("r") == 1, "warning").otherwise("ok")
        .alias("overall_status"),
        F.transform("mods", lambda x: x["m"]).alias("modules"))


def severity_rank(c: Column) -> Column:
    """error 2, warning 1, ok 0; anything else NULL."""
    return F.when(c == "error", 2).when(c == "warning", 1).when(c == "ok", 0)
