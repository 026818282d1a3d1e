"""Price periods, the monthly consumer price index and what drives it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tezgah.operators.history import dedupe_snapshots

# Weight of each spending division in the overall index.
WEIGHTS = {"01": 24.44, "05": 7.92, "07": 16.62}


def price_periods(snapshots: DataFrame) -> DataFrame:
    """One row per longest run of consecutive days on which a listing's price,
    discount and availability in a city stay the same."""
    place = ["market", "market_sku", "location"]
    state = ["price", "discounted_price", "is_available"]
    # Within one state, consecutive days keep the same distance to their rank.
    rank = F.row_number().over(Window.partitionBy(*place, *state).orderBy("snapshot_date"))
    runs = dedupe_snapshots(snapshots).withColumn("start", F.date_sub("snapshot_date", rank))
    return runs.groupBy(*place, *state, "start").agg(
        F.min("snapshot_date").alias("valid_from"), F.max("snapshot_date").alias("valid_to"),
        F.count(F.lit(1)).cast("int").alias("days")).select(*place, "valid_from", "valid_to", "days", *state)


def _paid(df: DataFrame, division: str, keys: list[str], date: str, price: Column, group: str) -> DataFrame:
    """The log of each positive price paid, by item and month, with the group that the item was in on that day."""
    names = [F.col(k).alias(f"k{i}") for i, k in enumerate(keys)]
    return df.where(price > 0).select(F.lit(division).alias("division"), *names, F.trunc(date, "month").alias("month"),
                                      F.struct(F.col(date).alias("date"), F.col(group).alias("name")).alias("group"),
                                      F.ln(price.cast("double")).alias("log"))


def _moves(snapshots: DataFrame, appliances: DataFrame, fuel: DataFrame) -> DataFrame:
    """Each item's months, with the log of its price change where it was priced in the month before too."""
    price = F.when(F.col("discounted_price") > 0, F.col("discounted_price")).otherwise(F.col("price"))
    paid = _paid(dedupe_snapshots(snapshots), "01", ["market", "market_sku", "location"], "snapshot_date", price, "market") \
        .unionByName(_paid(appliances, "05", ["source", "sku"], "date", price, "coicop_code"), allowMissingColumns=True) \
        .unionByName(_paid(fuel, "07", ["provider", "city", "fuel_type"], "date", F.col("price"), "fuel_type"))
    item = ["division", "k0", "k1", "k2"]
    monthly = paid.groupBy(*item, "month").agg(F.avg("log").alias("log"), F.max("group")["name"].alias("group_name"))
    before = Window.partitionBy(*item).orderBy("month")
    linked = F.lag("month").over(before) == F.add_months("month", -1)
    return monthly.withColumn("move", F.when(linked, F.col("log") - F.lag("log").over(before)))


def _weight() -> Column:
    return F.element_at(F.create_map(*[F.lit(x) for pair in WEIGHTS.items() for x in pair]), F.col("division"))


def monthly_price_index(snapshots: DataFrame, appliances: DataFrame, fuel: DataFrame) -> DataFrame:
    """Chained index per division and month (first month 100) and their weighted mean, 'all'.

    A month's ratio is the geometric mean of the price changes of the items priced
    in that month and the one before; without any it is 1.
    """
    appliances = appliances.withColumn("coicop_code", F.lit(None).cast("string"))  # no groups are needed
    return _chained(_moves(snapshots, appliances, fuel).groupBy("division", "month").agg(
        F.avg("move").alias("move"), F.count("move").alias("items")))


def _chained(found: DataFrame) -> DataFrame:
    """The index from one row per division and month with its mean move and number of items."""
    months = found.groupBy("division").agg(F.min("month").alias("first"), F.max("month").alias("last")).select(
        "division", "first", F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    steps = months.join(found, ["division", "month"], "left").withColumn("move", F.coalesce("move", F.lit(0.0)))
    so_far = F.sum("move").over(Window.partitionBy("division").orderBy("month"))
    parts = steps.select("division", "month", (100 * F.exp(so_far)).alias("index_value"),
                         F.when(F.col("month") > F.col("first"), F.exp("move")).alias("ratio"),
                         F.coalesce("items", F.lit(0)).alias("items"))
    whole = parts.groupBy("month").agg((F.sum(_weight() * F.col("index_value")) / F.sum(_weight())).alias("index_value"),
                                       F.sum("items").alias("items"))
    whole = whole.select(F.lit("all").alias("division"), "month", "index_value", "items")
    last = F.lag("index_value").over(Window.partitionBy("division").orderBy("month"))
    return parts.unionByName(whole.withColumn("ratio", F.col("index_value") / last))


def inflation_drivers(snapshots: DataFrame, appliances: DataFrame, fuel: DataFrame) -> DataFrame:
    """Percentage points that each chain, household class and fuel adds to a month's change of the overall index.

    The points of a month add up to that change: a division's share of it is split
    by the log moves of its items, and the logarithmic mean of its old and new index
    turns these back into index points. A household item belongs to the class of its
    last price in the month. Months in which a division joins or leaves have no
    rows, as the overall index then also moves by the mixture. The facts are read
    once: their sums per group, a few rows a month, are checkpointed.
    """
    groups = _moves(snapshots, appliances, fuel).groupBy("division", "month", "group_name").agg(
        F.sum("move").alias("total"), F.count("move").alias("items")).checkpoint()
    index = _chained(groups.groupBy("division", "month").agg(
        (F.sum("total") / F.nullif(F.sum("items"), F.lit(0))).alias("move"), F.sum("items").alias("items")))
    in_time = Window.partitionBy("division").orderBy("month")
    index = index.withColumn("before", F.lag("index_value").over(in_time)).checkpoint()
    parts = index.where(F.col("division") != "all")
    shares = parts.groupBy("month").agg(F.sum(_weight()).alias("weights"),
                                        F.sort_array(F.collect_list("division")).alias("divisions"))
    whole = index.where(F.col("division") == "all").join(shares, "month").select(
        "month", "weights", F.col("before").alias("whole_before"),
        (F.col("divisions") == F.lag("divisions").over(in_time)).alias("alike")).where("alike")
    now, before = F.col("index_value"), F.col("before")
    mean = F.when(now == before, now).otherwise((now - before) / F.ln(now / before))
    points = (100 * _weight() / F.col("weights") * mean / F.col("whole_before") * F.col("total") / F.col("all_items"))
    return groups.where(F.col("items") > 0).join(
        parts.select("division", "month", "index_value", "before", F.col("items").alias("all_items")),
        ["division", "month"]).join(whole, "month").select(
        "month", "division", "group_name", "items", F.exp(F.col("total") / F.col("items")).alias("ratio"),
        F.round(points, 6).alias("points"))
