"""Nearest branches per city and chain from landed nearest-branch responses.

A response lists branches nearest first, so response order stands for
distance. The first entry per (city, canonical chain), across the city's
responses in arrival order, is a partial-aggregating ``min_by``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tezgah.functions.text import blank_to_null, is_blank
from tezgah.operators.offers import canonical_chain, first_by

DEPOT_SCHEMA = "array<struct<id string, marketName string, name string, branchName string>>"


def depot_entries(payloads: DataFrame, aliases: DataFrame) -> DataFrame:
    """Every branch entry with a non-blank id: city, chain, depot_id,
    branch_name, seq and its position in the response."""
    d = payloads.where(F.col("kind") == "depot_json").select(
        "seq", F.col("location").alias("city"),
        F.posexplode(F.from_json("body", DEPOT_SCHEMA)).alias("pos", "e"))
    d = d.where(~is_blank(F.col("e.id"))).select(
        "seq", "pos", "city", F.col("e.marketName").alias("market"),
        F.col("e.id").alias("depot_id"),
        F.coalesce(blank_to_null(F.col("e.name")), blank_to_null(F.col("e.branchName")),
                   F.col("e.id")).alias("branch_name"))
    return canonical_chain(d, aliases).withColumnRenamed("market", "chain")


def discover_branches(payloads: DataFrame, aliases: DataFrame) -> DataFrame:
    """The nearest branch per city and chain with its display name."""
    first = first_by(depot_entries(payloads, aliases).select(
        "city", "chain", "seq", "pos", "depot_id", "branch_name"), ["city", "chain"], ["seq", "pos"])
    return first.select("city", "chain", "depot_id", "branch_name")


def nearest_branches(payloads: DataFrame, aliases: DataFrame) -> DataFrame:
    """The nearest branch id per city and chain."""
    return discover_branches(payloads, aliases).select("city", "chain", "depot_id")


def resolve_depots(payloads: DataFrame, aliases: DataFrame, pinned: DataFrame) -> DataFrame:
    """Branch ids to query per city and chain, decided for each city as a whole.

    A city with any row in ``pinned`` (city, market, depot_id) uses its pins
    alone, and only those with an id; every other city its nearest branches.
    """
    pins = pinned.where(~is_blank(F.col("depot_id"))).select("city", F.col("market").alias("chain"), "depot_id")
    near = nearest_branches(payloads, aliases).join(pinned.select("city").distinct(), "city", "left_anti")
    return pins.unionByName(near)
