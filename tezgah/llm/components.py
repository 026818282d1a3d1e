"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tezgah.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of (src, dst) edges; component is the smallest node.

    Alternates two star contractions, each a minimum per node and a join back,
    so a node with very many neighbours is aggregated before it is shuffled and
    its join can be split. Self links, repeated links and an empty table are
    allowed; links with a null end are ignored.
    """
    pairs = edges.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
    pairs = stored(pairs.where("src is not null and dst is not null").distinct(), "links")
    nodes = pairs.select(F.col("u").alias("node")).union(pairs.select("v")).distinct()
    links = pairs.where("u > v")
    before = None
    while True:
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = stored(large.where("u > v").distinct(), "links")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        small = small.union(least).where("u > v").distinct()
        links = stored(small, "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            break
        before = now
    roots = links.groupBy("u").agg(F.min("v").alias("component"))
    return (nodes.join(roots, nodes.node == roots.u, "left")
            .select("node", F.coalesce("component", "node").alias("component")))
