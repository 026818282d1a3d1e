"""Documents whose sets of word shingles overlap enough, found by sparse matrix products.

Think of a matrix with a row for each document and a column for each shingle.
Its product with its own transpose counts the shingles that two documents
share. Only the part of that product that can matter is computed:

1. Shingles get one global order: those found in many documents come last.
2. A document enters with the first few columns of that order, as many as it
   cannot do without if it overlaps any other document enough.
3. Overlap counts accumulate per pair over those columns, and a pair whose
   count stays below the bound that both set sizes imply is dropped.
4. Pairs that remain are counted over whole sets.

Documents that consist mostly of frequent shingles, such as a large family of
edited copies, would give very many pairs. They are compared in blocks by dense
products instead, and a block only reports links that join its documents up.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tezgah.llm.components import connected_components
from tezgah.llm.shingles import shingle_set
from tezgah.llm.storage import expect_long_texts, stored

FREQUENT = 64
"""Documents that hold a shingle before it counts as frequent."""
MOST_FREQUENT = 1 << 20
"""Most frequent shingles that are put last; beyond that, order only costs time."""
BLOCK = 256
"""Documents on each side of a dense product."""
SLOTS = 1 << 20
"""Rows, at most, of the broadcast table that spares documents without a candidate."""


class Frequent(NamedTuple):
    """Leading bits of frequent shingles, sorted, and how many bits were cut off."""

    short: np.ndarray
    cut: int

    def has(self, found: np.ndarray) -> np.ndarray:
        if not len(self.short):
            return np.zeros(len(found), bool)
        short = found >> np.uint64(self.cut)
        return self.short[np.minimum(np.searchsorted(self.short, short), len(self.short) - 1)] == short


def frequent_shingles(docs: DataFrame, width: int, at_least: int = FREQUENT) -> Frequent:
    """The shingles found in many documents, counted over all rows.

    Tasks send their shingles as packed 3-byte remainders, one row per bucket.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bits = max(8, math.ceil(math.log2(16 * partitions)))

    def pack(sets: list[np.ndarray]) -> pd.DataFrame:
        short = np.sort(np.concatenate(sets) >> np.uint64(40 - bits))
        bucket = (short >> np.uint64(24)).astype(np.int64)
        low = (short & np.uint64(0xFFFFFF)).astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3]
        cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
        ends = np.append(cuts[1:], len(bucket))
        return pd.DataFrame({"bucket": bucket[cuts].astype(np.int32),
                             "low": [low[a:b].tobytes() for a, b in zip(cuts, ends)]})

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            for text in batch["text"]:
                found = shingle_set(text, width)
                if len(found):
                    held.append(found)
                    size += len(found)
                if size > 1_000_000:
                    yield pack(held)
                    held, size = [], 0
        if held:
            yield pack(held)

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        low = np.frombuffer(b"".join(rows["low"]), np.uint8).reshape(-1, 3).astype(np.int64)
        values, seen = np.unique(low @ np.array([1, 1 << 8, 1 << 16]), return_counts=True)
        keep = seen >= at_least
        return pd.DataFrame({"short": (int(rows["bucket"].iloc[0]) << 24) + values[keep],
                             "seen": seen[keep]})

    packed = docs.select("text").mapInPandas(spread, "bucket int, low binary")
    top = (packed.groupBy("bucket").applyInPandas(count, "short long, seen long")
           .orderBy(F.desc("seen"), "short").limit(MOST_FREQUENT).select("short"))
    return Frequent(np.sort(top.toPandas()["short"].to_numpy(np.uint64)), 40 - bits)


def _leading_columns(docs: DataFrame, width: int, percent: int, frequent: Frequent) -> DataFrame:
    """Per document its set size, a key of its set, and the columns it enters with.

    The columns are null where the same task has seen the same set before.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def lead(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[bytes] = set()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                found = shingle_set(text, width)
                size = len(found)
                if not size or pd.isna(doc_id):
                    rows.append((doc_id, size, None, None, None))
                    continue
                key = xxhash.xxh3_128_digest(found.tobytes())
                if key in seen:
                    rows.append((doc_id, size, key, None, None))
                    continue
                seen.add(key)
                last = shared.value.has(found)
                enter = size - -(-percent * size // 100) + 1
                rare = found[~last][:enter]
                common = found[last][:enter - len(rare)]
                rows.append((doc_id, size, key, rare.view(np.int64), common.view(np.int64)))
            out = pd.DataFrame(rows, columns=["doc_id", "size", "key", "rare", "common"])
            yield out.astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(
        lead, "doc_id long, size long, key binary, rare array<long>, common array<long>")


def _shingle_table(docs: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """(doc_id, shingles) of the documents in ids, and of some others.

    A table of hashed ids, bounded by SLOTS rows, spares most others the work.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS))
    slots = ids.select(slot.alias("slot")).distinct()
    near = docs.select("doc_id", "text").join(F.broadcast(slots), slot == slots.slot, "left_semi")

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"],
                                "shingles": [shingle_set(t, width).view(np.int64) for t in batch["text"]]})

    return near.mapInPandas(build, "doc_id long, shingles array<long>")


def _candidate_pairs(leads: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) whose overlap over their leading rare columns reaches the size bound."""
    entry = leads.select("doc_id", "size", F.size("common").alias("common"),
                         F.explode("rare").alias("shingle"))
    a, b = entry.alias("a"), entry.alias("b")
    near = ((F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.doc_id") < F.col("b.doc_id"))
            & (F.least("a.size", "b.size") * 100 >= F.greatest("a.size", "b.size") * percent))
    counted = (a.join(b, near)
               .groupBy(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b"))
               .agg(F.count("*").alias("shared"), F.min("a.size").alias("m"), F.min("b.size").alias("n"),
                    F.min(F.least("a.common", "b.common")).alias("common")))
    needed = F.ceil(F.col("m") + F.col("n")) * percent / (100 + percent)
    later = F.floor(F.greatest("m", "n") * percent / 100)
    return counted.where(F.col("shared") + F.col("common") + later + 1 >= needed).select("a", "b")


def _pair_links(docs: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """The candidate pairs whose whole sets overlap enough."""
    ids = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    sets = stored(_shingle_table(docs, ids, width), "shingles")
    both = (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y")), "b"))
    shared = F.size(F.array_intersect("x", "y"))
    return (both.select("a", "b", shared.alias("shared"), (F.size("x") + F.size("y")).alias("total"))
            .where(F.col("shared") * 100 >= (F.col("total") - F.col("shared")) * percent)
            .select(F.col("a").alias("src"), F.col("b").alias("dst")))


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Boolean matrix of the sets that overlap enough, by products over slices of columns."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    values, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    number = np.cumsum(seen > 1) - 1
    keep = seen[column] > 1
    owner, column = owner[keep], number[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(sets), len(sets)))
    for start in range(0, int((seen > 1).sum()), 4096):
        a, b = np.searchsorted(column, (start, start + 4096))
        part = np.zeros((len(sets), 4096), np.float32)
        part[owner[a:b], column[a:b] - start] = 1
        shared += part @ part.T
    return shared * 100 >= (sizes[:, None] + sizes - shared) * percent


def _join_up(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links that connect the documents of two blocks as fully as all their links would."""
    rows = rows.sort_values("doc_id", kind="stable")
    ids = rows["doc_id"].to_numpy()
    link = linked([np.asarray(s) for s in rows["shingles"]], percent)
    if rows["first"].iloc[0] != rows["second"].iloc[0]:
        side = (rows["block"] == rows["first"]).to_numpy()
        link &= side[:, None] != side
    np.fill_diagonal(link, True)
    label = np.arange(len(ids))
    while True:
        least = np.where(link, label, len(ids)).min(axis=1)
        if (least == label).all():
            break
        label = least
    apart = label != np.arange(len(ids))
    return pd.DataFrame({"src": ids[apart], "dst": ids[label[apart]]})


def _family_links(docs: DataFrame, leads: DataFrame, width: int, percent: int) -> DataFrame:
    """Links among documents that enter with frequent columns, by blocks of each family."""
    entry = leads.select("doc_id", "size", F.explode("common").alias("shingle"))
    first = entry.groupBy("shingle").agg(F.min("doc_id").alias("first"))
    family = connected_components(entry.join(first, "shingle")
                                  .select(F.col("doc_id").alias("src"), F.col("first").alias("dst")))
    # Sets that overlap enough are in the same size class or in neighbouring ones.
    level = F.floor(F.log(F.col("size").cast("double")) / math.log(100 / percent) + 1e-9)
    members = (entry.select("doc_id", "size").distinct().join(family, F.col("doc_id") == F.col("node"))
               .select("doc_id", "component", level.alias("level")))
    counts = members.groupBy("component", "level").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    members = members.join(counts, ["component", "level"]).select(
        "doc_id", "component", "level",
        F.concat_ws("/", "component", "level", F.pmod(F.xxhash64("doc_id"), "blocks")).alias("block"))
    members = stored(members, "families")
    blocks = members.select("component", "level", "block").distinct()
    a, b = blocks.alias("a"), blocks.alias("b")
    pairs = a.join(b, (F.col("a.component") == F.col("b.component"))
                   & (((F.col("a.level") == F.col("b.level")) & (F.col("a.block") <= F.col("b.block")))
                      | (F.col("a.level") + 1 == F.col("b.level"))))
    pairs = pairs.select(F.col("a.block").alias("first"), F.col("b.block").alias("second"))
    sides = (pairs.withColumn("block", F.explode(F.array_distinct(F.array("first", "second")))))
    sets = _shingle_table(docs, members.select("doc_id").distinct(), width)
    return (sets.join(members.select("doc_id", "block"), "doc_id").join(sides, "block")
            .groupBy("first", "second")
            .applyInPandas(lambda rows: _join_up(rows, percent), "src long, dst long"))


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of docs (doc_id, text).

    Two documents link when they share at least `percent` in a hundred of the
    shingles that either has; component_id is the smallest doc_id reachable by
    links. Null, empty and blank texts have no shingles and link with nothing.
    A text of fewer than `width` words is one shingle. A row without doc_id
    links with nothing and has a null component. Repeated ids count as one
    document. Extra columns are ignored.
    """
    expect_long_texts(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    frequent = frequent_shingles(docs, width)
    table = stored(_leading_columns(docs, width, percent, frequent), "leading-columns")
    # A task leaves the columns out for copies it has seen, whichever id comes first.
    columns = F.when(F.col("rare").isNotNull(), F.struct("size", "rare", "common"))
    classes = (table.where("key is not null").groupBy("key")
               .agg(F.min("doc_id").alias("doc_id"), F.first(columns, ignorenulls=True).alias("columns")))
    leads = stored(classes.select("key", "doc_id", "columns.*"), "class-leads")
    links = _pair_links(docs, stored(_candidate_pairs(leads, percent), "pairs"), width, percent)
    if not leads.where(F.size("common") > 0).isEmpty():
        links = links.union(_family_links(docs, leads, width, percent))
    found = connected_components(links)
    same = leads.select("key", F.col("doc_id").alias("least"))
    return (table.select("doc_id", "size", "key").join(same, "key", "left")
            .join(found, F.col("least") == found.node, "left")
            .select("doc_id", F.col("size").alias("n_shingles"),
                    F.coalesce("component", "least", "doc_id").alias("component_id")))
