"""Pack token pieces into as few fixed-length sequences as possible.

Pieces of the same length are interchangeable, so the packing is planned on
counts per length: at most `capacity` numbers, however many pieces there are.

1. Large lengths are put into groups of about equal count, and each is rounded
   up to the largest of its group. That leaves few sizes.
2. For those, combinations that fill a sequence best are found by dynamic
   programming and each is used as often as the counts allow.
3. Actual pieces take the places of their groups. They are no longer than the
   place, so each sequence has some room left.
4. Small pieces, longest first, go where the least room is left over; new
   sequences open only when none has room.

The plans say which ranks within a length go to which sequences. Spark ranks
the pieces and joins them to the plans.
"""

from __future__ import annotations

import bisect
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tezgah.llm.storage import stored

GROUPS = 48
"""Groups of large lengths."""
LARGE = 8
"""A piece is large if it takes more than this share (one part in LARGE) of a sequence."""
SALTS = 64
"""Parts in which the pieces of one length are ranked."""


def _fill(sizes: list[int], left: list[int], capacity: int) -> list[int]:
    """How many of each size fill one sequence best, within what is left; prefers large sizes."""
    reach = np.full(capacity + 1, -1)
    reach[0] = len(sizes)
    uses = []
    for k in range(len(sizes)):
        use = np.zeros(capacity + 1, np.int32)
        if left[k]:
            for total in range(sizes[k], capacity + 1):
                back = total - sizes[k]
                if reach[total] < 0 <= reach[back] and use[back] < left[k]:
                    reach[total], use[total] = k, use[back] + 1
        uses.append(use)
    total = int(np.flatnonzero(reach >= 0)[-1])
    pattern = [0] * len(sizes)
    while total:
        k = int(reach[total])
        pattern[k] += 1
        total -= sizes[k]
    return pattern


def plan_large(counts: dict[int, int], capacity: int, groups: int = GROUPS) -> tuple[pd.DataFrame, dict, int]:
    """Plan rows (group, first, last, sequence, width), the group of each length, and sequences used.

    Ranks first..last-1 of the group go to `width` sequences from `sequence` on, in turn.
    """
    share = max(1, -(-sum(counts.values()) // groups))
    group_of, size_of, held = {}, [], 0
    for length in sorted(counts, reverse=True):
        if not size_of or held >= share:
            size_of.append(length)
            held = 0
        group_of[length] = len(size_of) - 1
        held += counts[length]
    left = [0] * len(size_of)
    for length, count in counts.items():
        left[group_of[length]] += count
    taken, rows, sequence = [0] * len(left), [], 0
    while any(left):
        top = next(k for k, n in enumerate(left) if n)
        rest = [*left]
        rest[top] -= 1
        pattern = _fill(size_of, rest, capacity - size_of[top])
        pattern[top] += 1
        times = min(left[k] // n for k, n in enumerate(pattern) if n)
        for k, n in enumerate(pattern):
            if n:
                rows.append((k, taken[k], taken[k] + n * times, sequence, times))
                taken[k] += n * times
                left[k] -= n * times
        sequence += times
    return pd.DataFrame(rows, columns=["group", "first", "last", "sequence", "width"]), group_of, sequence


def plan_small(counts: dict[int, int], room: dict[int, int], capacity: int, sequences: int) -> pd.DataFrame:
    """Plan rows (length, first, last, target, ranked) for small pieces, longest first, best fit.

    Sequences with room are known by their rank in order of room; those opened
    here have numbers from `sequences` on, and `ranked` is false for them.
    """
    free: dict[int, list[tuple[int, int, bool]]] = {}
    start = 0
    for space in sorted(room):
        free[space] = [(start, start + room[space], True)]
        start += room[space]
    spaces, rows = sorted(free), []

    def put(space: int, part: tuple[int, int, bool]) -> None:
        if space not in free:
            free[space] = []
            bisect.insort(spaces, space)
        free[space].append(part)

    for length in sorted(counts, reverse=True):
        done, total = 0, counts[length]
        while done < total:
            at = bisect.bisect_left(spaces, length)
            if at == len(spaces):
                more = -(-(total - done) // (capacity // length))
                put(capacity, (sequences, sequences + more, False))
                sequences += more
                continue
            space = spaces[at]
            a, b, ranked = free[space].pop()
            n = min(b - a, total - done)
            if a + n < b:
                free[space].append((a + n, b, ranked))
            if not free[space]:
                del free[space]
                spaces.pop(at)
            put(space - length, (a, a + n, ranked))
            rows.append((length, done, done + n, a, ranked))
            done += n
    return pd.DataFrame(rows, columns=["length", "first", "last", "target", "ranked"])


def _ranked(df: DataFrame, within: str, order: list[str]) -> DataFrame:
    """Add `rank` from 0 within each value, counted in salted parts so that a hot value is no hot task."""
    salt = F.pmod(F.xxhash64(*order), F.lit(SALTS))
    df = df.withColumn("salt", salt)
    parts = df.groupBy(within, "salt").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy(within).orderBy("salt")) - F.col("n")
    parts = parts.select(within, "salt", before.alias("before"))
    place = F.row_number().over(Window.partitionBy(within, "salt").orderBy(*order))
    return (df.withColumn("place", place).join(parts, [within, "salt"])
            .withColumn("rank", F.col("before") + F.col("place") - 1).drop("salt", "place", "before"))


def _planned(df: DataFrame, plan: pd.DataFrame, key: str) -> DataFrame:
    """Join ranked rows to the plan row that covers their rank; plans have a bounded size."""
    schema = ", ".join(f"{c} {'boolean' if c == 'ranked' else 'long'}" for c in plan.columns)
    plans = df.sparkSession.createDataFrame(plan, schema).withColumnRenamed(key, "plan_key")
    inside = (F.col(key) == F.col("plan_key")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("last"))
    return df.join(F.broadcast(plans), inside).drop("plan_key")


def pack(pieces: DataFrame, capacity: int, large: int = LARGE) -> DataFrame:
    """Give each row of pieces (doc_id, piece, length) a sequence_id and an offset in it.

    Lengths are from 1 to `capacity`; (doc_id, piece) should be unique, and
    repeated rows only make the choice between equal rows arbitrary. Other
    columns stay. An empty table gives an empty result.
    """
    names = pieces.columns
    counts = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}
    limit = capacity // large
    full = counts.pop(capacity, 0)
    big = {n: c for n, c in counts.items() if n > limit}
    small = {n: c for n, c in counts.items() if n <= limit}
    plan, group_of, used = plan_large(big, capacity)
    order = ["doc_id", "piece"]
    whole = _ranked(pieces.where(F.col("length") == capacity), "length", order).withColumn(
        "sequence_id", F.col("rank"))
    spark = pieces.sparkSession
    groups = spark.createDataFrame([(int(n), int(g)) for n, g in group_of.items()], "length long, group long")
    placed = _ranked(pieces.where((F.col("length") > limit) & (F.col("length") < capacity))
                     .join(F.broadcast(groups), "length"), "group", order)
    placed = _planned(placed, plan, "group").withColumn(
        "sequence_id", F.col("sequence") + F.pmod(F.col("rank") - F.col("first"), F.col("width")) + full)
    placed = stored(placed.select(*names, "sequence_id"), "large-pieces")
    room = placed.groupBy("sequence_id").agg((capacity - F.sum("length")).alias("room"))
    room = _ranked(room, "room", ["sequence_id"])
    rooms = {r[0]: r[1] for r in placed.groupBy("sequence_id").agg((capacity - F.sum("length")).alias("room"))
             .groupBy("room").count().collect()}
    plan = plan_small(small, rooms, capacity, used)
    starts = dict(zip(sorted(rooms), np.cumsum([0, *(rooms[k] for k in sorted(rooms))]).tolist()))
    offsets = spark.createDataFrame([(int(k), int(v)) for k, v in starts.items()], "room long, start long")
    targets = (room.join(F.broadcast(offsets), "room")
               .select((F.col("start") + F.col("rank")).alias("number"), "sequence_id"))
    rest = _ranked(pieces.where(F.col("length") <= limit), "length", order)
    rest = _planned(rest, plan, "length").withColumn("target", F.col("target") + F.col("rank") - F.col("first"))
    fitted = (rest.where("ranked").join(targets, F.col("target") == F.col("number"))
              .unionByName(rest.where("not ranked").withColumn("sequence_id", F.col("target") + full),
                           allowMissingColumns=True))
    every = whole.select(*names, "sequence_id").union(placed).union(fitted.select(*names, "sequence_id"))
    along = Window.partitionBy("sequence_id").orderBy(F.desc("length"), *order)
    return every.withColumn("offset", F.sum("length").over(along.rowsBetween(Window.unboundedPreceding, 0))
                            - F.col("length"))
