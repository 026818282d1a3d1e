"""How far each source of a corpus departs from the other sources of its language.

Only terms that enough documents of a language use are compared. They are found
by prefixes: each reading of the texts counts the documents that hold a prefix,
and only prefixes that enough documents hold are read further next time, so the
long tail of rare terms is never counted in full.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tezgah.llm.storage import stored
from tezgah.llm.words import text_bytes, word_lists

TERMS = bytes(c if c >= 0x80 or chr(c).islower() else ord(chr(c).lower()) if chr(c).isupper() else 0x20 for c in range(256))
"""What becomes of each byte: A-Z in lower case, and a space for all that is part of no term."""
FIRST = 8
"""Bytes of the first prefixes; each level has four times as many, so that most corpora are read three times."""
SLOTS = 1 << 27
"""Bits that remember frequent prefixes. Prefixes that share a bit are read further together, which costs time only."""
BLOCK = 1 << 20
"""Bits that one group puts together."""
ENTRIES = 300_000
"""Counts that a task holds before it passes them on; it remembers twice as many terms."""
CELLS = 1 << 15
"""Shares in one group."""
SCALE = 1_000_000_000


class _Prefixes(dict):
    """What counts for each term of a language: up to `length` bytes of it, or None.

    Terms shorter than `before` bytes don't count, nor do those whose first `before` bytes have no bit.
    Without a length, the bit is that of the whole term.
    """

    def __init__(self, lang: str, length: int | None, before: int, bits: np.ndarray | None):
        self.seed = crc32(lang.encode() + b"\0")
        self.length, self.before, self.bits = length, before, bits

    def __missing__(self, term: bytes) -> bytes | None:
        found = term[:self.length]
        if self.bits is not None:
            slot = crc32(term[:self.before] if self.length else term, self.seed) % SLOTS
            if len(term) < self.before or not self.bits[slot >> 3] >> (slot & 7) & 1:
                found = None
        self[term] = found
        return found


def _count(docs: DataFrame, shared: Broadcast | None, before: int = 0, length: int | None = None) -> DataFrame:
    """(lang, source, term, n): the documents that hold each prefix of `length` bytes.

    Without a length, how often each source uses each whole term.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value if shared else None
        known, counts = {}, {}

        def passed_on() -> Iterator[pa.RecordBatch]:
            for group, terms in counts.items():
                terms.pop(None, None)
                columns = [pa.repeat(pa.scalar(name, pa.string()), len(terms)) for name in group]
                columns += [pa.array(list(terms), pa.binary()), pa.array(list(terms.values()), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n"])
            counts.clear()

        for batch in batches:
            for lang, source, raw in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), text_bytes(batch["text"])):
                if sum(map(len, known.values())) > 2 * ENTRIES:
                    known.clear()
                if lang not in known:
                    known[lang] = _Prefixes(lang, length, before, bits)
                own = counts.setdefault((lang, source if length is None else None), Counter())
                words = word_lists(raw.translate(TERMS))
                if length is None:
                    for part in words:
                        own.update(map(known[lang].__getitem__, part))
                else:
                    own.update(set(map(known[lang].__getitem__, set().union(*words))))
            if sum(map(len, counts.values())) > ENTRIES:
                yield from passed_on()
        yield from passed_on()

    return docs.mapInArrow(count, "lang string, source string, term binary, n long")


def _bits(heads: DataFrame) -> np.ndarray | None:
    """The bits of all given (lang, term) prefixes; None without any."""
    slot = F.crc32(F.concat(F.encode("lang", "UTF-8"), F.lit(b"\0"), "term")) % SLOTS

    def block(rows: pd.DataFrame) -> pd.DataFrame:
        held = np.zeros(BLOCK, bool)
        held[rows["slot"] % BLOCK] = True
        return pd.DataFrame({"block": [rows["slot"].iloc[0] // BLOCK], "bits": [np.packbits(held, bitorder="little").tobytes()]})

    slots = heads.select(slot.alias("slot")).distinct()
    blocks = slots.groupBy(F.floor(F.col("slot") / BLOCK)).applyInPandas(block, "block long, bits binary").collect()
    if not blocks:
        return None
    bits = np.zeros((SLOTS // BLOCK, BLOCK // 8), np.uint8)
    for row in blocks:
        bits[row.block] = np.frombuffer(row.bits, np.uint8)
    return bits.ravel()


def frequent_terms(docs: DataFrame, least: int) -> DataFrame:
    """(lang, source, term, uses) of terms that at least `least` documents of a language hold.

    Terms are runs of letters and characters beyond ASCII, A-Z lower-cased.
    Reads docs (lang, source, text), none of the first two null; every row is a document.
    """
    def shared(terms: DataFrame) -> Broadcast | None:
        bits = _bits(terms)  # of a fixed size, whatever the corpus
        return None if bits is None else docs.sparkSession.sparkContext.broadcast(bits)

    docs = docs.select("lang", "source", "text")
    length, before, frequent, kept = FIRST, 0, None, []
    while True:
        heads = _count(docs, frequent, before, length).groupBy("lang", "term").agg(F.sum("n").alias("docs"))
        heads = stored(heads.where(F.col("docs") >= least).select("lang", "term"), "frequent-prefixes")
        kept.append(heads.where(F.length("term") < length))
        frequent = shared(heads.where(F.length("term") == length))
        if frequent is None:
            break
        before, length = length, 4 * length
    kept = reduce(DataFrame.union, kept)
    frequent = shared(kept)
    uses = _count(docs if frequent else docs.where("false"), frequent).groupBy("lang", "source", "term").agg(F.sum("n").alias("uses"))
    return uses.join(kept, ["lang", "term"]).select("lang", "source", F.decode("term", "UTF-8").alias("term"), "uses")


def _share(uses: Column, total: Column, terms: Column) -> Column:
    """A smoothed share in billionths, in whole numbers throughout."""
    above = (uses + 5).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    below = total.cast("decimal(20,0)") + terms * 5
    return F.call_function("div", above, below).cast("long") + 1


def _pairs(rows: pd.DataFrame) -> pd.DataFrame:
    """Summed differences of each source that the group answers for from each other source, over the group's terms."""
    base = rows[rows["term"].isna()]
    sources = pd.Index(base["source"])
    used = rows[rows["term"].notna()]
    place, terms = pd.factorize(used["term"])
    shares = np.repeat(base["share"].to_numpy()[:, None], len(terms), 1)
    shares[sources.get_indexer(used["source"]), place] = used["share"]
    own = np.flatnonzero(base["own"])
    value = [np.abs(shares - shares[i]).sum(1, dtype=np.int64) for i in own]
    return pd.DataFrame({
        "lang": rows["lang"].iloc[0], "source": np.repeat(sources[own], len(sources)),
        "item": np.tile(sources, len(own)), "value": np.concatenate([np.zeros(0, np.int64), *value])})


def source_divergence(docs: DataFrame, least: int = 30, top: int = 50) -> DataFrame:
    """(lang, source, part, item, value, rank): what sets each source apart within its language.

    Part `pair` has the difference from every other source of the language: the
    summed differences of the terms' shares, in billionths. Part `term` has the
    `top` terms that the source uses more than its language does. Null lang,
    source or text reads as ''; repeated rows count each; a source without
    frequent terms is compared all the same; an empty table gives no rows. Ties
    go by item.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    uses = stored(frequent_terms(docs, least), "frequent-terms")
    terms = uses.groupBy("lang", "term").agg(F.sum("uses").alias("lang_uses"))
    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_uses").alias("lang_total"))
    totals = uses.groupBy("lang", "source").agg(F.sum("uses").alias("total"))
    groups = docs.select("lang", "source").distinct()
    sizes = groups.groupBy("lang").agg(F.count("*").alias("sources"))
    squared = F.col("sources") * F.col("sources")
    groups = (groups.join(totals, ["lang", "source"], "left").join(langs, "lang", "left").join(sizes, "lang")
              .na.fill(0, ["total", "terms", "lang_total"])
              .withColumn("blocks", F.greatest(F.lit(1), F.ceil(F.col("terms") * F.col("sources") / F.greatest(F.lit(CELLS), squared))))
              .withColumn("tiles", F.ceil(squared / (8 * CELLS))))
    groups = stored(groups, "sources")
    shares = uses.join(groups, ["lang", "source"]).withColumn(
        "share", _share(F.col("uses"), F.col("total"), F.col("terms")))

    # Terms are dealt over blocks and, where a language has very many sources, those that answer over tiles.
    tile = F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)).alias("tile")
    no_use = F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.greatest("terms", F.lit(1)))).otherwise(0)
    base = groups.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).select(
        "lang", "block", tile, "source", F.lit(None).cast("string").alias("term"), no_use.alias("share"),
        F.pmod(F.xxhash64("source"), "tiles").alias("own"))
    cells = shares.select("lang", F.pmod(F.xxhash64("term"), "blocks").alias("block"), tile, "source", "term", "share",
                          F.lit(-1).cast("long").alias("own"))
    cells = base.unionByName(cells).withColumn("own", F.col("own") == F.col("tile"))
    pairs = (cells.groupBy("lang", "block", "tile").applyInPandas(_pairs, "lang string, source string, item string, value long")
             .where("source != item").groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))

    lang_shares = terms.join(langs, "lang").select(
        "lang", "term", _share(F.col("lang_uses"), F.col("lang_total"), F.col("terms")).alias("lang_share"))
    above = shares.join(lang_shares, ["lang", "term"]).where("share > lang_share").select(
        "lang", "source", F.col("term").alias("item"), (F.col("share") - F.col("lang_share")).alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
              for part, rows in (("pair", pairs), ("term", above))]
    return ranked[0].union(ranked[1].where(F.col("rank") <= top))
