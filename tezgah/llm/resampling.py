"""Draw the documents whose wording comes closest to a target corpus.

Every run of one to three words falls into one of a fixed number of buckets.
How much more often a bucket occurs in the target than in the corpus is its
gain; a document weighs the sum over its runs, and some noise that depends on
its id alone turns the largest weights into a weighted draw.

The draw needs exact ranks over all documents. Runs of rows are sorted where
they are, regular samples of them split the whole order into segments, each
segment is sorted on its own, and the sizes of the segments before give the
ranks. Segments that lie wholly behind the draw aren't moved at all.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tezgah.llm.storage import stored
from tezgah.llm.words import text_bytes, word_lists

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
LONGEST = 3
"""Words in the longest run."""
SEGMENTS = 256
"""Most runs and segments of the sort; at most their square in sampled rows reaches the driver."""


def run_buckets(raw: bytes, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each slice of a text, its words and the bucket of each run that ends in it."""
    tail = []
    for words in word_lists(raw.lower(), WORD):
        fresh, words = len(words), tail + words
        spaced = [b" " + word for word in words]
        hashes, found = list(map(crc32, words)), []
        for length in range(LONGEST):
            if length:
                hashes = list(map(crc32, spaced[length:], hashes))
            found += hashes[max(0, len(tail) - length):]
        tail = words[1 - LONGEST:]
        yield fresh, np.array(found, np.int64) % buckets


def bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How often each bucket occurs in all texts (text)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for raw in text_bytes(batch["text"]):
                for _, found in run_buckets(raw, buckets):
                    total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": used, "n": total[used]})

    counts = np.zeros(buckets, np.int64)
    found = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    for bucket, n in found.collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of smoothed shares in the target and the corpus, rounded down."""
    size = float(len(corpus))
    above = (target + 1.0) * (corpus.sum() + size)
    return np.floor(1000 * np.log(above / ((corpus + 1.0) * (target.sum() + size)))).astype(np.int64)


def weighed(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """(doc_id, n_words, n_features, weight) of docs (doc_id, text)."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.zeros((3, batch.num_rows), np.int64)
            for i, raw in enumerate(text_bytes(batch["text"])):
                for words, found in run_buckets(raw, len(gains)):
                    sums[:, i] += words, len(found), gains[found].sum()
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, sums)],
                                             ["doc_id", "n_words", "n_features", "weight"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(weigh, f"doc_id {kind}, n_words long, n_features long, weight long")


def _segments(splits: pd.DataFrame):
    """A column function: in which of the segments between the given rows a row falls."""
    @F.pandas_udf("int")
    def segment(score: pd.Series, number: pd.Series, place: pd.Series) -> pd.Series:
        rows = pd.DataFrame({"score": score, "number": number, "place": place})
        both = pd.concat([splits, rows], ignore_index=True)
        order = np.lexsort((both["place"], both["number"], -both["score"]))
        before = np.empty(len(both), np.int64)
        before[order] = np.cumsum(order < len(splits))
        return pd.Series(before[len(splits):])

    return segment


def exact_ranks(rows: DataFrame, count: int) -> DataFrame:
    """rows (score, number, place, ...) with `rank`: 1 to `count` for the highest scores, else null.

    All three are whole numbers, not null. Ties go to the smaller number, then place; place differs in each row.
    Rows must not change when read again.
    """
    order = [F.desc("score"), "number", "place"]
    parts = min(SEGMENTS, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    step = max(1, rows.count() // parts**2)

    def every(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = 0
        for batch in batches:
            yield batch.iloc[-seen % step::step]
            seen += len(batch)

    keys = rows.select("score", "number", "place")
    sample = keys.coalesce(parts).sortWithinPartitions(*order).mapInPandas(every, keys.schema).toPandas()
    sample = sample.sort_values(["score", "number", "place"], ascending=[False, True, True])
    splits = sample.iloc[np.arange(1, parts) * len(sample) // parts] if len(sample) else sample
    dealt = rows.withColumn("segment", _segments(splits)("score", "number", "place"))
    sizes = np.zeros(parts + 1, np.int64)
    for segment, size in dealt.groupBy("segment").count().collect():
        sizes[segment + 1] = size
    before = np.cumsum(sizes)
    drawn = int(np.searchsorted(before, count))  # the first segment that begins behind the draw
    ahead = F.element_at(F.array(*[F.lit(int(n)) for n in before]).cast("array<long>"), F.col("segment") + 1)
    rank = ahead + F.row_number().over(Window.partitionBy("segment").orderBy(*order))
    ranked = dealt.where(F.col("segment") < drawn).withColumn("rank", rank)
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= count, F.col("rank")))
    rest = dealt.where(F.col("segment") >= drawn).withColumn("rank", F.lit(None).cast("long"))
    return ranked.union(rest).drop("segment")


def draw_like_target(docs: DataFrame, target: DataFrame, percent: int = 5, seed: int = 42,
                     least: int = 20, buckets: int = 10_000) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) of every row of docs (doc_id, text), ranked if drawn.

    Draws `percent` of the documents with at least `least` words, rounded down,
    those most like target (text). doc_id is a whole number. Null and empty
    texts have weight 0 and can't be drawn; null ids sort first; repeated rows
    are drawn each on their own; an empty target or table is allowed.
    """
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    start = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8)
    noise = F.floor(-1000 * F.log(-F.log((F.conv(start, 16, 10).cast("double") + 0.5) / 2.0**32)))
    scored = weighed(docs, gains).select(
        "doc_id", "n_words", "n_features", "weight", (F.col("weight") + noise).alias("score"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63)).alias("number"),
        F.monotonically_increasing_id().alias("place"))
    scored = stored(scored, "scored-documents")
    able = F.col("n_words") >= least
    ranked = exact_ranks(scored.where(able), percent * scored.where(able).count() // 100)
    rest = scored.where(~able).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(rest).select("doc_id", "n_features", "weight", "score", "rank")
