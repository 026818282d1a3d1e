"""Log probability of documents under a language model learned from a corpus.

Words are counted over all training documents. The most frequent ones are the
vocabulary of a recurrent model; any other word is one of its symbols, followed
by a choice among the other words by their counts. Tasks
train it on all training documents, a part of them in each round, and their
weights are averaged after it. Counts of the most frequent
words travel with the model; those of the rest are joined.
"""

from __future__ import annotations

import copy
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tezgah.llm.recurrent import WORDS, RecurrentModel
from tezgah.llm.storage import expect_long_texts, stored
from tezgah.llm.words import lower_words, text_parts

HEAD = 200_000
"""Most frequent words whose counts every task has at hand."""
ROUNDS = 4
"""Parts of the training documents; after each, the weights that the tasks have found are averaged."""
PIECES = 64
"""Pieces of the weights that are averaged on their own."""
SLICE = 1_000_000
"""Words scored or learned from at once, about."""
COUNTED = 4 * SLICE
"""Words that a task counts together, about."""
BYTES = 6 * SLICE
"""Bytes of text cut into words at once, about."""
SCORED = 2 * BYTES
"""Bytes of text scored together, about: the more texts advance side by side, the less each word costs."""
END = b""
"""Stands for the end of a text; no word is empty."""


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n) over all words of docs (text), in lower case, and one end for each text."""
    def counted(words: list[pa.Array]) -> pa.RecordBatch:
        found = pa.chunked_array(words, pa.binary()).value_counts()
        return pa.RecordBatch.from_arrays([found.field("values"), found.field("counts")], ["word", "n"])

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, ends = [], 0, 0
        for batch in batches:
            ends += len(batch)
            for texts in text_parts(batch.column(0), BYTES):
                held.append(lower_words(texts)[0])
                size += len(held[-1])
                if size >= COUNTED:
                    yield counted(held)
                    held, size = [], 0
        yield counted(held)
        yield pa.RecordBatch.from_pydict({"word": pa.array([END] * (ends > 0), pa.binary()),
                                          "n": pa.array([ends] * (ends > 0), pa.int64())})

    return (docs.select("text").mapInArrow(tally, "word binary, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _numbered(texts: pa.Array, known: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Places in `known` of the words of some texts, with 0 after each text; tokens of each; and all words.

    Words that are not known have the place after the last.
    """
    words, counts = lower_words(texts)
    places = pc.fill_null(pc.index_in(words, value_set=known), len(known)).to_numpy(zero_copy_only=False)
    return np.insert(places, np.cumsum(counts), 0), counts + 1, words


def _most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """At most `limit` of the words, all those above some count, without ranking the rest."""
    level = F.floor(F.log2("n") * 8)
    left, least = limit, None
    for value, words in sorted(counts.groupBy(level).count().collect(), reverse=True):
        if words > left:
            break
        left, least = left - words, value
    return counts.where(level >= least) if least is not None else counts.limit(0)


def train(model: RecurrentModel, docs: DataFrame, known: dict[bytes, int]) -> int:
    """Train the model once on each document of docs (text); returns how many words it has read.

    `known` numbers the words that the model tells apart from 0 on, END first.
    """
    part = F.pmod(F.xxhash64("text"), F.lit(ROUNDS))
    return sum(_train_round(model, docs.where(part == k), known, 0.01 / (1 + k)) for k in range(ROUNDS))


def _train_round(model: RecurrentModel, docs: DataFrame, known: dict[bytes, int], rate: float) -> int:
    words = pa.array(sorted(known, key=known.get), pa.binary())
    shared = docs.sparkSession.sparkContext.broadcast((model, words))

    def blocks(batches: Iterator[pa.RecordBatch], known: pa.Array) -> Iterator[np.ndarray]:
        held, size = [], 0
        for batch in batches:
            for texts in text_parts(batch.column(0), BYTES):
                ids, lengths, _ = _numbered(texts, known)
                ids = np.where(ids < len(known), ids, WORDS - 1).astype(np.int16)
                ends, start = np.cumsum(lengths), 0
                while (last := np.searchsorted(ends, start + SLICE - size)) < len(ends):
                    yield np.concatenate([*held, ids[start:ends[last]]])
                    held, size, start = [], 0, ends[last]
                held.append(ids[start:])
                size += len(held[-1])
        if size:
            yield np.concatenate(held)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, known = shared.value
        own = copy.deepcopy(start)
        words = own.fit(blocks(batches, known), rate)
        if words:
            weights = np.concatenate([w.ravel() for w in own.weights.values()])
            yield pa.RecordBatch.from_pandas(pd.DataFrame({
                "piece": np.arange(PIECES, dtype=np.int32), "task": np.int32(TaskContext.get().partitionId()),
                "words": words, "weights": np.array_split(weights, PIECES)}), preserve_index=False)

    def average(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("task")
        weights = np.average(np.stack(list(rows["weights"])), axis=0, weights=rows["words"])
        return rows.iloc[:1].assign(words=rows["words"].sum(), weights=[weights.astype(np.float32)])

    schema = "piece int, task int, words long, weights array<float>"
    found = (docs.select("text").mapInArrow(learn, schema).groupBy("piece").applyInPandas(average, schema)
             .toPandas().sort_values("piece"))
    if not len(found):
        return 0
    weights, at = np.concatenate(list(found["weights"])).astype(np.float32), 0
    for name, old in model.weights.items():
        model.weights[name] = weights[at:at + old.size].reshape(old.shape)
        at += old.size
    return int(found["words"].iloc[0])


def score_documents(docs: DataFrame, training: Column) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) for each row of docs (doc_id, text).

    The model learns from the rows where `training` holds. n_known tokens occur
    there; train_tokens is how many those rows have. base_score adds up
    log10((c + 1) / (N + V + 1)) with c a token's count, N of all and V of
    distinct ones; score is log10 of the text's probability under the
    recurrent model. Null and empty texts are an end alone. Rows with repeated
    ids stay apart, extra columns are ignored. Without training rows no token
    is known and the recurrent model is untrained.
    """
    spark = docs.sparkSession
    expect_long_texts(spark)
    learn = docs.where(training)
    counts = stored(count_words(learn), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    ends = counts.where(F.col("word") == F.lit(END)).select("n").first()
    ends = ends[0] if ends else 0
    head = _most_frequent(counts.where(F.col("word") != F.lit(END)), HEAD).orderBy(F.desc("n"), "word").toPandas()
    known = [END, *map(bytes, head["word"])]
    seen = np.array([ends, *head["n"], 0], np.int64)
    frequent = np.zeros(WORDS)
    frequent[:min(len(seen), WORDS) - 1] = seen[:-1][:WORDS - 1]
    frequent[-1] = total - frequent.sum()
    model = RecurrentModel()
    model.start(frequent)
    train(model, learn, {w: k for k, w in enumerate(known[:WORDS - 1])})
    others = np.log10(frequent[-1] + max(0, distinct - (WORDS - 1)) + 1)
    shared = spark.sparkContext.broadcast((pa.array(known, pa.binary()), seen, model))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, seen, model = shared.value
        gain = np.log10(seen + 1.0)
        row = TaskContext.get().partitionId() << 40
        for batch in _joined(batches, SCORED):
            first = 0
            for texts in text_parts(batch.column(1), 2 * SCORED):
                found = {"doc_id": batch.column(0).slice(first, len(texts)), "row": np.arange(row, row + len(texts))}
                yield pa.RecordBatch.from_pydict(found | _score(texts, known, gain, seen, model))
                row, first = row + len(texts), first + len(texts)

    table = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        score, "doc_id long, row long, n_tokens long, n_known long, gain double, others long, "
               "others_gain double, model double, rare array<binary>"), "scored-documents")
    rare = table.select("row", F.explode("rare").alias("word")).groupBy("row", "word").agg(F.count("*").alias("times"))
    rare = (rare.join(counts, "word").groupBy("row")
            .agg(F.sum("times").alias("more"), F.sum(F.col("times") * F.log10(F.col("n") + 1.0)).alias("more_gain")))
    more, gain = F.coalesce("more", F.lit(0)), F.coalesce("more_gain", F.lit(0.0))
    return table.join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + more).alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"),
        (F.col("gain") + gain - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
        (F.col("model") + F.col("others_gain") + gain - F.col("others") * float(others)).alias("score"))


def _joined(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of `size` bytes or more."""
    held = []
    for batch in batches:
        held.append(batch)
        if sum(b.nbytes for b in held) >= size:
            yield pa.concat_batches(held)
            held = []
    if held:
        yield pa.concat_batches(held)


def _score(texts: pa.Array, known: pa.Array, gain: np.ndarray, seen: np.ndarray, model: RecurrentModel) -> dict:
    """What can be said of some texts without the counts of rare words, and those words."""
    ids, lengths, words = _numbered(texts, known)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    symbols = np.minimum(ids, WORDS - 1)
    other, missing = symbols == WORDS - 1, ids == len(known)

    def add(values: np.ndarray) -> np.ndarray:
        return np.bincount(owner, values, len(lengths))

    rare = pa.array(np.delete(missing, np.cumsum(lengths) - 1))
    return {
        "n_tokens": lengths, "n_known": add(seen[ids] > 0).astype(np.int64), "gain": add(gain[ids]),
        "others": add(other).astype(np.int64), "others_gain": add(gain[ids] * other),
        "model": model.log_likelihoods(symbols, lengths, 0) / np.log(10),
        "rare": pa.ListArray.from_arrays(np.cumsum([0, *add(missing)], dtype=np.int32), words.filter(rare))}
