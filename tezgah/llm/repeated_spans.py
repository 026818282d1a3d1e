"""Remove passages that occur more than once in a corpus.

Every run of WIDTH words is an edge of a graph that leads from its first words
to its last ones. Only edges that occur twice matter, and few tables could hold
them one by one, so they are compacted twice. Within a text, neighbouring edges
that share an anchor (the smallest of their runs of ANCHOR words) form a piece:
texts that repeat each other have the same anchors and so the same pieces.
Then joins link pieces that always follow each other to paths. The words of
each path's places in the texts decide in the end, and so do those of single
edges, where pieces with the same anchor differ.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tezgah.llm.storage import stored
from tezgah.llm.words import joined_words, text_bytes, word_lists

ANCHOR = 8
_ODD = np.uint64(0x9E3779B97F4A7C15)
KEY = ["key", "key2"]


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def run_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of `width` words, put together from those of shorter runs."""
    if width == 1:
        return words
    half = run_hashes(words, width // 2)
    step = width // 2
    runs = _mix(half[:-step] * _ODD + half[step:]) if len(half) > step else half[:0]
    return _mix(runs[:-1] * _ODD + words[width - 1:]) if width % 2 and len(runs) else runs


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each `width` neighbouring values."""
    span = 1
    while 2 * span <= width:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def text_pieces(raw: bytes, width: int) -> tuple[np.ndarray, ...] | None:
    """Start, length in edges, anchor and hash of each piece of a text."""
    words = np.concatenate([np.fromiter(map(xxh3_64_intdigest, part), np.uint64, len(part)) for part in word_lists(raw)]
                           or [np.zeros(0, np.uint64)])
    if len(words) < width:
        return None
    short = min(ANCHOR, width)
    runs = run_hashes(words, short)
    anchors = smallest(runs, width - short + 1)
    # An anchor also ends where its run leaves the edge, though the next one may be equal.
    ends = (anchors[1:] != anchors[:-1]) | (runs[:len(anchors) - 1] == anchors[:-1])
    starts = np.flatnonzero(np.concatenate([[True], ends]))
    sizes = np.diff(np.append(starts, len(anchors)))
    place = np.arange(len(anchors)) - np.repeat(starts, sizes)
    pieces = np.add.reduceat(_mix(run_hashes(words, width) + place.astype(np.uint64) * _ODD), starts)
    return starts, sizes, anchors[starts].view(np.int64), pieces.view(np.int64)


def find_pieces(docs: DataFrame, width: int) -> DataFrame:
    """(key, key2, start, edges, anchor, piece) of docs (key, key2, text)."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, key2, raw in zip(batch["key"].to_pylist(), batch["key2"].to_pylist(), text_bytes(batch["text"])):
                if (found := text_pieces(raw, width)) is not None:
                    size = len(found[0])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(size, key)), pa.array(np.full(size, key2)), *map(pa.array, found)],
                        [*KEY, "start", "edges", "anchor", "piece"])

    return docs.mapInArrow(cut, "key long, key2 long, start long, edges long, anchor long, piece long")


def repeated_paths(pieces: DataFrame) -> DataFrame:
    """(key, key2, start, edges, kind): places to read, found from pieces.

    Kind `path` is a place of a path of repeated pieces. Where pieces share an
    anchor but differ, single edges can still repeat: `edges` is the place of a
    piece that occurs once, `witness` one of a repeated piece.
    """
    # Both joins with counts read them from a written table: only then can Spark split the rows of a frequent key.
    anchors = stored(pieces.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "anchors")
    near = pieces.join(anchors, "anchor").groupBy(*KEY, "start", "edges", "anchor", "piece").agg(
        F.count("*").alias("copies"))
    near = stored(near, "near-pieces")
    mixed = near.groupBy("anchor").agg((F.min("piece") != F.max("piece")).alias("mixed"))

    # What comes before and after each place of a piece; 0 where no repeated anchor does.
    places = Window.partitionBy(*KEY).orderBy("start")
    stop = F.col("start") + F.col("edges")
    after = F.when(F.lead("start").over(places) == stop, F.lead("piece").over(places))
    before = F.when(F.lag(stop).over(places) == F.col("start"), F.lag("piece").over(places))
    around = near.withColumns({"after": F.coalesce(after, F.lit(0)), "before": F.coalesce(before, F.lit(0))})
    nodes = around.groupBy("piece").agg(
        F.sum("copies").alias("copies"), F.min("before").alias("before"), F.max("before").alias("before2"),
        F.min("after").alias("after"), F.max("after").alias("after2"), F.first("anchor").alias("anchor"),
        F.min(F.struct(*KEY, "start", "edges")).alias("place"))
    nodes = stored(nodes.join(mixed, "anchor"), "graph-nodes")

    # A piece goes on a path if it always follows the same piece, and that one always leads to it.
    repeated = nodes.where("copies > 1")
    ways = repeated.where("after = after2").select(F.col("piece").alias("before"), F.col("after").alias("piece"))
    goes_on = repeated.where("before = before2").join(ways, ["before", "piece"]).select("piece", F.lit(True).alias("goes_on"))
    found = near.join(repeated.select("piece").join(goes_on, "piece", "left"), "piece")
    begins = F.col("goes_on").isNull() | F.coalesce(F.lag(stop).over(places) != F.col("start"), F.lit(True))
    found = found.withColumn("begins", begins.cast("int")).withColumn("path", F.sum("begins").over(places))
    paths = found.groupBy(*KEY, "path").agg(F.min("start").alias("start"), F.sum("edges").alias("edges"))
    single = nodes.where("mixed").select("place.*", F.when(F.col("copies") > 1, "witness").otherwise("edges").alias("kind"))
    return paths.select(*KEY, "start", "edges", F.lit("path").alias("kind")).union(single)


def confirmed_spans(docs: DataFrame, places: DataFrame, width: int) -> DataFrame:
    """(key, key2, spans): the places whose words occur elsewhere too, read from docs (key, key2, doc_id, text)."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, key2, raw, spans in zip(batch["key"].to_pylist(), batch["key2"].to_pylist(),
                                             text_bytes(batch["text"]), batch["spans"].to_pylist()):
                words, begin = joined_words(raw)
                for span in spans:
                    start, edges, kind = span["start"], span["edges"], span["kind"]
                    size = edges if kind == "path" else 1
                    for at in range(start, start + edges, size):
                        part = words[begin[at]:begin[at + size + width - 1]]
                        rows.append((blake2b(part, digest_size=16).digest(), kind == "path", kind == "witness",
                                     key, key2, at, size))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)],
                                                 ["words", "whole", "witness", *KEY, "start", "edges"])

    asked = places.groupBy(*KEY).agg(F.collect_list(F.struct("start", "edges", "kind")).alias("spans"))
    found = docs.join(asked, KEY).mapInArrow(
        read, "words binary, whole boolean, witness boolean, key long, key2 long, start long, edges long")
    found = stored(found, "span-words")
    again = found.groupBy("words", "whole").agg(F.count("*").alias("n")).where("n > 1").select("words", "whole")
    again = stored(again, "repeated-words")
    return (found.where("not witness").join(again, ["words", "whole"]).groupBy(*KEY)
            .agg(F.collect_set(F.struct("start", "edges")).alias("spans")))


def remove_repeated_spans(docs: DataFrame, width: int = 35) -> DataFrame:
    """(doc_id, n_words, n_removed, text) of every row of docs (doc_id, text).

    Removes each word within a run of `width` words that occurs anywhere else in
    the given texts, the same text included; what is left has single spaces.
    Words end at ASCII white space and differ in case. Null, empty and shorter
    texts lose nothing; repeated rows repeat each other, so both lose their
    runs; ids may be null or repeated.
    """
    docs = docs.select("doc_id", "text")
    # Names a text by what it holds: any task, also one that runs again, finds the same name.
    docs = docs.withColumns({"key": F.xxhash64("doc_id", "text"), "key2": F.xxhash64("text", "doc_id")})
    pieces = stored(find_pieces(docs, width), "text-pieces")
    places = stored(repeated_paths(pieces), "places")
    spans = stored(confirmed_spans(docs, places, width), "repeated-spans")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = [], np.zeros((2, batch.num_rows), np.int64)
            for i, (raw, found) in enumerate(zip(text_bytes(batch["text"]), batch["spans"].to_pylist())):
                words, begin = joined_words(raw)
                edge = np.zeros(len(begin) + 1, np.int64)
                for span in found or []:
                    edge[span["start"]] += 1
                    edge[span["start"] + span["edges"] + width - 1] -= 1
                gone = np.cumsum(edge)[:len(begin) - 1] > 0
                turns = np.flatnonzero(np.diff(np.concatenate([[True], gone, [True]])))
                texts.append(b"".join(words[begin[a]:begin[b]] for a, b in zip(turns[::2], turns[1::2]))[:-1])
                counts[:, i] = len(gone), gone.sum()
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, counts), pa.array(texts, pa.binary()).cast(pa.string())],
                                             ["doc_id", "n_words", "n_removed", "text"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.join(spans, KEY, "left").mapInArrow(remove, f"doc_id {kind}, n_words long, n_removed long, text string")
