"""Byte-level BPE over overlapping chunks of text, and back to bytes.

A long text is cut into chunks that overlap. Each chunk is split into
pre-tokens and encoded on its own, wherever it lands in the cluster. Chunk
starts are arbitrary, so its first pre-tokens may be wrong; but once it has a
boundary that the chunk before has too, all that follow agree. The chunks are
joined at such a boundary. Where there is none (an unbroken run longer than
the overlap), the chunks' text is encoded again as a whole.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tezgah.llm.storage import expect_long_texts

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK = 50_000
OVERLAP = 2_000


class Codec:
    """Encodes texts with a file of ranks (a base64 token, a space and its rank on each line)."""

    def __init__(self, rank_file: str):
        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.token = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(SPLIT).findall

    def encode(self, text: str) -> np.ndarray:
        """Token ids as little-endian unsigned 32-bit numbers."""
        return np.array(self.encoding.encode_ordinary(text), "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.token.__getitem__, ids.tolist()))


Finish = Callable[[Codec, np.ndarray], tuple]
"""Turns a document's ids into the values of the columns asked for."""


def _encode_chunk(codec: Codec, text: str, start: int, overlap: int) -> tuple[bytes, list, list]:
    """Ids of a chunk, and its usable boundaries: position in the whole text, ids before it."""
    pieces = codec.split(text)
    ids = [codec.encode(piece) for piece in pieces]
    at = np.cumsum([0, *map(len, pieces)])
    before = np.cumsum([0, *map(len, ids)])
    # Where white space ends depends on what follows, which the cut may hide.
    usable = [i for i in range(1, len(pieces)) if not pieces[i - 1][-1].isspace()
              and (at[i] <= overlap or at[i] >= len(text) - overlap)]
    return np.concatenate(ids).tobytes(), (at[usable] + start).tolist(), before[usable].tolist()


def _stitch(codec: Codec, chunks: pd.DataFrame) -> np.ndarray:
    rows = list(chunks.sort_values("start").itertuples())
    parts, skip = [], 0
    for this, after in zip(rows, rows[1:]):
        ahead = dict(zip(after.at, after.before))
        meet = next(((n, ahead[p]) for p, n in zip(this.at, this.before) if p in ahead and n >= skip), None)
        if meet is None:
            return codec.encode(rows[0].text + "".join(
                b.text[a.start + len(a.text) - b.start:] for a, b in zip(rows, rows[1:])))
        parts.append(np.frombuffer(this.ids, "<u4")[skip:meet[0]])
        skip = meet[1]
    return np.concatenate([*parts, np.frombuffer(rows[-1].ids, "<u4")[skip:]])


def _ids_only(codec: Codec, ids: np.ndarray) -> tuple:
    return (ids.tobytes(),)


def encode_documents(docs: DataFrame, rank_file: str, finish: Finish = _ids_only,
                     columns: str = "ids binary", chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Encode each row of docs (doc_id, text) and return doc_id with the columns that `finish` makes.

    By default that is `ids`, little-endian unsigned 32-bit numbers. Null and
    empty texts have no ids. Control strings of chat formats are ordinary text.
    Rows with repeated or null ids stay apart, and extra columns are ignored.
    """
    expect_long_texts(docs.sparkSession)
    names = ["doc_id", *(c.split()[0] for c in columns.split(","))]
    schema = f"doc_id long, {columns}"
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))

    def whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = Codec(rank_file)
        for batch in batches:
            done = [(i, *finish(codec, codec.encode(t))) for i, t in zip(batch["doc_id"], batch["text"])]
            yield pd.DataFrame(done, columns=names).astype({"doc_id": "Int64"})

    def part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = Codec(rank_file)
        for batch in batches:
            done = [_encode_chunk(codec, t, s, overlap) for t, s in zip(batch["text"], batch["start"])]
            yield batch.assign(**{n: [d[k] for d in done] for k, n in enumerate(("ids", "at", "before"))})

    def stitch(chunks: pd.DataFrame) -> pd.DataFrame:
        codec = Codec(rank_file)
        done = (chunks["doc_id"].iloc[0], *finish(codec, _stitch(codec, chunks)))
        return pd.DataFrame([done], columns=names).astype({"doc_id": "Int64"})

    length = F.length("text")
    short = rows.where(length <= chunk).mapInPandas(whole, schema)
    starts = F.sequence(F.lit(0), length - overlap - 1, F.lit(chunk - overlap))
    cut = (rows.where(length > chunk).withColumn("row", F.monotonically_increasing_id())
           .select("doc_id", "row", "text", F.explode(starts).alias("start"))
           .withColumn("text", F.expr(f"substring(text, start + 1, {chunk})"))
           .repartition("row", "start"))
    encoded = cut.mapInPandas(part, "doc_id long, row long, text string, start int, ids binary, "
                                    "at array<long>, before array<long>")
    return short.union(encoded.groupBy("row").applyInPandas(stitch, schema))
