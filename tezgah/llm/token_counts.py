"""Tokens per document in flat token files without an index.

Such a file is one run of ids with a separator after each document. It is cut
into blocks that are searched on their own. How many separators the blocks
before hold tells which documents a block continues, so the parts of a
document that crosses blocks add up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tezgah.llm.storage import expect_long_texts

BLOCK = 1 << 18
"""Tokens in a block."""


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The store of a path as Spark names it, and the path within."""
    if path.startswith(("file:", "/")):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def read_token_files(spark: SparkSession, path: str, block: int = BLOCK, width: int = 4) -> DataFrame:
    """(file, block, tokens) of files of little-endian unsigned ids of `width` bytes each.

    Only names and lengths are listed. Tasks read the blocks, each from its own
    place in the file, so a file can have any size.
    """
    expect_long_texts(spark, 64)
    size = width * block
    starts = F.expr(f"sequence(0L, greatest(0L, length - 1L) div {size})")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, number in zip(batch["file"], batch["block"]):
                store, inner = file_system(name)
                with store.open_input_file(inner) as file:
                    tokens = file.read_at(size, number * size)
                yield pd.DataFrame({"file": [name], "block": [number], "tokens": [tokens]})

    return (spark.read.format("binaryFile").load(path)
            .select(F.col("path").alias("file"), F.explode(starts).alias("block"))
            .repartition(partitions, "file", "block")
            .mapInPandas(read, "file string, block long, tokens binary"))


def count_tokens(blocks: DataFrame, separator: int, width: int = 4) -> DataFrame:
    """(file, document, n_tokens): tokens before each separator, documents numbered from 0.

    Blocks are (file, block, tokens), none null or repeated, with `width` bytes to a token. Tokens after the last separator
    are one more document; an empty file has none.
    """
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for file, block, raw in zip(batch["file"], batch["block"], batch["tokens"]):
                ids = np.frombuffer(raw, f"<u{width}")
                ends = np.flatnonzero(ids == separator)
                parts = np.diff(np.concatenate([[-1], ends, [len(ids)]])) - 1
                rows.append((file, block, len(ends), parts))
            yield pd.DataFrame(rows, columns=["file", "block", "ends", "parts"])

    found = blocks.select("file", "block", "tokens").mapInPandas(
        search, "file string, block long, ends long, parts array<long>")
    before = F.sum("ends").over(Window.partitionBy("file").orderBy("block")) - F.col("ends")
    parts = found.withColumn("before", before).select(
        "file", "before", "ends", F.posexplode("parts").alias("place", "part"))
    return (parts.groupBy("file", (F.col("before") + F.col("place")).alias("document"))
            .agg(F.sum("part").alias("n_tokens"), F.max(F.col("place") < F.col("ends")).alias("ended"))
            .where(F.col("ended") | (F.col("n_tokens") > 0)).select("file", "document", "n_tokens"))
