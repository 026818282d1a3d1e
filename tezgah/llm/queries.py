"""Jobs over the stored corpus tables, each returning one digest row per result."""

from __future__ import annotations

import hashlib
import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tezgah.llm.byte_bpe import Codec, encode_documents
from tezgah.llm.language_id import language_column, learn_languages
from tezgah.llm.lm_score import score_documents
from tezgah.llm.packing import pack
from tezgah.llm.personal_data import KINDS, learn_personal_data, personal_data_column
from tezgah.llm.repeated_spans import remove_repeated_spans
from tezgah.llm.resampling import draw_like_target
from tezgah.llm.shingle_join import similar_documents
from tezgah.llm.source_audit import source_divergence
from tezgah.llm.storage import stored
from tezgah.llm.topk import usable
from tezgah.llm.vantage_trees import nearest_products
from tezgah.llm.voronoi_join import exact_top_products
from tezgah.llm.word_bpe import token_pieces


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(parts: int) -> Column:
    """Number of the part of the corpus that a document belongs to."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def run_language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language from a model that never saw a quarter of them."""
    docs = _table(spark, tables_dir, "documents")
    model = learn_languages(docs.where(_fold(4) != 2))
    return (docs.select("doc_id", language_column("text", model).alias("found"))
            .select("doc_id", (_fold(4) == 2).alias("held_out"), "found.lang_pred", "found.score",
                    F.size("found.spans").alias("n_spans")))


def run_byte_bpe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document, decode it again, and digest the ids and the decoded bytes."""
    def digest(codec: Codec, ids: np.ndarray) -> tuple:
        numbers = " ".join(map(str, ids.tolist())).encode()
        return len(ids), hashlib.sha256(numbers).hexdigest(), hashlib.sha256(codec.decode(ids)).hexdigest()

    return encode_documents(_table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.tiktoken"),
                            digest, "n_tokens long, ids_sha256 string, decoded_sha256 string")


def _listed(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def run_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find e-mail and IP addresses, card and phone numbers in every document."""
    docs = _table(spark, tables_dir, "documents")
    found = docs.select("doc_id", personal_data_column("text", learn_personal_data(docs)).alias("found"))
    found = found.select("doc_id", "found.*")
    kinds = F.col("base.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed("base"), 256).alias("base_sha256"),
                        _listed("spans").alias("spans"))


def run_lm_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with word statistics and a recurrent model that never saw a seventh of them."""
    scored = score_documents(_table(spark, tables_dir, "documents"), _fold(7) != 2)
    return scored.select("doc_id", (_fold(7) == 2).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def run_shingle_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents that share at least 80% of their five-word shingles."""
    return similar_documents(_table(spark, tables_dir, "documents"))


def run_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokenize all documents and pack them into sequences of at most 4096 tokens."""
    pieces = token_pieces(_table(spark, tables_dir, "documents"), _tokenizer("word_bpe_49k.json"), 4096, 1)
    return pack(stored(pieces, "token-pieces"), 4096)


def run_exact_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector, on components scaled to whole numbers."""
    vectors = _table(spark, tables_dir, "embeddings").where(usable("embedding"))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    vectors = vectors.select("vec_id", whole.alias("vector"))
    return exact_top_products(vectors.where("vec_id % 50 = 0"), vectors, 5)


def run_nearest_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About the twenty nearest neighbours of every twentieth vector by inner product."""
    vectors = _table(spark, tables_dir, "embeddings").where(usable("embedding"))
    vectors = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    vectors = vectors.where(F.exists("vector", lambda x: x != 0))
    return nearest_products(vectors.where("vec_id % 20 = 0"), vectors, 20)


def run_source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What sets each source apart from the others of its language."""
    return source_divergence(_table(spark, tables_dir, "documents"))


def run_target_resampling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw a twentieth of the documents, those that read most like the benchmark."""
    return draw_like_target(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def run_repeated_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove passages of 35 words or more that occur elsewhere, and digest what is left."""
    left = remove_repeated_spans(_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
