"""Turn a raw document table into packed training sequences.

Each stage takes (spark, docs, tables_dir) and returns a table, which is written
before the next stage reads it. All but the last return the columns they got.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tezgah.llm.language_id import language_column, learn_languages, letters_column
from tezgah.llm.packing import pack
from tezgah.llm.personal_data import learn_personal_data, redacted_column
from tezgah.llm.shingle_join import similar_documents
from tezgah.llm.storage import stored
from tezgah.llm.word_bpe import token_pieces

SEQUENCE = 4096
END_ID = 1
SMALL = 2_000_000
"""Documents to drop that may be broadcast; more are joined."""


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without any letter, and name the language where it is missing.

    When no document names its language, there is nothing to learn from and it stays missing.
    """
    model = learn_languages(docs)
    if not model.languages:
        return docs.where(letters_column("text"))
    found = docs.select(F.struct(*docs.columns).alias("doc"), language_column("text", model).alias("found"))
    kept = found.where("found.lang_pred != 'und'").select("doc.*", F.col("found.lang_pred").alias("__pred"))
    return kept.withColumn("lang", F.coalesce("lang", "__pred")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group that shares most of its wording."""
    groups = similar_documents(docs)
    extra = stored(groups.where("doc_id != component_id").select("doc_id"), "near-copies")
    return docs.join(F.broadcast(extra) if extra.count() <= SMALL else extra, "doc_id", "left_anti").select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    text = redacted_column("text", learn_personal_data(docs))
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the documents and give each piece its place in a training sequence."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(stored(token_pieces(docs, tokenizer, SEQUENCE, END_ID), "token-pieces"), SEQUENCE)


STAGES = [
    ("language", identify_language),
    ("near_copies", drop_near_copies),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents, each on what the one before has written."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
