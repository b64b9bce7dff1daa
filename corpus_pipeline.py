"""From raw documents to packed training sequences, one stage after another.

Each stage takes ``(spark, docs, sf_dir)`` and works on all rows that the stage before
it kept. All but the last return the columns of ``documents``. Null, empty and blank texts go
with the texts of no known language, and no later stage drops a row for its null id. A stage over an
empty table returns one.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from cinelake.llm.copies import find_copies
from cinelake.llm.jaccard import similar_texts
from cinelake.llm.language import detect_language, sample_texts
from cinelake.llm.mixing import mix_sources, mixed_documents
from cinelake.llm.order import stored_order, with_row_key
from cinelake.llm.packing import pack_texts
from cinelake.session import checkpoint_dir


# Column that numbers rows within a stage.
ROW = "_row_of_stage"


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told, such as junk without words."""
    found = detect_language(docs, sample_texts(docs, F.lit(True)))
    return found.where("accepted").select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each text, the one with the largest doc_id."""
    rows = with_row_key(docs, ROW)
    found = find_copies(rows.select(F.struct("doc_id", ROW).alias("doc_id"), "text"))
    return rows.join(found.where("kept").select(f"doc_id.{ROW}"), ROW, "left_semi").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group that shares four fifths of its five-word shingles, the one with the smallest doc_id."""
    rows = with_row_key(docs, ROW)
    groups = similar_texts(rows.select(F.col(ROW).alias("doc_id"), "text"), shingle=5, share=(4, 5))
    groups = groups.select(F.col("doc_id").alias(ROW), "component_id").join(rows.select(ROW, "doc_id"), ROW)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW))[ROW]
    kept = groups.groupBy("component_id").agg(first.alias(ROW)).select(ROW)
    return rows.join(kept, ROW, "left_semi").select(docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in training order, repeated or left out so that sources meet their weights."""
    rows = with_row_key(docs, ROW)
    mixed = mixed_documents(rows, mix_sources(rows, key=ROW), key=ROW)
    return mixed.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokens packed into sequences of 2048, numbered in training order: that of the Parquet files ``docs`` is read from."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_texts(stored_order(docs), tokenizer, ahead=256)


STAGES = [
    ("language", keep_known_languages),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("mixing", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written as Parquet to the shared checkpoint folder and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
