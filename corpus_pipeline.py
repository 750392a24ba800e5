"""From raw documents to packed training sequences, in five stages.

Each stage reads all that the one before kept. The first four return the columns of the
documents table; the last returns the pieces of the packed sequences.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import language
from orderlens.llm.contamination import find_leaks
from orderlens.llm.near_duplicates import near_duplicates
from orderlens.llm.packing import pack
from orderlens.llm.repeats import remove_repeats
from orderlens.session import checkpoint_root

REPEATED_WORDS = 50  # shorter passages may repeat across documents


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told: no text, or no letter in it."""
    model = language.learn(docs.select(F.col("doc_id").alias("id"), "text", "lang"))
    found = language.identify_language(docs, model)
    return found.where(F.col("lang_pred") != language.UNKNOWN).select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    copies = near_duplicates(docs, shingle=5, percent=80).where(~F.col("kept")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document holds; drop documents left empty."""
    cut = remove_repeats(docs, window=REPEATED_WORDS).where("n_words > n_removed OR n_removed = 0")
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    return cut.withColumn("text", text).withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet").select(F.col("item_id").alias("item"), "text")
    leaks = find_leaks(docs.select(F.col("doc_id").alias("id"), "text"), items)
    return docs.join(leaks.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise what is left and pack it into sequences of 2048 tokens."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), length=2048)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written as Parquet and read again."""
    folder = f"{checkpoint_root(spark)}/corpus_pipeline-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
