"""Corpus jobs over whole tables: each takes a session and the folder that holds them."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import language, toxicity
from orderlens.llm.article import extract_articles
from orderlens.llm.codes import encode_vectors
from orderlens.llm.contamination import find_leaks
from orderlens.llm.copies import find_copies, write_snapshot
from orderlens.llm.filters import audit_orders, failure_masks
from orderlens.llm.folds import held_out
from orderlens.llm.near_duplicates import near_duplicates
from orderlens.llm.packing import pack
from orderlens.llm.repeats import remove_repeats
from orderlens.llm.sharding import assign_shards
from orderlens.llm.topk import top_k
from orderlens.session import checkpoint_root


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, how many repeat an earlier document, and a digest of the rest."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return remove_repeats(docs, window=13).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the class of near copies it belongs to, and whether it is the one to keep."""
    return near_duplicates(_table(spark, root, "documents"), shingle=4, percent=80)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Training sequences of 2048 tokens: which piece of which document lies where."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(_table(spark, root, "documents"), tokenizer, length=2048).drop("ids")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard of every document among 40, its slot there, and its place once a shard is added."""
    return assign_shards(_table(spark, root, "documents"), shards=40)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how likely it is toxic, by a model of the labelled rows that are not held out."""
    docs = _table(spark, root, "documents").select(F.col("doc_id").alias("id"), "text")
    labels = _table(spark, root, "labels").select(F.col("doc_id").alias("id"), F.col("toxic").alias("label"))
    scored = toxicity.score_toxicity(docs, toxicity.learn(docs, labels))
    return scored.select(F.col("id").alias("doc_id"), held_out(F.col("id")).alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its language, by a model of the rows with a known one that are not held out."""
    docs = _table(spark, root, "documents").select(F.col("doc_id").alias("id"), "text", "lang")
    found = language.identify_language(docs.select("id", "text"), language.learn(docs))
    return found.select(F.col("id").alias("doc_id"), held_out(F.col("id")).alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """The documents that contain a benchmark item, with the item and where it stands."""
    docs = _table(spark, root, "documents").select(F.col("doc_id").alias("id"), "text")
    items = _table(spark, root, "benchmark").select(F.col("item_id").alias("item"), "text")
    return find_leaks(docs, items).withColumnsRenamed({"id": "doc_id", "item": "item_id"})


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """For every twentieth vector, the 20 others with the highest inner product."""
    vectors = _table(spark, root, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = top_k(vectors, vectors.where("id % 20 = 0"), k=20, scale=64)
    return found.select("query_id", F.col("rank").cast("int"), F.col("id").alias("vec_id"), "score")


def page_articles(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return extract_articles(_table(spark, root, "pages")).select("page_id", "url", "text", "n_chars")


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the row that stays of all with its text, how many there are, and a digest.

    The documents up to the middle id are the stored ones; the rest arrive as a batch.
    """
    docs = _table(spark, root, "documents")
    middle = docs.agg(F.avg("doc_id")).first()[0] or 0.0
    late = F.coalesce(F.col("doc_id") > middle, F.lit(False))
    folder = f"{checkpoint_root(spark)}/snapshot-{uuid.uuid4().hex}"
    write_snapshot(docs.where(~late), folder)
    found = find_copies(docs.where(late), docs.where(~late), folder)
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per language, order of five text filters and step: what the filter keeps, removes and costs."""
    return audit_orders(failure_masks(_table(spark, root, "documents"), _table(spark, root, "labels")))


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding as 16 one-byte codes, with its error and that of its label."""
    vectors = _table(spark, root, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"), "label")
    return encode_vectors(vectors).withColumnRenamed("id", "vec_id")
