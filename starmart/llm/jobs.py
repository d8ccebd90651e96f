"""The corpus jobs over a folder of Parquet tables, each a function of ``(spark, folder)``."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import bpe, centroids, chunks, forest, katz, mixing, pii, quality, quartiles, simhash, suffixes, toxicity

#: A text counts as toxic from this score on.
TOXIC = 0.7
#: A text counts as good from this score on.
GOOD = 0.7


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file() -> str:
    """The word-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document and decode it again: token count and digests of ids and decoded text."""
    return bpe.round_trip(_table(spark, folder, "documents"), tokenizer_file())


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the ids; the rest is marked held out."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = toxicity.train(docs, _table(spark, folder, "labels"), ~held_out)
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the smallest id among its near duplicates."""
    groups = simhash.near_duplicates(_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def anonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with personal data replaced by surrogates, and how many finds were replaced."""
    return pii.anonymized(_table(spark, folder, "documents").select("doc_id", "text"), key=surrogate_key(spark))


def surrogate_key(spark: SparkSession) -> str:
    """The secret that surrogates are drawn from: ``spark.starmart.surrogateKey``.

    Where it isn't set, each call draws a new one, so surrogates can't be traced back but differ between runs.
    """
    return spark.conf.get("spark.starmart.surrogateKey", None) or secrets.token_hex(16)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of the sources by target weights takes."""
    return mixing.taken(_table(spark, folder, "documents"))


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and a copy with its last half replaced, and compare them."""
    return quartiles.edit_test(_table(spark, folder, "documents"))


def repeated_strings_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the strings of 100 bytes that have occurred before: sizes and a digest."""
    return suffixes.without_repeats(_table(spark, folder, "documents"))


def repeated_chunks_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without runs of content-defined chunks that have occurred before."""
    return chunks.without_repeats(_table(spark, folder, "documents"))


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors of largest inner product for every twentieth vector, searched among all."""
    vectors = _table(spark, folder, "embeddings")
    return forest.neighbours(vectors, vectors.where("vec_id % 20 = 0"))


def katz_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document, learned from six sevenths of the ids; the rest is marked held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    scores = katz.score(_table(spark, folder, "documents"), ~held_out)
    return scores.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every vector after five rounds of moving 40 centroids, in whole numbers."""
    return centroids.clusters(_table(spark, folder, "embeddings"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from three quarters of the ids; the rest is marked held out."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = quality.train(docs, _table(spark, folder, "labels"), learn=~held_out)
    return quality.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
