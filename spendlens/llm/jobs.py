"""Corpus jobs: each reads the tables of a folder and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm import (centroid_clusters, chat_format, decontaminate, embedding_dedup, jaccard_join, licences, line_dedup,
                           mixing, pii, sharding, spelling, token_counts, toxicity)

#: Shares of all tokens that documents of low and high quality should have.
QUALITY_SHARES = {"0": 0.05, "1": 0.95}
SHARDS = 40
#: Texts can be long, so fewer of them than usual go to a Python worker at once: so many, or so many bytes.
TEXTS_AT_ONCE, BYTES_AT_ONCE = 1_000, 8 << 20


def read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_AT_ONCE)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BYTES_AT_ONCE)
    return spark.read.parquet(f"{tables_dir}/{table}.parquet")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """E-mail addresses, IP addresses, card and phone numbers in every document."""
    docs = read(spark, tables_dir, "documents")
    return pii.find_personal_data(docs, pii.fit_tagger(docs))


def quality_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read(spark, tables_dir, "labels").select("doc_id", F.col("quality").cast("string").alias("domain"))


def mixing_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often to use each document so that high-quality text has 95 % of the tokens."""
    docs = read(spark, tables_dir, "documents")
    classifier = mixing.fit_domains(docs, quality_labels(spark, tables_dir))
    return mixing.fit_rates(docs, classifier, QUALITY_SHARES)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from two thirds of the labels."""
    docs = read(spark, tables_dir, "documents")
    return toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, read(spark, tables_dir, "labels")))


def shard_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and the place in it of every document."""
    return sharding.number_slots(read(spark, tables_dir, "documents"), SHARDS)


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold passages of which benchmark items."""
    return decontaminate.digest_passages(decontaminate.find_benchmark_passages(
        read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark")))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without passages of three or more lines, or whole shorter texts, that stand earlier in the corpus."""
    return line_dedup.remove_repeated_passages(read(spark, tables_dir, "documents"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share most of their five-word shingles."""
    return jaccard_join.near_duplicate_groups(read(spark, tables_dir, "documents"))


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Tokens of every document; the tokenizer file defaults to ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts.count_tokens(read(spark, tables_dir, "documents"), path)


def chat_examples(conversations: DataFrame) -> DataFrame:
    """Format conversations into training examples and sum up what reads back from them."""
    return chat_format.digest_examples(chat_format.format_conversations(conversations))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of nearly parallel embeddings with equal labels."""
    return embedding_dedup.near_duplicate_vectors(read(spark, tables_dir, "embeddings"))


def spelling_variants(words: DataFrame) -> DataFrame:
    """The usual spelling of every frequent word of ``words``, one row for each time a word stands in a text."""
    return spelling.group_variants(spelling.count_words(words))


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that every document names or quotes."""
    return licences.summarize_licences(licences.find_licences(read(spark, tables_dir, "documents")))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every embedding."""
    return centroid_clusters.cluster_vectors(read(spark, tables_dir, "embeddings"))
