"""Prepare a text corpus for training: filter, deduplicate, decontaminate, mix and shard.

``run(spark, tables_dir)`` applies the stages in order to the ``documents`` table.
Each stage's documents are written to the shared folder before the next one reads
them, so a lost executor repeats work of one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendlens.llm import decontaminate, jaccard_join, jobs, mixing, sharding, toxicity
from spendlens.session import materialize


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity grammar rejects."""
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, jobs.read(spark, sf_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return jaccard_join.keep_one_of_each_group(docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of benchmark items from the texts."""
    return decontaminate.remove_benchmark_passages(docs, jobs.read(spark, sf_dir, "benchmark"))


def mix_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that quality domains have their target shares of tokens."""
    classifier = mixing.fit_domains(docs, jobs.quality_labels(spark, sf_dir))
    return mixing.mix_documents(docs, classifier, jobs.QUALITY_SHARES)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document one of 40 shards of near-equal size."""
    return sharding.assign_shards(docs, jobs.SHARDS)


STAGES = [
    ("toxicity", reject_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", cut_benchmark_passages),
    ("mixing", mix_by_quality),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = jobs.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
