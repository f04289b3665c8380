"""Preparing the documents table for training: choose, deduplicate, decontaminate, mask and mix.

Each stage takes the documents that its predecessor kept, with the same columns, and the folder that holds
the other tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.importance import resampled_documents
from sluice.llm.jaccard_join import saved, without_near_duplicates
from sluice.llm.mixing import mixed_documents
from sluice.llm.phrase_index import without_benchmark
from sluice.llm.secrets import masked
from sluice.session import workspace


def choose_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that read like those labelled as good."""
    return resampled_documents(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return without_benchmark(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with credentials masked and the number of characters adjusted."""
    return docs.withColumn("text", masked(F.col("text"))).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed_documents(docs)


STAGES = [
    ("quality classifier", choose_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secret scan", mask_secrets),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The training mix made from ``documents``; each stage's result is stored before the next reads it."""
    docs, made = spark.read.parquet(f"{folder}/documents.parquet"), workspace(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        docs = saved(stage(spark, docs, folder), f"{made}/{k}")
    return docs
