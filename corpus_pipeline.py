"""Prepares a training corpus: each stage works on the documents that the one before it kept.

Every stage takes (spark, docs, tables_dir) and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchcredit.llm import benchmark_leaks, mixing, near_duplicates, quality, sharding
from searchcredit.llm.storage import stored


def decided_docs(docs: DataFrame, decided: DataFrame, texts: Sequence[str], how: str) -> DataFrame:
    """``docs`` joined (``how``) with decisions about texts, whose keys come from the columns ``texts``.

    Ids may repeat or be missing, so a decision holds for all rows with the same values.
    """
    row = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.xxhash64(*texts).alias("key"))
    return row.join(decided, "key", how).select("row.*")


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leaves out documents that the quality rules reject."""
    judged_by = ["text", "lang", "source"]
    verdicts = quality.quality_verdicts(docs.select(*judged_by, F.xxhash64(*judged_by).alias("key")))
    return decided_docs(docs, verdicts.where("kept").select("row.key").distinct(), judged_by, "left_semi")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each class of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def leave_out_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leaves out documents that hold benchmark items."""
    benchmark = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")
    leaks = benchmark_leaks.benchmark_leaks(docs.select(F.xxhash64("text").alias("doc_id"), "text"), benchmark)
    leaked = stored(leaks.select(F.col("doc_id").alias("key")).distinct(), "leaked-documents")
    return decided_docs(docs, leaked, ["text"], "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leaves out, keeps or repeats documents so that each source meets its target of words."""
    return mixing.mixed(docs)


def deal_into_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Adds the shard and slot of each document."""
    return sharding.sharded(docs)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", leave_out_benchmark),
    ("source mix", mix_sources),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents in ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
