"""Corpus preparation as queries over a folder of tables: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchcredit.llm import benchmark_leaks as leaks
from searchcredit.llm import (
    licenses,
    mixing,
    near_duplicates,
    quality,
    repeated_passages,
    repeated_substrings,
    sharding,
    tokens,
    url_filters,
    warc,
)
from searchcredit.session import new_scratch_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    docs = _table(spark, tables_dir, "documents")
    sized = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    taken = mixing.copies_to_take(mixing.stored(sized, "document-sizes"))
    return taken.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items, also re-parameterised ones, with the items."""
    return leaks.benchmark_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of each document: equal row counts, equal texts together."""
    keyed = sharding.text_keys(_table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")
    placed = sharding.balanced_shards(sharding.stored(keyed, "text-keys"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of each document's text and whether the quality rules keep it."""
    verdicts = quality.quality_verdicts(_table(spark, tables_dir, "documents"))
    return verdicts.select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def near_duplicates_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of near duplicates of each document."""
    return near_duplicates.near_duplicate_classes(_table(spark, tables_dir, "documents"))


def document_tokens(spark: SparkSession, tables_dir: str, vocabulary: str | None = None, limit: int = 2048) -> DataFrame:
    """Tokens of each document, and whether they exceed ``limit``; the vocabulary lies in $TOKENIZER_DIR by default."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counts = tokens.with_token_counts(_table(spark, tables_dir, "documents"), vocabulary)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all pages as web archives and tells what the archives hold."""
    path = new_scratch_path(spark, "archives")
    warc.write_warc(warc.with_revisits(_table(spark, tables_dir, "pages")), path)
    held = warc.archived_payloads(warc.read_warc(spark, path, payload=False))
    page = lambda column: F.regexp_extract(column, r"page:(-?\d+)", 1).try_cast("long")
    return held.select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices of each document."""
    return licenses.license_scan(_table(spark, tables_dir, "documents"))


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that are left once passages of earlier documents are removed."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    kept_words = F.trim(F.regexp_replace("kept_text", r"\s+", " "))
    return repeated_passages.without_repeated_passages(docs).select(
        "row.doc_id", "n_words", "n_removed", F.sha2(kept_words, 256).alias("kept_sha256")
    )


def documents_without_repeated_substrings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of each document that are left once strings that occurred earlier are removed."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return repeated_substrings.without_repeated_substrings(docs).select(
        "row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the address of each page lets it into the corpus."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url")
    return url_filters.with_url_verdicts(pages).select("row.page_id", "host", "path", "rule", "verdict", "strict_terms", "soft_terms")
