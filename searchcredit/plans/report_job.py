"""The batch job: delivered hit files in, one ranked report file out."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from searchcredit.operators.referrers import default_registry
from searchcredit.plans import pipeline
from searchcredit.plans.keyword_reports import KEYWORD_REVENUE_REPORT_SQL, keyword_revenue_report, report_rows
from searchcredit.schema import REPORT_COLUMNS, REPORT_HEADERS
from searchcredit.session import new_scratch_path
from searchcredit.sources import fs
from searchcredit.sources.report_file import write_report_tsv
from searchcredit.sources.tsv import load_hit_files


def report_of_files(
    spark: SparkSession,
    input_path: str,
    registry: DataFrame | None = None,
) -> DataFrame:
    """The keyword revenue report of a hit file or a folder of hit files (one scope).

    Raises ``FileNotFoundError`` for a missing path, ``MissingColumnsError``
    when a file's header lacks a required column, and ``ValueError`` for other
    faults of a file.
    """
    hits = load_hit_files(spark, input_path)
    engines = registry if registry is not None else default_registry(spark)
    return report_rows(pipeline.keyword_totals(hits, engines))


def run_report_job(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    run_date: dt.date | None = None,
    registry: DataFrame | None = None,
) -> tuple[str, DataFrame]:
    """Computes the report of ``input_path`` and writes it into ``output_dir``; returns (path, report)."""
    report = report_of_files(spark, input_path, registry)
    path = write_report_tsv(report, output_dir, run_date)
    return path, report


def published_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyword revenue report written as its TSV file, and the file's lines with their numbers.

    A quoted field may hold line ends: file lines belong to one record while a
    quote is open.
    """
    folder = new_scratch_path(spark, "published-report")
    fs.mkdirs(spark, folder)
    path = write_report_tsv(keyword_revenue_report(spark, tables_dir), folder)
    text = spark.read.text(path.replace("[", "\\[").replace("]", "\\]"), lineSep="\n")
    # One short file, whose rows already passed one task when it was written.
    order = Window.orderBy("_n")
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    lines = text.withColumn("_n", F.monotonically_increasing_id()).withColumn("_quotes", F.sum(quotes).over(order) - quotes)
    numbered = lines.withColumn("line_no", F.count_if(F.col("_quotes") % 2 == 0).over(order))
    parts = F.array_sort(F.collect_list(F.struct("_n", "value")))
    return numbered.groupBy("line_no").agg(F.array_join(F.transform(parts, lambda p: p["value"]), "\n").alias("line"))


def _sql_field(name: str) -> str:
    """A report field in DuckDB SQL, in double quotes where it needs them."""
    return f"CASE WHEN regexp_matches({name}, '[\t\r\n\"]') THEN '\"' || replace({name}, '\"', '\"\"') || '\"' ELSE {name} END"


PUBLISHED_REPORT_SQL = (
    "SELECT 1 AS line_no, '" + "\t".join(REPORT_HEADERS) + "' AS line UNION ALL "
    "SELECT 1 + row_number() OVER (ORDER BY CAST(revenue AS DECIMAL(38,6)) DESC, search_engine_domain, search_keyword), "
    + " || '\t' || ".join(_sql_field(c) for c in REPORT_COLUMNS)
    + f" FROM ({KEYWORD_REVENUE_REPORT_SQL})"
)
