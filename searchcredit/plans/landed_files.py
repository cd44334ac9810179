"""Hit files that landed as whole texts, made into one hit table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from searchcredit.schema import HIT_COLUMNS
from searchcredit.session import new_scratch_path
from searchcredit.sources import erasure, landed
from searchcredit.sources.tables import HitTables

# Visitors who asked for their records to be deleted.
ERASED_ADDRESSES = ("198.51.100.23",)


def ingest_landed_files(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Every hit of the readable landed files, with its file and place there.

    The hit table is written below ``target`` (a new folder in the scratch space
    by default); the files that cannot be read lie beside it, each with the reason.
    """
    files = HitTables(spark, tables_dir).table("landed_files").select("file_path", "content")
    hits, _rejected = landed.ingest(files, target or new_scratch_path(spark, "landed-hits"))
    return hits.select("file_path", "record", *HIT_COLUMNS)


def erase_visitor_records(
    spark: SparkSession, tables_dir: str, addresses: Sequence[str] = ERASED_ADDRESSES, target: str | None = None
) -> DataFrame:
    """Every landed file without the records of ``addresses``, and how many were removed.

    The remaining texts are written as files below ``target`` (a new folder in the
    scratch space by default), beside a list of the files that could not be searched.
    """
    files = HitTables(spark, tables_dir).table("landed_files").select("file_path", "content")
    erased = erasure.erase_visitors(files, addresses, target or new_scratch_path(spark, "erased-files"))
    return erased.select("file_path", "content", "records_removed")
