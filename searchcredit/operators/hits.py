"""Hit-table operators: loading by header, validation, de-duplication, time order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchcredit.functions.clock import hit_time
from searchcredit.schema import HIT_COLUMNS, SOURCE_FILE, MissingColumnsError, missing_hit_columns


def validate_hit_schema(df: DataFrame) -> DataFrame:
    """Returns ``df`` unchanged, or raises when a required hit column is absent."""
    missing = missing_hit_columns(df.columns)
    if missing:
        raise MissingColumnsError(missing)
    return df


def fill_empty(df: DataFrame, columns: Sequence[str] = HIT_COLUMNS) -> DataFrame:
    """Null hit fields become empty text; every other value is kept exactly."""
    return df.fillna("", subset=[c for c in columns if c in df.columns])


def header_missing(header_col: str = "header"):
    """Column: required hit names absent from a header array, in the usual order."""
    required = F.array(*[F.lit(c) for c in HIT_COLUMNS])
    return F.filter(required, lambda name: ~F.array_contains(F.col(header_col), name))


def valid_files(raw_files: DataFrame) -> DataFrame:
    """``file_path`` of delivered files whose header holds all twelve required names."""
    return raw_files.where(F.size(header_missing()) == 0).select(F.col("file_path"))


def load_hits(hit_log: DataFrame, raw_files: DataFrame) -> DataFrame:
    """Rows of valid files only, with null hit fields as empty text.

    Rows whose file is missing from ``raw_files`` or lacks a required column are
    left out. Spark broadcasts the file list when its size statistics
    are under the broadcast threshold; otherwise the semi-join shuffles and
    adaptive execution splits skew.
    """
    files = valid_files(raw_files)
    kept = hit_log.join(files, hit_log[SOURCE_FILE] == files["file_path"], "left_semi")
    return fill_empty(kept.select(*HIT_COLUMNS, SOURCE_FILE))


def dedup_hits(df: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """One row per distinct value of the twelve hit columns (null as empty) within ``scope``."""
    keys = [*scope, *HIT_COLUMNS]
    return fill_empty(df.select(*keys)).dropDuplicates(keys)


def coerce_hit_time(df: DataFrame, source: str = "hit_time_gmt", target: str = "hit_time") -> DataFrame:
    """Adds numeric ``hit_time``; text that is not a decimal number gives null, the row stays."""
    return df.withColumn(target, hit_time(source))


def order_hits_by_time(df: DataFrame) -> DataFrame:
    """Globally orders hits by numeric time, nulls last, and numbers them from 1.

    The sort is range-partitioned; positions come from per-partition counts, so
    no single task holds all rows. Hits with the same time, or none, are ordered by
    a hash of the row, which spreads them over partitions.
    """
    from searchcredit.operators.ranking import number_rows

    timed = df if "hit_time" in df.columns else coerce_hit_time(df)
    return number_rows(timed, [F.asc_nulls_last("hit_time"), F.xxhash64(*[c for c in HIT_COLUMNS if c in df.columns])])
