"""Intermediate tables of the corpus jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from searchcredit.session import new_scratch_path


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet below the cluster's shared scratch folder, and read back.

    The lineage ends there: a lost executor costs no recomputation of earlier
    steps, and every reader sees the same rows.
    """
    path = new_scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
