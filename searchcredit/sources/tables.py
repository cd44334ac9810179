"""Parquet tables of delivered hit data, read from one folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class HitTables:
    """The hit log, the delivered-file list and the two lookups under ``root``.

    ``hit_log``: one row per line of a delivered file, all text, plus
    ``source_file``. ``raw_files``: one row per delivered file with its header.
    ``engine_registry``: engine base domain -> keyword parameter.
    ``event_codes``: event code -> name.
    """

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root.rstrip('/')}/{name}.parquet")

    @property
    def hit_log(self) -> DataFrame:
        return self.table("hit_log")

    @property
    def raw_files(self) -> DataFrame:
        return self.table("raw_files")

    @property
    def engine_registry(self) -> DataFrame:
        return self.table("engine_registry")

    @property
    def event_codes(self) -> DataFrame:
        return self.table("event_codes")
