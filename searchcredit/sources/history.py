"""A persistent history table of per-day keyword reports.

The table is Parquet, partitioned by ``file_day``. Loading a set of days
rewrites exactly those days' partitions (dynamic partition overwrite), so a
reloaded day replaces its earlier rows and every other day stays as it was,
in whatever order days are loaded. Each loaded day also holds one marker row
(null domain and keyword), so a day whose new report is empty still replaces
its old rows; readers never see the markers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchcredit.schema import MONEY_TYPE

HISTORY_SCHEMA = f"se_domain string, se_keyword string, revenue {MONEY_TYPE}, file_day date"


class ReportHistory:
    """Per-day keyword reports kept at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def merge_days(self, reports: DataFrame, days: DataFrame) -> None:
        """Replaces the rows of every day in ``days`` (column ``file_day``) with ``reports``' rows.

        ``reports`` has ``file_day``, ``se_domain``, ``se_keyword``, ``revenue``;
        its days must be among ``days``.
        """
        markers = days.select(
            F.lit(None).cast("string").alias("se_domain"),
            F.lit(None).cast("string").alias("se_keyword"),
            F.lit(None).cast(MONEY_TYPE).alias("revenue"),
            F.col("file_day").cast("date").alias("file_day"),
        ).distinct()
        rows = reports.select(
            "se_domain", "se_keyword", F.col("revenue").cast(MONEY_TYPE).alias("revenue"),
            F.col("file_day").cast("date").alias("file_day"),
        )
        (
            rows.unionByName(markers)
            .repartition("file_day")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("file_day")
            .parquet(self.path)
        )

    def read(self) -> DataFrame:
        """The history rows (file_day, se_domain, se_keyword, revenue), markers left out."""
        from searchcredit.sources import fs

        if not fs.exists(self.spark, self.path):
            return self.spark.createDataFrame([], "file_day date, se_domain string, se_keyword string, revenue " + MONEY_TYPE)
        table = self.spark.read.schema(HISTORY_SCHEMA).parquet(self.path)
        return table.where(F.col("se_domain").isNotNull()).select("file_day", "se_domain", "se_keyword", "revenue")
