"""Keyword revenue report operators: grouping, zero filter, ranking and display."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchcredit.operators.ranking import number_rows
from searchcredit.schema import MONEY_TYPE


def drop_unattributed(df: DataFrame) -> DataFrame:
    """Purchases whose carried domain and keyword are both non-null ('' is non-null)."""
    return df.where(F.col("touch_domain").isNotNull() & F.col("touch_keyword").isNotNull())


def revenue_by_keyword(df: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Exact revenue and purchase count per (scope, touch domain, touch keyword).

    A partial aggregate runs before the shuffle, so a hot keyword costs one row
    per map task.
    """
    return df.groupBy(
        *scope, F.col("touch_domain").alias("se_domain"), F.col("touch_keyword").alias("se_keyword")
    ).agg(
        F.sum("revenue").cast(MONEY_TYPE).alias("revenue"),
        F.count(F.lit(1)).alias("purchases"),
    )


def drop_zero_revenue(df: DataFrame) -> DataFrame:
    """Groups whose exact, unrounded total is not zero; negative totals stay."""
    return df.where(F.col("revenue") != 0)


def rank_order(revenue: str = "revenue", domain: str = "se_domain", keyword: str = "se_keyword") -> list[Column]:
    """Report order: revenue descending, then domain and keyword in code-point order."""
    return [F.col(revenue).desc(), F.col(domain).asc(), F.col(keyword).asc()]


def rank_by_revenue(df: DataFrame) -> DataFrame:
    """Numbers keyword groups from 1 in report order; positions are unique and gapless."""
    return number_rows(df, rank_order()).select("position", "se_domain", "se_keyword", "revenue")


def revenue_text(revenue) -> Column:
    """Two-decimal text, rounded half-even, with a point, a leading minus, no grouping."""
    col = F.col(revenue) if isinstance(revenue, str) else revenue
    return F.bround(col.cast(MONEY_TYPE), 2).cast("decimal(38,2)").cast("string")


def format_report(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Display form of ranked groups: snake-case display headers, revenue as text."""
    return df.select(
        *keep,
        F.col("se_domain").alias("search_engine_domain"),
        F.col("se_keyword").alias("search_keyword"),
        revenue_text("revenue").alias("revenue"),
    )
