"""Visits: a visitor's hits split wherever 30 minutes pass without a hit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchcredit.functions.commerce import has_event, hit_revenue
from searchcredit.operators.attribution import SEGMENT
from searchcredit.operators.timeline import neighbour_values, running_aggregate
from searchcredit.schema import HIT_COLUMNS, MONEY_TYPE

# A gap longer than this many seconds between two hits of a visitor starts a new visit.
VISIT_GAP_SECONDS = 1800


def assign_visits(
    hits: DataFrame,
    visitor: Sequence[str] = ("ip",),
    gap_seconds: int = VISIT_GAP_SECONDS,
    time_col: str = "hit_time",
    tiebreak: Sequence[str] | None = None,
) -> DataFrame:
    """Adds ``visit_start`` (time of the visit's first hit) to hits with a readable time.

    Hits without a time belong to no visit and are left out. A hit starts a
    visit when it is the visitor's first or follows the previous hit by more
    than ``gap_seconds``; equal times always share a visit. ``tiebreak``
    columns (default: the hit columns present) must make the order total.
    """
    t = F.col(time_col)
    timed = hits.where(t.isNotNull())
    ties = list(tiebreak) if tiebreak is not None else [c for c in HIT_COLUMNS if c in hits.columns]
    # A total order, so every pass agrees on ties.
    order = [t.asc(), *[F.col(c).asc() for c in ties]]
    with_prev = neighbour_values(timed, visitor, order, t, time_col=time_col, previous="_prev_time")
    starts = F.when(F.col("_prev_time").isNull() | ((t - F.col("_prev_time")) > gap_seconds), t)
    visits = running_aggregate(with_prev, visitor, order, starts, "visit_start", how="max", time_col=time_col)
    return visits.drop("_prev_time")


def visit_facts(hits: DataFrame) -> DataFrame:
    """Adds the per-hit facts a visit summary adds up: ``is_search``, ``is_purchase``, ``purchase_revenue``."""
    purchase = has_event("event_list")
    return (
        hits.withColumn("is_search", F.col("se_domain").isNotNull() & F.col("se_keyword").isNotNull())
        .withColumn("is_purchase", purchase)
        .withColumn(
            "purchase_revenue", F.when(purchase, hit_revenue("product_list")).otherwise(F.lit(0)).cast(MONEY_TYPE)
        )
    )


def visit_summary(visits: DataFrame, visitor: Sequence[str] = ("ip",), time_col: str = "hit_time") -> DataFrame:
    """One row per visit: start and end time, hits, searches, purchases and purchase revenue.

    ``visits`` carries ``visit_start`` and the facts of :func:`visit_facts`.
    """
    return visits.groupBy(*visitor, "visit_start").agg(
        F.max(time_col).alias("end_time"),
        F.count(F.lit(1)).alias("hits"),
        F.count_if("is_search").alias("searches"),
        F.count_if("is_purchase").alias("purchases"),
        F.coalesce(F.sum("purchase_revenue"), F.lit(0)).cast(MONEY_TYPE).alias("revenue"),
    ).withColumnRenamed("visit_start", "start_time")
