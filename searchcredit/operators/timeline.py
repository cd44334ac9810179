"""Order-dependent work along each visitor's timeline, without one task per visitor.

A shared gateway address can hold a large share of all hits. A plain
``Window.partitionBy("ip")`` puts all of them in one task, so every operator
here works on (visitor, segment) partitions, where a segment is a fixed span
of hit time (see :mod:`searchcredit.operators.attribution`):

* the work inside a segment is an ordinary window over (visitor, segment);
* what crosses a segment border is a per-(visitor, segment) summary, one row
  per segment, carried by a window over the summary table, which is bounded by
  the time span divided by the segment width, not by the number of hits.

Results equal those of the one-window-per-visitor formulation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchcredit.operators.attribution import SEGMENT, partition_by_visitor


def _keys(visitor: Sequence[str]) -> list[str]:
    return [*visitor, SEGMENT]


def _partitioned(df: DataFrame, visitor: Sequence[str], time_col: str) -> DataFrame:
    """``df`` partitioned by (visitor, segment); a frame that has the segment already is taken as is."""
    return df if SEGMENT in df.columns else partition_by_visitor(df, visitor, time_col)


def neighbour_values(
    df: DataFrame,
    visitor: Sequence[str],
    order: Sequence[Column],
    value: Column,
    time_col: str = "hit_time",
    previous: str | None = None,
    following: str | None = None,
) -> DataFrame:
    """Adds the value of the previous and/or the next row of the same visitor.

    ``order`` must be a total order in which ``time_col`` leads (so segments
    follow it). ``previous`` / ``following`` name the new columns; the first
    (last) row of a visitor gets null.
    """
    visitor = list(visitor)
    parts = _partitioned(df, visitor, time_col).withColumn("_val", value)
    keys = _keys(visitor)
    inside = Window.partitionBy(*keys).orderBy(*order)
    # Rank of each row in its segment's order, so a segment's first and last rows are found exactly.
    parts = parts.withColumn("_pos", F.row_number().over(inside))
    if previous:
        parts = parts.withColumn("_prev_in", F.lag("_val").over(inside))
    if following:
        parts = parts.withColumn("_next_in", F.lead("_val").over(inside))
    summary = parts.groupBy(*keys).agg(
        F.min_by("_val", "_pos").alias("_seg_first"),
        F.max_by("_val", "_pos").alias("_seg_last"),
        F.min("_pos").alias("_first_pos"),
        F.max("_pos").alias("_last_pos"),
    )
    across = Window.partitionBy(*visitor).orderBy(SEGMENT)
    borders = summary.select(
        *keys,
        "_first_pos",
        "_last_pos",
        F.lag("_seg_last").over(across).alias("_prev_seg"),
        F.lead("_seg_first").over(across).alias("_next_seg"),
    )
    joined = parts.join(borders, keys, "left")
    out = joined
    if previous:
        out = out.withColumn(
            previous, F.when(F.col("_pos") == F.col("_first_pos"), F.col("_prev_seg")).otherwise(F.col("_prev_in"))
        )
    if following:
        out = out.withColumn(
            following, F.when(F.col("_pos") == F.col("_last_pos"), F.col("_next_seg")).otherwise(F.col("_next_in"))
        )
    return out.drop("_val", "_pos", "_prev_in", "_next_in", "_first_pos", "_last_pos", "_prev_seg", "_next_seg")


def running_aggregate(
    df: DataFrame,
    visitor: Sequence[str],
    order: Sequence[Column],
    value: Column,
    name: str,
    how: str = "sum",
    inclusive: bool = True,
    time_col: str = "hit_time",
) -> DataFrame:
    """Adds ``name``: the running ``how`` (``sum`` or ``max``) of ``value`` per visitor.

    The running value covers the visitor's rows up to and including the row
    (``inclusive``) or strictly before it, in ``order`` (time leading). A sum
    over no rows is 0; a max over no rows is null.
    """
    if how not in ("sum", "max"):
        raise ValueError(f"unsupported running aggregate: {how}")
    agg = F.sum if how == "sum" else F.max
    visitor = list(visitor)
    keys = _keys(visitor)
    parts = _partitioned(df, visitor, time_col).withColumn("_val", value)
    upper = Window.currentRow if inclusive else -1
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, upper)
    parts = parts.withColumn("_in", agg("_val").over(inside))
    summary = parts.groupBy(*keys).agg(agg("_val").alias("_seg"))
    before = Window.partitionBy(*visitor).orderBy(SEGMENT).rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(*keys, agg("_seg").over(before).alias("_carried"))
    joined = parts.join(carried, keys, "left")
    if how == "sum":
        zero = F.lit(0).cast(df.select(value.alias("_v")).schema["_v"].dataType)
        total = F.coalesce(F.col("_carried"), zero) + F.coalesce(F.col("_in"), zero)
    else:
        total = F.greatest(F.col("_carried"), F.col("_in"))
    return joined.withColumn(name, total).drop("_val", "_in", "_carried")
