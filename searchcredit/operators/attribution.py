"""Carrying search touches along each visitor's timeline.

A visitor's hits are ordered by numeric time (nulls last), then by the hit's
own search domain and keyword (nulls last). Last-touch gives every hit the
latest non-null domain and, independently, the latest non-null keyword at or
before it; first-touch gives every hit the visitor's earliest ones.

One shared gateway address can hold a large share of all hits, and a plain
``Window.partitionBy("ip")`` would put all of them in one task. The carry is
therefore a segmented scan:

1. each hit gets a segment, its time cut into fixed spans (null times last);
   hits are hash-partitioned by (visitor, segment), so a busy visitor spreads
   over many tasks;
2. a per-(visitor, segment) summary keeps the segment's first and last touch
   (one row per segment, a small table);
3. a window over the summary carries the last touch of all earlier segments
   into each segment (and the visitor-wide first touch);
4. a window per (visitor, segment) finishes the carry inside each segment.

Step 4 shares the exchange of step 1 with de-duplication, so the hit table
crosses the network once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchcredit.functions.commerce import has_event
from searchcredit.schema import HIT_COLUMNS

# Width of one attribution segment, in seconds of hit time.
SEGMENT_SECONDS = 3600
SEGMENT = "_segment"
# Untimed hits without a touch of their own are spread over so many segments.
UNTIMED_SPREAD = 64
# Segment of hits without a readable time: after every other segment, with room behind it for those spread ones.
NULL_TIME_SEGMENT = (1 << 63) - 1 - UNTIMED_SPREAD


def segment_of(time_col: str = "hit_time", seconds: int = SEGMENT_SECONDS) -> Column:
    """Segment number of a hit: its time span, null times in the last segment."""
    t = F.col(time_col)
    return F.when(t.isNull(), F.lit(NULL_TIME_SEGMENT)).otherwise(F.floor(t / seconds)).cast("long")


def partition_by_visitor(
    df: DataFrame,
    visitor: Sequence[str] = ("ip",),
    time_col: str = "hit_time",
    seconds: int = SEGMENT_SECONDS,
) -> DataFrame:
    """Adds the segment column and hash-partitions hits by (visitor, segment)."""
    segmented = df if SEGMENT in df.columns else df.withColumn(SEGMENT, segment_of(time_col, seconds))
    return segmented.repartition(*visitor, SEGMENT)


def touch_order(time_col: str, domain_col: str, keyword_col: str) -> list[Column]:
    """Sort order of a visitor's hits: time, own domain, own keyword, each nulls last."""
    return [
        F.col(time_col).asc_nulls_last(),
        F.col(domain_col).asc_nulls_last(),
        F.col(keyword_col).asc_nulls_last(),
    ]


def touch_order_key(time_col: str, domain_col: str, keyword_col: str) -> Column:
    """Comparable struct of the touch order (each key preceded by its is-null flag)."""
    t, d, k = F.col(time_col), F.col(domain_col), F.col(keyword_col)
    return F.struct(
        t.isNull().alias("t_null"),
        F.coalesce(t, F.lit(0.0)).alias("t"),
        d.isNull().alias("d_null"),
        F.coalesce(d, F.lit("")).alias("d"),
        k.isNull().alias("k_null"),
        F.coalesce(k, F.lit("")).alias("k"),
    )


def tagged_touch(value_col: str, time_col: str, domain_col: str, keyword_col: str) -> Column:
    """The hit's own touch value tagged with its order key (null without a value)."""
    v = F.col(value_col)
    return F.when(
        v.isNotNull(),
        F.struct(
            touch_order_key(time_col, domain_col, keyword_col).alias("o"),
            v.alias("v"),
            F.col(time_col).alias("time"),
        ),
    )


def carry_touches(
    df: DataFrame,
    visitor: Sequence[str] = ("ip",),
    model: str = "last",
    time_col: str = "hit_time",
    domain_col: str = "se_domain",
    keyword_col: str = "se_keyword",
    seconds: int = SEGMENT_SECONDS,
    with_keyword_time: bool = False,
) -> DataFrame:
    """Adds ``touch_domain`` and ``touch_keyword`` carried per visitor.

    ``model`` is ``"last"`` (latest at or before the hit) or ``"first"`` (the
    visitor's earliest, on every hit). With ``with_keyword_time`` the time of
    the hit that supplied the keyword is added as ``touch_keyword_time``.
    Visitor columns must not be null (null texts are read as empty).
    """
    if model not in ("last", "first"):
        raise ValueError(f"unknown attribution model: {model}")
    visitor = list(visitor)
    hits = df if SEGMENT in df.columns else partition_by_visitor(df, visitor, time_col, seconds)
    dom = tagged_touch(domain_col, time_col, domain_col, keyword_col)
    kw = tagged_touch(keyword_col, time_col, domain_col, keyword_col)

    hits = hits.withColumn("_dom", dom).withColumn("_kw", kw)
    keys = [*visitor, SEGMENT]
    # The summary ignores repeats, so the optimizer reads it from a narrow
    # projection of the hits (visitor, time, touch) without de-duplicating.
    summary = hits.groupBy(*keys).agg(
        F.max("_dom").alias("_seg_last_dom"),
        F.max("_kw").alias("_seg_last_kw"),
        F.min("_dom").alias("_seg_first_dom"),
        F.min("_kw").alias("_seg_first_kw"),
    )
    if model == "last":
        before = Window.partitionBy(*visitor).orderBy(SEGMENT).rowsBetween(Window.unboundedPreceding, -1)
        carried = summary.select(
            *keys,
            F.max("_seg_last_dom").over(before).alias("_in_dom"),
            F.max("_seg_last_kw").over(before).alias("_in_kw"),
        )
    else:
        whole = Window.partitionBy(*visitor)
        carried = summary.select(
            *keys,
            F.min("_seg_first_dom").over(whole).alias("_in_dom"),
            F.min("_seg_first_kw").over(whole).alias("_in_kw"),
        )
    joined = hits.join(carried, keys, "left")

    if model == "last":
        running = (
            Window.partitionBy(*keys)
            .orderBy(*touch_order(time_col, domain_col, keyword_col))
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        dom_struct = F.coalesce(F.max("_dom").over(running), F.col("_in_dom"))
        kw_struct = F.coalesce(F.max("_kw").over(running), F.col("_in_kw"))
    else:
        dom_struct = F.col("_in_dom")
        kw_struct = F.col("_in_kw")

    out = joined.withColumn("_touch_dom", dom_struct).withColumn("_touch_kw", kw_struct)
    out = out.withColumn("touch_domain", F.col("_touch_dom.v")).withColumn("touch_keyword", F.col("_touch_kw.v"))
    if with_keyword_time:
        out = out.withColumn("touch_keyword_time", F.col("_touch_kw.time"))
    return out.drop("_dom", "_kw", "_in_dom", "_in_kw", "_touch_dom", "_touch_kw")


def is_search_touch(domain_col: str = "se_domain", keyword_col: str = "se_keyword") -> Column:
    """True for a hit that can change a carried touch (own domain or keyword)."""
    return F.col(domain_col).isNotNull() | F.col(keyword_col).isNotNull()


def attribution_inputs(hits: DataFrame) -> Column:
    """Predicate keeping hits that can matter to purchase attribution.

    Only search touches change what is carried, and only purchases are
    credited; every other hit can be dropped before the shuffle without
    changing any purchase's touch.
    """
    return is_search_touch() | has_event("event_list")


def distinct_hits_by_visitor(
    hits: DataFrame,
    scope: Sequence[str] = (),
    visitor: Sequence[str] = ("ip",),
    seconds: int = SEGMENT_SECONDS,
) -> DataFrame:
    """De-duplicates hits (twelve columns within ``scope``) partitioned for the carry.

    ``hits`` must hold the twelve hit columns (null as empty), ``hit_time``
    and any derived columns; derived columns are functions of the twelve, so
    grouping on all of them is a distinct on the twelve. The exchange is by
    (scope, visitor, segment), which de-duplication and the carry then share.

    Untimed hits without a touch come last in touch order and change nothing for
    each other, so a gateway's share of them is spread over several segments.
    """
    idle = F.col("hit_time").isNull() & ~is_search_touch()
    spread = F.when(idle, 1 + F.pmod(F.xxhash64(*HIT_COLUMNS), F.lit(UNTIMED_SPREAD))).otherwise(0)
    segmented = hits.withColumn(SEGMENT, segment_of("hit_time", seconds) + spread)
    partitioned = segmented.repartition(*scope, *visitor, SEGMENT)
    return partitioned.dropDuplicates(partitioned.columns)
