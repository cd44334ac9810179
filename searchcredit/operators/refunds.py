"""Matching refunds with the sales that they take back.

A refund takes the latest sale of the same visitor, product and amount that no
earlier refund took. So sales and refunds pair up like brackets: with sales
counted up and refunds down along time, a refund belongs to the sale that last
rose to the level from which the refund falls.

No task needs a visitor's whole timeline. Counts per segment of time give
each segment its starting level. Within a segment and level, sales and refunds
alternate, so all but the first refund and the last sale are paired there, and
only those few are paired between segments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchcredit.operators.attribution import SEGMENT_SECONDS

ITEM = ["ip", "category", "product", "amount"]
TOUCH = ["touch_domain", "touch_keyword"]


def _pairing_order(refund: Column) -> list[Column]:
    """Time, sales before refunds; at one time, those with the least touch (nulls last) are paired first."""
    sale_touch = [F.when(~refund, F.col(c)).desc_nulls_first() for c in TOUCH]
    refund_touch = [F.when(refund, F.col(c)).asc_nulls_last() for c in TOUCH]
    return [F.col("hit_time").asc(), refund.asc(), *sale_touch, *refund_touch]


def refunded_sales(pieces: DataFrame, seconds: int = SEGMENT_SECONDS) -> DataFrame:
    """Refunds that took a sale: ``amount`` (positive), ``refund_touch`` and ``sale_touch``, each with domain and keyword.

    ``pieces`` are product pieces of purchases with ``ip``, ``hit_time``,
    ``category``, ``product``, ``revenue``, ``touch_domain`` and ``touch_keyword``.
    Pieces without a time, a product or an amount match nothing; repeated pieces count each time.
    """
    usable = pieces.where("hit_time is not null and product is not null and revenue <> 0")
    signed = usable.select(
        "ip", "category", "product", F.abs("revenue").alias("amount"), "hit_time", *TOUCH,
        (F.col("revenue") < 0).alias("refund"), F.floor(F.col("hit_time") / seconds).alias("segment"),
    )
    # Most items are never refunded, and need no order at all.
    signed = signed.join(signed.where("refund").select(*ITEM).distinct(), ITEM, "left_semi")
    step = F.when(F.col("refund"), -1).otherwise(1)

    earlier = Window.partitionBy(*ITEM).orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    changes = signed.groupBy(*ITEM, "segment").agg(F.sum(step).alias("change"))
    starts = changes.select(*ITEM, "segment", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("start"))
    along = Window.partitionBy(*ITEM, "segment").orderBy(*_pairing_order(F.col("refund"))).rowsBetween(Window.unboundedPreceding, 0)
    # A sale rises to its level, a refund falls from it.
    level = F.col("start") + F.sum(step).over(along) + F.col("refund").cast("int")
    levelled = signed.join(starts, [*ITEM, "segment"]).withColumn("level", level).withColumn("touch", F.struct(*TOUCH))

    order = [F.col("hit_time"), F.col("refund")]
    within = Window.partitionBy(*ITEM, "level", "segment").orderBy(*order)
    near = levelled.select(
        *ITEM, "level", "hit_time", "refund", "touch",
        F.lag("touch").over(within).alias("sale_touch"), F.lead("refund").over(within).alias("taken"),
    )
    paired = near.where("refund and sale_touch is not null")
    left = near.where("(refund and sale_touch is null) or (not refund and taken is null)").drop("sale_touch")
    between = Window.partitionBy(*ITEM, "level").orderBy(*order)
    late = left.withColumn("sale_touch", F.lag("touch").over(between)).where("refund and sale_touch is not null")
    columns = ["amount", F.col("touch").alias("refund_touch"), "sale_touch"]
    return paired.select(*columns).unionByName(late.select(*columns))
