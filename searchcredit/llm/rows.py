"""Ties rows of a table to decisions about them when no column need be unique."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

COPY = "_copy"

# Spark's bitmaps have a fixed size of 4 KB. At most this many are sent to each executor, 32 MB in all.
BITMAP_BITS = 32768
MOST_BITMAPS = 8192


def numbered_copies(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Numbers the rows that agree in all ``keys`` from 1, as column ``_copy``.

    Two tables made from the same rows then match one to one on the keys and
    this number.
    """
    return df.withColumn(COPY, F.row_number().over(Window.partitionBy(*keys).orderBy(F.lit(1))))


def matched(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on ``keys`` and ``_copy`` where null equals null; keeps the left side's keys."""
    names = [*keys, COPY]
    other = right.withColumnsRenamed({k: f"_right_{k}" for k in names})
    same = F.lit(True)
    for k in names:
        same &= left[k].eqNullSafe(other[f"_right_{k}"])
    return left.join(other, same).drop(*(f"_right_{k}" for k in names), COPY)


def likely_among(df: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` may be in ``ids``: all that are, and a few others.

    It saves wide rows the shuffle of an exact join, which is still to follow.
    The bitmaps that it broadcasts grow with ``ids`` up to a fixed bound; beyond
    that more rows pass, and none is lost.
    """
    bitmaps = min(ids.count() // (BITMAP_BITS // 8) + 1, MOST_BITMAPS)
    place = F.pmod(F.xxhash64(column), F.lit(bitmaps * BITMAP_BITS))
    number, position = F.floor(place / BITMAP_BITS), place % BITMAP_BITS
    marked = ids.groupBy(number.alias("_bitmap")).agg(F.bitmap_construct_agg(position).alias("_bits"))
    byte = F.substring("_bits", (F.floor(position / 8) + 1).cast("int"), F.lit(1))
    bit = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (position % 8).cast("int"))
    return df.join(F.broadcast(marked), (number == F.col("_bitmap")) & (bit == 1), "left_semi")
