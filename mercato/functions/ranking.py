"""Positions in a total order, without gathering rows into one task.

``top_positions`` is for bounded lists (top-k, a page): Spark keeps the best
``k`` rows per partition before a single small merge. ``positions`` numbers an
unbounded list: it range-partitions and sorts the rows, tags each with
``monotonically_increasing_id`` (partition index in the high bits, row within
the partition in the low bits), writes that once to the shared folder so both
uses see the same partitioning, and adds each partition's starting offset from
a per-partition count, which has one row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.session import materialize

_LOW_BITS = 33


def top_positions(df: DataFrame, order: list[Column], k: int, offset: int = 0,
                  name: str = "position") -> DataFrame:
    """Rows ``offset+1 .. offset+k`` of the order, numbered from ``offset+1``."""
    head = df.orderBy(*order).limit(offset + k)
    w = Window.orderBy(*order)
    ranked = head.withColumn(name, F.row_number().over(w).cast("int"))
    return ranked.where(F.col(name) > offset)


def positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Every row with its 1-based position in the order."""
    tagged = materialize(df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()), "positions")
    part = F.shiftright(F.col("_mid"), _LOW_BITS)
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOW_BITS) - 1))
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_start", F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))
    joined = tagged.withColumn("_part", part).withColumn("_local", local).join(
        F.broadcast(offsets.select("_part", "_start")), "_part")
    return joined.withColumn(name, (F.col("_start") + F.col("_local") + 1).cast("int")).drop(
        "_mid", "_part", "_local", "_start")
