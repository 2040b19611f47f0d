"""Numbers the rows of each group in order, without bringing a group together in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meridian.session import work_folder


def numbered(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """``rows`` with ``at``, a row's place in its group counted from 0, and ``size``, the group's rows.

    ``group`` must not be null. Rows are sorted into ranges; a long group covers
    several ranges, and each range only needs to know how many rows of the group
    lie before it. Rows that tie in ``order`` are numbered in any order.
    """
    spark, path = rows.sparkSession, f"{work_folder(rows.sparkSession, 'ordering')}/sorted"
    laid = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    # The upper bits of this id name the range, the lower ones count within it.
    laid.withColumn("_id", F.monotonically_increasing_id()).withColumn("_range", F.shiftright("_id", 33)).write.parquet(path)
    laid = spark.read.schema(laid.schema.add("_id", "long").add("_range", "long")).parquet(path)
    pieces = laid.groupBy(group, "_range").agg(F.min("_id").alias("_first"), F.count("*").alias("_n"))
    whole = Window.partitionBy(group)
    earlier = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select(group, "_range", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"), F.sum("_n").over(whole).alias("size"))
    return laid.join(pieces, [group, "_range"]).withColumn("at", F.col("_id") + F.col("_shift")).drop("_id", "_range", "_shift")
