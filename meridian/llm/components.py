"""Distributed union-find over a table of links, with DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.session import work_folder


def connected_components(links: DataFrame) -> DataFrame:
    """Node and component (its smallest node) for every node that has a link.

    ``links`` has the columns ``a`` and ``b``; direction, repeats, self-links and
    nulls don't matter. Alternates two steps until nothing changes: each node
    passes its smallest neighbour on to its larger neighbours, then to its
    smaller ones. Links never grow in number, a node with very many links is an
    ordinary skewed join, and the number of passes follows the logarithm of the
    longest path. Each pass is written to the shared work folder, so a lost
    executor costs one pass at most.
    """
    spark = links.sparkSession
    folder = work_folder(spark, "components")
    ends = links.where("a != b").select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u"))
    ends.write.parquet(f"{folder}/links")  # links may be costly to find, and each pass reads them several times
    ends = spark.read.parquet(f"{folder}/links")
    previous = None
    for step in range(200):
        path = f"{folder}/{step}"
        _small_star(_large_star(ends)).write.parquet(path)
        ends = spark.read.parquet(path)
        state = ends.agg(F.count("*"), F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first()
        if state == previous:
            break
        previous = state
    else:
        raise RuntimeError("components did not settle")
    return ends.select(F.col("v").alias("node"), F.col("u").alias("component")).union(
        ends.select(F.col("u").alias("node"), F.col("u").alias("component")).distinct()
    )


def _large_star(ends: DataFrame) -> DataFrame:
    both = ends.union(ends.select(F.col("u").alias("v"), F.col("v").alias("u")))
    least = both.groupBy(F.col("v").alias("u")).agg(F.min("u").alias("m"))
    # ends holds (v, u) with v > u: v learns the smallest neighbour of u, or u itself.
    return ends.join(least, "u").select("v", F.least("u", "m").alias("u"))


def _small_star(ends: DataFrame) -> DataFrame:
    least = ends.groupBy("v").agg(F.min("u").alias("m"))
    moved = ends.join(least, "v").where("u != m").select(F.col("u").alias("v"), F.col("m").alias("u"))
    return moved.union(least.select("v", F.col("m").alias("u"))).distinct()
