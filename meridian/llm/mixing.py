"""Mixes sources to target weights by fitting each source's word budget like a subset sum.

Documents are counted by source and exact length. Each source repeats all of
its documents as often as its budget allows. The rest of the budget is shared
among the lengths in proportion, and a bounded-knapsack dynamic program over
the length counts closes the last gap, to the word where the lengths allow it.
Documents of each chosen length are then picked by a seeded hash.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# The dynamic program closes gaps of up to this many words.
GAP = 1 << 16
HASH_BUCKETS = 1 << 10


def source_targets(sizes: dict, weights: tuple[float, ...], most: float) -> dict:
    """Each source's share of the total size by weight; a share above ``most`` times its size is cut and reshared.

    ``weights`` repeat over the sources in code point order, null last.
    """
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets: dict = {}
    left, open_sources = float(sum(sizes.values())), order
    while open_sources:
        share = left / sum(weight[s] for s in open_sources)
        above = [s for s in open_sources if share * weight[s] > most * sizes[s]]
        if not above:
            return targets | {s: share * weight[s] for s in open_sources}
        targets |= {s: float(most * sizes[s]) for s in above}
        left -= sum(targets[s] for s in above)
        open_sources = [s for s in open_sources if s not in targets]
    return targets


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their lengths sum to ``budget`` or just below."""
    total = int((lengths * counts).sum())
    if budget >= total:
        return counts.copy()
    # Shares in proportion leave at most one document of each length open, and a
    # greedy pass from the longest down closes most of that.
    taken = np.floor(counts * (budget / total)).astype(np.int64)
    gap = budget - int((lengths * taken).sum())
    for i in np.argsort(-lengths):
        more = min(int(counts[i] - taken[i]), gap // int(lengths[i]))
        more = min(more, 1) if gap > GAP else 0
        taken[i] += more
        gap -= more * int(lengths[i])
    while gap > GAP:  # only where few lengths exist
        i = int(np.argmax(np.where((counts > taken) & (lengths <= gap), lengths, 0)))
        if lengths[i] > gap or counts[i] == taken[i]:
            break
        more = min(int(counts[i] - taken[i]), max(1, (gap - GAP) // int(lengths[i])))
        taken[i] += more
        gap -= more * int(lengths[i])
    return taken + _knapsack(lengths, counts - taken, gap)


def _knapsack(lengths: np.ndarray, left: np.ndarray, gap: int) -> np.ndarray:
    """Bounded subset sum up to ``gap``: bits of a number mark the reachable sums."""
    mask, reach, steps = (1 << (gap + 1)) - 1, 1, []
    for i in np.argsort(lengths):
        length, copies, size = int(lengths[i]), min(int(left[i]), gap // int(lengths[i])), 1
        while copies > 0 and not reach >> gap & 1:
            used = min(size, copies)  # 1, 2, 4 ... copies at a time reach every count
            steps.append((i, used, reach))
            reach |= reach << (used * length) & mask
            copies, size = copies - used, size * 2
        if reach >> gap & 1:
            break
    taken, at = np.zeros(len(lengths), np.int64), reach.bit_length() - 1
    for i, used, before in reversed(steps):
        if not before >> at & 1:
            taken[i] += used
            at -= used * int(lengths[i])
    return taken


def word_count(text: Column) -> Column:
    """Number of runs of anything but ASCII white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long"), F.lit(0).cast("long"))


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = 3, seed: int = 1, id_column: str = "doc_id", source_column: str = "source", text_column: str = "text") -> DataFrame:
    """Per document: ``doc_id``, ``size`` (words), ``source_size``, ``target`` and ``taken`` (words, repeats counted).

    The sources share as many words as all documents have. No document is
    taken more than ``most`` times. Equal seeds give equal mixes. Null texts
    have size 0; a null source is a source of its own.
    """
    sized = documents.select(
        F.col(id_column).alias("doc_id"),
        F.col(source_column).cast("string").alias("source"),
        word_count(F.col(text_column).cast("string")).alias("size"),
        F.pmod(F.xxhash64(F.col(id_column), F.lit(seed)), F.lit(HASH_BUCKETS)).alias("bucket"),
    )
    by_length = sized.groupBy("source", "size", "bucket").agg(F.count("*").alias("n"))
    totals = {r.source: int(r.words) for r in by_length.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("words")).collect()}
    targets = source_targets(totals, weights, most)  # one number per source
    spark = documents.sparkSession
    shares = spark.createDataFrame([(s, totals[s], targets[s]) for s in totals], "of string, source_size long, target double")

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("size")
        size, n = rows["size"].to_numpy(np.int64), rows["n"].to_numpy(np.int64)
        whole, used = rows["source_size"].iloc[0], size > 0
        repeats, extra = 0, np.zeros(len(rows), np.int64)
        if whole:
            repeats = min(int(rows["target"].iloc[0] // whole), int(most))
            extra[used] = fit_budget(size[used], n[used], round(rows["target"].iloc[0] - repeats * whole) if repeats < most else 0)
        return pd.DataFrame({"source": rows["source"], "size": size, "repeats": repeats, "extra": extra})

    lengths = by_length.groupBy("source", "size").agg(F.sum("n").alias("n")).join(F.broadcast(shares), F.expr("source <=> of"))
    chosen = lengths.groupBy("source").applyInPandas(choose, "source string, size long, repeats long, extra long")

    # Documents of one length are ranked by hash bucket first, so that a length
    # shared by very many documents is ranked by many tasks.
    before = Window.partitionBy("source", "size").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    ranked = by_length.withColumn("ahead", F.coalesce(F.sum("n").over(before), F.lit(0)))
    quota = ranked.alias("r").join(chosen.alias("c"), F.expr("r.source <=> c.source and r.size = c.size")).select(
        F.col("r.source").alias("s"), F.col("r.size").alias("z"), F.col("r.bucket").alias("b"), "repeats", F.greatest(F.lit(0), F.col("extra") - F.col("ahead")).alias("open")
    )
    inside = Window.partitionBy("source", "size", "bucket").orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id")
    placed = sized.withColumn("rank", F.row_number().over(inside))
    placed = placed.join(quota, F.expr("source <=> s and size = z and bucket = b"))
    return placed.join(F.broadcast(shares), F.expr("source <=> of")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * (F.col("repeats") + (F.col("rank") <= F.col("open")).cast("long"))).alias("taken")
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents mixed with the source weights 5, 2, 1 in turn."""
    return mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))
