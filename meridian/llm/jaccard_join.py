"""Groups of texts whose word n-gram sets nearly coincide, found with a size-aware join.

Two sets of sizes n and m have a Jaccard similarity of at least ``percent``
exactly when they share ``needed(n, m)`` elements. The join treats small and
large sets differently:

* **Small sets** enumerate all their subsets of that fixed size. Sharing one
  proves the link, so nothing is compared.
* **Large sets** scan inverted lists. Each set posts only its rarest elements,
  as many as are needed for two linked sets to meet in some list; sets that
  meet are compared exactly.

The boundary is the size at which enumerating subsets would cost more than the
measured lengths of the lists.

Equal sets are joined once. In a list, every member is first compared with one
central member, and only members left in different groups are then compared
with each other, so a large group of near copies costs a few comparisons per
member while no link between different texts is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meridian.llm.components import connected_components
from meridian.llm.counters import count_table
from meridian.llm.text import NOT_SPACE, read_words, slices, window_hashes
from meridian.session import work_folder

# Elements are counted in a table of fixed size, which only decides the order of
# rarity: sharing a counter makes a list longer but never loses a link.
COUNT_BITS = 22
SMALL_MOST = 24  # larger sets have too many subsets to be considered
PARITY_WORDS = 8


def needed(n: int, m: int, percent: int) -> int:
    """Shared elements from which sets of sizes n and m have the similarity."""
    return -(-percent * (n + m) // (100 + percent))


def _needed(n: Column, m: Column, percent: int) -> Column:
    return F.ceil(F.lit(percent) * (n + m) / F.lit(100 + percent) - F.lit(1e-9))


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Each text's distinct word n-grams, hashed and sorted; a shorter text is one n-gram."""
    for start, stop in slices(texts):
        words = read_words(texts[start:stop], NOT_SPACE, lower=True)
        windows = window_hashes(words.hashes, width)
        for first, last in zip(words.bounds[:-1], words.bounds[1:], strict=True):
            if last - first >= width:
                yield np.unique(windows[first : last - width + 1])
            elif last > first:
                yield window_hashes(words.hashes[first:last], int(last - first)) + np.uint64(last - first)
            else:
                yield np.zeros(0, np.uint64)


def _rarity(texts: DataFrame, width: int) -> np.ndarray:
    """For each counter, the logarithm of how many set elements fall on it: 4 MB at any corpus size."""

    def add(table: np.ndarray, batch: pa.RecordBatch) -> None:
        for elements in shingle_sets(batch.column("text"), width):
            np.add.at(table, (elements >> np.uint64(64 - COUNT_BITS)).astype(np.int64), np.uint32(1))

    return count_table(texts.select("text"), 1 << COUNT_BITS, add, lambda counts: np.minimum(np.log2(counts + 1.0) * 2, 63).astype(np.uint8))


SET_COLUMNS = (
    "id long, n long, d1 long, d2 long, scan double, rare array<long>, small array<long>, "
    + ", ".join(f"p{i} long" for i in range(PARITY_WORDS))
)


def _describe(texts: DataFrame, width: int, percent: int, levels: np.ndarray) -> DataFrame:
    """Per text: set size, a digest of the set, its rarest elements (rarest first) and parity bits.

    The parity bits of two sets differ in at most as many places as the sets
    themselves, so they rule out most pairs without the sets.
    """

    def describe(batches):
        for batch in batches:
            out: dict[str, list] = {name.split()[0]: [] for name in SET_COLUMNS.split(", ")}
            for elements in shingle_sets(batch.column("text"), width):
                n = len(elements)
                level = levels[(elements >> np.uint64(64 - COUNT_BITS)).astype(np.int64)]
                keys = (level.astype(np.uint64) << np.uint64(57)) | (elements >> np.uint64(7))
                most = n - -(-percent * n // 100) + 1 if n else 0
                rare = np.sort(np.partition(keys, most - 1)[:most]) if n else keys
                bits = np.bincount((elements & np.uint64(64 * PARITY_WORDS - 1)).astype(np.int64), minlength=64 * PARITY_WORDS) & 1
                parity = np.packbits(bits.astype(np.uint8)).view(np.int64)
                out["n"].append(n)
                out["d1"].append(int(elements.sum(dtype=np.uint64).astype(np.int64)))
                out["d2"].append(int(np.bitwise_xor.reduce(elements * np.uint64(0x9FB21C651E98DF25) >> np.uint64(1)).astype(np.int64)) if n else 0)
                out["scan"].append(float(np.exp2((rare >> np.uint64(57)) / 2.0).sum()))
                out["rare"].append(rare.view(np.int64))
                out["small"].append(elements.view(np.int64) if n <= SMALL_MOST else None)
                for i in range(PARITY_WORDS):
                    out[f"p{i}"].append(int(parity[i]))
            lists = pa.list_(pa.int64())
            columns = {k: pa.array(v, lists if k in ("rare", "small") else pa.float64() if k == "scan" else pa.int64()) for k, v in out.items() if k != "id"}
            yield pa.RecordBatch.from_pydict({"id": batch.column("id").cast(pa.int64())} | columns)

    return texts.mapInArrow(describe, SET_COLUMNS)


def _subset_count(n: int, percent: int) -> int:
    sizes = range(-(-percent * n // 100), 100 * n // percent + 1)
    return sum(comb(n, needed(n, m, percent)) for m in sizes)


def _boundary(sets: DataFrame, percent: int) -> int:
    """The largest size whose sets are cheaper to enumerate than to look up in the inverted lists."""
    rows = sets.where(F.col("n").between(1, SMALL_MOST)).groupBy("n").agg(F.count("*").alias("sets"), F.sum("scan").alias("scan")).collect()
    boundary = best = gain = 0
    for row in sorted(rows):  # at most SMALL_MOST rows
        gain += row.scan - row.sets * _subset_count(row.n, percent)
        if gain > best:
            boundary, best = row.n, gain
    return boundary


def _small_links(sets: DataFrame, boundary: int, percent: int) -> DataFrame:
    """Links among sets of at most ``boundary`` elements, by the subsets of the needed size that they share."""

    def subsets(batches):
        for batch in batches:
            rows = []
            for node, elements in zip(batch.column("id").to_pylist(), batch.column("small").to_pylist(), strict=True):
                n = len(elements)
                for m in range(-(-percent * n // 100), min(boundary, 100 * n // percent) + 1):
                    for chosen in combinations(elements, needed(n, m, percent)):
                        digest = hash(chosen) & ((1 << 63) - 1)  # hashes of tuples of numbers are the same in every process
                        rows.append((digest, min(n, m), max(n, m), n, node))
            names = ("subset", "low", "high", "n", "id")
            yield pa.RecordBatch.from_pydict({k: pa.array([r[i] for r in rows], pa.int64()) for i, k in enumerate(names)})

    key = ["subset", "low", "high"]
    shared = sets.where(F.col("n").between(1, boundary)).select("id", "small").mapInArrow(subsets, "subset long, low long, high long, n long, id long")
    # Members of the lower size link to everyone; without one, the subset proves nothing for this pair of sizes.
    centre = shared.groupBy(*key).agg(F.min(F.struct("n", "id")).alias("c"), F.count("*").alias("k")).where("k > 1 and c.n = low")
    return shared.join(centre, key).where("id != c.id").select(F.col("id").alias("a"), F.col("c.id").alias("b"))


def _compare(pairs: DataFrame, sets: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) that really have the similarity; the texts of the others are never read again."""
    spark, folder = pairs.sparkSession, work_folder(pairs.sparkSession, "pairs")
    sides = [sets.select(F.col("id").alias(s), F.col("n").alias(f"n{s}"), *[F.col(f"p{i}").alias(f"{s}{i}") for i in range(PARITY_WORDS)]) for s in "ab"]
    apart = sum((F.bit_count(F.col(f"a{i}").bitwiseXOR(F.col(f"b{i}"))) for i in range(PARITY_WORDS)), F.lit(0))
    close = pairs.join(sides[0], "a").join(sides[1], "b").where(apart <= F.col("na") + F.col("nb") - 2 * _needed(F.col("na"), F.col("nb"), percent))
    close.select("a", "b").write.parquet(f"{folder}/close")
    close = spark.read.parquet(f"{folder}/close")

    def read(batches):
        for batch in batches:
            found = [x.view(np.int64) for x in shingle_sets(batch.column("text"), width)]
            yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "elements": pa.array(found, pa.list_(pa.int64()))})

    def shared(batches):
        for batch in batches:
            left, right = ([x.values.to_numpy() for x in batch.column(c)] for c in ("ea", "eb"))
            linked = [len(both := np.intersect1d(x, y, assume_unique=True)) * 100 >= percent * (len(x) + len(y) - len(both)) for x, y in zip(left, right, strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    ids = close.select(F.col("a").alias("id")).union(close.select(F.col("b").alias("id"))).distinct()
    elements = texts.join(ids, "id", "left_semi").dropDuplicates(["id"]).mapInArrow(read, "id long, elements array<long>")
    elements.write.parquet(f"{folder}/elements")
    elements = spark.read.parquet(f"{folder}/elements")
    both = close.join(elements.select(F.col("id").alias("a"), F.col("elements").alias("ea")), "a").join(elements.select(F.col("id").alias("b"), F.col("elements").alias("eb")), "b")
    both.mapInArrow(shared, "a long, b long").write.parquet(f"{folder}/links")
    return spark.read.parquet(f"{folder}/links")


def similar_text_groups(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable over links.

    Two documents link when their sets of ``width``-word shingles (A-Z
    lower-cased) have a Jaccard similarity of at least ``percent`` hundredths. A
    text with fewer words is one shingle; a null or wordless text links with
    nothing. Rows without an id are left out; rows that repeat an id count as
    one document. Other columns are ignored.
    """
    spark = documents.sparkSession
    folder = work_folder(spark, "similar")
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text")).where("id is not null")
    _describe(texts, width, percent, _rarity(texts, width)).write.parquet(f"{folder}/sets")
    every = spark.read.parquet(f"{folder}/sets")

    digest = ["n", "d1", "d2"]
    first = every.where("n > 0").groupBy(*digest).agg(F.min("id").alias("id"))
    copies = every.where("n > 0").select("id", *digest).join(first.withColumnRenamed("id", "b"), digest).where("id != b").select(F.col("id").alias("a"), "b")
    copies.write.parquet(f"{folder}/copies")
    copies = spark.read.parquet(f"{folder}/copies")
    sets = every.where("n > 0").join(copies.select(F.col("a").alias("id")), "id", "left_anti")

    boundary = _boundary(sets, percent)
    posted = sets.where(F.col("n") * 100 >= percent * (boundary + 1)).select("id", "n", F.posexplode("rare").alias("at", "element"))
    # The member with the fewest rarer elements is the most central one of a list.
    lists = posted.groupBy("element").agg(F.min(F.struct("at", "n", "id")).alias("c"), F.count("*").alias("members")).where("members > 1")
    posted.join(lists, "element").write.parquet(f"{folder}/lists")
    lists = spark.read.parquet(f"{folder}/lists")

    def may_link(n: Column, at: Column, m: Column, other: Column) -> Column:
        """Enough elements follow the shared one in both sets; both sizes above the boundary's reach."""
        least = _needed(n, m, percent)
        return (F.least(n, m) >= least) & (1 + F.least(n - 1 - at, m - 1 - other) >= least) & (F.greatest(n, m) > boundary)

    central = lists.where("id != c.id").where(may_link(F.col("n"), F.col("at"), F.col("c.n"), F.col("c.at"))).select(F.greatest("id", "c.id").alias("a"), F.least("id", "c.id").alias("b")).distinct()
    links = copies.union(_compare(central, sets, texts, width, percent))
    if boundary:
        links = links.union(_small_links(sets, boundary, percent))
    groups = connected_components(links)

    # What is left: members of one list in different groups. Those outside the
    # central member's group meet all others; two outsiders meet once.
    labelled = lists.where("members > 2").join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn("g", F.coalesce("component", "id"))
    labelled = labelled.join(groups.select(F.col("node").alias("cid"), F.col("component").alias("cg")), F.col("c.id") == F.col("cid"), "left").withColumn("main", F.coalesce("cg", "c.id")).select("element", "id", "n", "at", "g", "main", F.col("c.id").alias("centre"))
    labelled.write.parquet(f"{folder}/labelled")
    labelled = spark.read.parquet(f"{folder}/labelled")
    outside = labelled.where("g != main").select("element", F.col("id").alias("x"), F.col("n").alias("nx"), F.col("at").alias("atx"), F.col("g").alias("gx"))
    others = labelled.where("id != centre")
    rest = (
        outside.join(others, "element")
        .where("gx != g and (g = main or x < id)")
        .where(may_link(F.col("nx"), F.col("atx"), F.col("n"), F.col("at")))
        .select(F.greatest("x", "id").alias("a"), F.least("x", "id").alias("b"))
        .distinct()
    )
    more = _compare(rest, sets, texts, width, percent)
    if not more.isEmpty():
        groups = connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))
    sizes = every.groupBy("id").agg(F.max("n").alias("n_shingles"))
    return sizes.join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        F.col("id").alias("doc_id"), "n_shingles", F.coalesce("component", "id").alias("component_id")
    )


def strict_similar_documents(spark, folder: str) -> DataFrame:
    """Groups of documents with three-word shingle sets at least 90% alike."""
    return similar_text_groups(spark.read.parquet(f"{folder}/documents.parquet"), width=3, percent=90)
