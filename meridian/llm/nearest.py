"""Approximate nearest neighbours by inner product, with multi-probe p-stable hashing.

Each table projects vectors on a few random (Gaussian, hence 2-stable)
directions and cuts every projection into cells; the cell numbers are a
vector's bucket. A query visits its own bucket and then those neighbouring ones
that most likely hold its neighbours, in the order of the squared distances
from its projections to the cell borders. Candidates of all tables are reranked
by the exact inner product.

Vectors are first scaled into the unit ball and completed with one coordinate
to unit length, so that the largest inner product is the smallest distance.
Short vectors would all shrink towards one point, so each range of norms has a
scale and buckets of its own, and a query visits its buckets in every range.
Ranges of few vectors are searched whole: the longest vectors are few, and have
large products even with queries that point elsewhere. Queries that still meet
too few vectors are compared with all.
Buckets are searched in blocks of bounded size: a bucket with very many vectors
is spread over several tasks, and only each block's best candidates move on.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.llm.text import mix
from meridian.session import work_folder

BLOCK = 1 << 15
FEW = 1 << 12  # ranges of norms with so many vectors at most are searched whole


class Hashing:
    """Random projections of ``tables`` tables, ``cuts`` each, with cells of the given width."""

    def __init__(self, dimensions: int, tables: int, cuts: int, width: float, seed: int):
        draw = np.random.default_rng(seed)
        self.width = width
        self.directions = draw.standard_normal((tables, dimensions + 1, cuts))
        self.shifts = draw.uniform(0, width, (tables, cuts))

    def places(self, vectors: np.ndarray, scales: np.ndarray | None) -> np.ndarray:
        """Projections in units of cells, of queries if there are no scales: tables x vectors x cuts."""
        if scales is None:  # only a query's direction matters
            unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
            unit = np.hstack([unit, np.zeros((len(unit), 1))])
        else:
            unit = vectors / scales[:, None]
            unit = np.hstack([unit, np.sqrt(np.clip(1 - (unit**2).sum(axis=1, keepdims=True), 0, None))])
        return (unit @ self.directions + self.shifts[:, None]) / self.width

    @staticmethod
    def codes(cells: np.ndarray) -> np.ndarray:
        """One number per tuple of cells."""
        return (cells.astype(np.int64) * (np.int64(1_000_003) ** np.arange(cells.shape[-1]))).sum(axis=-1)

    def probes(self, places: np.ndarray, count: int) -> np.ndarray:
        """Bucket codes of each query, most promising first: vectors x count."""
        cells = np.floor(places)
        up = 1 - (places - cells)
        steps = np.array(list(product((-1, 0, 1), repeat=places.shape[1])))
        cost = np.stack([(1 - up) ** 2, np.zeros_like(up), up**2])  # moving down, staying, moving up
        costs = sum(cost[steps[:, i] + 1, :, i] for i in range(steps.shape[1])).T
        best = np.argsort(costs, axis=1, kind="stable")[:, :count]
        return self.codes(cells[:, None, :] + steps[best])


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding", tables: int = 8, cuts: int = 6, width: float = 1.5, probes: int = 150, seed: int = 3) -> DataFrame:
    """Each query's ``k`` nearest other vectors: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    Ties go to the smaller id. Null and zero vectors, vectors with null or
    non-finite components and vectors of another length than most take no
    part, nor do rows without an id. An id given twice is one vector. More
    tables or probes raise recall and cost.
    """

    def usable(table: DataFrame) -> DataFrame:
        table = table.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("v"))
        finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return table.where(F.col("id").isNotNull() & finite & F.exists("v", lambda x: x != 0))

    vectors, queries = usable(vectors), usable(queries)
    usual = vectors.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    dimensions = usual["size"] if usual else 1
    vectors, queries = (t.where(F.size("v") == dimensions).dropDuplicates(["id"]) for t in (vectors, queries))
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    # Norms in one range differ by less than a fifth; those too small or large for their square share the outer ranges.
    vectors = vectors.withColumn("norm", F.greatest(F.lit(1e-150), F.least(F.lit(1e150), norm))).withColumn("span", F.floor(F.log2("norm") * 4 + 0.5).cast("int"))
    spans = vectors.groupBy("span").agg(F.max("norm").alias("scale"), F.count("*").alias("n")).collect()  # four rows for each doubling of the norm at most
    scales, count = {r.span: r.scale * (1 + 1e-9) for r in spans}, sum(r.n for r in spans)
    few, blocks = [r.span for r in spans if r.n <= FEW], -(-count // BLOCK) or 1
    hashing = Hashing(dimensions, tables, cuts, width, seed)

    def place(query: bool):
        def run(batches):
            for batch in batches:
                values = batch.column("v").flatten().to_numpy().astype(float).reshape(-1, dimensions)
                places = hashing.places(values, None if query else np.array([scales[s] for s in batch.column("span").to_pylist()]))
                for table in range(tables):
                    codes = hashing.probes(places[table], probes) if query else hashing.codes(np.floor(places[table]))[:, None]
                    owner, codes = np.repeat(np.arange(len(values)), codes.shape[1]), codes.ravel()
                    block = (mix(codes.view(np.uint64)) % np.uint64(blocks)).astype(np.int64)
                    order = np.lexsort((block, owner))
                    owner, codes, block = owner[order], codes[order], block[order]
                    # One row for all buckets of a block that a vector is in, or a query visits.
                    heads = np.flatnonzero(np.r_[True, np.diff(owner * blocks + block) != 0]) if len(owner) else owner
                    rows = pa.array(owner[heads])
                    yield pa.RecordBatch.from_pydict(
                        {
                            "id": batch.column("id").take(rows),
                            "span": batch.column("span").take(rows),
                            "table": pa.array(np.full(len(rows), table), pa.int32()),
                            "block": pa.array(block[heads]),
                            "buckets": pa.ListArray.from_arrays(pa.array(np.append(heads, len(codes)), pa.int32()), pa.array(codes)),
                            "v": batch.column("v").take(rows),
                        }
                    )

        return run

    stored, asked = (t.mapInArrow(place(q), f"id long, span int, table int, block long, buckets array<long>, v {dict(t.dtypes)['v']}") for t, q in ((vectors.drop("norm").where(~F.col("span").isin(few)), False), (queries.withColumn("span", F.lit(0)), True)))
    # A block that holds a very common bucket is cut into parts; queries go to all parts.
    key = ["span", "table", "block"]
    parts = stored.groupBy(*key).agg(F.ceil(F.count("*") / (2 * BLOCK)).cast("int").alias("parts"))
    # The table of blocks is small and goes to all tasks; Spark's estimate leaves out that each query becomes many rows, so it might send those.
    stored = stored.join(F.broadcast(parts), key).withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
    pieces = parts.select(*[F.col(c).alias(c) for c in key], F.col("parts").alias("pieces"))
    asked = asked.drop("span").join(F.broadcast(pieces), ["table", "block"]).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
    key = [*key, "part"]
    folder, pairs = work_folder(vectors.sparkSession, "nearest"), "query_id long, vec_id long, score double"
    asked.groupBy(*key).cogroup(stored.groupBy(*key)).applyInPandas(lambda q, s: _rerank(q, s, k), pairs).distinct().write.parquet(f"{folder}/found")
    found = vectors.sparkSession.read.schema(pairs).parquet(f"{folder}/found")

    def search_whole(queries: DataFrame, vectors: DataFrame) -> DataFrame:
        """The best of each block of vectors for each query; both sides are cut into blocks."""
        parts = -(-queries.count() // FEW) or 1
        one, every = F.array(F.lit(0).cast("long")).alias("buckets"), lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
        own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
        asked = queries.select("id", "v", one, own(parts).alias("part"), every(blocks).alias("block"))
        stored = vectors.select("id", "v", one, own(blocks).alias("block"), every(parts).alias("part"))
        return asked.groupBy("part", "block").cogroup(stored.groupBy("part", "block")).applyInPandas(lambda q, s: _rerank(q, s, k), pairs)

    if few:
        search_whole(queries, vectors.where(F.col("span").isin(few))).write.parquet(f"{folder}/few")
        found = found.union(vectors.sparkSession.read.schema(pairs).parquet(f"{folder}/few"))
    enough = found.groupBy(F.col("query_id").alias("id")).count().where(F.col("count") >= k)
    short = queries.join(enough, "id", "left_anti")
    if len(few) < len(spans) and not short.isEmpty():
        found = found.union(search_whole(short, vectors)).distinct()
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _rerank(asked: pd.DataFrame, stored: pd.DataFrame, k: int) -> pd.DataFrame:
    """The best ``k`` of a block for each query, among the buckets that it visits."""
    if asked.empty or stored.empty:
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    bucket = np.concatenate(stored["buckets"].to_numpy())
    order = np.argsort(bucket, kind="stable")
    known, heads = np.unique(bucket[order], return_index=True)
    ends = np.append(heads[1:], len(order))
    ids = stored["id"].to_numpy()[order]
    values = np.stack(stored["v"].to_numpy()).astype(float)[order]
    out = []
    for start in range(0, len(asked), 256):
        some = asked.iloc[start : start + 256]
        wanted = np.stack(some["v"].to_numpy()).astype(float)
        visits = np.concatenate(some["buckets"].to_numpy())
        visitor = np.repeat(np.arange(len(some)), some["buckets"].map(len))
        at = np.minimum(np.searchsorted(known, visits), len(known) - 1)
        real = known[at] == visits
        at, visitor = at[real], visitor[real]
        by_bucket = np.argsort(at, kind="stable")
        scores = np.full((len(some), len(ids)), -np.inf)
        for rows in np.split(by_bucket, np.flatnonzero(np.diff(at[by_bucket])) + 1):
            if len(rows):
                span = slice(heads[at[rows[0]]], ends[at[rows[0]]])
                scores[visitor[rows], span] = wanted[visitor[rows]] @ values[span].T
        least = np.partition(scores, -min(k + 1, len(ids)), axis=1)[:, -min(k + 1, len(ids))]  # one more: the query itself
        row, column = np.nonzero((scores >= least[:, None] - 1e-9) & (scores > -np.inf))
        query = some["id"].to_numpy()[row]
        row, column, query = (x[query != ids[column]] for x in (row, column, query))
        exact = np.einsum("ij,ij->i", wanted[row], values[column])  # equal vectors get equal scores
        order = np.lexsort((ids[column], -exact, row))
        row, column, query, exact = row[order], column[order], query[order], exact[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        out.append(pd.DataFrame({"query_id": query, "vec_id": ids[column], "score": exact})[place < k])
    return pd.concat(out)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty nearest embeddings of every twentieth one."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))
