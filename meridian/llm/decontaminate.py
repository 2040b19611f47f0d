"""Finds benchmark passages in a corpus with a distributed positional inverted index.

``build_index`` stores, for every slice of about 1 MB of text, the postings of
all its words: each distinct word with its positions in order. Slices are
independent, so the index is written and searched without any shuffle.

``search`` looks up passages (windows of consecutive benchmark words). In each
slice it starts from a window's rarest word and intersects the offset-adjusted
position lists of its other words, next rarest first, until the exact phrase or,
with ``slack``, all words near their places are left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.text import ALPHANUMERIC, read_words, slices
from meridian.session import work_folder

INDEX_COLUMNS = "ids array<long>, bounds array<int>, terms binary, heads binary, positions binary"
MATCH_COLUMNS = "doc_id long, item_id string, first int, last int, distance int"
# Benchmark items are looked up in blocks of so many words, which bounds what each task holds of them.
BLOCK_WORDS = 500_000
SLICE = 1_000_000


def build_index(documents: DataFrame, path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Write the positional index of the whole texts to ``path`` and return it. Null texts have no words."""

    def index(batches):
        for batch in batches:
            texts, ids = batch.column("text"), batch.column("id")
            for start, stop in slices(texts, SLICE):
                words = read_words(texts[start:stop], ALPHANUMERIC, lower=True)
                order = np.argsort(words.hashes, kind="stable")
                terms, heads = np.unique(words.hashes[order], return_index=True)
                yield pa.RecordBatch.from_pydict(
                    {
                        "ids": pa.array([ids[start:stop].to_pylist()], pa.list_(pa.int64())),
                        "bounds": pa.array([words.bounds], pa.list_(pa.int32())),
                        "terms": [terms.tobytes()],
                        "heads": [heads.astype(np.uint32).tobytes()],
                        "positions": [order.astype(np.uint32).tobytes()],
                    }
                )

    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    texts.mapInArrow(index, INDEX_COLUMNS).write.parquet(path)
    return documents.sparkSession.read.schema(INDEX_COLUMNS).parquet(path)


def _blocks(items: DataFrame) -> Iterator[tuple[list[str], np.ndarray, np.ndarray]]:
    """Items in blocks: ids, word hashes of all, and where each item's words start."""
    names, hashes, bounds = [], [], [0]
    for row in items.toLocalIterator():
        words = read_words(pa.array([row.text]), ALPHANUMERIC, lower=True).hashes
        if len(words):
            names.append(row.item)
            hashes.append(words)
            bounds.append(bounds[-1] + len(words))
        if bounds[-1] >= BLOCK_WORDS:
            yield names, np.concatenate(hashes), np.array(bounds)
            names, hashes, bounds = [], [], [0]
    if names:
        yield names, np.concatenate(hashes), np.array(bounds)


def _windows(bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Item, first word and length of every window; a shorter item is one window."""
    sizes = np.diff(bounds)
    lengths = np.minimum(sizes, width)
    counts = sizes - lengths + 1
    item = np.repeat(np.arange(len(sizes)), counts)
    return item, bounds[item] + np.arange(len(item)) - np.repeat(np.cumsum(counts) - counts, counts), lengths[item]


def search(index: DataFrame, items: DataFrame, width: int = 10, slack: int = 0, item_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """Runs of matched words: ``doc_id``, ``item_id`` (as text), ``first`` and ``last`` word, ``distance``.

    A window matches where each of its words stands at most ``slack`` words from
    its place relative to the window's rarest word; ``distance`` is the largest
    such shift in a run, 0 for exact phrases. Adjoining windows of an item form
    one run. Items without an id or words match nothing; repeated items count once.
    """
    spark = index.sparkSession
    found = spark.createDataFrame([], MATCH_COLUMNS)
    items = items.select(F.col(item_column).cast("string").alias("item"), F.col(text_column).cast("string").alias("text"))
    for names, wanted, bounds in _blocks(items.where("item is not null and text is not null").distinct()):
        found = found.union(index.mapInArrow(_searcher(names, wanted, _windows(bounds, width), slack), MATCH_COLUMNS))
    return found


def _searcher(names, wanted, windows, slack):
    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                yield from _search_slice(row, names, wanted, windows, slack)

    return run


def _search_slice(row: dict, names: list[str], wanted: np.ndarray, windows: tuple, slack: int) -> Iterator[pa.RecordBatch]:
    terms = np.frombuffer(row["terms"], np.uint64)
    positions = np.frombuffer(row["positions"], np.uint32).astype(np.int64)
    total = len(positions)
    if not total:
        return
    sizes = np.diff(np.frombuffer(row["heads"], np.uint32).astype(np.int64), append=total)
    # One sorted list of (term, position) holds all postings of the slice.
    postings = np.repeat(np.arange(len(terms)), sizes) * total + positions
    term = np.minimum(np.searchsorted(terms, wanted), len(terms) - 1)
    frequency = np.where(terms[term] == wanted, sizes[term], 0)
    item, first, length = windows
    place = np.minimum(np.arange(length.max()), length[:, None] - 1)  # short windows repeat their last word
    counts = frequency[first[:, None] + place]
    present = np.flatnonzero(counts.min(axis=1) > 0)
    if not len(present):
        return
    rarest_first = np.argsort(counts[present], axis=1, kind="stable")
    lead = place[present, rarest_first[:, 0]]
    word = term[first[present] + lead]
    heads = np.cumsum(sizes) - sizes
    repeats = sizes[word]
    window = np.repeat(np.arange(len(present)), repeats)
    at = positions[np.repeat(heads[word] - (np.cumsum(repeats) - repeats), repeats) + np.arange(repeats.sum())] - lead[window]
    distance = np.zeros(len(at), np.int64)
    for step in range(1, rarest_first.shape[1]):
        offset = place[present[window], rarest_first[window, step]]
        base = term[first[present[window]] + offset] * total
        nearest = _nearest(postings, base, at + offset, total)
        distance = np.maximum(distance, nearest)
        keep = nearest <= slack
        window, at, distance = window[keep], at[keep], distance[keep]
    bounds = np.array(row["bounds"])
    last = at + length[present[window]] - 1
    document = np.searchsorted(bounds, np.clip(at, 0, total - 1), "right") - 1
    keep = (at >= 0) & (last < bounds[document + 1])
    keys = np.array([document[keep], item[present[window[keep]]], at[keep], last[keep], distance[keep]])
    keys = keys[:, np.lexsort(keys[2::-1])]
    if not keys.shape[1]:
        return
    starts = np.flatnonzero(np.r_[True, (keys[0, 1:] != keys[0, :-1]) | (keys[1, 1:] != keys[1, :-1]) | (keys[2, 1:] > keys[3, :-1] + 1)])
    yield pa.RecordBatch.from_pydict(
        {
            "doc_id": pa.array([row["ids"][d] for d in keys[0, starts]], pa.int64()),
            "item_id": pa.array([names[i] for i in keys[1, starts]], pa.string()),
            "first": pa.array(keys[2, starts] - bounds[keys[0, starts]], pa.int32()),
            "last": pa.array(np.maximum.reduceat(keys[3], starts) - bounds[keys[0, starts]], pa.int32()),
            "distance": pa.array(np.maximum.reduceat(keys[4], starts), pa.int32()),
        }
    )


def _nearest(postings: np.ndarray, base: np.ndarray, expected: np.ndarray, total: int) -> np.ndarray:
    """Distance from each expected position to the closest one of its term."""
    wanted = base + np.clip(expected, 0, total - 1)
    after = np.minimum(np.searchsorted(postings, wanted), len(postings) - 1)
    before = np.maximum(after - 1, 0)
    far = np.int64(total) * 2
    gaps = [np.where(postings[i] // total == base // total, np.abs(postings[i] - base - expected), far) for i in (after, before)]
    return np.minimum(*gaps)


def contamination(documents: DataFrame, items: DataFrame, width: int = 10, slack: int = 0) -> DataFrame:
    """Per document, how much of it is found in the benchmark.

    Columns: ``doc_id``, ``n_words``, ``n_hit`` (words inside any matched
    window), ``n_items``, ``item_ids`` (sorted as text) and ``contaminated``. Rows
    that repeat an id count as parts of one document and share its hits.
    """
    index = build_index(documents, work_folder(documents.sparkSession, "index"))
    lengths = index.select(F.explode(F.arrays_zip("ids", F.slice("bounds", 2, F.size("ids")).alias("ends"), F.slice("bounds", 1, F.size("ids")).alias("starts"))).alias("d"))
    lengths = lengths.select(F.col("d.ids").alias("doc_id"), (F.col("d.ends") - F.col("d.starts")).cast("long").alias("n_words"))
    # Runs of different items may overlap: walk them in order and count each word once.
    covered = F.aggregate(
        F.array_sort(F.collect_set(F.struct("first", "last"))),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(-1).alias("end")),
        lambda s, r: F.struct((s.n + F.greatest(F.lit(0), r.last - F.greatest(r.first - 1, s.end))).cast("long").alias("n"), F.greatest(s.end, r.last).alias("end")),
        lambda s: s.n,
    )
    hits = search(index, items, width, slack).groupBy("doc_id").agg(covered.alias("n_hit"), F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    return lengths.join(hits, "doc_id", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce(F.size("item_ids").cast("long"), F.lit(0).cast("long")).alias("n_items"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages of ten words in each document, with a digest of the items found."""
    found = contamination(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated", "item_ids")
