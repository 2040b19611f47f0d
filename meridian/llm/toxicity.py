"""Scores texts for toxicity with subword embeddings and a linear softmax.

Every character n-gram has a vector. A passage of a few words is the average of
its words' n-gram vectors, and a linear softmax turns it into a probability; both
are trained together. A misspelt or inflected insult shares most n-grams with the
known one and so most of its vector. A text is as toxic as its worst passage,
whatever its length: training, too, looks at the worst passage of each text.

With two classes, the softmax needs one number of each vector, its part along
the difference of the class weights. Scoring therefore only needs a table with
one number for each n-gram.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from meridian.llm.text import mix

GRAMS = (3, 4, 5)  # characters, with a mark at either end of a word
BUCKET_BITS = 20
PASSAGE = 10  # words
DIMENSIONS = 16
SLICE = 1 << 19  # characters that are read at once
STEP = np.uint64(0x9E3779B97F4A7C15)


class Grams(NamedTuple):
    """The n-grams of some texts."""

    buckets: np.ndarray
    passage: np.ndarray  # the passage that holds each n-gram
    weight: np.ndarray  # its share of the passage's average
    text: np.ndarray  # the text of each passage


def _is_letter(codes: np.ndarray) -> np.ndarray:
    """Letters and digits; every character beyond ASCII counts as one."""
    return (codes >= 128) | ((codes >= 97) & (codes <= 122)) | ((codes >= 48) & (codes <= 57))


def read_grams(texts: list[str]) -> Grams:
    """Hashed character n-grams of every word, in lower case. Texts without words have no passages."""
    codes = np.frombuffer("".join(f"\n{t.lower()}" for t in texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _is_letter(codes)
    keep = letter | np.r_[letter[1:], False] | np.r_[False, letter[:-1]]  # one mark before and one after each word
    ends = np.cumsum([len(t.lower()) + 1 for t in texts])
    where = np.flatnonzero(keep)
    letter, codes = letter[where], np.where(letter, codes, 0)[where]
    starts = letter & ~np.r_[False, letter[:-1]]
    text = np.searchsorted(ends, where[starts], "right")
    n = len(codes)
    number = np.cumsum(starts) - 1
    hashes = codes.astype(np.uint64)
    inner = np.ones(n, bool)  # whether all characters but the first and last are letters
    buckets, words = [], []
    for size in range(2, max(GRAMS) + 1):
        m = n - size + 1
        if m <= 0:
            break
        hashes = hashes[:m] * STEP + codes[size - 1 :]
        inner = inner[:m] & (letter[size - 2 : size - 2 + m] if size > 2 else True)
        if size in GRAMS:
            at = np.flatnonzero(inner)
            buckets.append((mix(hashes[at] + np.uint64(size)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32))
            words.append(number[at + 1])
    if not len(text):
        return Grams(np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0, np.float32), text)
    first = np.flatnonzero(np.r_[True, text[1:] != text[:-1]])
    place = np.arange(len(text)) - np.repeat(first, np.diff(np.append(first, len(text))))
    passage = np.cumsum(place % PASSAGE == 0) - 1
    words = np.concatenate(words)
    share = 1 / (np.bincount(words, minlength=len(text)) * np.bincount(passage)[passage])
    return Grams(np.concatenate(buckets), passage[words].astype(np.int32), share[words].astype(np.float32), text[place % PASSAGE == 0])


def worst_passages(grams: Grams, table: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's highest log-odds, without the model's offset, and the passage that has them; -1 if there is none."""
    odds = np.bincount(grams.passage, grams.weight * table[grams.buckets], len(grams.text))
    order = np.lexsort((odds, grams.text))
    last = np.flatnonzero(np.diff(grams.text[order], append=texts))
    best, where = np.zeros(texts), np.full(texts, -1)
    best[grams.text[order[last]]] = odds[order[last]]
    where[grams.text[order[last]]] = order[last]
    return best, where


def train(texts: list[str], toxic: np.ndarray, step: float = 2.0, seed: int = 1) -> tuple[np.ndarray, float]:
    """Each n-gram's part of the log-odds, and their offset.

    N-grams in fewer than one of 300 texts have no vector. The first rounds read
    any passage of a text, the later ones its worst. Both classes weigh the same.
    """
    draw = np.random.default_rng(seed)
    table = np.zeros(1 << BUCKET_BITS, np.float32)
    grams = read_grams(texts)
    holders = np.unique(grams.buckets.astype(np.int64) * len(texts) + grams.text[grams.passage]) // len(texts)
    known = np.flatnonzero(np.bincount(holders, minlength=len(table)) >= max(2, len(texts) / 300))
    kept = np.isin(grams.buckets, known)
    order = np.flatnonzero(kept)[np.argsort(grams.passage[kept], kind="stable")]
    number, weight = np.searchsorted(known, grams.buckets[order]), grams.weight[order]
    bounds = np.searchsorted(grams.passage[order], np.arange(len(grams.text) + 1))
    some = np.unique(grams.text)
    first, stop = np.searchsorted(grams.text, some), np.searchsorted(grams.text, some, "right")

    vectors = draw.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (len(known), DIMENSIONS)).astype(np.float32)
    classes = np.stack([np.zeros(DIMENSIONS), draw.normal(0, 0.3, DIMENSIONS)]).astype(np.float32)
    seen, seen_class, offset = np.full(len(known), 1e-8, np.float32), 1e-8, 0.0
    rounds = max(14, 30_000 // len(some))  # small samples need more rounds
    balance = np.where(toxic == 1, 0.5 / toxic.mean(), 0.5 / (1 - toxic.mean()))
    for turn in range(rounds):
        rate = step * (1 - turn / rounds)
        if turn < rounds / 5:
            chosen = draw.integers(first, stop)
        else:
            table[known] = vectors @ (classes[1] - classes[0])
            chosen = worst_passages(grams, table, len(texts))[1][some]
        for batch in np.array_split(draw.permutation(len(some)), max(1, len(some) // 64)):
            passages = chosen[batch]
            sizes = bounds[passages + 1] - bounds[passages]
            owner = np.repeat(np.arange(len(batch)), sizes)
            at = np.repeat(bounds[passages] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            used, place = np.unique(number[at], return_inverse=True)
            apart = classes[1] - classes[0]
            odds = np.bincount(owner, weight[at] * (vectors[used] @ apart)[place], len(batch)) + offset
            error = (1 / (1 + np.exp(-odds)) - toxic[some[batch]]) * balance[some[batch]]
            # Along the classes' difference, a vector's gradient is one number; so is the classes' along the vectors.
            slope = np.bincount(place, weight[at] * error[owner], len(used)).astype(np.float32)
            turned = slope @ vectors[used]
            seen[used] += slope**2
            vectors[used] -= np.outer(rate * slope / np.sqrt(seen[used]), apart / np.linalg.norm(apart))
            seen_class += float(turned @ turned)
            classes += np.outer([1, -1], rate / 10 * turned / seen_class**0.5)
            offset -= 0.01 * float(error.sum())
    table[:] = 0
    table[known] = vectors @ (classes[1] - classes[0])
    return table, offset


class Model(NamedTuple):
    table: np.ndarray
    offset: float


def fit(documents: DataFrame, labels: DataFrame, texts_per_class: int = 1500, longest: int = 20_000) -> Model | None:
    """Learns from the ``text`` of documents whose ``doc_id`` has the label ``toxic``, 0 or 1.

    ``texts_per_class`` ids of each class are picked by a hash. Their texts are read
    if they have up to ``longest`` characters. Other labels, nulls and empty texts
    are ignored. Without examples of both classes there is no model.
    """
    picks = [labels.where(F.col("toxic") == label).select("doc_id", "toxic").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(texts_per_class) for label in (0, 1)]

    def learn(batches):
        table = pa.Table.from_batches(batches)
        toxic = np.array(table.column("toxic").to_pylist(), np.float64) if len(table) else np.zeros(0)
        if 0 < toxic.sum() < len(toxic):
            weights, offset = train(table.column("text").to_pylist(), toxic)
            yield pa.RecordBatch.from_pydict({"weights": pa.array([weights.tobytes()]), "offset": pa.array([offset])})

    picked = F.broadcast(picks[0].union(picks[1]).withColumn("toxic", F.col("toxic").cast("int")))  # a few thousand ids at any size
    sample = documents.where(F.length("text").between(1, longest)).select("doc_id", "text").join(picked, "doc_id").select("text", "toxic")
    found = sample.repartition(1).sortWithinPartitions("toxic", "text").mapInArrow(learn, "weights binary, offset double").first()
    return found and Model(np.frombuffer(found.weights, np.float32), found.offset)


def score(documents: DataFrame, model: Model | None, text_column: str = "text") -> DataFrame:
    """The documents with ``score``, the probability that they are toxic.

    Null texts and those without words score as the model's offset does, and all
    texts score 0 without a model. A column named ``score`` is replaced.
    """
    documents = documents.drop("score")
    if model is None:
        return documents.withColumn("score", F.lit(0.0))

    def run(batches):
        for batch in batches:
            texts, odds = batch.column(text_column).cast(pa.string()).to_pylist(), []
            start = 0
            while start < len(texts):
                stop, size = start, 0
                while stop < len(texts) and size < SLICE:
                    size += len(texts[stop] or "")
                    stop += 1
                odds.append(worst_passages(read_grams([t or "" for t in texts[start:stop]]), model.table, stop - start)[0])
                start = stop
            found = np.concatenate([*odds, np.zeros(0)])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(1 / (1 + np.exp(-found - model.offset)))], names=[*batch.schema.names, "score"])

    return documents.mapInArrow(run, StructType([*documents.schema, StructField("score", DoubleType())]))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is, learned from two thirds of the labels; ``held_out`` marks the other documents."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out)
    found = score(documents.withColumn("held_out", held_out), fit(documents, labels))
    return found.select("doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
