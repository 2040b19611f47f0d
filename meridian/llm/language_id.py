"""Language identification with error-correcting output codes.

Each language gets a codeword. One binary character n-gram classifier per bit
predicts that bit, and the language whose codeword loses least against all
predictions wins, so single wrong bits are corrected. A text whose two best
languages are nearly tied is flagged as ambiguous.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.text import ALPHANUMERIC, slices, text_bytes

FEATURES = 1 << 14
UNKNOWN = "und"


def codewords(languages: int, seed: int = 7) -> np.ndarray:
    """One row of -1 and 1 per language: every split of up to five languages, else random far-apart rows."""
    if languages <= 5:
        splits = np.array(list(product((1, -1), repeat=max(languages - 1, 0))))[1:]
        return np.hstack([np.ones((len(splits), 1), int), splits]).T
    bits = int(np.ceil(10 * np.log2(languages)))
    draws = [np.random.default_rng(seed + i).choice((-1, 1), (languages, bits)) for i in range(50)]
    return max(draws, key=lambda code: (code @ code.T - 2 * bits * np.eye(languages)).max() * -1)


def _ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A feature number for the three bytes that start at each byte, and each text's offsets. Only letters count."""
    data, offsets = text_bytes(texts)
    letters = ALPHANUMERIC.copy()
    letters[0x30:0x3A] = False
    table = np.where(letters, np.arange(256), 0x20).astype(np.uint32)
    table[0x41:0x5B] += 0x20
    codes = np.concatenate([table[data], np.full(2, 0x20, np.uint32)])
    mixed = (codes[:-2] << np.uint32(16) | codes[1:-1] << np.uint32(8) | codes[2:]) * np.uint32(0x9E3779B1)
    return (mixed >> np.uint32(32 - 14)).astype(np.int64), offsets


def _profiles(examples: DataFrame) -> dict[str, np.ndarray]:
    """N-gram counts per language."""

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            texts, languages = batch.column("text"), batch.column("lang").to_pylist()
            for start, stop in slices(texts):
                features, offsets = _ngrams(texts[start:stop])
                for i, language in enumerate(languages[start:stop]):
                    own = np.bincount(features[offsets[i] : offsets[i + 1]], minlength=FEATURES)
                    totals[language] = totals.get(language, 0) + own
        for language, counts in totals.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([language] * len(used), pa.string()), "feature": pa.array(used, pa.int32()), "n": pa.array(counts[used], pa.int64())})

    counts = examples.select("lang", "text").mapInArrow(count, "lang string, feature int, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n"))
    profiles: dict[str, np.ndarray] = {}
    for row in counts.groupBy("lang").agg(F.collect_list(F.struct("feature", "n")).alias("counts")).toLocalIterator():
        profiles[row.lang] = np.zeros(FEATURES)  # one fixed-size row per language
        for feature, n in row.counts:
            profiles[row.lang][feature] = n
    return dict(sorted(profiles.items()))


def fit(labelled: DataFrame, per_language: int = 5000) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Languages, codewords and feature weights per bit, from ``text`` and ``lang``.

    Fits on about ``per_language`` rows of each language, chosen by a hash of
    the text, so that the model's cost and balance don't depend on the corpus.
    """
    labelled = labelled.where("text is not null and lang is not null")
    sizes = F.broadcast(labelled.groupBy("lang").count())  # a row per language, of which the model itself holds far more
    share = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    examples = labelled.join(sizes, "lang").where(share * F.col("count") < per_language)
    profiles = _profiles(examples)
    if not profiles:
        return [], np.zeros((0, 0)), np.zeros((FEATURES, 0))
    shares = np.array([p / p.sum() if p.sum() else p for p in profiles.values()])
    code = codewords(len(profiles))
    weights = np.empty((FEATURES, code.shape[1]))
    for bit in range(code.shape[1]):
        ones, zeros = (shares[code[:, bit] == side].mean(axis=0) for side in (1, -1))
        weights[:, bit] = np.log(ones + 1e-7) - np.log(zeros + 1e-7)
    return list(profiles), code, weights


def identify(texts: DataFrame, model: tuple[list[str], np.ndarray, np.ndarray], keep: list[str], margin: float = 0.05) -> DataFrame:
    """Adds ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` to the columns ``keep``, from ``text`` alone.

    A null text, or one without any letter, is ``und`` with score 0. A text is
    ambiguous when the runner-up's share comes within ``margin`` of the winner's.
    """
    languages, code, weights = model

    def decode(batches):
        for batch in batches:
            texts = batch.column("text")
            names, scores, ties = [], [], []
            for start, stop in slices(texts):
                part = texts[start:stop]
                features, offsets = _ngrams(part)
                for i in range(len(part)):
                    name, score, tie = UNKNOWN, 0.0, False
                    if languages and _has_letter(part[i]):
                        counts = np.bincount(features[offsets[i] : offsets[i + 1]], minlength=FEATURES)
                        name, score, tie = _nearest_codeword(counts @ weights / np.sqrt(counts.sum()), languages, code, margin)
                    names.append(name)
                    scores.append(score)
                    ties.append(tie)
            out = {c: batch.column(c) for c in keep} | {"lang_pred": pa.array(names, pa.string()), "score": pa.array(scores, pa.float64()), "ambiguous": pa.array(ties, pa.bool_())}
            yield pa.RecordBatch.from_pydict(out)

    kinds = dict(texts.dtypes)
    schema = ", ".join([f"`{c}` {kinds[c]}" for c in keep] + ["lang_pred string", "score double", "ambiguous boolean"])
    return texts.select(*dict.fromkeys([*keep, "text"])).mapInArrow(decode, schema)


def _has_letter(text: pa.StringScalar) -> bool:
    return any(map(str.isalpha, text.as_py() or ""))  # stops at the first letter


def _nearest_codeword(margins: np.ndarray, languages: list[str], code: np.ndarray, margin: float) -> tuple[str, float, bool]:
    """Logistic loss of each codeword, every bit weighted by how sure its classifier is."""
    if not code.size:  # a single language leaves nothing to decide
        return languages[0], 1.0, False
    trust = np.abs(margins) / max(np.abs(margins).sum(), 1e-12)
    losses = np.logaddexp(0, -code * margins) @ trust
    shares = np.exp(losses.min() - losses)
    shares /= shares.sum()
    first, second = np.argsort(-shares, kind="stable")[:2]
    return languages[first], float(shares[first]), bool(shares[first] - shares[second] < margin)


def is_held_out(id_column: str = "doc_id", folds: int = 5) -> Column:
    """A fixed fifth of the documents, by the checksum of their id, that no model learns from."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % folds == 0, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document, by a model that never saw the held-out ones."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit(documents.where(~is_held_out()).select("text", "lang"))
    return identify(documents.select("doc_id", is_held_out().alias("held_out"), "text"), model, ["doc_id", "held_out"])
