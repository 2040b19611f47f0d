"""Finds personal data by fixed rules and by contexts learned from what those rules find.

Rules find emails, IPv4 addresses, card and phone numbers. Their findings are
the seeds of a bootstrapped extractor: the words before a seed form a lexical
pattern, other identifier-like tokens that follow the same pattern are its
instances. Patterns that nearly always introduce known identifiers are trusted,
and what else they introduce counts as known in the next round, where it can
lend trust to further patterns. Each round is an aggregation over the graph of
patterns and instances. All instances of trusted patterns are reported.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.session import work_folder

KINDS = ("email", "ip", "card", "phone", "context")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Digit runs are taken whole (no backtracking), which keeps very long runs linear.
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
TOKEN = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")
WORD = re.compile(r"[^\W\d_]+")


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, number of the kind and end of every finding of the fixed rules, in order."""
    found = [(start, 0, end) for start, end in _emails(text)]
    if DIGIT.search(text):
        found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m.groups())]
        for m in CARD.finditer(text):
            digits = re.sub("[^0-9]", "", m.group())
            if 14 <= len(digits) <= 19 and _luhn(digits):
                found.append((m.start(), 2, m.end()))
        found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= sum(c.isdigit() for c in m.group()) <= 15]
    return sorted(found)


def _pattern(text: str, start: int) -> str | None:
    """The two words before a position, lower-cased, as a lexical pattern; None at the start of a text."""
    words = WORD.findall(text[max(0, start - 60) : start])
    return " ".join(words[-2:]).lower() if len(words) > 1 else None


def _mentions(text: str, spans: list[tuple[int, int, int]]) -> list[dict]:
    """Seeds and other tokens with an @ or a digit, each with the pattern before it."""
    out = [{"pattern": _pattern(text, s), "instance": text[s:e], "seed": True, "start": s, "end": e} for s, _, e in spans]
    covered = 0
    for m in TOKEN.finditer(text):
        while covered < len(spans) and max(e for _, _, e in spans[covered : covered + 1]) <= m.start():
            covered += 1
        start, end = m.span()
        while start < end and not (text[start].isalnum() or text[start] == "@"):
            start += 1
        while end > start and not text[end - 1].isalnum():
            end -= 1
        token = text[start:end]
        if ("@" in token or DIGIT.search(token)) and not any(s < end and start < e for s, _, e in spans[max(0, covered - 1) : covered + 4]):
            out.append({"pattern": _pattern(text, start), "instance": token, "seed": False, "start": start, "end": end})
    return [m for m in out if m["pattern"] is not None]


FINDINGS = (
    "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, "
    "spans array<struct<start:int,kind:int,end:int>>, mentions array<struct<pattern:string,instance:string,seed:boolean,start:int,end:int>>"
)


def _find():
    kinds = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))
    mentions = pa.list_(pa.struct([("pattern", pa.string()), ("instance", pa.string()), ("seed", pa.bool_()), ("start", pa.int32()), ("end", pa.int32())]))

    def run(batches):
        for batch in batches:
            rows = []
            for node, value in zip(batch.column("id").to_pylist(), batch.column("text"), strict=True):
                text = value.as_py() or ""
                spans = base_spans(text)
                listed = ",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in spans)
                counts = [sum(k == i for _, k, _ in spans) for i in range(4)]
                digest = hashlib.sha256(listed.encode()).hexdigest()
                found = _mentions(text, spans) if spans or "@" in text or DIGIT.search(text) else []
                rows.append((node, *counts, digest, [{"start": s, "kind": k, "end": e} for s, k, e in spans], found))
            types = [pa.int64()] * 5 + [pa.string(), kinds, mentions]
            names = [c.split()[0] for c in FINDINGS.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(types)], names=names)

    return run


def _fits() -> Column:
    """Whether a pattern can introduce an instance: it has an @ or digits, as some of the pattern's known instances do."""
    return (F.col("with_at") & F.col("instance").contains("@")) | (F.col("with_digit") & F.col("instance").rlike("[0-9]"))


def learn_patterns(graph: DataFrame, confidence: float = 0.8, rounds: int = 5, smoothing: float = 1.0, least_known: int = 3) -> DataFrame:
    """The trusted patterns of ``graph``, which has distinct rows of ``pattern``, ``instance`` and ``seed``.

    A pattern's ``confidence`` is the mean score of the instances that fit it,
    pulled down for rare patterns; it needs ``least_known`` known ones. Seeds
    score 1, instances of trusted patterns as the best of these, and others 0,
    so trust fades with each step away from the seeds. Ends early when a round
    trusts no further pattern.
    """
    spark, folder = graph.sparkSession, work_folder(graph.sparkSession, "patterns")
    seeds = graph.where("seed").select("instance", F.lit(1.0).alias("score"))
    known, trusted = seeds.distinct(), 0
    at, digit, is_known = F.col("instance").contains("@"), F.col("instance").rlike("[0-9]"), F.col("score").isNotNull()
    for step in range(rounds):
        patterns = graph.join(known, "instance", "left").groupBy("pattern").agg(
            F.count("score").alias("known"),
            F.sum("score").alias("total"),
            F.max(at & is_known).alias("with_at"),
            F.max(digit & is_known).alias("with_digit"),
            F.count_if(~is_known & at).alias("other_at"),
            F.count_if(~is_known & digit).alias("other_digit"),
            F.count_if(~is_known & at & digit).alias("other_both"),
        )
        others = F.when(F.col("with_at"), F.col("other_at")).otherwise(0) + F.when(F.col("with_digit"), F.col("other_digit")).otherwise(0)
        others -= F.when(F.col("with_at") & F.col("with_digit"), F.col("other_both")).otherwise(0)
        patterns = patterns.where(F.col("known") >= least_known).withColumn("confidence", F.col("total") / (F.col("known") + others + smoothing))
        patterns.where(F.col("confidence") >= confidence).select("pattern", "confidence", "with_at", "with_digit").write.parquet(f"{folder}/{step}")
        patterns = spark.read.parquet(f"{folder}/{step}")
        before, trusted = trusted, patterns.count()
        if trusted == before:
            break
        found = graph.where("not seed").join(patterns, "pattern").where(_fits()).select("instance", F.col("confidence").alias("score"))
        known = seeds.union(found).groupBy("instance").agg(F.max("score").alias("score"))
    return patterns


def find_personal_data(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", confidence: float = 0.8) -> DataFrame:
    """Per document: counts by kind, a digest of the rules' findings and ``spans`` with all findings.

    ``spans`` lists ``kind:start:end`` in code points, end exclusive, by start
    and kind; findings of learned patterns have the kind ``context``. A null or
    empty text has none. Other columns are ignored.
    """
    spark, folder = documents.sparkSession, work_folder(documents.sparkSession, "personal")
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    texts.mapInArrow(_find(), FINDINGS).write.parquet(f"{folder}/findings")
    findings = spark.read.parquet(f"{folder}/findings")
    mentions = findings.where(F.size("mentions") > 0).select("doc_id", F.inline("mentions"))
    graph = mentions.groupBy("pattern", "instance").agg(F.max("seed").alias("seed"))
    trusted = learn_patterns(graph, confidence)
    learned = mentions.where("not seed").join(trusted, "pattern").where(_fits()).groupBy("doc_id").agg(F.collect_set(F.struct("start", F.lit(4).alias("kind"), "end")).alias("learned"))
    spans = F.array_sort(F.concat("spans", F.coalesce("learned", F.array().cast("array<struct<start:int,kind:int,end:int>>"))))
    names = F.array(*map(F.lit, KINDS))
    listed = F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s.kind], s.start, s.end)), ",")
    return findings.join(learned, "doc_id", "left").select("doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", listed.alias("spans"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return find_personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
