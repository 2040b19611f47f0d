"""Text jobs against brute-force versions, on small invented collections with odd rows."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from corpus_pipeline import keep_known_languages
from meridian.llm import decontaminate, jaccard_join, language_id, mixing, personal_data, substring_dedup

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
# Besides the columns that matter, names that the jobs use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, id string, key int, n int, component string, rank int, size string, row int"


def _text(draw: random.Random, words: int, vocabulary: int = 400) -> list[str]:
    return [f"{'BbCcDd'[draw.randrange(6)]}{draw.randrange(vocabulary)}é" for _ in range(words)]


def _collection() -> list[tuple[int, str | None]]:
    """Random texts, exact and near copies, shared passages, and empty, null, tiny and very long texts."""
    draw = random.Random(5)
    texts: list[str | None] = []
    for _ in range(25):
        words = _text(draw, draw.choice((3, 8, 12, 20, 60, 150)))
        texts.append(" ".join(words))
        for _ in range(draw.randrange(4)):
            copy = list(words)
            for _ in range(draw.randrange(3)):
                copy[draw.randrange(len(copy))] = f"new{draw.randrange(99)}"
            texts.append("\n".join(copy) if draw.random() < 0.2 else " ".join(copy))
    passage = " ".join(_text(draw, 30))
    texts += [f"{' '.join(_text(draw, 15))} {passage} {i}" for i in range(12)]
    texts += [None, "", " \t\n", "one", "One", "two words", " ".join(_text(draw, 60_000, 10**6)), "x" * 300_000, "   "]
    draw.shuffle(texts)
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "aa", "s", "clash", 1, 2, "c", 3, "z", 4) for i, t in _collection()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_similar_groups(documents, width, percent):
    sets = {}
    for node, text in _collection():
        words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[node] = {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    group = {node: node for node in sets}
    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {n: low if g == high else g for n, g in group.items()}
    found = jaccard_join.similar_text_groups(documents, width=width, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {n: (len(s), group[n]) for n, s in sets.items()}


@pytest.mark.parametrize("group", [3_000_000, 2_000])
def test_repeated_passages(documents, monkeypatch, group):
    """Also with so many groups that most repeats cross several."""
    monkeypatch.setattr(substring_dedup, "GROUP", group)
    first, want = {}, {}
    for node, text in _collection():
        words = WORDS.findall(text or "")
        gone = [False] * len(words)
        for i in range(len(words) - 12):
            if first.setdefault(tuple(words[i : i + 13]), node) < node:
                gone[i : i + 13] = [True] * 13
        kept = " ".join(w for w, g in zip(words, gone, strict=True) if not g)
        want[node] = (len(words), sum(gone), hashlib.sha256(kept.encode()).hexdigest(), kept)
    found = substring_dedup.remove_repeated_passages(documents).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256, r.kept) for r in found} == want
    assert all(sum(s.last - s.first + 1 for s in r.spans) == r.n_removed for r in found)


def test_benchmark_passages(spark, documents):
    texts = dict(_collection())
    long = [t for t in texts.values() if t and 50 < len(t.split()) < 1000]
    items = [(1, long[0][:200].upper().replace("É", "é")), (2, "two words"), (3, None), (4, "..."), (None, long[1]), (5, long[2]), (5, long[2])]
    pattern = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    read = lambda t: pattern.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {(i, tuple(w[j : j + 10])) for i, t in items if i for w in [read(t)] if w for j in range(max(1, len(w) - 9))}
    want = {}
    for node, text in texts.items():
        words, hit, named = read(text), set(), set()
        joined = {size: {} for size in {len(w) for _, w in windows}}
        for size, places in joined.items():
            for i in range(len(words) - size + 1):
                places.setdefault(tuple(words[i : i + size]), []).append(i)
        for item, window in windows:
            for i in joined[len(window)].get(window, []):
                hit.update(range(i, i + len(window)))
                named.add(str(item))
        want[node] = (len(words), len(hit), sorted(named))
    found = decontaminate.contamination(documents, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in found} == want
    assert any(hit for _, hit, _ in want.values())


def test_proximity_matches(spark, scratch):
    texts = spark.createDataFrame([(1, "a b c d"), (2, "a b x c d"), (3, "d c b a x x x x")], "doc_id long, text string")
    index = decontaminate.build_index(texts, f"{scratch}/index")
    items = spark.createDataFrame([("q", "a b c d")], "item_id string, text string")
    assert [r.doc_id for r in decontaminate.search(index, items).collect()] == [1]
    near = {r.doc_id: r.distance for r in decontaminate.search(index, items, slack=1).collect()}
    assert near == {1: 0, 2: 1}


def test_languages(spark):
    draw = random.Random(1)
    syllables = {"aa": ["ka", "mo", "ti"], "bb": ["sch", "ung", "er"], "cc": ["eau", "oi", "que"]}  # invented languages
    rows = [(i, " ".join("".join(draw.choices(s, k=3)) for _ in range(20)), lang) for i in range(60) for lang, s in syllables.items()]
    odd = [(900, None, "aa"), (901, "12 34 !", "bb"), (902, "", None)]
    table = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    model = language_id.fit(table.where("doc_id < 30"))
    found = language_id.identify(table.selectExpr("doc_id", "lang as truth", "text"), model, ["doc_id", "truth"]).where("doc_id >= 30").collect()
    assert all(r.lang_pred == (r.truth if r.doc_id < 900 else "und") and 0 <= r.score <= 1 for r in found)
    code = language_id.codewords(12)
    assert min((code[a] != code[b]).sum() for a in range(12) for b in range(a)) >= 8


def test_documents_without_labels_stay(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "12 !", None), (3, None, None), (4, "éß", None)], "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in keep_known_languages(spark, docs, "").collect()) == [1, 4]


def test_mixing(spark, documents):
    assert mixing.source_targets({None: 10, "b": 60, "a": 30}, (5, 2, 1), 3) == pytest.approx({"a": 62.5, "b": 25, None: 12.5})
    assert mixing.source_targets({"a": 10, "b": 90}, (5, 2, 1), 3) == pytest.approx({"a": 30, "b": 70})
    draw = random.Random(2)
    rows = [(i, None if i % 50 == 0 else " ".join(["w"] * draw.randrange(200)), draw.choice(["a", "b", "c", None])) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    first, again = (sorted(mixing.mix_sources(t).collect()) for t in (table, table.repartition(7)))
    assert first == again and len(first) == 400
    sources = {r[0]: r[2] for r in rows}
    for source in ("a", "b", "c", None):
        own = [r for r in first if sources[r.doc_id] == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
        assert all(r.taken <= 3 * r.size for r in own)
    assert mixing.mix_sources(documents).count() == len(_collection())


def test_personal_data(spark):
    # invented addresses and numbers
    texts = {
        1: "é a.b@c-d.org, a@b.c_d@e.f 1.2.3.4 and 1.2.3.456.7.8.9 x 4111 1111 1111 1111 or +1 (202) 555-0100.",
        2: None,
        3: "",
        4: "9" * 200_000 + "@" + "a" * 200_000,
        5: "License 2.0, 123-45-6789",
    }
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r for r in personal_data.find_personal_data(table).collect()}
    cut = lambda i: [(k, texts[i][int(a) : int(b)]) for k, a, b in (s.split(":") for s in found[i].spans.split(",") if s)]
    assert cut(1) == [
        ("email", "a.b@c-d.org"), ("email", "a@b.c"), ("email", "_d@e.f"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (202) 555-0100"),
    ]
    assert all(found[i].spans == "" for i in (2, 3, 4, 5))


def test_learned_contexts(spark):
    # invented mails; the last identifier has a form that no rule knows
    seeds = [(i, f"please write to me at user{i}@mail.example today") for i in range(20)]
    table = spark.createDataFrame([*seeds, (99, "please write to me at id-4477-8812 today"), (98, "part number 4477-8812")], "doc_id long, text string")
    spans = {r.doc_id: r.spans for r in personal_data.find_personal_data(table).collect()}
    assert spans[99] == "context:22:34" and spans[98] == ""


def test_learned_contexts_of_short_identifiers(spark):
    # invented mails; the seeds have no digits
    seeds = [(i, f"please write to me at {a}{b}@mail.example today") for i, (a, b) in enumerate((a, b) for a in "abcde" for b in "vwxyz")]
    more = [(97, "please write to me at jane@intranet today"), (98, "please write to me at @jane, today"), (99, "please write to me at 5 today")]
    table = spark.createDataFrame([*seeds, *more], "doc_id long, text string")
    spans = {r.doc_id: r.spans for r in personal_data.find_personal_data(table).collect()}
    assert (spans[97], spans[98], spans[99]) == ("context:22:35", "context:22:27", "")


def test_learned_contexts_lead_to_further_ones(spark):
    # invented mails and badges; no rule knows the form of a badge, and no mail follows the words before the last one
    texts = [f"please write to me at user{i}@mail.example today" for i in range(200)]
    texts += [f"please write to me at id-{i}-77 today" for i in range(20)] + [f"show badge number id-{i}-77 here" for i in range(20)]
    texts += ["show badge number id-500-12 here", "room number 12 is free", "show badge number to enter"]
    spans = {r.doc_id: r.spans for r in personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert spans[240] == "context:18:27" and spans[241] == spans[242] == ""
