"""Manifests, conversation repair and toxicity, against plain versions of the same rules."""

from __future__ import annotations

import hashlib
import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from meridian.llm import toxicity
from meridian.llm.conversations import END, costs_before, conversation_digests, repair, walk
from meridian.llm.manifest import folded, missing_nodes, proofs


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """Root and, per leaf, the hashes before and after its node on each level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at, strict=True):
            run = i // 3 * 3
            path.append(("".join(nodes[run:i]), "".join(nodes[i + 1 : run + 3])))
        nodes, at = [sha(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)], [i // 3 for i in at]
    return nodes[0], paths


@pytest.mark.parametrize("levels", [(1, 2), (5, 13)])
def test_proofs_equal_those_of_a_plain_tree(spark, levels):
    rows = [(i, None if i % 50 == 0 else "é" if i % 7 == 0 else "big", f"text\n{i}" if i % 3 else None) for i in range(100)]
    rows += [(200, "lone", "x"), (201, "twins", "same"), (201, "twins", "same"), (None, "big", "")]
    frame = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("path", F.lit("clashing name"))
    found = proofs(frame, ["doc_id", "source", "text"], "source", "doc_id", ["doc_id"], *levels).withColumn("again", folded(F.col("leaf"), F.col("path")))
    found = sorted((r.leaf, r.subroot, r.root, r.again, tuple(map(tuple, r.path))) for r in found.collect())

    encoded = [[sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)), *row] for row in rows]
    groups = {}
    for leaf, number, source, _ in sorted(encoded, key=lambda r: (r[1] is not None, r[1] or 0, r[0])):
        groups.setdefault(source, []).append(leaf)
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree(groups[s]) for s in order}
    root, tops = plain_tree([trees[s][0] for s in order])
    expected = [(leaf, trees[s][0], root, root, tuple(path + top)) for s, top in zip(order, tops, strict=True) for leaf, path in zip(groups[s], trees[s][1], strict=True)]
    assert found == sorted(expected)


def test_missing_nodes_are_the_fewest():
    assert list(missing_nodes({0, 1, 2}, 0, 9)) == [(1, 1), (1, 2)]
    assert list(missing_nodes({0, 4}, 0, 7)) == [(0, 1), (0, 2), (0, 3), (0, 5), (1, 2)]
    assert list(missing_nodes(set(range(10)), 0, 10)) == []


def test_proofs_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, source string")
    assert proofs(empty, ["doc_id"], "source", "doc_id", ["doc_id"]).collect() == []


def cheapest(codes):
    """The least (cost, edits) of every way to edit the turns, by trying all."""
    after = {"": "su", "s": "u", "u": "a", "a": "u"}

    def search(i, state, inserts):
        found = [(0, "")] if i == len(codes) and state in ("", "a") else []
        steps = [(3, "I", i, role, inserts + 1) for role in "ua" if inserts < 2]
        if i < len(codes):
            steps.append((4, "D", i + 1, state, 0))
            if codes[i] < 8:
                extra, own = 3 * (codes[i] >= 4), ("x", "s", "u", "a")[codes[i] % 4]
                steps += [(extra, "K", i + 1, own, 0)] + [(3 + extra, "R", i + 1, role, 0) for role in "ua"]
        for cost, letter, then, role, count in steps:
            if letter == "D" or role in after[state]:
                more, rest = search(then, role, count)
                found.append((cost + more, letter + rest))
        return min(found, default=(10**6, ""))

    return search(0, "", 0)


def test_edits_equal_an_exhaustive_search():
    for codes in itertools.chain(*(itertools.product([0, 1, 2, 3, 6, 7, 10], repeat=n) for n in range(4))):
        costs = costs_before(codes, END)
        assert (costs[0][0], walk(codes, costs, 0, True)[0]) == cheapest(codes)


def test_long_conversations_are_repaired_like_whole_ones(spark):
    # Invented chat turns.
    roles = ["user", "assistant", "system", "tool", None, "user", "user"]
    texts = ["Well.", "And then", "", None, "Yes!", "No?", "So.", "Hm."]
    rows = [(c, None if i == 3 else i + i // 9, roles[i * (c + 3) % 7], f"{texts[i * (c + 1) % 8] or ''}" if i % 11 else texts[i % 8]) for c in range(6) for i in range(3 + 8 * c)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("at", F.lit(0))
    cut, whole = repair(frame, block=2), repair(frame)
    assert sorted(cut.report.collect()) == sorted(whole.report.collect())
    assert sorted(conversation_digests(cut.turns).collect()) == sorted(conversation_digests(whole.turns).collect())
    ordered = {}
    for turn in whole.turns.orderBy("conv_id", "at", "step").collect():
        ordered.setdefault(turn.conv_id, []).append(turn.role[0])
    for found in ordered.values():
        roles = "".join(found).removeprefix("s")
        assert roles == "ua" * (len(roles) // 2) and roles


def test_repair_reports_faults(spark):
    # Invented chat turns.
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello"), (1, 1, "assistant", "Hello"), (1, 4, "assistant", " \n"), (None, 0, "user", "x")]
    found = repair(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert [tuple(r) for r in found.report.collect()] == [(1, 2, 1, 1, 1, 2, 11, "KKDD")]
    assert [(r.role, r.text) for r in found.turns.orderBy("at").collect()] == [("user", "Hi."), ("assistant", "Hello")]
    nothing = repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert nothing.report.collect() == [] and conversation_digests(nothing.turns).collect() == []


def invented_reviews(count, seed):
    """Made-up word salad; half the texts hold one of a few made-up slurs with varying endings."""
    draw = np.random.default_rng(seed)
    words = ["".join(draw.choice(list("aeioulmnrst"), 5)) for _ in range(200)]
    out = []
    for i in range(count):
        text = draw.choice(words, 60)
        if i % 2:
            text[draw.integers(60)] = draw.choice(["grobzak", "vukpif"]) + draw.choice(["en", "ers", "o", ""])
        out.append((i, " ".join(text), i % 2))
    return out


def test_unseen_misspellings_are_toxic(spark):
    columns = "doc_id long, text string, toxic int"
    examples = spark.createDataFrame(invented_reviews(600, 1), columns)
    model = toxicity.fit(examples, examples)
    held_out = toxicity.score(spark.createDataFrame(invented_reviews(200, 2), columns), model).collect()
    assert np.mean([(r.score >= 0.5) == r.toxic for r in held_out]) > 0.9
    odd = spark.createDataFrame([(1, "you grobzakky"), (2, None), (3, "?!"), (4, ""), (5, "lemon " * 100_000 + "grobbzak")], "doc_id long, text string").withColumn("score", F.lit("clash"))
    scores = {r.doc_id: r.score for r in toxicity.score(odd, model).collect()}
    assert scores[1] > 0.7 and scores[5] > 0.7 and scores[2] == scores[3] == scores[4] < 0.7


def test_no_model_without_both_classes(spark):
    rows = spark.createDataFrame([(1, "good", 0), (2, None, 1), (3, "fine", None)], "doc_id long, text string, toxic int")
    assert toxicity.fit(rows, rows) is None
    assert [r.score for r in toxicity.score(rows, None).collect()] == [0.0] * 3
