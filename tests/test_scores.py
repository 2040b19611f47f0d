"""Attaching scores: null-safe matching, duplicates, orphans, schema checks, diagnostics."""

from __future__ import annotations

import pytest

from meridian.operators.scores import SchemaMismatch, attach_scores, score_join_diagnostics
from meridian.plans import telemetry

MAPPING = "device_id string, unique_instance_device_id string"
SCORES = "device_id string, piracy_score string, piracy_score_percentile int, is_pirated boolean"


def _frames(spark):
    # made-up ids and scores
    mapping = spark.createDataFrame(
        [("d1", "u1"), ("d1", "u2"), ("d2", "u3"), (None, "u4"), ("D1", "u5"), ("d3", "u6"), ("d3", "u6")], MAPPING
    )
    scores = spark.createDataFrame(
        [("d1", "0.5", 50, False), ("d1", "0.9", 90, True), (None, "1,000.5", 1, None), ("d1 ", "x", 2, True), ("d9", ".1", 3, False)],
        SCORES,
    )
    return mapping, scores


def test_attach(spark):
    mapping, scores = _frames(spark)
    got = sorted(map(tuple, attach_scores(mapping, scores).collect()), key=str)
    want = sorted(
        [
            ("d1", "u1", 0.5, 50, False),
            ("d1", "u1", 0.9, 90, True),
            ("d1", "u2", 0.5, 50, False),
            ("d1", "u2", 0.9, 90, True),
            ("d2", "u3", None, None, None),
            (None, "u4", 1000.5, 1, None),
            ("D1", "u5", None, None, None),
            ("d3", "u6", None, None, None),
            ("d3", "u6", None, None, None),
        ],
        key=str,
    )
    assert got == want


def test_diagnostics(spark):
    mapping, scores = _frames(spark)
    row = score_join_diagnostics(mapping, scores).first().asDict()
    assert row == {
        "mapping_rows": 7,
        "scored_mapping_rows": 3,
        "unscored_mapping_rows": 4,
        "duplicate_score_ids": 1,
        "orphan_score_rows": 2,
        "output_rows": 9,
    }


def test_empty_score_table(spark):
    mapping, _ = _frames(spark)
    empty = spark.createDataFrame([], SCORES)
    assert attach_scores(mapping, empty).count() == 7
    assert score_join_diagnostics(mapping, empty).first()["output_rows"] == 7


def test_schema_checks(spark):
    mapping, scores = _frames(spark)
    with pytest.raises(SchemaMismatch):
        attach_scores(mapping.drop("unique_instance_device_id"), scores)
    with pytest.raises(SchemaMismatch):
        attach_scores(mapping, scores.withColumn("piracy_score_percentile", scores["piracy_score_percentile"].cast("string")))


def test_diagnostics_law_on_tables(spark, sf001):
    diag = telemetry.score_join_diagnostics(spark, sf001).first()
    assert diag["output_rows"] == telemetry.attach_device_scores(spark, sf001).count()
    assert diag["output_rows"] >= diag["mapping_rows"]


def test_verdict_consistency_buckets(spark):
    from meridian.operators.scores import score_verdict_consistency

    # made-up score feed rows
    rows = [
        ("d1", "0.05", 1, False),
        ("d2", " 0.95 ", 95, True),
        ("d3", "1", 99, None),
        ("d4", "NaN", 5, True),
        ("d5", "1.5", 5, False),
        ("d6", None, 5, None),
        ("d7", "9.5e-01", 95, False),
        ("d8", "1e999", 5, None),
    ]
    df = spark.createDataFrame(rows, SCORES)
    got = {r["score_bucket"]: (r["rows"], r["pirated"], r["not_pirated"], r["unknown"]) for r in score_verdict_consistency(df).collect()}
    assert got == {0.0: (1, 0, 1, 0), 0.9: (3, 1, 1, 1), None: (4, 1, 1, 2)}
