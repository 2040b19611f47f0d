"""Every stage of the corpus pipeline on small tables, and files that end early."""

from __future__ import annotations

import gzip

import pytest

import corpus_pipeline
from meridian.llm.archives import _inflate, read_arc
from meridian.llm.token_counts import document_lengths

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, size string"


@pytest.fixture
def tables(spark, scratch):
    spark.createDataFrame([("b1", "one two three four five six seven eight nine ten")], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def documents(spark):
    # Made-up documents; the second and third hold a repeated line, the fourth a benchmark passage.
    line = "the quick brown fox jumps over the lazy dog near the old river bank today"
    rows = [
        (1, f"{line}\nfirst", "en", "a", 5, "clash"),
        (2, f"{line}!\nan unrelated second line of text that stays as it is", "en", None, 5, None),
        (3, None, None, "b", None, None),
        (4, "so one two three four five six seven eight nine ten it is", "en", "b", 5, None),
        (5, "12345 !!", None, "b", 5, None),
        (6, "la maison est grande et belle au bord de la mer", "fr", "b", 5, None),
        (6, "la maison est grande et belle au bord de la mer", "fr", "b", 5, None),
    ]
    return spark.createDataFrame(rows, COLUMNS)


def test_each_stage_takes_effect(spark, tables):
    kept = {name: sorted(r.doc_id for r in stage(spark, documents(spark), tables).collect()) for name, stage in corpus_pipeline.STAGES[:4]}
    assert kept["language identification"] == [1, 2, 4, 6, 6]
    assert kept["line deduplication"] == [1, 2, 3, 4, 5, 6, 6]
    assert kept["near-copy removal"] == [1, 2, 3, 4, 5, 6, 6]
    assert kept["benchmark decontamination"] == [1, 2, 3, 5, 6, 6]


def test_repeated_lines_leave_the_text(spark, tables):
    kept = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.keep_first_lines(spark, documents(spark), tables).collect()}
    left = "an unrelated second line of text that stays as it is"
    assert kept[2] == (left, len(left)) and kept[1][0].endswith("today\nfirst")


def test_the_mix_replaces_clashing_columns_and_keeps_rows(spark, tables):
    mixed = corpus_pipeline.mix(spark, documents(spark), tables)
    ids = [r.doc_id for r in mixed.collect()]
    assert mixed.columns.count("size") == 1 and ids.count(6) in (0, 2) and all(ids.count(i) == 1 for i in ids if i != 6)


def test_stages_keep_empty_tables_empty(spark, tables):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, spark.createDataFrame([], COLUMNS), tables).collect() == []


def test_archives_of_many_members_and_none():
    members = [f"part {i}\n".encode() for i in range(3000)]
    assert _inflate(b"".join(map(gzip.compress, members))) == b"".join(members)
    assert list(read_arc(_inflate(gzip.compress(b"")))) == []


def test_a_token_file_cut_off_within_a_token(spark, tmp_path):
    (tmp_path / "cut.bin").write_bytes(bytes([5, 0, 0, 0, 7, 0, 9]))  # tokens 5, 0, 7 and half of one
    found = document_lengths(spark, str(tmp_path), separator=0).orderBy("position").collect()
    assert [r.n_tokens for r in found] == [1, 1]
