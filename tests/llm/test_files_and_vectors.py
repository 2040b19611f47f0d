"""Archives, token files and vectors: exact round trips and brute-force neighbours."""

from __future__ import annotations

import gzip
import os
import re

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from meridian.llm import archives, nearest, token_counts


def _arc(version: int, records: list[tuple[str, bytes]]) -> bytes:
    more = " 200 - - 0 x" if version == 2 else ""
    names = "URL IP-address Archive-date Content-type " + ("Result-code Checksum Location Offset Filename " if version == 2 else "") + "Archive-length"
    about = f"{version} 0 test\n{names}\n".encode()
    out = [f"filedesc://x 0.0.0.0 20010203 text/plain{more} {len(about)}\n".encode() + about]
    out += [f"{url} 192.0.2.7 20010203040506 text/html{more} {len(body)}\n".encode() + body for url, body in records]
    return b"\n".join(out) + b"\n"


def test_arc_becomes_warc(spark, scratch):
    http = b"HTTP/1.0 200 OK\r\nX-No: %d\r\n\r\n"
    long, odd = b"<p>" + b"same" * 50, b"\xff\r\n\r\nWARC/1.1\r\n\x00"  # invented pages, one with bytes that look like a record
    one = [("http://a/ b", http % 7 + long), ("http://c/", http % 8 + odd)]
    two = [("http://d/", http % 5 + long), ("dns:e", b"plain"), ("http://f/", http % 9), ("http://g/", http % 6 + b"tiny"), ("http://h/", http % 4 + b"tiny")]
    os.makedirs(f"{scratch}/arc")
    for name, data in (("1.arc", _arc(1, one)), ("2.arc.gz", gzip.compress(_arc(2, two)[:90]) + gzip.compress(_arc(2, two)[90:]))):
        with open(f"{scratch}/arc/{name}", "wb") as file:
            file.write(data)
    archives.convert_arc(spark, f"{scratch}/arc", f"{scratch}/warc", order_header="X-No")
    found = {r.uri: r for r in archives.warc_records(spark, f"{scratch}/warc").collect()}
    assert {u: (r.record_type, r.payload) for u, r in found.items()} == {
        "http://a/ b": ("revisit", None), "http://c/": ("response", odd), "http://d/": ("response", long),
        "dns:e": ("resource", b"plain"), "http://f/": ("response", b""), "http://g/": ("response", b"tiny"), "http://h/": ("response", b"tiny"),
    }
    assert found["http://a/ b"].refers_to == found["http://d/"].record_id
    assert found["http://a/ b"].payload_digest == found["http://d/"].payload_digest
    assert found["dns:e"].date == "2001-02-03T04:05:06Z"


def test_a_cut_off_record_is_an_error():
    with pytest.raises(ValueError, match="cut off"):
        list(archives.read_arc(_arc(1, [("http://a/", b"x" * 50)])[:-20]))


@pytest.mark.parametrize("block", [1, 2, 7, 1000])
def test_token_counts(spark, scratch, block):
    draw = np.random.default_rng(4)
    files = {"a": [3, 0, 12, 1, 40, 0, 0, 5], "b": [25], "c": [0], "d": []}  # tokens per document
    os.makedirs(f"{scratch}/tokens")
    for name, lengths in files.items():
        parts = [np.append(draw.integers(3, 90, n), 2) for n in lengths]
        tokens = np.concatenate([np.zeros(0, int), *parts])
        if name == "b":
            tokens = tokens[:-1]  # no separator at the end
        tokens.astype("<u2").tofile(f"{scratch}/tokens/{name}")
    found = token_counts.document_lengths(spark, f"{scratch}/tokens", 2, head=2, block_tokens=block).collect()
    assert {(r.file, r.position): r.n_tokens for r in found} == {(f, i): n for f, lengths in files.items() for i, n in enumerate(lengths)}


def test_nearest_vectors(spark):
    draw = np.random.default_rng(6)
    values = draw.standard_normal((600, 16)) * draw.uniform(0.2, 2, (600, 1))
    values[100:160] = values[100]  # many equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] + [1.0] * 15), (904, [1.0]), (None, [1.0] * 16), (905, [float("inf")] * 16), rows[3]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").selectExpr("*", "1 as part", "2 as block")
    found = nearest.nearest_vectors(table, table.where("vec_id % 20 = 0"), k=10).collect()
    hits = 0
    for query in range(0, 600, 20):
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        scores = (values * values[query]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(600), -scores.round(9))) if i != query][:10]
        hits += len({r.vec_id for r in own} & set(best))
        assert [r["rank"] for r in own] == list(range(1, 11))
        assert np.allclose([r.score for r in own], scores[[r.vec_id for r in own]], atol=1e-12)
        assert own == sorted(own, key=lambda r: (-r.score, r.vec_id))
    assert hits >= 0.9 * 300
    assert nearest.nearest_vectors(table.where("false"), table).count() == 0


def test_a_longer_vector_does_not_displace_the_others(spark):
    draw = np.random.default_rng(7)
    rows = [(i, draw.standard_normal(8).tolist()) for i in range(50)] + [(3, [1.0] * 9), (99, [1.0] * 9)]  # two deliberately malformed rows
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest.nearest_vectors(table, table.where("vec_id in (3, 4, 99)"), k=3).collect()
    assert sorted((r.query_id, r["rank"]) for r in found) == [(q, i) for q in (3, 4) for i in (1, 2, 3)]


@pytest.mark.parametrize("outlier", [False, True])
def test_nearest_vectors_of_very_different_norms(spark, outlier, monkeypatch):
    monkeypatch.setattr(nearest, "FEW", 100)  # most ranges of this small table are hashed
    draw = np.random.default_rng(8)
    values = draw.standard_normal((3000, 64))
    values /= np.linalg.norm(values, axis=1, keepdims=True)
    if outlier:
        values[7] *= 1000
    else:
        values *= draw.lognormal(size=(3000, 1))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)], "vec_id long, embedding array<double>")
    found = nearest.nearest_vectors(table, table.where("vec_id % 20 = 0"), k=20).collect()
    hits = 0
    for query in range(0, 3000, 20):
        scores = values @ values[query]
        scores[query] = -np.inf
        hits += len({r.vec_id for r in found if r.query_id == query} & set(np.argsort(-scores)[:20].tolist()))
    assert len(found) == 3000 and hits >= 0.95 * 3000


def test_the_rows_of_queries_are_not_broadcast(spark, monkeypatch, capsys):
    monkeypatch.setattr(nearest, "FEW", 10)
    write = DataFrameWriter.parquet

    def explained(writer, path):
        writer._df.explain("formatted")
        write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explained)
    draw = np.random.default_rng(9)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(draw.standard_normal((400, 8)))], "vec_id long, embedding array<double>")
    assert nearest.nearest_vectors(table, table.where("vec_id % 20 = 0"), k=5).count() == 100
    sent = re.findall(r"BroadcastExchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert sent and not [columns for columns in sent if "buckets" in columns]
