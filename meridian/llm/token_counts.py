"""Counts tokens per document in flat, unindexed token files by scanning for separators.

A token file is a plain sequence of fixed-width ids in which an end-of-document
id closes each document. The files are read in blocks that know nothing of each
other. Each block finds its separators with one vectorised comparison; a prefix
scan over the blocks of a file then tells every block how many documents ended
before it and where the last one ended, which stitches documents across blocks.
The scan reads the totals of blocks only, so one huge file keeps many tasks busy.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.session import work_folder

BLOCK_TOKENS = 1 << 22


def _read(path: str, start: int, length: int) -> bytes:
    """A byte range of a file in any store that Arrow reaches."""
    scheme, colon, rest = path.partition(":")
    store, name = fs.FileSystem.from_uri(f"file://{rest}" if colon and scheme == "file" and not rest.startswith("//") else path)
    with store.open_input_file(name) as file:
        return file.read_at(length, start)


def document_lengths(spark: SparkSession, folder: str, separator: int, width: int = 2, head: int = 0, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """``file`` (its name), ``position`` (from 0 within the file), ``n_tokens`` without the separator, and ``head``.

    ``width`` is the number of bytes of a token id, little-endian; ``head`` asks
    for each document's first tokens, for collections that open documents with
    an identifier. Tokens after a file's last separator form one more document.
    Two separators in a row enclose a document without tokens; an empty file has
    no documents. A file cut off within a token ends with the token before.
    """
    kind, span = np.dtype(f"<u{width}"), block_tokens * width
    files = spark.read.format("binaryFile").load(folder).select("path", (F.col("length") - F.col("length") % width).alias("length")).where("length > 0")  # names and sizes only
    blocks = files.select("path", "length", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(span).cast("long"))).alias("start")).repartition("path", "start")

    def scan(batches):
        for batch in batches:
            for block in batch.to_pylist():
                size = min(span, block["length"] - block["start"])
                more = min(head * width, block["length"] - block["start"] - size)  # heads may run into the next block
                data = _read(block["path"], block["start"], size + more)
                tokens = np.frombuffer(data[: len(data) // width * width], kind)
                own = size // width
                ends = np.flatnonzero(tokens[:own] == separator)
                # Documents belong to the block in which the separator before them stands.
                starts = np.append(0, ends + 1) if block["start"] == 0 else ends + 1
                if block["start"] + size == block["length"] and len(starts) and starts[-1] == own:
                    starts = starts[:-1]  # nothing follows the file's last separator
                known = np.append(ends[1:] if block["start"] else ends, -1)[: len(starts)] - starts
                if len(known) and known[-1] < 0:
                    known[-1] = -1 - (starts[-1] + block["start"] // width)  # the next separator is in a later block
                heads = [[int(t) for t in tokens[s : s + head]] for s in starts] if head else [[]] * len(starts)
                yield pa.RecordBatch.from_pydict(
                    {
                        "path": [block["path"]],
                        "length": pa.array([block["length"]], pa.int64()),
                        "start": pa.array([block["start"]], pa.int64()),
                        "first": pa.array([int(ends[0]) + block["start"] // width if len(ends) else None], pa.int64()),
                        "documents": pa.array([[{"known": int(k), "head": h} for k, h in zip(known, heads, strict=True)]], pa.list_(pa.struct([("known", pa.int64()), ("head", pa.list_(pa.int32()))]))),
                    }
                )

    written = work_folder(spark, "tokens")
    blocks.mapInArrow(scan, "path string, length long, start long, first long, documents array<struct<known:long,head:array<int>>>").withColumn("n", F.size("documents")).write.parquet(written)
    found = spark.read.parquet(written)
    by_file = Window.partitionBy("path").orderBy("start")
    before = F.coalesce(F.sum("n").over(by_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    after = F.coalesce(F.min("first").over(by_file.rowsBetween(1, Window.unboundedFollowing)), F.floor(F.col("length") / width))
    totals = found.select("path", "start", before.alias("before"), after.alias("next"))  # a row per block
    stitched = found.select("path", "start", "documents").join(totals, ["path", "start"]).select("path", "before", "next", F.posexplode("documents").alias("i", "d"))
    tokens = F.when(F.col("d.known") >= 0, F.col("d.known")).otherwise(F.col("next") + F.col("d.known") + 1)
    return stitched.select(F.element_at(F.split("path", "/"), -1).alias("file"), (F.col("before") + F.col("i")).alias("position"), tokens.alias("n_tokens"), F.col("d.head").alias("head"))
