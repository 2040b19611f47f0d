"""Corpus-wide counts in a table of fixed size, summed block by block on the executors."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BLOCK = 1 << 16


def count_table(texts: DataFrame, size: int, add: Callable[[np.ndarray, pa.RecordBatch], None], shrink: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Counts of all rows: ``add`` counts a batch into a table of ``size`` numbers, ``shrink`` recodes the sums.

    Only ``size`` recoded numbers reach the driver, however large the corpus is.
    """

    def count(batches):
        table = np.zeros(size, np.uint32)
        for batch in batches:
            add(table, batch)
        for block, part in enumerate(table.reshape(-1, BLOCK)):
            planes = np.ascontiguousarray(part.view(np.uint8).reshape(-1, 4).T)  # the high bytes are mostly zeros and compress away
            yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()), "counts": pa.array([planes.tobytes()], pa.binary())})

    def total(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, planes in zip(batch.column("block").to_pylist(), batch.column("counts"), strict=True):
                part = np.ascontiguousarray(np.frombuffer(planes.as_buffer(), np.uint8).reshape(4, -1).T).view(np.uint32).ravel()
                sums[block] = sums.get(block, np.zeros(BLOCK, np.uint64)) + part
        for block, counts in sums.items():
            yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()), "counts": pa.array([shrink(counts).tobytes()], pa.binary())})

    kind = shrink(np.zeros(1, np.uint64)).dtype
    table = np.zeros(size, kind)
    blocks = texts.mapInArrow(count, "block int, counts binary").repartition("block").mapInArrow(total, "block int, counts binary")
    for row in blocks.collect():
        table[row.block * BLOCK : (row.block + 1) * BLOCK] = np.frombuffer(row.counts, kind)
    return table
