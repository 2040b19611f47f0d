"""Row numbers within groups that stay balanced when one group holds a third of the data.

``Window.partitionBy(key)`` sends every row of a key to one task. For a top-k
that is harmless, because Spark limits each key to k rows on the map side
before the shuffle. A full ranking keeps every row, so a hot key would be
sorted by a single task. ``rank_within`` instead:

1. range-partitions and sorts the rows by (keys, order); the range bounds come
   from a sample of the full sort key, so a hot key is split over many tasks;
2. numbers the rows of each key inside each task in one Arrow pass
   (``mapInArrow``, no per-row Python), and checkpoints the result so the
   partition layout is fixed from here on;
3. since a key can only continue across a partition boundary, a table of
   partition first/last keys (one row per partition, a proven size bound) gives
   every partition the count of its first key's rows in earlier partitions;
4. adds that offset through a broadcast join of the boundary table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from meridian.session import checkpoint_dir

_PID = "__rank_partition"
_POS = "__rank_position"
_LOCAL = "__rank_local"


def _local_numbering(key_names: Sequence[str]):
    key_names = list(key_names)

    def number(batches):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc
        from pyspark import TaskContext

        pid = TaskContext.get().partitionId()
        position = 0
        run_length = 0
        last_key: dict | None = None
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            same = np.ones(n, dtype=bool)
            for name in key_names:
                col = batch.column(name)
                carried = last_key[name] if last_key is not None else None
                prev = pa.concat_arrays([pa.array([carried], type=col.type), col.slice(0, n - 1)])
                equal = pc.fill_null(pc.equal(col, prev), False)
                both_null = pc.and_(pc.is_null(col), pc.is_null(prev))
                same &= pc.or_(equal, both_null).to_numpy(zero_copy_only=False)
            if last_key is None:
                same[0] = False
            idx = np.arange(n, dtype=np.int64)
            start = np.maximum.accumulate(np.where(same, -1, idx))
            local = np.where(start >= 0, idx - start + 1, run_length + idx + 1)
            run_length = int(local[-1])
            last_key = {name: batch.column(name)[n - 1].as_py() for name in key_names}
            yield (
                batch.append_column(_PID, pa.array(np.full(n, pid, dtype=np.int32)))
                .append_column(_POS, pa.array(position + idx))
                .append_column(_LOCAL, pa.array(local))
            )
            position += n

    return number


def rank_within(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    name: str = "rn",
    partitions: int | None = None,
) -> DataFrame:
    """Adds ``name``: 1, 2, ... within each key, in ``order``; exact and skew-proof.

    ``order`` must make the sort total within a key (add a tie-breaker), or
    rows that tie get their numbers in an arbitrary order. With no keys the
    result is a global row number.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_spec = [F.col(k).asc_nulls_first() for k in keys] + list(order)
    laid = df.repartitionByRange(n, *sort_spec).sortWithinPartitions(*sort_spec)
    schema = StructType(
        [
            *df.schema.fields,
            StructField(_PID, IntegerType(), False),
            StructField(_POS, LongType(), False),
            StructField(_LOCAL, LongType(), False),
        ]
    )
    numbered = laid.mapInArrow(_local_numbering(keys), schema).checkpoint(eager=True)

    key_struct = F.struct(*[F.col(k) for k in keys]) if keys else F.struct(F.lit(0).alias("all"))
    bounds = numbered.groupBy(_PID).agg(
        F.min_by(key_struct, F.col(_POS)).alias("first_key"),
        F.max_by(key_struct, F.col(_POS)).alias("last_key"),
        F.max_by(F.col(_LOCAL), F.col(_POS)).alias("last_run"),
    )
    through = Window.partitionBy("last_key").orderBy(_PID).rowsBetween(Window.unboundedPreceding, 0)
    in_order = Window.orderBy(_PID)
    bounds = (
        bounds.withColumn("carried", F.sum("last_run").over(through))
        .withColumn("prev_last", F.lag("last_key").over(in_order))
        .withColumn("prev_carried", F.lag("carried").over(in_order))
        .select(
            _PID,
            "first_key",
            F.when(F.col("prev_last").eqNullSafe(F.col("first_key")), F.col("prev_carried"))
            .otherwise(F.lit(0))
            .cast("long")
            .alias("offset"),
        )
    )
    joined = numbered.join(F.broadcast(bounds), _PID)
    rank = F.col(_LOCAL) + F.when(key_struct.eqNullSafe(F.col("first_key")), F.col("offset")).otherwise(F.lit(0))
    return joined.select(*df.columns, rank.cast("long").alias(name))


def top_k_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, name: str = "rn") -> DataFrame:
    """The first k rows of each key in ``order``, numbered from 1.

    Spark plans this as a per-key limit on each map task before the shuffle
    (WindowGroupLimit), so a hot key sends at most k rows per task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("long")).where(F.col(name) <= k)
