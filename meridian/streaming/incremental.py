"""Incremental forms of the daily activity jobs over a stream of daily files.

Activity files land in a folder (one subfolder per filing day,
``event_date=YYYY-MM-DD``). A Structured Streaming file source picks up only
files it has not seen, and its checkpoint records which files each
micro-batch read, so after a stop the next run continues with new files.

Every micro-batch is written under its own ``batch_id`` partition with dynamic
partition overwrite. A batch replayed after a failure reads the same files
(the source's offset log fixes them) and rewrites the same partitions, so no
row is lost or counted twice. Aggregating jobs store per-batch partial
aggregates, which are additive: a day's totals are the sums over its batches,
however the rows were split into batches and in whatever order they came.
No streaming state store is needed and nothing is dropped for lateness.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meridian.functions.address import with_address_fields
from meridian.operators.telemetry import top_recent_ips
from meridian.schemas import flat_schema
from meridian.sinks.writers import WRITTEN_ON, tag_privacy, write_partitions
from meridian.streaming.snapshots import DAY, Snapshot, by_day, latest_snapshot, publish_snapshot, read_snapshot

ACTIVITY_SCHEMA = flat_schema(
    "device_id string, client_ip_address string, event_time timestamp_ntz, event_date date"
)
BATCH = "batch_id"


def activity_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder of daily activity files as a stream."""
    reader = spark.readStream.schema(ACTIVITY_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def run_stream(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, name: str) -> StreamingQuery:
    """Hands every micro-batch of new files to ``handler``, then stops."""
    return (
        stream.writeStream.queryName(name)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
        .trigger(availableNow=True)
        .start()
    )


# --- the daily extract ------------------------------------------------------


def extract_batch_writer(output_root: str) -> Callable[[DataFrame, int], None]:
    """Writes a micro-batch's rows under (out_date, batch_id), clustered and tagged."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            F.col("event_date").alias("out_date"),
            "device_id",
            "client_ip_address",
            F.col("event_time").alias("client_time"),
            F.lit(batch_id).cast("long").alias(BATCH),
        )
        write_partitions(tag_privacy(rows), output_root, ["out_date", BATCH], ["device_id"])

    return write


def start_activity_extract(stream: DataFrame, output_root: str, checkpoint: str) -> StreamingQuery:
    """Processes all new activity files into the dated extract output, then stops."""
    return run_stream(stream, extract_batch_writer(output_root), checkpoint, "activity_extract")


def read_activity_extract(spark: SparkSession, output_root: str) -> DataFrame:
    """The extract written so far: every row with its filing day as ``out_date``."""
    df = spark.read.parquet(output_root)
    return df.select("out_date", "device_id", "client_ip_address", "client_time")


# --- per-device, per-address usage ------------------------------------------


def usage_batch_writer(output_root: str, by_day: bool) -> Callable[[DataFrame, int], None]:
    """Stores a micro-batch's partial (count, latest time) per key under its batch id."""
    keys = ["event_date", "device_id", "client_ip_address"] if by_day else ["device_id", "client_ip_address"]

    def write(batch: DataFrame, batch_id: int) -> None:
        partial = batch.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("cnt"), F.max("event_time").alias("client_time")
        )
        partial = partial.withColumn(BATCH, F.lit(batch_id).cast("long"))
        parts = ["event_date", BATCH] if by_day else [BATCH]
        write_partitions(partial, output_root, parts)
        # The partials' folders move into place one by one; the marker says that all of them have.
        batch.sparkSession.range(1).select(F.lit(batch_id).cast("long").alias("done")).write.mode("overwrite").parquet(
            f"{_markers(output_root)}/batch={batch_id}"
        )

    return write


def _markers(partials_root: str) -> str:
    return f"{partials_root.rstrip('/')}_complete"


def start_ip_usage(stream: DataFrame, partials_root: str, checkpoint: str) -> StreamingQuery:
    """Keeps per-device, per-address usage up to date from new activity files."""
    return run_stream(stream, usage_batch_writer(partials_root, by_day=False), checkpoint, "ip_usage")


def combine_partials(partials: DataFrame, keys: list[str]) -> DataFrame:
    """Totals per key over all batches: counts add up, the latest time is the maximum."""
    totals = partials.groupBy(*keys).agg(
        F.sum("cnt").cast("long").alias("cnt"), F.max("client_time").alias("client_time")
    )
    return with_address_fields(totals).select(*keys, "ip_anchor", "ip4", "cnt", "client_time")


USAGE_KEYS = ["device_id", "client_ip_address"]
DAY_KEYS = ["event_date", "device_id", "client_ip_address"]


def current_partials(
    spark: SparkSession, partials_root: str, snapshots_root: str | None = None, days: list | None = None
) -> DataFrame:
    """The newest snapshot plus every batch written after it, optionally for some days only."""
    snapshot = latest_snapshot(spark, snapshots_root)
    newer = spark.read.parquet(partials_root).where(F.col(BATCH) > snapshot.through).drop(BATCH)
    names = None if days is None else [str(day or "") for day in days]
    if names is not None:
        newer = newer.where(by_day(names))
    stored = read_snapshot(spark, snapshot, names)
    return newer if stored is None else stored.unionByName(newer)


def _last_complete_batch(spark: SparkSession, partials_root: str) -> int | None:
    try:
        return spark.read.schema("done long").parquet(_markers(partials_root)).agg(F.max("done")).first()[0]
    except Exception as exc:  # no batch has finished yet
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return None


def compact_partials(spark: SparkSession, partials_root: str, snapshots_root: str, keys: list[str]) -> int | None:
    """Folds every finished batch into a new snapshot and returns the last batch in it.

    Readers then combine one snapshot with only the batches written after it, so
    reading stays proportional to the data, not to the number of micro-batches.
    Only days with new batches are written. Batches are written in increasing
    order, so one still in flight has a larger number and stays outside. A batch
    counts once its completion marker exists: one that a crash cut short is
    written again under its old number. Older folders stay for the retention policy.
    """
    last, current = _last_complete_batch(spark, partials_root), latest_snapshot(spark, snapshots_root)
    if last is None or current.through >= last:
        return None if last is None else current.through
    newer = spark.read.parquet(partials_root).where((F.col(BATCH) > current.through) & (F.col(BATCH) <= last))
    daily = DAY in keys
    days = [str(r[0] or "") for r in newer.select(DAY).distinct().collect()] if daily else [""]
    stored = read_snapshot(spark, current, days)
    rows = newer.drop(BATCH) if stored is None else stored.unionByName(newer.drop(BATCH))
    merged = rows.repartitionByRange(*keys).groupBy(*keys).agg(F.sum("cnt").cast("long").alias("cnt"), F.max("client_time").alias("client_time"))
    folder = f"{snapshots_root.rstrip('/')}/data/{uuid.uuid4().hex}"
    merged.write.option("compression", "zstd").partitionBy(*([DAY] if daily else [])).parquet(folder)
    publish_snapshot(spark, snapshots_root, Snapshot(int(last), current.folders | dict.fromkeys(days, folder)))
    return int(last)


def read_ip_usage(spark: SparkSession, partials_root: str, snapshots_root: str | None = None) -> DataFrame:
    """Current usage per device and address."""
    return combine_partials(current_partials(spark, partials_root, snapshots_root), USAGE_KEYS)


def compact_ip_usage(spark: SparkSession, partials_root: str, snapshots_root: str) -> int | None:
    return compact_partials(spark, partials_root, snapshots_root, USAGE_KEYS)


def compact_daily_usage(spark: SparkSession, partials_root: str, snapshots_root: str) -> int | None:
    """Compaction of the per-day partials behind each day's ten most recent addresses."""
    return compact_partials(spark, partials_root, snapshots_root, DAY_KEYS)


# --- each day's ten most recent addresses -----------------------------------


def recent_ips_batch_writer(
    partials_root: str, output_root: str, k: int, snapshots_root: str | None = None
) -> Callable[[DataFrame, int], None]:
    """Stores the batch's partials, then rewrites the top-k output of every day it touched.

    Only the days present in the batch are recomputed, from the newest
    snapshot and the later partials of those days; the output partition of
    each such run date is replaced.
    """
    store = usage_batch_writer(partials_root, by_day=True)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            store(batch, batch_id)
            days = [r[0] for r in batch.select("event_date").distinct().collect()]
        finally:
            batch.unpersist()
        if not days:
            return
        # Laid out by day and device once: that serves the totals, the ranking and the sorted files.
        partials = current_partials(batch.sparkSession, partials_root, snapshots_root, days).repartitionByRange(DAY, "device_id")
        recent = top_recent_ips(combine_partials(partials, DAY_KEYS), k, keys=(DAY, "device_id"))
        recent = recent.select(F.date_add(DAY, 1).alias("run_date"), *[c for c in recent.columns if c != DAY], F.current_date().alias(WRITTEN_ON))
        # Rows only ever come in, so no day loses its last one and each day's output is simply replaced.
        write_partitions(tag_privacy(recent).sortWithinPartitions("run_date", "device_id"), output_root, ["run_date"])

    return write


def start_incremental_device_ips(
    stream: DataFrame,
    partials_root: str,
    output_root: str,
    checkpoint: str,
    k: int = 10,
    snapshots_root: str | None = None,
) -> StreamingQuery:
    """Keeps each filing day's k most recent addresses per device up to date."""
    writer = recent_ips_batch_writer(partials_root, output_root, k, snapshots_root)
    return run_stream(stream, writer, checkpoint, "incremental_device_ips")


def read_incremental_device_ips(spark: SparkSession, output_root: str) -> DataFrame:
    df = spark.read.parquet(output_root)
    return df.select(
        "run_date", "device_id", "client_ip_address", "ip_anchor", "ip4", "cnt", "client_time", "rn"
    )


def run_to_completion(query: StreamingQuery) -> None:
    """Waits for an available-now run to finish; raises if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query {query.name} failed: {query.exception()}")
