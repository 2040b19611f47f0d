"""Daily totals by the day activity happened, published after a waiting period.

Devices report late, so a day's rows arrive over several filing days. Each
micro-batch adds its part of the counts per day of activity, filing day and
device. A day is published once a file has arrived that was filed the waiting
period after it or later, and again whenever late rows for it arrive. The totals
are sums over all parts, so neither the order of files nor the size of batches
matters.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meridian.schemas import flat_schema
from meridian.sinks.writers import WRITTEN_ON, stored_dates, write_partitions
from meridian.streaming.incremental import BATCH, run_stream

SETTLED_SCHEMA = flat_schema(
    "activity_date date, rows bigint, devices bigint, first_rows bigint, first_devices bigint, revisions bigint"
)


def settled_totals(parts: DataFrame, waiting_days: int) -> DataFrame:
    """Per day of activity: all rows and devices, those of the first publication, and the filing days with late rows."""
    in_time = F.col("event_date") <= F.date_add("activity_date", waiting_days)
    devices = parts.groupBy("activity_date", "device_id").agg(F.sum("cnt").alias("cnt"), F.sum(F.when(in_time, F.col("cnt"))).alias("first"))
    totals = devices.groupBy("activity_date").agg(
        F.sum("cnt").alias("rows"), F.count("*").alias("devices"), F.coalesce(F.sum("first"), F.lit(0)).alias("first_rows"), F.count("first").alias("first_devices")
    )
    late = parts.where(~in_time).select("activity_date", "event_date").distinct().groupBy("activity_date").agg(F.count("*").alias("revisions"))
    return totals.join(late, "activity_date", "left").fillna(0, ["revisions"])


def settled_batch_writer(parts_root: str, output_root: str, waiting_days: int) -> Callable[[DataFrame, int], None]:
    """Stores a micro-batch's counts, then publishes the days that it completes or revises."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # One folder a batch, sorted so that readers skip the days they don't need; a folder for each day would hold tiny files.
        parts = batch.groupBy(F.to_date("event_time").alias("activity_date"), "event_date", "device_id").agg(F.count("*").alias("cnt"))
        parts.sortWithinPartitions("activity_date").write.mode("overwrite").parquet(f"{parts_root}/counts/{BATCH}={batch_id}")
        stored = spark.read.schema(f"activity_date date, event_date date, device_id string, cnt long, {BATCH} long").parquet(f"{parts_root}/counts")
        # One row for each day of activity in the batch. Written last, so it also says that the counts are complete.
        arrived = stored.where(F.col(BATCH) == batch_id).groupBy("activity_date").agg(F.max("event_date").alias("latest"))
        arrived.coalesce(1).write.mode("overwrite").parquet(f"{parts_root}/arrived/{BATCH}={batch_id}")
        arrived = spark.read.schema(f"activity_date date, latest date, {BATCH} long").parquet(f"{parts_root}/arrived").where(F.col(BATCH) <= batch_id)
        earlier = F.max(F.when(F.col(BATCH) < batch_id, F.col("latest")))
        days = arrived.groupBy("activity_date").agg(F.max(BATCH).alias("last"), earlier.alias("before"), F.max("latest").alias("now")).collect()
        before, now = (max((day[name] for day in days if day[name] is not None), default=None) for name in ("before", "now"))
        if now is None:
            return
        wait = dt.timedelta(days=waiting_days)
        due = [day.activity_date for day in days if day.activity_date is not None and day.activity_date + wait <= now and (day["last"] == batch_id or before is None or day.activity_date + wait > before)]
        if due:
            touched = stored.where(F.col("activity_date").isin(due) & (F.col(BATCH) <= batch_id))
            # Each due day has rows, so its output is simply replaced.
            write_partitions(settled_totals(touched, waiting_days).withColumn(WRITTEN_ON, F.current_date()), output_root, ["activity_date"])

    return write


def start_settled_usage(stream: DataFrame, parts_root: str, output_root: str, checkpoint: str, waiting_days: int = 1) -> StreamingQuery:
    """Processes all new activity files into the settled daily totals, then stops."""
    return run_stream(stream, settled_batch_writer(parts_root, output_root, waiting_days), checkpoint, "settled_usage")


def read_settled_usage(spark: SparkSession, output_root: str) -> DataFrame:
    """The days published so far."""
    if not stored_dates(spark, output_root, "activity_date"):
        return spark.createDataFrame([], SETTLED_SCHEMA)
    return spark.read.schema(SETTLED_SCHEMA).parquet(output_root).select(*SETTLED_SCHEMA.fieldNames())
