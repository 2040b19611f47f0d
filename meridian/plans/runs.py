"""Scheduled runs that write their outputs: the recurring job, backfills and resumption.

Outputs live under ``<root>/<version>/<run mode>/<dataset>/date=YYYY-MM-DD``.
Each write replaces only its own dated partitions (dynamic overwrite), so a
retried step or a rerun for the same date leaves exactly one copy of the rows
and other dates untouched. Every output is clustered and sorted by device,
carries its privacy tags in the column metadata and expires after 7 days.
"""

from __future__ import annotations

import contextlib
import datetime as _dt
import time
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from meridian.functions.dates import DateLike, as_date
from meridian.plans import devices, telemetry
from meridian.schemas import flat_schema
from meridian.session import work_folder
from meridian.sinks.writers import (
    dataset_root,
    resolve_run_mode,
    tag_privacy,
    with_retries,
    WRITTEN_ON,
    read_live_outputs,
    stored_dates,
    write_dated,
    write_dates,
    write_output,
    write_partitions,
)
from meridian.sources.dated import in_date_range

EXTRACT_SCHEMA = flat_schema("device_id string, client_ip_address string, client_time timestamp_ntz")
RUN_OUTPUT_SCHEMA = flat_schema(
    "run_date date, device_id string, client_ip_address string, ip_anchor bigint, ip4 smallint, "
    "cnt bigint, client_time timestamp_ntz, rn bigint"
)
ACTIVITY_OUTPUT = "activity_extract"
CONSOLIDATED_OUTPUT = "recent_device_ips"
MONTHLY_OUTPUT = "monthly_devices"
# A run may take this long before its lock counts as abandoned.
LOCK_MINUTES = 24_000


class RunInProgress(RuntimeError):
    """Another run holds the lock."""


@contextlib.contextmanager
def exclusive_run(spark: SparkSession, lock_path: str, abandoned_minutes: float = LOCK_MINUTES) -> Iterator[None]:
    """Holds a lock file for the duration of a run; a second run fails fast.

    The file is created with the Hadoop file system's atomic create-if-absent,
    which works on the shared storage the cluster uses, and removed on exit.
    Its time tells when the run began. A lock older than ``abandoned_minutes``
    belongs to a run that died: one later run claims it by creating a second
    file named after that time, renews the lock, and hands it on when it ends.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(lock_path)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(path.getParent())
    if fs.createNewFile(path):
        try:
            yield
        finally:
            fs.delete(path, False)
        return
    began = fs.getFileStatus(path).getModificationTime()
    claim = jvm.org.apache.hadoop.fs.Path(f"{lock_path}.{began}")
    now = int(time.time() * 1000)
    if now - began < abandoned_minutes * 60_000 or not fs.createNewFile(claim):
        raise RunInProgress(f"a run holds {lock_path}")
    fs.setTimes(path, now, -1)
    try:
        yield
    finally:
        fs.setTimes(path, began, -1)  # free again
        fs.delete(claim, False)


def _to_date(value: DateLike, spark: SparkSession) -> _dt.date:
    """A concrete run date; a Column default is evaluated once, here."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    if isinstance(value, str):
        return _dt.date.fromisoformat(value)
    return spark.range(1).select(as_date(value).alias("d")).first()["d"]


@dataclass(frozen=True)
class RunPaths:
    """Where one version and run mode of the recurring job keeps its outputs."""

    extract: str
    consolidated: str
    monthly: str
    lock: str

    @classmethod
    def resolve(cls, output_root: str, version: str = "V1", run_mode: str | None = "ppe") -> RunPaths:
        """Resolves the run mode once, so every output of a run shares one namespace."""
        mode_name = resolve_run_mode(run_mode)
        return cls(
            extract=dataset_root(output_root, ACTIVITY_OUTPUT, version, mode_name),
            consolidated=dataset_root(output_root, CONSOLIDATED_OUTPUT, version, mode_name),
            monthly=dataset_root(output_root, MONTHLY_OUTPUT, version, mode_name),
            lock=f"{output_root.rstrip('/')}/{version}/{mode_name}/_run.lock",
        )


def run_activity_extract(spark: SparkSession, folder: str, paths: RunPaths, run_day: _dt.date, mode: str = "daily") -> None:
    """Writes the activity extract of a run (daily or backfill range) as the output dated D-1."""
    extract = tag_privacy(telemetry.extract_for_run(telemetry.load_activity(spark, folder), run_day, mode))
    with_retries(lambda: write_dated(extract, paths.extract, run_day - _dt.timedelta(days=1)))


def run_monthly_extract(spark: SparkSession, folder: str, paths: RunPaths, end_day: _dt.date, months: int = 6) -> None:
    """Writes the monthly device extract for an end date, named by its window's first and last month."""
    monthly = tag_privacy(devices.monthly_extract(devices.load_snapshots(spark, folder), end_day, months))
    window = monthly_window_name(end_day, months)
    with_retries(lambda: write_output(monthly, paths.monthly, "window", window, hash_clustered=True))


def run_consolidation(spark: SparkSession, paths: RunPaths, run_day: _dt.date, k: int = 10) -> DataFrame:
    """Reads the written extract dated D-1 and writes each device's k most recent addresses dated D."""
    written = _read_dated(spark, paths.extract, EXTRACT_SCHEMA, run_day - _dt.timedelta(days=1))
    recent = tag_privacy(telemetry.recent_ips_from_extract(written, k))
    with_retries(lambda: write_dated(recent, paths.consolidated, run_day))
    return _read_dated(spark, paths.consolidated, recent.schema, run_day)


def scheduled_run(
    spark: SparkSession,
    folder: str,
    output_root: str,
    run_date: DateLike | None = None,
    mode: str = "daily",
    run_mode: str = "ppe",
    version: str = "V1",
    k: int = 10,
    months: int = 6,
) -> DataFrame:
    """The recurring job for one run date: extract, hand off through storage, consolidate.

    1. writes the activity extract dated D-1 (daily or backfill range);
    2. writes the monthly device extract for end date D, named by its window's
       first and last month;
    3. reads the written extract back and writes each device's k most recent
       addresses dated D.
    Run mode and version are resolved once and used for every path. Each step
    is retried up to three times; only one run executes at a time. Without any
    activity, the outputs are empty; the run date is then today unless given.
    """
    activity = telemetry.load_activity(spark, folder)
    run_day = _to_date(run_date if run_date is not None else telemetry.default_run_date(activity), spark)
    run_day = run_day or _to_date(F.current_date(), spark)
    paths = RunPaths.resolve(output_root, version, run_mode)
    with exclusive_run(spark, paths.lock):
        run_activity_extract(spark, folder, paths, run_day, mode)
        run_monthly_extract(spark, folder, paths, run_day, months)
        return run_consolidation(spark, paths, run_day, k)


def _read_dated(spark: SparkSession, root: str, schema: StructType, day: _dt.date) -> DataFrame:
    """One dated output; an empty range reads as an empty table of the given schema."""
    full = StructType([*schema.fields, StructField("date", DateType())])
    return spark.read.schema(full).parquet(root).where(F.col("date") == F.lit(day)).select(*schema.fieldNames())


def monthly_window_name(end_date: _dt.date, months: int) -> str:
    """'yyyy-MM_yyyy-MM': the first and last month of the monthly extract's window."""
    def shift(d: _dt.date, n: int) -> str:
        total = d.year * 12 + d.month - 1 + n
        return f"{total // 12:04d}-{total % 12 + 1:02d}"

    return f"{shift(end_date, -months)}_{shift(end_date, -1)}"


def written_daily_extract(spark: SparkSession, folder: str, mode: str = "daily") -> DataFrame:
    """Writes the activity extract of the run after the latest filed day and returns the written rows."""
    paths = RunPaths.resolve(work_folder(spark, "extract"))
    day = _to_date(telemetry.default_run_date(telemetry.load_activity(spark, folder)), spark)
    if day is None:
        return spark.createDataFrame([], EXTRACT_SCHEMA)
    run_activity_extract(spark, folder, paths, day, mode)
    return _read_dated(spark, paths.extract, EXTRACT_SCHEMA, day - _dt.timedelta(days=1))


def written_backfill_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the extract of the last 31 filed days and returns the written rows."""
    return written_daily_extract(spark, folder, "backfill")


def written_recent_device_ips(spark: SparkSession, folder: str) -> DataFrame:
    """Consolidates the last 31 filed days through a written extract; returns the written output."""
    paths = RunPaths.resolve(work_folder(spark, "recent"))
    day = _to_date(telemetry.default_run_date(telemetry.load_activity(spark, folder)), spark)
    if day is None:
        return spark.createDataFrame([], RUN_OUTPUT_SCHEMA).drop("run_date")
    run_activity_extract(spark, folder, paths, day, "backfill")
    return run_consolidation(spark, paths, day)


def written_monthly_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the monthly extract of the six months before the latest snapshot's next day and returns it."""
    paths = RunPaths.resolve(work_folder(spark, "monthly-extract"))
    snapshots = devices.load_snapshots(spark, folder)
    day = _to_date(devices.default_end_date(snapshots), spark)
    schema = devices.monthly_rows(snapshots).schema
    if day is None:
        return spark.createDataFrame([], schema)
    run_monthly_extract(spark, folder, paths, day)
    return spark.read.schema(schema).parquet(paths.monthly).select(*schema.fieldNames())


def live_activity_outputs(spark: SparkSession, folder: str, as_of: DateLike | None = None, retention_days: int = 7) -> DataFrame:
    """Stores every filed day's extract as written on its run date and returns the outputs still live.

    ``as_of`` defaults to the day after the latest filed day.
    """
    root = work_folder(spark, "live")
    activity = telemetry.load_activity(spark, folder)
    as_of = as_of if as_of is not None else telemetry.default_run_date(activity)
    outputs = activity.select(
        F.col("event_date").alias("out_date"), F.date_add("event_date", 1).alias(WRITTEN_ON), *[F.col(c).alias(a) for c, a in (("device_id", "device_id"), ("client_ip_address", "client_ip_address"), ("event_time", "client_time"))]
    )
    columns = outputs.columns
    if activity.isEmpty():
        return outputs
    write_partitions(tag_privacy(outputs), root, ["out_date", WRITTEN_ON], ["device_id"])
    return read_live_outputs(spark, root, as_of, retention_days).select(*columns)


def scheduled_device_ip_run(spark: SparkSession, folder: str) -> DataFrame:
    """One scheduled daily run for the day after the latest filed day, into a new work folder."""
    return scheduled_run(spark, folder, work_folder(spark, "scheduled"))


def backfill(
    spark: SparkSession,
    folder: str,
    output_root: str,
    run_dates: Sequence[DateLike] | None = None,
    mode: str = "daily",
    k: int = 10,
    chunk: int = 31,
    resume: bool = True,
) -> DataFrame:
    """The consolidation for many run dates, one dated output each, resumable.

    Outputs of different modes or k live side by side under ``output_root``.
    With ``resume``, run dates already committed there are skipped, so a job
    that stopped goes on where it left off; without, they are computed anew. The rest run ``chunk`` dates per
    Spark job; each job commits its dated partitions atomically and replaces
    nothing else. A listed date counts once.
    """
    activity = telemetry.load_activity(spark, folder)
    if run_dates is None:
        wanted = sorted(
            r[0] for r in telemetry.every_daily_run_date(activity).collect()
        )
    else:
        wanted = sorted({_to_date(d, spark) for d in run_dates})
    output_root = f"{output_root.rstrip('/')}/{mode.lower()}-{k}"
    done = stored_dates(spark, output_root, "run_date")
    todo = [d for d in wanted if not resume or d not in done]
    span = 1 if mode.lower() == "daily" else 31
    for start in range(0, len(todo), chunk):
        part = todo[start : start + chunk]
        dates = telemetry.run_dates_frame(spark, part)
        # only the filing days these run dates read: the scan prunes the rest
        days = in_date_range(activity, "event_date", part[0] - _dt.timedelta(days=span), part[-1] - _dt.timedelta(days=1))
        rows = tag_privacy(telemetry.recent_ips_for_run_dates(days, dates, mode, k))
        with_retries(lambda rows=rows, part=part: write_dates(rows, output_root, "run_date", part))
    if not stored_dates(spark, output_root, "run_date").intersection(wanted):
        return spark.createDataFrame([], RUN_OUTPUT_SCHEMA)
    # a partition column is read last, so the columns are put back in order
    result = spark.read.schema(RUN_OUTPUT_SCHEMA).parquet(output_root)
    return result.where(F.col("run_date").isin(wanted)).select(*RUN_OUTPUT_SCHEMA.fieldNames())


def backfill_runs(spark: SparkSession, folder: str) -> DataFrame:
    """A daily run for every filed day, written one output per run date to a new work folder."""
    return backfill(spark, folder, work_folder(spark, "backfill"))


def monthly_backfill(
    spark: SparkSession,
    folder: str,
    output_root: str,
    end_dates: Sequence[DateLike] | None = None,
    months: int = 6,
) -> DataFrame:
    """The monthly extract for many end dates in one job, one output per end date.

    Rerunning an end date replaces only its output; outputs of other end
    dates already under ``output_root`` stay as they are and are not returned.
    """
    days = None if end_dates is None else sorted({_to_date(d, spark) for d in end_dates})
    rows = tag_privacy(devices.monthly_devices_backfill_frame(spark, folder, end_dates, months))
    with_retries(lambda: write_dates(rows, output_root, "end_date", days or (), hash_clustered=True))
    schema = StructType([StructField("end_date", DateType()), *[f for f in rows.schema.fields if f.name != "end_date"]])
    result = spark.read.schema(schema).parquet(output_root)
    if days is not None:
        result = result.where(F.col("end_date").isin(days))
    return result.select(*schema.fieldNames())


def monthly_devices_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly extract for the month after every snapshot month, into a new work folder."""
    return monthly_backfill(spark, folder, work_folder(spark, "monthly"))
