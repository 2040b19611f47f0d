"""Writing outputs: dataset paths, clustering, dated partitions, privacy tags and retention.

Every dated write uses dynamic partition overwrite: a rerun or a retried
attempt replaces exactly the dated partitions it produces and leaves all
other dates untouched, which makes each step idempotent.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable, Collection, Sequence
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.functions.dates import DateLike, as_date

DEVICE_DATA_CATEGORY = "DeviceConnectivityAndConfiguration"
# Days after which the telemetry outputs expire; model-training intermediates keep 15.
OUTPUT_RETENTION_DAYS = 7
INTERMEDIATE_RETENTION_DAYS = 15
DEFAULT_VERSION = "V1"
WRITTEN_ON = "written_on"

T = TypeVar("T")


def resolve_run_mode(mode: str | None) -> str:
    """'prod' in any case gives 'Prod'; anything else, 'ppe' included, gives 'PPE'."""
    return "Prod" if (mode or "").strip().lower() == "prod" else "PPE"


def dataset_root(root: str, dataset: str, version: str | None = None, run_mode: str | None = None) -> str:
    """``<root>/<version>/<run mode>/<dataset>``: one namespace per version and run mode."""
    return f"{root.rstrip('/')}/{version or DEFAULT_VERSION}/{resolve_run_mode(run_mode)}/{dataset}"


def tag_privacy(
    df: DataFrame,
    category: str = DEVICE_DATA_CATEGORY,
    subject_col: str = "device_id",
    retention_days: int | None = OUTPUT_RETENTION_DAYS,
) -> DataFrame:
    """Labels every column with the data category and marks the subject column.

    The labels live in column metadata, which Parquet keeps, so any reader of
    the written table sees them. Rows are unchanged.
    """
    if subject_col not in df.columns:
        raise ValueError(f"subject column {subject_col!r} is not in {df.columns}")
    tagged = df
    for name in df.columns:
        meta = {"privacy_data_category": category, "privacy_subject_column": subject_col}
        if name == subject_col:
            meta["privacy_subject"] = "device"
        if retention_days is not None:
            meta["retention_days"] = retention_days
        tagged = tagged.withMetadata(name, meta)
    return tagged


def cluster_by_range(df: DataFrame, keys: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Range-partitioned and sorted by the keys: each file holds a contiguous key range.

    The range also covers a hash of the whole row, so a key holding a large
    share of the rows (one busy device) is cut across several neighbouring
    files instead of being written by a single task; files stay sorted and
    contiguous by the keys. Without an explicit count, adaptive execution may
    merge small neighbouring ranges, so a small output does not become
    thousands of tiny files.
    """
    spread = [*keys, F.xxhash64(*[F.col(c) for c in df.columns])]
    laid = df.repartitionByRange(partitions, *spread) if partitions else df.repartitionByRange(*spread)
    return laid.sortWithinPartitions(*keys)


def cluster_by_hash(df: DataFrame, keys: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Hash-partitioned and sorted by the keys: all rows of a key land in one file."""
    laid = df.repartition(partitions, *keys) if partitions else df.repartition(*keys)
    return laid.sortWithinPartitions(*keys)


def write_clustered(df: DataFrame, path: str, keys: Sequence[str], mode: str = "overwrite") -> None:
    cluster_by_range(df, keys).write.mode(mode).parquet(path)


def write_hash_clustered(df: DataFrame, path: str, keys: Sequence[str], mode: str = "overwrite") -> None:
    cluster_by_hash(df, keys).write.mode(mode).parquet(path)


def write_bucketed_table(
    df: DataFrame, table: str, keys: Sequence[str], buckets: int, path: str | None = None
) -> None:
    """Saves ``df`` as a catalog table bucketed and sorted by the keys.

    Readers that join or group two such tables on the same keys with the same
    bucket count skip the shuffle entirely: each bucket file pairs with the
    matching bucket of the other table. ``path`` makes it an external table.
    """
    writer = df.write.mode("overwrite").bucketBy(buckets, *keys).sortBy(*keys)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(table)


def write_table(df: DataFrame, path: str) -> None:
    """Hands a table to the next step."""
    df.write.mode("overwrite").parquet(path)


def write_intermediate(df: DataFrame, path: str, written_on: DateLike | None = None) -> None:
    """Hands a table to the next step and stores the day of writing (default: today) with its rows, for ``read_live_outputs``."""
    write_table(df.withColumn(WRITTEN_ON, F.current_date() if written_on is None else as_date(written_on)), path)


def write_partitions(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    cluster_keys: Sequence[str] = (),
    hash_clustered: bool = False,
    files: int = 16,
) -> None:
    """Replaces only the partitions present in ``df``; files clustered and sorted by the keys.

    The sort puts the partition columns first, so the writer never has to
    reopen a partition and each file stays sorted by the keys. With
    ``hash_clustered``, all rows of a key lie in one of at most ``files`` files
    of their partition, however many tasks write.
    """
    keys = [*partition_cols, *cluster_keys]
    if cluster_keys and hash_clustered:
        share = F.pmod(F.xxhash64(*cluster_keys), F.lit(files))
        laid = df.repartition(*partition_cols, share).sortWithinPartitions(*keys)
    elif cluster_keys:
        laid = cluster_by_range(df, keys)
    else:
        laid = df
    (
        laid.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "zstd")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def stored_dates(spark: SparkSession, root: str, date_col: str) -> set[dt.date]:
    """Dates that have rows under ``root``; none if nothing is there yet."""
    try:
        stored = spark.read.parquet(root)
    except Exception as exc:  # nothing written yet is the normal first-run case
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return set()
        raise
    return {r[0] for r in stored.select(date_col).distinct().collect()}


def write_dates(
    df: DataFrame,
    root: str,
    date_col: str,
    dates: Collection[dt.date],
    cluster_keys: Sequence[str] = ("device_id",),
    hash_clustered: bool = False,
    written_on: DateLike | None = None,
) -> None:
    """Replaces the outputs ``<root>/<date_col>=<date>`` of all ``dates``.

    A date that has no rows any more loses its old ones, too; other dates stay as
    they are. The day of writing (default: today) is stored with the rows, for
    ``read_live_outputs``.
    """
    day = F.current_date() if written_on is None else as_date(written_on)
    rows = df.withColumn(WRITTEN_ON, day)
    emptied = stored_dates(df.sparkSession, root, date_col).intersection(dates)
    if emptied:  # only a rerun has to look for them
        emptied -= {r[0] for r in df.select(date_col).distinct().collect()}
    write_partitions(rows, root, [date_col], cluster_keys, hash_clustered)
    empty = df.sparkSession.createDataFrame([], rows.drop(date_col).schema)
    for date in emptied:
        empty.write.mode("overwrite").parquet(f"{root.rstrip('/')}/{date_col}={date}")


def write_output(
    df: DataFrame,
    root: str,
    name: str,
    value: str,
    cluster_keys: Sequence[str] = ("device_id",),
    hash_clustered: bool = False,
    written_on: DateLike | None = None,
) -> None:
    """Replaces the whole output ``<root>/<name>=<value>``, also when ``df`` has no rows.

    The day of writing (default: today) is stored as a directory of its own, so
    readers can tell how old an output is; writing it again renews it.
    """
    laid = cluster_by_hash(df, cluster_keys) if hash_clustered else cluster_by_range(df, cluster_keys)
    day = F.current_date() if written_on is None else as_date(written_on)
    writer = laid.withColumn(WRITTEN_ON, day).write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(WRITTEN_ON).parquet(f"{root.rstrip('/')}/{name}={value}")


def write_dated(
    df: DataFrame,
    root: str,
    date: DateLike,
    date_col: str = "date",
    cluster_keys: Sequence[str] = ("device_id",),
    hash_clustered: bool = False,
    written_on: DateLike | None = None,
) -> None:
    """Writes ``df`` as the output dated ``date`` under ``root``, replacing only that date."""
    day = df.sparkSession.range(1).select(as_date(date).cast("string")).first()[0]
    write_output(df, root, date_col, day, cluster_keys, hash_clustered, written_on)


def read_live_outputs(spark, root: str, as_of: DateLike, retention_days: int = OUTPUT_RETENTION_DAYS) -> DataFrame:
    """The outputs that have not expired as of ``as_of``, counted from the day each was last written.

    The test is a filter on a partition column, so expired outputs are never read.
    """
    return spark.read.parquet(root).where(F.date_add(F.col(WRITTEN_ON), retention_days) >= as_date(as_of))


def retention_report(
    df: DataFrame, date_col: str, as_of: DateLike, retention_days: int = OUTPUT_RETENTION_DAYS
) -> DataFrame:
    """Per date present: its row count and whether it has expired as of ``as_of``."""
    return (
        df.groupBy(date_col)
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            F.col(date_col),
            F.col("rows"),
            (F.date_add(F.col(date_col), retention_days) < as_date(as_of)).alias("expired"),
        )
    )


def with_retries(step: Callable[[], T], retries: int = 3, wait_seconds: float = 1.0) -> T:
    """Runs an idempotent step, retrying it up to ``retries`` times."""
    last_error: Exception | None = None
    for attempt in range(retries + 1):
        try:
            return step()
        except Exception as exc:  # any failure of an idempotent step is worth a retry
            last_error = exc
            if attempt < retries:
                time.sleep(wait_seconds * (attempt + 1))
    assert last_error is not None
    raise last_error
