"""Dated and sparse datasets: date-range selection, schema conformance and unions.

A dated dataset is a set of files, one per day or month-end, with the date as
a column (or a partition directory). Selecting a range is a filter on that
column, so the scan prunes partitions and pushes the filter into Parquet;
dates without a file simply contribute no rows.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from meridian.schemas import flat_schema

from meridian.functions.dates import DateLike, as_date
from meridian.sources.catalogue import file_schemas, files_by_schema

# The fixed column list of the monthly device snapshots, in output order.
SNAPSHOT_SCHEMA = flat_schema(
    "device_id string, tp_id bigint, segment_group string, segment_name string, "
    "sub_segment_name string, industry string, a14_region string, is_mad boolean, "
    "has_valid_subscription boolean, used_office boolean, is_virtual_device boolean, "
    "is_domain_joined boolean, is_cloud_domain_joined boolean, is_sccm boolean"
)


def in_date_range(df: DataFrame, date_col: str, first: DateLike | None, last: DateLike | None) -> DataFrame:
    """Rows whose date lies in [first, last]; a missing bound leaves that side open."""
    cond: Column | None = None
    if first is not None:
        cond = F.col(date_col) >= as_date(first)
    if last is not None:
        upper = F.col(date_col) <= as_date(last)
        cond = upper if cond is None else cond & upper
    return df if cond is None else df.where(cond)


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Exactly the schema's columns, in its order and types; absent columns read as null.

    A value that doesn't read as the target type becomes null. Extra columns are dropped.
    """
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_mixed_files(spark: SparkSession, path: str, schema: StructType, partitions: Sequence[str] = (), files: DataFrame | None = None) -> DataFrame:
    """Parquet files whose columns and stored types differ, as one table of the given schema.

    Spark merges the files' schemas in one parallel pass, so no file hides
    another one's columns. Where stored types contradict each other, files are
    grouped by their own schema, which executors read, and each group is conformed
    before the union. ``files`` may hold what ``file_schemas`` returns, so that no file
    is opened for its schema. ``partitions`` names columns of the schema that only directory names hold.
    """
    if files is None:
        try:
            return conform(spark.read.option("mergeSchema", True).parquet(path), schema)
        except Exception as exc:  # contradicting types arrive as an error of the JVM
            if "CANNOT_MERGE" not in str(exc):
                raise
    reader = spark.read.option("basePath", path) if partitions else spark.read
    groups = files_by_schema(file_schemas(spark, path) if files is None else files)
    return union_conformed((reader.parquet(*group) for group in groups), schema)


def union_conformed(frames: Iterable[DataFrame], schema: StructType) -> DataFrame:
    """Concatenates frames of differing schema generations, keeping duplicates."""
    result: DataFrame | None = None
    for frame in frames:
        frame = conform(frame, schema)
        result = frame if result is None else result.unionByName(frame)
    if result is None:
        raise ValueError("no frames to union")
    return result


def sparse_snapshots(
    snapshots: DataFrame,
    first: DateLike | None,
    last: DateLike | None,
    date_col: str = "snapshot_date",
    schema: StructType = SNAPSHOT_SCHEMA,
) -> DataFrame:
    """Every snapshot row dated in the range, conformed, with its file's date first."""
    selected = in_date_range(snapshots, date_col, first, last)
    conformed_schema = StructType([selected.schema[date_col], *schema.fields])
    return conform(selected, conformed_schema)


def read_dated_files(
    spark: SparkSession,
    paths: str | Sequence[str],
    date_pattern: str,
    date_format: str = "yyyy-MM-dd",
    date_col: str = "date",
) -> DataFrame:
    """Files whose date is written in their name, with that date as a column.

    ``paths`` may hold glob patterns; ``date_pattern`` is a regular expression
    whose first group captures the date text in the file path. Days without
    a file simply contribute no rows.
    """
    df = spark.read.parquet(*([paths] if isinstance(paths, str) else paths))
    date_text = F.regexp_extract(F.col("_metadata.file_path"), date_pattern, 1)
    return df.withColumn(date_col, F.to_date(date_text, date_format))


def read_schema_file(spark: SparkSession, paths: Sequence[str]) -> StructType:
    """A JSON schema (``StructType.json()`` form) from the first of ``paths`` that exists."""
    missing = []
    for path in paths:
        try:
            text = "\n".join(r.value for r in spark.read.text(path, wholetext=True).collect())
        except Exception as exc:  # a missing location is expected; try the fallback
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                missing.append(path)
                continue
            raise
        return StructType.fromJson(json.loads(text))
    raise FileNotFoundError(f"no schema file in {missing}")


def dated_view(
    spark: SparkSession,
    root: str,
    version: str,
    run_mode: str,
    first: DateLike | None,
    last: DateLike | None,
    schema_paths: Sequence[str],
    date_col: str = "date",
) -> DataFrame:
    """A versioned, sparse daily view adjusted to an external schema.

    Reads ``<root>/<version>/<run_mode>`` as a date-partitioned dataset (one
    directory per day present, ``date=YYYY-MM-DD``), selects the range with a
    partition filter, merges the Parquet schemas of all days and conforms the
    rows to the schema read from the first existing location in
    ``schema_paths`` (a primary location and its fallbacks).
    """
    schema = read_schema_file(spark, schema_paths)
    conformed_schema = StructType([StructField(date_col, DateType()), *schema.fields])
    base = f"{root.rstrip('/')}/{version}/{run_mode}"
    try:
        df = read_mixed_files(spark, base, conformed_schema, partitions=[date_col])
    except Exception as exc:  # no day of this version and run mode has arrived yet
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], conformed_schema)
        raise
    return in_date_range(df, date_col, first, last)
