"""Reading tables: stored Parquet tables, CSV files, and SQL over a named view."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """A self-describing Parquet table ``<folder>/<name>.parquet``; columns pruned at the scan."""
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """A table written by an earlier step."""
    return spark.read.parquet(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """A CSV file with a header. Without a schema the types are inferred, which costs an extra pass."""
    reader = spark.read.option("header", True)
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    return reader.schema(schema).csv(path)


def sql_over_view(df: DataFrame, name: str, query: str) -> DataFrame:
    """Runs SQL text against ``df`` exposed under ``name`` as a temporary view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(query)
