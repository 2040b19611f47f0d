"""A stored catalogue of the columns and types in a folder of Parquet files.

Executors read the files' footers, and only those of files that are new or have
changed since the last time. Readers then group the files by their few distinct
schemas instead of opening each one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

FILE = ["path", "length", "modified"]
ENTRIES = "path string, length long, modified timestamp, dates array<date>, columns array<struct<name:string,type:string>>"


def _footers(date_column: str | None):
    """Reads the schema of each listed file and the dates that it holds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dates, columns = [], []
            for path in batch.column("path").to_pylist():
                scheme, _, rest = path.partition(":")
                store, name = pa.fs.FileSystem.from_uri(f"{scheme}://{rest}" if not rest.startswith("//") else path)
                with store.open_input_file(name) as file:
                    stored = pq.ParquetFile(file)
                    columns.append([{"name": f.name, "type": from_arrow_type(f.type).simpleString()} for f in stored.schema_arrow])
                    held = stored.read([date_column]).column(0).unique().to_pylist() if date_column in stored.schema_arrow.names else []
                    dates.append([date for date in held if date is not None])
            kind = pa.list_(pa.struct([("name", pa.string()), ("type", pa.string())]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(dates, pa.list_(pa.date32())), pa.array(columns, kind)], names=[*FILE, "dates", "columns"])

    return run


def file_schemas(spark: SparkSession, folder: str, catalogue: str | None = None, date_column: str | None = None) -> DataFrame:
    """Every Parquet file below ``folder`` with its ``columns`` and the values of its date column.

    With a ``catalogue`` folder, what earlier calls found is stored there and not
    read again, unless a file's size or time has changed.
    """
    listing = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", True).load(folder)
    listing = listing.select("path", "length", F.col("modificationTime").alias("modified"))  # names, not contents
    if catalogue is None:
        return listing.repartition("path").mapInArrow(_footers(date_column), ENTRIES)
    spark.createDataFrame([], ENTRIES).write.mode("append").parquet(catalogue)
    known = spark.read.schema(ENTRIES).parquet(catalogue)
    listing.join(known, FILE, "left_anti").repartition("path").mapInArrow(_footers(date_column), ENTRIES).write.mode("append").parquet(catalogue)
    return spark.read.schema(ENTRIES).parquet(catalogue).join(listing, FILE, "left_semi").dropDuplicates(FILE)


def column_history(files: DataFrame, leave_out: Sequence[str] = ()) -> DataFrame:
    """Per column and stored type: on how many dates files hold it, and the first and last of these."""
    held = files.select(F.explode("dates").alias("date"), "columns").select("date", F.explode("columns").alias("c")).where(~F.col("c.name").isin(list(leave_out)))
    held = held.select(F.col("c.name").alias("column_name"), F.col("c.type").alias("stored_type"), "date").distinct()
    return held.groupBy("column_name", "stored_type").agg(F.count("*").alias("dates"), F.min("date").alias("first_date"), F.max("date").alias("last_date"))


def files_by_schema(files: DataFrame) -> list[list[str]]:
    """The names of the files, grouped by equal schemas."""
    return [row.files for row in files.groupBy("columns").agg(F.collect_list("path").alias("files")).collect()]
