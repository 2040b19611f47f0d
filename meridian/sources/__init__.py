"""Sources: stored tables, CSV, dated and sparse datasets, schema conformance."""

from meridian.sources.dated import (
    SNAPSHOT_SCHEMA,
    conform,
    dated_view,
    in_date_range,
    read_dated_files,
    read_schema_file,
    sparse_snapshots,
    union_conformed,
)
from meridian.sources.tables import read_csv, read_stored, read_table, sql_over_view, table_path

__all__ = [
    "SNAPSHOT_SCHEMA",
    "conform",
    "dated_view",
    "in_date_range",
    "read_csv",
    "read_dated_files",
    "read_schema_file",
    "read_stored",
    "read_table",
    "sparse_snapshots",
    "sql_over_view",
    "table_path",
    "union_conformed",
]
