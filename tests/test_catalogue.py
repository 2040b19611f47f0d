"""The schema catalogue: what files hold, and that known files are not read again."""

from __future__ import annotations

import datetime as dt
import os

from meridian.schemas import flat_schema
from meridian.sources import catalogue
from meridian.sources.dated import read_mixed_files


def test_catalogue_of_changing_files(spark, scratch):
    files, stored = f"{scratch}/files", f"{scratch}/catalogue"

    def add(query):
        spark.sql(query).write.mode("append").parquet(files)

    add("select date'2026-01-31' day, 'n/a' id, 1 flag union all select date'2026-01-31', '7', 0")
    add("select date'2026-02-28' day, 8L id")
    found = catalogue.file_schemas(spark, files, stored, "day")
    first, second = dt.date(2026, 1, 31), dt.date(2026, 2, 28)
    history = {tuple(r) for r in catalogue.column_history(found, ["day"]).collect()}
    assert history == {("id", "string", 1, first, first), ("flag", "int", 1, first, first), ("id", "bigint", 1, second, second)}

    add("select date'2026-03-31' day, 9L id")
    found = catalogue.file_schemas(spark, files, stored, "day")
    schema = flat_schema("day date, id bigint, flag boolean")
    rows = {tuple(r) for r in read_mixed_files(spark, files, schema, files=found).collect()}
    assert rows == {(first, None, True), (first, 7, False), (second, 8, None), (dt.date(2026, 3, 31), 9, None)}
    assert rows == {tuple(r) for r in read_mixed_files(spark, files, schema).collect()}

    # Known files are not opened: the catalogue still answers when their bytes mean nothing.
    entries = {(r.path, tuple(r.columns)) for r in found.collect()}
    for name in os.listdir(files):
        if name.endswith(".parquet"):
            path = os.path.join(files, name)
            status = os.stat(path)
            with open(path, "wb") as file:
                file.write(bytes(status.st_size))
            os.utime(path, ns=(status.st_atime_ns, status.st_mtime_ns))
    assert {(r.path, tuple(r.columns)) for r in catalogue.file_schemas(spark, files, stored, "day").collect()} == entries
