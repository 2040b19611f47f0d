"""Sources: CSV, SQL over a view, dated file names, sparse snapshots, schema generations."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from meridian.operators.census import flags_to_int, join_exact_private
from meridian.plans import census, devices, regression
from meridian.schemas import flat_schema
from meridian.sources import dated, tables


def test_csv_with_inferred_types(spark, sf001, scratch):
    people = spark.read.parquet(os.path.join(sf001, "people.parquet"))
    people.write.option("header", True).csv(f"{scratch}/people_csv")
    back = tables.read_csv(spark, f"{scratch}/people_csv")
    assert back.count() == people.count()
    assert dict(back.dtypes)["person_id"] in ("int", "bigint")
    typed = tables.read_csv(spark, f"{scratch}/people_csv", people.schema)
    assert typed.schema == people.schema


def test_sql_over_view(spark, sf001):
    people = spark.read.parquet(os.path.join(sf001, "people.parquet"))
    got = tables.sql_over_view(people, "census", "SELECT sex, COUNT(person_id) AS n FROM census GROUP BY sex")
    want = {r[0]: r[1] for r in people.groupBy("sex").agg(F.count("person_id")).collect()}
    assert {r[0]: r[1] for r in got.collect()} == want


def test_dates_from_file_names(spark, scratch):
    for day in ("2026-01-03", "2026-01-05"):
        spark.createDataFrame([(day,)], "v string").write.parquet(f"{scratch}/feed/Activity_{day}.parquet")
    df = dated.read_dated_files(spark, f"{scratch}/feed/Activity_*.parquet", r"Activity_(\d{4}-\d{2}-\d{2})")
    assert sorted((r["v"], r["date"]) for r in df.collect()) == [
        ("2026-01-03", dt.date(2026, 1, 3)),
        ("2026-01-05", dt.date(2026, 1, 5)),
    ]


def test_schema_generations_union(spark):
    old = spark.createDataFrame([("d1", True)], "device_id string, is_mad boolean")
    new = spark.createDataFrame([("d2", 5, "x")], "device_id string, tp_id int, extra string")
    schema = flat_schema("device_id string, tp_id bigint, is_mad boolean")
    rows = sorted(map(tuple, dated.union_conformed([old, new], schema).collect()), key=str)
    assert rows == [("d1", None, True), ("d2", 5, None)]


def test_sparse_range_skips_missing_months(spark, sf001):
    rows = devices.snapshot_range_rows(spark, sf001, "2026-01-01", "2026-03-31")
    months = sorted({r[0] for r in rows.select("snapshot_date").distinct().collect()})
    assert months == [dt.date(2026, 1, 31), dt.date(2026, 3, 31)]
    assert devices.snapshot_range_rows(spark, sf001, "2026-02-01", "2026-02-28").count() == 0


def test_flags_to_int(spark):
    df = spark.createDataFrame([(True, False), (None, True)], "a boolean, b boolean")
    assert [tuple(r) for r in flags_to_int(df, ["a", "b"]).collect()] == [(1, 0), (None, 1)]


def test_joining_separate_counts_equals_the_report(spark, sf001):
    secret = "fixed-test-secret"  # made up for the test
    people = spark.read.parquet(os.path.join(sf001, "people.parquet"))
    complete = census.ops.complete_rows(people)
    exact = census.ops.count_by_dimensions(complete, census.DIMS)
    private = census.private_count(complete, census.DIMS, "person_id", secret, census.OPTIONS_OFF)
    joined = join_exact_private(exact, private).select(*census.DIMS, "exact_cnt", "private_cnt")
    report = census.exact_and_private(people, secret)
    assert sorted(map(tuple, joined.collect())) == sorted(map(tuple, report.collect()))


def test_training_table_sources(spark, sf001, scratch):
    rows = spark.read.parquet(os.path.join(sf001, "training_rows.parquet"))
    rows.drop("target").write.parquet(f"{scratch}/features")
    with_labels = regression.load_training_table(spark, f"{scratch}/features", labels=rows)
    assert with_labels.count() == rows.count() and "target" in with_labels.columns
    rows.write.option("header", True).csv(f"{scratch}/train.csv")
    from_csv = regression.load_training_table(spark, f"{scratch}/train.csv")
    assert from_csv.count() == rows.count()


def test_dated_view_reads_sparse_days_and_falls_back(spark, sf001, scratch):
    base = f"{scratch}/view/V2/PPE"
    snaps = spark.read.parquet(os.path.join(sf001, "monthly_devices.parquet")).withColumnRenamed("snapshot_date", "date")
    snaps.where("date = '2026-01-31'").drop("is_sccm").write.partitionBy("date").parquet(base)
    snaps.where("date = '2026-03-31'").write.mode("append").partitionBy("date").parquet(base)
    fallback = f"{scratch}/schemas/fallback"
    spark.createDataFrame([(dated.SNAPSHOT_SCHEMA.json(),)], "value string").coalesce(1).write.text(fallback)
    schemas = [f"{scratch}/schemas/primary", fallback]
    view = dated.dated_view(spark, f"{scratch}/view", "V2", "PPE", "2026-01-01", "2026-02-28", schemas)
    assert view.count() == snaps.where("date = '2026-01-31'").count()
    assert view.where("is_sccm IS NOT NULL").count() == 0
    empty = dated.dated_view(spark, f"{scratch}/view", "V9", "PPE", None, None, schemas)
    assert empty.count() == 0 and empty.columns[0] == "date"


def test_files_of_different_schemas_read_as_one_table(spark, scratch):
    # invented snapshots: a column is absent from one file, a number is stored as text in another
    schema = flat_schema("device_id string, tp_id bigint, is_sccm boolean")
    for name, select in (("a", "'x' device_id, 1 tp_id"), ("b", "'y' device_id, 2L tp_id, true is_sccm"), ("c", "'z' device_id, 'n/a' tp_id, 0 is_sccm")):
        spark.sql(f"select {select}").coalesce(1).write.parquet(f"{scratch}/{name}")
    for names, rows in (("ab", [("x", 1, None), ("y", 2, True)]), ("abc", [("x", 1, None), ("y", 2, True), ("z", None, False)])):
        found = dated.read_mixed_files(spark, f"{scratch}/[{names}]", schema)
        assert sorted(map(tuple, found.collect())) == rows
