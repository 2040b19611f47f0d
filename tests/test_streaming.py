"""Streaming jobs: new files only, restarts, replayed batches, late days."""

from __future__ import annotations

import shutil

from meridian.streaming import incremental, settled
from meridian.streaming import snapshots as snapshot_module

import datetime as dt
import os

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from meridian import streaming
from meridian.functions.address import with_address_fields
from meridian.operators.telemetry import device_ip_usage, extract_activity, top_recent_ips

SCHEMA = "device_id string, client_ip_address string, event_time timestamp_ntz, event_date date"


def _rows(day: int, devices: int, copies: int = 1):
    # made-up activity rows
    out = []
    for d in range(devices):
        for i in range(12):
            t = dt.datetime(2026, 3, day, i, d % 60)
            out += [(f"g:{d}", f"10.{d}.{i}.{day}", t, dt.date(2026, 3, day))] * copies
    out.append((f"g:{devices}", None, None, dt.date(2026, 3, day)))
    return out


def _land(spark, landing, rows):
    spark.createDataFrame(rows, SCHEMA).repartition(1).write.mode("append").partitionBy("event_date").parquet(landing)


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_restart_late_day_and_replay(spark, scratch):
    landing, partials, out, cp = (os.path.join(scratch, p) for p in ("landing", "partials", "out", "cp"))
    first = _rows(1, 3) + _rows(2, 2)
    _land(spark, landing, first)
    streaming.run_to_completion(streaming.start_incremental_device_ips(streaming.activity_stream(spark, landing, 1), partials, out, cp))
    # a late file for day 1 and a new day 3 arrive; the restarted stream reads only those
    late = _rows(1, 5, copies=2) + _rows(3, 1)
    _land(spark, landing, late)
    streaming.run_to_completion(streaming.start_incremental_device_ips(streaming.activity_stream(spark, landing, 1), partials, out, cp))
    got = streaming.read_incremental_device_ips(spark, out)

    everything = spark.createDataFrame(first + late, SCHEMA)
    usage = everything.groupBy("event_date", "device_id", "client_ip_address").agg(
        F.count(F.lit(1)).alias("cnt"), F.max("event_time").alias("client_time")
    )
    usage = with_address_fields(usage.withColumn("run_date", F.date_add("event_date", 1)).drop("event_date"))
    want = top_recent_ips(usage, 10, keys=("run_date", "device_id")).select(got.columns)
    assert _sorted(got) == _sorted(want)

    # replay the last micro-batch, as after a crash before its commit was recorded
    commits = os.path.join(cp, "commits")
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    streaming.run_to_completion(streaming.start_incremental_device_ips(streaming.activity_stream(spark, landing, 1), partials, out, cp))
    assert _sorted(streaming.read_incremental_device_ips(spark, out)) == _sorted(want)


def test_usage_and_extract_streams(spark, scratch):
    landing, partials, out, cp1, cp2 = (os.path.join(scratch, p) for p in ("landing", "partials", "out", "cp1", "cp2"))
    rows = _rows(4, 3, copies=3) + _rows(5, 2)
    _land(spark, landing, rows)
    streaming.run_to_completion(streaming.start_ip_usage(streaming.activity_stream(spark, landing, 1), partials, cp1))
    streaming.run_to_completion(streaming.start_activity_extract(streaming.activity_stream(spark, landing, 1), out, cp2))
    activity = spark.createDataFrame(rows, SCHEMA)
    want_usage = device_ip_usage(extract_activity(activity, None, None))
    assert _sorted(streaming.read_ip_usage(spark, partials)) == _sorted(want_usage)
    extract = streaming.read_activity_extract(spark, out)
    assert extract.count() == len(rows)
    meta = extract.schema["device_id"].metadata
    assert meta.get("privacy_subject") == "device"


def test_compacted_usage_reads_the_same(spark, scratch):
    landing, partials, snaps, cp = (os.path.join(scratch, p) for p in ("landing", "partials", "snaps", "cp"))
    rows = _rows(6, 3) + _rows(7, 2, copies=2)
    _land(spark, landing, rows)
    streaming.run_to_completion(streaming.start_ip_usage(streaming.activity_stream(spark, landing, 1), partials, cp))
    before = _sorted(streaming.read_ip_usage(spark, partials))
    through = streaming.compact_ip_usage(spark, partials, snaps)
    assert through is not None and streaming.compact_ip_usage(spark, partials, snaps) == through
    assert _sorted(streaming.read_ip_usage(spark, partials, snaps)) == before
    more = _rows(8, 4)
    _land(spark, landing, more)
    streaming.run_to_completion(streaming.start_ip_usage(streaming.activity_stream(spark, landing, 1), partials, cp))
    want = _sorted(device_ip_usage(extract_activity(spark.createDataFrame(rows + more, SCHEMA), None, None)))
    assert _sorted(streaming.read_ip_usage(spark, partials, snaps)) == want


def test_streamed_extract_files_are_sorted_by_device(spark, scratch):
    import pyarrow.parquet as pq

    landing, out, cp = (os.path.join(scratch, p) for p in ("landing", "out", "cp"))
    _land(spark, landing, _rows(9, 6, copies=2))
    streaming.run_to_completion(streaming.start_activity_extract(streaming.activity_stream(spark, landing), out, cp))
    checked = 0
    for folder, _, names in os.walk(out):
        for name in names:
            if name.endswith(".parquet"):
                ids = pq.read_table(os.path.join(folder, name), columns=["device_id"]).column(0).to_pylist()
                assert ids == sorted(ids, key=lambda v: (v is None, v))
                checked += 1
    assert checked > 0


def test_compaction_leaves_out_a_batch_that_was_cut_short(spark, scratch):
    schema = "event_date date, device_id string, client_ip_address string, event_time timestamp_ntz"
    rows = spark.sql("select date'2026-01-01' + cast(id % 2 as int) event_date, 'd' device_id, '1.2.3.4' client_ip_address, timestamp_ntz'2026-01-01 00:00:00' event_time from range(24)")
    assert rows.schema.simpleString() == spark.createDataFrame([], schema).schema.simpleString()
    partials, snapshots = f"{scratch}/partials", f"{scratch}/snapshots"
    write = incremental.usage_batch_writer(partials, by_day=True)
    write(rows, 0)
    half = rows.where("event_date = date'2026-01-01'")  # batch 1 dies with one of its two days in place
    write(half, 1)
    shutil.rmtree(f"{partials}_complete/batch=1")
    assert incremental.compact_daily_usage(spark, partials, snapshots) == 0
    write(rows, 1)
    assert incremental.compact_daily_usage(spark, partials, snapshots) == 1
    assert incremental.current_partials(spark, partials, snapshots).agg({"cnt": "sum"}).first()[0] == 48


def test_a_compaction_that_dies_before_publishing_changes_nothing(spark, scratch, monkeypatch):
    rows = spark.sql("select date'2026-01-01' + cast(id % 4 as int) event_date, 'd' device_id, '1.2.3.4' client_ip_address, timestamp_ntz'2026-01-01 00:00:00' event_time from range(12)")
    partials, snapshots = f"{scratch}/partials", f"{scratch}/snapshots"
    write = incremental.usage_batch_writer(partials, by_day=True)

    def total():
        return incremental.current_partials(spark, partials, snapshots).agg({"cnt": "sum"}).first()[0]

    write(rows, 0)
    assert incremental.compact_daily_usage(spark, partials, snapshots) == 0
    first = snapshot_module.latest_snapshot(spark, snapshots)
    write(rows.where("event_date = date'2026-01-03'"), 1)
    with monkeypatch.context() as broken, pytest.raises(OSError):
        broken.setattr(incremental, "publish_snapshot", lambda *_: (_ for _ in ()).throw(OSError("executor lost")))
        incremental.compact_daily_usage(spark, partials, snapshots)
    assert snapshot_module.latest_snapshot(spark, snapshots) == first and total() == 15
    assert incremental.compact_daily_usage(spark, partials, snapshots) == 1
    second = snapshot_module.latest_snapshot(spark, snapshots)
    assert total() == 15
    # Only the day with new rows has moved to another folder.
    assert {day for day in first.folders if first.folders[day] != second.folders[day]} == {"2026-01-03"}


def test_days_settle_after_their_waiting_period(spark, scratch):
    landing, parts, out, cp = (os.path.join(scratch, p) for p in ("landing", "parts", "out", "cp"))

    def row(device, happened, filed):  # made-up activity
        return (device, None, happened and dt.datetime(2026, 3, happened, 23, 59), dt.date(2026, 3, filed))

    def run(rows):
        _land(spark, landing, rows)
        streaming.run_to_completion(streaming.start_settled_usage(streaming.activity_stream(spark, landing, 1), parts, out, cp, waiting_days=2))
        return {r.activity_date.day: tuple(r)[1:] for r in streaming.read_settled_usage(spark, out).collect()}

    assert run([row("a", 1, 1), row("a", 1, 2), row("b", 2, 2), row("b", None, 2)]) == {}
    assert run([row("c", 3, 3)]) == {1: (2, 1, 2, 1, 0)}
    late = run([row("z", 1, 4), row("a", 1, 5), row("a", 1, 5)])
    assert late == {1: (5, 2, 2, 1, 2), 2: (1, 1, 1, 1, 0), 3: (1, 1, 1, 1, 0)}


def test_recent_addresses_of_a_batch_are_shuffled_once(spark, scratch, monkeypatch, capsys):
    write, plans = DataFrameWriter.parquet, []

    def explained(writer, path, *args, **options):
        writer._df.explain()
        plans.append(capsys.readouterr().out)
        write(writer, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", explained)
    store = incremental.recent_ips_batch_writer(f"{scratch}/partials", f"{scratch}/out", 10)
    for batch in (0, 1):  # the second one replaces the day's output
        store(spark.createDataFrame(_rows(1, 3), SCHEMA), batch)
    ranked = [plan for plan in plans if "Window " in plan]
    assert [plan.count("Exchange ") for plan in ranked] == [1, 1]
    assert {r.cnt for r in streaming.read_incremental_device_ips(spark, f"{scratch}/out").where("client_time is not null").collect()} == {2}


def test_settled_counts_have_no_file_for_each_day(spark, scratch):
    rows = spark.sql("select cast(id % 7 as string) device_id, '1.2.3.4' client_ip_address, timestamp_ntz'2026-01-01 00:00:00' + make_dt_interval(cast(id % 60 as int)) event_time, date'2026-03-02' event_date from range(600)")
    settled.settled_batch_writer(f"{scratch}/parts", f"{scratch}/out", 1)(rows, 0)
    files = [name for _, _, names in os.walk(f"{scratch}/parts") for name in names if name.endswith(".parquet")]
    assert len(files) < 20
    found = streaming.read_settled_usage(spark, f"{scratch}/out")
    assert found.count() == 60 and found.agg({"rows": "sum"}).first()[0] == 600
