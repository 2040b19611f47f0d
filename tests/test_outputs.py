"""Written outputs: round trips, clustering, tags, reruns, retries, resumption, locking."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from meridian.plans import runs, telemetry
from meridian.sinks import writers
from tests.frames import assert_same_rows


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_run_mode_rules():
    assert writers.resolve_run_mode("PROD") == "Prod"
    assert writers.resolve_run_mode("ppe") == "PPE"
    assert writers.resolve_run_mode("test") == "PPE"
    assert writers.resolve_run_mode(None) == "PPE"
    assert writers.dataset_root("/r", "X", None, "prod") == "/r/V1/Prod/X"


def test_dated_write_round_trip_and_rerun(spark, sf001, scratch):
    extract = telemetry.extract_daily_activity(spark, sf001, "2026-11-02")
    other = telemetry.extract_daily_activity(spark, sf001, "2026-11-03")
    tagged = writers.tag_privacy(extract)
    writers.write_dated(tagged, scratch, "2026-11-01")
    writers.write_dated(writers.tag_privacy(other), scratch, "2026-11-02")
    writers.write_dated(tagged, scratch, "2026-11-01")
    back = spark.read.parquet(scratch)
    assert _rows(back.where("date = '2026-11-01'").drop("date", "written_on")) == _rows(extract)
    assert back.where("date = '2026-11-02'").count() == other.count()
    meta = back.schema["device_id"].metadata
    assert meta["privacy_data_category"] == writers.DEVICE_DATA_CATEGORY
    assert meta["privacy_subject"] == "device" and meta["retention_days"] == 7


def test_clustered_files_are_sorted(spark, sf001, scratch):
    extract = telemetry.extract_backfill_activity(spark, sf001)
    writers.write_dated(extract, scratch, "2026-12-31")
    folder = os.path.join(scratch, "date=2026-12-31")
    ranges = []
    for name in sorted(os.listdir(folder)):
        if name.endswith(".parquet"):
            ids = pq.read_table(os.path.join(folder, name), columns=["device_id"]).column(0).to_pylist()
            assert ids == sorted(ids)
            if ids:
                ranges.append((ids[0], ids[-1]))
    ranges.sort()
    assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))


def test_retention(spark):
    df = spark.createDataFrame([(dt.date(2026, 1, d),) for d in (1, 2, 3, 10)], "event_date date")
    report = {r[0].day: (r[1], r[2]) for r in writers.retention_report(df, "event_date", "2026-01-10").collect()}
    assert report == {1: (1, True), 2: (1, True), 3: (1, False), 10: (1, False)}


def test_retries_until_success():
    calls = []

    def flaky():
        calls.append(1)
        if len(calls) < 3:
            raise OSError("transient")
        return "done"

    assert writers.with_retries(flaky, retries=2, wait_seconds=0) == "done"
    with pytest.raises(OSError):
        writers.with_retries(lambda: (_ for _ in ()).throw(OSError("always")), retries=1, wait_seconds=0)


def test_scheduled_run_is_idempotent(spark, sf001, scratch):
    first = _rows(runs.scheduled_run(spark, sf001, scratch, "2026-12-01", mode="backfill", run_mode="PROD"))
    again = _rows(runs.scheduled_run(spark, sf001, scratch, "2026-12-01", mode="backfill", run_mode="prod"))
    assert first == again
    assert first == _rows(telemetry.recent_device_ips(spark, sf001, "2026-12-01", "backfill"))
    extract = spark.read.parquet(writers.dataset_root(scratch, runs.ACTIVITY_OUTPUT, "V1", "prod"))
    assert [r[0] for r in extract.select("date").distinct().collect()] == [dt.date(2026, 11, 30)]
    monthly = spark.read.parquet(writers.dataset_root(scratch, runs.MONTHLY_OUTPUT, "V1", "prod"))
    assert monthly.count() > 0


def test_lock_blocks_a_second_run(spark, scratch):
    lock = f"{scratch}/run.lock"
    with runs.exclusive_run(spark, lock):
        with pytest.raises(runs.RunInProgress):
            with runs.exclusive_run(spark, lock):
                pass
    with runs.exclusive_run(spark, lock):
        pass


def test_backfill_resumes_and_matches_single_runs(spark, sf001, scratch):
    dates = ["2026-10-05", "2026-10-06", "2026-11-20"]
    runs.backfill(spark, sf001, scratch, dates[:1], mode="backfill")
    before = os.listdir(os.path.join(scratch, "backfill-10", "run_date=2026-10-05"))
    result = runs.backfill(spark, sf001, scratch, dates + dates[:1], mode="backfill")
    assert os.listdir(os.path.join(scratch, "backfill-10", "run_date=2026-10-05")) == before
    for d in dates:
        one = result.where(F.col("run_date") == d).drop("run_date")
        assert _rows(one) == _rows(telemetry.recent_device_ips(spark, sf001, d, "backfill"))


def test_extract_backfill_is_union_of_daily(spark, sf001):
    back = telemetry.extract_backfill_activity(spark, sf001, "2026-11-15")
    union = None
    for i in range(31):
        day = (dt.date(2026, 11, 15) - dt.timedelta(days=i)).isoformat()
        part = telemetry.extract_daily_activity(spark, sf001, day)
        union = part if union is None else union.unionByName(part)
    assert _rows(back) == _rows(union)


def test_usage_law(spark, sf001):
    usage = telemetry.device_ip_usage(spark, sf001, "2026-11-01", "2026-12-01")
    recent = telemetry.recent_device_ips(spark, sf001, "2026-12-02", "backfill")
    ranked = telemetry.ops.top_recent_ips(usage, 10)
    assert _rows(recent) == _rows(ranked)


def test_entry_matches_sql(spark, sf0001):
    assert_same_rows(telemetry.recent_device_ips(spark, sf0001), sf0001, telemetry.RECENT_DEVICE_IPS_SQL)


def test_scheduled_run_over_an_empty_range(spark, sf001, scratch):
    rows = runs.scheduled_run(spark, sf001, scratch, "2030-01-01", mode="daily")
    assert rows.count() == 0
    assert rows.columns == ["device_id", "client_ip_address", "ip_anchor", "ip4", "cnt", "client_time", "rn"]


def test_expiry_counts_from_the_day_of_writing(spark, sf001, scratch):
    extract = telemetry.extract_daily_activity(spark, sf001, "2026-11-05")
    writers.write_dated(extract, scratch, "2026-11-04", written_on="2026-11-05")
    writers.write_dated(extract, scratch, "2026-10-01", written_on="2026-12-20")  # an old day, written late
    dates = lambda as_of: sorted(str(r[0]) for r in writers.read_live_outputs(spark, scratch, as_of).select("date").distinct().collect())
    assert dates("2026-11-12") == ["2026-10-01", "2026-11-04"]
    assert dates("2026-12-27") == ["2026-10-01"]
    assert dates("2026-12-28") == []


def test_a_rerun_over_an_emptied_day_leaves_no_rows(spark, sf001, scratch):
    extract = telemetry.extract_daily_activity(spark, sf001, "2026-11-05")
    for rows in (extract, extract.where("false")):
        writers.write_dated(rows, scratch, "2026-11-04")
    assert spark.read.schema(extract.schema).parquet(scratch).count() == 0


def test_backfills_of_different_modes_stay_apart(spark, sf001, scratch):
    daily = runs.backfill(spark, sf001, scratch, ["2026-11-20"]).count()
    month = runs.backfill(spark, sf001, scratch, ["2026-11-20"], mode="backfill").count()
    assert month > daily > 0
    assert runs.backfill(spark, sf001, scratch, ["2026-11-20"], resume=False).count() == daily


def test_an_abandoned_lock_is_taken_over_once(spark, scratch):
    lock = f"{scratch}/run.lock"
    open(lock, "w").close()
    with pytest.raises(runs.RunInProgress), runs.exclusive_run(spark, lock):
        pass
    os.utime(lock, (1, 1))
    for _ in range(2):
        with runs.exclusive_run(spark, lock, abandoned_minutes=5):
            with pytest.raises(runs.RunInProgress), runs.exclusive_run(spark, lock, abandoned_minutes=5):
                pass


def test_bucketed_tables_join_without_a_shuffle(spark, sf001, scratch):
    recent = telemetry.recent_device_ips(spark, sf001)
    scores = telemetry.score_values(spark.read.parquet(os.path.join(sf001, "device_scores.parquet")))
    writers.write_bucketed_table(recent, "recent_bucketed", ["device_id"], 8, f"{scratch}/recent")
    writers.write_bucketed_table(scores, "scores_bucketed", ["device_id"], 8, f"{scratch}/scores")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = spark.table("recent_bucketed").join(spark.table("scores_bucketed"), "device_id", "left")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange hashpartitioning" not in plan
        assert joined.count() == recent.join(scores, "device_id", "left").count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_a_busy_device_is_written_by_several_tasks(spark, scratch):
    # made-up rows: one device holds nearly all of them
    rows = [("busy", f"10.0.{i % 250}.{i % 7}") for i in range(4000)] + [(f"d{i}", "10.9.9.9") for i in range(40)]
    df = spark.createDataFrame(rows, "device_id string, client_ip_address string")
    writers.cluster_by_range(df, ["device_id"], 8).write.parquet(f"{scratch}/busy")
    files = [f for f in os.listdir(f"{scratch}/busy") if f.endswith(".parquet")]
    holding_busy = 0
    for name in files:
        ids = pq.read_table(os.path.join(scratch, "busy", name), columns=["device_id"]).column(0).to_pylist()
        assert ids == sorted(ids)
        holding_busy += "busy" in ids
    assert holding_busy >= 4


def test_monthly_backfill_outputs_per_end_date(spark, sf001, scratch):
    from meridian.plans import devices

    runs.monthly_backfill(spark, sf001, scratch, ["2026-04-15"])
    both = _rows(runs.monthly_backfill(spark, sf001, scratch, ["2026-04-15", "2026-07-01", "2026-04-15"]))
    for end in ("2026-04-15", "2026-07-01"):
        got = sorted((r[1:] for r in both if r[0].isoformat() == end), key=str)
        assert got == _rows(devices.extract_monthly_devices(spark, sf001, end))


def test_monthly_backfill_returns_only_requested_dates(spark, sf001, scratch):
    runs.monthly_backfill(spark, sf001, scratch, ["2026-04-15"])
    later = runs.monthly_backfill(spark, sf001, scratch, ["2026-07-01"])
    assert {r[0].isoformat() for r in later.select("end_date").distinct().collect()} == {"2026-07-01"}
    assert spark.read.parquet(scratch).select("end_date").distinct().count() == 2


def test_backfill_of_days_without_activity(spark, sf001, scratch):
    rows = runs.backfill(spark, sf001, scratch, ["2031-01-01", "2031-01-02"])
    assert rows.count() == 0 and rows.columns[0] == "run_date"


def _activity(spark, folder, rows):
    schema = "device_id string, client_ip_address string, event_time timestamp_ntz, event_date date"
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/app_activity.parquet")


def test_reruns_clear_dates_that_have_no_rows_any_more(spark, scratch):
    tables, out, sketches = (f"{scratch}/{name}" for name in ("tables", "out", "sketches"))
    day = dt.date(2026, 3, 1)
    rows = [("d", "10.0.0.1", None, day + dt.timedelta(days=i)) for i in range(3)]  # made-up activity
    dates = [day + dt.timedelta(days=i + 1) for i in range(3)]
    _activity(spark, tables, rows)
    assert runs.backfill(spark, tables, out, dates).count() == 3
    telemetry.store_daily_anchor_sketches(spark, tables, sketches)
    _activity(spark, tables, rows[1:])
    assert {r.run_date for r in runs.backfill(spark, tables, out, dates[:2], resume=False).collect()} == {dates[1]}
    assert spark.read.parquet(f"{out}/daily-10").count() == 2  # the third date was not asked for
    telemetry.store_daily_anchor_sketches(spark, tables, sketches)
    assert {r.event_date for r in spark.read.parquet(sketches).collect()} == {day + dt.timedelta(days=i) for i in (1, 2)}


def test_a_monthly_rerun_over_an_emptied_window_returns_nothing(spark, sf0001, scratch):
    snapshots = spark.read.parquet(os.path.join(sf0001, "monthly_devices.parquet"))
    for rows, empty in ((snapshots, False), (snapshots.where("false"), True)):
        rows.write.mode("overwrite").parquet(f"{scratch}/tables/monthly_devices.parquet")
        assert runs.monthly_backfill(spark, f"{scratch}/tables", f"{scratch}/out", ["2026-07-01"]).isEmpty() == empty


def test_outputs_of_many_dates_expire(spark, sf0001, scratch):
    runs.backfill(spark, sf0001, scratch, ["2026-11-20", "2026-11-21"])
    today = spark.sql("select current_date()").first()[0]
    stored = f"{scratch}/daily-10"
    assert writers.read_live_outputs(spark, stored, today + dt.timedelta(days=7)).select("run_date").distinct().count() == 2
    assert writers.read_live_outputs(spark, stored, today + dt.timedelta(days=8)).isEmpty()


def test_recent_addresses_need_activity_alone(spark, scratch):
    _activity(spark, scratch, [])
    empty = runs.written_recent_device_ips(spark, scratch)
    assert empty.collect() == []
    _activity(spark, scratch, [("d", "10.0.0.1", None, dt.date(2026, 3, 1))])
    found = runs.written_recent_device_ips(spark, scratch)
    assert found.columns == empty.columns and found.count() == 1


def test_a_scheduled_run_without_activity_writes_empty_outputs(spark, sf0001, scratch):
    _activity(spark, scratch, [])
    spark.read.parquet(os.path.join(sf0001, "monthly_devices.parquet")).write.parquet(f"{scratch}/monthly_devices.parquet")
    assert runs.scheduled_run(spark, scratch, f"{scratch}/out").collect() == []
