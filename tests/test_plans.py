"""Physical plans: pushed filters, pruned columns, map-side limits, no Python on hot paths."""

from __future__ import annotations

import pytest

from meridian.plans import census, devices, regression, telemetry


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _python_free(plan: str) -> bool:
    return not any(node in plan for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonMapInArrow", "FlatMapGroupsInPandas"))


def test_run_range_reaches_the_scan(spark, sf001):
    plan = _plan(telemetry.extract_daily_activity(spark, sf001, "2026-11-02"))
    assert "PushedFilters: [IsNotNull(event_date), GreaterThanOrEqual(event_date,2026-11-01)" in plan
    assert "ReadSchema: struct<device_id:string,client_ip_address:string,event_time:timestamp_ntz,event_date:date>" in plan


def test_consolidation_plan(spark, sf001):
    plan = _plan(telemetry.recent_device_ips(spark, sf001, "2026-12-01"))
    assert plan.count("WindowGroupLimit") == 2
    assert "partial_count" in plan and _python_free(plan)


def test_snapshot_pruning(spark, sf001):
    plan = _plan(devices.extract_monthly_devices(spark, sf001, "2026-04-15"))
    assert "GreaterThanOrEqual(snapshot_date,2025-10-31)" in plan
    assert "segment_name" not in plan.split("ReadSchema:")[1].split("\n")[0]


@pytest.mark.parametrize(
    "query",
    [
        telemetry.device_ip_usage,
        telemetry.anchor_device_counts,
        telemetry.activity_quality_report,
        telemetry.attach_device_scores,
        telemetry.score_join_diagnostics,
        census.exact_demographic_counts,
        census.private_demographic_counts,
    ],
)
def test_no_python_on_hot_paths(spark, sf001, query):
    assert _python_free(_plan(query(spark, sf001)))


def test_address_reading_after_aggregation(spark, sf001):
    plan = _plan(telemetry.anchor_device_counts(spark, sf001))
    scan_side = plan.split("HashAggregate(keys=[device_id")[-1]
    assert "split(" not in scan_side


def test_latest_snapshot_scans_once(spark, sf001):
    assert _plan(devices.latest_device_snapshot(spark, sf001)).count("FileScan") == 1


def test_training_split_needs_no_join(spark, sf001):
    plan = _plan(regression.training_split(spark, sf001))
    assert "Join" not in plan and "Exchange" not in plan
