"""Sketch-based reports stay within their error bounds; the retention report is exact."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from meridian.plans import telemetry


def test_approx_anchor_devices(spark, sf001):
    exact = {r["ip_anchor"]: r["devices"] for r in telemetry.anchor_device_counts(spark, sf001).collect()}
    approx = {r["ip_anchor"]: r["approx_devices"] for r in telemetry.approx_anchor_device_counts(spark, sf001).collect()}
    assert set(exact) == set(approx)
    close = sum(abs(approx[a] - n) <= max(2, 0.05 * n) for a, n in exact.items())
    assert close >= 0.99 * len(exact)
    assert all(abs(approx[a] - n) <= max(5, 0.15 * n) for a, n in exact.items())


def test_approx_daily_devices(spark, sf001):
    activity = spark.read.parquet(os.path.join(sf001, "app_activity.parquet"))
    exact = {r[0]: (r[1], r[2]) for r in activity.groupBy("event_date").agg(F.count(F.lit(1)), F.countDistinct("device_id")).collect()}
    for r in telemetry.approx_daily_devices(spark, sf001).collect():
        rows, devices = exact[r["event_date"]]
        assert r["rows"] == rows
        assert abs(r["approx_devices"] - devices) <= (2 if devices < 40 else 0.05 * devices)


def test_quantiles(spark, sf001):
    activity = spark.read.parquet(os.path.join(sf001, "app_activity.parquet"))
    per_device = sorted(r[1] for r in activity.groupBy("device_id").count().collect())
    got = {r["q"]: r["value"] for r in telemetry.approx_device_activity_quantiles(spark, sf001).collect()}
    assert got[1.0] == per_device[-1]
    n = len(per_device)
    for q in (0.5, 0.9, 0.99):
        share = sum(v <= got[q] for v in per_device) / n
        below = sum(v < got[q] for v in per_device) / n
        assert below - 0.01 <= q <= share + 0.01


def test_stored_daily_sketches_answer_ranges(spark, sf001, scratch):
    telemetry.store_daily_anchor_sketches(spark, sf001, f"{scratch}/sketches")
    first, last = "2026-11-01", "2026-12-15"
    merged = {r[0]: r[1] for r in telemetry.approx_anchor_devices_from_sketches(spark, f"{scratch}/sketches", first, last).collect()}
    exact = {r["ip_anchor"]: r["devices"] for r in telemetry.anchor_device_counts(spark, sf001, first, last).collect()}
    assert set(merged) == set(exact)
    assert all(abs(merged[a] - n) <= max(5, 0.15 * n) for a, n in exact.items())
    direct = {r[0]: r[1] for r in telemetry.approx_anchor_device_counts(spark, sf001, first, last).collect()}
    assert merged == direct
