"""Hand-built edge cases: the ten-address limit, ties, unknown times, null ids; degenerate fits."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from meridian.operators import regression as ops
from meridian.plans import telemetry

ACTIVITY = "device_id string, client_ip_address string, event_time timestamp_ntz, event_date date"
DAY = dt.date(2026, 5, 1)


def _t(hour, minute=0):
    return dt.datetime(2026, 5, 1, hour, minute)


def test_limit_ties_nulls(spark):
    # made-up activity: device a has 11 addresses with a tie at places 10 and 11
    rows = [("a", f"10.0.0.{i}", _t(i + 1), DAY) for i in range(9)]
    rows += [("a", "10.0.1.2", _t(0, 30), DAY), ("a", "10.0.1.1", _t(0, 30), DAY)]
    rows += [("a", "10.0.0.0", _t(1), DAY)]  # a repeat: counts twice, keeps its latest time
    # device b: a null time sorts last, a null address is a group of its own
    rows += [("b", "1.2.3.4", None, DAY), ("b", None, _t(5), DAY), ("b", "1.2.3.5", _t(4), DAY)]
    rows += [(None, "9.9.9.9", _t(2), DAY)]
    activity = spark.createDataFrame(rows, ACTIVITY)
    got = telemetry.recent_ips_from_extract(telemetry.ops.extract_activity(activity, None, None))
    a = [(r["client_ip_address"], r["rn"], r["cnt"]) for r in got.where("device_id = 'a'").orderBy("rn").collect()]
    assert len(a) == 10
    assert a[0] == ("10.0.0.8", 1, 1)
    assert a[8] == ("10.0.0.0", 9, 2)
    assert a[9] == ("10.0.1.1", 10, 1)
    b = [(r["client_ip_address"], r["rn"]) for r in got.where("device_id = 'b'").orderBy("rn").collect()]
    assert b == [(None, 1), ("1.2.3.5", 2), ("1.2.3.4", 3)]
    assert got.where("device_id IS NULL").count() == 1


def _frame(spark, x, y):
    rows = [(i, *map(float, xi), float(yi)) for i, (xi, yi) in enumerate(zip(x, y))]
    names = ", ".join(f"x{j + 1} double" for j in range(x.shape[1]))
    return spark.createDataFrame(rows, f"row_id long, {names}, target double")


def test_duplicated_feature_predicts_like_least_squares(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(300, 2))
    x = np.column_stack([base, base[:, 0]])  # the third feature copies the first
    y = 1.5 + base @ np.array([2.0, -1.0]) + rng.normal(scale=0.1, size=300)
    df = _frame(spark, x, y)
    features = ["x1", "x2", "x3"]
    model = ops.fit_linear(df, features)
    pred = np.array([r["prediction"] for r in ops.predict(model, df, features).orderBy("row_id").collect()])
    design = np.column_stack([np.ones(300), x])
    beta, *_ = np.linalg.lstsq(design, y, rcond=None)
    assert np.allclose(pred, design @ beta, atol=1e-3)


def test_constant_label_fits_the_constant(spark):
    x = np.arange(20, dtype=float).reshape(-1, 1)
    df = _frame(spark, x, np.full(20, 7.0))
    model = ops.fit_linear(df, ["x1"])
    scored = ops.predict(model, df, ["x1"])
    assert all(r["prediction"] == pytest.approx(7.0) for r in scored.collect())
    assert ops.regression_metrics(scored).first()["r2"] is None
