"""Score prediction, cross-validation, the private income report and stored sketches against plain recomputation."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from meridian.functions.numbers import readable_double
from meridian.plans import census, regression, telemetry, tenants
from meridian.plans.devices import FLAGS
from tests.frames import duckdb_rows


@pytest.mark.parametrize("name", ["sf001", "odd"])
def test_predicted_scores_are_the_least_squares_fit(spark, name, request, scratch):
    folder = request.getfixturevalue(name)
    got = {r["device_id"]: r for r in tenants.predict_device_scores(spark, folder, work_root=scratch).collect()}
    rows = tenants.device_features(spark, folder).collect()
    assert set(got) == {r["device_id"] for r in rows}
    usable = [r for r in rows if all(r[c] is not None for c in FLAGS)]
    known = [r for r in usable if r["score"] is not None]
    x = np.array([[1.0, *[r[c] for c in FLAGS]] for r in known])
    y = np.array([r["score"] for r in known])
    best = np.linalg.lstsq(x, y, rcond=None)[0]
    mine = np.array([got[r["device_id"]]["prediction"] for r in known])
    assert np.allclose(mine, x @ best, atol=1e-6)
    assert all((got[r["device_id"]]["prediction"] is None) == (r not in usable) for r in rows[:500])
    saved = {r["name"] for r in spark.read.parquet(f"{scratch}/models/device_score/summary").collect()}
    assert {"intercept", "mse", "r2", *FLAGS} <= saved


def test_scores_match_sql(spark, sf001):
    want = dict(duckdb_rows(sf001, tenants.DEVICE_SCORES_SQL))
    got = {r["device_id"]: r["score"] for r in tenants.device_features(spark, sf001).collect()}
    assert set(got) == set(want)
    assert all((got[d] is None) == (s is None) and (s is None or math.isclose(got[d], s)) for d, s in want.items())


def test_unreadable_numbers_are_null(spark):
    texts = [("0.5",), (" 1e-1 ",), ("",), ("n/a",), ("1e999",), (None,), ("0",)]
    rows = spark.createDataFrame(texts, "t string").select(readable_double("t")).collect()
    assert [r[0] for r in rows] == [0.5, 0.1, None, None, None, None, 0.0]


def test_cross_validation(spark, sf001):
    folds = regression.cross_validate_regression(spark, sf001).orderBy("fold").collect()
    valid = regression.valid_training_rows(regression.load_training(spark, sf001)).toPandas()
    sizes = [r["n_test"] for r in folds]
    assert [r["fold"] for r in folds] == [1, 2, 3, 4, 5]
    assert sum(sizes) == len(valid) and max(sizes) - min(sizes) <= 1
    assert all(r["n_train"] == len(valid) - r["n_test"] for r in folds)
    x = np.column_stack([np.ones(len(valid)), valid[[f"x{i}" for i in range(1, 11)]].to_numpy()])
    least = np.linalg.lstsq(x, valid["target"].to_numpy(), rcond=None)[1][0]
    assert least <= sum(r["n_test"] * r["mse"] for r in folds) <= 1.1 * least


def test_private_income_report(spark, sf001):
    rows = census.private_income_report(spark, sf001, secret="fixed").collect()
    assert sorted((r["sex"], r["educ"]) for r in rows) == [(s, e) for s in (0, 1) for e in range(1, 17)]
    exact = {
        (r[0], r[1]): r[2:]
        for r in duckdb_rows(sf001, "SELECT sex, educ, COUNT(*), SUM(round(least(greatest(income, 0), 150000))) FROM people WHERE income IS NOT NULL AND NOT isnan(income) GROUP BY ALL")
    }
    noise = []
    for r in rows:
        n, total = exact.get((r["sex"], r["educ"]), (0, 0))
        assert abs(r["private_people"] - n) <= 45
        noise.append(abs(r["private_income"] - total))
        assert r["private_mean"] == r["private_income"] / max(r["private_people"], 1)
    assert max(noise) <= 45 * 150_000 and 0.4 * 150_000 <= sum(noise) / 32 <= 4 * 150_000
    assert sorted(rows) == sorted(census.private_income_report(spark, sf001, secret="fixed").collect())


def test_stored_sketches_are_close(spark, sf001):
    activity = spark.read.parquet(os.path.join(sf001, "app_activity.parquet"))
    rows = telemetry.daily_anchor_sketches(spark, sf001).collect()
    exact = 0
    for day in activity.select(F.min("event_date"), F.max("event_date")).first():
        counts = {r["ip_anchor"]: r["devices"] for r in telemetry.anchor_device_counts(spark, sf001, day, day).collect()}
        stored = {r["ip_anchor"]: r["approx_devices"] for r in rows if r["event_date"] == day}
        assert set(counts) == set(stored)
        assert all(abs(stored[a] - n) <= max(2, 0.05 * n) for a, n in counts.items())
        exact += len(counts)
    assert exact > 0


def test_profile_lookup_shows_the_released_count(spark, sf001):
    profile = dict(census.exact_demographic_counts(spark, sf001).drop("exact_cnt").first().asDict())
    got = census.profile_private_lookup(spark, sf001, profile, secret="fixed").collect()
    released = census.private_demographic_counts(spark, sf001, secret="fixed").collect()
    assert got == [r for r in released if all(r[c] == v for c, v in profile.items())] and len(got) == 1


def test_run_coefficients_come_from_the_training_part(spark, sf001):
    got = {r["term"]: r["estimate"] for r in regression.run_model_coefficients(spark, sf001).collect()}
    rows = regression.split_rows(regression.load_training(spark, sf001), 0.8, 0).where("is_train").toPandas()
    names = [f"x{i}" for i in range(1, 11)]
    best = np.linalg.lstsq(np.column_stack([np.ones(len(rows)), rows[names].to_numpy()]), rows["target"].to_numpy(), rcond=None)[0]
    assert np.allclose([got["intercept"], *[got[n] for n in names]], best, atol=1e-6)
