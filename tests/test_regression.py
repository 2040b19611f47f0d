"""Regression: validation, exact repeatable split, least squares against numpy, save and reload."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from meridian.operators import regression as ops
from meridian.plans import regression
from meridian.sinks import read_live_outputs

FEATURES = [f"x{i}" for i in range(1, 11)]


def _valid_arrays(spark, folder):
    df = regression.valid_training_rows(spark.read.parquet(os.path.join(folder, "training_rows.parquet")))
    pdf = df.toPandas().sort_values("row_id")
    return pdf


def test_validation_lists_exactly_the_unusable_rows(spark, sf001):
    bad = regression.training_table_validation(spark, sf001)
    total = spark.read.parquet(os.path.join(sf001, "training_rows.parquet")).count()
    valid = regression.valid_training_rows(spark.read.parquet(os.path.join(sf001, "training_rows.parquet"))).count()
    assert bad.count() + valid == total
    assert all(r["bad_columns"] and " " not in r["bad_columns"] for r in bad.collect())


def test_validation_rejects_text_features(spark):
    # made-up table with a text feature
    df = spark.createDataFrame([(1, "a", 1.0)], "row_id long, x1 string, target double")
    with pytest.raises(ops.NonNumericColumn):
        ops.check_numeric(df, ["x1", "target"])


def test_nan_and_infinity_are_unusable(spark):
    df = spark.createDataFrame([(1, float("nan"), 1.0), (2, 1.0, float("inf")), (3, 1.0, 2.0), (4, None, None)], "row_id long, x1 double, target double")
    got = {r["row_id"]: r["bad_columns"] for r in ops.invalid_rows(df, ["x1", "target"]).collect()}
    assert got == {1: "x1", 2: "target", 4: "x1,target"}


@pytest.mark.parametrize("ratio, n_train", [(0.8, 1600), (0.75, 1500)])
def test_split_sizes(spark, ratio, n_train):
    df = spark.range(2000).withColumnRenamed("id", "row_id")
    split = ops.split_train_test(df, ratio, seed=7)
    assert split.where("is_train").count() == n_train
    assert split.count() == 2000 and split.select("row_id").distinct().count() == 2000


def test_split_repeatable_and_partition_independent(spark):
    df = spark.range(3001).withColumnRenamed("id", "row_id")
    a = {r[0]: r[1] for r in ops.split_train_test(df, 0.8, 3).collect()}
    b = {r[0]: r[1] for r in ops.split_train_test(df.repartition(11), 0.8, 3).collect()}
    c = {r[0]: r[1] for r in ops.split_train_test(df, 0.8, 4).collect()}
    assert a == b and a != c


def test_fit_matches_numpy(spark, sf001):
    pdf = _valid_arrays(spark, sf001)
    x = np.column_stack([np.ones(len(pdf)), pdf[FEATURES].to_numpy()])
    beta, *_ = np.linalg.lstsq(x, pdf["target"].to_numpy(), rcond=None)
    terms = {r["term"]: r["estimate"] for r in regression.fit_linear_model(spark, sf001).collect()}
    got = np.array([terms["intercept"], *[terms[f] for f in FEATURES]])
    pred_np, pred_spark = x @ beta, x @ got
    assert np.allclose(pred_spark, pred_np, rtol=1e-6, atol=1e-6)
    for i, name in enumerate(["intercept", *FEATURES]):
        if name not in ("x5", "x7"):
            assert got[i] == pytest.approx(beta[i], rel=1e-6, abs=1e-8)
    residuals = pdf["target"].to_numpy() - pred_spark
    assert abs(residuals.sum()) < 1e-6 * len(pdf)


def test_holdout_and_metrics_agree(spark, sf001):
    run = regression.train_on_split(spark.read.parquet(os.path.join(sf001, "training_rows.parquet")), 0.75, 1)
    metrics = run.metrics.first()
    hold = run.holdout.toPandas()
    assert metrics["n_test"] == len(hold)
    n = metrics["n_train"] + metrics["n_test"]
    assert metrics["n_train"] == int(np.floor(0.75 * n))
    mse = float(((hold["target"] - hold["prediction"]) ** 2).mean())
    assert metrics["mse"] == pytest.approx(mse, rel=1e-9)
    sst = float(((hold["target"] - hold["target"].mean()) ** 2).sum())
    assert metrics["r2"] == pytest.approx(1 - mse * len(hold) / sst, rel=1e-9)


def test_constant_label_gives_null_r2(spark):
    # made-up rows with a constant label
    df = spark.createDataFrame([(float(i), 5.0, 5.0) for i in range(10)], "x1 double, target double, prediction double")
    assert ops.regression_metrics(df).first()["r2"] is None


def test_saved_model_scores_the_same(spark, sf001, scratch):
    training = spark.read.parquet(os.path.join(sf001, "training_rows.parquet"))
    run = regression.run_training(spark, training, 0.8, 0, work_root=scratch)
    reloaded = regression.load_model(run.model_path)
    scoring = spark.read.parquet(os.path.join(sf001, "scoring_rows.parquet"))
    a = ops.predict(run.model, scoring, FEATURES).select("row_id", "prediction")
    b = ops.predict(reloaded, scoring, FEATURES).select("row_id", "prediction")
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)
    summary = spark.read.parquet(f"{run.model_path}/summary")
    assert {r["name"] for r in summary.collect()} >= {"intercept", "mse", "r2", "n_train"}
    assert spark.read.parquet(f"{scratch}/quarantine").count() == regression.training_table_validation(spark, sf001).count()
    today = spark.range(1).select(F.current_date()).first()[0]
    for name in ("quarantine", "validated"):  # both expire after 15 days
        live = [read_live_outputs(spark, f"{scratch}/{name}", today + dt.timedelta(days), 15).count() for days in (14, 17)]
        assert live[0] > 0 and live[1] == 0


def test_batch_scores_follow_the_formula(spark, sf001, scratch):
    scored = {r["row_id"]: r["prediction"] for r in regression.batch_score_rows(spark, sf001, scratch).collect()}
    terms = {r["term"]: r["estimate"] for r in regression.fit_linear_model(spark, sf001).collect()}
    rows = spark.read.parquet(os.path.join(sf001, "scoring_rows.parquet")).collect()
    assert len(scored) == len(rows)
    for r in rows:
        values = [r[f] for f in FEATURES]
        if any(v is None or not np.isfinite(v) for v in values):
            assert scored[r["row_id"]] is None
        else:
            want = terms["intercept"] + sum(terms[f] * v for f, v in zip(FEATURES, values))
            assert scored[r["row_id"]] == pytest.approx(want, rel=1e-6, abs=1e-6)


def test_split_keeps_rows_with_a_null_key(spark):
    df = spark.createDataFrame([(None,)] + [(i,) for i in range(99)], "row_id long")
    split = ops.split_train_test(df, 0.5, 1)
    assert split.count() == 100 and split.where("is_train").count() == 50


def test_holdout_r2_close_to_all_rows_fit(spark, sf001):
    training = spark.read.parquet(os.path.join(sf001, "training_rows.parquet"))
    run = regression.train_on_split(training, 0.8, 0)
    metrics = run.metrics.first()
    full = ops.fit_linear(regression.valid_training_rows(training), FEATURES)
    held = run.split.where("NOT is_train").join(regression.valid_training_rows(training), "row_id")
    r2_full = ops.regression_metrics(ops.predict(full, held, FEATURES)).first()["r2"]
    assert abs(metrics["r2"] - r2_full) <= 0.02
    hold = run.holdout.toPandas()
    residual_mean = float((hold["target"] - hold["prediction"]).mean())
    assert abs(residual_mean) <= 4 * np.sqrt(metrics["mse"] / metrics["n_test"])
