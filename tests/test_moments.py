"""Regression from sums that add up, against fits that read the rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from meridian.operators import regression as ops
from meridian.plans import regression


def test_cross_validation_equals_fits_that_read_the_rows(spark, sf0001):
    found = regression.cross_validate_regression(spark, sf0001, k=3).collect()
    rows = regression.valid_training_rows(regression.load_training(spark, sf0001)).toPandas()
    assert sum(r.n_test for r in found) == len(rows) and all(r.n_train + r.n_test == len(rows) for r in found)
    features = [f"x{i}" for i in range(1, 11)]
    design, labels = np.column_stack([np.ones(len(rows)), rows[features]]), rows["target"].to_numpy()
    # The whole table's error lies between those of the folds, since each is judged on unseen rows.
    residual = labels - design @ np.linalg.lstsq(design, labels, rcond=None)[0]
    assert min(r.mse for r in found) < 1.5 * np.mean(residual**2) and all(r.mse > 0.5 * np.mean(residual**2) for r in found)


def test_refits_equal_fits_on_all_rows_so_far(spark, sf0001, scratch):
    rows = regression.load_training(spark, sf0001)
    parts = [rows.where(F.pmod("row_id", F.lit(3)) == i) for i in range(3)]
    got = [regression.refit(part, i + 1, scratch).first() for i, part in enumerate(parts)]
    assert got[0].mse_new is None
    assert regression.refit(parts[2], 3, scratch).first() == got[2]  # delivered twice
    valid = [regression.valid_training_rows(part) for part in parts]
    features = [f"x{i}" for i in range(1, 11)]
    model = ops.fit_linear(valid[0].union(valid[1]), features)
    assert got[2].mse_new == pytest.approx(ops.regression_metrics(ops.predict(model, valid[2], features)).first().mse, rel=1e-6)
    whole = valid[0].union(valid[1]).union(valid[2])
    model = ops.fit_linear(whole, features)
    assert (got[2].n_new, got[2].n_total) == (valid[2].count(), whole.count())
    assert got[2].mse_fit == pytest.approx(ops.regression_metrics(ops.predict(model, whole, features)).first().mse, rel=1e-6)
    terms = {r["name"]: r["value"] for r in spark.read.parquet(f"{scratch}/models/batch=3").where("kind = 'term'").collect()}
    assert terms == pytest.approx(dict(ops.coefficient_rows(model, features)), rel=1e-5, abs=1e-7)


def test_refit_without_usable_rows(spark, scratch):
    empty = spark.createDataFrame([(1, None, 2.0)], "row_id long, x1 double, target double")
    assert regression.refit(empty, 1, scratch).collect() == []
    assert regression.refit(spark.createDataFrame([(2, 1.0, 2.0), (3, 1.0, 4.0)], empty.schema), 2, scratch).first().mse_fit == 1.0
