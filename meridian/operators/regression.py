"""Least-squares regression as distributed jobs: validate, split, fit, score, evaluate.

The fit uses Spark ML's normal-equation solver: executors aggregate the
feature cross-products, and only a (features + 1)^2 matrix reaches the driver.
Splits come from a keyed hash of the row id, so they are exact in size,
repeatable and independent of partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from meridian.functions.hashing import encode_key, hash_order_key

_FEATURES = "__features"


class NonNumericColumn(TypeError):
    """A feature or label column is not numeric."""


def feature_columns(df: DataFrame, label: str = "target", key: str = "row_id") -> list[str]:
    """Every column except the key and the label, in table order."""
    return [c for c in df.columns if c not in (label, key)]


def check_numeric(df: DataFrame, columns: Sequence[str]) -> None:
    """Fails when any named column is not numeric."""
    bad = [c for c in columns if not isinstance(df.schema[c].dataType, NumericType)]
    if bad:
        raise NonNumericColumn(f"not numeric: {bad}")


def _is_bad(c: str) -> Column:
    value = F.col(c).cast("double")
    return value.isNull() | F.isnan(value) | (F.abs(value) == float("inf"))


def bad_columns(columns: Sequence[str]) -> Column:
    """Comma-joined names of the columns that are null, NaN or infinite; empty text when none."""
    return F.concat_ws(",", *[F.when(_is_bad(c), F.lit(c)) for c in columns])


def invalid_rows(df: DataFrame, columns: Sequence[str], key: str = "row_id") -> DataFrame:
    """One row per unusable row: its key and the offending columns in table order."""
    return df.select(key, bad_columns(columns).alias("bad_columns")).where(F.col("bad_columns") != "")


def valid_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows in which every named column is a finite number."""
    cond = None
    for c in columns:
        good = ~_is_bad(c)
        cond = good if cond is None else cond & good
    return df.where(cond)


def _boundary(hist: DataFrame, needed: int) -> tuple[int, int]:
    """The first bucket whose running count reaches ``needed``, and the count before it.

    ``hist`` holds (bucket, n) for at most 65,536 buckets, so the running sum
    is a window over a table of constant size; one row reaches the driver.
    """
    running = hist.withColumn(
        "cum", F.sum("n").over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0))
    )
    row = running.where(F.col("cum") >= needed).orderBy("bucket").select("bucket", F.col("cum") - F.col("n")).first()
    return int(row[0]), int(row[1])


def split_train_test(df: DataFrame, ratio: float, seed: int, key: str = "row_id") -> DataFrame:
    """Adds ``is_train``: exactly floor(ratio * n) rows true, chosen at random by a keyed hash.

    Rows are ordered by a 52-bit hash of (seed, key), the key breaking hash
    ties, and the first floor(ratio * n) form the training part. No step
    sorts all rows: a histogram of the top 16 hash bits finds the bucket
    where the cut falls, a histogram of the next 16 bits inside that bucket
    narrows it to about n / 2^32 rows, where the last training row is found.
    ``is_train`` is then a comparison with that row, so fitting and scoring read
    the table without a join. Rows that share a key fall on the same side.
    """
    if not 0.0 <= ratio <= 1.0:
        raise ValueError("ratio must lie in [0, 1]")
    h = hash_order_key(str(seed), "split", encode_key([key]))
    keyed = df.select(key).withColumn("__h", h).withColumns(
        {"__b1": F.shiftright("__h", 36), "__b2": F.shiftright("__h", 20).bitwiseAND(0xFFFF)}
    )
    m = math.floor(ratio * keyed.count())
    if m == 0:
        return df.withColumn("is_train", F.lit(False))
    hist1 = keyed.groupBy(F.col("__b1").alias("bucket")).agg(F.count(F.lit(1)).alias("n"))
    b1, before1 = _boundary(hist1, m)
    hist2 = keyed.where(F.col("__b1") == b1).groupBy(F.col("__b2").alias("bucket")).agg(F.count(F.lit(1)).alias("n"))
    b2, before2 = _boundary(hist2, m - before1)
    cell = keyed.where((F.col("__b1") == b1) & (F.col("__b2") == b2))
    # The last training row, from about n / 2^32 candidates; every row is then compared with it.
    last = cell.orderBy("__h", key).select("__h", key).offset(m - before1 - before2 - 1).first()
    below = F.lit(False) if last[1] is None else F.col(key) <= F.lit(last[1])
    return df.withColumn("is_train", (h < last[0]) | ((h == last[0]) & (F.col(key).isNull() | below)))


def linear_pipeline(features: Sequence[str], label: str = "target") -> Pipeline:
    """Unregularised least squares with intercept, solved by the normal equations."""
    assembler = VectorAssembler(inputCols=list(features), outputCol=_FEATURES, handleInvalid="keep")
    regression = LinearRegression(
        featuresCol=_FEATURES,
        labelCol=label,
        predictionCol="prediction",
        fitIntercept=True,
        regParam=0.0,
        elasticNetParam=0.0,
        standardization=False,
        solver="normal",
    )
    return Pipeline(stages=[assembler, regression])


def fit_linear(train: DataFrame, features: Sequence[str], label: str = "target") -> PipelineModel:
    check_numeric(train, [*features, label])
    return linear_pipeline(features, label).fit(train)


def coefficient_rows(model: PipelineModel, features: Sequence[str]) -> list[tuple[str, float]]:
    """('intercept', b0), then one (feature, coefficient) pair per feature."""
    lr = model.stages[-1]
    return [("intercept", float(lr.intercept))] + [
        (name, float(v)) for name, v in zip(features, lr.coefficients.toArray())
    ]


def coefficients_frame(model: PipelineModel, features: Sequence[str], spark) -> DataFrame:
    """The model's terms as a (term, estimate) table."""
    return spark.createDataFrame(coefficient_rows(model, features), "term string, estimate double")


def predict(model: PipelineModel, df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Adds ``prediction``; rows with an unusable feature get null instead of a number."""
    scored = model.transform(df).drop(_FEATURES)
    usable = None
    for c in features:
        good = ~_is_bad(c)
        usable = good if usable is None else usable & good
    return scored.withColumn("prediction", F.when(usable, F.col("prediction")))


def regression_metrics(scored: DataFrame, label: str = "target") -> DataFrame:
    """Mean squared error and R-squared (about the rows' own mean; null when SST is 0)."""
    stats = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((F.col(label) - F.col("prediction")) ** 2).alias("sse"),
        F.var_pop(label).alias("var"),
    )
    return stats.select(
        (F.col("sse") / F.col("n")).alias("mse"),
        F.when(F.col("var") > 0, 1 - F.col("sse") / (F.col("var") * F.col("n"))).alias("r2"),
    )
