"""Regression jobs: validate the training table, split, fit, score, evaluate, save.

The whole-job function ``run_training`` quarantines unusable rows, hands the
validated table to the training step as a stored table, fits on the training
part, evaluates on the held-out part and saves the model with its metrics.
Stored intermediates live under the shared checkpoint folder and are tagged
to expire after 15 days.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.functions.hashing import encode_key, hash_order_key
from meridian.operators import regression as ops
from meridian.operators.moments import combined, fit_errors, fit_moments, moments_by, read_moments
from meridian.operators.ranking import rank_within
from meridian.session import work_folder
from meridian.sinks.writers import INTERMEDIATE_RETENTION_DAYS, WRITTEN_ON, write_intermediate, write_table
from meridian.sources.tables import read_csv, read_stored, read_table

LABEL = "target"
KEY = "row_id"
DEFAULT_RATIO = 0.80
DEFAULT_SEED = 0


def load_training(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "training_rows")


def load_training_table(
    spark: SparkSession,
    source: str | DataFrame,
    label: str = LABEL,
    labels: DataFrame | None = None,
    key: str = KEY,
) -> DataFrame:
    """A training table from a CSV file, a Parquet table or a DataFrame; no cleaning.

    With ``labels``, the label column is appended from that table by ``key``
    (a sample table whose label is kept apart). Validation happens later.
    """
    if isinstance(source, DataFrame):
        table = source
    elif source.lower().endswith(".csv"):
        table = read_csv(spark, source)
    else:
        table = read_stored(spark, source)
    if labels is not None:
        table = table.join(labels.select(key, label), key, "left")
    if label not in table.columns:
        raise ValueError(f"the training table has no {label!r} column")
    return table


def _features(df: DataFrame) -> list[str]:
    features = ops.feature_columns(df, LABEL, KEY)
    ops.check_numeric(df, [*features, LABEL])
    return features


def training_table_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Every unusable training row with the names of its offending columns."""
    df = load_training(spark, folder)
    return ops.invalid_rows(df, [*_features(df), LABEL], KEY)


def valid_training_rows(df: DataFrame) -> DataFrame:
    return ops.valid_rows(df, [*_features(df), LABEL])


def training_split(spark: SparkSession, folder: str, ratio: float = DEFAULT_RATIO, seed: int = DEFAULT_SEED) -> DataFrame:
    """row_id and is_train for every valid row; exactly floor(ratio * n) training rows."""
    valid = valid_training_rows(load_training(spark, folder))
    return ops.split_train_test(valid.select(KEY), ratio, seed, KEY)


def split_rows(df: DataFrame, ratio: float, seed: int) -> DataFrame:
    """The valid rows with their ``is_train`` flag."""
    return ops.split_train_test(valid_training_rows(df), ratio, seed, KEY)


def fit_linear_model(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares terms fitted on every valid training row."""
    df = load_training(spark, folder)
    features = _features(df)
    model = ops.fit_linear(valid_training_rows(df), features, LABEL)
    return ops.coefficients_frame(model, features, spark)


@dataclass
class TrainingRun:
    """The outputs of one training run."""

    model: PipelineModel
    features: list[str]
    split: DataFrame
    holdout: DataFrame
    metrics: DataFrame
    model_path: str | None = None


def train_on_split(df: DataFrame, ratio: float = DEFAULT_RATIO, seed: int = DEFAULT_SEED) -> TrainingRun:
    """Fits on the training part of the split and scores the held-out part."""
    features = _features(df)
    rows = split_rows(df, ratio, seed)
    model = ops.fit_linear(rows.where(F.col("is_train")), features, LABEL)
    holdout = ops.predict(model, rows.where(~F.col("is_train")), features).select(KEY, LABEL, "prediction")
    counts = rows.agg(
        F.sum(F.col("is_train").cast("long")).alias("n_train"),
        F.sum((~F.col("is_train")).cast("long")).alias("n_test"),
    )
    metrics = _metrics_row(counts, holdout)
    return TrainingRun(model, features, rows.select(KEY, "is_train"), holdout, metrics)


def _metrics_row(counts: DataFrame, holdout: DataFrame) -> DataFrame:
    """n_train, n_test, mse and r2 as one row (two one-row aggregates side by side)."""
    scores = ops.regression_metrics(holdout, LABEL)
    return counts.select(
        F.coalesce(F.col("n_train"), F.lit(0)).cast("long").alias("n_train"),
        F.coalesce(F.col("n_test"), F.lit(0)).cast("long").alias("n_test"),
        scores.select("mse").scalar().alias("mse"),
        scores.select("r2").scalar().alias("r2"),
    )


def holdout_predictions(spark: SparkSession, folder: str, ratio: float = DEFAULT_RATIO, seed: int = DEFAULT_SEED) -> DataFrame:
    """Held-out rows scored by the model fitted on the training part."""
    return train_on_split(load_training(spark, folder), ratio, seed).holdout


def run_model_coefficients(spark: SparkSession, folder: str, ratio: float = DEFAULT_RATIO, seed: int = DEFAULT_SEED) -> DataFrame:
    """Terms of the model fitted on the training part of a run."""
    run = train_on_split(load_training(spark, folder), ratio, seed)
    return ops.coefficients_frame(run.model, run.features, spark)


def cross_validate_regression(spark: SparkSession, folder: str, k: int = 5, seed: int = DEFAULT_SEED) -> DataFrame:
    """Per fold: its size, and the errors on it of the model fitted on the other folds.

    Rows are numbered by a keyed hash of their id and dealt to the folds in
    turn, so sizes differ by at most one and the folds never depend on
    partitioning. A fold without rows, or without others to learn from, has null errors.
    """
    valid = valid_training_rows(load_training(spark, folder))
    features = _features(valid)
    order = hash_order_key(str(seed), "folds", encode_key([KEY]))
    numbered = rank_within(valid, [], [order.asc(), F.col(KEY).asc()], "__number")
    folds = numbered.withColumn("fold", (F.col("__number") % k + 1).cast("int"))
    parts = {row["fold"]: read_moments(row) for row in moments_by(folds, "fold", [*features, LABEL]).collect()}  # one small matrix a fold
    total = sum(part.n for part in parts.values())
    rows = []
    for fold in range(1, k + 1):
        others = combined(part for other, part in parts.items() if other != fold)
        n_test = parts[fold].n if fold in parts else 0
        errors = fit_errors(fit_moments(others), parts[fold]) if n_test and others else (None, None)
        rows.append((fold, total - n_test, n_test, *errors))
    return spark.createDataFrame(rows, "fold int, n_train long, n_test long, mse double, r2 double")


REFIT_SCHEMA = "batch int, n_new long, n_total long, mse_new double, mse_fit double"


def refit(rows: DataFrame, batch: int, state: str) -> DataFrame:
    """Adds a batch of training rows to a stored model; returns one row of ``REFIT_SCHEMA``, none if no row is usable.

    Only the batch itself is read, and from ``state`` the sums of earlier batches.
    A batch delivered again replaces its own sums. The renewed model, its terms and
    errors, is written to ``<state>/models/batch=<number>``. ``mse_new`` tests the
    model of the earlier batches on this one, which it has not seen.
    """
    spark = rows.sparkSession
    features = _features(rows)
    added = moments_by(valid_training_rows(rows).withColumn("batch", F.lit(batch)), "batch", [*features, LABEL])
    write_table(added.drop("batch"), f"{state}/sums/batch={batch}")
    stored = spark.read.schema("n long, mean array<double>, cross array<double>, batch int").parquet(f"{state}/sums")
    parts = {row["batch"]: read_moments(row) for row in stored.where(F.col("batch") <= batch).collect()}  # one small matrix a batch
    if batch not in parts:
        return spark.createDataFrame([], REFIT_SCHEMA)
    new, earlier = parts[batch], combined(part for number, part in parts.items() if number < batch)
    every = combined(parts.values())
    fit = fit_moments(every)
    mse_fit, r2_fit = fit_errors(fit, every)
    before = fit_moments(earlier) if earlier else None
    mse_new = fit_errors(before, new)[0] if before and before.unique else None
    terms = [("term", "intercept", fit.intercept), *(("term", name, float(v)) for name, v in zip(features, fit.coefficients, strict=True))]
    metrics = [("metric", name, value) for name, value in (("n", float(every.n)), ("mse", mse_fit), ("r2", r2_fit), ("mse_new", mse_new))]
    write_table(spark.createDataFrame(terms + metrics, "kind string, name string, value double").coalesce(1), f"{state}/models/batch={batch}")
    return spark.createDataFrame([(batch, new.n, every.n, mse_new, mse_fit)], REFIT_SCHEMA)


def save_model(run: TrainingRun, path: str) -> str:
    """Saves the fitted model and records its terms and metrics beside it."""
    run.model.write().overwrite().save(f"{path}/model")
    spark = run.metrics.sparkSession
    terms = ops.coefficients_frame(run.model, run.features, spark)
    summary = terms.withColumn("kind", F.lit("term")).select("kind", F.col("term").alias("name"), F.col("estimate").alias("value"))
    metrics = run.metrics.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit("metric").alias("kind"), F.lit(c).alias("name"), F.col(c).cast("double").alias("value"))
                    for c in ("n_train", "n_test", "mse", "r2")
                ]
            )
        ).alias("m")
    ).select("m.*")
    write_table(summary.unionByName(metrics).coalesce(1), f"{path}/summary")
    run.model_path = path
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(f"{path}/model")


def run_training(
    spark: SparkSession,
    training: DataFrame,
    ratio: float = DEFAULT_RATIO,
    seed: int = DEFAULT_SEED,
    work_root: str | None = None,
    model_name: str = "linear_regression",
) -> TrainingRun:
    """The whole training job, with quarantine, a stored hand-off and a saved model."""
    root = work_root or work_folder(spark, "training")
    features = _features(training)
    retention = {"retention_days": INTERMEDIATE_RETENTION_DAYS}
    quarantine = ops.invalid_rows(training, [*features, LABEL], KEY).withMetadata(KEY, retention)
    write_intermediate(quarantine, f"{root}/quarantine")
    validated = valid_training_rows(training).withMetadata(KEY, retention)
    write_intermediate(validated, f"{root}/validated")
    run = train_on_split(read_stored(spark, f"{root}/validated").drop(WRITTEN_ON), ratio, seed)
    save_model(run, f"{root}/models/{model_name}")
    return run


def train_regression(spark: SparkSession, folder: str, ratio: float = DEFAULT_RATIO, seed: int = DEFAULT_SEED) -> DataFrame:
    """n_train, n_test, mse and r2 of a whole training run."""
    return run_training(spark, load_training(spark, folder), ratio, seed).metrics


def batch_score_rows(spark: SparkSession, folder: str, model_root: str | None = None) -> DataFrame:
    """Fits on all valid training rows, saves and reloads the model, scores every scoring row."""
    training = load_training(spark, folder)
    features = _features(training)
    model = ops.fit_linear(valid_training_rows(training), features, LABEL)
    path = f"{model_root or work_folder(spark, 'scoring')}/linear_regression"
    model.write().overwrite().save(f"{path}/model")
    reloaded = load_model(path)
    scoring = read_table(spark, folder, "scoring_rows")
    ops.check_numeric(scoring, features)
    return ops.predict(reloaded, scoring, features).select(KEY, "prediction")


# --- DuckDB SQL stating what the validation and the split return -------------

_CHECKED = [*(f"x{i}" for i in range(1, 11)), "target"]

TRAINING_TABLE_VALIDATION_SQL = (
    "SELECT row_id, bad_columns FROM (SELECT row_id, concat_ws(',', "
    + ", ".join(f"CASE WHEN {c} IS NULL OR isnan({c}) OR isinf({c}) THEN '{c}' END" for c in _CHECKED)
    + ") AS bad_columns FROM training_rows) WHERE bad_columns <> ''"
)

TRAINING_SPLIT_SQL = (
    "WITH v AS (SELECT row_id FROM training_rows WHERE "
    + " AND ".join(f"{c} IS NOT NULL AND isfinite({c})" for c in _CHECKED)
    + "), k AS (SELECT row_id, CAST(('0x' || substr(sha256('0|split|' || length(CAST(row_id AS VARCHAR)) || ':' || CAST(row_id AS VARCHAR)), 1, 13)) AS BIGINT) AS h FROM v), "
    "r AS (SELECT row_id, row_number() OVER (ORDER BY h, row_id) AS rn FROM k) "
    "SELECT row_id, rn <= floor(0.8 * (SELECT COUNT(*) FROM v)) AS is_train FROM r"
)
