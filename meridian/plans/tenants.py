"""Reports that join devices, their tenants and the upstream scores, and a model that predicts missing scores.

Device ids match as exact text. Repeated rows never change a report: every
table collapses to distinct keys before it is joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.functions.dates import DateLike
from meridian.functions.numbers import readable_double
from meridian.operators import regression
from meridian.operators.telemetry import devices_by_anchor
from meridian.plans.devices import FLAGS, extract_monthly_devices, latest_device_snapshot
from meridian.plans.regression import KEY, LABEL, TrainingRun, save_model, train_on_split
from meridian.plans.telemetry import activity_in_range, anchor_sql, lenient_double_sql, load_activity
from meridian.session import work_folder
from meridian.sinks.writers import INTERMEDIATE_RETENTION_DAYS, WRITTEN_ON, write_intermediate, write_table
from meridian.sources.tables import read_stored, read_table


def device_tenants(spark: SparkSession, folder: str, as_of: DateLike | None) -> DataFrame:
    """The distinct tenants of each device's latest snapshot; devices without a tenant are absent."""
    latest = latest_device_snapshot(spark, folder, as_of)
    return latest.where(F.col("tp_id").isNotNull()).select("device_id", "tp_id").distinct()


def device_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per scored device: whether any of its score rows calls it pirated."""
    scores = read_table(spark, folder, "device_scores").where(F.col("device_id").isNotNull())
    return scores.groupBy("device_id").agg(F.coalesce(F.max("is_pirated"), F.lit(False)).alias("flagged"))


def tenant_piracy_report(spark: SparkSession, folder: str, as_of: DateLike | None = None) -> DataFrame:
    """Per tenant as of a date (default: the latest snapshot): devices, instances, and how many are scored or flagged."""
    instances = read_table(spark, folder, "device_mapping").select("device_id", "unique_instance_device_id").distinct()
    rows = (
        device_tenants(spark, folder, as_of)
        .join(device_verdicts(spark, folder), "device_id", "left")
        .join(instances, "device_id", "left")
    )
    device, instance, flagged = F.col("device_id"), F.col("unique_instance_device_id"), F.col("flagged")
    return rows.groupBy("tp_id").agg(
        F.countDistinct(device).alias("devices"),
        F.countDistinct(instance).alias("instances"),
        F.countDistinct(F.when(flagged.isNotNull(), device)).alias("scored_devices"),
        F.countDistinct(F.when(flagged, device)).alias("flagged_devices"),
        F.countDistinct(F.when(flagged, instance)).alias("flagged_instances"),
    )


def network_attribution_report(
    spark: SparkSession, folder: str, first: DateLike | None = None, last: DateLike | None = None
) -> DataFrame:
    """Per /24 anchor: its devices, the tenant with the most of them, and flagged devices with and without a tenant.

    Tenants are those of the latest snapshot on or before ``last`` (default:
    the latest filed day). A device with two tenants counts for both, but once
    as a device: only the row of its smallest tenant is ``counted``.
    """
    if last is None:
        last = load_activity(spark, folder).agg(F.max("event_date")).first()[0]
    of_device = Window.partitionBy("device_id").orderBy("tp_id")
    tenants = device_tenants(spark, folder, last).withColumn("counted", F.row_number().over(of_device) == 1)
    rows = (
        devices_by_anchor(activity_in_range(spark, folder, first, last))
        .join(tenants, "device_id", "left")
        .join(device_verdicts(spark, folder).where("flagged"), "device_id", "left")
    )
    counted = F.coalesce("counted", F.lit(True))
    per_tenant = rows.groupBy("ip_anchor", "tp_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(counted).alias("devices"), F.count_if(counted & F.col("flagged")).alias("flagged")
    )
    has_tenant = F.col("tp_id").isNotNull()
    top = F.min(F.when(has_tenant, F.struct((-F.col("n")).alias("n"), "tp_id")))
    return per_tenant.groupBy("ip_anchor").agg(
        F.sum("devices").alias("devices"),
        F.sum(F.when(has_tenant, F.col("devices")).otherwise(0)).alias("tenant_devices"),
        F.count("tp_id").alias("tenants"),
        top["tp_id"].alias("top_tp_id"),
        F.coalesce(-top["n"], F.lit(0)).cast("long").alias("top_tp_devices"),
        F.sum("flagged").alias("flagged_devices"),
        F.sum(F.when(has_tenant, 0).otherwise(F.col("flagged"))).cast("long").alias("flagged_without_tenant"),
    )


def device_features(spark: SparkSession, folder: str, end_date: DateLike | None = None, months: int = 6) -> DataFrame:
    """Per device of the monthly extract: the mean of each flag and of its readable scores from 0 to 1."""
    means = [F.avg(F.col(c).cast("int")).alias(c) for c in FLAGS]
    devices = extract_monthly_devices(spark, folder, end_date, months).groupBy("device_id").agg(*means)
    value = readable_double("piracy_score")
    scores = read_table(spark, folder, "device_scores").select("device_id", value.alias("score"))
    scores = scores.where(F.col("score").between(0.0, 1.0)).groupBy("device_id").agg(F.avg("score").alias("score"))
    return devices.join(scores, "device_id", "left")


def predict_device_scores(
    spark: SparkSession,
    folder: str,
    end_date: DateLike | None = None,
    months: int = 6,
    work_root: str | None = None,
    model_name: str = "device_score",
) -> DataFrame:
    """Each commercial device's score and the value a linear model of its flags predicts.

    Devices with a score and no missing flag form the training set, which is
    stored for 15 days. Errors are measured on a held-out fifth of it; the model is then
    fitted on all of it and saved with its terms and those errors. Without any
    training device every prediction is null.
    """
    root = work_root or work_folder(spark, "device-scores")
    write_table(device_features(spark, folder, end_date, months), f"{root}/devices")
    devices = read_stored(spark, f"{root}/devices")
    training = devices.dropna().select(F.col("device_id").alias(KEY), *FLAGS, F.col("score").alias(LABEL))
    write_intermediate(training.withMetadata(KEY, {"retention_days": INTERMEDIATE_RETENTION_DAYS}), f"{root}/training")
    training = read_stored(spark, f"{root}/training").drop(WRITTEN_ON)
    n = training.count()
    if n == 0:
        return devices.select("device_id", "score", F.lit(None).cast("double").alias("prediction"))
    features = list(FLAGS)
    if n > 1:
        run = train_on_split(training)
        run.model = regression.fit_linear(training, features, LABEL)
    else:  # a single device leaves nothing to hold out
        no_errors = spark.sql("SELECT 1L AS n_train, 0L AS n_test, CAST(NULL AS DOUBLE) AS mse, CAST(NULL AS DOUBLE) AS r2")
        run = TrainingRun(regression.fit_linear(training, features, LABEL), features, training, training.limit(0), no_errors)
    save_model(run, f"{root}/models/{model_name}")
    return regression.predict(run.model, devices, features).select("device_id", "score", "prediction")


# --- DuckDB SQL stating what the reports return -------------------------------

_TENANTS = (
    "SELECT DISTINCT device_id, tp_id FROM monthly_devices m WHERE tp_id IS NOT NULL AND snapshot_date = "
    "(SELECT MAX(snapshot_date) FROM monthly_devices x WHERE x.device_id = m.device_id{until})"
)
_FLAGGED = "(SELECT device_id FROM device_scores WHERE is_pirated AND device_id IS NOT NULL)"

TENANT_PIRACY_REPORT_SQL = f"""
WITH t AS ({_TENANTS.format(until="")})
SELECT tp_id, COUNT(DISTINCT t.device_id) AS devices, COUNT(DISTINCT unique_instance_device_id) AS instances,
       COUNT(DISTINCT s.device_id) AS scored_devices,
       COUNT(DISTINCT CASE WHEN is_pirated THEN t.device_id END) AS flagged_devices,
       COUNT(DISTINCT CASE WHEN is_pirated THEN unique_instance_device_id END) AS flagged_instances
FROM t LEFT JOIN device_mapping m ON t.device_id = m.device_id LEFT JOIN device_scores s ON t.device_id = s.device_id
GROUP BY tp_id
"""

NETWORK_ATTRIBUTION_REPORT_SQL = f"""
WITH t AS ({_TENANTS.format(until=" AND x.snapshot_date <= (SELECT MAX(event_date) FROM app_activity)")}),
a AS (SELECT DISTINCT device_id, {anchor_sql("client_ip_address")} AS ip_anchor FROM app_activity),
r AS (SELECT ip_anchor, a.device_id, tp_id, a.device_id IN {_FLAGGED} AS flagged FROM a LEFT JOIN t USING (device_id) WHERE ip_anchor >= 0),
top AS (
    SELECT ip_anchor, tp_id, n, row_number() OVER (PARTITION BY ip_anchor ORDER BY n DESC, tp_id) AS rn
    FROM (SELECT ip_anchor, tp_id, COUNT(*) AS n FROM r WHERE tp_id IS NOT NULL GROUP BY ip_anchor, tp_id)
)
SELECT r.ip_anchor, COUNT(DISTINCT device_id) AS devices, COUNT(DISTINCT CASE WHEN r.tp_id IS NOT NULL THEN device_id END) AS tenant_devices,
       COUNT(DISTINCT r.tp_id) AS tenants, MAX(top.tp_id) AS top_tp_id, coalesce(MAX(top.n), 0) AS top_tp_devices,
       COUNT(DISTINCT CASE WHEN flagged THEN device_id END) AS flagged_devices,
       COUNT(DISTINCT CASE WHEN flagged AND r.tp_id IS NULL THEN device_id END) AS flagged_without_tenant
FROM r LEFT JOIN top ON r.ip_anchor = top.ip_anchor AND top.rn = 1 GROUP BY r.ip_anchor
"""

# Without the predictions, which any equally good fit may give differently.
DEVICE_SCORES_SQL = f"""
SELECT device_id, score FROM (SELECT DISTINCT device_id FROM monthly_devices
    WHERE tp_id IS NOT NULL AND snapshot_date BETWEEN last_day((SELECT MAX(snapshot_date) + 1 FROM monthly_devices) - INTERVAL 6 MONTH)
    AND (SELECT MAX(snapshot_date) FROM monthly_devices))
LEFT JOIN (SELECT device_id, AVG(v) AS score FROM (
    SELECT device_id, {lenient_double_sql("piracy_score")} AS v, piracy_score FROM device_scores)
    WHERE v BETWEEN 0 AND 1 AND (v > 0 OR regexp_matches(piracy_score, '^[ ]*[+-]?[0.]*0[0.]*([eE].*)?[ ]*$')) GROUP BY device_id) USING (device_id)
"""
