"""Device telemetry jobs: activity extracts, address consolidation, scores and reports.

Each public function takes a session and the folder that holds the tables
(``app_activity``, ``device_scores``, ...) and returns a DataFrame. Dates
default to what the data hold: the run date defaults to the day after the
latest filed day (found with a one-column aggregate before the plan is
built, so the range reaches the scan as literals), and ranges default to
every day present.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.functions.dates import DateLike, as_date, day_after_latest, run_range
from meridian.functions.hashing import fresh_secret
from meridian.operators import activity as activity_ops
from meridian.operators import telemetry as ops
from meridian.operators.privacy import PrivacyOptions, private_count
from meridian.operators.privacy import bound_contributions as bound_rows
from meridian.operators.scores import attach_scores, distinct_score_texts, score_values
from meridian.operators.scores import score_join_diagnostics as join_diagnostics
from meridian.operators.scores import score_verdict_consistency as verdict_consistency
from meridian.session import work_folder
from meridian.sinks.writers import OUTPUT_RETENTION_DAYS, retention_report, stored_dates, write_dates
from meridian.sources.dated import in_date_range
from meridian.sources.tables import read_table

ACTIVITY = "app_activity"
ACTIVITY_COLUMNS = ("device_id", "client_ip_address", "event_time", "event_date")


def load_activity(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ACTIVITY, ACTIVITY_COLUMNS)


def default_run_date(activity: DataFrame) -> DateLike:
    return day_after_latest(activity, "event_date")


def activity_in_range(spark: SparkSession, folder: str, first: DateLike | None = None, last: DateLike | None = None) -> DataFrame:
    return in_date_range(load_activity(spark, folder), "event_date", first, last)


# --- extracts ---------------------------------------------------------------


def extract_for_run(activity: DataFrame, run_date: DateLike, mode: str) -> DataFrame:
    """The extract of one run: daily (the day before) or backfill (the 31 days before)."""
    first, last = run_range(run_date, mode)
    return ops.extract_activity(activity, first, last)


def extract_daily_activity(spark: SparkSession, folder: str, run_date: DateLike | None = None) -> DataFrame:
    """Daily extract: device, address and client time of the rows filed the day before the run date."""
    activity = load_activity(spark, folder)
    return extract_for_run(activity, run_date if run_date is not None else default_run_date(activity), "daily")


def extract_backfill_activity(spark: SparkSession, folder: str, run_date: DateLike | None = None) -> DataFrame:
    """Backfill extract: the rows filed in the 31 days before the run date."""
    activity = load_activity(spark, folder)
    return extract_for_run(activity, run_date if run_date is not None else default_run_date(activity), "backfill")


# --- consolidation ----------------------------------------------------------


def recent_ips_from_extract(extract: DataFrame, k: int = 10) -> DataFrame:
    """Each device's k most recent addresses, with counts, anchor and host part."""
    return ops.top_recent_ips(ops.device_ip_usage(extract), k)


def recent_device_ips(
    spark: SparkSession,
    folder: str,
    run_date: DateLike | None = None,
    mode: str = "backfill",
    k: int = 10,
) -> DataFrame:
    """The consolidation: each device's ten most recently seen addresses in the run's range."""
    activity = load_activity(spark, folder)
    run_date = run_date if run_date is not None else default_run_date(activity)
    return recent_ips_from_extract(extract_for_run(activity, run_date, mode), k)


def device_ip_usage(spark: SparkSession, folder: str, first: DateLike | None = None, last: DateLike | None = None) -> DataFrame:
    """Per device and exact address text over a filing-date range: count, last time, anchor, host part."""
    return ops.device_ip_usage(ops.extract_activity(load_activity(spark, folder), first, last))


def rank_device_ips(spark: SparkSession, folder: str, first: DateLike | None = None, last: DateLike | None = None) -> DataFrame:
    """Every address of each device in a range, ranked by recency without a limit."""
    return ops.rank_recent_ips(device_ip_usage(spark, folder, first, last))


def address_anchor_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct address text: its /24 anchor and host part (or error codes) and row count."""
    return ops.address_enrichment(load_activity(spark, folder))


def anchor_device_counts(spark: SparkSession, folder: str, first: DateLike | None = None, last: DateLike | None = None) -> DataFrame:
    """Per /24 anchor: distinct devices, rows and distinct address texts, to reveal shared networks."""
    return ops.anchor_device_counts(activity_in_range(spark, folder, first, last))


# --- sketches and reports ---------------------------------------------------


def device_address_churn(spark: SparkSession, folder: str, first: DateLike | None = None, last: DateLike | None = None) -> DataFrame:
    """Per device and filing week: rows, distinct address texts and distinct valid anchors."""
    return ops.weekly_address_churn(activity_in_range(spark, folder, first, last))


def approx_anchor_device_counts(spark: SparkSession, folder: str, first: DateLike | None = None, last: DateLike | None = None) -> DataFrame:
    """Approximate distinct devices per /24 anchor from mergeable sketches."""
    return activity_ops.approx_anchor_devices(activity_in_range(spark, folder, first, last))


def store_daily_anchor_sketches(
    spark: SparkSession, folder: str, sketch_root: str, first: DateLike | None = None, last: DateLike | None = None
) -> None:
    """Writes per-day, per-anchor device sketches for the days in range, replacing those that are stored."""
    sketches = activity_ops.daily_anchor_sketches(activity_in_range(spark, folder, first, last))
    days = stored_dates(spark, sketch_root, "event_date")
    low, high = (None if d is None else spark.range(1).select(as_date(d)).first()[0] for d in (first, last))
    days = {d for d in days if (low is None or d >= low) and (high is None or d <= high)}
    write_dates(sketches, sketch_root, "event_date", days, ["ip_anchor"])


def approx_anchor_devices_from_sketches(
    spark: SparkSession, sketch_root: str, first: DateLike | None = None, last: DateLike | None = None
) -> DataFrame:
    """Approximate distinct devices per anchor over a range, merged from stored daily sketches."""
    stored = in_date_range(spark.read.parquet(sketch_root), "event_date", first, last)
    return activity_ops.merge_anchor_sketches(stored)


def daily_anchor_sketches(spark: SparkSession, folder: str) -> DataFrame:
    """Stores a device sketch per filing day and /24 anchor in a new work folder; returns them with their estimates."""
    root = work_folder(spark, "anchor-sketches")
    store_daily_anchor_sketches(spark, folder, root)
    stored = spark.read.schema("ip_anchor bigint, sketch binary, event_date date").parquet(root)
    return stored.select("event_date", "ip_anchor", "sketch", activity_ops.sketch_estimate("sketch").alias("approx_devices"))


def approx_daily_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Per filing day: exact rows and approximate distinct devices."""
    return activity_ops.approx_daily_devices(load_activity(spark, folder))


def approx_device_activity_quantiles(spark: SparkSession, folder: str, first: DateLike | None = None, last: DateLike | None = None) -> DataFrame:
    """Approximate median, 90th and 99th percentile of rows per device, and the exact maximum."""
    return activity_ops.device_activity_quantiles(activity_in_range(spark, folder, first, last))


def activity_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per filing day: missing, malformed and repeated values, and out-of-day client times."""
    return activity_ops.quality_report(load_activity(spark, folder))


def activity_retention(
    spark: SparkSession,
    folder: str,
    as_of: DateLike | None = None,
    retention_days: int = OUTPUT_RETENTION_DAYS,
) -> DataFrame:
    """Per filing day: rows, and whether it has expired as of a date (default: the day after the latest)."""
    activity = load_activity(spark, folder)
    as_of = as_of if as_of is not None else default_run_date(activity)
    return retention_report(activity, "event_date", as_of, retention_days)


# --- scores -----------------------------------------------------------------


def attach_device_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every mapping row with its device's score, percentile and verdict (null when unscored)."""
    return attach_scores(read_table(spark, folder, "device_mapping"), read_table(spark, folder, "device_scores"))


def coerce_score_text(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct score text: rows carrying it and its lenient numeric value."""
    return distinct_score_texts(read_table(spark, folder, "device_scores"))


def score_join_diagnostics(spark: SparkSession, folder: str) -> DataFrame:
    """Coverage, repeated ids, orphans and output size of the score join."""
    return join_diagnostics(read_table(spark, folder, "device_mapping"), read_table(spark, folder, "device_scores"))


def score_verdict_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Per score decile of the feed: rows and the split of the upstream verdict."""
    return verdict_consistency(read_table(spark, folder, "device_scores"))


def recent_ips_with_scores(
    spark: SparkSession,
    folder: str,
    run_date: DateLike | None = None,
    mode: str = "backfill",
    k: int = 10,
) -> DataFrame:
    """Each device's ten most recent addresses with the device's score rows attached."""
    recent = recent_device_ips(spark, folder, run_date, mode, k)
    scores = score_values(read_table(spark, folder, "device_scores")).withColumnRenamed("device_id", "score_device_id")
    joined = recent.join(scores, recent["device_id"] == scores["score_device_id"], "left")
    return joined.drop("score_device_id")


# --- privacy over activity --------------------------------------------------


def bounded_subject_contributions(
    spark: SparkSession, folder: str, k: int = 10, secret: str | None = None
) -> DataFrame:
    """At most k randomly chosen activity rows per device, the bound a private count needs."""
    return bound_rows(load_activity(spark, folder), "device_id", k, secret or fresh_secret())


def private_anchor_device_counts(
    spark: SparkSession,
    folder: str,
    first: DateLike | None = None,
    last: DateLike | None = None,
    epsilon: float = 1.0,
    delta: float = 1e-5,
    k: int = 10,
    secret: str | None = None,
) -> DataFrame:
    """Private count of distinct devices per /24 anchor; each device counts toward at most k anchors."""
    pairs = ops.devices_by_anchor(activity_in_range(spark, folder, first, last))
    options = PrivacyOptions(epsilon=epsilon, delta=delta, max_rows_per_subject=k, clamp_counts=False)
    return private_count(pairs, ["ip_anchor"], "device_id", secret or fresh_secret(), options, "private_devices")


# --- several run dates in one job -------------------------------------------


def recent_ips_for_run_dates(activity: DataFrame, run_dates: DataFrame, mode: str, k: int = 10) -> DataFrame:
    """The consolidation for many run dates in one pass, ``run_date`` in every key.

    Rows first collapse to (day, device, address) usage, so a row that falls
    in the ranges of several run dates is carried forward as one aggregate,
    not copied. Each day's aggregate then maps to the run dates whose range
    holds it (1 in daily mode, up to 31 in backfill mode) through an
    equi-join on the run date against the list of run dates.
    """
    span = 1 if mode.lower() == "daily" else 31
    if mode.lower() not in ("daily", "backfill"):
        raise ValueError(f"mode must be 'daily' or 'backfill', not {mode!r}")
    daily = activity.groupBy("event_date", "device_id", "client_ip_address").agg(
        F.count(F.lit(1)).alias("cnt"), F.max("event_time").alias("client_time")
    )
    candidates = daily.withColumn("run_date", F.explode(F.sequence(F.date_add("event_date", 1), F.date_add("event_date", span))))
    dates = run_dates.select(F.col("run_date").cast("date").alias("run_date")).distinct()
    usage = candidates.join(dates, "run_date")
    if span > 1:  # in daily mode a run date has one day, which is aggregated already
        usage = usage.groupBy("run_date", "device_id", "client_ip_address").agg(
            F.sum("cnt").alias("cnt"), F.max("client_time").alias("client_time")
        )
    usage = ops.with_address_fields(usage.withColumn("cnt", F.col("cnt").cast("long"))).select(
        "run_date", "device_id", "client_ip_address", "ip_anchor", "ip4", "cnt", "client_time"
    )
    return ops.top_recent_ips(usage, k, keys=("run_date", "device_id"))


def run_dates_frame(spark: SparkSession, run_dates: Sequence[DateLike]) -> DataFrame:
    """A one-column table of run dates from a list given by the caller."""
    return spark.createDataFrame([(str(d),) for d in run_dates], "run_date string").select(
        F.to_date("run_date").alias("run_date")
    )


def every_daily_run_date(activity: DataFrame) -> DataFrame:
    """One run date per filed day: the day after it."""
    return activity.select(F.date_add("event_date", 1).alias("run_date")).distinct()


def backfill_runs_frame(
    spark: SparkSession,
    folder: str,
    run_dates: Sequence[DateLike] | None = None,
    mode: str = "daily",
    k: int = 10,
) -> DataFrame:
    """The rows of many runs, without writing; default: a daily run for every filed day."""
    activity = load_activity(spark, folder)
    dates = run_dates_frame(spark, run_dates) if run_dates is not None else every_daily_run_date(activity)
    return recent_ips_for_run_dates(activity, dates, mode, k)


# --- DuckDB SQL stating what the queries above return ------------------------
# Over views named like the tables; run dates and ranges use the same defaults
# as the functions (the day after the latest filed day; every day present).

_SPACE = r"[\t\n\x0B\f\r ]"
_PART_TEXT = rf"^{_SPACE}*([+-]?[0-9]+){_SPACE}*$"
_NUMBER_TEXT = (
    rf"^{_SPACE}*([+-]?(?:[0-9][0-9,]*(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?){_SPACE}*$"
)


def _part_sql(col: str, i: int) -> str:
    value = f"TRY_CAST(regexp_extract(string_split({col}, '.')[{i}], '{_PART_TEXT}', 1) AS BIGINT)"
    return f"(CASE WHEN {value} BETWEEN -32768 AND 32767 THEN {value} END)"


def anchor_sql(col: str) -> str:
    """SQL for the /24 anchor of an address column."""
    a, b, c = (_part_sql(col, i) for i in (1, 2, 3))
    return (
        f"CAST(CASE WHEN {col} IS NULL OR {col} = '' THEN -1 "
        f"WHEN len(string_split({col}, '.')) <> 4 THEN -2 "
        f"WHEN {a} IS NULL OR {b} IS NULL OR {c} IS NULL THEN -3 "
        f"ELSE {a} * 65536 + {b} * 256 + {c} END AS BIGINT)"
    )


def host_part_sql(col: str) -> str:
    """SQL for the host part of an address column."""
    d = _part_sql(col, 4)
    return (
        f"CAST(CASE WHEN {col} IS NULL OR {col} = '' THEN -1 "
        f"WHEN len(string_split({col}, '.')) <> 4 THEN -2 "
        f"WHEN {d} IS NULL THEN -3 ELSE {d} END AS SMALLINT)"
    )


def lenient_double_sql(col: str) -> str:
    """SQL for the lenient numeric value of a text column."""
    v = f"TRY_CAST(replace(regexp_extract({col}, '{_NUMBER_TEXT}', 1), ',', '') AS DOUBLE)"
    return (
        f"(CASE WHEN {col} = 'NaN' THEN CAST('NaN' AS DOUBLE) "
        f"WHEN {col} = 'Infinity' THEN CAST('Infinity' AS DOUBLE) "
        f"WHEN {col} = '-Infinity' THEN CAST('-Infinity' AS DOUBLE) "
        f"WHEN isfinite({v}) THEN {v} ELSE 0.0 END)"
    )


def _usage_sql(source: str, keys: str = "device_id, client_ip_address") -> str:
    return (
        f"SELECT {keys}, {anchor_sql('client_ip_address')} AS ip_anchor, "
        f"{host_part_sql('client_ip_address')} AS ip4, COUNT(*) AS cnt, MAX(event_time) AS client_time "
        f"FROM {source} GROUP BY {keys}"
    )


_RECENCY = "ORDER BY client_time DESC NULLS LAST, client_ip_address ASC NULLS LAST"
_LATEST_DAY = "(SELECT MAX(event_date) FROM app_activity)"
_USAGE_COLUMNS = "device_id, client_ip_address, ip_anchor, ip4, cnt, client_time"

ADDRESS_ANCHOR_ENRICHMENT_SQL = (
    f"SELECT client_ip_address, {anchor_sql('client_ip_address')} AS ip_anchor, "
    f"{host_part_sql('client_ip_address')} AS ip4, COUNT(*) AS rows FROM app_activity GROUP BY client_ip_address"
)

DEVICE_IP_USAGE_SQL = _usage_sql("app_activity")

RANK_DEVICE_IPS_SQL = (
    f"SELECT {_USAGE_COLUMNS}, row_number() OVER (PARTITION BY device_id {_RECENCY}) AS rn "
    f"FROM ({DEVICE_IP_USAGE_SQL})"
)

RECENT_DEVICE_IPS_SQL = (
    f"SELECT * FROM ("
    f"SELECT {_USAGE_COLUMNS}, row_number() OVER (PARTITION BY device_id {_RECENCY}) AS rn FROM ("
    + _usage_sql(f"(SELECT * FROM app_activity WHERE event_date BETWEEN {_LATEST_DAY} - 30 AND {_LATEST_DAY})")
    + ")) WHERE rn <= 10"
)

DAILY_RECENT_DEVICE_IPS_SQL = (
    f"SELECT * FROM ("
    f"SELECT {_USAGE_COLUMNS}, row_number() OVER (PARTITION BY device_id {_RECENCY}) AS rn FROM ("
    + _usage_sql(f"(SELECT * FROM app_activity WHERE event_date = {_LATEST_DAY})")
    + ")) WHERE rn <= 10"
)

DAILY_RUNS_SQL = (
    "SELECT run_date, device_id, client_ip_address, ip_anchor, ip4, cnt, client_time, rn FROM ("
    f"SELECT *, row_number() OVER (PARTITION BY run_date, device_id {_RECENCY}) AS rn FROM ("
    + _usage_sql(
        "(SELECT *, CAST(event_date + 1 AS DATE) AS run_date FROM app_activity)",
        "run_date, device_id, client_ip_address",
    )
    + ")) WHERE rn <= 10"
)

ANCHOR_DEVICE_COUNTS_SQL = (
    "SELECT ip_anchor, COUNT(DISTINCT device_id) AS devices, COUNT(*) AS rows, "
    "COUNT(DISTINCT client_ip_address) AS addresses FROM ("
    f"SELECT device_id, client_ip_address, {anchor_sql('client_ip_address')} AS ip_anchor FROM app_activity"
    ") WHERE ip_anchor >= 0 GROUP BY ip_anchor"
)

ACTIVITY_QUALITY_REPORT_SQL = (
    "WITH d AS (SELECT event_date, COUNT(*) AS distinct_rows FROM ("
    "SELECT DISTINCT device_id, client_ip_address, event_time, event_date FROM app_activity) GROUP BY event_date), "
    "a AS (SELECT *, client_ip_address IS NOT NULL AND regexp_full_match(client_ip_address, "
    f"'{_SPACE}*') AS blank, {anchor_sql('client_ip_address')} AS anchor, "
    f"{host_part_sql('client_ip_address')} AS host FROM app_activity) "
    "SELECT a.event_date, COUNT(*) AS rows, COUNT(*) - MAX(d.distinct_rows) AS repeated_rows, "
    "COUNT(DISTINCT device_id) AS devices, "
    "COUNT(*) FILTER (WHERE client_ip_address IS NULL) AS null_address, "
    "COUNT(*) FILTER (WHERE blank) AS blank_address, "
    "COUNT(*) FILTER (WHERE client_ip_address IS NOT NULL AND NOT blank AND (anchor < 0 OR host < 0)) AS bad_address, "
    "COUNT(*) FILTER (WHERE event_time IS NULL) AS null_time, "
    "COUNT(*) FILTER (WHERE CAST(event_time AS DATE) < a.event_date) AS late_rows, "
    "COUNT(*) FILTER (WHERE CAST(event_time AS DATE) > a.event_date) AS future_rows "
    "FROM a JOIN d ON a.event_date = d.event_date GROUP BY a.event_date"
)

ACTIVITY_RETENTION_SQL = (
    f"SELECT event_date, COUNT(*) AS rows, event_date + 7 < {_LATEST_DAY} + 1 AS expired "
    "FROM app_activity GROUP BY event_date"
)

EXTRACT_DAILY_ACTIVITY_SQL = (
    "SELECT device_id, client_ip_address, event_time AS client_time FROM app_activity "
    f"WHERE event_date = {_LATEST_DAY}"
)

EXTRACT_BACKFILL_ACTIVITY_SQL = (
    "SELECT device_id, client_ip_address, event_time AS client_time FROM app_activity "
    f"WHERE event_date BETWEEN {_LATEST_DAY} - 30 AND {_LATEST_DAY}"
)

STREAMING_ACTIVITY_EXTRACT_SQL = (
    "SELECT event_date AS out_date, device_id, client_ip_address, event_time AS client_time FROM app_activity"
)

_SCORES_SQL = (
    f"SELECT device_id AS score_device_id, {lenient_double_sql('piracy_score')} AS piracy_score, "
    "piracy_score_percentile, is_pirated FROM device_scores"
)

ATTACH_DEVICE_SCORES_SQL = (
    "SELECT m.device_id, m.unique_instance_device_id, s.piracy_score, s.piracy_score_percentile, s.is_pirated "
    f"FROM device_mapping m LEFT JOIN ({_SCORES_SQL}) s ON m.device_id IS NOT DISTINCT FROM s.score_device_id"
)

COERCE_SCORE_TEXT_SQL = (
    f"SELECT piracy_score, COUNT(*) AS rows, {lenient_double_sql('piracy_score')} AS score "
    "FROM device_scores GROUP BY piracy_score"
)

SCORE_JOIN_DIAGNOSTICS_SQL = (
    "WITH m AS (SELECT device_id, COUNT(*) AS n FROM device_mapping GROUP BY device_id), "
    "s AS (SELECT device_id, COUNT(*) AS n FROM device_scores GROUP BY device_id) "
    "SELECT (SELECT COUNT(*) FROM device_mapping) AS mapping_rows, "
    "CAST((SELECT COALESCE(SUM(m.n), 0) FROM m WHERE EXISTS (SELECT 1 FROM s WHERE s.device_id IS NOT DISTINCT FROM m.device_id)) AS BIGINT) AS scored_mapping_rows, "
    "CAST((SELECT COALESCE(SUM(m.n), 0) FROM m WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.device_id IS NOT DISTINCT FROM m.device_id)) AS BIGINT) AS unscored_mapping_rows, "
    "(SELECT COUNT(*) FROM s WHERE s.n > 1) AS duplicate_score_ids, "
    "CAST((SELECT COALESCE(SUM(s.n), 0) FROM s WHERE NOT EXISTS (SELECT 1 FROM m WHERE s.device_id IS NOT DISTINCT FROM m.device_id)) AS BIGINT) AS orphan_score_rows, "
    "(SELECT COUNT(*) FROM device_mapping m2 LEFT JOIN device_scores s2 ON m2.device_id IS NOT DISTINCT FROM s2.device_id) AS output_rows"
)

RECENT_IPS_WITH_SCORES_SQL = (
    "SELECT r.*, s.piracy_score, s.piracy_score_percentile, s.is_pirated "
    f"FROM ({RECENT_DEVICE_IPS_SQL}) r LEFT JOIN ({_SCORES_SQL}) s ON r.device_id = s.score_device_id"
)

DEVICE_ADDRESS_CHURN_SQL = (
    "SELECT CAST(date_trunc('week', event_date) AS DATE) AS week_start, device_id, COUNT(*) AS rows, "
    "COUNT(DISTINCT client_ip_address) AS addresses, "
    "COUNT(DISTINCT CASE WHEN anchor >= 0 THEN anchor END) AS anchors FROM ("
    f"SELECT *, {anchor_sql('client_ip_address')} AS anchor FROM app_activity"
    ") GROUP BY 1, 2"
)

_READABLE_SCORE = (
    f"regexp_full_match(coalesce(piracy_score, ''), '{_NUMBER_TEXT}') AND NOT isnan(v) AND v BETWEEN 0 AND 1"
)

SCORE_VERDICT_CONSISTENCY_SQL = (
    f"SELECT CASE WHEN {_READABLE_SCORE} THEN least(floor(v * 10), 9) / 10.0 END AS score_bucket, "
    "COUNT(*) AS rows, COUNT(*) FILTER (WHERE is_pirated) AS pirated, "
    "COUNT(*) FILTER (WHERE NOT is_pirated) AS not_pirated, COUNT(*) FILTER (WHERE is_pirated IS NULL) AS unknown "
    f"FROM (SELECT *, {lenient_double_sql('piracy_score')} AS v FROM device_scores) GROUP BY 1"
)
