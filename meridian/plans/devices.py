"""Monthly device snapshot jobs: range reads, the monthly extract, backfills and counts.

The snapshots are a sparse set of month-end files: months that never
arrived contribute no rows and raise no error, and columns a month lacks read
as null after conformance to the fixed column list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meridian.functions.dates import DateLike, as_date, day_after_latest, month_label, month_window
from meridian.schemas import flat_schema
from meridian.sources.dated import SNAPSHOT_SCHEMA, conform, in_date_range, read_mixed_files, sparse_snapshots
from meridian.sources.tables import table_path

SNAPSHOTS = "monthly_devices"
STORED_SCHEMA = StructType([*flat_schema("snapshot_date date").fields, *SNAPSHOT_SCHEMA.fields, *flat_schema("is_cloud_managed boolean").fields])
FLAGS = (
    "is_mad",
    "has_valid_subscription",
    "used_office",
    "is_virtual_device",
    "is_domain_joined",
    "is_cloud_domain_joined",
    "is_sccm",
)
MONTHLY_COLUMNS = ("date", "device_id", "tp_id", *FLAGS)


def load_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """The snapshot files as one table, whatever columns and types each of them stores."""
    return read_mixed_files(spark, table_path(folder, SNAPSHOTS), STORED_SCHEMA)


def snapshot_range_rows(spark: SparkSession, folder: str, first: DateLike | None = None, last: DateLike | None = None) -> DataFrame:
    """Every snapshot row dated in [first, last], conformed to the fixed columns, with its date."""
    return sparse_snapshots(load_snapshots(spark, folder), first, last)


def latest_device_snapshot(spark: SparkSession, folder: str, as_of: DateLike | None = None) -> DataFrame:
    """Each device's rows from its latest snapshot on or before ``as_of`` (default: every snapshot).

    One pass ranks each device's dates; Spark drops all but the latest before the shuffle.
    """
    rows = sparse_snapshots(load_snapshots(spark, folder), None, as_of)
    latest_first = Window.partitionBy("device_id").orderBy(F.desc("snapshot_date"))
    return rows.withColumn("__rank", F.rank().over(latest_first)).where(F.col("__rank") == 1).drop("__rank")


def monthly_rows(snapshots: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Conformed snapshot rows with a tenant, labelled by month, in the monthly output's columns.

    ``carry`` names extra columns to keep in front, such as an end date.
    """
    schema = StructType([snapshots.schema["snapshot_date"], *[snapshots.schema[c] for c in carry], *SNAPSHOT_SCHEMA.fields])
    conformed = conform(snapshots, schema)
    with_tenant = conformed.where(F.col("tp_id").isNotNull())
    return with_tenant.select(*carry, month_label("snapshot_date").alias("date"), *MONTHLY_COLUMNS[1:])


def monthly_extract(snapshots: DataFrame, end_date: DateLike, months: int = 6) -> DataFrame:
    """The month-end snapshots of the N months before the end date's month, for devices with a tenant."""
    first, last = month_window(end_date, months)
    return monthly_rows(in_date_range(snapshots, "snapshot_date", first, last))


def default_end_date(snapshots: DataFrame):
    return day_after_latest(snapshots, "snapshot_date")


def extract_monthly_devices(spark: SparkSession, folder: str, end_date: DateLike | None = None, months: int = 6) -> DataFrame:
    """Monthly extract for an end date (default: the day after the latest snapshot)."""
    snapshots = load_snapshots(spark, folder)
    end_date = end_date if end_date is not None else default_end_date(snapshots)
    return monthly_extract(snapshots, end_date, months)


def tenant_monthly_device_counts(spark: SparkSession, folder: str, end_date: DateLike | None = None, months: int = 6) -> DataFrame:
    """Per month and tenant in the extract window: distinct devices and snapshot rows."""
    rows = extract_monthly_devices(spark, folder, end_date, months)
    per_device = rows.groupBy("date", "tp_id", "device_id").agg(F.count(F.lit(1)).alias("rows"))
    return per_device.groupBy("date", "tp_id").agg(
        F.count(F.lit(1)).alias("devices"), F.sum("rows").cast("long").alias("rows")
    )


def snapshot_feed_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per month-end snapshot: repeats, conflicts, joined and left devices, and empty columns.

    Months between the first and the last snapshot that never arrived appear
    with ``arrived`` false, dated their last day. Rows collapse to distinct rows, then
    to one row per device and date; a window over a device's few dates tells
    whether it was there at the snapshot before and after.
    """
    snapshots = load_snapshots(spark, folder)
    columns = snapshots.columns
    distinct = snapshots.groupBy(*columns).agg(F.count(F.lit(1)).alias("__copies"))
    filled = [f"__filled_{i}" for i in range(len(columns))]
    per_device = distinct.groupBy("snapshot_date", "device_id").agg(
        F.sum("__copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        *[F.max(F.col(c).isNotNull()).alias(f) for c, f in zip(columns, filled)],
    )
    # one row per snapshot date, so the windows and the broadcast stay small
    by_date = Window.orderBy("snapshot_date")
    dates = snapshots.select("snapshot_date").distinct().select(
        "snapshot_date", F.lag("snapshot_date").over(by_date).alias("before"), F.lead("snapshot_date").over(by_date).alias("after")
    )
    of_device = Window.partitionBy("device_id").orderBy("snapshot_date")
    seen = per_device.withColumns(
        {"seen_before": F.lag("snapshot_date").over(of_device), "seen_after": F.lead("snapshot_date").over(of_device)}
    ).join(F.broadcast(dates), "snapshot_date")
    per_date = seen.groupBy("snapshot_date").agg(
        F.sum("rows").alias("rows"),
        F.sum(F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
        F.count(F.lit(1)).alias("devices"),
        F.count_if(F.col("distinct_rows") > 1).alias("conflicting_devices"),
        F.count_if(F.col("before").isNull() | ~F.col("seen_before").eqNullSafe(F.col("before"))).alias("joined_devices"),
        F.count_if(~F.col("seen_after").eqNullSafe(F.col("after"))).alias("__leaving"),
        F.concat_ws(",", *[F.when(~F.max(f), F.lit(c)) for c, f in zip(columns, filled)]).alias("empty_columns"),
    )
    arrived = per_date.select(
        "snapshot_date",
        F.lit(True).alias("arrived"),
        "rows",
        "repeated_rows",
        "devices",
        "conflicting_devices",
        "joined_devices",
        F.coalesce(F.lag("__leaving").over(by_date), F.lit(0)).cast("long").alias("left_devices"),
        "empty_columns",
    )
    span = dates.agg(F.min("snapshot_date").alias("first"), F.max("snapshot_date").alias("last")).where("first IS NOT NULL")
    months = span.select(F.explode(F.expr("sequence(trunc(first, 'MM'), last, interval 1 month)")).alias("month"))
    missing = months.join(dates.select(F.trunc("snapshot_date", "MM").alias("month")), "month", "left_anti")
    missing = missing.select(F.last_day("month").alias("snapshot_date"), F.lit(False).alias("arrived"))
    return arrived.unionByName(missing, allowMissingColumns=True)


def end_dates_frame(spark: SparkSession, end_dates: Sequence[DateLike]) -> DataFrame:
    return spark.createDataFrame([(str(d),) for d in end_dates], "end_date string").select(
        F.to_date("end_date").alias("end_date")
    )


def every_month_end_date(snapshots: DataFrame) -> DataFrame:
    """One end date per snapshot month: the first day of the following month."""
    return snapshots.select(F.date_add("snapshot_date", 1).alias("end_date")).distinct()


def monthly_extracts_for(snapshots: DataFrame, end_dates: DataFrame, months: int = 6) -> DataFrame:
    """The monthly extract of many end dates in one pass, ``end_date`` first.

    A snapshot dated s can only fall in the window of an end date whose month
    is 1 to N months after s's month, so each row is paired with those N
    month numbers and equi-joined to the end dates (one row per requested
    date); the exact window test then runs on the pairs.
    """
    rows = snapshots.withColumn(
        "__month",
        F.explode(F.sequence(_month_number(F.col("snapshot_date")) + 1, _month_number(F.col("snapshot_date")) + months)),
    )
    if months <= 0:
        rows = snapshots.withColumn("__month", F.lit(None).cast("int")).where(F.lit(False))
    ends = end_dates.select(F.col("end_date").cast("date").alias("end_date")).distinct()
    ends = ends.withColumn("__month", _month_number(F.col("end_date")))
    paired = rows.join(ends, "__month")
    first, last = month_window(F.col("end_date"), max(months, 0))
    in_window = paired.where((F.col("snapshot_date") >= first) & (F.col("snapshot_date") <= last))
    return monthly_rows(in_window.drop("__month"), carry=("end_date",))


def _month_number(date):
    return F.year(date) * 12 + F.month(date) - 1


def monthly_devices_backfill_frame(
    spark: SparkSession, folder: str, end_dates: Sequence[DateLike] | None = None, months: int = 6
) -> DataFrame:
    """Rows of the monthly extract for many end dates (default: the month after every snapshot month)."""
    snapshots = load_snapshots(spark, folder)
    if end_dates:  # the scan reads only the months between the first and the last window
        windows = [month_window(as_date(min(map(str, end_dates))), months)[0], month_window(as_date(max(map(str, end_dates))), months)[1]]
        snapshots = in_date_range(snapshots, "snapshot_date", *windows)
    ends = end_dates_frame(spark, end_dates) if end_dates is not None else every_month_end_date(snapshots)
    return monthly_extracts_for(snapshots, ends, months)


# --- DuckDB SQL stating what the queries above return ------------------------
# End dates default to the day after the latest snapshot, as in the functions.

_SNAPSHOT_COLUMNS = ", ".join(f.name for f in SNAPSHOT_SCHEMA.fields)
_MONTHLY_SELECT = "strftime(snapshot_date, '%Y-%m') AS date, device_id, tp_id, " + ", ".join(FLAGS)
_END = "(SELECT MAX(snapshot_date) + 1 FROM monthly_devices)"

SNAPSHOT_RANGE_ROWS_SQL = f"SELECT snapshot_date, {_SNAPSHOT_COLUMNS} FROM monthly_devices"

LATEST_DEVICE_SNAPSHOT_SQL = (
    f"SELECT snapshot_date, {_SNAPSHOT_COLUMNS} FROM monthly_devices m "
    "WHERE snapshot_date = (SELECT MAX(snapshot_date) FROM monthly_devices x WHERE x.device_id = m.device_id)"
)

EXTRACT_MONTHLY_DEVICES_SQL = (
    f"SELECT {_MONTHLY_SELECT} FROM monthly_devices WHERE tp_id IS NOT NULL "
    f"AND snapshot_date BETWEEN last_day({_END} - INTERVAL 6 MONTH) AND last_day({_END} - INTERVAL 1 MONTH)"
)

TENANT_MONTHLY_DEVICE_COUNTS_SQL = (
    "SELECT date, tp_id, COUNT(DISTINCT device_id) AS devices, COUNT(*) AS rows "
    f"FROM ({EXTRACT_MONTHLY_DEVICES_SQL}) GROUP BY date, tp_id"
)

MONTHLY_DEVICES_BACKFILL_SQL = (
    f"SELECT e.end_date, {_MONTHLY_SELECT} FROM monthly_devices m "
    "JOIN (SELECT DISTINCT CAST(snapshot_date + 1 AS DATE) AS end_date FROM monthly_devices) e "
    "ON m.snapshot_date BETWEEN last_day(e.end_date - INTERVAL 6 MONTH) AND last_day(e.end_date - INTERVAL 1 MONTH) "
    "WHERE m.tp_id IS NOT NULL"
)

_STORED_COLUMNS = [f.name for f in STORED_SCHEMA.fields]

SNAPSHOT_FEED_REPORT_SQL = f"""
WITH dates AS (
    SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS before
    FROM (SELECT DISTINCT snapshot_date FROM monthly_devices)
),
present AS (SELECT DISTINCT snapshot_date, device_id FROM monthly_devices),
changed AS (SELECT DISTINCT * FROM monthly_devices),
conflicts AS (
    SELECT snapshot_date, COUNT(*) AS n
    FROM (SELECT snapshot_date, device_id FROM changed GROUP BY ALL HAVING COUNT(*) > 1) GROUP BY snapshot_date
),
joined AS (
    SELECT d.snapshot_date, COUNT(*) AS n FROM dates d JOIN present p ON p.snapshot_date = d.snapshot_date
    WHERE NOT EXISTS (SELECT 1 FROM present q WHERE q.snapshot_date = d.before AND q.device_id = p.device_id)
    GROUP BY d.snapshot_date
),
gone AS (
    SELECT d.snapshot_date, COUNT(*) AS n FROM dates d JOIN present p ON p.snapshot_date = d.before
    WHERE NOT EXISTS (SELECT 1 FROM present q WHERE q.snapshot_date = d.snapshot_date AND q.device_id = p.device_id)
    GROUP BY d.snapshot_date
),
arrived AS (
    SELECT snapshot_date, COUNT(*) AS rows, COUNT(DISTINCT device_id) AS devices,
           concat_ws(',', {", ".join(f"CASE WHEN COUNT({c}) = 0 THEN '{c}' END" for c in _STORED_COLUMNS)}) AS empty_columns
    FROM monthly_devices GROUP BY snapshot_date
),
months AS (
    SELECT unnest(generate_series(date_trunc('month', MIN(snapshot_date)), MAX(snapshot_date)::TIMESTAMP, INTERVAL 1 MONTH)) AS month
    FROM monthly_devices
)
SELECT a.snapshot_date, true AS arrived, a.rows,
       a.rows - (SELECT COUNT(*) FROM changed c WHERE c.snapshot_date = a.snapshot_date) AS repeated_rows, a.devices,
       coalesce(c.n, 0) AS conflicting_devices, coalesce(j.n, 0) AS joined_devices, coalesce(g.n, 0) AS left_devices, a.empty_columns
FROM arrived a LEFT JOIN conflicts c USING (snapshot_date) LEFT JOIN joined j USING (snapshot_date) LEFT JOIN gone g USING (snapshot_date)
UNION ALL
SELECT last_day(month), false, NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM months
WHERE month NOT IN (SELECT date_trunc('month', snapshot_date) FROM monthly_devices)
"""
