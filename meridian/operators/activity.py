"""Reports over raw activity: data quality, sizing sketches and retention.

Distinct counts that must be exact are computed as stacked aggregations
(collapse to the distinct keys, then count), which keep partial aggregation
and never hold a whole group in one task. Approximate counts use mergeable
HyperLogLog sketches, so per-day sketches can be stored and combined over any
range without rereading the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meridian.functions.address import is_blank, with_address_fields

# HyperLogLog sketch sizes (log2 of the register count): 14 gives about 0.8%
# relative standard error, 12 about 1.6%. Small sets stay in an exact list mode.
DAILY_SKETCH_LG_K = 14
ANCHOR_SKETCH_LG_K = 12


def quality_report(activity: DataFrame) -> DataFrame:
    """Per filing day: missing, malformed and repeated values, and out-of-day client times."""
    distinct = activity.groupBy("event_date", "device_id", "client_ip_address", "event_time").agg(
        F.count(F.lit(1)).alias("copies")
    )
    distinct = with_address_fields(distinct)
    address = F.col("client_ip_address")
    blank = address.isNotNull() & is_blank(address)
    bad = address.isNotNull() & ~blank & ((F.col("ip_anchor") < 0) | (F.col("ip4") < 0))
    time_day = F.to_date(F.col("event_time"))
    copies = F.col("copies")

    def weighted(cond):
        return F.sum(F.when(cond, copies).otherwise(0))

    per_device = distinct.groupBy("event_date", "device_id").agg(
        F.sum(copies).alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        weighted(address.isNull()).alias("null_address"),
        weighted(blank).alias("blank_address"),
        weighted(bad).alias("bad_address"),
        weighted(F.col("event_time").isNull()).alias("null_time"),
        weighted(time_day < F.col("event_date")).alias("late_rows"),
        weighted(time_day > F.col("event_date")).alias("future_rows"),
    )
    counts = ["null_address", "blank_address", "bad_address", "null_time", "late_rows", "future_rows"]
    daily = per_device.groupBy("event_date").agg(
        F.sum("rows").alias("rows"),
        F.sum("distinct_rows").alias("distinct_rows"),
        F.count(F.lit(1)).alias("devices"),
        *[F.sum(c).alias(c) for c in counts],
    )
    return daily.select(
        "event_date",
        F.col("rows").cast("long").alias("rows"),
        (F.col("rows") - F.col("distinct_rows")).cast("long").alias("repeated_rows"),
        F.col("devices").cast("long").alias("devices"),
        *[F.col(c).cast("long").alias(c) for c in counts],
    )


def daily_device_sketches(activity: DataFrame, lg_k: int = DAILY_SKETCH_LG_K) -> DataFrame:
    """Per filing day: exact row count and a HyperLogLog sketch of its device ids."""
    return activity.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("rows"), F.hll_sketch_agg("device_id", lg_k).alias("devices_sketch")
    )


def sketch_estimate(sketch: str) -> Column:
    """The sketch's estimate, computed from its registers alone.

    Passing the sketch through a union makes the estimate ignore the order in
    which values arrived, so the same set of ids always gives the same number.
    """
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch, True)).cast("long")


def approx_daily_devices(activity: DataFrame) -> DataFrame:
    """Per filing day: exact rows and an estimate of distinct devices."""
    sketches = daily_device_sketches(activity)
    return sketches.select("event_date", "rows", sketch_estimate("devices_sketch").alias("approx_devices"))


def approx_anchor_devices(activity: DataFrame, lg_k: int = ANCHOR_SKETCH_LG_K) -> DataFrame:
    """Per non-negative anchor: an estimate of its distinct devices.

    Rows collapse to (device, address) pairs first (partial aggregation), each
    pair's address is read once, and each anchor then gets a HyperLogLog
    sketch of its devices: at most a few kilobytes however many devices share
    the network. The sketches are mergeable, so per-day sketch tables can be
    stored and combined over long ranges.
    """
    pairs = activity.groupBy("device_id", "client_ip_address").agg(F.count(F.lit(1)).alias("rows"))
    anchored = with_address_fields(pairs, host=None)
    sketches = anchored.groupBy("ip_anchor").agg(
        F.hll_sketch_agg("device_id", lg_k).alias("sketch"), F.max(F.col("ip_anchor") >= 0).alias("__valid")
    )
    valid = sketches.where(F.col("__valid"))
    return valid.select("ip_anchor", sketch_estimate("sketch").alias("approx_devices"))


def daily_anchor_sketches(activity: DataFrame, lg_k: int = ANCHOR_SKETCH_LG_K) -> DataFrame:
    """Per filing day and non-negative anchor: a HyperLogLog sketch of its device ids.

    Stored once per day, these answer distinct-device questions over any
    range by merging sketches, without reading the activity again.
    """
    pairs = activity.groupBy("event_date", "device_id", "client_ip_address").agg(F.count(F.lit(1)).alias("rows"))
    anchored = with_address_fields(pairs, host=None)
    sketches = anchored.groupBy("event_date", "ip_anchor").agg(
        F.hll_sketch_agg("device_id", lg_k).alias("sketch"), F.max(F.col("ip_anchor") >= 0).alias("__valid")
    )
    return sketches.where(F.col("__valid")).select("event_date", "ip_anchor", "sketch")


def merge_anchor_sketches(sketches: DataFrame) -> DataFrame:
    """Per anchor: the distinct-device estimate of the union of its stored daily sketches."""
    merged = sketches.groupBy("ip_anchor").agg(F.hll_union_agg("sketch", True).alias("sketch"))
    return merged.select("ip_anchor", sketch_estimate("sketch").alias("approx_devices"))


def device_activity_quantiles(activity: DataFrame, levels=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of rows per device, plus the exact maximum as q = 1.0."""
    per_device = activity.groupBy("device_id").agg(F.count(F.lit(1)).alias("n"))
    summary = per_device.agg(
        F.percentile_approx("n", list(levels), accuracy).alias("values"), F.max("n").alias("top")
    )
    qs = F.array(*[F.lit(float(q)) for q in levels], F.lit(1.0))
    values = F.concat(F.col("values"), F.array(F.col("top")))
    zipped = summary.select(F.explode(F.arrays_zip(qs.alias("q"), values.alias("value"))).alias("z"))
    return zipped.select(F.col("z.q").alias("q"), F.col("z.value").cast("long").alias("value"))
