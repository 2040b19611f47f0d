"""Operators over device activity: extracts, address usage, recency ranking.

The consolidation groups first and reads each address once per group: the
anchor and host part depend only on the address text, so parsing after the
aggregation does the work once per (device, address) instead of once per row.
The aggregation keeps Spark's map-side partial aggregation, which matters when
one device (a cloned machine image) files a tenth of all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meridian.functions.address import with_address_fields
from meridian.functions.dates import DateLike
from meridian.operators.ranking import rank_within, top_k_within
from meridian.sources.dated import in_date_range

EXTRACT_COLUMNS = ("device_id", "client_ip_address", "client_time")
USAGE_COLUMNS = ("device_id", "client_ip_address", "ip_anchor", "ip4", "cnt", "client_time")


def extract_activity(activity: DataFrame, first: DateLike | None, last: DateLike | None) -> DataFrame:
    """Device, address and client time of every activity row filed in [first, last].

    The choice uses only the filing date, so late and clock-skewed rows stay
    with the day they were filed. Rows, repeats and nulls pass unchanged.
    """
    selected = in_date_range(activity, "event_date", first, last)
    return selected.select("device_id", "client_ip_address", F.col("event_time").alias("client_time"))


def device_ip_usage(extract: DataFrame) -> DataFrame:
    """One row per device and exact address text: use count, last time, anchor and host part."""
    grouped = extract.groupBy("device_id", "client_ip_address").agg(
        F.count(F.lit(1)).alias("cnt"), F.max("client_time").alias("client_time")
    )
    return with_address_fields(grouped).select(*USAGE_COLUMNS)


def recency_order() -> list[Column]:
    """Newest first, unknown times last; ties by address ascending, null address last."""
    return [F.col("client_time").desc_nulls_last(), F.col("client_ip_address").asc_nulls_last()]


def top_recent_ips(usage: DataFrame, k: int = 10, keys: tuple[str, ...] = ("device_id",)) -> DataFrame:
    """Each device's k most recently seen addresses, numbered ``rn`` from 1."""
    return top_k_within(usage, list(keys), recency_order(), k, "rn")


def rank_recent_ips(usage: DataFrame, keys: tuple[str, ...] = ("device_id",)) -> DataFrame:
    """Every address of each device numbered by recency, with no limit; skew-proof."""
    return rank_within(usage, list(keys), recency_order(), "rn")


def address_enrichment(activity: DataFrame) -> DataFrame:
    """Per distinct address text (null included): anchor, host part and row count."""
    grouped = activity.groupBy("client_ip_address").agg(F.count(F.lit(1)).alias("rows"))
    return with_address_fields(grouped).select("client_ip_address", "ip_anchor", "ip4", "rows")


def keep_valid_anchors(per_anchor: DataFrame) -> DataFrame:
    """Drops negative (error-coded) anchors from a per-anchor aggregate.

    The test reads an aggregate of the anchor rather than the grouping key
    itself. A filter on the key would be pushed below the aggregations onto
    the raw rows, reading every row's address instead of each distinct one.
    """
    return per_anchor.where(F.col("__valid")).drop("__valid")


def _valid_flag() -> Column:
    return F.max(F.col("ip_anchor") >= 0).alias("__valid")


def devices_by_anchor(activity: DataFrame) -> DataFrame:
    """Each distinct (device, non-negative anchor) pair, reading every distinct address of a device once."""
    addresses = activity.groupBy("device_id", "client_ip_address").agg(F.count(F.lit(1)).alias("rows"))
    pairs = with_address_fields(addresses, host=None).groupBy("device_id", "ip_anchor").agg(_valid_flag())
    return keep_valid_anchors(pairs)


def anchor_device_counts(activity: DataFrame) -> DataFrame:
    """Per non-negative anchor: distinct devices, rows and distinct address texts.

    Rows first collapse to (device, address) pairs with partial aggregation,
    and each pair's address is read once. The two distinct counts over the
    pairs are then planned by Catalyst as one expanded aggregation, so the
    activity is scanned and shuffled once.
    """
    pairs = activity.groupBy("device_id", "client_ip_address").agg(F.count(F.lit(1)).alias("rows"))
    pairs = with_address_fields(pairs, host=None)
    per_anchor = pairs.groupBy("ip_anchor").agg(
        F.countDistinct("device_id").alias("devices"),
        F.sum("rows").cast("long").alias("rows"),
        F.countDistinct("client_ip_address").alias("addresses"),
        _valid_flag(),
    )
    return keep_valid_anchors(per_anchor).select("ip_anchor", "devices", "rows", "addresses")


def weekly_address_churn(activity: DataFrame) -> DataFrame:
    """Per device and filing week (starting Monday): rows, distinct addresses, distinct anchors.

    A device that reports from many networks in one week is a cloned image
    or sits behind shared infrastructure; this sizes both before the
    consolidation runs. Stacked aggregations: (week, device, address), then
    (week, device, anchor), then (week, device), each with partial
    aggregation, so a hot device never lands whole in one task.
    """
    week = F.date_trunc("week", F.col("event_date")).cast("date")
    pairs = activity.groupBy(week.alias("week_start"), "device_id", "client_ip_address").agg(
        F.count(F.lit(1)).alias("rows")
    )
    pairs = with_address_fields(pairs, host=None)
    per_anchor = pairs.groupBy("week_start", "device_id", "ip_anchor").agg(
        F.sum("rows").alias("rows"), F.count("client_ip_address").alias("addresses")
    )
    return per_anchor.groupBy("week_start", "device_id").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.sum("addresses").cast("long").alias("addresses"),
        F.count(F.when(F.col("ip_anchor") >= 0, F.lit(1))).alias("anchors"),
    )
