"""Skew-proof ranking equals a plain window ranking, however the rows are laid out."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from meridian.operators.ranking import rank_within, top_k_within


def _rows(seed: int):
    rng = random.Random(seed)
    rows = []
    # one hot key with a third of the rows, many small keys, a null key
    for i in range(3000):
        key = "hot" if i % 3 == 0 else (None if i % 97 == 0 else f"k{rng.randrange(200)}")
        t = None if rng.random() < 0.05 else rng.randrange(10_000)
        rows.append((key, t, f"a{i:05d}"))
    return rows


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_rank_within_equals_window(spark, partitions):
    df = spark.createDataFrame(_rows(partitions), "key string, t long, addr string")
    order = [F.col("t").desc_nulls_last(), F.col("addr").asc_nulls_last()]
    got = rank_within(df.repartition(5), ["key"], order, "rn", partitions=partitions)
    want = df.withColumn("rn", F.row_number().over(Window.partitionBy("key").orderBy(*order)).cast("long"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_global_row_number(spark):
    df = spark.createDataFrame([(i % 17, i) for i in range(500)], "a int, b int")
    got = rank_within(df, [], [F.col("a").desc(), F.col("b").asc()], "pos", partitions=7)
    want = df.withColumn("pos", F.row_number().over(Window.orderBy(F.col("a").desc(), F.col("b").asc())).cast("long"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_rank_within_hot_key_spans_partitions(spark):
    df = spark.createDataFrame([("hot", i) for i in range(1000)] + [("cold", 1)], "key string, v int")
    ranked = rank_within(df, ["key"], [F.col("v").asc()], "rn", partitions=8)
    hot = sorted(r["rn"] for r in ranked.where("key = 'hot'").collect())
    assert hot == list(range(1, 1001))


def test_rank_within_empty(spark):
    df = spark.createDataFrame([], "key string, v int")
    assert rank_within(df, ["key"], [F.col("v").asc()], "rn").count() == 0


def test_top_k_plans_a_map_side_limit(spark):
    df = spark.createDataFrame([("a", i) for i in range(50)], "key string, v int")
    top = top_k_within(df, ["key"], [F.col("v").desc()], 10)
    assert top.count() == 10
    plan = top._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_recent_ips_numbering(spark, sf001):
    from meridian.plans import telemetry

    recent = telemetry.recent_device_ips(spark, sf001)
    usage_groups = {
        r[0]: r[1]
        for r in telemetry.ops.device_ip_usage(telemetry.extract_backfill_activity(spark, sf001)).groupBy("device_id").count().collect()
    }
    per_device = recent.groupBy("device_id").agg(F.collect_list("rn").alias("rns")).collect()
    assert {r["device_id"] for r in per_device} == set(usage_groups)
    for r in per_device:
        assert sorted(r["rns"]) == list(range(1, min(10, usage_groups[r["device_id"]]) + 1))


def test_consolidation_ignores_partitioning(spark, sf001):
    from meridian.plans import telemetry

    extract = telemetry.extract_backfill_activity(spark, sf001)
    a = telemetry.recent_ips_from_extract(extract)
    b = telemetry.recent_ips_from_extract(extract.repartition(17, "client_ip_address"))
    c = telemetry.recent_ips_from_extract(extract.coalesce(1))
    rows = sorted(map(tuple, a.collect()), key=str)
    assert rows == sorted(map(tuple, b.collect()), key=str) == sorted(map(tuple, c.collect()), key=str)
