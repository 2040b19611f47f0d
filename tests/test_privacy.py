"""Private counts: thresholds, noise distribution, repeatability, contribution bounds."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from meridian.functions.hashing import discrete_laplace, encode_key
from meridian.operators.privacy import PrivacyOptions, bound_contributions, censor_threshold, private_count
from meridian.plans import census
from tests.conftest import data_root
from tests.frames import duckdb_rows

SECRET = "fixed-test-secret"  # made up for the test; real releases draw a fresh one


def test_thresholds():
    assert censor_threshold(1.0, 1e-5, 1) == 13
    assert censor_threshold(1.0, 1e-5, 10) == 142


def test_noise_distribution(spark):
    keys = spark.range(40_000).select(F.col("id").cast("string").alias("k"))
    z = keys.select(discrete_laplace(SECRET, encode_key(["k"]), 1.0).alias("z"))
    stats = z.agg(F.avg("z"), F.var_pop("z"), F.avg((F.col("z") == 0).cast("double")), F.max(F.abs("z"))).first()
    mean, var, zero_share, largest = stats
    assert abs(mean) < 4 * math.sqrt(1.84 / 40_000)
    assert abs(var - 1.84) < 0.08
    assert abs(zero_share - 0.462) < 0.01
    assert largest <= 20


def test_noise_repeatable_and_partition_independent(spark, sf001):
    a = census.private_demographic_counts(spark, sf001, secret=SECRET)
    people = spark.read.parquet(os.path.join(sf001, "people.parquet")).repartition(13)
    b = private_count(people, census.DIMS, "person_id", SECRET, census.OPTIONS_OFF)
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)
    c = census.private_demographic_counts(spark, sf001, secret=SECRET + "x")
    assert sorted(map(tuple, a.collect()), key=str) != sorted(map(tuple, c.collect()), key=str)


def test_noise_matches_duckdb(spark, sf001):
    """The same keyed hash in DuckDB reproduces every noisy count exactly."""
    got = census.private_demographic_counts(spark, sf001, secret=SECRET)
    dims = census.DIMS
    key = " || '|' || ".join(f"coalesce(length(CAST({d} AS VARCHAR)) || ':' || CAST({d} AS VARCHAR), '~')" for d in dims)

    def u(stream):
        h = f"sha256('{SECRET}|{stream}|' || {key})"
        return f"((CAST(('0x' || substr({h}, 1, 13)) AS BIGINT) + 0.5) / 4503599627370496.0)"

    sql = (
        f"SELECT {', '.join(dims)}, COUNT(person_id) + CAST(floor(-ln({u('noise-a')})) AS BIGINT) "
        f"- CAST(floor(-ln({u('noise-b')})) AS BIGINT) AS private_cnt FROM people GROUP BY {', '.join(dims)}"
    )
    want = {tuple(r[:-1]): r[-1] for r in duckdb_rows(sf001, sql)}
    have = {tuple(r[:-1]): r[-1] for r in got.collect()}
    assert have == want


def test_private_demographic_checks(spark, sf001):
    cnt = census.subject_counts_by_dimensions(spark, sf001)
    priv = census.private_demographic_counts(spark, sf001)
    a, b = cnt.alias("a"), priv.alias("b")
    cond = None
    for d in census.DIMS:
        c = F.col(f"a.{d}").eqNullSafe(F.col(f"b.{d}"))
        cond = c if cond is None else cond & c
    joined = a.join(b, cond, "full_outer")
    rows = joined.select(F.col("a.cnt"), F.col("b.private_cnt")).collect()
    assert all(r[0] is not None and r[1] is not None for r in rows)
    diffs = [r[1] - r[0] for r in rows]
    g = len(diffs)
    assert max(abs(d) for d in diffs) <= 20
    assert abs(sum(diffs) / g) <= 4 * math.sqrt(1.84 / g)
    assert abs(sum(d == 0 for d in diffs) / g - 0.462) <= 0.05


def test_protected_and_clamped(spark, sf001):
    tau = censor_threshold(1.0, 1e-5, 1)
    prot = census.private_counts_protected(spark, sf001, secret=SECRET).collect()
    assert all(r["private_cnt"] >= tau for r in prot)
    clamped = census.private_counts_clamped(spark, sf001, secret=SECRET)
    raw = census.private_demographic_counts(spark, sf001, secret=SECRET)
    want = {tuple(r[:-1]): max(0, r[-1]) for r in raw.collect()}
    assert {tuple(r[:-1]): r[-1] for r in clamped.collect()} == want


def test_censoring_publishes_large_cells(spark):
    # made-up subjects: one cell of 200 people, one of 3
    rows = [(i, "big") for i in range(200)] + [(1000 + i, "small") for i in range(3)]
    df = spark.createDataFrame(rows, "pid long, cell string")
    out = {r["cell"]: r["private_cnt"] for r in private_count(df, ["cell"], "pid", SECRET, PrivacyOptions()).collect()}
    assert "big" in out and "small" not in out


def test_bound_contributions(spark):
    # made-up rows: device a has 30 rows including 10 copies of one row, b has 3
    rows = [("a", f"x{i}") for i in range(20)] + [("a", "dup")] * 10 + [("b", "y1"), ("b", "y2"), ("b", "y2")]
    df = spark.createDataFrame(rows, "device string, v string")
    kept = bound_contributions(df, "device", 5, SECRET)
    counts = {r[0]: r[1] for r in kept.groupBy("device").count().collect()}
    assert counts == {"a": 5, "b": 3}
    again = bound_contributions(df.repartition(7), "device", 5, SECRET)
    assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, again.collect()))
    original = {}
    for r in rows:
        original[r] = original.get(r, 0) + 1
    for device, value, n in kept.groupBy("device", "v").count().collect():
        assert n <= original[(device, value)]


def test_bound_contributions_uniform_over_copies(spark):
    # made-up: per device, one value copied 3 times and 3 distinct values; keep 1 of 6
    rows = []
    for d in range(3000):
        rows += [(f"d{d}", "copy")] * 3 + [(f"d{d}", f"u{j}") for j in range(3)]
    df = spark.createDataFrame(rows, "device string, v string")
    kept = bound_contributions(df, "device", 1, SECRET)
    share = kept.where(F.col("v") == "copy").count() / 3000
    assert abs(share - 0.5) < 0.04


@pytest.mark.parametrize("name", ["private_total_comparison", "private_comparison_by_married", "private_comparison_by_sex_ethnicity"])
def test_comparison_bounds(spark, sf001, name):
    rows = getattr(census, name)(spark, sf001).collect()
    for r in rows:
        assert abs(r["private_total"] - r["exact_total"]) <= 6 * math.sqrt(1.84 * r["cells"])


def test_report_side_outputs_agree(spark, sf001):
    people = spark.read.parquet(os.path.join(data_root(), "sf0.01", "people.parquet"))
    release = census.run_private_count_report(people, secret=SECRET)
    comp = {(r["level"], r["married"]): (r["exact_total"], r["private_total"]) for r in release.comparisons.collect() if r["level"] != "sex_ethnicity"}
    total = census._totals(release.report, []).first()
    assert comp[("total", None)] == (total["exact_total"], total["private_total"])
    uniq = census.unique_demographic_cells(spark, sf001)
    assert release.unique_cells.count() == uniq.count()


def test_grouping_sets_equal_separate_totals(spark, sf001):
    people = spark.read.parquet(os.path.join(sf001, "people.parquet"))
    release = census.run_private_count_report(people, secret=SECRET)
    rows = release.comparisons.collect()
    married = {r["married"]: (r["exact_total"], r["private_total"], r["cells"]) for r in rows if r["level"] == "married"}
    want = {r["married"]: (r["exact_total"], r["private_total"], r["cells"]) for r in census._totals(release.report, ["married"]).collect()}
    assert married == want
    keys = census.ETHNICITY
    eth = {tuple(r[k] for k in keys): r["cells"] for r in rows if r["level"] == "sex_ethnicity"}
    want_eth = {tuple(r[k] for k in keys): r["cells"] for r in census._totals(release.report, keys).collect()}
    assert eth == want_eth


def test_private_anchor_counts_on_made_up_activity(spark, scratch):
    from meridian.plans import telemetry

    # made-up activity: 400 devices share 10.1.1.x, 3 devices use 10.2.2.x, one device roams 30 networks
    rows = [(f"g:{d}", f"10.1.1.{d % 250}", dt.datetime(2026, 6, 1, 1), dt.date(2026, 6, 1)) for d in range(400)]
    rows += [(f"h:{d}", "10.2.2.1", dt.datetime(2026, 6, 1, 2), dt.date(2026, 6, 1)) for d in range(3)]
    rows += [("roamer", f"10.{n}.0.1", dt.datetime(2026, 6, 1, 3), dt.date(2026, 6, 1)) for n in range(3, 33)]
    spark.createDataFrame(rows, "device_id string, client_ip_address string, event_time timestamp_ntz, event_date date").write.parquet(
        f"{scratch}/app_activity.parquet"
    )
    got = {r["ip_anchor"]: r["private_devices"] for r in telemetry.private_anchor_device_counts(spark, scratch, secret=SECRET).collect()}
    shared = 10 * 65536 + 1 * 256 + 1
    assert set(got) == {shared}
    assert 142 <= got[shared] <= 400 + 200
