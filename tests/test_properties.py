"""Property tests: address and number reading against plain-Python statements of the rules."""

from __future__ import annotations

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from meridian.functions.address import ip4, ip_anchor
from meridian.functions.numbers import lenient_double

_SPACE = " \t\n\x0b\f\r"
_PART = re.compile(r"[+-]?[0-9]+")


def _part(text: str):
    core = text.strip(_SPACE)
    if not _PART.fullmatch(core):
        return None
    value = int(core)
    return value if -32768 <= value <= 32767 else None


def expected_address(address):
    if address is None or address == "":
        return -1, -1
    parts = address.split(".")
    if len(parts) != 4:
        return -2, -2
    a, b, c, d = (_part(p) for p in parts)
    anchor = -3 if None in (a, b, c) else a * 65536 + b * 256 + c
    return anchor, -3 if d is None else d


_NUMBER = re.compile(r"[+-]?(?:[0-9][0-9,]*(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?")


def expected_number(text):
    if text in ("NaN", "Infinity", "-Infinity"):
        return float(text.replace("Infinity", "inf"))
    if text is None:
        return 0.0
    core = text.strip(_SPACE)
    if not _NUMBER.fullmatch(core):
        return 0.0
    value = float(core.replace(",", ""))
    return value if math.isfinite(value) else 0.0


address_text = st.one_of(
    st.none(),
    st.text(alphabet="0123456789.+- \tx:", max_size=18),
    st.lists(st.text(alphabet="0123456789 +-", max_size=7), min_size=1, max_size=5).map(".".join),
)
number_text = st.one_of(
    st.none(),
    st.sampled_from(["NaN", "Infinity", "-Infinity", "inf", "1e999", "n/a", " 1,234.5 "]),
    st.text(alphabet="0123456789.,eE+- ", max_size=12),
)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(address_text, min_size=50, max_size=300))
def test_address_reading_matches_rule(spark, addresses):
    df = spark.createDataFrame([(a,) for a in addresses], "a string")
    got = df.select("a", ip_anchor("a").alias("anchor"), ip4("a").alias("host")).collect()
    for row in got:
        assert (row["anchor"], row["host"]) == expected_address(row["a"]), repr(row["a"])


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(number_text, min_size=50, max_size=300))
def test_number_reading_matches_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for row in df.select("t", lenient_double("t").alias("v")).collect():
        want = expected_number(row["t"])
        if math.isnan(want):
            assert math.isnan(row["v"]), repr(row["t"])
        else:
            assert row["v"] == want, repr(row["t"])


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b", None]), st.integers(0, 30)), min_size=1, max_size=400),
    st.integers(1, 9),
)
def test_rank_within_matches_window(spark, rows, partitions):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from meridian.operators.ranking import rank_within

    numbered = [(k, v, i) for i, (k, v) in enumerate(rows)]
    df = spark.createDataFrame(numbered, "k string, v int, i int")
    order = [F.col("v").desc(), F.col("i").asc()]
    got = rank_within(df, ["k"], order, "rn", partitions=partitions)
    want = df.withColumn("rn", F.row_number().over(Window.partitionBy("k").orderBy(*order)).cast("long"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
