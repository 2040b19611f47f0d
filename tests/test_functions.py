"""Address and number reading, date windows: hand-derived edge cases."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from meridian.functions.address import ip4, ip_anchor, is_blank
from meridian.functions.dates import month_window
from meridian.functions.numbers import lenient_double

ADDRESS_CASES = [
    ("192.168.1.10", 12625921, 10),
    (None, -1, -1),
    ("", -1, -1),
    (" ", -2, -2),
    ("1.2.3", -2, -2),
    ("1.2.3.4.5", -2, -2),
    ("fe80::1", -2, -2),
    ("...", -3, -3),
    ("10.x.0.1", -3, 1),
    ("10.0.0.x", 655360, -3),
    ("1.2.3.", 66051, -3),
    ("1.2.3.4:80", 66051, -3),
    ("::ffff:1.2.3.4", -3, 4),
    ("300.1.1.999", 19661057, 999),
    ("32768.0.0.1", -3, 1),
    ("1e2.0.0.1", -3, 1),
    (" 1.+2.003. 4 ", 66051, 4),
    ("0.0.-1.-2", -1, -2),
    ("-32768.0.0.32767", -32768 * 65536, 32767),
    ("1.2.3.32768", 66051, -3),
    ("1.2.3.\t5\n", 66051, 5),
    ("1.2.3.00000000000000000000007", 66051, 7),
    ("1.2.3.99999999999999999999999", 66051, -3),
    ("1.2.3.+-4", 66051, -3),
    ("1.2.3.4 5", 66051, -3),
]


def test_address_rules(spark):
    df = spark.createDataFrame([(a,) for a, _, _ in ADDRESS_CASES], "a string")
    got = {r["a"]: (r["anchor"], r["host"]) for r in df.select("a", ip_anchor("a").alias("anchor"), ip4("a").alias("host")).collect()}
    for address, anchor, host in ADDRESS_CASES:
        assert got[address] == (anchor, host), address


def test_address_types(spark):
    df = spark.createDataFrame([("1.2.3.4",)], "a string").select(ip_anchor("a").alias("x"), ip4("a").alias("y"))
    assert df.schema["x"].dataType.simpleString() == "bigint"
    assert df.schema["y"].dataType.simpleString() == "smallint"


def test_blank(spark):
    df = spark.createDataFrame([("",), (" \t",), (" 1 ",), (None,)], "a string")
    assert [r[0] for r in df.select(is_blank("a")).collect()] == [True, True, False, None]


NUMBER_CASES = [
    (" 2.5 ", 2.5),
    (".5", 0.5),
    ("-1e3", -1000.0),
    ("1,234.5", 1234.5),
    ("1,,2", 12.0),
    ("5.", 5.0),
    ("+7", 7.0),
    ("1.5E+2", 150.0),
    ("NaN", math.nan),
    ("Infinity", math.inf),
    ("-Infinity", -math.inf),
    (None, 0.0),
    ("", 0.0),
    ("abc", 0.0),
    ("n/a", 0.0),
    ("1d", 0.0),
    ("0x1p3", 0.0),
    ("inf", 0.0),
    ("nan", 0.0),
    ("1e999", 0.0),
    (",5", 0.0),
    (".", 0.0),
    ("1e", 0.0),
]


def test_lenient_numbers(spark):
    df = spark.createDataFrame([(t,) for t, _ in NUMBER_CASES], "t string")
    got = [r[0] for r in df.select(lenient_double("t")).collect()]
    for (text, want), value in zip(NUMBER_CASES, got):
        if math.isnan(want):
            assert math.isnan(value), text
        else:
            assert value == want, text


@pytest.mark.parametrize(
    "end, months, first, last",
    [
        ("2020-03-01", 6, "2019-09-30", "2020-02-29"),
        ("2020-03-31", 6, "2019-09-30", "2020-02-29"),
        ("2020-03-01", 1, "2020-02-29", "2020-02-29"),
        ("2020-03-01", 0, "2020-03-31", "2020-02-29"),
        ("2021-01-15", 12, "2020-01-31", "2020-12-31"),
        ("2026-04-15", 6, "2025-10-31", "2026-03-31"),
    ],
)
def test_month_window(spark, end, months, first, last):
    lo, hi = month_window(end, months)
    row = spark.range(1).select(lo.alias("lo"), hi.alias("hi")).first()
    assert (row["lo"], row["hi"]) == (dt.date.fromisoformat(first), dt.date.fromisoformat(last))


def test_month_window_rejects_negative():
    with pytest.raises(ValueError):
        month_window("2020-01-01", -1)


def test_no_python_in_address_plan(spark):
    df = spark.createDataFrame([("1.2.3.4",)], "a string").select(ip_anchor(F.col("a")), ip4("a"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
