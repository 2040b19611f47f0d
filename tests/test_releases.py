"""Private counts that add up, and the budget that releases are charged to."""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from meridian.plans import releases


def test_counts_add_up_and_are_the_nearest(spark, sf001):
    rows = releases.consistent_private_counts(spark, sf001, secret="test secret").collect()
    assert [sum(r.level == level for r in rows) for level in range(4)] == [1, 2, 32, 49_152]
    keys = [(), (1,), (1, 2, 3, 4, 5), (1, 2, 3, 4, 5, 6, 7)]
    found = [{tuple(r[i] for i in key): r for r in rows if r.level == level} for level, key in enumerate(keys)]
    for level in range(3):
        sums = dict.fromkeys(found[level], 0.0)
        for key, row in found[level + 1].items():
            sums[key[: len(keys[level])]] += row.private_cnt
        assert all(abs(sums[key] - row.private_cnt) < 1e-6 for key, row in found[level].items())
    # Nearest: no consistent change of the table lies along what is left. Each cell's change reaches all totals above it.
    left = [{key: row.noisy_cnt - row.private_cnt for key, row in level.items()} for level in found]
    slopes = [sum(left[level][key[: len(keys[level])]] for level in range(4)) for key in found[3]]
    assert np.abs(slopes).max() < 1e-6
    exact = spark.read.parquet(f"{sf001}/people.parquet").where("married in (0,1) and sex in (0,1) and latino in (0,1) and black in (0,1) and asian in (0,1) and age between 0 and 95 and educ between 1 and 16").count()
    assert abs(found[0][()].private_cnt - exact) < 120


def test_budget_is_never_exceeded(spark, sf0001, scratch):
    account, out = f"{scratch}/account", f"{scratch}/out"
    first = releases.charged_releases(spark, sf0001, account, out).collect()
    assert [(r.granted, r.spent) for r in first] == [(True, Decimal(1)), (True, Decimal(2)), (False, Decimal(2)), (True, Decimal("2.5"))]
    assert [r.published_rows is None for r in first] == [False, False, True, False]
    stored = sorted(map(tuple, spark.read.parquet(f"{out}/request=1").collect()))
    # A retried run decides, charges and publishes as before.
    assert releases.charged_releases(spark, sf0001, account, out).collect() == first
    assert sorted(map(tuple, spark.read.parquet(f"{out}/request=1").collect())) == stored
    late = releases.charge(spark, account, "another job", Decimal("0.1"), Decimal("2.5"))
    assert not late.granted and late.spent == "2.5"
    with pytest.raises(ValueError):
        releases.charged_releases(spark, sf0001, account, out, [("unknown", "1")])
