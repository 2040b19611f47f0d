"""Least squares from sums that add up, so that rows are read once.

The number of rows, the means and the centred cross products of the features and
the label are all that a least-squares fit and its errors depend on. Those of two
sets of rows combine into those of both, for any number of folds or batches.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Moments(NamedTuple):
    """Rows, means and centred cross products; the label is the last column."""

    n: int
    mean: np.ndarray
    cross: np.ndarray


class Fit(NamedTuple):
    """A model's intercept and coefficients, and whether no other model fits as well."""

    intercept: float
    coefficients: np.ndarray
    unique: bool


def moments_by(df: DataFrame, group: str, columns: Sequence[str]) -> DataFrame:
    """Per ``group``: ``n``, ``mean`` and ``cross``, the upper triangle row by row. One pass, combined before the shuffle."""
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    n = F.count(F.lit(1))
    return df.groupBy(group).agg(
        n.alias("n"),
        F.array(*[F.avg(c) for c in columns]).alias("mean"),
        F.array(*[F.covar_pop(a, b) * n for a, b in pairs]).alias("cross"),
    )


def read_moments(row) -> Moments:
    """The moments of one row of ``moments_by``."""
    size = len(row["mean"])
    cross = np.zeros((size, size))
    cross[np.triu_indices(size)] = row["cross"]
    return Moments(row["n"], np.array(row["mean"]), cross + np.triu(cross, 1).T)


def _both(a: Moments, b: Moments) -> Moments:
    n, apart = a.n + b.n, b.mean - a.mean
    return Moments(n, a.mean + apart * b.n / n, a.cross + b.cross + np.outer(apart, apart) * a.n * b.n / n)


def combined(parts: Iterable[Moments]) -> Moments | None:
    """The moments of all rows together; None without any."""
    parts = [part for part in parts if part.n]
    return reduce(_both, parts) if parts else None


def fit_moments(moments: Moments) -> Fit:
    """The least-squares fit with intercept; of several equally good ones, that with the smallest scaled coefficients."""
    square, product = moments.cross[:-1, :-1], moments.cross[:-1, -1]
    scale = np.sqrt(np.diag(square))
    scale[scale == 0] = 1
    scaled, _, rank, _ = np.linalg.lstsq(square / np.outer(scale, scale), product / scale, rcond=1e-13)
    coefficients = scaled / scale
    return Fit(float(moments.mean[-1] - coefficients @ moments.mean[:-1]), coefficients, rank == len(scale))


def fit_errors(fit: Fit, rows: Moments) -> tuple[float, float | None]:
    """Mean squared error and R-squared of a fit on some rows; the latter is null where labels don't differ."""
    weights = np.append(-fit.coefficients, 1.0)  # label less prediction, but for the intercept
    squares = weights @ rows.cross @ weights + rows.n * (weights @ rows.mean - fit.intercept) ** 2
    total = rows.cross[-1, -1]
    return max(0.0, float(squares)) / rows.n, float(1 - squares / total) if total > 0 else None
