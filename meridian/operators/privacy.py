"""Differentially private counts with bounded contributions, censoring and clamping.

The mechanism follows Wilson et al., "Differentially Private SQL with Bounded
User Contribution" (PoPETs 2020):

* contribution bound: each subject keeps at most k rows, chosen at random;
* noise: integer Laplace noise of scale k / epsilon on each cell's count;
* censoring: a cell is published only when its noisy count reaches
  ``tau = k + ceil((k / epsilon) * ln(k / ((1 + a) * delta)))``, with
  ``a = exp(-epsilon / k)``, so cells that few subjects share stay hidden;
* clamping: negative noisy counts become 0.

Noise and sampling are derived from a keyed hash of a secret and the cell or
row (see ``meridian.functions.hashing``), never from ``rand()``: a recomputed
task cannot leak a second, independent draw. Use a fresh secret per release.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meridian.functions.hashing import discrete_laplace, encode_key, hash_uniform


@dataclass(frozen=True)
class PrivacyOptions:
    """How a private count runs. The defaults are those a release should use."""

    epsilon: float = 1.0
    delta: float = 1e-5
    max_rows_per_subject: int = 1
    bound_contributions: bool = True
    censor_dimensions: bool = True
    clamp_counts: bool = True

    @property
    def scale(self) -> float:
        return self.max_rows_per_subject / self.epsilon


def censor_threshold(epsilon: float, delta: float, k: int) -> int:
    """The smallest noisy count at which a cell is published."""
    a = math.exp(-epsilon / k)
    return int(k + math.ceil((k / epsilon) * math.log(k / ((1 + a) * delta))))


def bound_contributions(df: DataFrame, subject: str, k: int, secret: str, row_cols: Sequence[str] | None = None) -> DataFrame:
    """At most k rows per subject, a uniformly random choice among its rows.

    Identical rows are separate rows: the rows first collapse to distinct
    values with a multiplicity m, and each value contributes the min(m, k)
    smallest of m random keys, drawn in O(k) by the order-statistics form of
    exponential spacings. The k smallest keys per subject then win, through a
    window limit that Spark applies on the map side. So a hot subject costs
    k rows per task and a row copied a million times costs k keys, and the
    choice does not depend on partitioning.
    """
    cols = list(row_cols or df.columns)
    distinct = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__m"))
    copies = distinct.withColumn(
        "__copy", F.explode(F.sequence(F.lit(1), F.least(F.col("__m"), F.lit(k)).cast("int")))
    )
    # The copy-th smallest of m uniform keys is 1 - exp(-S), where S sums
    # E_j / (m - j + 1) for j up to copy; E_j are independent exponentials.
    row_key = encode_key(cols)
    copy_key = F.concat(row_key, F.lit("#"), F.col("__copy").cast("string"))
    e_j = -F.log(hash_uniform(secret, "bound", copy_key))
    spacing = e_j / (F.col("__m") - F.col("__copy") + 1)
    w_row = Window.partitionBy(*cols).orderBy("__copy").rowsBetween(Window.unboundedPreceding, 0)
    keyed = copies.withColumn("__s", F.sum(spacing).over(w_row))
    w_subject = Window.partitionBy(subject).orderBy(F.col("__s").asc(), row_key.asc(), F.col("__copy").asc())
    kept = keyed.withColumn("__rank", F.row_number().over(w_subject)).where(F.col("__rank") <= k)
    return kept.select(*cols)


def noisy_counts(counts: DataFrame, dims: Sequence[str], count_col: str, secret: str, scale: float, name: str) -> DataFrame:
    """Adds ``name`` = count + integer Laplace noise drawn per cell."""
    noise = discrete_laplace(secret, encode_key(dims), scale)
    return counts.withColumn(name, (F.col(count_col) + noise).cast("long"))


def censor(df: DataFrame, noisy_col: str, threshold: int) -> DataFrame:
    """Keeps cells whose noisy count reaches the threshold."""
    return df.where(F.col(noisy_col) >= threshold)


def clamp(df: DataFrame, noisy_col: str) -> DataFrame:
    """Raises negative noisy counts to zero."""
    return df.withColumn(noisy_col, F.greatest(F.col(noisy_col), F.lit(0)).cast("long"))


def private_count(
    df: DataFrame,
    dims: Sequence[str],
    subject: str,
    secret: str,
    options: PrivacyOptions = PrivacyOptions(),
    name: str = "private_cnt",
) -> DataFrame:
    """Noisy COUNT(subject) per cell of ``dims``, with the options' protections."""
    k = options.max_rows_per_subject
    rows = bound_contributions(df.select(*dict.fromkeys([*dims, subject])), subject, k, secret) if options.bound_contributions else df
    counts = rows.groupBy(*dims).agg(F.count(subject).alias("__cnt"))
    noisy = noisy_counts(counts, dims, "__cnt", secret, options.scale, name)
    if options.censor_dimensions:
        noisy = censor(noisy, name, censor_threshold(options.epsilon, options.delta, k))
    if options.clamp_counts:
        noisy = clamp(noisy, name)
    return noisy.select(*dims, name)
