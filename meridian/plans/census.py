"""Census jobs: exact demographic counts, re-identification checks and private releases.

Every private query takes a ``secret``; when none is given a fresh one is
drawn, as every release should. Passing the same secret reproduces the same
noise, which tests and audits rely on.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.functions.hashing import discrete_laplace, encode_key, fresh_secret
from meridian.operators import census as ops
from meridian.operators.privacy import PrivacyOptions, noisy_counts, private_count
from meridian.sources.tables import read_table

DIMS = list(ops.DIMENSIONS)
ETHNICITY = ["sex", "latino", "black", "asian"]

# Every protection off.
OPTIONS_OFF = PrivacyOptions(bound_contributions=False, censor_dimensions=False, clamp_counts=False)


def load_people(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "people")


def exact_demographic_counts(spark: SparkSession, folder: str) -> DataFrame:
    """People per seven-way demographic cell, over complete rows."""
    return ops.count_by_dimensions(ops.complete_rows(load_people(spark, folder)), DIMS)


def subject_counts_by_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Non-null person ids per cell over all rows, a null dimension being a value of its own."""
    return ops.count_subjects(load_people(spark, folder), DIMS, "person_id", "cnt")


def rarest_demographic_cells(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The n smallest cells by exact count."""
    return ops.rarest_cells(exact_demographic_counts(spark, folder), n, DIMS)


def largest_demographic_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Every cell ranked from the largest exact count down."""
    return ops.largest_cells(exact_demographic_counts(spark, folder), DIMS)


def profile_reidentification(
    spark: SparkSession, folder: str, profile: Mapping[str, int] = ops.DEFAULT_PROFILE
) -> DataFrame:
    """Raw census rows matching one full demographic profile."""
    return ops.filter_profile(load_people(spark, folder), profile)


def unique_demographic_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Cells holding exactly one complete row, with that person's id."""
    return ops.unique_cells(ops.complete_rows(load_people(spark, folder)), DIMS)


def reidentification_risk_by_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Per non-empty subset of the seven attributes: cells, the smallest cell and the people alone in theirs.

    People first collapse to full cells, so the 128 groupings of the cube copy
    cells, not people.
    """
    cells = exact_demographic_counts(spark, folder)
    grouped = cells.cube(*DIMS).agg(F.grouping_id().alias("left_out"), F.sum("exact_cnt").alias("n"))
    per_subset = grouped.groupBy("left_out").agg(
        F.count(F.lit(1)).alias("cells"), F.min("n").alias("smallest_cell"), F.count_if(F.col("n") == 1).alias("unique_people")
    )
    # grouping_id sets one bit per attribute left out, the first attribute being the highest bit
    kept = [F.when(F.col("left_out").bitwiseAND(1 << (len(DIMS) - 1 - i)) == 0, F.lit(d)) for i, d in enumerate(DIMS)]
    return per_subset.where(F.col("left_out") < (1 << len(DIMS)) - 1).select(
        F.concat_ws(",", *kept).alias("attributes"),
        (len(DIMS) - F.bit_count("left_out")).cast("int").alias("n_attributes"),
        "cells",
        "smallest_cell",
        "unique_people",
    )


# --- private counts ---------------------------------------------------------


def private_demographic_counts(
    spark: SparkSession, folder: str, epsilon: float = 1.0, secret: str | None = None
) -> DataFrame:
    """Private people count per cell over all rows, every protection off."""
    options = PrivacyOptions(epsilon=epsilon, bound_contributions=False, censor_dimensions=False, clamp_counts=False)
    return private_count(load_people(spark, folder), DIMS, "person_id", secret or fresh_secret(), options)


def private_counts_protected(
    spark: SparkSession,
    folder: str,
    epsilon: float = 1.0,
    delta: float = 1e-5,
    k: int = 1,
    secret: str | None = None,
) -> DataFrame:
    """Private counts with contribution bound, small-cell censoring and clamping on."""
    options = PrivacyOptions(epsilon=epsilon, delta=delta, max_rows_per_subject=k)
    return private_count(load_people(spark, folder), DIMS, "person_id", secret or fresh_secret(), options)


def private_counts_clamped(
    spark: SparkSession, folder: str, epsilon: float = 1.0, secret: str | None = None
) -> DataFrame:
    """Private counts with only clamping on: every cell published, never negative."""
    options = PrivacyOptions(epsilon=epsilon, bound_contributions=False, censor_dimensions=False, clamp_counts=True)
    return private_count(load_people(spark, folder), DIMS, "person_id", secret or fresh_secret(), options)


def profile_private_lookup(
    spark: SparkSession,
    folder: str,
    profile: Mapping[str, int] = ops.DEFAULT_PROFILE,
    epsilon: float = 1.0,
    secret: str | None = None,
) -> DataFrame:
    """The private count of one full profile's cell, as the release would show it."""
    return ops.filter_profile(private_demographic_counts(spark, folder, epsilon, secret), profile)


def private_income_report(
    spark: SparkSession, folder: str, epsilon: float = 1.0, ceiling: int = 150_000, secret: str | None = None
) -> DataFrame:
    """Private number of people, total income and mean income by sex and education level.

    Half of epsilon goes to the number of people and half to the total, in which one
    person counts for 0 to ``ceiling``. All 32 pairs of levels appear, people or not, so
    the rows themselves tell nothing. People with a null or NaN value or an
    unknown level are left out.
    """
    secret = secret or fresh_secret()
    people = load_people(spark, folder).where(F.col("income").isNotNull() & ~F.isnan("income"))
    bounded = F.round(F.least(F.greatest("income", F.lit(0.0)), F.lit(float(ceiling)))).cast("long")
    sums = people.groupBy("sex", "educ").agg(F.count(F.lit(1)).alias("n"), F.sum(bounded).alias("total"))
    levels = spark.range(32).select((F.col("id") % 2).cast("int").alias("sex"), (F.floor(F.col("id") / 2) + 1).cast("int").alias("educ"))
    cells = levels.join(sums, ["sex", "educ"], "left")

    def noisy(value: str, scale: float):
        noise = discrete_laplace(secret, encode_key([F.lit(value), "sex", "educ"]), scale)
        return (F.coalesce(F.col(value), F.lit(0)) + noise).cast("long")

    released = cells.select("sex", "educ", noisy("n", 2 / epsilon).alias("private_people"), noisy("total", 2 * ceiling / epsilon).alias("private_income"))
    return released.withColumn("private_mean", F.col("private_income") / F.greatest("private_people", F.lit(1)))


# --- the whole private-count job --------------------------------------------


def exact_and_private(people: DataFrame, secret: str, epsilon: float = 1.0) -> DataFrame:
    """Exact and private counts side by side over the same complete rows."""
    complete = ops.complete_rows(ops.check_people(people))
    exact = ops.count_by_dimensions(complete, DIMS, "exact_cnt")
    scale = OPTIONS_OFF.max_rows_per_subject / epsilon
    return noisy_counts(exact, DIMS, "exact_cnt", secret, scale, "private_cnt").select(*DIMS, "exact_cnt", "private_cnt")


def comparisons(report: DataFrame) -> DataFrame:
    """Exact versus private totals overall, by married, and by sex and ethnicity, in one pass.

    A grouping-sets aggregation over the report; ``level`` names the
    grouping of each row ('total', 'married' or 'sex_ethnicity').
    """
    keys = ["married", *ETHNICITY]
    grouped = report.groupingSets([[], ["married"], ETHNICITY], *keys).agg(
        F.grouping_id(*keys).alias("__gid"),
        F.sum("exact_cnt").cast("long").alias("exact_total"),
        F.sum("private_cnt").cast("long").alias("private_total"),
        F.count(F.lit(1)).alias("cells"),
    )
    # grouping_id sets one bit per key left out, the first key being the highest bit
    level = F.when(F.col("__gid") == 31, "total").when(F.col("__gid") == 15, "married").otherwise("sex_ethnicity")
    return grouped.select(level.alias("level"), *keys, "exact_total", "private_total", "cells")


@dataclass
class PrivateCountRelease:
    """Everything one run of the private-count job produces."""

    report: DataFrame
    reidentified: DataFrame
    comparisons: DataFrame
    unique_cells: DataFrame


def run_private_count_report(
    people: DataFrame,
    epsilon: float = 1.0,
    secret: str | None = None,
    profile: Mapping[str, int] = ops.DEFAULT_PROFILE,
) -> PrivateCountRelease:
    """The whole job: schema check, re-identification check, both counts, side outputs.

    The report holds exact counts: a diagnostic for reviewers, never a
    release. The secret is drawn fresh unless given.
    """
    checked = ops.check_people(people)
    report = exact_and_private(checked, secret or fresh_secret(), epsilon)
    return PrivateCountRelease(
        report=report,
        reidentified=ops.filter_profile(checked, profile),
        comparisons=comparisons(report),
        unique_cells=report.where(F.col("exact_cnt") == 1),
    )


def private_count_report(spark: SparkSession, folder: str, epsilon: float = 1.0, secret: str | None = None) -> DataFrame:
    """Exact and private counts per cell side by side."""
    return run_private_count_report(load_people(spark, folder), epsilon, secret).report


def _totals(report: DataFrame, by: list[str]) -> DataFrame:
    grouped = report.groupBy(*by) if by else report.groupBy()
    return grouped.agg(
        F.sum("exact_cnt").cast("long").alias("exact_total"),
        F.sum("private_cnt").cast("long").alias("private_total"),
        F.count(F.lit(1)).alias("cells"),
    )


def private_total_comparison(spark: SparkSession, folder: str, secret: str | None = None) -> DataFrame:
    """Exact and private grand totals of the report."""
    return _totals(private_count_report(spark, folder, secret=secret), [])


def private_comparison_by_married(spark: SparkSession, folder: str, secret: str | None = None) -> DataFrame:
    """Exact and private totals for married and unmarried people."""
    return _totals(private_count_report(spark, folder, secret=secret), ["married"])


def private_comparison_by_sex_ethnicity(spark: SparkSession, folder: str, secret: str | None = None) -> DataFrame:
    """Exact and private totals by sex and the three ethnicity flags."""
    return _totals(private_count_report(spark, folder, secret=secret), ETHNICITY)


def private_count_comparisons(spark: SparkSession, folder: str, secret: str | None = None) -> DataFrame:
    """Exact and private totals overall, by married, and by sex and ethnicity, in one pass."""
    return run_private_count_report(load_people(spark, folder), secret=secret).comparisons


def unique_cell_private_counts(spark: SparkSession, folder: str, secret: str | None = None) -> DataFrame:
    """Cells of exactly one person with their private count next to the exact one."""
    return run_private_count_report(load_people(spark, folder), secret=secret).unique_cells


# --- DuckDB SQL stating what the exact queries above return ------------------

_DIM_LIST = ", ".join(DIMS)
_COMPLETE = "person_id IS NOT NULL AND " + " AND ".join(
    f"{c} IS NOT NULL" for c in ("age", "sex", "educ", "race", "income", "latino", "black", "asian", "married")
)

EXACT_DEMOGRAPHIC_COUNTS_SQL = (
    f"SELECT {_DIM_LIST}, COUNT(*) AS exact_cnt FROM people WHERE {_COMPLETE} GROUP BY {_DIM_LIST}"
)

SUBJECT_COUNTS_BY_DIMENSIONS_SQL = f"SELECT {_DIM_LIST}, COUNT(person_id) AS cnt FROM people GROUP BY {_DIM_LIST}"

RAREST_DEMOGRAPHIC_CELLS_SQL = (
    f"SELECT *, CAST(row_number() OVER (ORDER BY exact_cnt, {_DIM_LIST}) AS INTEGER) AS position "
    f"FROM ({EXACT_DEMOGRAPHIC_COUNTS_SQL}) ORDER BY exact_cnt, {_DIM_LIST} LIMIT 20"
)

LARGEST_DEMOGRAPHIC_CELLS_SQL = (
    f"SELECT *, row_number() OVER (ORDER BY exact_cnt DESC, {_DIM_LIST}) AS position "
    f"FROM ({EXACT_DEMOGRAPHIC_COUNTS_SQL})"
)

PROFILE_REIDENTIFICATION_SQL = (
    "SELECT * FROM people WHERE "
    + " AND ".join(f"{c} = {v}" for c, v in ops.DEFAULT_PROFILE.items())
)

UNIQUE_DEMOGRAPHIC_CELLS_SQL = (
    f"SELECT {_DIM_LIST}, MIN(person_id) AS person_id FROM people WHERE {_COMPLETE} "
    f"GROUP BY {_DIM_LIST} HAVING COUNT(*) = 1"
)

REIDENTIFICATION_RISK_SQL = (
    f"WITH g AS (SELECT GROUPING_ID({_DIM_LIST}) AS gid, COUNT(*) AS n FROM people WHERE {_COMPLETE} GROUP BY CUBE ({_DIM_LIST})) "
    "SELECT concat_ws(',', "
    + ", ".join(f"CASE WHEN gid & {1 << (6 - i)} = 0 THEN '{d}' END" for i, d in enumerate(DIMS))
    + ") AS attributes, 7 - bit_count(gid) AS n_attributes, COUNT(*) AS cells, MIN(n) AS smallest_cell, "
    "COUNT(*) FILTER (WHERE n = 1) AS unique_people FROM g WHERE gid < 127 GROUP BY gid"
)
