"""Exact demographic counts over census microdata and the checks that motivate privacy.

All counts are grouped aggregations with map-side partial aggregation; the
number of cells is bounded by the product of the dimension domains, not by the
number of people.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from meridian.schemas import flat_schema

from meridian.operators.ranking import rank_within
from meridian.operators.scores import require_exact_schema

DIMENSIONS = ("sex", "age", "educ", "latino", "black", "asian", "married")
PEOPLE_SCHEMA = flat_schema(
    "person_id bigint, age int, sex int, educ int, race int, income double, "
    "latino int, black int, asian int, married int"
)
# The demographic profile the re-identification check looks for by default.
DEFAULT_PROFILE = {"sex": 1, "age": 84, "educ": 5, "latino": 1, "black": 0, "asian": 0, "married": 1}


def check_people(people: DataFrame) -> DataFrame:
    """Rejects census input whose columns or types differ from the declared schema."""
    return require_exact_schema(people, PEOPLE_SCHEMA, "people")


def complete_rows(df: DataFrame) -> DataFrame:
    """Rows with no null in any column, grouped or not (NaN counts as a value)."""
    cond = None
    for name in df.columns:
        test = F.col(name).isNotNull()
        cond = test if cond is None else cond & test
    return df.where(cond)


def count_by_dimensions(df: DataFrame, dims: Sequence[str] = DIMENSIONS, name: str = "exact_cnt") -> DataFrame:
    """COUNT(*) per cell that occurs."""
    return df.groupBy(*dims).agg(F.count(F.lit(1)).alias(name))


def count_subjects(
    df: DataFrame, dims: Sequence[str] = DIMENSIONS, subject: str = "person_id", name: str = "cnt"
) -> DataFrame:
    """COUNT(subject) per cell, a null dimension being a value of its own."""
    return df.groupBy(*dims).agg(F.count(subject).alias(name))


def profile_condition(profile: Mapping[str, int]):
    cond = None
    for column, value in profile.items():
        test = F.col(column) == F.lit(value)
        cond = test if cond is None else cond & test
    return cond


def filter_profile(df: DataFrame, profile: Mapping[str, int] = DEFAULT_PROFILE) -> DataFrame:
    """Rows equal to every value of the profile; a null never matches."""
    return df.where(profile_condition(profile))


def unique_cells(complete: DataFrame, dims: Sequence[str] = DIMENSIONS, subject: str = "person_id") -> DataFrame:
    """Cells that hold exactly one row, with that row's subject id."""
    return (
        complete.groupBy(*dims)
        .agg(F.count(F.lit(1)).alias("n"), F.min(subject).alias(subject))
        .where(F.col("n") == 1)
        .select(*dims, subject)
    )


def flags_to_int(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Boolean flag columns as 0 or 1 integers; null stays null."""
    return df.withColumns({c: F.col(c).cast("int") for c in columns})


def join_exact_private(exact: DataFrame, private: DataFrame, dims: Sequence[str] = DIMENSIONS) -> DataFrame:
    """Exact and private counts of the same cells side by side (inner equi-join on the dimensions)."""
    return exact.join(private, list(dims), "inner")


def _cell_order(dims: Sequence[str]):
    return [F.col(d).asc_nulls_first() for d in dims]


def rarest_cells(counts: DataFrame, n: int = 20, dims: Sequence[str] = DIMENSIONS, count_col: str = "exact_cnt") -> DataFrame:
    """The n smallest cells by count, ties by the dimensions; ``position`` from 1."""
    order = [F.col(count_col).asc(), *_cell_order(dims)]
    top = counts.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.withColumn("position", F.row_number().over(w).cast("int"))


def largest_cells(counts: DataFrame, dims: Sequence[str] = DIMENSIONS, count_col: str = "exact_cnt") -> DataFrame:
    """Every cell with ``position``: 1 for the largest count, ties by the dimensions."""
    return rank_within(counts, [], [F.col(count_col).desc(), *_cell_order(dims)], "position")
