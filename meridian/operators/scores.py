"""Attaching the upstream score feed to the device-to-instance mapping.

Device ids match when they are equal as exact text or both null, so the join
uses null-safe equality, which Spark still plans as an equi-join (hash or
sort-merge, with adaptive skew splitting), never as a nested loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meridian.schemas import flat_schema

from meridian.functions.numbers import lenient_double, readable_double

MAPPING_SCHEMA = flat_schema("device_id string, unique_instance_device_id string")
SCORE_FEED_SCHEMA = flat_schema(
    "device_id string, piracy_score string, piracy_score_percentile int, is_pirated boolean"
)
SCORED_MAPPING_SCHEMA = flat_schema(
    "device_id string, unique_instance_device_id string, piracy_score double, "
    "piracy_score_percentile int, is_pirated boolean"
)


class SchemaMismatch(ValueError):
    """A table's columns or types differ from what an operator declares."""


def require_columns(df: DataFrame, schema: StructType, what: str) -> DataFrame:
    """Checks that ``df`` has every declared column with its declared type; returns those columns."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in actual:
            problems.append(f"missing {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(f"{field.name} is {actual[field.name].simpleString()}, not {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))
    return df.select(*[f.name for f in schema.fields])


def require_exact_schema(df: DataFrame, schema: StructType, what: str) -> DataFrame:
    """Checks that ``df`` has exactly the declared columns, in order, with their types."""
    got = [(f.name, f.dataType) for f in df.schema.fields]
    want = [(f.name, f.dataType) for f in schema.fields]
    if got != want:
        raise SchemaMismatch(f"{what}: columns {got} differ from the declared {want}")
    return df


def score_values(scores: DataFrame) -> DataFrame:
    """The score feed with its text score read as a double (unreadable text gives 0.0)."""
    return scores.select(
        "device_id",
        lenient_double("piracy_score").alias("piracy_score"),
        "piracy_score_percentile",
        "is_pirated",
    )


def attach_scores(mapping: DataFrame, scores: DataFrame) -> DataFrame:
    """Left outer join of mapping rows to score rows on null-safe device id equality."""
    mapping = require_columns(mapping, MAPPING_SCHEMA, "device mapping")
    scores = score_values(require_columns(scores, SCORE_FEED_SCHEMA, "score feed"))
    s = scores.withColumnRenamed("device_id", "score_device_id")
    joined = mapping.join(s, mapping["device_id"].eqNullSafe(s["score_device_id"]), "left")
    result = joined.select(
        mapping["device_id"],
        "unique_instance_device_id",
        "piracy_score",
        "piracy_score_percentile",
        "is_pirated",
    )
    return require_exact_schema(result, SCORED_MAPPING_SCHEMA, "scored mapping")


def _total(c):
    return F.coalesce(F.sum(c), F.lit(0)).cast("long")


def score_join_diagnostics(mapping: DataFrame, scores: DataFrame) -> DataFrame:
    """Coverage, repeated ids, orphans and output size of the score join, as one row.

    Works on per-id counts only: both sides are aggregated by device id (null
    is one id), joined id to id, and summed, so no row-level join is needed to
    know how large the row-level join will be.
    """
    m = mapping.groupBy("device_id").agg(F.count(F.lit(1)).alias("m"))
    s = scores.groupBy("device_id").agg(F.count(F.lit(1)).alias("s")).withColumnRenamed("device_id", "sid")
    ids = m.join(s, m["device_id"].eqNullSafe(s["sid"]), "full_outer")
    m_rows = F.coalesce(F.col("m"), F.lit(0))
    s_rows = F.coalesce(F.col("s"), F.lit(0))
    return ids.agg(
        _total(m_rows).alias("mapping_rows"),
        _total(F.when(s_rows > 0, m_rows).otherwise(0)).alias("scored_mapping_rows"),
        _total(F.when(s_rows == 0, m_rows).otherwise(0)).alias("unscored_mapping_rows"),
        F.count(F.when(s_rows > 1, F.lit(1))).cast("long").alias("duplicate_score_ids"),
        _total(F.when(m_rows == 0, s_rows).otherwise(0)).alias("orphan_score_rows"),
        _total(m_rows * F.greatest(s_rows, F.lit(1))).alias("output_rows"),
    )


def distinct_score_texts(scores: DataFrame) -> DataFrame:
    """Per distinct score text (null included): its row count and its value."""
    return (
        scores.groupBy("piracy_score")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("piracy_score", "rows", lenient_double("piracy_score").alias("score"))
    )


def score_verdict_consistency(scores: DataFrame) -> DataFrame:
    """Per tenth of the score range: rows and how the upstream verdict splits.

    The verdict is not guaranteed to agree with the score, so this shows,
    per score decile (0.0 for [0, 0.1), ..., 0.9 for [0.9, 1.0]), how many
    rows say pirated, not pirated or nothing. Text that is not a number in
    [0, 1] lands in the null bucket.
    """
    value = readable_double("piracy_score")
    bucket = F.when(~F.isnan(value) & value.between(0.0, 1.0), F.least(F.floor(value * 10), F.lit(9)) / 10.0)
    return (
        scores.select(bucket.alias("score_bucket"), "is_pirated")
        .groupBy("score_bucket")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("is_pirated"), F.lit(1))).alias("pirated"),
            F.count(F.when(~F.col("is_pirated"), F.lit(1))).alias("not_pirated"),
            F.count(F.when(F.col("is_pirated").isNull(), F.lit(1))).alias("unknown"),
        )
    )
