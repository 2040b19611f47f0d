"""Turns raw documents into a training mix, in five stages.

1. Documents without text or without any letter go.
2. Lines that nearly repeat an earlier line go, and documents left without text.
3. Of each group of near copies, the document with the smallest id stays.
4. Documents that hold benchmark passages go.
5. The rest is mixed to the target weights of its sources.

Each stage takes the session, the documents its predecessor kept and the folder
of tables. Null texts go in the first stage; a null source or language is a value
like any other; an empty table stays empty. ``run`` writes every stage's result to the shared work folder, so a
lost executor never repeats a finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.decontaminate import contamination
from meridian.llm.jaccard_join import similar_text_groups
from meridian.llm.language_id import UNKNOWN, fit, identify
from meridian.llm.line_dedup import drop_repeated_lines
from meridian.llm.mixing import mix_sources
from meridian.session import work_folder


def _measured(documents: DataFrame) -> DataFrame:
    """Texts have changed: bring their stored lengths up to date."""
    return documents.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType)) if "n_chars" in documents.columns else documents


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text has a letter, whatever its language; only null and letterless texts go."""
    model = fit(docs.select("text", "lang"))
    if not model[0]:  # nothing is labelled, so no language can be named
        return docs.where(F.col("text").rlike(r"\p{L}"))
    packed = docs.select(F.struct(*docs.columns).alias("row"), "text")
    found = identify(packed, model, ["row"])
    return found.where(F.col("lang_pred") != UNKNOWN).select("row.*")


def keep_first_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that nearly repeat an earlier one."""
    return _measured(drop_repeated_lines(docs))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents but for those nearly equal to one with a smaller id, directly or by a chain."""
    copies = similar_text_groups(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    found = contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).where("contaminated").select("doc_id")
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix takes, with their ``size`` and ``taken`` words and their source's size and target.

    These replace columns of the same name. Rows that repeat an id get the same numbers.
    """
    mixed = mix_sources(docs).where("taken > 0").dropDuplicates(["doc_id"])
    return docs.drop(*[c for c in mixed.columns if c != "doc_id"]).join(mixed, "doc_id")


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", keep_first_lines),
    ("near-copy removal", keep_one_of_near_copies),
    ("benchmark decontamination", keep_uncontaminated),
    ("source mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mix of the documents table."""
    folder = work_folder(spark, "pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
