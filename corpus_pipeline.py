"""From raw documents to a training mix, in five stages.

Each stage takes the documents its predecessor kept (the columns ``doc_id, text, lang, source,
n_chars``) and returns them in the same form; the last adds how the mix uses them. ``run`` writes
every stage's result as Parquet and reads it back, so a lost executor never repeats more than one
stage.

Stages decide by ``doc_id``. Rows without an id pass the first four, since no decision names
them, and are left out of the mix; rows that repeat an id share its fate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meshwork.llm.decontamination import benchmark_leaks
from meshwork.llm.language_id import UNKNOWN, predicted_languages
from meshwork.llm.near_duplicates import near_duplicate_groups
from meshwork.llm.secret_scan import masked_secrets
from meshwork.llm.source_mixing import mixed_documents
from meshwork.session import work_path

#: Texts whose best language scores lower have none. Ordinary texts score 0.5 and more.
LEAST_LANGUAGE_SCORE = 0.25


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Documents whose id is not among the rejected."""
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def with_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents without a recognisable language, such as empty ones."""
    found = predicted_languages(docs)
    return _without(docs, found.filter((F.col("lang_pred") == UNKNOWN) | (F.col("score") < LEAST_LANGUAGE_SCORE)))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near-duplicates."""
    return _without(docs, near_duplicate_groups(docs).filter("NOT kept"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold an item of the ``benchmark`` table."""
    return _without(docs, benchmark_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet")))


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Masks secrets in the texts; every document stays, with its length brought up to date."""
    return masked_secrets(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents of the training mix, with ``taken`` words each and the first ``position``."""
    used = mixed_documents(docs).filter("taken > 0").select("doc_id", "taken", "position").dropDuplicates(["doc_id"])
    return docs.join(used, "doc_id").select(*docs.columns, "taken", "position")


STAGES = [
    ("language", with_language),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmarks),
    ("secrets", without_secrets),
    ("mix", mixed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs all stages over the ``documents`` table and returns the mix."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = work_path(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
