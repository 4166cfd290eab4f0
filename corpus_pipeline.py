"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. Results are materialised as Parquet in the
cluster's shared directory, so losing an executor recomputes at most part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from faregate.llm.decontamination import drop_leaks
from faregate.llm.language import fit_language_classifier, filter_identified_documents
from faregate.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from faregate.llm.pseudonyms import resolve_pseudonym_key, pseudonymised_text
from faregate.llm.queries import build_packing_plan, read_table
from faregate.llm.tasks import materialise
from faregate.session import cleans_up


@cleans_up
def keep_clear_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters or is ambiguous among the languages in ``lang``."""
    return filter_identified_documents(docs, fit_language_classifier(docs))


@cleans_up
def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate rows and keep the smallest id in each near-duplicate group. All empty texts are retained."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


@cleans_up
def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts never match."""
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def replace_personal_values(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymise PII and recompute ``n_chars`` where the text changes. All rows and nulls are preserved."""
    text = pseudonymised_text(resolve_pseudonym_key(docs))
    n_chars = when(text != col("text"), length(text)).otherwise(col("n_chars"))
    return docs.withColumns({"text": text, "n_chars": n_chars})


@cleans_up
def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence. Null or empty text yields only the end token."""
    return build_packing_plan(docs)


PIPELINE_STAGES = [
    ("language_id", keep_clear_language),
    ("near_dedup", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("pii", replace_personal_values),
    ("packing", pack_into_sequences),
]


@cleans_up
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. An empty table produces an empty result."""
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in PIPELINE_STAGES:
        docs = materialise(stage_fn(spark, docs, sf_dir), stage_name)
    return docs
