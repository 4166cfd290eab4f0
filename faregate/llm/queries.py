"""Jobs that run each corpus operator with its production settings on a directory of tables.

The directory contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, toxic), ``benchmark``
(item_id, text) and ``embeddings`` (vec_id, embedding), each as ``<name>.parquet``. Jobs that fit a
model exclude one fold of the documents from training and flag it as ``held_out`` for evaluation.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2, size

from faregate.llm.decontamination import flag_leaks
from faregate.llm.language import fit_language_classifier, identify_languages
from faregate.llm.lattice import SubwordModel
from faregate.llm.likelihood import count_tokens, fit_weights, score_documents
from faregate.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from faregate.llm.neighbours import find_nearest_neighbours
from faregate.llm.packing import split_into_pieces, pack_pieces
from faregate.llm.pretokens import resolve_tokenizer_path
from faregate.llm.pseudonyms import resolve_pseudonym_key, pseudonymise
from faregate.llm.repeats import remove_repeated_passages
from faregate.llm.token_counts import build_encoder, count_document_tokens
from faregate.llm.toxicity import fit_classifier, score_texts
from faregate.session import cleans_up

TOKENIZER_FILE = "byte_bpe_50k.json"
VOCABULARY_FILE = "piece_bpe_32k.model"
TOXICITY_THRESHOLD = 0.7
TOKEN_LIMIT = 512
SEQUENCE_TOKENS = 1_024
END_TOKEN_ID = 2

# Brute-force DuckDB reference queries that produce the expected output of two of the jobs.
REPEATED_PASSAGES_SQL = (
    resources.files(__package__) / "sql" / "repeated_passages.sql"
).read_text("utf-8")
NEAR_DUPLICATE_GROUPS_SQL = (
    resources.files(__package__) / "sql" / "near_duplicate_groups.sql"
).read_text("utf-8")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _in_fold(fold: int, num_folds: int) -> Column:
    """Test whether the CRC-32 of the id string modulo ``num_folds`` equals ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def _with_held_out_flag(df: DataFrame, held_out: Column) -> DataFrame:
    return df.select("doc_id", held_out.alias("held_out"), *df.drop("doc_id").columns)


@cleans_up
def lattice_likelihood(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute each document's log10 probability over all subword segmentations, with a word unigram baseline."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 7)
    counts = count_tokens(docs, ~held_out)
    model = fit_weights(
        SubwordModel.from_sentencepiece(
            resolve_tokenizer_path(VOCABULARY_FILE, tokenizer_dir)
        ),
        counts,
    )
    return _with_held_out_flag(score_documents(docs, model, counts), held_out)


@cleans_up
def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and ``predicted`` label."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, 3)
    labels = (
        read_table(spark, data_dir, "labels")
        .where(~held_out)
        .select("doc_id", col("toxic").alias("label"))
    )
    scores = score_texts(docs, fit_classifier(docs, labels))
    return _with_held_out_flag(scores, held_out).withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


@cleans_up
def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a confidence score and an ambiguity flag."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 4)
    return _with_held_out_flag(
        identify_languages(docs, fit_language_classifier(docs.where(~held_out))),
        held_out,
    )


@cleans_up
def token_counts(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the bytes and tokens in each document and flag those over the token limit."""
    docs = read_table(spark, data_dir, "documents")
    counts = count_document_tokens(
        docs, build_encoder(docs, resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir))
    )
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


@cleans_up
def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents, returning word counts and a digest of the remaining text."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=50
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


@cleans_up
def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose id is a multiple of 100."""
    return find_nearest_neighbours(
        read_table(spark, data_dir, "embeddings"), col("vec_id") % 100 == 0, k=10
    )


@cleans_up
def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents linked by at least 80% four-word shingle similarity and flag the one to keep per group."""
    return group_near_duplicates(
        read_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=4, percent=80),
    )


@cleans_up
def packed_sequences(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position of each piece."""
    return build_packing_plan(read_table(spark, data_dir, "documents"), tokenizer_dir)


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return one row per packed piece, with its token ids replaced by their CRC-32 checksum."""
    encoder = build_encoder(docs, resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir))
    pieces = split_into_pieces(
        docs, encoder, capacity=SEQUENCE_TOKENS, end_id=END_TOKEN_ID
    )
    checksummed_pieces = pieces.withColumn("ids_crc32", crc32("token_ids")).drop(
        "token_ids"
    )
    return pack_pieces(checksummed_pieces, capacity=SEQUENCE_TOKENS)


@cleans_up
def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymised text with the count and spans of its replacements."""
    docs = read_table(spark, data_dir, "documents")
    pseudonymised = pseudonymise(docs, resolve_pseudonym_key(docs))
    return pseudonymised.select(
        "doc_id", "text", size("spans").cast("long").alias("n_replaced"), "spans"
    )


@cleans_up
def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different parameters, and identify the item."""
    return flag_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
