"""Score documents by their marginal probability under a subword unigram model.

Text is tokenized by lowercasing ASCII letters, splitting on whitespace and appending an end token.
Subwords never cross word boundaries, so a text's probability is the product of its token
probabilities. Each distinct word's lattice is therefore evaluated only once for the whole corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
)

from faregate.llm import ragged
from faregate.llm.hashing import HashIndex
from faregate.llm.lattice import SubwordModel
from faregate.llm.tasks import (
    Columns,
    iter_chunks,
    map_chunks,
    map_partitions,
    broadcast_with_code,
    materialise,
    select_texts,
)
from faregate.llm.words import Words, split_on_whitespace, string_hashes

# End-of-text marker in the token counts table. Words are never empty, so it cannot collide.
END_TOKEN = ""

_COUNTING_BYTES = 8 << 20
_LATTICE_BYTES = 256 << 10
# Additive smoothing for each subword's expected count, so no text gets zero probability.
_PRIOR_COUNT = 0.01


def count_tokens(docs: DataFrame, is_training: Column) -> DataFrame:
    """Return one row per distinct ``token`` with its ``total`` and ``training`` counts."""

    def count_batch(batch: pa.RecordBatch) -> Columns:
        words = _split_words(batch)
        training_mask = batch["is_training"].to_numpy(zero_copy_only=False)
        encoded = words.strings().dictionary_encode()
        codes = encoded.indices.to_numpy()
        vocab_size = len(encoded.dictionary)
        return {
            "token": pa.concat_arrays(
                [encoded.dictionary, pa.array([END_TOKEN], pa.large_string())]
            ),
            "total": np.append(
                np.bincount(codes, minlength=vocab_size), len(training_mask)
            ),
            "training": np.append(
                np.bincount(
                    codes[np.repeat(training_mask, words.counts)], minlength=vocab_size
                ),
                training_mask.sum(),
            ),
        }

    texts = select_texts(docs, is_training.eqNullSafe(True).alias("is_training"))
    partial_counts = map_chunks(
        texts,
        count_batch,
        "token string, total long, training long",
        chunk_bytes=_COUNTING_BYTES,
    )
    totals = partial_counts.groupBy("token").agg(
        F.sum("total").alias("total"), F.sum("training").alias("training")
    )
    return materialise(totals, "token-counts")


def fit_weights(
    model: SubwordModel, counts: DataFrame, iterations: int = 2
) -> SubwordModel:
    """Fit the weights to all training tokens by expectation maximisation, keeping the vocabulary fixed."""
    training_counts = counts.where(col("training") > 0)
    end_row = training_counts.where(col("token") == END_TOKEN).first()
    for _ in range(iterations if end_row else 0):
        expected_counts = (
            _expected_counts(model, training_counts.where(col("token") != END_TOKEN))
            + _PRIOR_COUNT
        )
        expected_counts[0] += end_row.training
        model = replace(
            model, log_weights=np.log(expected_counts / expected_counts.sum())
        )
    return model


def _expected_counts(model: SubwordModel, word_counts: DataFrame) -> np.ndarray:
    model_bc = broadcast_with_code(word_counts.sparkSession, model)
    vocab_size = len(model.log_weights)

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(vocab_size)
        for chunk in iter_chunks(batches, "token", _LATTICE_BYTES):
            counts += model_bc.value.expected_counts(
                chunk["token"], chunk["training"].to_numpy()
            )
        yield {"piece": np.flatnonzero(counts), "uses": counts[counts != 0]}

    partial_counts = map_partitions(
        word_counts.select("token", "training"),
        aggregate_partition,
        "piece int, uses double",
    )
    # Safe to collect: at most one row per subword in the vocabulary.
    totals = partial_counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    return np.bincount(
        totals["piece"].to_numpy(), totals["uses"].to_numpy(), vocab_size
    )


def score_documents(
    docs: DataFrame,
    model: SubwordModel,
    counts: DataFrame,
    *,
    broadcast_words: int = 500_000,
) -> DataFrame:
    """Score each document. ``counts`` must come from :func:`count_tokens` on the same documents.

    ``score`` is the text's log10 probability under the model, and ``base_score`` is a word unigram
    baseline with add-one smoothing. ``n_known`` is how many of the ``n_tokens`` occur in the training
    set, whose size is ``train_tokens``. A null or empty text consists of just the end token.

    Up to ``broadcast_words`` of the most frequent words are broadcast and scored map-side. Only the
    rest are joined, which limits skew: no join key covers more than 1 / ``broadcast_words`` of all
    word occurrences.
    """
    train_tokens, train_vocab_size = counts.agg(
        F.sum("training"), count_if(col("training") > 0)
    ).first()
    train_tokens = train_tokens or 0
    log_total = math.log10(train_tokens + train_vocab_size + 1)
    end_row = counts.where(col("token") == END_TOKEN).first()
    end_count = end_row.training if end_row else 0
    end_metrics = {
        "n_known": int(end_count > 0),
        "base_score": math.log10(end_count + 1) - log_total,
        "score": model.log_end / math.log(10),
    }
    metric_cols = list(end_metrics)

    word_scores = _score_words(
        model, counts.where(col("token") != END_TOKEN), log_total
    )
    partial_scores = materialise(
        _sum_frequent_words(
            docs, _collect_frequent_words(word_scores, broadcast_words), metric_cols
        ),
        "partly-scored",
    )
    rare_scores = (
        partial_scores.select("row", explode("rare_words").alias("token"))
        .join(word_scores.select("token", *metric_cols), "token")
        .groupBy("row")
        .agg(*(F.sum(name).alias(f"rare_{name}") for name in metric_cols))
    )
    totals = {
        name: col(name) + coalesce(f"rare_{name}", lit(0)) + end_metrics[name]
        for name in metric_cols
    }
    return partial_scores.join(rare_scores, "row", "left").select(
        "doc_id",
        (col("n_words") + 1).alias("n_tokens"),
        totals["n_known"].cast("long").alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        totals["base_score"].alias("base_score"),
        totals["score"].alias("score"),
    )


def _split_words(batch: pa.RecordBatch) -> Words:
    return split_on_whitespace(pc.ascii_lower(batch["text"]))


def _score_words(
    model: SubwordModel, word_counts: DataFrame, log_total: float
) -> DataFrame:
    """Compute each word's per-occurrence contribution to the document metrics."""
    model_bc = broadcast_with_code(word_counts.sparkSession, model)

    def score_batch(batch: pa.RecordBatch) -> Columns:
        training_counts = batch["training"].to_numpy()
        return {
            "token": batch["token"],
            "hash": string_hashes(batch["token"]),
            "total": batch["total"],
            "n_known": np.sign(training_counts),
            "base_score": np.log10(training_counts + 1) - log_total,
            "score": model_bc.value.log_probabilities(batch["token"]) / math.log(10),
        }

    schema = "token string, hash long, total long, n_known long, base_score double, score double"
    return materialise(
        map_chunks(
            word_counts, score_batch, schema, column="token", chunk_bytes=_LATTICE_BYTES
        ),
        "word-scores",
    )


def _collect_frequent_words(word_scores: DataFrame, max_words: int) -> pa.Table:
    """Collect up to ``max_words`` of the most frequent words, using a histogram cutoff to avoid sorting them."""
    frequency_bin = floor(4 * log2("total"))
    cumulative_count, min_bin = 0, None
    for bin_id, bin_size in sorted(
        word_scores.groupBy(frequency_bin).count().collect(), reverse=True
    ):
        cumulative_count += bin_size
        if cumulative_count <= max_words:
            min_bin = bin_id
    return (
        word_scores.where(frequency_bin >= lit(min_bin))
        .drop("token", "total")
        .toArrow()
    )


def _sum_frequent_words(
    docs: DataFrame, frequent_words: pa.Table, metric_cols: list[str]
) -> DataFrame:
    """Sum each document's metrics over its frequent words, list its ``rare_words`` and add a unique ``row`` id."""
    index = HashIndex(frequent_words["hash"].to_numpy().view(np.uint64))
    # A lookup miss returns position -1, which selects the appended zero.
    lookup_bc = broadcast_with_code(
        docs.sparkSession,
        (
            index,
            {
                name: np.append(frequent_words[name].to_numpy(), 0)
                for name in metric_cols
            },
        ),
    )

    def aggregate_batch(batch: pa.RecordBatch) -> Columns:
        index, metrics = lookup_bc.value
        words = _split_words(batch)
        positions = index.find(words.hashes())
        rare_indices = np.flatnonzero(positions < 0)
        return {
            "doc_id": batch["doc_id"],
            "n_words": words.counts,
            "rare_words": ragged.to_lists(
                words.strings(rare_indices), np.searchsorted(rare_indices, words.bounds)
            ),
            **{
                name: ragged.segment_sums(column[positions], words.bounds, np.float64)
                for name, column in metrics.items()
            },
        }

    schema = "doc_id long, n_words long, rare_words array<string>, " + ", ".join(
        f"{name} double" for name in metric_cols
    )
    return map_chunks(select_texts(docs), aggregate_batch, schema).withColumn(
        "row", monotonically_increasing_id()
    )
