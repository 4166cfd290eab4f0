"""Identify languages with error-correcting output codes.

Each language is assigned a codeword of +1/-1 bits. Each bit splits the languages into two groups, and a
naive Bayes classifier over hashed byte n-grams learns that split. The prediction is the language whose
codeword has the lowest loss against the classifiers' margins, with each bit weighted by its reliability
for that language (Escalera, Pujol and Radeva, "Loss-weighted decoding for error-correcting output
coding", VISAPP 2008).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    lit,
    map_from_arrays,
    pmod,
    xxhash64,
)

from faregate.llm.tasks import (
    Columns,
    iter_chunks,
    apply_text_udf,
    map_chunks,
    map_partitions,
    broadcast_with_code,
    materialise,
    select_texts,
)
from faregate.llm.words import to_utf8_buffer

UNDETERMINED = "und"

_BUCKET_BITS = 17
_BUCKETS = 2**_BUCKET_BITS
# (mask, odd hash multiplier) pairs for n-grams of 2, 3 and 4 bytes.
_NGRAMS = ((0xFFFF, 0x9E3779B1), (0xFFFFFF, 0x85EBCA77), (0xFFFFFFFF, 0xC2B2AE3D))
_WINDOW_BYTES = 1 << 14

# Normalise whitespace and strip ASCII digits and symbols, which carry little language signal.
_SPACES = bytes(ord(" ") if bytes([byte]).isspace() else byte for byte in range(256))
_NOT_LETTERS = bytes(
    byte
    for byte in range(128)
    if not bytes([byte]).isalpha() and not bytes([byte]).isspace()
)

# Cap on the n-gram count whose square root is the inverse temperature of the softmax over losses.
_CONFIDENCE_NGRAMS = 2_500


@dataclass(frozen=True)
class LanguageIdModel:
    """A fitted language classifier.

    ``codewords`` and ``reliability`` have shape (languages, bits); ``weights`` has shape (n-gram buckets, bits).
    """

    languages: tuple[str, ...]
    codewords: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def margins(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's per-bit margins (mean n-gram weights) and n-gram count."""
        weight_sums = np.zeros((len(texts), self.weights.shape[1]))
        ngram_counts = np.zeros(len(texts))
        for text_index, buckets in _ngram_buckets(texts):
            weight_sums[text_index] += np.ones(
                len(buckets), np.float32
            ) @ self.weights.take(buckets, axis=0)
            ngram_counts[text_index] += len(buckets)
        return weight_sums / np.maximum(ngram_counts, 1)[:, None], ngram_counts

    def losses(self, margins: np.ndarray) -> np.ndarray:
        """Return the reliability-weighted mean logistic loss over codeword bits, with shape (texts, languages)."""
        bit_weights = self.reliability / self.reliability.sum(axis=1, keepdims=True)
        return sum(
            np.logaddexp(0, -sign * margins)
            @ (bit_weights * (self.codewords == sign)).T
            for sign in (1, -1)
        )


def build_codewords(n_classes: int) -> np.ndarray:
    """Build +1/-1 codewords that differ in at least half their bits: exhaustive for up to 5 classes, else Hadamard."""
    rows = np.arange(n_classes)[:, None]
    if n_classes <= 5:
        return 1 - 2 * (np.arange(1, 2 ** max(n_classes - 1, 0)) >> rows & 1)
    columns = np.arange(1, 2 ** (n_classes - 1).bit_length())
    return 1 - 2 * (np.bitwise_count(rows & columns).astype(int) & 1)


def fit_language_classifier(
    docs: DataFrame, *, examples_per_language: int = 10_000, max_languages: int = 256
) -> LanguageIdModel:
    """Train a classifier to predict ``lang`` from text, skipping documents with a null ``lang`` or no letters.

    Languages with more than ``examples_per_language`` documents are downsampled by hash to roughly that
    many. Raises ``ValueError`` if there are more than ``max_languages`` labels, to bound the model size.
    """
    labelled = select_texts(docs, col("lang").cast("string").alias("lang")).where(
        col("lang").isNotNull()
    )
    doc_counts = dict(
        labelled.groupBy("lang").count().limit(max_languages + 1).collect()
    )
    if len(doc_counts) > max_languages:
        raise ValueError(f"The lang column holds more than {max_languages} values")
    doc_count_map = map_from_arrays(
        lit(list(doc_counts)).cast("array<string>"),
        lit(list(doc_counts.values())).cast("array<long>"),
    )
    is_sampled = (
        pmod(xxhash64("doc_id"), doc_count_map[col("lang")]) < examples_per_language
    )
    examples = materialise(
        labelled.where(is_sampled & col("text").rlike(r"\p{L}")).drop("doc_id"),
        "examples",
    )

    languages = tuple(
        sorted(row.lang for row in examples.select("lang").distinct().collect())
    )
    codewords = build_codewords(len(languages))
    model = LanguageIdModel(
        languages,
        codewords,
        np.zeros((_BUCKETS, 0), np.float32),
        np.ones(codewords.shape),
    )
    if len(languages) < 2:
        return model
    examples = examples.select(
        "text",
        (array_position(lit(list(languages)), col("lang")) - 1).alias("language"),
    )
    model = replace(
        model,
        weights=_fit_bit_weights(_count_ngrams(examples, len(languages)), codewords),
    )
    return replace(model, reliability=_count_correct_bits(examples, model))


def identify_languages(
    docs: DataFrame, model: LanguageIdModel, *, min_score: float = 0.55
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` (score below ``min_score``) for each row.

    Ties go to the first language in the model. Null texts and texts without letters are labelled ``und``
    with score 0 and are not flagged as ambiguous. The same applies to all texts if the model has no languages.
    """
    predictions = docs.select(
        col("doc_id").cast("long"),
        _predict_language(docs, model, min_score).alias("decision"),
    )
    return predictions.select("doc_id", "decision.*").drop("accepted")


def filter_identified_documents(
    docs: DataFrame, model: LanguageIdModel, *, min_score: float = 0.55
) -> DataFrame:
    """Keep rows whose text contains a letter and whose language is not ambiguous, preserving all columns."""
    return docs.where(_predict_language(docs, model, min_score)["accepted"])


def _predict_language(
    docs: DataFrame, model: LanguageIdModel, min_score: float
) -> Column:
    broadcast_model = broadcast_with_code(docs.sparkSession, model)

    def predict_batch(texts: pa.Array) -> Columns:
        model = broadcast_model.value
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        predicted_ids = np.full(len(texts), -1)
        score = np.zeros(len(texts))
        if model.languages:
            margins, ngram_counts = model.margins(texts)
            losses = model.losses(margins)
            inverse_temperature = np.sqrt(np.minimum(ngram_counts, _CONFIDENCE_NGRAMS))[
                :, None
            ]
            odds = np.exp(
                inverse_temperature * (losses.min(axis=1, keepdims=True) - losses)
            )
            predicted_ids = np.where(has_letter, losses.argmin(axis=1), -1)
            score = has_letter / odds.sum(axis=1)
        ambiguous = (predicted_ids >= 0) & (score < min_score)
        labels = np.array([*model.languages, UNDETERMINED], object)
        return {
            "lang_pred": labels[predicted_ids],
            "score": score,
            "ambiguous": ambiguous,
            "accepted": has_letter & ~ambiguous,
        }

    return apply_text_udf(
        predict_batch,
        "lang_pred string, score double, ambiguous boolean, accepted boolean",
    )


def _ngram_buckets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (text index, n-gram hash buckets) pairs, splitting long texts into multiple windows."""
    data, bounds = to_utf8_buffer(pc.utf8_lower(texts))
    for text_index, (start, end) in enumerate(
        zip(bounds.tolist(), bounds[1:].tolist())
    ):
        normalised = (
            b" "
            + data[start:end].translate(_SPACES, _NOT_LETTERS).replace(b"  ", b" ")
            + b" \0\0"
        )
        uint32_view = np.ndarray(len(normalised) - 3, "<u4", normalised, strides=(1,))
        for offset in range(0, len(uint32_view), _WINDOW_BYTES):
            window = uint32_view[offset : offset + _WINDOW_BYTES].copy()
            hashes = np.concatenate(
                [(window & mask) * multiplier for mask, multiplier in _NGRAMS]
            )
            yield text_index, hashes >> (32 - _BUCKET_BITS)


def _count_ngrams(examples: DataFrame, n_languages: int) -> np.ndarray:
    """Return n-gram counts with shape (languages, buckets)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros((n_languages, _BUCKETS), np.int64)
        for chunk in iter_chunks(batches):
            language_ids = chunk["language"].to_pylist()
            for text_index, buckets in _ngram_buckets(chunk["text"]):
                np.add.at(counts[language_ids[text_index]], buckets, 1)
        yield {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}

    return _sum_partial_counts(
        map_partitions(examples, count_partition, "cell int, count long"),
        (n_languages, _BUCKETS),
    )


def _fit_bit_weights(counts: np.ndarray, codewords: np.ndarray) -> np.ndarray:
    """Fit each bit's n-gram log odds, shifted and scaled so the closest languages on either side average 1 and -1."""
    profiles = counts / counts.sum(axis=1, keepdims=True)
    smoothing = 1 / np.median(counts.sum(axis=1))
    weights = np.zeros((_BUCKETS, codewords.shape[1]), np.float32)
    for bit, is_positive in enumerate(codewords.T > 0):
        positive_probs, negative_probs = (
            mask / mask.sum() @ profiles + smoothing
            for mask in (is_positive, ~is_positive)
        )
        log_odds = np.log(positive_probs / negative_probs)
        mean_log_odds = profiles @ log_odds
        min_positive = mean_log_odds[is_positive].min()
        max_negative = mean_log_odds[~is_positive].max()
        weights[:, bit] = (2 * log_odds - min_positive - max_negative) / max(
            min_positive - max_negative, 0.1
        )
    # Give n-grams unseen in training zero weight so that unknown scripts stay ambiguous.
    return weights * counts.any(axis=0)[:, None]


def _count_correct_bits(examples: DataFrame, model: LanguageIdModel) -> np.ndarray:
    """Return correct prediction counts with shape (languages, bits), using add-one smoothing."""
    broadcast_model = broadcast_with_code(examples.sparkSession, model)

    def count_batch(batch: pa.RecordBatch) -> Columns:
        codewords = broadcast_model.value.codewords
        language_ids = batch["language"].to_numpy()
        correct_counts = np.zeros(codewords.shape, np.int64)
        np.add.at(
            correct_counts,
            language_ids,
            broadcast_model.value.margins(batch["text"])[0] * codewords[language_ids]
            > 0,
        )
        return {
            "cell": np.flatnonzero(correct_counts),
            "count": correct_counts[correct_counts > 0],
        }

    return (
        _sum_partial_counts(
            map_chunks(examples, count_batch, "cell int, count long"),
            model.codewords.shape,
        )
        + 1
    )


def _sum_partial_counts(
    partial_counts: DataFrame, shape: tuple[int, int]
) -> np.ndarray:
    """Sum the per-task ``count`` by ``cell`` into a matrix. Its shape bounds the rows collected to the driver."""
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    return np.bincount(
        totals["cell"].to_numpy(), totals["count"].to_numpy(), shape[0] * shape[1]
    ).reshape(shape)
