"""Logistic regression on hashed word n-grams and skip-grams, trained with FTRL-Proximal.

The algorithm follows McMahan et al., "Ad click prediction: a view from the trenches" (KDD 2013).
Each feature has its own learning rate, and its weight is exactly zero until its accumulated gradient
exceeds the L1 threshold. This reduces millions of features to a few thousand, which are broadcast.
Feature values use sublinear term frequency: 1 + ln c for a feature that occurs c times in a text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from faregate.llm import ragged
from faregate.llm.hashing import HashIndex, combine, derive_salt, span_hashes
from faregate.llm.tasks import (
    Columns,
    iter_chunks,
    map_chunks,
    map_shards,
    broadcast_with_code,
    materialise,
    select_texts,
)
from faregate.llm.words import split_on_punctuation

# Distances between paired words: 1 for bigrams, greater for skip-grams.
_PAIR_DISTANCES = (1, 2)
# Prefix lengths in bytes. Prefixes approximate stems, so inflected forms share a feature.
_STEM_BYTES = (4, 5)

# Feature hashes and their z and n accumulators.
_FtrlState = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters, named as in the paper. ``z`` and ``n`` are the per-feature accumulators."""

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 12.0
    l2: float = 0.0

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def learn(
        self,
        z: np.ndarray,
        n: np.ndarray,
        indices: np.ndarray,
        values: np.ndarray,
        label: int,
    ) -> None:
        """Update ``z`` and ``n`` in place from one example's distinct feature ``indices`` and their ``values``."""
        old_z, old_n = z[indices], n[indices]
        weights = self.weights(old_z, old_n)
        gradient = (_sigmoid(weights @ values) - label) * values
        n[indices] = new_n = old_n + gradient**2
        z[indices] = (
            old_z + gradient - (np.sqrt(new_n) - np.sqrt(old_n)) / self.alpha * weights
        )


@dataclass(frozen=True)
class SparseModel:
    """A linear model stored as hashed ``features`` and their non-zero ``weights``."""

    features: np.ndarray
    weights: np.ndarray


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    learner: FtrlConfig = FtrlConfig(),
    *,
    max_examples: int = 40_000,
    shard_bytes: int = 12 << 20,
    num_rounds: int = 3,
    epochs: int = 4,
    max_features: int = 500_000,
) -> SparseModel:
    """Train a classifier on the texts in ``docs`` using ``labels`` (``doc_id``, ``label`` 0 or 1).

    At most ``max_examples`` labelled ids are sampled by hash. Null ids and labels are dropped, an id
    with several labels takes the highest, and texts are deduplicated per label. With no examples,
    the model has no weights and scores every text 0.5.

    Examples are partitioned into shards of about ``shard_bytes``. In each of ``num_rounds`` rounds,
    every task trains online on its shard for ``epochs`` passes and the states are averaged. Only the
    top ``max_features`` features by absolute accumulated gradient are kept after each round.
    """
    examples = materialise(
        _build_training_examples(docs, labels, max_examples), "examples"
    )
    num_shards = max(
        1, math.ceil((examples.agg(F.sum("size")).first()[0] or 0) / shard_bytes)
    )
    state = (np.empty(0, np.uint64), np.empty(0), np.empty(0))
    for _ in range(num_rounds):
        averaged = (
            _train_shards(examples, num_shards, state, learner, epochs)
            .groupBy("feature")
            .agg(
                (F.sum("z") / num_shards).alias("z"),
                (F.sum("n") / num_shards).alias("n"),
            )
            .orderBy(F.abs("z").desc(), "feature")
            .limit(max_features)
            .toArrow()
        )
        state = (
            averaged["feature"].to_numpy().view(np.uint64),
            averaged["z"].to_numpy(),
            averaged["n"].to_numpy(),
        )
    features = state[0]
    weights = learner.weights(*state[1:])
    return SparseModel(features[weights != 0], weights[weights != 0])


def score_texts(docs: DataFrame, model: SparseModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability of label 1. Texts with no words use only the bias term."""
    model_bc = broadcast_with_code(
        docs.sparkSession, (HashIndex(model.features), model.weights)
    )

    def score_batch(batch: pa.RecordBatch) -> Columns:
        index, weights = model_bc.value
        hits = []
        for text_indices, features in _extract_features(batch["text"]):
            feature_indices = index.find(features)
            matched = np.flatnonzero(feature_indices >= 0)
            hits.append(text_indices[matched] << 32 | feature_indices[matched])
        distinct_hits, values = _compute_feature_values(np.concatenate(hits))
        text_indices, feature_indices = np.divmod(distinct_hits, 2**32)
        logits = np.bincount(
            text_indices, weights[feature_indices] * values, batch.num_rows
        )
        return {"doc_id": batch["doc_id"], "score": _sigmoid(logits)}

    return map_chunks(select_texts(docs), score_batch, "doc_id long, score double")


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _extract_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text indices (in ascending order) and feature hashes for each feature type."""
    yield np.arange(len(texts)), np.full(len(texts), derive_salt("bias"))
    words = split_on_punctuation(pc.utf8_lower(texts))
    text_indices = ragged.parent_indices(words.bounds)
    hashes = words.hashes()
    yield text_indices, hashes
    for stem_length in _STEM_BYTES:
        long_words = np.flatnonzero(words.ends - words.starts > stem_length)
        starts = words.starts[long_words]
        yield text_indices[long_words], span_hashes(
            words.data, starts, starts + stem_length
        ) ^ derive_salt("stem")
    for distance in _PAIR_DISTANCES:
        pair_starts = np.flatnonzero(
            text_indices[:-distance] == text_indices[distance:]
        )
        yield text_indices[pair_starts], combine(
            hashes[pair_starts], hashes[pair_starts + distance] ^ derive_salt(distance)
        )


def _compute_feature_values(occurrences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct features in ``occurrences`` and their sublinear term frequencies."""
    sorted_features = np.sort(occurrences)
    runs = ragged.run_bounds(sorted_features)
    return sorted_features[runs[:-1]], (1 + np.log(np.diff(runs))).astype(np.float16)


def _iter_feature_vectors(
    shard: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for chunk in iter_chunks([shard]):
        split_rows = np.arange(1, chunk.num_rows)
        hashes_by_type = [
            np.split(hashes, np.searchsorted(text_indices, split_rows))
            for text_indices, hashes in _extract_features(chunk["text"])
        ]
        yield from (
            _compute_feature_values(np.concatenate(text_hashes))
            for text_hashes in zip(*hashes_by_type)
        )


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return distinct (``text``, ``label``) pairs with their byte ``size`` and a training-order hash, ``turn``."""
    sampled_labels = (
        labels.select(
            col("doc_id").cast("long"),
            (col("label").cast("int") > 0).cast("int").alias("label"),
        )
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    labelled_df = (
        select_texts(docs)
        .join(broadcast(sampled_labels), "doc_id")
        .select("text", "label")
        .distinct()
    )
    return labelled_df.withColumns(
        {"size": octet_length("text"), "turn": xxhash64("text", "label")}
    )


def _train_shards(
    examples: DataFrame,
    num_shards: int,
    state: _FtrlState,
    learner: FtrlConfig,
    epochs: int,
) -> DataFrame:
    """Train each shard from ``state`` and return its final state, pruning new features well below the L1 threshold."""
    state_bc = broadcast_with_code(examples.sparkSession, state)

    def train_shard(shard: pa.RecordBatch) -> Columns:
        initial_features, initial_z, initial_n = state_bc.value
        vectors = list(_iter_feature_vectors(shard))
        features = ragged.distinct(
            np.concatenate(
                [
                    initial_features,
                    _find_shared_features([hashes for hashes, _ in vectors]),
                ]
            )
        )
        index = HashIndex(features)
        for i, (hashes, values) in enumerate(vectors):
            feature_indices = index.find(hashes)
            vectors[i] = (
                feature_indices[feature_indices >= 0],
                values[feature_indices >= 0],
            )

        z, n = np.zeros((2, len(features)))
        initial_indices = index.find(initial_features)
        z[initial_indices], n[initial_indices] = initial_z, initial_n
        labels = shard["label"].to_pylist()
        for i in np.tile(np.argsort(shard["turn"].to_numpy()), epochs):
            learner.learn(z, n, *vectors[i], labels[i])
        keep_mask = np.abs(z) > learner.l1 / 4
        keep_mask[initial_indices] = True
        return {"feature": features[keep_mask], "z": z[keep_mask], "n": n[keep_mask]}

    return map_shards(
        examples, num_shards, "turn", train_shard, "feature long, z double, n double"
    )


def _find_shared_features(feature_sets: list[np.ndarray]) -> np.ndarray:
    """Return features that occur in at least two examples. A feature unique to one example would only overfit."""
    features = np.concatenate(feature_sets)
    features.sort()
    is_duplicate = features[1:] == features[:-1]
    is_duplicate[1:] &= ~is_duplicate[:-1]
    return features[1:][is_duplicate]
