import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, lit

from faregate.llm import lattice, queries
from faregate.llm.lattice import SubwordModel
from faregate.llm.likelihood import count_tokens, fit_weights, score_documents
from faregate.llm.pretokens import resolve_tokenizer_path
from tests.compare import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    split_lowercase_words,
    random_words,
)

SCORES = {
    b" ": -2,
    b"a": -1,
    b"b": -1.5,
    b" a": -2.5,
    b"ab": -1.2,
    b"aba": -3,
    "é".encode(): -9,
}
MODEL = SubwordModel.from_scores(SCORES)
WEIGHTS = dict(zip(MODEL.vocabulary.pieces, np.exp(MODEL.log_weights)))


def segmentations(word_bytes: bytes):
    if not word_bytes:
        yield ()
    for end in range(1, len(word_bytes) + 1):
        if word_bytes[:end] in WEIGHTS:
            yield from (
                (word_bytes[:end], *rest) for rest in segmentations(word_bytes[end:])
            )


def segmentation_probabilities(word: str) -> dict[tuple, float]:
    return {
        path: math.prod(map(WEIGHTS.get, path))
        for path in segmentations(f" {word}".encode())
    }


def log_marginal(word: str) -> float:
    word_bytes = f" {word}".encode()
    log_forward = [0.0]
    for end in range(1, len(word_bytes) + 1):
        starts = [
            start
            for start in range(max(end - 3, 0), end)
            if word_bytes[start:end] in WEIGHTS
        ]
        log_forward.append(
            np.logaddexp.reduce(
                [
                    log_forward[start] + math.log(WEIGHTS[word_bytes[start:end]])
                    for start in starts
                ]
            )
        )
    return log_forward[-1]


def test_forward_algorithm_sums_over_all_segmentations():
    words = ["a", "abababa", "béa", "zz", "aab"]
    expected = [
        math.log(sum(segmentation_probabilities(word).values())) for word in words
    ]
    assert MODEL.log_probabilities(pa.array(words)) == pytest.approx(expected)


def test_long_word_does_not_underflow_or_drop_paths(monkeypatch):
    monkeypatch.setattr(lattice, "_WINDOW_BYTES", 1_000)
    word = "".join(random.Random(0).choices(["a", "b", "ab", "é"], k=20_000))
    assert MODEL.log_probabilities(pa.array(["ab", word, "b"]))[1] == pytest.approx(
        log_marginal(word), rel=1e-12
    )
    piece_counts = MODEL.expected_counts(pa.array([word]), np.array([2]))
    assert piece_counts @ list(map(len, MODEL.vocabulary.pieces)) == pytest.approx(
        2 * len(f" {word}".encode())
    )


def test_expected_counts_weight_segmentations_by_probability():
    counts = {"abab": 3, "baé": 1, "a": 2}
    expected = Counter()
    for word, count in counts.items():
        paths = segmentation_probabilities(word)
        for path, weight in paths.items():
            for piece in path:
                expected[piece] += count * weight / sum(paths.values())
    actual = MODEL.expected_counts(
        pa.array(list(counts)), np.array(list(counts.values()))
    )
    assert actual == pytest.approx(
        [expected[piece] for piece in MODEL.vocabulary.pieces]
    )


def test_sentencepiece_vocabulary_yields_probability_distribution():
    model = SubwordModel.from_sentencepiece(
        resolve_tokenizer_path(queries.VOCABULARY_FILE)
    )
    assert np.exp(model.log_weights).sum() == pytest.approx(1)
    common_log_prob, rare_log_prob = model.log_probabilities(pa.array(["the", "qzx"]))
    assert common_log_prob > rare_log_prob


@pytest.mark.parametrize("broadcast_words", [0, 20, 10_000])
def test_scores_match_reference_regardless_of_broadcast_size(spark, broadcast_words):
    rng = random.Random(0)
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(" ".join(random_words(rng, 30, "abAB")) for _ in range(20)),
            ]
        )
    )
    rows += [rows[-1], (None, "no id"), (rows[-1][0], "same id")]
    train_counts = Counter(
        word
        for doc_id, text in rows
        if doc_id and doc_id % 3
        for word in [*split_lowercase_words(text), ""]
    )
    total = train_counts.total()

    def build_expected_row(doc_id, text):
        tokens = [*split_lowercase_words(text), ""]
        baseline = sum(
            math.log10((train_counts[token] + 1) / (total + len(train_counts) + 1))
            for token in tokens
        )
        score = (sum(map(log_marginal, tokens[:-1])) + MODEL.log_end) / math.log(10)
        return (
            doc_id,
            len(tokens),
            sum(token in train_counts for token in tokens),
            total,
            baseline,
            score,
        )

    docs = documents(spark, rows)
    scored_df = score_documents(
        docs,
        MODEL,
        count_tokens(docs, col("doc_id") % 3 != 0),
        broadcast_words=broadcast_words,
    )
    assert collect_rows(scored_df) == [
        pytest.approx(row)
        for row in sort_rows(build_expected_row(*row) for row in rows)
    ]


def test_fitting_increases_likelihood_of_unseen_in_distribution_text(spark):
    rng = random.Random(0)
    docs = documents(
        spark,
        [(n, " ".join(random_words(rng, 40, "ab"))) for n in range(10)]
        + [(10, "zzz " * 5_000)],
    )
    fitted_model = fit_weights(MODEL, count_tokens(docs, col("doc_id") < 10))
    assert np.exp(fitted_model.log_weights).sum() == pytest.approx(1)
    unseen = pa.array(random_words(rng, 50, "ab"))
    held_out = pa.array(["zzz"])
    assert (
        fitted_model.log_probabilities(unseen).sum()
        > MODEL.log_probabilities(unseen).sum()
    )
    assert fitted_model.log_probabilities(held_out) < MODEL.log_probabilities(held_out)


@pytest.mark.parametrize(
    "rows, expected", [([], []), ([(1, "a b")], [(1, 3, 0, 0, 0.0)])]
)
def test_empty_training_set_falls_back_to_initial_model(spark, rows, expected):
    docs = documents(spark, rows)
    counts = count_tokens(docs, lit(False))
    assert fit_weights(MODEL, counts) is MODEL
    assert collect_rows(score_documents(docs, MODEL, counts).drop("score")) == expected


def test_low_quality_documents_have_lower_per_token_likelihood(spark, sample_data):
    scored_df = queries.lattice_likelihood(spark, sample_data).where("held_out")
    labelled_df = scored_df.join(
        queries.read_table(spark, sample_data, "labels"), "doc_id"
    )
    per_token_scores = dict(
        labelled_df.groupBy("quality")
        .agg(avg(col("score") / col("n_tokens")))
        .collect()
    )
    assert per_token_scores[0] < per_token_scores[1] - 0.5
