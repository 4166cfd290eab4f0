import random
from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest

from faregate.llm import queries
from faregate.llm.language import (
    build_codewords,
    fit_language_classifier,
    identify_languages,
    filter_identified_documents,
)
from tests.compare import collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_words

# Alphabets for seven synthetic languages.
ALPHABETS = dict(
    aa="aebdgl",
    bb="aiknst",
    cc="oumprv",
    dd="eéfhjç",
    ee="iyzwxq",
    ff="αεικλμ",
    gg="aoubks",
)


def make_text(lang: str, seed: int, words: int = 40) -> str:
    return " ".join(random_words(random.Random(seed), words, ALPHABETS[lang]))


def make_corpus(doc_ids) -> list[tuple]:
    return [
        (doc_id, make_text(lang, doc_id), lang)
        for doc_id in doc_ids
        for lang in [list(ALPHABETS)[doc_id % 7]]
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (900, None, "aa"),
        (901, "12", "digits"),
        (902, "unlabelled", None),
        (None, make_text("aa", 0), "aa"),
    ]
    return fit_language_classifier(
        documents(spark, make_corpus(range(420)) + invalid_rows),
        examples_per_language=40,
    )


@pytest.mark.parametrize("count", [2, 3, 4, 5, 6, 8, 9, 40])
def test_codewords_meet_min_hamming_distance_and_have_no_constant_bits(count):
    codewords = build_codewords(count)
    assert all(
        2 * (left != right).sum() >= codewords.shape[1]
        for left, right in combinations(codewords, 2)
    )
    assert (np.abs(codewords.sum(axis=0)) < count).all()


def test_identifies_language_of_unseen_texts_case_insensitively(spark, model):
    rows = [
        (doc_id, text.upper() if doc_id % 2 else text, lang)
        for doc_id, text, lang in make_corpus(range(1_000, 1_070))
    ]
    predictions_df = identify_languages(documents(spark, rows), model)
    assert collect_rows(predictions_df, "doc_id", "lang_pred", "ambiguous") == [
        (doc_id, lang, False) for doc_id, _, lang in rows
    ]


def test_error_correcting_code_tolerates_one_inverted_classifier(spark, model):
    signs = np.where(np.arange(model.weights.shape[1]) == 2, -1, 1).astype(np.float32)
    rows = make_corpus(range(1_000, 1_035))
    predictions_df = identify_languages(
        documents(spark, rows), replace(model, weights=model.weights * signs)
    )
    assert collect_rows(predictions_df, "doc_id", "lang_pred") == [
        (doc_id, lang) for doc_id, _, lang in rows
    ]


def test_unreliable_bit_is_downweighted_in_loss(model):
    margins = model.codewords[:1] * np.where(
        np.arange(model.codewords.shape[1]) == 0, -5.0, 1.0
    )
    downweighted_model = replace(
        model,
        reliability=np.where(np.arange(margins.shape[1]) == 0, 1, model.reliability),
    )
    assert downweighted_model.losses(margins)[0, 0] < model.losses(margins)[0, 0]


def test_prediction_uses_full_text(spark, model):
    text = make_text("aa", 1, words=20_000) + " " + make_text("cc", 2, words=100_000)
    assert collect_rows(
        identify_languages(documents(spark, [(1, text)]), model), "lang_pred"
    ) == [("cc",)]


def test_texts_without_letters_are_undetermined_and_unknown_languages_are_ambiguous(
    spark, model
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "שלום עולם ומלואו"),
        (None, make_text("bb", 5)),
        *[(21, "kit sins")] * 2,
    ]
    docs = documents(spark, rows)
    predictions_df = identify_languages(docs, model)
    assert predictions_df.where("score BETWEEN 0 AND 1").count() == len(rows)
    assert collect_rows(predictions_df.where("lang_pred = 'und'")) == [
        (doc_id, "und", 0.0, False) for doc_id in (0, 1, 2, 4)
    ]
    assert predictions_df.where("doc_id = 20").first().ambiguous
    filtered_df = filter_identified_documents(docs, model)
    assert filtered_df.columns == docs.columns
    assert collect_rows(filtered_df, "doc_id") == collect_rows(
        predictions_df.where("lang_pred != 'und' AND NOT ambiguous"), "doc_id"
    )


@pytest.mark.parametrize(
    "training, expected", [([], ("und", 0.0)), ([(1, "text", "en")], ("en", 1.0))]
)
def test_prediction_is_constant_with_fewer_than_two_languages(
    spark, training, expected
):
    model = fit_language_classifier(documents(spark, training))
    assert collect_rows(
        identify_languages(documents(spark, [(1, "more")]), model), "lang_pred", "score"
    ) == [expected]
    assert collect_rows(identify_languages(documents(spark, []), model)) == []


def test_fit_raises_when_label_cardinality_exceeds_max_languages(spark):
    with pytest.raises(ValueError, match="more than 3"):
        fit_language_classifier(
            documents(spark, make_corpus(range(7))), max_languages=3
        )


def test_accuracy_on_held_out_sample_documents(spark, sample_data):
    predictions_df = queries.document_languages(spark, sample_data).where("held_out")
    pairs = collect_rows(
        predictions_df.join(
            queries.read_table(spark, sample_data, "documents"), "doc_id"
        ),
        "lang",
        "lang_pred",
    )
    assert sum(lang == predicted for lang, predicted in pairs) >= 0.99 * len(pairs)
