import random

import numpy as np
import pytest

from faregate.llm import queries
from faregate.llm.hashing import mix64
from faregate.llm.recompression import find_window_anchors
from faregate.llm.repeats import remove_repeated_passages
from faregate.operators.skew import SLICE_ROWS, SLICE_ROWS_SETTING
from tests.compare import assert_same_table, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    query_documents,
    random_words,
    split_words,
)


def brute_force(rows, window):
    def build_ngrams(words):
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    min_doc_id_by_ngram = {}
    for doc_id, text in sort_rows(row for row in rows if row[0] is not None):
        for ngram in build_ngrams(split_words(text)):
            min_doc_id_by_ngram.setdefault(ngram, doc_id)
    for doc_id, text in rows:
        words = split_words(text)
        starts = (
            []
            if doc_id is None
            else [
                i
                for i, ngram in enumerate(build_ngrams(words))
                if min_doc_id_by_ngram[ngram] < doc_id
            ]
        )
        removed = {start + offset for start in starts for offset in range(window)}
        yield doc_id, len(words), len(removed), " ".join(
            word for i, word in enumerate(words) if i not in removed
        )


@pytest.mark.parametrize("alphabet", [1, 2, 3, 6, 200])
@pytest.mark.parametrize("width, phases", [(1, 1), (5, 2), (12, 4), (25, 9), (50, 5)])
def test_equal_windows_have_equal_anchors_regardless_of_context(
    alphabet, width, phases
):
    for seed in range(25):
        rng = random.Random(seed)
        patterns = [
            rng.choices(range(alphabet), k=rng.choice([1, 2, 3, 7, width, width + 3]))
            for _ in range(9)
        ]
        anchor_by_window = {}
        for _ in range(6):
            tokens = [
                token
                for _ in range(rng.randint(1, 25))
                for token in rng.choice(patterns) * rng.randint(1, 5)
            ]
            anchors = find_window_anchors(
                mix64(np.array(tokens, np.uint64) + np.uint64(1 + 1_000 * seed)),
                width,
                phases,
            )
            for start, anchor in enumerate(anchors.tolist()):
                assert (
                    anchor_by_window.setdefault(
                        tuple(tokens[start : start + width]), anchor
                    )
                    == anchor
                )


def test_most_adjacent_windows_share_an_anchor():
    anchors = find_window_anchors(mix64(np.arange(1, 20_000, dtype=np.uint64)), 50, 5)
    assert anchors.all() and np.count_nonzero(np.diff(anchors)) < len(anchors) / 15


@pytest.mark.parametrize(
    "window, slice_rows", [(3, SLICE_ROWS), (50, SLICE_ROWS), (50, 5)]
)
def test_passage_removal_matches_brute_force(spark, set_conf, window, slice_rows):
    set_conf(SLICE_ROWS_SETTING, slice_rows)
    rng = random.Random(window)
    passages = [random_words(rng, size) for size in (49, 50, 51, 120, 300)] + [
        ["la"] * 70,
        ["tick", "tock"] * 40,
    ]

    def make_text():
        excerpts = (rng.choice(passages)[rng.choice([0, 0, 1, 9]) :] for _ in range(3))
        parts = [
            excerpt + random_words(rng, rng.choice([0, 1, 30])) for excerpt in excerpts
        ]
        return "".join(
            word + rng.choice([" ", " ", "\n", " \t"])
            for part in parts
            for word in part
        )

    rows = list(
        zip(
            rng.sample(range(-50, 50), 70),
            [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *(make_text() for _ in range(54))],
        )
    )
    rows += [
        rows[-1],
        (rows[-2][0], make_text()),
        (None, rows[-3][1]),
        (99, rows[-4][1]),
        (98, rows[-4][1].upper()),
    ]
    deduplicated_df = remove_repeated_passages(documents(spark, rows), window=window)
    assert collect_rows(deduplicated_df.drop("removed")) == sort_rows(
        brute_force(rows, window)
    )


def test_reports_spans_for_passage_repeated_from_end_of_long_text(spark):
    rng = random.Random(0)
    passage = random_words(rng, 60)
    rows = [
        (1, " ".join(random_words(rng, 200_000) + passage)),
        (2, " ".join(["a", "b", *passage, "c", *passage[:50]])),
    ]
    actual = collect_rows(
        remove_repeated_passages(documents(spark, rows)),
        "doc_id",
        "n_removed",
        "removed",
    )
    assert actual == [(1, 0, []), (2, 110, [(2, 62), (63, 113)])]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert (
        collect_rows(remove_repeated_passages(documents(spark, rows)))
        == [(1, 0, 0, [], "")][: len(rows)]
    )


def test_sample_passage_removal_matches_reference_sql(spark, sample_data):
    expected = query_documents(sample_data, queries.REPEATED_PASSAGES_SQL)
    assert_same_table(queries.repeated_passages(spark, sample_data), expected)
