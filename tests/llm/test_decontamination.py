"""Tests for benchmark decontamination, using synthetic benchmark questions."""

import random

import pyarrow as pa
import pytest

from faregate.llm import decontamination, queries
from faregate.llm.decontamination import drop_leaks, find_leaks, flag_leaks
from faregate.llm.templates import LITERAL, NAME, NUMBER, UNIT, build_templates
from faregate.operators.skew import SLICE_ROWS_SETTING
from tests.compare import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    split_lowercase_words,
    random_words,
)
from tests.made_up import frame, read_input

QUESTION_TEMPLATE = (
    "{a} walks {n} {u} to the market while {b} walks only {m} {u} to the mill. "
    "If {c} then walks the same {k} {v} back again, how much farther than {d} has the walker gone?"
)
ITEMS = [
    (
        1,
        QUESTION_TEMPLATE.format(
            a="Ada", b="Bo", c="Ada", d="Bo", n=12, m=5, k=12, u="miles", v="miles"
        ),
    ),
    (2, "why does the tide turn twice daily"),
    (3, "too short"),
    (4, None),
    (5, "2 3 5 7 11 13 17 19 23 29"),
]
REPARAMETERISED = QUESTION_TEMPLATE.format(
    a="Émile", b="Zoe", c="Émile", d="Zoe", n="1.5", m="nine", k="1.5", u="km", v="km"
)
CASES = {
    "verbatim": (f"Homework: {ITEMS[0][1]} Answer below.", (1, False)),
    "other case and punctuation": (
        ITEMS[0][1].upper().replace(" ", " —\n"),
        (1, False),
    ),
    "lower case": (ITEMS[0][1].lower(), (1, False)),
    "long excerpt": (" ".join(ITEMS[0][1].split()[3:17]), (1, False)),
    "new parameters": (REPARAMETERISED, (1, True)),
    "new parameters and an added word": (
        REPARAMETERISED.replace("the mill", "the old mill"),
        (1, True),
    ),
    "inconsistent slots": (
        QUESTION_TEMPLATE.format(
            a="Cy", b="Di", c="Ed", d="Flo", n=1, m=2, k=3, u="km", v="feet"
        ),
        None,
    ),
    "two people made one": (
        QUESTION_TEMPLATE.format(
            a="Cy", b="Cy", c="Cy", d="Cy", n=1, m=2, k=1, u="km", v="km"
        ),
        None,
    ),
    "short excerpt": (" ".join(ITEMS[0][1].split()[:9]), None),
    "short item whole": (
        "And why does the tide turn twice daily, you ask?",
        (2, False),
    ),
    "phrase too short to count": ("this is too short for that", None),
    "only numbers, the same": (
        "primes: 2, 3, 5, 7, 11, 13, 17, 19, 23, 29",
        (5, False),
    ),
    "only numbers, others": ("1 4 9 16 25 36 49 64 81 100", None),
}


def benchmark(spark, rows):
    return frame(
        spark,
        "item_id long, text string, doc_id string",
        [(*row, "clash") for row in rows],
    )


@pytest.fixture(scope="module")
def verdicts(spark):
    docs = documents(spark, enumerate(text for text, _ in CASES.values()))
    flagged_rows = collect_rows(
        flag_leaks(docs, benchmark(spark, ITEMS)),
        "doc_id",
        "contaminated",
        "item_id",
        "reparameterised",
    )
    return {name: row[2:] if row[1] else None for name, row in zip(CASES, flagged_rows)}


def test_build_templates_assigns_slot_types():
    kinds = build_templates(
        pa.array(["Éva paid 1,200.50 euros, TWO Days ago. NASA, 3rd."])
    ).kinds
    assert kinds.tolist() == [
        NAME,
        LITERAL,
        NUMBER,
        UNIT,
        NUMBER,
        UNIT,
        LITERAL,
        LITERAL,
        NUMBER,
    ]


@pytest.mark.parametrize("case", CASES)
def test_distinguishes_leaks_from_similar_clean_text(verdicts, case):
    assert verdicts[case] == CASES[case][1]


def test_repeated_clauses_do_not_cause_missed_or_duplicate_matches(spark):
    apples = "Tom has 3 apples. Ann has 5 apples. Joe has 7 apples. How many apples do they have in all?"
    steps = "then add 1 more, then add 2 more, then add 3 more, then add 4 more, and say the sum"
    texts = [
        apples,
        f"Quiz: {apples} {apples}",
        apples.replace("How", "So how"),
        "then add 1 more, then add 2 more",
    ]
    leaks_df = find_leaks(
        documents(spark, enumerate(texts)), benchmark(spark, [(1, apples), (2, steps)])
    )
    actual = collect_rows(
        leaks_df, "doc_id", "item_id", "coverage", "consistency", "changed_slots"
    )
    assert actual == [(doc_id, 1, 1.0, 1.0, 0) for doc_id in range(3)]


def test_detects_reparameterised_questions_that_are_mostly_slots(spark):
    race = (
        "{} ran {} miles in {} hours and {} ran {} miles in {} hours. Who was faster?"
    )
    relay = "{} ran {} miles, {} ran {} miles, {} ran {} miles."
    mean = "work out the mean of all these values: {}"
    items = [
        (1, race.format("Tom", 5, 2, "Ann", 8, 3)),
        (2, relay.format("Tom", 5, "Ann", 8, "Joe", 3)),
        (3, mean.format(list(range(30)))),
    ]
    contaminated = [
        (1, race.format("Bob", 7, 4, "Eva", 9, 6)),
        (1, race.format("Tom", 7, 4, "Ann", 9, 6).lower()),
        (2, relay.format("Bob", 7, "Eva", 9, "Max", 6)),
        (3, mean.format(list(range(100, 5_000)))),
        (3, mean.format(f"namely {list(range(100, 130))}")),
    ]
    inconsistent = race.format("Bob", 7, 4, "Bob", 9, 6).replace("miles", "km", 1)
    clean = [inconsistent, f"measured values: {list(range(100, 130))}"]
    docs = documents(spark, enumerate([text for _, text in contaminated] + clean))
    actual = collect_rows(
        find_leaks(docs, benchmark(spark, items)), "doc_id", "item_id", "coverage"
    )
    assert actual == [
        (doc_id, item_id, 1.0) for doc_id, (item_id, _) in enumerate(contaminated)
    ]


def test_edge_case_rows_get_one_result_each_and_only_leaks_are_dropped(spark):
    long_text = " ".join(
        [*random_words(random.Random(0), 150_000), REPARAMETERISED, ITEMS[1][1]]
    )
    contaminated = [
        (20, long_text),
        (21, ITEMS[1][1]),
        (21, ITEMS[1][1]),
        (None, ITEMS[1][1]),
    ]
    clean = [*enumerate(EDGE_CASE_TEXTS), (21, "same id"), (None, "no id")]
    docs = documents(spark, clean + contaminated)
    items = benchmark(spark, ITEMS + ITEMS)
    flagged_df = flag_leaks(docs, items)
    assert collect_rows(flagged_df.where("contaminated"), "doc_id", "n_items") == [
        (None, 1),
        (20, 2),
        (21, 1),
        (21, 1),
    ]
    assert flagged_df.count() == len(clean + contaminated)
    assert collect_rows(drop_leaks(docs, items)) == collect_rows(
        documents(spark, clean)
    )


@pytest.mark.parametrize("rows, items", [([], ITEMS), ([(1, ITEMS[0][1])], [])])
def test_empty_documents_or_benchmark_produce_no_leaks(spark, rows, items):
    flagged_df = flag_leaks(documents(spark, rows), benchmark(spark, items))
    assert collect_rows(flagged_df) == [(1, False, 0, None, None, None)][: len(rows)]


@pytest.fixture
def judged_pairs(monkeypatch):
    """Record the number of distinct (excerpt, item) candidate pairs in each search."""
    counts, original_hits = [], decontamination._hits

    def spy_on_hits(*args):
        hits_df = original_hits(*args)
        counts.append(hits_df.select("excerpt", "item").distinct().count())
        return hits_df

    monkeypatch.setattr(decontamination, "_hits", spy_on_hits)
    return counts


def test_boilerplate_generates_no_candidates_but_counts_towards_coverage(
    spark, set_conf, judged_pairs
):
    set_conf(SLICE_ROWS_SETTING, 50)
    rng = random.Random(0)
    phrase = "which of the following statements about this text is true".split()
    items = [(n, " ".join(phrase + random_words(rng, 10))) for n in range(100)]
    clean = [(n, " ".join(phrase + ["zzz"] * (n + 1) + phrase)) for n in range(200)]
    docs = documents(spark, [*clean, (500, items[7][1]), (501, f"quiz {items[9][1]}")])
    leaks_df = find_leaks(docs, benchmark(spark, [*items, (None, items[9][1])]))
    assert collect_rows(leaks_df, "doc_id", "item_id", "coverage") == [
        (500, 7, 1.0),
        (501, None, 1.0),
        (501, 9, 1.0),
    ]
    assert judged_pairs == [3]


def test_passage_shared_across_documents_is_scored_once_per_item(
    spark, set_conf, judged_pairs
):
    set_conf(SLICE_ROWS_SETTING, 50)
    rng = random.Random(0)
    passage = random_words(rng, 13)
    items = [(n, " ".join(passage + random_words(rng, 20))) for n in range(100)]
    docs = documents(
        spark,
        [(n, " ".join([*random_words(rng, n), *passage, "zzz"])) for n in range(200)],
    )
    flagged_df = flag_leaks(docs, benchmark(spark, items))
    assert collect_rows(flagged_df, "doc_id", "n_items", "item_id") == [
        (n, 100, 0) for n in range(200)
    ]
    assert judged_pairs == [100]


def test_sample_leaks_match_substring_search(spark, sample_data):
    def normalise_text(row):
        return " ".join(split_lowercase_words(row["text"]))

    items = list(map(normalise_text, read_input(sample_data, "benchmark")))
    texts = {
        doc["doc_id"]: normalise_text(doc)
        for doc in read_input(sample_data, "documents")
    }
    expected = [
        (doc_id,)
        for doc_id, text in texts.items()
        if any(item in text for item in items)
    ]
    assert (
        expected
        and collect_rows(
            queries.benchmark_leaks(spark, sample_data).where("contaminated"), "doc_id"
        )
        == expected
    )
