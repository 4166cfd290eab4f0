import random

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from faregate.llm import queries, ragged
from faregate.llm.pretokens import Tokenizer, resolve_tokenizer_path
from faregate.llm.token_counts import (
    TwoTierEncoder,
    build_encoder,
    count_document_tokens,
)
from tests.compare import collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, sort_rows, random_words
from tests.made_up import read_input

FRAGMENTS = [
    *"aZ7'!<>.  \n\n\t\r\x0b\x1c\x00\x7fé漢٣²—\u0085  　́",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]


def reference_token_ids(name: str, texts: list[str]) -> list[list[int]]:
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(
            model_file=resolve_tokenizer_path(name)
        ).encode(texts)
    reference_tokenizer = tokenizers.Tokenizer.from_file(resolve_tokenizer_path(name))
    return [
        encoding.ids
        for encoding in reference_tokenizer.encode_batch(
            texts, add_special_tokens=False
        )
    ]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer(resolve_tokenizer_path(queries.TOKENIZER_FILE))


@pytest.fixture(scope="module")
def small_encoder(tokenizer):
    frequent_pretokens = [" the", "a", "\n", "."]
    return TwoTierEncoder(
        tokenizer,
        pa.array(frequent_pretokens),
        pa.array(tokenizer.encode(frequent_pretokens)),
        cache_size=50,
    )


@settings(max_examples=1_500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join)
        | st.text(max_size=9),
        min_size=1,
    )
)
def test_encoder_matches_tokenizer_on_arbitrary_text(tokenizer, small_encoder, texts):
    expected = tokenizer.encode(texts)
    assert (
        ragged.to_lists(*small_encoder.encode(pa.array(texts))).to_pylist() == expected
    )
    assert small_encoder.count(pa.array(texts)).tolist() == list(map(len, expected))


def test_tokenizer_is_called_only_when_both_cache_tiers_miss(tokenizer, monkeypatch):
    encoder = TwoTierEncoder(
        tokenizer, pa.array([" the"]), pa.array(tokenizer.encode([" the"]))
    )
    cache_misses = []
    original_encode = tokenizer.encode
    monkeypatch.setattr(
        tokenizer,
        "encode",
        lambda texts: cache_misses.extend(texts) or original_encode(texts),
    )
    for text in (" the quokka, the quokka", " the wombat, the quokka"):
        encoder.count(pa.array([text]))
    assert cache_misses == [" quokka", ",", " wombat"]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_edge_case_token_counts_match_reference_tokenizer(spark, name):
    long_text = " ".join(random_words(random.Random(0), 120_000, "abc"))
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, long_text, "a  <|endoftext|> b"]),
        (3, "one"),
        (None, "no id"),
    ]
    texts = [text or "" for _, text in rows]
    expected = [
        (row[0], len(text.encode()), len(ids))
        for row, text, ids in zip(rows, texts, reference_token_ids(name, texts))
    ]
    docs_df = documents(spark, rows)
    counts_df = count_document_tokens(
        docs_df, build_encoder(docs_df, resolve_tokenizer_path(name), table_size=100)
    )
    assert collect_rows(counts_df) == sort_rows(expected)


def test_encoder_built_from_empty_corpus_counts_tokens(spark):
    encoder = build_encoder(
        documents(spark, []), resolve_tokenizer_path(queries.TOKENIZER_FILE)
    )
    assert collect_rows(count_document_tokens(documents(spark, []), encoder)) == []
    assert collect_rows(
        count_document_tokens(documents(spark, [(1, "Hello world")]), encoder)
    ) == [(1, 11, 2)]


def test_counts_sample_document_tokens_without_shuffle(spark, sample_data, capsys):
    docs = read_input(sample_data, "documents")
    expected_counts = map(
        len, reference_token_ids(queries.TOKENIZER_FILE, [doc["text"] for doc in docs])
    )
    counts_df = queries.token_counts(spark, sample_data)
    expected = [
        (doc["doc_id"], n_tokens, n_tokens > 512)
        for doc, n_tokens in zip(docs, expected_counts)
    ]
    assert collect_rows(counts_df, "doc_id", "n_tokens", "over_limit") == sorted(
        expected
    )
    counts_df.explain()
    assert "Exchange" not in capsys.readouterr().out
