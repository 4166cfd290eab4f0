import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, chain

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from faregate.llm import queries
from faregate.llm.bin_completion import best_fit_decreasing, complete_bins
from faregate.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from faregate.llm.pretokens import Tokenizer, resolve_tokenizer_path
from faregate.llm.token_counts import build_encoder
from tests.compare import collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, sort_rows
from tests.made_up import frame, read_input


def min_bin_count(sizes, capacity):
    """Return the optimal bin count by minimising (bin count, last bin load) for each subset."""
    best = {0: (0, capacity)}
    for subset in range(1, 2 ** len(sizes)):
        predecessors = (
            (best[subset - 2**i], size)
            for i, size in enumerate(sizes)
            if subset >> i & 1
        )
        best[subset] = min(
            (bins, load + size) if load + size <= capacity else (bins + 1, size)
            for (bins, load), size in predecessors
        )
    return best[2 ** len(sizes) - 1][0]


def expected_pieces(rows, capacity):
    tokenizer = Tokenizer(resolve_tokenizer_path(queries.TOKENIZER_FILE))
    for (doc_id, _), token_ids in zip(
        rows, tokenizer.encode([text or "" for _, text in rows])
    ):
        token_ids = np.array([*token_ids, 2], "<u4")
        boundaries = sorted({0, *range(len(token_ids), 0, -capacity)})
        for piece_index, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            yield doc_id, piece_index, start, end - start, token_ids[
                start:end
            ].tobytes()


def count_valid_sequences(packed_df, capacity):
    sequences = defaultdict(list)
    for sequence_id, offset, length in collect_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        sequences[sequence_id].append((offset, length))
    for pieces in sequences.values():
        *offsets, total = accumulate((length for _, length in pieces), initial=0)
        assert offsets == [offset for offset, _ in pieces] and total <= capacity
    return len(sequences)


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.integers(4, 16), min_size=7, max_size=11)
    | st.lists(st.integers(1, 30), max_size=9),
    st.integers(30, 33),
)
def test_bin_completion_is_optimal_when_step_limit_is_not_reached(sizes, capacity):
    bins = complete_bins(sizes, capacity, max_steps=10**6)
    assert sorted(chain.from_iterable(bins)) == sorted(sizes) and all(
        sum(bin_items) <= capacity for bin_items in bins
    )
    assert len(bins) == min_bin_count(sizes, capacity)


def test_bin_completion_beats_best_fit_and_falls_back_at_step_limit():
    sizes = [51, 27, 26, 23, 23] * 60
    assert len(best_fit_decreasing(sizes, 100)) == 110
    assert len(complete_bins(sizes, 100, max_steps=1_000)) == 90
    assert complete_bins(sizes, 100, max_steps=3) == best_fit_decreasing(sizes, 100)


def test_packs_every_token_of_edge_case_rows_exactly_once(spark):
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, *(" a" * count for count in (14, 15, 16, 31, 32))]
        ),
        (3, "one"),
        (None, "no id"),
    ]
    docs = documents(spark, rows)
    pieces_df = split_into_pieces(
        docs,
        build_encoder(docs, resolve_tokenizer_path(queries.TOKENIZER_FILE)),
        capacity=16,
        end_id=2,
    )
    packed_df = pack_pieces(pieces_df, capacity=16)
    expected = sort_rows(expected_pieces(rows, 16))
    assert collect_rows(packed_df, *pieces_df.columns) == expected

    unpacked = Counter()
    sequences = assemble_sequences(packed_df).collect()
    for sequence in sequences:
        for doc_id, length, end in zip(
            sequence.doc_ids, sequence.lengths, accumulate(sequence.lengths)
        ):
            unpacked[doc_id, sequence.token_ids[4 * (end - length) : 4 * end]] += 1
    assert unpacked == Counter((piece[0], piece[4]) for piece in expected)
    assert len(sequences) == count_valid_sequences(packed_df, 16)


def test_sharding_adds_at_most_one_sequence_per_shard_with_skewed_lengths(spark):
    rng = random.Random(0)
    lengths = [37] * 2_000 + [rng.randint(1, 100) for _ in range(4_000)]
    pieces_df = frame(
        spark,
        "length long, row string, offset string",
        [(length, "clash", "clash") for length in lengths],
    )
    packed_df = pack_pieces(pieces_df, capacity=128, shard_pieces=1_000)
    assert (
        count_valid_sequences(packed_df, 128)
        <= len(best_fit_decreasing(lengths, 128)) + 6
    )


@pytest.mark.parametrize("length", [0, 17, None])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 16"):
        pack_pieces(frame(spark, "length long", [(3,), (length,)]), capacity=16)


def test_empty_input_produces_no_sequences(spark):
    assert collect_rows(queries.build_packing_plan(documents(spark, []))) == []


def test_sample_packing_uses_no_more_sequences_than_best_fit(spark, sample_data):
    rows = [
        (doc["doc_id"], doc["text"]) for doc in read_input(sample_data, "documents")
    ]
    pieces = list(expected_pieces(rows, 1_024))
    packed_df = queries.packed_sequences(spark, sample_data)
    expected = sorted((*piece[:4], zlib.crc32(piece[4])) for piece in pieces)
    assert collect_rows(packed_df.drop("sequence_id", "offset")) == expected
    assert count_valid_sequences(packed_df, 1_024) <= len(
        best_fit_decreasing([piece[3] for piece in pieces], 1_024)
    )
