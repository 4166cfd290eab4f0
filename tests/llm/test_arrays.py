import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from faregate.llm import ragged
from faregate.llm.hashing import HashIndex, mix64, window_hashes
from faregate.llm.tasks import iter_chunks, map_groups, select_texts
from faregate.llm.tiles import compare_in_tiles
from faregate.llm.words import split_on_punctuation, split_on_whitespace, string_hashes
from tests.compare import collect_rows
from tests.llm.corpus import split_words
from tests.made_up import frame


@given(st.lists(st.text("ab é\t\n\x0b\x1c \x00", max_size=90), min_size=1))
def test_whitespace_split_matches_reference_words_and_hashes(texts):
    words = split_on_whitespace(pa.array(["sliced off", *texts])[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert words.strings().to_pylist() == expected
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert (
        words.hashes().tolist()
        == string_hashes(pa.array(expected, pa.string())).tolist()
    )


def test_splits_on_non_ascii_punctuation_but_not_letters():
    words = split_on_punctuation(pa.array(["«café» it’s 4—5"]))
    assert words.strings().to_pylist() == ["café", "it", "s", "4", "5"]


def test_string_hash_depends_on_every_byte_and_length():
    strings = {
        "a" * prefix_len + char + "a" * suffix_len
        for prefix_len in range(80)
        for suffix_len in (0, 1, 70)
        for char in "b\x00"
    }
    assert len(set(string_hashes(pa.array(strings)).tolist())) == len(strings)


@given(st.lists(st.integers(0, 1), max_size=80), st.integers(1, 12))
def test_window_hashes_match_iff_windows_are_equal(values, width):
    hashes = window_hashes(
        mix64(np.array(values, np.uint64) + np.uint64(1)), width
    ).tolist()
    windows = [
        tuple(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    assert len(hashes) == len(windows)
    assert len(set(hashes)) == len(set(windows)) == len(set(zip(hashes, windows)))


@given(st.lists(st.integers(0, 40) | st.integers(2**64 - 40, 2**64 - 1), unique=True))
def test_hash_index_handles_collisions_at_table_boundaries(keys):
    lookup_keys = [*range(45), *range(2**64 - 45, 2**64)]
    indices = HashIndex(np.array(keys, np.uint64)).find(
        np.array(lookup_keys, np.uint64)
    )
    assert indices.tolist() == [
        keys.index(key) if key in keys else -1 for key in lookup_keys
    ]


def test_empty_segments_sum_to_zero():
    assert ragged.segment_sums(
        np.array([1, 2, 4]), np.array([0, 0, 2, 2, 3, 3])
    ).tolist() == [0, 3, 0, 4, 0]


def test_chunks_preserve_rows_and_exceed_size_limit_by_at_most_one_text():
    texts = ["a" * size for size in (0, 500, 10, 10, 90, 0, 0, 300)]
    chunks = [
        chunk["text"].to_pylist()
        for chunk in iter_chunks([pa.record_batch({"text": texts})], chunk_bytes=100)
    ]
    assert sum(chunks, []) == texts
    assert all(len("".join(chunk[:-1])) <= 100 for chunk in chunks)


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    # The text is deliberately invalid UTF-8.
    malformed_df = spark.range(1).select(
        col("id").alias("doc_id"), lit(b"a\xffb").cast("string").alias("text")
    )
    assert collect_rows(select_texts(malformed_df)) == [(0, "a�b")]


def test_map_groups_preserves_groups_across_arrow_batches(spark, set_conf):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    df = spark.range(100).select((col("id") % 9).alias("key"))
    sizes_df = map_groups(
        df,
        ["key"],
        lambda groups: ({"size": [group.num_rows]} for group in groups),
        "size int",
    )
    assert collect_rows(sizes_df) == [(11,)] * 8 + [(12,)]


def test_skewed_group_is_tiled_with_each_probe_target_pair_compared_once(spark):
    members = [(0, key < 40, key, 1) for key in range(300)] + [
        (1, True, 0, 1),
        (1, False, 1, 1),
        (2, False, 2, 1),
    ]

    def count_pairs_and_rows(tiles):
        for tile in tiles:
            num_probes = tile["is_probe"].true_count
            yield {
                "pairs": [num_probes * (tile.num_rows - num_probes)],
                "rows": [tile.num_rows],
            }

    members = frame(spark, "group long, is_probe boolean, id long, weight int", members)
    tile_stats_df = compare_in_tiles(
        members,
        spark.range(300),
        "id",
        count_pairs_and_rows,
        "pairs long, rows long",
        block_weight=20,
    )
    pair_counts, row_counts = zip(*tile_stats_df.collect())
    assert sum(pair_counts) == 40 * 260 + 1
    assert max(row_counts) < 70
