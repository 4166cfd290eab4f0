import random
from itertools import combinations

import numpy as np
import pytest

from faregate.llm import queries, ragged
from faregate.llm.hashing import mix64, derive_salt
from faregate.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from faregate.llm.superminhash import compute_signatures
from faregate.llm.union_find import find_connected_components
from faregate.operators.skew import SLICE_ROWS, SLICE_ROWS_SETTING
from tests.compare import assert_same_table, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    split_lowercase_words,
    query_documents,
    random_words,
)
from tests.made_up import frame


def smallest_reachable(nodes, edges) -> dict:
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in component_by_node.items()}


def brute_force(rows, width):
    def build_shingles(words):
        return {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
        } - {()}

    shingle_sets = [
        (doc_id, build_shingles(split_lowercase_words(text))) for doc_id, text in rows
    ]
    candidates = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if doc_id is not None and shingles
    ]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(candidates, 2)
        if 100 * len(x & y) >= 80 * len(x | y)
    ]
    root_by_id = smallest_reachable([doc_id for doc_id, _ in rows], edges)
    return sort_rows(
        (doc_id, len(shingles), root_by_id[doc_id], root_by_id[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    )


def test_early_termination_matches_full_permutation_signatures():
    signature_size, set_sizes = 16, [1, 0, 2, 7, 300]
    elements = mix64(np.arange(1, 311, dtype=np.uint64))
    bounds = ragged.sizes_to_bounds(set_sizes)
    expected = np.full((len(set_sizes), signature_size), np.iinfo(np.int64).max)
    for element, set_index in zip(elements, ragged.parent_indices(bounds)):
        order = list(range(signature_size))
        for rank in range(signature_size):
            high_bits, fraction = divmod(
                int(mix64(np.array([element ^ derive_salt(rank)]))[0]), 2**32
            )
            swap_index = rank + high_bits * (signature_size - rank) // 2**32
            order[rank], order[swap_index] = order[swap_index], order[rank]
            expected[set_index, order[rank]] = min(
                expected[set_index, order[rank]], rank * 2**32 + fraction
            )
    assert np.array_equal(
        compute_signatures(elements, bounds, signature_size), expected
    )


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = mix64(np.arange(1, 60_001, dtype=np.uint64)).reshape(1_000, 60)
    left, right = (
        compute_signatures(subsets.ravel(), np.arange(1_001) * 45, 160)
        for subsets in (unions[:, :45], unions[:, 15:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.7 * 0.5 * 0.5 / 160


@pytest.mark.parametrize("block_links", [60, 10_000])
def test_union_find_merges_chain_and_star_graphs_across_blocks(spark, block_links):
    chain = random.Random(0).sample(range(1_000), 150)
    edges = [
        *zip(chain, chain[1:]),
        *((5_000, leaf) for leaf in range(2_000, 2_100)),
        (-1, -1),
        (-3, -2),
        (-2, -3),
    ]
    components_df = find_connected_components(
        frame(spark, "a long, b long", edges), block_links=block_links
    )
    assert dict(components_df.collect()) == smallest_reachable(
        {node for edge in edges for node in edge}, edges
    )


@pytest.mark.parametrize(
    "width, block_shingles, slice_rows",
    [(4, 250_000, SLICE_ROWS), (5, 3_000, SLICE_ROWS), (5, 3_000, 2)],
)
def test_near_duplicate_groups_match_brute_force(
    spark, set_conf, width, block_shingles, slice_rows
):
    set_conf(SLICE_ROWS_SETTING, slice_rows)
    rng = random.Random(width)
    variants = [random_words(rng, 90)]
    passage = random_words(rng, 60)
    for _ in range(120):
        words = list(rng.choice(variants))[rng.choice([0, 0, 0, 8]) :]
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = rng.choice(
                ["the", *random_words(rng, 1)]
            )
        variants.append(words)
    shared_prefix_docs = [
        passage + random_words(rng, rng.randint(3, 20)) for _ in range(40)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "one two",
        "É",
        "é",
        *map(" ".join, variants + shared_prefix_docs),
    ]
    rows = list(zip(rng.sample(range(-200, 200), len(texts)), texts))
    rows += [rows[-1], (None, rows[-2][1]), (rows[30][0], rows[-3][1])]
    groups_df = group_near_duplicates(
        documents(spark, rows), SimilarityConfig(width), block_shingles=block_shingles
    )
    assert collect_rows(groups_df) == brute_force(rows, width)


def test_finds_pairs_at_threshold_that_do_not_match_first_document_in_bucket(spark):
    words = random_words(random.Random(1), 130)
    rows = [(1, words[:130]), (2, words[:100]), (3, words[:80]), (4, words[:63])]
    # Use a short signature so that all documents hash to the same few buckets.
    groups_df = group_near_duplicates(
        documents(spark, [(doc_id, " ".join(doc_words)) for doc_id, doc_words in rows]),
        SimilarityConfig(1, 80, 8, 1),
    )
    assert collect_rows(groups_df, "doc_id", "component_id") == [
        (1, 1),
        (2, 2),
        (3, 2),
        (4, 4),
    ]


def test_drop_near_duplicates_preserves_columns_and_deduplicates_identical_rows(spark):
    docs = documents(
        spark, [(2, "a b"), (1, "A b"), (1, "A b"), (3, None), (4, None), (None, "a b")]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_rows(deduplicated_df, "doc_id") == [(None,), (1,), (3,), (4,)]


def test_empty_input_produces_no_groups(spark):
    assert collect_rows(group_near_duplicates(documents(spark, []))) == []


def test_sample_groups_match_reference_sql(spark, sample_data):
    expected = query_documents(sample_data, queries.NEAR_DUPLICATE_GROUPS_SQL)
    assert_same_table(queries.near_duplicate_groups(spark, sample_data), expected)
