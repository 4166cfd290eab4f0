import math

import numpy as np
import pytest
from pyspark.sql.functions import expr

from faregate.llm import queries
from faregate.llm.neighbours import IndexSettings, find_nearest_neighbours
from faregate.llm.pstable import LshTables
from tests.compare import collect_rows
from tests.made_up import frame, read_input

EVERY_TWENTIETH = "vec_id % 20 = 0"


def embeddings(spark, rows):
    schema = "vec_id long, embedding array<double>, score string, is_query int"
    return frame(spark, schema, [(*row, "clash", 0) for row in rows])


def brute_force(rows, query_step, k=10):
    for query_id, query in (row for row in rows if row[0] % query_step == 0):
        nearest = sorted(
            (math.dist(query, vector), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )[:k]
        yield from (
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(nearest, start=1)
        )


def recall(actual, expected):
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_probes_start_at_query_bucket_and_decrease_in_hit_rate():
    rng = np.random.default_rng(0)
    tables = LshTables(np.zeros(16), width=4.0, tables=20, hashes=8, max_probes=60)
    query = rng.normal(size=16)
    probes = tables.probes(query, 60)
    assert np.array_equal(probes[:, 0], tables.buckets(query[None])[0])
    assert len(set(probes.ravel().tolist())) == probes.size
    hits = (
        tables.buckets(query + rng.normal(size=(2_000, 16)) / 4)[:, :, None] == probes
    ).sum(axis=(0, 1))
    assert hits[0] > hits[1:5].mean() > hits[5:20].mean() > hits[20:].mean() > 0


def test_skewed_clusters_meet_recall_target_with_exact_distances(spark):
    rng = np.random.default_rng(0)
    vectors = (
        100
        + rng.normal(size=(30, 12))[rng.integers(30, size=3_000)]
        + rng.normal(size=(3_000, 12)) / 5
    )
    vectors[rng.random(3_000) < 1 / 3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    settings = IndexSettings(bucket_rows=16, block_rows=200)
    actual = collect_rows(
        find_nearest_neighbours(
            embeddings(spark, rows), expr(EVERY_TWENTIETH), settings=settings
        )
    )
    expected = list(brute_force(rows, 20))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert recall(actual, expected) >= 0.95
    assert [row[3] for row in actual] == pytest.approx(
        [math.dist(vectors[row[0]], vectors[row[2]]) for row in actual]
    )


def test_duplicate_vectors_return_smallest_ids_excluding_query_id(spark):
    rows = [(vec_id, [1.0, float(vec_id >= 2_000)]) for vec_id in range(2_011)]
    assert collect_rows(
        find_nearest_neighbours(embeddings(spark, rows), expr(EVERY_TWENTIETH))
    ) == list(brute_force(rows, 20))


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (3, [1.0, 1.0]),
        (2, [1.0, -1.0]),
        (1, [1.0, 0.0]),
        (20, [1e30, 1e30]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    rows = [
        *valid_rows,
        valid_rows[1],
        (None, [1.0, 0.0]),
        *zip(range(40, 999, 20), invalid_vectors),
    ]
    neighbours_df = find_nearest_neighbours(
        embeddings(spark, rows), expr(EVERY_TWENTIETH)
    )
    assert collect_rows(neighbours_df) == [
        pytest.approx(row) for row in brute_force(valid_rows, 20)
    ]


def test_outlier_with_empty_buckets_falls_back_to_full_scan(spark):
    vectors = np.random.default_rng(0).normal(size=(600, 4))
    vectors[20] = 1_000
    rows = list(enumerate(vectors.tolist()))
    neighbours_df = find_nearest_neighbours(
        embeddings(spark, rows),
        expr(EVERY_TWENTIETH),
        settings=IndexSettings(bucket_rows=8),
    )
    expected = [pytest.approx(row) for row in brute_force(rows, 20) if row[0] == 20]
    assert collect_rows(neighbours_df.where("query_id = 20")) == expected


@pytest.mark.parametrize(
    "rows", [[], [(0, [1.0])], [(0, [1.0]), (0, [1.0])], [(1, [1.0]), (2, [2.0])]]
)
def test_returns_empty_result_without_queries_or_candidates(spark, rows):
    neighbours_df = find_nearest_neighbours(
        embeddings(spark, rows), expr(EVERY_TWENTIETH)
    )
    assert (neighbours_df.columns, neighbours_df.collect()) == (
        ["query_id", "rank", "vec_id", "score"],
        [],
    )


def test_recall_on_sample_embeddings(spark, sample_data):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_input(sample_data, "embeddings")
    ]
    assert (
        recall(
            collect_rows(queries.embedding_neighbours(spark, sample_data)),
            list(brute_force(rows, 100)),
        )
        >= 0.9
    )
