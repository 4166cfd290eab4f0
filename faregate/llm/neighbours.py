"""Approximate nearest neighbour search using multi-probe p-stable LSH with exact reranking.

Each vector is assigned to one bucket per hash table. A query probes its own bucket and the most
likely nearby ones, then candidates from all tables are merged and ranked by exact distance. The
number of probes is tuned to reach the target recall on a sample of queries, whose ground truth is
computed by brute force against all rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, exists, forall, lit, xxhash64

from faregate.llm import ragged
from faregate.llm.pstable import LshTables
from faregate.llm.tasks import Columns, map_partitions, broadcast_with_code, materialise
from faregate.llm.tiles import compare_in_tiles

_PAIR_SCHEMA = "query_id long, vec_id long, score double"
_Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]

# Bucket width as a multiple of the typical distance to the k-th nearest neighbour.
_BUCKET_WIDTH_FACTOR = 3.0
# Maximum number of elements in a distance or difference matrix.
_MATRIX_CELLS = 1 << 20
_PAIRS_BEFORE_MERGE = 200_000


@dataclass(frozen=True)
class IndexSettings:
    """Settings for fitting the LSH tables on at most ``sample_rows`` vectors and ``sample_queries`` queries.

    Each table uses enough hash functions, up to ``max_hashes``, to leave about ``bucket_rows`` rows in
    a vector's bucket. The probe count is chosen to reach ``target_recall`` on the sample; if it would
    exceed ``max_probes``, fewer hash functions are used. Each task compares up to ``block_rows``
    queries against as many vectors at a time.
    """

    tables: int = 8
    target_recall: float = 0.97
    bucket_rows: int = 128
    max_hashes: int = 32
    max_probes: int = 128
    sample_rows: int = 2_000
    sample_queries: int = 128
    block_rows: int = 2_048


def find_nearest_neighbours(
    embeddings: DataFrame,
    is_query: Column,
    k: int = 10,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Find each query's approximate ``k`` nearest neighbours, excluding the query itself.

    Reads ``vec_id`` and ``embedding``, and returns ``query_id``, ``rank`` (1-based), ``vec_id`` and
    ``score``. The score is the double-precision Euclidean distance, with ties broken by smaller id.
    Queries with fewer than ``k`` candidates fall back to brute-force search.

    Rows are ignored if their id is null or their vector is null, all zeros, not of the most common
    dimension, or has a null or non-finite element. Duplicate ids count once, using the nearest vector.
    """
    vectors = _filter_valid_vectors(embeddings, is_query)
    queries = vectors.where("is_query")
    targets = materialise(_cap_duplicate_vectors(vectors, k), "targets")
    query_sample = _sample_vectors(queries, settings.sample_queries)
    n_targets = targets.count()
    if n_targets < 2 or not query_sample.num_rows:
        return embeddings.sparkSession.createDataFrame(
            [], "query_id long, rank int, vec_id long, score double"
        )

    def search_groups(members: DataFrame) -> DataFrame:
        return compare_in_tiles(
            members.withColumn("weight", lit(1)),
            vectors.drop("is_query"),
            "vec_id",
            lambda tiles: _merge_top_k(
                (pairs for tile in tiles for pairs in _find_nearest_in_tile(tile, k)), k
            ),
            _PAIR_SCHEMA,
            block_weight=settings.block_rows,
        )

    tables, n_probes = _fit_hash_tables(targets, n_targets, query_sample, k, settings)
    approx_neighbours = materialise(
        _rank_neighbours(
            search_groups(_assign_buckets(targets, queries, tables, n_probes)), k
        ),
        "neighbours",
    )
    complete_queries = approx_neighbours.where(col("rank") == k).select("query_id")
    incomplete_queries = queries.select("vec_id").join(
        complete_queries.toDF("vec_id"), "vec_id", "left_anti"
    )
    if incomplete_queries.isEmpty():
        return approx_neighbours
    fallback_members = incomplete_queries.withColumn("is_probe", lit(True)).union(
        targets.select("vec_id", lit(False))
    )
    exact_neighbours = _rank_neighbours(
        search_groups(fallback_members.withColumn("group", lit(0))), k
    )
    return approx_neighbours.join(complete_queries, "query_id", "left_semi").union(
        exact_neighbours
    )


def _filter_valid_vectors(embeddings: DataFrame, is_query: Column) -> DataFrame:
    vector = col("embedding")
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    valid_embeddings = embeddings.where(
        col("vec_id").isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    )
    vectors = valid_embeddings.select(
        col("vec_id").cast("long"), vector, is_query.eqNullSafe(True).alias("is_query")
    )
    vectors = materialise(vectors.distinct(), "vectors")
    dimension_counts = vectors.groupBy(F.size(vector).alias("length")).count()
    dimension, _ = dimension_counts.orderBy(desc("count"), "length").first() or (0, 0)
    return vectors.where(F.size(vector) == dimension)


def _cap_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Keep only the ``k + 1`` smallest ids of each distinct vector for indexing.

    Duplicate vectors share every bucket and tie for every query, so larger ids can never reach the
    top ``k`` and results are unchanged. The extra row allows for one id being the query's own.
    """
    row_number = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    return (
        vectors.select("vec_id", "embedding", row_number.alias("place"))
        .where(col("place") <= k + 1)
        .drop("place")
    )


def _sample_vectors(vectors: DataFrame, max_rows: int) -> pa.Table:
    return vectors.orderBy(xxhash64("vec_id")).limit(max_rows).toArrow()


def _to_embedding_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.asarray(pc.list_flatten(rows["embedding"]), np.float64).reshape(
        rows.num_rows, -1
    )


def _fit_hash_tables(
    vectors: DataFrame,
    n_vectors: int,
    query_sample: pa.Table,
    k: int,
    settings: IndexSettings,
) -> tuple[LshTables, int]:
    """Return the fitted LSH tables and the number of buckets to probe per table."""
    ground_truth = _find_exact_neighbours(vectors, query_sample, k)
    vector_sample = _to_embedding_matrix(_sample_vectors(vectors, settings.sample_rows))
    kth_distances = (
        ground_truth.group_by("query_id")
        .aggregate([("score", "max")])["score_max"]
        .to_numpy()
    )
    kth_distances = kth_distances[(kth_distances > 0) & np.isfinite(kth_distances)]
    width = _BUCKET_WIDTH_FACTOR * (
        np.quantile(kth_distances, 0.9) if len(kth_distances) else 1.0
    )
    centre = np.median(vector_sample, axis=0)

    def build_tables(n_hashes: int) -> LshTables:
        return LshTables(centre, width, settings.tables, n_hashes, settings.max_probes)

    if not ground_truth.num_rows:
        return build_tables(1), 1
    sample_buckets = LshTables(
        centre, width, tables=64, hashes=1, max_probes=1
    ).buckets(vector_sample)
    collision_rate = np.clip(
        np.mean(sample_buckets[1:] == sample_buckets[:-1]), 0.01, 0.99
    )
    target_hashes = math.ceil(
        math.log(settings.bucket_rows / n_vectors) / math.log(collision_rate)
    )
    # A small ground truth gives an unreliable recall estimate, so raise the target, up to full recall.
    required_recall = min(1.0, settings.target_recall + 2 / ground_truth.num_rows)
    for n_hashes in range(min(max(target_hashes, 1), settings.max_hashes), 0, -1):
        tables = build_tables(n_hashes)
        n_probes = np.quantile(
            _count_required_probes(
                tables, query_sample, ground_truth, settings.max_probes
            ),
            required_recall,
            method="higher",
        )
        if n_probes <= settings.max_probes:
            break
    return tables, int(n_probes)


def _find_exact_neighbours(
    vectors: DataFrame, query_sample: pa.Table, k: int
) -> pa.Table:
    """Return up to ``k`` exact neighbours of each sampled query, with their vectors."""
    queries_bc = broadcast_with_code(
        vectors.sparkSession,
        (query_sample["vec_id"].to_numpy(), _to_embedding_matrix(query_sample)),
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        blocks = (
            _nearest(
                *queries_bc.value,
                batch["vec_id"].to_numpy(),
                _to_embedding_matrix(batch),
                k,
            )
            for batch in batches
        )
        return _merge_top_k((pairs for block in blocks for pairs in block), k)

    neighbours = _rank_neighbours(
        map_partitions(vectors, search_partition, _PAIR_SCHEMA), k
    )
    return (
        vectors.join(broadcast(neighbours), "vec_id")
        .dropDuplicates(["query_id", "vec_id"])
        .toArrow()
    )


def _count_required_probes(
    tables: LshTables, query_sample: pa.Table, ground_truth: pa.Table, max_probes: int
) -> np.ndarray:
    """Return the probes per table needed to find each true neighbour, or ``max_probes + 1`` if it is missed."""
    neighbour_buckets = tables.buckets(_to_embedding_matrix(ground_truth))
    query_ids = ground_truth["query_id"].to_numpy()
    probe_counts = []
    for query_id, vector in zip(
        query_sample["vec_id"].to_numpy(), _to_embedding_matrix(query_sample)
    ):
        hits = (
            neighbour_buckets[query_ids == query_id, :, None]
            == tables.probes(vector, max_probes)
        ).any(axis=1)
        probe_counts.append(
            np.where(hits.any(axis=1), hits.argmax(axis=1), max_probes) + 1
        )
    return np.concatenate(probe_counts)


def _assign_buckets(
    targets: DataFrame, queries: DataFrame, tables: LshTables, n_probes: int
) -> DataFrame:
    """Assign each target to its hash buckets and each query to the buckets it probes."""
    tables_bc = broadcast_with_code(targets.sparkSession, tables)

    def build_assignments(
        ids: np.ndarray, buckets: np.ndarray, is_probe: bool
    ) -> Columns:
        vec_ids = np.repeat(ids, buckets[0].size)
        return {
            "group": buckets.ravel(),
            "is_probe": np.full(len(vec_ids), is_probe),
            "vec_id": vec_ids,
        }

    def assign_targets(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield build_assignments(
                batch["vec_id"].to_numpy(),
                tables_bc.value.buckets(_to_embedding_matrix(batch)),
                False,
            )

    def assign_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for query_id, vector in zip(
                batch["vec_id"].to_numpy(), _to_embedding_matrix(batch)
            ):
                yield build_assignments(
                    query_id, tables_bc.value.probes(vector, n_probes)[None], True
                )

    schema = "group long, is_probe boolean, vec_id long"
    return map_partitions(targets, assign_targets, schema).union(
        map_partitions(queries, assign_queries, schema)
    )


def _find_nearest_in_tile(tile: pa.RecordBatch, k: int) -> Iterator[_Pairs]:
    ids = tile["vec_id"].to_numpy()
    matrix = _to_embedding_matrix(tile)
    is_probe = tile["is_probe"].to_numpy(zero_copy_only=False)
    return _nearest(
        ids[is_probe], matrix[is_probe], ids[~is_probe], matrix[~is_probe], k
    )


def _nearest(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> Iterator[_Pairs]:
    """Yield candidate pairs with exact distances, covering each query's top ``k`` and excluding self-matches.

    Candidates are selected by matrix multiplication, with a tolerance for rounding error.
    """
    if not len(ids):
        return
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    # Allow extra candidates, since some may be the query itself or duplicate ids.
    cutoff_idx = min(k + len(ids) - len(ragged.distinct(ids)), len(ids) - 1)
    rows_per_block, pairs_per_chunk = (
        max(1, _MATRIX_CELLS // size) for size in vectors.shape
    )
    for block_start in range(0, len(queries), rows_per_block):
        block = queries[block_start : block_start + rows_per_block]
        block_ids = query_ids[block_start : block_start + rows_per_block]
        approx_scores = squared_norms - 2 * block @ vectors.T
        tolerance = 1e-12 * (squared_norms.max() + np.einsum("ij,ij->i", block, block))
        exceeds_cutoff = (
            approx_scores
            > (
                np.partition(approx_scores, cutoff_idx, axis=1)[:, cutoff_idx]
                + tolerance
            )[:, None]
        )
        candidates = np.argwhere(~exceeds_cutoff & (block_ids[:, None] != ids))
        for start in range(0, len(candidates), pairs_per_chunk):
            query_idx, vector_idx = candidates[start : start + pairs_per_chunk].T
            yield block_ids[query_idx], ids[vector_idx], np.sqrt(
                np.square(block[query_idx] - vectors[vector_idx]).sum(axis=1)
            )


def _merge_top_k(pair_batches: Iterable[_Pairs], k: int) -> Iterator[Columns]:
    """Reduce a task's pairs to each query's ``k`` nearest distinct neighbours, one bounded buffer at a time."""
    buffer, n_buffered = [], 0
    for pairs in pair_batches:
        buffer.append(pairs)
        n_buffered += len(pairs[0])
        if n_buffered >= _PAIRS_BEFORE_MERGE:
            yield _select_top_k(buffer, k)
            buffer, n_buffered = [], 0
    if buffer:
        yield _select_top_k(buffer, k)


def _select_top_k(pair_batches: list[_Pairs], k: int) -> Columns:
    query_ids, ids, scores = map(np.concatenate, zip(*pair_batches))
    order = np.lexsort((scores, ids, query_ids))
    order = order[ragged.run_bounds(query_ids[order], ids[order])[:-1]]
    order = order[np.lexsort((scores[order], query_ids[order]))]
    query_bounds = ragged.run_bounds(query_ids[order])
    top_k = order[
        ragged.concat_ranges(query_bounds[:-1], np.minimum(np.diff(query_bounds), k))
    ]
    return {"query_id": query_ids[top_k], "vec_id": ids[top_k], "score": scores[top_k]}


def _rank_neighbours(pairs: DataFrame, k: int) -> DataFrame:
    unique_pairs = pairs.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return unique_pairs.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )
