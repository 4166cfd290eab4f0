"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles.

Identical shingle sets are linked directly and deduplicated first. Sets whose SuperMinHash signatures
match in a band share an LSH bucket, and each is verified against the bucket's first document. This
connects most buckets in linear time. If a bucket's other documents still span several connected
components, edges may be missing, so those components are also verified against each other. Bucket
sizes are not capped, and every edge is verified on the full shingle sets.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    first,
    lit,
    min_by,
    struct,
)

from faregate.llm import ragged
from faregate.llm.hashing import mix64
from faregate.llm.superminhash import (
    band_hashes,
    build_shingle_sets,
    compute_signatures,
)
from faregate.llm.tasks import Columns, map_chunks, materialise, select_texts
from faregate.llm.tiles import compare_in_tiles
from faregate.llm.union_find import find_connected_components, find_roots
from faregate.operators.skew import salted_join

# Fixed overhead added to each document's shingle count to bound the number of documents per tile.
_DOCUMENT_WEIGHT = 256
_SHINGLES_PER_PRODUCT = 2_048


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size (``shingle_words``), minimum Jaccard similarity (``percent``) and LSH banding.

    A pair with similarity s shares no bucket with probability (1 - s ** band_rows) ** bands. With the
    defaults, this false negative rate is 3 in a million at the threshold and 7 in a billion at 0.85.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_rows: int = 5


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    block_shingles: int = 250_000,
) -> DataFrame:
    """Assign each document to a connected component of near duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest id) and ``kept``
    (whether the document has that id).

    Texts that are null or have no words match nothing. Rows with the same id share a component. Rows
    with a null id are kept and have no component. Each task compares two blocks of about
    ``block_shingles`` shingles at a time.
    """
    texts = select_texts(docs)
    sketches = materialise(_compute_sketches(texts, similarity), "sketches")
    unique_sketches, duplicate_edges = _deduplicate_sketches(sketches)

    members = materialise(_find_candidate_buckets(unique_sketches), "bucket-members")
    candidate_texts = materialise(
        texts.join(members, "doc_id", "left_semi").distinct(), "candidate-texts"
    )
    verifier = _SimilarityVerifier(candidate_texts, similarity, block_shingles)
    star_groups = members.select(
        col("first").alias("group"), "is_first", "doc_id", "n_shingles"
    ).distinct()
    edges = verifier.links(star_groups.withColumnRenamed("is_first", "is_probe"))
    roots = find_connected_components(edges.union(duplicate_edges))

    unresolved = materialise(
        _find_multi_component_buckets(
            _with_component_id(members.where(~col("is_first")), roots)
        ),
        "undecided",
    )
    unresolved = materialise(
        unresolved.join(verifier.loners(unresolved), "doc_id", "left_anti").drop(
            "largest"
        ),
        "undecided",
    )
    roots = find_connected_components(
        verifier.links(_group_by_largest_component(unresolved)).union(
            roots.toDF("a", "b")
        )
    )

    components = _with_component_id(sketches.select("doc_id", "n_shingles"), roots)
    return components.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the rows with each component's smallest id, deduplicated on id and text. All columns are preserved."""
    duplicate_ids = materialise(
        group_near_duplicates(docs, similarity).where(~col("kept")).select("doc_id"),
        "dropped",
    )
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    ).dropDuplicates(["doc_id", "text"])


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each document's shingle count, set fingerprint (two 64-bit sums) and LSH ``buckets``."""

    def sketch_batch(batch: pa.RecordBatch) -> Columns:
        shingles, bounds = build_shingle_sets(batch["text"], similarity.shingle_words)
        buckets = band_hashes(
            compute_signatures(
                shingles, bounds, similarity.bands * similarity.band_rows
            ),
            similarity.bands,
        )
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": np.diff(bounds),
            "set_sum": ragged.segment_sums(shingles, bounds, np.uint64),
            "set_check": ragged.segment_sums(mix64(shingles), bounds, np.uint64),
            "buckets": ragged.to_lists(
                buckets.view(np.int64).ravel(),
                np.arange(len(bounds)) * similarity.bands,
            ),
        }

    return map_chunks(
        texts,
        sketch_batch,
        "doc_id long, n_shingles long, set_sum long, set_check long, buckets array<long>",
    )


def _deduplicate_sketches(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the lowest-id sketch for each distinct shingle set, and edges (``a``, ``b``) from its duplicates to it."""
    fingerprint_cols = ["n_shingles", "set_sum", "set_check"]
    valid_sketches = sketches.where(col("doc_id").isNotNull() & (col("n_shingles") > 0))
    representative_aggs = F.min("doc_id").alias("doc_id"), first("buckets").alias(
        "buckets"
    )
    unique_sketches = materialise(
        valid_sketches.groupBy(*fingerprint_cols).agg(
            *representative_aggs, count("*").alias("count")
        ),
        "sets",
    )
    duplicated_sets = unique_sketches.where(col("count") > 1).select(
        *fingerprint_cols, col("doc_id").alias("b")
    )
    duplicate_edges = salted_join(
        valid_sketches.withColumnRenamed("doc_id", "a"),
        duplicated_sets,
        fingerprint_cols,
        ["a"],
        key_sizes=unique_sketches,
    )
    return unique_sketches, duplicate_edges.where("a != b").select("a", "b")


def _find_candidate_buckets(sketches: DataFrame) -> DataFrame:
    """Return the members of each multi-document ``bucket``, with the bucket's smallest id as ``first``."""
    members = sketches.select(
        "doc_id", "n_shingles", explode("buckets").alias("bucket")
    )
    id_range_aggs = F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    bucket_stats = members.groupBy("bucket").agg(
        *id_range_aggs, count("*").alias("count")
    )
    candidate_buckets = materialise(
        bucket_stats.where(col("first") < col("last")).drop("last"), "buckets"
    )
    return _join_buckets(members, candidate_buckets).withColumn(
        "is_first", col("doc_id") == col("first")
    )


def _join_buckets(members: DataFrame, buckets: DataFrame) -> DataFrame:
    """Join members to the given buckets, using each bucket's ``count`` to decide which keys to salt."""
    return salted_join(
        members, buckets.drop("count"), ["bucket"], ["doc_id"], key_sizes=buckets
    )


def _with_component_id(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.select(*df.columns, coalesce("root", "doc_id").alias("component_id"))


def _find_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components, with each bucket's ``largest`` component."""
    largest_component = min_by("component_id", struct(-col("count"), "component_id"))
    multi_component_buckets = (
        members.groupBy("bucket", "component_id")
        .count()
        .groupBy("bucket")
        .agg(
            count("*").alias("parts"),
            F.sum("count").alias("count"),
            largest_component.alias("largest"),
        )
        .where(col("parts") > 1)
    )
    return _join_buckets(
        members, materialise(multi_component_buckets.drop("parts"), "split-buckets")
    )


def _group_by_largest_component(members: DataFrame) -> DataFrame:
    """Merge buckets with the same largest component into one group. Only documents outside it are probes.

    Each text is then shuffled once for a cluster of near duplicates instead of once per bucket, and
    the already connected component is never compared with itself.
    """
    is_outside_largest = col("component_id") != col("largest")
    is_probe = explode(array_distinct(array(lit(False), is_outside_largest))).alias(
        "is_probe"
    )
    return (
        _find_multi_component_buckets(members)
        .select(col("largest").alias("group"), is_probe, "doc_id", "n_shingles")
        .distinct()
    )


@dataclass(frozen=True)
class _SimilarityVerifier:
    """Exact Jaccard similarity checks on the full shingle sets of the candidate ``texts``."""

    texts: DataFrame
    similarity: SimilarityConfig
    block_shingles: int

    def links(self, members: DataFrame) -> DataFrame:
        """Return edges (``a``, ``b``) connecting each probe to the similar targets in its ``group``."""
        similarity = self.similarity
        weighted_members = members.withColumn(
            "weight", col("n_shingles") + _DOCUMENT_WEIGHT
        ).drop("n_shingles")
        return compare_in_tiles(
            weighted_members,
            self.texts,
            "doc_id",
            lambda tiles: (_find_tile_edges(tile, similarity) for tile in tiles),
            "a long, b long",
            block_weight=self.block_shingles,
        )

    def loners(self, members: DataFrame) -> DataFrame:
        """Return members with too many unshared shingles to reach the similarity threshold with any other.

        This prunes, in linear time, buckets whose documents only have a passage in common.
        """
        similarity = self.similarity

        def explode_shingles(batch: pa.RecordBatch) -> Columns:
            shingles, bounds = build_shingle_sets(
                batch["text"], similarity.shingle_words
            )
            return {
                "shingle": shingles,
                "doc_id": batch["doc_id"].take(ragged.parent_indices(bounds)),
            }

        texts = self.texts.join(members, "doc_id", "left_semi")
        unshared_counts = (
            map_chunks(texts, explode_shingles, "shingle long, doc_id long")
            .groupBy("shingle")
            .agg(F.min("doc_id").alias("doc_id"), count("*").alias("holders"))
            .where(col("holders") == 1)
            .groupBy("doc_id")
            .count()
        )
        set_sizes = members.select("doc_id", "n_shingles").distinct()
        is_unmatchable = 100 * col("count") > (100 - similarity.percent) * col(
            "n_shingles"
        )
        # Never prune ids with multiple texts: their combined count does not apply to any single text.
        multi_text_ids = self.texts.groupBy("doc_id").count().where(col("count") > 1)
        return (
            unshared_counts.join(set_sizes, "doc_id")
            .where(is_unmatchable)
            .join(multi_text_ids, "doc_id", "left_anti")
        )


def _find_tile_edges(tile: pa.RecordBatch, similarity: SimilarityConfig) -> Columns:
    """Return a spanning forest of the tile's similar pairs, with at most one edge per document."""
    ids = tile["doc_id"].to_numpy()
    is_probe = tile["is_probe"].to_numpy(zero_copy_only=False)
    shingles, bounds = build_shingle_sets(tile["text"], similarity.shingle_words)
    set_sizes = np.diff(bounds)
    intersection = _intersection_sizes(
        shingles, ragged.parent_indices(bounds), ids, is_probe
    )
    union = set_sizes[is_probe, None] + set_sizes[~is_probe] - intersection
    probes, targets = np.nonzero(
        (100 * intersection >= similarity.percent * union) & (intersection > 0)
    )
    nodes, roots = find_roots(ids[is_probe][probes], ids[~is_probe][targets])
    return {"a": nodes[nodes != roots], "b": roots[nodes != roots]}


def _intersection_sizes(
    shingles: np.ndarray, rows: np.ndarray, ids: np.ndarray, is_probe: np.ndarray
) -> np.ndarray:
    """Return the probe-by-target matrix of intersection sizes, valid only for pairs with different ids.

    Multiplies binary incidence matrices over the shingles that occur on both sides.
    """
    order = np.argsort(shingles)
    rows, run_bounds = rows[order], ragged.run_bounds(shingles[order])

    def varies_within_run(values: np.ndarray) -> np.ndarray:
        return np.minimum.reduceat(
            values[rows], run_bounds[:-1]
        ) != np.maximum.reduceat(values[rows], run_bounds[:-1])

    is_shared = varies_within_run(is_probe) & varies_within_run(ids)
    rows, run_bounds = rows[
        np.repeat(is_shared, np.diff(run_bounds))
    ], ragged.sizes_to_bounds(np.diff(run_bounds)[is_shared])
    intersection = np.zeros((is_probe.sum(), (~is_probe).sum()), np.int64)
    for start in range(0, len(run_bounds) - 1, _SHINGLES_PER_PRODUCT):
        chunk_bounds = run_bounds[start : start + _SHINGLES_PER_PRODUCT + 1]
        incidence = np.zeros((len(ids), len(chunk_bounds) - 1), np.float32)
        incidence[
            rows[chunk_bounds[0] : chunk_bounds[-1]],
            ragged.parent_indices(chunk_bounds),
        ] = 1
        intersection += (incidence[is_probe] @ incidence[~is_probe].T).astype(np.int64)
    return intersection
