"""Deduplicate long passages that already occur in an earlier document.

Recompression assigns an anchor symbol to every word window, and equal windows get equal anchors. A
*span* is a run of consecutive windows in a document that share an anchor. There is about one span per
twenty words, and only spans are shuffled for the whole corpus. A span with a unique anchor contains
no duplicates. Spans with the same anchor and the same windows are duplicates in full. Windows are
compared individually only when an anchor's spans differ.

Windows are considered equal if their anchors and 64-bit fingerprints match, a total of 122 hash bits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, struct

from faregate.llm import ragged
from faregate.llm.hashing import window_hashes
from faregate.llm.recompression import find_window_anchors
from faregate.llm.tasks import Columns, map_chunks, materialise, text_hash, select_texts
from faregate.llm.words import Words, split_on_whitespace
from faregate.operators.skew import salted_join

_DOCUMENT_KEY = ["doc_id", "text_hash"]
# A span is ``size`` consecutive windows of a document, starting at word offset ``first``.
_SPAN_SCHEMA = (
    "anchor long, fingerprint long, doc_id long, text_hash long, first int, size int"
)


def remove_repeated_passages(
    docs: DataFrame, *, window: int = 50, phases: int = 5
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller ``doc_id``.

    Words are split on whitespace and compared exactly, and windows are matched against the original input.
    Returns ``doc_id``, ``n_words``, ``n_removed``, ``removed`` (half-open ``start``/``end`` word offsets)
    and ``text``, the remaining words joined by single spaces. A null text has no words. Rows with the same
    id are not deduplicated against each other, and rows with a null id are excluded from matching.

    The number of recompression ``phases`` only affects performance: more give rarer anchors but shorter spans.
    """
    texts = select_texts(docs, text_hash())
    spans = materialise(
        _extract_spans(texts.where(col("doc_id").isNotNull()), window, phases),
        "stretches",
    )
    shared_anchors = (
        spans.groupBy("anchor")
        .agg(
            count("*").alias("count"),
            (F.min("fingerprint") != F.max("fingerprint")).alias("varies"),
        )
        .where(col("count") > 1)
    )
    candidates = materialise(
        _join_span_groups(spans, materialise(shared_anchors, "anchors"), ["anchor"]),
        "candidates",
    )
    candidates = materialise(_flag_duplicate_spans(candidates), "marked")
    unresolved = candidates.where(col("varies") & ~col("is_later"))
    windows = materialise(
        _split_spans_into_windows(
            texts.join(_group_spans_by_document(unresolved, "anchor"), _DOCUMENT_KEY),
            window,
        ),
        "windows",
    )

    duplicates = (
        candidates.drop("varies")
        .unionByName(_flag_duplicate_spans(windows))
        .where("is_later")
    )
    return _remove_spans(
        texts.join(_group_spans_by_document(duplicates), _DOCUMENT_KEY, "left"), window
    )


def _extract_spans(texts: DataFrame, window: int, phases: int) -> DataFrame:
    def extract_from_chunk(batch: pa.RecordBatch) -> Columns:
        words = split_on_whitespace(batch["text"])
        tokens = words.hashes()
        # An anchor depends only on its window, so all texts can be recompressed as one sequence.
        sizes = np.maximum(words.counts - window + 1, 0)
        starts = ragged.concat_ranges(words.bounds[:-1], sizes)
        doc_idx = ragged.parent_indices(ragged.sizes_to_bounds(sizes))
        anchors = find_window_anchors(tokens, window, phases)[starts]
        runs = ragged.run_bounds(anchors, doc_idx)
        fingerprints = ragged.segment_sums(
            window_hashes(tokens, window)[starts], runs, np.uint64
        )
        run_starts = runs[:-1]
        return _build_span_rows(
            batch,
            words,
            doc_idx[run_starts],
            starts[run_starts],
            np.diff(runs),
            anchors[run_starts],
            fingerprints,
        )

    return map_chunks(texts, extract_from_chunk, _SPAN_SCHEMA)


def _split_spans_into_windows(texts: DataFrame, window: int) -> DataFrame:
    """Explode the spans in each row's ``stretches`` column into single-window spans."""

    def split_chunk(batch: pa.RecordBatch) -> Columns:
        words = split_on_whitespace(batch["text"])
        spans, doc_idx, span_starts, sizes = _flatten_spans(batch, words)
        starts = ragged.concat_ranges(span_starts, sizes)
        anchors = np.repeat(spans.field("anchor").to_numpy(), sizes)
        fingerprints = window_hashes(words.hashes(), window)[starts]
        return _build_span_rows(
            batch,
            words,
            np.repeat(doc_idx, sizes),
            starts,
            np.ones_like(starts),
            anchors,
            fingerprints,
        )

    return map_chunks(texts, split_chunk, _SPAN_SCHEMA)


def _flag_duplicate_spans(spans: DataFrame) -> DataFrame:
    """Add ``is_later``, which is true if a document with a smaller ``doc_id`` has an identical span."""
    join_keys = ["anchor", "fingerprint"]
    groups = spans.groupBy(*join_keys).agg(
        F.min("doc_id").alias("earliest"), count("*").alias("count")
    )
    duplicates = materialise(groups.where(col("count") > 1), "holders")
    is_later = (col("doc_id") > col("earliest")).eqNullSafe(True)
    return _join_span_groups(spans, duplicates, join_keys, "left").select(
        *spans.columns, is_later.alias("is_later")
    )


def _join_span_groups(
    spans: DataFrame, groups: DataFrame, key: list[str], how: str = "inner"
) -> DataFrame:
    """Join spans to their groups, using each group's ``count`` to decide which skewed keys to salt."""
    return salted_join(
        spans, groups.drop("count"), key, ["doc_id", "first"], how, key_sizes=groups
    )


def _group_spans_by_document(spans: DataFrame, *extra_cols: str) -> DataFrame:
    """Collect each document's spans into a ``stretches`` array, whose size is bounded by the document length."""
    return spans.groupBy(*_DOCUMENT_KEY).agg(
        collect_set(struct("first", "size", *extra_cols)).alias("stretches")
    )


def _remove_spans(texts: DataFrame, window: int) -> DataFrame:
    def remove_from_chunk(batch: pa.RecordBatch) -> Columns:
        words = split_on_whitespace(batch["text"])
        _, _, span_starts, sizes = _flatten_spans(batch, words)
        num_offsets = len(words.starts) + 1
        coverage_deltas = np.bincount(span_starts, minlength=num_offsets) - np.bincount(
            span_starts + sizes + window - 1, minlength=num_offsets
        )
        is_removed = np.cumsum(coverage_deltas[:-1]) > 0

        kept_idx = np.flatnonzero(~is_removed)
        kept_words = ragged.to_lists(
            words.strings(kept_idx).cast(pa.string()),
            np.searchsorted(kept_idx, words.bounds),
        )
        doc_idx = ragged.parent_indices(words.bounds)
        runs = ragged.run_bounds(is_removed, doc_idx)
        starts, ends = (
            bounds[is_removed[runs[:-1]]] for bounds in (runs[:-1], runs[1:])
        )
        doc_offsets = words.bounds[doc_idx[starts]]
        removed_ranges = pa.StructArray.from_arrays(
            [starts - doc_offsets, ends - doc_offsets], ["start", "end"]
        )
        return {
            "doc_id": batch["doc_id"],
            "n_words": words.counts,
            "n_removed": ragged.segment_sums(is_removed, words.bounds),
            "removed": ragged.to_lists(
                removed_ranges, np.searchsorted(starts, words.bounds)
            ),
            "text": pc.binary_join(kept_words, " "),
        }

    schema = "doc_id long, n_words long, n_removed long, removed array<struct<start: long, end: long>>, text string"
    return map_chunks(texts, remove_from_chunk, schema)


def _flatten_spans(
    batch: pa.RecordBatch, words: Words
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return a chunk's flattened spans with their row indices, chunk-relative word offsets and sizes."""
    spans, bounds = ragged.from_lists(batch["stretches"])
    doc_idx = ragged.parent_indices(bounds)
    return (
        spans,
        doc_idx,
        words.bounds[doc_idx] + spans.field("first").to_numpy(),
        spans.field("size").to_numpy(),
    )


def _build_span_rows(
    batch: pa.RecordBatch,
    words: Words,
    doc_idx: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    anchors: np.ndarray,
    fingerprints: np.ndarray,
) -> Columns:
    key_columns = {name: batch[name].take(doc_idx) for name in _DOCUMENT_KEY}
    starts_in_doc = starts - words.bounds[doc_idx]
    return key_columns | {
        "anchor": anchors,
        "fingerprint": fingerprints,
        "first": starts_in_doc,
        "size": sizes,
    }
