"""Detect benchmark contamination: verbatim copies of items and variants with different numbers, names or units.

Documents and items are normalised to templates, and their word windows are joined on hash. The matching
windows of each document and item are then aligned into passages. A passage with changed values counts
as a leak only if the substitutions are consistent, as in a reparameterised question.

Phrases shared by many documents and many items do not cause a join explosion. The windows a document shares
with the benchmark form its *excerpt*, and identical excerpts are scored once. A *boilerplate* window
(``is_stock``) is common among the items and insufficient for a leak, so it is joined only to existing candidate pairs.
A *placeholder-only* window (``is_bare``) matches any list of values, so it only extends existing alignments.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    expr,
    get,
    lit,
    min_by,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from faregate.llm import ragged
from faregate.llm.tasks import (
    Columns,
    iter_chunks,
    map_partitions,
    broadcast_with_code,
    materialise,
    text_hash,
    select_texts,
)
from faregate.llm.templates import LITERAL, NAME, TemplateBatch, build_templates
from faregate.operators.skew import salted_join

_DOCUMENT_KEY = ["doc_id", "text_hash"]
_WINDOW_SCHEMA = (
    "doc_id long, text_hash long, n_words int, hash long, place int, values array<long>, kinds array<byte>, "
    "is_bare boolean"
)

# The Bloom filter that prunes most windows before the join has 2**16 to 2**29 bits (at most 64 MB).
_FILTER_BITS = range(16, 30)
_FILTER_BITS_PER_WINDOW = 512
_FILTER_SHIFTS = (46, 52, 58)
# Maximum number of words inserted or deleted between windows of the same passage.
_MAX_DRIFT = 8
# A window is common if its count across items exceeds this. Affects performance only, never the result.
_COMMON_WINDOW_THRESHOLD = 16


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for classifying a passage as a leak of a benchmark item.

    The passage must share windows of ``window`` words with the item. Shorter items must match in full,
    and those below ``min_item_words`` are ignored as too generic. The passage is a leak if
    ``min_equal_words`` consecutive words match exactly, or if it covers ``min_coverage`` of the
    item and ``min_consistency`` of its slots follow a single substitution mapping.

    Slots alone would match unrelated texts, so the second case also requires content overlap:
    one verbatim window, half a window of words other than numbers and units, or one such word
    if the entire template matches.
    """

    window: int = 8
    min_item_words: int = 6
    min_equal_words: int = 13
    min_coverage: float = 0.6
    min_consistency: float = 0.9


class _AlignedWord(NamedTuple):
    kind: int
    in_item: int
    in_document: int


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return one row per distinct document and leaked item of ``benchmark`` (``item_id``, ``text``).

    Each row has ``doc_id``, ``text_hash``, ``item_id`` and the metrics of the best passage: ``coverage`` of
    the item's words, slot ``consistency`` and the number of ``changed_slots``. Null and
    empty texts never match, and items are deduplicated.

    The benchmark can be any size: only a Bloom filter of its windows is broadcast, and only the
    document windows that pass the filter are shuffled.
    """
    doc_excerpts, leaks = _score_excerpts(docs, benchmark, rule)
    return salted_join(doc_excerpts, leaks, ["excerpt"], ["document"]).select(
        "document.*", *leaks.drop("excerpt").columns
    )


def flag_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, the leaked item count ``n_items`` and the best match for every row.

    The best match is the item with the highest coverage, with ties broken by the lowest ID. Its
    ``item_id``, ``coverage`` and ``reparameterised`` columns are null for clean documents.
    """
    match_struct = struct(
        "item_id", "coverage", (col("changed_slots") > 0).alias("reparameterised")
    )
    doc_excerpts, leaks = _score_excerpts(docs, benchmark, rule)
    leak_summary = leaks.groupBy("excerpt").agg(
        F.count("*").alias("n_items"),
        min_by(match_struct, struct(-col("coverage"), match_struct)).alias("best"),
    )
    contaminated_docs = materialise(
        salted_join(doc_excerpts, leak_summary, ["excerpt"], ["document"]),
        "leaking-documents",
    )
    return (
        docs.select(_document().alias("document"))
        .join(contaminated_docs, "document", "left")
        .select(
            "document.doc_id",
            col("n_items").isNotNull().alias("contaminated"),
            coalesce("n_items", lit(0)).alias("n_items"),
            "best.*",
        )
    )


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop rows that leak a benchmark item, preserving all columns."""
    doc_excerpts, leaks = _score_excerpts(docs, benchmark, rule)
    contaminated_docs = salted_join(
        doc_excerpts,
        leaks.select("excerpt").distinct(),
        ["excerpt"],
        ["document"],
        "left_semi",
    )
    contaminated_docs = materialise(
        contaminated_docs.select("document"), "leaking-documents"
    )
    return docs.join(
        contaminated_docs, _document() == contaminated_docs["document"], "left_anti"
    )


def _document() -> Column:
    """Build a null-safe join key from the document ID and text hash."""
    return struct(col("doc_id").cast("long").alias("doc_id"), text_hash())


def _score_excerpts(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule
) -> tuple[DataFrame, DataFrame]:
    """Return the ``document`` to ``excerpt`` mapping and the best passage's metrics per excerpt and leaked item."""
    items = select_texts(
        benchmark.select(col("item_id").alias("doc_id"), "text"), text_hash()
    ).distinct()
    item_windows = materialise(_build_item_windows(items, rule), "item-windows")
    window_counts = materialise(item_windows.groupBy("hash").count(), "window-uses")
    doc_windows = materialise(
        _build_document_windows(
            select_texts(docs, text_hash()), item_windows
        ).distinct(),
        "document-windows",
    )
    excerpts = materialise(
        _with_excerpt_digest(
            salted_join(
                doc_windows, window_counts, ["hash"], _DOCUMENT_KEY, "left_semi"
            )
        ),
        "excerpts",
    )

    hit = struct("place", "item_place", "values", "item_values", "item_kinds")
    # The number of hits collected per pair is bounded by the lengths of the two texts.
    candidate_pairs = (
        _hits(
            materialise(excerpts.drop(*_DOCUMENT_KEY).distinct(), "excerpt-windows"),
            _prepare_item_windows(item_windows, window_counts, rule),
        )
        .groupBy("excerpt", "item", "item_n_words")
        .agg(collect_set(hit).alias("hits"))
    )

    def score_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            pair_hits = zip(batch["hits"], batch["item_n_words"])
            best_leaks = [
                _find_best_leak(hits.as_py(), item_word_count.as_py(), rule)
                for hits, item_word_count in pair_hits
            ]
            yield {
                "excerpt": batch["excerpt"],
                "item_id": batch["item"].field("doc_id"),
                "leak": best_leaks,
            }

    leak_schema = (
        "leak struct<coverage: double, consistency: double, changed_slots: int>"
    )
    scored_pairs = map_partitions(
        candidate_pairs, score_pairs, f"excerpt string, item_id long, {leak_schema}"
    )
    leaks = materialise(
        scored_pairs.where(col("leak").isNotNull()).select(
            "excerpt", "item_id", "leak.*"
        ),
        "leaks",
    )
    doc_excerpts = excerpts.where(col("place") == 0).select(
        struct(*_DOCUMENT_KEY).alias("document"), "excerpt"
    )
    return doc_excerpts.distinct(), leaks


def _with_excerpt_digest(windows: DataFrame) -> DataFrame:
    """Make ``place`` relative to each document's first window and add a 128-bit digest of its distinct windows."""
    by_document = Window.partitionBy(*_DOCUMENT_KEY)
    digest_halves = (
        bit_xor(xxhash64(lit(seed), "hash", "place", "values")).over(by_document)
        for seed in range(2)
    )
    rebased_windows = windows.withColumn(
        "place", col("place") - F.min("place").over(by_document)
    )
    return rebased_windows.withColumn(
        "excerpt", concat_ws("-", *map(F.hex, digest_halves))
    )


def _prepare_item_windows(
    windows: DataFrame, uses: DataFrame, rule: LeakRule
) -> DataFrame:
    """Prepare item windows for the join and flag boilerplate as ``is_stock``.

    An item's common windows are boilerplate if they cannot form a leak even with its placeholder-only windows.
    """
    flagged_windows = salted_join(windows, uses, ["hash"], _DOCUMENT_KEY).select(
        "hash",
        struct(*_DOCUMENT_KEY).alias("item"),
        *(
            col(name).alias(f"item_{name}")
            for name in ("n_words", "place", "values", "kinds")
        ),
        "is_bare",
        (col("count") > _COMMON_WINDOW_THRESHOLD).alias("is_common"),
    )
    covered_positions = (
        flagged_windows.where(col("is_common") | col("is_bare"))
        .withColumn(
            "word",
            explode(
                sequence("item_place", col("item_place") + size("item_values") - 1)
            ),
        )
        .groupBy("item", "item_n_words")
        .agg(sort_array(collect_set("word")).alias("words"))
    )
    span = rule.min_equal_words - 1
    long_runs = F.filter(
        "words", lambda pos, index: get("words", index + span) == pos + span
    )
    may_leak = (size(long_runs) > 0) | (
        size("words") / col("item_n_words") >= rule.min_coverage
    )
    joined_windows = flagged_windows.join(
        covered_positions.select("item", may_leak.alias("may_leak")), "item", "left"
    )
    is_boilerplate = col("is_common") & ~col("may_leak")
    return materialise(
        joined_windows.withColumn("is_stock", is_boilerplate).drop(
            "is_common", "may_leak"
        ),
        "item-side",
    )


def _hits(windows: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Match excerpt and item windows. Placeholder-only windows match only when aligned with a content match."""
    content_hits = _join_matching_windows(windows, item_windows.where(~col("is_bare")))
    placeholder_windows = item_windows.where("is_bare")
    if placeholder_windows.isEmpty():
        return content_hits
    shift = col("place") - col("item_place")
    nearby_shifts = explode(sequence(shift - _MAX_DRIFT, shift + _MAX_DRIFT)).alias(
        "shift"
    )
    shifts = materialise(
        content_hits.select("excerpt", "item", nearby_shifts).distinct(), "shifts"
    )
    candidates = salted_join(
        shifts, placeholder_windows, ["item"], ["excerpt"]
    ).withColumn("place", col("item_place") + col("shift"))
    return content_hits.unionByName(
        candidates.drop("shift").join(windows, ["excerpt", "hash", "place"])
    )


def _join_matching_windows(windows: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Return all matching windows for excerpt-item pairs that share at least one non-boilerplate window."""
    seed_hits = salted_join(
        windows, item_windows.where(~col("is_stock")), ["hash"], ["excerpt"]
    )
    boilerplate_windows = item_windows.where("is_stock")
    if boilerplate_windows.isEmpty():
        return seed_hits
    candidate_pairs = materialise(
        seed_hits.select("excerpt", "item").distinct(), "pairs"
    )
    return seed_hits.unionByName(
        salted_join(candidate_pairs, boilerplate_windows, ["item"], ["excerpt"]).join(
            windows, ["excerpt", "hash"]
        )
    )


def _build_item_windows(items: DataFrame, rule: LeakRule) -> DataFrame:
    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_chunks(batches):
            templates = build_templates(chunk["text"])
            item_widths = np.minimum(np.diff(templates.bounds), rule.window)[
                ragged.parent_indices(templates.bounds)
            ]
            for width in range(min(rule.min_item_words, rule.window), rule.window + 1):
                starts, hashes, is_bare = templates.windows(width)
                width_mask = item_widths[starts] == width
                yield _build_window_rows(
                    chunk,
                    templates,
                    width,
                    starts[width_mask],
                    hashes[width_mask],
                    is_bare[width_mask],
                )

    return map_partitions(items, extract_windows, _WINDOW_SCHEMA)


def _build_document_windows(texts: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Extract document windows at each item window width, keeping those that pass the Bloom filter."""
    count_by_width = dict(item_windows.groupBy(size("values")).count().collect())
    target_log2_size = (
        _FILTER_BITS_PER_WINDOW * sum(count_by_width.values())
    ).bit_length()
    log2_size = min(max(target_log2_size, _FILTER_BITS[0]), _FILTER_BITS[-1])
    broadcast_filter = broadcast_with_code(
        texts.sparkSession, _build_bloom_filter(item_windows, log2_size)
    )

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_chunks(batches):
            templates = build_templates(chunk["text"])
            for width in count_by_width:
                starts, hashes, is_bare = templates.windows(width)
                candidates = _probe_bloom_filter(
                    broadcast_filter.value, hashes.view(np.int64)
                )
                yield _build_window_rows(
                    chunk,
                    templates,
                    width,
                    starts[candidates],
                    hashes[candidates],
                    is_bare[candidates],
                )

    return map_partitions(texts, extract_windows, _WINDOW_SCHEMA).drop(
        "n_words", "kinds", "is_bare"
    )


def _build_bloom_filter(windows: DataFrame, log2_size: int) -> np.ndarray:
    """Build a blocked Bloom filter. A hash's low bits select a 64-bit block, and its high bits select three bits in it."""
    blocks = np.zeros(2 ** (log2_size - 6), np.int64)
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))"
        for shift in _FILTER_SHIFTS
    )
    block_index = col("hash").bitwiseAND(len(blocks) - 1).alias("word")
    block_masks = (
        windows.groupBy(block_index)
        .agg(bit_or(expr(bitmask_sql)).alias("bits"))
        .toArrow()
    )
    blocks[block_masks["word"].to_numpy()] = block_masks["bits"].to_numpy()
    return blocks


def _probe_bloom_filter(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that may be in the Bloom filter."""
    blocks = bloom_filter[hashes & (len(bloom_filter) - 1)]
    indices = np.flatnonzero(blocks)
    for shift in _FILTER_SHIFTS:
        indices = indices[blocks[indices] >> (hashes[indices] >> shift & 63) & 1 == 1]
    return indices


def _build_window_rows(
    chunk: pa.RecordBatch,
    templates: TemplateBatch,
    width: int,
    starts: np.ndarray,
    hashes: np.ndarray,
    is_bare: np.ndarray,
) -> Columns:
    row_indices = np.searchsorted(templates.bounds, starts, side="right") - 1
    word_indices = (starts[:, None] + np.arange(width)).ravel()
    bounds = np.arange(len(starts) + 1) * width
    return {name: chunk[name].take(row_indices) for name in _DOCUMENT_KEY} | {
        "n_words": np.diff(templates.bounds)[row_indices],
        "hash": hashes,
        "place": starts - templates.bounds[row_indices],
        "values": ragged.to_lists(
            templates.values[word_indices].view(np.int64), bounds
        ),
        "kinds": ragged.to_lists(templates.kinds[word_indices], bounds),
        "is_bare": is_bare,
    }


def _find_best_leak(
    hits: list[dict], item_word_count: int, rule: LeakRule
) -> tuple[float, float, int] | None:
    """Return the coverage, consistency and changed slot count of the best leaking passage, or None."""
    leaks = []
    for passage in _align_passages(hits):
        slots = [word for word in passage.values() if word.kind != LITERAL]
        coverage = len(passage) / item_word_count
        consistency = _substitution_consistency(slots)
        is_variant = (
            coverage >= rule.min_coverage and consistency >= rule.min_consistency
        )
        is_copy = _longest_equal_run(passage) >= rule.min_equal_words
        if is_copy or (
            is_variant and _has_content_overlap(passage, item_word_count, rule)
        ):
            leaks.append(
                (
                    coverage,
                    consistency,
                    sum(slot.in_item != slot.in_document for slot in slots),
                )
            )
    return max(leaks, key=lambda leak: (leak[0], leak[1], -leak[2]), default=None)


def _align_passages(hits: list[dict]) -> Iterator[dict[int, _AlignedWord]]:
    """Yield candidate alignments of the hits, each mapping item positions to aligned words."""
    words_by_shift = defaultdict(dict)
    for hit in hits:
        words = map(_AlignedWord, hit["item_kinds"], hit["item_values"], hit["values"])
        words_by_shift[hit["place"] - hit["item_place"]].update(
            enumerate(words, hit["item_place"])
        )
    for shift in words_by_shift:
        yield from (
            dict(sorted(passage.items()))
            for passage in _extend_alignment(shift, words_by_shift)
        )


def _extend_alignment(
    first: int, words_by_shift: dict[int, dict[int, _AlignedWord]]
) -> Iterator[dict[int, _AlignedWord]]:
    """Yield the alignment at shift ``first``, then each greedy extension that fills gaps from a nearby shift.

    Parallel clauses also match at incorrect shifts, so aligned words are never replaced and document words never reused.
    """
    passage, used_doc_positions, candidate_shifts = {}, set(), {first}

    def get_unaligned_words(shift: int) -> dict[int, _AlignedWord]:
        return {
            pos: word
            for pos, word in words_by_shift[shift].items()
            if pos not in passage and pos + shift not in used_doc_positions
        }

    def score_shift(shift: int) -> tuple[int, ...]:
        exact_matches = sum(
            word.in_item == word.in_document for word in extensions[shift].values()
        )
        return len(extensions[shift]), exact_matches, -abs(shift - first), shift

    while extensions := {
        shift: words
        for shift in candidate_shifts
        if (words := get_unaligned_words(shift))
    }:
        best_shift = max(extensions, key=score_shift)
        passage = passage | extensions[best_shift]
        used_doc_positions.update(pos + best_shift for pos in extensions[best_shift])
        candidate_shifts = extensions.keys() | (
            words_by_shift.keys()
            & range(best_shift - _MAX_DRIFT, best_shift + _MAX_DRIFT + 1)
        )
        yield passage


def _has_content_overlap(
    passage: dict[int, _AlignedWord], item_word_count: int, rule: LeakRule
) -> bool:
    """Check whether the passage shares enough text with the item, beyond matching slot types."""
    width = min(item_word_count, rule.window)
    overlap = sum(
        word.kind in (LITERAL, NAME) and word.in_item == word.in_document
        for word in passage.values()
    )
    return (
        2 * overlap >= width
        or (overlap > 0 and len(passage) == item_word_count)
        or _longest_equal_run(passage) >= width
    )


def _substitution_consistency(slots: list[_AlignedWord]) -> float:
    """Return the fraction of slots that fit one mapping, where each value has one replacement and names stay distinct."""
    mapped_item_values = set()
    used_doc_values = set()
    consistent_count = 0
    for slot, count in Counter(slots).most_common():
        if slot.in_item not in mapped_item_values and not (
            slot.kind == NAME and slot.in_document in used_doc_values
        ):
            mapped_item_values.add(slot.in_item)
            used_doc_values.add(slot.in_document)
            consistent_count += count
    return consistent_count / len(slots) if slots else 1.0


def _longest_equal_run(passage: dict[int, _AlignedWord]) -> int:
    positions = sorted(
        pos for pos, word in passage.items() if word.in_item == word.in_document
    )
    return max(
        Counter(pos - rank for rank, pos in enumerate(positions)).values(), default=0
    )
