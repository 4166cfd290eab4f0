"""Tokenize texts map-side, looking up cached pre-token encodings instead of recomputing their merges.

The first tier is a broadcast hash table of frequent pre-tokens. Misses fall back to a per-worker
cache, and only cache misses reach the tokenizer. Pre-tokens are never shuffled.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from faregate.llm import ragged
from faregate.llm.hashing import HashIndex
from faregate.llm.pretokens import Tokenizer
from faregate.llm.tasks import (
    Columns,
    iter_chunks,
    map_chunks,
    map_partitions,
    broadcast_with_code,
    select_texts,
)
from faregate.llm.words import Words, string_hashes

# Longer pre-tokens rarely repeat, so neither tier stores them. This bounds the size of both tiers.
_MAX_CACHED_LENGTH = 64
_SAMPLE_TASKS = 4
_COUNTING_BYTES = 1 << 20


class TwoTierEncoder:
    """Caching encoder that returns the same ids as the tokenizer.

    ``frequent_pretokens`` and ``cache_size`` affect only performance.
    """

    def __init__(
        self,
        tokenizer: Tokenizer,
        frequent_pretokens: pa.Array,
        ids: pa.ListArray,
        cache_size: int = 500_000,
    ):
        self._tokenizer = tokenizer
        self._index = HashIndex(string_hashes(frequent_pretokens))
        flat_ids, bounds = ragged.from_lists(ids)
        self._ids = flat_ids.to_numpy().astype(np.uint32)
        # Both arrays end with a sentinel entry, because a lookup miss returns index -1.
        self._starts = bounds
        self._lengths = np.append(np.diff(bounds), 0).astype(np.uint8)
        self._cache: dict[str, bytes] = {}
        self._cache_size = cache_size

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        pretokens = self._tokenizer.pre_tokens(texts)
        return ragged.segment_sums(self._look_up(pretokens)[1], pretokens.bounds)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of each text."""
        pretokens = self._tokenizer.pre_tokens(texts)
        starts, lengths, fallback_ids = self._look_up(pretokens)
        ids = np.concatenate([self._ids, fallback_ids])[
            ragged.concat_ranges(starts, lengths)
        ]
        return ids, ragged.sizes_to_bounds(lengths)[pretokens.bounds]

    def _look_up(self, pretokens: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each pre-token's start offset and token count, plus the token ids of table misses.

        Offsets index into the table's ids concatenated with the ids of the misses.
        """
        indices = self._index.find(pretokens.hashes())
        starts = self._starts[indices]
        lengths = self._lengths[indices].astype(np.int64)
        misses = np.flatnonzero(indices < 0)
        dict_array = pretokens.strings(misses).dictionary_encode()
        encoded = self._through_cache(dict_array.dictionary.to_pylist())
        bounds = ragged.sizes_to_bounds([len(ids) // 4 for ids in encoded])
        dict_indices = dict_array.indices.to_numpy()
        starts[misses], lengths[misses] = (
            len(self._ids) + bounds[dict_indices],
            np.diff(bounds)[dict_indices],
        )
        return starts, lengths, np.frombuffer(b"".join(encoded), np.uint32)

    def _through_cache(self, pretokens: list[str]) -> list[bytes]:
        misses = [pretoken for pretoken in pretokens if pretoken not in self._cache]
        new_entries = {
            pretoken: array("I", ids).tobytes()
            for pretoken, ids in zip(misses, self._tokenizer.encode(misses))
        }
        encoded = [
            new_entries[pretoken] if pretoken in new_entries else self._cache[pretoken]
            for pretoken in pretokens
        ]
        if len(self._cache) + len(new_entries) > self._cache_size:
            self._cache.clear()
        self._cache.update(
            (pretoken, ids)
            for pretoken, ids in new_entries.items()
            if len(pretoken) <= _MAX_CACHED_LENGTH
        )
        return encoded


def build_encoder(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    table_size: int = 300_000,
    sample_docs: int = 16_000,
) -> TwoTierEncoder:
    """Build an encoder from the ``table_size`` most frequent pre-tokens in about ``sample_docs`` sampled texts.

    A fixed number of tasks count and encode the sample, each returning at most ``table_size`` rows.
    The encoder can be built once and reused for any similar corpus.
    """
    tokenizer = Tokenizer(tokenizer_file)
    tokenizer_bc = broadcast_with_code(docs.sparkSession, tokenizer)

    def count_pretokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = pa.table(
            {
                "values": pa.array([], pa.large_string()),
                "counts": pa.array([], pa.int64()),
            }
        )
        for chunk in iter_chunks(batches, chunk_bytes=_COUNTING_BYTES):
            pretokens = tokenizer_bc.value.pre_tokens(chunk["text"])
            cacheable = pretokens.strings(
                np.flatnonzero(pretokens.ends - pretokens.starts <= _MAX_CACHED_LENGTH)
            )
            chunk_counts = pa.Table.from_struct_array(cacheable.value_counts())
            counts = _select_most_frequent(
                pa.concat_tables([counts, chunk_counts]), table_size
            )
        for batch in counts.to_batches(max_chunksize=10_000):
            ids = tokenizer_bc.value.encode(batch["values"].to_pylist())
            yield {"values": batch["values"], "counts": batch["counts"], "ids": ids}

    fraction = min(1.0, sample_docs / max(docs.count(), 1))
    sample = (
        select_texts(docs.sample(fraction=fraction, seed=0))
        .select("text")
        .repartition(_SAMPLE_TASKS)
    )
    partial_counts = map_partitions(
        sample, count_pretokens, "values string, counts long, ids array<int>"
    ).toArrow()
    top_pretokens = _select_most_frequent(partial_counts, table_size)
    return TwoTierEncoder(
        tokenizer,
        top_pretokens["values"].combine_chunks(),
        top_pretokens["ids"].combine_chunks(),
    )


def _select_most_frequent(value_counts: pa.Table, limit: int) -> pa.Table:
    """Sum ``counts`` by ``values`` and return one row for each of the top ``limit`` values."""
    codes = (
        value_counts["values"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    totals = np.bincount(codes, value_counts["counts"].to_numpy()).astype(np.int64)
    row_by_code = np.empty(len(totals), np.int64)
    row_by_code[codes] = np.arange(len(codes))
    top_codes = np.argsort(-totals, kind="stable")[:limit]
    return value_counts.take(row_by_code[top_codes]).set_column(
        1, "counts", pa.array(totals[top_codes])
    )


def count_document_tokens(docs: DataFrame, encoder: TwoTierEncoder) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each document, without a shuffle.

    Both counts are 0 for a null or empty text.
    """
    encoder_bc = broadcast_with_code(docs.sparkSession, encoder)

    def count_tokens(batch: pa.RecordBatch) -> Columns:
        return {
            "doc_id": batch["doc_id"],
            "n_bytes": batch["n_bytes"],
            "n_tokens": encoder_bc.value.count(batch["text"]),
        }

    texts = select_texts(docs).withColumn("n_bytes", octet_length("text"))
    return map_chunks(texts, count_tokens, "doc_id long, n_bytes long, n_tokens long")
