"""Pack tokenized documents into fixed-length sequences, splitting only those that exceed the capacity.

pieces = split_into_pieces(docs, encoder, capacity=1024, end_id=2)
sequences = assemble_sequences(pack_pieces(pieces, capacity=1024))
"""

from __future__ import annotations

import math
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count_if,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from faregate.llm import ragged
from faregate.llm.bin_completion import complete_bins
from faregate.llm.tasks import (
    Columns,
    map_chunks,
    map_shards,
    broadcast_with_code,
    materialise,
    select_texts,
)
from faregate.llm.token_counts import TwoTierEncoder

# Base search budget per shard regardless of size, enough to solve most small shards optimally.
_BASE_STEPS = 5_000


def split_into_pieces(
    docs: DataFrame, encoder: TwoTierEncoder, *, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the result into one row per ``piece``.

    ``token_ids`` holds ``length`` ids from offset ``start``, encoded as little-endian uint32. Every
    piece after a document's first has exactly ``capacity`` tokens. A null or empty text produces a
    single piece containing only ``end_id``.
    """
    encoder_bc = broadcast_with_code(docs.sparkSession, encoder)

    def split_batch(batch: pa.RecordBatch) -> Columns:
        ids, bounds = encoder_bc.value.encode(batch["text"])
        terminated_ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
        n_full_pieces, remainders = np.divmod(np.diff(bounds), capacity)
        piece_bounds = ragged.sizes_to_bounds(n_full_pieces + 1)
        doc_idx = ragged.parent_indices(piece_bounds)
        piece_idx = np.arange(len(doc_idx)) - piece_bounds[doc_idx]
        lengths = np.where(piece_idx == 0, remainders[doc_idx] + 1, capacity)
        return {
            "doc_id": batch["doc_id"].take(doc_idx),
            "piece": piece_idx,
            "start": remainders[doc_idx] + 1 + piece_idx * capacity - lengths,
            "length": lengths,
            "token_ids": ragged.to_binaries(
                terminated_ids, ragged.sizes_to_bounds(lengths)
            ),
        }

    return map_chunks(
        select_texts(docs),
        split_batch,
        "doc_id long, piece int, start long, length long, token_ids binary",
    )


def pack_pieces(
    pieces: DataFrame,
    *,
    capacity: int,
    shard_pieces: int = 50_000,
    steps_per_piece: int = 2,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``. Raise if any ``length`` is not in [1, ``capacity``].

    Full-length pieces get their own sequence. The rest are randomly partitioned into shards of about
    ``shard_pieces``, so all shards have a similar length distribution. Each shard is packed by bin
    completion with a search budget of ``steps_per_piece``. When small pieces are plentiful, sharding
    costs less than one partially filled sequence per shard. Sequence ids are unique but not consecutive.
    """
    payload = struct(*pieces.drop("sequence_id", "offset")).alias("piece")
    indexed_pieces = materialise(
        pieces.select(monotonically_increasing_id().alias("row"), "length", payload),
        "pieces",
    )
    length = col("length")
    n_invalid, n_short = indexed_pieces.agg(
        count_if(~length.between(1, capacity).eqNullSafe(True)),
        count_if(length < capacity),
    ).first()
    if n_invalid:
        raise ValueError(f"{n_invalid} pieces are not from 1 to {capacity} long")

    def pack_shard(shard: pa.RecordBatch) -> Columns:
        row_ids = shard["row"].to_numpy()
        lengths = shard["length"].to_numpy()
        bins = complete_bins(
            lengths.tolist(), capacity, _BASE_STEPS + steps_per_piece * len(lengths)
        )
        slot_lengths = np.fromiter(chain.from_iterable(bins), np.int64)
        bounds = ragged.sizes_to_bounds(list(map(len, bins)))
        # Assign the nth piece of each length to the nth slot of that length.
        slot_row_ids = np.empty_like(row_ids)
        slot_row_ids[np.argsort(slot_lengths, kind="stable")] = row_ids[
            np.lexsort((row_ids, lengths))
        ]
        first_slot = bounds[ragged.parent_indices(bounds)]
        slot_offsets = ragged.sizes_to_bounds(slot_lengths)[:-1]
        return {
            "row": slot_row_ids,
            "sequence_id": slot_row_ids[first_slot],
            "offset": slot_offsets - slot_offsets[first_slot],
        }

    n_shards = max(1, math.ceil(n_short / shard_pieces))
    short_pieces = indexed_pieces.where(length < capacity)
    full_pieces = indexed_pieces.where(length == capacity)
    assignments = map_shards(
        short_pieces.select("row", "length"),
        n_shards,
        "row",
        pack_shard,
        "row long, sequence_id long, offset long",
    )
    single_piece_sequences = full_pieces.select(
        "piece.*", col("row").alias("sequence_id"), lit(0).cast("long").alias("offset")
    )
    return (
        short_pieces.join(assignments, "row")
        .select("piece.*", "sequence_id", "offset")
        .union(single_piece_sequences)
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with concatenated ``token_ids`` and ordered piece ``doc_ids`` and ``lengths``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "token_ids"))
    ).alias("parts")
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            aggregate(
                "parts.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
            ).alias("token_ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
        )
    )
