"""Recompress a token sequence to assign an anchor symbol to each sliding window.

Each phase replaces runs of the same symbol, and then left-right symbol pairs, with new symbols
(Jeż, "Recompression: a simple and powerful technique for word equations", JACM 2016). A symbol is
identified by the hash of what it replaces, which also determines whether it is left or right. All tasks
therefore agree on symbols without a shared dictionary, and equal substrings get equal interior symbols.

The extent of that interior is tracked exactly. Each symbol stores its context, the range of tokens
inspected to produce it. The same context always produces the same symbol, wherever it occurs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from faregate.llm import ragged
from faregate.llm.hashing import combine, derive_salt

# Number of high bits of an anchor that store the symbol length. The remaining bits store a hash.
_LENGTH_BITS = 6


@dataclass(frozen=True)
class Symbols:
    """Symbol ``i`` has hash ``names[i]``, tokens ``bounds[i]:bounds[i + 1]`` and context ``lows[i]:highs[i]``."""

    names: np.ndarray
    bounds: np.ndarray
    lows: np.ndarray
    highs: np.ndarray


def find_window_anchors(
    tokens: np.ndarray, window_size: int, num_phases: int
) -> np.ndarray:
    """Return each sliding window's anchor: the longest symbol whose context lies within the window.

    An anchor depends only on the window's tokens, so equal windows always share an anchor, and
    adjacent windows usually do. It hashes both the symbol and its context, so a common phrase alone
    does not make two anchors equal. A window too repetitive to contain such a symbol gets 0.
    """
    num_windows = len(tokens) - window_size + 1
    if num_windows <= 0:
        return tokens[:0]
    positions = np.arange(len(tokens) + 1, dtype=np.int32)
    symbols = Symbols(tokens, positions, positions[:-1], positions[1:])
    bigram_prefix_sums = np.cumsum(combine(np.roll(tokens, 1), tokens))
    candidates = []
    for phase in range(num_phases):
        symbols, pair_indices = compress_pairs(compress_runs(symbols, tokens), phase)
        lows = symbols.lows[pair_indices]
        highs = symbols.highs[pair_indices]
        context_hashes = bigram_prefix_sums.take(
            highs - 1, mode="clip"
        ) - bigram_prefix_sums.take(lows, mode="clip")
        hashes = combine(symbols.names[pair_indices], context_hashes) >> np.uint64(
            _LENGTH_BITS
        )
        lengths = np.minimum(
            np.diff(symbols.bounds)[pair_indices], 2**_LENGTH_BITS - 1
        ).astype(np.uint64)
        anchors = lengths << np.uint64(64 - _LENGTH_BITS) | hashes
        candidates.append(
            (
                np.maximum(highs - window_size, 0),
                np.minimum(lows + 1, num_windows),
                anchors,
            )
        )
    return _max_over_covering_ranges(
        *map(np.concatenate, zip(*candidates)), num_windows
    )


def compress_runs(symbols: Symbols, tokens: np.ndarray) -> Symbols:
    """Replace each maximal run of two or more equal symbols with a new symbol."""
    runs = ragged.run_bounds(symbols.names)
    hashes = symbols.names[runs[:-1]]
    bounds = symbols.bounds[runs]
    run_lengths = np.diff(runs)
    repeated = np.flatnonzero(run_lengths > 1)
    hashes[repeated] = combine(
        hashes[repeated], run_lengths[repeated].astype(np.uint64)
    )

    # Equal symbols have equal context extents, so a run's first and last symbols bound its context.
    lows = symbols.lows[runs[:-1]]
    highs = symbols.highs[runs[1:] - 1]
    # The context must include enough of each neighbour to show that the run ends. One token usually suffices.
    starts, ends = bounds[:-1], bounds[1:]
    lows = np.minimum(lows, starts - 1)
    highs = np.maximum(highs, ends + 1)
    first_tokens = tokens[starts]
    last_tokens = tokens[ends - 1]
    matches_prev = np.flatnonzero(last_tokens[1:] == last_tokens[:-1]) + 1
    matches_next = np.flatnonzero(first_tokens[1:] == first_tokens[:-1])
    for ambiguous, neighbours in (
        (matches_prev, runs[matches_prev] - 1),
        (matches_next, runs[matches_next + 1]),
    ):
        lows[ambiguous] = np.minimum(lows[ambiguous], symbols.lows[neighbours])
        highs[ambiguous] = np.maximum(highs[ambiguous], symbols.highs[neighbours])
    return Symbols(hashes, bounds, lows, highs)


def compress_pairs(symbols: Symbols, phase: int) -> tuple[Symbols, np.ndarray]:
    """Merge each adjacent left-right symbol pair. Return the new sequence and the indices of the merged symbols."""
    is_left = (symbols.names * (derive_salt(phase) | np.uint64(1))).view(np.int64) < 0
    is_pair_start = np.append(is_left[:-1] & ~is_left[1:], False)
    source_indices = np.flatnonzero(~np.roll(is_pair_start, 1))
    pair_indices = np.flatnonzero(is_pair_start[source_indices])
    hashes = symbols.names[source_indices]
    hashes[pair_indices] = combine(
        hashes[pair_indices], symbols.names[source_indices[pair_indices] + 1]
    )

    # A left symbol depends on the next symbol, and a right symbol on the previous one. Clipping at the
    # ends is safe because run compression already extended the outermost contexts out of range.
    neighbours = np.clip(
        source_indices + 2 * is_left[source_indices] - 1, 0, len(is_left) - 1
    )
    lows = np.minimum(symbols.lows[source_indices], symbols.lows[neighbours])
    highs = np.maximum(symbols.highs[source_indices], symbols.highs[neighbours])
    return (
        Symbols(
            hashes,
            np.append(symbols.bounds[source_indices], symbols.bounds[-1]),
            lows,
            highs,
        ),
        pair_indices,
    )


def _max_over_covering_ranges(
    starts: np.ndarray, ends: np.ndarray, values: np.ndarray, size: int
) -> np.ndarray:
    """Return, for each position, the maximum value among the ranges ``start:end`` that cover it.

    Uses a reverse sparse table: each range is the union of two power-of-two blocks, halved level by level.
    """
    levels = np.frexp(np.maximum(ends - starts, 0))[1] - 1
    max_values = np.zeros(size, np.uint64)
    for level in range(levels.max(initial=-1), -1, -1):
        block_size = 2**level
        range_indices = np.flatnonzero(levels == level)
        max_values[block_size:] = np.maximum(
            max_values[block_size:], max_values[:-block_size]
        )
        np.maximum.at(max_values, starts[range_indices], values[range_indices])
        np.maximum.at(
            max_values, ends[range_indices] - block_size, values[range_indices]
        )
    return max_values
