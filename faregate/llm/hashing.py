"""Vectorised 64-bit hash functions that are deterministic across machines and runs."""

from __future__ import annotations

import numpy as np
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)

# Spans up to this many bytes are hashed in vectorised 8-byte blocks; longer spans are hashed individually.
_SHORT_SPAN = 64


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> np.uint64(27)
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> np.uint64(31)
    return mixed


def derive_salt(label: object) -> np.uint64:
    """Derive a deterministic 64-bit salt from a label."""
    return np.uint64(xxhash.xxh3_64_intdigest(str(label).encode()))


def combine(left: np.ndarray, right: np.ndarray | np.uint64) -> np.ndarray:
    """Combine hashes element-wise. The result depends on argument order."""
    return mix64(left * GOLDEN_GAMMA + right)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` values in O(log width) passes."""
    if len(hashes) < width:
        return hashes[:0]
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = combine(hashes[:-step], hashes[step:])
        current_width += step
    return hashes


def span_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte span ``data[start:end]``."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    lengths = ends - starts
    hashes = combine(
        lengths.astype(np.uint64),
        uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)],
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_SPAN, 8):
        if not len(pending):
            break
        remaining_bytes = lengths[pending] - offset
        block = (
            uint64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending] = combine(hashes[pending], block)
        pending = pending[remaining_bytes > 8]
    for span in pending:
        hashes[span] = xxhash.xxh3_64_intdigest(data[starts[span] : ends[span]])
    return hashes


class HashIndex:
    """An open-addressing hash table for vectorised lookups of 64-bit hashes in a fixed array of ``keys``."""

    def __init__(self, keys: np.ndarray):
        bits = max(4, (3 * len(keys)).bit_length())
        self._shift = np.uint64(64 - bits)
        # Append a sentinel key for empty slots, which store index -1.
        self._keys = np.append(keys, np.uint64(0))
        order = np.argsort(keys)
        rank = np.arange(len(keys))
        # With sorted keys, linear probing puts each key in its home slot or just after the previous key.
        slots = np.maximum.accumulate(self._home(keys[order]) - rank) + rank
        self._places = np.full(max(2**bits, slots.max(initial=0) + 1) + 1, -1, np.int32)
        self._places[slots] = order

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the index of each hash in the keys, or -1 if it is not found."""
        slots = self._home(hashes)
        indices = self._places[slots].astype(np.intp)
        pending = np.flatnonzero((self._keys[indices] != hashes) & (indices >= 0))
        while len(pending):
            slots[pending] += 1
            indices[pending] = probed = self._places[slots[pending]]
            pending = pending[(self._keys[probed] != hashes[pending]) & (probed >= 0)]
        return indices

    def _home(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> self._shift).view(np.int64)
