"""Build word shingle sets and their SuperMinHash signatures.

Follows Ertl, "SuperMinHash: a new minwise hashing algorithm for Jaccard similarity estimation" (2017).
Each element assigns ranks 0, 1, 2, ... plus a random fraction to its own permutation of the signature
slots, and each slot keeps the minimum. An element that sets one slot's minimum is less likely to set
another's, so the estimate has lower variance than with independent hashes. Once every slot is filled,
higher ranks cannot change the signature, so large sets need only the first few.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from faregate.llm import ragged
from faregate.llm.hashing import mix64, derive_salt, window_hashes
from faregate.llm.words import split_on_whitespace

_EMPTY_SLOT = np.iinfo(np.int64).max


def build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's distinct word shingles as a flat array, with per-text bounds.

    Texts are ASCII-lowercased and split on whitespace. A text with fewer than ``shingle_size`` words
    is a single shingle, and a text with no words has none.
    """
    words = split_on_whitespace(pc.ascii_lower(texts))
    tokens = words.hashes()
    shingles = window_hashes(tokens, shingle_size)
    shingle_sets = [
        (
            ragged.distinct(shingles[start : end - shingle_size + 1])
            if end - start >= shingle_size
            else window_hashes(tokens[start:end], max(end - start, 1))
        )
        for start, end in zip(words.bounds.tolist(), words.bounds[1:].tolist())
    ]
    return np.concatenate(shingle_sets), ragged.sizes_to_bounds(
        list(map(len, shingle_sets))
    )


def compute_signatures(
    elements: np.ndarray, bounds: np.ndarray, num_slots: int
) -> np.ndarray:
    """Return one signature row per set. Each slot stores its rank in the high 32 bits and its fraction in the low."""
    signatures = np.full((len(bounds) - 1, num_slots), _EMPTY_SLOT)
    set_indices = ragged.parent_indices(bounds)

    def draw_step(rank: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each element's Fisher-Yates swap index and its value at this rank."""
        bits = mix64(elements ^ derive_salt(rank)).view(np.int64)
        return (
            rank + ((bits >> 32 & 0xFFFFFFFF) * (num_slots - rank) >> 32),
            rank << 32 | bits & 0xFFFFFFFF,
        )

    swap_indices, values = draw_step(0)
    np.minimum.at(signatures.ravel(), set_indices * num_slots + swap_indices, values)
    # Only store permutations for sets that still have empty slots, which are the small sets.
    is_incomplete = (signatures == _EMPTY_SLOT).any(axis=1)[set_indices]
    elements, set_indices = elements[is_incomplete], set_indices[is_incomplete]
    permutations = np.tile(
        np.arange(num_slots, dtype=np.min_scalar_type(num_slots)), len(elements)
    )
    offsets = np.arange(len(elements)) * num_slots
    permutations[offsets + swap_indices[is_incomplete]] = 0

    for rank in range(1, num_slots):
        if not len(elements):
            break
        swap_indices, values = draw_step(rank)
        np.minimum.at(
            signatures.ravel(),
            set_indices * num_slots + permutations[offsets + swap_indices],
            values,
        )
        permutations[offsets + swap_indices] = permutations[offsets + rank]
        is_incomplete = (signatures == _EMPTY_SLOT).any(axis=1)[set_indices]
        elements, set_indices, offsets = (
            elements[is_incomplete],
            set_indices[is_incomplete],
            offsets[is_incomplete],
        )
    return signatures


def band_hashes(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each LSH band's index and slots into an array of shape ``(len(signatures), num_bands)``."""
    bands = signatures.view(np.uint64).reshape(len(signatures), num_bands, -1)
    hashes = np.array([derive_salt(band) for band in range(num_bands)])
    for row in range(bands.shape[2]):
        hashes = mix64(hashes + bands[:, :, row])
    return hashes
