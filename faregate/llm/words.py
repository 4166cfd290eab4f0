"""Split a batch of texts into words without allocating a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from faregate.llm.hashing import span_hashes

# Translation tables that map word bytes to 1 and separator bytes to 0.
_NOT_WHITESPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
_ALPHANUMERIC = bytes(bytes([byte]).isalnum() or byte >= 0x80 for byte in range(256))


@dataclass(frozen=True)
class Words:
    """Word offsets into a shared byte buffer for a batch of texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` spans word indices ``bounds[t]:bounds[t + 1]``.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends)

    def strings(self, indices: np.ndarray | slice = slice(None)) -> pa.Array:
        """Return the words at ``indices`` (all by default) as Arrow strings. Indices must be increasing."""
        offsets = np.concatenate(
            [[0], np.stack([self.starts[indices], self.ends[indices]], axis=1).ravel()]
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        gaps_and_words = pa.Array.from_buffers(
            pa.large_string(), len(offsets) - 1, buffers
        )
        return gaps_and_words.take(np.arange(1, len(offsets) - 1, 2))


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of non-null texts and the byte offsets of each text."""
    if not len(texts):
        return b"", np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return data[bounds[0] : bounds[-1]].to_pybytes(), bounds - bounds[0]


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Hash each string as a single word, consistently with :meth:`Words.hashes`."""
    data, bounds = to_utf8_buffer(strings)
    return span_hashes(data, bounds[:-1], bounds[1:])


def prepend_space(texts: pa.Array) -> pa.Array:
    """Prepend one space to each text."""
    return pc.binary_replace_slice(texts, 0, 0, " ")


def split_on_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace (space, and tab through carriage return)."""
    data, text_bounds = to_utf8_buffer(prepend_space(texts))
    return words_from_mask(
        np.frombuffer(data.translate(_NOT_WHITESPACE), bool), data, text_bounds
    )


def split_on_punctuation(texts: pa.Array) -> Words:
    """Split texts into alphanumeric runs; see :func:`alphanumeric_mask`."""
    data, text_bounds = to_utf8_buffer(prepend_space(texts))
    return words_from_mask(alphanumeric_mask(data), data, text_bounds)


def alphanumeric_mask(data: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that belong to a letter or digit.

    All non-ASCII characters count as alphanumeric, except the symbols U+0080 to U+00BF and the
    spaces, dashes and quotes U+2000 to U+203F.
    """
    mask = np.frombuffer(data.translate(_ALPHANUMERIC), bool).copy()
    byte_values = np.frombuffer(data, np.uint8)
    symbol_starts = np.flatnonzero(byte_values == 0xC2)
    punct_starts = np.flatnonzero(byte_values == 0xE2)
    punct_starts = punct_starts[byte_values[punct_starts + 1] == 0x80]
    mask[
        np.concatenate(
            [
                symbol_starts,
                symbol_starts + 1,
                punct_starts,
                punct_starts + 1,
                punct_starts + 2,
            ]
        )
    ] = False
    return mask


def words_from_mask(
    word_mask: np.ndarray, data: bytes, text_bounds: np.ndarray
) -> Words:
    """Build words from the runs of true values in ``word_mask``. Each text must start with a separator byte."""
    transitions = np.flatnonzero(np.diff(word_mask, prepend=False, append=False))
    starts = transitions[0::2].copy()
    ends = transitions[1::2].copy()
    return Words(data, starts, ends, np.searchsorted(starts, text_bounds))
