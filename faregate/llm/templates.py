"""Convert texts to templates: lowercased words without punctuation, with typed placeholders.

A number is a word that starts with a digit, or an English number word. A unit is a word from a fixed
list. A name is any other word that starts with an uppercase letter and does not end with one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from faregate.llm import ragged
from faregate.llm.hashing import HashIndex, derive_salt, window_hashes
from faregate.llm.words import (
    Words,
    alphanumeric_mask,
    prepend_space,
    string_hashes,
    to_utf8_buffer,
    words_from_mask,
)

LITERAL, NUMBER, UNIT, NAME = range(4)

# English number words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million
    billion dozen
""".split()

# Units of length, mass, volume, time and money: full names (also matched with a plural "s") and other forms.
_UNIT_NAMES = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile acre hectare
    milligram gram kilogram ounce pound ton tonne milliliter millilitre liter litre cup pint quart gallon
    second minute hour day week month year cent dollar euro rupee degree watt volt joule calorie
""".split()
_UNIT_FORMS = (
    "mm cm km ft inch inches foot feet mg kg oz lb lbs ml mph kph yen percent".split()
)
UNIT_WORDS = [*_UNIT_NAMES, *(f"{name}s" for name in _UNIT_NAMES), *_UNIT_FORMS]

_LISTED = HashIndex(string_hashes(pa.array(NUMBER_WORDS + UNIT_WORDS)))
# A lookup miss returns index -1, which selects the trailing LITERAL entry.
_LISTED_KINDS = np.repeat(
    np.array([NUMBER, UNIT, LITERAL], np.int8), [len(NUMBER_WORDS), len(UNIT_WORDS), 1]
)
_PLACEHOLDERS = np.array(
    [derive_salt(f"slot {kind}") for kind in (LITERAL, NUMBER, UNIT, NAME)]
)


@dataclass(frozen=True)
class TemplateBatch:
    """Lowercased word hashes (``values``) and word types (``kinds``) for a batch of texts."""

    values: np.ndarray
    kinds: np.ndarray
    bounds: np.ndarray

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start index, hash and placeholder-only flag of each ``width``-word window within a text.

        A window containing names is emitted twice, with the names masked and unmasked, so that a
        copy with different casing still matches. A window of mostly numbers and units is also
        emitted verbatim, since its values are more informative than its template.
        """
        starts = ragged.concat_ranges(
            self.bounds[:-1], np.maximum(np.diff(self.bounds) - width + 1, 0)
        )
        is_slot = self.kinds != LITERAL

        def hash_masked_windows(is_masked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            prefix_sums = ragged.sizes_to_bounds(is_masked)
            hashes = window_hashes(
                np.where(is_masked, _PLACEHOLDERS[self.kinds], self.values), width
            )
            return hashes[starts], prefix_sums[starts + width] - prefix_sums[starts]

        hashes_with_names, quantity_counts = hash_masked_windows(
            is_slot & (self.kinds != NAME)
        )
        hashes_without_names, slot_counts = hash_masked_windows(is_slot)
        name_windows = np.flatnonzero(slot_counts > quantity_counts)
        variants = [
            (starts, hashes_with_names, quantity_counts == width),
            (
                starts[name_windows],
                hashes_without_names[name_windows],
                slot_counts[name_windows] == width,
            ),
        ]
        if len(numeric_starts := starts[2 * quantity_counts > width]):
            variants.append(
                (
                    numeric_starts,
                    window_hashes(self.values, width)[numeric_starts],
                    np.zeros(len(numeric_starts), bool),
                )
            )
        return tuple(map(np.concatenate, zip(*variants)))


def build_templates(texts: pa.Array) -> TemplateBatch:
    original_words = _split_words(texts)
    lower_words = _split_words(pc.utf8_lower(texts))
    values = lower_words.hashes()
    kinds = _LISTED_KINDS[_LISTED.find(values)]

    # Lowercasing preserves word boundaries, so both splits contain the same words in the same order.
    (first, last), (first_lower, last_lower) = _get_boundary_bytes(
        original_words
    ), _get_boundary_bytes(lower_words)
    kinds[(kinds == LITERAL) & (first != first_lower) & (last == last_lower)] = NAME
    kinds[(first >> 8 >= ord("0")) & (first >> 8 <= ord("9"))] = NUMBER
    return TemplateBatch(values, kinds, lower_words.bounds)


def _split_words(texts: pa.Array) -> Words:
    """Split texts into alphanumeric runs, keeping a period or comma that falls between digits."""
    data, text_bounds = to_utf8_buffer(prepend_space(texts))
    word_mask = alphanumeric_mask(data)
    byte_values = np.frombuffer(data, np.uint8)
    is_digit = byte_values - ord("0") < 10
    word_mask[1:-1] |= (
        is_digit[:-2]
        & is_digit[2:]
        & ((byte_values[1:-1] == ord(".")) | (byte_values[1:-1] == ord(",")))
    )
    return words_from_mask(word_mask, data, text_bounds)


def _get_boundary_bytes(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's first two bytes and last byte, used to detect case changes at either end."""
    byte_values = np.frombuffer(words.data + b" ", np.uint8)
    return (
        byte_values[words.starts].astype(np.uint16) << 8
        | byte_values[words.starts + 1],
        byte_values[words.ends - 1],
    )
