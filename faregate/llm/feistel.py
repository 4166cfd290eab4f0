"""Keyed, format-preserving permutations of integer ranges and strings.

The cipher is a Feistel network over a rectangle that just covers the domain, with cycle walking for
out-of-range values (Black and Rogaway, "Ciphers with arbitrary finite domains", CT-RSA 2002).
"""

from __future__ import annotations

import hashlib
import math
import string
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import TypeVar

T = TypeVar("T")

_FEISTEL_STEPS = 10
_ALPHABETS = (string.digits, string.ascii_lowercase)


@dataclass(frozen=True)
class Permutation:
    """Shift a value by ``distance`` positions along a keyed cycle over all values of the same format.

    The cycle orders values by their ciphertext. Unlike the cipher itself, it
    has no fixed points. A distance of -1 is the inverse of a distance of 1.
    """

    key: bytes = field(repr=False)
    distance: int = 1

    def number(self, value: int, size: int, tweak: str) -> int:
        """Permute ``value`` within ``range(size)``. Each ``tweak`` gives an independent permutation."""
        cipher = _FeistelCipher(
            hashlib.sha256(self.key).digest() + f"{tweak}/{size}".encode(), size
        )
        return cipher.decrypt((cipher.encrypt(value) + self.distance) % size)

    def fields(
        self, values: Sequence[T], domains: Sequence[Sequence[T]], tweak: str
    ) -> list[T]:
        """Permute ``values`` jointly as one mixed-radix number, keeping each value within its domain."""
        rank = 0
        for value, domain in zip(values, domains):
            rank = rank * len(domain) + domain.index(value)
        rank = self.number(rank, math.prod(map(len, domains)), tweak)
        permuted = []
        for domain in reversed(domains):
            rank, index = divmod(rank, len(domain))
            permuted.append(domain[index])
        return permuted[::-1]

    def characters(self, text: str, tweak: str) -> str:
        """Map ASCII digits to digits and letters to letters, preserving case and all other characters."""
        positions = [
            pos
            for pos, character in enumerate(text)
            if character.isascii() and character.isalnum()
        ]
        values = [text[pos].lower() for pos in positions]
        result = list(text)
        for pos, value in zip(
            positions,
            self.fields(values, [_ALPHABETS[v.isalpha()] for v in values], tweak),
        ):
            result[pos] = value.upper() if text[pos].isupper() else value
        return "".join(result)


class _FeistelCipher:
    def __init__(self, key: bytes, size: int):
        self._keyed = hashlib.shake_256(key)
        self._size = size
        width = math.isqrt(size - 1) + 1
        self._sides = (-(-size // width), width)
        self._noise_bytes = width.bit_length() // 8 + 16

    def encrypt(self, value: int) -> int:
        return self._walk(value, range(_FEISTEL_STEPS), 1)

    def decrypt(self, value: int) -> int:
        return self._walk(value, range(_FEISTEL_STEPS - 1, -1, -1), -1)

    def _walk(self, value: int, rounds: range, sign: int) -> int:
        while True:
            halves = list(divmod(value, self._sides[1]))
            for round_index in rounds:
                side = round_index % 2
                halves[side] = (
                    halves[side] + sign * self._noise(round_index, halves[1 - side])
                ) % self._sides[side]
            value = halves[0] * self._sides[1] + halves[1]
            if value < self._size:
                return value

    def _noise(self, round_index: int, half: int) -> int:
        hasher = self._keyed.copy()
        hasher.update(f"/{round_index}/{half}".encode())
        return int.from_bytes(hasher.digest(self._noise_bytes))
