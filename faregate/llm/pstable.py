"""Multi-probe locality-sensitive hashing (LSH) for Euclidean distance.

Each hash quantises a random Gaussian projection into slots (Datar et al., "Locality-sensitive hashing
scheme based on p-stable distributions", SoCG 2004), and a bucket combines one slot from each of a
table's hashes. A neighbour outside the query's bucket most likely lies just across the slot boundaries
nearest to the query, so buckets are probed in order of the sum of squared distances to the boundaries
crossed (Lv et al., "Multi-probe LSH", VLDB 2007).
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import islice

import numpy as np

from faregate.llm.hashing import mix64


class LshTables:
    """``tables`` LSH tables, each with ``hashes`` projections, slot size ``width`` and up to ``max_probes`` probes."""

    def __init__(
        self,
        centre: np.ndarray,
        width: float,
        tables: int,
        hashes: int,
        max_probes: int,
        seed: int = 0,
    ):
        rng = np.random.default_rng(seed)
        self._centre = centre
        self._directions = rng.standard_normal((len(centre), tables * hashes)) / width
        self._shifts = rng.random((tables, hashes))
        self._multipliers = rng.integers(0, 2**64, (tables, hashes), np.uint64)
        self._table_keys = rng.integers(0, 2**64, tables, np.uint64)
        perturbation_sets = list(
            islice(_generate_perturbation_sets(hashes), max_probes)
        )
        self._crossings = np.zeros((2 * hashes, len(perturbation_sets)))
        for probe, boundaries in enumerate(perturbation_sets):
            self._crossings[list(boundaries), probe] = 1

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return bucket ids with shape ``(len(vectors), tables)``."""
        return mix64(self._keys(np.floor(self._project(vectors)))).view(np.int64)

    def probes(self, vector: np.ndarray, num_probes: int) -> np.ndarray:
        """Return a row of up to ``num_probes`` bucket ids per table, by likelihood, starting with the vector's own."""
        projection = self._project(vector[None])[0]
        slots = np.floor(projection)
        distances = np.concatenate([projection - slots, slots + 1 - projection], axis=1)
        key_steps = np.concatenate([-self._multipliers, self._multipliers], axis=1)
        boundary_order = np.argsort(distances, axis=1)
        costs = (
            np.take_along_axis(distances, boundary_order, axis=1) ** 2 @ self._crossings
        )
        perturbations = self._crossings.T[
            np.argsort(costs, axis=1, kind="stable")[:, :num_probes]
        ].astype(np.uint64)
        key_deltas = np.einsum(
            "tpb,tb->tp",
            perturbations,
            np.take_along_axis(key_steps, boundary_order, axis=1),
        )
        return mix64(self._keys(slots)[:, None] + key_deltas).view(np.int64)

    def _project(self, vectors: np.ndarray) -> np.ndarray:
        projections = ((vectors - self._centre) @ self._directions).reshape(
            len(vectors), *self._shifts.shape
        )
        # Clip extreme outliers to the outermost slots so that slot indices do not overflow.
        return np.clip(np.nan_to_num(projections), -(2.0**40), 2.0**40) + self._shifts

    def _keys(self, slots: np.ndarray) -> np.ndarray:
        """Compute keys that are linear in the slots, so crossing a boundary adds or subtracts a constant."""
        return (slots.astype(np.int64).view(np.uint64) * self._multipliers).sum(
            axis=-1
        ) + self._table_keys


def _generate_perturbation_sets(hashes: int) -> Iterator[tuple[int, ...]]:
    """Yield sets of slot boundaries, indexed from nearest to farthest, in order of expected cost.

    The nth nearest and nth farthest boundaries belong to the same slot, so no set contains both.
    """
    max_boundary = 2 * hashes - 1
    yield ()
    heap = [(1, (0,))]
    while heap:
        _, boundaries = heapq.heappop(heap)
        if not any(max_boundary - boundary in boundaries for boundary in boundaries):
            yield boundaries
        if boundaries[-1] < max_boundary:
            for prefix in (boundaries[:-1], boundaries):
                successor = (*prefix, boundaries[-1] + 1)
                heapq.heappush(
                    heap,
                    (sum((boundary + 1) ** 2 for boundary in successor), successor),
                )
