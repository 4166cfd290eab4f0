"""A unigram model over an existing subword vocabulary, marginalised over all segmentations.

Each word is prefixed with a space. Its lattice has a node at every byte boundary and an edge for every
matching piece. Every single byte is a piece, so every word has at least one path.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from faregate.llm import ragged
from faregate.llm.hashing import HashIndex, mix64
from faregate.llm.words import prepend_space, to_utf8_buffer

# SentencePiece's whitespace marker.
_SPACE_MARK = "▁"

# A lattice takes about 150 bytes of memory per byte of text, so long words are processed in windows.
_WINDOW_BYTES = 1 << 17
_PART_BYTES = 1 << 11


class Vocabulary:
    """A trie of distinct byte strings. Piece 0 is the empty string, used as the end-of-text token."""

    def __init__(self, pieces: list[bytes]):
        self.pieces = pieces
        transitions: dict[tuple[int, int], int] = {}
        piece_id_by_state = {}
        for piece_id, piece in enumerate(pieces):
            state = 0
            for byte in piece:
                state = transitions.setdefault((state, byte), len(transitions) + 1)
            piece_id_by_state[state] = piece_id
        self._steps = HashIndex(_hash_transitions(*np.array(list(transitions)).T))
        self._piece_of_state = np.array(
            [piece_id_by_state.get(state, -1) for state in range(len(transitions) + 1)],
            np.int32,
        )

    def occurrences(
        self, data: bytes, limits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and ID of every piece in ``data`` that ends at or before ``limits[start]``."""
        byte_values = np.frombuffer(data, np.uint8)
        starts = np.arange(len(byte_values), dtype=np.int32)
        states = np.zeros(len(byte_values), np.intp)
        matches, length = [], 0
        while len(starts):
            states = (
                self._steps.find(
                    _hash_transitions(states, byte_values[starts + length])
                )
                + 1
            )
            length += 1
            piece_ids = self._piece_of_state[states]
            matched = np.flatnonzero(piece_ids > 0)
            matches.append(
                (starts[matched], starts[matched] + length, piece_ids[matched])
            )
            active = np.flatnonzero((states > 0) & (starts + length < limits[starts]))
            starts, states = starts[active], states[active]
        return tuple(map(np.concatenate, zip(*matches)))


def _hash_transitions(states: np.ndarray, byte_values: np.ndarray) -> np.ndarray:
    return mix64((states * 256 + byte_values + 1).view(np.uint64))


@dataclass(frozen=True)
class SubwordModel:
    """A unigram model that stores the natural log probability of each vocabulary piece."""

    vocabulary: Vocabulary
    log_weights: np.ndarray

    @classmethod
    def from_scores(cls, scores: dict[bytes, float]) -> SubwordModel:
        """Build a model by normalising log scores. The end-of-text token and single bytes default to the lowest score."""
        required_pieces = [b"", *(bytes([byte]) for byte in range(256))]
        scores = (
            dict.fromkeys(required_pieces, min(scores.values(), default=0.0)) | scores
        )
        values = np.array(list(scores.values()), float)
        return cls(Vocabulary(list(scores)), values - np.logaddexp.reduce(values))

    @classmethod
    def from_sentencepiece(cls, path: str) -> SubwordModel:
        """Load a SentencePiece ``.model`` file. BPE scores are ranks, so they are converted to weights with Zipf's law."""
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        reserved_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        piece_ids = [
            piece_id
            for piece_id in range(processor.vocab_size())
            if not any(check(piece_id) for check in reserved_checks)
        ]
        scores = np.array([processor.get_score(piece_id) for piece_id in piece_ids])
        if np.array_equal(scores, scores.round()):
            scores = -np.log(np.arange(1, len(piece_ids) + 1))
        pieces = (
            processor.id_to_piece(piece_id).replace(_SPACE_MARK, " ").encode()
            for piece_id in piece_ids
        )
        return cls.from_scores(dict(zip(pieces, scores)))

    @property
    def log_end(self) -> float:
        return float(self.log_weights[0])

    def log_probabilities(self, words: pa.Array) -> np.ndarray:
        """Return the marginal log probability of each word."""
        is_long = pc.binary_length(words).to_numpy() > _WINDOW_BYTES
        log_probs = np.empty(len(words))
        log_probs[is_long] = [
            self._window_by_window(b" " + word.as_buffer())
            for word in words.filter(is_long)
        ]
        if not is_long.all():
            lattice = _Lattice(
                self, *to_utf8_buffer(prepend_space(words.filter(~is_long)))
            )
            log_probs[~is_long] = lattice.forward()[lattice.last_nodes]
        return log_probs

    def _window_by_window(self, word_bytes: bytes) -> float:
        """Run the forward algorithm in bounded memory, carrying enough scores between windows for the longest piece."""
        max_piece_length = max(map(len, self.vocabulary.pieces))
        prefix_scores = np.zeros(1)
        for offset in range(0, len(word_bytes), _WINDOW_BYTES):
            window = word_bytes[
                offset - len(prefix_scores) + 1 : offset + _WINDOW_BYTES
            ]
            prefix_scores = _Lattice(
                self, window, np.array([0, len(window)])
            ).continue_forward(prefix_scores)[-max_piece_length:]
        return prefix_scores[-1]

    def expected_counts(self, words: pa.Array, counts: np.ndarray) -> np.ndarray:
        """Return each piece's expected count over all segmentations, weighting words by ``counts``.

        Words thousands of bytes long are split into parts, omitting the few pieces that cross a part boundary.
        """
        data, word_bounds = to_utf8_buffer(prepend_space(words))
        parts_per_word = -(-np.diff(word_bounds) // _PART_BYTES)
        starts = np.repeat(
            word_bounds[:-1], parts_per_word
        ) + _PART_BYTES * ragged.concat_ranges(
            np.zeros_like(parts_per_word), parts_per_word
        )
        part_bounds = np.append(starts, len(data))
        log_counts = np.log(np.repeat(counts, parts_per_word))
        piece_counts = np.zeros(len(self.log_weights))
        for start_part, end_part in pairwise(
            ragged.run_bounds(starts // _WINDOW_BYTES)
        ):
            bounds = part_bounds[start_part : end_part + 1]
            lattice = _Lattice(self, data[bounds[0] : bounds[-1]], bounds - bounds[0])
            forward = lattice.forward()
            backward = lattice.backward(
                log_counts[start_part:end_part] - forward[lattice.last_nodes]
            )
            edge_counts = np.exp(
                forward[lattice.sources]
                + lattice.log_weights
                + backward[lattice.targets]
            )
            piece_counts += np.bincount(lattice.pieces, edge_counts, len(piece_counts))
        return piece_counts


class _Lattice:
    """Segmentation lattices for a batch of words. Each step of a pass processes all edges that end at the same depth."""

    def __init__(self, model: SubwordModel, data: bytes, bounds: np.ndarray):
        byte_to_word = ragged.parent_indices(bounds).astype(np.int32)
        starts, ends, piece_ids = model.vocabulary.occurrences(
            data, bounds[1:][byte_to_word]
        )
        word_indices = byte_to_word[starts]
        depths = (ends - bounds[word_indices]).astype(
            np.min_scalar_type(np.diff(bounds).max())
        )
        order = np.argsort(depths, kind="stable")
        self._steps = [
            slice(*step) for step in pairwise(ragged.run_bounds(depths[order]).tolist())
        ]

        # A word of n bytes has n + 1 nodes, so a node ID is its byte offset plus its word index.
        self.sources = (starts + word_indices)[order]
        self.targets = (ends + word_indices)[order]
        self.first_nodes = bounds[:-1] + np.arange(len(bounds) - 1)
        self.last_nodes = self.first_nodes + np.diff(bounds)
        self.pieces = piece_ids[order]
        self.log_weights = model.log_weights[self.pieces]

    def forward(self) -> np.ndarray:
        """Return each node's forward score: the log total weight of all paths to it from its word's first node."""
        return self._sweep(
            self._steps,
            self.sources,
            self.targets,
            self._knowing(self.first_nodes, 0.0),
        )

    def continue_forward(self, prefix_scores: np.ndarray) -> np.ndarray:
        """Resume the forward pass for a single word, given ``prefix_scores`` for its leading nodes."""
        totals = self._knowing(np.arange(len(prefix_scores)), prefix_scores)
        return self._sweep(
            self._steps[len(prefix_scores) - 1 :], self.sources, self.targets, totals
        )

    def backward(self, final_scores: np.ndarray) -> np.ndarray:
        """Return the log total weight of all paths from each node to its word's last node, plus that word's final score."""
        return self._sweep(
            self._steps[::-1],
            self.targets,
            self.sources,
            self._knowing(self.last_nodes, final_scores),
        )

    def _knowing(self, nodes: np.ndarray, values: np.ndarray | float) -> np.ndarray:
        totals = np.full(self.last_nodes[-1] + 1, -np.inf)
        totals[nodes] = values
        return totals

    def _sweep(
        self,
        steps: list[slice],
        sources: np.ndarray,
        targets: np.ndarray,
        totals: np.ndarray,
    ) -> np.ndarray:
        for edges in steps:
            np.logaddexp.at(
                totals, targets[edges], totals[sources[edges]] + self.log_weights[edges]
            )
        return totals
