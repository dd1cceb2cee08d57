"""Word segmentation lattices over a fixed byte-level vocabulary, marginalised with the forward algorithm.

Words are prefixed with a space to match the vocabulary's pieces. No piece spans that boundary, so the probability of
a text is the product of its word probabilities, and each distinct word is scored only once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import get_offsets_and_bytes
from tallyhouse.llm.words import LETTERS

# Expected counts are fixed-point integers with this scale, so their sums do not depend on the order of addition.
COUNT_SCALE = 1 << 16

_NONE = -1


class PieceTrie:
    """A reversed trie (last byte first) of the vocabulary pieces that can occur in a lower-case word."""

    def __init__(self, vocabulary: Iterable[bytes]) -> None:
        candidates = {*vocabulary, *(bytes([byte]) for byte in range(256))}
        word_pieces = (
            piece
            for piece in candidates
            if piece.translate(LETTERS) == piece and b" " not in piece[1:]
        )
        self.spellings = sorted(word_pieces)
        self.lengths = np.array([len(piece) for piece in self.spellings])
        suffixes = sorted(
            {piece[start:] for piece in self.spellings for start in range(len(piece))}
        )
        suffix_to_state = {suffix: state for state, suffix in enumerate(suffixes)} | {
            b"": _NONE
        }
        piece_to_id = {
            piece: piece_id for piece_id, piece in enumerate(self.spellings)
        } | {b"": _NONE}
        self._steps = pd.Index(
            [suffix_to_state[suffix[1:]] * 256 + suffix[0] for suffix in suffixes]
        )
        self._piece_at = np.array(
            [piece_to_id.get(suffix, _NONE) for suffix in suffixes]
        )
        # Suffix links: for each piece, the id of its longest proper suffix that is also a piece.
        self.shorter = np.array(
            [
                next(
                    piece_to_id[piece[start:]]
                    for start in range(1, len(piece) + 1)
                    if piece[start:] in piece_to_id
                )
                for piece in self.spellings
            ]
        )

    def __len__(self) -> int:
        return len(self.spellings)

    def longest_ending(self, data: np.ndarray) -> np.ndarray:
        """Return the id of the longest piece ending at each byte. The first byte must not occur in any piece."""
        longest = np.full(len(data), _NONE)
        ends = np.arange(len(data))
        states = np.full(len(data), _NONE)
        depth = 0
        while len(ends):
            states = self._steps.get_indexer(states * 256 + data[ends - depth])
            ends = ends[states != _NONE]
            states = states[states != _NONE]
            depth = depth + 1
            piece_ids = self._piece_at[states]
            longest[ends[piece_ids != _NONE]] = piece_ids[piece_ids != _NONE]
        return longest


class Lattice:
    """The segmentation lattice for a batch of words, with a node before each word and one after each of its bytes."""

    def __init__(self, pieces: PieceTrie, words: pa.Array) -> None:
        offsets, data = get_offsets_and_bytes(
            pc.binary_join_element_wise(b"\0", words.cast(pa.binary()), b" ")
        )
        self.nodes = len(data)
        self._pieces = pieces
        self._longest = pieces.longest_ending(np.frombuffer(data, np.uint8))
        self._firsts = offsets[:-1]
        self._lasts = offsets[1:] - 1

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalised over segmentations, for each row of ``log_probabilities``."""
        return self._forward(log_probabilities).take(self._lasts, axis=1)

    def expected_counts(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece across all words, scaled by ``COUNT_SCALE``."""
        (forward,) = self._forward(log_probabilities[None])
        node_mass = np.zeros(self.nodes)
        counts = np.zeros(len(self._pieces), np.int64)
        node_mass[self._lasts] = word_counts * float(COUNT_SCALE)
        for layer in reversed(list(self._layers())):
            for starts, ends, piece_ids in self._edges_into(layer):
                edge_mass = node_mass[ends] * np.exp(
                    forward[starts] + log_probabilities[piece_ids] - forward[ends]
                )
                node_mass[starts] += edge_mass
                np.add.at(counts, piece_ids, np.rint(edge_mass).astype(np.int64))
        return counts

    def _forward(self, log_probabilities: np.ndarray) -> np.ndarray:
        forward_scores = np.zeros((len(log_probabilities), self.nodes))
        for layer in self._layers():
            for edge_rank, (starts, ends, piece_ids) in enumerate(
                self._edges_into(layer)
            ):
                for forward, piece_log_probs in zip(
                    forward_scores, log_probabilities, strict=True
                ):
                    path_scores = forward[starts] + piece_log_probs[piece_ids]
                    forward[ends] = (
                        _log_add_exp(forward[ends], path_scores)
                        if edge_rank
                        else path_scores
                    )
        return forward_scores

    def _layers(self) -> Iterator[np.ndarray]:
        """Yield the nodes after the first byte of every word, then those after the second, and so on."""
        nodes, last_nodes = self._firsts + 1, self._lasts
        while len(nodes):
            yield nodes
            nodes, last_nodes = (
                nodes[nodes < last_nodes] + 1,
                last_nodes[nodes < last_nodes],
            )

    def _edges_into(
        self, ends: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the start nodes, end nodes and piece ids of the edges into each node, from longest to shortest."""
        piece_ids = self._longest[ends]
        while len(ends):
            yield ends - self._pieces.lengths[piece_ids], ends, piece_ids
            piece_ids = self._pieces.shorter[piece_ids]
            ends = ends[piece_ids != _NONE]
            piece_ids = piece_ids[piece_ids != _NONE]


def _log_add_exp(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute ``numpy.logaddexp`` using operations that numpy vectorises."""
    return np.maximum(left, right) + np.log1p(np.exp(-np.abs(left - right)))
