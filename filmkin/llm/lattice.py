"""Subword lattices that sum over all segmentations of a word by dynamic programming.

Under a unigram model the probability of a word is the sum, over its segmentations, of the product
of their pieces' probabilities (Kudo, ACL 2018). Words are processed as UTF-8 bytes, one byte
position per step, vectorized across all words in a batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property
from itertools import chain

import ahocorasick
import numpy as np


class Vocabulary:
    """Indexed subword pieces. Includes every single byte, so any word can be segmented."""

    def __init__(self, pieces: Iterable[bytes]):
        self.pieces = sorted({*pieces, *(bytes([code]) for code in range(256))})
        self.sizes = np.array([len(piece) for piece in self.pieces])

    def __len__(self) -> int:
        return len(self.pieces)

    def __reduce__(self):
        return Vocabulary, (self.pieces,)

    def occurrences(self, text: bytes) -> np.ndarray:
        """Return all piece matches as two rows: inclusive end offsets (ascending) and piece IDs."""
        matches = self._automaton.iter(text.decode("latin-1"))
        return np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece_id, piece in enumerate(self.pieces):
            automaton.add_word(piece.decode("latin-1"), piece_id)
        automaton.make_automaton()
        return automaton


class Lattice:
    """Segmentation lattice over one or more space-prefixed words, with an edge per piece match."""

    def __init__(self, vocabulary: Vocabulary, words: Sequence[bytes]):
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        self._word_ends = np.cumsum(sizes) - 1
        self._n_bytes = sizes.sum()
        depth = np.arange(self._n_bytes) - np.repeat(self._word_ends - sizes, sizes)

        dst, piece = vocabulary.occurrences(b" " + b" ".join(words))
        within_word = np.flatnonzero(vocabulary.sizes[piece] <= depth[dst])
        sort_keys = depth.astype(np.min_scalar_type(sizes.max()))
        edges = within_word[np.argsort(sort_keys[dst[within_word]], kind="stable")]
        dst, piece = dst[edges], piece[edges]
        # Offset of the byte before each edge, or the sentinel slot -1 if the edge starts a word.
        src = np.where(
            vocabulary.sizes[piece] < depth[dst], dst - vocabulary.sizes[piece], -1
        )
        self._edges = np.array([src, dst, piece])
        self._cuts = np.flatnonzero(np.diff(depth[dst], prepend=0, append=0))

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return ``(n_words, n_models)`` log likelihoods for ``(n_pieces, n_models)`` input."""
        return self._forward(log_probs)[self._word_ends]

    def expected_counts(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's count over all segmentations, weighted by their probability."""
        forward = self._forward(log_probs)
        counts = np.zeros(len(log_probs))
        flow = np.zeros(self._n_bytes + 1)
        flow[self._word_ends] = word_counts
        for src, dst, piece in self._steps(-1):
            edge_flow = flow[dst] * np.exp(
                forward[src] + log_probs[piece] - forward[dst]
            )
            flow[src] += edge_flow
            np.add.at(counts, piece, edge_flow)
        return counts

    def _steps(self, direction: int = 1) -> Iterator[np.ndarray]:
        """Yield edges grouped by their end position within the word, ascending by default."""
        for i in range(len(self._cuts) - 1)[::direction]:
            yield self._edges[:, self._cuts[i] : self._cuts[i + 1]]

    def _forward(self, log_probs: np.ndarray) -> np.ndarray:
        """Return the log probability of the word prefix ending at each byte (inclusive)."""
        forward = np.zeros((self._n_bytes + 1, *log_probs.shape[1:]))
        for src, dst, piece in self._steps():
            group_starts = np.flatnonzero(np.diff(dst, prepend=-1))
            path_scores = forward[src] + log_probs[piece]
            forward[dst[group_starts]] = np.logaddexp.reduceat(
                path_scores, group_starts
            )
        return forward
