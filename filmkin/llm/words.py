"""Tokenize and dictionary-encode batches of text so each distinct word is processed once."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_EMPTY_WORDS = pa.array([], pa.string())


class DictionaryEncodedWords(NamedTuple):
    """Text ``i`` consists of the words ``distinct[index[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    index: np.ndarray
    offsets: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the position of the source text for each entry of ``index``."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def split_words(
    texts: pa.Array, vocabulary: pa.Array = _EMPTY_WORDS
) -> DictionaryEncodedWords:
    """Split on ASCII whitespace. Words in ``vocabulary`` must be distinct and keep their indices."""
    words, offsets = _split_and_flatten(texts)
    if not len(words):
        return DictionaryEncodedWords(vocabulary, np.zeros(0, np.int32), offsets)
    encoded = pa.chunked_array([vocabulary, words]).dictionary_encode().chunks[-1]
    return DictionaryEncodedWords(
        encoded.dictionary, encoded.indices.to_numpy(), offsets
    )


def _split_and_flatten(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    tokens = pc.ascii_split_whitespace(texts)
    is_nonempty = pc.not_equal(tokens.values, "")
    offsets = tokens.offsets.to_numpy()
    empty_indices = pc.indices_nonzero(pc.invert(is_nonempty)).to_numpy()
    return tokens.values.filter(is_nonempty), offsets - np.searchsorted(
        empty_indices, offsets
    )


def normalize_letters(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and replace everything except Unicode letters and marks with spaces."""
    return pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM ]+", " ")


class WordMemo:
    """Caches the result of ``compute`` per word, up to ``capacity`` bytes of words and results.

    Frequent words tend to appear early, so a full cache evicts the newest quarter of its entries.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], capacity: int = 28 << 20
    ):
        self._compute = compute
        self._capacity = capacity
        self._words = _EMPTY_WORDS
        self._results = compute(_EMPTY_WORDS)

    def look_up(self, texts: pa.Array) -> tuple[DictionaryEncodedWords, pa.Array]:
        """Return the encoded words of ``texts`` and one result per ``distinct`` entry."""
        while self._words.nbytes + self._results.nbytes > self._capacity and len(
            self._words
        ):
            n_retained = len(self._words) * 3 // 4
            self._words, self._results = (
                self._words[:n_retained],
                self._results[:n_retained],
            )
        words = split_words(texts, self._words)
        new_results = self._compute(words.distinct[len(self._words) :])
        self._words, self._results = words.distinct, pa.concat_arrays(
            [self._results, new_results]
        )
        return words, self._results
