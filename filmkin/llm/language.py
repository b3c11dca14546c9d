"""Language identification with unigram models over a fixed vocabulary of subword pieces.

Each language has its own probability distribution over the same pieces. A text's likelihood under
each language is summed over all segmentations of its words, so no single tokenization is favored,
and the language is chosen by Bayes' rule. The probabilities are fitted by expectation maximization
(EM) over the word counts of all training examples.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmkin.llm.columns import sanitize_text
from filmkin.llm.lattice import Lattice, Vocabulary
from filmkin.llm.tasks import (
    Batches,
    as_list,
    map_batches,
    map_texts,
    slice_by_bytes,
    iter_text_slices,
)
from filmkin.llm.tokenizer import Tokenizer
from filmkin.llm.words import (
    WordMemo,
    DictionaryEncodedWords,
    normalize_letters,
    split_words,
)
from filmkin.workspace import spill

UNDETERMINED = "und"

# Fraction of each language's probability mass spread uniformly, so no piece has zero probability.
_SMOOTHING = 1e-3

# A text is out of distribution if its per-character surprisal exceeds this multiple of the training
# data's, even after allowing for a few unseen pieces, such as a name in a short text.
_MAX_SURPRISAL = 2
_OUTLIER_PIECES = 2

_BYTES_PER_LATTICE = 48 << 10


@dataclass(frozen=True)
class LanguageModel:
    """Unigram language identifier. ``log_probs`` has shape ``(n_pieces, n_languages)``."""

    languages: tuple[str, ...]
    vocabulary: Vocabulary
    log_probs: np.ndarray

    def identify(
        self, text: Column | str = "text", *, reject_foreign: bool = False
    ) -> Column:
        """Return a struct of the full text's most likely ``lang`` and its probability, ``score``.

        The prior is uniform, and ties are broken alphabetically. The result is ``und`` with score
        0 if the text is null or has no letters, or if the model has no languages. Only trained
        languages are compared, so text in any other language is assigned the closest one and may
        score high. With ``reject_foreign``, text that fits the trained languages far worse than
        the training data did is also labeled ``und``.
        """
        if not self.languages:
            return F.struct(
                F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score")
            )
        kernel = partial(self._identify, reject_foreign=reject_foreign)
        return map_texts(kernel, "struct<lang: string, score: double>", text)

    def _identify(self, texts: pa.Array, reject_foreign: bool) -> pa.Array:
        words, word_scores = self._memo.look_up(normalize_letters(texts))
        columns = word_scores.flatten().to_numpy().reshape(-1, len(self.languages)).T
        text_ids = words.owners()
        totals = np.array(
            [np.bincount(text_ids, col[words.index], len(texts)) for col in columns]
        )
        confidence = 1 / np.exp(totals - totals.max(axis=0)).sum(axis=0)
        is_valid = pc.match_substring_regex(texts, r"\pL")
        if reject_foreign:
            is_valid = pc.and_(is_valid, pa.array(self._reach_floor(words, columns)))
        predicted = pa.array(self.languages).take(totals.argmax(axis=0))
        return pa.StructArray.from_arrays(
            [
                pc.if_else(is_valid, predicted, UNDETERMINED),
                pc.if_else(is_valid, confidence, 0.0),
            ],
            ["lang", "score"],
        )

    def _reach_floor(
        self, words: DictionaryEncodedWords, word_scores: np.ndarray
    ) -> np.ndarray:
        """Return a boolean mask of the texts that meet the minimum log likelihood.

        Each word is scored in its best-fitting language, so mixed-language texts can pass.
        """
        lengths = pc.utf8_length(words.distinct).to_numpy() + 1
        margins = (word_scores - np.outer(self._floors, lengths)).max(axis=0)
        totals = np.bincount(
            words.owners(), margins[words.index], len(words.offsets) - 1
        )
        return totals >= _OUTLIER_PIECES * np.log(_SMOOTHING / len(self.vocabulary))

    @cached_property
    def _floors(self) -> np.ndarray:
        """Each language's minimum log likelihood per character, from its piece probabilities."""
        pieces = self.vocabulary.pieces
        probs = np.exp(self.log_probs)
        char_counts = np.array(
            [sum(byte >> 6 != 0b10 for byte in piece) for piece in pieces]
        )
        return (
            _MAX_SURPRISAL
            * (probs * self.log_probs).sum(axis=0)
            / (char_counts @ probs)
        )

    @cached_property
    def _memo(self) -> WordMemo:
        vocabulary = self.vocabulary
        log_probs = self.log_probs

        def log_likelihoods(words: pa.Array) -> pa.Array:
            lattices = (lattice for lattice, _ in _iter_lattices(vocabulary, words))
            rows = [
                log_probs[:0],
                *(lattice.log_likelihoods(log_probs) for lattice in lattices),
            ]
            values = np.concatenate(rows, axis=None, dtype=np.float32)
            return pa.FixedSizeListArray.from_arrays(values, log_probs.shape[1])

        return WordMemo(lambda words: log_likelihoods(words.cast(pa.binary())))


def fit_language_model(
    docs: DataFrame, tokenizer: Tokenizer, *, passes: int = 3, max_languages: int = 256
) -> LanguageModel:
    """Fit a model over the tokenizer's pieces on the full ``text`` of rows with non-null ``lang``.

    Duplicate rows count each time. Languages whose texts contain no letters are omitted. The model
    stores one parameter per language and piece, so exceeding ``max_languages`` raises
    ``ValueError``. Other columns are ignored, and empty input returns a model with no languages.
    """
    vocabulary = Vocabulary(piece.encode() for piece in tokenizer.pieces())
    examples = docs.filter("lang IS NOT NULL").select(
        "lang", sanitize_text().alias("text")
    )
    word_counts = spill(
        map_batches(examples, _count_words, "lang string, word binary, n bigint")
        .groupBy("lang", "word")
        .agg(F.sum("n").alias("n"))
    )
    language_rows = (
        word_counts.select("lang").distinct().limit(max_languages + 1).collect()
    )
    if len(language_rows) > max_languages:
        raise ValueError(f"the examples have more than {max_languages} languages")

    languages = tuple(sorted(row.lang for row in language_rows))
    uniform = np.full((len(vocabulary), len(languages)), -np.log(len(vocabulary)))
    model = LanguageModel(languages, vocabulary, uniform)
    for _ in range(passes if languages else 0):
        model = _run_em_step(model, word_counts)
    return model


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows whose ``text`` is in one of ``languages`` (default: all the model's languages).

    Drops texts that have no letters, score below ``min_score``, or fit no trained language, such
    as gibberish or text in an unseen language. If the model has no languages, every text containing
    a letter is kept. Rows are evaluated independently, other columns pass through, and empty input
    returns no rows.
    """
    if not model.languages:
        return docs.filter(sanitize_text().rlike(r"\p{L}"))
    prediction = model.identify(reject_foreign=True)
    allowed = model.languages if languages is None else languages
    return docs.filter(
        prediction["lang"].isin(*allowed) & (prediction["score"] >= min_score)
    )


def _run_em_step(model: LanguageModel, word_counts: DataFrame) -> LanguageModel:
    """Run one EM iteration: aggregate expected piece counts and normalize them to probabilities."""
    schema = "piece bigint, language bigint, uses double"
    expected = (
        map_batches(word_counts, partial(_count_pieces, model), schema)
        .groupBy("piece", "language")
        .agg(F.sum("uses"))
        .toArrow()
    )
    piece, language, totals = (column.to_numpy() for column in expected.columns)
    counts = np.zeros_like(model.log_probs)
    counts[piece, language] = totals
    probs = (1 - _SMOOTHING) * counts / counts.sum(axis=0) + _SMOOTHING / len(counts)
    return LanguageModel(model.languages, model.vocabulary, np.log(probs))


def _iter_lattices(
    vocabulary: Vocabulary, words: pa.Array
) -> Iterator[tuple[Lattice, slice]]:
    """Yield each lattice with the slice of ``words`` it covers. Long words are never split."""
    chunks = slice_by_bytes(words, _BYTES_PER_LATTICE) if len(words) else ()
    return ((Lattice(vocabulary, as_list(words[chunk])), chunk) for chunk in chunks)


def _group_by_language(batches: Batches) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        for language in as_list(batch["lang"].unique()):
            yield language, batch.filter(pc.equal(batch["lang"], language))


def _count_words(batches: Batches) -> Batches:
    for language, docs in _group_by_language(batches):
        for chunk in iter_text_slices(docs["text"]):
            words = split_words(normalize_letters(docs["text"][chunk]))
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(words.distinct)),
                    "word": words.distinct.cast(pa.binary()),
                    "n": np.bincount(words.index),
                }
            )


def _count_pieces(model: LanguageModel, batches: Batches) -> Batches:
    counts = np.zeros_like(model.log_probs)
    for language, words in _group_by_language(batches):
        column = model.languages.index(language)
        for lattice, chunk in _iter_lattices(model.vocabulary, words["word"]):
            word_counts = words["n"][chunk].to_numpy()
            counts[:, column] += lattice.expected_counts(
                model.log_probs[:, column], word_counts
            )
    piece, language = np.nonzero(counts)
    yield pa.record_batch(
        {"piece": piece, "language": language, "uses": counts[piece, language]}
    )
