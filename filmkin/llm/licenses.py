"""Detect short license notices in text, tolerating typos and OCR errors.

A notice that allows ``k`` edits is split into ``k + 1`` seeds, at least one of which must match
exactly (Wu and Manber, 1992). One pass over a text finds all seeds, and the ``regex`` library's
fuzzy matching runs only on a small window around each.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from filmkin.llm.tasks import as_list, map_texts

# Words consist of ASCII letters, digits and any non-ASCII characters; only A to Z are lowercased.
_WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_NORMALIZATION_TABLE = bytes(
    code if _WORD_PATTERN.match(chr(code)) else ord(" ") for code in range(256)
).lower()

_MATCH_TYPE = pa.struct(
    {
        "word": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "label": pa.string(),
        "phrase": pa.string(),
        "edits": pa.int32(),
    }
)
_SCAN_RESULT_TYPE = pa.struct({"n_words": pa.int64(), "matches": pa.list_(_MATCH_TYPE)})


def _split_normalized_words(text: str) -> list[bytes]:
    return text.encode().translate(_NORMALIZATION_TABLE).split()


@dataclass(frozen=True)
class LicenseNotice:
    """A lowercase ``phrase`` to search for and the ``label`` assigned to matching texts.

    Up to ``max_edits`` characters may be inserted, deleted or replaced, but the words in ``intact``
    must match exactly, because they distinguish this license from similarly named ones.
    """

    label: str
    phrase: str
    max_edits: int = 0
    intact: tuple[str, ...] = ()

    def __post_init__(self):
        if b" ".join(_split_normalized_words(self.phrase)).decode() != self.phrase:
            raise ValueError(
                f"{self.phrase!r} is not lower-case words between single spaces"
            )
        if not 0 <= self.max_edits < len(self.phrase):
            raise ValueError(f"{self.phrase!r} cannot have {self.max_edits} edits")

    def seeds(self) -> Iterator[tuple[int, str]]:
        """Split the phrase into ``(offset, seed)`` pairs. Every match contains an unedited seed."""
        n_seeds = self.max_edits + 1
        boundaries = (len(self.phrase) * i // n_seeds for i in range(n_seeds + 1))
        return ((start, self.phrase[start:end]) for start, end in pairwise(boundaries))


# Standard wording of common licenses and rights reservations.
LICENSE_NOTICES = (
    LicenseNotice("agpl", "gnu affero general public license", 3),
    LicenseNotice("all-rights-reserved", "all rights reserved", 1),
    LicenseNotice("apache-2", "apache license version 2", 2, ("2",)),
    LicenseNotice("bsd", "redistribution and use in source and binary forms", 3),
    LicenseNotice("cc-by-nc", "cc by nc"),
    LicenseNotice("cc-by-nc", "creative commons attribution noncommercial", 3),
    LicenseNotice("cc-by-sa", "cc by sa"),
    LicenseNotice("cc-by-sa", "creative commons attribution sharealike", 3),
    LicenseNotice("cc0", "cc0 1 0 universal", 1, ("cc0",)),
    LicenseNotice("gpl", "gnu general public license", 2),
    LicenseNotice("lgpl", "gnu lesser general public license", 3),
    LicenseNotice("mit", "permission is hereby granted free of charge", 3),
    LicenseNotice("mit", "under the mit license", 2, ("mit",)),
    LicenseNotice("mpl", "mozilla public license", 2),
)


def scan_license_notices(
    docs: DataFrame, notices: Sequence[LicenseNotice] = LICENSE_NOTICES
) -> DataFrame:
    """Return ``(doc_id, n_words, matches, labels, score)`` for every row of ``docs``.

    Case, punctuation and line breaks between words do not count as edits, and only whole words
    match. ``matches`` lists, in order, each match's first ``word`` index (zero-based), ``start``
    and ``end`` code point offsets in the original text, ``label``, ``phrase`` and ``edits``.
    Exact matches are always included; a fuzzy match is included only if no closer match of the same
    notice overlaps it. ``labels`` are distinct and sorted. ``score`` is
    ``1 - edits / len(phrase)`` for the best match, or 0 if there is none.

    Texts are scanned in full regardless of length; null text has no words. Rows with a null or
    duplicate ``doc_id`` are scanned normally. Other columns are ignored, and empty input returns no
    rows.
    """
    if not notices:
        raise ValueError("at least one notice is needed")
    result = map_texts(
        _LicenseScanner(tuple(notices)),
        from_arrow_type(_SCAN_RESULT_TYPE).simpleString(),
    )
    scores = F.transform(
        "matches", lambda match: 1 - match["edits"] / F.length(match["phrase"])
    )
    return (
        docs.select("doc_id", result.alias("found"))
        .select("doc_id", "found.*")
        .withColumn("labels", distinct_labels(F.col("matches")))
        .withColumn("score", F.coalesce(F.array_max(scores), F.lit(0.0)))
    )


def distinct_labels(matches: Column) -> Column:
    """Return the sorted distinct labels of an array of matches."""
    return F.sort_array(F.array_distinct(matches["label"]))


@dataclass
class _LicenseScanner:
    notices: tuple[LicenseNotice, ...]

    def __call__(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [self._scan(text) for text in as_list(texts)], _SCAN_RESULT_TYPE
        )

    @cached_property
    def _seeds(self) -> ahocorasick.Automaton:
        """Automaton mapping each seed to its notices and its inclusive end offset in each."""
        automaton = ahocorasick.Automaton()
        for notice in self.notices:
            for start, seed in notice.seeds():
                entry = notice, start + len(seed) - 1
                automaton.add_word(seed, [*automaton.get(seed, ()), entry])
        automaton.make_automaton()
        return automaton

    @cached_property
    def _patterns(self) -> dict[LicenseNotice, list[regex.Pattern]]:
        """Whole-word fuzzy patterns for each notice, indexed by the number of edits allowed."""
        return {
            notice: [
                regex.compile(f" ({regex.escape(notice.phrase)}){{e<={edits}}} ")
                for edits in range(notice.max_edits + 1)
            ]
            for notice in self.notices
        }

    def _scan(self, text: str) -> tuple[int, list[tuple]]:
        words = _split_normalized_words(text)
        line = f" {b' '.join(words).decode()} "
        hits = self._seeds.iter(line)
        candidates = {
            (notice, end - offset)
            for end, entries in hits
            for notice, offset in entries
        }
        verified = {
            match
            for candidate in candidates
            if (match := self._verify(line, *candidate))
        }
        return len(words), sorted(_locate(verified, text)) if verified else []

    def _verify(self, line: str, notice: LicenseNotice, start: int) -> tuple | None:
        """Return ``(edits, start, end, notice)`` for the best match near ``start``, or None."""
        margin = notice.max_edits + 1
        window = max(0, start - margin), start + len(notice.phrase) + margin
        for edits, pattern in enumerate(self._patterns[notice]):
            match = pattern.search(line, *window)
            if match and all(f" {word} " in match[0] for word in notice.intact):
                return edits, match.start() + 1, match.end() - 1, notice
        return None


def _locate(matches: set[tuple], text: str) -> Iterator[tuple]:
    """Map matches from the normalized line back to ``text``, dropping redundant fuzzy matches."""
    spans = [word.span() for word in _WORD_PATTERN.finditer(text)]
    word_starts = list(accumulate((end - start + 1 for start, end in spans), initial=1))
    covered = set()
    for edits, start, end, notice in sorted(matches, key=lambda match: match[:3]):
        first, last = (
            bisect_right(word_starts, offset) - 1 for offset in (start, end - 1)
        )
        matched_words = {(notice, word) for word in range(first, last + 1)}
        if edits == 0 or covered.isdisjoint(matched_words):
            covered |= matched_words
            yield first, spans[first][0], spans[last][
                1
            ], notice.label, notice.phrase, edits
