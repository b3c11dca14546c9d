"""Scaled MinHash (FracMinHash) text sketches, using only built-in Spark functions.

A sketch keeps every shingle hash in the lowest ``fraction`` of the hash range (Broder, 1997; Irber
et al., 2022). The same threshold applies to all texts, so sketch size grows with text size,
sketches can be merged, and containment (e.g. of a paragraph in a book) can be estimated from the
sketches alone. A text with ``n`` distinct shingles has an empty sketch with probability
``(1 - fraction) ** n``, so increase the fraction for sentence-length texts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmkin.llm.columns import WORD_PATTERN, evaluate_once, sanitize_text
from filmkin.operators.skew import look_up
from filmkin.workspace import spill

_HASH_RANGE = 1 << 63


@dataclass(frozen=True)
class Sketcher:
    """Builds text sketches. Sketches can be compared or merged only if their settings match."""

    fraction: float = 1 / 4
    shingle_words: int = 5

    def __post_init__(self):
        if not 0 < self.fraction <= 1 or self.shingle_words < 1:
            raise ValueError(
                "a sketch needs a fraction in (0, 1] and at least one word a shingle"
            )

    def sketch(self, text: Column | str = "text") -> Column:
        """Return the sorted distinct hashes below the threshold (empty for null or blank text)."""
        max_hash = int(self.fraction * _HASH_RANGE) - 1
        return merge(F.filter(self.hashes(text), lambda value: value <= max_hash))

    def hashes(self, text: Column | str = "text") -> Column:
        """Hash every shingle of the full lowercased text, including duplicates.

        A text shorter than ``shingle_words`` yields one shingle; null or blank text yields none.
        """

        def hash_shingles(words: Column) -> Column:
            n_shingles = F.greatest(F.size(words) - self.shingle_words + 1, F.lit(1))
            return F.transform(
                F.slice(words, 1, n_shingles),
                lambda _, index: F.shiftrightunsigned(
                    F.xxhash64(F.slice(words, index + 1, self.shingle_words)), 1
                ),
            )

        words = F.regexp_extract_all(
            F.lower(sanitize_text(text)), F.lit(WORD_PATTERN), 0
        )
        return evaluate_once(words, hash_shingles)


def merge(*sketches: Column | str) -> Column:
    """Return the sorted, deduplicated union of the given sketches."""
    return F.sort_array(F.array_distinct(F.concat(*sketches)))


def containment(query: Column | str, reference: Column | str) -> Column:
    """Estimate the fraction (0 to 1) of ``query`` shingles in ``reference`` from their sketches.

    An empty sketch is contained only in another empty sketch.
    """
    ratio = F.try_divide(F.size(F.array_intersect(query, reference)), F.size(query))
    return F.coalesce(ratio, (F.size(reference) == 0).cast("double"))


def sketch_to_hex(sketch: Column | str) -> Column:
    """Encode a sketch as a string with 16 lowercase hex digits per hash."""
    hex_hashes = F.transform(sketch, lambda value: F.lpad(F.hex(value), 16, "0"))
    return F.lower(F.array_join(hex_hashes, ""))


def with_sketches(
    df: DataFrame, sketcher: Sketcher = Sketcher(), **text_cols: str
) -> DataFrame:
    """Add a sketch column per keyword argument, e.g. ``with_sketches(docs, sketch="text")``.

    All rows are preserved, including duplicates, and existing columns with the same name are
    replaced. Empty input returns an empty DataFrame.
    """
    return df.withColumns(
        {name: sketcher.sketch(text_col) for name, text_col in text_cols.items()}
    )


def compute_corpus_containment(
    docs: DataFrame, corpus: DataFrame, sketcher: Sketcher = Sketcher()
) -> DataFrame:
    """Estimate how much of each document occurs anywhere in a corpus.

    Returns ``(doc_id, n_hashes, containment)``. The corpus is merged into one sketch held as a
    DataFrame, so it can be any size. Rows with the same ``doc_id``, including null, are treated as
    one document. Containment is null for a document with an empty sketch. Other columns are
    ignored, empty ``docs`` returns no rows, and an empty corpus matches nothing.
    """
    hash_col = F.explode_outer(sketcher.sketch()).alias("hash")
    doc_hashes = spill(docs.select("doc_id", hash_col).distinct())
    corpus_hashes = corpus.select(hash_col).distinct().withColumn("found", F.lit(True))
    return (
        look_up(doc_hashes, corpus_hashes, "hash", "left")
        .groupBy("doc_id")
        .agg(
            F.count("hash").alias("n_hashes"),
            F.try_divide(F.count("found"), F.count("hash")).alias("containment"),
        )
    )
