"""Group the spelling variants of a word under its most frequent form.

To avoid pairwise comparison, each word's edits are generated as hashes and probed against
broadcast Bloom filters of the vocabulary. Only the few candidates that pass are shuffled, and a
join with the vocabulary removes the false positives.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmkin.llm.bloom import LengthBloomFilters
from filmkin.llm.columns import sanitize_text
from filmkin.llm.hashing import ODD_BASE
from filmkin.llm.tasks import Batches, as_list, map_batches, map_values
from filmkin.operators.skew import look_up
from filmkin.sources.store import Output
from filmkin.sources.tables import empty_df
from filmkin.workspace import spill, spill_counted, task_count

# Matches a sequence of ASCII letters and characters from the upper quarter of Latin-1.
LATIN_WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"

# Gives a Bloom filter false positive rate of about 1 in 3,000.
BITS_PER_WORD = 32
MAX_FILTER_BYTES = 16 << 20

_LETTERS_PER_CHUNK = 1 << 16
_CANDIDATE_SCHEMA = "id bigint, key bigint"


def extract_words(docs: DataFrame, pattern: str = LATIN_WORD_PATTERN) -> DataFrame:
    """Return ``(doc_id, word)`` for every match in the full ``text``, lowercasing only A to Z.

    Null and empty texts produce no words, and duplicate rows produce duplicate words. Other
    columns are ignored. Empty input returns an empty DataFrame.
    """
    matches = F.explode_outer(F.regexp_extract_all(sanitize_text(), F.lit(pattern), 0))
    matches_df = docs.select("doc_id", matches.alias("run")).filter("run IS NOT NULL")
    return matches_df.select("doc_id", _lower_ascii(F.col("run")).alias("word"))


def count_words(
    occurrences: DataFrame, min_length: int = 5, min_count: int = 3
) -> DataFrame:
    """Return ``(word, n)`` for non-null words meeting the minimum count and code point length."""
    counts_df = occurrences.groupBy("word").agg(F.count("*").alias("n"))
    return counts_df.filter(
        (F.col("n") >= min_count) & (F.length("word") >= min_length)
    )


def find_one_edit_pairs(
    vocabulary: DataFrame,
    *,
    bits_per_word: float = BITS_PER_WORD,
    max_broadcast_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Return ``(word, n, near, near_n)`` for all word pairs at edit distance 1, in both directions.

    An edit inserts, deletes or substitutes one code point. The Bloom filters use ``bits_per_word``
    and are broadcast in groups of at most ``max_broadcast_bytes``; neither setting affects the
    result. The vocabulary is handled as in :func:`group_variants`.
    """
    if bits_per_word <= 0 or max_broadcast_bytes < 8:
        raise ValueError(
            "the filters need some bits for each word, and room for one block"
        )
    return _join_one_edit_pairs(
        _index_vocabulary(vocabulary), bits_per_word, max_broadcast_bytes
    )


def group_variants(vocabulary: DataFrame, min_frequency_ratio: float = 2) -> DataFrame:
    """Return ``(word, form, root, n, n_near, form_n)`` for each word in a ``(word, n)`` table.

    ``n_near`` counts a word's neighbours from :func:`find_one_edit_pairs`. The most frequent one
    becomes its ``form`` if it is at least ``min_frequency_ratio`` times as frequent as the word,
    with ties going to the first in code point order. Otherwise ``form`` and ``form_n`` are null.
    ``root`` is the word reached by following ``form`` transitively.

    Rows with a null or empty word or without a positive count are ignored, and counts of duplicate
    words are summed. Words may have any length. Other columns are ignored. Empty input returns an
    empty DataFrame.
    """
    if min_frequency_ratio <= 1:
        raise ValueError("a form must be more common than its variant")
    words = _index_vocabulary(vocabulary)
    most_frequent = F.min(
        F.struct((-F.col("near_n")).alias("rarity"), "near", "near_n")
    )
    neighbours_df = (
        _join_one_edit_pairs(words)
        .groupBy("word")
        .agg(F.count("*").alias("n_near"), most_frequent.alias("best"))
    )
    form = F.when(
        F.col("best.near_n") >= min_frequency_ratio * F.col("n"), F.col("best")
    )
    forms_df = spill(
        words.join(neighbours_df, "word", "left").select(
            "word",
            form["near"].alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            form["near_n"].alias("form_n"),
        )
    )
    return forms_df.join(_resolve_roots(forms_df), "word", "left").select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def _lower_ascii(word: Column) -> Column:
    translated = F.translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(word) == F.length(word), F.lower(word)).otherwise(
        translated
    )


def _index_vocabulary(vocabulary: DataFrame) -> DataFrame:
    """Materialize ``(id, word, n, length, key)``, where ``key`` is the word's hash."""
    return spill(
        vocabulary.select(
            sanitize_text("word").alias("word"), F.col("n").cast("bigint")
        )
        .filter("word != '' AND n > 0")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
        .select(
            F.monotonically_increasing_id().alias("id"),
            "*",
            F.length("word").alias("length"),
            map_values(_hash_words, "bigint", F.col("word")).alias("key"),
        )
    )


def _join_one_edit_pairs(
    words: DataFrame,
    bits_per_word: float = BITS_PER_WORD,
    max_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    spark = words.sparkSession
    # Safe to collect: there are fewer than sqrt(2 * total characters) distinct lengths, and the
    # alphabet is bounded by Unicode.
    length_counts = dict(words.groupBy("length").count().collect())
    alphabet = (
        map_batches(words.select("word"), _collect_alphabet, "code bigint")
        .distinct()
        .toArrow()
    )
    letters = alphabet["code"].to_numpy().astype(np.uint64)

    candidates_table = Output(spark, exclusive=True).table("positives")
    for filter_group in LengthBloomFilters.plan(
        length_counts, bits_per_word, max_bytes
    ):
        probe_df = words.filter(
            F.col("length").between(
                min(filter_group.shards), max(filter_group.shards) + 1
            )
        )
        repartitioned_df = probe_df.select("id", "word").repartition(
            task_count(spark), "id"
        )
        kernel = partial(_probe_edits, filter_group.filled(words), letters)
        candidates_table.append(
            map_batches(repartitioned_df, kernel, _CANDIDATE_SCHEMA)
        )

    candidates_df = (
        candidates_table.read() if length_counts else empty_df(spark, _CANDIDATE_SCHEMA)
    )
    reversed_pair = "struct(near AS word, near_n AS n, word AS near, n AS near_n)"
    return (
        candidates_df.join(
            words.selectExpr("key", "word AS near", "n AS near_n"), "key"
        )
        .join(words.select("id", "word", "n"), "id")
        .filter(F.levenshtein("word", "near", 1) == 1)
        .selectExpr(f"inline(array(struct(word, n, near, near_n), {reversed_pair}))")
    )


def _resolve_roots(forms_df: DataFrame) -> DataFrame:
    """Return ``(word, root)`` for words with a form. Pointer jumping doubles the hops each pass."""
    roots_df = forms_df.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        next_hop_df = look_up(roots_df, roots_df.toDF("root", "beyond"), "root")
        updated_df, n_updated = spill_counted(
            next_hop_df.selectExpr("word", "beyond AS root")
        )
        if not n_updated:
            return roots_df
        roots_df = spill(
            roots_df.join(updated_df, "word", "left_anti").unionByName(updated_df)
        )


def _group_by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield equal-length words in chunks: their indices and a row of code points + 1 per word."""
    lengths = pc.utf8_length(words).to_numpy()
    for length in np.unique(lengths).tolist():
        indices, chunk_size = np.flatnonzero(lengths == length), max(
            1, _LETTERS_PER_CHUNK // length
        )
        for chunk in (
            indices[n : n + chunk_size] for n in range(0, len(indices), chunk_size)
        ):
            codes = np.frombuffer(
                "".join(as_list(words.take(chunk))).encode("utf-32-le"), "<u4"
            )
            yield chunk, codes.reshape(-1, length).astype(np.uint64) + 1


def _hash_powers(length: int) -> np.ndarray:
    """Return the positional weights of a polynomial hash, so an edit is hashed in constant time."""
    return np.cumprod(np.full(length, ODD_BASE, np.uint64))


def _hash_words(words: pa.Array) -> pa.Array:
    keys = np.zeros(len(words), np.uint64)
    for indices, codes in _group_by_length(words):
        keys[indices] = codes @ _hash_powers(codes.shape[1])
    return pa.array(keys.view(np.int64))


def _collect_alphabet(batches: Batches) -> Batches:
    seen = set()
    for batch in batches:
        for _, codes in _group_by_length(batch["word"]):
            seen.update(np.unique(codes).tolist())
    yield pa.record_batch({"code": pa.array(seen, pa.int64())})


def _generate_edits(
    codes: np.ndarray, letters: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield batches of edits as (edited length, row indices in ``codes``, hash keys).

    Each pair only needs to be found in one direction, so this generates only deletions and
    substitutions with a higher code point.
    """
    length = codes.shape[1]
    row_indices = np.arange(len(codes)).repeat(length)
    powers = _hash_powers(length)
    terms = codes * powers
    cumulative = np.cumsum(terms, axis=1)
    prefix = cumulative - terms
    suffix = cumulative[:, -1:] - cumulative
    yield length - 1, row_indices, (prefix + suffix * pow(ODD_BASE, -1, 2**64)).ravel()
    for letter in letters:
        mask = codes < letter
        yield length, row_indices[mask.ravel()], (prefix + suffix + letter * powers)[
            mask
        ]


def _probe_edits(
    filters: LengthBloomFilters, letters: np.ndarray, batches: Batches
) -> Batches:
    for batch in batches:
        for indices, codes in _group_by_length(batch["word"]):
            ids = batch["id"].to_numpy()[indices]
            candidates = []
            for length, row_indices, keys in _generate_edits(codes, letters):
                if length in filters.shards:
                    hits = filters.positives(length, keys)
                    candidates.append(
                        pa.table(
                            {"id": ids[row_indices[hits]], "key": keys[hits].view("i8")}
                        )
                    )
            if candidates:
                # Deduplicate: deleting either of two adjacent equal letters gives the same edit.
                grouped = pa.concat_tables(candidates).group_by(
                    ["id", "key"], use_threads=False
                )
                yield from grouped.aggregate([]).to_batches()
