"""Near-duplicate detection with SimHash (Charikar, STOC 2002; Manku et al., WWW 2007).

Fingerprints are deduplicated before comparison, so a group of exact duplicates costs no more to
compare than a single document, regardless of its size.
"""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmkin.llm.hamming import find_hamming_edges
from filmkin.llm.tasks import as_list, map_texts
from filmkin.operators.graph import component_labels
from filmkin.operators.skew import look_up
from filmkin.workspace import spill

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_HASH_SEED = 42
_HASH_BATCH_SIZE = 2**16 - 1


def simhash(text: Column | str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of the full text as a signed integer.

    Text is split on ASCII whitespace, with A to Z lowercased. Each shingle of ``shingle_words``
    words is joined by spaces and hashed with XXH64, and a bit is set if over half of the hashes have
    it set. A text with fewer words is one shingle; a null or blank text has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return map_texts(partial(_compute_fingerprints, shingle_words), "bigint", text)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is
    the smallest ``doc_id`` in the row's connected component. All texts without words are in one
    group. Grouping depends only on the text, even for a null or duplicate ``doc_id``;
    ``component_id`` is null only if every id in the group is null. Other columns are ignored.
    Empty input returns an empty DataFrame.
    """
    fingerprints = _materialize_fingerprints(docs, shingle_words)
    return look_up(
        fingerprints,
        _find_group_representatives(fingerprints, max_distance),
        "fingerprint",
    ).select("row.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, unchanged, per group from :func:`find_near_duplicate_groups`.

    The row with the smallest ``doc_id`` is kept, nulls last; ties between duplicate rows are broken
    arbitrarily. Other columns pass through regardless of name. Empty input returns an empty
    DataFrame.
    """
    representatives = _find_group_representatives(
        _materialize_fingerprints(docs, shingle_words), max_distance
    )
    retained_keys = representatives.filter("leader = first").select(
        F.col("leader").alias("row")
    )
    # Matching the join key types exactly lets the join reuse the preceding shuffle.
    row_key = _row_key().cast(retained_keys.schema["row"].dataType)
    return (
        docs.select(row_key.alias("row"), F.struct("*").alias("columns"))
        .dropDuplicates(["row"])
        .join(retained_keys, "row", "left_semi")
        .select("columns.*")
    )


def _row_key() -> Column:
    """Build a key that identifies rows by id and text hash and sorts by id, nulls last."""
    id_is_null = F.col("doc_id").isNull().alias("unnumbered")
    return F.struct(id_is_null, "doc_id", F.xxhash64("text").alias("text_hash"))


def _materialize_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint = simhash("text", shingle_words)
    return spill(docs.select(_row_key().alias("row"), fingerprint.alias("fingerprint")))


def _find_group_representatives(
    fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Return the minimum row key of each ``fingerprint`` (``first``) and of its group (``leader``)."""
    first_rows = spill(
        fingerprints.groupBy("fingerprint").agg(F.min("row").alias("first"))
    )
    labels = component_labels(find_hamming_edges(first_rows, max_distance)).toDF(
        "fingerprint", "label"
    )
    labeled = spill(first_rows.join(labels, "fingerprint"))
    representatives = look_up(
        labeled, labeled.groupBy("label").agg(F.min("first").alias("leader")), "label"
    )
    return first_rows.join(
        representatives.select("fingerprint", "leader"), "fingerprint", "left"
    ).withColumn("leader", F.coalesce("leader", "first"))


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    fingerprints = np.zeros((len(texts), 8), np.uint8)
    for row_idx, text in enumerate(as_list(texts.cast(pa.binary()))):
        words = text.lower().split()
        shifted = (
            islice(words, n, None) for n in range(min(shingle_words, len(words)))
        )
        digests = map(
            xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_HASH_SEED)
        )
        bit_counts, n_shingles = np.zeros(64, np.int64), 0
        while len(hashes := np.fromiter(islice(digests, _HASH_BATCH_SIZE), np.uint64)):
            bit_counts += (
                np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, np.uint16)
            )
            n_shingles += len(hashes)
        fingerprints[row_idx] = np.packbits(2 * bit_counts > n_shingles)
    return pa.array(fingerprints.view(np.int64).ravel())
