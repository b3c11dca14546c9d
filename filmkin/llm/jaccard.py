"""Similarity join for documents whose word shingle sets meet a Jaccard threshold.

All edges are found by the metric join in :mod:`filmkin.llm.voronoi`. However, unrelated texts are
all at distance 1 from every pivot, so no distance window can separate them. Three lossless steps
therefore determine the join's initial regions:

1. Deduplicate documents with identical sets.
2. Prune sets with more singleton shingles (found in no other set) than a match could be missing.
3. Apply prefix filtering: two similar sets must share one of their rarest shingles (Chaudhuri,
   Ganti and Kaushik, ICDE 2006), so an initial region only needs to contain sets that do.

Words are split on ASCII whitespace, with A to Z lowercased. Shingles are compared by 64-bit hashes
and whole sets by 128-bit digests.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmkin.llm.hashing import mix_bits
from filmkin.llm.tasks import as_list, map_texts, slice_by_bytes, small_batches
from filmkin.llm.voronoi import VoronoiJoin
from filmkin.llm.words import split_words
from filmkin.operators.graph import component_labels
from filmkin.operators.skew import enrich, hot_key_threshold, look_up, semi_join_on_key
from filmkin.workspace import spill, spill_counted, task_count

SHINGLE_WORDS = 5
THRESHOLD = 0.8

_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_SHINGLE_SET_SCHEMA = "struct<digest_high: bigint, digest_low: bigint, size: bigint, elements: array<bigint>>"

# Singleton shingles are counted in a fraction of the hash range: this factor times the fraction of
# shingles that a match may be missing.
_MARGIN = 1.4

# A shingle is hot if fewer than _HOT_SHINGLES_PER_TASK equally frequent ones would fill a task. The
# detection sample has about _SAMPLED_SETS_PER_SHINGLE sets containing the rarest hot shingle.
_HOT_SHINGLES_PER_TASK = 16
_SAMPLED_SETS_PER_SHINGLE = 64

_CHUNK_BYTES = 2 << 20


class SimilarDocuments(NamedTuple):
    """``members (doc_id, n_shingles, class_id)`` and ``pairs (class_id, other_id, similarity)``."""

    members: DataFrame
    pairs: DataFrame


def find_similar_documents(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    **options: int,
) -> SimilarDocuments:
    """Group rows into classes of identical shingle sets and find class pairs meeting the threshold.

    Each pair appears once, smaller class ID first. Class IDs are valid only within this result.
    Input is handled as in :func:`assign_similarity_groups`; rows without words have a null class.
    """
    join = VoronoiJoin(_to_fraction(threshold), **options)
    with small_batches(docs.sparkSession):
        members, edges = _build_class_graph(docs, shingle_words, join)
        pairs = spill(edges.distinct().toDF("class_id", "other_id", "similarity"))
    return SimilarDocuments(members, pairs)


def assign_similarity_groups(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    **options: int,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id)`` for every row of ``docs``.

    Two texts are linked if the Jaccard similarity of their full shingle sets is at least
    ``threshold`` (inclusive). ``component_id`` is the smallest ``doc_id`` in the row's connected
    component. A text shorter than ``shingle_words`` yields one shingle; null or blank text yields
    none and is never linked. Linking depends only on the text, even when ``doc_id`` is null or
    duplicated; ``component_id`` is null only if every ID in the component is null. Other columns
    are ignored, and empty input returns no rows. ``options`` are passed to :class:`VoronoiJoin`.
    """
    join = VoronoiJoin(_to_fraction(threshold), connect_only=True, **options)
    with small_batches(docs.sparkSession):
        members, edges = _build_class_graph(docs, shingle_words, join)
        labels = component_labels(edges.select("a", "b")).toDF("class_id", "label")
    labelled = spill(
        look_up(members, labels, "class_id", "left").select(
            "doc_id", "n_shingles", F.coalesce("label", "class_id").alias("label")
        )
    )
    min_doc_ids = labelled.groupBy("label").agg(F.min("doc_id").alias("first"))
    return look_up(labelled, min_doc_ids, "label", "left").select(
        "doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("component_id")
    )


def _to_fraction(threshold: float) -> Fraction:
    return Fraction(threshold).limit_denominator(10**6)


def _build_class_graph(
    docs: DataFrame, shingle_words: int, join: VoronoiJoin
) -> tuple[DataFrame, DataFrame]:
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))

    def compute_sets(df: DataFrame, share: float) -> DataFrame:
        """Compute shingle sets. They are larger than the texts, so cheaper to rebuild than store."""
        set_col = map_texts(
            partial(_build_shingle_sets, shingle_words, share), _SHINGLE_SET_SCHEMA
        )
        return (
            df.select("doc_id", "row_key", set_col.alias("set"))
            .select("*", "set.*")
            .drop("set")
        )

    doc_digests = spill(compute_sets(texts, 0).drop("elements"))
    classes = spill(
        doc_digests.filter("size > 0")
        .groupBy(*_DIGEST_COLUMNS, "size")
        .agg(F.min("row_key").alias("row_key"))
        .withColumn("id", F.monotonically_increasing_id())
    )
    singletons = _count_singleton_shingles(
        compute_sets(texts, min(1, _MARGIN * (1 - join.threshold)))
    )
    candidates = spill(_filter_candidate_classes(classes, singletons, join.threshold))
    # An inner join would make a second worker shingle each text just to filter out null digests.
    sets = spill(
        compute_sets(semi_join_on_key(texts, candidates, "row_key"), 1)
        .dropDuplicates(_DIGEST_COLUMNS)
        .join(candidates.select(*_DIGEST_COLUMNS, "id"), _DIGEST_COLUMNS, "left")
        .select("id", "size", "elements")
    ).filter("id IS NOT NULL")
    sets_with_regions = spill(
        sets.join(_assign_initial_regions(sets, join.threshold), "id")
    )
    edges = join.links(sets_with_regions.withColumn("region", F.explode("regions")))

    digest = F.struct(*_DIGEST_COLUMNS).alias("digest")
    keyed_docs = doc_digests.select(digest, "doc_id", F.col("size").alias("n_shingles"))
    class_ids = classes.select(digest, F.col("id").alias("class_id"))
    return spill(look_up(keyed_docs, class_ids, "digest", "left").drop("digest")), edges


def _max_missing_shingles(threshold: Fraction) -> Column:
    """Return the maximum number of a set's shingles that a matching set can be missing."""
    max_distance = 1 - threshold
    return F.expr(f"size * {max_distance.numerator} DIV {max_distance.denominator}")


def _count_singleton_shingles(sets: DataFrame) -> DataFrame:
    """Count the shingles unique to each ``digest_high``."""
    return (
        sets.select("digest_high", F.explode_outer("elements").alias("shingle"))
        .filter("shingle IS NOT NULL")
        .groupBy("shingle")
        .agg(
            F.min("digest_high").alias("digest_high"),
            F.max("digest_high").alias("other"),
        )
        .filter("digest_high = other")
        .groupBy("digest_high")
        .agg(F.count("*").alias("lone"))
    )


def _filter_candidate_classes(
    classes: DataFrame, singletons: DataFrame, threshold: Fraction
) -> DataFrame:
    """Drop classes with too many singleton shingles to have a match.

    Classes that collide on ``digest_high`` have no individual count, so they are always kept.
    """
    classes_per_key = F.count("*").over(Window.partitionBy("digest_high"))
    is_pruned = (classes_per_key == 1) & (
        F.col("lone") > _max_missing_shingles(threshold)
    )
    flagged = classes.join(singletons, "digest_high", "left").withColumn(
        "ruled_out", is_pruned
    )
    return flagged.filter("ruled_out IS NOT TRUE").select(classes.columns)


def _assign_initial_regions(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``(id, regions)`` such that any two similar sets share a region.

    A shingle's region ID is the smallest ID of the sets containing it, so the many shingles shared
    by near-duplicates map to only a few regions.
    """
    frequency_window = Window.partitionBy("id").orderBy(
        F.desc("holders"), F.desc("region")
    )
    n_rarer = F.col("size") - F.sum("count").over(frequency_window)
    prefix_regions = spill(
        _find_shared_shingles(sets)
        .groupBy("id", "size", "holders", "region")
        .count()
        .withColumn("rarer", n_rarer)
        .filter(F.col("rarer") <= _max_missing_shingles(threshold))
        .select("id", "region")
        .distinct()
    )
    # Merging regions is lossless. Map each region to the lowest region of the set whose ID it uses.
    region_map = (
        prefix_regions.groupBy("id").agg(F.min("region")).toDF("region", "merged")
    )
    regions = F.collect_set(F.coalesce("merged", "region")).alias("regions")
    return (
        look_up(prefix_regions, region_map, "region", "left").groupBy("id").agg(regions)
    )


def _find_shared_shingles(sets: DataFrame) -> DataFrame:
    """Return ``(id, size, holders, region)`` for each shingle a set shares with another set.

    Rows are shuffled once, by shingle. Hot shingles, which a sample shows to be too frequent for
    one task, skip the shuffle and use the sample's statistics. No edges are lost, because any
    shingle ordering is valid as long as all sets use the same one.
    """

    def explode_sets(df: DataFrame) -> DataFrame:
        return df.select("id", "size", F.explode_outer("elements").alias("shingle"))

    spark = sets.sparkSession
    total = sets.agg(F.sum("size")).first()[0] or 0
    limit = max(
        hot_key_threshold(spark), total // (_HOT_SHINGLES_PER_TASK * task_count(spark))
    )
    stride = math.ceil(limit / _SAMPLED_SETS_PER_SHINGLE)
    hot, n_hot = spill_counted(
        explode_sets(sets.filter(F.xxhash64("id") % stride == 0))
        .groupBy("shingle")
        .agg((stride * F.count("*")).alias("holders"), F.min("id").alias("region"))
        .filter(F.col("holders") > limit)
    )
    by_shingle = Window.partitionBy("shingle")
    stats = {
        "holders": F.count("*").over(by_shingle),
        "region": F.min("id").over(by_shingle),
    }
    cold = (
        enrich(explode_sets(sets), hot, "shingle", "left_anti")
        if n_hot
        else explode_sets(sets)
    )
    shared = cold.withColumns(stats).filter("holders > 1")
    if not n_hot:
        return shared
    return shared.unionByName(enrich(explode_sets(sets), hot, "shingle", "inner"))


def _build_shingle_sets(shingle_words: int, share: float, texts: pa.Array) -> pa.Array:
    """Return each text's set digest, set size, and hashes in the lowest ``share`` of the range."""
    max_hash = np.uint64(max(int(share * 2**64) - 1, 0))
    digests, sizes, elements = [], [], []
    for chunk in slice_by_bytes(texts, _CHUNK_BYTES):
        for hashes in _hash_shingles(texts[chunk], shingle_words):
            digests.append(xxhash.xxh3_128_digest(hashes))
            sizes.append(len(hashes))
            elements.append(
                hashes[: hashes.searchsorted(max_hash, "right")].astype(np.int64)
            )
    digest_cols = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T.copy()
    columns = [
        *digest_cols,
        pa.array(sizes, pa.int64()),
        pa.array(elements, pa.list_(pa.int64())),
    ]
    return pa.StructArray.from_arrays(columns, [*_DIGEST_COLUMNS, "size", "elements"])


def _hash_shingles(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted distinct shingle hashes of each text."""
    words = split_words(pc.ascii_lower(texts))
    digests = map(xxhash.xxh3_64_intdigest, as_list(words.distinct.cast(pa.binary())))
    word_hashes = np.fromiter(digests, np.uint64, len(words.distinct))[words.index]
    # Zero-pad each text so shingles never span two texts and a short text still fills one shingle.
    padded = np.insert(word_hashes, words.offsets[1:].repeat(shingle_words), 0)
    shingles = padded[:-shingle_words]
    for shift in range(1, shingle_words):
        shingles = mix_bits(shingles) + padded[shift : shift - shingle_words]

    sets = []
    for text_index, (start, end) in enumerate(pairwise(words.offsets.tolist())):
        offset = start + text_index * shingle_words
        count = end - start
        hashes = np.sort(
            shingles[offset : offset + max(count - shingle_words + 1, min(count, 1))]
        )
        is_duplicate = hashes[1:] == hashes[:-1]
        sets.append(
            hashes[np.append(True, ~is_duplicate)] if is_duplicate.any() else hashes
        )
    return sets
