"""Toxicity scoring with a factorization machine over hashed terms.

A text's terms are its words and their stems. The most frequent terms, and those that predict the
label alone or in a pair, get two binary features each. The first indicates that the term occurs in
the text, so an insult is not diluted by a long document. The second indicates that it occurs more
than once, which distinguishes sustained abuse from incidental use. All other terms are hashed into
buckets, each of which is also a feature.

In addition to a weight, features of predictive terms have a latent factor vector. Products of these
vectors model positive or negative pairwise interactions, such as between an insult and the name of
a group. An interaction's contribution does not depend on text length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import lru_cache
from itertools import chain, cycle

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmkin.llm import interactions
from filmkin.llm.factorization import FactorizationMachine, SparseRows, TrainingConfig
from filmkin.llm.tasks import (
    Batches,
    as_list,
    map_batches,
    map_texts,
    map_values,
    slice_by_bytes,
)
from filmkin.llm.words import normalize_letters, split_words
from filmkin.workspace import spill

# Scores at or above this threshold are classified as toxic.
THRESHOLD = 0.3

_STEM_LENGTH = 5

# G-test critical value: a term independent of the label reaches it about once in 10,000.
_SIGNIFICANCE_THRESHOLD = 15.1

# A text's distinct terms and their levels, where a level is the bit length of the term's count.
_BAG_OF_WORDS_SCHEMA = "struct<terms: array<int>, levels: array<tinyint>>"

# Features of the selected terms come first, followed by the hash buckets.
_NUM_HASH_BUCKETS = 1 << 15

_CHUNK_BYTES = 2 << 20

# Approximate number of terms in each shard of examples fetched during training.
_TERMS_PER_SHARD = 2_000_000


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted factorization ``machine`` and the hashes of ``terms`` with dedicated features."""

    terms: np.ndarray
    machine: FactorizationMachine | None

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability, from 0 to 1, that the full text is toxic.

        Null and empty texts get the same score as any text with no terms. A model trained without
        toxic examples always returns 0.
        """
        return (
            F.lit(0.0)
            if self.machine is None
            else map_texts(self._scores, "double", text)
        )

    def _scores(self, texts: pa.Array) -> pa.Array:
        chunks = slice_by_bytes(texts, _CHUNK_BYTES)
        return pa.concat_arrays(
            [self._score_bags(_build_bags_of_words(texts[chunk])) for chunk in chunks]
        )

    def _score_bags(self, bags: pa.Array) -> pa.Array:
        encoder = _FeatureEncoder(
            self.terms, len(self.machine.weights) - 2 * len(self.terms)
        )
        rows = encoder.rows(*encoder.features(*bags.flatten()))
        return pa.array(self.machine.probabilities(rows))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 100_000,
    max_pair_examples: int = 8192,
    telling_terms: int = 1024,
    interaction_terms: int = 1024,
    common_terms: int = 64,
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train a model on the ``docs`` that have a ``toxic`` value of 0 or 1 in ``labels``.

    Up to ``max_examples`` labels are sampled by a hash of ``doc_id``. Spark counts the terms in
    their texts and selects the ``telling_terms`` most predictive and the ``common_terms`` most
    frequent. It then counts term pairs in up to ``max_pair_examples`` examples that those terms
    predict poorly, and selects the top ``interaction_terms``. All other terms share 32,768 hash
    buckets. Examples are stored as sparse rows, and training loads one shard of about 8 MB at a
    time.

    Labels with a null in either column are ignored. For a duplicate ``doc_id``, the highest label
    and one of the texts are used. Other columns are ignored, and either DataFrame may be empty.
    """
    sample_df = (
        labels.where(
            F.col("toxic").cast("int").isin(0, 1) & F.col("doc_id").isNotNull()
        )
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples_df = spill(
        docs.select("doc_id", "text")
        .join(F.broadcast(sample_df), "doc_id")
        .select(
            "doc_id",
            "toxic",
            map_texts(_build_bags_of_words_chunked, _BAG_OF_WORDS_SCHEMA).alias("bag"),
        )
        .groupBy("doc_id", "toxic")
        .agg(F.max("bag").alias("bag"))
        .select("doc_id", "toxic", "bag.*")
    )
    totals_df = examples_df.agg(F.count("*"), F.sum("toxic"), F.sum(F.size("levels")))
    n_examples, n_toxic, n_terms = totals_df.first()
    if not n_toxic:
        return ToxicityModel(np.zeros(0, np.int32), None)

    def fit(
        encoder: _FeatureEncoder, n_factorized: int, config: TrainingConfig
    ) -> ToxicityModel:
        n_shards = 1 + min(n_terms, n_examples * encoder.width) // _TERMS_PER_SHARD
        batches = _iter_training_batches(examples_df, encoder, n_shards, config)
        sizes = (encoder.width, 2 * n_factorized, n_examples, n_toxic)
        return ToxicityModel(
            encoder.terms, FactorizationMachine.fit(batches, *sizes, config)
        )

    predictive, frequent = _select_terms(examples_df, telling_terms, common_terms)
    # With a single hash bucket, the additive model has too few weights to overfit.
    additive_config = replace(training, factors=0, steps=training.steps // 4)
    additive_model = fit(
        _FeatureEncoder(_deduplicate_terms(predictive, frequent), 1), 0, additive_config
    )
    probability = map_values(
        additive_model._score_bags, "double", F.struct("terms", "levels")
    )
    scored_df = examples_df.withColumns(
        {"label": F.col("toxic"), "chance": probability}
    )
    factorized = _deduplicate_terms(
        predictive,
        interactions.select_interaction_terms(
            scored_df, interaction_terms, max_pair_examples
        ),
    )
    return fit(
        _FeatureEncoder(_deduplicate_terms(factorized, frequent), _NUM_HASH_BUCKETS),
        len(factorized),
        training,
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` whose ``text`` scores strictly below ``threshold``.

    Each row is scored independently, including duplicates. Other columns pass through regardless
    of their names. Empty input returns an empty DataFrame.
    """
    return docs.where(model.score() < threshold)


def _deduplicate_terms(*terms: Iterable[int]) -> np.ndarray:
    return np.fromiter(dict.fromkeys(chain(*terms)), np.int32)


def _select_terms(
    examples_df: DataFrame, n_predictive: int, n_frequent: int
) -> list[list[int]]:
    """Return the hashes of the most predictive terms (by G-test) and of the most frequent terms.

    A term's ``mass`` is the sum of its levels. It is compared with the total mass of all terms, not
    the number of texts; otherwise every rare word in a few long toxic texts would look predictive.
    """
    counts_df = spill(
        examples_df.select(
            "toxic", F.inline(F.arrays_zip("terms", "levels")).alias("term", "level")
        )
        .groupBy("term")
        .agg(
            F.count("*").alias("n_texts"),
            F.sum("level").alias("mass"),
            F.sum(F.col("level") * F.col("toxic")).alias("toxic"),
        )
    )
    total_mass, total_toxic = (
        n or 0 for n in counts_df.agg(F.sum("mass"), F.sum("toxic")).first()
    )

    def log_likelihood(toxic: Column, total: Column) -> Column:
        contributions = (
            F.when(mass > 0, mass * F.log(mass / total))
            for mass in (toxic, total - toxic)
        )
        return sum(
            F.coalesce(contribution, F.lit(0.0)) for contribution in contributions
        )

    # Likelihood-ratio statistic for separating this term from all others when predicting the label.
    g_statistic = 2 * (
        log_likelihood(F.col("toxic"), F.col("mass"))
        + log_likelihood(total_toxic - F.col("toxic"), total_mass - F.col("mass"))
        - log_likelihood(F.lit(total_toxic), F.lit(total_mass))
    )
    candidates_df = counts_df.where("n_texts > 1")
    predictive_df = candidates_df.where(g_statistic >= _SIGNIFICANCE_THRESHOLD).orderBy(
        g_statistic.desc(), "term"
    )
    frequent_df = candidates_df.orderBy(F.desc("n_texts"), "term")
    selected = (predictive_df.take(n_predictive), frequent_df.take(n_frequent))
    return [[row.term for row in rows] for rows in selected]


def _hash_term_occurrences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and 32-bit hash of every word and of every long word's stem."""
    words = split_words(normalize_letters(texts))
    has_stem = pc.utf8_length(words.distinct).to_numpy()[words.index] >= _STEM_LENGTH
    stems = pc.utf8_slice_codeunits(words.distinct, 0, _STEM_LENGTH)

    def hash_terms(terms: pa.Array) -> np.ndarray:
        digests = map(xxhash.xxh32_intdigest, as_list(terms.cast(pa.binary())))
        return np.fromiter(digests, np.uint32, len(terms)).view(np.int32)[words.index]

    text_indices = words.owners()
    stem_hashes = hash_terms(pc.binary_join_element_wise(stems, "-", ""))
    return (
        np.concatenate([text_indices, text_indices[has_stem]]),
        np.concatenate([hash_terms(words.distinct), stem_hashes[has_stem]]),
    )


def _build_bags_of_words(texts: pa.Array) -> pa.Array:
    text_indices, hashes = _hash_term_occurrences(texts)
    packed_keys, counts = np.unique(
        text_indices << 32 | hashes.view(np.uint32), return_counts=True
    )
    offsets = np.searchsorted(packed_keys >> 32, np.arange(len(texts) + 1))
    fields = (packed_keys.astype(np.int32), np.frexp(counts)[1].astype(np.int8))
    lists = [pa.ListArray.from_arrays(offsets, values) for values in fields]
    return pa.StructArray.from_arrays(lists, ["terms", "levels"])


def _build_bags_of_words_chunked(texts: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [
            _build_bags_of_words(texts[chunk])
            for chunk in slice_by_bytes(texts, _CHUNK_BYTES)
        ]
    )


@dataclass(frozen=True)
class _FeatureEncoder:
    """Assigns feature indices: two for each of the ``terms``, followed by the hash ``buckets``."""

    terms: np.ndarray
    buckets: int

    @property
    def width(self) -> int:
        return 2 * len(self.terms) + self.buckets

    def features(
        self, bags: pa.Array, levels: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct feature count, and the flat feature indices in text order."""
        text_indices = np.repeat(np.arange(len(bags)), pc.list_value_length(bags))
        hashes = bags.flatten().to_numpy()
        term_indices = pd.Index(self.terms).get_indexer(hashes)
        bucket_indices = 2 * len(self.terms) + hashes % self.buckets
        presence_keys = text_indices << 32 | np.where(
            term_indices >= 0, 2 * term_indices, bucket_indices
        )
        repeat_keys = (
            presence_keys[(term_indices >= 0) & (levels.flatten().to_numpy() > 1)] + 1
        )
        packed_keys = np.sort(np.concatenate([presence_keys, repeat_keys]))
        packed_keys = packed_keys[np.diff(packed_keys, prepend=-1) > 0]
        return np.bincount(packed_keys >> 32, minlength=len(bags)), packed_keys.astype(
            np.int32
        )

    def rows(self, sizes: np.ndarray, features: np.ndarray) -> SparseRows:
        """Build sparse rows with 1 for selected terms and hash buckets scaled to L2 norm <= 1."""
        scale = 1 / np.sqrt(sizes.repeat(sizes), dtype=np.float32)
        values = np.where(features < 2 * len(self.terms), 1, scale)
        return SparseRows(sizes, features.astype(np.intp), values, self.width)

    def encode(self, batches: Batches) -> Batches:
        for batch in batches:
            sizes, indices = self.features(batch["terms"], batch["levels"])
            features = pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)), indices)
            ids = batch["doc_id"].cast(pa.int64())
            yield pa.record_batch(
                {"doc_id": ids, "toxic": batch["toxic"], "features": features}
            )


def _iter_training_batches(
    examples_df: DataFrame,
    encoder: _FeatureEncoder,
    n_shards: int,
    training: TrainingConfig,
) -> Iterator[tuple[SparseRows, np.ndarray]]:
    """Yield random mini-batches of examples and labels indefinitely, cycling through the shards."""
    features_df = map_batches(
        examples_df, encoder.encode, "doc_id bigint, toxic int, features array<int>"
    )
    sharded_df = features_df.withColumn(
        "shard", F.pmod(F.xxhash64("doc_id"), F.lit(n_shards))
    )
    # Sort into small Parquet row groups so that a shard can be read without scanning the others.
    encoded_df = spill(
        sharded_df.sortWithinPartitions("shard"), {"parquet.block.size": 1 << 19}
    )
    rng = np.random.default_rng(training.seed)

    @lru_cache(maxsize=1)
    def fetch_shard(shard: int) -> pa.Table:
        return encoded_df.where(F.col("shard") == shard).toArrow().sort_by("doc_id")

    for table in map(fetch_shard, cycle(range(n_shards))):
        for _ in range(0, len(table), training.batch_size):
            batch = table.take(rng.integers(len(table), size=training.batch_size))
            sizes = pc.list_value_length(batch["features"]).to_numpy()
            features = pc.list_flatten(batch["features"]).to_numpy()
            yield encoder.rows(sizes, features), batch["toxic"].to_numpy()
