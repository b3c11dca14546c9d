"""Mix sources to target weights by upsampling and downsampling their documents.

Document sizes are summed per source, and the weights determine each source's target size and
sampling rate. A document is then emitted ``floor(rate)`` times, plus once more if its normalized
hash is below the fractional part of the rate.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmkin.functions.arrays import map_literal
from filmkin.llm.columns import word_count
from filmkin.operators.ranking import with_global_position
from filmkin.operators.skew import MAX_BROADCAST_KEYS, look_up
from filmkin.workspace import materialize


@dataclass(frozen=True)
class MixtureConfig:
    """Source weights and size limits for a data mixture.

    ``weights`` maps each source to its weight, with ``None`` as the key for a null source; unlisted
    sources have weight 0. If it is a sequence, the weights are assigned cyclically to the sources
    in code point order, nulls last. The total target size is ``share`` times the corpus size, and
    each source is capped at ``max_rate`` times its own size.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    share: float = 1.0
    max_rate: float = 4.0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or not all(
            0 <= n < math.inf for n in (*weights, self.share, self.max_rate)
        ):
            raise ValueError(
                "a mixture needs weights, and only finite numbers from 0 upwards"
            )


def mix(docs: DataFrame, mixture: MixtureConfig, seed: int = 0) -> DataFrame:
    """Resample ``docs`` so that each source approximately meets its target word count.

    Null or empty texts count as zero words but are sampled at their source's rate. Documents are
    never truncated, and duplicate rows count separately. Other columns pass through regardless of
    name. Empty input returns an empty DataFrame.
    """
    return resample_documents(
        docs, compute_sampling_rates(docs, mixture, word_count()), seed
    )


def compute_sampling_rates(
    docs: DataFrame, mixture: MixtureConfig, size: Column
) -> DataFrame:
    """Return ``(source, source_size, target, rate)``; ``size`` is a document's token or word count.

    Any target in excess of ``max_rate`` is redistributed to the other sources by weight until all
    targets are within their caps. If every source is capped, the mixture is smaller than requested.
    Null sources form one group. A null size counts as 0, and a source of size 0 has rate 0.
    """
    sizes = docs.groupBy("source").agg(
        F.sum(F.coalesce(size, F.lit(0))).alias("source_size")
    )
    sources = materialize(_with_weights(materialize(sizes), mixture.weights))
    limit = F.col("source_size") * float(mixture.max_rate)
    target = F.least(
        limit, F.col("weight") * _solve_size_per_weight(sources, limit, mixture.share)
    )
    rate = F.least(F.try_divide(target, "source_size"), F.lit(float(mixture.max_rate)))
    return sources.select(
        "source",
        "source_size",
        target.alias("target"),
        F.when(F.col("source_size") > 0, rate).otherwise(0.0).alias("rate"),
    )


def with_sampling_rates(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """Join ``rates`` by source to each document, represented as a ``row`` struct and ``identity``.

    ``identity`` is a hash of ``doc_id``, or of the whole row if ``doc_id`` is null.
    """
    identity = F.xxhash64(
        F.coalesce(F.col("doc_id").cast("string"), F.to_json(F.struct("*")))
    )
    # The hashed join key is null-safe and gives the broadcast rows a fixed width.
    join_key = F.coalesce(F.sha2("source", 256), F.lit(""))
    rows = docs.select(
        F.struct("*").alias("row"), identity.alias("identity"), join_key.alias("key")
    )
    rates = rates.withColumn("key", join_key).drop("source")
    if rates.count() <= MAX_BROADCAST_KEYS:
        return rows.join(F.broadcast(rates), "key").drop("key")
    return look_up(rows, rates, "key").drop("key")


def resample_documents(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Replicate or drop each row of ``docs`` according to its source's sampling ``rate``.

    Sampling of the fractional copy depends only on ``seed`` and the row's identity, so it is
    deterministic across reruns, task retries and duplicate rows. Rows are emitted unchanged in hash
    order, which interleaves the sources and spreads out the copies of each document.
    """
    with_rates = with_sampling_rates(docs, rates).withColumn(
        "draw", F.xxhash64(F.lit(seed), "identity")
    )
    uniform = F.shiftrightunsigned("draw", 11) / float(1 << 53)
    n_copies = F.floor("rate") + (uniform < F.col("rate") % 1).cast("int")
    return (
        with_rates.filter(n_copies > 0)
        .select("row", "draw", F.explode(F.sequence(F.lit(1), n_copies)).alias("copy"))
        .select("row", F.xxhash64("draw", "copy").alias("place"))
        .hint("rebalance", "place")
        .sortWithinPartitions("place")
        .select("row.*")
    )


def _with_weights(sizes: DataFrame, weights: Mapping | Sequence) -> DataFrame:
    if isinstance(weights, Mapping):
        entries = [
            (name, float(weight))
            for name, weight in weights.items()
            if name is not None
        ]
        source_weight = F.try_element_at(
            map_literal(entries, "map<string, double>"), F.col("source")
        )
        null_source_weight = F.when(
            F.col("source").isNull(), float(weights.get(None, 0))
        )
        return sizes.withColumn(
            "weight", F.coalesce(null_source_weight, source_weight, F.lit(0.0))
        )
    weight_cycle = F.lit([float(weight) for weight in weights])
    indexed = with_global_position(sizes, [F.asc_nulls_last("source")])
    return indexed.withColumn(
        "weight", weight_cycle[(F.col("position") - 1) % len(weights)]
    )


def _solve_size_per_weight(sources: DataFrame, limit: Column, share: float) -> float:
    """Solve for the scale at which ``min(limit, weight * scale)`` sums to the requested size.

    Uses water-filling: each iteration fixes capped sources at their limit and redistributes the rest.
    """
    scale = 0.0
    while True:
        is_capped = limit <= F.col("weight") * scale
        corpus_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, limit)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if not uncapped_weight:
            return scale
        next_scale = (share * corpus_size - (capped_size or 0)) / uncapped_weight
        if next_scale <= scale:
            return scale
        scale = next_scale
