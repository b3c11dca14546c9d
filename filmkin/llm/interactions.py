"""Select interaction terms, which predict a label better in pairs than individually.

A text of a few hundred words has tens of thousands of term pairs. If all are used as features, a
model overfits to spurious pairs before it finds a real interaction. Pairs are therefore screened
on examples that an additive model predicts poorly. Sampling each example with the probability that
this model misclassifies it cancels the main effects of individual terms (local case-control
sampling; Fithian and Hastie, 2014).
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmkin.llm.tasks import Batches, map_batches
from filmkin.workspace import spill_counted, spread

# A term in fewer examples cannot be part of a statistically significant pair.
_MIN_EXAMPLES = 16

_TERMS_PER_BLOCK = 512


def select_interaction_terms(
    examples: DataFrame, limit: int, max_examples: int
) -> list[int]:
    """Return up to ``limit`` terms with a significant interaction, most significant first.

    ``examples`` has a unique ``doc_id``, a ``label`` of 0 or 1, ``chance`` (the probability of
    label 1 under an additive model), and distinct integer ``terms``. At most ``max_examples`` rows
    are sampled.
    """
    uniform = F.shiftrightunsigned(F.xxhash64(F.lit("surprise"), "doc_id"), 11) / float(
        1 << 53
    )
    sampled = (
        examples.filter(uniform < F.abs(F.col("label") - F.col("chance")))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
        .select(
            (2 * F.monotonically_increasing_id() + F.col("label")).alias("example"),
            "terms",
        )
    )
    postings, n_terms = spill_counted(
        sampled.select("example", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(F.collect_list("example").alias("examples"))
        .filter(F.size("examples") >= _MIN_EXAMPLES)
    )
    if n_terms < 2:
        return []

    n_blocks = math.ceil(n_terms / _TERMS_PER_BLOCK)
    entries = postings.selectExpr(
        "*",
        f"pmod(term, {n_blocks}) AS own",
        f"explode(sequence(0, {n_blocks - 1})) AS other",
    ).selectExpr(
        f"least(own, other) * {n_blocks} + greatest(own, other) AS tile",
        "struct(term, examples, own <= other AS in_rows, own >= other AS in_columns) AS posting",
    )
    tiles = (
        spread(entries, "tile")
        .groupBy("tile")
        .agg(F.collect_list("posting").alias("postings"))
    )
    # At this threshold, fewer than one false positive is expected across all pairs.
    kernel = partial(_score_term_pairs, 2 * math.log(n_terms**2))
    ranked_terms = (
        map_batches(tiles, kernel, "term int, evidence double")
        .groupBy("term")
        .agg(F.max("evidence").alias("evidence"))
        .orderBy(F.desc("evidence"), "term")
    )
    return [row.term for row in ranked_terms.take(limit)]


def _score_term_pairs(significant: float, batches: Batches) -> Batches:
    for tile in (tile.values for batch in batches for tile in batch["postings"]):
        postings = tile.field("examples")
        terms = tile.field("term").to_numpy()
        examples, indices = np.unique(
            postings.flatten().to_numpy(), return_inverse=True
        )
        incidence = np.zeros((len(tile), len(examples)), bool)
        incidence[
            np.repeat(np.arange(len(tile)), pc.list_value_length(postings)), indices
        ] = True
        axis_masks = [
            tile.field(name).to_numpy(False) for name in ("in_rows", "in_columns")
        ]
        rows, columns = (incidence[mask].astype(np.float32) for mask in axis_masks)
        scores = _conditional_g_statistic(rows, columns, examples % 2 > 0)
        for mask, max_scores in zip(
            axis_masks, (scores.max(axis, initial=0) for axis in (1, 0))
        ):
            passed = max_scores >= significant
            yield pa.record_batch(
                {"term": terms[mask][passed], "evidence": max_scores[passed]}
            )


def _conditional_g_statistic(
    rows: np.ndarray, columns: np.ndarray, positive: np.ndarray
) -> np.ndarray:
    """Compute each term's G statistic given the other is present, and return the pair's minimum."""
    counts = np.arange(len(positive) + 1)
    n_log_n = counts * np.log(np.maximum(counts, 1))

    def log_likelihood(n_pos: np.ndarray, n: np.ndarray) -> np.ndarray:
        return n_log_n[n_pos] + n_log_n[n - n_pos] - n_log_n[n]

    n_both = (rows @ columns.T).astype(int)
    n_both_pos = (rows[:, positive] @ columns[:, positive].T).astype(int)

    def partial_gain(matrix: np.ndarray, shape: tuple[int, int]) -> np.ndarray:
        n_pos, n = (
            x.sum(1).astype(int).reshape(shape) for x in (matrix[:, positive], matrix)
        )
        return log_likelihood(n_pos - n_both_pos, n - n_both) - log_likelihood(n_pos, n)

    min_gain = np.minimum(partial_gain(rows, (-1, 1)), partial_gain(columns, (1, -1)))
    return 2 * (log_likelihood(n_both_pos, n_both) + min_gain)
