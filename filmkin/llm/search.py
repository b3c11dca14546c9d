"""Exact top-k inner product search using the three-phase uniform threshold (TPUT) algorithm.

Follows Cao and Wang (PODC 2004). The dimensions are split into a few groups, called *lists*, and a
row's score is the sum of its partial scores over the lists.

1. Select the top rows of each list in a sample of shards and compute their full scores. The k-th
   best is a safe cutoff. (Partial scores can be negative, so only full scores are lower bounds.)
2. Broadcast the cutoff. A row can only reach it by scoring at least ``cutoff / lists`` in some
   list, so the rows that meet this uniform threshold become candidates.
3. Compute the candidates' full scores and return the top k.

Rows are bucketed into shards and queries into blocks, both of bounded size. A shard holds all lists
of its rows, so the last two phases share a task and only rows that pass the cutoff are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmkin.llm.tasks import Batches, as_matrix, map_batches
from filmkin.operators.ranking import top_n_per_group
from filmkin.sources.store import Output
from filmkin.workspace import materialize, materialize_with, task_count

# Maximum rows and vector components per shard. A query block is a quarter of a shard's size.
_SHARD_ROWS = 2048
_SHARD_CELLS = 1 << 19

MAX_BROADCAST_CELLS = 4_000_000

# One in N shards is sampled to set the cutoff, so about N * k rows across all shards reach it.
_SHARDS_PER_SCOUT = 8

_NO_CUTOFF = 1 - 2**63

IndexPairs = tuple[np.ndarray, np.ndarray]


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``; return null unless all are finite."""
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_k(
    queries: DataFrame,
    rows: DataFrame,
    k: int,
    *,
    lists: int = 2,
    exclude_own: bool = True,
    max_broadcast_cells: int = MAX_BROADCAST_CELLS,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for up to ``k`` top-scoring rows per query.

    Both inputs have a ``vec_id`` and an integer ``vector``. Ranks start at 1 and ties go to the
    smaller id. ``exclude_own`` excludes the row with the query's own id. Queries are broadcast
    in batches of about ``max_broadcast_cells`` components, so the shards are not reshuffled.

    Rows with a null id, vector or component are dropped, and ids are deduplicated by keeping the
    greatest vector. Shorter vectors are zero-padded. The job fails if a required score overflows
    64 bits. Other columns are ignored. The result is empty if either input is empty.
    """
    if min(k, lists, max_broadcast_cells) < 1:
        raise ValueError("k, lists and max_broadcast_cells must be at least 1")
    # Among identical vectors only the k smallest ids can rank; keep one extra in case of a self-match.
    candidates = top_n_per_group(
        _clean_vectors(rows), ["vector"], ["vec_id"], k + 1
    ).drop("rank")
    metrics = {
        "count": F.count("*"),
        "width": F.coalesce(F.max(F.size("vector")), F.lit(0)),
    }
    rows, row_stats = materialize_with(candidates, **metrics)
    queries, query_stats = materialize_with(_clean_vectors(queries), **metrics)

    width = max(row_stats["width"], query_stats["width"], 1)
    shard_rows = max(4, min(_SHARD_ROWS, _SHARD_CELLS // width))
    n_shards = math.ceil(row_stats["count"] / shard_rows) or 1
    n_partitions = min(n_shards, task_count(rows.sparkSession))
    shards = materialize(
        _bucket_vectors(rows, "shard", n_shards, "rows").repartition(n_partitions)
    )
    n_batches = math.ceil(query_stats["count"] * width / max_broadcast_cells) or 1
    n_blocks = math.ceil(query_stats["count"] / n_batches / (shard_rows // 4)) or 1
    sampled_shards = shards.filter(F.col("shard") % _SHARDS_PER_SCOUT == 0)

    def search_shards(
        query_df: DataFrame, shard_df: DataFrame, choose: Callable[[_Tile], IndexPairs]
    ) -> DataFrame:
        """Return each query's top k among the candidates that ``choose`` selects in ``shard_df``."""
        blocks = F.broadcast(_bucket_vectors(query_df, "block", n_blocks, "queries"))
        shard_blocks = shard_df.withColumn(
            "block", F.expr(f"explode(sequence(0L, {n_blocks - 1}L))")
        )
        scored = map_batches(
            shard_blocks.join(blocks, "block").select("queries", "rows"),
            partial(_score_candidates, choose, k, lists, width, exclude_own),
            "query_id bigint, vec_id bigint, score bigint",
        )
        ranked = top_n_per_group(scored, ["query_id"], [F.desc("score"), "vec_id"], k)
        return ranked.select("query_id", "rank", "vec_id", "score")

    cutoff_defaults = {"cutoff": F.lit(_NO_CUTOFF), "cutoff_id": F.lit(-_NO_CUTOFF)}
    results = Output(rows.sparkSession, exclusive=True).table("found")
    for batch_id in range(n_batches):
        batch = queries.filter(
            f"pmod(xxhash64('wave', vec_id), {n_batches}) = {batch_id}"
        )
        sample_top_k = search_shards(
            batch.withColumns(cutoff_defaults),
            sampled_shards,
            partial(_select_top_per_list, k + 1),
        )
        cutoffs = sample_top_k.filter(F.col("rank") == k).selectExpr(
            "query_id AS vec_id", "score AS cutoff", "vec_id AS cutoff_id"
        )
        with_cutoffs = batch.join(cutoffs, "vec_id", "left").withColumns(
            {
                name: F.coalesce(name, default)
                for name, default in cutoff_defaults.items()
            }
        )
        results.append(
            search_shards(materialize(with_cutoffs), shards, _select_above_threshold)
        )
    return results.read()


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    is_valid = F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    return typed.filter(is_valid).groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _bucket_vectors(
    vectors: DataFrame, key: str, count: int, output_col: str
) -> DataFrame:
    """Hash rows with distinct ids into ``count`` buckets of similar size, one array per bucket."""
    bucket = F.pmod(F.xxhash64("vec_id"), F.lit(count)).alias(key)
    return vectors.groupBy(bucket).agg(
        F.collect_list(F.struct(*vectors.columns)).alias(output_col)
    )


class _Tile:
    """A query block and a row shard, stored as matrices with a dtype that keeps arithmetic exact."""

    def __init__(
        self, queries: pa.StructArray, rows: pa.StructArray, lists: int, width: int
    ):
        self.lists = lists
        self.row_ids = rows.field("vec_id").to_numpy()
        self.query_ids, self.cutoffs, self.cutoff_ids = (
            queries.field(name).to_numpy() for name in ("vec_id", "cutoff", "cutoff_id")
        )
        matrices = [
            as_matrix(records.field("vector"), width) for records in (queries, rows)
        ]
        score_bound = width * math.prod(
            float(np.abs(1.0 * matrix).max()) for matrix in matrices
        )
        self.exact = (
            np.float64
            if score_bound < 2**52
            else np.int64 if score_bound < 2**62 else object
        )
        self._left, self._right = (matrix.astype(self.exact) for matrix in matrices)

    def partial_scores(self) -> Iterator[np.ndarray]:
        """Yield the query-by-row score matrix over each list's dimensions."""
        parts = (
            np.array_split(matrix, self.lists, axis=1)
            for matrix in (self._left, self._right)
        )
        return (left @ right.T for left, right in zip(*parts))

    def full_scores(self, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Compute the full inner product for each pair of query and row indices."""
        n_chunks = 1 + len(queries) * self._left.shape[1] // _SHARD_CELLS
        chunks = zip(np.array_split(queries, n_chunks), np.array_split(rows, n_chunks))
        scores = [
            (self._left[query_idx] * self._right[row_idx]).sum(axis=1)
            for query_idx, row_idx in chunks
        ]
        return np.concatenate(scores)


def _select_top_per_list(depth: int, tile: _Tile) -> IndexPairs:
    """Phase 1: select the top ``depth`` rows of each list for each query."""
    depth = min(depth, len(tile.row_ids))
    selected = np.zeros((len(tile.query_ids), len(tile.row_ids)), bool)
    for scores in tile.partial_scores():
        np.put_along_axis(
            selected, np.argpartition(scores, -depth)[:, -depth:], True, axis=1
        )
    return np.nonzero(selected)


def _select_above_threshold(tile: _Tile) -> IndexPairs:
    """Phase 2: select rows that score at least ``cutoff / lists`` in some list.

    Rows that would lose the tie-break must exceed the cutoff, which prunes large groups of ties.
    """
    tie_threshold, strict_threshold = (
        (-(-min_scores[:, None] // tile.lists)).astype(tile.exact)
        for min_scores in (tile.cutoffs, tile.cutoffs + 1)
    )
    threshold = np.where(
        tile.row_ids > tile.cutoff_ids[:, None], strict_threshold, tie_threshold
    )
    meets_threshold = np.any(
        [scores >= threshold for scores in tile.partial_scores()], axis=0
    )
    return np.nonzero(meets_threshold | (tile.cutoffs == _NO_CUTOFF)[:, None])


def _score_candidates(
    choose: Callable[[_Tile], IndexPairs],
    k: int,
    lists: int,
    width: int,
    exclude_own: bool,
    batches: Batches,
) -> Batches:
    """Compute full scores for the pairs ``choose`` selects and keep the top k per query and tile."""
    for batch in batches:
        for block, shard in zip(batch["queries"], batch["rows"]):
            tile = _Tile(block.values, shard.values, lists, width)
            query_idx, row_idx = choose(tile)
            query_ids = tile.query_ids[query_idx]
            row_ids = tile.row_ids[row_idx]
            scores = tile.full_scores(query_idx, row_idx)
            cutoffs = tile.cutoffs[query_idx]
            mask = (scores >= cutoffs) | (cutoffs == _NO_CUTOFF)
            mask &= ~(exclude_own & (query_ids == row_ids))
            columns = (query_ids, row_ids, scores)
            results = np.array([column[mask].astype(np.int64) for column in columns])
            results = results[:, np.lexsort((results[1], -results[2], results[0]))]
            ranks = np.arange(results.shape[1]) - np.searchsorted(
                results[0], results[0]
            )
            yield pa.record_batch(
                list(results[:, ranks < k]), ["query_id", "vec_id", "score"]
            )
