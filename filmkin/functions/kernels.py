"""Dense linear algebra kernels that run on Arrow batches inside Spark tasks."""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum number of matrix cells processed at a time.
_MAX_CELLS_PER_CHUNK = 1 << 20

# Sentinel column index for the right-hand side of a linear system.
RIGHT_HAND_SIDE = -1

# Computes scores from the dot products and the sums of the query and target vectors.
ScoreFunction = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def inner_product(dots, query_totals, target_totals):
    """Return the unnormalized inner product."""
    return dots


def share_of_query(dots, query_totals, target_totals):
    """Return the fraction of the query's total weight covered by the target."""
    return _safe_divide(dots, query_totals)


def share_of_target(dots, query_totals, target_totals):
    """Return the fraction of the target's total weight covered by the query."""
    return _safe_divide(dots, target_totals)


def jaccard(dots, query_totals, target_totals):
    """Return the Jaccard similarity (intersection over union) of binary vectors."""
    return _safe_divide(dots, query_totals + target_totals - dots)


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.where(denominator == 0, np.inf, denominator)


def best_in_tile(
    queries: pa.Table, targets: pa.Table, score: ScoreFunction
) -> pa.Table:
    """Return ``(query, target, score, depth)`` for each query's top-scoring targets.

    Ties go to the earlier target. An optional ``at_least`` column sets a minimum score per query.
    """
    queries = queries.sort_by("depth")
    dims = np.unique(_flatten_to_numpy(targets["dims"]))
    left, left_totals = _to_dense_matrix(queries, dims)
    right, right_totals = _to_dense_matrix(targets, dims)
    limits = queries["depth"].to_numpy()
    group_sizes = targets["size"].to_numpy()
    min_scores = np.full(len(queries), -np.inf)
    if "at_least" in queries.column_names:
        min_scores = queries["at_least"].fill_null(-np.inf).to_numpy()

    results = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0), np.zeros(0, int))]
    chunk_size = max(1, _MAX_CELLS_PER_CHUNK // max(1, len(right)))
    for start in range(0, len(left) if len(right) else 0, chunk_size):
        chunk = slice(start, start + chunk_size)
        scores = score(
            left[chunk] @ right.T, left_totals[chunk, None], right_totals[None, :]
        )
        rows, *rest = _select_top_candidates(
            scores, limits[chunk], min_scores[chunk], group_sizes
        )
        results.append((rows + start, *rest))
    rows, columns, scores, n_eligible = map(np.concatenate, zip(*results))
    query_ids = _take(queries["query"], rows)
    target_ids = _take(targets["target"], columns)
    return pa.table(
        {"query": query_ids, "target": target_ids, "score": scores, "depth": n_eligible}
    )


def _take(ids: pa.ChunkedArray, indices: np.ndarray) -> pa.ChunkedArray:
    """Select ids by index, making list elements nullable as Spark expects."""
    selected = ids.take(indices)
    return (
        selected.cast(pa.list_(ids.type.value_type))
        if pa.types.is_list(ids.type)
        else selected
    )


def _select_top_candidates(
    scores: np.ndarray,
    limits: np.ndarray,
    min_scores: np.ndarray,
    group_sizes: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Select the target groups that can reach each row's top k and count their eligible members."""
    max_k = int(min(limits.max(), scores.shape[1]))
    thresholds = np.maximum(min_scores, np.partition(scores, -max_k, axis=1)[:, -max_k])
    # The tolerance keeps scores that tie with the threshold after rounding.
    rows, columns = np.nonzero(scores >= thresholds[:, None] - 2e-9)
    raw_scores = scores[rows, columns]
    rounded_scores = (
        np.trunc(raw_scores * 1e9 + np.copysign(0.5, raw_scores)) / 1e9 + 0.0
    )
    order = np.lexsort((-rounded_scores, rows))
    rows = rows[order]
    columns = columns[order]
    rounded_scores = rounded_scores[order]

    index = np.arange(len(rows))
    is_new_row = np.diff(rows, prepend=-1) != 0
    is_new_score = is_new_row | (np.diff(rounded_scores, prepend=0.0) != 0)
    row_start = np.maximum.accumulate(index * is_new_row)
    tie_start = np.maximum.accumulate(index * is_new_score)
    member_offsets = np.cumsum(group_sizes[columns]) - group_sizes[columns]
    # A target ranks after all members of higher-scoring targets and the first of each earlier tie.
    min_ranks = (
        member_offsets[tie_start] - member_offsets[row_start] + index - tie_start
    )
    n_eligible = np.minimum(group_sizes[columns], limits[rows] - min_ranks)
    mask = n_eligible > 0
    return rows[mask], columns[mask], rounded_scores[mask], n_eligible[mask]


def _to_dense_matrix(
    vectors: pa.Table, dims: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sparse ``(dims, values)`` rows as a dense matrix over ``dims``, plus full row sums."""
    row_indices = _list_parent_indices(vectors["dims"])
    entry_dims = _flatten_to_numpy(vectors["dims"])
    values = _flatten_to_numpy(vectors["values"])
    in_dims = np.isin(entry_dims, dims)
    matrix = np.zeros((len(vectors), len(dims)))
    matrix[row_indices[in_dims], np.searchsorted(dims, entry_dims[in_dims])] = values[
        in_dims
    ]
    return matrix, np.bincount(row_indices, values, len(vectors))


def solve_symmetric(rows: pa.Array, columns: pa.Array, values: pa.Array) -> pa.Array:
    """Solve one positive definite system per list of upper-triangle and right-hand-side entries.

    Each solution contains only the unknowns that occur in its system, in ascending id order.
    """
    system_ids = _list_parent_indices(rows)
    row = _flatten_to_numpy(rows)
    column = _flatten_to_numpy(columns)
    value = _flatten_to_numpy(values)
    stride = int(row.max(initial=0)) + 1
    unknowns = np.unique(system_ids * stride + row)
    offsets = np.searchsorted(unknowns, np.arange(len(rows) + 1) * stride)
    sizes = np.diff(offsets)

    def to_local_index(ids: np.ndarray) -> np.ndarray:
        return (
            np.searchsorted(unknowns, system_ids * stride + ids) - offsets[system_ids]
        )

    i = to_local_index(row)
    j = np.where(column == RIGHT_HAND_SIDE, sizes[system_ids], to_local_index(column))
    solutions = np.zeros(len(unknowns))
    for size in np.unique(sizes):
        systems = np.flatnonzero(sizes == size)
        mask = sizes[system_ids] == size
        batch_index = np.searchsorted(systems, system_ids[mask])
        # The last row and column of each matrix hold the right-hand side.
        augmented = np.zeros((len(systems), size + 1, size + 1))
        augmented[batch_index, i[mask], j[mask]] = augmented[
            batch_index, j[mask], i[mask]
        ] = value[mask]
        batch_solutions = np.linalg.solve(
            augmented[:, :-1, :-1], augmented[:, :-1, -1:]
        )
        solutions[offsets[systems, None] + np.arange(size)] = batch_solutions[:, :, 0]
    return pa.ListArray.from_arrays(offsets.astype(np.int32), solutions)


def _flatten_to_numpy(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False)


def _list_parent_indices(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(lists)), lengths)
