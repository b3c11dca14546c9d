import math
import random

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from filmkin.llm import queries, search
from filmkin.llm.queries_sql import SEARCH_EMBEDDINGS
from filmkin.llm.search import quantize, top_k
from tests.llm.corpus import table
from tests.support import assert_same_rows


def make_vectors_df(spark, rows):
    return table(spark, rows, {"vec_id": pa.int64(), "vector": pa.list_(pa.int64())})


def reference_top_k(query_rows, rows, k, exclude_own=True):
    for query_id, query in query_rows:
        candidates = [
            (vec_id, vector)
            for vec_id, vector in rows
            if vec_id != query_id or not exclude_own
        ]
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        )


def tied_rows():
    """Build small signed vectors, a third of them identical, plus zero and mismatched-length ones."""
    rng = random.Random(0)
    rows = [
        (vec_id, [rng.randint(-3, 3) for _ in range(7)]) for vec_id in range(-100, 100)
    ]
    duplicates = [(vec_id, [3, -3, 3, 0, 2, 2, -3]) for vec_id in range(100, 200)]
    return [*rows, *duplicates, (200, [0] * 7), (205, []), (210, [-9]), (215, [1] * 9)]


@pytest.mark.parametrize(
    ("lists", "broadcast_cells"), [(2, 10**6), (3, 200), (12, 10**6)]
)
def test_top_k_matches_brute_force(spark, monkeypatch, lists, broadcast_cells):
    monkeypatch.setattr(search, "_SHARD_ROWS", 64)
    rows = tied_rows()
    query_rows = [row for row in rows if row[0] % 5 == 0]
    input_dfs = make_vectors_df(spark, query_rows), make_vectors_df(spark, rows)
    result = top_k(*input_dfs, 5, lists=lists, max_broadcast_cells=broadcast_cells)
    assert_same_rows(result.collect(), reference_top_k(query_rows, rows, 5))


def test_finds_best_match_not_ranked_first_in_any_list(spark):
    distractors = [(i, [9, -9] if i % 2 else [-9, 9]) for i in range(20)]
    rows = [*distractors, (20, [1, 1]), (21, [-1, -1])]
    query_rows = [(20, [1, 1])]
    result = top_k(
        make_vectors_df(spark, query_rows),
        make_vectors_df(spark, rows),
        2,
        exclude_own=False,
    )
    assert sorted(map(tuple, result.collect())) == [(20, 1, 20, 2), (20, 2, 0, 0)]


def test_threshold_prunes_most_candidates():
    matrix = np.random.default_rng(0).integers(-99, 100, (2000, 64))
    cutoffs = np.sort(matrix[:50] @ matrix.T)[:, -6]
    rows = [
        {"vec_id": vec_id, "vector": vector} for vec_id, vector in enumerate(matrix)
    ]
    query_rows = [
        {**row, "cutoff": cutoff, "cutoff_id": 2000}
        for row, cutoff in zip(rows, cutoffs)
    ]
    candidates, _ = search._select_above_threshold(
        search._Tile(pa.array(query_rows), pa.array(rows), 2, 64)
    )
    assert 50 * 6 <= len(candidates) < 0.1 * 50 * 2000


def test_top_k_handles_dirty_rows_small_inputs_and_large_components(spark):
    rows = [(1, [2**30 + 1, 1]), (2, [2**30 + 3, -1]), (3, [-(2**31), 5])]
    dirty_rows = [(None, [1, 1]), (4, None), (5, [1, None]), rows[0], (2, [0, 0])]
    vectors_df = make_vectors_df(spark, rows + dirty_rows)
    assert_same_rows(
        top_k(vectors_df, vectors_df, 5).collect(), reference_top_k(rows, rows, 5)
    )
    empty_df = make_vectors_df(spark, [])
    assert (
        top_k(empty_df, vectors_df, 5).collect()
        == top_k(vectors_df, empty_df, 5).collect()
        == []
    )


@pytest.mark.parametrize("huge", [2**63 - 1, -(2**63)])
def test_int64_score_overflow_raises(spark, huge):
    queries_df = make_vectors_df(spark, [(0, [9])])
    vectors_df = make_vectors_df(spark, [(1, [1]), (2, [huge])])
    with pytest.raises(Exception, match="OverflowError"):
        top_k(queries_df, vectors_df, 5).collect()


def test_only_finite_vectors_are_quantized(spark):
    embeddings = [
        [0.5, -0.001, 0.0],
        [],
        None,
        [1.0, None],
        [math.nan],
        [math.inf],
        [-math.inf],
    ]
    df = table(
        spark,
        [(vector,) for vector in embeddings],
        {"embedding": pa.list_(pa.float32())},
    )
    actual = [row[0] for row in df.select(quantize("embedding", 256)).collect()]
    assert actual == [[128, -1, 0], [], None, None, None, None, None]


def test_search_embeddings_matches_reference_sql(spark, data_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/sf0.1/embeddings.parquet").create_view(
        "embeddings"
    )
    expected = connection.sql(SEARCH_EMBEDDINGS)
    result = queries.search_embeddings(spark, f"{data_dir}/sf0.1")
    assert result.columns == list(expected.columns)
    assert_same_rows(result.collect(), expected.fetchall())
