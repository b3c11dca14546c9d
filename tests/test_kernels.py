"""The dense kernels match Python and NumPy reference implementations on arbitrary small inputs."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from filmkin.functions import kernels

profile = st.dictionaries(st.integers(0, 5), st.integers(-2, 4).map(float), max_size=4)
genres = st.frozensets(st.integers(0, 4), max_size=3)


def make_sparse_vector_table(
    id_column: str, vectors: list[dict], **extra_columns: list[int]
) -> pa.Table:
    return pa.table(
        {
            id_column: pa.array(range(len(vectors)), pa.int64()),
            "dims": pa.array([list(v) for v in vectors], pa.list_(pa.int32())),
            "values": pa.array(
                [list(v.values()) for v in vectors], pa.list_(pa.float64())
            ),
            **{
                column: pa.array(values, pa.int64())
                for column, values in extra_columns.items()
            },
        }
    )


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(st.tuples(profile, st.integers(1, 8)), max_size=4),
    st.lists(genres, max_size=25),
)
def test_tile_candidates_include_top_k_for_every_query(queries, movies):
    genre_sets = list(dict.fromkeys(movies))
    movies_by_target = [
        [m for m, genre_ids in enumerate(movies) if genre_ids == target]
        for target in genre_sets
    ]
    matches = kernels.best_in_tile(
        make_sparse_vector_table(
            "query", [weights for weights, _ in queries], depth=[k for _, k in queries]
        ),
        make_sparse_vector_table(
            "target",
            [dict.fromkeys(s, 1.0) for s in genre_sets],
            size=[*map(len, movies_by_target)],
        ),
        kernels.share_of_query,
    ).to_pylist()

    for query_id, (weights, k) in enumerate(queries):
        total = sum(weights.values())
        scores = [
            sum(weights.get(g, 0) for g in genre_ids) / total if total else 0
            for genre_ids in movies
        ]
        expected = sorted(
            (-round(score, 9), movie) for movie, score in enumerate(scores)
        )
        candidates = sorted(
            (-row["score"], movie)
            for row in matches
            if row["query"] == query_id
            for movie in movies_by_target[row["target"]][: row["depth"]]
        )
        assert candidates[:k] == expected[:k]


@settings(deadline=None, database=None)
@given(
    st.lists(st.sets(st.integers(0, 80), min_size=1, max_size=6), max_size=5),
    st.integers(0),
)
def test_solves_systems_of_different_sizes_in_one_batch(variable_sets, seed):
    rng = np.random.default_rng(seed)
    systems, expected = [], []
    for ids in map(sorted, variable_sets):
        features, rhs = rng.normal(size=(4, len(ids))), rng.normal(size=len(ids))
        matrix = features.T @ features + np.eye(len(ids))
        entries = [
            (ids[i], ids[j], matrix[i, j]) for i, j in zip(*np.triu_indices(len(ids)))
        ]
        entries += [(i, kernels.RIGHT_HAND_SIDE, value) for i, value in zip(ids, rhs)]
        systems.append([entries[n] for n in rng.permutation(len(entries))])
        expected.append(np.linalg.solve(matrix, rhs))

    coo_arrays = (
        pa.array(
            [[entry[n] for entry in entries] for entries in systems], pa.list_(dtype)
        )
        for n, dtype in enumerate([pa.int32(), pa.int32(), pa.float64()])
    )
    solutions = kernels.solve_symmetric(*coo_arrays).to_pylist()
    for solution, expected_solution in zip(solutions, expected, strict=True):
        np.testing.assert_allclose(solution, expected_solution, atol=1e-12)
