"""Tests that the graph jobs match in-memory reference implementations."""

import random
from itertools import pairwise

import numpy as np
import pytest
from filmkin.operators.graph import connected_components, extract_dense_core
from filmkin.plans.similarity_sql import TOP_K_NEIGHBORS
from tests import sample
from tests.support import (
    assert_same_rows,
    current_ratings,
    create_df,
    create_rating_matrix,
)


def test_dense_core_pruning_cascades(spark):
    core_ratings = {(user, movie): 3.0 for user in (1, 2) for movie in (1, 2)}
    chain_ratings = {(n + 1, movie): 3.0 for n in range(2, 7) for movie in (n, n + 1)}
    core_df = extract_dense_core(
        create_rating_matrix(spark, core_ratings | chain_ratings), 2, 2
    ).ratings
    assert set(map(tuple, core_df.select("user_id", "movie_id").collect())) == set(
        core_ratings
    )


def test_long_chain_forms_single_component(spark):
    edges = create_df(spark, [*pairwise(range(120)), (120, 121)], "user_id neighbor_id")
    actual = connected_components(spark.range(123).toDF("user_id"), edges).collect()
    expected = [
        *((n, 0, 120) for n in range(120)),
        (120, 120, 2),
        (121, 120, 2),
        (122, 122, 1),
    ]
    assert_same_rows(actual, expected)


def exact_visit_probabilities(
    movies_by_user: dict[int, set[int]],
) -> tuple[np.ndarray, dict]:
    """Return the exact personalized PageRank matrix (one row per start node) and its node index."""
    movies = set().union(*movies_by_user.values())
    nodes = [("user", user) for user in movies_by_user] + [
        ("movie", movie) for movie in movies
    ]
    index = {node: n for n, node in enumerate(nodes)}
    adjacency = np.zeros((len(nodes), len(nodes)))
    for user, user_movies in movies_by_user.items():
        adjacency[
            index["user", user], [index["movie", movie] for movie in user_movies]
        ] = 1
    adjacency += adjacency.T
    transition_matrix = adjacency / adjacency.sum(axis=1, keepdims=True)
    return np.linalg.inv(np.eye(len(nodes)) - transition_matrix / 2) / 2, index
