"""Test similarities, predictions and rankings against hand-calculated results for 19 ratings."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from filmkin.operators import content, prediction
from filmkin.operators.collaborative import (
    COSINE_FILTERING,
    NEAREST_NEIGHBORS,
    PEARSON_FILTERING,
    RecommenderConfig,
    select_neighbors,
    recommend,
)
from filmkin.operators.matrix import RatingMatrix
from filmkin.operators.prediction import Divisor
from filmkin.operators.ratings import prune_to_neighborhoods
from filmkin.operators.similarity import (
    COSINE,
    PEARSON,
    edges_per_measure,
    nearest_neighbors,
    pair_stats,
    similarity_graph,
)
from filmkin.sources.tables import user_ids_to_df, visitor_ratings_to_df
from tests.support import create_df, create_rating_matrix

HISTORIES = {
    1: {1: 5, 2: 3, 3: 4},
    2: {1: 4, 2: 2, 3: 3, 4: 5},  # perfect positive correlation with user 1
    3: {1: 1, 2: 5, 3: 3, 4: 2, 5: 4},  # perfect negative correlation with user 1
    4: {1: 3, 2: 3, 7: 5},  # zero variance on co-rated movies
    6: {6: 4},  # no co-rated movies
    10: {3: 2, 9: 5, 10: 5},  # one co-rated movie and two with tied ratings
}
RATINGS = {
    (user, m): r for user, history in HISTORIES.items() for m, r in history.items()
}

# Overlap, cosine similarity and Pearson correlation for each user pair with a co-rated movie.
EXPECTED_PAIR_STATS = {
    (1, 2): (3, 0.997929, 1),
    (1, 3): (3, 0.764946, -1),
    (1, 4): (2, 0.970143, 0),
    (1, 10): (1, 1, 0),
    (2, 3): (4, 0.719092, -0.831522),
    (2, 4): (2, 0.948683, 0),
    (2, 10): (1, 1, 0),
    (3, 4): (2, 0.832050, 0),
    (3, 10): (1, 1, 0),
}


@pytest.fixture(scope="module")
def matrix(spark):
    return create_rating_matrix(spark, RATINGS)


@pytest.fixture(scope="module")
def asking(spark):
    return user_ids_to_df(spark, [1, 6, 99])


def near(expected):
    return pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize(("measure", "place"), [(COSINE, 1), (PEARSON, 2)])
def test_similarities(matrix, measure, place):
    edges = similarity_graph(matrix, measure, min_overlap=1).collect()
    assert {edge[:2]: edge.overlap for edge in edges} == {
        p: v[0] for p, v in EXPECTED_PAIR_STATS.items()
    }
    assert {e[:2]: e.similarity for e in edges} == near(
        {p: v[place] for p, v in EXPECTED_PAIR_STATS.items()}
    )


@pytest.mark.parametrize("shift", [100.1, 100_000.1, -1e8])
def test_pearson_is_shift_invariant(spark, matrix, shift):
    shifted = {
        pair: rating + shift * (pair[0] in (3, 4)) for pair, rating in RATINGS.items()
    }
    edges = similarity_graph(
        create_rating_matrix(spark, shifted), PEARSON, min_overlap=1
    ).collect()
    assert {e[:2]: e.similarity for e in edges} == near(
        {p: v[2] for p, v in EXPECTED_PAIR_STATS.items()}
    )
    assert sorted(edges) == sorted(
        similarity_graph(matrix, PEARSON, min_overlap=1).collect()
    )


def test_pearson_shift_does_not_affect_cosine_in_same_pass(spark):
    shifted_matrix = create_rating_matrix(
        spark, {pair: r + 1e8 * (pair[0] == 3) for pair, r in RATINGS.items()}
    )
    edge_dfs = edges_per_measure(
        shifted_matrix, (COSINE, PEARSON), lambda m: pair_stats(m, 1)
    )
    for measure, edges in zip((COSINE, PEARSON), edge_dfs):
        assert sorted(edges.collect()) == sorted(
            similarity_graph(shifted_matrix, measure, 1).collect()
        )


@pytest.mark.parametrize(
    ("min_overlap", "expected"), [(1, [10, 2]), (2, [2, 4]), (3, [2, 3])]
)
def test_min_overlap_applies_before_top_k(matrix, min_overlap, expected):
    neighbors = (
        nearest_neighbors(matrix, COSINE, 2, min_overlap)
        .filter("user_id = 1")
        .collect()
    )
    assert [
        row.neighbor_id for row in sorted(neighbors, key=lambda row: row.rank)
    ] == expected


def test_weighted_predictions(matrix, asking):
    votes = prediction.neighbor_votes(
        matrix, select_neighbors(matrix, COSINE_FILTERING, asking)
    )
    scores = dict(
        votes.select("movie_id", prediction.weighted_score(Divisor.SUM)).collect()
    )
    assert scores == near(
        {1: 2.805357, 2: 3.194643, 3: 2.638058, 4: 3.698241, 5: 4, 7: 5, 9: 5, 10: 5}
    )


@pytest.mark.parametrize(
    ("divisor", "expected"),
    [
        (
            Divisor.SUM_OF_ABS,
            {1: 5.25, 2: 2.25, 3: 3.75, 4: 5.25, 5: 3, 7: 0, 9: 0, 10: 0},
        ),
        (Divisor.ABS_OF_SUM, {1: 0, 2: 0, 3: 0, 4: 0, 5: 3, 7: 0, 9: 0, 10: 0}),
    ],
)
def test_centered_predictions(matrix, asking, divisor, expected):
    votes = prediction.centered_votes(
        matrix, select_neighbors(matrix, PEARSON_FILTERING, asking)
    )
    scores = votes.select("movie_id", prediction.centered_score(divisor))
    assert dict(scores.collect()) == near(expected)


@pytest.mark.parametrize(
    ("recipe", "expected"),
    [
        (COSINE_FILTERING, [9, 7, 10, 5, 4, 2, 1, 3]),
        (RecommenderConfig(min_overlap=1), [7, 9, 10, 5, 4, 2, 1, 3]),
        (RecommenderConfig(min_overlap=1, exclude_seen=True), [7, 9, 10, 5, 4]),
        (RecommenderConfig(min_overlap=1, neighbors=1, length=2), [9, 10]),
        (
            replace(PEARSON_FILTERING, divisor=Divisor.SUM_OF_ABS),
            [4, 1, 3, 5, 2, 9, 7, 10],
        ),
        (NEAREST_NEIGHBORS, []),
    ],
)
def test_rankings(matrix, asking, recipe, expected):
    ranked = sorted(recommend(matrix, recipe, asking).collect())
    assert [row[:3] for row in ranked] == [
        (1, n, m) for n, m in enumerate(expected, start=1)
    ]


def test_neighborhood_pruning_preserves_user_recommendations(spark, matrix):
    user = user_ids_to_df(spark, [4])
    pruned_matrix = RatingMatrix.of(prune_to_neighborhoods(matrix.ratings, user))
    assert dict(pruned_matrix.users().collect()) == {1: 3, 2: 4, 3: 5, 4: 3}
    actual, expected = (
        recommend(m, COSINE_FILTERING, user).collect() for m in (pruned_matrix, matrix)
    )
    assert sorted(actual) == sorted(expected) != []


def test_recommender_config_rejects_zero_length():
    with pytest.raises(ValueError, match="length"):
        RecommenderConfig(length=0)


def test_content_ranking(spark):
    genres = {
        1: [1, 5],
        2: [8],
        3: [1, 8],
        4: [1, 5, 8],
        5: [5],
        6: [0],
        7: [],
        9: [1],
        10: [1],
    }
    catalog = create_df(spark, genres.items(), "movie_id genre_ids")
    catalog = catalog.withColumn("genre_ids", F.col("genre_ids").cast("array<int>"))
    visitor_ratings = visitor_ratings_to_df(spark, [(3, 4), (1, 5), (404, 5), (2, 3)])
    profile = content.profiles(
        content.visitor_genre_weights(visitor_ratings, catalog), "visitor_id"
    )
    top_movies = content.top_movies_per_profile(
        profile, "visitor_id", content.rank_within_genre_sets(catalog), 20
    )

    ranked = sorted(top_movies.collect())
    assert [row.movie_id for row in ranked] == [4, 3, 1, 9, 10, 2, 5, 6, 7]
    assert [row.score * 21 for row in ranked] == near([21, 16, 14, 9, 9, 7, 5, 0, 0])
