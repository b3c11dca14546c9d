"""Approximate results stay within their documented error bounds."""

from collections import Counter
from itertools import combinations

import pytest

from filmkin.operators import sketches
from filmkin.operators.hubs import complete_by_lookup
from filmkin.plans import ratings, similarity
from filmkin.plans.inputs_sql import CURRENT, movie_genres
from filmkin.plans.similarity_sql import TOP_K_NEIGHBORS
from tests.support import current_ratings, group_movies_by_user, query


@pytest.fixture(params=["odd rows", "supplied tables"])
def tables(request, odd_tables, data_dir) -> str:
    return odd_tables if request.param == "odd rows" else str(data_dir / "sf0.01")


def test_approx_genre_audience_is_within_error_bound(spark, tables):
    _, exact = query(
        tables,
        f"""WITH {CURRENT}, {movie_genres()}
        SELECT genre_id, period, count(*), count(DISTINCT user_id)
        FROM usable JOIN movie_genres USING (movie_id),
            unnest([strftime(rated_at, '%Y-%m'), 'all']) periods(period)
        WHERE rated_at IS NOT NULL GROUP BY ALL""",
    )
    approx = ratings.approx_genre_audience(spark, tables).collect()
    for approx_row, exact_row in zip(sorted(approx), sorted(exact), strict=True):
        assert approx_row[:3] == exact_row[:3]
        assert abs(approx_row.users - exact_row[3]) <= max(2, 0.05 * exact_row[3])


def test_approx_size_quantiles_are_within_error_bound(spark, tables):
    pairs = current_ratings(tables)
    sizes = {
        "movies_per_user": Counter(user for user, _ in pairs).values(),
        "users_per_movie": Counter(movie for _, movie in pairs).values(),
    }
    rows = ratings.approx_size_quantiles(spark, tables).collect()
    assert len({row[:2] for row in rows}) == len(rows) == 12
    for measure, percentile, count, estimate in rows:
        values = sizes[measure]
        assert count == len(values) and estimate in values
        assert (
            100 * sum(value <= estimate for value in values)
            >= (percentile - 0.5) * count
        )
        assert (
            100 * sum(value < estimate for value in values)
            <= (percentile + 0.5) * count
        )
        assert percentile < 100 or estimate == max(values)


def test_approx_lookalike_users_have_high_recall_and_no_false_positives(spark, tables):
    movies = {
        u: history
        for u, history in group_movies_by_user(current_ratings(tables)).items()
        if len(history) >= 10
    }
    exact = {
        (a, b, len(movies[a] & movies[b]), jaccard)
        for a, b in combinations(sorted(movies), 2)
        if (jaccard := len(movies[a] & movies[b]) / len(movies[a] | movies[b])) >= 0.5
    }
    approx = set(map(tuple, similarity.approx_lookalike_users(spark, tables).collect()))
    assert {pair for pair in exact if pair[3] == 1} <= approx <= exact
    assert len(approx) >= 0.95 * len(exact) > 0


def test_approx_neighbors_have_high_recall_when_most_movies_are_hot(
    spark, odd_tables, hot_above
):
    hot_above(22)
    exact = {(user, *rest) for user, _, *rest in query(odd_tables, TOP_K_NEIGHBORS)[1]}
    neighbors_df = similarity.approx_top_k_neighbors(spark, odd_tables).drop("rank")
    approx = set(map(tuple, neighbors_df.collect()))
    assert approx <= exact
    assert len(approx) >= 0.9 * len(exact) > 0


def test_approx_neighbors_have_high_recall_with_fewer_candidates(
    spark, data_dir, monkeypatch
):
    input_dir = str(data_dir / "sf0.01")
    candidate_counts = []

    def spy_complete_by_lookup(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return complete_by_lookup(candidates_df, *args)

    monkeypatch.setattr(sketches, "complete_by_lookup", spy_complete_by_lookup)
    approx = set(
        map(
            tuple,
            similarity.approx_top_k_neighbors(spark, input_dir).drop("rank").collect(),
        )
    )
    exact = {(user, *rest) for user, _, *rest in query(input_dir, TOP_K_NEIGHBORS)[1]}
    histories = group_movies_by_user(current_ratings(input_dir)).values()
    n_overlapping_pairs = sum(
        not a.isdisjoint(b) for a, b in combinations(histories, 2)
    )
    assert 0.9 * len(exact) <= len(approx & exact) < len(exact)
    assert candidate_counts[0] < 0.75 * n_overlapping_pairs
