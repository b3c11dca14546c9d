"""With many hot movies and no minimum overlap, results stay exact although most pairs are pruned."""

import math
import random
from collections import Counter
from itertools import combinations

import pytest

from filmkin.operators import hits
from filmkin.operators.matrix import RatingMatrix
from filmkin.operators.pairs import overlap_counts
from filmkin.operators.similarity import COSINE, PEARSON, contender_stats, top_k_edges
from filmkin.workspace import materialize
from tests.support import assert_same_rows, create_df, create_rating_matrix

Histories = dict[int, dict[int, float]]


def make_skewed_histories(
    n_users: int, n_hot_movies: int, max_hot_per_user: int, marks=(1, 2, 3, 4, 5)
) -> Histories:
    """Generate rating histories that mix hot movies with movies local to small user clusters.

    Users 3 and 4 rate every hot movie, and user 5 rates none of them.
    """
    rng, users = random.Random(n_hot_movies), {}
    for user in rng.sample(range(n_users), n_users):
        hot_count = {3: n_hot_movies, 4: n_hot_movies, 5: 0}.get(
            user, rng.randint(1, max_hot_per_user)
        )
        local_movies = [
            1000 + len(users) // 10 * 6 + n
            for n in rng.sample(range(6), rng.randint(0, 4))
        ]
        users[user] = {
            m: rng.choice(marks)
            for m in rng.sample(range(n_hot_movies), hot_count) + local_movies
        }
    return {user: history for user, history in users.items() if history}


def histories_to_matrix(spark, users: Histories):
    return create_rating_matrix(
        spark, {(u, m): r for u, history in users.items() for m, r in history.items()}
    )


def reference_nearest_neighbors(
    users: Histories, user: int, k: int, centered: bool
) -> list[tuple]:
    edges = []
    for neighbor in users.keys() - {user}:
        if common_movies := users[user].keys() & users[neighbor].keys():
            vectors = [[users[u][m] for m in common_movies] for u in (user, neighbor)]
            xs, ys = (
                [len(common_movies) * r - centered * sum(vector) for r in vector]
                for vector in vectors
            )
            norm_product = math.sqrt(math.sumprod(xs, xs) * math.sumprod(ys, ys))
            similarity = (
                round(math.sumprod(xs, ys) / norm_product, 9) if norm_product else 0.0
            )
            edges.append((user, neighbor, len(common_movies), similarity))
    edges.sort(key=lambda edge: (-edge[3], -edge[2], edge[1]))
    return [(*edge, rank) for rank, edge in enumerate(edges[:k], 1)]


@pytest.mark.parametrize(
    ("n_hits", "measures", "marks", "share"),
    [
        (12, [COSINE, PEARSON], (-2, 0, 1, 1.5, 3), 0.75),
        (40, [PEARSON], (1, 2, 3, 4, 5), 0.4),
        (40, [COSINE], (4, 4, 4, 4, 5), 0.4),
        (90, [COSINE, PEARSON], (-1, 0, 2, 4), 0.9),
    ],
)
def test_neighbors_are_exact_with_many_hot_movies(
    spark, hot_above, n_hits, measures, marks, share
):
    hot_above(15)
    users = make_skewed_histories(1500, n_hits, 5, marks)
    query_users = [user for user in users if user < 150]
    matrix = histories_to_matrix(spark, users)
    query_users_df = create_df(spark, zip(query_users), "user_id")
    assert matrix.hot_movies.count == n_hits

    stats_df = materialize(
        contender_stats(matrix, 3, 1, users=query_users_df, measures=measures)
    )
    for measure in measures:
        expected = [
            row
            for u in query_users
            for row in reference_nearest_neighbors(users, u, 3, measure is PEARSON)
        ]
        assert_same_rows(top_k_edges(measure.edges(stats_df), 3).collect(), expected)
    n_overlapping_pairs = sum(
        not users[u].keys().isdisjoint(history)
        for u in query_users
        for history in users.values()
    )
    assert (
        stats_df.count() == stats_df.select("user_id", "neighbor_id").distinct().count()
    )
    assert stats_df.count() < share * n_overlapping_pairs


def test_candidate_pairs_per_user_stay_bounded_as_user_count_grows(spark, hot_above):
    hot_above(100)
    pair_counts = []
    for n_users in (5_000, 40_000):
        users, query_users_df = make_skewed_histories(
            n_users, 12, 3, marks=(2, 5)
        ), spark.range(10, 70).toDF("user_id")
        stats_df = contender_stats(
            histories_to_matrix(spark, users),
            3,
            1,
            users=query_users_df,
            measures=[PEARSON],
        )
        stats_df = materialize(stats_df)
        expected = [
            row
            for user in range(10, 70)
            for row in reference_nearest_neighbors(users, user, 3, True)
        ]
        assert_same_rows(top_k_edges(PEARSON.edges(stats_df), 3).collect(), expected)
        pair_counts.append(stats_df.count())
    assert pair_counts[1] < 2 * pair_counts[0] and pair_counts[1] < 60 * 200


def test_all_user_search_uses_queues_of_three_or_more_hot_movies(
    spark, hot_above, monkeypatch
):
    hot_above(100)
    max_combo_sizes = []
    original_first_paths = hits._HotNodeSearch.first_paths

    def spy_first_paths(search, queues, known):
        max_combo_sizes.append(queues.offered.selectExpr("max(size(combo))").first()[0])
        return original_first_paths(search, queues, known)

    monkeypatch.setattr(hits._HotNodeSearch, "first_paths", spy_first_paths)
    users = make_skewed_histories(6_000, 9, 4, marks=(4, 4, 4, 4, 4, 4, -1))
    stats_df = contender_stats(
        histories_to_matrix(spark, users), 2, 1, measures=[COSINE]
    )
    expected = [
        row
        for u in users
        if u % 20 == 0
        for row in reference_nearest_neighbors(users, u, 2, False)
    ]
    actual_df = top_k_edges(COSINE.edges(stats_df), 2).filter("user_id % 20 = 0")
    assert_same_rows(actual_df.collect(), expected)
    assert max_combo_sizes[0] >= 3


def test_queue_scan_continues_past_known_dissimilar_users(spark, hot_above):
    hot_above(15)
    users = {0: {1: 1, 2: 5}} | {user: {1: 5, 2: 1} for user in range(1, 60)}
    users |= {user: {1 + user % 7: 3} for user in range(60, 300)}
    stats_df = contender_stats(
        histories_to_matrix(spark, users), 2, 1, measures=[COSINE]
    )
    expected = [
        row
        for user in users
        for row in reference_nearest_neighbors(users, user, 2, False)
    ]
    assert_same_rows(top_k_edges(COSINE.edges(stats_df), 2).collect(), expected)
    assert expected[0] == (0, 63, 1, 1.0, 1)


@pytest.mark.parametrize(("n_hits", "most_hits"), [(40, 8), (90, 16)])
def test_overlap_counts_are_exact_with_many_hot_movies(
    spark, hot_above, n_hits, most_hits
):
    hot_above(25)
    users = make_skewed_histories(600, n_hits, most_hits)
    users |= {1000 + n: users[6 + n % 9] for n in range(27)}
    counts = Counter(
        len(a.keys() & b.keys()) for a, b in combinations(users.values(), 2)
    )
    expected = [
        (n, counts[n], sum(counts[m] for m in counts if m >= n)) for n in counts
    ]
    matrix = histories_to_matrix(spark, users)
    assert (matrix.hot_movies.count, matrix.hot_users.count) == (n_hits, 2)
    assert_same_rows(overlap_counts(matrix).collect(), expected)


def test_counts_billions_of_pairs_sharing_hot_movies_without_generating_them(spark):
    n_users, n_groups = 200_000, 40
    movie_id_expr = f"explode(array(id % {n_groups}, (id + 1) % {n_groups}, (id + 2) % {n_groups})) AS movie_id"
    ratings_df = spark.range(n_users).selectExpr(
        "id AS user_id", movie_id_expr, "1D AS rating"
    )
    group_size = n_users // n_groups
    expected = {
        3: n_groups * math.comb(group_size, 2),
        2: n_groups * group_size**2,
        1: n_groups * group_size**2,
    }
    expected[0] = math.comb(n_users, 2) - sum(expected.values())
    actual_df = overlap_counts(RatingMatrix.of(ratings_df))
    assert dict(actual_df.select("overlap", "pairs").collect()) == expected
