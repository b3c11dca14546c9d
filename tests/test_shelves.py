"""Diversification and allocation match sequential greedy reference implementations."""

import random
from collections import Counter

from filmkin.operators import shelves
from filmkin.operators.shelves import allocate_with_capacity
from tests.support import assert_same_rows, create_df


def reference_allocation(candidates, user_capacity: int, movie_capacity: int):
    user_counts, movie_counts = Counter(), Counter()
    for user, rank, movie, score, support, *_ in sorted(
        candidates, key=lambda c: (-c[3], -c[4], *c)
    ):
        if user_counts[user] < user_capacity and movie_counts[movie] < movie_capacity:
            user_counts[user] += 1
            movie_counts[movie] += 1
            yield user, user_counts[user], movie, rank, score, support


def test_allocation_resolves_cascading_rejections_from_hot_movie(spark, hot_above):
    hot_above(5)
    chain = [
        (n, rank, n + rank, 9.0 - n - rank / 3, 1) for n in range(5) for rank in (1, 2)
    ]
    candidates = [*chain, *((100 + n, 1, 1, 10.0, 1) for n in range(20))]
    actual = allocate_with_capacity(
        create_df(spark, candidates, "user_id rank movie_id score support"), 1, 1
    ).collect()
    assert_same_rows(actual, reference_allocation(candidates, 1, 1))
    assert sorted(row.old_rank for row in actual) == [1, 2, 2, 2, 2, 2]


def test_later_iterations_process_only_unresolved_candidates(spark, monkeypatch):
    rng = random.Random(4)
    candidates = []
    row_counts = []
    original_judged = shelves._judged
    for user in range(600):
        scored_movies = sorted(
            (rng.randint(-9, 0) / 2, movie) for movie in rng.sample(range(200), 8)
        )
        candidates += [
            (user, rank, movie, -neg_score, 1)
            for rank, (neg_score, movie) in enumerate(scored_movies, 1)
        ]

    def spy_judged(pending_df, *args):
        row_counts.append(pending_df.count())
        return original_judged(pending_df, *args)

    monkeypatch.setattr(shelves, "_judged", spy_judged)
    actual = allocate_with_capacity(
        create_df(spark, candidates, "user_id rank movie_id score support"), 3, 10
    ).collect()
    assert_same_rows(actual, reference_allocation(candidates, 3, 10))
    assert (
        len(row_counts) > 2
        and sum(row_counts[1:]) < row_counts[0]
        and row_counts[-1] < row_counts[0] / 20
    )
