"""End-to-end job tests on small synthetic datasets with hand-calculated expected results."""

import math
from datetime import datetime, timedelta

import pytest

from filmkin.operators.collaborative import (
    DAMPED,
    UNSEEN_NEAREST_NEIGHBORS,
    recommend_for_configs,
)
from filmkin.operators.evaluation import compute_ranking_metrics
from filmkin.plans import evaluation, from_files, ratings
from filmkin.plans.inputs import read_holdout
from tests.support import assert_same_rows, write_tables

# Users 1 to 3 rate the same ten movies 3, so they are each other's neighbors with similarity 1.
SHARED_RATINGS = dict.fromkeys(range(1, 11), 3)
HISTORIES = {
    1: SHARED_RATINGS,
    2: SHARED_RATINGS | {20: 5, 21: 4},
    3: SHARED_RATINGS | {21: 5, 22: 1},
    4: {30: 2},
}
MOVIES = [
    *((movie, "Shared", [1, 0] if movie <= 8 else [0, 1]) for movie in SHARED_RATINGS),
    (20, "Rare", [0, 1]),
    (21, "Liked", [1, 0]),
    (22, "Both", [1, 1]),
]


def histories_to_log(histories: dict[int, dict[int, float]]) -> list[tuple]:
    """Build a rating log in which each user rates one movie per day, in the given order."""
    return [
        (user, movie, rating, *[datetime(2023, 1, 1) + timedelta(days=day)] * 2)
        for user, history in histories.items()
        for day, (movie, rating) in enumerate(history.items())
    ]


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    requests = [(user, user, datetime(2024, 1, 1)) for user in (1, 99)]
    input_dir = tmp_path_factory.mktemp("worked")
    return write_tables(
        input_dir,
        ratings=histories_to_log(HISTORIES),
        movies=MOVIES,
        rec_requests=requests,
    )


def test_damped_recommender_has_much_higher_precision(spark, data_dir):
    holdout = read_holdout(spark, str(data_dir / "sf0.01"))
    recommendations = recommend_for_configs(
        holdout.training, {"damped": DAMPED, "plain": UNSEEN_NEAREST_NEIGHBORS}
    )
    relevant = holdout.held_out.filter("rating >= 4")
    damped_precision, baseline_precision = (
        compute_ranking_metrics(df, relevant, [10]).first().precision
        for df in recommendations.values()
    )
    assert damped_precision >= 3.5 * baseline_precision > 0


def test_precision_recall_and_ndcg_for_single_hit_at_rank_two(spark, tmp_path):
    # Each user's last two ratings are held out. For user 1, 20 and 21 are recommended; 21 and 40 are relevant.
    histories = {
        1: SHARED_RATINGS | {21: 5, 40: 4},
        2: SHARED_RATINGS | {20: 5, 21: 4, 41: 3.5, 42: 1},
    }
    actual = evaluation.evaluate_top_n(
        spark, write_tables(tmp_path, ratings=histories_to_log(histories))
    )
    rank_two_discount = 1 / math.log2(3)
    expected = [
        (n, 1, 1 / n, 0.5, rank_two_discount / (1 + rank_two_discount))
        for n in (10, 20, 30)
    ]
    assert_same_rows(actual.collect(), expected)


def test_audit_counts_data_quality_issues_by_type(spark, tmp_path):
    usable = [(1, 1, 3), (1, 1, 4), (2, 1, 10), (2, 77, 3)]
    unusable = [(None, 1, 3), (3, 1, math.nan), (4, None, None)]
    log = [(*row, None, datetime(2023, 1, 1)) for row in usable + unusable]
    audit = ratings.audit_ratings(
        spark, write_tables(tmp_path, ratings=log, movies=MOVIES)
    )
    assert audit.first().asDict() == {
        "n_ratings": 7,
        "n_movies": 13,
        "missing_ids": 2,
        "bad_ratings": 2,
        "usable": 4,
        "n_users": 2,
        "off_scale": 1,
        "unknown_movie": 1,
        "surplus": 1,
    }


def test_visitor_ratings_are_weighted_by_movie_similarity(spark, tmp_path):
    # Across its two raters, movie 3 has cosine similarity 1 with movie 1 and 24/25 with movie 2.
    lines = ["1 1 3", "2 1 4", "1 2 4", "2 2 3", "1 3 3", "2 3 4"]
    input_dir = write_tables(
        tmp_path,
        rating_lines=[(n, "a.txt", line) for n, line in enumerate(lines)],
        visitor_ratings=[
            (*row, None)
            for row in [(7, 1, 5), (7, 1, 2), (7, 2, 1), (7, None, 3), (8, 99, 4)]
        ],
    )
    actual = from_files.recommend_for_visitors(spark, input_dir, min_overlap=2)
    assert_same_rows(actual.collect(), [(7, 1, 3, (5 + 0.96) / 1.96, 2)])
