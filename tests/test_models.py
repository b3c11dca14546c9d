"""Models with a unique solution match a reference; the others beat a baseline on held-out data."""

import math
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from filmkin.models.biases import BiasModel
from filmkin.models.blend import blended_score, fit_blend
from filmkin.models.factors import FactorModel, Training
from filmkin.operators import matching
from filmkin.operators.matching import top_unrated_by_inner_product
from filmkin.operators.skew import HOT_KEY_SETTING
from filmkin.plans import learning
from filmkin.plans.inputs_sql import HOLDOUT, movie_genres, votes
from filmkin.sources.store import Output
from filmkin.workspace import PARTITIONS_SETTING, run_concurrently
from tests import sample
from tests.support import (
    assert_same_rows,
    current_ratings,
    create_df,
    group_movies_by_user,
    create_rating_matrix,
    query,
    load_train_test_split,
    write_tables,
)

SPARSE_VECTOR_COLUMNS = "target dims values"


@pytest.fixture
def supplied(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture
def output(spark, tmp_path) -> Output:
    return Output(spark, str(tmp_path))


def load_movie_genres(input_dir: str) -> dict[int, set[int]]:
    return defaultdict(
        set,
        group_movies_by_user(
            query(input_dir, f"WITH {movie_genres()} FROM movie_genres")[1]
        ),
    )


def collect_ranked_lists(ranked_df) -> dict[int, list]:
    ranked_lists = defaultdict(list)
    for row in sorted(ranked_df.collect(), key=lambda row: row.rank):
        ranked_lists[row.user_id].append(row)
    return ranked_lists


def test_biases_match_reference(spark, odd_tables, output):
    ratings = current_ratings(odd_tables)
    mean = np.mean(list(ratings.values()))
    bias = [defaultdict(float), {}]
    counts = [Counter(ids) for ids in zip(*ratings)]
    for axis in (1, 0) * 10:
        residual_sums = defaultdict(float)
        for pair, rating in ratings.items():
            residual_sums[pair[axis]] += rating - mean - bias[1 - axis][pair[1 - axis]]
        bias[axis] = {
            key: total / (counts[axis][key] + 10)
            for key, total in residual_sums.items()
        }

    expected = [
        (kind, key, counts[axis][key], value)
        for axis, kind in enumerate(["user", "movie"])
        for key, value in bias[axis].items()
    ]
    assert_same_rows(
        learning.fit_rating_biases(spark, odd_tables, output.path).collect(), expected
    )

    reloaded_model = BiasModel.from_rows(output.table("model").read())
    predictions_df = reloaded_model.predict(
        create_rating_matrix(spark, {(9, 1): 0, (-99, -99): 0})
    ).drop("rating")
    known_pair_score = mean + bias[0][9] + bias[1][1]
    assert_same_rows(
        predictions_df.collect(), [(9, 1, known_pair_score), (-99, -99, mean)]
    )


def test_genre_weights_match_ridge_regression(spark, odd_tables):
    ratings = current_ratings(odd_tables)
    genres = load_movie_genres(odd_tables)
    expected = []
    for user, movies in group_movies_by_user(ratings).items():
        user_genres = sorted(set().union(*(genres[movie] for movie in movies)))
        features = np.array(
            [[genre in genres[movie] for genre in user_genres] for movie in movies],
            float,
        )
        user_ratings = np.array([ratings[user, movie] for movie in movies])
        rhs = features.T @ (user_ratings - user_ratings.mean())
        weights = np.linalg.solve(features.T @ features + np.eye(len(user_genres)), rhs)
        expected += [
            (user, g, int(n), w)
            for g, n, w in zip(user_genres, features.sum(axis=0), weights)
        ]
    assert_same_rows(
        learning.learn_genre_weights(spark, odd_tables).collect(), expected
    )


def test_score_blend_matches_least_squares(spark, odd_tables):
    _, rows = query(
        odd_tables,
        f"""WITH {HOLDOUT}, {votes("knn", "training", "cosine", 200, 10)}
        SELECT 1, mean, coalesce(movie_mean, (SELECT avg(rating) FROM training)),
            coalesce(mean_score, mean), rating
        FROM held_out JOIN knn_means USING (user_id) LEFT JOIN knn_votes USING (user_id, movie_id)
        LEFT JOIN (SELECT movie_id, avg(rating) AS movie_mean FROM training GROUP BY ALL)
            USING (movie_id)""",
    )
    samples = np.array(rows, float)
    coefficients = np.linalg.lstsq(samples[:, :4], samples[:, 4])[0]
    expected = zip(["intercept", "user_mean", "movie_mean", "neighbors"], coefficients)
    assert_same_rows(learning.learn_score_blend(spark, odd_tables).collect(), expected)


def test_blend_splits_weight_evenly_across_identical_features(spark):
    rows = [(1.0, x, x, x, 1 + 3 * x) for x in (1.0, 2.5, 4.0)]
    training_df = create_df(
        spark, rows, "intercept user_mean movie_mean neighbors rating"
    )
    coefficients = fit_blend(training_df)
    assert list(coefficients.values()) == pytest.approx([1, 1, 1, 1])
    predictions = training_df.select(blended_score(coefficients)).collect()
    assert_same_rows(predictions, [row[-1:] for row in rows])


def test_predictions_stay_finite_with_extreme_outlier_rating(spark):
    ratings = {
        (user, movie): 1 + user * movie % 5 for user in range(6) for movie in range(5)
    }
    matrix = create_rating_matrix(spark, ratings | {(0, 0): 1e60})
    predictions = (
        FactorModel.train(matrix, Training(iterations=2)).predict(matrix).collect()
    )
    assert len(predictions) == len(ratings) and all(
        math.isfinite(row[-1]) for row in predictions
    )


def test_factor_model_beats_user_mean_regardless_of_partitioning_and_salting(
    spark, supplied
):
    def fit_and_predict(hot_key_threshold: int, n_partitions: int) -> list:
        session = spark.newSession()
        session.conf.set(HOT_KEY_SETTING, hot_key_threshold)
        session.conf.set(PARTITIONS_SETTING, n_partitions)
        return sorted(learning.learn_rating_factors(session, supplied).collect())

    rows, salted_rows = run_concurrently(
        spark, lambda: fit_and_predict(5_000, 8), lambda: fit_and_predict(200, 13)
    )
    assert [row[:3] for row in rows] == sorted(
        (*pair, rating) for pair, rating in load_train_test_split(supplied)[1].items()
    )
    ratings, baseline, predictions = np.array([row[2:] for row in rows]).T
    assert math.dist(ratings, predictions) <= 0.9 * math.dist(ratings, baseline)
    assert [row.predicted for row in salted_rows] == pytest.approx(
        predictions, abs=1e-6
    )


def test_factor_recommendations_match_top_predictions_of_saved_model(
    spark, odd_tables, output
):
    ranked_lists = collect_ranked_lists(
        learning.recommend_from_factors(spark, odd_tables, output.path)
    )
    model = {
        (row.kind, row.entity_id): row for row in output.table("model").read().collect()
    }
    movies_by_user = group_movies_by_user(current_ratings(odd_tables))
    candidates = {
        movie for movie, *_ in sample.tables()["movies"] if ("movie", movie) in model
    }

    def predict(user, movie):
        user_params = model["user", user]
        movie_params = model["movie", movie]
        biases = model["mean", 0].bias + user_params.bias + movie_params.bias
        return biases + np.dot(user_params.factors, movie_params.factors)

    assert set(ranked_lists) == set(movies_by_user)
    for user, rows in ranked_lists.items():
        scores = {
            movie: predict(user, movie) for movie in candidates - movies_by_user[user]
        }
        expected_scores = pytest.approx(
            sorted(scores.values(), reverse=True)[:20], abs=1e-8
        )
        assert [row.score for row in rows] == expected_scores
        assert [scores.pop(row.movie_id) for row in rows] == expected_scores


def test_shard_pruning_preserves_top_movies(spark, hot_above):
    rng = np.random.default_rng(2)
    user_vectors = np.vstack([rng.normal(size=(29, 3)), np.zeros(3)])
    movie_vectors = rng.normal(size=(300, 3)) * rng.lognormal(size=(300, 1))
    ratings = {
        (u, m): 1.0
        for u in range(30)
        for m in range(300)
        if rng.random() < (u < 3) * 0.98
    }
    matrix = create_rating_matrix(spark, ratings)
    movie_rows = zip(
        range(300), movie_vectors.tolist(), np.linalg.norm(movie_vectors, axis=1)
    )

    hot_above(12)
    actual_df = top_unrated_by_inner_product(
        matrix,
        create_df(spark, enumerate(user_vectors.tolist()), "user_id vector"),
        create_df(spark, movie_rows, "movie_id vector potential"),
        5,
    )
    ranked_lists = collect_ranked_lists(actual_df)
    scores = user_vectors @ movie_vectors.T
    for user in range(30):
        unrated = [
            m
            for m in np.argsort(-scores[user], stable=True)
            if (user, m) not in ratings
        ]
        assert [row.movie_id for row in ranked_lists[user]] == unrated[:5]


def test_audience_search_prunes_shards_and_preserves_top_users(
    spark, hot_above, monkeypatch
):
    rng = np.random.default_rng(3)
    weights = np.round(20 * rng.dirichlet(np.full(6, 0.3), 400))
    weights[:9] = [[0] * 6, [3, -3, 0, 0, 0, 0], [-2, 0, 1, 0, 0, 0]] * 3
    genre_sets = [list(combo) for n in (1, 2) for combo in combinations(range(7), n)]
    visit_counts = []

    def spy_visit(visits_df, *args):
        visit_counts.append(visits_df.count())
        return original_visit(visits_df, *args)

    original_visit = matching._visit
    monkeypatch.setattr(matching, "_visit", spy_visit)
    hot_above(10)
    actual_df = matching.top_targets_by_coverage(
        create_df(
            spark,
            [(n, g, [1.0] * len(g)) for n, g in enumerate(genre_sets)],
            "query dims values",
        ),
        create_df(
            spark,
            [(n, *w.nonzero(), w[w != 0]) for n, w in enumerate(weights)],
            SPARSE_VECTOR_COLUMNS,
        ),
        5,
    )
    expected = []
    for n, genre_ids in enumerate(genre_sets):
        scores = [
            w[[g for g in genre_ids if g < 6]].sum() / (w.sum() or math.inf)
            for w in weights
        ]
        top_users = sorted(
            enumerate(scores), key=lambda item: (-round(item[1], 9), item[0])
        )[:5]
        expected += [
            (n, user, score, rank) for rank, (user, score) in enumerate(top_users, 1)
        ]
    assert_same_rows(actual_df.collect(), expected)
    assert sum(visit_counts) < len(genre_sets) * 40 / 2


def test_watch_ranking_beats_popularity_baseline(spark, supplied, output):
    ranked_lists = collect_ranked_lists(
        learning.learn_watch_ranking(spark, supplied, output.path)
    )
    training, held_out = load_train_test_split(supplied)
    rating_counts = Counter(movie for _, movie in training)
    movies_by_popularity = sorted(
        rating_counts, key=lambda movie: (-rating_counts[movie], movie)
    )
    hits = Counter()
    for user, seen in group_movies_by_user(training).items():
        baseline_movies = [
            movie for movie in movies_by_popularity if movie not in seen
        ][:20]
        hits["baseline"] += sum((user, movie) in held_out for movie in baseline_movies)
        hits["model"] += sum(
            (user, row.movie_id) in held_out for row in ranked_lists[user]
        )
    assert dict(output.table("hits").read().collect()) == hits
    assert hits["model"] >= 1.2 * hits["baseline"]


def test_watch_ranking_returns_full_list_of_unseen_movies_per_user(spark, odd_tables):
    ranked_lists = collect_ranked_lists(learning.learn_watch_ranking(spark, odd_tables))
    movies_by_user = group_movies_by_user(load_train_test_split(odd_tables)[0])
    training_movies = set().union(*movies_by_user.values())
    assert set(ranked_lists) == set(movies_by_user)
    for user, rows in ranked_lists.items():
        assert [row.rank for row in rows] == list(range(1, 21))
        assert (
            len(
                {row.movie_id for row in rows}
                & (training_movies - movies_by_user[user])
            )
            == 20
        )
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )


@pytest.mark.parametrize("source", ["odd_tables", "supplied"])
def test_taste_segments_cluster_users_by_genre_profile(spark, output, request, source):
    input_dir = request.getfixturevalue(source)
    genres = load_movie_genres(input_dir)
    weights = defaultdict(lambda: np.zeros(1 + max(set().union(*genres.values()))))
    for (user, movie), rating in current_ratings(input_dir).items():
        weights[user][list(genres[movie])] += rating
    rows = learning.learn_taste_segments(spark, input_dir, output.path).collect()
    assert sorted(r.user_id for r in rows) == sorted(
        u for u, w in weights.items() if w.sum() > 0
    )

    points = np.array(
        [weights[row.user_id] / weights[row.user_id].sum() for row in rows]
    )
    labels = np.array([row.segment for row in rows])
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(8)]
    )
    distances = np.linalg.norm(points[:, None] - centroids[None], axis=2)
    assigned_distances = distances[np.arange(len(rows)), labels]
    np.testing.assert_allclose(
        [row.distance for row in rows], assigned_distances, atol=1e-9
    )
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-12) >= 0.95
    assert np.sum(assigned_distances**2) <= 0.85 * np.sum(
        (points - points.mean(axis=0)) ** 2
    )
    saved_segments = sorted(output.table("segments").read().collect())
    np.testing.assert_allclose(
        [row.mean_profile for row in saved_segments], centroids, atol=1e-9
    )


def test_predicted_genres_beat_most_frequent_genre_baseline(spark, supplied, output):
    genres = load_movie_genres(supplied)
    rows = learning.learn_missing_genres(spark, supplied, output.path).collect()
    labeled = [row for row in rows if row.labeled]
    n_correct = sum(row.genre_id in genres[row.movie_id] for row in labeled)
    n_baseline_correct = max(
        Counter(g for row in labeled for g in genres[row.movie_id]).values()
    )
    assert n_correct >= n_baseline_correct + 0.05 * len(labeled)
    unlabeled = [(row.movie_id, row.genre_id) for row in rows if not row.labeled]
    assert_same_rows(output.table("guessed_genres").read().collect(), unlabeled)


def test_genre_prediction_does_not_leak_labels_from_same_fold(spark, tmp_path):
    tables = sample.tables()
    tables["movies"] = [
        (m, t, [0, 0, 1] if m % 5 == 0 else None) for m, t, _ in tables["movies"]
    ]
    input_dir = write_tables(tmp_path, **tables)
    rating_counts = Counter(movie for _, movie in current_ratings(input_dir))
    expected = [
        (movie, movie % 5, movie % 5 == 0, None if movie % 5 == 0 else 2)
        for movie, *_ in tables["movies"]
        if rating_counts[movie] >= 10
    ]
    assert_same_rows(
        learning.learn_missing_genres(spark, input_dir).collect(), expected
    )
