"""Tests that block partitioning reduces shuffle volume without changing results."""

import math
import random
from collections import Counter
from collections.abc import Iterator
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from filmkin.models.biases import BiasModel
from filmkin.models.factors import FactorModel, Training
from filmkin.operators import collaborative, matching, prediction
from filmkin.operators.blocks import BLOCK_COLUMN, BLOCK_ROWS_SETTING, BlockPartitioner
from filmkin.operators.catalog import with_titles
from filmkin.operators.collaborative import (
    RecommenderConfig,
    recommend,
    recommend_from_neighbors,
)
from filmkin.operators.content import blend_with_neighbors
from filmkin.operators.evaluation import Holdout
from filmkin.operators.hubs import TopKSpec
from filmkin.operators.matrix import RatingMatrix
from filmkin.operators.paths import Sum, fold_paths
from filmkin.operators.ranking import sorted_ranked_lists, top_n_per_group
from filmkin.operators.ratings import RATING_KEY
from filmkin.operators.similarity import (
    COSINE,
    PEARSON,
    neighbors_per_measure,
    pair_stats,
)
from filmkin.operators.skew import HOT_KEY_SETTING, anti_join_on_key
from tests.support import (
    assert_same_rows,
    create_df,
    group_movies_by_user,
    create_rating_matrix,
)

MARKETS, USERS, GUEST, HIT = 8, 240, 1_000, 5_000


def get_shuffle_metrics(df, metric: str = "shuffleRecordsWritten") -> list[int]:
    """Return `metric` for each shuffle in the plan. `df` must already have been executed."""

    def visit(node) -> Iterator[int]:
        node_type = node.getClass().getSimpleName()
        if node_type == "ShuffleExchangeExec":
            yield node.longMetric(metric).value()
        if node_type == "AdaptiveSparkPlanExec":
            yield from visit(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            yield from visit(node.plan())
        for n in range(node.children().size()):
            yield from visit(node.children().apply(n))

    return list(visit(df._jdf.queryExecution().executedPlan()))


@pytest.fixture(scope="module")
def session(spark):
    session = spark.newSession()
    session.conf.set(HOT_KEY_SETTING, 60)
    session.conf.set(BLOCK_ROWS_SETTING, 450)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


@pytest.fixture(scope="module")
def ratings() -> dict[tuple[int, int], int]:
    """Ratings for markets with interleaved IDs, plus a hot user and movie spanning all markets."""
    rng = random.Random(5)
    pairs = [
        (user, user % MARKETS + MARKETS * n)
        for user in range(USERS)
        for n in (*range(5), *rng.sample(range(5, 120), 10))
    ]
    pairs += [(GUEST, movie) for movie in range(0, 960, 11)]
    pairs += [(user, HIT) for user in range(0, USERS, 3)]
    return {pair: rng.randint(1, 5) for pair in pairs}


@pytest.fixture(scope="module")
def matrix(session, ratings):
    return create_rating_matrix(session, ratings)


@pytest.fixture(scope="module")
def plain(matrix):
    return replace(matrix, user_blocks=None, movie_blocks=None)


@pytest.fixture(scope="module")
def neighbors(session):
    """Twenty same-market neighbors per user; one user also has the hot user as a neighbor."""
    rows = [
        (u, (u + MARKETS * n) % USERS, 1 / n, n)
        for u in range(USERS)
        for n in range(1, 21)
    ]
    return create_df(
        session, [*rows, (7, GUEST, 0.01, 21)], "user_id neighbor_id similarity rank"
    )


def test_blocks_are_balanced_within_single_community(session):
    dense_matrix = create_rating_matrix(
        session, {(user, movie): 3 for user in range(60) for movie in range(60)}
    )
    sizes = dict(
        dense_matrix.user_blocks.homes().groupBy(BLOCK_COLUMN).count().collect()
    )
    assert sum(sizes.values()) == 60 and max(sizes) < dense_matrix.user_blocks.count
    assert max(sizes.values()) <= 60 / dense_matrix.user_blocks.count + 1


def test_pair_stats_shuffles_raters_once_per_block(matrix, plain):
    actual = pair_stats(matrix, 6)
    expected = pair_stats(plain, 6)
    assert_same_rows(actual.collect(), expected.collect())
    assert sum(get_shuffle_metrics(actual, "dataSize")) < 0.6 * sum(
        get_shuffle_metrics(expected, "dataSize")
    )


def test_single_hot_neighbor_does_not_shuffle_all_votes(matrix, plain, neighbors):
    config = RecommenderConfig(length=3, exclude_seen=True)
    actual, expected = (
        recommend_from_neighbors(m, neighbors, config) for m in (matrix, plain)
    )
    assert_same_rows(actual.collect(), expected.collect())
    # Each user has an extra self-edge, used to flag the movies they have already seen.
    assert (
        max(get_shuffle_metrics(actual))
        <= neighbors.count() + USERS
        < max(get_shuffle_metrics(expected)) / 4
    )


def test_user_mean_join_does_not_shuffle_votes(matrix, plain, neighbors):
    config = RecommenderConfig(length=3, centered=True)
    actual, expected = (
        recommend_from_neighbors(m, neighbors, config) for m in (matrix, plain)
    )
    assert_same_rows(actual.collect(), expected.collect())
    assert max(get_shuffle_metrics(actual)) <= neighbors.count()


def test_genre_and_profile_joins_do_not_shuffle_candidates(
    session, matrix, plain, neighbors
):
    catalog = session.range(900).selectExpr(
        "id AS movie_id", "array(int(id % 7)) AS genre_ids"
    )
    actual, expected = (
        blend_with_neighbors(m, neighbors, catalog, 5.0, 3) for m in (matrix, plain)
    )
    assert_same_rows(actual.collect(), expected.collect())
    assert max(get_shuffle_metrics(actual)) <= neighbors.count() + USERS


def test_votes_cover_all_hot_user_movies_without_being_shuffled(session):
    ratings = {(GUEST, movie): 1 + movie % 2 for movie in range(2_000, 6_200)}
    ratings |= {
        (user, movie): 5 for user in range(12) for movie in (user, 6_199 - user)
    }
    edges = [
        (u, n, 1 / k, k)
        for u in range(12)
        for k, n in enumerate((GUEST, (u + 1) % 12), 1)
    ]
    neighbors = create_df(session, edges, "user_id neighbor_id similarity rank")
    votes = prediction.neighbor_votes(
        create_rating_matrix(session, ratings), neighbors, mark_seen=True
    )

    votes_by_pair = {}
    for user, neighbor, similarity, _ in edges:
        for (rater, movie), rating in ratings.items():
            if rater == neighbor:
                votes_by_pair.setdefault((user, movie), []).append(
                    similarity * 1e9 * rating
                )
    expected = [
        (*pair, len(values), pair in ratings, sum(values))
        for pair, values in votes_by_pair.items()
    ]
    assert sorted(row[:5] for row in votes.collect()) == sorted(expected)
    assert max(get_shuffle_metrics(votes)) < len(expected) / 5


def test_factors_are_replicated_once_per_block(matrix, plain, ratings, monkeypatch):
    replica_counts = []
    original_deliver = BlockPartitioner.deliver

    def deliver_spy(*args):
        replica_counts.append((replicated := original_deliver(*args)).count())
        return replicated

    monkeypatch.setattr(BlockPartitioner, "deliver", deliver_spy)
    config = Training(rank=2, iterations=2)
    actual, expected = (FactorModel.train(m, config).to_rows() for m in (matrix, plain))
    assert_same_rows(actual.collect(), expected.collect())
    assert len(replica_counts) == 4 and max(replica_counts) < len(ratings) / 2


def test_blocks_preserve_factor_predictions_without_hot_keys(session, ratings):
    unskewed = {
        pair: rating
        for pair, rating in ratings.items()
        if pair[0] != GUEST and pair[1] != HIT
    }
    matrix = create_rating_matrix(session, unskewed)
    assert matrix.user_blocks and not matrix.is_skewed
    plain = replace(matrix, user_blocks=None, movie_blocks=None)
    config = Training(2, 1)
    actual, expected = (
        FactorModel.train(m, config).predict(plain) for m in (matrix, plain)
    )
    assert_same_rows(actual.collect(), expected.collect())


def test_training_on_subset_reuses_full_matrix_blocks(matrix, plain):
    train_df = matrix.ratings.filter("(user_id + movie_id) % 5 > 0")
    subsets = [m.with_ratings(train_df) for m in (matrix, plain)]
    assert subsets[0].user_blocks is matrix.user_blocks
    actual, expected = (
        FactorModel.train(subset, Training(2, 1)).to_rows() for subset in subsets
    )
    assert_same_rows(actual.collect(), expected.collect())


def test_sums_by_target_are_mostly_aggregated_map_side(session, matrix, plain):
    movies = session.range(960).toDF("source")
    actual, expected = (
        m.links()
        .reversed()
        .prepacked()
        .join_sources(movies)
        .groupBy("target")
        .sum("value")
        for m in (matrix, plain)
    )
    assert_same_rows(actual.collect(), expected.collect())
    assert get_shuffle_metrics(actual)[0] < get_shuffle_metrics(expected)[0] / 2
    assert_same_rows(
        *(BiasModel.fit(m, 2, 10.0).to_rows().collect() for m in (matrix, plain))
    )


@pytest.mark.parametrize("which", ["matrix", "plain"])
def test_skew_join_does_not_duplicate_input_plan(request, session, which):
    users = session.range(USERS).toDF("source")
    joined = request.getfixturevalue(which).links().join_sources(users)
    assert joined._jdf.queryExecution().analyzed().toString().count("Range (") <= 1


def test_neighbor_lookup_does_not_shuffle_raters(session, matrix, plain, neighbors):
    pairs = [
        (user, user % MARKETS + MARKETS * n) for user in range(USERS) for n in range(5)
    ]
    pairs_df = create_df(session, [*pairs, (3, HIT), (GUEST, 0)], "user_id movie_id")
    actual, expected = (
        prediction.vote_sums_for_pairs(m, neighbors, pairs_df) for m in (matrix, plain)
    )
    assert_same_rows(actual.collect(), expected.collect())
    assert (
        max(get_shuffle_metrics(actual))
        <= neighbors.count()
        < max(get_shuffle_metrics(expected)) / 4
    )


@pytest.fixture
def stored_shuffles(session, monkeypatch) -> list[int]:
    """Record the row count of each shuffle upstream of a checkpoint."""
    sizes, df_class = [], type(session.range(0))
    original_checkpoint = df_class.checkpoint

    def checkpoint_spy(df):
        checkpointed = original_checkpoint(df)
        sizes.extend(get_shuffle_metrics(df))
        return checkpointed

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_spy)
    return sizes


def test_recommend_shuffles_neighbors_only_once(matrix, plain, stored_shuffles):
    config = RecommenderConfig(neighbors=25, min_overlap=5, length=3, exclude_seen=True)
    rows = (actual := recommend(matrix, config)).collect()
    assert (
        sum(
            size > 20 * USERS
            for size in (*stored_shuffles, *get_shuffle_metrics(actual))
        )
        == 1
    )
    assert_same_rows(rows, recommend(plain, config).collect())


def test_recommendations_are_ranked_within_blocks(matrix, plain, neighbors):
    config = RecommenderConfig(length=60)
    actual, expected = (
        recommend_from_neighbors(m, neighbors, config) for m in (matrix, plain)
    )
    assert_same_rows(actual.collect(), expected.collect())
    assert max(get_shuffle_metrics(actual)) <= neighbors.count()


def test_large_catalog_join_preserves_recommendation_partitioning(session, monkeypatch):
    monkeypatch.setattr("filmkin.operators.skew.MAX_BROADCAST_BYTES", 0)
    recs = session.range(0, 400, 1, 4).selectExpr(
        "id DIV 10 AS user_id", "id % 10 AS movie_id"
    )
    movies = session.range(9).selectExpr("id AS movie_id", "string(id) AS title")
    actual = with_titles(recs, movies).selectExpr("*", "spark_partition_id()").collect()
    titles = [*map(str, range(9)), None]
    assert_same_rows(
        actual, [(n // 10, n % 10, titles[n % 10], n // 100) for n in range(400)]
    )
    assert with_titles(recs.limit(0), movies).isEmpty()


def test_hot_user_does_not_cause_repeated_mean_centering(matrix, neighbors):
    votes = prediction.centered_votes(matrix, neighbors)
    assert votes._jdf.queryExecution().analyzed().toString().count("- user_mean") <= 1


def test_adjacency_lists_are_sorted_by_rating(matrix, ratings):
    adjacency = matrix.links().packs().collect()
    assert all(ys == sorted(ys) for _, _, ys in adjacency)
    unpacked = {
        (user, movie): y
        for user, movies, ys in adjacency
        for movie, y in zip(movies, ys)
    }
    assert unpacked == {
        pair: rating for pair, rating in ratings.items() if pair[0] != GUEST
    }


def test_previous_recommendations_are_shuffled_as_one_row_per_user(
    session, monkeypatch, stored_shuffles
):
    monkeypatch.setattr("filmkin.operators.skew.MAX_BROADCAST_BYTES", 0)
    ranks = session.range(0, 400, 1, 4).selectExpr(
        "id DIV 10 user_id", "int(id % 10 + 1) rank"
    )
    new, old = (
        ranks.selectExpr("*", f"{n} AS movie_id") for n in ("rank + 0L", "14L - rank")
    )
    actual = collaborative.with_old_ranks(new, old.filter("user_id > 0"))
    expected = [(u, r, m, 14 - m if u and m > 3 else None) for u, r, m in new.collect()]
    assert_same_rows(actual.collect(), expected)
    assert [
        size for size in (*stored_shuffles, *get_shuffle_metrics(actual)) if size > 40
    ] == [400]


@pytest.mark.parametrize("leaving", [3, 37])
def test_anti_join_avoids_shuffle_when_few_keys_are_removed_or_retained(
    session, monkeypatch, leaving
):
    monkeypatch.setattr("filmkin.operators.skew.MAX_BROADCAST_KEYS", 5)
    df = session.range(400).selectExpr("id DIV 10 AS user_id", "id")
    actual = anti_join_on_key(df, session.range(leaving).toDF("user_id"), "user_id")
    assert sorted(row.id for row in actual.collect()) == list(range(10 * leaving, 400))
    assert get_shuffle_metrics(actual) == []


@pytest.fixture(scope="module")
def log(matrix):
    return matrix.ratings.selectExpr("*", "timestamp_seconds(movie_id) AS rated_at")


def test_only_hot_user_ratings_span_multiple_partitions(log, matrix):
    ratings_df = RatingMatrix.from_log(log).ratings
    assert_same_rows(ratings_df.collect(), matrix.ratings.collect())
    partitions = (
        ratings_df.selectExpr("user_id", "spark_partition_id()")
        .distinct()
        .groupBy("user_id")
    )
    assert [user for user, count in partitions.count().collect() if count > 1] == [
        GUEST
    ]


def test_mean_centering_parallelism_scales_with_block_count(matrix):
    means = matrix.ratings.groupBy("user_id").avg("rating").toDF("user_id", "user_mean")
    actual = replace(
        matrix, user_blocks=replace(matrix.user_blocks, count=640)
    ).deviations(means)
    assert_same_rows(actual.collect(), matrix.centered().ratings.collect())
    assert actual.rdd.getNumPartitions() >= 40


def test_cleaning_and_holdout_split_share_one_shuffle(log, ratings, stored_shuffles):
    holdout = Holdout.of_latest(log)
    assert sum(size >= 15 * USERS for size in stored_shuffles) == 1
    latest_first = {
        user: sorted(movies, reverse=True)
        for user, movies in group_movies_by_user(ratings).items()
    }
    held_out = {
        (user, movie)
        for user, movies in latest_first.items()
        for movie in movies[: len(movies) // 5]
    }
    assert {
        row[:2] for row in holdout.held_out.collect()
    } == held_out and holdout.size == len(held_out)
    assert {
        row[:2] for row in holdout.training.ratings.collect()
    } == ratings.keys() - held_out


def test_users_are_replicated_once_per_shard_range(spark, monkeypatch):
    session = spark.newSession()
    probe_counts = []
    original_visit = matching._visit
    session.conf.set(HOT_KEY_SETTING, 4)

    def visit_spy(probes, *args):
        probe_counts.append(probes.count())
        return original_visit(probes, *args)

    monkeypatch.setattr(matching, "_visit", visit_spy)
    users = session.range(20).selectExpr(
        "id AS user_id", "array(cos(id), sin(id)) AS vector"
    )
    movies = session.range(80).selectExpr(
        "id AS movie_id", "array(cos(id), sin(id)) AS vector", "1D AS potential"
    )
    matrix = create_rating_matrix(session, {(n, n): 3 for n in range(20)})
    actual = matching.top_unrated_by_inner_product(matrix, users, movies, 3)
    scores = [sorted(math.cos(u - m) for m in range(80) if m != u) for u in range(20)]
    expected = [(u, rank, scores[u][-rank]) for u in range(20) for rank in (1, 2, 3)]
    assert_same_rows(actual.select("user_id", "rank", "score").collect(), expected)
    assert probe_counts == [20, 2 * 20]


def test_final_label_propagation_round_shuffles_only_labels(matrix, monkeypatch):
    sizes, df_class = [], type(matrix.ratings)
    original_checkpoint = df_class.checkpoint

    def checkpoint_spy(df):
        checkpointed = original_checkpoint(df)
        sizes.append(get_shuffle_metrics(df, "dataSize"))
        return checkpointed

    fresh_matrix = RatingMatrix.of(matrix.ratings)
    monkeypatch.setattr(df_class, "checkpoint", checkpoint_spy)
    assert fresh_matrix.user_blocks.homes().count() == USERS
    last_size, previous_size, *_ = sizes[0]
    assert last_size < 0.8 * previous_size


def test_shared_hot_neighbor_does_not_shuffle_all_ratings(
    session, matrix, plain, stored_shuffles
):
    users = [user for user in range(USERS) if user % MARKETS < 2]
    edges = [
        (u, n, 1 / k, k)
        for u in users
        for k, n in enumerate((GUEST, (u + 8) % USERS), 1)
    ]
    neighbors = create_df(session, edges, "user_id neighbor_id similarity rank")
    config = RecommenderConfig(length=3)
    matrix.user_blocks.homes()
    stored_shuffles.clear()
    actual = recommend_from_neighbors(matrix, neighbors, config)
    assert max(stored_shuffles) < 10 * USERS
    assert_same_rows(
        actual.collect(), recommend_from_neighbors(plain, neighbors, config).collect()
    )


def test_ranks_neighbors_for_two_measures_in_one_pass(matrix, plain):
    with_blocks, without_blocks = (
        neighbors_per_measure(m, (COSINE, PEARSON), 4, 3) for m in (matrix, plain)
    )
    for actual, expected in zip(with_blocks, without_blocks, strict=True):
        assert_same_rows(actual.select(expected.columns).collect(), expected.collect())


def test_ranked_lists_are_built_and_sorted_in_one_shuffle(session):
    ranked = session.range(90).selectExpr(
        "id % 30 AS id", "-id AS rank", "nullif(id, 0) AS title"
    )
    actual = sorted_ranked_lists(ranked, session.range(31), "id", titles="title")
    expected = [*((n, [n + 60, n + 30, n or None]) for n in range(30)), (30, [])]
    assert list(map(tuple, actual.collect())) == expected
    assert len(get_shuffle_metrics(actual)) == 1


def test_item_based_recommendations_are_ranked_within_blocks(session, matrix, plain):
    edges = [
        (m, (m + MARKETS * n) % 960, 1 / n) for m in range(960) for n in (7, 20, 41, 77)
    ]
    similar_movies = create_df(session, edges, "movie_id similar_id similarity")
    recommend_fn = collaborative.recommend_from_similar_movies
    actual, expected = (recommend_fn(m, similar_movies, 40) for m in (matrix, plain))
    assert_same_rows(rows := actual.collect(), expected.collect())
    assert max(get_shuffle_metrics(actual)) < 0.7 * len(rows)


def test_hot_user_votes_are_not_shuffled_for_aggregation(session, matrix, plain):
    rows = [
        (u, v, 1 / n, n)
        for u in range(USERS)
        for n, v in ((1, (u + 8) % USERS), (2, GUEST))
    ]
    neighbors = create_df(session, rows, "user_id neighbor_id similarity rank")
    # K exceeds the hot user's rating count, so none of that user's votes can be pruned.
    top_k_spec = TopKSpec(100)

    def select_top_movies(votes):
        order = [F.expr("round(weighted / weight, 6)").desc(), "movie_id"]
        return top_n_per_group(votes.drop(BLOCK_COLUMN), ["user_id"], order, 3).select(
            *RATING_KEY, "rank"
        )

    actual, expected = (
        prediction.centered_votes(m, neighbors, True, top_k_spec, select_top_movies)
        for m in (matrix, plain)
    )
    assert_same_rows(actual.collect(), expected.collect())
    assert (
        max(get_shuffle_metrics(actual))
        <= matrix.ratings.count()
        < max(get_shuffle_metrics(expected)) / 4
    )


@pytest.mark.parametrize(
    ("users", "guests", "block_rows"),
    [(200, 0, 50), (200, 0, 20), (0, 2, 200)],
    ids=["fans of a hit", "fans who overfill a block", "guests"],
)
def test_hot_node_paths_are_spread_across_enough_tasks(
    spark, users, guests, block_rows
):
    session = spark.newSession()
    session.conf.set(HOT_KEY_SETTING, 100)
    session.conf.set(BLOCK_ROWS_SETTING, block_rows)
    ratings = {
        (user, movie): 1 + user % 5 for user in range(users) for movie in (user, HIT)
    }
    ratings |= {(-1 - n, movie): 2 for n in range(guests) for movie in range(300)}
    ratings |= {(user, user % 300): 3 for user in range(12_000 * guests)}
    matrix = create_rating_matrix(session, ratings)
    first_hop = matrix.links()
    if guests:
        first_hop = first_hop.with_rows(first_hop.rows.filter("source < 0"))

    def with_partition_id(df):
        return df.drop(BLOCK_COLUMN).withColumn("task", F.spark_partition_id())

    sums = {"total": Sum("x * y")}
    actual = fold_paths(
        first_hop, matrix.links().reversed(), sums, finish=with_partition_id
    ).collect()

    raters = group_movies_by_user((movie, user) for user, movie in ratings)
    expected = Counter()
    for (user, movie), rating in ratings.items():
        for other in raters[movie] if user < 0 or not guests else ():
            expected[user, other] += rating * ratings[other, movie]
    assert sorted((row.source, row.target, row.total) for row in actual) == sorted(
        (*pair, total) for pair, total in expected.items()
    )
    assert max(Counter(row.task for row in actual).values()) <= 15 * block_rows
