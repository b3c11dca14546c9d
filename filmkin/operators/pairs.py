"""Co-ratings and overlap statistics for pairs of users."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filmkin.functions.arrays import collect_sorted_structs
from filmkin.operators.matrix import RatingMatrix
from filmkin.operators.paths import Links, CollectPaths, Sum, fold_paths
from filmkin.operators.ranking import top_n_per_group
from filmkin.operators.similarity import (
    USER_PAIR,
    Measure,
    pair_stats,
    similarity_graph,
)
from filmkin.operators.skew import hot_key_threshold, salted_join
from filmkin.workspace import materialize, materialize_counted, task_count

# Up to this many hot movies have fewer subsets than a single hot movie has raters.
_MAX_HOT_MOVIES_FOR_SUBSETS = 12


def coratings(matrix: RatingMatrix, users: DataFrame) -> DataFrame:
    """Return ``(user_id, neighbor_id, movie_id, rating, neighbor_rating)`` for the given users."""
    neighbor_ratings = matrix.ratings.selectExpr(
        "user_id AS neighbor_id", "movie_id", "rating AS neighbor_rating"
    )
    joined = salted_join(
        matrix.of_users(users).ratings,
        neighbor_ratings,
        "movie_id",
        left_hot=matrix.hot_movies,
        right_hot=matrix.hot_movies,
        expands=True,
    )
    without_self_pairs = joined.filter("user_id != neighbor_id")
    return without_self_pairs.select(
        *USER_PAIR, "movie_id", "rating", "neighbor_rating"
    )


def sampled_coratings(ratings: DataFrame, max_raters: int) -> DataFrame:
    """Return co-ratings from a deterministic sample of at most ``max_raters`` raters per movie."""
    with_sample_key = ratings.withColumn(
        "draw", F.md5(F.concat_ws(":", "movie_id", "user_id"))
    )
    return (
        top_n_per_group(with_sample_key, ["movie_id"], ["draw", "user_id"], max_raters)
        .groupBy("movie_id")
        .agg(collect_sorted_structs("user_id", "rating").alias("kept"))
        .selectExpr("movie_id", "kept", "posexplode(kept) AS (i, user)")
        .selectExpr(
            "movie_id", "user", "explode(slice(kept, i + 2, size(kept))) AS neighbor"
        )
        .selectExpr(
            "movie_id",
            "user.user_id",
            "neighbor.user_id AS neighbor_id",
            "user.rating",
            "neighbor.rating AS neighbor_rating",
        )
    )


def shared_ratings(matrix: RatingMatrix, min_overlap: int) -> DataFrame:
    """Return ``(user_id, neighbor_id, overlap, shared)`` with the co-ratings sorted by movie id."""
    shared_type = "array<struct<movie_id:bigint,rating:double,neighbor_rating:double>>"
    stats = pair_stats(matrix, min_overlap, {"shared": CollectPaths()})
    return stats.withColumn("shared", F.sort_array("shared").cast(shared_type))


def similarity_matrix(matrix: RatingMatrix, measure: Measure) -> DataFrame:
    """Return the strict upper triangle of the user similarity matrix, including zeros.

    The result has ``n * (n - 1) / 2`` rows, so this is for inspecting a selected group of users;
    no recommender uses it. Similarities are computed only for pairs with shared movies, and the
    pairs are partitioned into square tiles of bounded size.
    """
    users, n_users = materialize_counted(matrix.users())
    n_tasks = task_count(users.sparkSession)
    n_bands = math.ceil(
        max(n_users / hot_key_threshold(users.sparkSession), 2 * math.sqrt(n_tasks))
    )
    user_band = f"pmod(xxhash64(user_id), {n_bands})"
    all_bands = f"explode(sequence(0L, {n_bands - 1}L))"
    rows = users.selectExpr(
        "user_id", f"{user_band} AS row_band", f"{all_bands} AS column_band"
    )
    columns = users.selectExpr(
        "user_id AS neighbor_id",
        f"{user_band} AS column_band",
        f"{all_bands} AS row_band",
    )
    tile_keys = ["row_band", "column_band"]
    pairs = rows.repartition(n_tasks, *tile_keys).join(
        columns.repartition(n_tasks, *tile_keys), tile_keys
    )
    return (
        pairs.filter("user_id < neighbor_id")
        .select(USER_PAIR)
        .join(similarity_graph(matrix, measure, 1), USER_PAIR, "left")
        .fillna({"overlap": 0, "similarity": 0.0})
    )


def overlap_counts(matrix: RatingMatrix) -> DataFrame:
    """Return the ``(overlap, pairs, pairs_at_least)`` histogram without enumerating all user pairs.

    All pairs start in bucket 0. Pairs that share a movie then transition to their actual overlap.
    """
    if matrix.hot_movies:
        transitions = _hot_movie_overlap_transitions(matrix)
    else:
        transitions = _transitions_from_zero(pair_stats(matrix, 1, {}))
    deltas = (
        transitions.groupBy("old", "new")
        .agg(F.sum("pairs").alias("pairs"))
        .selectExpr("stack(2, old, -pairs, new, pairs) AS (overlap, pairs)")
    )
    initial_counts = matrix.users().selectExpr(
        "0L AS overlap", "count(*) * (count(*) - 1) DIV 2 AS pairs"
    )
    # An overlap of k requires 2k ratings, so this unpartitioned window has very few rows.
    cumulative_pairs = F.sum("pairs").over(Window.orderBy(F.desc("overlap")))
    return (
        initial_counts.unionByName(deltas)
        .groupBy("overlap")
        .agg(F.sum("pairs").alias("pairs"))
        .filter("pairs > 0")
        .withColumn("pairs_at_least", cumulative_pairs)
    )


def _transitions_from_zero(stats: DataFrame) -> DataFrame:
    return stats.selectExpr("0L AS old", "overlap AS new", "1L AS pairs")


def _hot_movie_overlap_transitions(matrix: RatingMatrix) -> DataFrame:
    """Return ``(old, new, pairs)`` transitions to the hot-movie overlap, then to the full overlap.

    Users who rated the same hot movies form an equivalence class, and the first transitions are
    counted per class. Only pairs that share a non-hot movie need a second transition. A hot user's
    list of hot movies is unbounded, so their pairs are counted individually.
    """
    non_hot_user_ratings, hot_user_ratings = matrix.hot_users.split(
        matrix.ratings, "user_id"
    )
    non_hot_links, hot_links = matrix.hot_movies.split(
        matrix.with_ratings(non_hot_user_ratings).links().rows, "target"
    )
    hot_movie_ids = F.sort_array(F.collect_list("target")).alias("hits")
    hot_movies_by_user = materialize(hot_links.groupBy("source").agg(hot_movie_ids))
    user_classes = materialize(
        hot_movies_by_user.groupBy("hits")
        .agg(F.min("source").alias("source"), F.count("*").alias("users"))
        .withColumn("short", F.size("hits") <= _MAX_HOT_MOVIES_FOR_SUBSETS)
    )
    hot_overlap = "coalesce(array_size(array_intersect(hits, their_hits)), 0L)"
    non_hot_transitions = (
        fold_paths(
            Links(non_hot_links), Links(non_hot_links).reversed(), {}, ascending=True
        )
        .join(hot_movies_by_user, "source", "left")
        .join(hot_movies_by_user.toDF("target", "their_hits"), "target", "left")
        .selectExpr(
            f"{hot_overlap} AS old", f"{hot_overlap} + paths AS new", "1L AS pairs"
        )
    )
    transitions = non_hot_transitions.union(
        _transitions_by_subsets(user_classes.filter("short"))
    ).union(_transitions_for_long_histories(user_classes))
    if not matrix.hot_users:
        return transitions
    stats = pair_stats(matrix, 1, {}, hot_user_ratings.select("user_id").distinct())
    mixed_pairs, hot_pairs = matrix.hot_users.split(stats, "neighbor_id")
    return transitions.union(
        _transitions_from_zero(
            mixed_pairs.union(hot_pairs.filter("user_id < neighbor_id"))
        )
    )


def _transitions_by_subsets(user_classes: DataFrame) -> DataFrame:
    """Count user pairs by hot-movie overlap without a self-join.

    Each bitmask selects a subset of a class's hot movies. A pair that shares ``n`` hot movies is
    counted in ``n choose j`` subsets of size ``j``; inclusion-exclusion corrects the overcount.
    """
    coefficient = "factorial(j) DIV (factorial(n) * factorial(j - n)) * IF((j - n) % 2 = 0, 1, -1)"
    return (
        user_classes.withColumn(
            "mask", F.expr("explode(sequence(1, shiftleft(1, size(hits)) - 1))")
        )
        .groupBy(F.expr("filter(hits, (hit, i) -> bit_get(mask, i) = 1) AS subset"))
        .agg(F.sum("users").cast("decimal(14)").alias("users"))
        .groupBy(F.size("subset").alias("j"))
        .agg(F.expr("sum(users * (users - 1)) AS ordered_pairs"))
        .withColumn("n", F.expr("explode(sequence(1, j))"))
        .groupBy("n")
        .agg(F.expr(f"sum(ordered_pairs * ({coefficient})) DIV 2 AS pairs"))
        .selectExpr("0L", "n", "pairs")
    )


def _transitions_for_long_histories(user_classes: DataFrame) -> DataFrame:
    """Count user pairs by hot-movie overlap by comparing classes pairwise.

    Covers the pairs in which either user has too many hot movies for subset enumeration.
    """
    long_classes = user_classes.filter("NOT short")
    within_class = long_classes.selectExpr(
        "0L", "size(hits)", "users * (users - 1) DIV 2"
    )
    if long_classes.isEmpty():
        return within_class
    long_class_links, all_class_links = (
        Links.measure(
            df.selectExpr("source", "explode(hits) AS target", "users AS value")
        )
        for df in (long_classes, user_classes)
    )
    between_classes = (
        fold_paths(
            long_class_links,
            all_class_links.reversed(),
            {"total": Sum("x * y", "bigint")},
        )
        .join(user_classes.selectExpr("source AS target", "short"), "target")
        .filter("short OR source < target")
    )
    return within_class.union(
        between_classes.selectExpr("0L", "paths", "total DIV paths")
    )
