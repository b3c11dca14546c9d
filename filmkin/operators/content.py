"""Content-based filtering: build genre profiles and score movies against them.

A profile is ``weights``, a map from genre id to the sum of a person's ratings on movies of that
genre. A movie's score is the share of the profile's total weight that its genres cover. Movies with
the same genre set always score the same, so each distinct set is scored once, and only the first
few movies of the top-scoring sets become candidates.

Catalog DataFrames in this module must have ``movie_id`` and ``genre_ids``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmkin.functions import kernels
from filmkin.functions.arrays import map_literal, collect_sorted_structs, total
from filmkin.functions.numeric import is_finite, round9, safe_ratio
from filmkin.operators.hubs import TopKSpec
from filmkin.operators.matching import top_targets_by_coverage, top_k_candidates
from filmkin.operators.matrix import RatingMatrix
from filmkin.operators.paths import DetailTables
from filmkin.operators.prediction import Divisor, neighbor_votes, weighted_score
from filmkin.operators.ranking import (
    Order,
    join_top_queue_members,
    with_global_position,
    with_group_position,
    top_n_per_group,
)
from filmkin.operators.skew import find_hot_keys, look_up
from filmkin.workspace import materialize

_PROFILE_VECTOR = ("map_keys(weights) AS dims", "map_values(weights) AS `values`")
_GENRE_VECTOR = ("genre_ids AS dims", "array_repeat(1D, size(genre_ids)) AS `values`")


def genre_weights(ratings: DataFrame, id_col: str) -> DataFrame:
    """Aggregate ``rating`` and ``genre_ids`` rows into ``(id_col, genre_id, n_movies, weight)``.

    Rows without genres are grouped under a null ``genre_id``, so that no id is dropped.
    """
    return (
        ratings.select(id_col, "rating", F.explode_outer("genre_ids").alias("genre_id"))
        .groupBy(id_col, "genre_id")
        .agg(F.count("*").alias("n_movies"), F.sum("rating").alias("weight"))
    )


def user_genre_weights(matrix: RatingMatrix, catalog: DataFrame) -> DataFrame:
    """Compute :func:`genre_weights` over each user's full rating history."""
    ratings = matrix.join_movies(catalog.select("movie_id", "genre_ids"), "left")
    return genre_weights(matrix.hot_users.gather(ratings, "user_id"), "user_id")


def visitor_genre_weights(visitor_ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute :func:`genre_weights` over visitor-submitted ratings, including duplicates."""
    ratings = look_up(
        visitor_ratings, catalog.select("movie_id", "genre_ids"), "movie_id", "left"
    )
    genres_if_valid = F.when(is_finite("rating"), F.col("genre_ids"))
    return genre_weights(ratings.withColumn("genre_ids", genres_if_valid), "visitor_id")


def with_shares(weights: DataFrame, id_col: str) -> DataFrame:
    """Add each genre's ``share`` of the total weight per ``id_col``."""
    share = safe_ratio("weight", F.sum("weight").over(Window.partitionBy(id_col)))
    return weights.filter("genre_id IS NOT NULL").withColumn("share", share)


def profiles(weights: DataFrame, id_col: str) -> DataFrame:
    """Return ``(id_col, weights)`` with one profile per id, which may be empty."""
    entries = collect_sorted_structs("genre_id", "weight")
    non_null_entries = F.filter(entries, lambda entry: entry["genre_id"].isNotNull())
    return weights.groupBy(id_col).agg(
        F.map_from_entries(non_null_entries).alias("weights")
    )


def content_score(weights: Column) -> Column:
    """Return the share of profile weight covered by ``genre_ids``, or 0 if the total is 0."""
    covered = F.transform(
        "genre_ids", lambda genre: F.coalesce(weights[genre], F.lit(0.0))
    )
    return round9(safe_ratio(total(covered), total(F.map_values(weights))))


def rank_catalog(catalog: DataFrame, weights: DataFrame) -> DataFrame:
    """Add ``score`` and ``rank`` to every movie, using one profile summed over all ``weights``."""
    # Safe to collect: there is at most one row per genre, regardless of the number of ratings.
    genre_totals = (
        weights.dropna(subset="genre_id").groupBy("genre_id").sum("weight").collect()
    )
    profile = map_literal(sorted(genre_totals), "map<int,double>")
    scored = catalog.withColumn("score", content_score(profile))
    return with_global_position(
        scored, [F.desc("score"), "movie_id"]
    ).withColumnRenamed("position", "rank")


def top_movies_per_profile(
    genre_profiles: DataFrame, id_col: str, ranked_movies: DataFrame, length: int
) -> DataFrame:
    """Return each profile's top movies as ``(id_col, rank, movie_id, score)``.

    ``ranked_movies`` is the output of :func:`rank_within_genre_sets`.
    """
    queries = genre_profiles.withColumn("depth", F.lit(length).cast("bigint"))
    return _cut(
        _select_candidate_movies(queries, id_col, ranked_movies), id_col, length
    )


def top_unrated_movies(
    matrix: RatingMatrix, catalog: DataFrame, length: int
) -> DataFrame:
    """Return each user's top unrated movies by profile, as ``(user_id, rank, movie_id, score)``."""
    # A user's top unrated movies are always within their overall top `length + n_movies`.
    limits = matrix.users().selectExpr("user_id", f"n_movies + {length} AS depth")
    queries = profiles(user_genre_weights(matrix, catalog), "user_id").join(
        limits, "user_id"
    )
    candidates = _select_candidate_movies(
        queries, "user_id", rank_within_genre_sets(catalog)
    )
    return _cut(matrix.unseen(candidates), "user_id", length)


def rank_within_genre_sets(
    catalog: DataFrame, order: Order = ("movie_id",), *extra_cols: str
) -> DataFrame:
    """Add each movie's ``position`` among the movies with the same genre set."""
    movies = catalog.select("movie_id", "genre_ids", *extra_cols)
    (hot_keys,) = find_hot_keys(movies, ["genre_ids"])
    return materialize(with_group_position(movies, "genre_ids", order, hot_keys))


def _build_genre_set_targets(ranked_movies: DataFrame, *extra_cols: str) -> DataFrame:
    """Build one target per genre set, using its first movie for tie-breaking."""
    first_movies = ranked_movies.filter("position = 1")
    return first_movies.selectExpr(
        "genre_ids AS target", *_GENRE_VECTOR, "group_size AS size", *extra_cols
    )


def _select_candidate_movies(
    queries: DataFrame, id_col: str, ranked_movies: DataFrame
) -> DataFrame:
    top_sets = top_k_candidates(
        queries.selectExpr(f"{id_col} AS query", *_PROFILE_VECTOR, "depth"),
        _build_genre_set_targets(ranked_movies, "movie_id"),
        kernels.share_of_query,
        [("movie_id", "ascending")],
    )
    matches = top_sets.selectExpr(
        f"query AS {id_col}", "target AS genre_ids", "score", "depth"
    )
    return join_top_queue_members(
        matches, ranked_movies.drop("group_size"), "genre_ids"
    )


def _cut(scored: DataFrame, id_col: str, length: int) -> DataFrame:
    candidates = scored.select(id_col, "movie_id", "score")
    ranked = top_n_per_group(
        candidates, [id_col], [F.desc("score"), "movie_id"], length
    )
    return ranked.select(id_col, "rank", "movie_id", "score")


def top_users_per_movie(
    catalog: DataFrame, users: DataFrame, n_users: int
) -> DataFrame:
    """Return each movie's best-matching user profiles as ``(movie_id, rank, user_id, score)``."""
    query_id = F.min("movie_id").alias("query")
    genre_sets = materialize(catalog.groupBy("genre_ids").agg(query_id))
    top_users = top_targets_by_coverage(
        genre_sets.selectExpr("query", *_GENRE_VECTOR),
        users.selectExpr("user_id AS target", *_PROFILE_VECTOR),
        n_users,
    )
    per_movie = look_up(catalog, top_users.join(genre_sets, "query"), "genre_ids")
    return per_movie.selectExpr("movie_id", "rank", "target AS user_id", "score")


def find_similar_by_genre(catalog: DataFrame, length: int) -> DataFrame:
    """Return ``(movie_id, rank, similar_id, similarity, raters)`` by genre Jaccard similarity.

    The catalog must also have ``raters``, which breaks ties. Matches share at least one genre.
    """
    popularity_order = [F.desc("raters"), F.asc("movie_id")]
    ranked_movies = rank_within_genre_sets(
        materialize(catalog.filter("size(genre_ids) > 0")), popularity_order, "raters"
    )
    # Fetch one extra candidate per genre set, since self-matches are filtered out later.
    queries = ranked_movies.filter("position = 1")
    top_sets = top_k_candidates(
        queries.selectExpr(
            "genre_ids AS query", *_GENRE_VECTOR, f"{length + 1}L AS depth"
        ),
        _build_genre_set_targets(ranked_movies, "raters", "movie_id"),
        kernels.jaccard,
        [("raters", "descending"), ("movie_id", "ascending")],
    )
    exact_jaccard = "size(array_intersect(query, target)) / size(array_union(query, target)) AS similarity"
    matches = top_sets.filter("score > 0").selectExpr(
        "query", "target AS genre_ids", exact_jaccard, "depth"
    )
    candidates = join_top_queue_members(
        matches, ranked_movies.drop("group_size"), "genre_ids"
    )
    similar_per_set = (
        top_n_per_group(
            candidates, ["query"], [F.desc("similarity"), *popularity_order], length + 1
        )
        .withColumnRenamed("movie_id", "similar_id")
        .groupBy(F.col("query").alias("genre_ids"))
        .agg(
            collect_sorted_structs("rank", "similar_id", "similarity", "raters").alias(
                "shelf"
            )
        )
    )
    without_self = (
        f"slice(filter(shelf, entry -> entry.similar_id != movie_id), 1, {length})"
    )
    return (
        look_up(ranked_movies, similar_per_set, "genre_ids")
        .selectExpr("movie_id", f"posexplode({without_self}) AS (place, other)")
        .selectExpr(
            "movie_id",
            "place + 1 AS rank",
            "other.similar_id",
            "other.similarity",
            "other.raters",
        )
    )


def blend_with_neighbors(
    matrix: RatingMatrix,
    neighbors: DataFrame,
    catalog: DataFrame,
    content_weight: float,
    length: int,
) -> DataFrame:
    """Rank movies rated by a user's neighbors, but not by the user, with a hybrid score.

    ``score`` is the ``collaborative`` prediction plus ``content_weight`` times the ``content``
    score.
    """
    genres = catalog.select("movie_id", "genre_ids")

    def key_by_votes_and_genres(movies: DataFrame) -> DataFrame:
        with_genres = movies.join(
            genres.withColumnRenamed("movie_id", "target"), "target", "left"
        )
        return with_genres.withColumn(
            "queue", F.struct("profile", "genre_ids").cast("string")
        )

    top_k_spec = TopKSpec(length, alike=key_by_votes_and_genres)
    user_profiles = profiles(user_genre_weights(matrix, catalog), "user_id")
    details = DetailTables(
        materialize(user_profiles.withColumnRenamed("user_id", "source")),
        materialize(genres.withColumnRenamed("movie_id", "target")),
    )
    scored = (
        neighbor_votes(
            matrix, neighbors, mark_seen=True, shortlist=top_k_spec, details=details
        )
        .filter("NOT seen")
        .withColumn("collaborative", weighted_score(Divisor.SUM))
        .withColumn("content", content_score(F.col("weights")))
        .withColumn(
            "score", round9(F.col("collaborative") + content_weight * F.col("content"))
        )
    )
    ranked = top_n_per_group(scored, ["user_id"], [F.desc("score"), "movie_id"], length)
    return ranked.select(
        "user_id", "rank", "movie_id", "collaborative", "content", "score"
    )
