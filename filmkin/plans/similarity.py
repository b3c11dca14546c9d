"""Jobs that compute user-user and movie-movie similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filmkin.operators import pairs, rules, similarity, sketches
from filmkin.operators.collaborative import nearest_movies
from filmkin.operators.matrix import RatingMatrix
from filmkin.operators.similarity import COSINE, PEARSON
from filmkin.operators.skew import semi_join_on_key
from filmkin.plans.inputs import read_current, read_matrix, read_requested
from filmkin.sources.store import Output
from filmkin.sources.tables import read_table, requested_users
from filmkin.workspace import materialize

__all__ = [
    "corating_pairs",
    "capped_corating_pairs",
    "all_user_pairs",
    "overlap_histogram",
    "common_ratings",
    "cosine_similarity",
    "pearson_similarity",
    "top_k_neighbors",
    "approx_top_k_neighbors",
    "neighbor_lists",
    "similar_movies",
    "movie_association_rules",
    "approx_lookalike_users",
]

_NEIGHBOR_COLUMNS = ("user_id", "rank", "neighbor_id", "similarity", "overlap")


def corating_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pair each requested user with everyone who rated the same movie, including both ratings."""
    return pairs.coratings(*read_requested(spark, tables_dir))


def capped_corating_pairs(
    spark: SparkSession, tables_dir: str, *, max_raters: int = 10
) -> DataFrame:
    """Pair a deterministic sample of each movie's raters, so that hot movies do not dominate."""
    return pairs.sampled_coratings(read_current(spark, tables_dir), max_raters)


def all_user_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the cosine similarity matrix of the requested users, including zero-overlap pairs."""
    rating_log = read_table(spark, tables_dir, "ratings")
    users = requested_users(spark, tables_dir)
    matrix = RatingMatrix.from_log(semi_join_on_key(rating_log, users, "user_id"))
    return pairs.similarity_matrix(matrix, COSINE)


def overlap_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count all user pairs by their number of co-rated movies, to help tune ``min_overlap``."""
    return pairs.overlap_counts(read_matrix(spark, tables_dir))


def common_ratings(
    spark: SparkSession, tables_dir: str, *, min_overlap: int = 10
) -> DataFrame:
    """Return the co-rated movies and both ratings for each user pair that meets ``min_overlap``."""
    return pairs.shared_ratings(read_matrix(spark, tables_dir), min_overlap)


def cosine_similarity(
    spark: SparkSession, tables_dir: str, *, min_overlap: int = 10
) -> DataFrame:
    """Build the cosine similarity graph of all user pairs that meet ``min_overlap``."""
    return similarity.similarity_graph(
        read_matrix(spark, tables_dir), COSINE, min_overlap
    )


def pearson_similarity(
    spark: SparkSession, tables_dir: str, *, min_overlap: int = 10
) -> DataFrame:
    """Build the Pearson correlation graph of all user pairs that meet ``min_overlap``."""
    return similarity.similarity_graph(
        read_matrix(spark, tables_dir), PEARSON, min_overlap
    )


def top_k_neighbors(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    neighbors: int = 200,
    min_overlap: int = 10,
) -> DataFrame:
    """Publish each user's nearest neighbors by cosine similarity, for reuse by scoring jobs."""
    matrix = read_matrix(spark, tables_dir)
    neighbors_df = similarity.nearest_neighbors(matrix, COSINE, neighbors, min_overlap)
    return Output(spark, output_dir).publish(
        "neighbors", neighbors_df.select(*_NEIGHBOR_COLUMNS)
    )


def approx_top_k_neighbors(
    spark: SparkSession,
    tables_dir: str,
    *,
    neighbors: int = 200,
    min_overlap: int = 10,
    miss_rate: float = 0.03,
) -> DataFrame:
    """Find approximate nearest neighbors without comparing every pair of co-raters.

    Candidate pairs come from a sample of each user's movies, sized so that a true pair is missed
    with probability at most ``miss_rate``. Returned similarities and overlaps are exact.
    """
    matrix = read_matrix(spark, tables_dir)
    stats = sketches.sampled_pair_stats(matrix, min_overlap, COSINE.sums, miss_rate)
    top_edges = similarity.top_k_edges(
        similarity.symmetrize_edges(COSINE.edges(stats)), neighbors
    )
    return top_edges.select("user_id", "neighbor_id", "rank", "similarity", "overlap")


def neighbor_lists(
    spark: SparkSession, tables_dir: str, *, neighbors: int = 100, min_overlap: int = 10
) -> DataFrame:
    """Build an adjacency list of each user's top neighbors by Pearson correlation."""
    matrix = read_matrix(spark, tables_dir)
    edges = materialize(similarity.similarity_graph(matrix, PEARSON, min_overlap))
    return similarity.adjacency_lists(
        matrix.users(), similarity.symmetrize_edges(edges), neighbors
    )


def similar_movies(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    neighbors: int = 20,
    min_overlap: int = 10,
) -> DataFrame:
    """Publish each movie's nearest neighbors, based on ratings from users who rated both movies."""
    neighbors_df = nearest_movies(
        read_matrix(spark, tables_dir), neighbors, min_overlap
    )
    return Output(spark, output_dir).publish("similar_movies", neighbors_df)


def movie_association_rules(
    spark: SparkSession,
    tables_dir: str,
    *,
    liked_from: float = 4.0,
    min_support: int = 10,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Mine association rules over liked movies, with one or two movies in the antecedent."""
    latest_ratings = read_current(spark, tables_dir)
    likes = RatingMatrix.of(latest_ratings.filter(latest_ratings.rating >= liked_from))
    return rules.association_rules(likes, min_support, min_confidence)


def approx_lookalike_users(
    spark: SparkSession,
    tables_dir: str,
    *,
    min_movies: int = 10,
    min_jaccard: float = 0.5,
    miss_rate: float = 0.005,
) -> DataFrame:
    """Find users with near-identical movie sets, which may be duplicate or shill accounts."""
    return sketches.find_near_duplicate_users(
        read_matrix(spark, tables_dir), min_movies, min_jaccard, miss_rate
    )
