"""Rating prediction from similarity-weighted neighbor votes.

Votes are rows ``(user_id, movie_id, support, seen, weighted, weight, abs_weight)``: the number of
neighbors who rated the movie, whether the user rated it, and the sums of similarity times rating,
similarity and absolute similarity. Similarities are scaled by one billion and rounded, so sums
over whole- and half-star ratings are exact and independent of task completion order.
"""

from __future__ import annotations

from enum import Enum
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmkin.functions.numeric import BILLION, round9, safe_ratio
from filmkin.operators.blocks import BLOCK_COLUMN, get_block_columns, without_block
from filmkin.operators.hubs import TopKSpec, aggregate_top_k_paths
from filmkin.operators.matrix import RatingMatrix
from filmkin.operators.paths import (
    NO_DETAILS,
    DetailTables,
    Finalizer,
    Links,
    Sum,
    paths_between,
)
from filmkin.operators.ratings import RATING_KEY, means_by_user
from filmkin.operators.similarity import USER_PAIR
from filmkin.operators.skew import salted_join
from filmkin.workspace import materialize

# A self-link with this sentinel weight contributes no vote but flags the movie as seen, which
# avoids joining all candidates with the ratings.
_OWN_RATING_MARKER = "CAST('NaN' AS double)"
_WEIGHT = f"rint(similarity * {BILLION}D)"


class Divisor(Enum):
    """Denominator of the weighted mean. All options are equal if no similarity is negative."""

    SUM = "weight"
    ABS_OF_SUM = "abs(weight)"
    SUM_OF_ABS = "abs_weight"


def weighted_score(divisor: Divisor) -> Column:
    """Return the weighted mean of the votes, or 0 if the divisor is 0."""
    return round9(safe_ratio("weighted", F.expr(divisor.value)))


def centered_score(divisor: Divisor, damping: float = 0.0) -> Column:
    """Return ``user_mean`` plus the weighted mean deviation, or 0 if the denominator is 0.

    ``damping`` adds weight to the denominator, shrinking low-weight scores toward ``user_mean``.
    """
    score = F.col("user_mean") + F.try_divide(
        "weighted", F.expr(divisor.value) + damping * BILLION
    )
    return round9(F.coalesce(score, F.lit(0.0)))


def neighbor_votes(
    matrix: RatingMatrix,
    neighbors: DataFrame,
    mark_seen: bool = False,
    shortlist: TopKSpec | None = None,
    details: DetailTables = NO_DETAILS,
    finish: Finalizer = without_block,
) -> DataFrame:
    """Aggregate votes for every movie rated by at least one of a user's ranked ``neighbors``.

    ``seen`` is always false unless ``mark_seen`` is set. With a ``shortlist``, movies that cannot
    rank in the top k may be pruned. In ``details``, users are sources and movies are targets.
    """
    link = f"struct(neighbor_id AS target, {_WEIGHT} AS value)"
    self_link = f"struct(user_id AS target, {_OWN_RATING_MARKER} AS value)"
    links = (
        f"IF(rank = 1, array({link}, {self_link}), array({link}))"
        if mark_seen
        else f"array({link})"
    )
    link_rows = neighbors.selectExpr(
        *get_block_columns(neighbors), "user_id AS source", f"inline({links})"
    )
    # Even a user with few ratings can be a neighbor of many others and cause skew.
    neighbor_links = Links.measure(link_rows, matrix.user_blocks)
    return _votes(neighbor_links, matrix.links(), "x", "y", shortlist, details, finish)


def centered_votes(
    matrix: RatingMatrix,
    neighbors: DataFrame,
    mark_seen: bool = False,
    shortlist: TopKSpec | None = None,
    finish: Finalizer = without_block,
) -> DataFrame:
    """Aggregate votes from each neighbor's mean-centered ratings and add ``user_mean``."""
    means = means_by_user(matrix.ratings).selectExpr(
        "user_id", "mean_rating AS user_mean"
    )
    means = materialize(means)
    deviations = matrix.deviations(means)
    details = DetailTables(of_sources=means.withColumnRenamed("user_id", "source"))
    # Skew handling reads the ratings several times, so materialize to avoid recomputing the join.
    centered = matrix.with_ratings(
        materialize(deviations) if matrix.is_skewed else deviations
    )
    return neighbor_votes(centered, neighbors, mark_seen, shortlist, details, finish)


def similar_movie_votes(
    matrix: RatingMatrix,
    similarities: DataFrame,
    shortlist: TopKSpec | None = None,
    finish: Finalizer = without_block,
) -> DataFrame:
    """Aggregate item-based votes from each user's ratings of similar movies.

    For each ``(movie_id, similar_id, similarity)`` row of ``similarities``, a rating of
    ``similar_id`` counts as a vote for ``movie_id``. With a ``shortlist``, movies that cannot
    rank in the top k may be pruned.
    """
    links = similarities.selectExpr(
        "similar_id AS source", "movie_id AS target", f"{_WEIGHT} AS value"
    )
    self_links = (
        similarities.select("movie_id")
        .distinct()
        .selectExpr("movie_id", "movie_id", _OWN_RATING_MARKER)
    )
    similarity_links = Links.measure(links.union(self_links), matrix.movie_blocks)
    return _votes(matrix.links(), similarity_links, "y", "x", shortlist, finish=finish)


def same_weighted_mean(profiles: DataFrame) -> DataFrame:
    """Add a ``queue`` key that groups movies by weight profile.

    A profile with a single weight uses only its sign, as the magnitude cancels out of the mean.
    """
    has_single_weight = F.size(F.array_compact("profile")) == 1
    signs = F.transform("profile", lambda weight: F.signum(weight))
    queue_key = F.when(has_single_weight, signs).otherwise(F.col("profile"))
    return profiles.withColumn("queue", queue_key.cast("string"))


def _votes(
    first_hop: Links,
    second_hop: Links,
    weight_col: str,
    rating_col: str,
    shortlist: TopKSpec | None,
    details: DetailTables = NO_DETAILS,
    finish: Finalizer = without_block,
) -> DataFrame:
    vote_weight = f"nanvl({weight_col}, 0D)"
    aggregations = {
        "weighted": Sum(f"{vote_weight} * {rating_col}"),
        "weight": Sum(vote_weight),
        "abs_weight": Sum(f"abs({vote_weight})"),
        "own": Sum(f"IF(isnan({weight_col}), 1, 0)", "bigint"),
    }

    def finalize_votes(aggregated: DataFrame) -> DataFrame:
        votes = aggregated.filter("paths > own").selectExpr(
            "source AS user_id",
            "target AS movie_id",
            "paths - own AS support",
            "own > 0 AS seen",
            "weighted",
            "weight",
            "abs_weight",
            *aggregated.drop("source", "target", "paths", *aggregations).columns,
        )
        return finish(votes)

    shortlist = shortlist or TopKSpec(None)
    return aggregate_top_k_paths(
        first_hop,
        second_hop,
        aggregations,
        shortlist,
        details=details,
        finish=finalize_votes,
    )


def neighbor_ratings(
    matrix: RatingMatrix, neighbors: DataFrame, pairs: DataFrame
) -> DataFrame:
    """For each user-movie pair in ``pairs``, return one row per neighbor who rated the movie.

    The result has the columns of both inputs plus ``neighbor_rating``. The join with the lower
    fan-out runs first: on the movie's raters for a regular movie, or on the user's neighbors for
    a hot one.
    """
    if matrix.user_blocks:
        return _neighbor_ratings_in_blocks(matrix, neighbors, pairs)
    ratings = matrix.ratings.selectExpr(
        "user_id AS neighbor_id", "movie_id", "rating AS neighbor_rating"
    )
    regular_pairs, hot_pairs = matrix.hot_movies.split(pairs, "movie_id")
    regular_ratings, hot_ratings = matrix.hot_movies.split(ratings, "movie_id")
    matches = salted_join(
        regular_pairs, regular_ratings, "movie_id", expands=True
    ).join(neighbors, USER_PAIR)
    if not matrix.hot_movies:
        return matches
    candidates = salted_join(
        hot_pairs, neighbors, "user_id", left_hot=matrix.hot_users, expands=True
    )
    return matches.unionByName(
        candidates.join(hot_ratings, ["neighbor_id", "movie_id"])
    )


def _neighbor_ratings_in_blocks(
    matrix: RatingMatrix, neighbors: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Replicate each movie's raters to the blocks that need them, then filter to neighbors."""
    to_path_cols = {"user_id": "source", "neighbor_id": "via", "movie_id": "target"}
    links = matrix.links()
    first_hop = materialize(neighbors.withColumnsRenamed(to_path_cols))
    parts = paths_between(
        pairs.withColumnsRenamed(to_path_cols), first_hop, links, links.reversed()
    )
    matches = reduce(
        DataFrame.unionByName, (paths.drop(BLOCK_COLUMN) for paths in parts)
    )
    from_path_cols = {path_col: name for name, path_col in to_path_cols.items()}
    return matches.withColumnsRenamed(from_path_cols | {"y": "neighbor_rating"})


def vote_sums_for_pairs(
    matrix: RatingMatrix, neighbors: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Return the vote sums for the given user-movie ``pairs``, omitting pairs with no votes."""
    similarities = neighbors.select(
        *get_block_columns(neighbors), *USER_PAIR, "similarity"
    )
    return (
        neighbor_ratings(matrix, similarities, pairs.select(RATING_KEY))
        .groupBy(RATING_KEY)
        .agg(
            F.expr(f"sum({_WEIGHT} * neighbor_rating) AS weighted"),
            F.expr(f"sum({_WEIGHT}) AS weight"),
            F.expr(f"sum(abs({_WEIGHT})) AS abs_weight"),
        )
    )
