"""Approximate algorithms with known error bounds, for queries too expensive to answer exactly."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmkin.functions.times import format_year_month
from filmkin.operators.blocks import BLOCK_COLUMN
from filmkin.operators.catalog import with_genre_ids
from filmkin.operators.hubs import complete_by_lookup, aggregate_paths_with_min_count
from filmkin.operators.matrix import RatingMatrix
from filmkin.operators.paths import (
    PathAggregates,
    Links,
    paths_between,
    aggregate_path_rows,
)
from filmkin.operators.ranking import with_global_position, top_n_per_group
from filmkin.operators.ratings import RATING_KEY
from filmkin.operators.similarity import USER_PAIR
from filmkin.operators.skew import look_up, materialize_measured, salted_join
from filmkin.workspace import materialize

# 2**14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14

# Two users become a candidate pair when all their hashes match in at least two LSH bands.
_HASHES_PER_BAND, _MIN_BANDS = 3, 2

# In a sampled search, two users become a candidate pair when they share this many sampled movies.
_MEETINGS = 2


def genre_audience(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return ``(genre_id, period, n_rows, users)`` for each month and for the period ``all``.

    Each task emits one HyperLogLog sketch per genre and month, and the monthly sketches are merged
    into the total, so the approximate distinct count does not shuffle user ids.
    """
    genres = with_genre_ids(movies).select("movie_id", "genre_ids")
    month = format_year_month(F.col("rated_at")).alias("month")
    dated_ratings = ratings.filter("rated_at IS NOT NULL").select(*RATING_KEY, month)
    monthly_sketches = (
        look_up(dated_ratings, genres, "movie_id")
        .select("user_id", "month", F.explode("genre_ids").alias("genre_id"))
        .groupBy("genre_id", "month")
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg("user_id", _HLL_PRECISION).alias("hll"),
        )
    )
    return (
        monthly_sketches.withColumn("period", F.explode(F.array("month", F.lit("all"))))
        .groupBy("genre_id", "period")
        .agg(
            F.sum("rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("hll")).alias("users"),
        )
    )


def size_quantiles(ratings: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Return ``(measure, percent, n_values, estimate)`` for movies per user and users per movie.

    The rank error is at most 0.01 percentage points. The 100th percentile is the exact maximum.
    """
    unpivot_expr = "stack(2, 'movies_per_user', user_id, 'users_per_movie', movie_id) AS (measure, id)"
    sizes = (
        ratings.select(RATING_KEY)
        .distinct()
        .selectExpr(unpivot_expr)
        .groupBy("measure", "id")
        .count()
    )
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        sizes.groupBy("measure")
        .agg(
            F.count("*").alias("n_values"),
            F.max("count").alias("largest"),
            F.percentile_approx("count", fractions, 10_000).alias("estimates"),
        )
        .select("*", F.posexplode(F.lit(list(percentiles))).alias("i", "percent"))
        .selectExpr(
            "measure",
            "percent",
            "n_values",
            "IF(percent = 100, largest, estimates[i]) AS estimate",
        )
    )


def sampling_parameters(min_overlap: int, miss_rate: float) -> tuple[int, int, float]:
    """Return the movies to skip, required matches and sample rate for :func:`sampled_pair_stats`.

    The sample rate is the smallest multiple of 0.01 at which a pair sharing exactly ``min_overlap``
    movies is missed with probability at most ``miss_rate``.
    """
    if not 0 < miss_rate < 1:
        raise ValueError("miss_rate must lie between 0 and 1")
    min_matches = min(_MEETINGS, min_overlap)
    n_skipped = (min_overlap - min_matches) // 2
    rates = (percent / 100 for percent in range(1, 101))
    valid_rates = (
        p
        for p in rates
        if _binomial_prob_below(min_matches, min_overlap - n_skipped, p) <= miss_rate
    )
    return n_skipped, min_matches, next(valid_rates)


def _binomial_prob_below(hits: int, trials: int, chance: float) -> float:
    """Return ``P(X < hits)`` for ``X ~ Binomial(trials, chance)``."""
    return sum(
        math.comb(trials, n) * chance**n * (1 - chance) ** (trials - n)
        for n in range(hits)
    )


def sampled_pair_stats(
    matrix: RatingMatrix, min_overlap: int, sums: PathAggregates, miss_rate: float
) -> DataFrame:
    """Return nearly all pairs that meet ``min_overlap``, once each, with exact sums.

    In each pair, the user with fewer ratings is the probe side. Their most popular movies are
    skipped and the rest are sampled by hash. Candidates with enough matches in the sample are then
    verified against the full rating history. The same sampling rule applies at any data size.
    """
    n_skipped, min_matches, sample_rate = sampling_parameters(min_overlap, miss_rate)
    eligible_users = matrix.users().filter(F.col("n_movies") >= min_overlap)
    user_index = materialize(
        with_global_position(eligible_users, ["n_movies", "user_id"]).select(
            "user_id", "position"
        )
    )
    indexed_ratings = matrix.with_ratings(matrix.join_users(user_index)).join_movies(
        matrix.movies()
    )
    is_sampled = F.pmod(F.xxhash64(*RATING_KEY), F.lit(100)) < round(100 * sample_rate)
    rows, hot_keys = materialize_measured(
        indexed_ratings.withColumn("drawn", is_sampled).selectExpr(
            "position AS source",
            "movie_id AS target",
            "rating AS value",
            "raters",
            "drawn",
        ),
        "source",
        "target",
    )
    most_rated = top_n_per_group(
        rows, ["source"], [F.desc("raters"), "target"], n_skipped or 1
    )
    flagged = materialize(
        rows.join(
            most_rated.select("source", "target", "rank"), ["source", "target"], "left"
        )
        .withColumn(
            "followed", F.expr(f"drawn AND (rank IS NULL OR rank > {n_skipped})")
        )
        .drop("raters", "drawn", "rank")
    )

    blocks = matrix.user_blocks and matrix.user_blocks.renamed(user_index)
    links = Links(
        rows.select("source", "target", "value"), *hot_keys, blocks, matrix.movie_blocks
    )
    probe_links, deferred_links = (
        links.with_rows(flagged.filter(cond)) for cond in ("followed", "NOT followed")
    )

    def restore_user_ids(pairs: DataFrame) -> DataFrame:
        for index_col, id_col in zip(("source", "target"), USER_PAIR):
            pairs = salted_join(
                pairs,
                user_index.toDF(id_col, index_col),
                index_col,
                left_hot=links.hot_sources,
            )
        return pairs

    candidates = aggregate_paths_with_min_count(
        probe_links, links.reversed(), sums, min_matches, ascending=True
    )
    if blocks:
        pairs = _verify_candidates_in_blocks(
            matrix, restore_user_ids(candidates), sums
        ).filter(f"paths >= {min_overlap}")
    else:
        pairs = restore_user_ids(
            complete_by_lookup(
                candidates, deferred_links, links.reversed(), sums, min_overlap
            )
        )
    return pairs.select(*USER_PAIR, F.col("paths").alias("overlap"), *sums)


def _verify_candidates_in_blocks(
    matrix: RatingMatrix, candidates: DataFrame, sums: PathAggregates
) -> DataFrame:
    """Compute ``(user_id, neighbor_id, paths, *sums)`` over the candidates' full histories."""
    pairs = materialize(candidates.select(USER_PAIR))
    links = matrix.links()
    first_hop = links.rows.toDF("source", "via", "x")
    path_dfs = paths_between(pairs.toDF("source", "target"), first_hop, links, links)
    aggregated = reduce(
        DataFrame.unionByName,
        (aggregate_path_rows(paths, sums).drop(BLOCK_COLUMN) for paths in path_dfs),
    )
    return aggregated.withColumnsRenamed(dict(zip(("source", "target"), USER_PAIR)))


def bands_needed(min_jaccard: float, miss_rate: float) -> int:
    """Return the fewest LSH bands with a false negative rate <= ``miss_rate`` at the threshold."""
    collision_prob = min_jaccard**_HASHES_PER_BAND
    return next(
        n
        for n in count(_MIN_BANDS)
        if _binomial_prob_below(_MIN_BANDS, n, collision_prob) <= miss_rate
    )


def find_near_duplicate_users(
    matrix: RatingMatrix, min_movies: int, min_jaccard: float, miss_rate: float
) -> DataFrame:
    """Return ``(user_id, neighbor_id, overlap, jaccard)`` for users with near-identical movie sets.

    MinHash LSH (Broder 1997) generates candidates at a cost independent of movie popularity, and
    each candidate is then verified exactly. Identical sets are always found.
    """
    if not (0 < min_jaccard <= 1 and 0 < miss_rate < 1):
        raise ValueError("min_jaccard and miss_rate must lie between 0 and 1")
    users = materialize(
        matrix.users().toDF("user_id", "size").filter(F.col("size") >= min_movies)
    )
    bands = F.explode(F.sequence(F.lit(1), F.lit(bands_needed(min_jaccard, miss_rate))))
    minhash_exprs = (
        f"min(xxhash64(movie_id, band, {seed}))" for seed in range(_HASHES_PER_BAND)
    )
    buckets = Links.measure(
        matrix.hot_users.gather(
            matrix.of_users(users).ratings.select(RATING_KEY), "user_id"
        )
        .withColumn("band", bands)
        .groupBy("user_id", "band")
        .agg(F.expr(f"xxhash64({', '.join(minhash_exprs)})").alias("target"))
        .selectExpr("user_id AS source", "target", "1D AS value")
    )
    candidates = (
        aggregate_paths_with_min_count(
            buckets, buckets.reversed(), {}, _MIN_BANDS, ascending=True
        )
        .selectExpr("source AS user_id", "target AS neighbor_id")
        .join(users.select("user_id", "size"), "user_id")
        .join(
            users.selectExpr("user_id AS neighbor_id", "size AS other_size"),
            "neighbor_id",
        )
        .filter(
            F.expr("least(size, other_size) / greatest(size, other_size)")
            >= min_jaccard
        )
    )
    neighbor_movies = matrix.ratings.selectExpr("user_id AS neighbor_id", "movie_id")
    return (
        salted_join(
            matrix.ratings,
            candidates,
            "user_id",
            left_hot=matrix.hot_users,
            expands=True,
        )
        .join(neighbor_movies, ["neighbor_id", "movie_id"])
        .groupBy(*USER_PAIR, (F.col("size") + F.col("other_size")).alias("sizes"))
        .agg(F.count("*").alias("overlap"))
        .selectExpr(*USER_PAIR, "overlap", "overlap / (sizes - overlap) AS jaccard")
        .filter(F.col("jaccard") >= min_jaccard)
    )
