"""Offline evaluation of recommenders against a temporal holdout set."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, combinations, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmkin.functions.numeric import BILLION
from filmkin.operators.matrix import RatingMatrix
from filmkin.operators.prediction import neighbor_ratings, vote_sums_for_pairs
from filmkin.operators.ranking import with_group_position
from filmkin.operators.ratings import (
    RATING_KEY,
    latest_ratings_split_by_skew,
    means_by_user,
    usable,
)
from filmkin.operators.similarity import (
    COSINE,
    PEARSON,
    USER_PAIR,
    symmetrize_edges,
    top_k_edges,
    neighbors_per_measure,
    similarity_graph,
)
from filmkin.operators.skew import NO_HOT_KEYS, find_hot_keys
from filmkin.workspace import materialize


@dataclass(frozen=True)
class Holdout:
    """A temporal train/test split of the ratings; ``size`` is the row count of ``held_out``."""

    training: RatingMatrix
    held_out: DataFrame
    size: int

    @classmethod
    def of_latest(cls, rating_log: DataFrame, holdout_divisor: int = 5) -> Holdout:
        """Hold out the latest ``1 / holdout_divisor`` of each user's ratings, rounded down."""
        (hot_users,) = find_hot_keys(usable(rating_log), ["user_id"])
        non_hot_ratings, hot_ratings = latest_ratings_split_by_skew(
            rating_log, hot_users
        )
        latest_first = [F.desc_nulls_last("rated_at"), F.desc("movie_id")]
        ranked = with_group_position(
            non_hot_ratings, "user_id", latest_first, NO_HOT_KEYS
        )
        if hot_users:
            ranked_hot = with_group_position(
                materialize(hot_ratings), "user_id", latest_first, hot_users
            )
            ranked = ranked.unionByName(ranked_hot)
        holdout_flag_sql = f"position <= group_size DIV {holdout_divisor} AS held"
        matrix = RatingMatrix.of(
            ranked.selectExpr(*RATING_KEY, "rating", holdout_flag_sql)
        )
        training = matrix.with_ratings(matrix.ratings.filter("NOT held").drop("held"))
        held_out = matrix.ratings.filter("held").drop("held")
        return cls(training, held_out, held_out.count())

    def with_user_means(self) -> DataFrame:
        """Return the held-out ratings with ``user_mean``, the user's mean training rating."""
        means = means_by_user(self.training.ratings)
        held_out = self.training.with_ratings(self.held_out)
        return held_out.join_users(
            means.selectExpr("user_id", "mean_rating AS user_mean")
        )


def evaluate_rating_errors(holdout: Holdout, k: int, min_overlap: int) -> DataFrame:
    """Return ``(method, held_out, predicted, rmse, mae)`` for user mean, cosine and Pearson."""
    training = holdout.training
    cosine, pearson = neighbors_per_measure(training, (COSINE, PEARSON), k, min_overlap)

    def compute_weighted_mean(
        output_col: str, neighbors: DataFrame, matrix: RatingMatrix
    ) -> DataFrame:
        vote_sums = vote_sums_for_pairs(matrix, neighbors, holdout.held_out)
        return vote_sums.selectExpr(
            *RATING_KEY, f"try_divide(weighted, abs_weight) AS {output_col}"
        )

    errors = (
        holdout.with_user_means()
        .join(compute_weighted_mean("mean_vote", cosine, training), RATING_KEY, "left")
        .join(
            compute_weighted_mean("mean_deviation", pearson, training.centered()),
            RATING_KEY,
            "left",
        )
        .selectExpr(
            "user_mean - rating AS user_mean",
            "mean_vote - rating AS cosine",
            "user_mean + mean_deviation - rating AS pearson",
        )
    )
    return _aggregate_metrics(
        errors,
        [
            f"'{method}' AS method, count(*) AS held_out, count({method}) AS predicted,"
            f" sqrt(avg({method} * {method})) AS rmse, avg(abs({method})) AS mae"
            for method in errors.columns
        ],
    )


def evaluate_neighborhood_grid(
    holdout: Holdout, ks: Sequence[int], floors: Sequence[int]
) -> DataFrame:
    """Return ``(k, min_overlap, held_out, predicted, rmse)`` over the ``ks`` by ``floors`` grid.

    Similarities and neighbor ratings are computed once; each grid point aggregates its own subset.
    """
    edges = similarity_graph(holdout.training, COSINE, min(floors))
    edges_per_threshold = (
        symmetrize_edges(edges)
        .withColumn("floor", F.explode(F.lit(list(floors))))
        .filter("overlap >= floor")
    )
    neighbors = (
        top_k_edges(edges_per_threshold, max(ks), per=("user_id", "floor"))
        .groupBy(*USER_PAIR, F.rint(F.col("similarity") * BILLION).alias("weight"))
        .agg(*(F.expr(f"max(IF(floor = {n}, rank, NULL)) AS rank_{n}") for n in floors))
    )

    param_grid = list(product(ks, floors))
    errors = (
        neighbor_ratings(holdout.training, neighbors, holdout.held_out)
        .groupBy(*RATING_KEY, "rating")
        .agg(
            *(
                F.expr(f"{_weighted_mean_rating_sql(k, n)} - rating AS error_{k}_{n}")
                for k, n in param_grid
            )
        )
    )
    return _aggregate_metrics(
        errors,
        [
            f"{k} AS k, {n} AS min_overlap, {holdout.size}L AS held_out,"
            f" count(error_{k}_{n}) AS predicted, sqrt(avg(pow(error_{k}_{n}, 2))) AS rmse"
            for k, n in param_grid
        ],
    )


def _weighted_mean_rating_sql(k: int, min_overlap: int) -> str:
    weight = f"IF(rank_{min_overlap} <= {k}, weight, 0D)"
    return (
        f"IF(sum({weight}) > 0, sum({weight} * neighbor_rating) / sum({weight}), NULL)"
    )


def compute_ranking_metrics(
    lists: DataFrame, relevant_items: DataFrame, cutoffs: Sequence[int]
) -> DataFrame:
    """Return ``(cutoff, users, precision, recall, ndcg)``, averaged over users with relevant items."""
    per_user = (
        relevant_items.join(lists, RATING_KEY, "left")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("liked"),
            *(F.expr(f"count_if(rank <= {n}) AS hits_{n}") for n in cutoffs),
            *(
                F.expr(f"sum(IF(rank <= {n}, 1 / log2(rank + 1), 0)) AS gain_{n}")
                for n in cutoffs
            ),
        )
    )
    # Ideal DCG for 1, 2, 3, ... relevant items, all ranked at the top of the list.
    ideal_dcg = list(
        accumulate(1 / math.log2(rank + 1) for rank in range(1, max(cutoffs) + 1))
    )
    return _aggregate_metrics(
        per_user.withColumn("ideal", F.lit(ideal_dcg)),
        [
            f"{n} AS cutoff, count(*) AS users, avg(hits_{n} / {n}) AS precision,"
            f" avg(hits_{n} / liked) AS recall,"
            f" avg(gain_{n} / ideal[least(liked, {n}) - 1]) AS ndcg"
            for n in cutoffs
        ],
    )


def count_hits(held_out: DataFrame, **lists: DataFrame) -> DataFrame:
    """Return ``(method, hits)``, counting held-out ratings found in each method's recommendations."""
    counts = (
        held_out.join(df, RATING_KEY, "left_semi").selectExpr(
            f"'{method}' AS method", "count(*) AS hits"
        )
        for method, df in lists.items()
    )
    return reduce(DataFrame.unionByName, counts)


def _aggregate_metrics(df: DataFrame, row_exprs: Sequence[str]) -> DataFrame:
    """Aggregate ``df`` in a single pass, returning one row per list of aggregate expressions."""
    structs = ", ".join(f"struct({exprs})" for exprs in row_exprs)
    return df.selectExpr(f"array({structs}) AS report").select(F.inline("report"))


def compute_exposure(
    catalog: DataFrame, matrix: RatingMatrix, lists: DataFrame
) -> DataFrame:
    """Return ``(movie_id, raters, n_lists, best_rank)`` for every catalog movie."""
    exposure = lists.groupBy("movie_id").agg(
        F.count("*").alias("n_lists"), F.min("rank").alias("best_rank")
    )
    return (
        catalog.select("movie_id")
        .join(matrix.movies(), "movie_id", "left")
        .join(exposure, "movie_id", "left")
        .fillna({"raters": 0, "n_lists": 0})
    )


def compute_list_overlap(users: DataFrame, **lists: DataFrame) -> DataFrame:
    """Count, per user, the movies in each named list, in each pair of lists and in all lists."""
    tagged = (
        df.select(*RATING_KEY, F.lit(name).alias("list")) for name, df in lists.items()
    )
    conditions = {f"n_{name}": name for name in lists}
    conditions |= {f"{a}_{b}": f"{a} AND {b}" for a, b in combinations(lists, 2)}
    conditions["in_all"] = " AND ".join(lists)
    per_user = (
        reduce(DataFrame.unionByName, tagged)
        .groupBy(RATING_KEY)
        .agg(*(F.bool_or(F.col("list") == name).alias(name) for name in lists))
        .groupBy("user_id")
        .agg(
            *(
                F.count_if(F.expr(condition)).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    return (
        users.select("user_id")
        .join(per_user, "user_id", "left")
        .fillna(0, list(conditions))
    )
