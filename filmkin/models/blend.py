"""Linear blend of three rating predictors: user mean, movie mean and nearest neighbors."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmkin.operators.collaborative import (
    NEAREST_NEIGHBORS,
    RecommenderConfig,
    select_neighbors_with_blocks,
)
from filmkin.operators.evaluation import Holdout
from filmkin.operators.prediction import vote_sums_for_pairs, weighted_score
from filmkin.operators.ratings import RATING_KEY

TERMS = ("intercept", "user_mean", "movie_mean", "neighbors")


def build_blend_features(
    holdout: Holdout, config: RecommenderConfig = NEAREST_NEIGHBORS
) -> DataFrame:
    """Return the held-out ratings with one feature per term, computed from the training set.

    ``movie_mean`` falls back to the global mean for unrated movies, and ``neighbors`` falls back
    to the user mean when there is no neighbor prediction.
    """
    training = holdout.training
    global_mean = training.ratings.agg(F.avg("rating")).scalar()
    movie_means = training.ratings.groupBy("movie_id").agg(
        F.avg("rating").alias("movie_mean")
    )
    votes = vote_sums_for_pairs(
        training, select_neighbors_with_blocks(training, config), holdout.held_out
    )
    return (
        training.with_ratings(holdout.with_user_means())
        .join_movies(movie_means, "left")
        .join(
            votes.select(*RATING_KEY, weighted_score(config.divisor).alias("vote")),
            RATING_KEY,
            "left",
        )
        .select(
            *RATING_KEY,
            "rating",
            F.lit(1.0).alias("intercept"),
            "user_mean",
            F.coalesce("movie_mean", global_mean).alias("movie_mean"),
            F.coalesce("vote", "user_mean").alias("neighbors"),
        )
    )


def fit_blend(features: DataFrame) -> dict[str, float]:
    """Return each term's least-squares coefficient, using the minimum-norm solution if not unique.

    Spark aggregates the rows into fifteen sums of products; the driver solves the normal equations.
    """
    columns = [*TERMS, "rating"]
    index_pairs = list(combinations_with_replacement(range(len(columns)), 2))
    sums = features.selectExpr(
        *(f"sum({columns[i]} * {columns[j]})" for i, j in index_pairs)
    ).first()
    moments = np.zeros((len(columns), len(columns)))
    for (i, j), value in zip(index_pairs, sums):
        moments[i, j] = moments[j, i] = value or 0.0
    solution = (
        np.linalg.pinv(moments[:-1, :-1], rcond=1e-12, hermitian=True)
        @ moments[:-1, -1]
    )
    return dict(zip(TERMS, solution.tolist()))


def blended_score(coefficients: dict[str, float]) -> Column:
    """Return the blended prediction for a row of :func:`build_blend_features`."""
    return sum(F.col(term) * weight for term, weight in coefficients.items())
