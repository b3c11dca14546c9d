"""Readers for the preprocessed inputs shared by most jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filmkin.operators.catalog import with_genre_ids
from filmkin.operators.evaluation import Holdout
from filmkin.operators.matrix import RatingMatrix
from filmkin.operators.ratings import RATING_KEY, latest_ratings, prune_to_neighborhoods
from filmkin.sources.tables import read_table, requested_users


def read_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the latest ratings as ``(user_id, movie_id, rating)``, for single-pass jobs."""
    return latest_ratings(read_table(spark, tables_dir, "ratings")).select(
        *RATING_KEY, "rating"
    )


def read_matrix(spark: SparkSession, tables_dir: str) -> RatingMatrix:
    """Return the latest ratings as a materialized matrix with its hot user and movie keys."""
    return RatingMatrix.from_log(read_table(spark, tables_dir, "ratings"))


def read_requested(
    spark: SparkSession, tables_dir: str
) -> tuple[RatingMatrix, DataFrame]:
    """Return the matrix pruned to the requested users' neighborhoods, along with those users."""
    ratings = read_table(spark, tables_dir, "ratings")
    users = requested_users(spark, tables_dir)
    return RatingMatrix.from_log(prune_to_neighborhoods(ratings, users)), users


def read_holdout(spark: SparkSession, tables_dir: str) -> Holdout:
    """Return a train/test split holding out the most recent 20% of each user's current ratings."""
    return Holdout.of_latest(read_table(spark, tables_dir, "ratings"))


def read_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the stored movies as ``(movie_id, title, genre_ids)``."""
    return with_genre_ids(read_table(spark, tables_dir, "movies"))
