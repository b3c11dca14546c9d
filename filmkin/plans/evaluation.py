"""Jobs that evaluate recommendation quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmkin.operators import evaluation
from filmkin.operators.collaborative import UNSEEN_NEAREST_NEIGHBORS, recommend
from filmkin.plans.inputs import read_holdout, read_matrix
from filmkin.sources.tables import read_table

__all__ = [
    "evaluate_rating_error",
    "evaluate_top_n",
    "tune_neighborhood",
    "catalog_exposure",
]


def evaluate_rating_error(
    spark: SparkSession, tables_dir: str, *, neighbors: int = 100, min_overlap: int = 10
) -> DataFrame:
    """Compare the holdout error of cosine and Pearson predictions with a user-mean baseline."""
    return evaluation.evaluate_rating_errors(
        read_holdout(spark, tables_dir), neighbors, min_overlap
    )


def evaluate_top_n(
    spark: SparkSession, tables_dir: str, *, min_rating: float = 4.0
) -> DataFrame:
    """Compute k-NN ranking metrics, treating held-out ratings >= ``min_rating`` as relevant."""
    holdout = read_holdout(spark, tables_dir)
    ranked = recommend(holdout.training, UNSEEN_NEAREST_NEIGHBORS)
    relevant = holdout.held_out.filter(F.col("rating") >= min_rating)
    return evaluation.compute_ranking_metrics(ranked, relevant, cutoffs=(10, 20, 30))


def tune_neighborhood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid search neighbor count and minimum overlap to compare holdout accuracy and coverage."""
    holdout = read_holdout(spark, tables_dir)
    return evaluation.evaluate_neighborhood_grid(
        holdout, ks=(50, 100, 200), floors=(5, 10, 20)
    )


def catalog_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare how often each movie is recommended with how often it is rated."""
    matrix = read_matrix(spark, tables_dir)
    ranked = recommend(matrix, UNSEEN_NEAREST_NEIGHBORS)
    return evaluation.compute_exposure(
        read_table(spark, tables_dir, "movies"), matrix, ranked
    )
