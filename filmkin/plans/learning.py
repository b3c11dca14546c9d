"""Jobs that fit a model and save it to their output directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmkin.functions.arrays import map_literal
from filmkin.functions.numeric import round9
from filmkin.models import blend, cowatch, genres
from filmkin.models.biases import BiasModel
from filmkin.models.factors import FactorModel, Training
from filmkin.operators import content
from filmkin.operators.catalog import with_titles
from filmkin.operators.collaborative import PopularityRanking
from filmkin.operators.evaluation import count_hits
from filmkin.operators.ratings import RATING_KEY
from filmkin.plans.inputs import read_catalog, read_holdout, read_matrix
from filmkin.sources.store import Output
from filmkin.sources.tables import read_table
from filmkin.workspace import materialize, run_concurrently

__all__ = [
    "fit_rating_biases",
    "learn_rating_factors",
    "recommend_from_factors",
    "learn_watch_ranking",
    "learn_genre_weights",
    "learn_taste_segments",
    "learn_missing_genres",
    "learn_score_blend",
]


def fit_rating_biases(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    sweeps: int = 10,
    damping: float = 10.0,
) -> DataFrame:
    """Fit and publish a damped rating bias for each user and each movie."""
    model = BiasModel.fit(read_matrix(spark, tables_dir), sweeps, damping)
    model_df = Output(spark, output_dir).publish("model", model.to_rows())
    return model_df.filter("kind != 'mean'").withColumn("bias", round9(F.col("bias")))


def learn_rating_factors(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    rank: int = 8,
) -> DataFrame:
    """Train and save a latent factor model on earlier ratings, then predict the later ones.

    ``baseline`` is the user's mean rating, which the prediction should outperform.
    """
    holdout = read_holdout(spark, tables_dir)
    trained = FactorModel.train(holdout.training, Training(rank=rank))
    model = FactorModel.from_rows(
        Output(spark, output_dir).publish("model", trained.to_rows())
    )
    predictions = model.predict(
        holdout.training.with_ratings(holdout.with_user_means())
    )
    return predictions.selectExpr(
        *RATING_KEY, "rating", "user_mean AS baseline", "predicted"
    )


def recommend_from_factors(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    rank: int = 8,
    length: int = 20,
) -> DataFrame:
    """Publish each user's top unrated movies, ranked by a factor model's predicted rating.

    Candidates are catalog movies with at least one rating.
    """
    matrix = read_matrix(spark, tables_dir)
    movies = read_table(spark, tables_dir, "movies")
    output = Output(spark, output_dir)
    model = FactorModel.train(matrix, Training(rank=rank))
    output.publish("model", model.to_rows())
    recommendations = model.recommend(matrix, length, among=movies)
    return output.publish("recommendations", with_titles(recommendations, movies))


def learn_watch_ranking(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    related: int = 30,
    min_overlap: int = 3,
    length: int = 20,
) -> DataFrame:
    """Fit a co-watch model on implicit feedback and rank each user's most likely next movies.

    The ``hits`` table reports the number of hits on held-out ratings, for both the model and a
    popularity baseline.
    """
    holdout = read_holdout(spark, tables_dir)
    training = holdout.training
    output = Output(spark, output_dir)
    model, popularity = run_concurrently(
        spark,
        lambda: output.publish(
            "model", cowatch.fit_cowatch(training, related, min_overlap)
        ),
        lambda: PopularityRanking.of(training),
    )
    rankings, baseline = run_concurrently(
        spark,
        lambda: output.publish(
            "rankings", cowatch.rank_by_cowatch(popularity, model, length)
        ),
        lambda: popularity.best_unrated(training.users(), length),
    )
    output.publish(
        "hits", count_hits(holdout.held_out, model=rankings, baseline=baseline)
    )
    return rankings


def learn_genre_weights(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    penalty: float = 1.0,
) -> DataFrame:
    """Fit and publish a signed preference weight for each user and genre."""
    matrix = read_matrix(spark, tables_dir)
    catalog = read_catalog(spark, tables_dir)
    weights = genres.fit_genre_weights(matrix, catalog, penalty)
    return Output(spark, output_dir).publish("genre_weights", weights)


def learn_taste_segments(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    segments: int = 8,
) -> DataFrame:
    """Cluster users by genre profile, publish the centroids and return the segment assignments."""
    matrix = read_matrix(spark, tables_dir)
    catalog = read_catalog(spark, tables_dir)
    profiles = content.profiles(content.user_genre_weights(matrix, catalog), "user_id")
    assignments, centroids = genres.segment_users(profiles, segments)
    Output(spark, output_dir).publish("segments", centroids)
    return assignments


def learn_missing_genres(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    min_raters: int = 10,
    folds: int = 5,
) -> DataFrame:
    """Predict each movie's genre from its raters, and publish predictions for unlabeled movies."""
    matrix = read_matrix(spark, tables_dir)
    catalog = read_catalog(spark, tables_dir)
    predictions = materialize(genres.predict_genres(matrix, catalog, min_raters, folds))
    unlabeled = predictions.filter("NOT labeled").select("movie_id", "genre_id")
    Output(spark, output_dir).publish("guessed_genres", unlabeled)
    return predictions


def learn_score_blend(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and publish coefficients that blend the neighbor score, user mean and movie mean."""
    coefficients = blend.fit_blend(
        blend.build_blend_features(read_holdout(spark, tables_dir))
    )
    terms = F.explode(map_literal(coefficients.items(), "map<string,double>"))
    model_df = spark.range(1, numPartitions=1).select(
        terms.alias("term", "coefficient")
    )
    return Output(spark, output_dir).publish("model", model_df)
