"""Jobs that clean and profile the rating log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmkin.functions.numeric import round9
from filmkin.operators import ratings, sketches
from filmkin.operators.catalog import best_per_genre
from filmkin.operators.ranking import paginate
from filmkin.operators.ratings import RATING_KEY
from filmkin.plans.inputs import read_current, read_matrix
from filmkin.sources.store import Output
from filmkin.sources.tables import read_table
from filmkin.workspace import run_concurrently

__all__ = [
    "audit_ratings",
    "distinct_ratings",
    "current_ratings",
    "shared_movie_ratings",
    "movie_raters",
    "movie_rater_pages",
    "user_histories",
    "user_history_pages",
    "user_means",
    "centered_ratings",
    "movie_rating_stats",
    "top_movies_per_genre",
    "approx_genre_audience",
    "approx_size_quantiles",
]


def audit_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report row counts and data quality metrics for the rating log and the catalog."""
    rating_log = read_table(spark, tables_dir, "ratings")
    return ratings.audit_inputs(rating_log, read_table(spark, tables_dir, "movies"))


def distinct_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate on ``(user_id, movie_id, rating)`` and flag conflicting ratings."""
    return ratings.distinct_triples(read_table(spark, tables_dir, "ratings"))


def current_ratings(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the latest rating per user and movie, and quarantine invalid rows."""
    output = Output(spark, output_dir)
    rating_log = read_table(spark, tables_dir, "ratings")
    latest_ratings, _ = run_concurrently(
        spark,
        lambda: output.publish("current_ratings", ratings.latest_ratings(rating_log)),
        lambda: output.publish(
            "quarantine/ratings", ratings.invalid_ratings(rating_log)
        ),
    )
    return latest_ratings


def shared_movie_ratings(
    spark: SparkSession, tables_dir: str, *, min_raters: int = 2
) -> DataFrame:
    """Return the current ratings of movies with several raters, as only these yield user pairs."""
    shared_matrix = read_matrix(spark, tables_dir).of_shared_movies(min_raters)
    return shared_matrix.ratings.select(*RATING_KEY, "rating")


def movie_raters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collect the distinct ``(user_id, rating)`` entries of each movie that has more than one.

    Each movie's list is stored in a single row. If that row could grow too large, use
    :func:`movie_rater_pages`.
    """
    entries = ratings.distinct_triples(read_table(spark, tables_dir, "ratings"))
    return ratings.rater_lists(entries).filter("n_entries > 1")


def movie_rater_pages(
    spark: SparkSession, tables_dir: str, *, page_size: int = 100
) -> DataFrame:
    """Paginate each movie's current raters so that every row fits in task memory."""
    matrix = read_matrix(spark, tables_dir)
    paginated = paginate(
        matrix.ratings, "movie_id", ["user_id"], matrix.hot_movies, page_size
    )
    return ratings.rater_lists(paginated, by=("movie_id", "page"))


def user_histories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collect each user's current ratings into parallel arrays of movie ids and ratings.

    Each user's history is stored in a single row. If that row could grow too large, use
    :func:`user_history_pages`.
    """
    return ratings.history_lists(read_current(spark, tables_dir))


def user_history_pages(
    spark: SparkSession, tables_dir: str, *, page_size: int = 100
) -> DataFrame:
    """Paginate each user's current ratings so that every row fits in task memory."""
    matrix = read_matrix(spark, tables_dir)
    paginated = paginate(
        matrix.ratings, "user_id", ["movie_id"], matrix.hot_users, page_size
    )
    return ratings.history_lists(paginated, by=("user_id", "page"))


def user_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each user's mean rating over both the raw log and their current ratings."""
    return ratings.log_and_current_means(read_table(spark, tables_dir, "ratings"))


def centered_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean-center each user's ratings to remove user bias."""
    deviation = round9(F.col("rating") - F.col("user_mean")).alias("deviation")
    with_means = read_matrix(spark, tables_dir).with_user_means()
    return with_means.select(*RATING_KEY, "rating", "user_mean", deviation)


def movie_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the rating count, mean and stddev per movie, including movies not in the catalog."""
    catalog = read_table(spark, tables_dir, "movies")
    return (
        catalog.selectExpr("movie_id", "true AS in_catalog", "title")
        .join(
            ratings.stats_by_movie(read_current(spark, tables_dir)), "movie_id", "full"
        )
        .fillna({"in_catalog": False, "raters": 0})
    )


def top_movies_per_genre(
    spark: SparkSession, tables_dir: str, *, min_raters: int = 10, length: int = 20
) -> DataFrame:
    """Return each genre's top-rated movies, as recommendations for cold-start users."""
    stats = ratings.stats_by_movie(read_current(spark, tables_dir))
    return best_per_genre(
        read_table(spark, tables_dir, "movies"), stats, min_raters, length
    )


def approx_genre_audience(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the distinct user count of each genre, per month and overall."""
    valid_ratings = ratings.usable(read_table(spark, tables_dir, "ratings"))
    return sketches.genre_audience(
        valid_ratings, read_table(spark, tables_dir, "movies")
    )


def approx_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate size quantiles of user histories and rater lists, to tune thresholds and limits."""
    valid_ratings = ratings.usable(read_table(spark, tables_dir, "ratings"))
    return sketches.size_quantiles(valid_ratings, (25, 50, 75, 90, 99, 100))
