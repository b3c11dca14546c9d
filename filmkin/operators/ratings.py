"""Rating log validation, deduplication and aggregation by user and by movie."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmkin.functions.arrays import collect_sorted_structs
from filmkin.functions.numeric import is_finite, round9
from filmkin.operators.skew import HotKeys, semi_join_on_key

RATING_KEY = ["user_id", "movie_id"]

# Bounds of the expected rating scale.
LOWEST_RATING, HIGHEST_RATING = 1, 5

# Prune the ratings to the relevant neighborhoods only for requests with at most this many users.
MAX_USERS_FOR_PRUNING = 32


def as_ratings(
    df: DataFrame, user_col: str, movie_col: str, rating_col: str
) -> DataFrame:
    """Select and cast three columns to the ``(user_id, movie_id, rating)`` schema."""
    return df.select(
        F.col(user_col).cast("bigint").alias("user_id"),
        F.col(movie_col).cast("bigint").alias("movie_id"),
        F.col(rating_col).cast("double").alias("rating"),
    )


def _has_ids() -> Column:
    return F.expr("user_id IS NOT NULL AND movie_id IS NOT NULL")


def _has_rating() -> Column:
    return F.isnotnull("rating") & is_finite("rating")


def usable(log: DataFrame) -> DataFrame:
    """Return the rows with non-null user and movie IDs and a finite rating."""
    return log.filter(_has_ids() & _has_rating())


def invalid_ratings(log: DataFrame) -> DataFrame:
    """Return the rows that fail validation, with a rejection ``reason``."""
    reason = F.when(_has_ids(), "bad_rating").otherwise("missing_id")
    return log.filter(~(_has_ids() & _has_rating())).withColumn("reason", reason)


def version() -> Column:
    """Return the sort key for rating versions: timestamp (nulls are oldest), then rating."""
    return F.struct("rated_at", "rating")


def latest_ratings(log: DataFrame) -> DataFrame:
    """Deduplicate the log to the latest valid rating for each user-movie pair.

    Returns ``(user_id, movie_id, rating, rated_at, versions)``.
    """
    return (
        usable(log)
        .groupBy(RATING_KEY)
        .agg(F.max(version()).alias("latest"), F.count("*").alias("versions"))
        .select(*RATING_KEY, "latest.rating", "latest.rated_at", "versions")
    )


def latest_ratings_split_by_skew(
    log: DataFrame, hot_users: HotKeys
) -> tuple[DataFrame, DataFrame]:
    """Return :func:`latest_ratings` for regular users, partitioned by user, and for hot users.

    Co-locating a user's ratings keeps the compression ratio independent of the task count.
    """
    regular_rows, hot_rows = hot_users.split(usable(log), "user_id")
    return latest_ratings(regular_rows.repartition("user_id")), latest_ratings(hot_rows)


def highest_ratings(ratings: DataFrame) -> DataFrame:
    """Deduplicate input without timestamps by keeping each user-movie pair's highest rating.

    Returns ``(user_id, movie_id, rating)``.
    """
    return ratings.groupBy(RATING_KEY).agg(F.max("rating").alias("rating"))


def newer_ratings(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the incoming ratings to upsert, labeled ``inserted`` or ``updated``.

    An update requires a strictly newer version, so replaying the same rows is idempotent.
    """
    stored_versions = stored.select(*RATING_KEY, version().alias("stored"))
    outcome = F.when(F.isnull("stored"), "inserted").otherwise("updated")
    return (
        latest_ratings(incoming)
        .join(stored_versions, RATING_KEY, "left")
        .filter(F.isnull("stored") | (version() > F.col("stored")))
        .select(*RATING_KEY, "rating", "rated_at", outcome.alias("outcome"))
    )


def prune_to_neighborhoods(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Prune the ratings to those needed to compute the users' neighbors and their votes.

    For a few users, keep the ratings of everyone who rated a movie in common with them. This takes
    three scans and does not shuffle the other rows. For more users the neighborhoods are too large
    for pruning to help, so all rows are returned.
    """
    user_ids = [
        row.user_id
        for row in users.select("user_id").dropna().take(MAX_USERS_FOR_PRUNING + 1)
    ]
    if len(user_ids) > MAX_USERS_FOR_PRUNING:
        return ratings
    user_ratings = ratings.filter(F.col("user_id").isin(user_ids))
    return semi_join_on_key(
        ratings, semi_join_on_key(ratings, user_ratings, "movie_id"), "user_id"
    )


def split_by_arrival(log: DataFrame, days: int) -> tuple[DataFrame, DataFrame]:
    """Split the log into rows received more than ``days`` before its latest row, and the rest."""
    # Collect the timestamp as a string to avoid time zone conversion in Python.
    max_received_at = log.agg(F.max("received_at").cast("string")).first()[0]
    cutoff = F.lit(max_received_at).cast("timestamp_ntz") - F.make_dt_interval(
        F.lit(days)
    )
    return log.filter(F.col("received_at") < cutoff), log.filter(
        F.col("received_at") >= cutoff
    )


def distinct_triples(log: DataFrame) -> DataFrame:
    """Return ``(user_id, movie_id, rating, copies, conflicting)`` per distinct valid triple."""
    return (
        usable(log)
        .groupBy(*RATING_KEY, "rating")
        .agg(F.count("*").alias("copies"))
        .withColumn(
            "conflicting", F.count("*").over(Window.partitionBy(RATING_KEY)) > 1
        )
    )


def audit_inputs(log: DataFrame, movies: DataFrame) -> DataFrame:
    """Return one row of counts and data quality metrics for the rating log and movie catalog."""
    is_valid = _has_ids() & _has_rating()
    is_in_range = F.col("rating").between(LOWEST_RATING, HIGHEST_RATING)
    per_movie = (
        log.groupBy("movie_id")
        .agg(
            F.count("*").alias("n_ratings"),
            F.count_if(~_has_ids()).alias("missing_ids"),
            F.count_if(~_has_rating()).alias("bad_ratings"),
            F.count_if(is_valid).alias("usable"),
            F.count_if(is_valid & ~is_in_range).alias("off_scale"),
            F.count_distinct(F.when(is_valid, F.col("user_id"))).alias("raters"),
        )
        .join(movies.selectExpr("movie_id", "1L AS n_movies"), "movie_id", "full")
        .selectExpr(
            "*",
            "IF(n_movies IS NULL, usable, 0) AS unknown_movie",
            "usable - raters AS surplus",
        )
    )
    per_user = usable(log).select("user_id").distinct().selectExpr("1L AS n_users")
    metric_names = "n_ratings n_movies missing_ids bad_ratings usable n_users off_scale unknown_movie surplus"
    return per_movie.unionByName(per_user, allowMissingColumns=True).selectExpr(
        *(f"coalesce(sum({name}), 0) AS {name}" for name in metric_names.split())
    )


def means_by_user(ratings: DataFrame) -> DataFrame:
    """Return ``(user_id, n_movies, mean_rating)``. Expects one rating per user-movie pair."""
    return ratings.groupBy("user_id").agg(
        F.count("*").alias("n_movies"), F.avg("rating").alias("mean_rating")
    )


def log_and_current_means(log: DataFrame) -> DataFrame:
    """Return each user's count and mean over all valid rows and over their latest ratings."""
    per_pair = (
        usable(log)
        .groupBy(RATING_KEY)
        .agg(
            F.count("*").alias("versions"),
            F.sum("rating").alias("total"),
            F.max(version()).alias("latest"),
        )
    )
    return per_pair.groupBy("user_id").agg(
        F.sum("versions").alias("n_rows"),
        (F.sum("total") / F.sum("versions")).alias("log_mean"),
        F.count("*").alias("n_movies"),
        F.avg("latest.rating").alias("mean_rating"),
    )


def stats_by_movie(ratings: DataFrame) -> DataFrame:
    """``(movie_id, raters, mean_rating, spread)`` over one rating per user and movie."""
    return ratings.groupBy("movie_id").agg(
        F.count("*").alias("raters"),
        round9(F.avg("rating")).alias("mean_rating"),
        round9(F.stddev_pop("rating")).alias("spread"),
    )


def rater_lists(ratings: DataFrame, by: tuple[str, ...] = ("movie_id",)) -> DataFrame:
    """Collect each movie's ``raters`` as sorted ``(user_id, rating)`` pairs, with ``n_entries``."""
    return ratings.groupBy(*by).agg(
        F.count("*").alias("n_entries"),
        collect_sorted_structs("user_id", "rating").alias("raters"),
    )


def history_lists(ratings: DataFrame, by: tuple[str, ...] = ("user_id",)) -> DataFrame:
    """Collect each user's ``movie_ids`` and ``ratings`` as parallel arrays sorted by movie ID."""
    histories = ratings.groupBy(*by).agg(
        collect_sorted_structs("movie_id", "rating").alias("history")
    )
    return histories.selectExpr(
        *by, "history.movie_id AS movie_ids", "history.rating AS ratings"
    )
