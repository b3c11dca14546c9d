"""Running sums over a stream of ratings, with retraction of superseded ratings.

All state is kept in Spark's state store as fixed-size rows and is computed in the JVM. A batch
touches only the state of its own keys. One user's ratings are partitioned across tasks by movie
and are partially aggregated before they are merged into that user's sums.

Streaming aggregates emit their new value but not the old one, so chaining them would normally
double-count updated keys. Spark therefore requires :data:`STATEFUL_CHAINING_SETTINGS` to allow it.
The chain here is safe: it recovers the old value and has no watermark that could drop a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmkin.operators.ratings import RATING_KEY, latest_ratings, version

STATEFUL_CHAINING_SETTINGS = {
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false"
}

# Group doubles into bands of 14 orders of magnitude. A decimal can sum billions of values per band.
_DIGITS = 14
_BANDS = range(23)


def rating_changes(rating_log: DataFrame) -> DataFrame:
    """Return the changelog of current ratings as ``(user_id, movie_id, rating, sign)``.

    A new current rating has sign 1, and the one it supersedes has sign -1. Each key's state has
    two slots, which alternately store its latest version after a batch. Versions never decrease,
    so the smaller slot holds the previous version.
    """
    numbered_updates = (
        latest_ratings(rating_log)
        .groupBy(RATING_KEY)
        .agg(F.max(version()).alias("winner"), F.count("*").alias("turn"))
    )
    slots = numbered_updates.groupBy(RATING_KEY).agg(
        F.expr("max(winner) FILTER (WHERE turn % 2 = 1) AS odd"),
        F.expr("max(winner) FILTER (WHERE turn % 2 = 0) AS even"),
    )
    old_rating_expr = "IF(even IS NULL, NULL, least(odd, even).rating) AS old"
    return (
        slots.selectExpr(
            *RATING_KEY, old_rating_expr, "greatest(odd, even).rating AS new"
        )
        .filter("old IS DISTINCT FROM new")
        .selectExpr(*RATING_KEY, "stack(2, new, 1, old, -1) AS (rating, sign)")
        .filter("rating IS NOT NULL")
    )


def running_means(changes: DataFrame) -> DataFrame:
    """Return ``(user_id, n_movies, mean_rating)`` for users whose ratings changed in a batch.

    Summing doubles would accumulate rounding errors from superseded ratings. Using one decimal
    sum per magnitude band makes retractions exact.
    """
    band_expr = f"floor(log10(greatest(abs(rating), 1)) / {_DIGITS})"
    decimal_type = f"decimal({2 * _DIGITS + 1}, {_DIGITS})"
    amount_expr = f"CAST(sign * rating / pow(10, {_DIGITS} * band) AS {decimal_type})"
    mean_terms = (
        f"coalesce(double(sum(amount) FILTER (WHERE band = {n})), 0) / sum(sign) * 1e{_DIGITS * n}"
        for n in _BANDS
    )
    return (
        changes.withColumn("band", F.expr(band_expr))
        .withColumn("amount", F.expr(amount_expr))
        .groupBy("user_id")
        .agg(
            F.sum("sign").alias("n_movies"),
            F.expr(" + ".join(mean_terms)).alias("mean_rating"),
        )
    )
