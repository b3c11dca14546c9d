"""Last-touch attribution of each rating to the user's most recent preceding request."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filmkin.functions.times import to_epoch_seconds
from filmkin.operators.ratings import RATING_KEY

_TIME_BUCKET_SECONDS = 600


def attribute_ratings(
    ratings: DataFrame, requests: DataFrame, lookback: timedelta
) -> DataFrame:
    """Attribute each rating to the user's latest request at most ``lookback`` before it.

    Returns ``(request_id, user_id, movie_id, rating)``. This is an as-of join, with timestamp ties
    broken by the larger request id. Rows are sorted within ten-minute buckets and the latest
    request is forward-filled using one row per bucket, so a hot user is never sorted in one task.
    """
    request = F.struct("requested_at", "request_id").alias("request")
    events = (
        requests.select("user_id", F.col("requested_at").alias("time"), request)
        .unionByName(
            ratings.withColumnRenamed("rated_at", "time"), allowMissingColumns=True
        )
        .withColumn(
            "slot", F.floor(to_epoch_seconds(F.col("time")) / _TIME_BUCKET_SECONDS)
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("slot")
    preceding_buckets = user_window.rowsBetween(Window.unboundedPreceding, -1)
    prior_requests = (
        events.groupBy("user_id", "slot")
        .agg(F.max("request").alias("last"))
        .select(
            "user_id", "slot", F.max("last").over(preceding_buckets).alias("carried")
        )
    )
    latest_in_bucket = F.max("request").over(
        Window.partitionBy("user_id", "slot").orderBy("time")
    )
    return (
        events.join(prior_requests, ["user_id", "slot"])
        .withColumn("latest", F.coalesce(latest_in_bucket, "carried"))
        .filter("request IS NULL")
        .filter(F.col("time") <= F.col("latest.requested_at") + F.lit(lookback))
        .select("latest.request_id", *RATING_KEY, "rating")
    )


def summarize_request_outcomes(
    requests: DataFrame, attributed: DataFrame, served: DataFrame
) -> DataFrame:
    """Return ``(request_id, user_id, n_ratings, mean_rating, hits)`` for each request.

    ``hits`` counts the distinct rated movies that were ``served`` to the user.
    """
    joined = attributed.join(
        served.selectExpr(*RATING_KEY, "movie_id AS hit"), RATING_KEY, "left"
    )
    metrics = joined.groupBy("request_id").agg(
        F.count("*").alias("n_ratings"),
        F.avg("rating").alias("mean_rating"),
        F.size(F.collect_set("hit")).cast("bigint").alias("hits"),
    )
    outcomes = requests.select("request_id", "user_id").join(
        metrics, "request_id", "left"
    )
    return outcomes.fillna({"n_ratings": 0, "hits": 0})
