"""Streaming jobs for rating activity: sessionization, trending movies and attribution."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmkin.functions.times import week_start
from filmkin.operators.attribution import attribute_ratings, summarize_request_outcomes
from filmkin.operators.collaborative import UNSEEN_NEAREST_NEIGHBORS, recommend
from filmkin.operators.matrix import RatingMatrix
from filmkin.operators.ranking import top_n_per_group
from filmkin.operators.ratings import RATING_KEY, usable
from filmkin.operators.sessions import merge_spans, slot_spans
from filmkin.sources.store import Output
from filmkin.sources.tables import REQUEST_TIME, read_table
from filmkin.streaming.runner import (
    StreamSpec,
    Pace,
    read_or_empty,
    read_rows_for_batch,
    record,
    run,
    stream_table,
)
from filmkin.workspace import materialize, materialize_with

__all__ = [
    "stream_rating_sessions",
    "stream_trending_movies",
    "stream_attribute_ratings",
]

_SESSIONS_SCHEMA = (
    "user_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz,"
    " n_ratings bigint, rating_sum double"
)
_CHARTS_SCHEMA = "week_start date, rank int, movie_id bigint, raters bigint"
_FOLLOW_UPS_SCHEMA = "request_id bigint, user_id bigint, n_ratings bigint, mean_rating double, hits bigint"
_COUNTS_SCHEMA = "week_start date, movie_id bigint, raters bigint"
_RATERS_SCHEMA = "week_start date, user_id bigint, movie_id bigint"

# The bucket count is large enough to give each week its own bucket.
_WEEKLY_BUCKETING = {"bucket_by": "week_start", "buckets": 2**31 - 1}


def stream_rating_sessions(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
    *,
    gap_minutes: int = 30,
) -> DataFrame:
    """Sessionize each user's ratings as they arrive.

    Late data is never dropped, so a late rating can merge two sessions and delete one from the
    table. Built-in session windows would require a watermark and process each user in one task.
    """
    gap = timedelta(minutes=gap_minutes)
    output = Output(spark, output_dir, exclusive=True)
    spans = output.table("spans")
    sessions = output.keyed_table(
        "sessions", "user_id", "started_at", bucket_by="user_id"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_spans = record(spans, slot_spans(batch_df, gap), batch_id)
        upserts, deletes = merge_spans(
            read_rows_for_batch(sessions, new_spans, _SESSIONS_SCHEMA), new_spans, gap
        )
        sessions.upsert(upserts, batch_id, delete=deletes)

    ratings = _stream_timestamped_ratings(spark, tables_dir, pace).select(
        *RATING_KEY, "rating", "rated_at"
    )
    run(output, pace, sessions=StreamSpec(ratings.dropDuplicates(), process_batch))
    mean_rating = F.col("rating_sum") / F.col("n_ratings")
    return (
        read_or_empty(sessions, _SESSIONS_SCHEMA)
        .withColumn("mean_rating", mean_rating)
        .drop("rating_sum")
    )


def stream_trending_movies(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
    *,
    length: int = 10,
    late_days: int = 7,
) -> DataFrame:
    """Maintain weekly charts of the movies with the most distinct raters.

    Rows received more than ``late_days`` after their event time are routed to ``too_late``.
    Lateness is evaluated per row, so the charts do not depend on micro-batch boundaries.

    The streaming query is stateless. User-movie pairs are bucketed by week, and each batch reads
    only the weeks it contains. Inactive weeks therefore add no cost, while files that arrive out
    of order are still fully counted.
    """
    output = Output(spark, output_dir, exclusive=True)
    raters = output.keyed_table(
        "raters", "week_start", *RATING_KEY, **_WEEKLY_BUCKETING
    )
    counts = output.keyed_table(
        "weekly_raters", "week_start", "movie_id", **_WEEKLY_BUCKETING
    )
    charts = output.keyed_table("charts", "week_start", "rank")
    too_late = output.table("too_late")
    is_late = F.col("received_at") > F.col("rated_at") + F.lit(
        timedelta(days=late_days)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        too_late.append(batch_df.filter(is_late), batch_id)
        week = week_start(F.col("rated_at")).alias("week_start")
        batch_raters = materialize(
            batch_df.filter(~is_late).select(week, *RATING_KEY).distinct()
        )
        new_raters = batch_raters.join(
            read_rows_for_batch(raters, batch_raters, _RATERS_SCHEMA),
            raters.key,
            "left_anti",
        )
        inserted = raters.upsert(new_raters, batch_id)
        increments = inserted.groupBy(counts.key).agg(F.count("*").alias("added"))
        updated_counts = counts.upsert(
            increments.join(
                read_rows_for_batch(counts, inserted, _COUNTS_SCHEMA),
                counts.key,
                "left",
            ).selectExpr(*counts.key, "added + coalesce(raters, 0) AS raters"),
            batch_id,
        )
        # Counts never decrease, so only movies already ranked or just updated can be in the top N.
        candidates = (
            read_or_empty(charts, _CHARTS_SCHEMA)
            .join(
                updated_counts.select("week_start").distinct(),
                "week_start",
                "left_semi",
            )
            .join(updated_counts, counts.key, "left_anti")
            .drop("rank")
            .unionByName(updated_counts)
        )
        ranked = top_n_per_group(
            candidates, ["week_start"], [F.desc("raters"), "movie_id"], length
        )
        charts.upsert(
            ranked.select("week_start", "rank", "movie_id", "raters"), batch_id
        )

    run(
        output,
        pace,
        charts=StreamSpec(
            _stream_timestamped_ratings(spark, tables_dir, pace), process_batch
        ),
    )
    return read_or_empty(charts, _CHARTS_SCHEMA)


def stream_attribute_ratings(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
    *,
    days: int = 7,
) -> DataFrame:
    """Attribute ratings to requests in the preceding ``days`` and count recommendation hits.

    Recommendations are computed once, from the ratings received before the first request. Ratings
    and requests are unioned into one stream. Each batch recomputes attribution for its users'
    requests, starting ``days`` before its earliest event. Late data is never dropped, so ratings
    can be reattributed to a late request.
    """
    attribution_window = timedelta(days=days)
    output = Output(spark, output_dir, exclusive=True)
    served = output.keyed_table("served", *RATING_KEY, bucket_by="user_id")
    # Sorting by day lets reads of recent ratings skip older data, even for large guest accounts.
    key_columns = ("user_id", "day", "rated_at", "movie_id", "rating")
    ratings = output.keyed_table("ratings", *key_columns, bucket_by="user_id")
    requests = output.keyed_table(
        "requests", "request_id", "user_id", bucket_by="user_id", tiny_pages=True
    )
    follow_ups = output.keyed_table("follow_ups", "request_id")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df, metrics = materialize_with(
            batch_df, time=F.min(F.coalesce("rated_at", "requested_at")).cast("string")
        )
        cutoff = F.lit(metrics["time"]).cast("timestamp_ntz") - F.lit(
            attribution_window
        )
        batch_requests = batch_df.filter("request_id IS NOT NULL").select(
            *requests.key, "requested_at"
        )
        requests.upsert(batch_requests.filter("user_id IS NOT NULL"), batch_id)
        batch_ratings = batch_df.filter("request_id IS NULL").withColumn(
            "day", F.to_date("rated_at")
        )
        ratings.upsert(batch_ratings.select(ratings.key).distinct(), batch_id)

        open_requests = materialize(
            requests.read_for(batch_df).filter(F.col("requested_at") >= cutoff)
        )
        affected_requests = open_requests.unionByName(
            batch_requests.filter("user_id IS NULL")
        )
        if affected_requests.isEmpty():
            return
        if not served.exists():
            served.replace(
                _baseline_recommendations(spark, tables_dir).select(RATING_KEY)
            )
        pruned_ratings = ratings.read_for(open_requests).filter(
            F.col("day") >= cutoff.cast("date")
        )
        recent_ratings = materialize(
            pruned_ratings.filter(F.col("rated_at") >= cutoff).drop("day")
        )
        attributed = attribute_ratings(
            recent_ratings, open_requests, attribution_window
        )
        follow_ups.upsert(
            summarize_request_outcomes(
                affected_requests, attributed, served.read_for(open_requests)
            ),
            batch_id,
        )

    events = _stream_timestamped_ratings(spark, tables_dir, pace).unionByName(
        stream_table(spark, tables_dir, "rec_requests", pace, **REQUEST_TIME),
        allowMissingColumns=True,
    )
    run(output, pace, attribution=StreamSpec(events, process_batch))
    return read_or_empty(follow_ups, _FOLLOW_UPS_SCHEMA)


def _baseline_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests = read_table(spark, tables_dir, "rec_requests", **REQUEST_TIME)
    first_request_time = F.lit(
        requests.agg(F.min("requested_at").cast("string")).first()[0]
    )
    rating_log = read_table(spark, tables_dir, "ratings")
    prior_ratings = rating_log.filter(
        F.col("received_at") < first_request_time.cast("timestamp_ntz")
    )
    return recommend(RatingMatrix.from_log(prior_ratings), UNSEEN_NEAREST_NEIGHBORS)


def _stream_timestamped_ratings(
    spark: SparkSession, tables_dir: str, pace: Pace
) -> DataFrame:
    return usable(stream_table(spark, tables_dir, "ratings", pace)).filter(
        "rated_at IS NOT NULL"
    )
