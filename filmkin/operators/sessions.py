"""Sessionization of each user's ratings by inactivity gap.

A *span* is ``(user_id, started_at, ended_at, n_ratings, rating_sum)``: ratings known to belong to
the same session. Ratings are pre-aggregated into spans before any per-user sort, so even the most
active user has at most one row per gap-sized time bucket.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filmkin.functions.times import to_epoch_seconds
from filmkin.workspace import materialize


def slot_spans(ratings: DataFrame, gap: timedelta) -> DataFrame:
    """Return one span per user and time bucket; ratings in a bucket are at most ``gap`` apart."""
    time_bucket = F.floor(
        to_epoch_seconds(F.col("rated_at")) / int(gap.total_seconds())
    )
    return (
        ratings.groupBy("user_id", time_bucket.alias("slot"))
        .agg(
            F.min("rated_at").alias("started_at"),
            F.max("rated_at").alias("ended_at"),
            F.count("*").alias("n_ratings"),
            F.sum("rating").alias("rating_sum"),
        )
        .drop("slot")
    )


def with_session_start(spans: DataFrame, gap: timedelta) -> DataFrame:
    """Add ``session_start``; spans that overlap or are at most ``gap`` apart share a session."""
    window = Window.partitionBy("user_id").orderBy("started_at", "ended_at")
    max_previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = F.coalesce(
        F.col("started_at") > max_previous_end + F.lit(gap), F.lit(True)
    )
    marked_spans = spans.withColumn(
        "session_start", F.when(is_session_start, F.col("started_at"))
    )
    return marked_spans.withColumn("session_start", F.max("session_start").over(window))


def merge_spans(
    sessions: DataFrame, new_spans: DataFrame, gap: timedelta
) -> tuple[DataFrame, DataFrame]:
    """Merge new spans into existing sessions.

    Returns the new or updated sessions to upsert, and the existing sessions to delete because
    they now start earlier or were merged into another session.
    """
    affected_sessions = sessions.join(
        new_spans.select("user_id").distinct(), "user_id", "left_semi"
    )
    spans = affected_sessions.withColumn("is_new", F.lit(False))
    spans = spans.unionByName(new_spans.withColumn("is_new", F.lit(True)))
    sessionized = materialize(with_session_start(spans, gap))
    upserts = (
        sessionized.groupBy("user_id", F.col("session_start").alias("started_at"))
        .agg(
            F.max("ended_at").alias("ended_at"),
            F.sum("n_ratings").alias("n_ratings"),
            F.sum("rating_sum").alias("rating_sum"),
            F.bool_or("is_new").alias("is_new"),
        )
        .filter("is_new")
        .drop("is_new")
    )
    return upserts, sessionized.filter("NOT is_new AND started_at != session_start")
