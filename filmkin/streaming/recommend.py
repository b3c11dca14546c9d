"""Streams that serve requests and refresh recommendations and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmkin.functions.arrays import empty_if_null
from filmkin.functions.numeric import is_finite
from filmkin.operators import content
from filmkin.operators.catalog import with_genre_ids
from filmkin.operators.collaborative import NEAREST_NEIGHBORS, recommend
from filmkin.operators.matrix import RatingMatrix
from filmkin.operators.ranking import ranked_lists
from filmkin.operators.skew import look_up
from filmkin.sources.lines import parse_movies
from filmkin.sources.store import Output
from filmkin.sources.tables import read_table
from filmkin.streaming.factors import StoredFactors
from filmkin.streaming.runner import (
    StreamSpec,
    Pace,
    read_or_empty,
    record,
    run,
    stream_table,
)
from filmkin.workspace import materialize

__all__ = [
    "stream_recommend_content",
    "stream_serve_requests",
    "stream_refresh_factors",
]

# Sentinel for a missing movie id, since table keys cannot be null. Never a valid catalog id.
_NO_MOVIE = -1


def stream_recommend_content(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
    *,
    length: int = 20,
) -> DataFrame:
    """Refresh a visitor's content-based recommendations each time they submit a rating.

    The state store holds the sum of ratings per visitor and movie. The catalog is static, so
    every list has the same length and upserting by rank fully replaces the previous list.
    """
    output = Output(spark, output_dir, exclusive=True)
    sums_table = output.keyed_table(
        "rating_sums", "visitor_id", "movie_id", bucket_by="visitor_id"
    )
    lists_table = output.keyed_table("recommendations", "visitor_id", "rank")
    movies = parse_movies(read_table(spark, tables_dir, "movie_lines"))
    ranked_movies = content.rank_within_genre_sets(materialize(with_genre_ids(movies)))

    def refresh_recommendations(batch: DataFrame, batch_id: int) -> None:
        visitor_sums = materialize(
            sums_table.read_for(record(sums_table, batch, batch_id))
        )
        profiles = content.profiles(
            content.visitor_genre_weights(visitor_sums, ranked_movies), "visitor_id"
        )
        lists_table.upsert(
            content.top_movies_per_profile(
                profiles, "visitor_id", ranked_movies, length
            ),
            batch_id,
        )

    rating_sums = (
        stream_table(spark, tables_dir, "visitor_ratings", pace)
        .fillna({"movie_id": _NO_MOVIE})
        .groupBy(sums_table.key)
        .agg(F.sum(F.when(is_finite("rating"), F.col("rating"))).alias("rating"))
    )
    run(output, pace, content=StreamSpec(rating_sums, refresh_recommendations))
    return read_or_empty(
        lists_table, "visitor_id bigint, rank int, movie_id bigint, score double"
    )


def stream_serve_requests(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Serve each recommendation request exactly once, based on the stored ratings.

    The first run precomputes all users' recommendations in ``lists``, so each request is a lookup.
    """
    output = Output(spark, output_dir, exclusive=True)
    requests_table = output.table("requests")
    answers_table = output.table("answers")
    lists_table = output.keyed_table(
        "lists", "user_id", bucket_by="user_id", tiny_pages=True
    )
    if not lists_table.exists():
        matrix = RatingMatrix.from_log(read_table(spark, tables_dir, "ratings"))
        ranked = recommend(matrix, NEAREST_NEIGHBORS)
        users = matrix.users().select("user_id")
        lists_table.replace(
            ranked_lists(ranked, users, "user_id", movie_ids="movie_id")
        )

    def serve_batch(batch: DataFrame, batch_id: int) -> None:
        requests = record(requests_table, batch, batch_id)
        responses = look_up(requests, lists_table.read_for(requests), "user_id", "left")
        movie_ids = empty_if_null("movie_ids").alias("movie_ids")
        answers_table.append(
            responses.select("request_id", "user_id", movie_ids), batch_id
        )

    run(
        output,
        pace,
        requests=StreamSpec(
            stream_table(spark, tables_dir, "rec_requests", pace), serve_batch
        ),
    )
    return read_or_empty(
        answers_table, "request_id bigint, user_id bigint, movie_ids array<bigint>"
    )


def stream_refresh_factors(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
    *,
    days: int = 7,
    start_from: str = "",
) -> DataFrame:
    """Incrementally update a saved factor model from the rating stream between full retrains.

    Each batch refits the users whose current ratings change and then their movies, new ones
    included, and upserts them into the table ``model``, which is returned: ``(kind, entity_id,
    n_ratings, bias, factors)``. Only the rating histories of those users are read.

    The first run bootstraps from ratings received more than ``days`` before the end of the log.
    It loads the model table at ``start_from`` if given, or else trains a model on those ratings.
    """
    output = Output(spark, output_dir, exclusive=True)
    stored_factors = StoredFactors(
        output, read_table(spark, tables_dir, "ratings"), days, start_from
    )

    def refit(batch: DataFrame, batch_id: int) -> None:
        # Offset by one because write 0 of every table is its initial load.
        stored_factors.update(batch, batch_id + 1)

    run(
        output,
        pace,
        factors=StreamSpec(stream_table(spark, tables_dir, "ratings", pace), refit),
    )
    return stored_factors.model.read()
