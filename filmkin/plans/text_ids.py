"""Jobs that map arbitrary text ids of users and movies to numeric surrogate keys.

The recommenders require numeric ids. :func:`run_text_id_job` runs end to end, from files to
recommendations, and keeps its id mapping internal. The other jobs maintain two dictionary tables,
``users`` and ``movies``, that map between text and numeric ids, so any job can use these ratings.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmkin.operators.blocks import enrich_lists
from filmkin.operators.collaborative import (
    NEAREST_NEIGHBORS,
    RecommenderConfig,
    recommend,
)
from filmkin.operators.matrix import RatingMatrix
from filmkin.operators.ranking import with_global_position
from filmkin.operators.ratings import highest_ratings, prune_to_neighborhoods
from filmkin.operators.skew import enrich, look_up, semi_join_on_key
from filmkin.sources import lines as parsers
from filmkin.sources.delivery import Delivery, Intake, quarantine, unpack
from filmkin.sources.store import Output
from filmkin.sources.tables import NoUsersError, read_table
from filmkin.workspace import materialize, run_concurrently, spill

__all__ = [
    "run_text_id_job",
    "recommend_text_ids",
    "load_text_ids",
    "index_text_ids",
    "with_text_ids",
]

_KINDS = ("user", "movie")


def run_text_id_job(
    spark: SparkSession,
    delivery: Delivery | str,
    output_dir: str | None,
    users: Iterable[str] | None = None,
    strict: bool = False,
    recipe: RecommenderConfig = NEAREST_NEIGHBORS,
) -> DataFrame:
    """Publish recommendations keyed by a delivery's text ids, for ``users`` or for all users.

    The ``recommendations`` table has ``(user_text, rank, movie_text, score, support, title)``. Ids
    are matched exactly. Ties are broken by first appearance in the rating files, so renaming ids
    does not affect the ranking. Unknown users and users without neighbors get no rows. Movies
    missing from the catalog get a null title.
    """
    target_users = None if users is None else _text_ids_to_df(spark, users)
    output = Output(spark, output_dir)
    intake = Intake(delivery, output, strict)
    text_ratings, titles = run_concurrently(
        spark,
        intake.ratings_by_text_id,
        lambda: materialize(intake.titles_by_text_id()),
    )
    user_ids, movie_ids = run_concurrently(
        spark, *(partial(_build_dictionary, text_ratings, kind) for kind in _KINDS)
    )
    with_user_ids = spill(
        look_up(text_ratings.drop("line_id"), user_ids, "user_text").drop("user_text")
    )
    ratings = look_up(with_user_ids, movie_ids, "movie_text").drop("movie_text")
    if target_users is not None:
        target_users = materialize(
            semi_join_on_key(user_ids, target_users, "user_text").select("user_id")
        )
        ratings = prune_to_neighborhoods(spill(ratings), target_users)

    matrix = RatingMatrix.of(highest_ratings(ratings))
    recommendations = recommend(
        matrix, replace(recipe, ties_by_id_text=False), target_users
    )
    movies = materialize(movie_ids.join(titles, "movie_text", "left"))
    enriched = enrich_lists(
        enrich_lists(recommendations, user_ids, "user_id"), movies, "movie_id"
    )
    columns = ("user_text", "rank", "movie_text", "score", "support", "title")
    return output.publish("recommendations", enriched.select(*columns))


def recommend_text_ids(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Recommend the top 30 movies, with titles, to each user in a delivery that uses text ids."""
    delivery = unpack(spark, tables_dir, "rating_lines", "movie_lines")
    return run_text_id_job(spark, delivery, output_dir, strict=strict)


def load_text_ids(lines: DataFrame, output_dir: str | None) -> DataFrame:
    """Parse ``(line_id, line)`` rows, assign numeric ids and upsert them into ``ratings``.

    Text ids are matched exactly. New ones get sequential numeric ids in order of first appearance,
    so ids are stable across deliveries and reloading a delivery is idempotent. Malformed lines are
    quarantined. Returns the accepted lines with both text and numeric ids.
    """
    output = Output(lines.sparkSession, output_dir)
    validated = spill(parsers.validate_text_id_lines(lines))
    accepted = validated.filter(F.col("status") == parsers.ACCEPTED)
    lines_with_reason = validated.select(
        *lines.columns, F.col("status").alias("reason")
    )
    _, user_ids, movie_ids = run_concurrently(
        output.spark,
        lambda: quarantine(output, "rating_lines", lines_with_reason, F.col("reason")),
        *(partial(_extend_dictionary, output, accepted, kind) for kind in _KINDS),
    )
    with_user_ids = spill(look_up(accepted.drop("line"), user_ids, "user_text"))
    encoded_ratings = spill(
        look_up(with_user_ids, movie_ids, "movie_text").select(
            "line_id", "user_text", "movie_text", "user_id", "movie_id", "rating"
        )
    )
    output.keyed_table("ratings", "line_id").upsert(
        encoded_ratings.drop("user_text", "movie_text")
    )
    return encoded_ratings


def index_text_ids(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the delivered rating lines and assign each text id a stable numeric id."""
    return load_text_ids(read_table(spark, tables_dir, "rating_lines"), output_dir)


def with_text_ids(df: DataFrame, output_dir: str) -> DataFrame:
    """Add ``user_text`` for ``user_id`` and ``movie_text`` for ``movie_id``, null if unmapped."""
    output = Output(df.sparkSession, output_dir)
    for kind in (kind for kind in _KINDS if f"{kind}_id" in df.columns):
        enriched = enrich(df, output.table(f"{kind}s").read(), f"{kind}_id")
        df = enriched.select(*df.columns, f"{kind}_text")
    return df


def _text_ids_to_df(spark: SparkSession, users: Iterable[str]) -> DataFrame:
    text_ids = [users] if isinstance(users, str) else list(users)
    if not text_ids:
        raise NoUsersError
    return spark.createDataFrame(
        pa.table({"user_text": pa.array(text_ids, pa.string())})
    )


def _first_lines(accepted: DataFrame, kind: str) -> DataFrame:
    return accepted.groupBy(f"{kind}_text").agg(F.min("line_id").alias("first_line"))


def _assign_ids(first_lines: DataFrame, kind: str, after: int = 0) -> DataFrame:
    indexed = with_global_position(materialize(first_lines), ["first_line"])
    return indexed.select(
        f"{kind}_text", (F.col("position") + after).alias(f"{kind}_id")
    )


def _build_dictionary(accepted: DataFrame, kind: str) -> DataFrame:
    return spill(_assign_ids(_first_lines(accepted, kind), kind))


def _extend_dictionary(output: Output, accepted: DataFrame, kind: str) -> DataFrame:
    table = output.table(f"{kind}s")
    new_keys = _first_lines(accepted, kind)
    id_offset = 0
    if table.exists():
        new_keys = new_keys.join(table.read(), f"{kind}_text", "left_anti")
        id_offset = table.read().count()
    table.append(_assign_ids(new_keys, kind, after=id_offset))
    return table.read()
