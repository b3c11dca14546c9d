"""Jobs that repair the movie ids in visitor ratings by fuzzy matching the entered titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmkin.operators.incremental import overlay
from filmkin.operators.skew import enrich
from filmkin.operators.titles import match_titles
from filmkin.sources.lines import parse_movies
from filmkin.sources.store import Output
from filmkin.sources.tables import conform_to_schema, read_table
from filmkin.workspace import spill

__all__ = ["run_title_matching_job", "match_typed_titles"]


def run_title_matching_job(
    visitor_ratings: DataFrame,
    existing_movies: DataFrame,
    incoming_movies: DataFrame,
    output_dir: str | None,
) -> DataFrame:
    """Fuzzy match entered titles against the catalog, with incoming movies overriding existing ones.

    Matching ignores case, accents, punctuation and a trailing year, and allows up to two typos.
    Returns the ``matches`` table, which has every visitor row with its ``matched_id``, ``edits``
    and ``n_candidates``. The ``review`` table lists the rows that need manual review, with the
    ``reason`` (``no_match`` or ``other_id``) and the ``matched_title``.
    """
    output = Output(visitor_ratings.sparkSession, output_dir)
    ratings = conform_to_schema(visitor_ratings, "visitor_ratings", title="string")
    catalog = spill(
        overlay(
            existing_movies.select("movie_id", "title"), incoming_movies, ["movie_id"]
        )
    )
    matches = output.publish(
        "matches",
        match_titles(
            ratings.select("visitor_id", "movie_id", "title", "rating"), catalog
        ),
    )
    reason = F.when(F.isnull("matched_id"), "no_match").otherwise("other_id")
    review_df = matches.filter("(matched_id = movie_id) IS NOT TRUE").withColumn(
        "reason", reason
    )
    enriched = enrich(
        review_df, catalog.toDF("matched_id", "matched_title"), "matched_id"
    )
    output.publish("review", enriched.select(*review_df.columns, "matched_title"))
    return matches


def match_typed_titles(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match each entered title to a catalog movie, to repair missing or incorrect movie ids."""
    visitor_ratings = read_table(spark, tables_dir, "visitor_ratings", title="string")
    incoming_movies = parse_movies(read_table(spark, tables_dir, "movie_lines"))
    existing_movies = read_table(spark, tables_dir, "movies")
    return run_title_matching_job(
        visitor_ratings, existing_movies, incoming_movies, output_dir
    )
