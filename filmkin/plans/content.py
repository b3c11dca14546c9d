"""Content-based recommendation jobs that use movie genres as features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmkin.operators import content, reports
from filmkin.operators.catalog import (
    explode_genres,
    with_genre_ids,
    with_genre_names,
    with_titles,
)
from filmkin.operators.ratings import stats_by_movie
from filmkin.operators.skew import enrich
from filmkin.plans.inputs import read_catalog, read_current, read_matrix
from filmkin.sources.delivery import Delivery, Intake, unpack
from filmkin.sources.lines import parse_genres, parse_movies
from filmkin.sources.store import Output
from filmkin.sources.tables import conform_to_schema, read_table
from filmkin.workspace import materialize, run_concurrently

__all__ = [
    "run_content_job",
    "recommend_content",
    "content_report",
    "visitor_profiles",
    "movie_genre_rows",
    "decode_genres",
    "content_profiles",
    "sort_catalog",
    "recommend_content_all_users",
    "audience_for_new_movies",
    "similar_movies_by_genre",
]


def run_content_job(
    spark: SparkSession,
    delivery: Delivery | str,
    visitor_ratings: DataFrame,
    output_dir: str | None,
    strict: bool = False,
    length: int = 20,
    report: bool = False,
) -> DataFrame:
    """Recommend the top movies for each visitor from their ratings and the catalog and genre files.

    Publishes the ``recommendations`` table and, optionally, the ``report`` text output. A visitor
    with no valid ratings gets the first movies in the catalog with a score of 0.
    """
    ratings = conform_to_schema(visitor_ratings, "visitor_ratings")
    output = Output(spark, output_dir)
    intake = Intake(delivery, output, strict)
    enriched = _enriched_recommendations(
        ratings, intake.movies(), intake.genres(), length
    )
    if report:
        enriched = materialize(enriched)
        _publish_report(output, enriched)
    columns = ("visitor_id", "rank", "movie_id", "score", "title", "genres")
    return output.publish("recommendations", enriched.select(*columns))


def recommend_content(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
    length: int = 20,
) -> DataFrame:
    """Recommend the movies in the delivered catalog that best match each visitor's ratings."""
    delivery = unpack(spark, tables_dir, "movie_lines", "genre_lines")
    visitor_ratings = read_table(spark, tables_dir, "visitor_ratings")
    return run_content_job(spark, delivery, visitor_ratings, output_dir, strict, length)


def content_report(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    length: int = 20,
) -> DataFrame:
    """Write each visitor's content recommendations as a labelled text report."""
    enriched = _enriched_recommendations(
        read_table(spark, tables_dir, "visitor_ratings"),
        parse_movies(read_table(spark, tables_dir, "movie_lines")),
        _read_genres(spark, tables_dir),
        length,
    )
    return _publish_report(Output(spark, output_dir), materialize(enriched))


def _enriched_recommendations(
    visitor_ratings: DataFrame, movies: DataFrame, genres: DataFrame, length: int
) -> DataFrame:
    catalog = materialize(with_genre_ids(movies))
    weights, ranked_movies, movie_details = run_concurrently(
        catalog.sparkSession,
        lambda: content.visitor_genre_weights(visitor_ratings, catalog),
        lambda: content.rank_within_genre_sets(catalog),
        lambda: with_genre_names(catalog, genres),
    )
    profiles = content.profiles(weights, "visitor_id")
    top_movies = content.top_movies_per_profile(
        profiles, "visitor_id", ranked_movies, length
    )
    return enrich(top_movies, movie_details, "movie_id", "inner")


def _publish_report(output: Output, recommendations: DataFrame) -> DataFrame:
    lines = reports.content_lines(recommendations)
    text = reports.format_with_headings(
        lines, "visitor_id", "Recommended movies for visitor %d"
    )
    output.publish("report", text, "text")
    return lines


def _read_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_genres(read_table(spark, tables_dir, "genre_lines"))


def visitor_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the genre profile used for each visitor's content recommendations."""
    catalog = with_genre_ids(parse_movies(read_table(spark, tables_dir, "movie_lines")))
    visitor_ratings = read_table(spark, tables_dir, "visitor_ratings")
    weights = content.visitor_genre_weights(visitor_ratings, materialize(catalog))
    return content.with_shares(weights, "visitor_id")


def movie_genre_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Explode the catalog's genre flags into one row per movie and genre, with the genre name."""
    movie_genres = explode_genres(read_table(spark, tables_dir, "movies"))
    enriched = movie_genres.join(_read_genres(spark, tables_dir), "genre_id", "left")
    return enriched.select("movie_id", "genre_id", "genre")


def decode_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the catalog with each movie's genre names as a comma-separated string."""
    enriched = with_genre_names(
        read_catalog(spark, tables_dir), _read_genres(spark, tables_dir)
    )
    return enriched.select("movie_id", "title", "genres")


def content_profiles(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish every user's genre profile, built from their full rating history."""
    matrix = read_matrix(spark, tables_dir)
    catalog = read_catalog(spark, tables_dir)
    shares = content.with_shares(content.user_genre_weights(matrix, catalog), "user_id")
    return Output(spark, output_dir).publish("profiles", shares)


def sort_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score and rank the entire catalog against the combined genre profile of all visitors."""
    catalog = read_catalog(spark, tables_dir)
    visitor_ratings = read_table(spark, tables_dir, "visitor_ratings")
    ranked = content.rank_catalog(
        catalog, content.visitor_genre_weights(visitor_ratings, catalog)
    )
    return ranked.select("movie_id", "rank", "score", "title")


def recommend_content_all_users(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    length: int = 20,
) -> DataFrame:
    """Publish the unrated movies that best match each user's genre profile."""
    matrix = read_matrix(spark, tables_dir)
    catalog = read_catalog(spark, tables_dir)
    top_movies = content.top_unrated_movies(matrix, catalog, length)
    return Output(spark, output_dir).publish(
        "recommendations", with_titles(top_movies, catalog)
    )


def audience_for_new_movies(
    spark: SparkSession, tables_dir: str, *, min_movies: int = 10, size: int = 20
) -> DataFrame:
    """Find the users whose genre profiles best match each cold-start movie (no ratings yet)."""
    matrix = read_matrix(spark, tables_dir)
    catalog = read_catalog(spark, tables_dir)
    unrated = catalog.filter("size(genre_ids) > 0").join(
        matrix.movies(), "movie_id", "left_anti"
    )
    active = matrix.users().filter(F.col("n_movies") >= min_movies)
    profiles = content.profiles(content.user_genre_weights(matrix, catalog), "user_id")
    return content.top_users_per_movie(
        materialize(unrated), profiles.join(active, "user_id"), size
    )


def similar_movies_by_genre(
    spark: SparkSession, tables_dir: str, *, length: int = 10
) -> DataFrame:
    """Return each movie's most similar movies by genre, breaking ties by rater count."""
    raters = stats_by_movie(read_current(spark, tables_dir)).select(
        "movie_id", "raters"
    )
    catalog = (
        read_catalog(spark, tables_dir).drop("title").join(raters, "movie_id", "left")
    )
    return content.find_similar_by_genre(catalog.fillna({"raters": 0}), length)
