"""Jobs that ingest a delivery of text files and merge it into the stored tables.

The ``load_*`` jobs read a directory of text files. The ``scan_*`` jobs run them on a delivery
archived as raw line tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmkin.operators.incremental import changed_rows
from filmkin.operators.ratings import RATING_KEY, latest_ratings, newer_ratings
from filmkin.sources import lines as parsers
from filmkin.sources.delivery import Delivery, Intake, quarantine, unpack
from filmkin.sources.store import KeyedTable, Output
from filmkin.sources.tables import read_table
from filmkin.workspace import run_concurrently

__all__ = [
    "load_ratings",
    "load_movies",
    "scan_ratings",
    "scan_movies",
    "scan_titles",
    "scan_genres",
    "rejected_lines",
    "merge_ratings",
    "merge_movies",
]


def load_ratings(
    spark: SparkSession,
    delivery: Delivery | str,
    output_dir: str | None,
    strict: bool = False,
) -> DataFrame:
    """Publish the rating files as the typed table ``ratings``, one row per accepted line."""
    output = Output(spark, output_dir)
    return output.publish(
        "ratings", Intake(delivery, output, strict).ratings().drop("rated_at")
    )


def load_movies(
    spark: SparkSession,
    delivery: Delivery | str,
    output_dir: str | None,
    strict: bool = False,
) -> DataFrame:
    """Publish the catalog as the typed table ``movies``, keeping each movie's last valid line."""
    output = Output(spark, output_dir)
    return output.publish(
        "movies", Intake(delivery, output, strict).movies().drop("line_id")
    )


def scan_ratings(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Load the delivered rating files into a typed table, quarantining malformed lines."""
    return load_ratings(
        spark, unpack(spark, tables_dir, "rating_lines"), output_dir, strict
    )


def scan_movies(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Load the delivered catalog file into a typed table of titles and genre flags."""
    return load_movies(
        spark, unpack(spark, tables_dir, "movie_lines"), output_dir, strict
    )


def scan_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the catalog file into a lookup table from movie id to original and ASCII titles."""
    return parsers.parse_titles(
        unpack(spark, tables_dir, "movie_lines").movie_lines(spark)
    )


def scan_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the genre file into a lookup table from genre id to name."""
    return parsers.parse_genres(
        unpack(spark, tables_dir, "genre_lines").genre_lines(spark)
    )


def rejected_lines(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine malformed rating and catalog lines, with rejection reasons for the provider."""
    output = Output(spark, output_dir)

    def quarantine_lines(table_name: str, status: Column) -> DataFrame:
        rejected = quarantine(
            output, table_name, read_table(spark, tables_dir, table_name), status
        )
        return rejected.select(F.lit(table_name).alias("origin"), "line_id", "reason")

    rating_rejects = quarantine_lines("rating_lines", parsers.rating_line_status())
    return rating_rejects.unionByName(
        quarantine_lines("movie_lines", parsers.movie_line_status())
    )


def merge_ratings(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the delivered ratings; late-arriving records never overwrite newer stored ones.

    The first run seeds the keyed table ``ratings`` from the rating log. Only new or superseding
    rows are written, so the merge is idempotent. ``outcome`` records how a row was last written:
    ``kept`` from the log, or ``inserted`` or ``updated`` by a delivery.
    """
    output = Output(spark, output_dir)
    table = output.keyed_table("ratings", *RATING_KEY)
    lines = read_table(spark, tables_dir, "rating_lines")
    seed_df = latest_ratings(read_table(spark, tables_dir, "ratings")).drop("versions")
    run_concurrently(
        spark,
        lambda: _seed_if_missing(table, seed_df),
        lambda: quarantine(output, "rating_lines", lines, parsers.rating_line_status()),
    )
    table.upsert(newer_ratings(table.read(), parsers.parse_ratings(lines)))
    return table.read()


def merge_movies(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the delivered catalog file into the stored catalog.

    Works like :func:`merge_ratings`, on the keyed table ``movies``.
    """
    output = Output(spark, output_dir)
    table = output.keyed_table("movies", "movie_id")
    lines = read_table(spark, tables_dir, "movie_lines")
    run_concurrently(
        spark,
        lambda: _seed_if_missing(table, read_table(spark, tables_dir, "movies")),
        lambda: quarantine(output, "movie_lines", lines, parsers.movie_line_status()),
    )
    table.upsert(
        changed_rows(
            table.read(), parsers.parse_movies(lines).drop("line_id"), table.key
        )
    )
    return table.read()


def _seed_if_missing(table: KeyedTable, seed_df: DataFrame) -> None:
    if not table.exists():
        table.replace(seed_df.withColumn("outcome", F.lit("kept")))
