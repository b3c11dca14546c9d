"""Parsers for the lines of delivered rating, catalog and genre files.

Every parser takes rows with a ``line`` and, where a later line corrects an earlier one, a
``line_id`` of any sortable type. Catalog lines are bytes; the others are strings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmkin.functions import text
from filmkin.functions.times import from_epoch_seconds

# A rating line: user id, movie id, rating, then anything, usually epoch seconds.
_RATING_LINE = (
    rf"\A{text.WHITESPACE_PATTERN}*+{text.ID}{text.WHITESPACE_PATTERN}++{text.ID}{text.WHITESPACE_PATTERN}++{text.DECIMAL_PATTERN}"
    rf"(?:{text.WHITESPACE_PATTERN}|\z)"
)
_RATING_FIELDS = 3

# A catalog line: id, title, release date, video release date and page, then the genre flags.
_FIELDS_BEFORE_FLAGS = 5

ACCEPTED, BLANK = "accepted", "blank"


def rating_line_status() -> Column:
    """``accepted``, ``blank``, or the first rule broken: ``short``, ``id`` or ``value``."""
    line = F.col("line")
    fields = text.split_on_whitespace(line)
    has_ids = text.matches(F.get(fields, 0), text.ID) & text.matches(
        F.get(fields, 1), text.ID
    )
    return (
        F.when(line.rlike(_RATING_LINE), ACCEPTED)
        .when(text.is_blank(line), BLANK)
        .when(F.size(fields) < _RATING_FIELDS, "short")
        .when(~has_ids, "id")
        .otherwise("value")
    )


def movie_line_status() -> Column:
    """``accepted``, ``blank``, or the first rule broken: ``short``, ``id`` or ``value``."""
    fields = _movie_fields()
    return (
        F.when(text.is_blank(text.decode_latin1(F.col("line"))), BLANK)
        .when(F.size(fields) <= _FIELDS_BEFORE_FLAGS, "short")
        .when(~text.matches(F.get(fields, 0), text.ID), "id")
        .when(
            F.size(F.array_except(_flag_fields(fields), F.lit(["0", "1"]))) > 0, "value"
        )
        .otherwise(ACCEPTED)
    )


def malformed_lines(lines: DataFrame, status: Column) -> DataFrame:
    """The lines that are neither accepted nor blank, unchanged, with their ``reason``."""
    return lines.withColumn("reason", status).filter(
        ~F.col("reason").isin(ACCEPTED, BLANK)
    )


def validate_rating_lines(lines: DataFrame) -> DataFrame:
    """Add each line's ``status`` and, if it is accepted, its typed fields in place of its text.

    A missing or unreadable time does not reject the line; ``rated_at`` is then null.
    """
    fields = F.col("fields")
    accepted = F.col("status") == ACCEPTED
    seconds = text.cast_field(F.get(fields, 3), text.EPOCH_SECONDS_PATTERN, "bigint")
    # Behind a generator a value is computed once, and not again for each later filter on it.
    return (
        lines.withColumn("status", F.explode(F.array(rating_line_status())))
        .withColumn(
            "fields",
            F.explode(
                F.array(F.when(accepted, text.split_on_whitespace(F.col("line"))))
            ),
        )
        .withColumns(
            {
                "line": F.when(~accepted, F.col("line")),
                "user_id": F.get(fields, 0).try_cast("bigint"),
                "movie_id": F.get(fields, 1).try_cast("bigint"),
                "rating": F.get(fields, 2).try_cast("double"),
                "rated_at": from_epoch_seconds(seconds),
            }
        )
        .drop("fields")
    )


def accepted_ratings(judged: DataFrame) -> DataFrame:
    """``(user_id, movie_id, rating, rated_at)`` from the rows of :func:`judge_rating_lines`."""
    accepted = judged.filter(F.col("status") == ACCEPTED)
    return accepted.select("user_id", "movie_id", "rating", "rated_at")


def parse_ratings(lines: DataFrame) -> DataFrame:
    """One ``(user_id, movie_id, rating, rated_at)`` row per accepted line."""
    return accepted_ratings(validate_rating_lines(lines))


def validate_text_id_lines(lines: DataFrame) -> DataFrame:
    """Add ``status``, ``user_text``, ``movie_text`` and ``rating``, taking any text as an id."""
    fields = text.split_on_whitespace(F.col("line"))
    rating = text.cast_field(F.get(fields, 2), text.DECIMAL_PATTERN, "double")
    status = (
        F.when(rating.isNotNull(), ACCEPTED)
        .when(F.size(fields) == 0, BLANK)
        .when(F.size(fields) < _RATING_FIELDS, "short")
        .otherwise("value")
    )
    ids = {"user_text": F.get(fields, 0), "movie_text": F.get(fields, 1)}
    return lines.withColumns({"status": status, **ids, "rating": rating})


def validate_text_id_titles(lines: DataFrame) -> DataFrame:
    """Add ``status``, ``movie_text`` and ``title`` to catalog lines, taking any text as an id."""
    fields = _movie_fields()
    status = (
        F.when(F.size(fields) > 1, ACCEPTED)
        .when(text.is_blank(text.decode_latin1(F.col("line"))), BLANK)
        .otherwise("short")
    )
    named = {"movie_text": F.get(fields, 0), "title": F.get(fields, 1)}
    return lines.withColumns({"status": status, **named})


def titles_by_text_id(judged: DataFrame) -> DataFrame:
    """``(movie_text, title)`` from each id's last line in :func:`judge_text_id_titles`."""
    titles = judged.filter(F.col("status") == ACCEPTED).select(
        "movie_text", "title", "line_id"
    )
    return _last_line_per_key(titles, "movie_text").drop("line_id")


def parse_movies(lines: DataFrame) -> DataFrame:
    """``(movie_id, title, genre_flags, line_id)`` from each movie's last accepted line."""
    fields = _movie_fields()
    movies = lines.filter(movie_line_status() == ACCEPTED).select(
        F.get(fields, 0).try_cast("bigint").alias("movie_id"),
        F.get(fields, 1).alias("title"),
        _flag_fields(fields).try_cast("array<int>").alias("genre_flags"),
        "line_id",
    )
    return _last_line_per_key(movies, "movie_id")


def parse_titles(lines: DataFrame) -> DataFrame:
    """``(movie_id, title, ascii_title)`` from each movie's last line with an id and a title.

    The rest of the line is not checked, so a movie with broken flags still has a name.
    """
    fields = _movie_fields()
    titles = lines.select(
        text.cast_field(F.get(fields, 0), text.ID, "bigint").alias("movie_id"),
        F.get(fields, 1).alias("title"),
        "line_id",
    ).dropna(subset=["movie_id", "title"])
    return _last_line_per_key(titles, "movie_id").select(
        "movie_id", "title", text.strip_non_ascii("title").alias("ascii_title")
    )


def parse_genres(lines: DataFrame) -> DataFrame:
    """``(genre_id, genre)`` from each id's last line of the form ``name|id``."""
    fields = text.split_on_pipes(F.col("line"))
    genres = lines.select(
        text.cast_field(F.get(fields, 1), text.GENRE_ID_PATTERN, "int").alias(
            "genre_id"
        ),
        F.get(fields, 0).alias("genre"),
        "line_id",
    ).dropna(subset=["genre_id"])
    return _last_line_per_key(genres, "genre_id").drop("line_id")


def _movie_fields() -> Column:
    return text.split_on_pipes(text.decode_latin1(F.col("line")))


def _flag_fields(fields: Column) -> Column:
    return F.slice(fields, _FIELDS_BEFORE_FLAGS + 1, F.size(fields))


def _last_line_per_key(rows: DataFrame, key: str) -> DataFrame:
    values = F.struct(*(column for column in rows.columns if column != key))
    return (
        rows.groupBy(key)
        .agg(F.max_by(values, "line_id").alias("last"))
        .select(key, "last.*")
    )
