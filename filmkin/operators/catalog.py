"""Movie catalog transformations: genre ids, genre names and titles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmkin.functions.arrays import map_literal, genre_ids, collect_sorted_structs
from filmkin.operators.blocks import enrich_lists
from filmkin.operators.ranking import top_n_per_group

# A genre lookup table up to this size is inlined as a map literal; a larger one is joined.
MAX_INLINE_GENRES = 200


def with_genre_ids(movies: DataFrame) -> DataFrame:
    """Replace ``genre_flags`` with ``genre_ids``, the ascending indices of the flags set to 1."""
    return movies.withColumn("genre_ids", genre_ids("genre_flags")).drop("genre_flags")


def explode_genres(movies: DataFrame) -> DataFrame:
    """Explode ``genre_flags`` into one row per movie and ``genre_id``."""
    flags = movies.select("*", F.posexplode("genre_flags").alias("genre_id", "flag"))
    return flags.filter("flag = 1").drop("genre_flags", "flag")


def with_genre_names(movies: DataFrame, genres: DataFrame) -> DataFrame:
    """Add ``genres``, the comma-separated names of ``genre_ids``, skipping ids without a name."""
    genre_rows = genres.select("genre_id", "genre").take(MAX_INLINE_GENRES + 1)
    if len(genre_rows) <= MAX_INLINE_GENRES:
        names_by_id = map_literal(genre_rows, "map<int,string>")
        genre_names = F.transform("genre_ids", lambda genre_id: names_by_id[genre_id])
        return movies.withColumn("genres", F.array_join(genre_names, ","))
    movie_genres = (
        movies.select("movie_id", F.explode("genre_ids").alias("genre_id"))
        .join(genres, "genre_id")
        .groupBy("movie_id")
        .agg(
            F.array_join(
                collect_sorted_structs("genre_id", "genre")["genre"], ","
            ).alias("genres")
        )
    )
    return movies.join(movie_genres, "movie_id", "left").fillna({"genres": ""})


def with_titles(
    rows: DataFrame, movies: DataFrame, title_col: str = "title"
) -> DataFrame:
    """Add each movie's ``title``, or null if the movie is missing from the catalog."""
    titles = movies.select("movie_id", F.col(title_col).alias("title"))
    return enrich_lists(rows, titles, "movie_id").select(*rows.columns, "title")


def best_per_genre(
    movies: DataFrame, stats: DataFrame, min_raters: int, length: int
) -> DataFrame:
    """Return each genre's top-rated movies among those with at least ``min_raters`` raters."""
    candidates = explode_genres(
        movies.join(stats.filter(F.col("raters") >= min_raters), "movie_id")
    )
    order = [F.desc("mean_rating"), F.desc("raters"), "movie_id"]
    ranked = top_n_per_group(candidates, ["genre_id"], order, length)
    return ranked.select(
        "genre_id", "rank", "movie_id", "title", "raters", "mean_rating"
    )
