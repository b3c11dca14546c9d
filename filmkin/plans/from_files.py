"""Collaborative filtering jobs that read delivered rating and catalog files.

The ``run_*`` jobs read a directory of text files. The other jobs run them on a delivery archived
as raw line tables, for the users in the request table. Duplicate ratings for a user and movie are
resolved by keeping the highest. A call with no users is rejected before anything is written.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from filmkin.operators import reports
from filmkin.operators.catalog import with_titles
from filmkin.operators.collaborative import (
    COSINE_FILTERING,
    NEAREST_NEIGHBORS,
    PEARSON_FILTERING,
    RecommenderConfig,
    nearest_movies,
    recommend,
    recommend_for_configs,
    recommend_from_similar_movies,
)
from filmkin.operators.evaluation import compute_list_overlap
from filmkin.operators.matrix import RatingMatrix
from filmkin.operators.ranking import sorted_ranked_lists
from filmkin.operators.ratings import (
    as_ratings,
    highest_ratings,
    usable,
    prune_to_neighborhoods,
)
from filmkin.sources.delivery import Delivery, Intake, unpack
from filmkin.sources.lines import parse_ratings
from filmkin.sources.store import Output
from filmkin.sources.tables import (
    NoUsersError,
    user_ids_to_df,
    empty_df,
    read_table,
    requested_users,
)
from filmkin.workspace import materialize, materialize_counted, run_concurrently

__all__ = [
    "run_cosine_job",
    "run_pearson_job",
    "run_knn_job",
    "run_title_lists_job",
    "recommend_cosine",
    "recommend_pearson",
    "recommend_knn",
    "recommend_title_lists",
    "compare_recommenders",
    "recommend_for_visitors",
]

Users = DataFrame | Iterable[int]

_RANKED_SCHEMA = "user_id bigint, rank int, movie_id bigint, score double, title string"
_RANKED_WITH_SUPPORT_SCHEMA = _RANKED_SCHEMA.replace("title", "support bigint, title")


def run_cosine_job(
    spark: SparkSession,
    delivery: Delivery | str,
    users: Users,
    output_dir: str | None,
    strict: bool = False,
) -> DataFrame:
    """Publish each given user's top 20 movies, using 100 neighbors by cosine similarity."""
    intake = Intake(delivery, Output(spark, output_dir), strict)
    return _publish_lists(
        intake, users, COSINE_FILTERING, "ascii_title", with_support=False
    )


def run_pearson_job(
    spark: SparkSession,
    delivery: Delivery | str,
    users: Users,
    output_dir: str | None,
    strict: bool = False,
) -> DataFrame:
    """Publish each given user's top 20 movies from 100 Pearson neighbors' mean-centered ratings."""
    intake = Intake(delivery, Output(spark, output_dir), strict)
    return _publish_lists(
        intake, users, PEARSON_FILTERING, "ascii_title", with_support=False
    )


def run_knn_job(
    spark: SparkSession,
    delivery: Delivery | str,
    users: Users,
    output_dir: str | None,
    strict: bool = False,
) -> DataFrame:
    """Publish each given user's top 30 movies, using 200 neighbors with 10+ co-rated movies."""
    intake = Intake(delivery, Output(spark, output_dir), strict)
    return _publish_lists(intake, users, NEAREST_NEIGHBORS, "title", with_support=True)


def _load(
    intake: Intake, users: DataFrame | None = None
) -> tuple[RatingMatrix, DataFrame]:
    """Load the rating matrix, pruned to the neighborhoods of ``users`` if given, and the titles."""

    def load_matrix() -> RatingMatrix:
        ratings = intake.ratings()
        pruned = ratings if users is None else prune_to_neighborhoods(ratings, users)
        return RatingMatrix.of(highest_ratings(pruned))

    return run_concurrently(
        intake.output.spark, load_matrix, lambda: materialize(intake.titles())
    )


def _publish_lists(
    intake: Intake,
    users: Users,
    config: RecommenderConfig,
    title_col: str,
    with_support: bool,
) -> DataFrame:
    """Compute and publish the ``recommendations`` table and the ``titles`` text output."""
    output = intake.output
    if not isinstance(users, DataFrame):
        users = user_ids_to_df(output.spark, users)
    elif users.select("user_id").dropna().isEmpty():
        raise NoUsersError
    matrix, titles = _load(intake, users)
    ranked = with_titles(recommend(matrix, config, users), titles, title_col)
    stored = output.publish(
        "recommendations", ranked if with_support else ranked.drop("support")
    )
    lines = reports.title_lines(stored)
    text = reports.format_with_headings(
        lines, "user_id", "Recommended movies for user %d"
    )
    output.publish("titles", text, "text")
    return stored


def run_title_lists_job(
    spark: SparkSession,
    delivery: Delivery | str,
    output_dir: str | None,
    strict: bool = False,
) -> DataFrame:
    """Publish one row per user with their recommended ``movie_ids`` and ``titles``.

    The ``title_lists`` table is sorted by user, so a lookup reads a single row group. The
    ``lines_read`` table records the input line counts.
    """
    output = Output(spark, output_dir)
    intake = Intake(delivery, output, strict)
    matrix, titles = _load(intake)
    count_exprs = (
        f"{count}L AS {name}" for name, count in sorted(intake.lines_read.items())
    )
    output.publish(
        "lines_read", spark.range(1, numPartitions=1).selectExpr(*count_exprs)
    )
    ranked = materialize(
        with_titles(recommend(matrix).drop("score", "support"), titles)
    )
    users = matrix.users().select("user_id")
    lists = sorted_ranked_lists(
        ranked, users, "user_id", movie_ids="movie_id", titles="title"
    )
    return output.publish("title_lists", lists)


def recommend_cosine(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Recommend movies, with titles, to each requested user by user-user cosine similarity."""
    return _run_for_requested_users(
        run_cosine_job, _RANKED_SCHEMA, spark, tables_dir, output_dir, strict
    )


def recommend_pearson(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Recommend movies, with titles, to each requested user by user-user Pearson correlation."""
    return _run_for_requested_users(
        run_pearson_job, _RANKED_SCHEMA, spark, tables_dir, output_dir, strict
    )


def recommend_knn(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Recommend movies, with titles, to each requested user by k-NN with a minimum overlap."""
    return _run_for_requested_users(
        run_knn_job, _RANKED_WITH_SUPPORT_SCHEMA, spark, tables_dir, output_dir, strict
    )


def _run_for_requested_users(
    job: Callable[..., DataFrame],
    schema: str,
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None,
    strict: bool,
) -> DataFrame:
    """Run a job for the requested users. If there are none, leave existing output unchanged."""
    users, user_count = materialize_counted(requested_users(spark, tables_dir))
    if not user_count:
        return empty_df(spark, schema)
    delivery = unpack(spark, tables_dir, "rating_lines", "movie_lines")
    return job(spark, delivery, users, output_dir, strict)


def recommend_title_lists(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Build a serving table with a ranked list of titles for every user in the delivery."""
    delivery = unpack(spark, tables_dir, "rating_lines", "movie_lines")
    return run_title_lists_job(spark, delivery, output_dir, strict)


def compare_recommenders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the overlap of cosine, Pearson and k-NN recommendations for each requested user."""
    ratings = parse_ratings(read_table(spark, tables_dir, "rating_lines"))
    matrix = RatingMatrix.of(highest_ratings(ratings))
    users = requested_users(spark, tables_dir)
    configs = {
        "cosine": COSINE_FILTERING,
        "pearson": PEARSON_FILTERING,
        "knn": NEAREST_NEIGHBORS,
    }
    return compute_list_overlap(users, **recommend_for_configs(matrix, configs, users))


def recommend_for_visitors(
    spark: SparkSession,
    tables_dir: str,
    *,
    neighbors: int = 20,
    min_overlap: int = 10,
    length: int = 20,
) -> DataFrame:
    """Recommend movies to anonymous visitors using item-based collaborative filtering.

    Visitors provide too few ratings to find similar users, but enough to use item-item
    similarity, which can also distinguish between movies with identical genres.
    """
    ratings = parse_ratings(read_table(spark, tables_dir, "rating_lines"))
    similar = nearest_movies(
        RatingMatrix.of(highest_ratings(ratings)), neighbors, min_overlap
    )
    visitor_df = read_table(spark, tables_dir, "visitor_ratings")
    deduped_df = highest_ratings(
        usable(as_ratings(visitor_df, "visitor_id", "movie_id", "rating"))
    )
    ranked = recommend_from_similar_movies(RatingMatrix.of(deduped_df), similar, length)
    return ranked.withColumnRenamed("user_id", "visitor_id")
