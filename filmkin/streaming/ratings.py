"""Streams that ingest ratings and incrementally maintain the tables derived from them."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmkin.operators.ratings import RATING_KEY, latest_ratings, invalid_ratings
from filmkin.sources import lines as parsers
from filmkin.sources.delivery import file_name
from filmkin.sources.store import KeyedTable, Output
from filmkin.streaming.runner import (
    StreamSpec,
    Pace,
    read_or_empty,
    record,
    run,
    stream_table,
)
from filmkin.streaming.similarity import CosineGraph
from filmkin.streaming.state import (
    STATEFUL_CHAINING_SETTINGS,
    rating_changes,
    running_means,
)
from filmkin.workspace import materialize, run_concurrently

__all__ = [
    "ingest_rating_files",
    "stream_ingest_ratings",
    "stream_current_ratings",
    "stream_user_means",
    "stream_user_similarity",
]


def ingest_rating_files(
    spark: SparkSession, landing_dir: str, output_dir: str | None, pace: Pace = Pace()
) -> DataFrame:
    """Ingest rating text files from a landing directory; see :func:`stream_ingest_ratings`."""
    lines = pace.reader(spark, "line string").text(landing_dir)
    return _ingest(lines.select(file_name(), "line"), output_dir, pace)


def stream_ingest_ratings(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Ingest and validate a stream of rating lines, tracking line counts per file.

    Accepted lines are appended to ``ratings`` and malformed ones to the quarantine table. Returns
    the counts of accepted, rejected and blank lines per file.
    """
    lines = stream_table(spark, tables_dir, "rating_lines", pace)
    return _ingest(lines, output_dir, pace)


def _ingest(lines: DataFrame, output_dir: str | None, pace: Pace) -> DataFrame:
    output = Output(lines.sparkSession, output_dir, exclusive=True)
    ratings_table = output.table("ratings")
    counts_table = output.table("line_counts")
    quarantine_table = output.table("quarantine/rating_lines")

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        validated = materialize(parsers.validate_rating_lines(batch))
        batch_counts = validated.groupBy("file_name", "status").count()
        rejected = parsers.malformed_lines(validated, F.col("status")).select(
            *batch.columns, "reason"
        )
        run_concurrently(
            output.spark,
            lambda: ratings_table.append(parsers.accepted_ratings(validated), batch_id),
            lambda: quarantine_table.append(rejected, batch_id),
            lambda: counts_table.append(batch_counts, batch_id),
        )

    run(output, pace, ingest=StreamSpec(lines, ingest_batch))
    conditions = {
        "accepted": F.col("status") == parsers.ACCEPTED,
        "rejected": ~F.col("status").isin(parsers.ACCEPTED, parsers.BLANK),
        "blank": F.col("status") == parsers.BLANK,
    }
    totals = (
        F.sum(F.col("count") * cond.cast("int")).alias(name)
        for name, cond in conditions.items()
    )
    line_counts = read_or_empty(
        counts_table, "file_name string, status string, count bigint"
    )
    return line_counts.groupBy("file_name").agg(*totals)


def stream_current_ratings(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain the current ratings table, handling late and duplicate rows."""
    output = Output(spark, output_dir, exclusive=True)
    rating_log = stream_table(spark, tables_dir, "ratings", pace)
    current_table = output.keyed_table("current_ratings", *RATING_KEY)
    quarantine_spec = StreamSpec(
        invalid_ratings(rating_log), output.table("quarantine/ratings").append
    )
    run(
        output,
        pace,
        current=_upsert_current_ratings(rating_log, current_table),
        quarantine=quarantine_spec,
    )
    schema = "user_id bigint, movie_id bigint, rating double, rated_at timestamp_ntz"
    return read_or_empty(current_table, schema)


def stream_user_means(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Keep each user's mean rating up to date as ratings arrive and are revised.

    Ratings and sums are kept in the state store, so a batch needs no table lookups. Each batch
    retracts superseded ratings exactly and upserts only the users whose ratings changed.
    """
    output = Output(spark, output_dir, exclusive=True)
    means_table = output.keyed_table("user_means", "user_id")
    changes = rating_changes(stream_table(spark, tables_dir, "ratings", pace))
    run(
        output,
        pace,
        means=StreamSpec(
            running_means(changes),
            partial(record, means_table),
            STATEFUL_CHAINING_SETTINGS,
        ),
    )
    return read_or_empty(
        means_table, "user_id bigint, n_movies bigint, mean_rating double"
    )


def stream_user_similarity(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
    *,
    min_overlap: int = 10,
) -> DataFrame:
    """Keep the cosine similarity graph up to date as ratings arrive and are revised.

    Each batch recomputes only the pairs involving its users and upserts those that changed. It
    reads only the pages of stored ratings needed to compare those users with their co-raters.
    """
    output = Output(spark, output_dir, exclusive=True)
    graph = CosineGraph(output, min_overlap)
    rating_log = stream_table(spark, tables_dir, "ratings", pace)
    run(
        output,
        pace,
        similarity=_upsert_current_ratings(rating_log, graph.by_user, graph.update),
    )
    schema = "user_id bigint, neighbor_id bigint, overlap bigint, similarity double"
    return read_or_empty(graph.edges, schema)


def _upsert_current_ratings(
    rating_log: DataFrame,
    current_table: KeyedTable,
    on_upsert: Callable[[DataFrame, int], None] | None = None,
) -> StreamSpec:
    """Build a stream that upserts the latest rating per key and passes those rows to ``on_upsert``.

    The latest ratings are kept in the state store, one small row per user and movie. There is no
    watermark, because a rating can be revised at any time.
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        changed_ratings = record(current_table, batch, batch_id)
        if on_upsert:
            on_upsert(changed_ratings, batch_id)

    return StreamSpec(latest_ratings(rating_log).drop("versions"), on_batch)
