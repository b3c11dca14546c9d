"""Streaming jobs match batch results across micro-batches, out-of-order input and restarts."""

import os
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from filmkin.models.factors import FactorModel, Training
from filmkin.sources.store import KeyedTable, Output
from filmkin.streaming import (
    activity,
    activity_sql,
    ratings,
    ratings_sql,
    recommend,
    recommend_sql,
)
from filmkin.streaming.runner import Pace
from tests import sample
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    current_ratings,
    create_rating_matrix,
    fail_before_write,
    write_rows,
    write_tables,
)

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)
INVALID_RATING_PREDICATE = (
    "user_id IS NULL OR movie_id IS NULL OR rating IS NULL OR NOT isfinite(rating)"
)


def write_split_sample_tables(folder, table: str, order=None) -> str:
    """Write the sample tables, splitting ``table`` across two files."""
    tables = sample.tables()
    rows = sorted(tables[table], key=order) if order else tables[table]
    split_index = len(rows) // 2 + 1
    write_tables(folder, **{**tables, table: rows[:split_index]})
    write_rows(folder / f"{table}.parquet" / "1.parquet", table, rows[split_index:])
    return str(folder)


def kill_and_resume(
    spark, job, input_dir: str, output: Output, table: str, write_number: int = 1
):
    with fail_before_write(table, write_number), pytest.raises(
        StreamingQueryException, match="killed"
    ):
        job(spark, input_dir, output.path, ONE_FILE_PER_BATCH)
    assert not spark.streams.active
    return job(spark, input_dir, output.path, ONE_FILE_PER_BATCH)


@pytest.fixture(scope="module")
def spark(spark):
    """Return a session with two partitions, as each restart reopens a state store per partition."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 2)
    return session


@pytest.fixture
def output(spark, tmp_path) -> Output:
    return Output(spark, str(tmp_path / "output"))


def test_ingest_matches_sql_after_restart(spark, tmp_path, output):
    input_dir = write_split_sample_tables(tmp_path, "rating_lines")
    counts_df = kill_and_resume(
        spark, ratings.stream_ingest_ratings, input_dir, output, "line_counts"
    )
    assert_matches_sql(counts_df, input_dir, ratings_sql.STREAM_INGEST_RATINGS)
    stored = [
        output.table(name).read().count()
        for name in ("ratings", "quarantine/rating_lines")
    ]
    assert stored == list(counts_df.groupBy().sum("accepted", "rejected").first())


def test_ingests_new_text_files_incrementally(spark, tmp_path, output):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "a.txt").write_text("1 2 3\n\n1 2\n")
    ratings.ingest_rating_files(spark, str(landing_dir), output.path)
    (landing_dir / "b c.txt").write_text("1 2 3\n")
    counts_df = ratings.ingest_rating_files(spark, str(landing_dir), output.path)
    assert sorted(map(tuple, counts_df.collect())) == [
        ("a.txt", 1, 1, 1),
        ("b c.txt", 1, 0, 0),
    ]


def test_processing_time_trigger_runs_until_stopped(spark, tmp_path, output):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "a.txt").write_text("1 2 3\n")
    args = (spark, str(landing_dir), output.path, Pace(every="1 second"))
    with ThreadPoolExecutor() as pool:
        future = pool.submit(ratings.ingest_rating_files, *args)
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        query.processAllAvailable()
        still_running = not future.done()
        query.stop()
    assert still_running
    assert [tuple(row) for row in future.result().collect()] == [("a.txt", 1, 0, 0)]


def test_current_ratings_match_sql_after_restart(spark, tmp_path, output):
    input_dir = write_split_sample_tables(tmp_path, "ratings")
    job = ratings.stream_current_ratings
    current_df = kill_and_resume(spark, job, input_dir, output, "current_ratings")
    assert_matches_sql(current_df, input_dir, ratings_sql.STREAM_CURRENT_RATINGS)
    rejected_df = (
        output.table("quarantine/ratings").read().select("user_id", "movie_id")
    )
    assert_matches_sql(
        rejected_df,
        input_dir,
        f"SELECT user_id, movie_id FROM ratings WHERE {INVALID_RATING_PREDICATE}",
    )


@pytest.mark.parametrize(
    ("job", "source", "last_table", "statements"),
    [
        (ratings.stream_user_means, "ratings", "user_means", ratings_sql),
        (ratings.stream_user_similarity, "ratings", "similarities", ratings_sql),
        (activity.stream_rating_sessions, "ratings", "sessions", activity_sql),
        (activity.stream_trending_movies, "ratings", "charts", activity_sql),
        (activity.stream_attribute_ratings, "ratings", "follow_ups", activity_sql),
        (
            recommend.stream_recommend_content,
            "visitor_ratings",
            "recommendations",
            recommend_sql,
        ),
        (recommend.stream_serve_requests, "rec_requests", "answers", recommend_sql),
    ],
)
def test_derived_tables_match_sql(
    spark, tmp_path, output, job, source, last_table, statements
):
    input_dir = write_split_sample_tables(tmp_path, source)
    result_df = kill_and_resume(spark, job, input_dir, output, last_table)
    assert (
        assert_matches_sql(
            result_df, input_dir, getattr(statements, job.__name__.upper())
        )
        > 0
    )


def test_uses_rocksdb_state_store_and_preserves_session_config(
    spark, odd_tables, output
):
    original_conf = spark.conf.getAll
    ratings.stream_user_means(spark, odd_tables, output.path)
    assert "RocksDB" in Path(output.path, "checkpoints/means/offsets/0").read_text()
    assert spark.conf.getAll == original_conf


def test_late_event_merges_two_sessions(spark, tmp_path, output):
    noon = datetime(2023, 5, 1, 12)

    def sessionize_batch(file_name: str, *offset_seconds: int):
        rows = [(1, n, 3.0, noon + timedelta(seconds=n), noon) for n in offset_seconds]
        write_rows(tmp_path / "ratings.parquet" / file_name, "ratings", rows)
        sessions_df = activity.stream_rating_sessions(spark, str(tmp_path), output.path)
        return [row.n_ratings for row in sorted(sessions_df.collect())]

    assert sessionize_batch("early.parquet", 0, 3600, 5401) == [1, 1, 1]
    assert sessionize_batch("late.parquet", 1800, 0) == [3, 1]


def test_reattributes_ratings_to_late_request(spark, tmp_path, output):
    def at_day(days: float) -> datetime:
        return datetime(2023, 5, 1) + timedelta(days=days)

    rows = [
        (1, n, float(n), at_day(day), at_day(9))
        for n, day in enumerate([-0.1, 0, 2, 7, 7.1])
    ]
    input_dir = write_tables(
        tmp_path, ratings=rows * 2, rec_requests=[(5, 1, at_day(0))]
    )

    def run_attribution():
        result_df = activity.stream_attribute_ratings(spark, input_dir, output.path)
        return {
            row.request_id: (row.n_ratings, row.mean_rating)
            for row in result_df.collect()
        }

    assert run_attribution() == {5: (3, 2.0)}
    late_requests = [(3, 1, at_day(2)), (4, 1, at_day(2)), (6, None, at_day(2))]
    write_rows(
        tmp_path / "rec_requests.parquet" / "late.parquet",
        "rec_requests",
        late_requests,
    )
    assert run_attribution() == {5: (1, 1.0), 4: (3, 3.0), 3: (0, None), 6: (0, None)}


@pytest.fixture
def buckets_read(monkeypatch) -> list[tuple[str, set[str]]]:
    """Record the table name and the buckets read for each keyed table lookup."""
    reads, original_look_up = [], KeyedTable._look_up

    def spy_look_up(table, *args):
        df = original_look_up(table, *args)
        reads.append(
            (Path(table.path).name, {Path(f).parent.name for f in df.inputFiles()})
        )
        return df

    monkeypatch.setattr(KeyedTable, "_look_up", spy_look_up)
    return reads


def test_means_retract_superseded_ratings_without_lookups(
    spark, tmp_path, output, buckets_read
):
    batches = [
        [
            (1, 1, 3.7, 1),
            (1, 2, 1e300, 1),
            (1, 3, 1e20, 1),
            (2, 1, 4, None),
            (3, 1, 2, 5),
        ],
        [(1, 2, 1, 2), (1, 2, 0.1, 3), (2, 1, 5, None), (3, 1, 5, 4), (3, 1, 2, 5)],
        [(1, 3, -1.7e308, 2), (3, 1, 2, 7), (2, 2, 1, 1), (2, 2, 1, 1)],
        [(1, 3, 0.7, 3), (1, 2, 1e300, 1), (3, 1, 5, 6), (2, 1, 2, 1)],
    ]
    for n, batch in enumerate(batches):
        rows = [
            (*row, day and datetime(2023, 1, day), datetime(2024, 1, 1))
            for *row, day in batch
        ]
        write_rows(
            path := tmp_path / "ratings.parquet" / f"{n}.parquet", "ratings", rows
        )
        os.utime(path, (n, n))
    ratings.stream_user_means(spark, str(tmp_path), output.path, ONE_FILE_PER_BATCH)

    expected_by_batch = [
        [(1, 3, 1e300 / 3), (2, 1, 4.0), (3, 1, 2.0)],
        [(1, 3, 1e20 / 3), (2, 1, 5.0)],
        [(1, 3, -1.7e308 / 3), (2, 2, 3.0)],
        [(1, 3, 1.5), (2, 2, 1.5)],
    ]
    means_table = output.keyed_table("user_means", "user_id")
    for n, expected in enumerate(expected_by_batch):
        assert_same_rows(
            [row[:3] for row in means_table.read_part(n).collect()], expected
        )
    assert buckets_read == []
    assert {path.name for path in Path(output.path).iterdir()} == {
        "checkpoints",
        "user_means",
    }


def test_incremental_similarity_matches_sql_with_hot_user(
    spark, tmp_path, output, hot_above
):
    hot_above(sample.ORDINARY_ROWS)
    input_dir = write_split_sample_tables(tmp_path, "ratings")
    edges_df = ratings.stream_user_similarity(
        spark, input_dir, output.path, ONE_FILE_PER_BATCH
    )
    assert (
        assert_matches_sql(edges_df, input_dir, ratings_sql.STREAM_USER_SIMILARITY) > 0
    )


def test_trending_uses_no_state_store_and_skips_closed_weeks(
    spark, tmp_path, output, buckets_read
):
    input_dir = write_split_sample_tables(
        tmp_path, "ratings", order=lambda row: row[-1]
    )
    charts_df = activity.stream_trending_movies(
        spark, input_dir, output.path, ONE_FILE_PER_BATCH
    )
    assert not list(Path(output.path, "checkpoints").glob("*/state"))
    (scanned_buckets,) = (
        buckets for table, buckets in buckets_read if table == "raters"
    )
    initial_buckets = {
        path.name for path in Path(output.path).glob("raters/0000000000-*/bucket*")
    }
    assert scanned_buckets < initial_buckets
    assert_matches_sql(charts_df, input_dir, activity_sql.STREAM_TRENDING_MOVIES)
    late_sql = f"FROM ratings WHERE NOT ({INVALID_RATING_PREDICATE}) AND received_at > rated_at + INTERVAL 7 DAY"
    assert assert_matches_sql(output.table("too_late").read(), input_dir, late_sql) > 0


def test_adds_new_users_and_movies_to_factor_model(spark, tmp_path, output):
    input_dir = write_split_sample_tables(tmp_path, "ratings")
    model_df = kill_and_resume(
        spark, recommend.stream_refresh_factors, input_dir, output, "model", 2
    )
    current = current_ratings(input_dir)
    for kind, key_index in (("user", 0), ("movie", 1)):
        counts = (
            model_df.filter(model_df.kind == kind)
            .select("entity_id", "n_ratings")
            .collect()
        )
        assert sorted(map(tuple, counts)) == sorted(
            Counter(p[key_index] for p in current).items()
        )

    user_ratings = {
        pair: rating for pair, rating in current.items() if pair[0] == sample.NEWCOMER
    }
    model = FactorModel.from_rows(model_df)
    predictions = model.predict(create_rating_matrix(spark, user_ratings)).collect()
    squared_error = sum((row.predicted - row.rating) ** 2 for row in predictions)
    assert squared_error < 0.7 * sum(
        (model.mean - rating) ** 2 for rating in user_ratings.values()
    )


def test_warm_start_updates_only_entities_with_changed_ratings(spark, tmp_path, output):
    early = datetime(2023, 1, 1)
    late = datetime(2023, 3, 1)
    training = {
        (user, movie): 1 + user * movie % 5 for user in range(6) for movie in range(5)
    }
    model = FactorModel.train(
        create_rating_matrix(spark, training), Training(rank=2, iterations=1)
    )
    before = {
        row[:2]: row for row in output.publish("trained", model.to_rows()).collect()
    }
    log = [
        *((*pair, rating, early, early) for pair, rating in training.items()),
        (9, 3, 5, late, late),
    ]

    input_dir = write_tables(tmp_path, ratings=log)
    model_path = f"{output.path}/trained"
    model_df = recommend.stream_refresh_factors(
        spark, input_dir, output.path, start_from=model_path
    )
    after = {row[:2]: row for row in model_df.collect()}
    assert {key for key in after if after[key] != before.get(key)} == {
        ("user", 9),
        ("movie", 3),
    }

    movie = before["movie", 3]
    new_user = after["user", 9]
    features = np.array([1, *movie.factors])
    normal_matrix = np.outer(features, features) + np.diag([5, 0.15, 0.15])
    solution = np.linalg.solve(normal_matrix, features * (5 - model.mean - movie.bias))
    assert [new_user.bias, *new_user.factors] == pytest.approx(solution)
