"""The rating timeline matches a replay of the log regardless of batching or ingestion order."""

import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from filmkin.plans import timeline
from filmkin.plans.timeline_sql import RATING_TIMELINE
from filmkin.sources.store import Output
from filmkin.sources.tables import read_table
from tests.support import (
    SimulatedJobFailure,
    assert_matches_sql,
    assert_same_rows,
    current_ratings,
    run_command,
    fail_before_write,
    write_rows,
    write_tables,
)


def at(hours: int | None) -> datetime | None:
    """Return a timestamp ``hours`` after midnight on a DST transition day in the test time zone."""
    return None if hours is None else datetime(2023, 3, 12) + timedelta(hours=hours)


def make_skewed_rating_log() -> list[tuple]:
    """Build a log with a third of its rows on one key and many late, duplicate or tied arrivals."""
    rng, rows = random.Random(6), []
    for _ in range(900):
        pair = (1, 1) if rng.random() < 1 / 3 else (rng.randrange(8), rng.randrange(8))
        received_hour = rng.randrange(120)
        rated_hour = rng.choice(
            [received_hour, received_hour, received_hour - rng.randrange(20), None]
        )
        rows.append(
            (*pair, float(rng.randint(1, 3)), at(rated_hour), at(received_hour))
        )
    return rows + rows[:50]


def replay_log(log: list[tuple]) -> list[tuple]:
    events_by_pair, periods = defaultdict(list), []
    for user, movie, rating, rated_at, received_at in log:
        events_by_pair[user, movie].append(
            (received_at, (rated_at or datetime.min, rating))
        )
    for pair, events in events_by_pair.items():
        starts = []
        for as_of in sorted({received_at for received_at, _ in events}):
            _, rating = max(
                version for received_at, version in events if received_at <= as_of
            )
            if not starts or starts[-1][0] != rating:
                starts.append((rating, as_of))
        ends = [valid_from for _, valid_from in starts[1:]] + [None]
        periods += [(*pair, n + 1, *start, ends[n]) for n, start in enumerate(starts)]
    return periods


@pytest.fixture
def output(spark, tmp_path) -> Output:
    return Output(spark, str(tmp_path / "output"))


def test_timeline_and_as_of_queries_match_known_values(spark, tmp_path, output):
    rows = [
        (3, None, 0),
        (2, 1, 1),
        (4, 1, 1),
        (5, 0, 2),
        (4, 3, 3),
        (1, 2, 4),
        (3, 5, 5),
    ]
    rows += [(3, 5, 6)] * 2
    input_dir = write_tables(
        tmp_path, ratings=[(1, 9, r, at(rated), at(n)) for r, rated, n in rows]
    )
    assert sorted(
        map(tuple, timeline.rating_timeline(spark, input_dir, output.path).collect())
    ) == [
        (1, 9, 1, 3.0, at(0), at(1)),
        (1, 9, 2, 4.0, at(1), at(5)),
        (1, 9, 3, 3.0, at(5), None),
    ]
    tz_aware = at(6).replace(tzinfo=timezone(timedelta(hours=2)))
    for as_of, expected in (
        (at(-1), []),
        (at(1), [4]),
        (tz_aware, [4]),
        ("2023-03-12 05:00", [3]),
    ):
        actual = timeline.ratings_as_of(spark, output.path, as_of).collect()
        assert [row.rating for row in actual] == expected


@pytest.mark.parametrize("hot_rows", [5_000, 15])
def test_periods_match_replay_with_and_without_hot_key_split(
    spark, tmp_path, hot_above, hot_rows
):
    hot_above(hot_rows)
    timeline_df = timeline.rating_timeline(
        spark, write_tables(tmp_path, ratings=make_skewed_rating_log())
    )
    assert_same_rows(timeline_df.collect(), replay_log(make_skewed_rating_log()))


def test_incremental_update_recovers_from_failed_write(spark, tmp_path, output):
    log = sorted(make_skewed_rating_log(), key=lambda row: row[-1])
    split_index = next(n for n in range(600, 900) if log[n][-1] == log[n - 3][-1])
    input_dir = write_tables(tmp_path, ratings=log[:split_index])
    timeline.rating_timeline(spark, input_dir, output.path)
    write_rows(tmp_path / "ratings.parquet" / "1.parquet", "ratings", log[split_index:])
    with fail_before_write("periods", 1), pytest.raises(SimulatedJobFailure):
        timeline.rating_timeline(spark, input_dir, output.path)
    periods_table = output.keyed_table("periods", "user_id", "movie_id", "version")
    assert_same_rows(periods_table.read().collect(), replay_log(log[:split_index]))

    for _ in range(2):
        timeline_df = timeline.rating_timeline(spark, input_dir, output.path)
        assert_matches_sql(timeline_df, input_dir, RATING_TIMELINE)
        assert periods_table.last_number() == 1

    snapshot_output = Output(spark, str(tmp_path / "past"))
    run_command(snapshot_output, "ratings-as-of", output.path, "--time", str(at(50)))
    as_of_dir = write_tables(
        tmp_path / "then", ratings=[row for row in log if row[-1] <= at(50)]
    )
    actual = {
        row[:2]: row.rating for row in snapshot_output.table("ratings").read().collect()
    }
    assert actual == current_ratings(as_of_dir)


def test_out_of_order_rows_update_historical_periods(spark, tmp_path, output):
    log = make_skewed_rating_log() + [(1, 1, 2.0, at(500), at(10))]
    for n, rows in enumerate([log[:500], log[400:]]):
        batch_df = read_table(
            spark, write_tables(tmp_path / str(n), ratings=rows), "ratings"
        )
        timeline_df = timeline.extend_timeline(batch_df, output.path)
    assert_same_rows(timeline_df.collect(), replay_log(log))
