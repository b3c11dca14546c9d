"""Job reruns reuse earlier results, are idempotent, and resume after an interruption."""

from collections.abc import Iterator
from datetime import timedelta

import pytest

from filmkin.plans import ingest, ingest_sql, similarity
from filmkin.sources.store import Output
from tests import sample
from tests.support import assert_matches_sql, write_rows


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        pytest.param(
            ingest.merge_ratings, "ratings", ingest_sql.MERGE_RATINGS, id="ratings"
        ),
        pytest.param(
            ingest.merge_movies, "movies", ingest_sql.MERGE_MOVIES, id="movies"
        ),
    ],
)
def test_rerun_writes_no_rows(spark, odd_tables, tmp_path, job, table, sql):
    job(spark, odd_tables, str(tmp_path))
    assert_matches_sql(job(spark, odd_tables, str(tmp_path)), odd_tables, sql)
    output_table = Output(spark, str(tmp_path)).table(table)
    assert not output_table.read_part(1).isEmpty()
    assert output_table.read_part(2).isEmpty()


def write_incremental_batches(input_dir) -> Iterator[str]:
    """Write the sample rating log in multi-week batches, yielding the directory after each one.

    The final batch holds the earliest rows to simulate late-arriving data.
    """
    rows = sorted(sample.tables()["ratings"], key=lambda row: row[-1])
    late_rows, rows = rows[:40], rows[40:]
    first_split = len(rows) // 2
    second_split = len(rows) * 3 // 4
    assert rows[-1][-1] - rows[second_split][-1] > timedelta(days=30)
    for n, batch in enumerate(
        [
            rows[:first_split],
            rows[first_split:second_split],
            rows[second_split:],
            late_rows,
        ]
    ):
        write_rows(input_dir / "ratings.parquet" / f"{n}.parquet", "ratings", batch)
        yield str(input_dir)
