"""Every job with a reference SQL query returns exactly the same rows as that query."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from filmkin.cli import get_table_jobs
from filmkin.operators.skew import HOT_KEY_SETTING
from tests import sample
from tests.support import assert_matches_sql, query, write_tables

JOBS = get_table_jobs()


def _get_reference_sql(job_name: str) -> str | None:
    module_name = f"{JOBS[job_name].__module__}_sql"
    if importlib.util.find_spec(module_name):
        return getattr(importlib.import_module(module_name), job_name.upper(), None)
    return None


REFERENCE_SQL = {name: sql for name in JOBS if (sql := _get_reference_sql(name))}


@pytest.fixture(scope="module")
def crowded_tables(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("crowded"), ratings=sample.make_dense_rating_log()
    )


@pytest.fixture(scope="module")
def comparisons(request, spark, odd_tables, crowded_tables, data_dir, tmp_path_factory):
    """Run the selected comparisons in a thread pool, since a small job only uses one core."""
    input_dirs = {
        "odd rows": odd_tables,
        "hot keys": odd_tables,
        "crowded": crowded_tables,
        "supplied": str(data_dir / "sf0.01"),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }

    def run_comparison(inputs: str, name: str) -> int:
        session = spark.newSession()
        if inputs == "hot keys":
            session.conf.set(HOT_KEY_SETTING, sample.ORDINARY_ROWS)
        actual_df = JOBS[name](session, input_dirs[inputs])
        return assert_matches_sql(actual_df, input_dirs[inputs], REFERENCE_SQL[name])

    selected_tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        item.name: pool.submit(run_comparison, **item.callspec.params)
        for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


def test_dense_tables_exercise_every_neighbor_limit(crowded_tables):
    _, edges = query(crowded_tables, REFERENCE_SQL["cosine_similarity"])
    first_user_edges = sorted(
        (edge[3], edge[2]) for edge in edges if edge[0] == 3 or edge[1] == 3
    )[::-1]
    assert (
        len(first_user_edges) > 200 and first_user_edges[199] == first_user_edges[200]
    )
    _, grid = query(crowded_tables, REFERENCE_SQL["tune_neighborhood"])
    assert (
        len({round(rmse, 6) for _, min_overlap, *_, rmse in grid if min_overlap == 10})
        == 3
    )


def test_jobs_without_reference_sql_have_dedicated_tests():
    test_sources = "".join(
        path.read_text() for path in Path(__file__).parent.glob("test_*.py")
    )
    assert [
        name
        for name in JOBS.keys() - REFERENCE_SQL.keys()
        if f".{name}" not in test_sources
    ] == []
