"""Test helpers for writing input tables, querying them with DuckDB, and comparing rows."""

import math
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter

from filmkin import cli
from filmkin.operators.matrix import RatingMatrix
from filmkin.plans.inputs_sql import CURRENT, HOLDOUT
from filmkin.sources.store import Output

_ID, _TIME = pa.int64(), pa.timestamp("us")
ARROW_SCHEMAS = {
    "ratings": {
        "user_id": _ID,
        "movie_id": _ID,
        "rating": pa.float64(),
        "rated_at": _TIME,
        "received_at": _TIME,
    },
    "movies": {
        "movie_id": _ID,
        "title": pa.string(),
        "genre_flags": pa.list_(pa.int32()),
    },
    "rating_lines": {"line_id": _ID, "file_name": pa.string(), "line": pa.string()},
    "movie_lines": {"line_id": _ID, "line": pa.binary()},
    "genre_lines": {"line_id": _ID, "line": pa.string()},
    "visitor_ratings": {
        "visitor_id": _ID,
        "movie_id": _ID,
        "rating": pa.float64(),
        "title": pa.string(),
    },
    "rec_requests": {"request_id": _ID, "user_id": _ID, "requested_at": _TIME},
}


def write_rows(path: Path, table: str, rows) -> None:
    schema = pa.schema(ARROW_SCHEMAS[table])
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(tables_dir: Path, **rows) -> str:
    """Write all input tables, empty where no rows are given."""
    for table in ARROW_SCHEMAS:
        write_rows(
            tables_dir / f"{table}.parquet" / "0.parquet", table, rows.get(table, [])
        )
    return str(tables_dir)


def query(tables_dir, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the input tables and return its column names and rows."""
    connection = duckdb.connect()
    for table in ARROW_SCHEMAS:
        path = Path(tables_dir) / f"{table}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
    result = connection.sql(sql)
    return list(result.columns), result.fetchall()


def current_ratings(tables_dir) -> dict[tuple[int, int], float]:
    _, rows = query(
        tables_dir, f"WITH {CURRENT} SELECT user_id, movie_id, rating FROM latest"
    )
    return {(user, movie): rating for user, movie, rating in rows}


def load_train_test_split(tables_dir) -> list[dict[tuple[int, int], float]]:
    splits = (
        query(tables_dir, f"WITH {HOLDOUT} FROM {cte}")[1]
        for cte in ("training", "held_out")
    )
    return [{(user, movie): rating for user, movie, rating in rows} for rows in splits]


def group_movies_by_user(pairs) -> dict[int, set[int]]:
    movies_by_user = {}
    for user, movie in pairs:
        movies_by_user.setdefault(user, set()).add(movie)
    return movies_by_user


def find_connected_components(nodes, edges) -> dict[int, set[int]]:
    component_by_node = {node: {node} for node in nodes}
    for a, b, *_ in edges:
        if b not in component_by_node[a]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def create_df(spark, rows, columns: str):
    """Create a DataFrame without starting a Python worker. `rows` must not be empty."""
    return spark.createDataFrame(
        pa.table(dict(zip(columns.split(), map(list, zip(*rows)))))
    )


def create_rating_matrix(spark, ratings: dict[tuple[int, int], float]) -> RatingMatrix:
    rows = [(user, movie, float(rating)) for (user, movie), rating in ratings.items()]
    return RatingMatrix.of(create_df(spark, rows, "user_id movie_id rating"))


def run_command(output: Output, command: str, input_path, *options: str) -> None:
    argv = [command, "--input", str(input_path), "--output", output.path, *options]
    cli.execute(output.spark, cli.build_parser().parse_args(argv))


def count_scanned_rows(rows) -> int:
    """Count the rows read by file scans before any filter. Requires a non-adaptive plan."""
    execution = rows._jdf.queryExecution()
    execution.toRdd().count()
    leaves = execution.executedPlan().collectLeaves()
    return sum(
        leaves.apply(n).longMetric("numOutputRows").value()
        for n in range(leaves.size())
    )


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


def fail_before_write(table: str, write_number: int):
    """Return a context manager that fails the job just before the given write to `table`."""
    original_save = DataFrameWriter.save

    def save_or_fail(writer, path=None):
        if f"/{table}/{write_number:010d}-" in (path or ""):
            raise SimulatedJobFailure(f"killed before write {write_number} of {table}")
        original_save(writer, path)

    return mock.patch.object(DataFrameWriter, "save", save_or_fail)


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _sort_key(row: tuple):
    non_floats = [cell for cell in row if not isinstance(cell, float)]
    return repr(non_floats), [cell for cell in row if isinstance(cell, float)]


def _is_close(actual, expected) -> bool:
    if isinstance(actual, tuple) and isinstance(expected, tuple):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=2e-9)
    return actual == expected


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order, comparing doubles to about nine decimal places."""
    actual, expected = (
        sorted(map(_normalize_value, rows), key=_sort_key)
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    assert [pair for pair in zip(actual, expected) if not _is_close(*pair)][:3] == []


def assert_matches_sql(result_df, tables_dir, sql: str) -> int:
    """Assert that the DataFrame's columns and rows match the SQL result; return the row count."""
    columns, expected = query(tables_dir, sql)
    assert result_df.columns == columns
    assert_same_rows(result_df.collect(), expected)
    return len(expected)
