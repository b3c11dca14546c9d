"""Input table schemas and the readers that enforce them."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Required columns for each table. Additional columns are allowed.
SCHEMAS = {
    "ratings": {
        "user_id": "bigint",
        "movie_id": "bigint",
        "rating": "double",
        "rated_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
    },
    "movies": {"movie_id": "bigint", "title": "string", "genre_flags": "array<int>"},
    "rating_lines": {"line_id": "bigint", "file_name": "string", "line": "string"},
    "movie_lines": {"line_id": "bigint", "line": "binary"},
    "genre_lines": {"line_id": "bigint", "line": "string"},
    "visitor_ratings": {
        "visitor_id": "bigint",
        "movie_id": "bigint",
        "rating": "double",
    },
    "rec_requests": {"request_id": "bigint", "user_id": "bigint"},
}

# Extra ``rec_requests`` column for jobs that need the request timestamp.
REQUEST_TIME = {"requested_at": "timestamp_ntz"}

# Source types that can be upcast to each declared type without loss.
_UPCASTABLE_TYPES = {
    "bigint": {"int", "smallint", "tinyint"},
    "double": {"float", "int", "smallint", "tinyint"},
}


class SchemaError(ValueError):
    """Raised when a required input column is missing or has an incompatible type."""


class NoUsersError(ValueError):
    """Raised when a job that requires user ids receives none."""

    def __init__(self) -> None:
        super().__init__("at least one user id is needed")


def schema_of(table_name: str, **extra_columns: str) -> str:
    """Return a table's declared schema, plus any ``extra_columns``, as a DDL string."""
    return ", ".join(
        f"{column} {dtype}"
        for column, dtype in (SCHEMAS[table_name] | extra_columns).items()
    )


def conform_to_schema(
    rows: DataFrame, table_name: str, **extra_columns: str
) -> DataFrame:
    """Select and cast the declared columns, or raise :class:`SchemaError` with all mismatches."""
    actual_types = dict(rows.dtypes)
    expected_types = SCHEMAS[table_name] | extra_columns
    errors = [
        f"{column} should be {dtype} but is {actual_types.get(column, 'missing')}"
        for column, dtype in expected_types.items()
        if actual_types.get(column) not in {dtype, *_UPCASTABLE_TYPES.get(dtype, ())}
    ]
    if errors:
        raise SchemaError(f"table {table_name}: {'; '.join(errors)}")
    return rows.selectExpr(
        *(
            f"CAST({column} AS {dtype}) AS {column}"
            for column, dtype in expected_types.items()
        )
    )


def read_table(
    spark: SparkSession, tables_dir: str, table_name: str, **extra_columns: str
) -> DataFrame:
    """Read ``<tables_dir>/<table_name>.parquet`` (a file or folder) and enforce its schema."""
    return conform_to_schema(
        spark.read.parquet(f"{tables_dir}/{table_name}.parquet"),
        table_name,
        **extra_columns,
    )


def empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def requested_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the distinct users with a recommendation request."""
    return (
        read_table(spark, tables_dir, "rec_requests")
        .select("user_id")
        .dropna()
        .distinct()
    )


def user_ids_to_df(spark: SparkSession, user_ids: Iterable[int]) -> DataFrame:
    """Convert user ids, such as command-line arguments, to a deduplicated DataFrame."""
    unique_ids = sorted({int(user_id) for user_id in user_ids or ()})
    if not unique_ids:
        raise NoUsersError
    return spark.createDataFrame(
        pa.table({"user_id": pa.array(unique_ids, pa.int64())})
    )


def visitor_ratings_to_df(
    spark: SparkSession, ratings: Iterable[tuple[int, float]], visitor_id: int = 0
) -> DataFrame:
    """Convert one visitor's ``(movie_id, rating)`` pairs to a ``visitor_ratings`` DataFrame."""
    rows = [(visitor_id, int(movie_id), float(rating)) for movie_id, rating in ratings]
    return spark.createDataFrame(rows, schema_of("visitor_ratings"))
