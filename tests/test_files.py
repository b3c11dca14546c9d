"""Tests for text file ingestion and the CLI commands that read those files.

All input lines, including the malformed ones, are synthetic.
"""

from pathlib import Path

import pytest

from filmkin.cli import build_parser
from filmkin.operators import catalog
from filmkin.operators.ratings import as_ratings
from filmkin.plans.from_files import recommend_cosine, recommend_knn, run_cosine_job
from filmkin.plans.ingest import load_movies, load_ratings, rejected_lines, scan_ratings
from filmkin.sources.lines import parse_titles
from filmkin.sources.store import Output
from filmkin.sources.tables import SchemaError, conform_to_schema
from tests.support import (
    assert_same_rows,
    create_df,
    create_rating_matrix,
    run_command,
    write_tables,
)

RATINGS = (
    "1\t1\t5\t881250949\r\n\t1  2 3\n\n2 1 4\n2 3 4.5\n2 4 2\nuser movie rating\n3 1\n"
)
MOVIES = '3|"Open||||1|1\n1|Misérables||||1|0\n2|Plain||||0|1\n5|Bad flag||||2\n'


@pytest.fixture
def folder(tmp_path) -> Path:
    input_dir = tmp_path / "delivery"
    (input_dir / "ratings").mkdir(parents=True)
    (input_dir / "ratings" / "january.txt").write_bytes(RATINGS.encode())
    (input_dir / "movies").write_bytes(MOVIES.encode("latin-1"))
    (input_dir / "genres").write_text("Heist|0\nFarce|1\n\n")
    return input_dir


@pytest.fixture
def output(spark, tmp_path) -> Output:
    return Output(spark, str(tmp_path / "output"))


def read_output_lines(output: Output, table_name: str) -> list[str]:
    (current_dir,) = output.table(table_name).folders()
    parts = sorted(Path(current_dir).glob("part-*"))
    return [
        line for part in parts for line in part.read_text(encoding="utf-8").splitlines()
    ]


def test_ratings_are_typed_and_malformed_lines_quarantined(spark, folder, output):
    ratings_df = load_ratings(spark, str(folder), output.path)
    expected = [(1, 1, 5.0), (1, 2, 3.0), (2, 1, 4.0), (2, 3, 4.5), (2, 4, 2.0)]
    assert_same_rows(ratings_df.collect(), expected)
    assert_same_rows(
        output.table("quarantine/rating_lines").read().collect(),
        [
            ("january.txt", 7, "user movie rating", "id"),
            ("january.txt", 8, "3 1", "short"),
        ],
    )


def test_archived_lines_are_validated_by_content_and_keep_source_location(
    spark, tmp_path, output
):
    bom_lines = [(5, "tab\tand é+.txt", "\ufeff1 2 3"), (9, "b.txt", "\ufeff4 5\r1")]
    tables = write_tables(
        tmp_path, rating_lines=[bom_lines[0], (7, "b.txt", "\t1\t2\t4"), bom_lines[1]]
    )
    assert_same_rows(scan_ratings(spark, tables, output.path).collect(), [(1, 2, 4.0)])
    assert_same_rows(
        output.table("quarantine/rating_lines").read().collect(),
        [(file_name, line_id, line, "id") for line_id, file_name, line in bom_lines],
    )
    assert sorted(row.line_id for row in rejected_lines(spark, tables).collect()) == [
        5,
        9,
    ]


def test_cosine_command_writes_titles_in_rank_order(folder, output):
    run_command(output, "cosine", folder, "--users", "1")
    expected = ["Recommended movies for user 1", '"Open', "Misrables", "(movie 4)"]
    assert read_output_lines(output, "titles") == expected


def test_rejects_missing_user_ids(spark, folder, output):
    with pytest.raises(SystemExit):
        run_command(output, "knn", folder)
    with pytest.raises(ValueError, match="user id"):
        run_cosine_job(spark, str(folder), [], output.path)
    for users_df in (spark.range(0), spark.range(1).selectExpr("CAST(NULL AS bigint)")):
        with pytest.raises(ValueError, match="user id"):
            run_cosine_job(spark, str(folder), users_df.toDF("user_id"), output.path)
    assert not Path(output.path).exists()


@pytest.mark.parametrize("job", [recommend_cosine, recommend_knn])
def test_empty_requests_preserve_published_recommendations(
    spark, odd_tables, tmp_path, output, job
):
    published_df = job(spark, odd_tables, output.path)
    empty_df = job(spark, write_tables(tmp_path), output.path)
    assert empty_df.collect() == [] and empty_df.dtypes == published_df.dtypes
    assert output.table("recommendations").read().count() == published_df.count() > 0


def test_string_ids_raise_descriptive_type_error(spark):
    with pytest.raises(TypeError, match="user_id must be int or bigint, not string"):
        create_rating_matrix(spark, {("ann", 1): 3})


def test_content_command_reports_in_catalog_order(folder, output):
    run_command(output, "content", folder, "--rated", "2=4.5", "77=1")
    assert read_output_lines(output, "report") == [
        "Recommended movies for visitor 0",
        'Movie ID: 3\tTitle: "Open\tGenres: Heist,Farce',
        "Movie ID: 1\tTitle: Misérables\tGenres: Heist",
        "Movie ID: 2\tTitle: Plain\tGenres: Farce",
    ]
    ranked = sorted(output.table("recommendations").read().collect())
    assert [(row.movie_id, row.score) for row in ranked] == [(2, 1), (3, 1), (1, 0)]


def test_title_lists_command_reports_input_line_counts(folder, output):
    run_command(output, "title-lists", folder)
    counts = output.table("lines_read").read().first()
    assert counts.asDict() == {"rating_lines": 8, "movie_lines": 4}
    assert_same_rows(
        output.table("title_lists").read().collect(), [(1, [], []), (2, [], [])]
    )


def test_table_job_accepts_options_and_writes_csv(odd_tables, output):
    run_command(
        output, "top-movies-per-genre", odd_tables, "--length", "1", "--format", "csv"
    )
    header, *rows = read_output_lines(output, "result")
    assert header == "genre_id,rank,movie_id,title,raters,mean_rating"
    assert {row.split(",")[1] for row in rows} == {"1"}


def test_conform_to_schema_widens_integers_and_reports_all_errors(spark):
    int_ids_df = spark.range(1).selectExpr(
        "1 AS request_id", "2 AS user_id", "'more' AS note"
    )
    assert conform_to_schema(int_ids_df, "rec_requests").schema.simpleString() == (
        "struct<request_id:bigint,user_id:bigint>"
    )
    with pytest.raises(SchemaError, match="request_id .* string; user_id .* missing"):
        conform_to_schema(
            spark.range(1).selectExpr("'1' AS request_id"), "rec_requests"
        )


def test_as_ratings_maps_arbitrary_columns_to_ratings_schema(spark):
    source_df = create_df(spark, [("7", "x", 3, 12)], "who note stars what")
    (row,) = as_ratings(source_df, "who", "what", "stars").collect()
    assert row.asDict() == {"user_id": 7, "movie_id": 12, "rating": 3.0}


def test_genre_lookup_falls_back_to_join_when_too_large_to_inline(spark):
    genres = spark.range(catalog.MAX_INLINE_GENRES + 5).selectExpr(
        "int(id) AS genre_id", "concat('g', id) AS genre"
    )
    movies = create_df(spark, [(1, [2, 10, 9_999]), (2, [])], "movie_id genre_ids")
    actual = catalog.with_genre_names(movies, genres).select("movie_id", "genres")
    assert dict(actual.collect()) == {1: "g2,g10", 2: ""}
