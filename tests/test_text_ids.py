"""Arbitrary text ids map to stable surrogate keys and are restored in the recommendations.

All input lines, including the malformed ones, are synthetic.
"""

import random

import pytest

from filmkin.operators.collaborative import recommend
from filmkin.operators.matrix import RatingMatrix
from filmkin.operators.ratings import highest_ratings
from filmkin.plans import text_ids
from filmkin.plans.text_ids_sql import RECOMMEND_TEXT_IDS
from filmkin.sources.store import Output
from filmkin.sources.tables import NoUsersError
from tests.support import (
    SimulatedJobFailure,
    assert_same_rows,
    create_df,
    query,
    run_command,
    fail_before_write,
    write_tables,
)

USERS = ["7", "007", "ann", "Ann", "Zo\u00eb", "Zoe\u0308", "NULL", "a|b"]
MOVIES = ["Up", "up", "0", "00", "Caf\u00e9", "映画", *(f"tt{n}" for n in range(30))]


def make_input_lines(rename=str) -> tuple[list[str], list[bytes]]:
    """Build rating lines with many ties and a catalog with one corrected title and some missing."""
    rng = random.Random(5)
    rows = [
        (user, m, rng.choice([4, 5])) for user in USERS for m in rng.sample(MOVIES, 24)
    ]
    rows += [("7", "Up", 1), ("loner", "Up", 3)]
    rng.shuffle(rows)
    catalog = [
        *((movie, f"About {movie}") for movie in MOVIES[:5] + MOVIES[9:]),
        ("00", " New "),
    ]
    return (
        [
            "",
            "ann Up",
            *(
                f"{rename(user)}\t{rename(movie)} {rating}"
                for user, movie, rating in rows
            ),
        ],
        [
            b"",
            b"cut",
            *(f"{rename(movie)}|{title}".encode("latin-1") for movie, title in catalog),
        ],
    )


def write_input_files(folder, rename=str) -> str:
    rating_lines, movie_lines = make_input_lines(rename)
    (folder / "ratings").mkdir(parents=True)
    for name, lines in (("a.txt", rating_lines[:20]), ("b.txt", rating_lines[20:])):
        (folder / "ratings" / name).write_text("\n".join(lines), "utf-8")
    (folder / "movies").write_bytes(b"\n".join(movie_lines))
    return str(folder)


@pytest.fixture(scope="module")
def expected(tmp_path_factory) -> list[tuple]:
    rating_lines, movie_lines = make_input_lines()
    input_dir = write_tables(
        tmp_path_factory.mktemp("text_ids"),
        rating_lines=[(n, "a.txt", line) for n, line in enumerate(rating_lines)],
        movie_lines=list(enumerate(movie_lines)),
    )
    rows = query(input_dir, RECOMMEND_TEXT_IDS)[1]
    assert len(rows) == 30 * len(USERS) and {None, " New "} < {row[-1] for row in rows}
    return rows


@pytest.fixture
def output(spark, tmp_path) -> Output:
    return Output(spark, str(tmp_path / "output"))


def test_job_runs_end_to_end_after_failed_write(spark, tmp_path, output, expected):
    input_dir = write_input_files(tmp_path / "delivery")
    with fail_before_write("recommendations", 0), pytest.raises(SimulatedJobFailure):
        text_ids.run_text_id_job(spark, input_dir, output.path)
    text_ids.run_text_id_job(spark, input_dir, output.path)
    assert_same_rows(output.table("recommendations").read().collect(), expected)
    rejected_dfs = [
        output.table(f"quarantine/{kind}_lines").read() for kind in ("rating", "movie")
    ]
    assert [tuple(row) for df in rejected_dfs for row in df.collect()] == [
        ("a.txt", 2, "ann Up", "short"),
        ("movies", 2, b"cut", "short"),
    ]


def test_renaming_ids_preserves_recommendations_for_selected_users(
    tmp_path, output, expected
):
    def rename(text: str) -> str:
        return text[::-1] + "!"

    input_dir = write_input_files(tmp_path / "delivery", rename)
    selected = ["007", "Ann", "Ann", "nobody"]
    run_command(output, "text-ids", input_dir, "--users", *map(rename, selected))
    renamed = [
        (rename(u), n, rename(m), *rest) for u, n, m, *rest in expected if u in selected
    ]
    assert_same_rows(output.table("recommendations").read().collect(), renamed)
    with pytest.raises(NoUsersError):
        text_ids.run_text_id_job(output.spark, input_dir, output.path, [])


def test_recommender_composes_with_id_encoding_and_decoding(spark, output, expected):
    lines_df = create_df(spark, enumerate(make_input_lines()[0]), "line_id line")
    matrix = RatingMatrix.of(
        highest_ratings(text_ids.load_text_ids(lines_df, output.path))
    )
    decoded_df = text_ids.with_text_ids(recommend(matrix), output.path)
    actual = decoded_df.select(
        "user_text", "rank", "movie_text", "score", "support"
    ).collect()
    assert_same_rows(actual, [row[:-1] for row in expected])


def test_incremental_load_extends_id_mappings(spark, output):
    def load(*lines):
        encoded_df = text_ids.load_text_ids(
            create_df(spark, lines, "line_id line"), output.path
        )
        return sorted(
            map(tuple, encoded_df.select("line_id", "user_id", "movie_id").collect())
        )

    first_batch = [
        (3, "57 Up 4"),
        (1, "NULL up 3"),
        (2, "ann Up many"),
        (4, ""),
        (5, "0057 up 1"),
    ]
    assert load(*first_batch) == [(1, 1, 1), (3, 2, 2), (5, 3, 1)]
    (rejected,) = output.table("quarantine/rating_lines").read().collect()
    assert tuple(rejected) == (2, "ann Up many", "value")

    second_batch = [(6, "ann 57 2"), (7, "57 Up 5")]
    with fail_before_write("movies", 1), pytest.raises(SimulatedJobFailure):
        load(*second_batch)
    assert load(*second_batch) == load(*second_batch) == [(6, 4, 3), (7, 2, 2)]
    assert output.keyed_table("ratings", "line_id").read().count() == 5

    decoded_df = text_ids.with_text_ids(
        create_df(spark, [(4, 2), (9, 3)], "user_id movie_id"), output.path
    )
    assert sorted(map(tuple, decoded_df.collect())) == [
        (4, 2, "ann", "Up"),
        (9, 3, None, "57"),
    ]
