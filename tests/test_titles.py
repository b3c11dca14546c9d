"""Fuzzy title matching agrees with a brute-force comparison against every catalog title.

The misspelled titles are synthetic.
"""

import random
import re
import unicodedata
from functools import cache
from itertools import product

import pytest

from filmkin.operators.titles import candidates, fuzzy_match_names
from filmkin.plans import titles
from filmkin.plans.ingest_sql import MERGE_MOVIES
from filmkin.sources.store import Output
from tests.support import (
    SimulatedJobFailure,
    assert_same_rows,
    create_df,
    query,
    fail_before_write,
    write_tables,
)


@cache
def name_of(title: str | None) -> str:
    normalized = unicodedata.normalize(
        "NFD", re.sub(r"\([0-9]{4}\) *\Z", "", title or "")
    ).lower()
    return "".join(c for c in normalized if c.isalpha() or c.isdecimal())


def bounded_edit_distance(a: str, b: str, max_edits: int = 2) -> int:
    """Return the Levenshtein distance, capped at ``max_edits + 1``."""
    prefix_len = next(
        (n for n, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    a, b = a[prefix_len:], b[prefix_len:]
    if not (a and b and max_edits) or abs(len(a) - len(b)) > max_edits:
        return min(max(len(a), len(b)), max_edits + 1)
    return 1 + min(
        bounded_edit_distance(a[i:], b[j:], max_edits - 1)
        for i, j in ((0, 1), (1, 0), (1, 1))
    )


def reference_title_matches(input_dir: str) -> list[tuple]:
    catalog = [
        (m, name_of(title)) for m, title, *_ in query(input_dir, MERGE_MOVIES)[1]
    ]
    _, rows = query(
        input_dir, "SELECT visitor_id, movie_id, title, rating FROM visitor_ratings"
    )

    def find_best_match(input_id: int | None, name: str) -> tuple:
        scored = (
            (bounded_edit_distance(name, target), m != input_id, m)
            for m, target in catalog
            if target
        )
        matches = [candidate for candidate in scored if name and candidate[0] <= 2]
        distance, _, movie = min(matches, default=[None] * 3)
        return movie, distance, len(matches)

    return [(*row, *find_best_match(row[1], name_of(row[2]))) for row in rows]


def test_matches_reference_on_edge_case_and_provided_data(spark, odd_tables, data_dir):
    for input_dir in (odd_tables, str(data_dir / "sf0.01")):
        expected = reference_title_matches(input_dir)
        assert {None, 0} <= {row[-2] for row in expected}
        actual = map(tuple, titles.match_typed_titles(spark, input_dir).collect())
        assert sorted(map(repr, actual)) == sorted(map(repr, expected))


def test_writes_expected_matches_and_review_rows_after_retry(spark, tmp_path):
    catalog = {
        1: "Amélie (2001)",
        2: "Up (2009)",
        3: "Up (1976)",
        4: "Old",
        5: "?!",
        6: None,
    }
    catalog |= {7: "𠮷野家の話 (1999)", 8: "Nineteen (1984) (1984)"}
    cases = [
        (None, "AMELIE", 1, 0, 1),
        (9, "  amé-lia (2002)  ", 1, 1, 1),
        (3, "up", 3, 0, 2),
        (1, "UP!", 2, 0, 2),
        (4, "Old Name", None, None, 0),
        (4, "Renmaed", 4, 2, 1),
        (7, "吉野家話", 7, 2, 1),
        (8, "nineteen 1984", 8, 0, 1),
        (8, "Nineteen (1984)", None, None, 0),
        (5, "?!", None, None, 0),
        (6, None, None, None, 0),
    ] * 2
    input_dir = write_tables(
        tmp_path,
        movies=[(movie, title, [1]) for movie, title in catalog.items()],
        movie_lines=[(1, b"4|Renamed||||1"), (2, b"2|Bad flag||||7")],
        visitor_ratings=[(1, movie, None, title) for movie, title, *_ in cases],
    )
    output = Output(spark, str(tmp_path / "output"))
    with fail_before_write("review", 0), pytest.raises(SimulatedJobFailure):
        titles.match_typed_titles(spark, input_dir, output.path)
    titles.match_typed_titles(spark, input_dir, output.path)

    expected = [(1, movie, title, None, *match) for movie, title, *match in cases]
    assert_same_rows(output.table("matches").read().collect(), expected)
    expected_review = [
        (*row, "other_id" if row[4] else "no_match", catalog.get(row[4]))
        for row in expected
        if row[4] is None or row[4] != row[1]
    ]
    assert_same_rows(output.table("review").read().collect(), expected_review)


def test_empty_input_returns_no_matches(spark, tmp_path):
    assert titles.match_typed_titles(spark, write_tables(tmp_path)).isEmpty()


@pytest.mark.parametrize("hot_rows", [5_000, 12])
def test_fuzzy_match_finds_all_matches_for_any_name_length(spark, hot_above, hot_rows):
    hot_above(hot_rows)
    rng = random.Random(7)

    def add_typos(name: str) -> str:
        for _ in range(rng.randint(1, 3)):
            pos = rng.choice([0, len(name), rng.randint(0, len(name)), len(name) // 2])
            name = (
                name[:pos]
                + rng.choice(["", "a", "𠮷"])
                + name[pos + rng.randint(0, 1) :]
            )
        return name or "b"

    catalog = {
        "".join(rng.choices("ab𠮷", k=n))
        for n in [*range(1, 40), 2_500]
        for _ in range(5)
    }
    names = {add_typos(name) for name in sorted(catalog) for _ in range(8)}
    scored = (
        (name, target, bounded_edit_distance(name, target))
        for name, target in product(names, catalog)
    )
    matches_df = fuzzy_match_names(
        create_df(spark, zip(names), "name"), create_df(spark, zip(catalog), "near")
    )
    assert_same_rows(matches_df.collect(), [row for row in scored if row[2] <= 2])


def test_shared_prefix_generates_few_candidate_pairs(spark):
    names_df = spark.range(5_000).selectExpr(
        "'thereturnof' || left(md5(string(id)), 13) AS name"
    )
    assert (
        candidates(names_df, names_df.toDF("near")).filter("name != near").count() < 100
    )
