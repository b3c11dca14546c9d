import re

import duckdb
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from filmkin.llm import queries
from filmkin.llm.licenses import LicenseNotice, _LicenseScanner, scan_license_notices
from filmkin.llm.queries_sql import EXACT_LICENSE_PLACES
from tests.llm.corpus import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_same_rows

# Synthetic license notices, some with deliberate typos, mapped to their expected matches.
CASES = {
    "😀 Released UNDER the\nMIT-License.": [("mit", 0, "UNDER the\nMIT-License")],
    "Released undr the MIT Licence": [("mit", 2, "undr the MIT Licence")],
    "The Apache Licence, Version 2.0": [("apache-2", 1, "Apache Licence, Version 2")],
    "GNU General PublicLicense": [("gpl", 1, "GNU General PublicLicense")],
    "cc by nc, CC_BY_NC": [("cc-by-nc", 0, "cc by nc"), ("cc-by-nc", 0, "CC_BY_NC")],
    "Apache License, Version 1.1": [],
    "under the MPL license": [],
    "acc by nc or cc by nd": [],
    "undr th MIT licence": [],
}


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


@st.composite
def damaged(draw, phrase: str):
    """Generate the phrase with up to four random edits and a random prefix and suffix."""
    for _ in range(draw(st.integers(0, 4))):
        pos = draw(st.integers(0, len(phrase)))
        replacement = draw(st.text("gnu eli", max_size=1))
        phrase = phrase[:pos] + replacement + phrase[pos + draw(st.integers(0, 1)) :]
    return draw(st.text("ag ", max_size=4)) + phrase + draw(st.text("ae ", max_size=4))


@settings(deadline=None, max_examples=500)
@given(damaged("gnu general public license"))
def test_seed_based_scan_matches_brute_force(text):
    notice = LicenseNotice("gpl", "gnu general public license", 3)
    words = text.split()
    spans = (
        " ".join(words[start:end])
        for end in range(len(words) + 1)
        for start in range(end)
    )
    min_distance = min(edit_distance(span, notice.phrase) for span in spans)
    (result,) = _LicenseScanner((notice,))(pa.array([text])).to_pylist()
    assert [match["edits"] for match in result["matches"]] == [min_distance] * (
        min_distance <= 3
    )
    for match in result["matches"]:
        span = " ".join(text[match["start"] : match["end"]].split())
        assert edit_distance(span, notice.phrase) == min_distance


def test_match_offsets_index_into_original_text(spark):
    for row, text in zip(
        scan_license_notices(documents(spark, enumerate(CASES))).collect(), CASES
    ):
        assert [
            (m.label, m.edits, text[m.start : m.end]) for m in row.matches
        ] == CASES[text]
        assert row.labels == sorted({match.label for match in row.matches})
        assert row.score == max(
            (1 - m.edits / len(m.phrase) for m in row.matches), default=0
        )


def test_edge_case_rows_are_scanned_without_truncation(spark):
    rows = [*EDGE_CASE_ROWS, (70, f"{generate_text(5, 40_000)} {'CC BY-NC ' * 2000}")]
    *unmatched_rows, long_row = scan_license_notices(documents(spark, rows)).collect()
    assert [row.doc_id for row in unmatched_rows] == [
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    ]
    assert all((row.labels, row.score) == ([], 0) for row in unmatched_rows)
    assert [match.word for match in long_row.matches] == list(range(40_000, 46_000, 3))
    assert scan_license_notices(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("phrase", "edits"), [("MIT License", 0), ("a  b", 0), ("", 0), ("ab", 2)]
)
def test_invalid_notices_are_rejected(phrase, edits):
    with pytest.raises(ValueError):
        LicenseNotice("label", phrase, edits)


def reference_match_summary(text: str | None) -> tuple:
    words = re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
    phrases = zip(queries.BASE_PHRASES, ("mit", "apache-2", "cc-by-nc"))
    matches = [
        (i, label)
        for phrase, label in (
            (phrase.encode().split(), label) for phrase, label in phrases
        )
        for i in range(len(words))
        if words[i : i + len(phrase)] == phrase
    ]
    starts = [i for i, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_exact_match_positions_agree_with_reference_and_sql(
    spark, stored_documents, tmp_path
):
    texts = [
        *CASES,
        *EDGE_CASE_TEXTS,
        *(row["text"] for row in stored_documents.values()),
    ]
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    connection = duckdb.connect()
    connection.read_parquet(f"{tmp_path}/documents.parquet/*.parquet").create_view(
        "documents"
    )
    sql_result = connection.sql(EXACT_LICENSE_PLACES)
    result = queries.scan_licenses(spark, str(tmp_path))
    rows = result.collect()
    assert result.columns[:6] == list(sql_result.columns)
    reference_rows = [
        (doc_id, *reference_match_summary(text)) for doc_id, text in enumerate(texts)
    ]
    for expected in (reference_rows, sql_result.fetchall()):
        assert_same_rows([row[:6] for row in rows], expected)
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")} for row in rows
    )
    assert {"mit", "gpl", "all-rights-reserved"} <= {row.labels for row in rows}
