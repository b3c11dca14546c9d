import pyarrow as pa
import pytest
import xxhash

from filmkin.llm.fingerprints import (
    Sketcher,
    sketch_to_hex,
    containment,
    compute_corpus_containment,
    merge,
    with_sketches,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    table,
    uses_python,
)


def shingle_hashes(text):
    words = (text or "").lower().encode().split()
    hashes = set()
    for start in range(max(len(words) - 4, 1) if words else 0):
        value = 42
        for word in words[start : start + 5]:
            value = xxhash.xxh64_intdigest(word, seed=value)
        hashes.add(value >> 1)
    return hashes


def reference_sketch(hashes, fraction=1 / 4):
    return sorted(value for value in hashes if value < fraction * 2**63)


def sketched_pairs(spark, pairs, sketcher=Sketcher()):
    df = table(spark, pairs, {"left": pa.string(), "right": pa.string()})
    return with_sketches(df, sketcher, a="left", b="right")


@pytest.mark.parametrize("fraction", [1 / 8, 1])
def test_sketch_contains_all_hashes_below_threshold(spark, fraction):
    sketched = with_sketches(
        documents(spark, EDGE_CASE_ROWS), Sketcher(fraction), fingerprint="text"
    )
    actual = sketched.select("fingerprint", sketch_to_hex("fingerprint")).collect()
    expected = [
        reference_sketch(shingle_hashes(text), fraction) for _, text in EDGE_CASE_ROWS
    ]
    assert [tuple(row) for row in actual] == [
        (sketch, "".join(f"{value:016x}" for value in sketch)) for sketch in expected
    ]


def test_containment_detects_paragraph_in_book(spark):
    paragraph = generate_text(1, 400)
    unrelated = generate_text(2, 400)
    book = f"{generate_text(3, 20_000)} {paragraph.upper()}"
    pairs = [
        (paragraph, book),
        (f"{paragraph} {unrelated}", book),
        (unrelated, book),
        (book, paragraph),
    ]
    actual = [
        row[0]
        for row in sketched_pairs(spark, pairs).select(containment("a", "b")).collect()
    ]
    assert actual == [1, pytest.approx(0.5, abs=0.12), 0, pytest.approx(0.02, abs=0.01)]


@pytest.mark.parametrize("fraction", [1 / 4, 1])
def test_containment_of_short_and_repetitive_texts_uses_only_sketches(spark, fraction):
    texts = [generate_text(n, 12) for n in range(40)] + [
        f"{generate_text(n, 6)} " * 50 for n in range(40)
    ]
    pairs = [
        (text, " ".join([*text.split()[:-3], generate_text(99, 3)])) for text in texts
    ]
    actual = (
        sketched_pairs(spark, pairs, Sketcher(fraction))
        .select(containment("a", "b"))
        .collect()
    )
    sketches = [
        [set(reference_sketch(shingle_hashes(text), fraction)) for text in pair]
        for pair in pairs
    ]
    assert [row[0] for row in actual] == [
        len(a & b) / len(a) if a else not b for a, b in sketches
    ]


@pytest.mark.parametrize(("fraction", "shortest"), [(1 / 4, 25), (1, 5)])
def test_containment_detects_short_text_in_long_text(spark, fraction, shortest):
    quotes = [generate_text(n, shortest + 3 * n) for n in range(40)]
    book = " ".join([generate_text(98, 2000), *quotes])
    sketcher = Sketcher(fraction)
    texts = [*quotes, generate_text(99, shortest + 4)]
    pairs = sketched_pairs(spark, [(text, book) for text in texts], sketcher)
    assert [row[0] for row in pairs.select(containment("a", "b")).collect()] == [
        1
    ] * 40 + [0]
    docs, corpus = (
        documents(spark, enumerate(doc_texts)) for doc_texts in (texts, [book])
    )
    corpus_containment = compute_corpus_containment(docs, corpus, sketcher)
    assert [row.containment for row in sorted(corpus_containment.collect())] == [
        1
    ] * 40 + [0]


def test_empty_and_single_word_texts_match_only_if_sketches_are_equal(spark):
    pairs = [
        (None, ""),
        ("", "word"),
        ("word", None),
        ("word", "Word"),
        ("word", "other"),
    ]
    actual = (
        sketched_pairs(spark, pairs, Sketcher(1))
        .select(containment("a", "b"))
        .collect()
    )
    assert [row[0] for row in actual] == [1, 0, 0, 1, 0]


def test_merged_sketches_equal_sketch_of_union(spark):
    pairs = [
        (generate_text(1, 300), generate_text(1, 500)),
        (generate_text(2, 99), "tiny"),
        ("a", "b"),
        (None, None),
    ]
    merged = sketched_pairs(spark, pairs).select(merge("a", "b")).collect()
    expected = [
        reference_sketch(shingle_hashes(a) | shingle_hashes(b)) for a, b in pairs
    ]
    assert [row[0] for row in merged] == expected


def test_corpus_containment_matches_reference(spark, hot_above):
    hot_above(3)
    overlapping_rows = [
        (60 + n, f"{generate_text(0, 80)} {generate_text(60 + n, 80)}")
        for n in range(9)
    ]
    rows = [
        (1, None),
        (None, generate_text(2, 40)),
        *overlapping_rows,
        overlapping_rows[0],
    ]
    corpus_hashes = {
        value for _, text in EDGE_CASE_ROWS for value in shingle_hashes(text)
    }
    expected = {}
    for doc_id, text in rows:
        sketch = set(reference_sketch(shingle_hashes(text)))
        expected[doc_id] = (
            len(sketch),
            len(sketch & corpus_hashes) / len(sketch) if sketch else None,
        )
    actual = compute_corpus_containment(
        documents(spark, rows), documents(spark, EDGE_CASE_ROWS)
    ).collect()
    assert {row.doc_id: row[1:] for row in actual} == expected


def test_sketching_avoids_python_udfs_and_handles_empty_input(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    assert not uses_python(with_sketches(docs, s="text"))
    empty_docs = documents(spark, [])
    assert with_sketches(empty_docs, s="text").collect() == []
    assert compute_corpus_containment(empty_docs, empty_docs).collect() == []
