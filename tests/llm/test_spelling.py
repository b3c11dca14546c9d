import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from filmkin.llm import spelling
from filmkin.llm.bloom import LengthBloomFilters
from filmkin.sources.store import Table
from tests.llm.corpus import EDGE_CASE_ROWS, documents, table


def reference_words(text: str | None) -> list[str]:
    words = re.findall("[A-Za-zÀ-ÿ]+", text or "")
    return [word.encode().lower().decode() for word in words]


def one_edit_apart(a: str, b: str) -> bool:
    shorter, longer = sorted((a, b), key=len)
    if a == b or len(longer) - len(shorter) > 1:
        return False
    first_diff = next(
        (i for i, pair in enumerate(zip(a, b)) if pair[0] != pair[1]), len(shorter)
    )
    return shorter[first_diff + (len(a) == len(b)) :] == longer[first_diff + 1 :]


def reference_groups(counts: dict[str, int]) -> list[tuple]:
    """Compute the expected ``group_variants`` rows by comparing all pairs of words."""
    neighbors = {
        word: [other for other in counts if one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbor = {
        word: min(neighbors[word], key=lambda w: (-counts[w], w), default=word)
        for word in counts
    }
    corrections = {
        word: candidate
        for word, candidate in top_neighbor.items()
        if counts[candidate] >= 2 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            word,
            corrections.get(word),
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(corrections.get(word)),
        )
        for word, n in sorted(counts.items())
    ]


def vocabulary(spark, rows):
    return table(spark, rows, {"word": pa.string(), "n": pa.int64(), "id": pa.string()})


def collect_variant_groups(vocabulary_df) -> list[tuple]:
    return sorted(map(tuple, spelling.group_variants(vocabulary_df).collect()))


@pytest.fixture(scope="module")
def dense() -> dict[str, int]:
    """Synthetic word counts over a small alphabet, so most words have several one-edit neighbors."""
    rng = random.Random(1)
    words = (
        "".join(rng.choices("ab\x00É😀", k=rng.randint(1, 6))) for _ in range(1500)
    )
    return {word: 2 ** rng.randrange(9) for word in words}


def test_variant_groups_match_brute_force(spark, hot_above, dense):
    hot_above(20)
    assert collect_variant_groups(vocabulary(spark, dense.items())) == reference_groups(
        dense
    )


def test_pairs_are_exact_with_undersized_bloom_filters_in_multiple_batches(
    spark, dense
):
    settings = {"bits_per_word": 3, "max_broadcast_bytes": 128}
    batches = list(
        LengthBloomFilters.plan(Counter(map(len, dense)), *settings.values())
    )
    assert len(batches) > 2 and all(8 * len(batch.stretch) <= 128 for batch in batches)
    actual = spelling.find_one_edit_pairs(
        vocabulary(spark, dense.items()), **settings
    ).collect()
    expected = [
        (a, dense[a], b, dense[b]) for a in dense for b in dense if one_edit_apart(a, b)
    ]
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_bloom_filters_emit_few_false_positive_candidates(spark, monkeypatch):
    rng = random.Random(2)
    appended_dfs = []
    original_append = Table.append
    words = ["".join(rng.choices("abcdefghijklmnopqrst", k=10)) for _ in range(3000)]
    monkeypatch.setattr(
        Table, "append", lambda *args: appended_dfs.append(original_append(*args))
    )
    assert spelling.find_one_edit_pairs(
        vocabulary(spark, [(word, 1) for word in words])
    ).isEmpty()
    n_candidates = sum(ord("t") - ord(letter) for word in words for letter in word)
    assert len(appended_dfs) == 1 and appended_dfs[0].count() < n_candidates / 1000


def test_correction_chains_resolve_to_root_and_ties_break_lexicographically(spark):
    chain = {"z" * n: 2**n for n in range(1, 21)}
    counts = chain | {"cat": 5, "cut": 10, "cÀt": 10, "cot": 10, "dog": 5, "dig": 9}
    actual = collect_variant_groups(vocabulary(spark, counts.items()))
    assert actual == reference_groups(counts)
    assert {("z", "zz", "z" * 20, 2, 1, 4), ("cat", "cot", "cot", 5, 3, 10)} < set(
        actual
    )


def test_group_variants_handles_invalid_duplicate_and_long_words(spark):
    long_word = "ab" * 20_000
    rows = [
        (None, 3),
        ("", 3),
        ("lost", None),
        ("lose", 0),
        ("last", 1),
        ("last", 1),
        ("list", 1),
    ]
    assert collect_variant_groups(
        vocabulary(spark, [*rows, (long_word, 1), (long_word[1:], 2)])
    ) == [
        (long_word, long_word[1:], long_word[1:], 1, 1, 2),
        (long_word[1:], None, long_word[1:], 2, 1, None),
        ("last", None, "last", 2, 1, None),
        ("list", "last", "last", 1, 1, 2),
    ]


def test_word_counts_cover_full_text(spark):
    rows = EDGE_CASE_ROWS * 2
    counts = Counter(word for _, text in rows for word in reference_words(text))
    result = spelling.count_words(
        spelling.extract_words(documents(spark, rows)), min_count=2
    )
    assert dict(result.collect()) == {
        word: n for word, n in counts.items() if len(word) >= 5
    }
    assert "École" in counts
    assert (
        collect_variant_groups(
            spelling.count_words(spelling.extract_words(documents(spark, [])))
        )
        == []
    )
