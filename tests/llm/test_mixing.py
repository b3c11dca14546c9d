import math
from collections import Counter, defaultdict

import pytest
import xxhash

from filmkin.llm import mixing, queries
from filmkin.llm.columns import word_count
from filmkin.llm.mixing import MixtureConfig, mix, compute_sampling_rates
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import assert_same_rows


def targets(spark, sizes, mixture):
    docs = documents(
        spark, [(0, "w " * size, None, source) for source, size in sizes.items()]
    )
    return {
        row.source: row.target
        for row in compute_sampling_rates(docs, mixture, word_count()).collect()
    }


def test_excess_is_redistributed_until_no_target_exceeds_its_cap(spark):
    # In code point order the weights are Z=5, a=2, b=1, é=5 and null=2. Of the 1500-word budget,
    # é is capped at 0, Z at 20 and then a at 560, leaving 920 to split 1:2 between b and null.
    sizes = {"a": 280, "b": 310, None: 400, "é": 0, "Z": 10}
    expected = {"Z": 20, "a": 560, "b": 920 / 3, "é": 0, None: 1840 / 3}
    assert targets(spark, sizes, queries.MIXTURE) == pytest.approx(expected)


def test_targets_respect_named_weights_and_max_rate(spark):
    sizes = {"a": 100, "b": 100, None: 100}
    assert targets(spark, sizes, MixtureConfig({"a": 2, None: 1})) == {
        "a": 200,
        "b": 0,
        None: 100,
    }
    assert targets(
        spark, sizes, MixtureConfig([1], share=9, max_rate=3)
    ) == dict.fromkeys(sizes, 300)


@pytest.mark.parametrize("broadcast_keys", [100, 0])
def test_documents_are_resampled_at_source_rate(
    spark, monkeypatch, hot_above, broadcast_keys
):
    monkeypatch.setattr(mixing, "MAX_BROADCAST_KEYS", broadcast_keys)
    hot_above(500)
    docs = documents(
        spark, [(i, "two words", None, "ab"[i % 4 == 0]) for i in range(4000)]
    )
    mixture = MixtureConfig({"a": 3, "b": 5})
    copy_counts = Counter(
        (row.source, row.doc_id) for row in mix(docs, mixture).collect()
    )
    for source, allowed_counts, target in (("a", {1}, 1500), ("b", {2, 3}, 2500)):
        counts = [n for (name, _), n in copy_counts.items() if name == source]
        assert set(counts) == allowed_counts and sum(counts) == pytest.approx(
            target, rel=0.05
        )

    def count_copies(df, seed):
        return Counter(
            map(tuple, mix(df, mixture, seed).select("source", "doc_id").collect())
        )

    assert count_copies(docs.repartition(3), 0) == copy_counts != count_copies(docs, 1)


def test_mix_preserves_edge_case_rows(spark):
    sources = (None, "", "a")
    docs = documents(
        spark, [(*row, None, sources[i % 3]) for i, row in enumerate(EDGE_CASE_ROWS)]
    )
    mixed_df = mix(docs, MixtureConfig([1], share=2, max_rate=2))
    assert mixed_df.columns == docs.columns
    assert Counter(mixed_df.collect()) == Counter(2 * docs.collect())
    assert mix(documents(spark, []), queries.MIXTURE).collect() == []
    assert mix(documents(spark, [(1, None)]), queries.MIXTURE).collect() == []


def test_rows_with_null_id_are_sampled_independently(spark):
    docs = documents(spark, [(None, f"text{i}") for i in range(400)])
    assert mix(docs, MixtureConfig([1], share=0.5)).count() == pytest.approx(
        200, abs=40
    )


@pytest.mark.parametrize(
    "settings", [([],), ([-1],), ([1], math.nan), ({"a": 1}, 1, math.inf)]
)
def test_invalid_mixture_configs_are_rejected(settings):
    with pytest.raises(ValueError):
        MixtureConfig(*settings)


def test_sampled_source_sizes_are_within_tolerance_of_targets(
    spark, tables, stored_documents
):
    by_source = defaultdict(list)
    for row in queries.mix_sources(spark, tables).collect():
        doc = stored_documents[row.doc_id]
        assert row.size == len(doc["text"].encode().split())
        assert row.taken in (0, row.size, 2 * row.size)
        by_source[doc["source"]].append(row)
    for rows in by_source.values():
        assert (
            rows[0].source_size == sum(row.size for row in rows) >= rows[0].target / 2
        )
        # Each document's sampled word count has a standard deviation of at most half its size.
        max_stddev = math.hypot(*(row.size / 2 for row in rows))
        assert abs(sum(row.taken for row in rows) - rows[0].target) <= 4 * max_stddev
    first_rows = [rows[0] for rows in by_source.values()]
    assert sum(map(len, by_source.values())) == len(stored_documents)
    assert sum(r.target for r in first_rows) == pytest.approx(
        1.5 * sum(r.source_size for r in first_rows)
    )


def reference_targets(sizes: dict[str, int]) -> dict[str, float]:
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(sorted(sizes))}
    capped = {}
    while True:
        scale = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            weights.values()
        )
        over_cap = [
            name for name, weight in weights.items() if weight * scale > 2 * sizes[name]
        ]
        if not over_cap:
            return capped | {name: weight * scale for name, weight in weights.items()}
        capped |= {name: 2 * sizes[name] for name in over_cap if weights.pop(name)}


def reference_uniform_draw(doc_id: int) -> float:
    id_hash = xxhash.xxh64_intdigest(str(doc_id), 42).to_bytes(8, "little")
    return (
        xxhash.xxh64_intdigest(id_hash, xxhash.xxh64_intdigest(bytes(4), 42)) >> 11
    ) / 2**53


def test_mix_sources_matches_reference(spark, tables, stored_documents):
    docs = [
        (doc_id, doc["source"], len(doc["text"].encode().split()))
        for doc_id, doc in stored_documents.items()
    ]
    sizes, expected = Counter(), []
    for _, source, size in docs:
        sizes[source] += size
    target_sizes = reference_targets(sizes)
    for doc_id, source, size in docs:
        base_copies, fraction = divmod(target_sizes[source] / sizes[source], 1)
        sampled_size = size * int(
            base_copies + (reference_uniform_draw(doc_id) < fraction)
        )
        expected.append(
            (doc_id, size, sizes[source], float(target_sizes[source]), sampled_size)
        )
    assert_same_rows(queries.mix_sources(spark, tables).collect(), expected)
