import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from filmkin.llm import hamming, queries
from filmkin.llm.bktree import BKTree
from filmkin.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    simhash,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    reference_components,
    reference_simhash,
    generate_text,
)
from tests.support import find_connected_components


def reference_groups(rows):
    """Return ``(doc_id, unsigned fingerprint, component_id)`` for each row."""
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    components = reference_components((value for _, value in fingerprints), 2)

    def min_doc_id(group):
        return min(
            (
                doc_id
                for doc_id, value in fingerprints
                if value in group and doc_id is not None
            ),
            default=None,
        )

    return [
        (doc_id, value, min_doc_id(components[value])) for doc_id, value in fingerprints
    ]


def clustered_fingerprints() -> list[int]:
    """Generate a cluster varying in only 22 bits, a chain of two-bit steps, and random values."""
    rng = random.Random(0)
    center = rng.getrandbits(64)
    flip_mask = sum(1 << bit for bit in rng.sample(range(64), 22))
    cluster = {
        center ^ (rng.getrandbits(64) & rng.getrandbits(64) & flip_mask)
        for _ in range(500)
    }
    chain = {(1 << bits) - 1 for bits in range(0, 65, 2)}
    return sorted(cluster | chain | {rng.getrandbits(64) for _ in range(300)})


def make_fingerprints_df(spark, values):
    signed = np.array(values, np.uint64).view(np.int64)
    return spark.createDataFrame(pa.table({"fingerprint": signed}))


@settings(deadline=None)
@given(
    st.sets(st.integers(0, 255) | st.integers(0, 2**64 - 1), min_size=1),
    st.integers(0, 5),
)
def test_bktree_radius_search_matches_brute_force(values, radius):
    nodes = np.array(list(values), np.uint64)
    tree = BKTree.build(nodes)
    for node, slot in enumerate(tree.slots[1:], 1):
        assert int(nodes[node] ^ nodes[slot // 65]).bit_count() == slot % 65
    probes = [*values, 3, 2**64 - 1]
    actual = zip(
        *(
            endpoints.tolist()
            for endpoints in tree.within(np.array(probes, np.uint64), radius)
        )
    )
    expected = [(a, b) for a in probes for b in values if (a ^ b).bit_count() <= radius]
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize(
    ("radius", "hot_rows", "broadcast_nodes"),
    [(2, 5000, 10**6), (2, 30, 0), (3, 150, 10**6)],
)
def test_bucket_splitting_preserves_connected_components(
    spark, hot_above, radius, hot_rows, broadcast_nodes
):
    hot_above(hot_rows)
    values = clustered_fingerprints()
    edges = hamming.find_hamming_edges(
        make_fingerprints_df(spark, values), radius, broadcast_nodes
    ).collect()
    expected = reference_components(values, radius)
    assert (
        find_connected_components(values, ((a % 2**64, b % 2**64) for a, b in edges))
        == expected
    )
    assert (
        len(expected[0]) == 33 and len({len(group) for group in expected.values()}) > 2
    )


def test_skewed_buckets_are_split_to_bounded_size(spark, hot_above):
    hot_above(30)
    bucketed_df, n_rows = hamming._assign_buckets(
        make_fingerprints_df(spark, clustered_fingerprints()), 2
    )
    bucket_sizes = Counter(row.bucket for row in bucketed_df.collect())
    assert max(bucket_sizes.values()) <= 30
    assert 3 * len(clustered_fingerprints()) < bucket_sizes.total() <= n_rows


@pytest.mark.parametrize("hot_rows", [5000, 8])
def test_grouping_and_deduplication_match_reference(spark, hot_above, hot_rows):
    hot_above(hot_rows)
    near_duplicates = [
        (100 + i, f"{generate_text(9, 400)} {generate_text(i, 1 + i % 4)}")
        for i in range(30)
    ]
    exact_duplicates = [(200 + i, generate_text(8, 50).upper()) for i in range(25)]
    rows = [
        *EDGE_CASE_ROWS,
        *near_duplicates,
        *exact_duplicates,
        (None, generate_text(8, 50)),
        (200, generate_text(8, 50)),
    ]
    docs = documents(spark, rows)
    expected = reference_groups(rows)

    actual = [
        (doc_id, value % 2**64, group)
        for doc_id, value, group in find_near_duplicate_groups(docs).collect()
    ]
    assert Counter(actual) == Counter(expected)
    assert len({value for _, value, group in expected if group == 100}) > 3

    deduplicated_rows = drop_near_duplicates(docs).collect()
    components = reference_components((value for _, value, _ in expected), 2)
    expected_representatives = {
        (min(components[value]), group) for _, value, group in expected
    }
    actual_representatives = [
        (min(components[reference_simhash(row.text)]), row.doc_id)
        for row in deduplicated_rows
    ]
    assert Counter(actual_representatives) == Counter(expected_representatives)
    assert set(deduplicated_rows) <= set(docs.collect())


def test_simhash_uses_all_shingles_of_long_text(spark):
    text = generate_text(5, 70_000)
    (fingerprint,) = documents(spark, [(1, text)]).select(simhash()).first()
    assert fingerprint % 2**64 == reference_simhash(text)


def test_empty_input_returns_no_groups(spark):
    docs = documents(spark, [])
    assert (
        find_near_duplicate_groups(docs).collect()
        == drop_near_duplicates(docs).collect()
        == []
    )


def test_group_near_duplicates_matches_reference(spark, tables, stored_documents):
    expected = reference_groups(
        [(doc_id, row["text"]) for doc_id, row in stored_documents.items()]
    )
    actual = sorted(map(tuple, queries.group_near_duplicates(spark, tables).collect()))
    assert actual == sorted(
        (doc_id, f"{value:016x}", group) for doc_id, value, group in expected
    )
