"""Skew-aware plans match brute-force results while distributing or reducing the work."""

import random
from collections import Counter, defaultdict
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from filmkin.operators import hubs, skew
from filmkin.operators import matrix as matrix_module
from filmkin.operators.graph import component_labels
from filmkin.operators.hubs import (
    TopKSpec,
    aggregate_top_k_paths,
    aggregate_paths_with_min_count,
)
from filmkin.operators.paths import Links, Sum, fold_paths
from filmkin.operators.prediction import neighbor_votes
from filmkin.operators.ranking import (
    join_top_queue_members,
    with_group_position,
    top_n_per_group,
)
from filmkin.operators.similarity import (
    COSINE,
    connecting_pairs,
    contender_stats,
    top_k_edges,
    nearest_neighbors,
    pair_stats,
)
from filmkin.operators.sketches import sampled_pair_stats
from filmkin.operators.skew import MAX_HUBS, enrich, find_hot_keys, look_up, salted_join
from tests.support import (
    assert_same_rows,
    find_connected_components,
    create_df,
    group_movies_by_user,
    create_rating_matrix,
)

DOT_PRODUCT_AGG = {"dot": Sum("x * y")}


def make_long_tailed_links(n_sources: int = 60, n_targets: int = 70) -> list[tuple]:
    rng = random.Random(3)
    return [
        (source, target - 5, float(rng.randint(-1, 3)))
        for source, target in product(range(n_sources), range(n_targets))
        if source == 0 or rng.random() < 0.9 / (1 + target / 12)
    ]


def reference_two_hop_paths(links: list[tuple]) -> list[tuple]:
    """Join the links to their reverse and return ``(source, target, paths, dot)`` per pair."""
    sources_by_via = defaultdict(list)
    terms = defaultdict(list)
    for source, via, value in links:
        sources_by_via[via].append((source, value))
    for sources in sources_by_via.values():
        for (source, x), (target, y) in product(sources, repeat=2):
            terms[source, target].append(x * y)
    return [(*pair, len(products), sum(products)) for pair, products in terms.items()]


def measure_links(spark, links: list[tuple]) -> Links:
    return Links.measure(create_df(spark, links, "source target value"))


@pytest.mark.parametrize(
    ("limit", "min_paths", "ascending", "fewest_hot", "most_hot"),
    [
        (100, 1, False, 0, 0),
        (40, 1, True, 1, 8),
        (40, 9, True, 1, 8),
        (30, 4, False, 5, MAX_HUBS),
        (10, 6, True, MAX_HUBS + 1, 70),
    ],
)
def test_path_sums_are_independent_of_hot_key_threshold(
    spark, hot_above, limit, min_paths, ascending, fewest_hot, most_hot
):
    hot_above(limit)
    rows = make_long_tailed_links()
    links = measure_links(spark, rows)
    assert fewest_hot <= links.hot_targets.count <= most_hot

    result_df = aggregate_paths_with_min_count(
        links, links.reversed(), DOT_PRODUCT_AGG, min_paths, ascending
    )
    expected = [
        row for row in reference_two_hop_paths(rows) if row[0] < row[1] or not ascending
    ]
    assert_same_rows(
        result_df.collect(), [row for row in expected if row[2] >= min_paths]
    )


def test_sampled_pairs_have_high_recall_and_exact_stats_regardless_of_skew(
    spark, hot_above
):
    rng = random.Random(5)
    rows = [
        (s, t, float(rng.randint(1, 5)))
        for s in range(120)
        for t in rng.sample(range(30), 17)
    ]

    def sample_pairs(hot_threshold: int) -> set[tuple]:
        hot_above(hot_threshold)
        matrix = create_rating_matrix(spark, {row[:2]: row[2] for row in rows})
        return set(
            map(tuple, sampled_pair_stats(matrix, 10, DOT_PRODUCT_AGG, 0.03).collect())
        )

    actual = sample_pairs(20)
    expected = {
        row for row in reference_two_hop_paths(rows) if row[2] >= 10 and row[0] < row[1]
    }
    assert sample_pairs(5_000) == actual < expected
    assert len(actual) >= 0.9 * len(expected)


@pytest.mark.parametrize("n_hits", [12, 40, 90])
def test_min_count_limits_intermediate_pairs_for_any_number_of_hot_keys(
    spark, hot_above, monkeypatch, n_hits
):
    hot_above(12)
    rng = random.Random(6)
    rows = [
        (user, movie, float(rng.randint(1, 5)))
        for user in range(300)
        for movie in rng.sample(range(n_hits), 8)
        + [100 + user // 10 * 8 + n for n in range(8)]
    ]
    pair_dfs = []

    def spy_fold_paths(*args):
        pair_dfs.append(fold_paths(*args))
        return pair_dfs[-1]

    monkeypatch.setattr(hubs, "fold_paths", spy_fold_paths)
    links = measure_links(spark, rows)
    all_pairs = reference_two_hop_paths(rows)
    result_df = aggregate_paths_with_min_count(
        links, links.reversed(), DOT_PRODUCT_AGG, 10
    )
    assert links.hot_targets.count == n_hits
    assert_same_rows(result_df.collect(), [row for row in all_pairs if row[2] >= 10])
    assert sum(df.count() for df in pair_dfs) == 300 * 10 < len(all_pairs) / 15


def test_salts_hot_neighbor_when_rating_matrix_is_not_skewed(spark, hot_above, capsys):
    hot_above(12)
    ratings = {(0, m): 3 for m in range(10)} | {(u, u % 10): 4 for u in range(1, 101)}
    matrix = create_rating_matrix(spark, ratings)
    votes_df = neighbor_votes(matrix, nearest_neighbors(matrix, COSINE, 1, 1))
    votes_df.explain()
    assert not matrix.is_skewed and "_left_salt" in capsys.readouterr().out
    assert votes_df.filter("user_id > 0").count() == 100 * 10


@pytest.mark.parametrize("join", [look_up, enrich])
def test_lookup_distributes_hot_and_null_keys_across_partitions(
    spark, monkeypatch, join
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    session = spark.newSession()
    session.conf.set(skew.HOT_KEY_SETTING, 50)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    df = session.range(6_000).selectExpr("array(0, id, NULL)[id % 3] AS key", "id")
    lookup_df = session.range(6_000).selectExpr("id AS key", "-id AS value")

    joined_df = join(df, lookup_df, "key", "left")
    rows = joined_df.select("id", "value", F.spark_partition_id()).collect()
    assert sorted(row[:2] for row in rows) == [
        (n, (0, -n, None)[n % 3]) for n in range(6_000)
    ]
    assert max(Counter(row[2] for row in rows).values()) < 6_000 / 4


def test_component_labels_for_star_chain_and_triangle_graphs(spark, hot_above):
    hot_above(20)
    edges = [
        *((7, n) for n in range(100, 300)),
        *pairwise(range(12)),
        (50, 51),
        (51, 50),
    ]
    edges += [
        (n + a, n + b) for n in range(900, 990, 3) for a, b in ((0, 1), (0, 2), (1, 2))
    ]
    labels = component_labels(create_df(spark, edges, "a b")).collect()
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(node for node, _ in labels) == sorted(expected)
    assert find_connected_components(expected, labels) == expected
    assert len({label for _, label in labels}) == 2 + 30


@pytest.mark.parametrize("min_paths", [1, 2])
def test_top_k_paths_keep_top_targets_and_prune_most_pairs(spark, hot_above, min_paths):
    hot_above(50)
    rng = random.Random(8)
    rows = [
        (s, hub, rng.choice([1.0, 2.0])) for s in range(300) for hub in range(s % 4)
    ]
    non_hub_links = [(s, via) for s in range(300) for via in (10 + s // 6, 99 + s // 4)]
    rows += [(*link, float(rng.randint(-3, 2))) for link in non_hub_links]
    links = measure_links(spark, rows)

    actual = aggregate_top_k_paths(
        links, links.reversed(), DOT_PRODUCT_AGG, TopKSpec(3), min_paths
    ).collect()
    all_pairs = [row for row in reference_two_hop_paths(rows) if row[2] >= min_paths]

    def get_top_targets(candidates):
        rows_by_source = defaultdict(list)
        for row in sorted(map(tuple, candidates), key=lambda row: (-row[3], row[1])):
            rows_by_source[row[0]].append(row)
        return {source: ranked[:3] for source, ranked in rows_by_source.items()}

    assert get_top_targets(actual) == get_top_targets(all_pairs)
    assert len(set(actual)) == len(actual) < len(all_pairs) / 3


@pytest.fixture(scope="module")
def crowd() -> dict[tuple[int, int], float]:
    """Return ratings for two groups of duplicate users and a few users with overlapping movies."""
    rng = random.Random(4)
    ratings = {
        (user, m): 1 + m % 5 for user in range(100, 160) for m in range(MAX_HUBS + 4)
    }
    ratings |= {(user, m): 3 for user in range(200, 230) for m in range(50, 60)}
    return ratings | {
        (u, m): rng.randint(1, 5) for u in range(9) for m in rng.sample(range(45), 7)
    }


def test_prunes_duplicate_user_pairs_without_changing_neighbors(
    spark, hot_above, crowd
):
    baseline_matrix = create_rating_matrix(spark, crowd)
    expected = nearest_neighbors(baseline_matrix, COSINE, 3, 4).collect()
    hot_above(25)
    stats_df = contender_stats(create_rating_matrix(spark, crowd), 3, 4)
    assert_same_rows(top_k_edges(COSINE.edges(stats_df), 3).collect(), expected)
    assert stats_df.count() < pair_stats(baseline_matrix, 4).count() / 2


def test_hash_collisions_are_not_treated_as_duplicate_users(spark, monkeypatch):
    monkeypatch.setattr(matrix_module, "_cell_hash", lambda: F.col("movie_id"))
    duplicates = {(user, 1): 3 for user in range(5)}
    collisions = {(user, 2): 3 + (user == 14) for user in range(10, 15)}
    deduped = create_rating_matrix(
        spark, duplicates | collisions
    ).without_surplus_copies(2)
    assert sorted(row.user_id for row in deduped.users().collect()) == [
        0,
        1,
        *range(10, 15),
    ]


def test_connecting_pairs_preserve_components_with_fewer_edges(spark, hot_above, crowd):
    hot_above(25)
    pairs = connecting_pairs(create_rating_matrix(spark, crowd), 6).collect()
    all_pairs = [
        row
        for row in reference_two_hop_paths([(*pair, 1) for pair in crowd])
        if row[2] >= 6
    ]
    users = group_movies_by_user(crowd)
    assert find_connected_components(users, pairs) == find_connected_components(
        users, all_pairs
    )
    assert len(pairs) < len(all_pairs) / 4


def test_salted_join_distributes_key_skewed_on_both_sides(spark, hot_above):
    hot_above(20)
    left_df = spark.range(600).selectExpr("IF(id < 200, 0, id) AS key", "id")
    (hot,) = find_hot_keys(left_df, ["key"])
    right_df = left_df.withColumnRenamed("id", "other")
    joined_df = salted_join(
        left_df, right_df, "key", left_hot=hot, right_hot=hot, expands=True
    )

    pairs = joined_df.select("id", "other", F.spark_partition_id()).collect()
    assert hot.hubs == {0: 200}
    assert len({pair[:2] for pair in pairs}) == len(pairs) == 200 * 200 + 400
    assert max(Counter(pair[2] for pair in pairs).values()) < len(pairs) / 4


def test_outer_join_rejects_right_side_salting(spark, hot_above):
    hot_above(1)
    df = spark.range(3).selectExpr("0L AS key")
    with pytest.raises(ValueError, match="inner"):
        salted_join(df, df, "key", "left", right_hot=find_hot_keys(df, ["key"])[0])


def test_group_positions_are_correct_for_hot_and_regular_groups(spark, hot_above):
    hot_above(100)
    sizes = {"big": 700, "large": 260, "small": 40}
    df = create_df(
        spark, [(g, n) for g, size in sizes.items() for n in range(size)], "team n"
    )
    (hot,) = find_hot_keys(df, ["team"])

    actual = with_group_position(df, "team", [F.desc("n")], hot).collect()
    assert hot.count == 2
    assert_same_rows(
        actual, [(g, n, s - n, s) for g, s in sizes.items() for n in range(s)]
    )


def test_queue_join_handles_multiple_pages_and_a_hot_queue(spark, hot_above):
    hot_above(20)
    requests = [(n, "all", n) for n in range(80)] + [(80, "few", 9), (81, "none", 3)]
    members = [("all", p, -p) for p in range(1, 71)] + [("few", 1, 5)]
    queues_df = create_df(spark, members, "queue position item")
    joined_df = join_top_queue_members(
        create_df(spark, requests, "who queue depth"), queues_df, "queue"
    )
    expected = [
        (w, q, p, i)
        for w, q, d in requests
        for key, p, i in members
        if key == q and p <= d
    ]
    assert_same_rows(joined_df.collect(), expected)


def test_top_n_per_group_is_exact_for_large_n(spark):
    df = spark.range(30_000).selectExpr("0 AS team", "id")
    top_df = top_n_per_group(df, ["team"], ["id"], 1_500)
    assert_same_rows(top_df.collect(), [(0, n, n + 1) for n in range(1_500)])
