"""Iterative algorithms on the rating graph and the nearest-neighbor graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmkin.operators.matrix import RatingMatrix
from filmkin.operators.similarity import USER_PAIR
from filmkin.operators.skew import (
    NO_HOT_KEYS,
    find_hot_keys,
    hot_key_threshold,
    look_up,
    salted_join,
)
from filmkin.workspace import materialize, materialize_counted, spill, spill_counted

DAMPING = 0.85
_PASSES_PER_CHECKPOINT = 5


def extract_dense_core(
    matrix: RatingMatrix, min_movies: int, min_raters: int
) -> RatingMatrix:
    """Return the largest submatrix in which every user and movie meets its minimum rating count."""
    previous_count = None
    while True:
        pruned = matrix.of_active_users(min_movies).of_shared_movies(min_raters)
        ratings, row_count = materialize_counted(pruned.ratings)
        matrix = matrix.with_ratings(ratings)
        if row_count in (0, previous_count):
            return matrix
        previous_count = row_count


def component_labels(edges: DataFrame) -> DataFrame:
    """Return ``(node, label)`` for every endpoint, labeling each component with one of its nodes.

    ``edges`` has two columns of 64-bit ids. Uses randomized contraction (Bögeholz, Brand and Todor,
    ICDE 2020): each pass merges every node into the node of its neighborhood with the smallest
    hash, reseeded per pass. The graph shrinks geometrically, so even a long chain takes a
    logarithmic number of passes. High-degree nodes are salted in every join.
    """
    graph, n_edges = spill_counted(edges.toDF("a", "b"))
    contractions = []
    while n_edges:
        may_be_skewed = n_edges > hot_key_threshold(edges.sparkSession)
        # A graph within the hot-key threshold is too small to justify a shuffle.
        graph = graph if may_be_skewed else graph.coalesce(1)
        endpoints = graph.selectExpr("explode(array(a, b)) AS node", "a", "b")
        hot_nodes = (
            find_hot_keys(endpoints, ["node"])[0] if may_be_skewed else NO_HOT_KEYS
        )
        node_mapping = spill(
            endpoints.selectExpr("node", "explode(array(a, b)) AS end")
            .groupBy("node")
            .agg(
                F.min_by("end", F.xxhash64(F.lit(len(contractions)), "end")).alias(
                    "label"
                )
            )
        )
        contractions.append((node_mapping, hot_nodes))
        for column in ("a", "b"):
            graph = salted_join(
                graph,
                node_mapping.toDF(column, f"new_{column}"),
                column,
                left_hot=hot_nodes,
            )
        graph, n_edges = spill_counted(
            graph.filter("new_a != new_b")
            .selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
            .distinct()
        )

    # Resolve the contractions in reverse order to keep all but the final joins small.
    labels = graph.toDF("node", "label").limit(0)
    for node_mapping, hot_nodes in reversed(contractions):
        next_labels = labels.toDF("label", "next")
        joined = salted_join(
            node_mapping, next_labels, "label", "left", left_hot=hot_nodes
        )
        labels = joined.selectExpr("node", "coalesce(next, label) AS label")
    return labels


def connected_components(users: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``(user_id, component_id, component_size)``; a component's id is its smallest user id."""
    connected_users = component_labels(edges.select(USER_PAIR)).toDF("user_id", "label")
    labels = materialize(
        users.join(connected_users, "user_id", "left").selectExpr(
            "user_id", "coalesce(label, user_id) AS label"
        )
    )
    components = labels.groupBy("label").agg(
        F.min("user_id").alias("component_id"), F.count("*").alias("component_size")
    )
    return look_up(labels, components, "label").drop("label")


def influence(users: DataFrame, neighbors: DataFrame, iterations: int) -> DataFrame:
    """Run PageRank on the nearest-neighbor graph and return ``(user_id, influence, chosen_by)``.

    Users without neighbors (dangling nodes) distribute their rank uniformly. Overlap is symmetric,
    so they have no incoming edges either and all share one rank, computed without a data scan.
    """
    users, n_users = materialize_counted(users.select("user_id"))
    adjacency_lists, n_sources = materialize_counted(
        neighbors.groupBy("user_id").agg(F.collect_list("neighbor_id").alias("chosen"))
    )
    dangling_fraction = 1 - n_sources / max(n_users, 1)

    base_rank = 1.0
    contributions = adjacency_lists.selectExpr(
        "user_id", "0D AS amount", "0L AS chosen_by"
    ).limit(0)
    for iteration in range(1, iterations + 1):
        current_rank = base_rank + DAMPING * F.coalesce("amount", F.lit(0.0))
        contributions = (
            adjacency_lists.join(contributions.hint("shuffle_hash"), "user_id", "left")
            .select((current_rank / F.size("chosen")).alias("amount"), "chosen")
            .select("amount", F.explode("chosen").alias("user_id"))
            .groupBy("user_id")
            .agg(F.sum("amount").alias("amount"), F.count("*").alias("chosen_by"))
        )
        base_rank = 1 - DAMPING + DAMPING * base_rank * dangling_fraction
        if iteration % _PASSES_PER_CHECKPOINT == 0:
            contributions = materialize(contributions)

    totals = users.join(contributions, "user_id", "left").fillna(
        {"amount": 0.0, "chosen_by": 0}
    )
    return totals.select(
        "user_id",
        (base_rank + DAMPING * F.col("amount")).alias("influence"),
        "chosen_by",
    )
