"""Link 64-bit fingerprints by Hamming distance, using one BK-tree per shard.

If the bits are split into ``radius + 1`` blocks, two fingerprints within the radius match on at
least one block. Each fingerprint is therefore assigned to one bucket per block, and only those in
the same bucket need to be compared. Hot buckets are split recursively on their remaining bits,
which bounds bucket size without losing edges. Small buckets are combined into shards.
"""

from __future__ import annotations

import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmkin.llm.bktree import BKTree
from filmkin.llm.tasks import Batches, map_batches
from filmkin.operators.skew import MAX_BROADCAST_KEYS, find_hot_keys, hot_key_threshold
from filmkin.workspace import materialize_with, spill

# Search cost per node grows with tree size, so typical shards are kept small.
_NODES_PER_SHARD = 1024
_PROBE_BATCH_SIZE = 256


def find_hamming_edges(
    fingerprints: DataFrame, radius: int, max_broadcast_nodes: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Return ``(a, b)`` edges with the same connected components as all pairs within ``radius``.

    ``fingerprints`` must be materialized and have distinct, non-null ``fingerprint`` values.
    Each task reduces the pairs it finds to one edge per fingerprint. The trees are broadcast if
    they total at most ``max_broadcast_nodes`` nodes (16 bytes each); otherwise they are joined to
    the probes by shard without a broadcast hint.
    """
    if not 0 <= radius < 64:
        raise ValueError(f"the radius must be from 0 to 63 bits, not {radius}")
    bucketed, n_nodes = _assign_buckets(fingerprints.select("fingerprint"), radius)
    shard = F.pmod("bucket", F.lit(math.ceil(n_nodes / _NODES_PER_SHARD) or 1)).alias(
        "shard"
    )
    shards = bucketed.groupBy(shard).agg(F.collect_set("fingerprint").alias("nodes"))
    trees = spill(
        map_batches(
            shards,
            _build_trees,
            "shard bigint, nodes array<bigint>, slots array<bigint>",
        )
    )
    batch_start = F.explode(
        F.sequence(F.lit(1), F.size("nodes"), F.lit(_PROBE_BATCH_SIZE))
    )
    probes = trees.select("shard", "nodes", batch_start.alias("first")).select(
        "shard", F.slice("nodes", F.col("first"), _PROBE_BATCH_SIZE).alias("probes")
    )
    joined = probes.join(
        F.broadcast(trees) if n_nodes <= max_broadcast_nodes else trees, "shard"
    )
    return map_batches(joined, partial(_search_trees, radius), "a bigint, b bigint")


def _assign_buckets(fingerprints: DataFrame, radius: int) -> tuple[DataFrame, int]:
    """Return ``(fingerprint, bucket)`` rows with no hot buckets, and the row count."""
    # A bucket above this size still has more free bits than the radius, so it can be split.
    max_bucket_size = max(
        hot_key_threshold(fingerprints.sparkSession), 2 ** min(radius, 62)
    )
    pending = fingerprints.withColumn("mask", F.lit(0).cast("bigint"))
    n_rows = fingerprints.count()
    masks, n_pending, assigned = [0], n_rows, []
    while True:
        bucketed = _split_buckets(pending, masks, radius)
        n_rows += radius * n_pending
        hot_keys = find_hot_keys(bucketed, ["bucket"], max_bucket_size)[0]
        cold_rows, pending = hot_keys.split(bucketed, "bucket")
        assigned.append(cold_rows.drop("mask"))
        if not hot_keys:
            return reduce(DataFrame.unionByName, assigned), n_rows
        pending, metrics = materialize_with(
            pending.drop("bucket").distinct(),
            masks=F.collect_set("mask"),
            count=F.count("*"),
        )
        masks = list(metrics["masks"])
        n_pending = metrics["count"]


def _split_buckets(df: DataFrame, masks: list[int], radius: int) -> DataFrame:
    """Explode each row into sub-buckets, each adding one block of free bits to its ``mask``."""

    def format_child_masks(mask: int) -> str:
        free_bits = [np.int64(1) << bit for bit in range(64) if not mask >> bit & 1]
        blocks = (
            np.bitwise_or.reduce(free_bits[i :: radius + 1]) for i in range(radius + 1)
        )
        return ", ".join(f"{mask | int(block)}L" for block in blocks)

    map_entries = ", ".join(
        f"{mask}L, array({format_child_masks(mask)})" for mask in masks
    )
    return df.withColumn(
        "mask", F.expr(f"explode(map({map_entries})[mask])")
    ).withColumn("bucket", F.expr("xxhash64(mask, fingerprint & mask)"))


def _to_uint64(scalar: pa.ListScalar) -> np.ndarray:
    return scalar.values.to_numpy().view(np.uint64)


def _build_trees(batches: Batches) -> Batches:
    for batch in batches:
        slots = [BKTree.build(_to_uint64(nodes)).slots for nodes in batch["nodes"]]
        list_type = pa.list_(pa.int64())
        columns = [
            batch["shard"],
            batch["nodes"].cast(list_type),
            pa.array(slots, list_type),
        ]
        yield pa.record_batch(columns, ["shard", "nodes", "slots"])


def _search_trees(radius: int, batches: Batches) -> Batches:
    for batch in batches:
        union_find = _UnionFind()
        for probes, nodes, slots in zip(
            batch["probes"], batch["nodes"], batch["slots"]
        ):
            tree = BKTree(_to_uint64(nodes), slots.values.to_numpy())
            a, b = (
                side.view(np.int64) for side in tree.within(_to_uint64(probes), radius)
            )
            for pair in zip(a[a < b].tolist(), b[a < b].tolist()):
                union_find.join(*pair)
        members = list(union_find)
        endpoints = (members, [union_find.root(member) for member in members])
        yield pa.record_batch(
            [pa.array(side, pa.int64()) for side in endpoints], ["a", "b"]
        )


class _UnionFind(dict):
    """Disjoint-set forest that maps each non-root node to its parent."""

    def root(self, node: int) -> int:
        while (parent := self.get(node, node)) != node:
            self[node] = self.get(parent, parent)
            node = parent
        return node

    def join(self, a: int, b: int) -> None:
        a, b = sorted((self.root(a), self.root(b)))
        if a != b:
            self[b] = a
