"""Top-k vector search without materializing the query-target cross join.

Vectors are sparse: ``dims`` holds the indices and ``values`` the entries. Targets are partitioned
into shards and queries into blocks, both of bounded size. Each task multiplies one block by one
shard (a tile) and returns only the top-scoring pairs.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from filmkin.functions import kernels
from filmkin.functions.arrays import dot, total
from filmkin.operators.matrix import RatingMatrix
from filmkin.operators.paths import Links, Sum, fold_paths
from filmkin.operators.ranking import with_global_position, top_n_per_group
from filmkin.operators.skew import MAX_BROADCAST_KEYS, hot_key_threshold
from filmkin.workspace import materialize, materialize_counted, task_count

# Ratio of query block size to target shard size. The shard size is the hot key threshold.
_BLOCK_FACTOR = 4

# Below this many queries per block, the overhead outweighs the extra parallelism.
_SMALLEST_BLOCK = 250

# Maximum number of consecutive shards merged into one tile when a query scans a shard range.
_SHARDS_PER_VISIT = 16

TieOrder = Sequence[tuple[str, str]]
_BY_TARGET: TieOrder = (("target", "ascending"),)


def top_k_candidates(
    queries: DataFrame,
    targets: DataFrame,
    score: kernels.ScoreFunction,
    ties: TieOrder = _BY_TARGET,
) -> DataFrame:
    """Return ``(query, target, score, depth)`` candidates that include each query's top targets.

    ``queries`` holds ``(query, dims, values, depth)`` and ``targets`` holds ``(target, dims,
    values, size)``. A target represents ``size`` members with equal scores, and a query requests
    its top ``depth`` members; the returned ``depth`` is how many of them the target can supply.
    Results are per shard, so the caller must apply the global top-k. Scores have nine decimals.
    """
    targets, n_targets = materialize_counted(targets)
    queries, n_queries = materialize_counted(queries)
    shards = max(1, math.ceil(n_targets / hot_key_threshold(targets.sparkSession)))
    n_blocks = _block_count(queries.sparkSession, F.lit(n_queries), shards)
    return _match_tiles(
        queries.select(
            "*", n_blocks, F.expr(f"explode(sequence(0L, {shards - 1}L)) AS shard")
        ),
        targets.select(
            "*", n_blocks, F.expr(f"pmod(xxhash64(target), {shards}) AS shard")
        ),
        shards * n_queries,
        score,
        ties,
    )


def _block_count(spark: SparkSession, queries: Column, shards: int) -> Column:
    """Return a block count that bounds block size and, if worthwhile, gives 1-2 tiles per core."""
    min_blocks = F.ceil(queries / (_BLOCK_FACTOR * hot_key_threshold(spark)))
    tiles_per_shard = math.ceil(2 * spark.sparkContext.defaultParallelism / shards)
    parallel_blocks = F.least(F.ceil(queries / _SMALLEST_BLOCK), F.lit(tiles_per_shard))
    return F.greatest(min_blocks, parallel_blocks, F.lit(1)).alias("blocks")


def _match_tiles(
    queries: DataFrame,
    targets: DataFrame,
    most_visits: int,
    score: kernels.ScoreFunction,
    ties: TieOrder = _BY_TARGET,
) -> DataFrame:
    """Return the top matches per tile. Both inputs need a ``shard`` and its count of ``blocks``."""
    n_tasks = min(task_count(queries.sparkSession), 1 + most_visits // _SMALLEST_BLOCK)

    def group_by_tile(df: DataFrame, block_expr: str) -> GroupedData:
        # There can be as few tiles as cores, so assign them round-robin instead of by hash.
        task_id = F.expr(f"CAST((shard * blocks + block) % {n_tasks} AS int)")
        assigned = (
            df.withColumn("block", F.expr(block_expr))
            .withColumn("task", task_id)
            .drop("blocks")
        )
        # New attribute ids avoid ambiguous column references when both sides share lineage.
        aliased = assigned.toDF(*assigned.columns)
        return aliased.repartitionById(n_tasks, "task").groupBy(
            "task", "shard", "block"
        )

    best_in_tile = kernels.best_in_tile
    sort_keys = list(ties)
    query_type = dict(queries.dtypes)["query"]
    target_type = dict(targets.dtypes)["target"]
    return (
        group_by_tile(queries, "pmod(xxhash64(query), blocks)")
        .cogroup(group_by_tile(targets, "explode(sequence(0L, blocks - 1))"))
        .applyInArrow(
            lambda block, shard: best_in_tile(block, shard.sort_by(sort_keys), score),
            f"query {query_type}, target {target_type}, score double, depth bigint",
        )
    )


def top_targets_by_coverage(
    queries: DataFrame, targets: DataFrame, depth: int
) -> DataFrame:
    """Return each query's top targets by coverage as ``(query, target, score, rank)``.

    Coverage is the share of a target's weight that falls in the query's dimensions. Queries must
    have integer ids and all values equal to one. Targets are sharded by their largest dimensions,
    and a shard's scores are bounded by the sum of its per-dimension maximum shares. Each query
    gets a score threshold from the shard with the highest upper bound, then prunes the shards
    that cannot reach it. The result is exact.
    """
    shares_expr = "transform(`values`, x -> coalesce(try_divide(x, total), 0D))"
    sorted_shares = "sort_array(arrays_zip(shares, dims), false)"
    normalized = targets.withColumn("total", total("values")).withColumn(
        "shares", F.expr(shares_expr)
    )
    sort_keys = [
        F.expr(f"slice({sorted_shares}.dims, 1, 3)"),
        F.array_max("shares"),
        "target",
    ]
    targets = materialize(
        with_global_position(materialize(normalized), sort_keys).selectExpr(
            *targets.columns,
            "shares",
            "1L AS size",
            f"(position - 1) DIV {hot_key_threshold(targets.sparkSession)} AS shard",
        )
    )
    bounds, n_bounds = materialize_counted(_coverage_upper_bounds(queries, targets))
    shards = targets.select("shard").distinct().count()

    def search_shards(visits: DataFrame, *previous_results: DataFrame) -> DataFrame:
        shard_queries = visits.select("query", "shard").join(queries, "query")
        with_depth = shard_queries.withColumn("depth", F.lit(depth).cast("bigint"))
        matches = _visit(
            with_depth,
            targets.drop("shares"),
            shards,
            n_bounds,
            kernels.share_of_target,
        )
        scored = reduce(DataFrame.unionByName, previous_results, matches.drop("depth"))
        return top_n_per_group(scored, ["query"], [F.desc("score"), "target"], depth)

    initial_shards = materialize(
        top_n_per_group(bounds, ["query"], [F.desc("bound"), "shard"], 1)
    )
    top_matches = search_shards(initial_shards)
    if shards <= 1:
        return top_matches
    top_matches = materialize(top_matches)
    candidate_shards = (
        bounds.join(initial_shards, ["query", "shard"], "left_anti")
        .join(top_matches.filter(F.col("rank") == depth), "query", "left")
        .filter("score IS NULL OR bound * (1 + 1e-9) + 1e-9 >= score")
    )
    return search_shards(materialize(candidate_shards), top_matches.drop("rank"))


def _coverage_upper_bounds(queries: DataFrame, targets: DataFrame) -> DataFrame:
    """Return ``(query, shard, bound)``. Sentinel dimension -1 ensures every shard gets a bound."""
    dim_shares = "arrays_zip(array_append(dims, -1), array_append(shares, 0D))"
    max_shares = (
        targets.selectExpr("shard", f"inline({dim_shares}) AS (dim, share)")
        .groupBy(F.col("dim").alias("source"), F.col("shard").alias("target"))
        .agg(F.greatest(F.max("share"), F.lit(0.0)).alias("value"))
    )
    query_dims = queries.selectExpr(
        "query AS source", "explode(array_append(dims, -1)) AS target", "1D AS value"
    )
    bounds = fold_paths(
        Links.measure(query_dims), Links.measure(max_shares), {"bound": Sum("y")}
    )
    return bounds.selectExpr("source AS query", "target AS shard", "bound")


def _visit(
    visits: DataFrame,
    targets: DataFrame,
    shards: int,
    most_visits: int,
    score: kernels.ScoreFunction,
) -> DataFrame:
    """Match each query row against the targets in its ``shard``."""
    n_blocks = _block_count(visits.sparkSession, F.count("*"), max(shards, 1))
    block_counts = visits.groupBy("shard").agg(n_blocks)
    if shards <= MAX_BROADCAST_KEYS:
        block_counts = F.broadcast(block_counts)
    tile_inputs = visits.join(block_counts, "shard"), targets.join(
        block_counts, "shard"
    )
    return _match_tiles(*tile_inputs, most_visits, score)


def top_unrated_by_inner_product(
    matrix: RatingMatrix, users: DataFrame, movies: DataFrame, length: int
) -> DataFrame:
    """Return ``(user_id, movie_id, score, rank)`` for the top unrated movies by inner product.

    Both inputs have a dense ``vector``. A score is bounded by the norm of the user's vector times
    the movie's ``potential``, so movies are sharded by descending potential (Teflioudi, Gemulla
    and Mykytiuk, SIGMOD 2015). The first shard sets a score threshold for each user, and shards
    that cannot exceed it are pruned. The result is exact.
    """
    shard_size = hot_key_threshold(movies.sparkSession)
    vector_exprs = ("sequence(0, size(vector) - 1) AS dims", "vector AS `values`")
    targets, n_targets = materialize_counted(
        with_global_position(movies, [F.desc("potential"), "movie_id"]).selectExpr(
            "movie_id AS target",
            *vector_exprs,
            "1L AS size",
            "potential",
            f"(position - 1) DIV {shard_size} AS shard",
        )
    )
    shards = math.ceil(n_targets / shard_size)
    queries, n_queries = materialize_counted(
        users.join(matrix.users(), "user_id", "left").selectExpr(
            "user_id AS query",
            *vector_exprs,
            f"coalesce(n_movies, 0) + {length} AS depth",
        )
    )

    def find_unrated_matches(
        visits: DataFrame, candidates: DataFrame, n_shards: int
    ) -> DataFrame:
        matches = _visit(
            visits, candidates, n_shards, n_shards * n_queries, kernels.inner_product
        )
        return matrix.unseen(
            matches.selectExpr("query AS user_id", "target AS movie_id", "score")
        )

    def select_top_n(scored: DataFrame) -> DataFrame:
        return top_n_per_group(
            scored, ["user_id"], [F.desc("score"), "movie_id"], length
        )

    top_matches = select_top_n(
        find_unrated_matches(
            queries.withColumn("shard", F.lit(0).cast("bigint")), targets, 1
        )
    )
    if shards <= 1:
        return top_matches

    top_matches = materialize(top_matches)
    thresholds = top_matches.filter(F.col("rank") == length).selectExpr(
        "user_id AS query", "score AS at_least"
    )
    min_potential = F.try_divide(
        F.col("at_least") - 1e-9, F.sqrt(dot("values", "values"))
    )
    # Group users by cutoff shard and replicate them once for each batch of shards before it.
    cutoffs = _marks(shards)
    batch_id_expr = f"end * {shards}L + (shard - 1) DIV {_SHARDS_PER_VISIT}"
    visits = (
        queries.join(thresholds, "query", "left")
        .withColumn("needed", min_potential)
        .withColumn("end", _first_prunable_shard(targets, shards))
        .filter("end > 1")
        .withColumn(
            "shard", F.expr(f"explode(sequence(1L, end - 1, {_SHARDS_PER_VISIT}))")
        )
        .withColumn("shard", F.expr(batch_id_expr))
        .drop("needed", "end")
    )
    batched_targets = (
        targets.withColumn("end", F.explode(F.lit([*cutoffs, shards])))
        .filter("shard BETWEEN 1 AND end - 1")
        .withColumn("shard", F.expr(batch_id_expr))
        .drop("end")
    )
    return select_top_n(
        top_matches.drop("rank").unionByName(
            find_unrated_matches(visits, batched_targets, len(cutoffs))
        )
    )


def _marks(shards: int) -> list[int]:
    """Return geometrically spaced cutoff shards (ratio 1.25), a few dozen for any catalog."""
    cutoffs = {
        math.ceil(1.25**exponent)
        for exponent in range(math.ceil(math.log(shards, 1.25)) + 1)
    }
    return sorted(cutoff for cutoff in cutoffs if cutoff < shards)


def _first_prunable_shard(targets: DataFrame, shards: int) -> Column:
    """Return the first cutoff shard with maximum potential below ``needed``, else ``shards``."""
    cutoff_targets = targets.filter(F.col("shard").isin(*_marks(shards)))
    max_potentials = cutoff_targets.groupBy("shard").max("potential").collect()
    prunable_shards = (
        F.when(F.col("needed") > bound, shard)
        for shard, bound in sorted(max_potentials)
    )
    return F.coalesce(*prunable_shards, F.lit(shards))
