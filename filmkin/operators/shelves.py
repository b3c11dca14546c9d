"""Re-ranking of recommendation lists for per-user diversity and fair exposure across movies.

Lists are rows ``(user_id, rank, movie_id, score, support)``, of bounded length for each user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from filmkin.functions.arrays import empty_if_null, collect_sorted_structs
from filmkin.functions.numeric import round9, safe_ratio
from filmkin.operators.blocks import enrich_lists
from filmkin.operators.ranking import top_n_per_group
from filmkin.operators.skew import HotKeys, find_hot_keys, salted_join
from filmkin.sources.store import Output
from filmkin.workspace import IterationTables, scratch, spill

_OFFER = ["user_id", "movie_id", "old_rank", "score", "support"]


def diversify(
    lists: DataFrame, catalog: DataFrame, length: int, penalty: float
) -> DataFrame:
    """Re-rank each list for genre diversity, keeping up to ``length`` movies.

    Uses maximal marginal relevance (Carbonell and Goldstein, SIGIR 1998). Each step selects the
    movie with the highest ``gain``: its score minus ``penalty`` times the maximum Jaccard index
    between its genres and those of any selected movie. Ties go to the better ``old_rank``.

    Returns ``(user_id, rank, movie_id, old_rank, score, gain)``.
    """

    def make_entry(item: Column, loss: Column) -> Column:
        """Build a struct that sorts by ascending loss, so the best entry comes first."""
        return F.struct(loss.alias("loss"), item.alias("of"))

    def apply_penalty(selected: Column, candidate: Column) -> Column:
        genres_a = selected["of"]["genre_ids"]
        genres_b = candidate["of"]["genre_ids"]
        jaccard = safe_ratio(
            F.size(F.array_intersect(genres_a, genres_b)),
            F.size(F.array_union(genres_a, genres_b)),
        )
        loss = round9(penalty * jaccard - candidate["of"]["score"])
        return make_entry(candidate["of"], F.greatest(candidate["loss"], loss))

    def rerank_remaining(entries: Column, n_selected: Column) -> Column:
        """Rescore the unselected entries against the last selected one and sort them again."""
        remaining = F.slice(entries, n_selected + 1, F.size(entries))
        rescored = F.transform(
            remaining,
            lambda candidate: apply_penalty(entries[n_selected - 1], candidate),
        )
        return F.concat(F.slice(entries, 1, n_selected), F.sort_array(rescored))

    movie = F.struct(
        "rank", "movie_id", "score", empty_if_null("genre_ids").alias("genre_ids")
    )
    entries = collect_sorted_structs(
        round9(-F.col("score")).alias("loss"), movie.alias("of")
    )
    reranked = F.aggregate(
        F.sequence(F.lit(1), F.lit(length)), F.col("entries"), rerank_remaining
    )
    return (
        enrich_lists(lists, catalog.select("movie_id", "genre_ids"), "movie_id")
        .groupBy("user_id")
        .agg(entries.alias("entries"))
        .select(
            "user_id", F.posexplode(F.slice(reranked, 1, length)).alias("place", "pick")
        )
        .selectExpr(
            "user_id",
            "place + 1 AS rank",
            "pick.of.movie_id",
            "pick.of.rank AS old_rank",
            "pick.of.score",
            "0D - pick.loss AS gain",
        )
    )


def allocate_with_capacity(
    lists: DataFrame, per_user: int, per_movie: int
) -> DataFrame:
    """Allocate recommendations subject to per-user and per-movie capacity limits.

    The result matches a greedy pass over all offers (user-movie candidates) from best to worst,
    accepting each if its user and movie both have capacity. Deferred acceptance (Gale and Shapley,
    1962) computes this in parallel: users claim their best pending offers, and a movie at capacity
    rejects all lower-priority ones. A claim is final if the movie also has capacity for all its
    higher-priority offers. Each iteration saves the final claims and carries over only the
    unresolved offers.

    Returns ``(user_id, rank, movie_id, old_rank, score, support)`` for the accepted offers.
    """
    capacities = {"user_room": F.lit(per_user), "movie_room": F.lit(per_movie)}
    allocations = Output(lists.sparkSession, exclusive=True).table("grants")
    with scratch(lists.sparkSession):
        offers = spill(lists.withColumn("old_rank", F.col("rank")).select(_OFFER))
        (hot_movies,) = find_hot_keys(offers, ["movie_id"])
        iterations = IterationTables(lists.sparkSession)
        with iterations.next():
            evaluated = _judged(offers.withColumns(capacities), hot_movies, per_movie)
        while not evaluated.filter("claimed AND refused").isEmpty():
            allocations.append(evaluated.filter("claimed AND safe").select(_OFFER))
            with iterations.next():
                evaluated = _judged(_pending_offers(evaluated), hot_movies, per_movie)
        allocations.append(evaluated.filter("claimed").select(_OFFER))
    ranked = allocations.read().withColumn(
        "rank", F.row_number().over(_user_rank_window())
    )
    return ranked.select("user_id", "rank", *_OFFER[1:])


def _user_rank_window() -> WindowSpec:
    return Window.partitionBy("user_id").orderBy("old_rank")


def _judged(offers: DataFrame, hot: HotKeys, per_movie: int) -> DataFrame:
    """Add the ``claimed``, ``refused`` and ``safe`` (cannot be rejected) flags to each offer."""
    priority = F.struct(
        (-F.col("score")).alias("a"), (-F.col("support")).alias("b"), "user_id"
    )
    is_claimed = F.row_number().over(_user_rank_window()) <= F.col("user_room")
    offers = spill(offers.withColumn("claimed", is_claimed))
    # A movie's capacity cutoffs depend only on its top claimed and top unclaimed offers.
    cutoffs = (
        top_n_per_group(offers, ["movie_id", "claimed"], [priority], per_movie)
        .groupBy("movie_id", "movie_room")
        .agg(
            collect_sorted_structs(priority.alias("priority"), "claimed").alias("best")
        )
        .selectExpr(
            "movie_id",
            "get(best, movie_room - 1).priority AS last_offer",
            "get(filter(best, offer -> offer.claimed), movie_room - 1).priority AS last_claim",
            "size(filter(slice(best, 1, movie_room), offer -> offer.claimed)) AS given",
        )
    )
    flags = {
        "safe": F.isnull("last_offer") | (priority <= F.col("last_offer")),
        "refused": F.isnotnull("last_claim") & (priority > F.col("last_claim")),
    }
    evaluated = salted_join(offers, cutoffs, "movie_id", left_hot=hot).withColumns(
        flags
    )
    return spill(evaluated.drop("last_offer", "last_claim"))


def _pending_offers(evaluated: DataFrame) -> DataFrame:
    """Return the unresolved offers, with capacities reduced by the final claims.

    Once a user has enough safe offers to fill their capacity, lower-ranked offers are pruned.
    """
    prior_safe_count = F.count_if("safe").over(_user_rank_window()) - F.col(
        "safe"
    ).cast("int")
    allocated_count = F.count_if(F.expr("claimed AND safe")).over(
        Window.partitionBy("user_id")
    )
    return (
        evaluated.withColumns(
            {"safe_before": prior_safe_count, "received": allocated_count}
        )
        .filter("NOT refused AND NOT (claimed AND safe) AND safe_before < user_room")
        .selectExpr(
            *_OFFER,
            "int(user_room - received) AS user_room",
            "movie_room - given AS movie_room",
        )
    )
