"""Fuzzy matching of user-entered titles to catalog titles within an edit distance of two.

Each normalized catalog title is split into eight equal segments. Two edits affect at most two of
them, so the other six appear unchanged in any match: those before the first edit as a prefix, those
after the second as a suffix, and those in between shifted by at most one position. Both sides
generate these *deletion signatures* (the ``remnant`` column) as blocking keys, and only titles that
share one are compared. A signature covers three quarters of a title, so a common word does not pair
unrelated titles, and long titles have no more signatures than short ones.
"""

from __future__ import annotations

from itertools import combinations, product

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmkin.operators.skew import find_hot_keys, look_up, salted_join, semi_join_on_key
from filmkin.workspace import run_concurrently, spill, spread

MAX_EDITS = 2

_SEGMENTS = 8

# Match a trailing year in parentheses, and any character that is not a letter or decimal digit.
_TRAILING_YEAR = r"\([0-9]{4}\) *\z"
_NON_ALPHANUMERIC = r"[^\p{L}\p{Nd}]"


def normalize_title(title: Column | str) -> Column:
    """Lowercase a title and strip accents, non-alphanumerics and a trailing year; null if empty."""

    def normalize_nfd(texts: pa.Array) -> pa.Array:
        return pc.utf8_normalize(texts, "NFD")

    decomposed = F.arrow_udf(normalize_nfd, "string")(
        F.regexp_replace(title, _TRAILING_YEAR, "")
    )
    return F.nullif(
        F.regexp_replace(F.lower(decomposed), _NON_ALPHANUMERIC, ""), F.lit("")
    )


def match_titles(queries: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the best-matching catalog movie to each ``(movie_id, title, ...)`` row.

    ``n_candidates`` counts the movies whose normalized title is within :data:`MAX_EDITS` of the
    row's. ``matched_id`` is the one with the fewest ``edits``; ties prefer the row's own
    ``movie_id``, then the smaller id. ``matched_id`` and ``edits`` are null if there is no
    candidate, such as when the normalized title is empty.
    """
    rows, movies = run_concurrently(
        queries.sparkSession,
        lambda: spill(
            queries.select(
                F.struct("*").alias("row"),
                "movie_id",
                normalize_title("title").alias("name"),
            )
        ),
        lambda: spill(
            catalog.select("movie_id", normalize_title("title").alias("near"))
        ),
    )
    title_groups = spill(
        movies.dropna()
        .groupBy("near")
        .agg(F.count("*").alias("n"), F.min("movie_id").alias("id"))
    )
    matches = (
        fuzzy_match_names(
            spill(rows.select("name").dropna().distinct()), title_groups.select("near")
        )
        .transform(spill)
        .transform(look_up, title_groups, "near")
        .groupBy("name")
        .agg(
            F.sum("n").alias("n_candidates"),
            F.min(F.struct("edits", "id")).alias("best"),
        )
    )
    matched = look_up(
        spill(look_up(rows, matches, "name", "left")), movies, "movie_id", "left"
    )
    input_id_is_best = F.levenshtein("name", "near", MAX_EDITS) == F.col("best.edits")
    return matched.select(
        "row.*",
        F.when(input_id_is_best, F.col("movie_id"))
        .otherwise(F.col("best.id"))
        .alias("matched_id"),
        "best.edits",
        F.coalesce("n_candidates", F.lit(0)).alias("n_candidates"),
    )


def fuzzy_match_names(query_names: DataFrame, catalog_names: DataFrame) -> DataFrame:
    """Return ``(name, near, edits)`` for catalog names within ``MAX_EDITS`` of each distinct query."""
    edits = F.levenshtein("name", "near", MAX_EDITS).alias("edits")
    return (
        candidates(query_names, catalog_names)
        .select("name", "near", edits)
        .filter("edits >= 0")
        .distinct()
    )


def candidates(query_names: DataFrame, catalog_names: DataFrame) -> DataFrame:
    """Return one ``(name, near)`` candidate pair per shared deletion signature.

    Every pair within :data:`MAX_EDITS` is included. Both inputs should be materialized.
    """
    catalog_sigs = spill(
        _deletion_signatures(catalog_names.toDF("name"), [0]).withColumnRenamed(
            "name", "near"
        )
    )
    query_sigs = spill(
        semi_join_on_key(
            _deletion_signatures(query_names.toDF("name"), [-1, 0, 1]),
            catalog_sigs,
            "remnant",
        )
    )
    (query_hot,), (catalog_hot,) = (
        find_hot_keys(side, ["remnant"]) for side in (query_sigs, catalog_sigs)
    )
    # Salts are derived from integer columns, so add a hash of each name.
    query_sigs = query_sigs.withColumn("of_name", F.xxhash64("name"))
    catalog_sigs = catalog_sigs.withColumn("of_near", F.xxhash64("near"))
    skew_kwargs = {"left_hot": query_hot, "right_hot": catalog_hot}
    return salted_join(
        query_sigs, catalog_sigs, "remnant", **skew_kwargs, expands=True
    ).select("name", "near")


def _deletion_signatures(names: DataFrame, length_deltas: list[int]) -> DataFrame:
    """Return ``(name, remnant)`` for each deleted segment pair and combination of length deltas."""
    # For adjacent segments, only the sum of their length deltas is distinguishable.
    variants = {
        (i, j, delta_i if j > i + 1 else 0, delta_i + delta_j)
        for i, j in combinations(range(_SEGMENTS), 2)
        for delta_i, delta_j in product(length_deltas, repeat=2)
    }
    variants_sql = ", ".join(f"struct{variant}" for variant in sorted(variants))

    def offset_expr(segment: str) -> str:
        return f"int((size - grown) * ({segment}) DIV {_SEGMENTS})"

    prefix = f"left(name, {offset_expr('i')})"
    middle = f"substr(name, {offset_expr('i + 1')} + shift + 1, {offset_expr('j')} - {offset_expr('i + 1')})"
    suffix = f"right(name, size - grown - {offset_expr('j + 1')})"
    return (
        spread(names, "name")
        .selectExpr("name", "length(name) AS size")
        .selectExpr("*", f"inline(array({variants_sql})) AS (i, j, shift, grown)")
        .filter("size > grown")
        .selectExpr(
            "name",
            f"xxhash64(size - grown, i, j, {prefix}, {middle}, {suffix}) AS remnant",
        )
    )
