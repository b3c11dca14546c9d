"""Looking up a thousand non-contiguous user IDs scans only a small fraction of much larger tables."""

import pytest
from pyspark.sql import functions as F

from filmkin.operators.matrix import RatingMatrix
from filmkin.operators.similarity import COSINE, similarity_graph
from filmkin.sources import store
from filmkin.sources.pushdown import IN_FILTER_SETTINGS, PAGE_ROWS
from filmkin.sources.store import Output
from filmkin.streaming.similarity import CosineGraph
from tests.support import create_df, count_scanned_rows


def test_lookup_scans_only_pages_with_requested_ids(spark, tmp_path, rows_read):
    table = Output(spark, str(tmp_path)).keyed_table(
        "rated", "user", "movie", bucket_by="user"
    )
    table.replace(
        spark.range(3_000_000).selectExpr("xxhash64(id DIV 30) AS user", "id AS movie")
    )
    keys_df = spark.range(0, 100_000, 100).select(F.xxhash64("id").alias("user"))
    actual = {row.movie for row in table.read_for(keys_df).collect()}
    assert actual == {movie for movie in range(3_000_000) if movie % 3_000 < 30}
    assert rows_read["rated"] < 0.04 * 3_000_000


@pytest.mark.parametrize(("most_ids", "share"), [(100, 0.1), (3, 1)])
def test_lookup_handles_extreme_missing_and_changed_ids_regardless_of_id_limit(
    spark, tmp_path, rows_read, monkeypatch, most_ids, share
):
    monkeypatch.setattr(store, "MAX_SOUGHT_IDS", most_ids)
    monkeypatch.setattr(store, "_IDS_PER_SCAN", 2)
    initial_values = {key: 0 for key in [-(2**63), 2**63 - 1, *range(-5_000, 5_000)]}
    table = Output(spark, str(tmp_path)).keyed_table(
        "values", "id", bucket_by="id", buckets=2
    )
    table.upsert(create_df(spark, initial_values.items(), "id value"))
    table.upsert(
        create_df(spark, [(7, 1), (9_999, 2)], "id value"),
        delete=create_df(spark, [(8,)], "id"),
    )
    keys_df = create_df(
        spark, zip([-(2**63), 2**63 - 1, -3, 7, 7, 8, 9_999, 10**12, None]), "id"
    )
    actual = sorted(map(tuple, table.read_for(keys_df).collect()))
    assert actual == [(-(2**63), 0), (-3, 0), (7, 1), (9_999, 2), (2**63 - 1, 0)]
    assert rows_read["values"] <= share * (len(initial_values) + 3)


def test_lookup_preserves_arrays_and_nulls_across_many_buckets(
    spark, tmp_path, rows_read
):
    movie_ids_expr = "IF(id % 7 = 0, NULL, slice(sequence(id, id + 40), 1, int(id % 41))) AS movie_ids"
    df = spark.range(100_000).selectExpr(
        "id", movie_ids_expr, "nullif(string(id % 3), '0') AS label"
    )
    table = Output(spark, str(tmp_path)).keyed_table(
        "lists", "id", bucket_by="id", buckets=200
    )
    table.replace(df)
    lookup_df = df.filter("id % 331 = 5")
    assert sorted(table.read_for(lookup_df).collect()) == lookup_df.collect()
    assert rows_read["lists"] <= PAGE_ROWS * lookup_df.count()


def test_similarity_micro_batch_scans_small_fraction_of_rows(
    spark, tmp_path, rows_read
):
    session = spark.newSession()
    for setting, value in IN_FILTER_SETTINGS.items():
        session.conf.set(setting, value)
    # Users form clusters of four, and everyone in a cluster rates the same ten movies.
    n_users, ratings_per_user = 200_000, 10
    ratings_df = session.range(n_users * ratings_per_user).selectExpr(
        "id DIV 10 AS user_id",
        "id DIV 40 * 10 + id % 10 AS movie_id",
        "hash(id) % 5D AS rating",
    )
    sampled_df = ratings_df.filter("user_id % 200 = 1 AND movie_id % 10 = 3")
    updates_df = sampled_df.withColumn("rating", F.lit(9.0))
    graph = CosineGraph(Output(session, str(tmp_path), exclusive=True), min_overlap=10)
    for batch_id, batch_df in enumerate([ratings_df, updates_df]):
        graph.update(graph.by_user.upsert(batch_df, batch_id), batch_id)

    assert updates_df.count() == 1_000
    id_counts = {
        "current_ratings": 1_000,
        "ratings_by_movie": 10_000,
        "similarities": 2_000,
    }
    assert all(
        0 < rows_read[table] < 1.25 * PAGE_ROWS * n for table, n in id_counts.items()
    )
    assert rows_read.total() < 0.15 * (2 * n_users * ratings_per_user + n_users * 3 / 2)
    expected_df = similarity_graph(RatingMatrix.of(graph.by_user.read()), COSINE, 10)
    actual_df = graph.edges.read()
    assert (
        actual_df.count() == n_users * 3 / 2
        and expected_df.exceptAll(actual_df).isEmpty()
    )


def test_filter_on_second_key_column_skips_most_rows_of_hot_user(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    table = Output(session, str(tmp_path)).keyed_table(
        "log", "user", "day", "id", bucket_by="user"
    )
    day_expr = "date_from_unix_date(int(id % 100)) AS day"
    df = session.range(100_000).selectExpr("7 AS user", day_expr, "id")
    for predicate in ("id < 50000", "id >= 50000"):
        table.upsert(df.filter(predicate))
    last_week_df = table.read().filter("day >= DATE '1970-04-04'")
    assert last_week_df.count() == 7_000 <= count_scanned_rows(last_week_df) < 7_500
