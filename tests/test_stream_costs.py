"""A micro-batch with 1% of users, spread across the id range, scans a fraction of each table."""

from collections import Counter

import pytest

from filmkin.models.factors import FactorModel
from filmkin.sources.store import Output
from filmkin.streaming import activity, recommend
from tests import sample
from tests.support import write_tables

USERS, BATCH = 20_000, 200
BATCH_PREDICATE = f"user_id % {USERS // BATCH} = 1"
POPULAR_MOVIE_ID = -7


def day_to_timestamp_sql(day_expr: str) -> str:
    return f"TIMESTAMP_NTZ '2023-01-01' + make_dt_interval(int({day_expr}))"


class SyntheticRatings:
    """Groups of four users who rate nine group-specific movies and a popular one over ten days."""

    def __init__(self, spark, folder, rows_read: Counter):
        self.tables = write_tables(folder, movie_lines=sample.tables()["movie_lines"])
        self.output = Output(spark, str(folder / "output"))
        self._rows_read = rows_read
        self.ratings = spark.range(10 * USERS).selectExpr(
            "id DIV 10 AS user_id",
            f"IF(id % 10 = 0, {POPULAR_MOVIE_ID}, id DIV 40 * 10 + id % 10) AS movie_id",
            "1D + pmod(hash(id), 4) AS rating",
            *(
                f"{day_to_timestamp_sql('id % 10')} AS {column}"
                for column in ("rated_at", "received_at")
            ),
        )
        self.revised = self.ratings.filter(
            f"{BATCH_PREDICATE} AND movie_id = {POPULAR_MOVIE_ID}"
        ).selectExpr(
            "user_id",
            "movie_id",
            "5D AS rating",
            *(
                f"{day_to_timestamp_sql('21')} AS {column}"
                for column in ("rated_at", "received_at")
            ),
        )
        self.requests = spark.range(USERS).selectExpr(
            "id AS request_id",
            "id AS user_id",
            f"{day_to_timestamp_sql('20')} AS requested_at",
        )

    def run(self, job, options=(), **input_dfs):
        """Append rows to the source tables, reset the rows-read counter and run the stream."""
        for table, df in input_dfs.items():
            df.write.parquet(f"{self.tables}/{table}.parquet", mode="append")
        self._rows_read.clear()
        return job(self.output.spark, self.tables, self.output.path, **dict(options))

    def assert_shares_read(self, **max_fractions: float) -> None:
        assert self._rows_read.keys() == max_fractions.keys()
        for table, count in self._rows_read.items():
            assert (
                0
                < count
                < max_fractions[table] * self.output.table(table).read().count()
            ), table


@pytest.fixture
def audience(spark, tmp_path, rows_read) -> SyntheticRatings:
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 2)
    return SyntheticRatings(session, tmp_path, rows_read)


def test_sessionization_read_cost(audience):
    audience.run(activity.stream_rating_sessions, ratings=audience.ratings)
    sessions_df = audience.run(
        activity.stream_rating_sessions, ratings=audience.revised
    )
    audience.assert_shares_read(sessions=0.08)
    assert sessions_df.count() == 10 * USERS + BATCH


def test_content_recommendation_read_cost(audience):
    for df in (audience.ratings, audience.revised):
        visitor_df = df.selectExpr(
            "user_id AS visitor_id", "pmod(movie_id, 50) AS movie_id", "rating"
        )
        audience.run(
            recommend.stream_recommend_content,
            {"length": 1},
            visitor_ratings=visitor_df,
        )
    audience.assert_shares_read(rating_sums=0.08)
    assert audience.output.table("recommendations").read_part(1).count() == BATCH


def test_request_serving_read_cost(audience):
    requests_df = audience.requests.filter(BATCH_PREDICATE)
    job = recommend.stream_serve_requests
    responses_df = audience.run(job, ratings=audience.ratings, rec_requests=requests_df)
    audience.assert_shares_read(lists=0.09)
    assert responses_df.filter("size(movie_ids) = 10").count() == BATCH


def test_attribution_read_cost(audience):
    served = audience.output.keyed_table(
        "served", "user_id", "movie_id", bucket_by="user_id"
    )
    served.replace(audience.ratings.select(served.key))
    job = activity.stream_attribute_ratings
    audience.run(job, ratings=audience.ratings, rec_requests=audience.requests)
    follow_ups_df = audience.run(job, ratings=audience.revised)
    audience.assert_shares_read(requests=0.09, ratings=0.08, served=0.08)
    assert follow_ups_df.filter("hits = 1").count() == BATCH


def test_refits_popular_movie_without_scanning_all_its_raters(audience):
    def make_initial_factors(key: str):
        counts_df = audience.ratings.groupBy(key).count().toDF(key, "n_ratings")
        return counts_df.selectExpr(
            "*", "0D AS bias", f"array(hash({key}) / 4e9) AS factors"
        )

    model = FactorModel(
        2.5, make_initial_factors("user_id"), make_initial_factors("movie_id")
    )
    audience.output.publish("trained", model.to_rows())
    options = {"days": 0, "start_from": f"{audience.output.path}/trained"}
    audience.run(recommend.stream_refresh_factors, options, ratings=audience.ratings)
    model_df = audience.run(
        recommend.stream_refresh_factors, options, ratings=audience.revised
    )
    # Each id lookup reads one page from each of two writes, and these users rated 4% of all movies.
    audience.assert_shares_read(known_ratings=0.15, model=0.25, equations=0.25)
    refit_counts_df = (
        audience.output.table("model").read_part(2).groupBy("kind").count()
    )
    assert dict(refit_counts_df.collect()) == {"user": BATCH, "movie": 1}
    assert model_df.filter(f"entity_id = {POPULAR_MOVIE_ID}").first().n_ratings == USERS
