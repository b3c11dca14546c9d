"""Physical query plans have the properties needed to scale to large datasets."""

import re
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from filmkin.functions.numeric import round9
from filmkin.operators.collaborative import COSINE_FILTERING, STABLE_PEARSON, recommend
from filmkin.plans import ratings, similarity
from filmkin.plans.inputs import read_matrix
from filmkin.workspace import (
    CHECKPOINT_SETTING,
    new_folder,
    scratch,
    run_concurrently,
    spill,
)


def get_query_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("recipe", [COSINE_FILTERING, STABLE_PEARSON])
def test_recommenders_avoid_python_udfs_and_cross_joins(
    spark, odd_tables, capsys, recipe
):
    plan = get_query_plan(recommend(read_matrix(spark, odd_tables), recipe), capsys)
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan)
    assert "WindowGroupLimit" in plan


def test_rating_pairs_are_aggregated_without_shuffle(spark, odd_tables, capsys):
    plan = get_query_plan(similarity.cosine_similarity(spark, odd_tables), capsys)
    post_explode_plan = plan[: plan.index("Generate posexplode")]
    assert "HashAggregate" in post_explode_plan
    assert "Exchange" not in post_explode_plan


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, odd_tables, capsys):
    plan = get_query_plan(ratings.distinct_ratings(spark, odd_tables), capsys)
    assert "ReadSchema: struct<user_id:bigint,movie_id:bigint,rating:double>" in plan
    assert re.search(r"PushedFilters: \[[^]]*IsNotNull\(user_id\)", plan)


def mock_cluster_session(conf: dict) -> mock.Mock:
    session = mock.Mock()
    session.conf.get = conf.get
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_uses_configured_checkpoint_dir():
    session = mock_cluster_session({CHECKPOINT_SETTING: "hdfs:///shared"})
    assert new_folder(session).startswith("hdfs:///shared/")
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_folder(mock_cluster_session({}))


def test_scratch_deletes_only_tables_created_in_its_context(spark):
    def create_spill_file() -> Path:
        return Path(spill(spark.range(1)).inputFiles()[0].removeprefix("file:"))

    existing_file = create_spill_file()
    with scratch(spark):
        scratch_files = run_concurrently(spark, create_spill_file, create_spill_file)
        assert all(path.exists() for path in scratch_files)
    assert [
        path.exists() for path in (existing_file, *scratch_files, create_spill_file())
    ] == [1, 0, 0, 1]


def test_round9_matches_spark_round(spark):
    values_df = spark.range(-3_000, 3_000).selectExpr(
        "explode(array(id / 1024, id / 7, id * 1e15, id / 1e13)) AS value"
    )
    abs_error = F.abs(round9(F.col("value")) - F.round("value", 9))
    assert values_df.where(abs_error > 1e-15 * F.abs("value")).isEmpty()
