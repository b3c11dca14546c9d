"""Published tables stay consistent after failed and replayed writes."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from filmkin.sources.store import KeyedTable, Table
from tests.support import create_df


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_failed_write_preserves_existing_rows_and_retry_replaces_them(spark, tmp_path):
    path = str(tmp_path / "table")
    assert not Table(spark, path).exists()
    original_df = Table(spark, path).replace(spark.range(3))
    with pytest.raises(PySparkException):
        Table(spark, path).replace(
            spark.range(100).filter(F.assert_true(F.col("id") < 90).isNull())
        )
    assert ids(Table(spark, path).read()) == [0, 1, 2]

    Table(spark, path).replace(spark.range(5, 7))
    assert ids(Table(spark, path).read()) == [5, 6]
    assert len(Table(spark, path).folders()) == 1
    assert ids(original_df) == [0, 1, 2]


def test_read_ignores_files_without_success_marker(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.append(spark.range(2), 0)
    no_marker = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}
    spark.range(9).write.options(**no_marker).parquet(
        str(tmp_path / "0000000001-part-stopped")
    )
    assert ids(table.read()) == [0, 1]

    table.append(spark.range(2, 3), 1)
    assert ids(table.read()) == [0, 1, 2]


def test_replayed_append_is_idempotent_and_returns_original_rows(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.append(spark.range(2), 0)
    assert ids(table.append(spark.range(50), 0)) == [0, 1]
    assert ids(table.read()) == [0, 1]


@pytest.mark.parametrize("file_format", ["parquet", "csv", "json"])
def test_edge_case_titles_round_trip(spark, tmp_path, file_format):
    titles = dict(
        enumerate([None, "", "  padded ", '"Open, \\', "two\nlines", "Émigré 映画"])
    )
    table = Table(spark, str(tmp_path), file_format)
    assert (
        dict(table.replace(create_df(spark, titles.items(), "id title")).collect())
        == titles
    )


def test_replace_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    for _ in range(2):
        Table(spark, str(tmp_path)).replace(spark.range(1))
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_reading_missing_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


@pytest.mark.parametrize(
    ("max_parts", "bucket_by"), [(2, None), (32, None), (2, "key")]
)
def test_upserts_and_deletes_match_dict_semantics(
    spark, tmp_path, max_parts, bucket_by
):
    def open_table():
        return KeyedTable(spark, str(tmp_path), ["key"], max_parts, bucket_by=bucket_by)

    expected = {1: "a", 2: "b", 3: "c"}
    open_table().replace(create_df(spark, expected.items(), "key value"))
    batches = [({2: "B", 4: "d"}, 1), ({1: "back"}, 4), ({2: None, 5: "e"}, 3)]
    for batch_id, (updates, deleted_key) in enumerate(batches, start=1):
        updates_df = create_df(spark, updates.items(), "key value")
        deletes_df = create_df(spark, [(deleted_key,)], "key")
        open_table().upsert(updates_df, batch_id, delete=deletes_df)
        assert (
            dict(open_table().upsert(updates_df.limit(0), batch_id).collect())
            == updates
        )
        expected.update(updates)
        del expected[deleted_key]
        assert sorted(map(tuple, open_table().read().collect())) == sorted(
            expected.items()
        )
        assert len(open_table().folders()) <= max_parts


def test_small_upserts_and_lookups_avoid_full_rewrites_and_scans(spark, tmp_path):
    def open_table(n_buckets: int):
        layout = {"bucket_by": "id", "buckets": n_buckets, "exclusive": True}
        return KeyedTable(spark, str(tmp_path), ["id"], max_parts=2, **layout)

    writer = open_table(4)
    writer.replace(spark.range(50_000).selectExpr("id", "xxhash64(id) AS value"))
    (base_folder,) = writer.folders()
    for n in range(3):
        writer.upsert(
            create_df(spark, [(n, -1)], "id value"),
            delete=create_df(spark, [(9 + n,)], "id"),
        )
    writer.upsert(writer.read().limit(0))

    reopened = open_table(99)
    assert reopened.folders() == writer.folders() and writer.folders()[0] == base_folder
    assert len(writer.folders()) == 2 and reopened.read().count() == 50_000 - 3
    assert ids(
        reopened.read_for(create_df(spark, [(1,), (1,), (9,), (77,), (-5,)], "id"))
    ) == [1, 77]
    single_key_df = reopened.read_for(create_df(spark, [(0,)], "id"))
    assert [tuple(row) for row in single_key_df.collect()] == [(0, -1)]
    assert len({Path(file).parent.name for file in single_key_df.inputFiles()}) == 1
