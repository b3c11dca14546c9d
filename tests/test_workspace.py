"""Test that loops and commands clean up intermediate tables in the shared directory."""

from pathlib import Path

import pytest

from filmkin.sources.store import Output
from filmkin.workspace import IterationTables, confined_to, spill
from tests.support import SimulatedJobFailure, run_command


def test_loop_retains_only_tables_from_last_completed_iteration(spark, tmp_path):
    df = spark.range(1, numPartitions=1)
    iteration_tables = IterationTables(spark)
    with confined_to(str(tmp_path), tables_only=False):
        for _ in range(3):
            with iteration_tables.next():
                df = spill(df.selectExpr("id + 1 AS id"))
        with pytest.raises(SimulatedJobFailure), iteration_tables.next():
            raise SimulatedJobFailure
    assert len(list(tmp_path.iterdir())) == 1
    assert df.first().id == 3


def test_command_writes_output_and_removes_intermediate_tables(spark, tmp_path, capsys):
    Path(tmp_path, "ratings").write_text("1 2 3.5\nno rating\n")
    output = Output(spark, str(tmp_path / "output"))
    shared_dir = tmp_path / "shared"
    with confined_to(str(shared_dir), tables_only=False):
        run_command(output, "load-ratings", tmp_path, "--show", "1")
    assert "3.5" in capsys.readouterr().out
    assert list(shared_dir.iterdir()) == []
    assert output.table("ratings").read().first().rating == 3.5
