import os
from collections import Counter
from pathlib import Path

import pytest

from filmkin.operators.skew import HOT_KEY_SETTING
from filmkin.session import build_session
from filmkin.sources.store import KeyedTable
from tests import sample
from tests.support import count_scanned_rows, write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # A zone with daylight saving time exposes any job that does not treat times as UTC.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.driver.memory": "4g",
        "spark.sql.ui.explainMode": "simple",
    }
    session = build_session("filmkin tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder that holds the supplied tables at each scale."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    """Write small input tables with hot keys (a guest account, popular movies) and dirty data."""
    return write_tables(tmp_path_factory.mktemp("odd"), **sample.tables())


@pytest.fixture
def hot_above(spark):
    """Yield a setter for the hot key threshold, so that small inputs trigger skew handling."""
    yield lambda threshold: spark.conf.set(HOT_KEY_SETTING, threshold)
    spark.conf.unset(HOT_KEY_SETTING)


@pytest.fixture
def rows_read(monkeypatch) -> Counter:
    """Count the rows that the Parquet reader decodes during lookups, per table."""
    counts = Counter()
    original_lookup = KeyedTable._look_up

    def look_up_and_count(table, *args):
        counts[Path(table.path).name] += count_scanned_rows(
            rows := original_lookup(table, *args)
        )
        return rows

    monkeypatch.setattr(KeyedTable, "_look_up", look_up_and_count)
    return counts
