"""Run streaming queries with exactly-once semantics across restarts.

Spark's checkpoint, kept in the job's output folder, records which files make up each batch. Every
table write is tagged with the batch number and is idempotent, so a batch replayed after a restart
only completes its missing writes. To resume, run the job with the same output folder.

Lookup tables are bucketed and sorted, so that a batch reads only the Parquet pages that contain its
keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from filmkin.sources.pushdown import IN_FILTER_SETTINGS
from filmkin.sources.store import KeyedTable, Output, Table
from filmkin.sources.tables import empty_df, schema_of
from filmkin.workspace import PARTITIONS_SETTING, scratch, task_count

# State has a row per rating and would not fit in the executor heap, so use RocksDB. Checkpoint only
# the changelog, and disable row count tracking, which costs an extra read per key.
_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_ROCKSDB_SETTINGS = {
    f"{_STATE_STORE}.providerClass": _ROCKSDB,
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Pace:
    """Batch size and trigger interval for a file stream.

    Without ``every``, the stream processes the available files and terminates. With an interval
    such as ``"1 minute"``, it polls for new files until it is stopped.
    """

    files_per_batch: int = 1_000
    every: str | None = None

    def reader(self, spark: SparkSession, schema: str) -> DataStreamReader:
        """Return a stream reader with ``schema``, limited to ``files_per_batch`` per trigger."""
        return spark.readStream.schema(schema).option(
            "maxFilesPerTrigger", self.files_per_batch
        )


@dataclass(frozen=True)
class StreamSpec:
    """A streaming DataFrame, a handler for each batch's updated rows, and its Spark settings."""

    rows: DataFrame
    on_batch: Callable[[DataFrame, int], object]
    settings: Mapping[str, str] = field(default_factory=dict)

    def take(self, batch: DataFrame, number: int) -> None:
        """Process one micro-batch and clean up its intermediate tables."""
        with scratch(batch.sparkSession):
            self.on_batch(batch, number)


def stream_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    trigger_config: Pace,
    **extra_columns: str,
) -> DataFrame:
    """Stream ``<tables_dir>/<name>.parquet``, either a single file or a landing directory."""
    # The file source accepts a single file only if its path is a glob pattern.
    return trigger_config.reader(spark, schema_of(name, **extra_columns)).parquet(
        f"{tables_dir}/{{{name}.parquet}}"
    )


def run(output: Output, trigger_config: Pace, **streams: StreamSpec) -> None:
    """Run the named streams concurrently until all have finished or one has failed."""
    trigger = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    state_settings = {**_ROCKSDB_SETTINGS, PARTITIONS_SETTING: task_count(output.spark)}
    queries = []
    try:
        with _default_settings(output.spark, IN_FILTER_SETTINGS):
            for name, stream in streams.items():
                writer = stream.rows.writeStream.outputMode("update").trigger(**trigger)
                writer = writer.option(
                    "checkpointLocation", f"{output.path}/checkpoints/{name}"
                )
                # A query captures the session settings when it starts.
                with _default_settings(
                    output.spark, {**state_settings, **stream.settings}
                ):
                    queries.append(writer.foreachBatch(stream.take).start())
            # Poll every query in turn so that the first failure is raised.
            while not all([query.awaitTermination(1) for query in queries]):
                pass
    finally:
        for query in queries:
            query.stop()


def record(table: Table | KeyedTable, batch: DataFrame, number: int) -> DataFrame:
    """Append or upsert a batch exactly once, and return its rows as stored.

    Derive downstream tables from the returned rows: they can be read repeatedly, and
    they are the same when the batch is replayed.
    """
    if number <= table.last_number():
        # Stateful operators commit their state only when the batch is fully consumed.
        batch.write.format("noop").mode("append").save()
    write = table.upsert if isinstance(table, KeyedTable) else table.append
    return write(batch, number)


def read_or_empty(table: Table | KeyedTable, schema: str) -> DataFrame:
    """Read the table, or return an empty DataFrame if no batch has been written yet."""
    return table.read() if table.exists() else empty_df(table.spark, schema)


def read_rows_for_batch(table: KeyedTable, batch: DataFrame, schema: str) -> DataFrame:
    """Look up a stored batch's keys in a bucketed table, reading only the matching pages."""
    return table.read_for(batch) if table.exists() else empty_df(table.spark, schema)


@contextmanager
def _default_settings(
    spark: SparkSession, defaults: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for settings that are not already set on the session."""
    unset = [setting for setting in defaults if spark.conf.get(setting, None) is None]
    for setting in unset:
        spark.conf.set(setting, defaults[setting])
    try:
        yield
    finally:
        for setting in unset:
            spark.conf.unset(setting)
