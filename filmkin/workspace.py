"""Spark session helpers for intermediate results, partitioning and concurrent steps.

Reused intermediate results are written to the folder configured by
``spark.checkpoint.dir``, so losing an executor never loses more than its running tasks.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache, partial
from threading import Lock
from typing import Any, NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_SETTING = "spark.checkpoint.dir"
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

_PINNED_TASKS_PER_CORE = 2


class _StorageContext(NamedTuple):
    folder: str | None = None
    tables_only: bool = False


_storage_context = ContextVar("place", default=_StorageContext())


def shared_folder(spark: SparkSession) -> str:
    """Return the session's shared folder, setting the checkpoint directory if it is unset.

    Only a local session may fall back to a temporary folder: on a cluster no other machine
    could read it.
    """
    context = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if context.getCheckpointDir() is None:
        if not configured_dir and not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        context.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="filmkin-"))
    return configured_dir or context.getCheckpointDir()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path on any storage Spark supports."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def new_folder(spark: SparkSession) -> str:
    """Return an unused path inside the shared folder."""
    parent = _storage_context.get().folder or shared_folder(spark).rstrip("/")
    return f"{parent}/filmkin-{uuid.uuid4().hex}"


@contextmanager
def confined_to(folder: str, tables_only: bool = True) -> Iterator[None]:
    """Write the block's intermediate results to ``folder``, so they can be deleted together.

    The checkpoint directory is session-wide, so ``tables_only`` uses Parquet tables instead.
    """
    token = _storage_context.set(_StorageContext(folder, tables_only))
    try:
        yield
    finally:
        _storage_context.reset(token)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the tables spilled in the block on exit. They must not be read afterwards."""
    folder = new_folder(spark)
    try:
        with confined_to(folder, _storage_context.get().tables_only):
            yield
    finally:
        _delete_folder(spark, folder)


class IterationTables:
    """Intermediate tables of a loop where each iteration reads only the previous one's output."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._previous: str | None = None

    @contextmanager
    def next(self) -> Iterator[None]:
        """Scope one iteration, then delete the tables spilled by the previous one."""
        folder = new_folder(self._spark)
        with confined_to(folder, _storage_context.get().tables_only):
            yield
        if self._previous:
            _delete_folder(self._spark, self._previous)
        self._previous = folder


def _delete_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.delete(hadoop_path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly compute ``rows`` and return them backed by a reliable checkpoint."""
    if _storage_context.get().tables_only:
        return spill(rows)
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_with(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and evaluate aggregate ``metrics`` over them in the same pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_columns)), observation.get


def materialize_counted(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count them in the same pass."""
    materialized, metrics = materialize_with(rows, count=F.count("*"))
    return materialized, metrics["count"]


def spill(rows: DataFrame, options: Mapping[str, Any] | None = None) -> DataFrame:
    """Eagerly compute ``rows`` and return them backed by a Parquet table in the shared folder.

    Unlike a checkpoint, a table is compressed, supports column pruning, and resets the plan's size
    estimate. Iterative self-joins need that reset, because the estimate would otherwise compound
    with every iteration.
    """
    path = new_folder(rows.sparkSession)
    rows.write.options(**options or {}).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def spill_counted(rows: DataFrame) -> tuple[DataFrame, int]:
    """Spill ``rows`` and count them. The count reads only the Parquet footers."""
    spilled = spill(rows)
    return spilled, spilled.count()


def task_count(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, with a minimum of one per core.

    Spark's default of 200 is meant for a cluster, so local sessions use it only if explicitly set.
    """
    configured_partitions = spark.conf.get(
        PARTITIONS_SETTING, "1" if _is_local(spark) else "200"
    )
    return max(int(configured_partitions), spark.sparkContext.defaultParallelism)


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` before a stage that expands each row into tens of rows.

    Adaptive query execution sizes partitions by bytes and would leave cores idle, so a small
    partition count is pinned. A large count is an upper bound that AQE may still coalesce.
    """
    spark = rows.sparkSession
    n_partitions = task_count(spark)
    should_pin = (
        n_partitions <= _PINNED_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    )
    return (
        rows.repartition(n_partitions, *keys) if should_pin else rows.repartition(*keys)
    )


def lazy_once(step: Callable[[], Any]) -> Callable[[], Any]:
    """Return a lazy, thread-safe, memoized ``step`` bound to the current storage context."""
    lock = Lock()
    cached_step = cache(partial(copy_context().run, step))

    def get_result() -> Any:
        with lock:
            return cached_step()

    return get_result


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> tuple[Any, ...]:
    """Run independent steps concurrently to keep executors busy, and return their results.

    If a step fails, its error is raised after all steps have finished.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        targets = (inheritable_thread_target(spark)(step) for step in steps)
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return tuple(future.result() for future in futures)
