"""Helpers for running Python kernels on size-bounded Arrow batches in Spark tasks."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmkin.llm.columns import sanitize_text

# A kernel's arrays use roughly 15 times as much memory as its input text.
_TEXT_CHUNK_BYTES = 10 << 20

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SMALL_BATCH_BYTES = 2 << 20

Batches = Iterator[pa.RecordBatch]


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches sent to Python to about 2 MB, or one row if that is larger.

    Several copies of each batch and its result are held in the worker and in off-heap memory,
    where Spark cannot spill them. A limit already set on the session takes precedence.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is not None:
        yield
        return
    spark.conf.set(BATCH_BYTES_SETTING, _SMALL_BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.unset(BATCH_BYTES_SETTING)


def slice_by_bytes(values: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    """Return slices of about ``chunk_bytes`` bytes each, never splitting an individual string."""
    lengths = pc.binary_length(values).to_numpy()
    chunk_ids = (np.cumsum(lengths) - lengths) // chunk_bytes
    boundaries = [0, *np.flatnonzero(np.diff(chunk_ids)) + 1, len(values)]
    return map(slice, boundaries, boundaries[1:])


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield size-bounded slices of ``texts``, releasing unused memory to the OS after each one."""
    for chunk in slice_by_bytes(texts, _TEXT_CHUNK_BYTES):
        yield chunk
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()


def as_list(values: pa.Array) -> list:
    """Convert a string or binary array to a list, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def as_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Convert lists of at most ``width`` integers to a matrix with zero-padded rows."""
    matrix = np.zeros((len(vectors), width), np.int64)
    mask = np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix[mask] = vectors.flatten().to_numpy()
    return matrix


def map_values(
    kernel: Callable[[pa.Array], pa.Array], result_type: str, values: Column
) -> Column:
    """Apply ``kernel`` to a column as an Arrow UDF, producing one result per value."""
    broadcast = _broadcast_kernel(SparkSession.active(), kernel)

    def apply_to_values(batch: pa.Array) -> pa.Array:
        return broadcast.value(batch)

    return F.arrow_udf(apply_to_values, result_type)(values)


def map_texts(
    kernel: Callable[[pa.Array], pa.Array],
    result_type: str,
    text: Column | str = "text",
) -> Column:
    """Apply ``kernel`` to full texts as a scalar Arrow UDF, passing nulls as empty strings."""
    broadcast = _broadcast_kernel(SparkSession.active(), kernel)

    def apply_to_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [broadcast.value(texts[chunk]) for chunk in iter_text_slices(texts)]
        )

    return F.arrow_udf(apply_to_texts, result_type)(sanitize_text(text))


def map_batches(
    df: DataFrame, kernel: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``kernel`` to the Arrow batches of each partition."""
    broadcast = _broadcast_kernel(df.sparkSession, kernel)
    return df.mapInArrow(lambda batches: broadcast.value(batches), schema)


def _broadcast_kernel(spark: SparkSession, kernel: Callable) -> Broadcast:
    """Broadcast a kernel and its model, whose size must not depend on the data.

    Workers reuse broadcast values across tasks, so anything the kernel loads or caches is
    initialized once per worker and released when the worker moves on to another job.
    """
    # Extend PYTHONPATH so local-mode workers can import this package without installing it.
    environment = spark.sparkContext.environment
    root = str(Path(__file__).resolve().parents[2])
    existing_paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys([*existing_paths, root]))
    return spark.sparkContext.broadcast(kernel)
