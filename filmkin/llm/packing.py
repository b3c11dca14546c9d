"""Pack documents into training sequences by concatenating tokens and splitting them into windows.

The first pass tokenizes each partition and stores it as *runs* of consecutive documents. Prefix
sums of the per-partition token counts give each run an offset in a global token stream, and the
second pass splits that stream at multiples of the sequence length. Windows contained in one run
need no shuffle; only the fragments at either end of a run are shuffled and merged.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmkin.functions.arrays import collect_sorted_structs
from filmkin.llm.columns import evaluate_once, sanitize_text
from filmkin.llm.tasks import Batches, map_batches, slice_by_bytes, iter_text_slices
from filmkin.llm.tokenizer import ID_BYTES, Tokenizer, serialize_token_ids
from filmkin.operators.skew import enrich
from filmkin.workspace import spill

# Target run size. Roughly one in this many windows spans two runs.
_WINDOWS_PER_RUN = 64

# Keep row groups small: runs are large rows, and Spark reads thousands of Parquet rows per batch.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
}

_RUN_SCHEMA = (
    "partition bigint, before bigint, n_tokens bigint, token_ids binary, "
    "docs array<struct<doc_id: bigint, before: bigint, n_tokens: bigint>>"
)


def pack(
    docs: DataFrame, tokenizer: Tokenizer, *, length: int, end_id: int, pad_id: int = 0
) -> DataFrame:
    """Pack ``docs`` into sequences and return ``(sequence_id, n_tokens, token_ids, boundaries)``.

    Each row contributes the token ids of its ``text`` followed by ``end_id``, in input partition
    and row order. Sequences are numbered from 0 and all but the last are full. The last is
    padded to ``length`` unless its size is a power of two; ``n_tokens`` excludes padding.
    ``token_ids`` holds little-endian unsigned 32-bit integers.

    ``boundaries`` has one record per document segment: its ``offset`` and ``length`` in the
    sequence, the ``doc_id``, its token offset within the document (``start``) and the document's
    total token count (``doc_tokens``).

    A null or empty text contributes only ``end_id``, and a long text spans multiple sequences. Rows
    with a null or duplicate ``doc_id`` are packed normally. Other columns are ignored. Empty input
    returns an empty DataFrame.
    """
    if length < 1:
        raise ValueError(f"cannot cut sequences of {length} tokens")
    texts = docs.select(F.col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    encode = partial(_encode_runs, tokenizer, end_id, length)
    runs = spill(map_batches(texts, encode, _RUN_SCHEMA), _SMALL_ROW_GROUP_OPTIONS)
    runs_with_offsets = enrich(runs, _compute_partition_offsets(runs), "partition")
    merged = _merge_fragments(
        _split_into_windows(runs_with_offsets, length, complete=False)
    )
    padded = merged.withColumn("token_ids", _pad_token_ids(length, pad_id))
    return _split_into_windows(runs_with_offsets, length, complete=True).unionByName(
        padded
    )


def pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed ``sequences`` into one row per document segment, with its ``token_ids``."""

    def with_token_ids(boundary: Column) -> Column:
        start_byte = boundary["offset"] * ID_BYTES + 1
        n_bytes = boundary["length"] * ID_BYTES
        return boundary.withField(
            "token_ids", F.substring("token_ids", start_byte, n_bytes)
        )

    return sequences.select(
        "sequence_id", F.inline(F.transform("boundaries", with_token_ids))
    )


def _encode_runs(
    tokenizer: Tokenizer, end_id: int, length: int, batches: Batches
) -> Batches:
    """Tokenize one partition. ``before`` is a run's or document's token offset in the partition."""
    partition_id = TaskContext.get().partitionId()
    token_offset = 0
    for docs in (
        batch[part] for batch in batches for part in iter_text_slices(batch["text"])
    ):
        ids = pc.binary_join_element_wise(
            tokenizer.encode(docs["text"]), serialize_token_ids([end_id]), b""
        )
        for run in slice_by_bytes(ids, _WINDOWS_PER_RUN * length * ID_BYTES):
            token_counts = (
                pc.binary_length(ids[run]).to_numpy().astype(np.int64) // ID_BYTES
            )
            doc_records = pa.StructArray.from_arrays(
                [
                    docs["doc_id"][run],
                    token_offset + np.cumsum(token_counts) - token_counts,
                    token_counts,
                ],
                ["doc_id", "before", "n_tokens"],
            )
            yield pa.record_batch(
                {
                    "partition": [partition_id],
                    "before": [token_offset],
                    "n_tokens": [token_counts.sum()],
                    "token_ids": pc.binary_join(
                        _to_singleton_list_array(ids[run]), b""
                    ),
                    "docs": _to_singleton_list_array(doc_records),
                }
            )
            token_offset += token_counts.sum()


def _to_singleton_list_array(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _compute_partition_offsets(runs: DataFrame) -> DataFrame:
    """Return global token offsets as ``(partition, shift)``, collecting one total per partition."""
    totals = runs.groupBy("partition").sum("n_tokens").toArrow().sort_by("partition")
    partition_ids, token_counts = (column.to_numpy() for column in totals.columns)
    offsets = pa.table(
        {"partition": partition_ids, "shift": np.cumsum(token_counts) - token_counts}
    )
    return runs.sparkSession.createDataFrame(offsets)


def _split_into_windows(runs: DataFrame, length: int, complete: bool) -> DataFrame:
    """Return each run's full windows if ``complete``, otherwise the fragments at its ends."""
    run_start = F.col("shift") + F.col("before")

    def overlap(
        window_id: Column, start: Column, size: Column
    ) -> tuple[Column, Column]:
        """Return the global offset and length of a token range's overlap with a window."""
        overlap_start = F.greatest(start, window_id * length)
        return (
            overlap_start,
            F.least(start + size, (window_id + 1) * length) - overlap_start,
        )

    def build_boundary(window_id: Column, doc: Column) -> Column:
        doc_start = F.col("shift") + doc["before"]
        overlap_start, size = overlap(window_id, doc_start, doc["n_tokens"])
        return F.struct(
            (overlap_start % length).alias("offset"),
            size.alias("length"),
            doc["doc_id"].alias("doc_id"),
            (overlap_start - doc_start).alias("start"),
            doc["n_tokens"].alias("doc_tokens"),
        )

    def build_window(window_id: Column, ids: Column) -> Column:
        overlap_start, size = overlap(window_id, run_start, F.col("n_tokens"))
        window_docs = F.filter(
            "docs", lambda doc: build_boundary(window_id, doc)["length"] > 0
        )
        return F.struct(
            window_id.alias("sequence_id"),
            size.alias("n_tokens"),
            F.substring(
                ids, (overlap_start - run_start) * ID_BYTES + 1, size * ID_BYTES
            ).alias("token_ids"),
            F.transform(window_docs, lambda doc: build_boundary(window_id, doc)).alias(
                "boundaries"
            ),
        )

    window_ids = F.expr(
        f"sequence((shift + before) DIV {length}, (shift + before + n_tokens - 1) DIV {length})"
    )
    selected_ids = F.filter(
        window_ids,
        lambda window_id: (
            overlap(window_id, run_start, F.col("n_tokens"))[1] == length
        )
        == complete,
    )
    windows = evaluate_once(
        F.col("token_ids"),
        lambda ids: F.transform(selected_ids, lambda n: build_window(n, ids)),
    )
    return runs.select(F.inline(windows))


def _merge_fragments(fragments: DataFrame) -> DataFrame:
    """Reassemble sequences that span multiple runs. Boundary records sort by their offset."""
    grouped = fragments.groupBy("sequence_id").agg(
        F.sum("n_tokens").alias("n_tokens"),
        collect_sorted_structs("boundaries", "token_ids").alias("parts"),
    )
    token_ids = F.aggregate(
        "parts.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return grouped.select(
        "sequence_id",
        "n_tokens",
        token_ids.alias("token_ids"),
        F.flatten("parts.boundaries").alias("boundaries"),
    )


def _pad_token_ids(length: int, pad_id: int) -> Column:
    padded = F.rpad(
        "token_ids", length * ID_BYTES, F.lit(serialize_token_ids([pad_id]))
    )
    return F.when(F.bit_count("n_tokens") == 1, F.col("token_ids")).otherwise(padded)
