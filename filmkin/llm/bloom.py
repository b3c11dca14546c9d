"""Blocked Bloom filters (Putze, Sanders and Singler, WEA 2007), one per word length.

All bits for a key fall in one 64-bit block, so a lookup costs one memory read. The filters for all
lengths are concatenated, then built and queried one bounded segment of blocks at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmkin.llm.hashing import mix_bits
from filmkin.llm.tasks import Batches, map_batches

_BITS_SET_PER_KEY = 7


@dataclass(frozen=True)
class LengthBloomFilters:
    """Filter segment covering the blocks in ``stretch``; ``shards`` maps length to block range."""

    shards: Mapping[int, range]
    stretch: range
    blocks: np.ndarray | None = None

    @classmethod
    def plan(
        cls, key_counts: Mapping[int, int], bits_per_key: float, max_bytes: int
    ) -> Iterator[LengthBloomFilters]:
        """Yield empty segments of at most ``max_bytes``, sized from the key count per length."""
        lengths = sorted(key_counts)
        offsets = [
            0,
            *accumulate(math.ceil(key_counts[n] * bits_per_key / 64) for n in lengths),
        ]
        shards = [
            (length, range(*bounds))
            for length, bounds in zip(lengths, pairwise(offsets))
        ]
        for start in range(0, offsets[-1], max_bytes // 8):
            stop = min(start + max_bytes // 8, offsets[-1])
            overlapping = {
                n: shard
                for n, shard in shards
                if shard.start < stop and start < shard.stop
            }
            yield cls(overlapping, range(start, stop))

    def filled(self, keys_df: DataFrame) -> LengthBloomFilters:
        """Return a copy of this segment populated with the ``(length, key)`` rows that map to it."""
        filtered_df = keys_df.filter(
            F.col("length").between(min(self.shards), max(self.shards))
        )
        bitmasks_df = map_batches(
            filtered_df.select("length", "key"),
            self._marks,
            "block bigint, bits bigint",
        )
        block_indices, bitmasks = (
            bitmasks_df.groupBy("block").agg(F.bit_or("bits")).toArrow().columns
        )
        blocks = np.zeros(len(self.stretch), np.uint64)
        blocks[block_indices.to_numpy()] = bitmasks.to_numpy().view(np.uint64)
        return replace(self, blocks=blocks)

    def positives(self, length: int, keys: np.ndarray) -> np.ndarray:
        """Return the indices of keys that may be present. Each key maps to exactly one segment."""
        key_indices, block_indices, bitmasks = self._locate(length, keys)
        return key_indices[self.blocks[block_indices] & bitmasks == bitmasks]

    def _locate(
        self, length: int, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the key indices, block indices and bitmasks of keys that map to this segment."""
        shard = self.shards[length]
        hashes = mix_bits(keys)
        block_indices = (hashes % len(shard)).view(np.int64) + (
            shard.start - self.stretch.start
        )
        key_indices = np.flatnonzero(
            (block_indices >= 0) & (block_indices < len(self.stretch))
        )
        bit_hashes = mix_bits(hashes[key_indices])
        bitmasks = np.zeros(len(key_indices), np.uint64)
        for n in range(_BITS_SET_PER_KEY):
            bitmasks |= np.uint64(1) << (bit_hashes >> 6 * n & 63)
        return key_indices, block_indices[key_indices], bitmasks

    def _marks(self, batches: Batches) -> Batches:
        for batch in batches:
            lengths = batch["length"].to_numpy()
            keys = batch["key"].to_numpy().view(np.uint64)
            for length in np.unique(lengths):
                _, block_indices, bitmasks = self._locate(
                    length, keys[lengths == length]
                )
                yield pa.record_batch(
                    {"block": block_indices, "bits": bitmasks.view(np.int64)}
                )
