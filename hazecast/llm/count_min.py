"""A distributed count-min sketch, sharded so that it scales with the corpus (Cormode and Muthukrishnan, 2005).

Each key hashes to one *shard* and to one counter in each of that shard's `depth` rows. Every input *block* builds a
local sketch and shuffles its non-zero counters to their shards, packed into one row per shard. Each shard sums these
partial counts and returns to each block the merged values of only the counters that the block updated, which is enough
to estimate its keys. A hot key therefore costs only `depth` counters per block.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from hazecast.llm import arrays

KEYS_PER_SHARD = 1 << 19
# Counters saturate at this value, so an estimate is at least min(true count, MAX_COUNT).
MAX_COUNT = np.iinfo(np.uint16).max
_COUNTERS_SCHEMA = "block long, shard long, cells binary, counts binary"


def rehash(values: np.ndarray, seed: int) -> np.ndarray:
    """Rehash 64-bit values with a seed-dependent bijection, using the SplitMix64 constants."""
    result = values + np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64)
    result *= np.uint64(0xBF58476D1CE4E5B9)
    result ^= result >> 31
    result *= np.uint64(0x94D049BB133111EB)
    return result


def _serialize_counters(
    block_ids: np.ndarray,
    shard_ids: np.ndarray,
    offsets: np.ndarray,
    cells: np.ndarray,
    counts: np.ndarray,
) -> dict:
    capped_counts = np.minimum(counts, MAX_COUNT).astype(np.uint16)
    columns = {"block": block_ids.astype(np.int64), "shard": shard_ids.astype(np.int64)}
    return columns | {
        "cells": arrays.to_binary(cells, offsets),
        "counts": arrays.to_binary(capped_counts, offsets),
    }


def _merge_shard(parts: pa.Table) -> pa.Table:
    """Sum one shard's counters across blocks and return, for each block, its counters whose total exceeds 1."""
    cells, offsets = arrays.from_binary(parts["cells"], np.uint32)
    codes = pd.factorize(cells)[0]
    totals = np.bincount(codes, arrays.from_binary(parts["counts"], np.uint16)[0])[
        codes
    ]
    is_repeated = totals > 1
    ids = (parts[name].to_numpy() for name in ("block", "shard"))
    repeated_offsets = arrays.lengths_to_offsets(is_repeated)[offsets]
    return pa.table(
        _serialize_counters(
            *ids, repeated_offsets, cells[is_repeated], totals[is_repeated]
        )
    ).filter(np.diff(repeated_offsets) > 0)


@dataclass(frozen=True)
class CountMin:
    """Count-min sketch dimensions. With the defaults, about 3 in 100,000 keys that occur once are overestimated."""

    depth: int = 3
    width: int = 1 << 24
    n_shards: int = 1

    def __post_init__(self):
        if (
            min(self.n_shards, self.depth, self.width) < 1
            or self.depth * self.width > 2**32
        ):
            raise ValueError(
                "a sketch needs at least one shard, each with 1 to 2**32 counters"
            )

    def grown_for(self, n_keys: int, min_shards: int) -> "CountMin":
        """Return a copy with enough shards to keep the error rate and task size constant as `n_keys` grows."""
        return replace(
            self, n_shards=max(math.ceil(n_keys / KEYS_PER_SHARD), min_shards)
        )

    def merged_counters(self, blocks_df: DataFrame) -> DataFrame:
        """Return the merged counters that each block needs, given rows of a `block` ID and packed 64-bit `keys`.

        A block's rows should be contiguous, and its keys must fit in a task's memory.
        """

        def sketch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in arrays.group_batches_by_key(batches, ["block"]):
                sorted_addresses = np.sort(
                    self._addresses(arrays.from_binary(block["keys"], np.uint64)[0]),
                    axis=None,
                )
                address_offsets = arrays.run_offsets(sorted_addresses)
                addresses = sorted_addresses[address_offsets[:-1]]
                shard_offsets = arrays.run_offsets(addresses >> 32)
                ids = (
                    np.full(len(shard_offsets) - 1, block["block"][0].as_py()),
                    addresses[shard_offsets[:-1]] >> 32,
                )
                yield pa.record_batch(
                    _serialize_counters(
                        *ids,
                        shard_offsets,
                        addresses.astype(np.uint32),
                        np.diff(address_offsets)
                    )
                )

        sketches_df = blocks_df.select("block", "keys").mapInArrow(
            sketch_partition, _COUNTERS_SCHEMA
        )
        return sketches_df.groupBy("shard").applyInArrow(_merge_shard, _COUNTERS_SCHEMA)

    def estimates(self, keys: np.ndarray, counters: pa.Table) -> np.ndarray:
        """Return upper bounds on the global counts of a block's keys, given that block's `merged_counters`."""
        cells, offsets = arrays.from_binary(counters["cells"], np.uint32)
        shard_ids = np.repeat(
            counters["shard"].to_numpy().astype(np.uint64), np.diff(offsets)
        )
        counts_by_address = pd.Series(
            arrays.from_binary(counters["counts"], np.uint16)[0],
            shard_ids << 32 | cells,
        )
        counts_by_address = counts_by_address[~counts_by_address.index.duplicated()]
        counts = np.append(counts_by_address.to_numpy(), np.uint16(1))
        return np.minimum.reduce(
            [
                counts[counts_by_address.index.get_indexer(row)]
                for row in self._addresses(keys)
            ]
        )

    def _addresses(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's counter address in each sketch row, with the shard ID in the high 32 bits."""
        shard_bits = (rehash(keys, 0) >> 32) % self.n_shards << 32
        columns = (
            (rehash(keys, row + 1) >> 32) % self.width for row in range(self.depth)
        )
        return np.stack(
            [
                shard_bits + (row * self.width + column)
                for row, column in enumerate(columns)
            ]
        )
