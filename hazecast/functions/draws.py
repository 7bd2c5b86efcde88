"""Deterministic random sampling based only on a seed and a row's key columns.

`rand` depends on partitioning, so a retried task could produce different values. Hashes are stable across retries.
"""

import math
import random
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(seed: int, salt: str, key_cols: Sequence[str]) -> Column:
    """Hash each row's key to a uniformly distributed 64-bit integer. Different salts give independent values."""
    return F.xxhash64(F.lit(f"{seed}/{salt}"), *key_cols)


def uniform(hash_col: Column) -> Column:
    """Convert a `seeded_hash` value to a uniform sample from [0, 1)."""
    return F.shiftrightunsigned(hash_col, 11) / float(1 << 53)


def gaussian_sql(hash_col: str, sample_index: int) -> str:
    """Build SQL for the `sample_index`-th independent standard normal sample from a `seeded_hash` column.

    The Box-Muller transform turns the two halves of one hash into two samples.
    """
    bits = f"xxhash64({hash_col}, {sample_index // 2})"
    radius = f"sqrt(-2D * ln((shiftrightunsigned({bits}, 32) + 1D) * {2.0**-32}D))"
    return f"{radius} * {'sin' if sample_index % 2 else 'cos'}(({bits} & {2**32 - 1}L) * {math.tau / 2**32}D)"


def draw_uniform_scalar(seed: int, salt: str, low: float, high: float) -> float:
    """Draw a single uniform value to be shared by all rows."""
    return random.Random(f"{seed}/{salt}").uniform(low, high)
