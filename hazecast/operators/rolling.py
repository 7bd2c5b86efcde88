"""Rolling mean, standard deviation, minimum and maximum.

Spark recomputes a sliding window frame for every row, so 192 statistics over frames of up to 72 rows cost thousands of
updates per row. This module instead builds each frame by merging two shorter ones, memoised across window sizes.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from hazecast.operators import batches
from hazecast.operators.batches import DEPTH

STATISTICS = ("mean", "std", "min", "max")


class _Frames(NamedTuple):
    """Aggregates of the window frame ending at each row. An empty frame has count 0 and mean 0."""

    count: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of_single_rows(cls, values: np.ndarray) -> "_Frames":
        is_valid = ~np.isnan(values)
        return cls(
            is_valid.astype(np.float64),
            np.where(is_valid, values, 0.0),
            np.zeros_like(values),
            values,
            values,
        )

    def shifted(self, offset: int, depth: np.ndarray) -> "_Frames":
        """Lag the frames by `offset` rows. Frames that would end before the start of the block are empty."""
        out_of_bounds = np.flatnonzero(~(depth >= offset))
        shifted_arrays = [np.roll(array, offset, axis=1) for array in self]
        for array, fill_value in zip(shifted_arrays, (0.0, 0.0, 0.0, np.nan, np.nan)):
            array[:, out_of_bounds] = fill_value
        return _Frames(*shifted_arrays)

    def merged(self, other: "_Frames") -> "_Frames":
        """Combine with `other` using the pairwise update of Chan, Golub and LeVeque, which is exact for constant values."""
        count = self.count + other.count
        delta = other.mean - self.mean
        mean_shift = delta * (other.count / np.maximum(count, 1))
        sum_squared_deviations = (
            self.squares + other.squares + delta * mean_shift * self.count
        )
        return _Frames(
            count,
            self.mean + mean_shift,
            sum_squared_deviations,
            np.fmin(self.low, other.low),
            np.fmax(self.high, other.high),
        )

    def statistic(self, name: str) -> np.ndarray:
        if name == "mean":
            return np.where(self.count > 0, self.mean, np.nan)
        if name == "std":
            return np.sqrt(self.squares / np.maximum(self.count - 1, 1))
        return {"min": self.low, "max": self.high}[name]


def _get_frames(size: int, cache: dict[int, _Frames], depth: np.ndarray) -> _Frames:
    if size not in cache:
        newer_size = max(
            max(cached_size for cached_size in cache if cached_size < size), size // 2
        )
        older_frames = _get_frames(size - newer_size, cache, depth).shifted(
            newer_size, depth
        )
        cache[size] = _get_frames(newer_size, cache, depth).merged(older_frames)
    return cache[size]


@dataclass(frozen=True)
class Rolling:
    """A `Series.scan` step that aggregates the non-null values in the current row and the `size - 1` preceding rows.

    The sample standard deviation is 0 with fewer than two values; the other statistics are null with no values.
    """

    columns: Sequence[str]
    sizes: Sequence[int]
    statistics: Sequence[str] = STATISTICS

    @property
    def history(self) -> int:
        return max(self.sizes) - 1

    @property
    def suffixes(self) -> list[str]:
        return [
            f"rolling_{statistic}_{size}h"
            for size in self.sizes
            for statistic in self.statistics
        ]

    @property
    def names(self) -> list[str]:
        return [
            f"{c}_rolling_{s}_{size}h"
            for size in self.sizes
            for c in self.columns
            for s in self.statistics
        ]

    def __call__(
        self, batch_iter: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch, values in batches.with_lookback(
            batch_iter, [DEPTH, *self.columns], self.history
        ):
            cache = {1: _Frames.of_single_rows(values[1:])}
            results = {}
            for size in sorted(self.sizes):
                frames = _get_frames(size, cache, values[0])
                for statistic in self.statistics:
                    names = [
                        f"{column}_rolling_{statistic}_{size}h"
                        for column in self.columns
                    ]
                    results.update(
                        zip(names, frames.statistic(statistic)[:, self.history :])
                    )
            yield batches.with_columns(batch, results)
