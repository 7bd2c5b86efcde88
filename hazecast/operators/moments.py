"""Single-pass means, variances and covariances of many columns.

These are sufficient statistics for correlation pruning, standardisation and linear regression. With hundreds of
columns, one matrix product per batch is much faster than tens of thousands of pairwise SQL aggregates.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.operators import batches

# Partial aggregates are first merged into this many groups, which bounds the number of rows collected to the driver.
MERGE_GROUPS = 32
STORED_FIELDS = "count bigint, numbers binary"


@dataclass(frozen=True)
class Moments:
    """Row count, column means and scatter matrix (the sums of products of deviations from `mean`)."""

    names: tuple[str, ...]
    count: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> "Moments":
        """Compute the moments of `columns`, which must have no missing values."""
        names = tuple(columns)

        def aggregate_partition(
            batch_iter: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partials = (
                cls.of_values(names, batches.to_matrix(batch, names))
                for batch in batch_iter
            )
            yield pa.RecordBatch.from_pylist([cls.total(names, partials).stored()])

        def merge_partials(
            batch_iter: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partials = (
                cls.from_stored(names, **row)
                for batch in batch_iter
                for row in batch.to_pylist()
            )
            yield pa.RecordBatch.from_pylist([cls.total(names, partials).stored()])

        partials_df = df.selectExpr(*[f"`{name}`" for name in names]).mapInArrow(
            aggregate_partition, STORED_FIELDS
        )
        repartitioned_df = partials_df.withColumn(
            "group", F.pmod(F.hash("numbers"), F.lit(MERGE_GROUPS))
        ).repartition("group")
        merged_rows = (
            repartitioned_df.drop("group")
            .mapInArrow(merge_partials, STORED_FIELDS)
            .where("count > 0")
            .collect()
        )
        return cls.total(names, (cls.from_stored(names, *row) for row in merged_rows))

    @classmethod
    def of_values(cls, names: tuple[str, ...], values: np.ndarray) -> "Moments":
        """Compute the moments of an array of shape (columns, rows)."""
        # Averaging the offsets from the first row keeps the mean of a constant column exact.
        mean = values[:, 0] + (values - values[:, :1]).mean(axis=1)
        deviations = values - mean[:, None]
        return cls(names, values.shape[1], mean, deviations @ deviations.T)

    @classmethod
    def total(cls, names: tuple[str, ...], partials: Iterator["Moments"]) -> "Moments":
        """Merge all `partials` into a single result."""
        return reduce(
            cls.merged,
            partials,
            cls(names, 0, np.zeros(len(names)), np.zeros((len(names), len(names)))),
        )

    @classmethod
    def from_stored(
        cls, names: tuple[str, ...], count: int, numbers: bytes
    ) -> "Moments":
        stacked = np.frombuffer(numbers).reshape(len(names) + 1, len(names))
        return cls(names, count, stacked[0], stacked[1:])

    def stored(self) -> dict:
        """Serialise to a row with the `STORED_FIELDS` schema."""
        return {
            "count": self.count,
            "numbers": np.vstack([self.mean, self.scatter]).tobytes(),
        }

    @property
    def variance(self) -> np.ndarray:
        """Population variances; exactly 0 for constant columns."""
        return np.diag(self.scatter) / max(self.count, 1)

    @property
    def correlation(self) -> np.ndarray:
        """Pearson correlation matrix; NaN where a column is constant."""
        norms = np.sqrt(np.diag(self.scatter))
        norms = np.where(norms > 0, norms, np.nan)
        return np.clip(self.scatter / np.outer(norms, norms), -1.0, 1.0)

    def only(self, columns: Sequence[str]) -> "Moments":
        """Return the moments of a subset of the columns, in the given order."""
        indices = [self.names.index(name) for name in columns]
        return Moments(
            tuple(columns),
            self.count,
            self.mean[indices],
            self.scatter[np.ix_(indices, indices)],
        )

    def merged(self, other: "Moments") -> "Moments":
        """Combine with `other` using the pairwise update of Chan, Golub and LeVeque (1979)."""
        count = self.count + other.count
        delta = other.mean - self.mean
        weight = other.count / max(count, 1)
        scatter = (
            self.scatter
            + other.scatter
            + np.outer(delta, delta) * (self.count * weight)
        )
        return Moments(self.names, count, self.mean + delta * weight, scatter)
