"""Per-key `Moments` as a DataFrame, for distributed correlations, pruning and linear fits across many stations.

Nothing is collected to the driver. Skewed keys are salted across several tasks, and their partial moments are merged.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import groupby, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazecast.functions.numeric import column_array_sql
from hazecast.operators import batches
from hazecast.operators.moments import STORED_FIELDS, Moments
from hazecast.operators.skew import salted_repartition

_KEYS_PER_BATCH = 64
KeyedPartials = Iterator[tuple[dict, Moments]]


def _to_record_batches(
    records: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    records = iter(records)
    while chunk := list(islice(records, _KEYS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, schema)


def _find_run_boundaries(keys: pa.RecordBatch) -> list[int]:
    """Return the start offset of each run of equal keys, followed by the end offset of the last run."""
    is_boundary = np.zeros(keys.num_rows + 1, bool)
    is_boundary[[0, -1]] = True
    for column in keys.columns:
        codes = pc.dictionary_encode(column, null_encoding="encode").indices.to_numpy()
        is_boundary[1:-1] |= codes[1:] != codes[:-1]
    return np.flatnonzero(is_boundary).tolist()


def _folded(
    rows: DataFrame,
    names: tuple[str, ...],
    by: Sequence[str],
    extract_partials: Callable[..., KeyedPartials],
) -> DataFrame:
    """Aggregate moments into one row per partition and key, accumulating one key at a time."""
    schema = StructType([*rows.select(*by).schema, *StructType.fromDDL(STORED_FIELDS)])

    def aggregate_partition(
        batch_iter: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        groups = groupby(
            (partial for batch in batch_iter for partial in extract_partials(batch)),
            key=lambda partial: partial[0],
        )
        totals = (
            key | Moments.total(names, (moments for _, moments in group)).stored()
            for key, group in groups
        )
        return _to_record_batches(totals, to_arrow_schema(schema))

    return rows.sortWithinPartitions(*by).mapInArrow(aggregate_partition, schema)


@dataclass(frozen=True)
class KeyedMoments:
    """Moments grouped by the `by` columns. `table` has one row per key, with its `count` and packed `numbers`."""

    names: tuple[str, ...]
    by: tuple[str, ...]
    table: DataFrame

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        columns: Sequence[str],
        by: Sequence[str],
        identity: Sequence[str],
    ) -> "KeyedMoments":
        """Compute per-key moments of `columns`, which must have no missing values. `identity` is used to salt skewed keys."""
        names, by = tuple(columns), list(by)

        def extract_partials(batch: pa.RecordBatch) -> KeyedPartials:
            boundaries = _find_run_boundaries(batch.select(by))
            values = batches.list_array_to_matrix(batch["_values"], len(names))
            for key, (start, stop) in zip(
                batch.select(by).take(boundaries[:-1]).to_pylist(), pairwise(boundaries)
            ):
                yield key, Moments.of_values(names, values[start:stop].T)

        partitioned_df = salted_repartition(rows, by, identity).selectExpr(
            *by, f"{column_array_sql(names)} AS _values"
        )
        return cls(
            names, tuple(by), _folded(partitioned_df, names, by, extract_partials)
        ).rolled_up(by)

    def rolled_up(self, by: Sequence[str]) -> "KeyedMoments":
        """Roll up the moments to a subset of the key columns without rescanning the source rows."""
        names = self.names

        def extract_partials(batch: pa.RecordBatch) -> KeyedPartials:
            for row in batch.to_pylist():
                yield {key: row[key] for key in by}, Moments.from_stored(
                    names, row["count"], row["numbers"]
                )

        return KeyedMoments(
            names,
            tuple(by),
            _folded(self.table.repartition(*by), names, by, extract_partials),
        )

    def merged(self, other: "KeyedMoments") -> "KeyedMoments":
        """Merge with `other` by key, for example to update stored moments incrementally with a new day's data."""
        if (self.names, self.by) != (other.names, other.by):
            raise ValueError("only moments of the same columns and keys can be merged")
        return replace(self, table=self.table.unionByName(other.table)).rolled_up(
            self.by
        )

    def with_table(self, change: Callable[[DataFrame], DataFrame]) -> "KeyedMoments":
        """Return a copy with `change` applied to the table, for example to filter, persist or join it."""
        return replace(self, table=change(self.table))

    def derive(
        self, ddl: str, func: Callable[..., dict], arg_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Apply `func` to each key's moments and `arg_cols` values, returning the key columns and the fields in `ddl`."""
        names, by = self.names, self.by
        schema = StructType([*self.table.select(*by).schema, *StructType.fromDDL(ddl)])

        def derive_row(row: dict) -> dict:
            moments = Moments.from_stored(names, row["count"], row["numbers"])
            return {key: row[key] for key in by} | func(
                moments, *(row[name] for name in arg_cols)
            )

        def derive_partition(
            batch_iter: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _to_record_batches(
                (derive_row(row) for batch in batch_iter for row in batch.to_pylist()),
                to_arrow_schema(schema),
            )

        return self.table.mapInArrow(derive_partition, schema)
