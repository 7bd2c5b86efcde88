"""Helpers for the Arrow steps of `Series.scan`. Within a step, missing values are represented as NaN."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

# Columns holding a row's zero-based offset in its block, and whether it is an overlap row included only for context.
DEPTH = "_depth"
IS_OVERLAP = "_borrowed"


def vector(batch: pa.RecordBatch, col_name: str) -> np.ndarray:
    return batch[col_name].to_numpy(zero_copy_only=False)


def to_matrix(batch: pa.RecordBatch, col_names: Sequence[str]) -> np.ndarray:
    """Return the named columns as an array of shape (columns, rows)."""
    return np.array(
        [vector(batch, name) for name in col_names], dtype=np.float64
    ).reshape(len(col_names), batch.num_rows)


def get_initial_states(
    batch: pa.RecordBatch, col_name: str, row_indices: np.ndarray, width: int
) -> np.ndarray:
    """Read an optional array column at `row_indices` into a matrix of shape (width, rows), with NaN where missing."""
    states = np.full((len(row_indices), width), np.nan)
    if col_name in batch.schema.names:
        list_array = batch[col_name].take(row_indices)
        has_state = list_array.value_lengths().fill_null(0).to_numpy() > 0
        states[has_state] = (
            list_array.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
        )
    return states.T


def with_columns(
    batch: pa.RecordBatch, columns: dict[str, np.ndarray]
) -> pa.RecordBatch:
    """Add or replace columns, converting NaN to null."""
    arrays = dict(zip(batch.schema.names, batch.columns))
    arrays.update(
        {
            name: pa.array(values, mask=np.isnan(values))
            for name, values in columns.items()
        }
    )
    return pa.record_batch(arrays)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a 2D array to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def list_array_to_matrix(list_array: pa.ListArray, width: int) -> np.ndarray:
    """Convert an Arrow list array to a 2D array. This is the inverse of `matrix_to_list_array`."""
    return (
        list_array.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(list_array), width)
    )


def drop_overlap_rows(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Return the batch without its overlap rows."""
    is_overlap = vector(batch, IS_OVERLAP)
    return batch.filter(~is_overlap) if is_overlap.any() else batch


def with_lookback(
    batches: Iterator[pa.RecordBatch], col_names: Sequence[str], lookback_rows: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield each batch with its `to_matrix` values, prefixed with the last `lookback_rows` rows of earlier batches."""
    lookback = np.full((len(col_names), lookback_rows), np.nan)
    for batch in batches:
        values = np.hstack([lookback, to_matrix(batch, col_names)])
        lookback = values[:, batch.num_rows :]
        yield batch, values


def align_batches_to_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Regroup batches so that no block is split across two batches."""
    buffer = []
    for batch in batches:
        block_starts = np.flatnonzero(vector(batch, DEPTH) == 0)
        if len(block_starts) and (buffer or block_starts[-1]):
            yield pa.concat_batches([*buffer, batch.slice(0, block_starts[-1])])
            buffer = []
            batch = batch.slice(block_starts[-1])
        buffer.append(batch)
    if buffer:
        yield pa.concat_batches(buffer)


def keep_block_boundary_rows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep the first and last non-overlap row of each block. Interior rows at a batch boundary are also kept."""
    for batch in map(drop_overlap_rows, batches):
        if batch.num_rows:
            is_consecutive = np.diff(vector(batch, DEPTH)) == 1
            is_interior = np.r_[False, is_consecutive] & np.r_[is_consecutive, False]
            yield batch.filter(~is_interior)
