"""Moving between Arrow batches and flat NumPy arrays inside a task."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where consecutive runs of the given lengths begin, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """`bounds_of` the runs of equal neighbours."""
    is_edge = np.ones(len(values) + 1, bool)
    is_edge[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_edge)


def to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value per run of `values`, without copying them."""
    offsets = np.asarray(bounds, np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype | type
) -> tuple[np.ndarray, np.ndarray]:
    """The inverse of `to_binary`: all values end to end, and their bounds. A null is an empty run."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def chunk_ranges(bounds: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Cut runs into consecutive ranges (first, last + 1) of at most `limit` values; a longer run stands alone."""
    start = 0
    while start < len(bounds) - 1:
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield start, stop
        start = stop


def group_batches_by_key(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], max_rows: int | None = None
) -> Iterator[pa.RecordBatch]:
    """One batch per run of rows that are equal in the integer `keys`, or several if it has over `max_rows` rows."""
    held, n_held, held_key = [], 0, None
    for batch in batches:
        columns = [batch[key].to_numpy() for key in keys]
        edges = np.unique(
            np.concatenate([run_offsets(column) for column in columns])
        ).tolist()
        for start, stop in zip(edges, edges[1:], strict=False):
            key = [column[start] for column in columns]
            while start < stop:
                if held and (key != held_key or n_held == max_rows):
                    yield pa.concat_batches(held)
                    held, n_held = [], 0
                n_rows = (
                    stop - start
                    if max_rows is None
                    else min(stop - start, max_rows - n_held)
                )
                held.append(batch.slice(start, n_rows))
                start, n_held, held_key = start + n_rows, n_held + n_rows, key
    if held:
        yield pa.concat_batches(held)
