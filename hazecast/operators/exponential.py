"""Exponentially weighted moving averages and standard deviations, for which Spark has no window function.

With `a = 2 / (span + 1)`, each new value gets weight `a` and all earlier weights decay by `1 - a`; the first value is
initialized with weight 1. Nulls are skipped. A row's results and non-null counts form the *state* from which a series
resumes across Arrow batches, blocks and streaming micro-batches.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.operators import batches
from hazecast.operators.batches import IS_OVERLAP, DEPTH
from hazecast.operators.series import BLOCK, Series

STATE = "smoothing_state"


def _solve_linear_recurrence(
    coeffs: np.ndarray, offsets: np.ndarray, starts: np.ndarray, initial: np.ndarray
) -> np.ndarray:
    """Solve `y[t] = coeffs[t] * y[t - 1] + offsets[t]` along the last axis, restarting from `initial` at `starts`.

    Uses a vectorized prefix scan (Hillis and Steele, 1986) that doubles the stride on each pass to avoid a row loop.
    """
    coeffs = coeffs.copy()
    result = offsets.copy()
    result[..., starts] += coeffs[..., starts] * initial
    coeffs[..., starts] = 0.0
    stride = 1
    max_segment_length = np.diff(starts, append=result.shape[-1]).max()
    while stride < max_segment_length:
        result[..., stride:] += coeffs[..., stride:] * result[..., :-stride]
        coeffs[..., stride:] = coeffs[..., stride:] * coeffs[..., :-stride]
        stride *= 2
    return result


@dataclass(frozen=True)
class ExponentialSmoothing:
    """EMA step for `Series.scan`. The mean is null before the first value; the standard deviation is 0 before the second."""

    columns: Sequence[str]
    spans: Sequence[int]

    @property
    def names(self) -> list[str]:
        return [
            f"{c}_ema_{span}h{suffix}"
            for c in self.columns
            for span in self.spans
            for suffix in ("", "_std")
        ]

    @property
    def state_names(self) -> list[str]:
        """The feature column names, followed by one non-null count column per input column."""
        return [*self.names, *[f"_{column}_count" for column in self.columns]]

    def __call__(
        self, batch_iter: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        last_state = np.full(len(self.state_names), np.nan)
        for batch in batch_iter:
            depth = batches.vector(batch, DEPTH)
            starts = np.union1d([0], np.flatnonzero(depth == 0))
            initial = batches.get_initial_states(batch, STATE, starts, len(last_state))
            if depth[0]:
                initial[:, 0] = last_state
            values = np.where(
                batches.vector(batch, IS_OVERLAP),
                np.nan,
                batches.to_matrix(batch, self.columns),
            )
            states = self._advance(values[:, None], starts, initial)
            last_state = states[:, -1]
            yield batches.with_columns(batch, dict(zip(self.state_names, states)))

    def seeds(
        self, series: Series, prior_state_df: DataFrame | None = None
    ) -> DataFrame | None:
        """Return each block's initial state for `Series.with_seeds`, or None if no block needs one.

        `prior_state_df` holds one `STATE` per key, computed from earlier rows. Blocks of long series are first smoothed
        independently in parallel, so only their final states have to be combined sequentially.
        """
        unsplit_seeds_df = (
            None
            if prior_state_df is None
            else prior_state_df.withColumn(BLOCK, F.lit(0))
        )
        if not series.is_split:
            return unsplit_seeds_df
        key = series.key
        first_values_sql = ", ".join(
            series.edge_sql(f"`{column}`", first=True) for column in self.columns
        )
        summary_df = (
            series.only_long()
            .rows.groupBy(key, BLOCK)
            .agg(F.expr(f"array({first_values_sql}) AS opening"))
        )
        summary_df = summary_df.join(
            series.scan_edges([self], self.state_names).drop("first"), [key, BLOCK]
        )
        if prior_state_df is not None:
            summary_df = summary_df.join(
                series.of_long_keys(prior_state_df), key, "left"
            )
        ddl = f"{summary_df.select(key).schema.toDDL()}, {BLOCK} int, {STATE} array<double>"
        seeds_df = summary_df.groupBy(key).applyInArrow(
            lambda blocks: self._chain(blocks, key), ddl
        )
        return (
            seeds_df
            if unsplit_seeds_df is None
            else seeds_df.unionByName(
                series.of_long_keys(unsplit_seeds_df, "left_anti")
            )
        )

    @property
    def _alpha(self) -> np.ndarray:
        return (2.0 / (np.array(self.spans) + 1.0))[None, :, None]

    def _effective_weight(self, count: np.ndarray) -> np.ndarray:
        """Return the variance bias correction term: one minus the sum of squared weights."""
        decay = 1 - self._alpha
        return 2 * decay / (1 + decay) * (1 - decay ** (2 * np.maximum(count - 1, 0)))

    def _unpack(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Unpack states shaped (state name, row) into count, mean and variance, shaped (column, span, row)."""
        states = np.nan_to_num(states)
        results = states[: len(self.names)].reshape(
            len(self.columns), len(self.spans), 2, -1
        )
        count = states[len(self.names) :, None]
        return (
            count,
            results[:, :, 0],
            results[:, :, 1] ** 2 * self._effective_weight(count),
        )

    def _pack(
        self, count: np.ndarray, mean: np.ndarray, variance: np.ndarray
    ) -> np.ndarray:
        weight = self._effective_weight(count)
        std = np.sqrt(
            np.divide(variance, weight, out=np.zeros_like(variance), where=weight > 0)
        )
        results = np.stack([np.where(count > 0, mean, np.nan), std], axis=2)
        return np.vstack([results.reshape(len(self.names), -1), count[:, 0]])

    def _advance(
        self, values: np.ndarray, starts: np.ndarray, initial: np.ndarray
    ) -> np.ndarray:
        """Compute the state after each row, for segments that begin at `starts` with the given `initial` states."""
        initial_count, initial_mean, initial_variance = self._unpack(initial)
        is_valid = ~np.isnan(values)
        values = np.where(is_valid, values, 0.0)
        count = _solve_linear_recurrence(
            np.ones_like(values), is_valid.astype(np.float64), starts, initial_count
        )
        weight = np.where(count > 1, self._alpha, 1.0) * is_valid
        mean = _solve_linear_recurrence(
            1 - weight, weight * values, starts, initial_mean
        )
        prev_mean = np.roll(mean, 1, axis=-1)
        prev_mean[..., starts] = initial_mean
        variance = _solve_linear_recurrence(
            1 - weight,
            weight * (1 - weight) * (values - prev_mean) ** 2,
            starts,
            initial_variance,
        )
        return self._pack(count, mean, variance)

    def _chain(self, blocks: pa.Table, key: str) -> pa.Table:
        """Derive the initial state of each block of one series from the independently computed final states.

        A block smoothed in isolation leaves a residual weight of `(1 - a) ** count` on its first value. That weight
        belongs to the preceding rows, so it is reassigned from the first value to their mean and variance.
        """
        (sorted_blocks,) = blocks.sort_by(BLOCK).combine_chunks().to_batches()
        indices = np.arange(sorted_blocks.num_rows)
        state_size = len(self.state_names)
        final_states = batches.get_initial_states(
            sorted_blocks, "last", indices, state_size
        )
        first_values = np.nan_to_num(
            batches.get_initial_states(
                sorted_blocks, "opening", indices, len(self.columns)
            )
        )
        states = [
            batches.get_initial_states(sorted_blocks, STATE, indices[:1], state_size)
        ]
        for i in indices[:-1]:
            count, mean, variance = self._unpack(states[-1])
            block_count, block_mean, block_variance = self._unpack(final_states[:, [i]])
            first_value = first_values[:, None, [i]]
            residual_weight = np.where(count > 0, (1 - self._alpha) ** block_count, 0.0)
            merged_mean = block_mean + residual_weight * (mean - first_value)
            merged_variance = (
                block_variance
                + (block_mean - merged_mean) ** 2
                - residual_weight * (first_value - merged_mean) ** 2
            )
            merged_variance += residual_weight * (variance + (mean - merged_mean) ** 2)
            states.append(
                self._pack(
                    count + block_count, merged_mean, np.maximum(merged_variance, 0.0)
                )
            )
        return pa.table(
            {
                key: sorted_blocks[key],
                BLOCK: sorted_blocks[BLOCK],
                STATE: batches.matrix_to_list_array(np.hstack(states).T),
            }
        )
