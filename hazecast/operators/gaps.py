"""Gap detection and imputation for time series: forward fill, linear interpolation and edge filling."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazecast.functions.numeric import replace_non_finite
from hazecast.operators import batches
from hazecast.operators.batches import IS_OVERLAP, DEPTH
from hazecast.operators.series import BLOCK, BY_STATION, Series, ScanStep
from hazecast.schema import SEQ_COL

POSITION = "row_index"


def anchor_expressions(columns: Sequence[str], side: str) -> dict[str, str]:
    """Return SQL for each column's value and position where non-null, named `<side>_<column>` and `<side>_<column>_at`."""
    value_exprs = {f"{side}_{c}": f"`{c}`" for c in columns}
    return value_exprs | {
        f"{side}_{c}_at": f"if(`{c}` IS NULL, NULL, {POSITION})" for c in columns
    }


def interpolation_sql(column: str) -> str:
    """Return SQL that interpolates at `POSITION` between the `before` and `after` anchors, or uses the only one present."""
    before = f"before_{column}"
    after = f"after_{column}"
    slope = f"({after} - {before}) / ({after}_at - {before}_at)"
    return f"if({after}_at > {before}_at, {slope} * ({POSITION} - {before}_at) + {before}, coalesce({before}, {after}))"


def find_outages(
    df: DataFrame,
    measures: Sequence[str],
    keys: Sequence[str] = BY_STATION,
    order_col: str = SEQ_COL,
) -> DataFrame:
    """Find each run of consecutive null, NaN or infinite values per `measure`, in series partitioned by `keys`.

    Each run reports its first and last `order_col` value, `n_rows`, and the adjacent valid values. Its `kind` indicates
    which of those exist: both for `inner`, one for `leading` or `trailing`, and neither for `whole`.

    The data stays in wide format until the adjacent values are found, so all measures share one shuffle. Only missing
    cells are then unpivoted, and because a run's rows are contiguous, they are partially aggregated before shuffling.
    """
    values_df = replace_non_finite(df.select(*keys, order_col, *measures), measures)
    before_exprs = {f"_before_{i}": f"`{name}`" for i, name in enumerate(measures)}
    since_exprs = {
        f"_since_{i}": f"nvl2(`{name}`, `{order_col}`, NULL)"
        for i, name in enumerate(measures)
    }
    after_exprs = {f"_after_{i}": f"`{name}`" for i, name in enumerate(measures)}
    anchored_df = (
        Series.of(values_df, [order_col], keys=keys)
        .with_nearest(before_exprs | since_exprs, after_exprs)
        .result()
    )
    cell_template = "struct({0} AS _no, _since_{0} AS _since, _before_{0} AS value_before, _after_{0} AS value_after)"
    cells_sql = ", ".join(
        f"if(`{name}` IS NULL, {cell_template.format(i)}, NULL)"
        for i, name in enumerate(measures)
    )
    incomplete_df = anchored_df.where(
        " OR ".join(f"`{name}` IS NULL" for name in measures)
    )
    missing_df = incomplete_df.select(
        *keys, order_col, F.expr(f"inline(array({cells_sql}))")
    ).where("_no IS NOT NULL")
    run_aggs = {
        f"first_{order_col}": F.min(order_col),
        f"last_{order_col}": F.max(order_col),
        "n_rows": F.count("*"),
    }
    runs_df = missing_df.groupBy(*keys, "_no", "_since").agg(
        *(expr.alias(name) for name, expr in run_aggs.items()),
        *(F.first(name).alias(name) for name in ("value_before", "value_after")),
    )
    kind = F.expr(
        "nvl2(value_before, nvl2(value_after, 'inner', 'trailing'), nvl2(value_after, 'leading', 'whole'))"
    )
    measure = F.lit(list(measures))[F.col("_no")]
    return runs_df.select(
        *keys,
        measure.alias("measure"),
        *run_aggs,
        "value_before",
        "value_after",
        kind.alias("kind"),
    )


def forward_fill(series: Series, columns: Sequence[str]) -> Series:
    """Fill nulls with the last non-null value. Leading nulls are left unfilled."""
    return series.with_nearest({c: f"`{c}`" for c in columns})


def interpolate(series: Series, columns: Sequence[str]) -> Series:
    """Interpolate linearly by row position, added as `POSITION`. Leading and trailing nulls take the nearest non-null value."""
    before_exprs = anchor_expressions(columns, "before")
    after_exprs = anchor_expressions(columns, "after")
    anchored = series.numbered(POSITION).with_nearest(before_exprs, after_exprs)
    filled = anchored.with_columns({c: interpolation_sql(c) for c in columns})
    return filled.map(lambda df: df.drop(*before_exprs, *after_exprs))


def fill_edges(series: Series, columns: Sequence[str]) -> Series:
    """Backfill nulls, falling back to a forward fill and finally to 0."""
    before_exprs, after_exprs = (
        {f"{side}_{c}": f"`{c}`" for c in columns} for side in ("before", "after")
    )
    anchored = series.with_nearest(before_exprs, after_exprs)
    filled = anchored.with_columns(
        {c: f"coalesce(after_{c}, before_{c}, 0)" for c in columns}
    )
    return filled.map(lambda df: df.drop(*before_exprs, *after_exprs))


@dataclass(frozen=True)
class EdgeFill:
    """Apply `fill_edges` logic as the last `Series.scan` step, avoiding two extra sorts over hundreds of new columns."""

    columns: Sequence[str]
    default: float = 0.0

    def __call__(
        self, batch_iter: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.align_batches_to_blocks(batch_iter):
            is_start = batches.vector(batch, DEPTH) == 0
            block_ids = np.cumsum(is_start) - 1
            is_overlap = batches.vector(batch, IS_OVERLAP)
            after = batches.get_initial_states(
                batch, "after", np.flatnonzero(is_start), len(self.columns)
            )
            before = batches.get_initial_states(
                batch, "before", np.flatnonzero(is_start), len(self.columns)
            )
            filled_cols = {
                name: self._fill(
                    np.where(is_overlap, np.nan, batches.vector(batch, name)),
                    block_ids,
                    after[i],
                    before[i],
                )
                for i, name in enumerate(self.columns)
                if batch[name].null_count
            }
            yield batches.with_columns(batch, filled_cols)

    def seeds(self, series: Series, steps: Sequence[ScanStep]) -> DataFrame:
        """Return each column's nearest non-null value `before` and `after` every block of the long series."""
        edges_df = series.scan_edges(
            [*steps, EdgeFill(self.columns, np.nan)], self.columns
        )
        exploded_df = edges_df.select(
            series.key,
            BLOCK,
            F.posexplode(F.arrays_zip("first", "last")).alias("slot", "edge"),
        )
        preceding_window = Window.partitionBy(series.key, "slot").rowsBetween(
            Window.unboundedPreceding, -1
        )
        nearest = F.struct(
            "slot",
            F.last("edge.last", ignorenulls=True)
            .over(preceding_window.orderBy(BLOCK))
            .alias("before"),
            F.last("edge.first", ignorenulls=True)
            .over(preceding_window.orderBy(F.desc(BLOCK)))
            .alias("after"),
        )
        per_block = exploded_df.withColumn("nearest", nearest).groupBy(
            series.key, BLOCK
        )
        per_block = per_block.agg(
            F.sort_array(F.collect_list("nearest")).alias("nearest")
        )
        return per_block.select(series.key, BLOCK, "nearest.before", "nearest.after")

    def _fill(
        self,
        values: np.ndarray,
        block_ids: np.ndarray,
        after: np.ndarray,
        before: np.ndarray,
    ) -> np.ndarray:
        is_missing = np.isnan(values)
        missing_idx = np.flatnonzero(is_missing)
        valid_idx = np.flatnonzero(~is_missing)
        # One trailing sentinel handles out-of-range lookups at both ends, since index -1 wraps around to it.
        valid_values = np.append(values[valid_idx], np.nan)
        valid_blocks = np.append(block_ids[valid_idx], -1)
        next_pos = np.searchsorted(valid_idx, missing_idx)
        missing_blocks = block_ids[missing_idx]
        next_values = np.where(
            valid_blocks[next_pos] == missing_blocks, valid_values[next_pos], np.nan
        )
        prev_values = np.where(
            valid_blocks[next_pos - 1] == missing_blocks,
            valid_values[next_pos - 1],
            np.nan,
        )
        candidates = [
            next_values,
            after[missing_blocks],
            prev_values,
            before[missing_blocks],
        ]
        values[missing_idx] = np.select(
            [~np.isnan(candidate) for candidate in candidates], candidates, self.default
        )
        return values
