"""Fixed-length windows of consecutive rows, for sequence models."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from hazecast.functions.numeric import replace_non_finite, column_array_sql
from hazecast.operators import batches
from hazecast.operators.batches import DEPTH
from hazecast.operators.series import (
    BY_STATION,
    Series,
    distinct_column_names,
    time_order_columns,
)
from hazecast.schema import FEATURES, SPLIT_COL, STATION_COL, TARGET_COL, TIME_COL

STEPS = 24
WINDOWS_PER_CALL = 1024

# Maps windows of shape (samples, steps, features), oldest step first, to one score per sample.
WindowModel = Callable[[np.ndarray], np.ndarray]


def make_sequences(
    df: DataFrame,
    features: Sequence[str] = FEATURES,
    steps: int = STEPS,
    horizon: int = 1,
    keys: Sequence[str] = BY_STATION,
) -> DataFrame:
    """Pair each window of `steps` rows with the next row's target, or with an array of the next `horizon` targets.

    Samples never cross a series or split boundary; each split must be contiguous in time. `event_timestamp` is the time
    of the first target and `first_timestamp` that of the oldest input. Multi-step `targets` end at `last_timestamp`.
    """
    max_lag = steps + horizon - 1
    id_cols = distinct_column_names(keys, [STATION_COL, TIME_COL, SPLIT_COL])
    vectors_df = df.selectExpr(
        *id_cols, TARGET_COL, f"{column_array_sql(features)} AS inputs"
    )
    series = Series.of(
        vectors_df, time_order_columns(keys), max_lag, keys
    ).with_history()
    sample_exprs = {
        "first_split": f"lag({SPLIT_COL}, {max_lag}) {series.over()}",
        "first_timestamp": f"lag({TIME_COL}, {max_lag}) {series.over()}",
        "inputs": f"array({', '.join(f'lag(inputs, {max_lag - step}) {series.over()}' for step in range(steps))})",
    }
    output_cols = ["inputs", TARGET_COL]
    if horizon > 1:
        output_cols = ["last_timestamp", "inputs", "targets"]
        sample_exprs["last_timestamp"] = TIME_COL
        sample_exprs[TIME_COL] = f"lag({TIME_COL}, {horizon - 1}) {series.over()}"
        sample_exprs["targets"] = (
            f"collect_list({TARGET_COL}) {series.over(f'ROWS {horizon - 1} PRECEDING')}"
        )
    samples_df = (
        series.with_columns(sample_exprs).result().where(f"first_split = {SPLIT_COL}")
    )
    return samples_df.select(*id_cols, "first_timestamp", *output_cols)


def score_sequences(
    sequences_df: DataFrame,
    make_predict_fn: Callable[[], WindowModel],
    steps: int = STEPS,
    n_features: int = len(FEATURES),
) -> DataFrame:
    """Run batch inference on the output of `make_sequences`, replacing `inputs` with the model's `score`.

    Only `make_predict_fn` is serialized to the executors. Each Python worker calls it once and caches the model across
    tasks, so the model can be slow to load and does not need to be picklable.
    """

    def load_model() -> WindowModel:
        model = make_predict_fn()
        return lambda batch: np.asarray(model(batch), dtype=np.float64).reshape(
            len(batch)
        )

    predict_udf = predict_batch_udf(
        load_model,
        return_type=DoubleType(),
        batch_size=WINDOWS_PER_CALL,
        input_tensor_shapes=[[steps, n_features]],
    )
    return sequences_df.withColumn("score", predict_udf(F.flatten("inputs"))).drop(
        "inputs"
    )


@dataclass(frozen=True)
class _WindowScorer:
    model: WindowModel
    features: Sequence[str]
    steps: int

    def __call__(
        self, batch_iter: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch, values in batches.with_lookback(
            batch_iter, self.features, self.steps
        ):
            has_full_window = batches.vector(batch, DEPTH) >= self.steps
            if has_full_window.any():
                windows = sliding_window_view(
                    values[:, :-1], self.steps, axis=1
                ).transpose(1, 2, 0)[has_full_window]
                scores = np.asarray(self.model(windows), dtype=np.float64).reshape(
                    len(windows)
                )
                yield batches.with_columns(
                    batch.filter(has_full_window), {"score": scores}
                )


def score_windows(
    df: DataFrame,
    model: WindowModel,
    features: Sequence[str] = FEATURES,
    steps: int = STEPS,
    keep: Sequence[str] = (),
    keys: Sequence[str] = BY_STATION,
) -> DataFrame:
    """Compute each row's `score` by applying `model` to the preceding `steps` rows. Rows with fewer are dropped.

    Missing inputs are set to 0. Windows are built inside the tasks, so each row is shuffled once, not `steps` times.
    The model is serialized with every task, which suits small functions; use `score_sequences` if it must be loaded.
    """
    passthrough_cols = distinct_column_names(keys, [STATION_COL, TIME_COL], keep)
    imputed_df = replace_non_finite(
        df.select(distinct_column_names(passthrough_cols, features)), features, 0.0
    )
    series = Series.of(imputed_df, time_order_columns(keys), steps, keys).with_history()
    return series.scan(
        [_WindowScorer(model, features, steps)], [*passthrough_cols, "score"]
    )
