"""Test the Arrow kernels against reference implementations, for arbitrary series and batch boundaries."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hazecast.operators.batches import IS_OVERLAP, DEPTH
from hazecast.operators.exponential import ExponentialSmoothing
from hazecast.operators.gaps import EdgeFill
from hazecast.operators.rolling import Rolling

VALUE_STRATEGY = st.one_of(
    st.none(), st.sampled_from([-9999.0, 0.1]), st.floats(-1000, 1000)
)
STATIONS_STRATEGY = st.lists(
    st.lists(VALUE_STRATEGY, min_size=1, max_size=25), min_size=1, max_size=4
)
BATCH_ROWS_STRATEGY = st.integers(1, 30)
hypothesis_settings = settings(deadline=None, database=None, derandomize=True)


def run_kernel(kernel, stations: list[list], batch_size: int) -> pd.DataFrame:
    row_indices = [i for values in stations for i in range(len(values))]
    arrow_table = pa.table(
        {
            "x": pa.array(sum(stations, []), pa.float64()),
            DEPTH: row_indices,
            IS_OVERLAP: [False] * len(row_indices),
        }
    )
    return pa.Table.from_batches(
        list(kernel(iter(arrow_table.to_batches(batch_size))))
    ).to_pandas()


def get_non_null_windows(
    stations: list[list], window_size: int = 10**6
) -> list[np.ndarray]:
    windows = [
        values[max(0, i + 1 - window_size) : i + 1]
        for values in stations
        for i in range(len(values))
    ]
    return [
        np.array([value for value in window if value is not None]) for window in windows
    ]


@hypothesis_settings
@given(
    STATIONS_STRATEGY,
    BATCH_ROWS_STRATEGY,
    st.sets(st.integers(1, 13), min_size=1, max_size=3),
)
def test_rolling_statistics_match_numpy(stations, batch_size, window_sizes):
    kernel = Rolling(["x"], list(window_sizes))
    result = run_kernel(kernel, stations, batch_size)
    for window_size in window_sizes:
        expected = [
            (
                (x.mean(), x.std(ddof=1) if len(x) > 1 else 0, x.min(), x.max())
                if len(x)
                else (np.nan, 0, np.nan, np.nan)
            )
            for x in get_non_null_windows(stations, window_size)
        ]
        np.testing.assert_allclose(
            result[Rolling(["x"], [window_size]).names], expected, atol=1e-8
        )


@hypothesis_settings
@given(STATIONS_STRATEGY, BATCH_ROWS_STRATEGY, st.sampled_from([2, 3, 48]))
def test_exponential_smoothing_matches_weighted_mean_and_std(
    stations, batch_size, span
):
    def compute_weighted_stats(values: np.ndarray) -> tuple[float, float]:
        if len(values) < 2:
            return values[0] if len(values) else np.nan, 0
        alpha = 2 / (span + 1)
        weights = (1 - alpha) ** np.arange(len(values))[::-1] * np.r_[
            1, [alpha] * (len(values) - 1)
        ]
        mean = weights @ values
        return mean, np.sqrt(weights @ (values - mean) ** 2 / (1 - weights @ weights))

    kernel = ExponentialSmoothing(["x"], [span])
    expected = [
        compute_weighted_stats(values) for values in get_non_null_windows(stations)
    ]
    np.testing.assert_allclose(
        run_kernel(kernel, stations, batch_size)[kernel.names], expected, atol=1e-8
    )


@hypothesis_settings
@given(STATIONS_STRATEGY, BATCH_ROWS_STRATEGY)
def test_edge_fill_matches_pandas(stations, batch_size):
    expected = pd.concat(
        [
            pd.Series(values, dtype=float).bfill().ffill().fillna(0)
            for values in stations
        ]
    )
    assert list(run_kernel(EdgeFill(["x"]), stations, batch_size)["x"]) == list(
        expected
    )


def test_ema_and_rolling_std_match_known_values():
    series = [[10, 20, 15, 40, 35]]
    ema_result = run_kernel(ExponentialSmoothing(["x"], [3]), series, 2)
    rolling_result = run_kernel(Rolling(["x"], [3]), series, 2)
    assert list(ema_result["x_ema_3h"]) == [10, 15, 15, 27.5, 31.25]
    assert list(ema_result["x_ema_3h_std"]) == pytest.approx(
        [0, 7.071068, 4.472136, 15.735916, 11.980376]
    )
    assert list(rolling_result["x_rolling_std_3h"]) == pytest.approx(
        [0, 7.071068, 5, 13.228757, 13.228757]
    )
