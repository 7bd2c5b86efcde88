from math import ceil, floor

import numpy as np
import pytest

from hazecast.operators import profiling
from hazecast.operators.skew import BLOCK_ROWS_CONF_KEY
from hazecast.plans.quality import approx_profile
from hazecast.schema import MEASURE_COLUMNS, SEQ_COL, STATION_COL
from hazecast.sources.catalog import load
from tests.support import (
    INF,
    NAN,
    make_station_series,
    frame,
    get_physical_plan,
    collect_records,
    settings,
    table,
)


def test_profile_of_empty_table_has_zero_counts(spark):
    (profile,) = collect_records(
        profiling.profile(spark.range(0).selectExpr("double(id) AS co"), ["co"])
    )
    assert (profile["n_rows"], profile["n_values"], profile["mean"]) == (0, 0, None)


def test_profile_of_varying_constant_single_value_and_all_null_columns(
    any_blocks, spark
):
    values = [*np.random.default_rng(0).integers(0, 15, 30).tolist(), NAN, INF]
    df = make_station_series(spark, co=values, no=[0.1] * 32, o3=[4] + [None] * 31)
    co, nh3, no, o3 = (
        list(row.values())[1:]
        for row in collect_records(
            profiling.profile(df, ["co", "no", "o3", "nh3"]), "column_name"
        )
    )
    finite_values = np.array(values[:30])
    assert co == pytest.approx(
        [
            32,
            30,
            finite_values.mean(),
            finite_values.std(ddof=1),
            *np.quantile(finite_values, [0, 0.25, 0.5, 0.75, 1]),
        ]
    )
    assert no == pytest.approx([32, 32, 0.1, 0, *[0.1] * 5], abs=0)
    assert o3 == [32, 1, 4, None, *[4] * 5]
    assert nh3 == [32, 0, *[None] * 7]


def test_approx_profile_is_within_error_bounds(spark, small_dir):
    with settings(spark, {BLOCK_ROWS_CONF_KEY: "500"}):
        profile_rows = collect_records(approx_profile(spark, small_dir))
    observations_by_station = dict(
        list(
            frame(load(spark, small_dir, "observations"), SEQ_COL).groupby(STATION_COL)
        )
    )
    assert len(profile_rows) == len(observations_by_station) * len(MEASURE_COLUMNS)
    for row in profile_rows:
        values = observations_by_station[row[STATION_COL]][
            row["column_name"]
        ].to_numpy()
        values = np.sort(values[np.isfinite(values)])
        n_values = len(values)
        n_distinct = len(set(values))
        assert row["n_values"] == n_values
        assert abs(row["n_distinct"] - n_distinct) <= 0.05 * n_distinct
        if not n_values:
            assert row["q50"] is row["min_value"] is None
            continue
        assert (row["min_value"], row["max_value"]) == (values[0], values[-1])
        for name, quantile in profiling.QUARTILES.items():
            low = max(floor((quantile - 0.01) * n_values) - 1, 0)
            high = min(ceil((quantile + 0.01) * n_values), n_values - 1)
            assert values[low] <= row[name] <= values[high]


def test_sketch_profile_shuffles_input_rows_only_when_repartitioning(spark):
    df = make_station_series(spark, co=[1, 2, 2])
    direct_df, repartitioned_df = (
        profiling.sketch_profile(df, ["co"], repartition)
        for repartition in (False, True)
    )
    pre_aggregation_plans = [
        get_physical_plan(profile_df).split("partial_percentile")[-1]
        for profile_df in (direct_df, repartitioned_df)
    ]
    assert ["Exchange" in plan for plan in pre_aggregation_plans] == [False, True]
    assert collect_records(direct_df) == collect_records(repartitioned_df)
