"""Compare per-station moments, feature selection and models with NumPy and pandas references."""

import logging

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hazecast.jobs import station_training
from hazecast.models import per_station
from hazecast.operators import keyed_moments
from hazecast.operators.keyed_moments import KeyedMoments
from hazecast.operators.moments import Moments
from hazecast.operators.skew import BLOCK_ROWS_CONF_KEY
from hazecast.schema import AQI_COL, FEATURES, STATION_COL, TIME_COL
from hazecast.sources.catalog import load
from tests.support import time_at, column, frame, collect_records, settings, table


def test_keyed_moments_match_numpy_and_split_skewed_key_across_tasks(
    spark, monkeypatch
):
    value_exprs = ["1e6 + sin(id) AS a", "cos(id * id) AS b", "0.1D AS flat"]
    df = spark.range(6000).selectExpr(
        "id", "if(id < 4000, NULL, string(id % 7)) AS city", *value_exprs
    )
    fold_results = []
    original_fold = keyed_moments._folded
    monkeypatch.setattr(
        keyed_moments,
        "_folded",
        lambda *args: fold_results.append(original_fold(*args)) or fold_results[-1],
    )
    small_batch_conf = {
        BLOCK_ROWS_CONF_KEY: "300",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "99",
    }
    with settings(
        spark,
        small_batch_conf | {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        partial_moments = [
            KeyedMoments.of(
                df.where(f"id % 2 = {n}"), ["a", "b", "flat"], ["city"], ["id"]
            )
            for n in (0, 1)
        ]
        merged = collect_records(
            partial_moments[0].merged(partial_moments[1]).table, "city"
        )
        assert fold_results[0].agg(F.max("count")).first()[0] < 1200
    groups = frame(df, "id").groupby("city", dropna=False)
    for row, (_, group) in zip(merged, groups, strict=True):
        moments = Moments.from_stored(("a", "b", "flat"), row["count"], row["numbers"])
        np.testing.assert_allclose(
            moments.correlation[:2, :2], np.corrcoef(group["a"], group["b"]), atol=1e-9
        )
        assert (moments.count, moments.variance[2]) == (len(group), 0)


def select_expected_features(pdf: pd.DataFrame) -> list[str]:
    correlated_mask = np.tril(pdf[list(FEATURES)].corr().abs() > 0.95 + 1e-9, -1).any(
        axis=1
    )
    return [
        name
        for name, is_correlated in zip(FEATURES, correlated_mask)
        if not is_correlated and pdf[name].var(ddof=0) > 0.01 + 1e-9
    ]


def fit_reference_ridge(
    train: pd.DataFrame, target: str, features: list[str], test: pd.DataFrame
) -> tuple[np.ndarray, pd.Series]:
    center = train[features].mean()
    scale = train[features].std(ddof=0).where(train[features].nunique() > 1, 1)
    x_scaled = ((train[features] - center) / scale).to_numpy()
    y_centered = train[target] - train[target].mean()
    weights = np.linalg.solve(
        x_scaled.T @ x_scaled + np.eye(len(features)), x_scaled.T @ y_centered
    )
    return weights, (
        train[target].mean() + ((test[features] - center) / scale) @ weights
    ).clip(lower=0)


def test_training_overwrites_existing_output_and_saved_models_score_new_rows(
    spark, tmp_path, caplog
):
    label_fns = {1: lambda co: 10 + 2 * co, 2: lambda co: 7, 3: lambda co: None}
    records = [
        {STATION_COL: s, TIME_COL: time_at(n), "co": n % 5, AQI_COL: label_fn(n % 5)}
        for s, label_fn in label_fns.items()
        for n in range(20)
    ]
    table(spark, "feature_rows", records).write.parquet(f"{tmp_path}/table")
    table(spark, "feature_rows", records).write.parquet(f"{tmp_path}/saved/models")
    with caplog.at_level(logging.INFO, "hazecast"):
        report = station_training.train_station_models(
            spark, f"{tmp_path}/table", f"{tmp_path}/saved", penalty=0
        )
    assert column(report, "features", STATION_COL) == [["co"], None, None]
    assert "2 stations got no model, starting with [2, 3]" in caplog.text
    output_dfs = [
        spark.read.parquet(f"{tmp_path}/saved/{name}")
        for name in ("verdicts", "correlations")
    ]
    assert [df.count() for df in output_dfs] == [3 * 22, 3 * 231]

    new_records = [
        {TIME_COL: time_at(0), "co": 100},
        {TIME_COL: time_at(1), "co": -100},
        {TIME_COL: time_at(2)},
        {TIME_COL: time_at(3), STATION_COL: 2, "co": 1},
    ]
    models = station_training.read_models(spark, f"{tmp_path}/saved")
    scored_df = per_station.score(table(spark, "feature_rows", new_records), models)
    assert column(scored_df, "prediction", TIME_COL) == pytest.approx(
        [210, 0, 10, None]
    )
