"""MLlib pipeline stages, cross-validation of any estimator, and saved sequence models."""

import os
import threading

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression

from hazecast.jobs import choose, evaluate
from hazecast.models import stages, validation
from hazecast.models.sequence_models import SequenceModel
from hazecast.operators import sequences
from hazecast.operators.scaling import ScaleParams, Scaler
from hazecast.schema import FEATURES, ORDINAL_COL, SEQ_COL
from hazecast.sources.catalog import load
from tests.support import NAN, make_station_series, column, collect_records, settings


def test_scaled_pipeline_round_trips_before_and_after_fitting(spark, tmp_path):
    df = make_station_series(
        spark, co=[0, 2, 4, NAN], o3=[5, 5, 5, 5], aqi_index=[1, 2, 3, 1]
    )
    stages.build_scaled_pipeline(
        stages.LeastSquares(), ["o3", "co"], ORDINAL_COL, "min_max"
    ).save(f"{tmp_path}/unfitted")
    Pipeline.load(f"{tmp_path}/unfitted").fit(df).save(f"{tmp_path}/fitted")
    model = PipelineModel.load(f"{tmp_path}/fitted")
    assert model.stages[0].scaler == Scaler(
        (ScaleParams("o3", 4, 5, 1), ScaleParams("co", 4, 0, 4))
    )
    scored_df = model.transform(
        make_station_series(spark, co=[10, None], o3=[9, 9])
    ).drop("features")
    assert (
        column(scored_df, "prediction", SEQ_COL),
        column(scored_df, "co", SEQ_COL),
    ) == (pytest.approx([6, 1]), [10, None])


def test_cross_validate_supports_mllib_estimator_and_custom_fold_count(spark):
    df = make_station_series(spark, co=[0, 1, 2, 3, 4], aqi_index=[0, 1, 2, 13, 14])
    folds = validation.cross_validate(
        df,
        stages.build_scaled_pipeline(LinearRegression(), ["co"], ORDINAL_COL),
        ["co"],
        folds=2,
    )
    assert [(fold.n_rows, fold.mse) for fold in folds] == [
        (3, pytest.approx(100)),
        (2, pytest.approx(100)),
    ]


def test_model_selection_saves_best_custom_candidate_and_breaks_ties_by_order(
    spark, tmp_path
):
    co = [n % 4 for n in range(24)]
    df = make_station_series(
        spark,
        co=[*co, 1],
        aqi_index=[*(1 + 4 * (level in (1, 2)) for level in co), None],
    )
    candidates = {
        "line": stages.LeastSquares(),
        "tree": DecisionTreeRegressor(),
        "twin": DecisionTreeRegressor(),
    }
    report_df = choose.select_by_cross_validation(
        df, str(tmp_path), candidates, folds=3, features=["co"]
    )
    assert (
        report_df.where("is_best").select("model_name", "n_rows", "refit_mse").collect()
        == [("tree", 8, 0)] * 3
    )
    scored_df = choose.load_best_model(spark, str(tmp_path)).transform(
        make_station_series(spark, co=[0, 2])
    )
    assert column(scored_df.drop("features"), "prediction", SEQ_COL) == [1, 5]


def test_unpicklable_model_is_loaded_once_per_worker(spark, tmp_path):
    def make_predict_fn():
        lock = threading.Lock()
        with open(tmp_path / "loads", "a") as load_log:
            print(os.getpid(), file=load_log)
        return lambda windows: lock and windows[:, :, 0] @ [10, 1]

    windows_df = spark.range(0, 4000, 1, 64).selectExpr(
        "id", "array(array(double(id), 0D), array(1D, 0D)) AS inputs"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}):
        scores = column(
            sequences.score_sequences(windows_df, make_predict_fn, 2, 2), "score", "id"
        )
    worker_pids = (tmp_path / "loads").read_text().split()
    assert scores == [10 * n + 1 for n in range(4000)]
    assert (
        len(worker_pids) == len(set(worker_pids)) < 64
        and str(os.getpid()) not in worker_pids
    )


def test_saved_model_is_evaluated_on_scaled_windows_from_test_split_only(
    spark, tmp_path
):
    def load_predict_fn(model_files):
        factor = float(model_files["parts/factor.txt"])
        return lambda windows: factor * windows[:, -1:, 0]

    make_station_series(
        spark, "feature_rows", co=list(range(40)), calculated_aqi=[50] * 40
    ).write.parquet(f"{tmp_path}/table")
    model = SequenceModel(
        {"parts/factor.txt": b"-3"},
        Scaler((ScaleParams("co", 0, 36, 2),)),
        ScaleParams("target", 0, 20, 10),
        3,
    )
    with pytest.raises(FileNotFoundError, match="sequence model"):
        evaluate.evaluate_sequence_model(
            spark, f"{tmp_path}/table", f"{tmp_path}/model", load_predict_fn
        )
    model.save(spark, f"{tmp_path}/model")
    (metrics,) = collect_records(
        evaluate.evaluate_sequence_model(
            spark, f"{tmp_path}/table", f"{tmp_path}/model", load_predict_fn
        )
    )
    # The test split is rows 34 to 39, so the windows end at 36, 37 and 38 and predict 20, 5 and 0 (clipped at zero).
    assert (metrics["n_windows"], metrics["overall_mae"], metrics["r2"]) == (
        3,
        pytest.approx((30 + 45 + 50) / 3),
        None,
    )

    next(tmp_path.glob("model/*/parts/factor.txt")).unlink()
    with pytest.raises(FileNotFoundError, match="model file"):
        SequenceModel.load(spark, f"{tmp_path}/model")
