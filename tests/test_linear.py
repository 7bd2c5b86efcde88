from dataclasses import replace

import numpy as np
import pytest

from hazecast.models import evaluation, linear
from hazecast.models.linear import LinearModel, Term
from hazecast.operators.moments import Moments
from hazecast.plans.datasets_sql import PRUNE_FEATURES
from hazecast.plans.shared_sql import split
from hazecast.schema import SEQ_COL
from hazecast.sources.catalog import load
from tests.support import NAN, make_station_series, column


def test_collinear_features_share_weight_and_constant_features_get_zero(spark):
    df = make_station_series(spark, co=[0, 2], no=[10, 30], o3=[0.1, 0.1], so2=[1, 9])
    model = linear.fit_linear("line", Moments.of(df, ["co", "no", "o3", "so2"]))
    assert [model.intercept, *[term.weight for term in model.terms]] == pytest.approx(
        [5, 2, 2, 0]
    )


def test_missing_and_unknown_features_are_imputed_with_zero_or_center(spark):
    terms = (
        Term("co", None, 10, 2, 4),
        Term("aqi_index", None, 1, 1, 1),
        Term("CO", None, 0, 1, 1000),
    )
    model = LinearModel("m", 100, terms)
    df = make_station_series(spark, co=[12, NAN], aqi_index=[5, 5])
    assert column(model.score(df, "score"), "score", SEQ_COL) == [103, 79]
    assert column(
        replace(model, missing_as_center=True).score(df, "score"), "score", SEQ_COL
    ) == [104, 100]


def test_load_model_raises_for_missing_model(spark, tiny_dir):
    with pytest.raises(LookupError, match="absent"):
        linear.load_model(load(spark, tiny_dir, "stored_models"), "absent")


def test_r2_is_negative_for_reversed_predictions_and_null_for_constant_target(spark):
    df = make_station_series(spark, co=[1, 2, 3], no=[3, 2, 1], o3=[0.1] * 3)
    assert evaluation.evaluate_predictions(df, "no", "co")["r2"] == pytest.approx(-3)
    assert evaluation.evaluate_predictions(df, "no", "o3")["r2"] is None


def test_leaderboard_breaks_ties_by_model_order_and_skips_ensemble_for_single_model(
    spark,
):
    ddl = "co double, target double, split_name string"
    df = make_station_series(
        spark, ddl, co=[1, 2], target=[2, 4], split_name=["validation", "test"]
    )
    models = [
        LinearModel(name, 0, (Term("co", None, 0, 1, 1),)) for name in ("b.1", "B.1")
    ]
    scored_df = evaluation.score_models(df, models)
    assert column(
        evaluation.build_leaderboard(scored_df, ["b.1", "B.1"]),
        "model_name",
        "rmse_rank",
    ) == ["b.1", "B.1", "ensemble"]
    assert column(evaluation.build_leaderboard(scored_df, ["b.1"]), "model_name") == [
        "b.1"
    ]


@pytest.mark.parametrize("step", [None, 0, 25])
def test_sequence_model_rejects_steps_outside_window(step):
    with pytest.raises(ValueError, match="outside its window"):
        LinearModel("far", 0, (Term("co", step, 0, 1, 1),)).on_windows()
