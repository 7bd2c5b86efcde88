import pytest

from hazecast.models import stages
from hazecast.models.validation import Folds


def test_identical_scalers_are_fitted_once_per_fold_on_training_rows_only(
    spark, monkeypatch
):
    folds = Folds.of(
        spark.range(40).selectExpr("id AS seq", "double(id) AS a", "a * sin(a) AS y"),
        ["a"],
        "y",
        folds=2,
    )
    configs = {
        "linear": (0.0, "standard"),
        "ridge": (1.0, "standard"),
        "ranged": (1.0, "min_max"),
    }
    pipelines = {
        name: stages.build_scaled_pipeline(
            stages.LeastSquares(penalty=penalty), ["a"], "y", method
        )
        for name, (penalty, method) in configs.items()
    }
    expected = folds._test(pipelines["ridge"], folds.summaries[1])
    fitted_centers = []
    original_fit = stages.FeatureScaler._fit

    def fit_spy(scaler, df):
        model = original_fit(scaler, df)
        fitted_centers.append(model.scaler.scales[0].center)
        return model

    monkeypatch.setattr(stages.FeatureScaler, "_fit", fit_spy)
    assert tuple(folds.validate(pipelines)["ridge"][1]) == pytest.approx(
        tuple(expected)
    )
    assert sorted(fitted_centers) == [0, 9.5, 20, 29.5]
