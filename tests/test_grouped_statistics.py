"""Test grouped profiles and model diagnostics against NumPy, including null keys and groups split across tasks."""

import numpy as np
import pytest

from hazecast.models import evaluation
from hazecast.operators import profiling, selection, splits
from hazecast.operators.splits import TEST, TRAIN, VALIDATION
from hazecast.schema import SPLIT_COL, TARGET_COL
from hazecast.session import create_small_df
from tests.support import INF, NAN, table

LEVELS_BY_CITY = {
    "large": np.random.default_rng(0).integers(0, 30, 40).tolist(),
    None: [1, 2, 6],
    "single": [4],
}
MODELS = ["low", "high"]


def collect_by_key(df, key_col: str) -> dict:
    return {(row["city"], row[key_col]): row for row in df.collect()}


def make_observations(spark):
    rows = [
        (city, level, None)
        for city, levels in LEVELS_BY_CITY.items()
        for level in [*levels, NAN]
    ]
    return create_small_df(spark, rows, "city string, co double, o3 double")


def make_predictions(spark):
    """Build predictions whose test errors for `low` and `high` are -1 and +3 in the large city, -3 and +1 elsewhere."""
    rows = [("large", VALIDATION, 10, 8, 12)]
    for city, levels in LEVELS_BY_CITY.items():
        low_error, high_error = (1, 3) if city == "large" else (3, 1)
        rows += [
            (city, TEST, level, level - low_error, level + high_error)
            for level in levels
        ]
    prediction_ddl = ", ".join(
        f"{evaluation.prediction_column_name(model)} double" for model in MODELS
    )
    return create_small_df(
        spark,
        rows,
        f"city string, {SPLIT_COL} string, {TARGET_COL} double, {prediction_ddl}",
    )


def test_profile_is_exact_per_group_and_column(any_blocks, spark):
    profiles = collect_by_key(
        profiling.profile(make_observations(spark), ["co", "o3"], by=["city"]),
        "column_name",
    )
    assert len(profiles) == 2 * len(LEVELS_BY_CITY)
    for city, levels in LEVELS_BY_CITY.items():
        stddev = np.std(levels, ddof=1) if len(levels) > 1 else None
        expected = [
            len(levels) + 1,
            len(levels),
            np.mean(levels),
            stddev,
            *np.quantile(levels, [0, 0.25, 0.5, 0.75, 1]),
        ]
        assert list(profiles[city, "co"][2:]) == pytest.approx(expected)
        assert profiles[city, "o3"][2:] == (len(levels) + 1, 0, *[None] * 7)


def test_leaderboard_ranks_per_group_and_breaks_ties_by_model_order(spark):
    leaderboard = collect_by_key(
        evaluation.build_leaderboard_by_group(
            make_predictions(spark), MODELS, ["city"]
        ),
        "rmse_rank",
    )
    for city, (best, worst) in {"large": MODELS, None: MODELS[::-1]}.items():
        ranked = [
            (row.model_name, row.rmse, row.is_best)
            for row in (leaderboard[city, rank] for rank in (1, 2, 3))
        ]
        assert ranked == [
            (best, 1, True),
            (evaluation.ENSEMBLE, 1, False),
            (worst, 3, False),
        ]
    assert leaderboard["single", 1].r2 is None


def test_residual_report_uses_group_mean_as_baseline(any_blocks, spark):
    test_df = make_predictions(spark).where(f"{SPLIT_COL} = '{TEST}'")
    report = collect_by_key(
        evaluation.residual_report_by_group(test_df, MODELS, ["city"]), "model_name"
    )
    for city, levels in LEVELS_BY_CITY.items():
        row = report[city, "low"]
        deviations = np.abs(levels - np.mean(levels))
        assert (row.baseline_rmse, row.baseline_mae) == pytest.approx(
            (np.std(levels), deviations.mean())
        )
        assert row.residual_mean == (1 if city == "large" else 3)
    assert report[None, "high"].biased and report["single", "high"].biased is None
    assert report["single", "high"].rmse_gain_percent is None


def test_features_are_ranked_per_group_by_pairwise_complete_correlation(spark):
    x, noise = np.random.default_rng(1).standard_normal((2, 50))
    rows = [("large", a, b, a + b / 9) for a, b in zip(x, noise)] + [
        ("large", INF, None, 1),
        ("large", 1, 1, NAN),
    ]
    rows += [(None, level, -3 * level, level) for level in (1, 2, 6)] + [
        ("unlabelled", 1, 2, None)
    ]
    df = create_small_df(spark, rows, "city string, o3 double, co double, label double")
    correlations = collect_by_key(
        selection.target_correlations(df, ["o3", "co"], "label", by=["city"]),
        "corr_rank",
    )
    for rank, (name, values) in enumerate({"o3": x, "co": noise}.items(), start=1):
        assert correlations["large", rank][1:4] == (
            name,
            50,
            pytest.approx(abs(np.corrcoef(values, x + noise / 9)[0, 1])),
        )
    assert [
        (correlations[None, rank].feature, correlations[None, rank].n_above_0_3)
        for rank in (1, 2)
    ] == [("co", 2), ("o3", 2)]
    assert correlations["unlabelled", 2][1:] == ("o3", 0, None, 2, True, 0, 0)
    empty_input_result = selection.target_correlations(
        df.limit(0), ["o3", "co"], "label"
    )
    assert [row[:3] for row in empty_input_result.collect()] == [
        ("co", 0, None),
        ("o3", 0, None),
    ]


def test_missing_label_is_imputed_with_group_mean_or_global_mean(any_blocks, spark):
    labels = [
        (city, level)
        for city, levels in (LEVELS_BY_CITY | {"unlabelled": []}).items()
        for level in [*levels, NAN]
    ]
    df = create_small_df(
        spark,
        [(i, *row) for i, row in enumerate(labels)],
        "no int, city string, label double",
    )
    imputed_rows = selection.with_target(df, "label", ["city"], ["no"]).collect()
    means = {
        city: np.mean(levels)
        for city, levels in (
            LEVELS_BY_CITY | {"unlabelled": sum(LEVELS_BY_CITY.values(), [])}
        ).items()
    }
    expected = [means[city] if np.isnan(level) else level for city, level in labels]
    assert [row[TARGET_COL] for row in sorted(imputed_rows)] == pytest.approx(expected)


def test_outlier_bounds_are_computed_per_group_from_train_split(any_blocks, spark):
    targets = [
        (city, TRAIN, level)
        for city, levels in LEVELS_BY_CITY.items()
        for level in levels
    ]
    targets += [(city, TEST, level) for city in LEVELS_BY_CITY for level in (25, 999)]
    ddl = f"no int, city string, {SPLIT_COL} string, {TARGET_COL} double"
    df = create_small_df(spark, [(i, *row) for i, row in enumerate(targets)], ddl)
    inliers = splits.trim_outliers_by_group(df, ["city"], ["no"]).collect()
    outliers = set(targets) - {row[1:4] for row in inliers}
    assert (
        outliers == {("large", TEST, 999), (None, TEST, 25), (None, TEST, 999)}
        and len(inliers) == len(targets) - 3
    )
    upper_bounds = {
        city: np.mean(LEVELS_BY_CITY[city]) + 5 * np.std(LEVELS_BY_CITY[city], ddof=1)
        for city in ("large", None)
    }
    assert {row.city: row["upper"] for row in inliers} == pytest.approx(
        upper_bounds | {"single": None}
    )
