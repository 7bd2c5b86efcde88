from dataclasses import replace
from itertools import combinations
from math import comb

import numpy as np
import pytest
from pyspark.sql import functions as F

from hazecast.jobs import offline
from hazecast.models import forests, shapley
from hazecast.models.trees import Trees
from hazecast.plans import AS_OF, explanation, exports, forecasts
from hazecast.plans.shared_sql import split
from hazecast.schema import (
    FEATURES,
    ORDINAL_COL,
    SEQ_COL,
    SPLIT_COL,
    STATION_COL,
    build_ddl,
)
from hazecast.sources.catalog import load
from tests.support import (
    NAN,
    make_station_series,
    column,
    frame,
    collect_records,
    settings,
    table,
)


def expected_value(nodes: dict, node: dict, row: dict, coalition: set) -> float:
    if None in (node["feature"], node["threshold"], node["left_id"], node["right_id"]):
        return node["mean_target"]
    children = nodes[node["left_id"]], nodes[node["right_id"]]
    if node["feature"] in coalition:
        return expected_value(
            nodes, children[row[node["feature"]] > node["threshold"]], row, coalition
        )
    return (
        sum(
            child["n_rows"] * expected_value(nodes, child, row, coalition)
            for child in children
        )
        / node["n_rows"]
    )


def brute_force_shapley(forest: list[dict], row: dict) -> tuple[dict, float, float]:
    """Return Shapley values, base value and prediction by enumerating every coalition of each tree's features."""
    nodes = {node["node_id"]: node for node in forest}
    roots = [node for node in forest if node["node_depth"] == 0]
    shapley_values = dict.fromkeys(row, 0.0)
    for root in roots:
        tree_features = {
            node["feature"] for node in forest if node["tree_id"] == root["tree_id"]
        } - {None}
        subsets = [
            frozenset(subset)
            for size in range(len(tree_features) + 1)
            for subset in combinations(tree_features, size)
        ]
        subset_values = {
            subset: expected_value(nodes, root, row, subset) for subset in subsets
        }
        for subset in subsets:
            for feature in tree_features - subset:
                weight = 1 / (
                    len(tree_features)
                    * comb(len(tree_features) - 1, len(subset))
                    * len(roots)
                )
                shapley_values[feature] += weight * (
                    subset_values[subset | {feature}] - subset_values[subset]
                )
    base_value, prediction = (
        np.mean([expected_value(nodes, root, row, coalition) for root in roots])
        for coalition in (set(), set(row))
    )
    return shapley_values, base_value, prediction


def assert_shapley_values_match(explanations_df, forest: list[dict]):
    for _, group in frame(explanations_df, SEQ_COL).groupby(SEQ_COL):
        shapley_values, base_value, prediction = brute_force_shapley(
            forest, dict(zip(group["feature"], group["feature_value"]))
        )
        assert dict(zip(group["feature"], group["contribution"])) == pytest.approx(
            shapley_values, abs=1e-10
        )
        assert group[["base", "prediction"]].drop_duplicates().to_numpy().tolist() == [
            pytest.approx([base_value, prediction])
        ]


@pytest.fixture(scope="module")
def odd_forest(spark):
    """Return an edge-case forest: a repeated split feature, an empty leaf, a null threshold and a root-only tree."""
    field_names = "node_id tree_id node_depth n_rows mean_target impurity feature threshold left_id right_id".split()
    nodes = [
        (1, 0, 0, 10, 3.0, 4.0, "co", 5.0, 2, 3),
        (2, 0, 1, 6, 2.0, 1.0, "o3", 1.0, 4, 5),
        (3, 0, 1, 4, 4.5, 1.0, "no", 0.0, 8, 9),
        (4, 0, 2, 2, 1.0, 0.0, "o3", None, 6, 7),
        (5, 0, 2, 4, 2.5, 1.0, "co", 2.0, 6, 7),
        (6, 0, 3, 1, 0.0, 0.0),
        (7, 0, 3, 3, 3.3, 0.0),
        (8, 0, 2, 0, 9.0, 0.0),
        (9, 0, 2, 4, 4.5, 1.0),
        (10, 1, 0, 10, 7.0, 2.0),
    ]
    return table(
        spark, "forest_nodes", [dict(zip(field_names, node)) for node in nodes]
    )


@pytest.mark.parametrize("tabulated", [8, 0])
def test_shapley_values_match_brute_force_on_edge_case_forest(
    spark, odd_forest, tabulated, monkeypatch
):
    monkeypatch.setattr(shapley, "_MAX_TABULATED", tabulated)
    df = make_station_series(
        spark, co=[5, 2, 9, NAN, 9], o3=[1, 2, 2, None, 0], no=[0, 1, 1, 0, 0]
    )
    trees = Trees.from_table(odd_forest, ["so2", "co", "o3", "no"])
    assert_shapley_values_match(
        shapley.explain(df, trees, [SEQ_COL]), collect_records(odd_forest)
    )


def test_impurity_importance_skips_trees_without_gain(odd_forest):
    importance = Trees.from_table(
        odd_forest, ["so2", "co", "o3", "no"]
    ).impurity_importance()
    assert importance == pytest.approx({"so2": 0, "co": 34 / 36, "o3": 2 / 36, "no": 0})


def test_stored_forest_shapley_values_are_exact_and_ranked_by_mean_absolute_value(
    spark, tiny_dir
):
    explanations_df = explanation.explain_predictions(spark, tiny_dir)
    pdf = frame(explanations_df, SEQ_COL)
    assert len(pdf) == len(FEATURES) * load(spark, tiny_dir, "cleaned_rows").count()
    assert_shapley_values_match(
        explanations_df.where(F.col(SEQ_COL) == int(pdf[SEQ_COL].max())),
        collect_records(load(spark, tiny_dir, "forest_nodes")),
    )
    mean_abs_shap = (
        pdf["contribution"]
        .abs()
        .groupby(pdf["feature"])
        .mean()
        .sort_values(ascending=False, kind="stable")
    )
    importances = frame(
        explanation.compare_importances(spark, tiny_dir), "shapley_rank"
    )
    assert dict(
        zip(importances["feature"], importances["shapley_importance"])
    ) == pytest.approx(mean_abs_shap[:15].to_dict())


def test_dependence_bins_partition_the_explanations(spark, tiny_dir):
    feature_groups = frame(
        explanation.explain_predictions(spark, tiny_dir), SEQ_COL
    ).groupby("feature")
    bins = frame(explanation.feature_dependence(spark, tiny_dir), "feature", "bin_no")
    assert bins.groupby("feature")["n_rows"].sum().equals(feature_groups.size())
    for bin_row in bins.itertuples():
        group = feature_groups.get_group(bin_row.feature)
        contributions = group["contribution"][
            group["feature_value"].between(bin_row.min_value, bin_row.max_value)
        ]
        expected = (len(contributions), contributions.mean(), contributions.std(ddof=0))
        assert (
            bin_row.n_rows,
            bin_row.mean_contribution,
            bin_row.contribution_sd,
        ) == pytest.approx(expected)
    assert len(bins[bins["feature"] == "pm2_5"]) == 10


@pytest.fixture(scope="module")
def labelled(spark, tiny_dir):
    return forests.prepare_labelled_rows(
        load(spark, tiny_dir, "cleaned_rows"), [ORDINAL_COL]
    )


def test_load_or_fit_forests_forwards_max_depth(spark, tiny_dir, tmp_path):
    models = offline.load_or_fit_forests(
        load(spark, tiny_dir, "cleaned_rows"), str(tmp_path), trees=2, depth=7
    )
    assert max(tree.depth for model in models for tree in model.forest.trees) == 7


def test_feature_importance_ranks_particulates_first_and_writes_additive_explanations(
    spark, tiny_dir, tmp_path
):
    importances = frame(
        offline.compute_feature_importance(
            load(spark, tiny_dir, "cleaned_rows"), f"{tmp_path}/why", trees=10
        ),
        "shapley_rank",
    )
    assert (
        importances.loc[0, "feature"] in ("pm2_5", "pm10")
        and importances.loc[0, "impurity_rank"] == 1
    )
    assert importances["impurity_importance"].sum() == pytest.approx(1)
    explanations = frame(spark.read.parquet(f"{tmp_path}/why"), SEQ_COL).groupby(
        SEQ_COL
    )
    assert len(explanations) == importances.loc[0, "n_rows"]
    assert list(
        explanations["contribution"].sum() + explanations["base"].max()
    ) == pytest.approx(list(explanations["prediction"].max()))


def test_cross_validation_outperforms_training_mean_baseline(labelled):
    report = frame(forests.fold_report(labelled, trees=10), "fold_no")
    folds = np.array_split(frame(labelled, SEQ_COL)[ORDINAL_COL].to_numpy(), 5)
    baseline_mses = [
        np.mean((fold - np.concatenate(folds[:i] + folds[i + 1 :]).mean()) ** 2)
        for i, fold in enumerate(folds)
    ]
    assert list(report["baseline_mse"]) == pytest.approx(baseline_mses)
    assert report.loc[0, ["rmse", "mse_sd"]].tolist() == pytest.approx(
        [report["mse"].mean() ** 0.5, report["mse"].std(ddof=0)]
    )
    assert report.loc[0, "mean_mse"] < np.mean(baseline_mses) / 2


def test_ablating_predictive_features_increases_rmse(labelled):
    importance = {"hour": 3.0, "pm2_5": 0.0, "pm10": 0.0, "wind_direction_10m": 2.0}
    full, reduced = collect_records(
        forests.ablation_report(labelled, importance, trees=5), "variant"
    )
    assert (full["dropped"], full["rmse_change_percent"], reduced["dropped"]) == (
        None,
        0,
        "pm10,pm2_5",
    )
    assert reduced["rmse_change_percent"] > 50


def test_saved_forests_are_reused_and_corrupt_ones_refitted(
    spark, tiny_dir, tmp_path, monkeypatch
):
    cleaned_df = load(spark, tiny_dir, "cleaned_rows")
    # Simulate a corrupt manifest.
    (tmp_path / "manifest.json").write_text("{")
    first_run = frame(
        offline.predict_both_labels(cleaned_df, str(tmp_path), trees=10), SEQ_COL
    )
    train = first_run[first_run[SPLIT_COL] == "train"]
    test = first_run[first_run[SPLIT_COL] == "test"]
    for label in offline.LABELS:
        assert (
            first_run[f"predicted_{label}"]
            .between(train[label].min(), train[label].max())
            .all()
        )
        assert ((test[label] - test[f"predicted_{label}"]) ** 2).mean() < (
            (test[label] - train[label].mean()) ** 2
        ).mean()
    monkeypatch.delattr(forests, "fit_forest")
    assert frame(
        offline.predict_both_labels(cleaned_df, str(tmp_path)), SEQ_COL
    ).equals(first_run)

    data_path = exports.export_csv(spark, tiny_dir, "cleaned_rows", str(tmp_path))
    results = frame(
        offline.forecast_with_forests(
            spark, data_path, str(tmp_path), AS_OF, f"{tmp_path}/out"
        ),
        STATION_COL,
    )
    assert (
        results["predicted_aqi_index"].between(1, 5).all()
        and results["predicted_calculated_aqi"].nunique() > 5
    )

    model = replace(
        offline.load_or_fit_forests(cleaned_df, str(tmp_path))[1],
        missing_as_center=True,
    )
    train_means = (
        frame(forests.prepare_labelled_rows(cleaned_df, offline.LABELS), SEQ_COL)
        .merge(train[[SEQ_COL]])[list(FEATURES)]
        .mean()
    )
    assert model.features == pytest.approx(train_means.to_dict())
    null_row_score, mean_row_score = column(
        model.score(table(spark, build_ddl(FEATURES), [{}, model.features]), "score"),
        "score",
    )
    assert null_row_score == mean_row_score


def test_forest_forecast_tracks_per_station_label_means(spark, small_dir):
    predictions = frame(
        forecasts.forecast_from_two_target_forest(spark, small_dir), "forecast_date"
    )
    predictions = predictions.groupby(STATION_COL).first()
    pdf = frame(
        forests.prepare_labelled_rows(
            load(spark, small_dir, "cleaned_rows"), offline.LABELS
        ),
        SEQ_COL,
    )
    pdf["tier"] = np.select(
        [(pdf["month"] == 4) & (pdf["year"] == 2025), pdf["month"] == 4], [1, 2], 3
    )
    station_means = (
        pdf[pdf["tier"] == pdf.groupby(STATION_COL)["tier"].transform("min")]
        .groupby(STATION_COL)
        .mean()
    )
    for label in offline.LABELS:
        assert (
            (predictions[f"predicted_{label}"] - station_means[label]) ** 2
        ).mean() <= 0.8**2 * station_means[label].var(ddof=0)


@pytest.fixture(scope="module")
def curved(spark):
    """Return a dataset with a nonlinear target that a linear model cannot fit."""
    df = spark.range(1200).selectExpr(
        "id", "sin(id) AS a", "cos(7 * id) AS b", "sin(id * id) AS noise"
    )
    return df.selectExpr(
        "*",
        "1L AS station_id",
        "timestamp_seconds(id) AS event_timestamp",
        "100 * abs(a) + 50 * b * b AS target",
        "CASE WHEN id < 800 THEN 'train' WHEN id < 1000 THEN 'validation' ELSE 'test' END AS split_name",
    )
