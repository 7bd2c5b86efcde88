from collections import Counter
from math import ceil, sqrt

import numpy as np
import pytest

from hazecast.operators import features, ranking, selection, splits
from hazecast.operators.moments import Moments
from hazecast.operators.scaling import Scaler
from hazecast.plans import datasets
from hazecast.plans.features_sql import TRAINING_FEATURE_TABLE
from hazecast.schema import SEQ_COL, SPLIT_COL, STATION_COL, TIME_COL
from tests.support import (
    INF,
    make_station_series,
    time_at,
    column,
    frame,
    collect_records,
    run_sql,
    table,
)

TARGETS_SCHEMA = "station_id bigint, event_timestamp timestamp, target double"


def make_station_targets(spark, *targets: list):
    rows = [
        {STATION_COL: s, TIME_COL: time_at(i), "target": value}
        for s, values in enumerate(targets)
        for i, value in enumerate(values)
    ]
    return table(spark, TARGETS_SCHEMA, rows)


def test_split_sizes_use_double_precision_arithmetic(spark):
    sizes = (
        splits.time_split(make_station_targets(spark, [0] * 4343, [0] * 90, [0]))
        .groupBy(STATION_COL, SPLIT_COL)
        .count()
    )
    assert column(sizes, "count", STATION_COL, SPLIT_COL) == [
        652,
        3040,
        651,
        14,
        62,
        14,
        1,
    ]


def test_only_sorted_or_initially_constant_stations_are_shuffled(any_blocks, spark):
    df = make_station_targets(
        spark, [1, 5, 2] * 10, list(range(30)), [3] * 21 + [9, 1] * 4 + [5]
    )
    split = frame(splits.time_split_with_fallback(df)[0], STATION_COL, TIME_COL)
    for (_, station), shuffled in zip(
        split.groupby(STATION_COL), (False, True, True), strict=True
    ):
        assert set(station["shuffled"]) == {shuffled}
        assert sorted(station["row_no"]) == list(range(30))
        assert station["row_no"].is_monotonic_increasing != shuffled
        assert (
            list(station.sort_values("row_no")[SPLIT_COL])
            == ["train"] * 21 + ["validation"] * 4 + ["test"] * 5
        )
    assert frame(
        splits.time_split_with_fallback(df.repartition(5))[0], STATION_COL, TIME_COL
    ).equals(split)


def test_every_station_is_shuffled_if_trimming_leaves_constant_target(spark):
    split, trim = splits.time_split_with_fallback(
        make_station_targets(spark, [7] * 30 + [900] + [7] * 39 + [8, 6] * 15)
    )
    assert set(column(split, "shuffled")) == {True}
    assert trim.train_varies


def test_split_rejects_constant_target(spark):
    with pytest.raises(ValueError, match="constant"):
        splits.time_split_with_fallback(
            make_station_targets(spark, [0.1] * 20, [0.1] * 7)
        )


def test_trimming_is_skipped_if_it_would_drop_too_many_train_rows(spark):
    trim = splits.Trim.of(
        splits.time_split(make_station_targets(spark, [10, 12] * 9 + [-1, 999]))
    )
    assert trim.removed == {"train": 0, "validation": 0, "test": 2}
    df = splits.time_split(make_station_targets(spark, [-1, -1, *[10, 12] * 9]))
    assert splits.Trim.of(df).lower is None
    assert splits.Trim.of(df).apply(df).count() == 20


def test_drift_is_null_when_train_variance_is_zero(spark):
    drift = collect_records(
        splits.split_drift_report(
            splits.time_split(make_station_targets(spark, [0.1] * 8 + [1, 2]))
        )
    )
    assert {(row["mean_shift"], row["sd_drift"]) for row in drift} == {(None, None)}


def test_guarded_split_keeps_time_order_for_stations_passing_order_check(
    spark, tiny_dir
):
    guarded, baseline = (
        frame(query(spark, tiny_dir), STATION_COL, TIME_COL)
        for query in (datasets.guarded_split, datasets.time_split)
    )
    stations_to_shuffle = column(
        datasets.target_order_check(spark, tiny_dir).where("needs_shuffle"), STATION_COL
    )
    assert list(guarded["shuffled"]) == list(
        guarded[STATION_COL].isin(stations_to_shuffle)
    )
    assert guarded.loc[~guarded["shuffled"], baseline.columns].equals(
        baseline[~guarded["shuffled"]]
    )
    assert Counter(guarded[SPLIT_COL]) == Counter(baseline[SPLIT_COL])


def test_holdout_has_exact_size_and_is_evenly_distributed(spark, small_dir):
    is_test = (
        frame(datasets.random_holdout(spark, small_dir), SEQ_COL)[SPLIT_COL] == "test"
    ).to_numpy()
    assert is_test.sum() == ceil(len(is_test) / 5)
    for decile in np.array_split(is_test, 10):
        assert abs(decile.sum() - len(decile) / 5) <= 2 * sqrt(len(decile))


def test_sampling_depends_on_seed_but_not_input_order(spark):
    def get_sampled_ids(df, seed):
        holdout_df = splits.filter_split(
            splits.random_holdout(df, ["id"], seed=seed), "test"
        )
        return column(holdout_df, "id"), column(
            ranking.sample_exact(df, 5, ["id"], seed), "id", "draw_no"
        )

    baseline = get_sampled_ids(spark.range(15), 1)
    assert (len(baseline[0]), len(set(baseline[1]))) == (3, 5)
    assert (
        baseline
        == get_sampled_ids(spark.range(14, -1, -1, 3), 1)
        != get_sampled_ids(spark.range(15), 2)
    )


def test_importance_samples_are_nested_and_have_exact_sizes(spark, small_dir, tiny_dir):
    sample = frame(datasets.importance_samples(spark, small_dir), SEQ_COL)
    assert (sample[SEQ_COL].nunique(), len(sample), sample["to_explain"].sum()) == (
        3000,
        3000,
        500,
    )
    assert abs(sample["to_explain"][:1500].sum() - 250) < 2.5 * sqrt(500)
    eligible_seqs = run_sql(
        tiny_dir, "SELECT seq FROM cleaned_rows WHERE isfinite(aqi_index) ORDER BY seq"
    )[SEQ_COL].to_pylist()
    assert (
        column(
            datasets.importance_samples(spark, tiny_dir).where("to_explain"), SEQ_COL
        )
        == eligible_seqs
    )


@pytest.mark.parametrize("size", [5, 23, 200])
def test_folds_are_contiguous_with_larger_folds_first(spark, size):
    expected = [
        fold_no
        for fold_no, fold in enumerate(np.array_split(range(size), 5), start=1)
        for _ in fold
    ]
    assert (
        column(
            splits.assign_contiguous_folds(spark.range(size).repartition(3), "id"),
            "fold_no",
            "id",
        )
        == expected
    )


def test_target_falls_back_to_ordinal_when_label_column_is_missing(spark):
    df = make_station_series(spark, "feature_rows", aqi_index=[1, INF, 3]).drop(
        "calculated_aqi"
    )
    with pytest.warns(UserWarning, match="aqi_index"):
        assert column(selection.training_matrix(df), "target", TIME_COL) == [1, 2, 3]


def test_features_exclude_labels_and_label_derived_columns(spark):
    ddl = "station_id bigint, co double, co_lag_1h double, Calculated_AQI_lag_1h double, aqi_index double, city string"
    assert selection.leak_free_features(table(spark, ddl, []), raw_only=False) == [
        "co",
        "co_lag_1h",
    ]


def test_moments_match_numpy_across_batches_and_tasks(any_blocks, spark):
    values = np.random.default_rng(1).normal(1e6, 1, (2, 200))
    df = make_station_series(
        spark, co=values[0].tolist(), o3=values[1].tolist(), no=[0.1] * 200
    ).repartition(40)
    moments = Moments.of(df, ["co", "o3", "no"])
    assert moments.scatter[:2, :2] / 200 == pytest.approx(
        np.cov(values, bias=True), abs=1e-9
    )
    assert (moments.count, moments.mean[2], moments.variance[2]) == (200, 0.1, 0)


def test_feature_correlated_with_dropped_feature_is_also_pruned(spark):
    rng = np.random.default_rng(2)
    first = rng.normal(size=500)
    second = first + 0.28 * rng.normal(size=500)
    third = second + 0.28 * rng.normal(size=500)
    df = make_station_series(
        spark, co=first.tolist(), no=second.tolist(), o3=third.tolist(), so2=[5] * 500
    )
    results = [
        (result.correlated_with, result.verdict)
        for result in selection.prune(df, ["co", "no", "o3", "so2"])
    ]
    assert results == [
        (None, "kept"),
        ("co", "correlated"),
        ("no", "correlated"),
        (None, "low_variance"),
    ]


def test_engineered_feature_pruning_matches_numpy(spark, tiny_dir):
    feature_table = run_sql(tiny_dir, TRAINING_FEATURE_TABLE).drop(
        [STATION_COL, TIME_COL]
    )
    values = np.column_stack(
        [
            np.array(feature.to_pylist(), dtype=float)
            for feature in feature_table.columns
        ]
    )
    is_correlated = np.tril(np.abs(np.corrcoef(values.T)) > 0.95, -1)
    results = frame(datasets.prune_engineered_features(spark, tiny_dir), "feature_no")
    expected_correlated_with = [
        features.TRAINING.names[row.argmax()] if row.any() else None
        for row in is_correlated
    ]
    assert list(results["correlated_with"]) == expected_correlated_with
    assert list(results["pop_variance"]) == pytest.approx(values.var(axis=0))


def test_scalers_handle_constant_and_null_columns_after_save_and_load(spark, tmp_path):
    df = make_station_series(spark, co=[1, 3, None], no=[0.1] * 3)
    feature_cols = ["co", "no", "o3"]
    for fit, expected in (
        (Scaler.standard, [-1, 1, None]),
        (Scaler.min_max, [0, 1, None]),
    ):
        fit(df, feature_cols).save(spark, f"{tmp_path}/scaler.json")
        scaler = Scaler.load(spark, f"{tmp_path}/scaler.json")
        scaled = (
            scaler.transform(df)
            .withColumn("back", scaler.restore("co", "co"))
            .toArrow()
            .sort_by(SEQ_COL)
            .to_pydict()
        )
        assert [scaled[name] for name in (*feature_cols, "back")] == [
            expected,
            [0] * 3,
            [None] * 3,
            [1, 3, None],
        ]
