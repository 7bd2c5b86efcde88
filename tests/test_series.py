"""Compare series operators with per-station pandas results, with and without splitting into blocks."""

import numpy as np
import pandas as pd
import pytest
from pandas.testing import assert_frame_equal
from pyspark.sql import functions as F

from hazecast.functions import derived
from hazecast.operators import features, gaps, ranking, sequences
from hazecast.operators.buckets import with_bucket
from hazecast.operators.exponential import ExponentialSmoothing
from hazecast.operators.features import Lags, Preset, RateChanges
from hazecast.operators.rolling import Rolling
from hazecast.operators.series import BLOCK, Series
from hazecast.operators.skew import BLOCK_ROWS_CONF_KEY, salted_repartition, salted_join
from hazecast.schema import SEQ_COL, STATION_COL, TIME_COL
from tests.support import (
    make_station_series,
    time_at,
    column,
    frame,
    get_physical_plan,
    collect_records,
    settings,
    table,
)

COLUMNS = ["co", "o3"]


@pytest.fixture(scope="module")
def readings() -> pd.DataFrame:
    """Return readings for three stations: one with gaps longer than a block, one without ozone, one with one row."""
    rng, station_pdfs = np.random.default_rng(3), []
    for station, size in {-5: 90, 2: 20, 7_000_000_000: 1}.items():
        values = np.where(
            rng.random((size, 2)) < 0.25, np.nan, rng.normal(50, 20, (size, 2))
        )
        station_pdfs.append(
            pd.DataFrame(values, columns=COLUMNS).assign(
                station_id=station, seq=np.arange(size) * 3
            )
        )
    station_pdfs[0].loc[:24, "co"] = station_pdfs[0].loc[30:60, "o3"] = station_pdfs[
        0
    ].loc[72:, "o3"] = station_pdfs[1]["o3"] = np.nan
    return pd.concat(station_pdfs, ignore_index=True)


@pytest.fixture(scope="module")
def rows(spark, readings):
    shuffled = (
        readings.sample(frac=1, random_state=1)
        .replace({np.nan: None})
        .to_dict("records")
    )
    return table(spark, "observations", shuffled).withColumn(
        TIME_COL, F.timestamp_seconds(F.col(SEQ_COL) * 3600)
    )


def transform_per_station(readings, func) -> pd.DataFrame:
    return readings.groupby(STATION_COL)[COLUMNS].transform(func)


def test_row_numbers_and_group_sizes_match_pandas(any_blocks, rows, readings):
    numbered = frame(
        Series.of(rows, [SEQ_COL]).numbered("position", "size").result(),
        STATION_COL,
        SEQ_COL,
    )
    assert list(numbered["position"]) == list(readings.groupby(STATION_COL).cumcount())
    assert list(numbered["size"]) == list(
        readings.groupby(STATION_COL)[SEQ_COL].transform("size")
    )


@pytest.mark.parametrize(
    ("fill", "expected"),
    [
        (gaps.forward_fill, lambda values: values.ffill()),
        (gaps.interpolate, lambda values: values.interpolate(limit_direction="both")),
        (gaps.fill_edges, lambda values: values.bfill().ffill().fillna(0)),
    ],
)
def test_gap_filling_matches_pandas(any_blocks, rows, readings, fill, expected):
    filled = frame(
        fill(Series.of(rows, [TIME_COL, SEQ_COL]), COLUMNS).result(),
        STATION_COL,
        SEQ_COL,
    )
    assert_frame_equal(filled[COLUMNS], transform_per_station(readings, expected))


@pytest.fixture(scope="module")
def by_place(spark, readings):
    """Return Spark and pandas readings keyed by nullable city and district. Two keys differ only in null position."""
    places = [
        ("Zürich", "a"),
        (None, "a"),
        ("a", None),
        ("Zürich", "b"),
        ("Zürich", "a"),
    ]
    keyed_pdf = readings.assign(seq=range(len(readings)))
    keyed_pdf[["city", "district"]] = [places[i % 5] for i in range(len(keyed_pdf))]
    ddl = "city string, district string, station_id bigint, seq bigint, co double, o3 double"
    return (
        table(
            spark,
            ddl,
            keyed_pdf.sample(frac=1, random_state=1)
            .replace({np.nan: None})
            .to_dict("records"),
        ),
        keyed_pdf,
    )


@pytest.mark.parametrize("keys", [["city"], ["city", "district"], []])
def test_interpolation_and_lags_support_arbitrary_keys_across_blocks(
    spark, by_place, keys
):
    df, keyed_pdf = by_place
    groups = keyed_pdf.groupby(keys or np.zeros(len(keyed_pdf)), dropna=False)
    lags = Lags(["o3"], [8])
    with settings(spark, {BLOCK_ROWS_CONF_KEY: "6"}):
        series = Series.of(df, [SEQ_COL], lags.history, keys)
        assert max_group_size(series.rows, *keys, BLOCK) <= 8
        lagged = (
            gaps.interpolate(series, ["co"])
            .with_history()
            .with_columns(lags.formulas(series.over()))
        )
        actual = frame(lagged.result(), SEQ_COL)
    assert list(actual.columns) == [*df.columns, "row_index", "o3_lag_8h"]
    assert list(actual["row_index"]) == list(groups.cumcount())
    np.testing.assert_allclose(
        actual["co"],
        groups["co"].transform(lambda v: v.interpolate(limit_direction="both")),
    )
    np.testing.assert_allclose(actual["o3_lag_8h"], groups["o3"].shift(8))


def test_preset_supports_composite_key_across_blocks(spark, rows, readings):
    preset = Preset(
        Lags(["co"], [2]),
        Rolling(["co"], [3]),
        {},
        exponential=ExponentialSmoothing(["co"], [5]),
    )
    shifts_df = rows.withColumn("shift", F.expr("if(seq % 2 = 0, 'even', NULL)"))
    feature_names = ["co_lag_2h", "co_rolling_max_3h", "co_ema_5h"]
    with settings(spark, {BLOCK_ROWS_CONF_KEY: "6"}):
        actual = frame(
            features.build(
                shifts_df, preset, keep=feature_names, keys=[STATION_COL, "shift"]
            ),
            STATION_COL,
            TIME_COL,
        )
    reference_fns = [
        lambda values: values.shift(2),
        lambda values: values.rolling(3, 1).max(),
        lambda values: values.ewm(span=5, adjust=False, ignore_na=True).mean(),
    ]
    groups = readings.groupby([STATION_COL, readings[SEQ_COL] % 2])["co"]
    for name, reference_fn in zip(feature_names, reference_fns):
        np.testing.assert_allclose(
            actual[name],
            groups.transform(lambda v: reference_fn(v).bfill().ffill().fillna(0)),
        )


def test_latest_rows_supports_composite_key_above_window_group_limit_threshold(spark):
    df = spark.range(9000).selectExpr(
        "id", "if(id % 3 = 0, NULL, 'x') AS city", "id % 2 AS year"
    )
    with settings(spark, {BLOCK_ROWS_CONF_KEY: "500"}):
        actual = column(ranking.latest_rows(df, ["id"], 1200, ["city", "year"]), "id")
    assert actual == list(
        frame(df, "id").groupby(["city", "year"], dropna=False).tail(1200)["id"]
    )


def test_find_outages_reports_complete_runs_of_each_type_for_arbitrary_keys(
    any_blocks, spark
):
    co = [None, 1, *[np.nan] * 15, -9999, np.inf, 3, None, None]
    df = make_station_series(spark, co=co, no=[0] * len(co)).withColumn(
        "city", F.lit(None).cast("string")
    )
    outages = (
        gaps.find_outages(df, ["co", "o3", "no"], ["city", "year"])
        .orderBy("measure", "first_seq")
        .collect()
    )
    assert [outage[:2] for outage in outages] == [(None, 2025)] * 5
    assert [outage[2:] for outage in outages] == [
        ("co", 0, 0, 1, None, 1, "leading"),
        ("co", 20, 160, 15, 1, -9999, "inner"),
        ("co", 180, 180, 1, -9999, 3, "inner"),
        ("co", 200, 210, 2, 3, None, "trailing"),
        ("o3", 0, 210, 22, None, None, "whole"),
    ]


def test_preset_matches_gap_filled_pandas_features(any_blocks, rows, readings):
    preset = Preset(
        Lags(COLUMNS, (1, 4)),
        Rolling(COLUMNS, (2, 5)),
        derived.INTERACTIONS,
        RateChanges(COLUMNS),
        ExponentialSmoothing(COLUMNS, (3, 48)),
    )
    reference_fns = {
        "": lambda values: values,
        "_lag_4h": lambda values: values.shift(4),
        "_rolling_mean_5h": lambda values: values.rolling(5, 1).mean(),
        "_rolling_std_5h": lambda values: values.rolling(5, 1).std().fillna(0),
        "_rolling_max_2h": lambda values: values.rolling(2, 1).max(),
        "_rate_change_abs": lambda values: values.diff().fillna(0).abs(),
        "_ema_3h": lambda values: values.ewm(
            span=3, adjust=False, ignore_na=True
        ).mean(),
        "_ema_48h": lambda values: values.ewm(
            span=48, adjust=False, ignore_na=True
        ).mean(),
        "_ema_48h_std": lambda values: values.ewm(span=48, adjust=False, ignore_na=True)
        .std()
        .fillna(0),
    }
    actual = frame(features.build(rows, preset), STATION_COL, TIME_COL)
    assert not actual.isna().any().any()
    for suffix, reference_fn in reference_fns.items():
        unfilled = transform_per_station(readings, reference_fn).assign(
            station_id=readings[STATION_COL]
        )
        expected = transform_per_station(
            unfilled, lambda values: values.bfill().ffill().fillna(0)
        ).add_suffix(suffix)
        assert_frame_equal(actual[expected.columns], expected, rtol=1e-9, atol=1e-9)


def test_presets_have_documented_feature_counts():
    assert [
        len(set(features.get_feature_names(preset)))
        for preset in ("raw", "serving", "training")
    ] == [22, 143, 351]


def test_sequences_do_not_cross_split_boundaries(any_blocks, spark):
    df = make_station_series(spark, "feature_rows", co=list(range(12)))
    df = df.withColumns(
        {
            "target": F.col("co"),
            "split_name": F.when(F.col("co") < 7, "train").otherwise("test"),
        }
    )
    one_step = collect_records(sequences.make_sequences(df, ["co"], steps=3), TIME_COL)
    assert [sample["target"] for sample in one_step] == [3, 4, 5, 6, 10, 11]
    assert (one_step[4]["inputs"], one_step[4]["first_timestamp"]) == (
        [[7], [8], [9]],
        time_at(7),
    )
    two_step = collect_records(
        sequences.make_sequences(df, ["co"], steps=3, horizon=2), TIME_COL
    )
    assert [sample["targets"] for sample in two_step] == [
        [3, 4],
        [4, 5],
        [5, 6],
        [10, 11],
    ]
    assert (two_step[0]["inputs"], two_step[0][TIME_COL]) == (
        [[0], [1], [2]],
        time_at(3),
    )


def test_score_windows_accepts_custom_function(any_blocks, spark):
    df = make_station_series(spark, "feature_rows", co=[1, 2, None, *range(4, 21)])
    scored_df = sequences.score_windows(
        df, lambda windows: windows[:, :, 0] @ [10_000, 100, 1], ["co"], steps=3
    )
    scores = column(scored_df, "score", TIME_COL)
    assert (len(scores), scores[:2], scores[-1]) == (17, [10_200, 20_004], 171_819)


@pytest.mark.parametrize("threshold", ["1000", "1"])
def test_first_and_latest_rows(any_blocks, spark, rows, threshold):
    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": threshold}):
        assert column(
            ranking.first_rows(rows, [SEQ_COL], 2), SEQ_COL, STATION_COL, SEQ_COL
        ) == [0, 3, 0, 3, 0]
        assert column(
            ranking.latest_rows(rows, [SEQ_COL], 2), SEQ_COL, STATION_COL, SEQ_COL
        ) == [264, 267, 54, 57, 0]


@pytest.mark.parametrize("n_cuts", [0, 1, 4, 7])
def test_with_bucket_matches_numpy_searchsorted(spark, n_cuts):
    boundaries = [3 * i + 1 for i in range(n_cuts)]
    bucketed_df = with_bucket(
        spark.range(25), "bucket", F.col("id"), F.lit(boundaries), n_cuts
    )
    assert column(bucketed_df, "bucket", "id") == list(
        np.searchsorted(boundaries, range(25), side="right")
    )


@pytest.fixture
def lopsided(spark):
    """Yield 60,000 skewed rows, a third of which share one station and one timestamp."""
    with settings(
        spark, {BLOCK_ROWS_CONF_KEY: "1000", "spark.sql.adaptive.enabled": "false"}
    ):
        yield spark.range(60_000).selectExpr(
            "id AS seq",
            "if(id < 20000, 0, id DIV 100) AS station_id",
            "timestamp_seconds(0) AS event_timestamp",
        )


def max_group_size(df, *keys) -> int:
    keys_df = df.select(*keys)
    return keys_df.groupBy(*keys_df.columns).count().agg(F.max("count")).first()[0]


def test_skewed_station_is_split_into_bounded_blocks(lopsided):
    series = Series.of(lopsided, [TIME_COL, SEQ_COL])
    assert collect_records(series.long_keys.table) == [{"key": 0, "count": 20_000}]
    assert max_group_size(series.rows, STATION_COL, BLOCK) < 2000


def test_blocks_stay_bounded_when_skewed_keys_and_boundaries_exceed_broadcast_limits(
    spark, monkeypatch
):
    monkeypatch.setattr("hazecast.operators.skew.MAX_BROADCAST_KEYS", 5)
    monkeypatch.setattr("hazecast.operators.series.BRANCHES", 8)
    df = spark.range(90_000).selectExpr(
        "id AS seq", "if(id < 30000, 0, id DIV 600) AS station_id"
    )
    with settings(
        spark,
        {BLOCK_ROWS_CONF_KEY: "100", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        series = Series.of(df, [SEQ_COL])
        assert (
            series.long_keys.table.count() == 101
            and "SortMergeJoin" in get_physical_plan(series.rows)
        )
        assert max_group_size(series.rows, STATION_COL, BLOCK) < 200
        numbered_df = series.numbered("position").result()
        assert (
            numbered_df.where("position = if(station_id = 0, seq, seq % 600)").count()
            == 90_000
        )
        joined_df = salted_join(
            df, df.groupBy(STATION_COL).count(), [STATION_COL], [SEQ_COL]
        )
        assert joined_df.agg(F.sum("count")).first()[0] == 30_000**2 + 100 * 600**2


def test_salted_join_and_repartition_spread_skewed_station_across_partitions(
    spark, lopsided
):
    counts_df = lopsided.groupBy(STATION_COL).count()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = salted_join(lopsided, counts_df, [STATION_COL], [SEQ_COL])
        assert joined_df.agg(F.count("*"), F.sum("count")).first() == (
            60_000,
            20_000**2 + 40_000 * 100,
        )
        for salted_df in (
            joined_df,
            salted_repartition(lopsided, [STATION_COL], [SEQ_COL]),
        ):
            assert (
                max_group_size(salted_df, STATION_COL, F.spark_partition_id()) < 10_000
            )


def test_latest_rows_applies_partial_limit_before_shuffle(lopsided):
    plan = get_physical_plan(ranking.latest_rows(lopsided, [SEQ_COL], 24))
    assert "Partial" in plan[plan.index("Exchange") :]


def test_training_preset_shuffles_once(rows):
    assert (
        get_physical_plan(features.build(rows, features.TRAINING)).count("Exchange")
        == 1
    )
