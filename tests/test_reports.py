from datetime import date

import numpy as np
import pytest

from hazecast.models.linear import LinearModel, Term
from hazecast.operators import calibration, forecasting, reports
from hazecast.operators.forecasting import DATE, DRIFT_COLUMNS
from hazecast.plans import forecasts
from hazecast.schema import ORDINAL_COL, SEQ_COL, STATION_COL, TIME_COL
from hazecast.sources.catalog import load
from tests.support import (
    NAN,
    make_station_series,
    time_at,
    column,
    frame,
    get_physical_plan,
    collect_records,
    table,
)


def make_labelled_rows(spark, *rows: tuple):
    return table(
        spark,
        "feature_rows",
        [
            {TIME_COL: time_at(hours), "calculated_aqi": aqi, ORDINAL_COL: ordinal}
            for hours, aqi, ordinal in rows
        ],
    )


def test_period_average_weights_days_equally(spark):
    df = make_labelled_rows(
        spark,
        (0, NAN, 1),
        (1, 10, 1),
        (2, 20, 1),
        (3, 30, 1),
        (24, 100, 1),
        (49, 500, 1),
    )
    days = collect_records(reports.history(df, time_at(48)), "report_date")
    assert [(day["aqi"], day["period_avg"]) for day in days] == [(20, 60), (100, 60)]
    assert days[0]["first_timestamp"] == "2025-04-01T01:00:00"


def test_reports_raise_for_empty_period(spark):
    df = make_labelled_rows(spark, (0, 10, 1))
    with pytest.raises(ValueError, match="no feature rows"):
        reports.history(df, time_at(24 * 31))
    with pytest.raises(ValueError, match="no feature rows"):
        forecasting.forecast(df, LinearModel("flat", 1, ()), time_at(201))


def test_history_uses_predicate_pushdown_and_column_pruning(spark, tiny_dir):
    plan = get_physical_plan(
        reports.history(
            load(spark, tiny_dir, "feature_rows"), time_at(0), required=False
        )
    )
    assert "GreaterThanOrEqual(event_timestamp" in plan
    assert (
        "ReadSchema: struct<station_id:bigint,event_timestamp:timestamp,calculated_aqi:double>"
        in plan
    )


def test_calibration_interpolates_between_points_and_clamps_outside_range(
    any_blocks, spark
):
    history_df = make_labelled_rows(
        spark, (0, 70, 2), (1, 90, 2), (2, 160, 4), (3, 999, None)
    )
    df = make_station_series(
        spark,
        aqi_index=[1, 2, 3, 3.5, 4, 5, None, 3, None],
        station_id=[1] * 7 + [2] * 2,
    )
    calibrated_df = calibration.calibrate(df, ORDINAL_COL, history_df, [SEQ_COL])
    assert column(calibrated_df, "calibrated_aqi", SEQ_COL) == [
        80,
        80,
        120,
        140,
        160,
        160,
        None,
        110,
        None,
    ]
    assert column(calibrated_df, "n_points", SEQ_COL) == [2] * 7 + [0] * 2


def test_daily_trend_skips_days_without_values(spark):
    trend_df = calibration.daily_trend(
        make_labelled_rows(
            spark, (0, 100, 1), (24, 110, 1), (48, None, 1), (96, 90, 1), (120, NAN, 1)
        )
    )
    assert collect_records(trend_df) == [{STATION_COL: 1, "n_days": 3, "trend": -5}]


def test_ordinal_forecast_applies_trend_weekday_adjustment_and_clipping(spark):
    model = LinearModel("level", 3, (), label=ORDINAL_COL)
    falling_df = make_labelled_rows(spark, (0, 180, 4), (24 * 5, 60, 2))
    # The prediction calibrates to 120 and falls by 120 per day; only the second forecast day's weekday is in the history.
    assert column(
        forecasting.forecast(falling_df, model, time_at(24 * 5)), "predicted_aqi", DATE
    ) == [0, 0, 0]
    rising_df = make_labelled_rows(spark, (0, 60, 2), (24 * 5, 180, 4))
    assert column(
        forecasting.forecast(rising_df, model, time_at(24 * 5), days=4),
        "predicted_aqi",
        DATE,
    ) == [240, 324, 480, 500]
    assert column(
        forecasting.forecast(
            make_labelled_rows(spark, (0, None, 1)), model, time_at(1)
        ),
        "predicted_aqi",
        DATE,
    ) == [107, 104, 101]


def test_forecast_uses_noon_of_each_day_across_month_boundary(spark):
    model = LinearModel(
        "date",
        0,
        (
            Term("month", None, 0, 1, 10_000),
            Term("day", None, 0, 1, 100),
            Term("hour", None, 0, 1, 1),
        ),
    )
    forecast_df = forecasting.forecast(
        make_labelled_rows(spark, (-30, 1, 1)), model, time_at(-25), days=2
    )
    assert column(forecast_df, "predicted_aqi", DATE) == [33_112, 40_112]


def test_forecast_cards_and_summary(spark):
    aqi_values = [100, 110, 112, 0, 112]
    rows = [
        {DATE: date(2025, 5, i + 1), "predicted_aqi": aqi, "category": f"c{i}"}
        for i, aqi in enumerate(aqi_values)
    ]
    forecast_df = table(
        spark,
        f"station_id bigint, {DATE} date, predicted_aqi double, category string",
        rows,
    )
    assert column(forecasting.build_forecast_cards(forecast_df), "direction", DATE) == [
        None,
        "up",
        "flat",
        "down",
        None,
    ]
    (summary,) = column(forecasting.summarize_forecasts(forecast_df), "summary")
    assert (
        summary
        == "Expect an AQI of about 86.8. It is highest on 2025-05-03, at 112.0 (c2)."
    )


def test_batch_forecast_scores_inputs_with_bounded_daily_drift(spark, small_dir):
    results = frame(forecasts.batch_forecast(spark, small_dir), STATION_COL, DATE)
    baseline = frame(forecasts.seasonal_baseline(spark, small_dir), STATION_COL)
    weather = results[list(DRIFT_COLUMNS)].to_numpy().reshape(len(baseline), 3, -1)
    np.testing.assert_allclose(weather[:, 0], baseline[list(DRIFT_COLUMNS)])
    relative_changes = np.abs(weather[:, 1:] / weather[:, :-1] - 1)
    assert np.nanmax(relative_changes) <= 0.05 and np.nanmean(
        relative_changes
    ) == pytest.approx(0.025, abs=0.004)

    inputs = results.merge(
        baseline.drop(columns=["tier", *DRIFT_COLUMNS]), on=STATION_COL
    )
    inputs = inputs.assign(
        year=2025, month=4, day=[26, 27, 28] * len(baseline), hour=12
    )
    for model in collect_records(
        load(spark, small_dir, "stored_models").where(
            "model_name IN ('main', 'ordinal')"
        )
    ):
        contributions = [
            (
                term["weight"]
                * (inputs[term["feature"]] - term["center"])
                / term["scale"]
            ).fillna(0)
            for term in model["terms"]
        ]
        predictions = results[f"predicted_{model['target_column']}"]
        np.testing.assert_allclose(
            predictions, model["intercept"] + sum(contributions), atol=0.0051
        )
