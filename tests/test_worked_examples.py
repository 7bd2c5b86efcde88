"""Test the built-in queries on small synthetic tables against hand-calculated results."""

import math
from datetime import date, timedelta

import pytest

from hazecast.models.linear import LinearModel, Term
from hazecast.operators import forecasting
from hazecast.plans import AS_OF, forecasts, ingest, quality, reports, scoring, store
from hazecast.plans.datasets import multi_step_sequences, target_correlations
from hazecast.schema import (
    AQI_COL,
    ARCHIVE_WEATHER_COLUMNS,
    ORDINAL_COL,
    SEQ_COL,
    STATION_COL,
    TIME_COL,
)
from hazecast.sources.catalog import get_table_path
from tests.support import (
    INF,
    NAN,
    START,
    time_at,
    calendar_fields,
    entry,
    make_pollution_response,
    collect_records,
    table,
    make_weather_response,
)

NOW_HOURS = (AS_OF - START) // timedelta(hours=1)
SATURDAY, SUNDAY, MONDAY = (date(2025, 4, day) for day in (26, 27, 28))


@pytest.fixture
def run(spark, tmp_path):
    """Return a query runner that writes the input tables and collects the selected columns as tuples, sorted by the first `n_keys`."""

    def run_query(
        query, columns: str, n_keys: int = 1, **tables: list[dict]
    ) -> list[tuple]:
        for name, rows in tables.items():
            table(spark, name, rows).coalesce(1).write.parquet(
                get_table_path(str(tmp_path), name)
            )
        result_df = query(spark, str(tmp_path)).select(*columns.split())
        return [
            tuple(row.values())
            for row in collect_records(result_df, *result_df.columns[:n_keys])
        ]

    return run_query


def hour(offset_hours: int, station_id: int = 1, **values) -> dict:
    """Build an hourly row whose timestamp is `offset_hours` from `AS_OF`."""
    return {
        STATION_COL: station_id,
        SEQ_COL: NOW_HOURS + offset_hours,
        TIME_COL: time_at(NOW_HOURS + offset_hours),
        **calendar_fields(NOW_HOURS + offset_hours),
        **values,
    }


def epoch_seconds(offset_hours: float) -> int:
    return int(time_at(NOW_HOURS + offset_hours).timestamp())


def make_stations(*station_ids: int) -> list[dict]:
    return [
        {STATION_COL: station_id, "city": f" City {station_id}"}
        for station_id in station_ids
    ]


def model(
    name: str, intercept: float, kind: str = "raw", **weights: float
) -> list[dict]:
    terms = [
        {"feature": feature, "center": 0, "scale": 1, "weight": weight}
        for feature, weight in weights.items()
    ]
    return [
        dict(
            model_name=name,
            list_order=1,
            kind=kind,
            target_column=AQI_COL,
            intercept=intercept,
            terms=terms,
        )
    ]


def make_poll(
    response_id: int, station_id: int, offset_hours: int | None, **components: float
) -> dict:
    first_entry = {
        "dt": None if offset_hours is None else epoch_seconds(offset_hours),
        "main": {"aqi": 4},
        "components": components,
    }
    return make_pollution_response(
        response_id,
        0,
        "current",
        station_id=station_id,
        entries=[first_entry, entry(9999, 1)],
    )


POLLS = [
    make_poll(9, 1, -2, pm2_5=400, co=5),
    make_poll(1, 1, -1, pm2_5=1),
    make_poll(2, 1, -1, pm2_5=6, pm10=154, o3=-3, so2=NAN, no2=0),
    make_poll(3, 2, 0),
    make_poll(4, 3, None, pm2_5=5),
    make_poll(5, 4, 0, pm2_5=5) | {"status": 500},
    make_poll(6, 5, 0, pm2_5=5) | {"endpoint": "history"},
]


def test_backfill_skips_only_hours_with_both_archive_responses(run):
    responses = [
        make_pollution_response(1, 5),
        make_pollution_response(2, 6) | {"status": 429},
        make_pollution_response(3, 7, "current"),
        make_pollution_response(4, 24),
    ]
    columns = "start_epoch end_epoch weather_day need_pollution need_weather"
    tables = {
        "pollution_responses": responses,
        "weather_responses": [make_weather_response(1, 0, "archive")],
    }
    actual = run(
        ingest.backfill_missing_hours, columns, stations=make_stations(1), **tables
    )
    assert len(actual) == 4320
    assert actual[0] == (
        epoch_seconds(-4320),
        epoch_seconds(-4319),
        date(2024, 10, 27),
        True,
        True,
    ) and actual[-1][0] == epoch_seconds(0)
    flags_by_epoch = {row[0]: row[3:] for row in actual}
    assert [
        flags_by_epoch.get(epoch_seconds(n - NOW_HOURS)) for n in (5, 6, 7, 24)
    ] == [None, (True, False), (True, False), (False, True)]


def test_weather_rows_pad_ragged_arrays_and_parse_timestamps_strictly(run):
    archive = make_weather_response(
        1,
        0,
        "archive",
        time=["ignored"],
        temperature_2m=[1, 2],
        cloudcover=[10],
        cloud_cover=[99],
    )
    times = ["2025-04-01T05:00", "2025-02-30T00:00", "2025-04-01 05:00"]
    live = make_weather_response(
        2, 0, "forecast", time=times, cloudcover=[99], cloud_cover=[20, None, 22, 23]
    )
    invalid_responses = [
        make_weather_response(3, 0, "archive"),
        make_weather_response(4, 0, "archive", time=[]),
        archive | {"response_id": 5, "status": 500},
    ]
    columns = "response_id slot reading_hour temperature_2m cloudcover"
    assert run(
        ingest.weather_hourly_rows,
        columns,
        2,
        weather_responses=[archive, archive, live, *invalid_responses],
    ) == [
        (1, 0, time_at(0), 1, 10),
        (1, 1, time_at(1), 2, None),
        (2, 0, time_at(5), None, 20),
        (2, 1, None, None, None),
        (2, 2, None, None, 22),
        (2, 3, None, None, 23),
    ]


def test_trailing_window_ends_at_latest_labelled_row(run):
    rows = [
        hour(n, calculated_aqi=aqi)
        for n, aqi in ((0, NAN), (-5000, 1), (-5720, 2), (-5721, 3))
    ] + [hour(0, 2)]
    actual = run(
        store.trailing_days_rows, "calculated_aqi newest_at", feature_rows=rows
    )
    assert actual == [(1, time_at(NOW_HOURS - 5000)), (2, time_at(NOW_HOURS - 5000))]


def test_lookup_matches_exactly_and_expands_null_feature_list(run):
    features_by_request = {1: ["air_view:co", "CO", None, "co", "o3"], 2: [], 3: None}
    requests = [
        {"request_id": n, "epoch_seconds": epoch_seconds(0), "features": names}
        for n, names in features_by_request.items()
    ] * 2
    requests += [
        {
            "request_id": 0,
            "epoch_seconds": epoch_seconds(0) + 1,
            TIME_COL: AS_OF,
            "features": ["co"],
        }
    ]
    columns = "request_id slot feature hit feature_value"
    rows = [hour(0, co=7, o3=INF, calculated_aqi=80)]
    actual = run(
        store.lookup_features, columns, 2, feature_requests=requests, feature_rows=rows
    )
    assert actual[:6] == [
        (0, 0, "co", False, None),
        (1, 0, "co", True, 7),
        (1, 1, "CO", True, None),
        (1, 2, None, True, None),
        (1, 3, "co", True, 7),
        (1, 4, "o3", True, None),
    ]
    assert actual[6::22] + actual[29:] == [
        (3, 0, ORDINAL_COL, True, None),
        (3, 22, "hour", True, 12),
        (3, 23, AQI_COL, True, 80),
    ]


def test_point_in_time_join_excludes_row_one_second_over_max_age(run):
    request_times = [
        {TIME_COL: AS_OF},
        {"epoch_seconds": epoch_seconds(0) + 1},
        {"epoch_seconds": epoch_seconds(-25)},
        {},
    ]
    tables = {
        "feature_requests": [
            {"request_id": n, **time_fields}
            for n, time_fields in enumerate(request_times)
        ]
    }
    actual = run(
        store.point_in_time_with_max_age,
        "request_id co",
        feature_rows=[hour(-24, co=1)],
        **tables,
    )
    assert actual == [(0, 1), (1, None), (2, None), (3, None)]


def test_hourly_spine_has_721_hours_and_forward_fills_from_earlier_row(run):
    rows = [hour(-900, co=0), hour(-800, co=1), hour(-1, co=NAN), hour(1, co=3)]
    columns = "station_id epoch_seconds matched_at co"
    actual = run(
        store.hourly_spine_features,
        columns,
        2,
        stations=make_stations(1, 2),
        feature_rows=rows,
    )
    assert actual[:719] == [
        (1, epoch_seconds(n), time_at(NOW_HOURS - 800), 1) for n in range(-720, -1)
    ]
    assert actual[719:721] == [
        (1, epoch_seconds(n), time_at(NOW_HOURS - 1), None) for n in (-1, 0)
    ]
    assert actual[721:] == [(2, epoch_seconds(n), None, None) for n in range(-720, 1)]


def test_missing_value_report_counts_sentinels_as_present_and_breaks_ties_by_name(run):
    rows = [hour(0, co=-9999, no=NAN), hour(1, co=INF, no=1), hour(2, co=1)]
    actual = run(
        quality.missing_value_report,
        "missing_rank column_name n_missing n_rows",
        observations=rows,
    )
    assert actual[:2] == [(1, "apparent_temperature", 3, 3), (2, ORDINAL_COL, 3, 3)]
    assert actual[17:20] + actual[22:] == [
        (18, "no", 2, 3),
        (19, "co", 1, 3),
        (20, "day", 0, 3),
        (23, "year", 0, 3),
    ]


def test_correlations_use_complete_pairs_and_rank_constants_last(run):
    values = [(1, 9, 1, 5), (2, NAN, 3, 5), (3, 1, 2, 5), (None, 0, 0, 0)]
    rows = [
        hour(0, n, calculated_aqi=aqi, co=co, no=no, o3=o3)
        for n, (aqi, co, no, o3) in enumerate(values)
    ]
    actual = run(
        target_correlations,
        "corr_rank feature n_pairs abs_corr in_top_ten n_above_0_3",
        feature_rows=rows,
    )
    assert actual[:2] == [
        (1, "co", 2, pytest.approx(1), True, 2),
        (2, "no", 3, pytest.approx(0.5), True, 2),
    ]
    assert actual[9:11] == [
        (10, "no2", 0, None, True, 2),
        (11, "o3", 3, None, False, 2),
    ]


def test_residual_report_evaluates_last_three_of_twenty_rows(run):
    rows = [hour(-n, calculated_aqi=500, co=0) for n in range(1, 18)]
    rows += [
        hour(n, calculated_aqi=aqi, co=co)
        for n, (aqi, co) in enumerate([(10, -5), (20, 20), (30, 28)])
    ]
    columns = "rmse mae baseline_rmse mae_gain_percent prediction_min prediction_sd residual_mean residual_sd biased"
    (actual,) = run(
        scoring.residual_report,
        columns,
        feature_rows=rows,
        stored_models=model("main", 0, co=1),
    )
    assert actual == pytest.approx(
        (
            (104 / 3) ** 0.5,
            4,
            (200 / 3) ** 0.5,
            40,
            0,
            (416 / 3) ** 0.5,
            4,
            28**0.5,
            True,
        )
    )


def test_98_train_rows_yield_three_windows_with_72_targets_each(run):
    rows = [hour(2 * n, co=n, calculated_aqi=n) for n in range(140)]
    actual = run(
        multi_step_sequences,
        f"first_timestamp {TIME_COL} last_timestamp inputs targets",
        feature_rows=rows,
    )
    assert [row[:3] for row in actual] == [
        tuple(time_at(NOW_HOURS + 2 * (n + step)) for step in (0, 24, 95))
        for n in range(3)
    ]
    *_, inputs, targets = actual[2]
    assert [step[0] for step in inputs] + targets == pytest.approx(
        [n / 97 for n in range(2, 98)]
    )


def test_ordinal_conversion_uses_last_24h_ratio_or_fallback(run):
    observations = [
        hour(n, aqi_index=ordinal)
        for n, ordinal in ((0, 2), (-1, 3), (1, 5), (-721, 5))
    ] + [hour(-720, 2, aqi_index=3)]
    rows = [
        hour(-24, aqi_index=2, calculated_aqi=80),
        hour(-25, aqi_index=1, calculated_aqi=500),
        hour(0, aqi_index=5),
    ]
    columns = "station_id report_date n_rows ratio aqi category"
    assert run(
        reports.history_from_ordinal,
        columns,
        observations=observations,
        feature_rows=rows,
    ) == [
        (1, date(2025, 4, 25), 2, 40, 100, "Moderate"),
        (2, date(2025, 3, 26), 1, None, 110, "Unhealthy for Sensitive Groups"),
    ]


def test_current_report_takes_all_values_from_latest_poll(run):
    columns = "station_id city reading_time aqi category color co so2"
    assert run(
        reports.current_report,
        columns,
        pollution_responses=POLLS,
        stations=make_stations(1, 3),
    ) == [
        (1, " City 1", "2025-04-25T11:00:00", 100, "Moderate", "#ffff00", None, None),
        (2, None, "2025-04-25T12:00:00", 175, "Unhealthy", "#ff0000", None, None),
    ]


def test_current_pollutants_keep_zero_and_negative_concentrations(run):
    actual = run(
        reports.current_pollutants,
        "pollutant concentration station_id",
        pollution_responses=POLLS,
    )
    assert actual == [("NO2", 0, 1), ("O3", -3, 1), ("PM10", 154, 1), ("PM2.5", 6, 1)]


def test_reports_stations_without_valid_live_poll(run):
    actual = run(
        reports.silent_stations,
        STATION_COL,
        pollution_responses=POLLS,
        stations=make_stations(*range(1, 7)),
    )
    assert actual == [(3,), (4,), (5,), (6,)]


def test_missing_dashboard_panel_does_not_affect_other_panels(run):
    rows = [
        hour(-300, 2, calculated_aqi=10),
        hour(-400, 2, calculated_aqi=20),
        hour(-401, 2, calculated_aqi=40),
    ]
    tables = {
        "feature_rows": [*rows, hour(0, 3, co=100)],
        "stored_models": model("main", 0, co=1, day=-1),
    }
    columns = (
        "station_id current_aqi history_days period_avg forecast_avg peak_aqi peak_date"
    )
    actual = run(
        reports.dashboard_snapshot,
        columns,
        stations=make_stations(1, 2, 3, 4),
        pollution_responses=POLLS,
        **tables,
    )
    assert actual == [
        (1, 100, 0, 0, None, None, None),
        (2, 175, 2, 20, None, None, None),
        (3, None, 0, 0, 73, 74, SATURDAY),
        (4, None, 0, 0, None, None, None),
    ]


def test_seasonal_baseline_takes_all_columns_from_highest_priority_tier(run):
    cases = [
        (1, 2025, 4, 1, None),
        (1, 2025, 4, 2, None),
        (1, 2024, 4, 9, 9),
        (2, 2024, 4, 3, 3),
        (2, None, 4, 5, 5),
    ]
    cases += [(2, 2025, 3, 9, 9), (3, 2025, 3, 6, 6), (3, None, None, 8, NAN)]
    rows = [
        dict(
            zip((STATION_COL, "year", "month", "co", "no"), case),
            aqi_index=1,
            calculated_aqi=1,
        )
        for case in cases
    ]
    actual = run(
        forecasts.seasonal_baseline,
        "station_id tier n_rows co no",
        cleaned_rows=[*rows, hour(0, 3, co=0)],
    )
    assert actual == [(1, 1, 2, 1.5, None), (2, 2, 2, 4, 4), (3, 3, 2, 7, 6)]


def test_engineered_forecast_advances_calendar_features_but_not_lags(run):
    rows = [hour(-201, co=1000), hour(-200, co=2), hour(-5, co=4), hour(1, co=1000)]
    weights = dict(
        co_lag_1h=1,
        co_rolling_mean_3h=10,
        is_weekend=100,
        hour=0.1,
        hour_cos=0.4,
        hour_sin=9,
        unknown=9,
    )
    tables = {
        "feature_rows": rows,
        "stored_models": model("wide", 0, "engineered", **weights),
    }
    actual = run(forecasts.forecast_engineered, "forecast_date predicted_aqi", **tables)
    assert actual == [(SATURDAY, 133.6), (SUNDAY, 133.6), (MONDAY, 33.6)]


def test_forecast_accepts_custom_cyclic_hour(spark):
    cyclic_model = LinearModel(
        "cyclic", 0, (Term("hour_sin", None, 0, 1, 10),), preset="serving"
    )
    result_df = forecasting.forecast(
        table(spark, "feature_rows", [hour(0)]),
        cyclic_model,
        AS_OF,
        days=1,
        cyclic_hour=6,
    )
    assert result_df.first().predicted_aqi == 10


def test_forecast_from_recent_means_ignores_non_finite_and_stale_values(run):
    rows = [
        hour(-201, co=1000),
        hour(-200, co=20),
        hour(-1, co=INF),
        hour(0, co=26.04),
        hour(-201, 2, co=1),
    ]
    tables = {
        "feature_rows": rows,
        "stored_models": model("main", 0, co=1, day=1, no=9),
    }
    assert run(
        forecasts.forecast_from_recent_means,
        "forecast_date predicted_aqi category",
        **tables,
    ) == [
        (SATURDAY, 49, "Good"),
        (SUNDAY, 50, "Moderate"),
        (MONDAY, 51, "Moderate"),
    ]


def test_backtest_compares_past_forecast_with_actuals(run):
    rows = [
        hour(-96, co=40),
        hour(-72, co=999, calculated_aqi=30),
        hour(-71, calculated_aqi=44),
    ]
    rows += [
        hour(-100, 2, co=48),
        hour(-72, 2, calculated_aqi=52),
        hour(-72, 3, calculated_aqi=500),
    ]
    columns = "forecast_date n_stations bias mae rmse right_category_percent"
    actual = run(
        forecasts.forecast_backtest,
        columns,
        feature_rows=rows,
        stored_models=model("main", 0, co=1),
    )
    assert actual == [(date(2025, 4, 22), 2, -0.5, 3.5, pytest.approx(12.5**0.5), 50)]


def test_setup_imputes_missing_values_across_both_feeds_in_arrival_order(run):
    responses = [
        make_pollution_response(9, 0, entries=[entry(0, 10)]),
        make_pollution_response(8, 1),
        make_pollution_response(7, 2),
    ]
    responses += [make_pollution_response(1, 2.9, "current", entries=[entry(2, 99)])]
    responses += [make_pollution_response(2, 2.1, "current", entries=[entry(3, 40)])]
    archive = make_weather_response(
        1, 0, "archive", **dict.fromkeys(ARCHIVE_WEATHER_COLUMNS, [1, 2, 3])
    )
    tables = {
        "stations": make_stations(1),
        "places": [
            {"place_id": 1, "city": "city 1", "match_rank": 1, "lat": 0, "lon": 0}
        ],
        "pollution_responses": responses * 2,
        "weather_responses": [
            archive,
            make_weather_response(
                2, 2.5, "forecast", time=["2025-04-01T02:00"], temperature_2m=[7]
            ),
        ],
    }
    assert run(
        store.setup_from_feeds, "hour pm2_5 temperature_2m origin", **tables
    ) == [
        (0, 10, 1, "backfill"),
        (1, 20, 2, "backfill"),
        (2, 99, 7, "live"),
        (3, 40, 7, "live"),
    ]
