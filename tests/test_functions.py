from datetime import datetime, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from hazecast.functions import aqi, clock, derived, draws, health
from hazecast.functions.numeric import clip, finite_or_default, round_half_even
from tests.support import INF, NAN, column, table


def evaluate(spark, expression, values, data_type="double"):
    df = table(
        spark,
        f"i int, x {data_type}",
        [{"i": i, "x": value} for i, value in enumerate(values)],
    )
    return column(df.withColumn("result", expression), "result", "i")


def utc_datetime(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


def test_sub_index_at_breakpoints_and_rounding_ties(spark):
    assert evaluate(
        spark, aqi.sub_index("x"), [0, 3, 12.0, 12.1, 35.4, 100, 500.4]
    ) == [0, 12, 50, 51, 100, 174, 500]


def test_sub_index_is_null_outside_breakpoint_ranges(spark):
    assert (
        evaluate(spark, aqi.sub_index("x"), [-1, 12.05, 500.5, None, NAN, INF, -INF])
        == [None] * 7
    )


def test_calculated_aqi_ignores_pollutants_without_sub_index(spark):
    df = table(
        spark,
        "observations",
        [{"seq": 1, "pm2_5": 12, "pm10": 100, "co": 600, "nh3": 400}, {"seq": 2}],
    )
    assert column(df.withColumn("x", aqi.calculated_aqi()), "x", "seq") == [174, None]
    assert column(
        df.withColumn("x", aqi.calculated_aqi({"pm10": aqi.PM10_BREAKPOINTS})),
        "x",
        "seq",
    ) == [73, None]


def test_live_sub_index_has_no_gaps_and_extrapolates(spark):
    pm2_5_indices = evaluate(
        spark,
        round_half_even(aqi.live_sub_index("x", aqi.PM2_5_BREAKPOINTS)),
        [12.05, 600, -12, NAN, None],
    )
    assert pm2_5_indices == [50.9, 565.8, -50, None, None]
    assert evaluate(
        spark, round_half_even(aqi.live_sub_index("x", aqi.PM10_BREAKPOINTS)), [54, 100]
    ) == [50.0, 73.3]


def test_live_aqi_falls_back_to_ordinal(spark):
    cases = [
        {"aqi_index": 4},
        {"aqi_index": 9},
        {"aqi_index": 2.5},
        {},
        {"aqi_index": 5, "pm2_5": NAN, "pm10": 54},
    ]
    df = table(
        spark, "observations", [{"seq": i, **case} for i, case in enumerate(cases)]
    )
    assert column(df.withColumn("x", aqi.live_aqi()), "x", "seq") == [
        175,
        100,
        100,
        100,
        50,
    ]


def test_health_category_upper_bounds_are_inclusive(spark):
    categories = evaluate(
        spark, health.category("x"), [-5, 50, 50.04, 300, 300.1, None]
    )
    assert categories == [
        "Good",
        "Good",
        "Moderate",
        "Very Unhealthy",
        "Hazardous",
        None,
    ]
    bounds = [50, 100, 150, 200, 300, 301]
    assert evaluate(spark, F.size(health.precautions("x")), bounds) == [
        3,
        3,
        4,
        6,
        7,
        8,
    ]
    colors = ["#00e400", "#ffff00", "#ff7e00", "#ff0000", "#8f3f97", "#7e0023"]
    assert evaluate(spark, health.color("x"), bounds) == colors


def test_round_half_even_handles_ties_and_near_ties(spark):
    values = [0.25, 0.35, 0.25 + 1e-10, 0.35 - 1e-10, 0.25 + 1e-7, -0.25, 0.26, None]
    assert evaluate(spark, round_half_even("x"), values) == [
        0.2,
        0.4,
        0.2,
        0.4,
        0.3,
        -0.2,
        0.3,
        None,
    ]


def test_clip_preserves_nulls_and_finite_or_default_fills_them(spark):
    assert evaluate(spark, clip("x", 0, 500), [-1, 3, 501, None]) == [0, 3, 500, None]
    assert evaluate(spark, finite_or_default("x", 7), [1, NAN, INF, -INF, None]) == [
        1,
        7,
        7,
        7,
        7,
    ]


def test_from_calendar_is_null_for_invalid_date_or_hour(spark):
    cases = [
        (2024, 2, 29, 23),
        (1, 1, 1, 0),
        (2025, 2, 29, 0),
        (2025, 13, 1, 0),
        (2025, 1, 1, 24),
        (0, 1, 1, 0),
    ]
    cases += [(10000, 1, 1, 0), (2025, 1, None, 0), (2025, 1, 1, -1)]
    rows = [
        {"seq": i, **dict(zip(("year", "month", "day", "hour"), case))}
        for i, case in enumerate(cases)
    ]
    timestamps = column(
        table(spark, "observations", rows).withColumn("x", clock.from_calendar()),
        "x",
        "seq",
    )
    assert (
        timestamps
        == [utc_datetime(2024, 2, 29, 23), utc_datetime(1, 1, 1)] + [None] * 7
    )


def test_timestamps_are_formatted_in_utc_during_session_time_zone_dst_gap(spark):
    timestamps = [
        utc_datetime(2025, 3, 9, 2, 30, 5),
        utc_datetime(1969, 12, 31, 23, 59, 59),
        None,
    ]
    expected = ["2025-03-09T02:30:05", "1969-12-31T23:59:59", None]
    assert (
        evaluate(spark, clock.format_iso_timestamp("x"), timestamps, "timestamp")
        == expected
    )


def test_parse_iso_minute_is_strict(spark):
    timestamp_strings = [
        "2025-04-25T13:00",
        "2025-02-30T07:00",
        "2025-04-25 13:00",
        "2025-04-25T24:00",
        "2025-4-25T13:00",
        "",
        None,
    ]
    assert (
        evaluate(spark, clock.parse_iso_minute(F.col("x")), timestamp_strings, "string")
        == [utc_datetime(2025, 4, 25, 13)] + [None] * 6
    )


def test_from_epoch_is_null_for_out_of_range_or_nan_values(spark):
    assert evaluate(spark, clock.from_epoch("x"), [3600.9, 1e18, NAN]) == [
        utc_datetime(1970, 1, 1, 1),
        None,
        None,
    ]


def test_format_date_styles(spark):
    formatted_dates = [
        evaluate(
            spark,
            clock.format_date("x", style),
            [utc_datetime(2025, 4, 5).date()],
            "date",
        )
        for style in clock.DATE_FORMATS
    ]
    assert formatted_dates == [
        ["2025-04-05"],
        ["Saturday"],
        ["April 5, 2025"],
        ["Apr 05"],
    ]


def test_pm_ratio_is_null_when_denominator_is_zero(spark):
    df = table(
        spark,
        "observations",
        [{"seq": 1, "pm2_5": 1, "pm10": -1e-6}, {"seq": 2, "pm2_5": 1, "pm10": 0}],
    )
    assert column(
        df.withColumns(derived.columns(derived.INTERACTIONS)), "pm2_5_pm10_ratio", "seq"
    ) == [None, 1e6]


def test_random_draws_have_expected_moments_and_are_uncorrelated(spark):
    hashes_df = spark.range(40_000).select(
        draws.seeded_hash(1, "test", ["id"]).alias("ticket")
    )
    gaussian_cols = [
        F.expr(draws.gaussian_sql("ticket", draw_index)).alias(f"n{draw_index}")
        for draw_index in range(3)
    ]
    samples = (
        hashes_df.select(draws.uniform(F.col("ticket")), *gaussian_cols)
        .toArrow()
        .to_pandas()
        .to_numpy()
    )
    assert samples.mean(axis=0) == pytest.approx([0.5, 0, 0, 0], abs=0.02)
    assert np.cov(samples.T) == pytest.approx(np.diag([1 / 12, 1, 1, 1]), abs=0.03)
