"""Estimate each station's ordinal-to-AQI calibration, trend and weekly seasonality from its recent rows.

The recent rows must cover a limited time window, such as the last 200 hours, which bounds the result size per station.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazecast.functions import clock
from hazecast.functions.numeric import as_column, finite_or_default
from hazecast.operators.cleaning import drop_incomplete
from hazecast.operators.skew import salted_join
from hazecast.schema import AQI_COL, ORDINAL_COL, STATION_COL, TIME_COL


def default_aqi_from_ordinal(ordinal: Column | str) -> Column:
    """Convert an ordinal to AQI using the fallback mapping for stations without calibration data."""
    return 50 + 20 * as_column(ordinal)


def ordinal_ratio(recent_df: DataFrame) -> DataFrame:
    """Return each station's ratio of mean AQI to mean ordinal, using rows that have both values."""
    by_station = drop_incomplete(recent_df, [ORDINAL_COL, AQI_COL]).groupBy(STATION_COL)
    return by_station.agg(
        F.try_divide(F.avg(AQI_COL), F.avg(ORDINAL_COL)).alias("ratio")
    )


def compute_calibration_points(recent_df: DataFrame) -> DataFrame:
    """Return `mean_aqi` per station and ordinal, using rows that have both an ordinal and an AQI."""
    return (
        drop_incomplete(recent_df, [ORDINAL_COL, AQI_COL])
        .groupBy(STATION_COL, ORDINAL_COL)
        .agg(F.avg(AQI_COL).alias("mean_aqi"))
    )


def _build_segments(points_df: DataFrame) -> DataFrame:
    """Split the ordinal axis into segments at each station's calibration points. The outer segments are unbounded."""
    station_window = Window.partitionBy(STATION_COL).orderBy(ORDINAL_COL)
    return points_df.select(
        STATION_COL,
        F.count("*")
        .over(
            station_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )
        .alias("_points"),
        F.when(F.row_number().over(station_window) == 1, -math.inf)
        .otherwise(F.col(ORDINAL_COL))
        .alias("_from"),
        F.col(ORDINAL_COL).alias("_x"),
        F.col("mean_aqi").alias("_y"),
        F.lead(ORDINAL_COL, 1, math.inf).over(station_window).alias("_next_x"),
        F.coalesce(F.lead("mean_aqi").over(station_window), "mean_aqi").alias(
            "_next_y"
        ),
    )


def calibrate(
    df: DataFrame, ordinal_col: str, recent_df: DataFrame, identity: Sequence[str] = ()
) -> DataFrame:
    """Add `calibrated_aqi` by linear interpolation between the station's `n_points` calibration points.

    `ordinal_col` must be finite or null. Ordinals outside the calibrated range are clamped to the nearest point. Pass
    `identity` columns to salt the join if a station can have enough rows to cause skew.
    """
    segments_df = _build_segments(compute_calibration_points(recent_df))
    ordinal = F.col(ordinal_col)
    lookup_value = F.coalesce(ordinal, F.lit(-math.inf))
    in_segment = (lookup_value >= F.col("_from")) & (lookup_value < F.col("_next_x"))
    joined_df = salted_join(
        df, segments_df, [STATION_COL], identity, "left", in_segment
    )
    interpolated_aqi = F.expr(
        f"_y + (_next_y - _y) * (greatest(`{ordinal_col}`, _x) - _x) / (_next_x - _x)"
    )
    return joined_df.select(
        *df.columns,
        F.expr("int(coalesce(_points, 0)) AS n_points"),
        F.when(
            ordinal.isNotNull(),
            F.coalesce(interpolated_aqi, default_aqi_from_ordinal(ordinal)),
        ).alias("calibrated_aqi"),
    )


def daily_trend(recent_df: DataFrame) -> DataFrame:
    """Return each station's mean AQI change between consecutive days with data, or null with fewer than two such days."""
    daily_df = recent_df.groupBy(
        STATION_COL, clock.utc_date(TIME_COL).alias("date")
    ).agg(F.avg(finite_or_default(AQI_COL)).alias("mean"))
    last_mean_sql, first_mean_sql = (
        f"{agg_func}(mean, date) FILTER (WHERE mean IS NOT NULL)"
        for agg_func in ("max_by", "min_by")
    )
    return daily_df.groupBy(STATION_COL).agg(
        F.expr("int(count(mean)) AS n_days"),
        F.expr(
            f"try_divide({last_mean_sql} - {first_mean_sql}, count(mean) - 1) AS trend"
        ),
    )


def weekday_factors(recent_df: DataFrame) -> DataFrame:
    """Return each weekday's (Monday is 0) mean AQI divided by the station mean, or null if that mean is not positive."""
    by_weekday = drop_incomplete(recent_df, [AQI_COL]).groupBy(
        STATION_COL, F.weekday(clock.utc_date(TIME_COL)).alias("weekday_no")
    )
    totals_df = by_weekday.agg(
        F.count("*").alias("n_rows"), F.sum(AQI_COL).alias("total")
    )
    window_sql = f"OVER (PARTITION BY {STATION_COL})"
    means_df = totals_df.selectExpr(
        STATION_COL,
        "weekday_no",
        "n_rows",
        "total / n_rows AS weekday_mean",
        f"sum(total) {window_sql} / sum(n_rows) {window_sql} AS overall_mean",
    )
    return means_df.withColumn(
        "factor", F.expr("if(overall_mean > 0, weekday_mean / overall_mean, NULL)")
    )
