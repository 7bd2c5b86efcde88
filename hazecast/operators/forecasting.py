"""Batch daily AQI forecasts for all stations.

The models predict an hour's AQI from the same hour's measurements, so these are persistence forecasts: they score a
station's latest or mean measurements with a future date.
"""

from datetime import date, datetime, timedelta
from typing import Protocol

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazecast.functions import clock, derived, draws, health
from hazecast.functions.numeric import (
    clip,
    finite_or_default_sql,
    replace_non_finite,
    round_half_even,
)
from hazecast.operators import calibration, features
from hazecast.operators.cleaning import drop_incomplete
from hazecast.operators.lookups import filter_recent, require_non_empty
from hazecast.operators.ranking import latest_rows
from hazecast.operators.reports import DAY, daily_means, aqi_display_columns
from hazecast.schema import AQI_COL, ORDINAL_COL, SENSOR_COLUMNS, STATION_COL, TIME_COL

DATE = "forecast_date"
CONTEXT_HOURS = 200
FORECAST_HOUR = 12
# Ordinal forecast settings: the fallback trend, the weight of the weekday effect, and the output range.
DEFAULT_TREND = -3.0
WEEKDAY_WEIGHT = 0.2
AQI_RANGE = (0, 500)
# Day-over-day changes up to this percentage are classified as flat.
FLAT_THRESHOLD_PERCENT = 5
# Weather columns perturbed in a seasonal forecast, and their maximum relative change per day.
DRIFT_COLUMNS = (
    "temperature_2m",
    "relative_humidity_2m",
    "dew_point_2m",
    "wind_speed_10m",
    "wind_direction_10m",
    "surface_pressure",
)
MAX_DRIFT = 0.05


class Model(Protocol):
    """Model interface for forecasting, implemented by stored linear models, trained bundles and saved forests."""

    label: str
    preset: str

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the model's prediction for each row as `output_col`."""


def explode_horizon(df: DataFrame, today: date, days: int) -> DataFrame:
    """Repeat each row for every `day_no` after `today`, setting its timestamp and calendar columns to noon of that day."""
    if days < 1:
        raise ValueError("a forecast needs at least one day")
    exploded_df = df.withColumn("day_no", F.expr(f"explode(sequence(1, {days}))"))
    dated_df = exploded_df.withColumn(
        DATE, F.date_add(F.lit(clock.to_utc_date(today)), "day_no")
    )
    return dated_df.withColumn(
        TIME_COL, clock.timestamp_from_date_hour(DATE, FORECAST_HOUR)
    ).withColumns(clock.calendar_columns(TIME_COL))


def _build_future_inputs(
    context_df: DataFrame,
    model: Model,
    as_of: datetime,
    days: int,
    from_means: bool,
    cyclic_hour: int,
) -> DataFrame:
    if from_means:
        means_df = context_df.groupBy(STATION_COL).agg(
            *[
                F.expr(f"avg({finite_or_default_sql(name)}) AS `{name}`")
                for name in SENSOR_COLUMNS
            ]
        )
        return explode_horizon(means_df, as_of, days)
    if model.preset == features.RAW:
        return explode_horizon(latest_rows(context_df, [TIME_COL]), as_of, days)

    # Lag and rolling features keep the latest row's values across the whole horizon.
    future_df = explode_horizon(
        latest_rows(
            features.build(context_df, features.PRESETS[model.preset]), [TIME_COL]
        ),
        as_of,
        days,
    )
    return future_df.withColumns(
        derived.columns(
            derived.CALENDAR_FEATURES
            | derived.cyclical_encoding_sql("hour", str(cyclic_hour), 24)
        )
    )


def _ordinal_to_aqi_forecast(scored_df: DataFrame, context_df: DataFrame) -> DataFrame:
    """Convert `predicted_index` to the AQI scale, then adjust for the station's trend and weekly seasonality."""
    weekday_factors_df = calibration.weekday_factors(context_df).select(
        STATION_COL, "weekday_no", "factor"
    )
    trended_aqi = F.col("calibrated_aqi") + F.coalesce(
        "trend", F.lit(DEFAULT_TREND)
    ) * F.col("day_no")
    adjusted_aqi = trended_aqi * (
        1 + WEEKDAY_WEIGHT * (F.coalesce("factor", F.lit(1.0)) - 1)
    )
    return (
        calibration.calibrate(
            scored_df.select(STATION_COL, DATE, "day_no", "predicted_index"),
            "predicted_index",
            context_df,
        )
        .join(calibration.daily_trend(context_df), STATION_COL, "left")
        .withColumn("weekday_no", F.weekday(DATE))
        .join(weekday_factors_df, [STATION_COL, "weekday_no"], "left")
        .withColumn("score", adjusted_aqi)
        .withColumn("score", clip("score", *AQI_RANGE))
    )


def forecast(
    feature_rows: DataFrame,
    model: Model,
    as_of: datetime,
    days: int = 3,
    from_means: bool = False,
    required: bool = True,
    cyclic_hour: int = 0,
) -> DataFrame:
    """Forecast AQI, category and health advice for the next `days` days, for stations with data in the last 200 hours.

    The model scores each station's latest row or, with `from_means`, its means over that period. Models of the 1-5
    ordinal label also return `predicted_index` and `calibrated_aqi`. If `required` is true, having no recent data is an
    error. Forecasts are for noon, but the sine and cosine hour features, if the model uses them, encode `cyclic_hour`.
    """
    context_df = filter_recent(feature_rows, as_of, CONTEXT_HOURS)
    if required:
        require_non_empty(context_df, f"feature rows in the last {CONTEXT_HOURS} hours")
    inputs_df = _build_future_inputs(
        context_df, model, as_of, days, from_means, cyclic_hour
    )
    if model.label == ORDINAL_COL:
        scored_df = _ordinal_to_aqi_forecast(
            model.score(inputs_df, "predicted_index"), context_df
        )
        extra_cols = ["predicted_index", "calibrated_aqi"]
    else:
        scored_df = model.score(inputs_df, "score")
        extra_cols = []
    return scored_df.select(
        STATION_COL,
        DATE,
        *extra_cols,
        *aqi_display_columns("score", "predicted_aqi"),
        health.color("score").alias("color"),
        health.health_message("score").alias("health_implication"),
        health.precautions("score").alias("precautionary_advice"),
    )


def summarize_forecasts(forecasts_df: DataFrame) -> DataFrame:
    """Return each station's mean and peak displayed AQI with a text summary. Peak ties resolve to the earliest date."""
    peak = F.min(F.struct(-F.col("predicted_aqi"), DATE, "category"))
    stats_df = forecasts_df.groupBy(STATION_COL).agg(
        round_half_even(F.avg("predicted_aqi")).alias("avg_aqi"),
        F.max("predicted_aqi").alias("peak_aqi"),
        peak[DATE].alias("peak_date"),
        peak["category"].alias("peak_category"),
    )
    template = "Expect an AQI of about %.1f. It is highest on %s, at %.1f (%s)."
    summary = F.format_string(
        template,
        "avg_aqi",
        F.col("peak_date").cast("string"),
        "peak_aqi",
        "peak_category",
    )
    return stats_df.withColumn("summary", summary)


def build_forecast_cards(forecasts_df: DataFrame) -> DataFrame:
    """Format forecasts for display, labelling each day `up`, `down` or `flat` relative to the previous day."""
    prev_aqi = F.lag("predicted_aqi").over(
        Window.partitionBy(STATION_COL).orderBy(DATE)
    )
    pct_change = F.try_divide(F.col("predicted_aqi") - prev_aqi, prev_aqi) * 100
    cards_df = forecasts_df.select(
        STATION_COL,
        DATE,
        clock.format_date(DATE, "weekday").alias("weekday_name"),
        clock.format_date(DATE, "long").alias("long_date"),
        "predicted_aqi",
        pct_change.alias("change_percent"),
    )
    pct_change = F.col("change_percent")
    direction = F.when(pct_change > FLAT_THRESHOLD_PERCENT, "up").when(
        pct_change < -FLAT_THRESHOLD_PERCENT, "down"
    )
    return cards_df.withColumn(
        "direction", direction.when(pct_change.isNotNull(), "flat")
    )


def backtest(
    feature_rows: DataFrame, model: Model, as_of: datetime, days: int = 3
) -> DataFrame:
    """Evaluate a forecast made at a past `as_of` against the observed daily means, returning metrics per forecast date."""
    holdout_df = filter_recent(
        feature_rows, as_of + timedelta(days=days + 1), 24 * (days + 1)
    )
    actuals_df = daily_means(holdout_df, AQI_COL).select(
        STATION_COL, F.col(DAY).alias(DATE), "mean"
    )
    error = F.col("predicted_aqi") - F.col("mean")
    joined_df = forecast(feature_rows, model, as_of, days).join(
        actuals_df, [STATION_COL, DATE]
    )
    return joined_df.groupBy(DATE).agg(
        F.count("*").alias("n_stations"),
        F.avg(error).alias("bias"),
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        (100 * F.avg((F.col("category") == health.category("mean")).cast("int"))).alias(
            "right_category_percent"
        ),
    )


def seasonal_baseline(cleaned_df: DataFrame, year: int, month: int) -> DataFrame:
    """Return each station's mean measurements over the labelled rows in its most specific non-empty `tier`.

    Tier 1 is the given month of the given year, tier 2 is that month in any year, and tier 3 is all rows.
    """
    # A tier is used only when the more specific ones are empty, so each row only needs to be grouped under its best tier.
    tier = F.expr(
        f"CASE WHEN month = {month} AND year = {year} THEN 1 WHEN month = {month} THEN 2 ELSE 3 END AS tier"
    )
    grouped = replace_non_finite(
        drop_incomplete(cleaned_df, [ORDINAL_COL, AQI_COL]), SENSOR_COLUMNS
    ).groupBy(STATION_COL, tier)
    means_df = grouped.agg(
        F.count("*").alias("n_rows"),
        *[F.expr(f"avg(`{name}`) AS `{name}`") for name in SENSOR_COLUMNS],
    )
    best_tier_df = means_df.groupBy(STATION_COL).agg(
        F.min(F.struct(*means_df.columns[1:])).alias("best")
    )
    return best_tier_df.select(STATION_COL, "best.*")


def perturb_weather(future_df: DataFrame, seed: int = 42) -> DataFrame:
    """Apply a small multiplicative random walk to `DRIFT_COLUMNS`, starting on the second forecast day."""
    cumulative_window = Window.partitionBy(STATION_COL).orderBy("day_no")
    perturbed_cols = {}
    for name in DRIFT_COLUMNS:
        drift = MAX_DRIFT * (
            2
            * draws.uniform(
                draws.seeded_hash(seed, f"drift/{name}", [STATION_COL, DATE])
            )
            - 1
        )
        perturbed_cols[name] = F.col(name) * F.product(
            F.when(F.col("day_no") > 1, 1 + drift).otherwise(1.0)
        ).over(cumulative_window)
    return future_df.withColumns(perturbed_cols)
