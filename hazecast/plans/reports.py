"""Queries for the dashboard's current and historical views and the station statistics used in its forecasts."""

import logging

from pyspark.sql import DataFrame, SparkSession

from hazecast.functions.numeric import finite_or_default
from hazecast.models.linear import load_model
from hazecast.operators import calibration, cleaning, forecasting, reports
from hazecast.operators.lookups import filter_recent
from hazecast.plans import AS_OF
from hazecast.schema import ORDINAL_COL, SEQ_COL, STATION_COL
from hazecast.sources.catalog import load

log = logging.getLogger(__name__)


def _load_forecast_context(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_recent(
        load(spark, data_dir, "feature_rows"), AS_OF, forecasting.CONTEXT_HOURS
    )


def history_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's daily AQI and category for the last 30 days, with the period average."""
    return reports.history(load(spark, data_dir, "feature_rows"), AS_OF, days=30)


def history_from_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily AQI for the last 30 days from the observations' 1-5 ordinal index."""
    observations_df = cleaning.filter_valid_event_time(
        load(spark, data_dir, "observations")
    )
    return reports.history_from_ordinal(
        observations_df, load(spark, data_dir, "feature_rows"), AS_OF, days=30
    )


def silent_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stations that have no valid live poll."""
    return reports.find_stations_without_polls(
        load(spark, data_dir, "pollution_responses"), load(spark, data_dir, "stations")
    )


def current_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's live AQI with its category, colour, health note and pollutant concentrations."""
    log.info(
        "%s stations have no usable poll", silent_stations(spark, data_dir).count()
    )
    return reports.current(
        load(spark, data_dir, "pollution_responses"), load(spark, data_dir, "stations")
    )


def current_pollutants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current concentrations in long format, with one row per station and pollutant."""
    return reports.current_pollutants(load(spark, data_dir, "pollution_responses"))


def dashboard_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per station with its current AQI, 30-day average and three-day forecast summary."""
    stations_df = load(spark, data_dir, "stations")
    features_df = load(spark, data_dir, "feature_rows")
    model = load_model(load(spark, data_dir, "stored_models"), "main")
    history_df = reports.history(features_df, AS_OF, days=30, required=False)
    forecast_summary_df = forecasting.summarize_forecasts(
        forecasting.forecast(features_df, model, AS_OF, days=3, required=False)
    )
    return reports.build_dashboard(
        stations_df,
        load(spark, data_dir, "pollution_responses"),
        history_df,
        forecast_summary_df,
    )


def calibrate_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each observation's ordinal index to the AQI scale, calibrated on its station's recent data."""
    ordinals_df = load(spark, data_dir, "observations").select(
        SEQ_COL, STATION_COL, finite_or_default(ORDINAL_COL).alias(ORDINAL_COL)
    )
    return calibration.calibrate(
        ordinals_df,
        ORDINAL_COL,
        _load_forecast_context(spark, data_dir),
        identity=[SEQ_COL],
    )


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's mean day-over-day change in AQI over the last 200 hours."""
    return calibration.daily_trend(_load_forecast_context(spark, data_dir))


def weekday_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of each weekday's mean AQI to the station's overall mean over the last 200 hours."""
    return calibration.weekday_factors(_load_forecast_context(spark, data_dir))
