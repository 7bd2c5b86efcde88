"""Ingestion queries that turn API responses into the raw log, the flat table and the cleaned table."""

from pyspark.sql import DataFrame, SparkSession

from hazecast.jobs import collect, prepare
from hazecast.operators import feeds
from hazecast.plans import AS_OF, exports
from hazecast.sources.catalog import load
from hazecast.sources.files import create_session_dir

BACKFILL_DAYS = 180


def _load_responses(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "pollution_responses"), load(
        spark, data_dir, "weather_responses"
    )


def locate_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station with its city's coordinates; `found` is false when the geocoder has no match."""
    return feeds.geocode_stations(
        load(spark, data_dir, "stations"), load(spark, data_dir, "places")
    )


def backfill_missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station-hours in the backfill period that still need to be fetched from either API."""
    return feeds.find_missing_hours(
        load(spark, data_dir, "stations"),
        *_load_responses(spark, data_dir),
        AS_OF,
        BACKFILL_DAYS,
    )


def weather_hourly_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the parallel arrays in the weather responses into one row per hour."""
    return feeds.explode_hourly_weather(load(spark, data_dir, "weather_responses"))


def backfill_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a new raw log from the archives and return its readings."""
    stations_df = load(spark, data_dir, "stations")
    places_df = load(spark, data_dir, "places")
    log_path = f"{create_session_dir(spark, 'backfill')}/log"
    return collect.backfill(
        stations_df,
        places_df,
        *_load_responses(spark, data_dir),
        log_path,
        AS_OF,
        BACKFILL_DAYS,
    ).readings


def collect_hourly_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join live polls to the same hour's weather, write them to the raw log and return the logged readings."""
    return collect.collect_hourly(
        *_load_responses(spark, data_dir), f"{create_session_dir(spark, 'collect')}/log"
    ).readings


def extract_flat_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the raw log into a CSV table, excluding quarantined readings."""
    output_dir = create_session_dir(spark, "extract")
    log_path = exports.export_raw_log(spark, data_dir, output_dir)
    return prepare.extract_flat_table(
        spark, log_path, f"{output_dir}/flat", f"{output_dir}/quarantine"
    )


def clean_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing observation values, calculate the AQI and write the result as a CSV table."""
    output_dir = create_session_dir(spark, "clean")
    flat_path = exports.export_csv(spark, data_dir, "observations", output_dir)
    return prepare.clean_observations(spark, [flat_path], f"{output_dir}/cleaned").rows
