"""Profiling, data quality and AQI calculation queries for the observations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.functions import aqi, health
from hazecast.functions.numeric import replace_non_finite
from hazecast.operators import cleaning, gaps, profiling, quality, readings
from hazecast.operators.series import Series
from hazecast.schema import (
    AQI_COL,
    ARCHIVE_WEATHER_COLUMNS,
    MEASURE_COLUMNS,
    OBSERVED_COLUMNS,
    POLLUTANTS,
    SEQ_COL,
    STATION_COL,
    TIME_COL,
)
from hazecast.session import repartition_if_small
from hazecast.sources import files
from hazecast.sources.catalog import load


def profile_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics with exact quartiles for every observed column."""
    return profiling.profile(load(spark, data_dir, "observations"), OBSERVED_COLUMNS)


def station_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics with exact quartiles per station and measure, to compare sensors across stations."""
    return profiling.profile(
        load(spark, data_dir, "observations"), MEASURE_COLUMNS, by=[STATION_COL]
    )


def approx_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an approximate profile of each station's measures in a single pass using sketches."""
    return profiling.sketch_profile(
        load(spark, data_dir, "observations"), MEASURE_COLUMNS
    )


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the observed columns by missing value count."""
    return quality.missing_values(
        load(spark, data_dir, "observations"), OBSERVED_COLUMNS
    )


def monthly_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank measures by missing value count per month, to show when a feed degraded. Includes undated rows."""
    return quality.missing_values(
        load(spark, data_dir, "observations"), MEASURE_COLUMNS, by=["year", "month"]
    )


def sensor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run of missing values to impute, per station and measure, with the adjacent non-null values."""
    return gaps.find_outages(load(spark, data_dir, "observations"), MEASURE_COLUMNS)


def drop_empty_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw log's weather records without their all-null columns and report which columns were dropped."""
    output_dir = files.create_session_dir(spark, "weather")
    weather_df = readings.extract_weather_records(
        repartition_if_small(load(spark, data_dir, "raw_readings"), SEQ_COL),
        ARCHIVE_WEATHER_COLUMNS,
    )
    pruned_df, report_df = quality.drop_empty_columns(
        files.stage(weather_df, f"{output_dir}/all_fields"), ARCHIVE_WEATHER_COLUMNS
    )
    pruned_df.write.parquet(f"{output_dir}/records")
    return report_df


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate observations per station."""
    return quality.duplicate_counts(load(spark, data_dir, "observations"))


def monthly_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate observations per month, to show when a feed began resending data. Includes undated rows."""
    return quality.duplicate_counts(
        load(spark, data_dir, "observations"), by=["year", "month"]
    )


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the observations."""
    return quality.drop_duplicates(load(spark, data_dir, "observations"))


def _load_time_ordered_series(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> Series:
    observations_df = replace_non_finite(
        cleaning.filter_valid_event_time(load(spark, data_dir, "observations")), columns
    )
    return Series.of(
        observations_df.select(SEQ_COL, STATION_COL, TIME_COL, *columns),
        [TIME_COL, SEQ_COL],
    )


def fill_series_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill all missing measures in event-time order, preferring the next non-null value (backward fill)."""
    return gaps.fill_edges(
        _load_time_ordered_series(spark, data_dir, MEASURE_COLUMNS), MEASURE_COLUMNS
    ).result()


def interpolate_in_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate pollutants and forward-fill wind direction by event time, so late rows use the correct neighbours."""
    series = _load_time_ordered_series(
        spark, data_dir, [*POLLUTANTS, "wind_direction_10m"]
    )
    return gaps.interpolate(
        gaps.forward_fill(series, ["wind_direction_10m"]), POLLUTANTS
    ).result()


def calculated_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six pollutant sub-indices and their maximum for each observation."""
    sub_indices = {
        f"{name}_aqi": aqi.sub_index(name, breakpoints)
        for name, breakpoints in aqi.LABEL_BREAKPOINTS.items()
    }
    aqi_df = load(spark, data_dir, "observations").withColumns(sub_indices)
    return aqi_df.select(
        SEQ_COL,
        STATION_COL,
        *sub_indices,
        aqi.max_sub_index(list(sub_indices)).alias(AQI_COL),
    )


def live_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each observation's live AQI and category; `from_ordinal` flags rows with no PM2.5 or PM10 reading."""
    aqi_exprs = {
        "pm2_5_aqi": aqi.live_sub_index("pm2_5", aqi.PM2_5_BREAKPOINTS),
        "pm10_aqi": aqi.live_sub_index("pm10", aqi.PM10_BREAKPOINTS),
        "live_aqi": aqi.live_aqi(),
    }
    from_ordinal = F.coalesce("pm2_5_aqi", "pm10_aqi").isNull().alias("from_ordinal")
    aqi_df = load(spark, data_dir, "observations").withColumns(aqi_exprs)
    return aqi_df.select(
        SEQ_COL,
        STATION_COL,
        *aqi_exprs,
        from_ordinal,
        health.category("live_aqi").alias("category"),
    )


def audit_stored_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per station, how well the stored AQI labels match the AQI recomputed from the stored pollutants."""
    return quality.audit_labels(load(spark, data_dir, "feature_rows"))
