"""Current and historical AQI reports per station."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazecast.functions import aqi, clock, health
from hazecast.functions.numeric import replace_non_finite, round_half_even
from hazecast.operators import calibration
from hazecast.operators.cleaning import drop_incomplete, require_columns
from hazecast.operators.feeds import filter_successful_responses
from hazecast.operators.lookups import filter_recent, require_non_empty
from hazecast.schema import AQI_COL, ORDINAL_COL, STATION_COL, TIME_COL

DAY = "report_date"
# Display labels for the pollutants reported alongside the current AQI.
POLLUTANT_LABELS = {
    "pm2_5": "PM2.5",
    "pm10": "PM10",
    "co": "CO",
    "no2": "NO2",
    "o3": "O3",
    "so2": "SO2",
}


def aqi_display_columns(input_col: str, output_col: str = "aqi") -> list[Column]:
    """Return the AQI rounded to one decimal place and the category of the unrounded value."""
    return [
        round_half_even(input_col).alias(output_col),
        health.category(input_col).alias("category"),
    ]


def daily_means(df: DataFrame, value_col: str) -> DataFrame:
    """Aggregate finite values per station and UTC day into `mean`, `n_rows` and the earliest timestamp, `first_at`."""
    grouped = drop_incomplete(df, [value_col]).groupBy(
        STATION_COL, clock.utc_date(TIME_COL).alias(DAY)
    )
    return grouped.agg(
        F.avg(value_col).alias("mean"),
        F.count("*").alias("n_rows"),
        F.min(TIME_COL).alias("first_at"),
    )


def history(
    features_df: DataFrame, as_of: datetime, days: int = 30, required: bool = True
) -> DataFrame:
    """Return the daily AQI for the last `days` days, with `period_avg`, the unweighted mean of the daily values."""
    recent_df = filter_recent(features_df, as_of, 24 * days)
    daily_df = daily_means(
        (
            require_non_empty(recent_df, f"feature rows in the last {days} days")
            if required
            else recent_df
        ),
        AQI_COL,
    )
    return daily_df.withColumn(
        "period", F.avg("mean").over(Window.partitionBy(STATION_COL))
    ).select(
        STATION_COL,
        DAY,
        clock.format_iso_timestamp("first_at").alias("first_timestamp"),
        "n_rows",
        *aqi_display_columns("mean"),
        round_half_even("period").alias("period_avg"),
    )


def history_with_fallback(
    features_df: DataFrame, as_of: datetime, days: int = 30
) -> DataFrame:
    """Return `history`, converting the 1-5 ordinal if the AQI column is missing. `basis` names the source column."""
    source_col = AQI_COL if AQI_COL in features_df.columns else ORDINAL_COL
    if source_col == ORDINAL_COL:
        ordinal_df = drop_incomplete(
            require_columns(features_df, [STATION_COL, TIME_COL, ORDINAL_COL]),
            [ORDINAL_COL],
        )
        require_non_empty(
            filter_recent(ordinal_df, as_of, 24 * days),
            f"AQI or ordinal values in the last {days} days",
        )
        features_df = ordinal_df.withColumn(
            AQI_COL, calibration.default_aqi_from_ordinal(ORDINAL_COL)
        )
    daily_df = history(features_df, as_of, days, required=source_col == AQI_COL)
    return daily_df.select(
        STATION_COL, DAY, F.lit(source_col).alias("basis"), *daily_df.columns[2:]
    )


def history_from_ordinal(
    ordinal_df: DataFrame, features_df: DataFrame, as_of: datetime, days: int = 30
) -> DataFrame:
    """Estimate the daily AQI from the 1-5 ordinal, using each station's calibration ratio over the last 24 hours."""
    daily_df = daily_means(filter_recent(ordinal_df, as_of, 24 * days), ORDINAL_COL)
    ratios_df = calibration.ordinal_ratio(filter_recent(features_df, as_of, 24))
    converted_aqi = F.coalesce(
        F.col("mean") * F.col("ratio"), calibration.default_aqi_from_ordinal("mean")
    )
    converted_df = daily_df.join(ratios_df, STATION_COL, "left").withColumn(
        "converted", converted_aqi
    )
    return converted_df.select(
        STATION_COL, DAY, "n_rows", "ratio", *aqi_display_columns("converted")
    )


def get_latest_polls(responses: DataFrame) -> DataFrame:
    """Return each station's latest live poll by reading time, with its unrounded `live_aqi`. Supports streaming input."""
    entries_df = filter_successful_responses(responses, "current").select(
        STATION_COL, "response_id", F.get("entries", 0).alias("entry")
    )
    pollutant_fields = [f"entry.components.{name}" for name in POLLUTANT_LABELS]
    polls_df = entries_df.selectExpr(
        STATION_COL,
        "entry.dt",
        "response_id",
        f"entry.main.aqi AS {ORDINAL_COL}",
        *pollutant_fields,
    )
    valid_df = replace_non_finite(polls_df.where("dt IS NOT NULL"), POLLUTANT_LABELS)
    latest_df = valid_df.groupBy(STATION_COL).agg(
        F.max(F.struct(*valid_df.columns[1:])).alias("poll")
    )
    return latest_df.select(STATION_COL, "poll.*").withColumn(
        "live_aqi", aqi.live_aqi()
    )


def current(responses: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the current AQI for every station with a valid poll."""
    return (
        get_latest_polls(responses)
        .join(stations, STATION_COL, "left")
        .select(
            STATION_COL,
            "city",
            clock.format_iso_timestamp(clock.from_epoch("dt")).alias("reading_time"),
            *aqi_display_columns("live_aqi"),
            health.color("live_aqi").alias("color"),
            health.health_message("live_aqi").alias("health_implication"),
            *POLLUTANT_LABELS,
        )
    )


def find_stations_without_polls(responses: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the stations that `current` omits because they have no valid poll."""
    polled_stations_df = (
        filter_successful_responses(responses, "current")
        .where("get(entries.dt, 0) IS NOT NULL")
        .select(STATION_COL)
        .distinct()
    )
    return stations.join(polled_stations_df, STATION_COL, "left_anti")


def pollutant_map() -> Column:
    """Build a map column from pollutant label to concentration, omitting nulls."""
    concentrations = F.create_map(
        *[
            item
            for name, label in POLLUTANT_LABELS.items()
            for item in (F.lit(label), name)
        ]
    )
    return F.map_filter(
        concentrations, lambda _, concentration: concentration.isNotNull()
    )


def current_pollutants(responses: DataFrame) -> DataFrame:
    """Return one labelled row per non-null pollutant concentration in each station's latest poll."""
    return get_latest_polls(responses).select(
        STATION_COL,
        F.explode(pollutant_map()).alias("pollutant", "concentration"),
        "dt",
    )


def build_dashboard(
    stations: DataFrame,
    responses: DataFrame,
    history_df: DataFrame,
    forecast_summary_df: DataFrame,
) -> DataFrame:
    """Build one row per station with its current AQI, `history` average and forecast summary. Any may be missing."""
    current_df = get_latest_polls(responses).select(
        STATION_COL, *aqi_display_columns("live_aqi", "current_aqi")
    )
    history_summary_df = history_df.groupBy(STATION_COL).agg(
        F.count("*").alias("history_days"), F.max("period_avg").alias("period_avg")
    )
    joined_df = (
        stations.join(current_df, STATION_COL, "left")
        .join(history_summary_df, STATION_COL, "left")
        .join(forecast_summary_df, STATION_COL, "left")
    )
    return joined_df.selectExpr(
        STATION_COL,
        "city",
        "current_aqi",
        "category AS current_category",
        "int(coalesce(history_days, 0)) AS history_days",
        "coalesce(period_avg, 0D) AS period_avg",
        "avg_aqi AS forecast_avg",
        "peak_aqi",
        "peak_date",
    )
