"""Transform stored geocoding, pollution and weather API responses into readings."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.functions import clock
from hazecast.operators.ranking import first_rows, latest_rows
from hazecast.operators.skew import salted_join
from hazecast.schema import ARCHIVE_WEATHER_COLUMNS, LIVE_WEATHER_COLUMNS, STATION_COL

HTTP_OK = 200
HOUR = "reading_hour"
# Sort order for deduplicating responses to the same request; the latest is kept.
RECENCY_ORDER = ("fetched_at", "response_id")


def filter_successful_responses(responses_df: DataFrame, endpoint: str) -> DataFrame:
    """Return the successful responses from the given endpoint."""
    return responses_df.where(
        (F.col("status") == HTTP_OK) & (F.col("endpoint") == endpoint)
    )


def geocode_stations(stations_df: DataFrame, places_df: DataFrame) -> DataFrame:
    """Join each station to the best geocoding match for its city, ignoring case and leading or trailing spaces."""
    normalized_city = F.nullif(F.lower(F.trim("city")), F.lit(""))
    best_match_df = first_rows(
        places_df.withColumn("name", normalized_city).drop("city"),
        ["match_rank", "place_id"],
        keys=["name"],
    )
    joined_df = salted_join(
        stations_df.withColumn("name", normalized_city),
        best_match_df,
        ["name"],
        [STATION_COL],
        "left",
    )
    return joined_df.select(
        STATION_COL,
        "city",
        F.col("place_id").isNotNull().alias("found"),
        "place_id",
        "lat",
        "lon",
    )


def _forecast_array_name(name: str) -> str:
    """Return a weather column's field path in a forecast response, where `cloudcover` is named `cloud_cover`."""
    return "hourly.cloud_cover" if name == "cloudcover" else f"hourly.{name}"


def explode_hourly_weather(responses_df: DataFrame) -> DataFrame:
    """Deduplicate successful responses and explode their parallel arrays into one row per index.

    For archive responses, the index is the hour of the requested day. Forecasts list their hours in the `time` array.
    """
    deduped_df = responses_df.where(F.col("status") == HTTP_OK).dropDuplicates(
        ["response_id"]
    )
    # `arrays_zip` pads short arrays, but returns null if any input array is null.
    field_names = ("time", *ARCHIVE_WEATHER_COLUMNS, "cloud_cover")
    arrays = [
        F.expr(f"coalesce(hourly.{name}, array()) AS {name}") for name in field_names
    ]
    exploded_df = deduped_df.select(
        "*", F.posexplode(F.arrays_zip(*arrays)).alias("slot", "values")
    )
    is_archive = F.col("endpoint") == "archive"
    archive_hour = clock.timestamp_from_date_hour("asked_day", F.col("slot"))
    forecast_hour = clock.parse_iso_minute(F.col("time"))
    return (
        exploded_df.select("*", "values.*")
        .withColumn(HOUR, F.when(is_archive, archive_hour).otherwise(forecast_hour))
        .withColumn(
            "cloudcover",
            F.when(is_archive, F.col("cloudcover")).otherwise(F.col("cloud_cover")),
        )
        .select(
            "response_id",
            "slot",
            STATION_COL,
            "endpoint",
            HOUR,
            *ARCHIVE_WEATHER_COLUMNS,
        )
    )


def _archived_pollution_hours(
    pollution_df: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    is_hour_aligned = F.col("asked_hour") == clock.floor_hour("asked_hour")
    in_range_df = filter_successful_responses(pollution_df, "history").where(
        clock.is_between("asked_hour", start, end) & is_hour_aligned
    )
    return in_range_df.withColumns(
        {
            "asked_day": clock.utc_date("asked_hour"),
            "slot": clock.utc_hour("asked_hour"),
        }
    )


def _archived_weather_days(
    weather_df: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    return filter_successful_responses(weather_df, "archive").where(
        F.col("asked_day").between(start.date(), end.date())
    )


def find_missing_hours(
    stations_df: DataFrame,
    pollution_df: DataFrame,
    weather_df: DataFrame,
    end: datetime,
    days: int,
) -> DataFrame:
    """Return the station hours in the `days` days up to `end` that lack a pollution or weather response.

    Responses are joined per day, with the fetched hours encoded as a bitmask, to avoid shuffling the hourly grid.
    """
    start, end = clock.hourly_lookback_range(end, days)
    fetched_hours_df = _archived_pollution_hours(pollution_df, start, end).selectExpr(
        STATION_COL, "asked_day", "shiftleft(1, slot) AS hours"
    )
    fetched_days_df = _archived_weather_days(weather_df, start, end).selectExpr(
        STATION_COL, "asked_day", "true AS weather"
    )
    coverage = fetched_hours_df.unionByName(
        fetched_days_df, allowMissingColumns=True
    ).groupBy(STATION_COL, "asked_day")
    coverage = coverage.agg(
        F.bit_or("hours").alias("hours"), F.bool_or("weather").alias("weather")
    )

    expected_day = F.explode(F.sequence(F.lit(start.date()), F.lit(end.date()))).alias(
        "asked_day"
    )
    daily_grid_df = stations_df.select(STATION_COL, expected_day).join(
        coverage, [STATION_COL, "asked_day"], "left"
    )
    hour = clock.timestamp_from_date_hour("asked_day", F.col("slot"))
    hourly_grid_df = daily_grid_df.withColumn(
        "slot", F.expr("explode(sequence(0, 23))")
    ).where(clock.is_between(hour, start, end))
    return hourly_grid_df.select(
        STATION_COL,
        F.unix_seconds(hour).alias("start_epoch"),
        (F.unix_seconds(hour) + clock.SECONDS_PER_HOUR).alias("end_epoch"),
        F.col("asked_day").alias("weather_day"),
        F.expr("coalesce(bit_get(hours, slot), 0) = 0 AS need_pollution"),
        F.expr("weather IS NULL AS need_weather"),
    ).where("need_pollution OR need_weather")


def join_archives(
    geocoded_df: DataFrame,
    pollution_df: DataFrame,
    weather_df: DataFrame,
    end: datetime,
    days: int,
) -> DataFrame:
    """Return one reading per geocoded station and hour in the lookback range that has a response from both archives.

    If any weather array is too short to cover the hour, `has_weather` is false and all weather values are null.
    """
    start, end = clock.hourly_lookback_range(end, days)
    hourly_pollution_df = latest_rows(
        _archived_pollution_hours(pollution_df, start, end),
        RECENCY_ORDER,
        keys=[STATION_COL, "asked_hour"],
    )
    daily_weather_df = latest_rows(
        _archived_weather_days(weather_df, start, end),
        RECENCY_ORDER,
        keys=[STATION_COL, "asked_day"],
    )
    has_weather_sql = " AND ".join(
        f"coalesce(size(hourly.{name}), 0) > slot" for name in ARCHIVE_WEATHER_COLUMNS
    )
    return (
        hourly_pollution_df.join(
            daily_weather_df.select(STATION_COL, "asked_day", "hourly"),
            [STATION_COL, "asked_day"],
        )
        .withColumn("has_weather", F.expr(has_weather_sql))
        .selectExpr(
            STATION_COL,
            f"asked_hour AS {HOUR}",
            *RECENCY_ORDER,
            "entries",
            "has_weather",
            *[
                f"if(has_weather, get(hourly.{name}, slot), NULL) AS {name}"
                for name in ARCHIVE_WEATHER_COLUMNS
            ],
        )
        .join(geocoded_df.where("found").select(STATION_COL, "lat", "lon"), STATION_COL)
    )


def get_live_polls(pollution_df: DataFrame) -> DataFrame:
    """Return the deduplicated successful live polls, each with the hour in which it was fetched."""
    polls_df = (
        filter_successful_responses(pollution_df, "current")
        .select(STATION_COL, *RECENCY_ORDER, "entries")
        .dropDuplicates(["response_id"])
    )
    return polls_df.withColumn(HOUR, clock.floor_hour("fetched_at"))


def get_live_weather(weather_df: DataFrame) -> DataFrame:
    """Return the weather for each station and hour from the latest forecast fetched during that hour.

    `lists_hour` is false if that forecast does not include the hour. Arrays are reduced to scalars before the shuffle.
    """
    forecasts_df = filter_successful_responses(weather_df, "forecast").withColumn(
        HOUR, clock.floor_hour("fetched_at")
    )
    hour_index = (
        F.array_position(
            "hourly.time", clock.format_iso_timestamp(HOUR, seconds=False)
        ).cast("int")
        - 1
    )
    hourly_df = forecasts_df.withColumn("slot", hour_index).selectExpr(
        STATION_COL,
        HOUR,
        *RECENCY_ORDER,
        "coalesce(slot >= 0, false) AS lists_hour",
        *[
            f"get({_forecast_array_name(name)}, slot) AS {name}"
            for name in LIVE_WEATHER_COLUMNS
        ],
    )
    return latest_rows(hourly_df, RECENCY_ORDER, keys=[STATION_COL, HOUR])


def join_live_weather(polls_df: DataFrame, hourly_weather_df: DataFrame) -> DataFrame:
    """Left join polls to `get_live_weather` rows by station and hour. `weather_response_id` is null for unmatched polls."""
    valid_weather_df = hourly_weather_df.where("lists_hour").selectExpr(
        STATION_COL, HOUR, "response_id AS weather_response_id", *LIVE_WEATHER_COLUMNS
    )
    return salted_join(
        polls_df, valid_weather_df, [STATION_COL, HOUR], ["response_id"], "left"
    )


def entry_summary_sql(entries_col: str = "entries") -> list[str]:
    """Return SQL expressions for the pollution entry count and the first entry's timestamp and PM2.5 value."""
    return [
        f"if({entries_col} IS NULL, 0, size({entries_col})) AS n_entries",
        f"get({entries_col}, 0).dt AS dt",
        f"get({entries_col}, 0).components.pm2_5 AS pm2_5",
    ]


def build_reading_document(
    weather_fields: Sequence[str], with_place: bool = False
) -> Column:
    """Build the raw log's `{aqi, weather}` struct from a joined pollution and weather reading."""
    coord_fields = [F.struct("lon", "lat").alias("coord")] if with_place else []
    return F.struct(
        F.struct(*coord_fields, F.col("entries").alias("list")).alias("aqi"),
        F.struct(*weather_fields, F.unix_seconds(HOUR).alias("timestamp")).alias(
            "weather"
        ),
    )
