"""Column groups and the declared schema of every table."""

from collections.abc import Iterable

STATION_COL = "station_id"
SEQ_COL = "seq"
TIME_COL = "event_timestamp"
ORDINAL_COL = "aqi_index"
AQI_COL = "calculated_aqi"
TARGET_COL = "target"
SPLIT_COL = "split_name"

# Field names from the pollution and weather APIs, in the column order used by tables and models.
POLLUTANTS = ("co", "no", "no2", "o3", "so2", "pm2_5", "pm10", "nh3")
WEATHER_COLUMNS = (
    "temperature_2m",
    "relative_humidity_2m",
    "precipitation",
    "wind_speed_10m",
    "wind_direction_10m",
    "surface_pressure",
    "dew_point_2m",
    "apparent_temperature",
    "shortwave_radiation",
    "et0_fao_evapotranspiration",
)
LIVE_WEATHER_COLUMNS = (*WEATHER_COLUMNS, "cloudcover", "visibility")
ARCHIVE_WEATHER_COLUMNS = (
    *LIVE_WEATHER_COLUMNS,
    "soil_temperature_0cm",
    "soil_moisture_0_to_1cm",
)
CALENDAR_COLUMNS = ("year", "month", "day", "hour")

SENSOR_COLUMNS = (*POLLUTANTS, *WEATHER_COLUMNS)
MEASURE_COLUMNS = (ORDINAL_COL, *SENSOR_COLUMNS)
FEATURES = (*SENSOR_COLUMNS, *CALENDAR_COLUMNS)
OBSERVED_COLUMNS = (*MEASURE_COLUMNS, *CALENDAR_COLUMNS)
CLEANED_COLUMNS = (*OBSERVED_COLUMNS, AQI_COL)
VALUE_COLUMNS = (*MEASURE_COLUMNS, AQI_COL)
FEATURE_TABLE_COLUMNS = (STATION_COL, TIME_COL, "created", *CLEANED_COLUMNS)


def build_ddl(columns: Iterable[str], data_type: str = "double") -> str:
    """Build a DDL schema string that declares all columns with the same data type."""
    return ", ".join(f"`{name}` {data_type}" for name in columns)


_OBSERVED_DDL = f"{build_ddl(MEASURE_COLUMNS)}, {build_ddl(CALENDAR_COLUMNS, 'int')}"
CLEANED_DDL = f"{_OBSERVED_DDL}, calculated_aqi double"
POLLUTION_ENTRY_TYPE = f"struct<dt bigint, main struct<aqi int>, components struct<{build_ddl(POLLUTANTS)}>>"
HOURLY_WEATHER_TYPE = f"struct<time array<string>, {build_ddl((*ARCHIVE_WEATHER_COLUMNS, 'cloud_cover'), 'array<double>')}>"

TABLE_SCHEMAS = {
    "stations": "station_id bigint, city string",
    "places": "place_id bigint, city string, match_rank int, lat double, lon double",
    "pollution_responses": (
        "response_id bigint, station_id bigint, endpoint string, asked_hour timestamp, fetched_at timestamp, "
        f"status int, entries array<{POLLUTION_ENTRY_TYPE}>"
    ),
    "weather_responses": (
        "response_id bigint, station_id bigint, endpoint string, asked_day date, fetched_at timestamp, "
        f"status int, hourly {HOURLY_WEATHER_TYPE}"
    ),
    "raw_readings": "seq bigint, station_id bigint, landed_at timestamp, body string",
    "observations": f"seq bigint, station_id bigint, {_OBSERVED_DDL}",
    "cleaned_rows": f"seq bigint, station_id bigint, {CLEANED_DDL}",
    "feature_rows": f"station_id bigint, event_timestamp timestamp, created timestamp, {CLEANED_DDL}",
    "feature_requests": (
        "request_id bigint, station_id bigint, epoch_seconds bigint, event_timestamp timestamp, "
        "features array<string>"
    ),
    "stored_models": (
        "model_name string, list_order int, kind string, target_column string, intercept double, "
        "terms array<struct<feature string, step int, center double, scale double, weight double>>, "
        "target_min double, target_max double"
    ),
    "forest_nodes": (
        "node_id bigint, tree_id bigint, node_depth int, feature string, threshold double, left_id bigint, "
        "right_id bigint, n_rows bigint, mean_target double, impurity double"
    ),
}
