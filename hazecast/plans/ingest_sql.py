"""DuckDB reference SQL for the ingestion queries."""

from hazecast.plans.shared_sql import (
    AS_OF,
    CALCULATED_AQI_EXPR,
    FORWARD_FILL_TEMPLATE,
    INTERPOLATE_TEMPLATE,
    OBSERVATIONS,
    fill_windows_sql,
    expand_template,
    quote_columns,
    to_utc_sql,
)
from hazecast.schema import (
    ARCHIVE_WEATHER_COLUMNS,
    CALENDAR_COLUMNS,
    MEASURE_COLUMNS,
    OBSERVED_COLUMNS,
    POLLUTANTS,
    WEATHER_COLUMNS,
)

_PLANNED_HOURS = f"generate_series({AS_OF} - INTERVAL 180 DAY, {AS_OF}, INTERVAL 1 HOUR) AS plan(reading_hour)"
_ORDER_BY_LATEST = "ORDER BY fetched_at DESC, response_id DESC"
_POLLUTION_ENTRY_EXPRS = "coalesce(len(entries), 0)::INT AS n_entries, entries[1].dt AS dt, entries[1].components.pm2_5 AS pm2_5"
_POLLUTION_HISTORY = f"""(
    SELECT station_id, {to_utc_sql("asked_hour")} AS reading_hour, response_id AS pollution_id, entries
    FROM pollution_responses WHERE status = 200 AND endpoint = 'history'
    QUALIFY row_number() OVER (PARTITION BY station_id, asked_hour {_ORDER_BY_LATEST}) = 1)"""
_WEATHER_ARCHIVE = f"""(
    SELECT station_id, asked_day AS weather_day, response_id AS weather_id, hourly
    FROM weather_responses WHERE status = 200 AND endpoint = 'archive'
    QUALIFY row_number() OVER (PARTITION BY station_id, asked_day {_ORDER_BY_LATEST}) = 1)"""

VALID_RAW_READINGS = "(SELECT * FROM raw_readings WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END)"


def json_number_sql(path: str) -> str:
    type_expr = f"try(json_type(body, '$.{path}'))"
    return f"CASE WHEN {type_expr} IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN json_extract(body, '$.{path}')::DOUBLE END"


def flatten_readings_sql(*time_paths: str) -> str:
    epoch_seconds = f"coalesce({', '.join(map(json_number_sql, time_paths))})"
    return f"""(
        SELECT seq, station_id, {json_number_sql("aqi.list[0].main.aqi")} AS aqi_index,
            {expand_template(json_number_sql("aqi.list[0].components.@") + ' AS "@"', POLLUTANTS)},
            {expand_template(json_number_sql("weather.@") + " AS @", WEATHER_COLUMNS)},
            {expand_template(f'@(make_timestamp(floor({epoch_seconds})::BIGINT * 1000000))::INT AS "@"', CALENDAR_COLUMNS)}
        FROM {VALID_RAW_READINGS})"""


def impute_missing_sql(relation: str) -> str:
    forward_fill_columns = (*CALENDAR_COLUMNS, "wind_direction_10m")
    interpolated_columns = [
        name for name in MEASURE_COLUMNS if name not in forward_fill_columns
    ]
    return f"""(
        WITH ruled AS (
            SELECT * REPLACE (
                coalesce(precipitation, 0) AS precipitation,
                CASE WHEN shortwave_radiation >= 1 THEN shortwave_radiation ELSE 0 END AS shortwave_radiation,
                CASE WHEN shortwave_radiation >= 1 THEN et0_fao_evapotranspiration ELSE 0 END
                    AS et0_fao_evapotranspiration),
                row_number() OVER (PARTITION BY station_id ORDER BY seq) - 1 AS row_index
            FROM {relation}),
        filled AS (
            SELECT seq, station_id, row_index, {expand_template(FORWARD_FILL_TEMPLATE, forward_fill_columns)}, {expand_template(INTERPOLATE_TEMPLATE, interpolated_columns)}
            FROM ruled {fill_windows_sql("seq")})
        SELECT seq, station_id, row_index, {quote_columns(OBSERVED_COLUMNS)}, {CALCULATED_AQI_EXPR} AS calculated_aqi FROM filled)"""


LOCATE_STATIONS = """
    SELECT station_id, stations.city, place_id IS NOT NULL AS found, place_id, lat, lon
    FROM stations LEFT JOIN places
        ON lower(trim(stations.city, ' ')) = lower(trim(places.city, ' ')) AND trim(places.city, ' ') <> ''
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY match_rank, place_id) = 1"""

BACKFILL_MISSING_HOURS = f"""
    SELECT station_id, epoch(reading_hour)::BIGINT AS start_epoch, start_epoch + 3600 AS end_epoch, weather_day,
        pollution_id IS NULL AS need_pollution, weather_id IS NULL AS need_weather
    FROM (SELECT station_id, reading_hour, reading_hour::DATE AS weather_day FROM stations, {_PLANNED_HOURS})
    LEFT JOIN {_POLLUTION_HISTORY} USING (station_id, reading_hour)
    LEFT JOIN {_WEATHER_ARCHIVE} USING (station_id, weather_day)
    WHERE need_pollution OR need_weather"""

WEATHER_HOURLY_ROWS = f"""
    WITH slots AS (
        SELECT *, unnest(range(greatest({expand_template('len(hourly."@")', ("time", "cloud_cover", *ARCHIVE_WEATHER_COLUMNS))}))) AS i
        FROM (SELECT DISTINCT ON (response_id) * FROM weather_responses WHERE status = 200)),
    picked AS (
        SELECT response_id, i::INT AS slot, station_id, endpoint,
            CASE WHEN endpoint = 'archive' THEN asked_day + to_hours(i)
                 WHEN length(hourly."time"[i + 1]) = 16 THEN try_strptime(hourly."time"[i + 1], '%Y-%m-%dT%H:%M')
            END AS reading_hour,
            {expand_template("hourly.@[i + 1] AS @", (*ARCHIVE_WEATHER_COLUMNS, "cloud_cover"))}
        FROM slots)
    SELECT * EXCLUDE (cloud_cover) REPLACE (if(endpoint = 'archive', cloudcover, cloud_cover) AS cloudcover)
    FROM picked"""

BACKFILL_READINGS = f"""
    SELECT station_id, reading_hour, lat, lon, {_POLLUTION_ENTRY_EXPRS},
        {expand_template("coalesce(len(hourly.@), 0) > hour(reading_hour)", ARCHIVE_WEATHER_COLUMNS, " AND ")} AS has_weather,
        {expand_template("CASE WHEN has_weather THEN hourly.@[hour(reading_hour) + 1] END AS @", ARCHIVE_WEATHER_COLUMNS)}
    FROM (SELECT *, reading_hour::DATE AS weather_day FROM ({LOCATE_STATIONS}), {_PLANNED_HOURS} WHERE found)
    JOIN {_POLLUTION_HISTORY} USING (station_id, reading_hour)
    JOIN {_WEATHER_ARCHIVE} USING (station_id, weather_day)"""

COLLECT_HOURLY_READINGS = f"""
    WITH polls AS (
        SELECT DISTINCT ON (response_id) *, date_trunc('hour', {to_utc_sql("fetched_at")}) AS reading_hour
        FROM pollution_responses WHERE status = 200 AND endpoint = 'current'),
    forecasts AS (
        SELECT station_id, response_id AS weather_response_id, hourly,
            date_trunc('hour', {to_utc_sql("fetched_at")}) AS reading_hour,
            list_position(hourly."time", strftime(reading_hour, '%Y-%m-%dT%H:%M')) AS i
        FROM weather_responses WHERE status = 200 AND endpoint = 'forecast'
        QUALIFY row_number() OVER (PARTITION BY station_id, reading_hour {_ORDER_BY_LATEST}) = 1)
    SELECT response_id, station_id, reading_hour, weather_response_id, {_POLLUTION_ENTRY_EXPRS}, {expand_template("hourly.@[i] AS @", WEATHER_COLUMNS)},
        hourly.cloud_cover[i] AS cloudcover, hourly.visibility[i] AS visibility
    FROM polls JOIN forecasts USING (station_id, reading_hour) WHERE i > 0"""

EXTRACT_FLAT_TABLE = f"SELECT * FROM {flatten_readings_sql('aqi.list[0].dt')}"

CLEAN_OBSERVATIONS = f"SELECT * FROM {impute_missing_sql(OBSERVATIONS)}"
