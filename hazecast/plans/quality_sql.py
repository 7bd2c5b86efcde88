"""DuckDB reference SQL for the data quality queries."""

from collections.abc import Iterable

from hazecast.plans.ingest_sql import VALID_RAW_READINGS, json_number_sql
from hazecast.plans.shared_sql import (
    CALCULATED_AQI_EXPR,
    FORWARD_FILL_TEMPLATE,
    PM10_BREAKPOINTS,
    EDGE_FILL_TEMPLATE,
    FEATURE_ROWS,
    PM2_5_BREAKPOINTS,
    INTERPOLATE_TEMPLATE,
    LIVE_AQI_EXPR,
    OBSERVATIONS,
    AQI_POLLUTANTS,
    fill_windows_sql,
    expand_template,
    level,
    quote_columns,
    live_sub_index_sql,
    sub_index_sql,
    add_timestamp_sql,
)
from hazecast.schema import (
    ARCHIVE_WEATHER_COLUMNS,
    MEASURE_COLUMNS,
    OBSERVED_COLUMNS,
    POLLUTANTS,
)

_UNPIVOTED_OBSERVATIONS = f"""(
    SELECT station_id, year, month,
        unnest({list(OBSERVED_COLUMNS)}) AS column_name, unnest([{expand_template('"@"::DOUBLE', OBSERVED_COLUMNS)}]) AS cell
    FROM {OBSERVATIONS})"""
_UNPIVOTED_MEASURES = f"(SELECT * FROM {_UNPIVOTED_OBSERVATIONS} WHERE column_name IN {tuple(MEASURE_COLUMNS)})"
_SUMMARY_STAT_EXPRS = f"""count(*) AS n_rows, count(cell) AS n_values, avg(cell) AS mean, stddev_samp(cell) AS sd,
    min(cell) AS min_value, {expand_template("quantile_cont(cell, 0.@) AS q@", (25, 50, 75))}, max(cell) AS max_value"""


def fill_edges_sql(
    relation: str, passthrough_columns: str, fill_columns: Iterable[str], order_by: str
) -> str:
    return f"SELECT {passthrough_columns}, {expand_template(EDGE_FILL_TEMPLATE, fill_columns)} FROM {relation} {fill_windows_sql(order_by)}"


PROFILE_OBSERVATIONS = f"SELECT column_name, {_SUMMARY_STAT_EXPRS} FROM {_UNPIVOTED_OBSERVATIONS} GROUP BY column_name"

STATION_PROFILE = f"SELECT station_id, column_name, {_SUMMARY_STAT_EXPRS} FROM {_UNPIVOTED_MEASURES} GROUP BY ALL"

MONTHLY_MISSING_VALUES = f"""
    SELECT year, month, column_name, count(*) - count(cell) AS n_missing, count(*) AS n_rows,
        row_number() OVER (PARTITION BY year, month ORDER BY n_missing DESC, column_name)::INT AS missing_rank
    FROM {_UNPIVOTED_MEASURES} GROUP BY year, month, column_name"""

MISSING_VALUE_REPORT = f"""
    SELECT column_name, count(*) - count(cell) AS n_missing, count(*) AS n_rows,
        row_number() OVER (ORDER BY n_missing DESC, column_name)::INT AS missing_rank
    FROM {_UNPIVOTED_OBSERVATIONS} GROUP BY column_name"""

DROP_EMPTY_COLUMNS = f"""
    SELECT column_name, count(*) AS n_rows, count(cell) AS n_values, count(cell) = 0 AS dropped
    FROM (
        SELECT unnest({list(ARCHIVE_WEATHER_COLUMNS)}) AS column_name,
            unnest([{expand_template(json_number_sql("weather.@"), ARCHIVE_WEATHER_COLUMNS)}]) AS cell
        FROM {VALID_RAW_READINGS})
    GROUP BY column_name"""

DUPLICATE_REPORT = f"""
    SELECT station_id, count(*) AS n_rows, count(DISTINCT ({quote_columns(OBSERVED_COLUMNS)})) AS n_distinct,
        n_rows - n_distinct AS n_duplicates
    FROM {OBSERVATIONS} GROUP BY station_id"""

MONTHLY_DUPLICATES = f"""
    SELECT year, month, count(*) AS n_rows, count(DISTINCT (station_id, {quote_columns(OBSERVED_COLUMNS)})) AS n_distinct,
        n_rows - n_distinct AS n_duplicates
    FROM {OBSERVATIONS} GROUP BY year, month"""

SENSOR_OUTAGES = f"""
    WITH cells AS (
        SELECT station_id, seq, unnest({list(MEASURE_COLUMNS)}) AS measure, unnest([{quote_columns(MEASURE_COLUMNS)}]) AS cell
        FROM {OBSERVATIONS}),
    counted AS (
        SELECT *, count(cell) OVER series AS n_known, lag(cell) OVER series AS previous, lead(cell) OVER series AS next
        FROM cells WINDOW series AS (PARTITION BY station_id, measure ORDER BY seq))
    SELECT station_id, measure, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS n_rows,
        max(previous) AS value_before, max(next) AS value_after,
        ['whole', 'trailing', 'leading', 'inner'][1 + count(previous) + 2 * count(next)] AS kind
    FROM counted WHERE cell IS NULL GROUP BY station_id, measure, n_known"""

DROP_DUPLICATE_ROWS = f"SELECT min(seq) AS seq, station_id, {quote_columns(OBSERVED_COLUMNS)} FROM {OBSERVATIONS} GROUP BY ALL"

FILL_SERIES_EDGES = fill_edges_sql(
    add_timestamp_sql(OBSERVATIONS),
    "seq, station_id, event_timestamp",
    MEASURE_COLUMNS,
    "event_timestamp, seq",
)

INTERPOLATE_IN_TIME_ORDER = f"""
    SELECT seq, station_id, event_timestamp, {expand_template(INTERPOLATE_TEMPLATE, POLLUTANTS)}, {expand_template(FORWARD_FILL_TEMPLATE, ["wind_direction_10m"])},
        row_index
    FROM (
        SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY event_timestamp, seq) - 1 AS row_index
        FROM {add_timestamp_sql(OBSERVATIONS)})
    {fill_windows_sql("event_timestamp, seq")}"""

CALCULATED_AQI = f"""
    SELECT seq, station_id, {expand_template(sub_index_sql("@") + " AS @_aqi", AQI_POLLUTANTS)}, {CALCULATED_AQI_EXPR} AS calculated_aqi
    FROM {OBSERVATIONS}"""

LIVE_AQI = f"""
    SELECT *, coalesce(pm2_5_aqi, pm10_aqi) IS NULL AS from_ordinal, {level("live_aqi")} AS category
    FROM (
        SELECT seq, station_id, {live_sub_index_sql("pm2_5", PM2_5_BREAKPOINTS)} AS pm2_5_aqi,
            {live_sub_index_sql("pm10", PM10_BREAKPOINTS)} AS pm10_aqi, {LIVE_AQI_EXPR} AS live_aqi
        FROM {OBSERVATIONS})"""

AUDIT_STORED_AQI = f"""
    SELECT station_id, count(*) AS n_rows, count(miss) AS n_compared, 100 * avg((miss < 1)::INT) AS match_percent,
        avg(miss) AS mean_abs_error, match_percent < 50 AS warning
    FROM (
        SELECT station_id, abs(greatest({expand_template(sub_index_sql("@", False), (*AQI_POLLUTANTS, "nh3"))}) - calculated_aqi) AS miss
        FROM {FEATURE_ROWS})
    GROUP BY station_id"""
