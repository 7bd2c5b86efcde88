"""DuckDB reference SQL for the report queries."""

from hazecast.plans.shared_sql import (
    LIVE_AQI_EXPR,
    OBSERVATIONS,
    expand_template,
    finite_or_null_sql,
    last_hours_sql,
    level,
    quote_columns,
    scores,
    round_to_tenths_sql,
    add_timestamp_sql,
)
from hazecast.schema import SENSOR_COLUMNS

FORECAST_CONTEXT = last_hours_sql(200)
_DISPLAYED_POLLUTANTS = ("pm2_5", "pm10", "co", "no2", "o3", "so2")
_HAS_BOTH_LABELS = "aqi_index IS NOT NULL AND calculated_aqi IS NOT NULL"

LATEST_POLLS = f"""(
    SELECT *, {LIVE_AQI_EXPR} AS live FROM (
        SELECT station_id, response_id, entries[1].dt AS dt, entries[1].main.aqi AS aqi_index,
            {expand_template(finite_or_null_sql("entries[1].components.@") + " AS @", _DISPLAYED_POLLUTANTS)}
        FROM pollution_responses WHERE status = 200 AND endpoint = 'current' AND dt IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY dt DESC, response_id DESC) = 1))"""
FORECAST_HORIZON = """(
    SELECT day_no, DATE '2025-04-25' + day_no::INT AS forecast_date, year(forecast_date) AS "year",
        month(forecast_date) AS "month", day(forecast_date) AS "day", 12 AS "hour"
    FROM generate_series(1, 3) AS days(day_no))"""


def latest_per_station_sql(relation: str) -> str:
    return f"(SELECT * FROM {relation} QUALIFY event_timestamp = max(event_timestamp) OVER (PARTITION BY station_id))"


def persistence_scores_sql(model: str, context: str = FORECAST_CONTEXT) -> str:
    """Build SQL that scores each station's latest row with the calendar features of each of the next three days."""
    inputs = f"(SELECT station_id, event_timestamp, {quote_columns(SENSOR_COLUMNS)} FROM {latest_per_station_sql(context)}), {FORECAST_HORIZON}"
    return scores(
        inputs,
        "station_id, event_timestamp, day_no, forecast_date",
        f"model_name = '{model}'",
    )


def calibrate_sql(relation: str, ordinal_expr: str) -> str:
    return f"""(
        WITH points AS (
            SELECT station_id, aqi_index AS x, avg(calculated_aqi) AS y,
                count(*) OVER (PARTITION BY station_id) AS n_points
            FROM {FORECAST_CONTEXT} WHERE {_HAS_BOTH_LABELS} GROUP BY station_id, aqi_index)
        SELECT asked.*, coalesce(sizes.n_points, 0)::INT AS n_points,
            CASE WHEN low.x < high.x THEN low.y + (high.y - low.y) * ({ordinal_expr} - low.x) / (high.x - low.x)
                 ELSE coalesce(low.y, high.y, 50 + 20 * {ordinal_expr}) END AS calibrated_aqi
        FROM {relation} AS asked
        LEFT JOIN (SELECT DISTINCT station_id, n_points FROM points) AS sizes ON asked.station_id = sizes.station_id
        ASOF LEFT JOIN points AS low ON asked.station_id = low.station_id AND {ordinal_expr} >= low.x
        ASOF LEFT JOIN points AS high ON asked.station_id = high.station_id AND {ordinal_expr} <= high.x)"""


def forecast_summary_sql(forecast_query: str) -> str:
    return f"""(
        SELECT station_id, {round_to_tenths_sql("avg(predicted_aqi)")} AS avg_aqi, max(predicted_aqi) AS peak_aqi,
            first(forecast_date ORDER BY predicted_aqi DESC, forecast_date) AS peak_date,
            first(category ORDER BY predicted_aqi DESC, forecast_date) AS peak_category
        FROM ({forecast_query}) GROUP BY station_id)"""


def aqi_and_category_sql(aqi_expr: str, alias: str = "aqi") -> str:
    return f"{round_to_tenths_sql(aqi_expr)} AS {alias}, {level(aqi_expr)} AS category"


HISTORY_REPORT = f"""
    SELECT station_id, report_date, first_timestamp, n_rows, {aqi_and_category_sql("mean")}, {round_to_tenths_sql("period")} AS period_avg
    FROM (
        SELECT station_id, event_timestamp::DATE AS report_date,
            strftime(min(event_timestamp), '%Y-%m-%dT%H:%M:%S') AS first_timestamp, count(*) AS n_rows,
            avg(calculated_aqi) AS mean, avg(mean) OVER (PARTITION BY station_id) AS period
        FROM {last_hours_sql(720)} WHERE calculated_aqi IS NOT NULL GROUP BY station_id, report_date)"""

HISTORY_FROM_ORDINAL = f"""
    SELECT station_id, report_date, n_rows, ratio, {aqi_and_category_sql("coalesce(x * ratio, 50 + 20 * x)")}
    FROM (
        SELECT station_id, event_timestamp::DATE AS report_date, count(*) AS n_rows, avg(aqi_index) AS x
        FROM {last_hours_sql(720, add_timestamp_sql(OBSERVATIONS))} WHERE aqi_index IS NOT NULL GROUP BY ALL)
    LEFT JOIN (
        SELECT station_id, avg(calculated_aqi) / nullif(avg(aqi_index), 0) AS ratio
        FROM {last_hours_sql(24)} WHERE {_HAS_BOTH_LABELS} GROUP BY station_id) USING (station_id)"""

SILENT_STATIONS = f"SELECT * FROM stations ANTI JOIN {LATEST_POLLS} USING (station_id)"

CURRENT_REPORT = f"""
    SELECT station_id, city, strftime(make_timestamp(dt * 1000000), '%Y-%m-%dT%H:%M:%S') AS reading_time,
        {aqi_and_category_sql("live")}, {level("live", "color")} AS color, {level("live", "note")} AS health_implication,
        {quote_columns(_DISPLAYED_POLLUTANTS)}
    FROM {LATEST_POLLS} LEFT JOIN stations USING (station_id)"""

CURRENT_POLLUTANTS = f"""
    SELECT station_id, upper(replace(name, '_', '.')) AS pollutant, concentration, dt
    FROM {LATEST_POLLS} UNPIVOT (concentration FOR name IN ({quote_columns(_DISPLAYED_POLLUTANTS)}))"""

DASHBOARD_SNAPSHOT = f"""
    SELECT station_id, city, current_aqi, category AS current_category, coalesce(n_days, 0)::INT AS history_days,
        coalesce(period_avg, 0) AS period_avg, avg_aqi AS forecast_avg, peak_aqi, peak_date
    FROM stations
    LEFT JOIN (SELECT station_id, {aqi_and_category_sql("live", "current_aqi")} FROM {LATEST_POLLS}) USING (station_id)
    LEFT JOIN (SELECT station_id, period_avg, count(*) AS n_days FROM ({HISTORY_REPORT}) GROUP BY ALL)
        USING (station_id)
    LEFT JOIN {forecast_summary_sql(f"SELECT *, {aqi_and_category_sql('score', 'predicted_aqi')} FROM {persistence_scores_sql('main')}")}
        USING (station_id)"""

CALIBRATE_ORDINAL = f"""
    SELECT seq, station_id, aqi_index, n_points, calibrated_aqi FROM {calibrate_sql(OBSERVATIONS, "aqi_index")}"""

DAILY_TREND = f"""
    SELECT station_id, count(mean)::INT AS n_days, avg(change) AS trend
    FROM (
        SELECT station_id, event_timestamp::DATE AS report_date, avg(calculated_aqi) AS mean,
            mean - lag(mean IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY report_date) AS change
        FROM {FORECAST_CONTEXT} GROUP BY station_id, report_date)
    GROUP BY station_id"""

WEEKDAY_FACTORS = f"""
    SELECT station_id, (isodow(event_timestamp) - 1)::INT AS weekday_no, count(*) AS n_rows,
        avg(calculated_aqi) AS weekday_mean, any_value(overall) AS overall_mean,
        CASE WHEN overall_mean > 0 THEN weekday_mean / overall_mean END AS factor
    FROM (
        SELECT *, avg(calculated_aqi) OVER (PARTITION BY station_id) AS overall
        FROM {FORECAST_CONTEXT} WHERE calculated_aqi IS NOT NULL)
    GROUP BY station_id, weekday_no"""
