"""DuckDB reference SQL for the forecast queries."""

from hazecast.plans.features_sql import (
    SERVING_FEATURE_NAMES,
    build_calendar_exprs,
    alias_exprs,
    serving_features_sql,
)
from hazecast.plans.reports_sql import (
    FORECAST_CONTEXT,
    DAILY_TREND,
    FORECAST_HORIZON,
    WEEKDAY_FACTORS,
    calibrate_sql,
    aqi_and_category_sql,
    latest_per_station_sql,
    forecast_summary_sql,
    persistence_scores_sql,
)
from hazecast.plans.shared_sql import (
    CLEANED_ROWS,
    FEATURE_ROWS,
    expand_template,
    level,
    quote_columns,
    scores,
)
from hazecast.schema import CALENDAR_COLUMNS, SENSOR_COLUMNS

_FORECAST_KEYS = "station_id, forecast_date"
_AQI_AND_CATEGORY = aqi_and_category_sql("score", "predicted_aqi")
_RECENT_MEAN_INPUTS = f"""(SELECT station_id, {expand_template('avg("@") AS "@"', SENSOR_COLUMNS)} FROM {FORECAST_CONTEXT} GROUP BY station_id), {FORECAST_HORIZON}"""
_ENGINEERED_INPUTS = f"""(
    SELECT * REPLACE ({alias_exprs(build_calendar_exprs("forecast_date::TIMESTAMP"))})
    FROM (SELECT * EXCLUDE ({quote_columns(CALENDAR_COLUMNS)}) FROM {latest_per_station_sql(serving_features_sql(FORECAST_CONTEXT))}), {FORECAST_HORIZON})"""

FORECAST_REPORT = f"""
    SELECT {_FORECAST_KEYS}, {_AQI_AND_CATEGORY}, {level("score", "color")} AS color, {level("score", "note")} AS health_implication,
        {level("score", "advice")} AS precautionary_advice, len(precautionary_advice)::INT AS n_tips
    FROM {persistence_scores_sql("main")}"""

FORECAST_ENGINEERED = f"""
    SELECT {_FORECAST_KEYS}, {_AQI_AND_CATEGORY} FROM {scores(_ENGINEERED_INPUTS, _FORECAST_KEYS, "model_name = 'wide'", SERVING_FEATURE_NAMES)}"""

FORECAST_FROM_RECENT_MEANS = f"""SELECT {_FORECAST_KEYS}, {_AQI_AND_CATEGORY} FROM {scores(_RECENT_MEAN_INPUTS, _FORECAST_KEYS, "model_name = 'main'")}"""

FORECAST_FROM_ORDINAL = f"""
    SELECT {_FORECAST_KEYS}, score AS predicted_index, calibrated_aqi, {aqi_and_category_sql("adjusted", "predicted_aqi")}
    FROM (
        SELECT *, least(500, greatest(0,
            (calibrated_aqi + coalesce(trend, -3) * day_no) * coalesce(1 + 0.2 * (factor - 1), 1))) AS adjusted
        FROM (
            SELECT *, isodow(forecast_date) - 1 AS weekday_no
            FROM {calibrate_sql(persistence_scores_sql("ordinal"), "score")})
        LEFT JOIN ({DAILY_TREND}) USING (station_id)
        LEFT JOIN ({WEEKDAY_FACTORS}) USING (station_id, weekday_no))"""

FORECAST_SUMMARY = f"""
    SELECT *, printf('Expect an AQI of about %.1f. It is highest on %s, at %.1f (%s).',
        avg_aqi, peak_date::VARCHAR, peak_aqi, peak_category) AS summary
    FROM {forecast_summary_sql(FORECAST_FROM_ORDINAL)}"""

FORECAST_CARDS = f"""
    SELECT {_FORECAST_KEYS}, dayname(forecast_date) AS weekday_name, strftime(forecast_date, '%B %-d, %Y') AS long_date,
        predicted_aqi, (predicted_aqi - previous) / nullif(previous, 0) * 100 AS change_percent,
        CASE WHEN change_percent > 5 THEN 'up' WHEN change_percent < -5 THEN 'down'
             WHEN change_percent IS NOT NULL THEN 'flat' END AS direction
    FROM (
        SELECT *, lag(predicted_aqi) OVER (PARTITION BY station_id ORDER BY forecast_date) AS previous
        FROM ({FORECAST_FROM_ORDINAL}))"""

FORECAST_BACKTEST = f"""
    SELECT forecast_date, count(*) AS n_stations, avg(predicted_aqi - mean) AS bias,
        avg(abs(predicted_aqi - mean)) AS mae, sqrt(avg((predicted_aqi - mean) ** 2)) AS rmse,
        100 * avg((category = {level("mean")})::INT) AS right_category_percent
    FROM ({FORECAST_REPORT.replace("2025-04-25", "2025-04-21")})
    JOIN (
        SELECT station_id, event_timestamp::DATE AS forecast_date, avg(calculated_aqi) AS mean
        FROM {FEATURE_ROWS} WHERE calculated_aqi IS NOT NULL GROUP BY ALL) USING ({_FORECAST_KEYS})
    GROUP BY forecast_date"""

SEASONAL_BASELINE = f"""
    SELECT station_id, tier::INT AS tier, count(*) AS n_rows, {expand_template('avg("@") AS "@"', SENSOR_COLUMNS)}
    FROM {CLEANED_ROWS}, generate_series(1, 3) AS tiers(tier)
    WHERE aqi_index IS NOT NULL AND calculated_aqi IS NOT NULL
        AND CASE tier WHEN 1 THEN year = 2025 AND month = 4 WHEN 2 THEN month = 4 ELSE true END
    GROUP BY station_id, tier
    QUALIFY tier = min(tier) OVER (PARTITION BY station_id)"""
