"""Batch DuckDB SQL equivalents of the streaming queries' final output tables."""

from hazecast.plans.features_sql import ema_features_sql
from hazecast.plans.ingest_sql import COLLECT_HOURLY_READINGS, EXTRACT_FLAT_TABLE
from hazecast.plans.reports_sql import (
    LATEST_POLLS,
    aqi_and_category_sql,
    persistence_scores_sql,
)
from hazecast.plans.shared_sql import (
    CALCULATED_AQI_EXPR,
    OBSERVATIONS,
    level,
    add_timestamp_sql,
)
from hazecast.plans.store_sql import CLEANED_READINGS, deduplicate_latest_sql

STREAM_FLATTEN_READINGS = EXTRACT_FLAT_TABLE

STREAM_PAIR_FEEDS = COLLECT_HOURLY_READINGS

STREAM_FEATURE_TABLE = deduplicate_latest_sql(CLEANED_READINGS, stamp="seq")

STREAM_EXPONENTIAL_FEATURES = ema_features_sql(OBSERVATIONS, "seq, station_id", "seq")

STREAM_CURRENT_AQI = f"""
    SELECT station_id, response_id, dt, {aqi_and_category_sql("live")}, {level("live", "color")} AS color FROM {LATEST_POLLS}"""

STREAM_DAILY_AQI = f"""
    SELECT station_id, report_date, n_rows, first_at, {aqi_and_category_sql("mean")}
    FROM (
        SELECT station_id, event_timestamp::DATE AS report_date, count(*) AS n_rows, min(event_timestamp) AS first_at,
            avg(rating) AS mean
        FROM (SELECT *, {CALCULATED_AQI_EXPR} AS rating FROM {add_timestamp_sql(OBSERVATIONS)}) WHERE rating IS NOT NULL GROUP BY ALL)"""

STREAM_FORECAST = f"""
    SELECT station_id, forecast_date, event_timestamp AS based_on, {aqi_and_category_sql("score", "predicted_aqi")}
    FROM {persistence_scores_sql("main")}"""
