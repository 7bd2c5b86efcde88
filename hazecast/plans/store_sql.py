"""DuckDB SQL equivalents of the feature table queries."""

from hazecast.plans.ingest_sql import (
    BACKFILL_READINGS,
    COLLECT_HOURLY_READINGS,
    flatten_readings_sql,
    impute_missing_sql,
)
from hazecast.plans.reports_sql import persistence_scores_sql
from hazecast.plans.shared_sql import (
    AS_OF,
    CLEANED_ROWS,
    FEATURE_ROWS,
    RUN_TIME,
    expand_template,
    finite_or_null_sql,
    last_hours_sql,
    quote_columns,
    round_to_tenths_sql,
    add_timestamp_sql,
    to_utc_sql,
)
from hazecast.schema import (
    CALENDAR_COLUMNS,
    CLEANED_COLUMNS,
    POLLUTANTS,
    VALUE_COLUMNS,
    WEATHER_COLUMNS,
)

CLEANED_READINGS = impute_missing_sql(
    flatten_readings_sql("aqi.list[0].dt", "weather.timestamp")
)


def deduplicate_latest_sql(relation: str, stamp: str = f"{RUN_TIME} AS created") -> str:
    return f"""
        SELECT station_id, event_timestamp, {stamp}, {quote_columns(CLEANED_COLUMNS)} FROM {add_timestamp_sql(relation)}
        QUALIFY row_number() OVER (PARTITION BY station_id, event_timestamp ORDER BY seq DESC) = 1"""


def _upsert_sql(source_relation: str) -> str:
    return f"""
        WITH incoming AS ({deduplicate_latest_sql(source_relation)})
        SELECT * FROM incoming
        UNION ALL
        SELECT * FROM {FEATURE_ROWS} ANTI JOIN incoming USING (station_id, event_timestamp)"""


def _asof_join_sql(spine_query: str, timestamp_col: str) -> str:
    return f"""
        SELECT spine.*, known.event_timestamp AS matched_at, {quote_columns(VALUE_COLUMNS)}
        FROM ({spine_query}) AS spine ASOF LEFT JOIN {FEATURE_ROWS} AS known
            ON spine.station_id = known.station_id AND spine.{timestamp_col} >= known.event_timestamp"""


def _station_overview_sql(stage: int, features_query: str) -> str:
    return f"""(
        WITH present AS MATERIALIZED ({features_query}),
        sizes AS (SELECT station_id, count(*) AS n_rows, max(event_timestamp) AS newest_at FROM present GROUP BY ALL),
        days AS (
            SELECT station_id, event_timestamp::DATE, avg(calculated_aqi) AS mean
            FROM {last_hours_sql(720, "present")} GROUP BY ALL),
        periods AS (SELECT station_id, {round_to_tenths_sql("avg(mean)")} AS period_avg FROM days GROUP BY station_id),
        forecasts AS (
            SELECT station_id, {round_to_tenths_sql("score")} AS predicted_aqi
            FROM {persistence_scores_sql("main", last_hours_sql(200, "present"))} WHERE day_no = 1),
        hits AS (
            SELECT asked.station_id, count(*) AS n_hits, avg(calculated_aqi) AS hit_aqi
            FROM (SELECT DISTINCT request_id, station_id, epoch_seconds FROM feature_requests) AS asked
            JOIN present ON asked.station_id = present.station_id AND epoch_seconds = epoch(event_timestamp)
            GROUP BY ALL)
        SELECT {stage} AS stage, sizes.*, period_avg, predicted_aqi, coalesce(n_hits, 0) AS n_hits, hit_aqi
        FROM sizes {expand_template("LEFT JOIN @ USING (station_id)", ("periods", "forecasts", "hits"), " ")})"""


CREATE_FEATURE_TABLE = deduplicate_latest_sql(CLEANED_ROWS)

SETUP_FROM_FEEDS = f"""
    WITH answers AS (SELECT DISTINCT ON (response_id) * FROM pollution_responses WHERE status = 200),
    readings AS (
        SELECT 'backfill' AS origin, logged.station_id, reading_hour, reading_hour AS arrived, response_id, entries,
            {quote_columns(WEATHER_COLUMNS)}
        FROM ({BACKFILL_READINGS}) AS logged JOIN answers
            ON logged.station_id = answers.station_id AND reading_hour = {to_utc_sql("asked_hour")} AND endpoint = 'history'
        QUALIFY row_number() OVER (
            PARTITION BY logged.station_id, reading_hour ORDER BY fetched_at DESC, response_id DESC) = 1
        UNION ALL
        SELECT 'live', station_id, reading_hour, {to_utc_sql("fetched_at")}, response_id, entries, {quote_columns(WEATHER_COLUMNS)}
        FROM ({COLLECT_HOURLY_READINGS}) JOIN answers USING (station_id, response_id)),
    flat AS MATERIALIZED (
        SELECT row_number() OVER (ORDER BY origin, arrived, response_id) AS seq, station_id, origin,
            coalesce(make_timestamp(entries[1].dt * 1000000), reading_hour) AS moment,
            entries[1].main.aqi::DOUBLE AS aqi_index,
            {expand_template(finite_or_null_sql('entries[1].components."@"') + ' AS "@"', POLLUTANTS)},
            {expand_template(finite_or_null_sql("@") + " AS @", WEATHER_COLUMNS)}, {expand_template('@(moment)::INT AS "@"', CALENDAR_COLUMNS)}
        FROM readings),
    traced AS (SELECT cleaned.*, origin FROM {impute_missing_sql("flat")} AS cleaned JOIN flat USING (seq))
    SELECT * EXCLUDE (origin), origin FROM ({deduplicate_latest_sql("traced", f"{RUN_TIME} AS created, origin")})"""

UPSERT_FEATURE_TABLE = _upsert_sql(CLEANED_ROWS)

REFRESH_FEATURES_FROM_RAW = _upsert_sql(CLEANED_READINGS)

SERVE_DURING_UPDATES = f"""
    {_station_overview_sql(0, f"SELECT * FROM {FEATURE_ROWS} WHERE created < TIMESTAMP '2025-04-24'")}
    UNION ALL {_station_overview_sql(1, f"SELECT * FROM {FEATURE_ROWS}")}
    UNION ALL {_station_overview_sql(2, UPSERT_FEATURE_TABLE)}"""

MATERIALIZE_LATEST_FEATURES = f"""
    SELECT *, CASE WHEN event_timestamp <= TIMESTAMP '2025-04-01' THEN TIMESTAMP '2025-04-01'
                   WHEN event_timestamp <= TIMESTAMP '2025-04-20' THEN TIMESTAMP '2025-04-20'
                   ELSE {AS_OF} END AS materialized_at
    FROM {FEATURE_ROWS} WHERE event_timestamp <= {AS_OF}
    QUALIFY event_timestamp = max(event_timestamp) OVER (PARTITION BY station_id)"""

RECENT_FEATURES = f"SELECT * FROM {last_hours_sql(24)}"

READ_FEATURE_RANGE = f"SELECT * FROM {last_hours_sql(720)}"

RANGE_OR_LATEST_ROWS = f"""
    WITH marked AS (
        SELECT *, event_timestamp BETWEEN TIMESTAMP '2025-04-24' AND {AS_OF} AS in_range FROM {add_timestamp_sql(CLEANED_ROWS)})
    SELECT seq, station_id, event_timestamp, NOT bool_or(in_range) OVER (PARTITION BY station_id) AS is_fallback,
        {quote_columns(VALUE_COLUMNS)}
    FROM marked
    QUALIFY in_range
        OR (is_fallback
            AND row_number() OVER (PARTITION BY station_id ORDER BY event_timestamp DESC, seq DESC) <= 24)"""

TRAILING_DAYS_ROWS = f"""
    SELECT station_id, event_timestamp, max(event_timestamp) OVER (PARTITION BY station_id) AS newest_at, calculated_aqi
    FROM {FEATURE_ROWS} WHERE calculated_aqi IS NOT NULL
    QUALIFY event_timestamp >= newest_at - INTERVAL 720 HOUR"""

LOOKUP_FEATURES = f"""
    WITH wanted AS (
        SELECT request_id, station_id, epoch_seconds, unnest(range(len(names)))::INT AS slot,
            regexp_replace(unnest(names), '^air_view:', '') AS feature
        FROM (SELECT DISTINCT *, coalesce(features, {list(CLEANED_COLUMNS)}) AS names FROM feature_requests))
    SELECT request_id, slot, feature, known.station_id IS NOT NULL AS hit,
        CASE feature {expand_template('''WHEN '@' THEN "@"::DOUBLE''', CLEANED_COLUMNS, " ")} END AS feature_value
    FROM wanted LEFT JOIN {FEATURE_ROWS} AS known
        ON wanted.station_id = known.station_id AND epoch_seconds = epoch(event_timestamp)"""

POINT_IN_TIME_FEATURES = _asof_join_sql(
    f"""SELECT DISTINCT request_id, station_id,
        coalesce({to_utc_sql("event_timestamp")}, make_timestamp(epoch_seconds * 1000000)) AS asked_at
        FROM feature_requests""",
    "asked_at",
)

POINT_IN_TIME_FROM_TABLE = POINT_IN_TIME_FEATURES

POINT_IN_TIME_WITH_MAX_AGE = f"""
    SELECT request_id, station_id, asked_at,
        {expand_template('CASE WHEN is_fresh THEN "@" END AS "@"', ("matched_at", *VALUE_COLUMNS))}
    FROM (SELECT *, matched_at >= asked_at - INTERVAL 24 HOUR AS is_fresh FROM ({POINT_IN_TIME_FEATURES}))"""

HOURLY_SPINE_FEATURES = _asof_join_sql(
    f"""SELECT station_id, spine_hour, epoch(spine_hour)::BIGINT AS epoch_seconds
        FROM stations, generate_series({AS_OF} - INTERVAL 30 DAY, {AS_OF}, INTERVAL 1 HOUR) AS grid(spine_hour)""",
    "spine_hour",
)
