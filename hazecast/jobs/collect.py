"""Ingest readings into the raw log through a historical backfill or an hourly live run."""

import logging
from datetime import datetime, timedelta, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.functions import clock
from hazecast.operators import feeds
from hazecast.operators.feeds import RECENCY_ORDER, HOUR
from hazecast.operators.ranking import add_global_row_number
from hazecast.schema import (
    ARCHIVE_WEATHER_COLUMNS,
    LIVE_WEATHER_COLUMNS,
    POLLUTION_ENTRY_TYPE,
    SEQ_COL,
    STATION_COL,
    build_ddl,
)
from hazecast.sources import files, raw_log

log = logging.getLogger(__name__)

# A collected record is a raw-log record with lineage metadata.
_COLLECTED_SCHEMA = (
    f"seq bigint, station_id bigint, origin string, {HOUR} timestamp, response_id bigint, "
    "weather_response_id bigint, has_weather boolean, "
    f"body struct<aqi struct<coord struct<lon double, lat double>, list array<{POLLUTION_ENTRY_TYPE}>>, "
    f"weather struct<{build_ddl(ARCHIVE_WEATHER_COLUMNS)}>>"
)
# Sort keys that define the arrival order of readings within a run.
_ARRIVAL_ORDER = {"backfill": (HOUR, STATION_COL), "live": RECENCY_ORDER}
_AQI_ENTRY_SUMMARY = feeds.entry_summary_sql("body.aqi.list")
# How far the file system's clock may lag behind the upstream services' clocks.
_CLOCK_SKEW_MARGIN = timedelta(days=1)


class BackfillResult(NamedTuple):
    """The period's readings as stored in the log, and one `coverage` row per station."""

    readings: DataFrame
    coverage: DataFrame


class CollectionResult(NamedTuple):
    """The polled readings as stored in the log, and the number of polls skipped for missing weather."""

    readings: DataFrame
    polls_without_weather: int


def _read_log_since(
    spark: SparkSession, log_path: str, origin: str, since: datetime
) -> DataFrame:
    """Read this origin's records for hours from `since` onward. Older files cannot contain any, so they are pruned."""
    files.make_dir(spark, log_path)
    modified_after = min(since, datetime.now(timezone.utc)) - _CLOCK_SKEW_MARGIN
    reader = spark.read.options(
        modifiedAfter=modified_after.isoformat()[:19],
        timeZone="UTC",
        recursiveFileLookup=True,
    )
    return reader.json(log_path, _COLLECTED_SCHEMA).where(
        (F.col("origin") == origin) & (F.col(HOUR) >= clock.timestamp_literal(since))
    )


def _append_new_readings(
    readings_df: DataFrame,
    log_path: str,
    origin: str,
    key_cols: list[str],
    since: datetime,
) -> DataFrame:
    """Append readings whose `key_cols` are not yet in the log, and return its records for this origin and period.

    New `seq` values continue the log's sequence, so they reflect ingestion order rather than event time.
    """
    spark = readings_df.sparkSession
    lineage_cols = [
        name
        for name in ("response_id", "has_weather", "weather_response_id")
        if name in readings_df.columns
    ]
    order_col, *tie_breakers = _ARRIVAL_ORDER[origin]
    with files.temp_working_dir(spark, "collect") as temp_dir:
        new_df = readings_df.join(
            _read_log_since(spark, log_path, origin, since), key_cols, "left_anti"
        )
        new_df = files.stage(
            new_df.select(STATION_COL, "fetched_at", HOUR, *lineage_cols, "body"),
            f"{temp_dir}/new",
        )
        numbered_df, _ = add_global_row_number(new_df, order_col, SEQ_COL, tie_breakers)
        ingest_exprs = [
            f"{SEQ_COL} + {raw_log.next_seq(spark, log_path)} AS {SEQ_COL}",
            STATION_COL,
            "fetched_at AS landed_at",
        ]
        raw_log.append_log(
            numbered_df.selectExpr(
                *ingest_exprs, f"'{origin}' AS origin", HOUR, *lineage_cols, "body"
            ),
            log_path,
        )
    return _read_log_since(spark, log_path, origin, since)


def read_record_origins(spark: SparkSession, log_path: str) -> DataFrame:
    """Read each log record's `origin`: `backfill`, `live`, `import`, or null if it was added in another way."""
    return spark.read.json(
        log_path,
        "seq bigint, station_id bigint, origin string",
        recursiveFileLookup=True,
    )


def backfill(
    stations_df: DataFrame,
    places_df: DataFrame,
    pollution_df: DataFrame,
    weather_df: DataFrame,
    log_path: str,
    end: datetime,
    days: int = 180,
) -> BackfillResult:
    """Backfill `days` days up to `end`, with one reading per geocoded station and hour that both archives answered.

    Hours already in the log are left unchanged, so an interrupted run can safely be rerun. The `coverage` report, stored
    under `_coverage` in the log directory, shows whether each station was geocoded and how many hours were skipped.
    """
    start, end = clock.hourly_lookback_range(end, days)
    geocoded_df = feeds.geocode_stations(stations_df, places_df)
    joined_df = feeds.join_archives(
        geocoded_df, pollution_df, weather_df, end, days
    ).persist()
    try:
        documents_df = joined_df.withColumn(
            "body",
            feeds.build_reading_document(ARCHIVE_WEATHER_COLUMNS, with_place=True),
        )
        logged_df = _append_new_readings(
            documents_df, log_path, "backfill", [STATION_COL, HOUR], start
        )
        skipped_expr = f"{24 * days + 1} - coalesce(count, 0) AS skipped_hours"
        counts_df = geocoded_df.join(
            joined_df.groupBy(STATION_COL).count(), STATION_COL, "left"
        )
        coverage_df = files.stage(
            counts_df.selectExpr(STATION_COL, "city", "found", skipped_expr),
            f"{log_path}/_coverage/stations",
        )
    finally:
        joined_df.unpersist()
    n_not_found, skipped_hours = coverage_df.selectExpr(
        "count_if(NOT found)", "sum(skipped_hours)"
    ).first()
    log.info(
        "%s stations could not be located and %s station-hours were skipped",
        n_not_found,
        skipped_hours,
    )

    readings_df = logged_df.where(clock.is_between(HOUR, start, end)).selectExpr(
        STATION_COL,
        HOUR,
        "body.aqi.coord.lat",
        "body.aqi.coord.lon",
        *_AQI_ENTRY_SUMMARY,
        "has_weather",
        "body.weather.*",
    )
    return BackfillResult(readings_df, coverage_df)


def collect_hourly(
    pollution_df: DataFrame, weather_df: DataFrame, log_path: str
) -> CollectionResult:
    """Append each live poll to the log, joined with the forecast for its hour. Polls already logged are skipped."""
    joined_df = feeds.join_live_weather(
        feeds.get_live_polls(pollution_df), feeds.get_live_weather(weather_df)
    ).persist()
    try:
        has_weather = F.col("weather_response_id").isNotNull()
        n_unmatched, first_hour = joined_df.agg(
            F.count_if(~has_weather), F.unix_seconds(F.min(HOUR))
        ).first()
        since = datetime.fromtimestamp(first_hour or 0, timezone.utc)
        documents_df = joined_df.where(has_weather).withColumn(
            "body", feeds.build_reading_document(LIVE_WEATHER_COLUMNS)
        )
        logged_df = _append_new_readings(
            documents_df, log_path, "live", ["response_id"], since
        )
    finally:
        joined_df.unpersist()
    log.info("%s polls found no weather", n_unmatched)

    weather_cols = [f"body.weather.{name}" for name in LIVE_WEATHER_COLUMNS]
    readings_df = logged_df.selectExpr(
        "response_id",
        STATION_COL,
        HOUR,
        "weather_response_id",
        *_AQI_ENTRY_SUMMARY,
        *weather_cols,
    )
    poll_ids_df = (
        feeds.filter_successful_responses(pollution_df, "current")
        .select("response_id")
        .distinct()
    )
    return CollectionResult(
        readings_df.join(poll_ids_df, "response_id", "left_semi"), n_unmatched
    )
