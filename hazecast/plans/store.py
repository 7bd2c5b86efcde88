"""Queries that write to and read from the feature table."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.functions import clock
from hazecast.functions.numeric import replace_non_finite
from hazecast.jobs import publish, serve, setup
from hazecast.models.linear import load_model
from hazecast.operators import cleaning, lookups
from hazecast.plans import AS_OF, RUN_TIME, exports
from hazecast.schema import AQI_COL, SEQ_COL, STATION_COL, TIME_COL, VALUE_COLUMNS
from hazecast.sources.catalog import load
from hazecast.sources.feature_store import (
    VIEW_NAME,
    get_feature_table,
    create_feature_view,
)
from hazecast.sources.files import create_session_dir

SNAPSHOT_CUTOFFS = (
    datetime(2025, 4, 1, tzinfo=timezone.utc),
    datetime(2025, 4, 20, tzinfo=timezone.utc),
    AS_OF,
)
RANGE_START = datetime(2025, 4, 24, tzinfo=timezone.utc)


def create_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a feature table from the cleaned rows and read it back through its view."""
    work_dir = create_session_dir(spark, "create")
    data_path = exports.export_csv(spark, data_dir, "cleaned_rows", work_dir)
    return publish.create_feature_table(
        spark, data_path, f"{work_dir}/features", RUN_TIME
    ).rows


def setup_from_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a feature table from API responses alone: a 180-day backfill, then the live polls."""
    work_dir = create_session_dir(spark, "setup")
    feed_dfs = [
        load(spark, data_dir, name)
        for name in ("stations", "places", "pollution_responses", "weather_responses")
    ]
    return setup.setup_from_feeds(
        *feed_dfs,
        f"{work_dir}/log",
        f"{work_dir}/features",
        AS_OF,
        RUN_TIME,
        stages_path=work_dir,
    )


def upsert_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the cleaned rows into a copy of the feature table and return the updated table."""
    work_dir = create_session_dir(spark, "upsert")
    data_path = exports.export_csv(spark, data_dir, "cleaned_rows", work_dir)
    table_path = exports.export_feature_table(spark, data_dir, work_dir)
    return publish.upsert_feature_table(spark, data_path, table_path, RUN_TIME).rows


def refresh_features_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly job on the raw log and return the refreshed copy of the feature table."""
    work_dir = create_session_dir(spark, "refresh")
    log_path = exports.export_raw_log(spark, data_dir, work_dir)
    table_path = exports.export_feature_table(spark, data_dir, work_dir)
    return publish.refresh_from_raw(
        spark, log_path, table_path, RUN_TIME, work_dir
    ).rows


def serve_during_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve each station's overview from one view while merging in the last two days' rows, then the cleaned rows."""
    features_df = load(spark, data_dir, "feature_rows")
    is_historical = F.col("created") < clock.timestamp_literal(RANGE_START)
    cleaned_df = cleaning.to_feature_rows(
        load(spark, data_dir, "cleaned_rows"), RUN_TIME
    )
    requests_df = load(spark, data_dir, "feature_requests")
    model = load_model(load(spark, data_dir, "stored_models"), "main")
    batches = [
        features_df.where(is_historical),
        features_df.where(~is_historical),
        cleaned_df,
    ]
    return serve.merge_and_serve_batches(
        batches,
        f"{create_session_dir(spark, 'serve')}/features",
        requests_df,
        model,
        AS_OF,
    )


def materialize_latest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serving snapshot after three incremental materializations."""
    features_df = load(spark, data_dir, "feature_rows")
    snapshot_path = f"{create_session_dir(spark, 'snapshot')}/latest"
    for cutoff in SNAPSHOT_CUTOFFS:
        snapshot_df = publish.materialize_latest(features_df, snapshot_path, cutoff)
    return snapshot_df


def recent_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each station's feature rows from the last 24 hours through the feature view."""
    view_df = create_feature_view(
        replace_non_finite(load(spark, data_dir, "feature_rows"), VALUE_COLUMNS),
        "stored_features",
    )
    return lookups.require_non_empty(
        lookups.filter_recent(view_df, AS_OF, 24), "feature rows in the last 24 hours"
    )


def read_feature_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the last 30 days from a stored copy of the feature table, pruning all other partitions."""
    table_path = exports.export_feature_table(
        spark, data_dir, create_session_dir(spark, "range")
    )
    return publish.read_feature_range(
        spark, table_path, AS_OF - timedelta(days=30), AS_OF
    )


def range_or_latest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned rows since the start of yesterday, falling back to the latest rows for stations with none."""
    df = lookups.get_range_or_latest(
        cleaning.filter_valid_event_time(load(spark, data_dir, "cleaned_rows")),
        RANGE_START,
        AS_OF,
    )
    return replace_non_finite(df, VALUE_COLUMNS).select(
        SEQ_COL, STATION_COL, TIME_COL, "is_fallback", *VALUE_COLUMNS
    )


def trailing_days_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's trailing 30 days of labelled rows, even if it stopped reporting long ago."""
    labelled_df = cleaning.drop_incomplete(
        load(spark, data_dir, "feature_rows"), [AQI_COL]
    )
    return lookups.filter_trailing_days(labelled_df, 30).select(
        STATION_COL, TIME_COL, "newest_at", AQI_COL
    )


def lookup_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the requested feature values by exact match on station and timestamp."""
    requests_df = load(spark, data_dir, "feature_requests")
    return lookups.lookup_features(
        requests_df, load(spark, data_dir, "feature_rows"), VIEW_NAME
    )


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each request to the latest feature row at or before its timestamp."""
    return lookups.point_in_time_join(
        load(spark, data_dir, "feature_requests"), load(spark, data_dir, "feature_rows")
    )


def point_in_time_from_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like `point_in_time_features`, but on a stored copy of the feature table, reading only partitions with matches."""
    table = get_feature_table(
        spark,
        exports.export_feature_table(
            spark, data_dir, create_session_dir(spark, "lookup")
        ),
    )
    return lookups.point_in_time_join(load(spark, data_dir, "feature_requests"), table)


def point_in_time_with_max_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each request to the latest feature row within a 24-hour lookback, to avoid serving stale features."""
    requests_df = load(spark, data_dir, "feature_requests")
    return lookups.point_in_time_join(
        requests_df, load(spark, data_dir, "feature_rows"), max_age=timedelta(hours=24)
    )


def hourly_spine_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-free hourly spine of the last 30 days per station, with the features as of each hour."""
    return lookups.get_hourly_features(
        load(spark, data_dir, "stations"),
        load(spark, data_dir, "feature_rows"),
        AS_OF,
        30,
    )
