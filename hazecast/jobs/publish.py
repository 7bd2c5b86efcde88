"""Jobs that create and upsert the feature table and materialize the latest row for each station."""

import logging
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hazecast.functions import clock
from hazecast.functions.numeric import replace_non_finite
from hazecast.jobs.prepare import flatten_and_write
from hazecast.operators import cleaning
from hazecast.operators.lookups import require_non_empty
from hazecast.operators.ranking import latest_rows
from hazecast.schema import CALENDAR_COLUMNS, TABLE_SCHEMAS, TIME_COL, VALUE_COLUMNS
from hazecast.sources import csv_tables, files, raw_log
from hazecast.sources.feature_store import VIEW_NAME, get_feature_table, read_range
from hazecast.sources.keyed_table import KeyedTable, StationTable
from hazecast.sources.views import FeatureView

log = logging.getLogger(__name__)

_CUTOFF_METADATA_NAME = "_cutoff"


class PublishResult(NamedTuple):
    """The table after a run and the run's row counts. NaN and infinity stored by other writers are read as null."""

    rows: DataFrame
    inserted: int
    replaced: int
    invalid: int


def read_cleaned(spark: SparkSession, path: str) -> DataFrame:
    """Read the cleaned CSV table. Calendar columns are required; missing measure or label columns are added as null."""
    df = csv_tables.read_arrivals(
        spark, path, TABLE_SCHEMAS["cleaned_rows"], required=CALENDAR_COLUMNS
    )
    return df.withColumns(
        {
            name: F.lit(None).cast("double")
            for name in VALUE_COLUMNS
            if name not in df.columns
        }
    )


def _timestamp_summary_aggs() -> list[Column]:
    range_aggs = [
        clock.format_iso_timestamp(agg_fn(TIME_COL)).alias(name)
        for name, agg_fn in (("first", F.min), ("last", F.max))
    ]
    return [
        F.count("*").alias("n_rows"),
        F.count(TIME_COL).alias("n_valid"),
        *range_aggs,
    ]


def _log_timestamp_summary(
    n_rows: int, n_valid: int, first: str | None, last: str | None
) -> tuple[int, int]:
    log.info(
        "%s rows run from %s to %s; %s more have an invalid time",
        n_valid,
        first,
        last,
        n_rows - n_valid,
    )
    return n_valid, n_rows - n_valid


def _check_timestamps(cleaned_df: DataFrame) -> tuple[int, int]:
    """Log the event time range and return the number of rows with valid and invalid timestamps."""
    return _log_timestamp_summary(
        *cleaning.with_event_time(cleaned_df).agg(*_timestamp_summary_aggs()).first()
    )


def _upsert_cleaned(
    table: KeyedTable, cleaned_df: DataFrame, run_time: datetime
) -> PublishResult:
    """Upsert the cleaned rows, collecting timestamp metrics in the same pass to avoid a second scan."""
    timestamp_metrics = Observation()
    observed_df = cleaning.with_event_time(cleaned_df).observe(
        timestamp_metrics, *_timestamp_summary_aggs()
    )
    counts = table.upsert(cleaning.to_feature_rows(observed_df, run_time))
    # Adaptive query execution eliminates an empty stage along with its observed metrics, so recompute them in that case.
    _, n_invalid = (
        _log_timestamp_summary(**timestamp_metrics.get)
        if any(counts)
        else _check_timestamps(cleaned_df)
    )
    log.info(
        "%s rows inserted, %s replaced, %s invalid",
        counts.inserted,
        counts.replaced,
        n_invalid,
    )
    return PublishResult(
        replace_non_finite(table.read(), VALUE_COLUMNS), *counts, n_invalid
    )


def create_feature_table(
    spark: SparkSession,
    data_path: str,
    table_path: str,
    run_time: datetime,
    insert: bool = True,
    view_name: str = VIEW_NAME,
) -> PublishResult:
    """Validate the cleaned table, create the feature table if needed, optionally load it, and publish its view."""
    cleaned_df = read_cleaned(spark, data_path)
    n_valid, n_invalid = _check_timestamps(cleaned_df)
    if not n_valid:
        raise ValueError(f"{data_path} has no row with a valid calendar")
    table = get_feature_table(spark, table_path).create()
    result = (
        _upsert_cleaned(table, cleaned_df, run_time)
        if insert
        else PublishResult(table.read(), 0, 0, n_invalid)
    )
    return result._replace(rows=FeatureView.create(table, view_name).read())


def upsert_feature_table(
    spark: SparkSession, data_path: str, table_path: str, run_time: datetime
) -> PublishResult:
    """Upsert a cleaned table into the existing feature table. Idempotent, and safe to retry after an interruption."""
    table = get_feature_table(
        spark, files.require_path(spark, table_path, "feature table")
    )
    return _upsert_cleaned(table, read_cleaned(spark, data_path), run_time)


def clean_log(spark: SparkSession, log_path: str, stages_path: str) -> DataFrame:
    """Flatten and impute the full log, overwriting the `flat`, `quarantine` and `cleaned` tables in `stages_path`."""
    records_df = raw_log.read_log(spark, log_path)
    write_flat = partial(files.stage, path=f"{stages_path}/flat")
    flat_df = flatten_and_write(
        records_df, write_flat, f"{stages_path}/quarantine", weather_time_fallback=True
    )
    return files.stage(cleaning.impute_observations(flat_df), f"{stages_path}/cleaned")


def refresh_from_raw(
    spark: SparkSession,
    log_path: str,
    table_path: str,
    run_time: datetime,
    stages_path: str | None = None,
) -> PublishResult:
    """Run the hourly refresh: flatten the log, impute missing values and upsert into the feature table.

    The `flat`, `quarantine` and `cleaned` tables are overwritten in `stages_path`, so any stage can be rerun.
    """
    table = get_feature_table(
        spark, files.require_path(spark, table_path, "feature table")
    )
    cleaned_df = clean_log(
        spark, log_path, stages_path or files.create_session_dir(spark, "refresh")
    )
    return _upsert_cleaned(table, cleaned_df, run_time)


def read_feature_range(
    spark: SparkSession, table_path: str, start: datetime, end: datetime
) -> DataFrame:
    """Read all stations from `start` to `end`, scanning only those days. Raise on a missing table or an empty range."""
    df = read_range(get_feature_table(spark, table_path), start, end)
    return replace_non_finite(
        require_non_empty(df, f"feature rows from {start} to {end}"), VALUE_COLUMNS
    )


def read_last_cutoff(spark: SparkSession, snapshot_path: str) -> datetime | None:
    """Return the cutoff up to which the snapshot has been materialized, or None if none is stored."""
    cutoff_text = files.read_text(spark, f"{snapshot_path}/{_CUTOFF_METADATA_NAME}")
    return datetime.fromisoformat(cutoff_text) if cutoff_text else None


def materialize_latest(
    features_df: DataFrame, snapshot_path: str, cutoff: datetime
) -> DataFrame:
    """Incrementally materialize each station's latest row up to `cutoff`, reading only rows after the previous cutoff.

    The cutoff is stored with the snapshot only after the merge succeeds, so an interrupted run can be retried.
    """
    spark = features_df.sparkSession
    cutoff = clock.as_utc(cutoff)
    snapshot = StationTable(
        spark,
        snapshot_path,
        f"{TABLE_SCHEMAS['feature_rows']}, materialized_at timestamp",
    ).create()
    incremental_df = features_df.where(
        F.col(TIME_COL) <= clock.timestamp_literal(cutoff)
    )
    if previous_cutoff := read_last_cutoff(spark, snapshot_path):
        if cutoff <= previous_cutoff:
            return snapshot.read()
        incremental_df = incremental_df.where(
            F.col(TIME_COL) > clock.timestamp_literal(previous_cutoff)
        )

    latest_df = replace_non_finite(
        latest_rows(incremental_df, [TIME_COL]), VALUE_COLUMNS
    )
    snapshot.merge(
        latest_df.withColumn("materialized_at", clock.timestamp_literal(cutoff))
    )
    files.write_text(
        spark, f"{snapshot_path}/{_CUTOFF_METADATA_NAME}", cutoff.isoformat()
    )
    return snapshot.read()
