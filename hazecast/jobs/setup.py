"""Initial load of the feature table from stored API responses."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame

from hazecast.jobs import collect, publish
from hazecast.operators import cleaning
from hazecast.schema import SEQ_COL, STATION_COL, TABLE_SCHEMAS
from hazecast.sources import files
from hazecast.sources.feature_store import VIEW_NAME, get_feature_table
from hazecast.sources.views import FeatureView

log = logging.getLogger(__name__)


def setup_from_feeds(
    stations_df: DataFrame,
    places_df: DataFrame,
    pollution_df: DataFrame,
    weather_df: DataFrame,
    log_path: str,
    table_path: str,
    end: datetime,
    run_time: datetime,
    days: int = 180,
    stages_path: str | None = None,
    view_name: str = VIEW_NAME,
) -> DataFrame:
    """Backfill `days` days up to `end`, ingest the live polls, clean the log, and publish it as the feature table.

    Both sources share one log, so imputation fills gaps across them, and the `origin` column records each row's source.
    Log writes are deduplicated and the table is upserted by key, so an interrupted run can be retried.
    """
    spark = stations_df.sparkSession
    collect.backfill(
        stations_df, places_df, pollution_df, weather_df, log_path, end, days
    )
    collect.collect_hourly(pollution_df, weather_df, log_path)
    cleaned_df = publish.clean_log(
        spark, log_path, stages_path or files.create_session_dir(spark, "setup")
    )
    with_origin_df = cleaned_df.join(
        collect.read_record_origins(spark, log_path), [STATION_COL, SEQ_COL], "left"
    )
    table = get_feature_table(
        spark, table_path, f"{TABLE_SCHEMAS['feature_rows']}, origin string"
    ).create()
    counts = table.upsert(
        cleaning.to_feature_rows(with_origin_df, run_time, keep=["origin"])
    )
    log.info("%s rows inserted, %s replaced", *counts)
    return FeatureView.create(table, view_name).read()
