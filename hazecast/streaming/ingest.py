"""Ingestion streams that flatten raw landing files and join pollution polls with weather forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hazecast.functions import clock
from hazecast.jobs.prepare import flatten_and_write
from hazecast.operators import feeds
from hazecast.operators.feeds import HOUR
from hazecast.operators.ranking import latest_rows
from hazecast.operators.skew import salted_join
from hazecast.schema import LIVE_WEATHER_COLUMNS, STATION_COL, TABLE_SCHEMAS, build_ddl
from hazecast.sources import files
from hazecast.sources.keyed_table import DayPartitionedTable
from hazecast.streaming.runtime import for_each_batch

_POLL_COLUMNS = ("response_id", STATION_COL, HOUR, "n_entries", "dt", "pm2_5")
_PAIRED_SCHEMA = (
    f"response_id bigint, station_id bigint, {HOUR} timestamp, weather_response_id bigint, n_entries int, dt bigint, "
    f"pm2_5 double, {build_ddl(LIVE_WEATHER_COLUMNS)}"
)
_LATEST_WEATHER_SCHEMA = (
    f"station_id bigint, {HOUR} timestamp, fetched_at timestamp, response_id bigint, lists_hour boolean, "
    f"{build_ddl(LIVE_WEATHER_COLUMNS)}"
)


def start_flatten_stream(
    records_df: DataFrame,
    table_path: str,
    quarantine_path: str,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that appends each raw record to either the flat table or quarantine.

    Delivery is exactly-once because each batch writes its own partition of both outputs.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        partition_dir = f"batch={batch_id}"
        flatten_and_write(
            batch_df,
            lambda df: files.stage(df, f"{table_path}/{partition_dir}"),
            f"{quarantine_path}/{partition_dir}",
        )

    return for_each_batch(records_df, process_batch, checkpoint_dir, trigger_interval)


def read_flat_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the table written by `start_flatten_stream`."""
    return (
        spark.read.schema(TABLE_SCHEMAS["observations"])
        .parquet(table_path)
        .drop("batch")
    )


def _polls_table(spark: SparkSession, path: str) -> DayPartitionedTable:
    return DayPartitionedTable(
        spark, path, _PAIRED_SCHEMA, (HOUR, "response_id"), clock.utc_date(HOUR)
    )


def _merge_latest_weather(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    return latest_rows(
        stored.unionByName(incoming), feeds.RECENCY_ORDER, keys=[STATION_COL, HOUR]
    )


def start_feed_join_stream(
    pollution_df: DataFrame,
    weather_df: DataFrame,
    table_path: str,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that joins each live poll to the latest forecast for its station and hour, in any arrival order.

    A stream-stream join can neither update emitted rows nor wait for late data without a watermark. Instead, both
    sides are stored, and each batch joins its new polls and rejoins the stored polls whose hour received new weather.
    """
    spark = pollution_df.sparkSession
    polls_table = _polls_table(spark, table_path).create()
    weather_table = DayPartitionedTable(
        spark,
        f"{checkpoint_dir}/weather",
        _LATEST_WEATHER_SCHEMA,
        (STATION_COL, HOUR),
        clock.utc_date(HOUR),
    ).create()

    def process_batch(batch_df: DataFrame, _: int) -> None:
        batch_df.persist()
        try:
            days = [
                day
                for (day,) in batch_df.select(clock.utc_date("fetched_at"))
                .distinct()
                .collect()
            ]
            new_weather_df = feeds.get_live_weather(batch_df)
            weather_table.merge(new_weather_df, _merge_latest_weather)
            polls_table.finish_pending_merge()
            new_polls_df = (
                feeds.get_live_polls(batch_df)
                .selectExpr("*", *feeds.entry_summary_sql())
                .select(*_POLL_COLUMNS)
            )
            existing_polls_df = polls_table.read_days(days).select(*_POLL_COLUMNS)
            affected_df = salted_join(
                existing_polls_df,
                new_weather_df.select(STATION_COL, HOUR),
                [STATION_COL, HOUR],
                ["response_id"],
            )
            with files.temp_working_dir(spark, "pairs") as staging_dir:
                polls_to_join_df = files.stage(
                    affected_df.unionByName(new_polls_df).dropDuplicates(
                        ["response_id"]
                    ),
                    f"{staging_dir}/polls",
                )
                polls_table.merge(
                    feeds.join_live_weather(
                        polls_to_join_df, weather_table.read_days(days)
                    )
                )
        finally:
            batch_df.unpersist()

    live_polls_df = feeds.filter_successful_responses(pollution_df, "current")
    forecasts_df = feeds.filter_successful_responses(weather_df, "forecast")
    return for_each_batch(
        live_polls_df.unionByName(forecasts_df, allowMissingColumns=True),
        process_batch,
        checkpoint_dir,
        trigger_interval,
    )


def read_paired_polls(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the polls that have matching weather. Unmatched polls stay in the table in case it arrives later."""
    return (
        _polls_table(spark, table_path).read().where("weather_response_id IS NOT NULL")
    )
