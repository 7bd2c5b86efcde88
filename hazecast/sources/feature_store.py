"""The feature table: one row per station and hour, partitioned by UTC date."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hazecast.functions import clock
from hazecast.schema import STATION_COL, TABLE_SCHEMAS, TIME_COL
from hazecast.sources import files
from hazecast.sources.keyed_table import DayPartitionedTable, require_merge_complete

VIEW_NAME = "air_view"
_DAY_PARTITION_PREFIX = f"{DayPartitionedTable.partition}="


def get_feature_table(
    spark: SparkSession, path: str, ddl: str = TABLE_SCHEMAS["feature_rows"]
) -> DayPartitionedTable:
    """Return a handle to the feature table at `path`, which does not need to exist yet."""
    return DayPartitionedTable(
        spark, path, ddl, (STATION_COL, TIME_COL), clock.utc_date(TIME_COL)
    )


def read_range(table: DayPartitionedTable, start: datetime, end: datetime) -> DataFrame:
    """Read the rows between `start` and `end` inclusive, scanning only the matching date partitions."""
    return table.read_periods(
        [(clock.to_utc_date(start), clock.to_utc_date(end))]
    ).where(clock.is_between(TIME_COL, start, end))


def read_range_from_path(
    spark: SparkSession, path: str, start: datetime, end: datetime
) -> DataFrame:
    """Like `read_range`, but infer the schema from the files. Supports both keyed tables and plain Parquet."""
    partitions = [
        name
        for name in files.list_dir(spark, require_merge_complete(spark, path))
        if name.startswith(_DAY_PARTITION_PREFIX)
    ]
    if not partitions:
        return spark.read.parquet(path).where(clock.is_between(TIME_COL, start, end))
    return read_range(
        get_feature_table(
            spark, path, spark.read.parquet(f"{path}/{max(partitions)}").schema.toDDL()
        ),
        start,
        end,
    )


def create_feature_view(
    df: DataFrame, view_name: str = VIEW_NAME, columns: Sequence[str] | None = None
) -> DataFrame:
    """Register a static DataFrame as a temp view. `columns` accepts `view:column` references and defaults to all.

    For a table that is still receiving merges, use `views.FeatureView` instead.
    """
    selected_df = (
        df.select(*[column.removeprefix(f"{view_name}:") for column in columns])
        if columns
        else df
    )
    selected_df.createOrReplaceTempView(view_name)
    return df.sparkSession.table(view_name)
