"""Export a data directory's tables, unmodified, to the input formats that the jobs read."""

from pyspark.sql import SparkSession

from hazecast.schema import SEQ_COL
from hazecast.session import repartition_if_small
from hazecast.sources import csv_tables, raw_log
from hazecast.sources.catalog import load
from hazecast.sources.feature_store import get_feature_table


def export_csv(
    spark: SparkSession, data_dir: str, table_name: str, output_dir: str
) -> str:
    """Write a table as CSV with a header and return its path."""
    csv_tables.write_csv(
        repartition_if_small(load(spark, data_dir, table_name), SEQ_COL),
        f"{output_dir}/{table_name}",
    )
    return f"{output_dir}/{table_name}"


def export_raw_log(spark: SparkSession, data_dir: str, output_dir: str) -> str:
    """Write the raw readings as a JSON Lines log and return its path."""
    raw_log.append_log(
        repartition_if_small(load(spark, data_dir, "raw_readings"), SEQ_COL),
        f"{output_dir}/log",
    )
    return f"{output_dir}/log"


def export_feature_table(spark: SparkSession, data_dir: str, output_dir: str) -> str:
    """Write the feature rows to a keyed table that supports upserts and return its path."""
    get_feature_table(spark, f"{output_dir}/features").fill(
        load(spark, data_dir, "feature_rows")
    )
    return f"{output_dir}/features"
