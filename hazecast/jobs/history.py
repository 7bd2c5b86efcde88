"""Build the history report directly from a stored feature table."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from hazecast.operators import reports
from hazecast.sources import feature_store


def report_history(
    spark: SparkSession, table_path: str, as_of: datetime, days: int = 30
) -> DataFrame:
    """Return the daily AQI for the last `days` days, falling back to the ordinal if the table has no AQI column."""
    features_df = feature_store.read_range_from_path(
        spark, table_path, as_of - timedelta(days=days), as_of
    )
    return reports.history_with_fallback(features_df, as_of, days)
