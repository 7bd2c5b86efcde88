"""Access to the Parquet tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from hazecast.schema import TABLE_SCHEMAS


def get_table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def load(
    spark: SparkSession, data_dir: str, table_name: str, declared: bool = True
) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job. If `declared` is false, infer it."""
    reader = spark.read.schema(TABLE_SCHEMAS[table_name]) if declared else spark.read
    return reader.parquet(get_table_path(data_dir, table_name))
