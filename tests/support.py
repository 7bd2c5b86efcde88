"""Helpers for building small tables and comparing results."""

import re
import uuid
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hazecast.schema import TABLE_SCHEMAS
from hazecast.session import create_small_df

NAN, INF = float("nan"), float("inf")
START = datetime(2025, 4, 1, tzinfo=timezone.utc)


def time_at(hours: float) -> datetime:
    return START + timedelta(hours=hours)


def calendar_fields(hours: int) -> dict[str, int]:
    timestamp = time_at(hours)
    return {
        "year": timestamp.year,
        "month": timestamp.month,
        "day": timestamp.day,
        "hour": timestamp.hour,
    }


def entry(hours: int, pm2_5: float) -> dict:
    return {
        "dt": int(time_at(hours).timestamp()),
        "main": {"aqi": 2},
        "components": {"pm2_5": pm2_5},
    }


def make_pollution_response(
    response_id: int, hours: float, endpoint: str = "history", **overrides
) -> dict:
    time_fields = {"asked_hour": time_at(hours), "fetched_at": time_at(hours)}
    return {
        "response_id": response_id,
        "endpoint": endpoint,
        "status": 200,
        **time_fields,
        **overrides,
    }


def make_weather_response(
    response_id: int, hours: float, endpoint: str, **hourly
) -> dict:
    time_fields = {"asked_day": START.date(), "fetched_at": time_at(hours)}
    return {
        "response_id": response_id,
        "endpoint": endpoint,
        "status": 200,
        **time_fields,
        "hourly": hourly or None,
    }


def table(spark: SparkSession, schema: str, rows: list[dict]) -> DataFrame:
    """Build a DataFrame for a table name or DDL schema. Omitted columns default to null, and `station_id` to 1."""
    ddl = TABLE_SCHEMAS.get(schema, schema)
    names = StructType.fromDDL(ddl).names
    return create_small_df(
        spark,
        [[({"station_id": 1} | row).get(name) for name in names] for row in rows],
        ddl,
    )


def make_station_series(
    spark: SparkSession, schema: str = "observations", **columns: list
) -> DataFrame:
    """Build one station's hourly rows in arrival order from lists of column values."""
    rows = [
        dict(zip(columns, values)) for values in zip(*columns.values(), strict=True)
    ]
    return table(
        spark,
        schema,
        [
            {"seq": 10 * i, "event_timestamp": time_at(i), **calendar_fields(i), **row}
            for i, row in enumerate(rows)
        ],
    )


def collect_records(rows: DataFrame, *sort_cols: str) -> list[dict]:
    arrow_table = rows.toArrow()
    return (
        arrow_table.sort_by([(name, "ascending") for name in sort_cols])
        if sort_cols
        else arrow_table
    ).to_pylist()


def column(rows: DataFrame, name: str, *sort_cols: str) -> list:
    return [row[name] for row in collect_records(rows, *(sort_cols or [name]))]


def frame(rows: DataFrame, *sort_cols: str) -> pd.DataFrame:
    return (
        rows.toArrow().to_pandas().sort_values(list(sort_cols)).reset_index(drop=True)
    )


def get_physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def get_bytes_read(spark: SparkSession) -> int:
    """Return the total bytes Spark has read from local files so far. Requires a local session."""
    statistics = (
        spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics().get(
            "file"
        )
    )
    return statistics.getLong("bytesRead") if statistics else 0


def get_scanned_day_partitions(rows: DataFrame) -> set[str]:
    """Return the day partitions that a query will scan."""
    return {
        day
        for path in rows.inputFiles()
        for day in re.findall(r"first_day=([\d-]+)", path)
    }


@contextmanager
def settings(spark: SparkSession, overrides: dict[str, str]):
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def track_jobs(spark: SparkSession):
    """Yield a list that is populated on exit with the IDs of the Spark jobs run inside the block."""
    job_group, job_ids = uuid.uuid4().hex, []
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += spark.sparkContext.statusTracker().getJobIdsForGroup(job_group)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def _assert_same_values(name: str, actual: pa.Array, expected: pa.Array) -> None:
    assert actual.is_null().equals(expected.is_null()), f"{name} is null in other rows"
    if pa.types.is_list(actual.type):
        assert actual.value_lengths().equals(
            expected.value_lengths()
        ), f"{name} has other lengths"
        _assert_same_values(name, actual.flatten(), expected.flatten())
    elif pa.types.is_floating(actual.type):
        assert actual.type == expected.type, name
        arrays = [
            values.to_numpy(zero_copy_only=False) for values in (actual, expected)
        ]
        np.testing.assert_allclose(*arrays, rtol=1e-9, atol=1e-9, err_msg=name)
    else:
        if pa.types.is_timestamp(actual.type) and pa.types.is_timestamp(expected.type):
            actual = actual.cast(pa.timestamp("us", expected.type.tz))
        assert actual.type == expected.type, name
        assert actual.equals(expected), f"{name}: {actual.diff(expected)[:500]}"


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats with a 1e-9 tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_cols = [
        field.name
        for field in actual.schema
        if not (pa.types.is_floating(field.type) or pa.types.is_list(field.type))
    ]
    actual, expected = (
        rows.sort_by([(name, "ascending") for name in sort_cols])
        for rows in (actual, expected)
    )
    for name in actual.column_names:
        _assert_same_values(
            name, actual[name].combine_chunks(), expected[name].combine_chunks()
        )
