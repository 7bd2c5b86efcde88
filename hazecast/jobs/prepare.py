"""Jobs that flatten the raw log into the flat table and impute missing values to build the cleaned table."""

import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hazecast.functions.numeric import replace_non_finite
from hazecast.operators import cleaning, readings
from hazecast.schema import MEASURE_COLUMNS, OBSERVED_COLUMNS, TABLE_SCHEMAS
from hazecast.sources import csv_tables, files, raw_log

log = logging.getLogger(__name__)


class CleaningResult(NamedTuple):
    """The cleaned table as written, with per-column null counts before and after imputation."""

    rows: DataFrame
    nulls_before: dict[str, int]
    nulls_after: dict[str, int]


def flatten_and_write(
    records_df: DataFrame,
    write_fn: Callable[[DataFrame], DataFrame],
    quarantine_path: str,
    weather_time_fallback: bool = False,
) -> DataFrame:
    """Parse log records once, overwrite the quarantine table with corrupt ones, and pass flat rows to `write_fn`."""
    parsed_df = readings.parse(records_df, weather_time_fallback).persist()
    try:
        files.write_table(
            readings.get_corrupt_records(parsed_df), quarantine_path, "json"
        )
        return write_fn(readings.flatten_valid_records(parsed_df))
    finally:
        parsed_df.unpersist()


def extract_flat_table(
    spark: SparkSession,
    log_path: str,
    output_path: str,
    quarantine_path: str,
    arrays: bool = False,
) -> DataFrame:
    """Overwrite the flat CSV table with one row per valid log record and return the written table."""
    if len({path.rstrip("/") for path in (log_path, output_path, quarantine_path)}) < 3:
        raise ValueError(
            "the log, the flat table and the quarantine each need a folder of their own"
        )
    records_df = raw_log.read_log(spark, log_path, arrays)
    return flatten_and_write(
        records_df, lambda df: csv_tables.write_csv(df, output_path), quarantine_path
    )


def _observe_null_counts(df: DataFrame) -> tuple[DataFrame, Observation]:
    """Attach an Observation that counts nulls during the write, avoiding a separate scan."""
    null_counts = Observation()
    return (
        df.observe(
            null_counts,
            *[
                F.expr(f"count_if(`{name}` IS NULL) AS `{name}`")
                for name in OBSERVED_COLUMNS
            ],
        ),
        null_counts,
    )


def clean_observations(
    spark: SparkSession, input_paths: str | Sequence[str], output_path: str
) -> CleaningResult:
    """Impute the first flat CSV table that exists, overwrite the cleaned CSV table, and return the written table."""
    observations_df = csv_tables.read_arrivals(
        spark, input_paths, TABLE_SCHEMAS["observations"], required=OBSERVED_COLUMNS
    )
    flat_df, nulls_before = _observe_null_counts(
        replace_non_finite(observations_df, MEASURE_COLUMNS)
    )
    with files.temp_working_dir(spark, "clean") as temp_dir:
        # Stage the input first: imputation scans individual columns several times, which is expensive on CSV.
        imputed_df, nulls_after = _observe_null_counts(
            cleaning.impute_observations(files.stage(flat_df, f"{temp_dir}/flat"))
        )
        result = CleaningResult(
            csv_tables.write_csv(imputed_df, output_path),
            nulls_before.get,
            nulls_after.get,
        )
    log.info(
        "nulls before repair: %s; after: %s", result.nulls_before, result.nulls_after
    )
    return result
