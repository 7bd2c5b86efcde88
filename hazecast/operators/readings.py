"""Parse and flatten the nested JSON bodies of the raw log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.functions import clock
from hazecast.schema import (
    OBSERVED_COLUMNS,
    ORDINAL_COL,
    POLLUTANTS,
    SEQ_COL,
    STATION_COL,
    WEATHER_COLUMNS,
    build_ddl,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# List entries are read as strings and only the first is parsed, so invalid later entries cannot affect it.
_DOCUMENT_SCHEMA = f"aqi struct<list array<string>>, weather struct<{build_ddl((*WEATHER_COLUMNS, 'timestamp'))}>"
_ENTRY_SCHEMA = (
    f"dt double, main struct<aqi double>, components struct<{build_ddl(POLLUTANTS)}>"
)


def is_valid_record() -> Column:
    """Check that a log record has non-null keys and that its body is exactly one well-formed JSON object.

    `from_json` alone ignores trailing text and treats a type mismatch like a syntax error. The body is therefore
    wrapped twice, as an object member and as an array element, followed by a sentinel field that the parser reaches
    only if it skips the body without error. Text after the body's closing brace cannot be valid in both wrappers.
    """
    wrapped_bodies = (
        F.concat(F.lit('{"body":' + prefix), "body", F.lit(suffix + ',"closed":true}'))
        for prefix, suffix in (("", ""), "[]")
    )
    parses_as_member, parses_as_element = (
        F.from_json(document, "closed boolean", _STRICT_JSON_OPTIONS)["closed"]
        for document in wrapped_bodies
    )
    has_keys = F.col(SEQ_COL).isNotNull() & F.col(STATION_COL).isNotNull()
    return F.coalesce(
        has_keys
        & F.col("body").rlike(r"\A\s*\{")
        & parses_as_member
        & parses_as_element,
        F.lit(False),
    )


def _first_entry() -> Column:
    """Return the raw text of the first list entry, excluding JSON strings whose content could be mistaken for an object.

    A string can only encode an object with fields by using escapes, so bodies without a backslash skip the extra parse.
    """
    is_object = ~F.col("body").contains("\\") | F.get_json_object(
        "body", "$.aqi.list"
    ).startswith("[{")
    return F.when(is_object, F.get("document.aqi.list", 0))


def parse(log_df: DataFrame, weather_time_fallback: bool = False) -> DataFrame:
    """Parse every log record into flat columns. Split the result with `flatten_valid_records` and `get_corrupt_records`.

    Only the first pollution entry is used, and missing or non-numeric fields become null. With
    `weather_time_fallback`, an entry with no timestamp uses the timestamp of its weather record.
    """
    document = F.from_json(
        F.when(F.col("readable"), F.col("body")), _DOCUMENT_SCHEMA, _STRICT_JSON_OPTIONS
    )
    documents_df = log_df.withColumn("readable", is_valid_record()).withColumn(
        "document", document
    )
    entries_df = documents_df.withColumn(
        "entry", F.from_json(_first_entry(), _ENTRY_SCHEMA, _STRICT_JSON_OPTIONS)
    )
    epoch_seconds = (
        F.coalesce("entry.dt", "document.weather.timestamp")
        if weather_time_fallback
        else F.col("entry.dt")
    )
    flattened_df = entries_df.select(
        SEQ_COL,
        STATION_COL,
        "readable",
        F.when(~F.col("readable"), F.col("body")).alias("body"),
        F.col("entry.main.aqi").alias(ORDINAL_COL),
        "entry.components.*",
        "document.weather.*",
        clock.from_epoch(epoch_seconds).alias("reading_time"),
    )
    return flattened_df.withColumns(clock.calendar_columns("reading_time")).drop(
        "timestamp", "reading_time"
    )


def flatten_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the valid records from `parse` as flat observations."""
    return parsed_df.where("readable").select(SEQ_COL, STATION_COL, *OBSERVED_COLUMNS)


def get_corrupt_records(parsed_df: DataFrame) -> DataFrame:
    """Return the corrupt records from `parse` with their raw bodies."""
    return parsed_df.where("NOT readable").select(SEQ_COL, STATION_COL, "body")


def with_coordinates(df: DataFrame) -> DataFrame:
    """Add the requested `lat` and `lon`, extracted from each `body`."""
    coordinates = F.from_json(
        "body", "aqi struct<coord struct<lat double, lon double>>", _STRICT_JSON_OPTIONS
    )["aqi"]["coord"]
    return df.withColumn("_place", coordinates).select(*df.columns, "_place.*")


def summaries(df: DataFrame, passthrough_columns: Sequence[str]) -> DataFrame:
    """Summarise each `body` by its coordinates, entry count, and the timestamp and main values of both feeds."""
    documents_df = with_coordinates(df).withColumn(
        "document", F.from_json("body", _DOCUMENT_SCHEMA, _STRICT_JSON_OPTIONS)
    )
    return documents_df.withColumn(
        "entry", F.from_json(_first_entry(), _ENTRY_SCHEMA, _STRICT_JSON_OPTIONS)
    ).selectExpr(
        *passthrough_columns,
        "lat",
        "lon",
        "coalesce(array_size(document.aqi.list), 0) AS n_entries",
        "if(abs(entry.dt) < 9e18, floor(entry.dt), NULL) AS dt",
        f"entry.main.aqi AS {ORDINAL_COL}",
        "entry.components.pm2_5",
        "document.weather.temperature_2m",
        "document.weather.timestamp AS weather_timestamp",
    )


def extract_weather_records(log_df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Extract the given weather fields from every valid log record."""
    weather = F.from_json(
        "body", f"weather struct<{build_ddl(columns)}>", _STRICT_JSON_OPTIONS
    )["weather"]
    return (
        log_df.where(is_valid_record())
        .select(SEQ_COL, STATION_COL, weather.alias("weather"))
        .select(SEQ_COL, STATION_COL, "weather.*")
    )
