"""Import an external collector's log: one large JSON array of readings without sequence numbers or station ids."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.operators import feeds, readings
from hazecast.operators.skew import salted_join
from hazecast.schema import SEQ_COL, STATION_COL
from hazecast.sources import files, raw_log

log = logging.getLogger(__name__)

# Imported records are stored in their own section of the log, so a rerun does not need to scan the rest.
_IMPORT_SECTION = "imported"
# Deduplicate on array position and content hash, which are stable if the file is moved, appended to or reindented.
_DEDUP_KEY = ["entry_no", "digest"]
_IMPORTED_SCHEMA = "entry_no bigint, digest bigint, station_id bigint, body string"


def _join_stations(entries_df: DataFrame, geocoded_df: DataFrame) -> DataFrame:
    station_lookup_df = (
        geocoded_df.where("found")
        .groupBy("lat", "lon")
        .agg(F.min(STATION_COL).alias(STATION_COL))
    )
    return salted_join(
        entries_df, station_lookup_df, ["lat", "lon"], ["entry_no"], "left"
    )


def import_array_log(
    stations_df: DataFrame,
    places_df: DataFrame,
    array_path: str,
    log_path: str,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Append the array's readings to the raw log in full, then read them back and return their `readings.summaries`.

    Readings are matched to stations on exact coordinates, using the lowest station id if several match. Unmatched
    readings overwrite the quarantine (by default `_unplaced` in the log directory) and can be matched by a later run.

    The file may be of any size. If it is missing or truncated, nothing is written. The import is idempotent: an
    interrupted run can safely be rerun, and a file that has grown adds only its new readings.
    """
    spark = stations_df.sparkSession
    quarantine_path = quarantine_path or f"{log_path}/_unplaced/readings"
    digest = F.xxhash64(F.regexp_replace("body", r"\s+", ""))
    entries_df = raw_log.read_array_file(spark, array_path).withColumn("digest", digest)
    with files.temp_working_dir(spark, "import") as temp_dir:
        entries_df = files.stage(
            readings.with_coordinates(entries_df), f"{temp_dir}/entries"
        )
        joined_df = _join_stations(
            entries_df, feeds.geocode_stations(stations_df, places_df)
        )

        def read_imported() -> DataFrame:
            return raw_log.read_section(
                spark, log_path, _IMPORT_SECTION, _IMPORTED_SCHEMA
            )

        new_df = files.stage(
            joined_df.join(read_imported(), _DEDUP_KEY, "left_anti"),
            f"{temp_dir}/unseen",
        )
        n_new, n_matched = new_df.agg(F.count("*"), F.count(STATION_COL)).first()
        log.info(
            "%s readings are new to the log, and %s more have no station",
            n_matched,
            n_new - n_matched,
        )
        if n_matched:
            ingest_exprs = [
                f"entry_no + {raw_log.next_seq(spark, log_path)} AS {SEQ_COL}",
                STATION_COL,
                "landed_at",
            ]
            records_df = new_df.dropna(subset=STATION_COL).selectExpr(
                *ingest_exprs, "'import' AS origin", *_DEDUP_KEY, "body"
            )
            raw_log.append_log(records_df, log_path, _IMPORT_SECTION)
        files.write_table(
            new_df.where(F.col(STATION_COL).isNull()).select(*_DEDUP_KEY, "body"),
            quarantine_path,
            "json",
        )

        stored_df = (
            read_imported()
            .join(entries_df, _DEDUP_KEY, "left_semi")
            .unionByName(spark.read.json(quarantine_path, _IMPORTED_SCHEMA))
        )
        return files.stage(readings.summaries(stored_df, ["entry_no", STATION_COL]))
