"""Append-only history of a stream's flattened readings, with an index that locates each station's non-null values.

Each station's series is split into *segments*: runs of at most `ROWS_PER_SEGMENT` rows from one batch, in sequence
order. A late-arriving reading is assigned to the segment that covers its sequence number, so segments never overlap.
Each batch appends its rows plus one index row per segment, with the row count and a bitmask of the columns that have
non-null values. Earlier batches are never modified, so a retried batch simply overwrites its own partitions.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.operators.cleaning import FORWARD_FILLED, INTERPOLATED
from hazecast.operators.gaps import POSITION
from hazecast.schema import OBSERVED_COLUMNS, SEQ_COL, STATION_COL, TABLE_SCHEMAS
from hazecast.sources import files

SEGMENT_COL = "segment"
ROWS_PER_SEGMENT = 64
COLUMNS = (SEQ_COL, STATION_COL, *OBSERVED_COLUMNS, SEGMENT_COL)
# Maps each column that is imputed from other rows to its bit in the index bitmask.
COLUMN_BITS = {name: 1 << i for i, name in enumerate((*INTERPOLATED, *FORWARD_FILLED))}
# Segment IDs increase within a station. The high bits hold the ID of the batch that created the segment.
_BATCH_SHIFT = 32


def new_segment_id(batch_id: int) -> Column:
    """Return the segment ID for a row appended to its series at `POSITION`."""
    return F.expr(f"{batch_id << _BATCH_SHIFT}L + {POSITION} DIV {ROWS_PER_SEGMENT}")


def build_segment_index(df: DataFrame) -> DataFrame:
    """Compute `n_rows`, `last_seq` and the `known` bitmask of non-null columns for each station and segment."""
    non_null_mask = F.expr(
        " + ".join(f"nvl2(`{name}`, {bit}, 0)" for name, bit in COLUMN_BITS.items())
    )
    aggs = (
        F.count("*").alias("n_rows"),
        F.max(SEQ_COL).alias("last_seq"),
        F.bit_or(non_null_mask).alias("known"),
    )
    return df.groupBy(STATION_COL, SEGMENT_COL).agg(*aggs)


@dataclass(frozen=True)
class HistoryStore:
    """The rows and segment index written to `folder` by the batches before `batch_id`."""

    spark: SparkSession
    folder: str
    batch_id: int

    def append(self, df: DataFrame) -> None:
        """Write and index this batch's new rows."""
        written_df = files.stage(
            df.select(*COLUMNS), f"{self.folder}/rows/batch={self.batch_id}"
        )
        files.write_table(
            build_segment_index(written_df),
            f"{self.folder}/index/batch={self.batch_id}",
            "parquet",
        )

    def index(self, stations_df: DataFrame) -> DataFrame:
        """Read the index rows for the given stations, including the `batch` partition column."""
        index_df = self.spark.read.parquet(f"{self.folder}/index").where(
            F.col("batch") < self.batch_id
        )
        return index_df.join(
            stations_df.select(STATION_COL).distinct(), STATION_COL, "left_semi"
        )

    def rows_of(self, segments_df: DataFrame, index_df: DataFrame) -> DataFrame:
        """Read the rows of the given segments, scanning only the batches that wrote to them."""
        matched_index_df = index_df.join(
            segments_df, [STATION_COL, SEGMENT_COL], "left_semi"
        )
        batch_ids = [
            row.batch for row in matched_index_df.select("batch").distinct().collect()
        ]
        return self._read(batch_ids).join(
            matched_index_df, [STATION_COL, SEGMENT_COL], "left_semi"
        )

    def since(self, segment_id: int) -> DataFrame:
        """Read the rows of the batch that created `segment_id` and of all later batches."""
        return self._read(range(segment_id >> _BATCH_SHIFT, self.batch_id))

    def _read(self, batch_ids: Iterable[int]) -> DataFrame:
        reader = self.spark.read.schema(
            f"{TABLE_SCHEMAS['observations']}, {SEGMENT_COL} bigint"
        )
        return reader.parquet(
            *(f"{self.folder}/rows/batch={batch_id}" for batch_id in batch_ids)
        ).select(*COLUMNS)
