"""Stateful per-station streams that maintain the cleaned feature table and the exponential features.

Both produce the same result as the batch job on the full input, and both ignore redelivered rows. Batches are expected
in `seq` order, as written by the raw log; neither stream silently drops an out-of-order row.
"""

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hazecast.functions import aqi, clock, derived
from hazecast.functions.numeric import column_array_sql
from hazecast.jobs.prepare import flatten_and_write
from hazecast.operators import cleaning, features
from hazecast.operators.cleaning import AFTER_ANCHORS, BEFORE_ANCHORS, INTERPOLATED
from hazecast.operators.exponential import STATE, ExponentialSmoothing
from hazecast.operators.gaps import POSITION, interpolation_sql
from hazecast.operators.ranking import first_rows, latest_rows
from hazecast.operators.series import Series
from hazecast.schema import (
    AQI_COL,
    CALENDAR_COLUMNS,
    CLEANED_DDL,
    OBSERVED_COLUMNS,
    SEQ_COL,
    STATION_COL,
    TIME_COL,
)
from hazecast.session import run_concurrently
from hazecast.sources import feature_store, files
from hazecast.sources.keyed_table import DayPartitionedTable
from hazecast.streaming import late_rows
from hazecast.streaming.history import (
    COLUMNS,
    SEGMENT_COL,
    HistoryStore,
    new_segment_id,
)
from hazecast.streaming.late_rows import StageFn
from hazecast.streaming.runtime import StationState, for_each_batch

_STORED_COLUMNS = (STATION_COL, TIME_COL, SEQ_COL, *OBSERVED_COLUMNS)
# State fields for the extent of an open gap: field -> (source column, aggregate function, merge function).
_EXTENT_AGGREGATES = {
    "first": ("date", "min", "least"),
    "last": ("date", "max", "greatest"),
    SEGMENT_COL: (SEGMENT_COL, "min", "least"),
}
# Smoothed values rarely repeat, so dictionary encoding and Snappy save nothing. Zstandard compresses their exponents.
_EMA_WRITE_OPTIONS = {"compression": "zstd", "parquet.enable.dictionary": "false"}


def get_cleaned_table(spark: SparkSession, path: str) -> DayPartitionedTable:
    """Return a feature table that also stores each reading's sequence number."""
    ddl = f"station_id bigint, {TIME_COL} timestamp, seq bigint, {CLEANED_DDL}"
    return feature_store.get_feature_table(spark, path, ddl)


def _is_provisional_sql(column: str, position: str) -> str:
    """Build a SQL predicate for positions after the column's last non-null value, where imputed values may change."""
    return f"{position} > coalesce(before_{column}_at, -1)"


def _is_gap_closed_sql(position: str, columns: Sequence[str] = INTERPOLATED) -> str:
    """Build a SQL predicate for whether the batch has the next non-null value of a provisional column at a position."""
    return " OR ".join(
        f"(after_{name} IS NOT NULL AND {_is_provisional_sql(name, position)})"
        for name in columns
    )


def _read_rows_to_revise(
    table: DayPartitionedTable,
    state_df: DataFrame,
    anchored_df: DataFrame,
    history: HistoryStore,
    late_df: DataFrame | None,
    stage: StageFn,
) -> DataFrame | None:
    """Re-interpolate the stored rows in gaps that this batch closes, if any, reading only those gaps' partitions.

    The batch's first non-null value closes a gap. A row's interpolation position is derived from the number of
    readings that follow it, counted across the history and this batch's `late_df`.
    """
    gaps_df = state_df.join(
        first_rows(anchored_df, [SEQ_COL]).select(STATION_COL, *AFTER_ANCHORS),
        STATION_COL,
    ).where(_is_gap_closed_sql("n_rows - 1"))
    closed_extents = F.array(
        *(
            F.when(F.col(f"after_{name}").isNotNull(), F.col(f"open_{name}"))
            for name in INTERPOLATED
        )
    )
    gaps_df = stage(
        gaps_df.select(
            STATION_COL,
            "n_rows",
            *BEFORE_ANCHORS,
            *AFTER_ANCHORS,
            closed_extents.alias("settled"),
        )
    )
    extents = (
        gaps_df.select(F.inline("settled"))
        .dropna()
        .groupBy("first")
        .agg(F.max("last"), F.min(SEGMENT_COL))
        .collect()
    )
    if not extents:
        return None

    recent_df = history.since(min(segment_id for _, _, segment_id in extents))
    gap_starts_df = gaps_df.select(
        STATION_COL, F.array_min(f"settled.{SEGMENT_COL}").alias("start")
    )
    trailing_df = (
        (recent_df if late_df is None else recent_df.unionByName(late_df))
        .join(gap_starts_df, STATION_COL)
        .where(f"{SEGMENT_COL} >= start")
    )
    positions_df = (
        Series.of(trailing_df.select(STATION_COL, SEQ_COL), [SEQ_COL])
        .numbered("place", "n_places")
        .result()
    )
    existing_df = (
        table.read_periods(extent[:2] for extent in extents)
        .join(positions_df, [STATION_COL, SEQ_COL])
        .join(gaps_df, STATION_COL)
    )
    affected_df = existing_df.withColumn(
        POSITION, F.expr("n_rows - n_places + place")
    ).where(_is_gap_closed_sql(POSITION))
    fill_exprs = {
        c: F.expr(
            f"if({_is_gap_closed_sql(POSITION, [c])}, {interpolation_sql(c)}, `{c}`)"
        )
        for c in INTERPOLATED
    }
    return affected_df.withColumns(fill_exprs).select(*_STORED_COLUMNS)


def _compute_next_state(
    anchored_df: DataFrame, prev_state_df: DataFrame | None
) -> DataFrame:
    """Compute each batch station's state: the end of its series and each column's last non-null value and open gap.

    A gap's extent is stored as a first day, last day and first segment, so the state stays bounded even if a column is
    never reported. It is merged with the extent in `prev_state_df`, unless the column has a value at or after
    position `n_rows`.
    """
    calendar_cols = {name: F.col(f"before_{name}") for name in CALENDAR_COLUMNS}
    dated_df = anchored_df.withColumns(calendar_cols).withColumn(
        "date", clock.utc_date(clock.from_calendar())
    )
    extent_aggs = [
        F.expr(
            f"{agg_fn}({column}) FILTER (WHERE after_{name} IS NULL) AS {field}_{name}"
        )
        for name in INTERPOLATED
        for field, (column, agg_fn, _) in _EXTENT_AGGREGATES.items()
    ]
    state_df = latest_rows(anchored_df, [SEQ_COL]).join(
        dated_df.groupBy(STATION_COL).agg(*extent_aggs), STATION_COL
    )
    if prev_state_df is not None:
        prev_extents_df = prev_state_df.select(
            STATION_COL, "n_rows", *(f"open_{name}" for name in INTERPOLATED)
        )
        merge_exprs = {
            f"{field}_{name}": f"{merge_fn}({field}_{name}, if(before_{name}_at >= n_rows, NULL, open_{name}.{field}))"
            for name in INTERPOLATED
            for field, (_, _, merge_fn) in _EXTENT_AGGREGATES.items()
        }
        state_df = state_df.join(prev_extents_df, STATION_COL, "left").withColumns(
            derived.columns(merge_exprs)
        )
    extent_structs = [
        f"struct({', '.join(f'{f}_{name} AS {f}' for f in _EXTENT_AGGREGATES)}) AS open_{name}"
        for name in INTERPOLATED
    ]
    return state_df.selectExpr(
        STATION_COL,
        f"{SEQ_COL} AS last_seq",
        f"{POSITION} + 1 AS n_rows",
        *BEFORE_ANCHORS,
        *extent_structs,
    )


def _impute_and_upsert(
    table: DayPartitionedTable,
    out_of_order_df: DataFrame,
    state_df: DataFrame,
    history: HistoryStore,
    stage: StageFn,
) -> tuple[DataFrame | None, DataFrame]:
    """Impute and upsert out-of-order rows. Return the previously unseen rows, if any, and the updated state."""
    index_df = stage(history.index(out_of_order_df))
    late_df = late_rows.assign_segments(out_of_order_df, history, index_df, stage)
    if late_df.isEmpty():
        return None, state_df
    anchored_df = late_rows.find_span_anchors(
        late_df, history, index_df.join(late_df, STATION_COL, "left_semi"), stage
    )
    table.merge(late_rows.compute_upsert_rows(table, anchored_df, stage))
    # The open gaps were only partially read, so set `n_rows` to null to keep any value from resetting their extents.
    updated_state_df = _compute_next_state(
        anchored_df, state_df.withColumn("n_rows", F.lit(None).cast("bigint"))
    )
    return late_df, stage(
        state_df.join(updated_state_df, STATION_COL, "left_anti").unionByName(
            updated_state_df
        )
    )


def start_feature_table_stream(
    records_df: DataFrame,
    table_path: str,
    quarantine_path: str,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that flattens and imputes raw records and upserts them into the table from `get_cleaned_table`.

    The flattened rows are stored and indexed in the checkpoint directory. This history is used to backfill
    late-arriving rows, which rewrites only the days between their nearest non-null neighbours.
    """
    spark = records_df.sparkSession
    table = get_cleaned_table(spark, table_path).create()
    state_store = StationState(spark, checkpoint_dir)

    def upsert_batch(batch_df: DataFrame, batch_id: int, stage: StageFn) -> None:
        history, prev_state_df, late_df = (
            HistoryStore(spark, f"{checkpoint_dir}/history", batch_id),
            state_store.before(batch_id),
            None,
        )
        flat_df = flatten_and_write(
            batch_df,
            stage,
            f"{quarantine_path}/batch={batch_id}",
            weather_time_fallback=True,
        )
        in_order_df, out_of_order_df = state_store.divide(flat_df, prev_state_df)
        if out_of_order_df is not None:
            late_df, prev_state_df = _impute_and_upsert(
                table, out_of_order_df, prev_state_df, history, stage
            )

        anchored_df = stage(
            cleaning.find_anchors(in_order_df, prev_state_df).withColumn(
                SEGMENT_COL, new_segment_id(batch_id)
            )
        )

        def merge_changes() -> None:
            new_df = cleaning.filter_valid_event_time(
                cleaning.fill_from_anchors(anchored_df)
            ).select(*_STORED_COLUMNS)
            revised_df = (
                None
                if prev_state_df is None
                else _read_rows_to_revise(
                    table, prev_state_df, anchored_df, history, late_df, stage
                )
            )
            changes_df = new_df if revised_df is None else revised_df.union(new_df)
            table.merge(
                latest_rows(
                    changes_df, [SEQ_COL], keys=[STATION_COL, TIME_COL]
                ).withColumn(AQI_COL, aqi.calculated_aqi())
            )

        def save_history_and_state() -> None:
            history.append(
                anchored_df
                if late_df is None
                else anchored_df.select(*COLUMNS).unionByName(late_df)
            )
            state_store.save(
                batch_id, _compute_next_state(anchored_df, prev_state_df), prev_state_df
            )

        run_concurrently(
            spark, lambda step: step(), [merge_changes, save_history_and_state]
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.finish_pending_merge()
        with files.temp_working_dir(spark, "batch") as staging_dir:
            counter = itertools.count()
            upsert_batch(
                batch_df,
                batch_id,
                lambda df: files.stage(df, f"{staging_dir}/{next(counter)}"),
            )

    return for_each_batch(records_df, process_batch, checkpoint_dir, trigger_interval)


def _find_unwritten_row(df: DataFrame, table_path: str, batch_id: int) -> Row | None:
    """Return a row of `df` that is missing from the table's earlier `batch=<id>` partitions, or None."""
    min_seq, max_seq = df.agg(F.min(SEQ_COL), F.max(SEQ_COL)).first()
    written_df = df.sparkSession.read.parquet(table_path).where(
        f"batch < {batch_id} AND {SEQ_COL} BETWEEN {min_seq} AND {max_seq}"
    )
    return df.join(written_df, [STATION_COL, SEQ_COL], "left_anti").first()


def start_exponential_features_stream(
    observations_df: DataFrame,
    table_path: str,
    checkpoint_dir: str,
    smoothing: ExponentialSmoothing = features.TRAINING.exponential,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that appends each observation's exponentially weighted means and deviations.

    Each batch writes its own partition. The table is append-only, so a late-arriving row fails its batch and stops
    the stream.
    """
    spark = observations_df.sparkSession
    state_store = StationState(spark, checkpoint_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        prev_state_df = state_store.before(batch_id)
        initial_state_df = (
            None if prev_state_df is None else prev_state_df.select(STATION_COL, STATE)
        )
        in_order_df, out_of_order_df = state_store.divide(batch_df, prev_state_df)
        if out_of_order_df is not None and (
            late_row := _find_unwritten_row(out_of_order_df, table_path, batch_id)
        ):
            raise ValueError(
                f"batch {batch_id} is out of order: {late_row} precedes rows that are already written"
            )
        smoothed_df = features.add_exponential(
            in_order_df, [SEQ_COL], smoothing, initial_state_df
        )
        written_df = files.stage(
            smoothed_df, f"{table_path}/batch={batch_id}", **_EMA_WRITE_OPTIONS
        )
        state_expr = f"{column_array_sql(smoothing.state_names)} AS {STATE}"
        state_store.save(
            batch_id,
            latest_rows(written_df, [SEQ_COL]).selectExpr(
                STATION_COL, "seq AS last_seq", state_expr
            ),
            prev_state_df,
        )

    return for_each_batch(
        observations_df.select(SEQ_COL, STATION_COL, *smoothing.columns),
        process_batch,
        checkpoint_dir,
        trigger_interval,
    )


def read_exponential_features(
    spark: SparkSession,
    table_path: str,
    smoothing: ExponentialSmoothing = features.TRAINING.exponential,
) -> DataFrame:
    """Read the table written by `start_exponential_features_stream`."""
    return spark.read.parquet(table_path).select(SEQ_COL, STATION_COL, *smoothing.names)
