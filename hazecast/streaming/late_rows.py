"""Backfill late-arriving readings into their series, at a cost independent of the series length.

A late reading affects only the imputed values between its nearest non-null neighbours. The `HistoryStore` index
identifies the segments that contain them, so only those are read and re-imputed, and only changed rows are written.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.functions import clock
from hazecast.operators import cleaning
from hazecast.operators.cleaning import AFTER_ANCHORS, BEFORE_ANCHORS
from hazecast.operators.gaps import POSITION
from hazecast.operators.ranking import latest_rows
from hazecast.operators.series import Series
from hazecast.schema import SEQ_COL, STATION_COL, TIME_COL
from hazecast.sources.keyed_table import DayPartitionedTable
from hazecast.streaming.history import (
    COLUMN_BITS,
    COLUMNS,
    SEGMENT_COL,
    HistoryStore,
    build_segment_index,
)

StageFn = Callable[[DataFrame], DataFrame]
# Sentinels that sort before and after all segment IDs.
_START, _END = -1, 1 << 62


def assign_segments(
    df: DataFrame, history: HistoryStore, index_df: DataFrame, stage: StageFn
) -> DataFrame:
    """Return the deduplicated observations not yet in the history, each with the segment that covers its `seq`."""
    segment_ends_df = (
        index_df.groupBy(STATION_COL, SEGMENT_COL)
        .agg(F.max("last_seq").alias(SEQ_COL))
        .withColumn("is_end", F.lit(True))
    )
    deduped_df = (
        cleaning.prepare_observations(df)
        .dropDuplicates([STATION_COL, SEQ_COL])
        .withColumn("is_end", F.lit(False))
    )
    series = Series.of(
        deduped_df.unionByName(segment_ends_df, allowMissingColumns=True),
        [SEQ_COL, "is_end"],
    )
    assigned_df = stage(
        series.with_nearest({}, {SEGMENT_COL: SEGMENT_COL})
        .result()
        .where("NOT is_end")
        .select(*COLUMNS)
    )
    return stage(
        assigned_df.join(
            history.rows_of(assigned_df, index_df), [STATION_COL, SEQ_COL], "left_anti"
        )
    )


def _add_neighbour_segments(index_df: DataFrame, late_df: DataFrame) -> DataFrame:
    """Return each segment with its `offset` in the series and, per column, the nearest other segments with a value.

    The preceding and following segments are in the `back` and `ahead` arrays. `late_known` is the non-null bitmask of
    the segment's late rows, if it has any.
    """
    late_index_df = build_segment_index(late_df).withColumn(
        "late_known", F.col("known")
    )
    aggs = [
        F.sum("n_rows").alias("n_rows"),
        *(F.bit_or(name).alias(name) for name in ("known", "late_known")),
    ]
    segments_df = (
        index_df.unionByName(late_index_df, allowMissingColumns=True)
        .groupBy(STATION_COL, SEGMENT_COL)
        .agg(*aggs)
    )
    # Pad each segment with a placeholder row on both sides, so the lookup in each direction skips the segment itself.
    padded_series = Series.of(
        segments_df.withColumn("side", F.expr("explode(array(-1, 0, 1))")),
        [SEGMENT_COL, "side"],
    )
    segment_exprs = {
        bit: f"if(side = 0 AND known & {bit} > 0, {SEGMENT_COL}, NULL)"
        for bit in COLUMN_BITS.values()
    }
    back_exprs, ahead_exprs = (
        {f"{direction}_{bit}": expr for bit, expr in segment_exprs.items()}
        for direction in ("back", "ahead")
    )
    neighbours_df = (
        padded_series.numbered("offset", "size", "if(side = 0, n_rows, 0)")
        .with_nearest(back_exprs, ahead_exprs)
        .result()
    )
    return neighbours_df.groupBy(STATION_COL, SEGMENT_COL, "known", "late_known").agg(
        F.min("offset").alias("offset"),
        F.expr("max(offset) = max(size) AS is_last"),
        F.min_by(F.array(*back_exprs), "side").alias("back"),
        F.max_by(F.array(*ahead_exprs), "side").alias("ahead"),
    )


def _affected_bound_exprs(direction: str, default_bound: int) -> list[str]:
    """Build one SQL expression per column for the farthest segment in `direction` that a segment's late rows affect.

    A new non-null value changes the gaps on both sides, up to the end of the series if there is no further value. A
    null only lengthens a gap, which matters only between two non-null values.
    """
    return [
        f"CASE WHEN late_known & {bit} > 0 THEN coalesce({direction}[{i}], {default_bound}) "
        f"WHEN known & {bit} > 0 OR (back[{i}] IS NOT NULL AND ahead[{i}] IS NOT NULL) THEN {direction}[{i}] END"
        for i, bit in enumerate(COLUMN_BITS.values())
    ]


def _select_segments_to_read(segments_df: DataFrame) -> DataFrame:
    """Select the segments affected by late rows, flagged `is_affected`, and the segments that anchor their gaps.

    The last segment of each series and its anchors are also included, since the next batch resumes from them.
    """
    start_expr = (
        f"least({SEGMENT_COL}, {', '.join(_affected_bound_exprs('back', _START))})"
    )
    end_expr = f"greatest({SEGMENT_COL}, {', '.join(_affected_bound_exprs('ahead', _END))}) + 1"
    bounds_expr = f"stack(2, {start_expr}, 1, {end_expr}, -1) AS ({SEGMENT_COL}, step)"
    deltas_df = segments_df.where("late_known IS NOT NULL").selectExpr(
        STATION_COL, bounds_expr
    )
    deltas_df = deltas_df.groupBy(STATION_COL, SEGMENT_COL).agg(
        F.sum("step").alias("step")
    )
    delta_series = Series.of(
        segments_df.join(deltas_df, [STATION_COL, SEGMENT_COL], "full").fillna(
            {"step": 0}
        ),
        [SEGMENT_COL],
    )
    flagged_df = (
        delta_series.with_totals({"n_open": "step"})
        .result()
        .withColumn("is_affected", F.expr("n_open + step > 0"))
    )
    required_segment = F.explode(
        F.array_distinct(F.concat(F.array(SEGMENT_COL), "back", "ahead"))
    ).alias("needed")
    exploded_df = flagged_df.where(
        "offset IS NOT NULL AND (is_affected OR is_last)"
    ).select("*", required_segment)
    is_affected = F.expr(
        f"bool_or(is_affected AND needed = {SEGMENT_COL}) AS is_affected"
    )
    required_df = (
        exploded_df.groupBy(STATION_COL, "needed")
        .agg(is_affected)
        .withColumnRenamed("needed", SEGMENT_COL)
    )
    return required_df.join(
        segments_df.select(STATION_COL, SEGMENT_COL, "offset"),
        [STATION_COL, SEGMENT_COL],
    )


def find_span_anchors(
    late_df: DataFrame, history: HistoryStore, index_df: DataFrame, stage: StageFn
) -> DataFrame:
    """Compute the relevant subset of `cleaning.find_anchors` for series that include late rows from `assign_segments`.

    The anchors are only guaranteed to be correct for rows flagged `is_affected` and for the last row of each series.
    """
    segments_df = stage(
        _select_segments_to_read(stage(_add_neighbour_segments(index_df, late_df)))
    )
    readings_df = (
        history.rows_of(segments_df, index_df)
        .unionByName(late_df)
        .join(segments_df, [STATION_COL, SEGMENT_COL])
    )
    numbered_df = (
        Series.of(readings_df, [SEQ_COL], keys=[STATION_COL, SEGMENT_COL])
        .numbered("place")
        .result()
    )
    positioned_df = stage(
        numbered_df.withColumn(POSITION, F.col("offset") + F.col("place"))
    )
    return stage(
        Series.of(positioned_df, [SEQ_COL])
        .with_nearest(BEFORE_ANCHORS, AFTER_ANCHORS)
        .result()
    )


def compute_upsert_rows(
    table: DayPartitionedTable, anchored_df: DataFrame, stage: StageFn
) -> DataFrame:
    """Return the new and changed rows, keeping the latest per station and hour among re-imputed and existing rows."""
    imputed_df = stage(
        cleaning.filter_valid_event_time(
            cleaning.fill_from_anchors(anchored_df.where("is_affected"))
        )
    )
    days = [
        day
        for (day,) in imputed_df.select(clock.utc_date(TIME_COL)).distinct().collect()
    ]
    existing_df = stage(
        table.read_days(days).join(imputed_df, [STATION_COL, TIME_COL], "left_semi")
    )
    # Re-imputing an existing row can move it to another hour, because missing timestamps are forward-filled.
    conflicting_df = existing_df.join(imputed_df, [STATION_COL, SEQ_COL], "left_anti")
    candidates_df = conflicting_df.unionByName(imputed_df.select(*existing_df.columns))
    return (
        latest_rows(candidates_df, [SEQ_COL], keys=[STATION_COL, TIME_COL])
        .select(*existing_df.columns)
        .subtract(existing_df)
    )
