"""Clean and impute flattened observations and convert them to feature table rows."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.functions import aqi, clock
from hazecast.functions.numeric import replace_non_finite
from hazecast.operators.gaps import POSITION, anchor_expressions, interpolation_sql
from hazecast.operators.ranking import latest_rows
from hazecast.operators.series import Series
from hazecast.operators.skew import salted_join
from hazecast.schema import (
    AQI_COL,
    CALENDAR_COLUMNS,
    FEATURE_TABLE_COLUMNS,
    MEASURE_COLUMNS,
    OBSERVED_COLUMNS,
    SEQ_COL,
    STATION_COL,
    TIME_COL,
    VALUE_COLUMNS,
)

RAIN = "precipitation"
RADIATION = "shortwave_radiation"
EVAPORATION = "et0_fao_evapotranspiration"
# Radiation below this threshold (W/m^2) is treated as night.
NIGHT_RADIATION = 1.0

# Dates and compass bearings cannot be meaningfully interpolated, so these columns are forward-filled.
FORWARD_FILLED = (*CALENDAR_COLUMNS, "wind_direction_10m")
INTERPOLATED = tuple(
    name for name in MEASURE_COLUMNS if name not in (*FORWARD_FILLED, RAIN, RADIATION)
)
BEFORE_ANCHORS = anchor_expressions(INTERPOLATED, "before") | {
    f"before_{name}": f"`{name}`" for name in FORWARD_FILLED
}
AFTER_ANCHORS = anchor_expressions(INTERPOLATED, "after")


def require_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select exactly `columns`, raising a `ValueError` that lists any that are missing."""
    missing_cols = [name for name in columns if name not in df.columns]
    if missing_cols:
        raise ValueError(f"the table lacks the columns: {', '.join(missing_cols)}")
    return df.select(*columns)


def drop_incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the rows in which all of the numeric `columns` are finite."""
    return df.where(
        " AND ".join(
            f"`{c}` > double('-inf') AND `{c}` < double('inf')" for c in columns
        )
    )


def apply_weather_rules(df: DataFrame) -> DataFrame:
    """Fill null precipitation with 0, and set radiation and evaporation to 0 at night or where radiation is null."""
    is_day = F.col(RADIATION) >= NIGHT_RADIATION
    zero_at_night = {
        name: F.when(is_day, F.col(name)).otherwise(0.0)
        for name in (RADIATION, EVAPORATION)
    }
    return df.withColumns({RAIN: F.coalesce(RAIN, F.lit(0.0)), **zero_at_night})


def prepare_observations(observations_df: DataFrame) -> DataFrame:
    """Apply the row-level cleaning rules, leaving the remaining gaps as null."""
    return apply_weather_rules(
        replace_non_finite(
            require_columns(observations_df, (SEQ_COL, STATION_COL, *OBSERVED_COLUMNS)),
            MEASURE_COLUMNS,
        )
    )


def find_anchors(
    observations_df: DataFrame, state_df: DataFrame | None = None
) -> DataFrame:
    """Number each station's rows in arrival order and add the nearest known values as `BEFORE_ANCHORS` and `AFTER_ANCHORS`.

    Pass `state_df` to resume earlier series. It holds each station's `n_rows` so far and its last row's `BEFORE_ANCHORS`.
    """
    series = Series.of(prepare_observations(observations_df), [SEQ_COL])
    anchored_df = (
        series.numbered(POSITION).with_nearest(BEFORE_ANCHORS, AFTER_ANCHORS).result()
    )
    if state_df is None:
        return anchored_df

    previous_df = state_df.selectExpr(
        STATION_COL,
        "n_rows",
        *[f"{name} AS _earlier_{name}" for name in BEFORE_ANCHORS],
    )
    position_cols = [
        POSITION,
        *[name for name in (*BEFORE_ANCHORS, *AFTER_ANCHORS) if name.endswith("_at")],
    ]
    return (
        salted_join(
            anchored_df,
            previous_df,
            [STATION_COL],
            [SEQ_COL] if series.is_split else [],
            "left",
        )
        .withColumns(
            {name: F.expr(f"{name} + coalesce(n_rows, 0)") for name in position_cols}
        )
        .withColumns(
            {name: F.coalesce(name, f"_earlier_{name}") for name in BEFORE_ANCHORS}
        )
        .select(*anchored_df.columns)
    )


def fill_from_anchors(anchored_df: DataFrame) -> DataFrame:
    """Interpolate or forward-fill the gaps in the output of `find_anchors` and add the calculated AQI."""
    fill_exprs = {name: interpolation_sql(name) for name in INTERPOLATED} | {
        name: f"before_{name}" for name in FORWARD_FILLED
    }
    select_exprs = [
        f"{fill_exprs[name]} AS `{name}`" if name in fill_exprs else name
        for name in OBSERVED_COLUMNS
    ]
    return anchored_df.selectExpr(
        SEQ_COL, STATION_COL, POSITION, *select_exprs
    ).withColumn(AQI_COL, aqi.calculated_aqi())


def impute_observations(observations_df: DataFrame) -> DataFrame:
    """Impute each station's missing values in arrival order, and add the row index and calculated AQI.

    Observed values are left unchanged, even if implausible, unless `apply_weather_rules` overrides them.
    """
    return fill_from_anchors(find_anchors(observations_df))


def with_event_time(df: DataFrame) -> DataFrame:
    """Add `event_timestamp` if absent, deriving it from an epoch `timestamp` or, failing that, the calendar columns."""
    if TIME_COL in df.columns:
        return df
    if "timestamp" in df.columns:
        return df.withColumn(
            TIME_COL, clock.from_epoch(F.col("timestamp").cast("double"))
        )
    require_columns(df, CALENDAR_COLUMNS[:3])
    return df.withColumn(
        TIME_COL, clock.from_calendar("hour" if "hour" in df.columns else 0)
    )


def filter_valid_event_time(df: DataFrame) -> DataFrame:
    """Add the event time and drop the rows where it is null."""
    return with_event_time(df).where(F.col(TIME_COL).isNotNull())


def to_feature_rows(
    cleaned_df: DataFrame, run_time: datetime, keep: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate to one feature table row per station and valid hour, keeping the entire row that arrived last."""
    latest_df = latest_rows(
        filter_valid_event_time(cleaned_df), [SEQ_COL], keys=[STATION_COL, TIME_COL]
    )
    return (
        replace_non_finite(latest_df, VALUE_COLUMNS)
        .withColumn("created", clock.timestamp_literal(run_time))
        .select(*FEATURE_TABLE_COLUMNS, *keep)
    )
