"""Time-series features and the presets that combine them.

Lag and window lengths are measured in rows, not hours: `co_lag_24h` is the value 24 rows earlier, regardless of time
gaps. Series are partitioned by station unless other `keys` are given.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.functions import clock, derived
from hazecast.functions.numeric import replace_non_finite, column_array_sql
from hazecast.operators.exponential import STATE, ExponentialSmoothing
from hazecast.operators.gaps import EdgeFill
from hazecast.operators.rolling import Rolling
from hazecast.operators.series import (
    BLOCK,
    BY_STATION,
    Series,
    distinct_column_names,
    time_order_columns,
    with_composite_key,
)
from hazecast.schema import (
    AQI_COL,
    CALENDAR_COLUMNS,
    FEATURES,
    POLLUTANTS,
    SENSOR_COLUMNS,
    STATION_COL,
    TIME_COL,
)


@dataclass(frozen=True)
class Lags:
    """Lag features: each column's value at the given row offsets."""

    columns: Sequence[str]
    lengths: Sequence[int]

    @property
    def history(self) -> int:
        return max(self.lengths)

    @property
    def suffixes(self) -> list[str]:
        return [f"lag_{length}h" for length in self.lengths]

    @property
    def names(self) -> list[str]:
        return list(self.formulas(""))

    def formulas(self, over_clause: str) -> dict[str, str]:
        return {
            f"{c}_lag_{length}h": f"lag(`{c}`, {length}) {over_clause}"
            for length in self.lengths
            for c in self.columns
        }


@dataclass(frozen=True)
class RateChanges:
    """Signed and absolute differences from the previous row; 0 where either value is missing."""

    columns: Sequence[str]
    history = 1

    @property
    def names(self) -> list[str]:
        return list(self.formulas(""))

    def formulas(self, over_clause: str) -> dict[str, str]:
        exprs = {}
        for column in self.columns:
            diff_sql = f"coalesce(`{column}` - lag(`{column}`, 1) {over_clause}, 0)"
            exprs |= {
                f"{column}_rate_change": diff_sql,
                f"{column}_rate_change_abs": f"abs({diff_sql})",
            }
        return exprs


@dataclass(frozen=True)
class Preset:
    """Configuration for a wide feature table. Unused feature groups have no columns."""

    lags: Lags
    rolling: Rolling
    interactions: Mapping[str, str]
    rates: RateChanges = RateChanges(())
    exponential: ExponentialSmoothing = ExponentialSmoothing((), ())

    @property
    def names(self) -> list[str]:
        return [
            *FEATURES,
            *self.lags.names,
            *self.rolling.names,
            *derived.CALENDAR_FEATURES,
            *self.interactions,
            *self.rates.names,
            *self.exponential.names,
        ]


# TRAINING has 351 features, none derived from a label. SERVING has the 143 features used by the forecast service.
TRAINING = Preset(
    Lags(POLLUTANTS, (1, 2, 3, 6, 12, 18, 24, 48)),
    Rolling(POLLUTANTS, (3, 6, 12, 24, 48, 72)),
    derived.INTERACTIONS,
    RateChanges(("co", "no", "no2", "o3")),
    ExponentialSmoothing(("pm2_5", "pm10", "o3", "no2", "co"), (3, 6, 12, 24, 48)),
)
SERVING = Preset(
    Lags((*POLLUTANTS, AQI_COL), (1, 3, 6, 12, 24)),
    Rolling(POLLUTANTS, (3, 6, 12, 24), ("mean", "std")),
    derived.BASIC_INTERACTIONS,
)
PRESETS = {"training": TRAINING, "serving": SERVING}
# Preset name recorded by models that use only the 22 raw features.
RAW = "raw"


def get_feature_names(preset_name: str) -> list[str]:
    """Return the ordered feature names of the given preset."""
    return list(FEATURES) if preset_name == RAW else PRESETS[preset_name].names


def add_windowed(
    df: DataFrame,
    order_by: Sequence[str],
    feature_group: Lags | RateChanges,
    keys: Sequence[str] = BY_STATION,
) -> DataFrame:
    """Add a feature group's columns, treating non-finite inputs as null."""
    series = (
        Series.of(
            replace_non_finite(df, feature_group.columns),
            order_by,
            feature_group.history,
            keys,
        )
        .with_history()
        .on_all_cores()
    )
    return series.with_columns(feature_group.formulas(series.over())).result()


def add_rolling(
    df: DataFrame,
    order_by: Sequence[str],
    rolling: Rolling,
    keys: Sequence[str] = BY_STATION,
) -> DataFrame:
    """Return the key and ordering columns with the rolling statistics."""
    values_df = replace_non_finite(
        df.select(distinct_column_names(keys, order_by, rolling.columns)),
        rolling.columns,
    )
    series = (
        Series.of(values_df, order_by, rolling.history, keys)
        .with_history()
        .on_all_cores()
    )
    return series.scan([rolling], distinct_column_names(keys, order_by, rolling.names))


def add_exponential(
    df: DataFrame,
    order_by: Sequence[str],
    smoothing: ExponentialSmoothing,
    prior_state_df: DataFrame | None = None,
    keys: Sequence[str] = BY_STATION,
) -> DataFrame:
    """Return the key and ordering columns with `smoothing.state_names`, resuming from `prior_state_df` if given."""
    values_df = replace_non_finite(
        df.select(distinct_column_names(keys, order_by, smoothing.columns)),
        smoothing.columns,
    )
    series = Series.of(values_df, order_by, keys=keys)
    seeds_df = smoothing.seeds(
        series,
        (
            None
            if prior_state_df is None
            else with_composite_key(prior_state_df, keys)[0].select(series.key, STATE)
        ),
    )
    seeded_series = series if seeds_df is None else series.with_seeds(seeds_df)
    return seeded_series.on_all_cores().scan(
        [smoothing], distinct_column_names(keys, order_by, smoothing.state_names)
    )


def unpivot_by_pollutant(df: DataFrame, feature_group: Lags | Rolling) -> DataFrame:
    """Unpivot a feature group's wide columns into one row per input row and `pollutant`."""
    column_groups = [
        f"({', '.join(f'{name}_{suffix}' for suffix in feature_group.suffixes)}) AS `{name}`"
        for name in feature_group.columns
    ]
    unpivot_sql = f"UNPIVOT INCLUDE NULLS (({', '.join(feature_group.suffixes)}) FOR pollutant IN ({', '.join(column_groups)}))"
    return df.sparkSession.sql(f"SELECT * FROM {{rows}} {unpivot_sql}", rows=df)


def build(
    df: DataFrame,
    preset: Preset,
    labels: Sequence[str] = (),
    keep: Sequence[str] = (),
    keys: Sequence[str] = BY_STATION,
) -> DataFrame:
    """Compute a preset's features (or only those in `keep`) for every station and hour, using a single shuffle.

    Features are computed before imputation. Nulls in the features and `labels` are then backfilled within each series,
    falling back to a forward fill and finally to 0.
    """
    value_cols = distinct_column_names(SENSOR_COLUMNS, preset.lags.columns, labels)
    id_cols = distinct_column_names(keys, [STATION_COL, TIME_COL])
    values_df = replace_non_finite(
        df.select(distinct_column_names(id_cols, CALENDAR_COLUMNS, value_cols)),
        value_cols,
    )
    values_df = values_df.withColumns(
        {
            name: F.coalesce(name, expr)
            for name, expr in clock.calendar_columns(TIME_COL).items()
        }
    )
    series = Series.of(
        values_df,
        time_order_columns(keys),
        max(preset.lags.history, preset.rolling.history),
        keys,
    )
    steps = (
        [preset.rolling, preset.exponential]
        if preset.exponential.columns
        else [preset.rolling]
    )
    output_cols = [*(keep or preset.names), *labels]
    fill_step = EdgeFill(
        [
            name
            for name in output_cols
            if name not in (*CALENDAR_COLUMNS, *derived.CALENDAR_FEATURES)
        ]
    )

    def with_sql_features(seeds_df: DataFrame | None) -> Series:
        prepared_series = (
            series.with_history()
            if seeds_df is None
            else series.with_history().with_seeds(seeds_df)
        )
        window_exprs = preset.lags.formulas(series.over()) | preset.rates.formulas(
            series.over()
        )
        row_exprs = {**derived.CALENDAR_FEATURES, **preset.interactions}
        return (
            prepared_series.on_all_cores()
            .with_columns(window_exprs)
            .with_columns(row_exprs)
        )

    seeds_df = None
    if series.is_split:
        ema_seeds_df = (
            preset.exponential.seeds(series) if preset.exponential.columns else None
        )
        fill_seeds_df = fill_step.seeds(with_sql_features(ema_seeds_df), steps)
        seeds_df = (
            fill_seeds_df
            if ema_seeds_df is None
            else fill_seeds_df.join(ema_seeds_df, [series.key, BLOCK])
        )
    return with_sql_features(seeds_df).scan(
        [*steps, fill_step], distinct_column_names(id_cols, output_cols)
    )


def pack_feature_arrays(features_df: DataFrame, preset: Preset) -> DataFrame:
    """Pack the lag, rolling and EMA features into array columns, which are easier to store and browse."""
    feature_groups = {
        "lag_values": preset.lags,
        "rolling_values": preset.rolling,
        "ema_values": preset.exponential,
    }
    select_exprs = {name: f"`{name}`" for name in preset.names}
    for alias, group in feature_groups.items():
        select_exprs |= dict.fromkeys(
            group.names, f"{column_array_sql(group.names)} AS {alias}"
        )
    return features_df.selectExpr(
        STATION_COL, TIME_COL, *dict.fromkeys(select_exprs.values())
    )
