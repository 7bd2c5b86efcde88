"""DuckDB reference SQL for the feature queries."""

from collections.abc import Iterable

from hazecast.plans.quality_sql import fill_edges_sql
from hazecast.plans.shared_sql import (
    STATION_TIME_WINDOW,
    FEATURE_ROWS,
    INTERPOLATE_TEMPLATE,
    OBSERVATIONS,
    fill_windows_sql,
    expand_template,
    quote_columns,
    add_timestamp_sql,
)
from hazecast.schema import FEATURES, POLLUTANTS

_TIMESTAMPED_OBSERVATIONS = add_timestamp_sql(OBSERVATIONS)
_TIME_SEQ_WINDOW = "PARTITION BY station_id ORDER BY event_timestamp, seq"
_LAGS = (1, 2, 3, 6, 12, 18, 24, 48)
_WINDOW_SIZES = (3, 6, 12, 24, 48, 72)
_ROLLING_STAT_TEMPLATES = {
    "mean": "avg({}) OVER ({})",
    "std": "coalesce(stddev_samp({}) OVER ({}), 0)",
    "min": "min({}) OVER ({})",
    "max": "max({}) OVER ({})",
}
_EMA_SPECS = {
    f"{c}_ema_{span}h": (c, span)
    for c in ("pm2_5", "pm10", "o3", "no2", "co")
    for span in (3, 6, 12, 24, 48)
}
_EMA_COLUMNS = [name + suffix for name in _EMA_SPECS for suffix in ("", "_std")]
_BASIC_INTERACTION_EXPRS = {
    "temp_humidity_interaction": "temperature_2m * relative_humidity_2m",
    "wind_x": "wind_speed_10m * cos(wind_direction_10m * pi() / 180)",
    "wind_y": "wind_speed_10m * sin(wind_direction_10m * pi() / 180)",
    "pm2_5_pm10_ratio": "pm2_5 / nullif(pm10 + 1e-6, 0)",
}
_INTERACTION_EXPRS = _BASIC_INTERACTION_EXPRS | {
    "pm2_5_temp_interaction": "pm2_5 * temperature_2m",
    "pm10_wind_interaction": "pm10 * wind_speed_10m",
    "o3_temp_interaction": "o3 * temperature_2m",
}
_RATE_CHANGE_EXPRS = {
    f"{c}_rate_change{suffix}": f'{func}(coalesce("{c}" - lag("{c}") OVER series, 0))'
    for c in ("co", "no", "no2", "o3")
    for suffix, func in (("", ""), ("_abs", "abs"))
}


def alias_exprs(exprs: dict[str, str]) -> str:
    return ", ".join(f"{expr} AS {name}" for name, expr in exprs.items())


def build_calendar_exprs(time_expr: str) -> dict[str, str]:
    def encode_cyclical(name: str, date_part: str, period: float) -> dict[str, str]:
        return {
            f"{name}_{func}": f"{func}(2 * pi() * {date_part}({time_expr}) / {period})"
            for func in ("sin", "cos")
        }

    return {
        **encode_cyclical("hour", "hour", 24),
        **encode_cyclical("month", "month", 12),
        "day_of_year": f"dayofyear({time_expr})::INT",
        **encode_cyclical("day_of_year", "dayofyear", 365.25),
        "is_weekend": f"(isodow({time_expr}) >= 6)::INT",
    }


def _build_lag_exprs(columns: Iterable[str], lags: Iterable[int]) -> dict[str, str]:
    return {
        f"{c}_lag_{k}h": f'lag("{c}", {k}) OVER series' for k in lags for c in columns
    }


def _build_rolling_exprs(
    columns: Iterable[str], window_sizes: Iterable[int], statistics: Iterable[str]
) -> dict[str, str]:
    return {
        f"{c}_rolling_{name}_{k}h": _ROLLING_STAT_TEMPLATES[name].format(
            f'"{c}"', f"series ROWS {k - 1} PRECEDING"
        )
        for k in window_sizes
        for c in columns
        for name in statistics
    }


def _per_pollutant_sql(exprs: dict[str, str]) -> str:
    return f"""
        SELECT seq, pollutant, station_id, event_timestamp,
            {alias_exprs({name.removeprefix("level_"): expr for name, expr in exprs.items()})}
        FROM (
            SELECT *, unnest({list(POLLUTANTS)}) AS pollutant, unnest([{quote_columns(POLLUTANTS)}]) AS level FROM {_TIMESTAMPED_OBSERVATIONS})
        WINDOW series AS (PARTITION BY station_id, pollutant ORDER BY event_timestamp, seq)"""


def ema_features_sql(source: str, select_cols: str, order_by: str) -> str:
    """Build a recursive CTE for the EMA features that updates the mean, variance and sum of squared weights row by row."""
    update_exprs = {}
    output_exprs = {}
    for mean_col, (x, span) in _EMA_SPECS.items():
        alpha = f"(2 / {span + 1})"
        variance_col = f"{mean_col}_variance"
        sq_weights_col = f"{mean_col}_squares"
        for name, initial_value, next_value in (
            (mean_col, x, f"{mean_col} + {alpha} * ({x} - {mean_col})"),
            (
                variance_col,
                "0",
                f"(1 - {alpha}) * ({variance_col} + {alpha} * ({x} - {mean_col}) ** 2)",
            ),
            (
                sq_weights_col,
                "1",
                f"(1 - {alpha}) ** 2 * {sq_weights_col} + {alpha} ** 2",
            ),
        ):
            update_exprs[name] = (
                f"CASE WHEN {x} IS NULL THEN {name} WHEN {name} IS NULL THEN {initial_value} ELSE {next_value} END"
            )
        output_exprs |= {
            mean_col: mean_col,
            f"{mean_col}_std": f"if({sq_weights_col} < 1, sqrt({variance_col} / (1 - {sq_weights_col})), 0)",
        }
    return f"""
        WITH RECURSIVE numbered AS MATERIALIZED (
            SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY {order_by}) AS place FROM {source}),
        states(station_id, place, {", ".join(update_exprs)}) AS (
            SELECT DISTINCT station_id, 0::BIGINT, {", ".join("NULL::DOUBLE" for _ in update_exprs)} FROM numbered
            UNION ALL
            SELECT numbered.station_id, numbered.place, {", ".join(update_exprs.values())}
            FROM states JOIN numbered ON numbered.station_id = states.station_id AND numbered.place = states.place + 1)
        SELECT {select_cols}, {alias_exprs(output_exprs)} FROM numbered JOIN states USING (station_id, place)"""


def _build_features_sql(
    source: str, exprs: dict[str, str], precomputed_cols: Iterable[str] = ()
) -> str:
    unfilled_sql = f"(SELECT *, {alias_exprs(exprs)} FROM {source} WINDOW series AS ({STATION_TIME_WINDOW}))"
    filled_sql = fill_edges_sql(
        unfilled_sql,
        "station_id, event_timestamp",
        [*FEATURES, *exprs, *precomputed_cols],
        "event_timestamp",
    )
    return f"({filled_sql})"


_CALENDAR_EXPRS = build_calendar_exprs("event_timestamp")
_SERVING_LAG_EXPRS = _build_lag_exprs(
    (*POLLUTANTS, "calculated_aqi"), (1, 3, 6, 12, 24)
)
_SERVING_ROLLING_EXPRS = _build_rolling_exprs(
    POLLUTANTS, (3, 6, 12, 24), ("mean", "std")
)
_SERVING_EXPRS = (
    _SERVING_LAG_EXPRS
    | _SERVING_ROLLING_EXPRS
    | _CALENDAR_EXPRS
    | _BASIC_INTERACTION_EXPRS
)
_TRAINING_LAG_EXPRS = _build_lag_exprs(POLLUTANTS, _LAGS)
_TRAINING_ROLLING_EXPRS = _build_rolling_exprs(
    POLLUTANTS, _WINDOW_SIZES, _ROLLING_STAT_TEMPLATES
)
_TRAINING_EXPRS = (
    _TRAINING_LAG_EXPRS
    | _TRAINING_ROLLING_EXPRS
    | _CALENDAR_EXPRS
    | _INTERACTION_EXPRS
    | _RATE_CHANGE_EXPRS
)
_FEATURE_ROWS_WITH_EMA = f"""{FEATURE_ROWS} JOIN ({ema_features_sql(FEATURE_ROWS, "station_id, event_timestamp", "event_timestamp")})
    USING (station_id, event_timestamp)"""
SERVING_FEATURE_NAMES = (*FEATURES, *_SERVING_EXPRS)


def serving_features_sql(source: str) -> str:
    return _build_features_sql(source, _SERVING_EXPRS)


LAG_FEATURES = _per_pollutant_sql(_build_lag_exprs(["level"], _LAGS))

ROLLING_FEATURES = _per_pollutant_sql(
    _build_rolling_exprs(["level"], _WINDOW_SIZES, _ROLLING_STAT_TEMPLATES)
)

RATE_CHANGE_FEATURES = f"""
    SELECT seq, station_id, event_timestamp, {alias_exprs(_RATE_CHANGE_EXPRS)} FROM {_TIMESTAMPED_OBSERVATIONS} WINDOW series AS ({_TIME_SEQ_WINDOW})"""

EXPONENTIAL_FEATURES = ema_features_sql(
    _TIMESTAMPED_OBSERVATIONS,
    "seq, station_id, event_timestamp",
    "event_timestamp, seq",
)

CALENDAR_FEATURES = f"SELECT seq, station_id, event_timestamp, {alias_exprs(_CALENDAR_EXPRS)} FROM {_TIMESTAMPED_OBSERVATIONS}"

INTERACTION_FEATURES = (
    f"SELECT seq, station_id, {alias_exprs(_INTERACTION_EXPRS)} FROM {OBSERVATIONS}"
)

TRAINING_FEATURE_TABLE = f"""
    SELECT station_id, event_timestamp, {quote_columns(FEATURES)}, [{quote_columns(_TRAINING_LAG_EXPRS)}] AS lag_values,
        [{quote_columns(_TRAINING_ROLLING_EXPRS)}] AS rolling_values, {quote_columns(_CALENDAR_EXPRS | _INTERACTION_EXPRS | _RATE_CHANGE_EXPRS)},
        [{quote_columns(_EMA_COLUMNS)}] AS ema_values
    FROM {_build_features_sql(_FEATURE_ROWS_WITH_EMA, _TRAINING_EXPRS, _EMA_COLUMNS)}"""

SERVING_FEATURE_TABLE = f"""
    SELECT station_id, event_timestamp, {quote_columns(FEATURES)}, [{quote_columns(_SERVING_LAG_EXPRS)}] AS lag_values,
        [{quote_columns(_SERVING_ROLLING_EXPRS)}] AS rolling_values, {quote_columns(_CALENDAR_EXPRS | _BASIC_INTERACTION_EXPRS)}
    FROM {serving_features_sql(FEATURE_ROWS)}"""

CITY_DUST_SERIES = f"""
    WITH numbered AS (
        SELECT *, row_number() OVER (PARTITION BY city, year ORDER BY event_timestamp, seq) - 1 AS row_index
        FROM {_TIMESTAMPED_OBSERVATIONS} LEFT JOIN (SELECT station_id, nullif(trim(city, ' '), '') AS city FROM stations)
            USING (station_id)),
    filled AS (
        SELECT city, year, seq, station_id, event_timestamp, {expand_template(INTERPOLATE_TEMPLATE, ("pm2_5", "pm10"))}, row_index
        FROM numbered {fill_windows_sql("row_index", "city, year")})
    SELECT *, {expand_template("lag(pm2_5, @) OVER series AS pm2_5_lag_@h, lag(pm10, @) OVER series AS pm10_lag_@h", (1, 24))}
    FROM filled WINDOW series AS (PARTITION BY city, year ORDER BY row_index)"""
