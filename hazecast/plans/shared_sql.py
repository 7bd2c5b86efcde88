"""Building blocks of the DuckDB SQL that the tests compare the queries with.

The SQL states each result in the most direct way, with windows over whole stations. Its times are zoneless UTC.
"""

from collections.abc import Iterable

from hazecast.functions.health import AQI_CATEGORIES
from hazecast.schema import CALENDAR_COLUMNS, FEATURES, MEASURE_COLUMNS

AS_OF = "TIMESTAMP '2025-04-25 12:00'"
RUN_TIME = "TIMESTAMP '2025-04-26 00:00'"
STATION_TIME_WINDOW = "PARTITION BY station_id ORDER BY event_timestamp"

# The index bands as (low, high, bottom, top), restated here so that a slip in either copy shows.
PM2_5_BREAKPOINTS = (
    (0, 12.0, 0, 50),
    (12.1, 35.4, 51, 100),
    (35.5, 55.4, 101, 150),
    (55.5, 150.4, 151, 200),
    (150.5, 250.4, 201, 300),
    (250.5, 350.4, 301, 400),
    (350.5, 500.4, 401, 500),
)
PM10_BREAKPOINTS = (
    (0, 54, 0, 50),
    (55, 154, 51, 100),
    (155, 254, 101, 150),
    (255, 354, 151, 200),
    (355, 424, 201, 300),
    (425, 504, 301, 400),
    (505, 604, 401, 500),
)
AQI_POLLUTANTS = ("pm2_5", "pm10", "no2", "o3", "so2", "co")


def expand_template(template: str, names: Iterable, separator: str = ", ") -> str:
    """`template` once per name, which stands in for `@`."""
    return separator.join(template.replace("@", str(name)) for name in names)


def quote_columns(names: Iterable[str]) -> str:
    return expand_template('"@"', names)


def finite_or_null_sql(value: str) -> str:
    return f"CASE WHEN isfinite({value}) THEN ({value})::DOUBLE END"


def to_utc_sql(time: str) -> str:
    return f"make_timestamp(epoch_us({time}))"


def round_to_tenths_sql(value: str) -> str:
    scaled = f"(({value}) * 10)"
    is_tie = f"abs({scaled} - floor({scaled}) - 0.5) <= 1e-8"
    return f"(CASE WHEN {is_tie} THEN 2 * round((floor({scaled}) + 0.5) / 2) ELSE round({scaled}) END / 10)"


def level(value: str, field: str = "category") -> str:
    bounds = ("50", "100", "150", "200", "300", "'inf'::DOUBLE")
    cases = " ".join(
        f"WHEN {value} <= {up_to} THEN {getattr(found, field)!r}"
        for up_to, found in zip(bounds, AQI_CATEGORIES)
    )
    return f"CASE {cases} END"


def _interpolate_band_sql(
    value: str, low: float, high: float, bottom: int, top: int
) -> str:
    return f"({top} - {bottom}) / ({high}::DOUBLE - {low}::DOUBLE) * ({value} - {low}::DOUBLE) + {bottom}"


def sub_index_sql(value: str, rounded: bool = True) -> str:
    cases = " ".join(
        f"WHEN {value} BETWEEN {band[0]} AND {band[1]} THEN {_interpolate_band_sql(value, *band)}"
        for band in PM2_5_BREAKPOINTS
    )
    return f"round_even(CASE {cases} END, 0)" if rounded else f"CASE {cases} END"


def live_sub_index_sql(value: str, bands: tuple) -> str:
    cases = " ".join(
        f"WHEN {value} <= {band[1]} THEN {_interpolate_band_sql(value, *band)}"
        for band in bands
    )
    return f"CASE {cases} ELSE {_interpolate_band_sql(value, *bands[-1])} END"


def add_timestamp_sql(rows: str) -> str:
    return f"""(
        SELECT *, try(make_timestamp(year, month, day, hour, 0, 0)) AS event_timestamp FROM {rows}
        WHERE year BETWEEN 1 AND 9999 AND hour BETWEEN 0 AND 23 AND event_timestamp IS NOT NULL)"""


def split(rows: str) -> str:
    return f"""(
        SELECT *, row_number() OVER ({STATION_TIME_WINDOW}) - 1 AS row_no, count(*) OVER (PARTITION BY station_id) AS n,
            CASE WHEN row_no < floor(0.7::DOUBLE * n) THEN 'train'
                 WHEN row_no < floor(0.85::DOUBLE * n) THEN 'validation' ELSE 'test' END AS split_name
        FROM {rows})"""


def fill_windows_sql(order: str, keys: str = "station_id") -> str:
    """The windows that `CARRIED`, `INTERPOLATED` and `EDGE_FILLED` refer to."""
    return f"""
        WINDOW earlier AS (PARTITION BY {keys} ORDER BY {order} ROWS UNBOUNDED PRECEDING),
            later AS (PARTITION BY {keys} ORDER BY {order} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"""


def scores(
    rows: str, keys: str, models: str, features: Iterable[str] = FEATURES
) -> str:
    """The `score` of each stored model that satisfies `models`, for each of `rows`."""
    value = f"""CASE term.feature {expand_template('''WHEN '@' THEN "@"::DOUBLE''', features, " ")} END"""
    return f"""(
        SELECT model_name, list_order, {keys},
            any_value(intercept) + sum(term.weight * (coalesce({value}, 0) - term.center) / term.scale) AS score
        FROM {rows}, (SELECT *, unnest(terms) AS term FROM stored_models WHERE {models})
        GROUP BY ALL)"""


_ANCHOR_TEMPLATES = ('"@"', 'CASE WHEN "@" IS NOT NULL THEN row_index END')
_A, _I = (f"last_value({part} IGNORE NULLS) OVER earlier" for part in _ANCHOR_TEMPLATES)
_B, _J = (f"first_value({part} IGNORE NULLS) OVER later" for part in _ANCHOR_TEMPLATES)
FORWARD_FILL_TEMPLATE = f'{_A} AS "@"'
INTERPOLATE_TEMPLATE = f'coalesce("@", ({_B} - {_A}) / ({_J} - {_I}) * (row_index - {_I}) + {_A}, {_A}, {_B}) AS "@"'
EDGE_FILL_TEMPLATE = f'coalesce({_B}, {_A}, 0) AS "@"'

CALCULATED_AQI_EXPR = f"greatest({expand_template(sub_index_sql('@'), AQI_POLLUTANTS)})"
LIVE_AQI_EXPR = f"""coalesce(
    greatest({live_sub_index_sql("pm2_5", PM2_5_BREAKPOINTS)}, {live_sub_index_sql("pm10", PM10_BREAKPOINTS)}),
    CASE aqi_index WHEN 1 THEN 25 WHEN 2 THEN 75 WHEN 3 THEN 125 WHEN 4 THEN 175 WHEN 5 THEN 250 ELSE 100 END)"""

_OBSERVED_EXPRS = f"""{expand_template(finite_or_null_sql('"@"') + ' AS "@"', MEASURE_COLUMNS)}, {quote_columns(CALENDAR_COLUMNS)}"""
_LABEL_EXPR = f"{finite_or_null_sql('calculated_aqi')} AS calculated_aqi"
OBSERVATIONS = f"(SELECT seq, station_id, {_OBSERVED_EXPRS} FROM observations)"
CLEANED_ROWS = (
    f"(SELECT seq, station_id, {_OBSERVED_EXPRS}, {_LABEL_EXPR} FROM cleaned_rows)"
)
FEATURE_ROWS = f"""(
    SELECT station_id, {to_utc_sql("event_timestamp")} AS event_timestamp, {to_utc_sql("created")} AS created, {_OBSERVED_EXPRS}, {_LABEL_EXPR}
    FROM feature_rows)"""
FEATURE_MATRIX = f"""(
    SELECT station_id, event_timestamp, {expand_template('coalesce("@", 0)::DOUBLE AS "@"', FEATURES)},
        coalesce(calculated_aqi, (SELECT avg(calculated_aqi) FROM {FEATURE_ROWS})) AS target
    FROM {FEATURE_ROWS})"""


def last_hours_sql(hours: int, rows: str = FEATURE_ROWS) -> str:
    return f"(SELECT * FROM {rows} WHERE event_timestamp BETWEEN {AS_OF} - INTERVAL {hours} HOUR AND {AS_OF})"
