"""Row-level derived features: cyclical calendar encodings and interaction terms."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazecast.functions import clock
from hazecast.schema import TIME_COL

# Avoids division by zero in the PM2.5/PM10 ratio when PM10 is zero.
RATIO_EPSILON = 1e-6

_UTC_DATE_SQL = f"date_from_unix_date(int(floor(unix_seconds({TIME_COL}) / {clock.SECONDS_PER_DAY})))"


def cyclical_encoding_sql(name: str, value: str, period: float) -> dict[str, str]:
    """Build SQL for the sine and cosine encoding of a value with the given `period`."""
    return {
        f"{name}_{trig_fn}": f"{trig_fn}(2 * pi() * {value} / {period}D)"
        for trig_fn in ("sin", "cos")
    }


CALENDAR_FEATURES = {
    **cyclical_encoding_sql("hour", "hour", 24),
    **cyclical_encoding_sql("month", "month", 12),
    "day_of_year": f"dayofyear({_UTC_DATE_SQL})",
    **cyclical_encoding_sql("day_of_year", f"dayofyear({_UTC_DATE_SQL})", 365.25),
    "is_weekend": f"int(weekday({_UTC_DATE_SQL}) >= 5)",
}
BASIC_INTERACTIONS = {
    "temp_humidity_interaction": "temperature_2m * relative_humidity_2m",
    "wind_x": "wind_speed_10m * cos(radians(wind_direction_10m))",
    "wind_y": "wind_speed_10m * sin(radians(wind_direction_10m))",
    "pm2_5_pm10_ratio": f"try_divide(pm2_5, pm10 + {RATIO_EPSILON}D)",
}
INTERACTIONS = {
    **BASIC_INTERACTIONS,
    "pm2_5_temp_interaction": "pm2_5 * temperature_2m",
    "pm10_wind_interaction": "pm10 * wind_speed_10m",
    "o3_temp_interaction": "o3 * temperature_2m",
}


def columns(expressions: dict[str, str]) -> dict[str, Column]:
    """Convert a mapping of names to SQL expressions into an argument for `withColumns`."""
    return {name: F.expr(expression) for name, expression in expressions.items()}
