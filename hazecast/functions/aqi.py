"""Compute the Air Quality Index (AQI) from pollutant concentrations.

There are two indices. The *calculated* AQI is stored and used as the model label. The *live* AQI is displayed for the
latest poll. Functions take column names; NaN values fall outside every closed breakpoint interval.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazecast.functions.numeric import array_literal_sql, double_literal_sql


class AqiBreakpoint(NamedTuple):
    """Linear mapping from concentrations `low` to `high` (micrograms per cubic metre) to AQI `bottom` to `top`."""

    low: float
    high: float
    bottom: int
    top: int

    @property
    def slope(self) -> float:
        return (self.top - self.bottom) / (self.high - self.low)


# 2012 US EPA breakpoints for PM2.5 and PM10.
PM2_5_BREAKPOINTS = (
    AqiBreakpoint(0.0, 12.0, 0, 50),
    AqiBreakpoint(12.1, 35.4, 51, 100),
    AqiBreakpoint(35.5, 55.4, 101, 150),
    AqiBreakpoint(55.5, 150.4, 151, 200),
    AqiBreakpoint(150.5, 250.4, 201, 300),
    AqiBreakpoint(250.5, 350.4, 301, 400),
    AqiBreakpoint(350.5, 500.4, 401, 500),
)
PM10_BREAKPOINTS = (
    AqiBreakpoint(0, 54, 0, 50),
    AqiBreakpoint(55, 154, 51, 100),
    AqiBreakpoint(155, 254, 101, 150),
    AqiBreakpoint(255, 354, 151, 200),
    AqiBreakpoint(355, 424, 201, 300),
    AqiBreakpoint(425, 504, 301, 400),
    AqiBreakpoint(505, 604, 401, 500),
)

# The stored label applies the PM2.5 breakpoints to six pollutants, so it is not the official AQI. The audit adds ammonia.
LABEL_BREAKPOINTS = dict.fromkeys(
    ("pm2_5", "pm10", "no2", "o3", "so2", "co"), PM2_5_BREAKPOINTS
)
AUDIT_BREAKPOINTS = {**LABEL_BREAKPOINTS, "nh3": PM2_5_BREAKPOINTS}

# Fallback live AQI per provider ordinal when PM readings are missing, and the default for unknown ordinals.
ORDINAL_AQI = {1: 25.0, 2: 75.0, 3: 125.0, 4: 175.0, 5: 250.0}
UNKNOWN_ORDINAL_AQI = 100.0


def _sub_index_sql(
    column: str, breakpoints: Sequence[AqiBreakpoint], closed: bool
) -> str:
    """Build SQL that finds the breakpoint interval and looks up its interpolation coefficients.

    A separate formula per interval would generate more code than the JVM will compile.
    """
    cases = " ".join(
        f"WHEN `{column}` <= {double_literal_sql(bp.high)} THEN {i}"
        for i, bp in enumerate(breakpoints)
    )
    interval_index = (
        f"CASE {cases} ELSE {len(breakpoints) if closed else len(breakpoints) - 1} END"
    )
    slope, low, intercept = (
        f"get({array_literal_sql(getattr(bp, field) for bp in breakpoints)}, {interval_index})"
        for field in ("slope", "low", "bottom")
    )
    offset = f"(`{column}` - {low})"
    return f"{slope} * {f'if({offset} >= 0, {offset}, NULL)' if closed else offset} + {intercept}"


def sub_index(
    column: str,
    breakpoints: Sequence[AqiBreakpoint] = PM2_5_BREAKPOINTS,
    rounded: bool = True,
) -> Column:
    """Compute a pollutant's sub-index, or null below, between or above the closed intervals. Ties round to even."""
    index = F.expr(_sub_index_sql(column, breakpoints, closed=True))
    return F.rint(index) if rounded else index


def max_sub_index(indices: Sequence[Column | str]) -> Column:
    """Return the largest non-null sub-index."""
    return F.greatest(F.lit(None).cast("double"), *indices)


def calculated_aqi(
    breakpoints: Mapping[str, Sequence[AqiBreakpoint]] = LABEL_BREAKPOINTS,
    rounded: bool = True,
) -> Column:
    """Return the maximum sub-index of the pollutants in `breakpoints`, or null if all are null."""
    return max_sub_index(
        [sub_index(column, table, rounded) for column, table in breakpoints.items()]
    )


def live_sub_index(column: str, breakpoints: Sequence[AqiBreakpoint]) -> Column:
    """Compute a pollutant's unrounded sub-index, extrapolating into gaps and beyond the table. Null if not finite."""
    return F.expr(
        f"if(abs(`{column}`) < double('inf'), {_sub_index_sql(column, breakpoints, closed=False)}, NULL)"
    )


def ordinal_to_aqi(column: str) -> Column:
    """Map a 1-5 ordinal to a representative AQI value."""
    cases = " ".join(
        f"WHEN {ordinal} THEN {double_literal_sql(value)}"
        for ordinal, value in ORDINAL_AQI.items()
    )
    return F.expr(
        f"CASE `{column}` {cases} ELSE {double_literal_sql(UNKNOWN_ORDINAL_AQI)} END"
    )


def live_aqi(
    pm2_5_col: str = "pm2_5", pm10_col: str = "pm10", ordinal_col: str = "aqi_index"
) -> Column:
    """Return the larger of the PM2.5 and PM10 sub-indices, falling back to the ordinal's AQI if both are missing."""
    pm_aqi = F.greatest(
        live_sub_index(pm2_5_col, PM2_5_BREAKPOINTS),
        live_sub_index(pm10_col, PM10_BREAKPOINTS),
    )
    return F.coalesce(pm_aqi, ordinal_to_aqi(ordinal_col))
