"""Helpers for missing values, clipping and rounding.

Helpers that are applied to dozens of columns take column names and build SQL strings. This needs one JVM call per
column instead of one per operator, which keeps wide plans fast to build.
"""

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TIE_TOLERANCE = 1e-9


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def double_literal_sql(value: float | None) -> str:
    """Format a value as an exact SQL double literal. A bare decimal literal would be parsed as DECIMAL."""
    if value is None:
        return "double(NULL)"
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def array_literal_sql(values: Iterable[float]) -> str:
    """Format values as a SQL array of exact double literals."""
    return f"array({', '.join(map(double_literal_sql, values))})"


def column_array_sql(names: Iterable[str]) -> str:
    """Build SQL that combines the named columns into an array of doubles."""
    return f"array({', '.join(f'double(`{name}`)' for name in names)})"


def finite_or_default_sql(name: str, default: float | None = None) -> str:
    """Build SQL that casts a column to double, replacing null, NaN and infinities with `default`."""
    return f"if(abs(double(`{name}`)) < double('inf'), double(`{name}`), {double_literal_sql(default)})"


def finite_or_default(name: str, default: float | None = None) -> Column:
    """Return `finite_or_default_sql` as a Column."""
    return F.expr(finite_or_default_sql(name, default))


def replace_non_finite(
    df: DataFrame, columns: Iterable[str], default: float | None = None
) -> DataFrame:
    """Replace null, NaN and infinities in `columns` with `default`."""
    return df.withColumns({name: finite_or_default(name, default) for name in columns})


def clip(value: Column | str, low: float = -math.inf, high: float = math.inf) -> Column:
    """Clip a value to [`low`, `high`]. Unlike `greatest` and `least`, this preserves nulls."""
    value = as_column(value)
    return (
        F.when(value < low, float(low)).when(value > high, float(high)).otherwise(value)
    )


def round_half_even(value: Column | str, digits: int = 1) -> Column:
    """Round half to even. Values within 1e-9 of a tie count as ties, so summation order cannot change the result."""
    scale = 10.0**digits
    scaled = as_column(value) * scale
    nearest_half = F.rint(scaled * 2) / 2
    return (
        F.rint(
            F.when(
                F.abs(scaled - nearest_half) <= TIE_TOLERANCE * scale, nearest_half
            ).otherwise(scaled)
        )
        / scale
    )
