"""Feature lookups by time range, by key, and as of a point in time."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.functions import clock
from hazecast.functions.numeric import finite_or_default_sql, replace_non_finite
from hazecast.operators import pruning
from hazecast.operators.pruning import FeatureSource
from hazecast.operators.ranking import latest_rows
from hazecast.operators.series import Series
from hazecast.operators.skew import salted_join
from hazecast.schema import (
    CLEANED_COLUMNS,
    SEQ_COL,
    STATION_COL,
    TIME_COL,
    VALUE_COLUMNS,
)

# Number of latest rows to return for a station with no rows in range: per full day, and for ranges shorter than a day.
FALLBACK_ROWS_PER_DAY = 24
FALLBACK_ROWS_UNDER_A_DAY = 100


def filter_recent(df: DataFrame, as_of: datetime, hours: int) -> DataFrame:
    """Filter to the `hours` hours ending at `as_of`, both ends inclusive. The predicate is pushed down to the scan."""
    return df.where(clock.is_between(TIME_COL, as_of - timedelta(hours=hours), as_of))


def require_non_empty(df: DataFrame, description: str) -> DataFrame:
    """Raise `ValueError` if `df` is empty, so that an outage fails fast instead of producing an empty report."""
    if df.isEmpty():
        raise ValueError(f"there are no {description}")
    return df


def get_range_or_latest(df: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return rows from `start` to `end`. Stations with none fall back to their latest rows, flagged `is_fallback`."""
    in_range_df = df.where(clock.is_between(TIME_COL, start, end))
    n_fallback_rows = (
        max((end - start).days, 0) * FALLBACK_ROWS_PER_DAY or FALLBACK_ROWS_UNDER_A_DAY
    )
    fallback_df = latest_rows(df, [TIME_COL, SEQ_COL], n_fallback_rows).join(
        in_range_df.select(STATION_COL).distinct(), STATION_COL, "left_anti"
    )
    return in_range_df.withColumn("is_fallback", F.lit(False)).unionByName(
        fallback_df.withColumn("is_fallback", F.lit(True))
    )


def filter_trailing_days(df: DataFrame, days: int) -> DataFrame:
    """Keep each station's last `days` days, relative to its latest timestamp (`newest_at`), not the current time."""
    latest_times_df = df.groupBy(STATION_COL).agg(F.max(TIME_COL).alias("newest_at"))
    is_recent = F.col(TIME_COL) >= clock.add_hours("newest_at", F.lit(-24 * days))
    return salted_join(
        df, latest_times_df, [STATION_COL], [TIME_COL], condition=is_recent
    )


def lookup_exact_matches(
    requests: DataFrame, features: FeatureSource, columns: Sequence[str]
) -> DataFrame:
    """Deduplicate requests and add `stored`: an array of `columns` from the row at `epoch_seconds`, or null on a miss."""
    requests_df = requests.select(
        "request_id",
        STATION_COL,
        clock.from_epoch("epoch_seconds").alias(TIME_COL),
        "features",
    )
    values_sql = f"array({', '.join(map(finite_or_default_sql, columns))}) AS stored"
    stored_df = pruning.prune_feature_rows(
        features, requests_df, timedelta(0)
    ).selectExpr(STATION_COL, TIME_COL, values_sql)
    return salted_join(
        requests_df.dropDuplicates(["request_id"]),
        stored_df,
        [STATION_COL, TIME_COL],
        ["request_id"],
        "left",
    )


def lookup_features(
    requests: DataFrame, features: FeatureSource, view_name: str
) -> DataFrame:
    """Return one row per distinct request and requested feature, matched exactly on the request's `epoch_seconds`.

    A null feature list selects all features. Names may be prefixed with `<view_name>:`. Misses and unknown names
    return null. For a stored table or view, only the partitions of the requested days are read.
    """
    feature_names = F.lit(list(CLEANED_COLUMNS))
    exploded_df = lookup_exact_matches(requests, features, CLEANED_COLUMNS).select(
        "request_id",
        "stored",
        F.posexplode(F.coalesce("features", feature_names)).alias("slot", "name"),
    )
    name = F.col("name")
    prefix = f"{view_name}:"
    feature = F.when(
        name.startswith(prefix), F.substr(name, F.lit(len(prefix) + 1))
    ).otherwise(name)
    return exploded_df.withColumn("feature", feature).select(
        "request_id",
        "slot",
        "feature",
        F.col("stored").isNotNull().alias("hit"),
        F.get(
            "stored", F.array_position(feature_names, F.col("feature")).cast("int") - 1
        ).alias("feature_value"),
    )


def as_of_join(
    spine: DataFrame,
    features: DataFrame,
    as_of_col: str,
    id_col: str,
    columns: Sequence[str] = VALUE_COLUMNS,
    max_age: timedelta | None = None,
    superset: DataFrame | None = None,
) -> DataFrame:
    """Join each spine row to its station's latest feature row at or before `as_of_col`, adding `columns` and `matched_at`.

    Both sides are unioned into one series and the feature rows are forward-filled, which avoids a range join.
    `id_col` is an integer column that distinguishes spine rows with the same station and time. Feature rows older
    than `max_age` do not match. `superset` covers the stations of both sides; see `Series.of`.
    """
    has_join_keys = F.col(STATION_COL).isNotNull() & F.col(as_of_col).isNotNull()
    left_df = spine.where(has_join_keys).selectExpr(
        "*", f"{as_of_col} AS _at", "1 AS _side", f"{id_col} AS _id"
    )
    match_sql = f"struct({TIME_COL} AS matched_at, {', '.join(f'`{name}`' for name in columns)}) AS _match"
    right_df = features.selectExpr(
        STATION_COL, f"{TIME_COL} AS _at", "0 AS _side", "0L AS _id", match_sql
    )
    union_df = left_df.unionByName(right_df, allowMissingColumns=True)
    series = Series.of(union_df, ["_at", "_side", "_id"], superset=superset)
    matched_df = series.with_nearest({"_match": "_match"}).result().where("_side = 1")
    if max_age is not None:
        is_fresh = F.unix_micros("_at") - F.unix_micros(
            "_match.matched_at"
        ) <= max_age // timedelta(microseconds=1)
        matched_df = matched_df.withColumn("_match", F.when(is_fresh, F.col("_match")))
    return matched_df.select(*spine.columns, "_match.*").unionByName(
        spine.where(~has_join_keys), allowMissingColumns=True
    )


def point_in_time_join(
    requests: DataFrame, features: FeatureSource, max_age: timedelta | None = None
) -> DataFrame:
    """Run `as_of_join` on deduplicated requests, using each request's timestamp or, if that is null, its epoch seconds.

    Only rows near the requested times are shuffled, regardless of how much history each station has.
    """
    requests_df = requests.select(
        "request_id",
        STATION_COL,
        F.coalesce(TIME_COL, clock.from_epoch("epoch_seconds")).alias(TIME_COL),
    )
    pruned_df = replace_non_finite(
        pruning.prune_feature_rows(features, requests_df, max_age), VALUE_COLUMNS
    )
    spine = requests_df.withColumnRenamed(TIME_COL, "asked_at").distinct()
    # A plain DataFrame is scanned anyway, and counting one of its columns is cheaper than pruning it a second time.
    superset = (
        features.select(STATION_COL).union(requests_df.select(STATION_COL))
        if isinstance(features, DataFrame)
        else None
    )
    return as_of_join(
        spine, pruned_df, "asked_at", "request_id", max_age=max_age, superset=superset
    )


def hourly_spine(stations: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Build a spine with one row per station and hour from `start` to `end`."""
    grid_df = stations.select(
        STATION_COL, F.explode(clock.hourly_grid(start, end)).alias("epoch_seconds")
    )
    return grid_df.select(
        STATION_COL,
        F.timestamp_seconds("epoch_seconds").alias("spine_hour"),
        "epoch_seconds",
    )


def get_hourly_features(
    stations: DataFrame, features: DataFrame, end: datetime, days: int
) -> DataFrame:
    """Return the features as of each hour of the last `days` days. Older history adds only one input row per station."""
    start, end = clock.hourly_lookback_range(end, days)
    values_df = replace_non_finite(features, VALUE_COLUMNS).select(
        STATION_COL, TIME_COL, *VALUE_COLUMNS
    )
    last_before_start_df = latest_rows(
        values_df.where(F.col(TIME_COL) < clock.timestamp_literal(start)), [TIME_COL]
    )
    candidates_df = values_df.where(clock.is_between(TIME_COL, start, end)).unionByName(
        last_before_start_df
    )
    return as_of_join(
        hourly_spine(stations, start, end), candidates_df, "spine_hour", "epoch_seconds"
    )
