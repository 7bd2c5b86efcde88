"""Prune the feature table to the rows that can match a set of requests, so that lookup cost scales with the requests.

Request dates drive partition pruning, request times are pushed down to the scan, and a Bloom filter on the request keys
drops other rows before the shuffle. Only one time range per requested day is collected to the driver.
"""

import operator
from collections.abc import Iterable, Sequence
from datetime import date, timedelta
from functools import reduce
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazecast.operators import bloom
from hazecast.operators.buckets import with_bucket
from hazecast.operators.ranking import latest_rows
from hazecast.schema import STATION_COL, TIME_COL
from hazecast.session import estimate_size_bytes
from hazecast.sources.files import stage

# Maximum number of time ranges pushed down to a scan. Above this, the closest ranges are merged.
MAX_SCAN_RANGES = 32
# Approximate Parquet size of the rows retained for a request with no age limit: its station's rows since midnight.
_CACHED_BYTES_PER_STATION_DAY = 1 << 10

# Times in this module are epoch microseconds.
_DAY = timedelta(days=1) // timedelta.resolution
_EPOCH = date(1970, 1, 1)
_FIRST_DAY, _LAST_DAY = ((day - _EPOCH).days for day in (date.min, date.max))
TimeRange = tuple[int, int]


class DayPartitionedSource(Protocol):
    """A feature source partitioned by day: a `DayPartitionedTable` or a `FeatureView`."""

    def read_periods(self, periods: Iterable[tuple[date, date]]) -> DataFrame:
        """Read only the partitions that overlap `periods` (first day, last day). May return extra rows."""


FeatureSource = DataFrame | DayPartitionedSource


def _floor_time(time: Column, interval: int) -> Column:
    return time - F.pmod(time, F.lit(interval))


def _micros_to_date(micros: int) -> date:
    return _EPOCH + timedelta(days=min(max(micros // _DAY, _FIRST_DAY), _LAST_DAY))


def coalesce_ranges(ranges: Iterable[TimeRange], limit: int) -> list[TimeRange]:
    """Merge `ranges` into at most `limit` disjoint ranges that cover them all, splitting at the widest gaps."""
    starts, ends = [], []
    for start, end in sorted(ranges):
        if ends and start <= ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    split_indices = sorted(
        sorted(range(1, len(starts)), key=lambda i: ends[i - 1] - starts[i])[
            : limit - 1
        ]
    )
    return [
        (starts[lo], ends[hi - 1])
        for lo, hi in zip([0, *split_indices], [*split_indices, len(starts)])
        if starts
    ]


def _read_partitions(features: FeatureSource, ranges: Sequence[TimeRange]) -> DataFrame:
    """Read the day partitions that overlap `ranges`. A plain DataFrame is returned unchanged."""
    if isinstance(features, DataFrame):
        return features
    return features.read_periods(
        (_micros_to_date(start), _micros_to_date(end)) for start, end in ranges
    )


def _scan_ranges(features: FeatureSource, ranges: Sequence[TimeRange]) -> DataFrame:
    """Return a superset of the rows within `ranges`."""
    timestamp_ranges = (
        [F.timestamp_micros(F.lit(bound)) for bound in bounds]
        for bounds in coalesce_ranges(ranges, MAX_SCAN_RANGES)
    )
    is_in_range = reduce(
        operator.or_,
        (F.col(TIME_COL).between(*bounds) for bounds in timestamp_ranges),
        F.lit(False),
    )
    return _read_partitions(features, ranges).where(is_in_range)


def _collect_daily_ranges(station_ranges_df: DataFrame) -> dict[TimeRange, int]:
    """Map each requested day's time range (min `first`, max `last`) to its approximate number of distinct stations.

    Days are clamped to the supported date range, which bounds the number of rows collected.
    """
    request_day = F.greatest(
        F.least(F.floor(F.col("last") / _DAY), F.lit(_LAST_DAY)), F.lit(_FIRST_DAY)
    )
    daily_df = station_ranges_df.groupBy(request_day).agg(
        F.min("first"), F.max("last"), F.approx_count_distinct(STATION_COL, 0.2)
    )
    return {
        (start, end): n_stations for _, start, end, n_stations in daily_df.collect()
    }


def _scan_station_ranges(
    features: FeatureSource,
    station_ranges_df: DataFrame,
    max_span: int,
    ranges: list[TimeRange] | None = None,
) -> DataFrame:
    """Return a superset of each station's rows from `first` to `last`, which must be at most `max_span` apart."""
    ranges = (
        list(_collect_daily_ranges(station_ranges_df)) if ranges is None else ranges
    )
    scanned_df = _scan_ranges(features, ranges).withColumn(
        "_slot", _floor_time(F.unix_micros(TIME_COL), max_span)
    )
    time_buckets = F.explode(
        F.array(*(_floor_time(F.col(bound), max_span) for bound in ("first", "last")))
    ).alias("_slot")
    return bloom.bloom_filter_rows(
        scanned_df,
        station_ranges_df.select(STATION_COL, time_buckets),
        [STATION_COL, "_slot"],
    ).drop("_slot")


def _daily_time_bounds(df: DataFrame) -> DataFrame:
    """Return the minimum (`earliest`) and maximum (`last`) time per station and `day`."""
    micros = F.unix_micros(TIME_COL)
    grouped = df.groupBy(STATION_COL, _floor_time(micros, _DAY).alias("day"))
    return grouped.agg(F.min(micros).alias("earliest"), F.max(micros).alias("last"))


def _find_last_rows_before(
    features: DayPartitionedSource, station_days_df: DataFrame
) -> DataFrame | None:
    """For each station and `day`, find the station's latest row before that day. Return None for empty input.

    The row can be arbitrarily old, so all earlier partitions are scanned, but only for the two key columns and the
    given stations. One timestamp per station and day is shuffled, and only the matching rows are then read in full.
    """
    (max_day,) = station_days_df.agg(F.max("day")).first()
    if max_day is None:
        return None
    history_df = _read_partitions(features, [(_FIRST_DAY * _DAY, max_day - 1)])
    keys_df = history_df.select(STATION_COL, TIME_COL).where(
        F.col(TIME_COL) < F.timestamp_micros(F.lit(max_day))
    )
    daily_last_df = _daily_time_bounds(
        bloom.bloom_filter_rows(keys_df, station_days_df, [STATION_COL])
    ).drop("earliest")
    running_window = Window.partitionBy(STATION_COL).orderBy(
        "day", F.asc_nulls_first("last")
    )
    filled_df = daily_last_df.unionByName(
        station_days_df, allowMissingColumns=True
    ).withColumn("first", F.max("last").over(running_window))
    matched_df = filled_df.where("last IS NULL AND first IS NOT NULL").select(
        STATION_COL, "first", F.col("first").alias("last")
    )
    return _scan_station_ranges(features, stage(matched_df), 1)


def _last_rows_per_interval(
    features: DataFrame, request_keys_df: DataFrame, day_starts: Sequence[int]
) -> DataFrame:
    """Return each requested station's latest row in every interval that ends at one of the ascending `day_starts`.

    A plain DataFrame has no day partitions to prune, so a single pass is cheapest. Rows are selected before the shuffle.
    """
    history_df = features.where(
        F.col(TIME_COL) < F.timestamp_micros(F.lit(day_starts[-1]))
    )
    candidates_df = bloom.bloom_filter_rows(history_df, request_keys_df, [STATION_COL])
    boundaries = F.expr(
        f"array({', '.join(f'{day_start}L' for day_start in day_starts)})"
    )
    bucketed_df = with_bucket(
        candidates_df, "_stretch", F.unix_micros(TIME_COL), boundaries, len(day_starts)
    )
    return latest_rows(bucketed_df, [TIME_COL], keys=[STATION_COL, "_stretch"]).drop(
        "_stretch"
    )


def prune_feature_rows(
    features: FeatureSource, requests: DataFrame, max_age: timedelta | None
) -> DataFrame:
    """Return a superset of each request's latest feature row within `max_age`. The result may contain duplicates.

    Each request has a station and an `event_timestamp`. Without a `max_age`, most requests match within their own day,
    and earlier partitions are read only for the rest. If the requests would retain most of a plain DataFrame anyway,
    as when building a training set, pruning costs more than it saves, so only rows after the last request are dropped.
    """
    request_keys_df = requests.select(STATION_COL, TIME_COL).dropna()
    request_time = F.unix_micros(TIME_COL).alias("last")
    if max_age is not None:
        max_age_micros = max_age // timedelta.resolution
        return _scan_station_ranges(
            features,
            request_keys_df.select(
                STATION_COL,
                (request_time - max_age_micros).alias("first"),
                request_time,
            ),
            max(max_age_micros, 1),
        )

    since_midnight_df = request_keys_df.select(
        STATION_COL, _floor_time(request_time, _DAY).alias("first"), request_time
    )
    station_counts = _collect_daily_ranges(since_midnight_df)
    ranges = list(station_counts)
    retained_bytes = _CACHED_BYTES_PER_STATION_DAY * sum(station_counts.values())
    if (
        isinstance(features, DataFrame)
        and estimate_size_bytes(features) < retained_bytes
    ):
        return features.where(
            F.col(TIME_COL) <= F.timestamp_micros(F.lit(max(end for _, end in ranges)))
        )

    same_day_df = _scan_station_ranges(features, since_midnight_df, _DAY, ranges)
    if not ranges:
        return same_day_df
    if isinstance(features, DataFrame):
        return same_day_df.unionByName(
            _last_rows_per_interval(
                features, request_keys_df, sorted(day_start for day_start, _ in ranges)
            )
        )

    first_times_df = _daily_time_bounds(same_day_df).select(
        STATION_COL, "day", F.col("earliest").alias("opening")
    )
    unmatched_df = (
        _daily_time_bounds(request_keys_df)
        .join(first_times_df, [STATION_COL, "day"], "left")
        .where("opening IS NULL OR opening > earliest")
    )
    earlier_df = _find_last_rows_before(
        features, stage(unmatched_df.select(STATION_COL, "day"))
    )
    return same_day_df if earlier_df is None else same_day_df.unionByName(earlier_df)
