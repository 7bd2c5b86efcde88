"""Train/validation/test splitting, outlier trimming and split quality checks."""

import logging
import warnings
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.functions import draws
from hazecast.operators.ranking import add_global_row_number, add_random_row_number
from hazecast.operators.series import Series, distinct_column_names
from hazecast.operators.skew import null_safe_salted_join, salted_join
from hazecast.schema import SPLIT_COL, STATION_COL, TARGET_COL, TIME_COL
from hazecast.sources.files import stage

log = logging.getLogger(__name__)

TRAIN, VALIDATION, TEST = SPLITS = ("train", "validation", "test")
# End of the train and validation splits, as a fraction of each station's rows.
TRAIN_END, VALIDATION_END = 0.7, 0.85
# Targets more than this many standard deviations from the train mean are outliers.
# Trimming is skipped if it would retain too few train rows.
OUTLIER_DEVIATIONS = 5
MIN_RETAINED_FRACTION = 0.9
# A train-to-test shift above this threshold, measured in train standard deviations, is flagged as drift.
DRIFT_LIMIT = 0.2

_IN_BOUNDS = f"lower IS NULL OR {TARGET_COL} BETWEEN lower AND upper"
_IN_TRAIN_RANGE = f"row_no < floor({TRAIN_END}D * n_rows)"
_SPLIT_BY_POSITION = (
    f"CASE WHEN {_IN_TRAIN_RANGE} THEN '{TRAIN}' "
    f"WHEN row_no < floor({VALIDATION_END}D * n_rows) THEN '{VALIDATION}' ELSE '{TEST}' END"
)


def filter_split(df: DataFrame, split_name: str) -> DataFrame:
    """Return the rows in the given split, which must be one of `SPLITS`."""
    return df.where(f"{SPLIT_COL} = '{split_name}'")


def _assign_splits(series: Series) -> DataFrame:
    return (
        series.numbered("row_no", "n_rows")
        .with_columns({SPLIT_COL: _SPLIT_BY_POSITION})
        .result()
        .drop("n_rows")
    )


def time_split(df: DataFrame) -> DataFrame:
    """Add `row_no` and `split_name`, splitting each station chronologically into 70% train, 15% validation and 15% test."""
    return _assign_splits(Series.of(df, [TIME_COL]))


def _check_series_order(series: Series, *extra_aggregates: str) -> DataFrame:
    with_diffs = series.with_history().with_columns(
        {"change": f"{TARGET_COL} - lag({TARGET_COL}) {series.over()}"}
    )
    numbered = with_diffs.without_history().numbered("row_no", "n_rows")
    df = numbered.with_columns(
        {"head": f"if({_IN_TRAIN_RANGE}, {TARGET_COL}, NULL)"}
    ).result()
    is_non_decreasing = "count_if(change < 0) = 0"
    is_non_increasing = "count_if(change > 0) = 0"
    aggregates = [
        f"{is_non_decreasing} AS never_falls",
        f"{is_non_increasing} AS never_rises",
        *extra_aggregates,
        f"{is_non_decreasing} OR {is_non_increasing} OR coalesce(min(head) = max(head), false) AS needs_shuffle",
    ]
    return df.groupBy(STATION_COL).agg(
        F.count("*").alias("n_rows"), *map(F.expr, aggregates)
    )


def check_target_order(df: DataFrame) -> DataFrame:
    """Flag stations unsuitable for a time split because their target is monotonic, or constant over the train rows."""
    extra_aggregates = (
        "count(DISTINCT head) AS head_distinct",
        "stddev_samp(head) AS head_sd",
    )
    return _check_series_order(
        Series.of(df.select(STATION_COL, TIME_COL, TARGET_COL), [TIME_COL], history=1),
        *extra_aggregates,
    )


@dataclass(frozen=True)
class Trim:
    """Outlier bounds and per-split row counts for a split dataset. If the bounds are None, no rows are removed."""

    lower: float | None
    upper: float | None
    sizes: dict[str, int]
    removed: dict[str, int]
    train_varies: bool

    @classmethod
    def of(cls, df: DataFrame) -> "Trim":
        """Compute the bounds from the train rows and count the outliers in each split."""
        mean, stddev = (
            filter_split(df, TRAIN).agg(F.avg(TARGET_COL), _target_stddev()).first()
        )
        bounds = (None, None)
        if stddev:
            bounds = (
                max(0.0, mean - OUTLIER_DEVIATIONS * stddev),
                mean + OUTLIER_DEVIATIONS * stddev,
            )
        inlier_target = (
            F.when(F.col(TARGET_COL).between(*bounds), F.col(TARGET_COL))
            if stddev
            else F.col(TARGET_COL)
        )
        split_stats = (
            df.groupBy(SPLIT_COL)
            .agg(
                F.count("*"),
                F.count(inlier_target),
                F.min(inlier_target) < F.max(inlier_target),
            )
            .collect()
        )
        zero_counts = dict.fromkeys(SPLITS, 0)
        sizes = zero_counts | {name: size for name, size, _, _ in split_stats}
        removed = zero_counts | {
            name: size - n_inliers for name, size, n_inliers, _ in split_stats
        }
        if (
            not stddev
            or (sizes[TRAIN] - removed[TRAIN]) / sizes[TRAIN] < MIN_RETAINED_FRACTION
        ):
            return cls(None, None, sizes, zero_counts, bool(stddev))
        log.info("targets outside %s are outliers; removed rows: %s", bounds, removed)
        return cls(
            *bounds,
            sizes,
            removed,
            any(varies for name, _, _, varies in split_stats if name == TRAIN),
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Filter out rows whose target is outside the bounds."""
        return (
            df
            if self.lower is None
            else df.where(F.col(TARGET_COL).between(self.lower, self.upper))
        )


def _target_stddev() -> Column:
    """Return the target's sample standard deviation, or exactly 0 if the target is constant.

    The special case is needed because merging partial aggregates can introduce floating-point error.
    """
    return F.expr(
        f"if(count({TARGET_COL}) > 1 AND min({TARGET_COL}) = max({TARGET_COL}), 0D, stddev_samp({TARGET_COL}))"
    )


def outlier_bounds(
    df: DataFrame,
    by: Sequence[str] = (STATION_COL,),
    id_cols: Sequence[str] = (TIME_COL,),
) -> DataFrame:
    """Compute `lower` and `upper` bounds per group using the `Trim` rule, omitting groups where trimming is skipped."""
    train_df = filter_split(df, TRAIN).select(
        *distinct_column_names(by, id_cols), TARGET_COL
    )
    stats_df = train_df.groupBy(*by).agg(
        F.avg(TARGET_COL).alias("mean"),
        (OUTLIER_DEVIATIONS * _target_stddev()).alias("reach"),
    )
    bounds_df = stats_df.where("reach > 0").selectExpr(
        *by, "greatest(0D, mean - reach) AS lower", "mean + reach AS upper"
    )
    retained_fraction = F.count_if(
        F.expr(f"{TARGET_COL} BETWEEN lower AND upper")
    ) / F.count("*")
    retention_df = (
        null_safe_salted_join(train_df, bounds_df, by, id_cols)
        .groupBy(*by, "lower", "upper")
        .agg(retained_fraction.alias("share"))
    )
    return retention_df.where(F.col("share") >= MIN_RETAINED_FRACTION).drop("share")


def mark_outliers(
    df: DataFrame, bounds_df: DataFrame, id_cols: Sequence[str] = (TIME_COL,)
) -> DataFrame:
    """Add an `is_kept` flag: true if the target is within its group's `outlier_bounds`, or the group has no bounds."""
    joined_df = null_safe_salted_join(
        df, bounds_df, bounds_df.drop("lower", "upper").columns, id_cols, "left"
    )
    return joined_df.select(*df.columns, F.expr(f"{_IN_BOUNDS} AS is_kept"))


def trim_outliers_by_group(
    df: DataFrame,
    by: Sequence[str] = (STATION_COL,),
    id_cols: Sequence[str] = (TIME_COL,),
) -> DataFrame:
    """Drop rows outside their group's `outlier_bounds` and add the bounds, which are null for groups without any.

    The join is null-safe, and skewed groups are salted by `id_cols`.
    """
    return null_safe_salted_join(
        df, outlier_bounds(df, by, id_cols), by, id_cols, "left"
    ).where(_IN_BOUNDS)


def time_split_with_fallback(
    df: DataFrame, seed: int = 42, order_cols: Sequence[str] = (TIME_COL,)
) -> tuple[DataFrame, Trim]:
    """Apply `time_split`, but split stations flagged by `check_target_order` randomly and mark them `shuffled`.

    If the train target is constant after trimming outliers, all stations are split randomly. Returns the untrimmed rows,
    staged to shared storage, and the `Trim` computed for their split.
    """
    series = Series.of(df, order_cols, history=1)
    flags_df = stage(
        _check_series_order(series)
        .where("needs_shuffle")
        .select(STATION_COL, "needs_shuffle")
    )
    id_cols = order_cols if series.is_split else []
    flagged = series.map(
        lambda series_df: salted_join(
            series_df, flags_df, [STATION_COL], id_cols, "left"
        )
    )
    sort_key = F.when(
        F.col("shuffled"), draws.seeded_hash(seed, "split", [STATION_COL, *order_cols])
    ).otherwise(0)
    for shuffle_condition in ("needs_shuffle IS NOT NULL", "true"):
        with_sort_key = flagged.with_columns(
            {"shuffled": shuffle_condition}
        ).with_columns({"ticket": sort_key})
        split_df = stage(
            _assign_splits(with_sort_key.ordered_by(["ticket", *order_cols])).drop(
                "needs_shuffle", "ticket"
            )
        )
        trim = Trim.of(split_df)
        if trim.train_varies:
            return split_df, trim
    if trim.lower is not None:
        warnings.warn(
            "outliers are kept, because without them the train target would be constant",
            stacklevel=2,
        )
        return split_df, Trim(None, None, trim.sizes, dict.fromkeys(SPLITS, 0), True)
    raise ValueError("the train target is missing or constant, even after shuffling")


def split_drift_report(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Summarise the target per split and `by` group, with the train-to-test shift in mean and standard deviation."""
    summary_df = df.groupBy(*by, SPLIT_COL).agg(
        F.count("*").alias("n_rows"),
        F.avg(TARGET_COL).alias("mean"),
        _target_stddev().alias("sd"),
        F.min(TARGET_COL).alias("min_value"),
        F.max(TARGET_COL).alias("max_value"),
    )

    def get_split_stat(statistic: str, split_name: str) -> Column:
        return F.max(F.when(F.col(SPLIT_COL) == split_name, F.col(statistic)))

    def compute_shift(statistic: str) -> Column:
        abs_diff = F.abs(
            get_split_stat(statistic, TRAIN) - get_split_stat(statistic, TEST)
        )
        return F.try_divide(abs_diff, get_split_stat("sd", TRAIN)).alias(
            f"{statistic}_shift"
        )

    split_summaries = F.collect_list(F.struct(*summary_df.columns[len(by) :])).alias(
        "splits"
    )
    shifts_df = summary_df.groupBy(*by).agg(
        split_summaries, compute_shift("mean"), compute_shift("sd")
    )
    drift_exprs = [
        f"{statistic}_shift > {DRIFT_LIMIT}D AS {statistic}_drift"
        for statistic in ("mean", "sd")
    ]
    return shifts_df.selectExpr(
        *by, "inline(splits)", "mean_shift", "sd_shift", *drift_exprs
    )


def random_holdout(
    df: DataFrame, id_cols: Sequence[str], test_fraction: float = 0.2, seed: int = 42
) -> DataFrame:
    """Add `split_name`, randomly assigning exactly `ceil(count * test_fraction)` rows to `test` and the rest to `train`."""
    shuffled_df, n_rows = add_random_row_number(
        df, id_cols, "_draw_no", seed, "holdout"
    )
    n_test = ceil(n_rows * Fraction(str(test_fraction)))
    return shuffled_df.withColumn(
        SPLIT_COL, F.when(F.col("_draw_no") < n_test, TEST).otherwise(TRAIN)
    ).drop("_draw_no")


def assign_contiguous_folds(
    df: DataFrame, order_col: str, n_folds: int = 5
) -> DataFrame:
    """Add a 1-based `fold_no` that assigns contiguous folds like `ntile`, but without a single-partition window."""
    numbered_df, n_rows = add_global_row_number(df, order_col, "_row_no")
    if n_rows < n_folds:
        raise ValueError(f"{n_rows} rows cannot fill {n_folds} folds")
    fold_size, remainder = divmod(n_rows, n_folds)
    fold_expr = f"int(greatest(_row_no DIV {fold_size + 1}, (_row_no - {remainder}) DIV {fold_size})) + 1"
    return numbered_df.withColumn("fold_no", F.expr(fold_expr)).drop("_row_no")
