"""Target and feature selection: leakage rules, correlations and pruning."""

import warnings
from collections.abc import Mapping, Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from hazecast.functions.numeric import (
    TIE_TOLERANCE,
    finite_or_default,
    finite_or_default_sql,
    replace_non_finite,
    column_array_sql,
)
from hazecast.operators.gaps import POSITION
from hazecast.operators.keyed_moments import KeyedMoments
from hazecast.operators.moments import Moments
from hazecast.operators.series import distinct_column_names
from hazecast.operators.skew import null_safe_salted_join
from hazecast.schema import (
    AQI_COL,
    FEATURES,
    ORDINAL_COL,
    SEQ_COL,
    STATION_COL,
    TARGET_COL,
    TIME_COL,
)
from hazecast.session import create_small_df

MAX_CORRELATION = 0.95
MIN_VARIANCE = 0.01
_NON_FEATURE_COLUMNS = (
    STATION_COL,
    SEQ_COL,
    POSITION,
    "index",
    "timestamp",
    TARGET_COL,
)


class PruningDecision(NamedTuple):
    """The result of `prune` for one feature, with the evidence behind it."""

    feature: str
    feature_no: int
    correlated_with: str | None
    pop_variance: float
    verdict: str


PRUNING_DECISION_SCHEMA = "feature string, feature_no int, correlated_with string, pop_variance double, verdict string"


def resolve_label_column(df: DataFrame) -> str:
    """Return the name of the label column: the calculated AQI if present, otherwise the provider's ordinal."""
    if AQI_COL in df.columns:
        return AQI_COL
    warnings.warn(
        f"the table has no {AQI_COL}; using {ORDINAL_COL}, so predictions will be on the 1-5 scale",
        stacklevel=2,
    )
    return ORDINAL_COL


def leak_free_features(df: DataFrame, raw_only: bool = True) -> list[str]:
    """Return the numeric columns, excluding metadata and columns named after a label, such as label lags."""
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    if raw_only:
        return [name for name in FEATURES if name in numeric_cols]
    leaky_cols = [
        name
        for name in numeric_cols
        if AQI_COL in name.lower() or ORDINAL_COL in name.lower()
    ]
    return [
        name
        for name in numeric_cols
        if name not in (*_NON_FEATURE_COLUMNS, *leaky_cols)
    ]


def with_target(
    df: DataFrame,
    label_col: str | None = None,
    by: Sequence[str] = (),
    identity: Sequence[str] = (STATION_COL, TIME_COL),
) -> DataFrame:
    """Add a `target` column from the label, imputing missing or non-finite values with the global mean of finite labels.

    With `by`, the group mean takes precedence where it exists. Skewed groups are salted by the `identity` columns.
    """
    label_col = label_col or resolve_label_column(df)
    global_mean = df.agg(F.avg(finite_or_default(label_col))).first()[0]
    if by:
        return with_group_target(df, label_col, by, identity).withColumn(
            TARGET_COL, finite_or_default(TARGET_COL, global_mean)
        )
    return df.withColumn(TARGET_COL, finite_or_default(label_col, global_mean))


def with_group_target(
    df: DataFrame,
    label_col: str,
    by: Sequence[str] = (STATION_COL,),
    identity: Sequence[str] = (TIME_COL,),
) -> DataFrame:
    """Like `with_target`, but impute with the group mean only. Groups with no finite label get null targets."""
    label_sql = finite_or_default_sql(label_col)
    means_df = df.groupBy(*by).agg(
        F.expr(
            f"if(min({label_sql}) = max({label_sql}), min({label_sql}), avg({label_sql})) AS _mean"
        )
    )
    return (
        null_safe_salted_join(df, means_df, by, identity)
        .withColumn(TARGET_COL, F.coalesce(F.expr(label_sql), "_mean"))
        .drop("_mean")
    )


def training_matrix(
    features_df: DataFrame,
    label_col: str | None = None,
    identity: Sequence[str] = (STATION_COL, TIME_COL),
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the raw features as doubles, with missing values set to 0, and the target, imputed per `by` group."""
    features = leak_free_features(features_df)
    imputed_df = replace_non_finite(
        with_target(features_df, label_col, by, identity), features, 0.0
    )
    return imputed_df.select(*distinct_column_names(identity, features, by), TARGET_COL)


def rank_features(scores: Mapping[str, float]) -> list[str]:
    """Return feature names sorted by descending score, breaking ties by name."""
    return sorted(scores, key=lambda name: (-scores[name], name))


def _compute_label_correlations(
    df: DataFrame, features: Sequence[str], label_col: str, by: Sequence[str]
) -> DataFrame:
    """Return, per group, a `found` map from each feature's index to its `n_pairs` and `abs_corr` with the label."""
    long_df = df.selectExpr(
        *by,
        f"{finite_or_default_sql(label_col)} AS _y",
        f"posexplode({column_array_sql(features)}) AS (_no, _x)",
    )
    pair_exprs = (
        f"if(abs(_x) < double('inf') AND _y IS NOT NULL, {name}, NULL) AS {name}"
        for name in ("_x", "_y")
    )
    # `corr` raises on a constant column, and comparing min with max is the only reliable way to detect one.
    non_constant_sql = "min(_x) < max(_x) AND min(_y) < max(_y)"
    abs_corr_sql = (
        "least(abs(try_divide(covar_pop(_x, _y), stddev_pop(_x) * stddev_pop(_y))), 1D)"
    )
    stats_col = F.expr(
        f"struct(count(_x) AS n_pairs, if({non_constant_sql}, {abs_corr_sql}, NULL) AS abs_corr) AS found"
    )
    stats_df = (
        long_df.selectExpr(*by, "_no", *pair_exprs).groupBy(*by, "_no").agg(stats_col)
    )
    return stats_df.groupBy(*by).agg(
        F.expr("map_from_entries(collect_list(struct(_no, found))) AS found")
    )


def target_correlations(
    df: DataFrame,
    features: Sequence[str],
    label_col: str = AQI_COL,
    by: Sequence[str] = (),
) -> DataFrame:
    """Rank features by absolute correlation with the label, using the rows where both are finite.

    Features are ranked globally or per `by` group, with null treated as a regular key. Correlations are rounded to nine
    decimals for sorting, ties are broken by name, and null correlations rank last. Only partial moments are shuffled.
    """

    def build_rank_entry(name: Column, index: Column) -> Column:
        stats = F.col("found")[index]
        report = F.struct(
            name.alias("feature"), F.zeroifnull(stats["n_pairs"]).alias("n_pairs")
        )
        sort_key = F.coalesce(-F.round(stats["abs_corr"], 9), F.lit(1.0))
        return F.struct(
            sort_key.alias("weakness"),
            report.withField("abs_corr", stats["abs_corr"]).alias("report"),
        )

    ranking = F.sort_array(F.transform(F.lit(list(features)), build_rank_entry)).alias(
        "ranking"
    )
    rankings_df = _compute_label_correlations(df, features, label_col, by).select(
        *by, ranking
    )
    n_above_exprs = (
        f"size(filter(ranking, it -> it.weakness < -0.{tenths}D)) AS n_above_0_{tenths}"
        for tenths in (1, 3)
    )
    exploded_df = rankings_df.selectExpr(
        "*", "posexplode(ranking.report) AS (_place, _report)"
    )
    return exploded_df.selectExpr(
        *by,
        "_report.*",
        "_place + 1 AS corr_rank",
        "_place < 10 AS in_top_ten",
        *n_above_exprs,
    )


def correlation_pairs(
    df: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = (),
    identity: Sequence[str] = (),
) -> DataFrame:
    """Return the absolute correlation of each feature pair, globally or per `by` group; null if either is constant.

    Skewed keys are salted by the `identity` columns, which default to the features.
    """
    if by:
        return correlations_by_key(
            KeyedMoments.of(df, features, by, identity or features), features
        )
    abs_corr = np.abs(Moments.of(df, features).correlation)
    pairs = [
        (features[i], features[j], None if np.isnan(abs_corr[i, j]) else abs_corr[i, j])
        for i, j in combinations(range(len(features)), 2)
    ]
    return create_small_df(
        df.sparkSession, pairs, "feature_a string, feature_b string, abs_corr double"
    )


def correlations_by_key(moments: KeyedMoments, features: Sequence[str]) -> DataFrame:
    """Compute `correlation_pairs` for each key from its precomputed moments."""

    def compute_abs_correlations(key_moments: Moments) -> dict:
        return {
            "strengths": np.abs(
                key_moments.only(features).correlation[
                    np.triu_indices(len(features), 1)
                ]
            )
        }

    pairs_df = moments.derive(
        "strengths array<double>", compute_abs_correlations
    ).select(*moments.by, F.posexplode("strengths"))
    feature_a, feature_b = (
        F.lit(list(names))[F.col("pos")] for names in zip(*combinations(features, 2))
    )
    abs_corr = F.when(~F.isnan("col"), F.col("col"))
    return pairs_df.select(
        *moments.by,
        feature_a.alias("feature_a"),
        feature_b.alias("feature_b"),
        abs_corr.alias("abs_corr"),
    )


def classify_features(
    moments: Moments,
    max_correlation: float = MAX_CORRELATION,
    min_variance: float = MIN_VARIANCE,
) -> list[PruningDecision]:
    """Classify each feature as `correlated` with any earlier one (even a dropped one), `low_variance` or `kept`.

    Values within 1e-9 of a threshold count as equal to it, so floating-point summation order cannot change the result.
    """
    is_correlated = np.abs(moments.correlation) > max_correlation + TIE_TOLERANCE
    decisions = []
    for index, (feature, variance) in enumerate(
        zip(moments.names, moments.variance.tolist())
    ):
        correlated_with = next(
            (moments.names[i] for i in np.flatnonzero(is_correlated[index, :index])),
            None,
        )
        verdict = (
            "correlated"
            if correlated_with
            else "low_variance" if variance <= min_variance + TIE_TOLERANCE else "kept"
        )
        decisions.append(
            PruningDecision(feature, index + 1, correlated_with, variance, verdict)
        )
    return decisions


def prune(
    df: DataFrame, features: Sequence[str], **thresholds: float
) -> list[PruningDecision]:
    """Run `classify_features` on the whole DataFrame."""
    return classify_features(Moments.of(df, features), **thresholds)


def prune_features_by_key(
    moments: KeyedMoments, features: Sequence[str], **thresholds: float
) -> DataFrame:
    """Run `classify_features` for each key and return one row per key and feature."""

    def compute_decisions(key_moments: Moments) -> dict:
        return {
            "verdicts": [
                decision._asdict()
                for decision in classify_features(
                    key_moments.only(features), **thresholds
                )
            ]
        }

    decisions_df = moments.derive(
        f"verdicts array<struct<{PRUNING_DECISION_SCHEMA}>>", compute_decisions
    )
    return decisions_df.select(*moments.by, F.inline("verdicts"))


def select_features(df: DataFrame, features: Sequence[str]) -> list[str]:
    """Return the features that `prune` keeps, in their original order."""
    return [
        decision.feature
        for decision in prune(df, features)
        if decision.verdict == "kept"
    ]
