"""Training data preparation: features and target, feature pruning, splitting, scaling and sampling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.functions.numeric import replace_non_finite
from hazecast.operators import features, ranking, selection, sequences, splits
from hazecast.operators.cleaning import drop_incomplete
from hazecast.operators.scaling import Scaler
from hazecast.schema import (
    AQI_COL,
    FEATURES,
    ORDINAL_COL,
    SEQ_COL,
    SPLIT_COL,
    STATION_COL,
    TARGET_COL,
    TIME_COL,
)
from hazecast.session import create_small_df
from hazecast.sources import files
from hazecast.sources.catalog import load

FIT_SAMPLE_ROWS = 3000
EXPLAIN_SAMPLE_ROWS = 500


def _load_zero_filled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return replace_non_finite(
        load(spark, data_dir, "feature_rows"), FEATURES, 0.0
    ).select(STATION_COL, TIME_COL, *FEATURES)


def _load_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.with_target(load(spark, data_dir, "feature_rows")).select(
        STATION_COL, TIME_COL, TARGET_COL
    )


def _round_trip_scaler(spark: SparkSession, scaler: Scaler) -> Scaler:
    path = f"{files.create_session_dir(spark, 'scaler')}/scaler.json"
    scaler.save(spark, path)
    return Scaler.load(spark, path)


def training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw features and target for every feature row, with missing values imputed."""
    return selection.training_matrix(
        load(spark, data_dir, "feature_rows", declared=False)
    )


def station_training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `training_matrix` with missing labels imputed by station mean, so polluted stations do not bias clean ones."""
    return selection.training_matrix(
        load(spark, data_dir, "feature_rows", declared=False), by=[STATION_COL]
    )


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the raw features by absolute correlation with the AQI."""
    return selection.target_correlations(
        load(spark, data_dir, "feature_rows"), FEATURES
    )


def station_target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the raw features by absolute correlation with the AQI within each station."""
    return selection.target_correlations(
        load(spark, data_dir, "feature_rows"), FEATURES, by=[STATION_COL]
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the absolute correlation of every pair of raw features."""
    return selection.correlation_pairs(
        _load_zero_filled_features(spark, data_dir), FEATURES
    )


def station_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the absolute correlation of every pair of raw features within each station."""
    return selection.correlation_pairs(
        _load_zero_filled_features(spark, data_dir),
        FEATURES,
        by=[STATION_COL],
        identity=[TIME_COL],
    )


def prune_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which raw features are dropped from training for high collinearity or low variance."""
    return create_small_df(
        spark,
        selection.prune(_load_zero_filled_features(spark, data_dir), FEATURES),
        selection.PRUNING_DECISION_SCHEMA,
    )


def prune_engineered_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which of the 351 training features are dropped for high collinearity or low variance."""
    features_df = features.build(
        load(spark, data_dir, "feature_rows"), features.TRAINING
    )
    return create_small_df(
        spark,
        selection.prune(features_df, features.TRAINING.names),
        selection.PRUNING_DECISION_SCHEMA,
    )


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature row's row number within its station and its assignment in the 70/15/15 split."""
    return splits.time_split(
        load(spark, data_dir, "feature_rows").select(STATION_COL, TIME_COL)
    )


def target_order_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag stations that need a random split because their target is monotonic, or constant over the train rows."""
    return splits.check_target_order(_load_targets(spark, data_dir))


def guarded_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time split, falling back to a random split for stations that need it."""
    return splits.time_split_with_fallback(_load_targets(spark, data_dir))[0]


def _trim_outliers(spark: SparkSession, data_dir: str) -> tuple[DataFrame, splits.Trim]:
    split_df = files.stage(splits.time_split(_load_targets(spark, data_dir)))
    trim = splits.Trim.of(split_df)
    return trim.apply(split_df), trim


def trim_target_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time split with target outliers removed and the outlier bounds added as columns."""
    trimmed_df, trim = _trim_outliers(spark, data_dir)
    bound_cols = {
        "lower_bound": F.lit(trim.lower).cast("double"),
        "upper_bound": F.lit(trim.upper).cast("double"),
    }
    return trimmed_df.select(STATION_COL, TIME_COL, SPLIT_COL, TARGET_COL).withColumns(
        bound_cols
    )


def station_trimmed_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time split with target outliers removed using per-station rather than global bounds."""
    targets_df = selection.with_target(
        load(spark, data_dir, "feature_rows").select(STATION_COL, TIME_COL, AQI_COL),
        by=[STATION_COL],
    )
    trimmed_df = splits.trim_outliers_by_group(
        files.stage(splits.time_split(targets_df.drop(AQI_COL)))
    )
    return trimmed_df.selectExpr(
        STATION_COL,
        TIME_COL,
        SPLIT_COL,
        TARGET_COL,
        "lower AS lower_bound",
        "upper AS upper_bound",
    )


def split_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report distribution drift in the trimmed target between the train and test splits."""
    return splits.split_drift_report(_trim_outliers(spark, data_dir)[0])


def station_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report `split_drift` per station, since opposite shifts cancel out in the global aggregate."""
    return splits.split_drift_report(
        _trim_outliers(spark, data_dir)[0], by=[STATION_COL]
    )


def standard_scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the features of all rows using the train split's mean and standard deviation."""
    split_df = files.stage(
        splits.time_split(_load_zero_filled_features(spark, data_dir))
    )
    scaler = _round_trip_scaler(
        spark, Scaler.standard(splits.filter_split(split_df, splits.TRAIN), FEATURES)
    )
    return scaler.transform(split_df).select(
        STATION_COL, TIME_COL, SPLIT_COL, *FEATURES
    )


def fit_minmax_scaled_matrix(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Scaler]:
    """Fit a min-max scaler on the train split and return the scaled, time-split training matrix and the scaler."""
    split_df = files.stage(
        splits.time_split(
            selection.training_matrix(load(spark, data_dir, "feature_rows"))
        )
    )
    scaler = _round_trip_scaler(
        spark,
        Scaler.min_max(
            splits.filter_split(split_df, splits.TRAIN), [*FEATURES, TARGET_COL]
        ),
    )
    return scaler.transform(split_df), scaler


def minmax_scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the features and target by their train range, adding the inverse-transformed `target_restored`."""
    scaled_df, scaler = fit_minmax_scaled_matrix(spark, data_dir)
    return scaled_df.select(
        STATION_COL,
        TIME_COL,
        SPLIT_COL,
        *FEATURES,
        TARGET_COL,
        scaler.restore(TARGET_COL, TARGET_COL).alias("target_restored"),
    )


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sliding windows of 24 scaled rows, each labelled with the next row's target."""
    return sequences.make_sequences(fit_minmax_scaled_matrix(spark, data_dir)[0])


def multi_step_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sliding windows of 24 scaled rows, each labelled with the next 72 targets for a three-day forecast horizon."""
    return sequences.make_sequences(
        fit_minmax_scaled_matrix(spark, data_dir)[0], horizon=72
    )


def random_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random 80/20 split of the labelled cleaned rows."""
    labelled_df = drop_incomplete(
        load(spark, data_dir, "cleaned_rows"), [ORDINAL_COL, AQI_COL]
    )
    return splits.random_holdout(labelled_df.select(SEQ_COL, STATION_COL), [SEQ_COL])


def importance_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a random sample for quickly fitting a forest, with a smaller subsample flagged `to_explain`."""
    labelled_df = drop_incomplete(
        load(spark, data_dir, "cleaned_rows"), [ORDINAL_COL]
    ).select(SEQ_COL, STATION_COL, ORDINAL_COL)
    sample_df = ranking.sample_exact(labelled_df, FIT_SAMPLE_ROWS, [SEQ_COL])
    return sample_df.withColumn(
        "to_explain", F.col("draw_no") < EXPLAIN_SAMPLE_ROWS
    ).drop("draw_no")
