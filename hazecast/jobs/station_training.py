"""Train an independent AQI model for each station, using only that station's rows.

Every step is a join or an aggregation by station, so the number of Spark stages is independent of the station count.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.functions.numeric import clip, replace_non_finite
from hazecast.jobs.train import LINEAR_PENALTIES, read_training_rows
from hazecast.models import evaluation, per_station
from hazecast.models.linear import fit_unscaled
from hazecast.operators import selection, splits
from hazecast.operators.keyed_moments import KeyedMoments
from hazecast.operators.moments import Moments
from hazecast.operators.splits import TEST, TRAIN, filter_split
from hazecast.schema import FEATURES, SPLIT_COL, STATION_COL, TARGET_COL, TIME_COL
from hazecast.sources import files

log = logging.getLogger(__name__)

_MAX_LOGGED_STATIONS = 20


def read_models(spark: SparkSession, model_dir: str) -> DataFrame:
    """Read the saved table of per-station models, for use with `per_station.score`."""
    return spark.read.parquet(
        files.require_path(spark, f"{model_dir}/models", "table of station models")
    )


def _global_model_prediction(
    split_df: DataFrame, label_col: str, penalty: float
) -> Column:
    """Fit one model on all stations and return its prediction clipped at 0, or null without labelled training rows."""
    train_df = filter_split(selection.with_target(split_df, label_col), TRAIN).dropna(
        subset=TARGET_COL
    )
    moments = Moments.of(
        train_df, [*selection.select_features(split_df, FEATURES), TARGET_COL]
    )
    if not moments.count:
        return F.lit(None).cast("double")
    return clip(fit_unscaled("shared", moments, penalty).prediction(FEATURES), low=0)


def _fit_and_save(
    df: DataFrame,
    split_counts_df: DataFrame,
    model_dir: str,
    temp_dir: str,
    penalty: float,
) -> None:
    """Fit and save the models. Training and non-training moments are computed in one pass; feature pruning uses both."""
    flagged_df = df.withColumn("trains", F.col("is_kept") & (F.col(SPLIT_COL) == TRAIN))
    split_moments = KeyedMoments.of(
        flagged_df, [*FEATURES, TARGET_COL], [STATION_COL, "trains"], [TIME_COL]
    )
    split_moments = split_moments.with_table(
        lambda table: files.stage(table, f"{temp_dir}/moments")
    )
    station_moments = split_moments.rolled_up([STATION_COL])
    files.write_table(
        selection.correlations_by_key(station_moments, FEATURES),
        f"{model_dir}/correlations",
        "parquet",
    )
    pruning_df = files.stage(
        selection.prune_features_by_key(station_moments, FEATURES),
        f"{model_dir}/verdicts",
    )

    ordered_features = F.sort_array(F.collect_list(F.struct("feature_no", "feature")))[
        "feature"
    ]
    selected_features_df = (
        pruning_df.where("verdict = 'kept'")
        .groupBy(STATION_COL)
        .agg(ordered_features.alias("kept"))
    )
    models_df = per_station.fit(
        split_moments.with_table(lambda table: table.where("trains")),
        selected_features_df,
        penalty,
    )
    all_stations_df = split_counts_df.join(models_df, STATION_COL, "left").withColumn(
        "fitted", F.col("features").isNotNull()
    )
    files.write_table(all_stations_df, f"{model_dir}/models", "parquet")


def train_station_models(
    spark: SparkSession,
    table_path: str,
    model_dir: str,
    penalty: float = LINEAR_PENALTIES["ridge"],
) -> DataFrame:
    """Fit, save and evaluate a ridge model for each station, and compare it with a global baseline model.

    Target imputation, outlier removal, feature pruning and scaling are all done per station. Overwrites the `models`,
    `correlations` and `verdicts` tables in `model_dir`. Returns one row per station with the test metrics of the
    reloaded model and, as `shared_rmse`, the global model's RMSE. `fitted` is false for a station with no labels, no
    features left after pruning, or a constant training target.
    """
    input_df = read_training_rows(spark, table_path)
    label_col = selection.resolve_label_column(input_df)
    features_df = replace_non_finite(input_df, FEATURES, 0.0).select(
        STATION_COL, TIME_COL, *FEATURES, label_col
    )
    with files.temp_working_dir(spark, "stations") as temp_dir:
        split_df = files.stage(splits.time_split(features_df), f"{temp_dir}/split")
        split_counts_df = split_df.groupBy(STATION_COL).agg(
            *(F.count_if(F.col(SPLIT_COL) == s).alias(f"n_{s}") for s in (TRAIN, TEST))
        )
        # Unlabelled stations need no special case: filling with 0 makes their target constant, so no model is fitted.
        labelled_df = selection.with_group_target(split_df, label_col).fillna(
            {TARGET_COL: 0.0}
        )
        flagged_df = splits.mark_outliers(
            labelled_df,
            files.stage(splits.outlier_bounds(labelled_df), f"{temp_dir}/bounds"),
        )
        _fit_and_save(flagged_df, split_counts_df, model_dir, temp_dir, penalty)

        models_df = read_models(spark, model_dir)
        scored_df = per_station.score(
            filter_split(flagged_df, TEST).where("is_kept"), models_df
        ).dropna(subset="prediction")
        comparison_df = scored_df.withColumn(
            "shared", _global_model_prediction(split_df, label_col, penalty)
        )
        metrics_df = comparison_df.groupBy(STATION_COL).agg(
            *evaluation.error_metric_columns("prediction", ["rmse", "mae", "r2"]),
            *evaluation.error_metric_columns("shared", ["rmse"], prefix="shared_"),
        )
        model_summary_df = models_df.select(
            STATION_COL,
            "n_train",
            "n_test",
            "fitted",
            "features",
            "weights",
            "intercept",
        )
        report_df = files.stage(model_summary_df.join(metrics_df, STATION_COL, "left"))

    unfitted_df = report_df.where("NOT fitted").select(STATION_COL)
    logged_stations = [
        station
        for (station,) in unfitted_df.orderBy(STATION_COL).take(_MAX_LOGGED_STATIONS)
    ]
    log.info(
        "%s stations got no model, starting with %s",
        unfitted_df.count(),
        logged_stations,
    )
    return report_df
