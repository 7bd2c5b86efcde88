"""Scoring, ensembling and evaluation queries for the stored linear models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.functions.numeric import clip, finite_or_default
from hazecast.jobs import evaluate
from hazecast.models import evaluation, linear
from hazecast.models.sequence_models import SequenceModel, load_linear
from hazecast.operators import selection, sequences, splits
from hazecast.schema import (
    AQI_COL,
    FEATURES,
    SPLIT_COL,
    STATION_COL,
    TARGET_COL,
    TIME_COL,
)
from hazecast.sources.catalog import load, get_table_path
from hazecast.sources.files import create_session_dir, stage


def _score_with_stored_models(
    spark: SparkSession, data_dir: str, features_df: DataFrame
) -> tuple[DataFrame, list[str]]:
    models = linear.load_aqi_models(load(spark, data_dir, "stored_models"))
    return evaluation.score_models(features_df, models), [
        model.name for model in models
    ]


def _score_and_split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """Return the scored holdout rows, staged so the split is computed once, and the model names.

    Scoring runs before the split so that a few prediction columns are shuffled instead of all the features.
    """
    scored_df, model_names = _score_with_stored_models(
        spark, data_dir, selection.with_target(load(spark, data_dir, "feature_rows"))
    )
    split_df = splits.time_split(
        scored_df.select(
            STATION_COL,
            TIME_COL,
            TARGET_COL,
            *map(evaluation.prediction_column_name, model_names)
        )
    )
    return stage(split_df.where(F.col(SPLIT_COL) != splits.TRAIN)), model_names


def score_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored AQI model's prediction for every feature row."""
    return evaluation.unpivot_predictions(
        *_score_with_stored_models(
            spark, data_dir, load(spark, data_dir, "feature_rows")
        ),
        [STATION_COL, TIME_COL]
    )


def score_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row's AQI as the stored sequence model predicts it from the 24 rows before."""
    model = linear.load_model(load(spark, data_dir, "stored_models"), "lookback")
    model_features = [
        name for name in FEATURES if any(term.feature == name for term in model.terms)
    ]
    scored_df = sequences.score_windows(
        load(spark, data_dir, "feature_rows"),
        model.on_windows(model_features),
        model_features,
        keep=[AQI_COL],
    )
    prediction = clip(model.in_label_units("score"), low=0)
    return scored_df.select(
        STATION_COL,
        TIME_COL,
        finite_or_default(AQI_COL).alias("actual"),
        prediction.alias("prediction"),
    )


def evaluate_sequence_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's errors on its test windows, for the stored sequence model saved to files and loaded from them."""
    model_dir = create_session_dir(spark, "sequence_model")
    SequenceModel.from_linear(
        linear.load_model(load(spark, data_dir, "stored_models"), "lookback")
    ).save(spark, model_dir)
    return evaluate.evaluate_sequence_model(
        spark, get_table_path(data_dir, "feature_rows"), model_dir, load_linear
    )


def ensemble_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test set predictions from the ensemble of stored AQI models, or no rows with fewer than two models."""
    scored_df, model_names = _score_and_split(spark, data_dir)
    prediction = evaluation.ensemble_prediction(
        evaluation.compute_ensemble_weights(scored_df, model_names)
    ).alias("prediction")
    return (
        splits.filter_split(scored_df, splits.TEST)
        .select(STATION_COL, TIME_COL, TARGET_COL, prediction)
        .where(F.lit(len(model_names) > 1))
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the stored AQI models and their ensemble by test RMSE."""
    return evaluation.build_leaderboard(*_score_and_split(spark, data_dir))


def residual_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each stored AQI model's improvement over the baseline, spread and bias on the test set."""
    scored_df, model_names = _score_and_split(spark, data_dir)
    return evaluation.residual_report(
        splits.filter_split(scored_df, splits.TEST), model_names
    )


def station_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the stored AQI models and their ensemble by test RMSE per station, to find each station's best model."""
    return evaluation.build_leaderboard_by_group(
        *_score_and_split(spark, data_dir), [STATION_COL]
    )


def station_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each stored AQI model's improvement over the baseline, spread and bias per station.

    Station-level effects can cancel out in the overall report.
    """
    scored_df, model_names = _score_and_split(spark, data_dir)
    return evaluation.residual_report_by_group(
        splits.filter_split(scored_df, splits.TEST), model_names, [STATION_COL]
    )
