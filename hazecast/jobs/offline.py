"""Offline modelling on the cleaned table: the serving scaler, feature importance and the seasonal forecast."""

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.functions import clock
from hazecast.functions.numeric import replace_non_finite, round_half_even
from hazecast.jobs.publish import read_cleaned
from hazecast.models import evaluation, forests, shapley
from hazecast.models.examples import INPUTS, stage_examples
from hazecast.models.forests import DEFAULT_MAX_DEPTH, ForestModel
from hazecast.models.linear import LinearModel
from hazecast.models.trees import Trees
from hazecast.operators import forecasting, selection, splits
from hazecast.operators.cleaning import drop_incomplete
from hazecast.operators.scaling import Scaler
from hazecast.schema import (
    AQI_COL,
    FEATURES,
    ORDINAL_COL,
    SEQ_COL,
    SPLIT_COL,
    STATION_COL,
)
from hazecast.session import run_concurrently
from hazecast.sources import csv_tables, files

log = logging.getLogger(__name__)

LABELS = (ORDINAL_COL, AQI_COL)


def fit_scaler(spark: SparkSession, data_path: str, scaler_path: str) -> Scaler:
    """Fit a standard scaler on all labelled rows of the cleaned table, save it, and return the reloaded scaler."""
    labelled_df = replace_non_finite(
        drop_incomplete(read_cleaned(spark, data_path), LABELS), FEATURES
    )
    Scaler.standard(labelled_df, FEATURES).save(spark, scaler_path)
    return Scaler.load(spark, scaler_path)


def compute_feature_importance(
    cleaned_df: DataFrame,
    explanations_path: str,
    trees: int = 100,
    depth: int = DEFAULT_MAX_DEPTH,
) -> DataFrame:
    """Fit a forest for the ordinal, write per-row Shapley values, and rank features by impurity and Shapley importance."""
    spark = cleaned_df.sparkSession
    labelled_df = forests.prepare_labelled_rows(cleaned_df, [ORDINAL_COL])
    examples_df = stage_examples(labelled_df, FEATURES, [SEQ_COL], [ORDINAL_COL], trees)
    forest = Trees.from_saved(
        spark, forests.fit_forest(examples_df, ORDINAL_COL, trees, depth), FEATURES
    )
    importance = shapley.shapley_importance(
        files.stage(shapley.explain(labelled_df, forest, [SEQ_COL]), explanations_path)
    )
    ranked_features = selection.rank_features(importance)
    log.info(
        "strongest features: %s; weakest: %s",
        ranked_features[:5],
        ranked_features[:-6:-1],
    )
    comparison_df = shapley.compare_importances(
        spark, forest.impurity_importance(), importance
    )
    return comparison_df.select(
        "feature",
        F.lit(examples_df.count()).cast("bigint").alias("n_rows"),
        *comparison_df.columns[1:],
    )


def _split_holdout(cleaned_df: DataFrame, seed: int) -> DataFrame:
    return splits.random_holdout(
        forests.prepare_labelled_rows(cleaned_df, LABELS), [SEQ_COL], seed=seed
    )


def load_or_fit_forests(
    cleaned_df: DataFrame,
    model_path: str,
    trees: int = 300,
    depth: int = DEFAULT_MAX_DEPTH,
    seed: int = 42,
) -> list[ForestModel]:
    """Load the saved ordinal and AQI forests. If loading fails, fit new ones on an 80% training split and save them."""
    spark = cleaned_df.sparkSession
    try:
        return forests.load_forests(spark, model_path)
    except (OSError, ValueError, KeyError, PySparkException, Py4JJavaError) as error:
        log.info("fitting new forests, as none load from %s: %s", model_path, error)
    examples_df = stage_examples(
        splits.filter_split(_split_holdout(cleaned_df, seed), splits.TRAIN),
        FEATURES,
        [SEQ_COL],
        LABELS,
        trees,
    )
    fit = partial(
        forests.fit_forest, examples_df.persist(), trees=trees, depth=depth, seed=seed
    )
    try:
        feature_means = examples_df.agg(
            *(F.avg(F.col(INPUTS)[i]) for i in range(len(FEATURES)))
        ).first()
        fitted_forests = run_concurrently(spark, fit, LABELS)
    finally:
        examples_df.unpersist()
    models = [
        ForestModel(forest, dict(zip(FEATURES, feature_means)))
        for forest in fitted_forests
    ]
    forests.save_forests(spark, models, model_path)
    return models


def predict_both_labels(
    cleaned_df: DataFrame,
    model_path: str,
    trees: int = 300,
    depth: int = DEFAULT_MAX_DEPTH,
    seed: int = 42,
) -> DataFrame:
    """Predict both labels for every labelled row using `load_or_fit_forests`, and log the holdout error metrics."""
    return _predict_and_report(
        cleaned_df,
        load_or_fit_forests(cleaned_df, model_path, trees, depth, seed),
        seed,
    )


def _predict_and_report(
    cleaned_df: DataFrame, models: Sequence[ForestModel], seed: int
) -> DataFrame:
    df = _split_holdout(cleaned_df, seed)
    models_by_col = {f"predicted_{model.label}": model for model in models}
    for prediction_col, model in models_by_col.items():
        df = model.score(df, prediction_col)
    scored_df = files.stage(
        df.select(SEQ_COL, STATION_COL, SPLIT_COL, *LABELS, *models_by_col)
    )
    for prediction_col, model in models_by_col.items():
        metrics = evaluation.evaluate_predictions(
            splits.filter_split(scored_df, splits.TEST), prediction_col, model.label
        )
        top_features = selection.rank_features(model.importance())[:10]
        log.info(
            "%s on the test rows: %s; most important features: %s",
            model.label,
            metrics,
            top_features,
        )
    return scored_df


def batch_forecast(
    spark: SparkSession,
    data_path: str,
    models: Sequence[forecasting.Model],
    run_date: date,
    output_path: str,
    days: int = 3,
    seed: int = 42,
) -> DataFrame:
    """Forecast each model's label from each station's seasonal baseline for the month, and overwrite the results CSV.

    For linear models and forests, a measurement that a station never reported is imputed with its typical training value.
    """
    today = clock.to_utc_date(run_date)
    baseline_df = forecasting.seasonal_baseline(
        read_cleaned(spark, data_path), today.year, today.month
    )
    forecast_df = forecasting.perturb_weather(
        forecasting.explode_horizon(baseline_df, today, days), seed
    )
    rounded_cols = []
    for model in models:
        prediction_col = f"predicted_{model.label}"
        scorer = (
            replace(model, missing_as_center=True)
            if isinstance(model, LinearModel | ForestModel)
            else model
        )
        forecast_df = scorer.score(forecast_df, prediction_col)
        rounded_cols.append(round_half_even(prediction_col, 2).alias(prediction_col))
    results_df = forecast_df.select(
        STATION_COL, forecasting.DATE, "tier", *forecasting.DRIFT_COLUMNS, *rounded_cols
    )
    return csv_tables.write_csv(results_df, output_path)


def forecast_with_forests(
    spark: SparkSession,
    data_path: str,
    model_path: str,
    run_date: date,
    output_path: str,
    trees: int = 300,
    depth: int = DEFAULT_MAX_DEPTH,
    seed: int = 42,
) -> DataFrame:
    """Run the offline prediction job: load or fit the forests, log their holdout metrics, and write a `batch_forecast`."""
    cleaned_df = files.stage(read_cleaned(spark, data_path))
    models = load_or_fit_forests(cleaned_df, model_path, trees, depth, seed)
    _predict_and_report(cleaned_df, models, seed)
    return batch_forecast(spark, data_path, models, run_date, output_path, seed=seed)
