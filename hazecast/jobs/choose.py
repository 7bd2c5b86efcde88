"""Select a regressor by cross-validation and save the best one with its scaler as a single pipeline."""

import logging
import uuid
from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator, PipelineModel
from pyspark.sql import DataFrame, SparkSession

from hazecast.jobs.train import LINEAR_PENALTIES
from hazecast.models import bundle, forests, stages
from hazecast.models.validation import (
    DEFAULT_NUM_FOLDS,
    Folds,
    Overall,
    mean_squared_error,
)
from hazecast.operators.cleaning import drop_incomplete
from hazecast.schema import FEATURES, ORDINAL_COL
from hazecast.session import create_small_df

log = logging.getLogger(__name__)

CV_REPORT_SCHEMA = (
    "model_name string, fold_no int, n_rows bigint, mse double, mean_mse double, rmse double, mse_sd double, "
    "is_best boolean, refit_mse double"
)


def default_candidates(label: str = ORDINAL_COL) -> dict[str, Estimator]:
    """Return the default estimators: least squares, ridge regression and a random forest."""
    linear_estimators = {
        name: stages.LeastSquares(penalty=penalty)
        for name, penalty in LINEAR_PENALTIES.items()
    }
    return {
        **linear_estimators,
        "forest": forests.build_regressor(label).setPredictionCol("prediction"),
    }


def load_best_model(spark: SparkSession, model_dir: str) -> PipelineModel:
    """Load the model saved by `select_by_cross_validation`. It accepts unscaled rows with columns in any order."""
    return PipelineModel.load(
        f"{model_dir}/{bundle.read_manifest(spark, model_dir)['pipeline']}"
    )


def select_by_cross_validation(
    cleaned_df: DataFrame,
    model_dir: str,
    candidates: Mapping[str, Estimator] | None = None,
    folds: int = DEFAULT_NUM_FOLDS,
    features: Sequence[str] = FEATURES,
    label: str = ORDINAL_COL,
) -> DataFrame:
    """Cross-validate MLlib regressors on the labelled rows, refit the best on all of them, and save it to `model_dir`.

    Each candidate gets a standard scaler, refitted for each fold on the training data only. The candidate with the
    lowest mean MSE is selected, with ties going to the first listed. Returns one row per candidate and fold; the best
    candidate's rows also have `refit_mse`, the error of the reloaded model. A rerun replaces the saved model.
    """
    spark = cleaned_df.sparkSession
    candidates = default_candidates(label) if candidates is None else candidates
    if not candidates:
        raise ValueError("there are no candidates to choose from")
    pipelines = {
        name: stages.build_scaled_pipeline(regressor, features, label)
        for name, regressor in candidates.items()
    }
    max_trees = max(
        est.getOrDefault("numTrees") if est.hasParam("numTrees") else 1
        for est in candidates.values()
    )
    cv_data = Folds.of(
        drop_incomplete(cleaned_df, [label]), features, label, folds, max_trees
    )
    cv_results = cv_data.validate(pipelines)
    metrics = {
        name: Overall.of(fold_results) for name, fold_results in cv_results.items()
    }
    best_name = min(metrics, key=lambda name: metrics[name].mean_mse)
    log.info("%s wins among %s", best_name, metrics)

    # Save to a new subdirectory; the model only becomes current once the manifest points to it.
    pipeline_dir = f"pipeline-{uuid.uuid4().hex}"
    pipelines[best_name].fit(cv_data.rows).save(f"{model_dir}/{pipeline_dir}")
    manifest = {
        "pipeline": pipeline_dir,
        "model": best_name,
        "target": label,
        "features": list(features),
        "folds": folds,
    }
    bundle.write_manifest(
        spark,
        model_dir,
        manifest
        | {"errors": {name: summary._asdict() for name, summary in metrics.items()}},
    )
    refit_mse = mean_squared_error(
        load_best_model(spark, model_dir), cv_data.rows, label
    )

    records = [
        (
            name,
            fold.fold_no,
            fold.n_rows,
            fold.mse,
            *metrics[name],
            name == best_name,
            refit_mse if name == best_name else None,
        )
        for name, fold_results in cv_results.items()
        for fold in fold_results
    ]
    return create_small_df(spark, records, CV_REPORT_SCHEMA)
