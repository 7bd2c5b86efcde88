"""Feature importance and prediction explanations for the ordinal AQI."""

from pyspark.sql import DataFrame, SparkSession

from hazecast.jobs import offline
from hazecast.models import forests, shapley
from hazecast.models.trees import Trees
from hazecast.operators.ranking import top_k
from hazecast.schema import FEATURES, ORDINAL_COL, SEQ_COL
from hazecast.sources.catalog import load
from hazecast.sources.files import create_session_dir

NUM_COMPARED_FEATURES = 15


def _load_forest(spark: SparkSession, data_dir: str) -> Trees:
    return Trees.from_table(load(spark, data_dir, "forest_nodes"), FEATURES)


def _compute_shapley_importance(
    cleaned_df: DataFrame, forest: Trees
) -> dict[str, float]:
    return dict.fromkeys(FEATURES, 0.0) | shapley.shapley_importance(
        shapley.explain(cleaned_df, forest, [SEQ_COL])
    )


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the stored forest's prediction for each cleaned row into per-feature Shapley values."""
    return shapley.explain(
        load(spark, data_dir, "cleaned_rows"), _load_forest(spark, data_dir), [SEQ_COL]
    )


def feature_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each feature's contribution to the stored forest's predictions by decile of its values."""
    return shapley.summarize_dependence(
        explain_predictions(spark, data_dir),
        load(spark, data_dir, "cleaned_rows"),
        FEATURES,
    )


def compare_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored forest's top 15 features by Shapley importance, along with their impurity importance."""
    forest = _load_forest(spark, data_dir)
    importance = _compute_shapley_importance(
        load(spark, data_dir, "cleaned_rows"), forest
    )
    comparison_df = shapley.compare_importances(
        spark, forest.impurity_importance(), importance
    )
    return top_k(comparison_df, "shapley_importance", NUM_COMPARED_FEATURES)


def feature_importance_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a new forest and return the Shapley and impurity importance of every feature."""
    explanations_path = f"{create_session_dir(spark, 'study')}/explanations"
    return offline.compute_feature_importance(
        load(spark, data_dir, "cleaned_rows"), explanations_path
    )


def ablate_weakest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the change in cross-validation error after dropping the stored forest's two least important features."""
    cleaned_df = load(spark, data_dir, "cleaned_rows")
    importance = _compute_shapley_importance(cleaned_df, _load_forest(spark, data_dir))
    return forests.ablation_report(
        forests.prepare_labelled_rows(cleaned_df, [ORDINAL_COL]), importance
    )
