"""Random forests as MLlib models: training, persistence, cross-validation and feature ablation."""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.functions.numeric import finite_or_default, replace_non_finite
from hazecast.models import bootstraps, bundle
from hazecast.models.ensembles import as_model
from hazecast.models.examples import INPUTS, with_prediction
from hazecast.models.histograms import Growth, binned
from hazecast.models.validation import Fold, Folds, Overall
from hazecast.operators.cleaning import drop_incomplete
from hazecast.operators.features import RAW
from hazecast.schema import FEATURES, ORDINAL_COL
from hazecast.session import create_small_df

DEFAULT_MAX_DEPTH = 5
# Histogram memory limit per task; trees that do not fit are trained in a later batch.
_MAX_HISTOGRAM_BYTES = 64 << 20


@dataclass(frozen=True)
class ForestModel:
    """A fitted forest and an ordered mapping of its features to their training means.

    Missing values are imputed with 0, as in training, or with the training mean if `missing_as_center` is set.
    """

    forest: RandomForestRegressionModel
    features: Mapping[str, float]
    missing_as_center: bool = False
    preset = RAW

    @property
    def label(self) -> str:
        return self.forest.getLabelCol()

    def score(self, rows: DataFrame, output: str) -> DataFrame:
        defaults = (
            self.features
            if self.missing_as_center
            else dict.fromkeys(self.features, 0.0)
        )
        return with_prediction(rows, self.forest, defaults, output)

    def importance(self) -> dict[str, float]:
        """Return each feature's importance as its share of the forest's variance reduction."""
        return dict(
            zip(self.features, self.forest.featureImportances.toArray().tolist())
        )


def save_forests(
    spark: SparkSession, models: Sequence[ForestModel], folder: str
) -> None:
    """Save forests that share the same features to a new subfolder, then commit them by writing the manifest."""
    subfolder = f"forests-{uuid.uuid4().hex}"
    PipelineModel([model.forest for model in models]).save(f"{folder}/{subfolder}")
    manifest = {
        "forests": subfolder,
        "targets": [model.label for model in models],
        "features": models[0].features,
    }
    bundle.write_manifest(spark, folder, manifest)


def load_forests(spark: SparkSession, folder: str) -> list[ForestModel]:
    """Load forests written by `save_forests`, warning if they were saved with different library versions."""
    manifest = bundle.read_manifest(spark, folder)
    stages = PipelineModel.load(f"{folder}/{manifest['forests']}").stages
    return [ForestModel(forest, manifest["features"]) for forest in stages]


def prepare_labelled_rows(cleaned_df: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Drop rows missing any of `labels` and impute missing features with 0."""
    return replace_non_finite(drop_incomplete(cleaned_df, labels), FEATURES, 0.0)


class BinnedForestRegressor(RandomForestRegressor):
    """A histogram-based forest that caches one byte per row and feature, versus MLlib's four bytes per row and tree.

    Falls back to MLlib for categorical features, unsupported parameters and deep trees, whose nodes have too few rows
    to justify a block scan each.
    """

    _PARAMS = {
        "featuresCol",
        "labelCol",
        "predictionCol",
        "numTrees",
        "maxDepth",
        "featureSubsetStrategy",
        "seed",
    }
    _DEPTHS = range(1, 9)

    def _given_params(self) -> dict:
        return {
            param.name: self.getOrDefault(param)
            for param in self.params
            if self.isSet(param)
        }

    def _is_plain(self) -> bool:
        is_supported = (
            set(self._given_params()) <= self._PARAMS
            and self.getMaxDepth() in self._DEPTHS
        )
        return is_supported and self.getFeatureSubsetStrategy() == "all"

    def _fit(self, dataset: DataFrame) -> RandomForestRegressionModel:
        attrs_by_type = (
            dataset.schema[self.getFeaturesCol()]
            .metadata.get("ml_attr", {})
            .get("attrs", {})
        )
        if not (self._is_plain() and set(attrs_by_type) <= {"numeric"}):
            return super()._fit(dataset)
        return self.fit_arrays(dataset, vector_to_array(F.col(self.getFeaturesCol())))

    def fit_arrays(
        self, dataset: DataFrame, inputs: Column
    ) -> RandomForestRegressionModel:
        """Fit on arrays of doubles, which avoids converting each row to a vector and back on every scan."""
        if not self._is_plain():
            return super()._fit(
                dataset.withColumn(self.getFeaturesCol(), array_to_vector(inputs))
            )
        n_trees = self.getNumTrees()
        depth = self.getMaxDepth()
        seed = self.getSeed()
        params, fitted_trees = self._given_params(), []
        with binned(
            dataset, inputs, self.getLabelCol(), F.lit(True), seed, n_trees
        ) as data:
            growth = Growth(len(data.cuts), len(data.cuts), data.unit, seed)
            batch_size = max(
                1, _MAX_HISTOGRAM_BYTES // growth.sums_bytes(2 ** (depth - 1))
            )
            while len(fitted_trees) < n_trees:
                fitted_trees += bootstraps.grow_trees(
                    data.blocks,
                    growth,
                    range(len(fitted_trees), n_trees)[:batch_size],
                    depth,
                )
        return as_model(
            dataset.sparkSession,
            RandomForestRegressionModel,
            fitted_trees,
            [1.0] * n_trees,
            data.cuts,
            **params,
        )


def build_regressor(
    label: str, trees: int = 100, depth: int = DEFAULT_MAX_DEPTH, seed: int = 42
) -> BinnedForestRegressor:
    """Build a bagged forest regressor that considers every feature at each split and outputs `predicted_<label>`."""
    return BinnedForestRegressor(
        labelCol=label,
        predictionCol=f"predicted_{label}",
        numTrees=trees,
        maxDepth=depth,
        featureSubsetStrategy="all",
        seed=seed,
    )


def fit_forest(
    examples_df: DataFrame,
    label: str,
    trees: int = 100,
    depth: int = DEFAULT_MAX_DEPTH,
    seed: int = 42,
) -> RandomForestRegressionModel:
    """Fit the estimator from `build_regressor` on staged training examples."""
    return build_regressor(label, trees, depth, seed).fit_arrays(
        examples_df, F.col(INPUTS)
    )


class _ColumnScorer(Transformer):
    """Adds a forest's `prediction` column using batch inference."""

    def __init__(self, forest: RandomForestRegressionModel, features: Sequence[str]):
        super().__init__()
        self.forest, self.features = forest, features

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return with_prediction(
            dataset, self.forest, dict.fromkeys(self.features, 0.0), "prediction"
        )


class _ColumnForest(Estimator):
    """A forest estimator that reads features from individual columns and imputes missing values with 0."""

    def __init__(self, forest: BinnedForestRegressor, features: Sequence[str]):
        super().__init__()
        self.forest, self.features = forest, features

    def _fit(self, dataset: DataFrame) -> _ColumnScorer:
        inputs = F.array(*(finite_or_default(name, 0.0) for name in self.features))
        return _ColumnScorer(
            self.forest.copy().fit_arrays(dataset, inputs), self.features
        )


def _cross_validate(
    rows: DataFrame, feature_sets: Mapping[str, Sequence[str]], trees: int, depth: int
) -> dict[str, list[Fold]]:
    """Cross-validate a forest on the ordinal target for each feature set, using the same folds."""
    all_features = list(
        dict.fromkeys(name for features in feature_sets.values() for name in features)
    )
    estimators = {
        name: _ColumnForest(build_regressor(ORDINAL_COL, trees, depth), features)
        for name, features in feature_sets.items()
    }
    return Folds.of(rows, all_features, ORDINAL_COL, trees_at_once=trees).validate(
        estimators
    )


def fold_report(
    rows: DataFrame,
    features: Sequence[str] = FEATURES,
    trees: int = 100,
    depth: int = DEFAULT_MAX_DEPTH,
) -> DataFrame:
    """Report a forest's MSE per fold, with the mean MSE, RMSE and MSE standard deviation across folds."""
    folds = _cross_validate(rows, {"all": features}, trees, depth)["all"]
    ddl = (
        "fold_no int, n_rows bigint, first_seq bigint, last_seq bigint, baseline_mse double, mse double, "
        "mean_mse double, rmse double, mse_sd double"
    )
    return create_small_df(
        rows.sparkSession, [(*fold, *Overall.of(folds)) for fold in folds], ddl
    )


def _percent_change(before: float, after: float) -> float | None:
    if before == after:
        return 0.0
    return 100 * (after - before) / before if before else None


def ablation_report(
    rows: DataFrame,
    importance: dict[str, float],
    n_dropped: int = 2,
    trees: int = 100,
    depth: int = DEFAULT_MAX_DEPTH,
) -> DataFrame:
    """Cross-validate with and without the `n_dropped` least important features, using the same folds."""
    least_important = sorted(importance, key=lambda name: (importance[name], name))[
        :n_dropped
    ]
    feature_sets = {
        "full": list(importance),
        "reduced": [name for name in importance if name not in least_important],
    }
    results = list(_cross_validate(rows, feature_sets, trees, depth).values())
    full_rmse = Overall.of(results[0]).rmse
    records = []
    for (variant, features), folds, dropped in zip(
        feature_sets.items(), results, (None, ",".join(least_important))
    ):
        mse, rmse, mse_sd = Overall.of(folds)
        rmse_change = _percent_change(full_rmse, rmse)
        records.append(
            (
                variant,
                len(features),
                dropped,
                sum(fold.n_rows for fold in folds),
                mse,
                rmse,
                mse_sd,
                rmse_change,
            )
        )
    ddl = (
        "variant string, n_features int, dropped string, n_rows bigint, mean_mse double, rmse double, mse_sd double, "
        "rmse_change_percent double"
    )
    return create_small_df(rows.sparkSession, records, ddl)
