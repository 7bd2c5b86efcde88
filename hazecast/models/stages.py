"""Persistable MLlib stages for feature scaling and exact least squares, usable in a `Pipeline` with any regressor."""

from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Pipeline
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasInputCols,
    HasLabelCol,
    HasOutputCol,
    HasPredictionCol,
)
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.functions.numeric import (
    array_literal_sql,
    finite_or_default_sql,
    replace_non_finite,
)
from hazecast.models.linear import fit_unscaled
from hazecast.operators.moments import Moments
from hazecast.operators.scaling import Scaler

_SCALING_METHODS = {"standard": Scaler.standard, "min_max": Scaler.min_max}


class _ParamsOnlyStage(DefaultParamsReadable, DefaultParamsWritable):
    """Persistence mixin for stages whose entire state is stored in their params."""


class FeatureScalerModel(Model, HasOutputCol, _ParamsOnlyStage):
    """Adds a vector column of the scaled features, in their fitted order. The input columns are left unchanged."""

    scales = Param(
        Params._dummy(),
        "scales",
        "each feature's centre and scale",
        TypeConverters.toList,
    )

    @keyword_only
    def __init__(
        self, *, scales: list[dict] | None = None, outputCol: str = "features"
    ):
        super().__init__()
        self._setDefault(outputCol="features")._set(**self._input_kwargs)

    @property
    def scaler(self) -> Scaler:
        return Scaler.from_document(self.getOrDefault(self.scales))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scaled_sql = ", ".join(
            scale.sql(finite_or_default_sql(scale.feature, 0.0))
            for scale in self.scaler.scales
        )
        return dataset.withColumn(
            self.getOutputCol(), array_to_vector(F.expr(f"array({scaled_sql})"))
        )


class FeatureScaler(Estimator, HasInputCols, HasOutputCol, _ParamsOnlyStage):
    """Fits a `Scaler` using `method` (`standard` or `min_max`). Null, NaN and infinite inputs are treated as 0."""

    method = Param(
        Params._dummy(), "method", "standard or min_max", TypeConverters.toString
    )

    @keyword_only
    def __init__(
        self,
        *,
        inputCols: Sequence[str] = (),
        outputCol: str = "features",
        method: str = "standard",
    ):
        super().__init__()
        self._setDefault(outputCol="features", method="standard")._set(
            **self._input_kwargs
        )

    def _fit(self, dataset: DataFrame) -> FeatureScalerModel:
        method = self.getOrDefault(self.method)
        input_cols = self.getInputCols()
        if method not in _SCALING_METHODS:
            raise ValueError(
                f"there is no scaling {method!r}; choose from: {', '.join(_SCALING_METHODS)}"
            )
        scaler = _SCALING_METHODS[method](
            replace_non_finite(dataset, input_cols, 0.0), input_cols
        )
        if not all(scale.n_values for scale in scaler.scales):
            raise ValueError("a scaler cannot be fitted without rows")
        return FeatureScalerModel(
            scales=scaler.to_document(), outputCol=self.getOutputCol()
        )


class LeastSquaresModel(Model, HasFeaturesCol, HasPredictionCol, _ParamsOnlyStage):
    """Linear model that predicts `intercept` plus the dot product of the features and `weights`."""

    weights = Param(
        Params._dummy(), "weights", "one weight per feature", TypeConverters.toListFloat
    )
    intercept = Param(
        Params._dummy(),
        "intercept",
        "the prediction where all features are 0",
        TypeConverters.toFloat,
    )

    @keyword_only
    def __init__(
        self,
        *,
        weights: Sequence[float] = (),
        intercept: float = 0.0,
        featuresCol: str = "features",
        predictionCol: str = "prediction",
    ):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        weights = F.expr(array_literal_sql(self.getOrDefault(self.weights)))
        terms = F.zip_with(
            vector_to_array(F.col(self.getFeaturesCol())),
            weights,
            lambda value, weight: value * weight,
        )
        prediction = F.aggregate(
            terms,
            F.lit(self.getOrDefault(self.intercept)),
            lambda acc, term: acc + term,
        )
        return dataset.withColumn(self.getPredictionCol(), prediction)


class LeastSquares(
    Estimator, HasFeaturesCol, HasLabelCol, HasPredictionCol, _ParamsOnlyStage
):
    """Minimises the sum of squared errors plus `penalty` times the squared weights of the standardised features.

    The fit is exact and single-pass, even with constant or collinear features, and the penalty is independent of the
    row count and the label's variance. MLlib's `LinearRegression` offers neither guarantee.
    """

    penalty = Param(
        Params._dummy(),
        "penalty",
        "the ridge penalty; 0 for plain least squares",
        TypeConverters.toFloat,
    )

    @keyword_only
    def __init__(
        self,
        *,
        penalty: float = 0.0,
        featuresCol: str = "features",
        labelCol: str = "label",
        predictionCol: str = "prediction",
    ):
        super().__init__()
        self._setDefault(penalty=0.0)._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> LeastSquaresModel:
        feature_array = vector_to_array(F.col(self.getFeaturesCol())).alias("inputs")
        train_df = dataset.select(
            feature_array, F.col(self.getLabelCol()).alias("label")
        )
        if not (size_row := train_df.select(F.size("inputs")).first()):
            raise ValueError("a model cannot be fitted without rows")
        feature_cols = {f"x{i}": F.col("inputs")[i] for i in range(size_row[0])}
        moments = Moments.of(
            train_df.withColumns(feature_cols), [*feature_cols, "label"]
        )
        model = fit_unscaled(self.uid, moments, self.getOrDefault(self.penalty))
        return LeastSquaresModel(
            weights=[term.weight / term.scale for term in model.terms],
            intercept=model.offset,
            featuresCol=self.getFeaturesCol(),
            predictionCol=self.getPredictionCol(),
        )


def build_scaled_pipeline(
    regressor: Estimator, features: Sequence[str], label: str, method: str = "standard"
) -> Pipeline:
    """Build a pipeline that scales the `features` columns into a vector and fits an MLlib regressor to `label`."""
    scaler = FeatureScaler(
        inputCols=list(features),
        outputCol=regressor.getOrDefault("featuresCol"),
        method=method,
    )
    return Pipeline(
        stages=[scaler, regressor.copy({regressor.getParam("labelCol"): label})]
    )
