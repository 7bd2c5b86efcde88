"""Loading and fitting of linear models, which are scored with native column expressions."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.functions.numeric import double_literal_sql, finite_or_default_sql
from hazecast.operators import features
from hazecast.operators.moments import Moments
from hazecast.operators.scaling import Scaler
from hazecast.operators.sequences import STEPS, WindowModel
from hazecast.schema import AQI_COL, FEATURES

MAX_STORED_MODELS = 1000
# Singular values of the standardised Gram matrix below this fraction of the largest are treated as zero (collinearity).
_RANK_TOLERANCE = 1e-12


class Term(NamedTuple):
    """Adds `weight * (value - center) / scale`. In a sequence model, the value lies `step` rows back."""

    feature: str
    step: int | None
    center: float
    scale: float
    weight: float


@dataclass(frozen=True)
class LinearModel:
    """A linear model that imputes missing or non-finite features with 0, or the term's centre if `missing_as_center`."""

    name: str
    intercept: float
    terms: tuple[Term, ...]
    label: str = AQI_COL
    preset: str = features.RAW
    label_range: tuple[float | None, float | None] = (None, None)
    missing_as_center: bool = False

    @property
    def offset(self) -> float:
        """The score when every feature is 0."""
        return self.intercept - sum(
            term.weight * term.center / term.scale for term in self.terms
        )

    def prediction(self, columns: Collection[str]) -> Column:
        """Build the prediction expression for a DataFrame with the given `columns`."""
        available_features = set(features.get_feature_names(self.preset)).intersection(
            columns
        )
        exprs = [double_literal_sql(self.offset)]
        for feature, _, center, scale, weight in self.terms:
            default = center if self.missing_as_center else 0.0
            value = (
                finite_or_default_sql(feature, default)
                if feature in available_features
                else double_literal_sql(default)
            )
            exprs.append(f"{double_literal_sql(weight / scale)} * {value}")
        return F.expr(_balanced_sum(exprs))

    def score(self, rows: DataFrame, output: str) -> DataFrame:
        return rows.withColumn(output, self.prediction(rows.columns))

    def window_weights(self, columns: Sequence[str], steps: int) -> np.ndarray:
        """A sequence model's weights for unscaled windows of `columns`, oldest step first."""
        weights = np.zeros((steps, len(columns)))
        for feature, step, _, scale, weight in self.terms:
            if step not in range(1, steps + 1):
                raise ValueError(
                    f"{self.name} reads {feature} {step} rows back, outside its window of {steps}"
                )
            if feature in columns:
                weights[steps - step, columns.index(feature)] += weight / scale
        return weights

    def on_windows(
        self, columns: Sequence[str] = FEATURES, steps: int = STEPS
    ) -> WindowModel:
        """A sequence model in the form that `score_windows` takes."""
        weights = self.window_weights(columns, steps)
        offset = self.offset
        return lambda windows: offset + np.einsum("nsf,sf->n", windows, weights)

    def in_label_units(self, score_col: str) -> Column:
        """Map a sequence model's 0-1 score to its label's range; null if it has none."""
        low, high = map(double_literal_sql, self.label_range)
        return F.expr(f"{low} + {score_col} * ({high} - {low})")

    def to_document(self) -> dict:
        return {
            "name": self.name,
            "intercept": self.intercept,
            "terms": self.terms,
            "preset": self.preset,
        }

    @classmethod
    def from_document(cls, document: dict) -> "LinearModel":
        terms = tuple(Term(*term) for term in document["terms"])
        return cls(
            document["name"], document["intercept"], terms, preset=document["preset"]
        )


def _balanced_sum(exprs: Sequence[str]) -> str:
    """Sum SQL expressions as a balanced tree; a chain of hundreds is slow to analyse and can overflow the stack."""
    mid = len(exprs) // 2
    return (
        f"({_balanced_sum(exprs[:mid])} + {_balanced_sum(exprs[mid:])})"
        if mid
        else exprs[0]
    )


def load_models(models_df: DataFrame, condition: Column) -> list[LinearModel]:
    """Load the stored models that match `condition`, ordered by `list_order` and then by name."""
    rows = (
        models_df.where(condition)
        .orderBy("list_order", "model_name")
        .take(MAX_STORED_MODELS + 1)
    )
    if len(rows) > MAX_STORED_MODELS:
        raise ValueError(
            f"more than {MAX_STORED_MODELS} stored models match; choose among them first"
        )
    return [
        LinearModel(
            row.model_name,
            row.intercept,
            tuple(Term(*term) for term in row.terms),
            row.target_column,
            "serving" if row.kind == "engineered" else features.RAW,
            (row.target_min, row.target_max),
        )
        for row in rows
    ]


def load_model(models_df: DataFrame, name: str) -> LinearModel:
    """Load a stored model by name, raising `LookupError` if it does not exist."""
    for model in load_models(models_df, F.col("model_name") == name):
        return model
    raise LookupError(f"there is no stored model named {name!r}")


def load_aqi_models(models_df: DataFrame) -> list[LinearModel]:
    """Load the stored models that predict the calculated AQI from raw features."""
    return load_models(
        models_df, (F.col("kind") == "raw") & (F.col("target_column") == AQI_COL)
    )


def fit_linear(
    name: str, moments: Moments, penalty: float = 0.0, preset: str = features.RAW
) -> LinearModel:
    """Fit a ridge regression of the last column of `moments` on the other columns, standardised, with L2 `penalty`.

    The normal equations need only the moments, so any number of penalties share one pass over the data. For a singular
    system the pseudo-inverse gives the minimum-norm solution, where MLlib would fall back to an inexact iterative solver.
    """
    stddev = np.sqrt(moments.variance[:-1])
    stddev[stddev == 0] = 1.0
    gram = moments.scatter[:-1, :-1] / np.outer(stddev, stddev) + penalty * np.eye(
        len(stddev)
    )
    weights = np.linalg.pinv(gram, _RANK_TOLERANCE, hermitian=True) @ (
        moments.scatter[:-1, -1] / stddev
    )
    terms = tuple(
        Term(feature, None, 0.0, 1.0, weight)
        for feature, weight in zip(moments.names, weights.tolist())
    )
    return LinearModel(name, float(moments.mean[-1]), terms, preset=preset)


def fit_unscaled(name: str, moments: Moments, penalty: float = 0.0) -> LinearModel:
    """Run `fit_linear` and embed the standard scaler in the terms, so that the model accepts unscaled features."""
    model = fit_linear(name, moments, penalty)
    scales = Scaler.from_moments(moments, moments.names[:-1]).scales
    terms = (
        term._replace(center=scale.center, scale=scale.scale)
        for term, scale in zip(model.terms, scales)
    )
    return replace(model, terms=tuple(terms))
