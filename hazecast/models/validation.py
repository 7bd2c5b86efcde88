"""Cross-validate any MLlib estimator or pipeline on contiguous folds in arrival order.

MLlib's `CrossValidator` tunes a single estimator and keeps only the mean score of each parameter setting. This module
compares different estimators and reports per-fold metrics.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product
from statistics import fmean, pstdev
from typing import NamedTuple

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from hazecast.models.examples import laid_out
from hazecast.models.stages import FeatureScaler
from hazecast.operators.splits import assign_contiguous_folds
from hazecast.schema import FEATURES, ORDINAL_COL, SEQ_COL
from hazecast.session import run_concurrently

DEFAULT_NUM_FOLDS = 5


class Fold(NamedTuple):
    """A held-out fold's size and `seq` range, with the MSE of the training-mean baseline and of the fitted model."""

    fold_no: int
    n_rows: int
    first_seq: int
    last_seq: int
    baseline_mse: float
    mse: float


class Overall(NamedTuple):
    """The unweighted mean of the per-fold MSEs, its square root, and their population standard deviation."""

    mean_mse: float
    rmse: float
    mse_sd: float

    @classmethod
    def of(cls, folds: Sequence[Fold]) -> "Overall":
        fold_mses = [fold.mse for fold in folds]
        return cls(fmean(fold_mses), fmean(fold_mses) ** 0.5, pstdev(fold_mses))


def _prediction_column(model: Transformer) -> str:
    if isinstance(model, PipelineModel):
        return _prediction_column(model.stages[-1])
    return (
        model.getOrDefault("predictionCol")
        if model.hasParam("predictionCol")
        else "prediction"
    )


def _scaler_key(estimator: Estimator) -> str | None:
    """Return a cache key from the params of a plain `Pipeline`'s leading `FeatureScaler`, or None if there is none."""
    first_stage = (
        next(iter(estimator.getStages()), None) if type(estimator) is Pipeline else None
    )
    if type(first_stage) is not FeatureScaler:
        return None
    return repr(
        sorted(
            (param.name, value)
            for param, value in first_stage.extractParamMap().items()
        )
    )


def mean_squared_error(model: Transformer, df: DataFrame, label: str) -> float:
    """Return the MSE of a fitted model's raw predictions, without clipping them to a lower bound."""
    return (
        model.transform(df)
        .agg(F.avg(F.pow(F.col(label) - F.col(_prediction_column(model)), 2)))
        .first()[0]
    )


@dataclass(frozen=True)
class Folds:
    """Materialised `rows` with a `fold_no` column, laid out for reproducible fits, and one summary row per fold."""

    rows: DataFrame
    label: str
    summaries: Sequence[Row]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        features: Sequence[str],
        label: str,
        folds: int = DEFAULT_NUM_FOLDS,
        trees_at_once: int = 1,
    ) -> "Folds":
        """Split labelled rows into contiguous folds by `seq`. Estimators get `features` and `label` as scalar columns."""
        if folds < 2:
            raise ValueError("cross-validation needs at least two folds")
        folds_df = assign_contiguous_folds(
            df.select(SEQ_COL, *features, label), SEQ_COL, folds
        )
        materialised_df = laid_out(folds_df, [SEQ_COL], len(features), trees_at_once)
        agg_exprs = (
            F.count("*"),
            F.min(SEQ_COL),
            F.max(SEQ_COL),
            F.avg(label),
            F.var_pop(label),
        )
        return cls(
            materialised_df,
            label,
            sorted(materialised_df.groupBy("fold_no").agg(*agg_exprs).collect()),
        )

    def validate(self, estimators: Mapping[str, Estimator]) -> dict[str, list[Fold]]:
        """Evaluate every estimator on each held-out fold, fitting all of its stages on the remaining folds only."""
        self.rows.persist()
        try:
            trials = self._trials(list(estimators.values()))
            results = iter(
                run_concurrently(
                    self.rows.sparkSession, lambda trial: self._test(*trial), trials
                )
            )
        finally:
            self.rows.unpersist()
        return {name: [next(results) for _ in self.summaries] for name in estimators}

    def _trials(self, estimators: Sequence[Estimator]) -> list[tuple[Estimator, Row]]:
        """Pair every estimator with every fold. Pipelines with identical leading scalers share one scaler fit per fold."""
        scalers = {
            key: estimator.getStages()[0]
            for estimator in estimators
            if (key := _scaler_key(estimator))
        }
        fit_args = list(
            product(scalers, (summary.fold_no for summary in self.summaries))
        )

        def fit_scaler(key: str, fold_no: int) -> Transformer:
            return scalers[key].fit(self.rows.where(F.col("fold_no") != fold_no))

        fitted_scalers = dict(
            zip(
                fit_args,
                run_concurrently(
                    self.rows.sparkSession, lambda args: fit_scaler(*args), fit_args
                ),
            )
        )
        trials = []
        for estimator, summary in product(estimators, self.summaries):
            scaler = fitted_scalers.get((_scaler_key(estimator), summary.fold_no))
            trials.append(
                (
                    (
                        Pipeline(stages=[scaler, *estimator.getStages()[1:]])
                        if scaler
                        else estimator
                    ),
                    summary,
                )
            )
        return trials

    def _test(self, estimator: Estimator, summary: Row) -> Fold:
        fold_no, n_rows, first_seq, last_seq, mean, variance = summary
        train_stats = [
            (fold_mean, fold_size)
            for other_fold_no, fold_size, _, _, fold_mean, _ in self.summaries
            if other_fold_no != fold_no
        ]
        is_held_out = F.col("fold_no") == fold_no
        # Copy the estimator because fits run concurrently and each writes its params to the underlying JVM object.
        model = estimator.copy().fit(self.rows.where(~is_held_out))
        mse = mean_squared_error(model, self.rows.where(is_held_out), self.label)
        return Fold(
            fold_no,
            n_rows,
            first_seq,
            last_seq,
            variance + (mean - fmean(*zip(*train_stats))) ** 2,
            mse,
        )


def cross_validate(
    df: DataFrame,
    estimator: Estimator,
    features: Sequence[str] = FEATURES,
    label: str = ORDINAL_COL,
    folds: int = DEFAULT_NUM_FOLDS,
) -> list[Fold]:
    """Cross-validate a single estimator with `Folds.validate`."""
    return Folds.of(df, features, label, folds).validate({"only": estimator})["only"]
