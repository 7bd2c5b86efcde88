"""Scoring, evaluation, ensembling and ranking of multiple models.

Each model has its own prediction column, so all models are evaluated in a single pass.
"""

import logging
from collections.abc import Mapping, Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from hazecast.functions.numeric import clip, double_literal_sql
from hazecast.models.linear import LinearModel
from hazecast.operators.profiling import aggregate_columns
from hazecast.operators.series import with_composite_key
from hazecast.operators.skew import salted_join
from hazecast.operators.splits import TEST, VALIDATION, filter_split
from hazecast.schema import TARGET_COL
from hazecast.session import create_small_df

log = logging.getLogger(__name__)

ENSEMBLE = "ensemble"
# Avoids division by zero when weighting a model with zero error.
WEIGHT_EPSILON = 1e-6
# A model is biased if its absolute mean residual exceeds this fraction of the target's standard deviation.
BIAS_LIMIT = 0.1
# Use a constant target's exact value as its mean, so that its baseline error is 0 rather than a rounding error.
_TARGET_MEAN = (
    f"if(min({TARGET_COL}) = max({TARGET_COL}), min({TARGET_COL}), avg({TARGET_COL}))"
)


def prediction_column_name(model: str) -> str:
    """Return a model's prediction column name. Hex encoding makes any name safe and avoids case collisions."""
    return f"prediction_{model.encode().hex()}"


class Scorer(Protocol):
    def score(self, rows: DataFrame, output: str) -> DataFrame:
        """Add the model's prediction for each row as the column `output`."""


def with_predictions(df: DataFrame, models: Mapping[str, Scorer]) -> DataFrame:
    """Add a prediction column for each model, floored at 0."""
    for name, model in models.items():
        df = model.score(df, prediction_column_name(name))
    return df.withColumns(
        {
            prediction_column_name(name): clip(prediction_column_name(name), low=0)
            for name in models
        }
    )


def score_models(df: DataFrame, models: Sequence[LinearModel]) -> DataFrame:
    """Apply `with_predictions` to models keyed by their `name` attribute."""
    return with_predictions(df, {model.name: model for model in models})


def unpivot_predictions(
    scored_df: DataFrame,
    models: Sequence[str],
    keep_cols: Sequence[str],
    model_col: str = "model_name",
) -> DataFrame:
    """Unpivot prediction columns into one row per model and input row."""
    predictions = F.create_map(
        *[
            item
            for model in models
            for item in (F.lit(model), prediction_column_name(model))
        ]
    )
    pairs = F.explode(predictions.cast("map<string, double>")).alias(
        model_col, "prediction"
    )
    return scored_df.select(*keep_cols, pairs).select(
        model_col, *keep_cols, "prediction"
    )


def _error_metric_sql(label: str) -> dict[str, str]:
    mse = f"avg(({label} - {{c}}) * ({label} - {{c}}))"
    return {
        "n_rows": "count(*)",
        "rmse": f"sqrt({mse})",
        "mae": f"avg(abs({label} - {{c}}))",
        # Avoid `regr_r2`: it is the squared correlation, so it ignores bias.
        "r2": f"if(min({label}) < max({label}), 1 - try_divide({mse}, var_pop({label})), NULL)",
    }


def error_metric_columns(
    prediction_col: str,
    metrics: Sequence[str],
    prefix: str = "",
    label: str = TARGET_COL,
) -> list[Column]:
    """Build aggregate expressions for the requested `metrics`: any of `n_rows`, `rmse`, `mae` and `r2`."""
    return [
        F.expr(_error_metric_sql(label)[name].format(c=prediction_col)).alias(
            prefix + name
        )
        for name in metrics
    ]


def evaluate_predictions(
    df: DataFrame, prediction_col: str, label: str = TARGET_COL
) -> dict[str, float]:
    """Compute `n_rows`, `rmse`, `mae` and `r2` for one prediction column."""
    return (
        df.agg(
            *error_metric_columns(
                prediction_col, list(_error_metric_sql(label)), label=label
            )
        )
        .first()
        .asDict()
    )


def _aggregate_per_model(
    scored_df: DataFrame, models: Sequence[str], aggregates: dict[str, str]
) -> dict[str, Row]:
    results = aggregate_columns(
        scored_df, [prediction_column_name(model) for model in models], aggregates
    ).first()["columns"]
    return dict(zip(models, results))


def evaluate_models(scored_df: DataFrame, models: Sequence[str]) -> dict[str, Row]:
    """Compute `n_rows`, `rmse`, `mae` and `r2` for each model."""
    return _aggregate_per_model(scored_df, models, _error_metric_sql(TARGET_COL))


def compute_ensemble_weights(
    scored_df: DataFrame, models: Sequence[str]
) -> dict[str, float]:
    """Compute weights that sum to 1 and are inversely proportional to each model's validation RMSE."""
    model_metrics = evaluate_models(filter_split(scored_df, VALIDATION), models)
    raw_weights = {
        model: 1 / ((metrics.rmse or 0.0) + WEIGHT_EPSILON)
        for model, metrics in model_metrics.items()
    }
    weights = {
        model: weight / sum(raw_weights.values())
        for model, weight in raw_weights.items()
    }
    log.info("ensemble weights: %s", weights)
    return weights


def ensemble_prediction(weights: Mapping[str, float]) -> Column:
    """Return the weighted sum of the models' prediction columns."""
    terms = [
        f"{double_literal_sql(weight)} * {prediction_column_name(model)}"
        for model, weight in weights.items()
    ]
    return F.expr(" + ".join(["0D", *terms]))


def _with_ensemble(
    scored_df: DataFrame, models: Sequence[str]
) -> tuple[DataFrame, Sequence[str]]:
    if len(models) < 2:
        return scored_df, models
    return scored_df.withColumn(
        prediction_column_name(ENSEMBLE),
        ensemble_prediction(compute_ensemble_weights(scored_df, models)),
    ), [*models, ENSEMBLE]


def build_leaderboard(scored_df: DataFrame, models: Sequence[str]) -> DataFrame:
    """Rank the models by test RMSE, including their ensemble if there are two or more. Ties keep input order."""
    scored_df, models = _with_ensemble(scored_df, models)
    ranked = sorted(
        evaluate_models(filter_split(scored_df, TEST), models).items(),
        key=lambda entry: entry[1].rmse or 0.0,
    )
    records = [
        (model, *metrics[1:], rank, rank == 1)
        for rank, (model, metrics) in enumerate(ranked, start=1)
    ]
    ddl = "model_name string, n_rows bigint, rmse double, mae double, r2 double, rmse_rank int, is_best boolean"
    return create_small_df(scored_df.sparkSession, records, ddl)


def _aggregate_per_group(
    scored_df: DataFrame,
    models: Sequence[str],
    aggregates: dict[str, str],
    group_cols: Sequence[str],
) -> DataFrame:
    """Like `_aggregate_per_model`, but return one row per group and model, with the model's index in `model_no`."""
    agg_df = aggregate_columns(
        scored_df,
        [prediction_column_name(model) for model in models],
        aggregates,
        group_cols,
    )
    exploded_df = agg_df.select(
        *group_cols, F.posexplode("columns").alias("model_no", "found")
    )
    model_name = F.lit(list(models))[F.col("model_no")].alias("model_name")
    return exploded_df.select(
        *group_cols,
        "model_no",
        model_name,
        *(f"found.{aggregate}" for aggregate in aggregates),
    )


def build_leaderboard_by_group(
    scored_df: DataFrame, models: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Build a leaderboard for each group with test rows. Ensemble weights are global, and null is a valid group key.

    Map-side partial aggregation means each task shuffles only a few sums per group and model, whatever the group size.
    """
    scored_df, models = _with_ensemble(scored_df, models)
    metrics_df = _aggregate_per_group(
        filter_split(scored_df, TEST), models, _error_metric_sql(TARGET_COL), group_cols
    )
    rank = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy("rmse", "model_no")
    )
    return (
        metrics_df.withColumn("rmse_rank", rank)
        .withColumn("is_best", F.col("rmse_rank") == 1)
        .drop("model_no")
    )


def _residual_aggregates(mean_sql: str) -> dict[str, str]:
    metric_sql = _error_metric_sql(TARGET_COL)
    residual = f"{TARGET_COL} - {{c}}"
    model_errors = {name: metric_sql[name] for name in ("rmse", "mae")}
    baseline_errors = {
        name: sql.format(c=mean_sql) for name, sql in model_errors.items()
    }
    return {
        **model_errors,
        **{f"baseline_{name}": sql for name, sql in baseline_errors.items()},
        **{
            f"{name}_gain_percent": f"try_divide(100 * ({sql} - {model_errors[name]}), {sql})"
            for name, sql in baseline_errors.items()
        },
        "prediction_mean": "avg({c})",
        "prediction_sd": "stddev_pop({c})",
        "prediction_min": "min({c})",
        "prediction_max": "max({c})",
        "residual_mean": f"avg({residual})",
        "residual_sd": f"stddev_samp({residual})",
        "biased": f"abs(avg({residual})) > {BIAS_LIMIT}D * stddev_samp({TARGET_COL})",
    }


def residual_report(scored_df: DataFrame, models: Sequence[str]) -> DataFrame:
    """Report each model's improvement over a mean-target baseline, its prediction statistics and its bias."""
    aggregates = _residual_aggregates(
        double_literal_sql(scored_df.selectExpr(_TARGET_MEAN).first()[0])
    )
    fields = [
        f"{name} {'boolean' if name == 'biased' else 'double'}" for name in aggregates
    ]
    records = [
        (model, *metrics[1:])
        for model, metrics in _aggregate_per_model(
            scored_df, models, aggregates
        ).items()
    ]
    return create_small_df(
        scored_df.sparkSession, records, ", ".join(["model_name string", *fields])
    )


def residual_report_by_group(
    scored_df: DataFrame, models: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Compute `residual_report` per group, with the group mean as the baseline. Null is a valid group key.

    The means are never collected, and a salted join spreads large groups across tasks to avoid skew. `biased` is null
    for single-row groups.
    """
    keyed_df, join_key = with_composite_key(scored_df, group_cols)
    with_mean_df = salted_join(
        keyed_df,
        keyed_df.groupBy(join_key).agg(F.expr(f"{_TARGET_MEAN} AS _mean")),
        [join_key],
        scored_df.columns,
    )
    return _aggregate_per_group(
        with_mean_df, models, _residual_aggregates("_mean"), group_cols
    ).drop("model_no")
