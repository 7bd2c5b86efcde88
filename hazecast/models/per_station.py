"""Per-station linear models, each with its own features and scaler, stored as one DataFrame row per station."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.functions.numeric import clip, finite_or_default_sql
from hazecast.models.linear import fit_unscaled
from hazecast.operators.keyed_moments import KeyedMoments
from hazecast.operators.moments import Moments
from hazecast.operators.skew import salted_join
from hazecast.schema import FEATURES, STATION_COL, TARGET_COL, TIME_COL

FIELDS = "features array<string>, centers array<double>, scales array<double>, weights array<double>, intercept double"


def fit(
    train_moments: KeyedMoments, selected_features_df: DataFrame, penalty: float
) -> DataFrame:
    """Fit a ridge model per station from its training moments and the selected features in its `kept` array column.

    Stations with no features or a constant target are skipped. The small linear systems are solved on the executors.
    """

    def fit_station(moments: Moments, features: list[str]) -> dict:
        selected_moments = moments.only([*features, TARGET_COL])
        if not selected_moments.variance[-1]:
            return {}
        model = fit_unscaled("station", selected_moments, penalty)
        _, _, centers, scales, weights = zip(*model.terms)
        scaler = {"features": features, "centers": centers, "scales": scales}
        return scaler | {"weights": weights, "intercept": model.intercept}

    models_df = train_moments.with_table(
        lambda df: df.join(selected_features_df, STATION_COL)
    ).derive(FIELDS, fit_station, ["kept"])
    return models_df.where("features IS NOT NULL").select(
        STATION_COL, *models_df.columns[len(train_moments.by) :]
    )


def score(
    rows: DataFrame, models_df: DataFrame, output: str = "prediction"
) -> DataFrame:
    """Score each row with its station's model, floored at 0. The prediction is null for stations without a model.

    Expects unscaled features and imputes missing values with 0.
    """
    feature_indices = F.transform(
        "features",
        lambda name: F.array_position(F.lit(list(FEATURES)), name).cast("int") - 1,
    )
    terms = F.arrays_zip(feature_indices.alias("slot"), "centers", "scales", "weights")
    params_df = models_df.select(
        STATION_COL, terms.alias("_terms"), F.col("intercept").alias("_intercept")
    )
    inputs_sql = (
        f"array({', '.join(finite_or_default_sql(name, 0.0) for name in FEATURES)})"
    )
    term_sql = "t.weights * (x[t.slot] - t.centers) / t.scales"
    prediction = F.expr(
        f"transform(array({inputs_sql}), x -> aggregate(_terms, _intercept, (total, t) -> total + {term_sql}))[0]"
    )
    scored_df = salted_join(
        rows, params_df, [STATION_COL], [TIME_COL], "left"
    ).withColumn(output, prediction)
    return scored_df.withColumn(output, clip(output, low=0)).drop(
        "_terms", "_intercept"
    )
