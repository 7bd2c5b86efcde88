"""DuckDB reference SQL for the scoring queries."""

from hazecast.plans.shared_sql import (
    STATION_TIME_WINDOW,
    FEATURE_ROWS,
    FEATURE_MATRIX,
    expand_template,
    scores,
    split,
)
from hazecast.schema import FEATURES

_BASE_COLUMNS = "station_id, event_timestamp, split_name, target"
_PREDICTIONS_CTE = f"""
    predictions AS (
        SELECT *, greatest(score, 0) AS prediction
        FROM {scores(split(FEATURE_MATRIX), _BASE_COLUMNS, "kind = 'raw' AND target_column = 'calculated_aqi'")})"""
_BLEND_CTES = f"""{_PREDICTIONS_CTE},
    merits AS (
        SELECT model_name, 1 / (sqrt(avg((target - prediction) ** 2)) + 1e-6) AS merit
        FROM predictions WHERE split_name = 'validation' GROUP BY model_name),
    blended AS (
        SELECT station_id, event_timestamp, target, sum(merit * prediction) / sum(merit) AS prediction
        FROM predictions JOIN merits USING (model_name) WHERE split_name = 'test'
        GROUP BY ALL HAVING count(*) >= 2)"""
_ERROR_METRICS = "sqrt(avg((target - prediction) ** 2)) AS rmse, avg(abs(target - prediction)) AS mae"

SCORE_STORED_MODELS = f"WITH {_PREDICTIONS_CTE} SELECT model_name, station_id, event_timestamp, prediction FROM predictions"

SCORE_SEQUENCES = f"""
    WITH numbered AS (SELECT *, row_number() OVER ({STATION_TIME_WINDOW}) AS place FROM {FEATURE_ROWS}),
    model AS (SELECT * FROM stored_models WHERE model_name = 'lookback'),
    effects AS (
        SELECT station_id, place + term.step AS place, sum(term.weight * (
            coalesce(CASE term.feature {expand_template('''WHEN '@' THEN "@"::DOUBLE''', FEATURES, " ")} END, 0) - term.center
        ) / term.scale) AS effect
        FROM numbered, (SELECT unnest(terms) AS term FROM model) GROUP BY 1, 2)
    SELECT station_id, event_timestamp, calculated_aqi AS actual,
        CASE WHEN target_max - target_min IS NOT NULL
            THEN greatest(target_min + (intercept + effect) * (target_max - target_min), 0) END AS prediction
    FROM numbered JOIN effects USING (station_id, place), model WHERE place > 24"""

EVALUATE_SEQUENCE_MODEL = f"""
    WITH windows AS (
        SELECT station_id, target, prediction
        FROM {split(FEATURE_MATRIX)} JOIN ({SCORE_SEQUENCES}) USING (station_id, event_timestamp)
        WHERE row_no >= floor(0.85::DOUBLE * n) + 24),
    errors AS (
        SELECT station_id, count(*) AS n_windows, {_ERROR_METRICS},
            CASE WHEN min(target) < max(target) THEN 1 - rmse ** 2 / var_pop(target) END AS r2
        FROM windows GROUP BY ROLLUP (station_id))
    SELECT own.*, {expand_template("overall.@ AS overall_@", ("rmse", "mae", "r2"))}
    FROM errors AS own, errors AS overall WHERE own.station_id IS NOT NULL AND overall.station_id IS NULL"""

ENSEMBLE_BLEND = f"WITH {_BLEND_CTES} SELECT * FROM blended"

_CANDIDATE_PREDICTIONS = """(
    SELECT station_id, model_name, list_order, target, prediction FROM predictions WHERE split_name = 'test'
    UNION ALL
    SELECT station_id, 'ensemble', NULL, target, prediction FROM blended)"""
_LEADERBOARD_METRICS = f"model_name, count(*) AS n_rows, {_ERROR_METRICS}, 1 - rmse ** 2 / nullif(var_pop(target), 0) AS r2"

MODEL_LEADERBOARD = f"""
    WITH {_BLEND_CTES}
    SELECT {_LEADERBOARD_METRICS},
        row_number() OVER (ORDER BY rmse, list_order NULLS LAST)::INT AS rmse_rank, rmse_rank = 1 AS is_best
    FROM {_CANDIDATE_PREDICTIONS} GROUP BY model_name, list_order"""

STATION_LEADERBOARD = f"""
    WITH {_BLEND_CTES}
    SELECT station_id, {_LEADERBOARD_METRICS},
        row_number() OVER (PARTITION BY station_id ORDER BY rmse, list_order NULLS LAST)::INT AS rmse_rank,
        rmse_rank = 1 AS is_best
    FROM {_CANDIDATE_PREDICTIONS} GROUP BY station_id, model_name, list_order"""


def _residuals_sql(group_by: str) -> str:
    return f"""
    WITH {_PREDICTIONS_CTE}
    SELECT {group_by}, {_ERROR_METRICS}, stddev_pop(target) AS baseline_rmse, avg(abs(target - test_mean)) AS baseline_mae,
        {expand_template("100 * (baseline_@ - @) / nullif(baseline_@, 0) AS @_gain_percent", ("rmse", "mae"))},
        avg(prediction) AS prediction_mean, stddev_pop(prediction) AS prediction_sd,
        min(prediction) AS prediction_min, max(prediction) AS prediction_max,
        avg(target - prediction) AS residual_mean, stddev_samp(target - prediction) AS residual_sd,
        abs(residual_mean) > 0.1 * stddev_samp(target) AS biased
    FROM (
        SELECT *, greatest(min(target) OVER own, least(max(target) OVER own, avg(target) OVER own)) AS test_mean
        FROM predictions WHERE split_name = 'test' WINDOW own AS (PARTITION BY {group_by}))
    GROUP BY {group_by}"""


RESIDUAL_REPORT = _residuals_sql("model_name")

STATION_RESIDUALS = _residuals_sql("station_id, model_name")
