"""DuckDB reference SQL for the data preparation queries."""

from hazecast.plans.shared_sql import (
    STATION_TIME_WINDOW,
    FEATURE_ROWS,
    FEATURE_MATRIX,
    expand_template,
    quote_columns,
    split,
)
from hazecast.schema import FEATURES

_SPLIT_MATRIX = split(FEATURE_MATRIX)
_FEATURE_NAMES = list(FEATURES)
_FEATURE_VALUES = f"""[{expand_template('"@"::DOUBLE', FEATURES)}]"""


def _abs_corr_sql(x: str, y: str) -> str:
    return f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN abs(corr({x}, {y})) END"


def _scale_sql(columns: tuple[str, ...], center_expr: str, scale_expr: str) -> str:
    return f"""(
        WITH parts AS {_SPLIT_MATRIX},
        fitted AS (
            SELECT {expand_template(f'{center_expr} AS center_@, if(min("@") = max("@"), 1, {scale_expr}) AS scale_@', columns)}
            FROM parts WHERE split_name = 'train')
        SELECT station_id, event_timestamp, split_name, {expand_template('("@" - center_@) / scale_@ AS "@"', columns)},
            parts.target AS target_restored
        FROM parts, fitted)"""


_UNPIVOTED_FEATURES = f"""(
    SELECT station_id, event_timestamp, unnest({_FEATURE_NAMES}) AS feature,
        unnest(generate_series(1, {len(FEATURES)}))::INT AS feature_no, unnest({_FEATURE_VALUES}) AS cell
    FROM {FEATURE_MATRIX})"""
_PAIRWISE_CORRELATIONS = f"""(
    WITH cells AS {_UNPIVOTED_FEATURES}
    SELECT a.feature AS feature_a, a.feature_no AS no_a, b.feature AS feature_b, b.feature_no AS no_b,
        {_abs_corr_sql("a.cell", "b.cell")} AS abs_corr, var_pop(b.cell) AS variance_b
    FROM cells AS a JOIN cells AS b USING (station_id, event_timestamp) WHERE a.feature_no <= b.feature_no
    GROUP BY ALL)"""
_MINMAX_SCALED = _scale_sql((*FEATURES, "target"), 'min("@")', 'max("@") - min("@")')

TRAINING_MATRIX = f"SELECT * FROM {FEATURE_MATRIX}"

STATION_TRAINING_MATRIX = f"""
    WITH own AS (
        SELECT station_id, event_timestamp,
            coalesce(calculated_aqi, avg(calculated_aqi) OVER (PARTITION BY station_id)) AS label
        FROM {FEATURE_ROWS})
    SELECT matrix.* REPLACE (coalesce(label, target) AS target)
    FROM {FEATURE_MATRIX} AS matrix JOIN own USING (station_id, event_timestamp)"""

TARGET_CORRELATIONS = f"""
    WITH cells AS (
        SELECT unnest({_FEATURE_NAMES}) AS feature, unnest({_FEATURE_VALUES}) AS cell, calculated_aqi AS label FROM {FEATURE_ROWS}),
    found AS (
        SELECT feature, count(cell + label) AS n_pairs, {_abs_corr_sql("cell + 0 * label", "label + 0 * cell")} AS abs_corr
        FROM cells GROUP BY feature)
    SELECT *, row_number() OVER (ORDER BY abs_corr DESC NULLS LAST, feature)::INT AS corr_rank,
        corr_rank <= 10 AS in_top_ten,
        {expand_template("(SELECT count(*) FROM found WHERE abs_corr > 0.@)::INT AS n_above_0_@", (1, 3))}
    FROM found"""

STATION_TARGET_CORRELATIONS = f"""
    WITH cells AS (
        SELECT station_id, unnest({_FEATURE_NAMES}) AS feature, unnest({_FEATURE_VALUES}) AS cell, calculated_aqi AS label
        FROM {FEATURE_ROWS}),
    found AS (
        SELECT station_id, feature, count(cell + label) AS n_pairs,
            {_abs_corr_sql("cell + 0 * label", "label + 0 * cell")} AS abs_corr
        FROM cells GROUP BY ALL)
    SELECT *, row_number() OVER (own ORDER BY round(abs_corr, 9) DESC NULLS LAST, feature)::INT AS corr_rank,
        corr_rank <= 10 AS in_top_ten,
        {expand_template("count(*) FILTER (round(abs_corr, 9) > 0.@) OVER own::INT AS n_above_0_@", (1, 3))}
    FROM found WINDOW own AS (PARTITION BY station_id)"""

CORRELATION_MATRIX = f"SELECT feature_a, feature_b, abs_corr FROM {_PAIRWISE_CORRELATIONS} WHERE no_a < no_b"

STATION_CORRELATIONS = f"""
    SELECT station_id, a.feature AS feature_a, b.feature AS feature_b, {_abs_corr_sql("a.cell", "b.cell")} AS abs_corr
    FROM {_UNPIVOTED_FEATURES} AS a JOIN {_UNPIVOTED_FEATURES} AS b USING (station_id, event_timestamp) WHERE a.feature_no < b.feature_no
    GROUP BY ALL"""

PRUNE_FEATURES = f"""
    SELECT feature_b AS feature, no_b AS feature_no,
        arg_min(feature_a, no_a) FILTER (no_a < no_b AND abs_corr > 0.95) AS correlated_with,
        max(variance_b) AS pop_variance,
        CASE WHEN correlated_with IS NOT NULL THEN 'correlated'
             WHEN pop_variance <= 0.01 THEN 'low_variance' ELSE 'kept' END AS verdict
    FROM {_PAIRWISE_CORRELATIONS} GROUP BY feature_b, no_b"""

TIME_SPLIT = (
    f"SELECT station_id, event_timestamp, row_no, split_name FROM {_SPLIT_MATRIX}"
)

TARGET_ORDER_CHECK = f"""
    SELECT station_id, count(*) AS n_rows, bool_and(target >= previous) AS never_falls,
        bool_and(target <= previous) AS never_rises,
        count(DISTINCT target) FILTER (split_name = 'train') AS head_distinct,
        stddev_samp(target) FILTER (split_name = 'train') AS head_sd,
        never_falls OR never_rises OR head_distinct = 1 AS needs_shuffle
    FROM (SELECT *, coalesce(lag(target) OVER ({STATION_TIME_WINDOW}), target) AS previous FROM {_SPLIT_MATRIX})
    GROUP BY station_id"""

TRIM_TARGET_OUTLIERS = f"""
    WITH parts AS {_SPLIT_MATRIX},
    train AS (SELECT target FROM parts WHERE split_name = 'train'),
    bounds AS (
        SELECT stddev_samp(target) AS sd, greatest(0, avg(target) - 5 * sd) AS lower_bound,
            avg(target) + 5 * sd AS upper_bound
        FROM train),
    applied AS (
        SELECT lower_bound, upper_bound FROM bounds, train WHERE sd > 0
        GROUP BY ALL HAVING avg((target BETWEEN lower_bound AND upper_bound)::INT) >= 0.9)
    SELECT station_id, event_timestamp, split_name, target, lower_bound, upper_bound
    FROM parts LEFT JOIN applied ON true WHERE coalesce(target BETWEEN lower_bound AND upper_bound, true)"""

STATION_TRIMMED_TARGETS = f"""
    WITH parts AS {split(f"({STATION_TRAINING_MATRIX})")},
    train AS (SELECT station_id, target FROM parts WHERE split_name = 'train'),
    bounds AS (
        SELECT station_id, greatest(0, avg(target) - 5 * stddev_samp(target)) AS lower_bound,
            avg(target) + 5 * stddev_samp(target) AS upper_bound
        FROM train GROUP BY station_id HAVING min(target) < max(target)),
    applied AS (
        SELECT station_id, lower_bound, upper_bound FROM bounds JOIN train USING (station_id)
        GROUP BY ALL HAVING avg((target BETWEEN lower_bound AND upper_bound)::INT) >= 0.9)
    SELECT station_id, event_timestamp, split_name, target, lower_bound, upper_bound
    FROM parts LEFT JOIN applied USING (station_id) WHERE coalesce(target BETWEEN lower_bound AND upper_bound, true)"""

SPLIT_DRIFT = f"""
    WITH summary AS (
        SELECT split_name, count(*) AS n_rows, avg(target) AS mean, stddev_samp(target) AS sd,
            min(target) AS min_value, max(target) AS max_value
        FROM ({TRIM_TARGET_OUTLIERS}) GROUP BY split_name)
    SELECT summary.*, {expand_template("abs(train.@ - test.@) / nullif(train.sd, 0) AS @_shift", ("mean", "sd"))},
        {expand_template("@_shift > 0.2 AS @_drift", ("mean", "sd"))}
    FROM summary
    LEFT JOIN summary AS train ON train.split_name = 'train'
    LEFT JOIN summary AS test ON test.split_name = 'test'"""

STATION_DRIFT = f"""
    WITH summary AS (
        SELECT station_id, split_name, count(*) AS n_rows, avg(target) AS mean, stddev_samp(target) AS sd,
            min(target) AS min_value, max(target) AS max_value
        FROM ({TRIM_TARGET_OUTLIERS}) GROUP BY station_id, split_name)
    SELECT summary.*, {expand_template("abs(train.@ - test.@) / nullif(train.sd, 0) AS @_shift", ("mean", "sd"))},
        {expand_template("@_shift > 0.2 AS @_drift", ("mean", "sd"))}
    FROM summary
    LEFT JOIN summary AS train ON train.station_id = summary.station_id AND train.split_name = 'train'
    LEFT JOIN summary AS test ON test.station_id = summary.station_id AND test.split_name = 'test'"""

STANDARD_SCALE_FEATURES = f"""
    SELECT * EXCLUDE (target_restored) FROM {_scale_sql(FEATURES, 'avg("@")', 'stddev_pop("@")')}"""

MINMAX_SCALE_FEATURES = f"SELECT * FROM {_MINMAX_SCALED}"

TRAINING_SEQUENCES = f"""
    SELECT station_id, event_timestamp, split_name, min(event_timestamp) OVER steps AS first_timestamp,
        list([{quote_columns(FEATURES)}]) OVER steps AS inputs, target
    FROM {_MINMAX_SCALED}
    WINDOW steps AS (
        PARTITION BY station_id, split_name ORDER BY event_timestamp ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER steps = 24"""

MULTI_STEP_SEQUENCES = f"""
    SELECT station_id, event_timestamp, split_name, first_timestamp,
        max(event_timestamp) OVER ahead AS last_timestamp, inputs, list(target) OVER ahead AS targets
    FROM ({TRAINING_SEQUENCES})
    WINDOW ahead AS (
        PARTITION BY station_id, split_name ORDER BY event_timestamp ROWS BETWEEN CURRENT ROW AND 71 FOLLOWING)
    QUALIFY count(*) OVER ahead = 72"""
