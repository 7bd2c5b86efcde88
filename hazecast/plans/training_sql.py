"""DuckDB SQL equivalents of the training queries that can be expressed in SQL."""

from hazecast.plans.shared_sql import CLEANED_ROWS, expand_template
from hazecast.schema import FEATURES

FIT_STANDALONE_SCALER = f"""
    SELECT feature, list_position({list(FEATURES)}, feature)::INT AS feature_no, count(cell) AS n_values,
        avg(cell) AS center, if(min(cell) = max(cell), 1, stddev_pop(cell)) AS scale
    FROM (
        SELECT unnest({list(FEATURES)}) AS feature, unnest([{expand_template('"@"::DOUBLE', FEATURES)}]) AS cell
        FROM {CLEANED_ROWS} WHERE aqi_index IS NOT NULL AND calculated_aqi IS NOT NULL)
    GROUP BY feature"""
