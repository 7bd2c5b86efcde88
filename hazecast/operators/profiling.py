"""Column profiling: exact statistics over a whole table, or approximate statistics per station."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.functions.numeric import replace_non_finite, column_array_sql
from hazecast.operators.series import Series
from hazecast.operators.skew import salted_repartition
from hazecast.schema import SEQ_COL, STATION_COL
from hazecast.session import create_small_df
from hazecast.sources.files import stage

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
# Sketch sizes: quantile rank error is at most 0.2%, and distinct count error is about 1.6%.
QUANTILE_ACCURACY = 500
DISTINCT_SKETCH_BITS = 12


def cells(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `columns` to one row per finite `value`, with its zero-based `column_no`.

    Grouping the result by column compiles to one small loop with partial aggregation before the shuffle. Hundreds of
    separate aggregates would exceed the limits of whole-stage code generation and run many times slower.
    """
    unpivoted_df = df.selectExpr(
        *id_columns, f"posexplode({column_array_sql(columns)}) AS (column_no, value)"
    )
    return unpivoted_df.where("abs(value) < double('inf')")


def aggregate_columns(
    df: DataFrame,
    columns: Sequence[str],
    aggregates: dict[str, str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Apply a few SQL `aggregates` to every column without unpivoting. `{c}` is the placeholder for the column.

    Returns one row per group, with a `columns` array holding one struct per column.
    """
    fields_template = ", ".join(
        f"{sql} AS {alias}" for alias, sql in aggregates.items()
    )
    structs = [
        f"struct('{name}' AS column_name, {fields_template.format(c=f'`{name}`')})"
        for name in columns
    ]
    return df.groupBy(*by).agg(F.expr(f"array({', '.join(structs)}) AS columns"))


def _quantile_sql(probability: float) -> str:
    position = f"{probability}D * (total - 1)"
    lower, upper = (
        f"max(value) FILTER (WHERE below <= {round_fn}({position}))"
        for round_fn in ("floor", "ceil")
    )
    return f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"


def profile(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Compute counts, mean, sample standard deviation, min, max and exact interpolated quartiles for each column.

    Statistics cover the finite values of the whole table, or of each `by` group. Null is a valid grouping key.

    The built-in `percentile` collects all distinct values in one task. To support groups of any size, this counts the
    values in a single pass, ranks them as a `Series`, and derives every statistic from the ranked counts.
    """
    # Append a non-null constant column to get the row count in the same pass.
    unpivoted_df = cells(
        df.withColumn("_present", F.lit(1.0)), [*columns, "_present"], by
    )
    keys = [*by, "column_no"]
    value_counts = Series.of(
        stage(unpivoted_df.groupBy(*keys, "value").agg(F.count("*").alias("copies"))),
        ["value"],
        keys=keys,
    )
    ranked_df = value_counts.with_totals(
        {"below": "copies"}, {"total": "copies", "mass": "value * copies"}
    ).result()
    statistics = {
        "mean": "sum(value * copies) / max(total)",
        "sd": "sqrt(try_divide(if(count(*) > 1, sum(copies * pow(value - mass / total, 2)), 0), max(total) - 1))",
        "min_value": "min(value)",
        **{name: _quantile_sql(probability) for name, probability in QUARTILES.items()},
        "max_value": "max(value)",
    }
    fields_sql = ", ".join(
        f"{sql} AS {name}"
        for name, sql in {"total": "max(total)", **statistics}.items()
    )
    column_stats_df = ranked_df.groupBy(*keys).agg(
        F.expr(f"struct({fields_sql}) AS found")
    )
    group_stats_df = column_stats_df.groupBy(*by).agg(
        F.expr("map_from_entries(collect_list(struct(column_no, found))) AS found")
    )
    return group_stats_df.select(
        "*", F.posexplode(F.lit(list(columns))).alias("column_no", "column_name")
    ).selectExpr(
        *by,
        "column_name",
        f"zeroifnull(found[{len(columns)}].total) AS n_rows",
        "zeroifnull(found[column_no].total) AS n_values",
        *(f"found[column_no].{name} AS {name}" for name in statistics),
    )


def sketch_profile(
    df: DataFrame, columns: Sequence[str], repartition: bool = False
) -> DataFrame:
    """Compute exact count, min and max, plus approximate quartiles and distinct count, per station and column.

    Each task builds mergeable sketches of its input, and only those are shuffled. Set `repartition` to shuffle the
    rows by station instead when each split has many stations with few rows each, making sketches larger than the rows.
    """
    statistics = {
        "n_values": "count({c})",
        "n_distinct": "hll_sketch_estimate(hll_sketch_agg(nvl2({c}, xxhash64({c} + 0D), NULL), "
        f"{DISTINCT_SKETCH_BITS}))",
        "min_value": "min({c})",
        "quartiles": f"percentile_approx({{c}}, array{tuple(QUARTILES.values())}, {QUANTILE_ACCURACY})",
        "max_value": "max({c})",
    }
    finite_df = replace_non_finite(
        salted_repartition(df, [STATION_COL], [SEQ_COL]) if repartition else df, columns
    )
    summary_df = aggregate_columns(finite_df, columns, statistics, by=[STATION_COL])
    quartile_exprs = [
        f"quartiles[{index}] AS {name}" for index, name in enumerate(QUARTILES)
    ]
    return summary_df.select(STATION_COL, F.inline("columns")).selectExpr(
        STATION_COL,
        "column_name",
        "n_values",
        "n_distinct",
        "min_value",
        *quartile_exprs,
        "max_value",
    )
