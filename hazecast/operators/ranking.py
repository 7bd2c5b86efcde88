"""First and last rows per key, top-k, global row numbers, random ordering and exact-size sampling."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazecast.functions import draws
from hazecast.functions.numeric import array_literal_sql
from hazecast.operators.buckets import with_bucket
from hazecast.operators.series import Series
from hazecast.operators.skew import get_shuffle_partitions
from hazecast.schema import STATION_COL

_BUCKET = "_bucket"


def _first_or_last_rows(
    df: DataFrame, order_by: Sequence[str], n: int, keys: Sequence[str], last: bool
) -> DataFrame:
    # Up to this threshold Spark limits each group before the shuffle. Above it, a plain window shuffles entire groups.
    if n <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        window = Window.partitionBy(*keys).orderBy(
            *[F.desc(name) if last else F.asc(name) for name in order_by]
        )
        return (
            df.withColumn("_rank", F.row_number().over(window))
            .where(f"_rank <= {n}")
            .drop("_rank")
        )
    ranked_df = Series.of(df, order_by, keys=keys).numbered("_rank", "_size").result()
    return ranked_df.where(f"_rank >= _size - {n}" if last else f"_rank < {n}").select(
        *df.columns
    )


def latest_rows(
    df: DataFrame,
    order_by: Sequence[str],
    n: int = 1,
    keys: Sequence[str] = (STATION_COL,),
) -> DataFrame:
    """Return the last `n` rows per key."""
    return _first_or_last_rows(df, order_by, n, keys, last=True)


def first_rows(
    df: DataFrame,
    order_by: Sequence[str],
    n: int = 1,
    keys: Sequence[str] = (STATION_COL,),
) -> DataFrame:
    """Return the first `n` rows per key."""
    return _first_or_last_rows(df, order_by, n, keys, last=False)


def top_k(
    df: DataFrame,
    score_col: str,
    k: int,
    name_col: str = "feature",
    ascending: bool = False,
) -> DataFrame:
    """Return the `k` rows with the highest score (lowest if `ascending`), breaking ties by `name_col`."""
    return df.orderBy(
        F.asc_nulls_last(score_col) if ascending else F.desc_nulls_last(score_col),
        name_col,
    ).limit(k)


def _bucket_count(df: DataFrame) -> int:
    return 8 * get_shuffle_partitions(df.sparkSession)


def _number_rows_by_bucket(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> tuple[DataFrame, int]:
    """Assign global row numbers to a range-bucketed DataFrame, collecting only the bucket sizes to the driver."""
    bucket_sizes = dict(df.groupBy(_BUCKET).count().collect())
    offsets = accumulate(
        (bucket_sizes.get(bucket, 0) for bucket in range(max(bucket_sizes, default=0))),
        initial=0,
    )
    offset = F.expr(f"array({', '.join(f'{value}L' for value in offsets)})[{_BUCKET}]")
    index_in_bucket = (
        F.row_number().over(Window.partitionBy(_BUCKET).orderBy(*order_by)) - 1
    )
    return df.withColumn(output_col, offset + index_in_bucket).drop(_BUCKET), sum(
        bucket_sizes.values()
    )


def add_global_row_number(
    df: DataFrame, order_col: str, output_col: str, tiebreakers: Sequence[str] = ()
) -> tuple[DataFrame, int]:
    """Number rows from 0 by a numeric or timestamp column, then by `tiebreakers`. Also return the row count."""
    n_buckets = _bucket_count(df)
    sort_key = F.col(order_col).cast("double")
    probabilities = [i / n_buckets for i in range(1, n_buckets)]
    boundaries = df.select(sort_key.alias("place")).approxQuantile(
        "place", probabilities, 0.25 / n_buckets
    )
    bucketed_df = with_bucket(
        df, _BUCKET, sort_key, F.expr(array_literal_sql(boundaries)), len(boundaries)
    )
    return _number_rows_by_bucket(bucketed_df, [order_col, *tiebreakers], output_col)


def add_random_row_number(
    df: DataFrame,
    id_columns: Sequence[str],
    output_col: str,
    seed: int = 42,
    salt: str = "shuffle",
) -> tuple[DataFrame, int]:
    """Number rows from 0 in a random order that is deterministic for a given seed. Also return the row count."""
    random_key = draws.uniform(draws.seeded_hash(seed, salt, id_columns))
    return _number_rows_by_bucket(
        df.withColumn(_BUCKET, (random_key * _bucket_count(df)).cast("int")),
        [random_key, *id_columns],
        output_col,
    )


def sample_exact(
    df: DataFrame, n: int, id_columns: Sequence[str], seed: int = 42
) -> DataFrame:
    """Sample exactly `n` rows (or all, if fewer) without replacement, adding a zero-based `draw_no`.

    Any prefix in `draw_no` order is itself a uniform sample. Each task keeps only its `n` rows with the lowest hashes.
    """
    random_key = draws.seeded_hash(seed, "sample", id_columns).alias("ticket")
    sampled_df = (
        df.select(random_key, *id_columns, F.struct("*").alias("row"))
        .orderBy("ticket", *id_columns)
        .limit(n)
    )
    sorted_sample_df = sampled_df.agg(
        F.sort_array(F.collect_list(F.struct("*"))).alias("in_order")
    )
    return sorted_sample_df.select(
        F.posexplode("in_order.row").alias("draw_no", "row")
    ).select("row.*", "draw_no")
