"""Mergeable quantile sketches with a relative error guarantee, stored as DataFrame rows.

Implements DDSketch (Masson, Rim and Lee, 2019): values are counted in buckets whose bounds grow geometrically. Merging
sums the counts, so a sketch is independent of how its input was partitioned, and stored sketches from different crawls
or sources can be merged later. Values from `MIN_VALUE` to one million need fewer than 1,400 buckets.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.01
MIN_VALUE = 1e-6
_GAMMA = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build one sketch per key as rows (keys, bucket, n). Nulls are skipped, and values <= `MIN_VALUE` count as zero."""
    bucket = F.ceil(
        F.log(F.greatest(F.col(value_col) / MIN_VALUE, F.lit(1.0))) / math.log(_GAMMA)
    )
    return (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*keys, bucket.alias("bucket"))
        .agg(F.count("*").alias("n"))
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same `keys` by summing their bucket counts."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("n").alias("n"))


def quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return the value count `n` per key and, for each named probability, the smallest value whose CDF reaches it."""
    key_window = Window.partitionBy(*keys)
    cumulative_counts = merge(sketches, keys).withColumns(
        {
            "reached": F.sum("n").over(key_window.orderBy("bucket")),
            "total": F.sum("n").over(key_window),
        }
    )
    bucket_value = F.when(
        F.col("bucket") > 0,
        F.pow(F.lit(_GAMMA), "bucket") * (2 * MIN_VALUE / (1 + _GAMMA)),
    ).otherwise(0)
    quantile_cols = [
        F.min(F.when(F.col("reached") >= F.col("total") * q, bucket_value)).alias(name)
        for name, q in probabilities.items()
    ]
    return cumulative_counts.groupBy(*keys).agg(F.sum("n").alias("n"), *quantile_cols)
