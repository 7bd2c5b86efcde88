"""Assign rows to range buckets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_bucket(
    df: DataFrame,
    output_col: str,
    value: Column,
    boundaries: Column,
    max_boundaries: int,
) -> DataFrame:
    """Add the bucket index: the number of `boundaries` that are <= `value`, or 0 if either is null.

    `boundaries` must be an ascending array of at most `max_boundaries` elements. Unlike `Bucketizer`, this supports any
    orderable type, including structs, and boundaries can differ per row. It is a binary search with one projection per
    level, so it runs in generated code and needs no range join.
    """
    df = df.withColumns({"_place": value, output_col: F.lit(0)})
    for level in reversed(range(max_boundaries.bit_length())):
        in_upper_half = F.get(
            boundaries, F.col(output_col) + (2**level - 1)
        ) <= F.col("_place")
        df = df.withColumn(
            output_col,
            F.when(in_upper_half, 2**level).otherwise(0).bitwiseOR(F.col(output_col)),
        )
    return df.drop("_place")
