"""Skewed key detection, and salting to spread those keys across multiple tasks."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from hazecast.functions.numeric import as_column
from hazecast.sources.files import stage

BLOCK_ROWS_CONF_KEY = "spark.hazecast.blockRows"
DEFAULT_BLOCK_ROWS = 50_000
# Maximum number of skewed keys or block boundaries to broadcast. Larger tables use a regular join.
MAX_BROADCAST_KEYS = 50_000
_SALT = "_salt"
_SALTS = "_salts"
_HASH = "_key_hash"
_GROUP = "_group"


def block_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows a key can have before it is split across tasks."""
    return int(spark.conf.get(BLOCK_ROWS_CONF_KEY, str(DEFAULT_BLOCK_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


class SkewedKeys(NamedTuple):
    """A (key, count) `table` of any size, with min/max `bounds` for integer keys and the maximum and total row counts."""

    table: DataFrame
    bounds: tuple[int, int] | None
    most_rows: int
    n_rows: int


def find_skewed_keys(df: DataFrame, key: Column | str) -> SkewedKeys | None:
    """Return the non-null keys whose row count exceeds `block_rows`, or None if there are none.

    Only the key is read, and counts are aggregated map-side.
    """
    spark = df.sparkSession
    skewed_df = (
        df.groupBy(as_column(key).alias("key"))
        .count()
        .where(f"key IS NOT NULL AND count > {block_rows(spark)}")
    )
    is_integer = isinstance(skewed_df.schema["key"].dataType, IntegralType)
    arrow_table = skewed_df.orderBy("key").limit(MAX_BROADCAST_KEYS + 1).toArrow()
    if not arrow_table.num_rows:
        return None
    if arrow_table.num_rows > MAX_BROADCAST_KEYS:
        staged_df = stage(skewed_df)
        bounds = (
            tuple(staged_df.agg(F.min("key"), F.max("key")).first())
            if is_integer
            else None
        )
        return SkewedKeys(
            staged_df, bounds, *staged_df.agg(F.max("count"), F.sum("count")).first()
        )
    counts = arrow_table["count"].to_pylist()
    bounds = (
        (arrow_table["key"][0].as_py(), arrow_table["key"][-1].as_py())
        if is_integer
        else None
    )
    return SkewedKeys(
        F.broadcast(spark.createDataFrame(arrow_table, skewed_df.schema)),
        bounds,
        max(counts),
        sum(counts),
    )


def _with_salt_count(
    df: DataFrame, keys: Sequence[str], skewed_keys: SkewedKeys
) -> DataFrame:
    """Add the number of salt buckets for each row's key.

    The count is capped, because having more buckets than tasks would only replicate the lookup rows needlessly.
    """
    spark = df.sparkSession
    salt_count_sql = f"least(count DIV {block_rows(spark)} + 1, {2 * get_shuffle_partitions(spark)}) AS {_SALTS}"
    salt_counts_df = skewed_keys.table.selectExpr(f"key AS {_HASH}", salt_count_sql)
    return (
        df.withColumn(_HASH, F.xxhash64(*keys))
        .join(salt_counts_df, _HASH, "left")
        .drop(_HASH)
        .fillna({_SALTS: 1})
    )


def _with_salt(
    df: DataFrame, keys: Sequence[str], id_cols: Sequence[str], skewed_keys: SkewedKeys
) -> DataFrame:
    return (
        _with_salt_count(df, keys, skewed_keys)
        .withColumn(_SALT, F.pmod(F.hash(*id_cols), _SALTS))
        .drop(_SALTS)
    )


def salted_repartition(
    df: DataFrame, keys: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    """Repartition by `keys`, salting skewed keys with a hash of `id_cols` to spread them over several partitions."""
    if skewed_keys := find_skewed_keys(df, F.xxhash64(*keys)):
        return (
            _with_salt(df, keys, id_cols, skewed_keys)
            .repartition(*keys, _SALT)
            .drop(_SALT)
        )
    return df.repartition(*keys)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    id_cols: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Inner- or left-join `df`, which has many rows per key, to `lookup_df`, which has few.

    Skewed keys are salted with a hash of `id_cols`, and only their lookup rows are replicated for each salt. AQE cannot
    handle this skew when `lookup_df` comes directly from an aggregation on the join key. If no key is known to be
    skewed, pass empty `id_cols` to skip skew detection; keys are then never salted.
    """
    lookup_df = lookup_df.withColumns(
        {key: F.col(key).cast(df.schema[key].dataType.simpleString()) for key in keys}
    )
    if id_cols and (skewed_keys := find_skewed_keys(df, F.xxhash64(*keys))):
        df = _with_salt(df, keys, id_cols, skewed_keys)
        exploded_salts = F.explode(F.sequence(F.lit(0), F.col(_SALTS) - 1))
        lookup_df = (
            _with_salt_count(lookup_df, keys, skewed_keys)
            .withColumn(_SALT, exploded_salts)
            .drop(_SALTS)
        )
        keys = [*keys, _SALT]

    key_aliases = {key: f"_fact_{key}" for key in keys}
    join_conditions = [F.col(key) == F.col(alias) for key, alias in key_aliases.items()]
    join_conditions += [] if condition is None else [condition]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(_SALT, *key_aliases.values())


def null_safe_salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    by: Sequence[str],
    id_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run `salted_join` against the result of a `groupBy`, treating null join keys as equal."""
    composite_key = F.struct(*by)
    keyed_lookup_df = lookup_df.withColumn(_GROUP, composite_key).drop(*by)
    return salted_join(
        df.withColumn(_GROUP, composite_key), keyed_lookup_df, [_GROUP], id_cols, how
    ).drop(_GROUP)
