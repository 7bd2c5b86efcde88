"""DataFrame utilities shared by the corpus operators: row keys, staging tables and prefix sums."""

import itertools
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazecast.operators.skew import block_rows, get_shuffle_partitions
from hazecast.sources import files

Stager = Callable[[DataFrame], DataFrame]
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _quoted_column(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` once even if `body` references it for every element of an array."""
    return F.transform(F.array(value), body)[0]


def pack_row(rows: DataFrame, **columns: Column) -> DataFrame:
    """Pack the input columns into a `row` struct and add `columns`, avoiding name collisions with temporary columns."""
    return rows.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items()),
    )


def unpack_row(rows: DataFrame, **columns: Column) -> DataFrame:
    """Restore the columns packed by `pack_row` and add `columns`, replacing any of the same name in place."""
    outputs = {
        name.lower(): F.col("row")[name].alias(name)
        for name in rows.schema["row"].dataType.names
    }
    outputs |= {name: column.alias(name) for name, column in columns.items()}
    return rows.select(*outputs.values())


def row_key(rows: DataFrame, id_column: str = "doc_id") -> Column:
    """Build a non-null key that is equal only for exact duplicate rows. It sorts by its `id` field, nulls last."""
    hash_inputs = []
    for name, dtype in rows.dtypes:
        is_hashable = "map<" not in dtype and "variant" not in dtype
        hash_inputs += [
            _quoted_column(name).isNull(),
            (
                _quoted_column(name)
                if is_hashable
                else _quoted_column(name).cast("string")
            ),
        ]
    row_id = F.col(id_column).cast("long")
    return F.struct(
        row_id.isNull().alias("unnamed"),
        row_id.alias("id"),
        F.xxhash64(*hash_inputs).alias("content"),
    )


def fingerprint(*columns: Column | str) -> Column:
    """Hash large values into a 128-bit join key; 64 bits would collide across the lines of a large corpus."""
    return F.struct(
        *(F.xxhash64(F.lit(half), *columns).alias(half) for half in ("high", "low"))
    )


def stage(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize `rows` in the shared directory to truncate lineage, and free upstream shuffle files immediately."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return files.stage(rows, path)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


@contextmanager
def scratch_stager(spark: SparkSession, label: str) -> Iterator[Stager]:
    """Yield a `stage` function for temporary tables, which are deleted when the context exits.

    Besides avoiding recomputation, staging an aggregate lets Spark split a skewed key when the aggregate is joined back
    to its rows, or broadcast it if its files turn out to be small. It can do neither directly after an aggregation.
    """
    with files.temp_working_dir(spark, label) as temp_dir:
        table_ids = itertools.count()
        yield lambda rows: stage(rows, f"{temp_dir}/{next(table_ids)}")


def with_exclusive_prefix_sums(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    totals: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a column for each of `totals` with its sum over the preceding rows in `order_by`, grouped by `within`.

    Rows are range-partitioned, so a group of any size is spread over many tasks. Only a partition's first group can
    have started in an earlier partition, which bounds the broadcast offsets to one row per partition.
    """
    ranges = stage(
        rows.repartitionByRange(*within, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    ranges = ranges.withColumn("_run", F.struct("_range", *within))
    range_window = Window.partitionBy(
        F.col("_run").withField("_range", F.lit(0))
    ).orderBy("_run._range")
    row_window = Window.partitionBy("_run").orderBy(*order_by)

    def sum_preceding(value: Column, window) -> Column:
        return F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1))

    subtotals = ranges.groupBy("_run").agg(
        *(F.sum(value).alias(name) for name, value in totals.items())
    )
    offsets = subtotals.select(
        "_run",
        F.struct(
            *(sum_preceding(F.col(name), range_window).alias(name) for name in totals)
        ).alias("_carried"),
        (F.row_number().over(range_window) > 1).alias("_continues"),
    ).where("_continues")
    columns = {
        name: F.zeroifnull(sum_preceding(value, row_window))
        + F.zeroifnull(F.col("_carried")[name])
        for name, value in totals.items()
    }
    return (
        ranges.join(F.broadcast(offsets), "_run", "left")
        .withColumns(columns)
        .select(*rows.columns, *totals)
    )


def explode_copies(rows: DataFrame, key: str) -> DataFrame:
    """Replicate each row `copies` times, with a zero-based index in `copy`. `copies` must be positive.

    Copies are generated in blocks, repartitioned by `key` and block offset, so that no single array or task has to
    hold all copies of a row.
    """
    spark = rows.sparkSession
    copies = F.col("copies")
    start = F.col("copy")
    block_size = block_rows(spark)
    blocks = rows.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), copies - 1, F.lit(block_size)))
    )
    shuffled = blocks.repartition(get_shuffle_partitions(spark), key, "copy")
    return shuffled.withColumn(
        "copy", F.explode(F.sequence(start, F.least(start + block_size, copies) - 1))
    ).drop("copies")


def replicate_documents(rows: DataFrame, copy_counts: DataFrame) -> DataFrame:
    """Replicate each document by the sum of `copies` for its `row_key` in `copy_counts`.

    The texts are shuffled once, and a second time only if some document has too many copies for one task.
    """
    counts = (
        copy_counts.where("copies > 0")
        .groupBy("row_key")
        .agg(F.sum("copies").alias("copies"))
    )
    numbered = pack_row(rows, row_key=row_key(rows)).withColumn(
        "repeat", F.row_number().over(Window.partitionBy("row_key").orderBy("row_key"))
    )
    selected = numbered.where("repeat = 1").join(counts, "row_key")
    if counts.where(F.col("copies") > block_rows(rows.sparkSession)).isEmpty():
        return unpack_row(
            selected.select("row", F.explode(F.sequence(F.lit(1), "copies")))
        )
    return unpack_row(explode_copies(selected, "row_key"))
