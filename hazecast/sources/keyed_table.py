"""Upserts on partitioned Parquet, by rewriting only the partitions that change."""

import hashlib
import posixpath
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable
from datetime import date, timedelta
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hazecast.schema import STATION_COL
from hazecast.session import create_small_df
from hazecast.sources import files

NUM_SHARDS = 4
_MERGES = "_merges"
_PENDING_NOTE = "_merges/pending"
_REPLACED = "_replaced"
_VERSION_MARKER_PATH = "_merges/last"

CombineFn = Callable[[DataFrame, DataFrame], DataFrame]


class UpsertCounts(NamedTuple):
    inserted: int
    replaced: int


def is_merge_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the table, which must exist, has no pending merge. Partitions may be missing during a merge."""
    return not files.read_text(
        spark, f"{files.require_path(spark, path, 'table')}/{_PENDING_NOTE}"
    )


def require_merge_complete(spark: SparkSession, path: str) -> str:
    """Return the table path, or raise if a merge is pending."""
    if not is_merge_complete(spark, path):
        raise RuntimeError(
            f"a merge into {path} is under way or was stopped; the next merge completes it"
        )
    return path


class KeyedTable(ABC):
    """A plain Parquet directory with one row per key. Concurrent writers are not supported.

    A merge never deletes existing files. Superseded partitions are moved to `_replaced`, which readers ignore and
    which can be cleared at any time.
    """

    partition: str
    partition_type: str

    def __init__(self, spark: SparkSession, path: str, ddl: str, keys: Iterable[str]):
        self.spark = spark
        self.path = path
        self.ddl = ddl
        self.keys = list(keys)

    @abstractmethod
    def _partition(self) -> Column:
        """Return the partition expression. It must depend only on the keys, so that rows never change partition."""

    def exists(self) -> bool:
        return files.exists(self.spark, self.path)

    def create(self) -> Self:
        """Create an empty table if it does not exist."""
        files.make_dir(self.spark, self.path)
        return self

    def fill(self, df: DataFrame) -> None:
        """Create the table from a DataFrame with unique keys."""
        if self.exists():
            raise FileExistsError(f"{self.path} exists; merge into it instead")
        with files.temp_working_dir(
            self.spark, "merge", f"{self.create().path}/{_MERGES}"
        ) as staging_dir:
            self._replace_partitions(df, staging_dir)

    def read(self, partition_filter: Column | None = None) -> DataFrame:
        """Read the table, optionally applying a partition filter."""
        reader = self.spark.read.schema(
            f"{self.ddl}, {self.partition} {self.partition_type}"
        )
        df = reader.parquet(require_merge_complete(self.spark, self.path))
        return (df if partition_filter is None else df.where(partition_filter)).drop(
            self.partition
        )

    def merge(self, incoming_df: DataFrame, combine_fn: CombineFn | None = None) -> int:
        """Upsert `incoming_df`, which must have unique keys, and return its row count.

        If given, `combine_fn(existing_df, incoming_df)` computes the new content of the affected partitions instead.
        It is called only if at least one of them already exists.

        Parquet cannot swap several partitions atomically, so the new ones are staged and marked as pending before
        they are moved in. If the job stops during the swap, the next merge completes it.
        """
        files.require_path(self.spark, self.path, "table")
        self.finish_pending_merge()
        with files.temp_working_dir(
            self.spark, "merge", f"{self.path}/{_MERGES}"
        ) as staging_dir:
            incoming_df.write.parquet(f"{staging_dir}/incoming")
            incoming_df = self._read_files(f"{staging_dir}/incoming")
            partition_counts = dict(
                incoming_df.groupBy(self._partition()).count().collect()
            )
            if partition_counts:
                existing_df = self._read_partitions(partition_counts)
                merged_df = (
                    incoming_df
                    if existing_df is None
                    else (combine_fn or self._prefer_incoming)(existing_df, incoming_df)
                )
                self._replace_partitions(merged_df, staging_dir)
        return sum(partition_counts.values())

    def upsert(self, incoming_df: DataFrame) -> UpsertCounts:
        """Run `merge` and return the inserted and replaced row counts, collected from its single join."""
        observations = []

        def count_and_combine(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
            observations.append(Observation())
            flagged_df = existing_df.join(
                new_df.select(*self.keys, F.lit(True).alias("_is_replaced")),
                self.keys,
                "left",
            )
            combined_df = flagged_df.unionByName(new_df, allowMissingColumns=True)
            observed_df = combined_df.observe(
                observations[0], F.count("_is_replaced").alias("replaced")
            )
            return observed_df.where("_is_replaced IS NULL").select(*new_df.columns)

        n_merged = self.merge(incoming_df, count_and_combine)
        n_replaced = sum(observation.get["replaced"] for observation in observations)
        return UpsertCounts(n_merged - n_replaced, n_replaced)

    def finish_pending_merge(self) -> None:
        """Commit the pending merge, if any, by moving its staged partitions into the table."""
        merge_id = files.read_text(self.spark, f"{self.path}/{_PENDING_NOTE}")
        if merge_id:
            staged_path = f"{self.path}/{_MERGES}/{merge_id}/merged"
            files.swap_in(
                self.spark,
                staged_path,
                self.path,
                f"{self.path}/{_REPLACED}/{merge_id}",
            )
            if self.version():
                files.write_text(
                    self.spark, f"{self.path}/{_VERSION_MARKER_PATH}", merge_id
                )
                self.refresh_catalog()
            files.write_text(self.spark, f"{self.path}/{_PENDING_NOTE}", "")

    @property
    def catalog_name(self) -> str:
        """The table's catalog name, derived from its location so that every writer resolves the same name."""
        return f"hazecast_{hashlib.sha256(files.to_uri(self.spark, self.path).encode()).hexdigest()[:16]}"

    def register(self) -> None:
        """Register this as an external table in the session catalog. Subsequent merges keep the entry up to date."""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.catalog_name} ({self.ddl}, {self.partition} {self.partition_type}) "
            f"USING parquet PARTITIONED BY ({self.partition}) LOCATION {{location}}",
            location=files.qualify_path(
                self.spark, require_merge_complete(self.spark, self.path)
            ),
        )
        if not self.version():
            files.write_text(
                self.spark, f"{self.path}/{_VERSION_MARKER_PATH}", "registered"
            )
        self.refresh_catalog()

    def version(self) -> str:
        """Return a version token that changes with every merge, or an empty string if the table is unregistered."""
        return files.read_text(self.spark, f"{self.path}/{_VERSION_MARKER_PATH}")

    def refresh_catalog(self) -> None:
        """If the table is in the session catalog, add its new partitions and invalidate the cached file listing."""
        table_name = self.catalog_name
        prefix = f"{self.partition}="
        if not self.spark.catalog.tableExists(table_name):
            return
        partition_dirs = {
            dir_name
            for dir_name in files.list_dir(self.spark, self.path)
            if dir_name.startswith(prefix)
        }
        if new_dirs := partition_dirs - {
            row.partition
            for row in self.spark.sql(f"SHOW PARTITIONS {table_name}").collect()
        }:
            clauses = " ".join(
                f"PARTITION ({prefix}'{dir_name.removeprefix(prefix)}')"
                for dir_name in sorted(new_dirs)
            )
            self.spark.sql(f"ALTER TABLE {table_name} ADD IF NOT EXISTS {clauses}")
        self.spark.catalog.refreshTable(table_name)

    def _read_files(self, path: str) -> DataFrame:
        return self.spark.read.schema(self.ddl).parquet(path)

    def _read_partitions(self, values: Iterable) -> DataFrame | None:
        """Read the given partitions without listing the files of any others. Return None if none of them exists."""
        pattern = f"{require_merge_complete(self.spark, self.path)}/{self.partition}={{{','.join(map(str, values))}}}"
        return (
            self._read_files(pattern)
            if files.count_glob_matches(self.spark, pattern)
            else None
        )

    def _prefer_incoming(
        self, existing_df: DataFrame, incoming_df: DataFrame
    ) -> DataFrame:
        return existing_df.join(incoming_df, self.keys, "left_anti").unionByName(
            incoming_df
        )

    def _replace_partitions(self, df: DataFrame, staging_dir: str) -> None:
        # Rebalancing coalesces a small partition into one file and splits a skewed one across many tasks.
        rebalanced_df = df.withColumn(self.partition, self._partition()).hint(
            "rebalance", self.partition
        )
        rebalanced_df.sortWithinPartitions(self.partition, *self.keys).write.parquet(
            f"{staging_dir}/merged", None, self.partition
        )
        files.write_text(
            self.spark, f"{self.path}/{_PENDING_NOTE}", posixpath.basename(staging_dir)
        )
        self.finish_pending_merge()


class StationTable(KeyedTable):
    """A hash-partitioned table with one row per station."""

    partition = "shard"
    partition_type = "int"

    def __init__(self, spark: SparkSession, path: str, ddl: str):
        super().__init__(spark, path, ddl, [STATION_COL])

    def _partition(self) -> Column:
        return F.pmod(F.xxhash64(STATION_COL), F.lit(NUM_SHARDS))


class DayPartitionedTable(KeyedTable):
    """A table partitioned by a `day` derived from its keys, so that merging one hour rewrites only that day."""

    partition = "first_day"
    partition_type = "date"

    def __init__(
        self, spark: SparkSession, path: str, ddl: str, keys: Iterable[str], day: Column
    ):
        super().__init__(spark, path, ddl, keys)
        self.day = day
        self._span_note = f"{path}/_partition_days"

    def create(self, partition_days: int = 1) -> Self:
        """Create the table if it does not exist. For small tables, raise `partition_days` to reduce the file count."""
        if not self.exists():
            files.write_text(self.spark, self._span_note, str(partition_days))
        return self

    def read_days(self, days: Iterable[date]) -> DataFrame:
        """Read the partitions that cover `days`, without listing the files of any others."""
        span_days = self._span()
        df = self._read_partitions(
            {day - timedelta(days=(day - date.min).days % span_days) for day in days}
        )
        return create_small_df(self.spark, [], self.ddl) if df is None else df

    def read_periods(self, periods: Iterable[tuple[date, date]]) -> DataFrame:
        """Read the partitions that overlap the given inclusive (start, end) date ranges, which can be of any length."""
        return self.read_days(self.partitions_in(periods))

    def partitions_in(self, periods: Iterable[tuple[date, date]]) -> list[date]:
        """List the existing partitions that overlap the given date ranges."""
        dir_names = files.list_dir(
            self.spark, require_merge_complete(self.spark, self.path)
        )
        prefix, span_days, periods = f"{self.partition}=", self._span(), set(periods)
        partition_dates = [
            date.fromisoformat(name.removeprefix(prefix))
            for name in dir_names
            if name.startswith(prefix)
        ]
        return [
            day
            for day in partition_dates
            if any(
                (start - day).days < span_days and day <= end for start, end in periods
            )
        ]

    def _span(self) -> int:
        return int(files.read_text(self.spark, self._span_note) or 1)

    def _partition(self) -> Column:
        return F.date_sub(
            self.day,
            F.pmod(F.datediff(self.day, F.lit("0001-01-01")), F.lit(self._span())),
        )
