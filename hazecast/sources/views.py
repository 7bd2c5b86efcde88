"""Named views of the feature table that stay valid while merges add partitions and replace rows.

Each view is a catalog view over a catalog table, so partitions and files are resolved at query planning time. The view
definition is also stored with the table, which lets other applications open it without a shared metastore.
"""

import re
import time
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from hazecast.functions.numeric import finite_or_default_sql
from hazecast.schema import STATION_COL, TIME_COL, VALUE_COLUMNS
from hazecast.sources import files
from hazecast.sources.feature_store import VIEW_NAME, get_feature_table
from hazecast.sources.keyed_table import (
    DayPartitionedTable,
    is_merge_complete,
    require_merge_complete,
)

# How long a reader waits for a merge to commit, and how many times a query is attempted under concurrent merges.
MAX_WAIT_SECONDS = 60.0
MAX_ATTEMPTS = 3
_POLL_INTERVAL_SECONDS = 0.2


def _get_definition_path(table_path: str, name: str) -> str:
    if not re.fullmatch(r"[a-z_][a-z0-9_]*", name):
        raise ValueError(
            f"{name!r} cannot name a view; use lower-case letters, digits and underscores"
        )
    return f"{table_path}/_views/{name}.json"


class FeatureView:
    """A long-lived view of the feature table. Every read reflects all committed merges, from any application.

    The view can also be queried from SQL, where it exposes the `first_day` column for partition pruning. Merges from
    other applications become visible to SQL after this object's next read. NaN and infinite values are read as null.
    """

    def __init__(self, spark: SparkSession, table_path: str, name: str = VIEW_NAME):
        """Open an existing view of the table at `table_path`."""
        if not files.exists(spark, _get_definition_path(table_path, name)):
            raise LookupError(
                f"the feature table at {table_path} has no view named {name}"
            )
        definition = files.read_json(spark, _get_definition_path(table_path, name))
        self.spark, self.name = spark, name
        self.table = get_feature_table(spark, table_path, definition["table"])
        self._full_name = f"`{spark.catalog.currentDatabase()}`.{name}"
        self._version = self._settled_version()
        self.table.register()
        columns = (
            definition["columns"] or spark.table(self.table.catalog_name).columns[:-1]
        )
        select_exprs = [
            (
                f"{finite_or_default_sql(column)} AS `{column}`"
                if column in VALUE_COLUMNS
                else f"`{column}`"
            )
            for column in columns
        ]
        spark.sql(
            f"CREATE OR REPLACE VIEW {self._full_name} COMMENT '{self.table.catalog_name}' "
            f"AS SELECT {', '.join(select_exprs)}, {self.table.partition} FROM {self.table.catalog_name}"
        )

    @classmethod
    def create(
        cls,
        table: DayPartitionedTable,
        name: str = VIEW_NAME,
        columns: Sequence[str] | None = None,
    ) -> Self:
        """Open a view, creating its definition first if it does not exist.

        The view selects the key columns and `columns` (all by default), which may be qualified as `view:column`.
        """
        spark = table.spark
        path = _get_definition_path(table.path, name)
        if not files.exists(spark, path):
            selected_cols = columns and list(
                dict.fromkeys(
                    [
                        STATION_COL,
                        TIME_COL,
                        *(c.removeprefix(f"{name}:") for c in columns),
                    ]
                )
            )
            if missing_cols := set(selected_cols or ()) - set(
                table.read_days([]).columns
            ):
                raise ValueError(
                    f"the feature table lacks the columns: {', '.join(sorted(missing_cols))}"
                )
            files.write_json(
                spark, path, {"table": table.ddl, "columns": selected_cols}
            )
        return cls(spark, table.path, name)

    def read(self) -> DataFrame:
        """Read all rows of the current table version."""
        return self._current().drop(self.table.partition)

    def read_periods(self, periods: Iterable[tuple[date, date]]) -> DataFrame:
        """Read the partitions that overlap the given inclusive (start, end) date ranges, pruning all others."""
        df = self._current()
        partition_col = self.table.partition
        date_literals = ", ".join(
            f"DATE '{day}'" for day in self.table.partitions_in(periods)
        )
        return df.where(
            f"{partition_col} IN ({date_literals})" if date_literals else "false"
        ).drop(partition_col)

    def answer(self, query: Callable[[Self], DataFrame]) -> DataFrame:
        """Run a query on a consistent snapshot and materialize the result so that later merges cannot change it.

        The query is retried after a concurrent merge, since it may have read two table versions or hit missing files.
        """
        for _ in range(MAX_ATTEMPTS):
            version = self._settled_version()
            try:
                result_df = files.stage(query(self))
            except Exception:
                if self._settled_version() == version:
                    raise
                continue
            if self._settled_version() == version:
                return result_df
        raise RuntimeError(
            f"{self.name} changed during each of {MAX_ATTEMPTS} attempts to query it"
        )

    def _settled_version(self) -> str:
        deadline = time.monotonic() + MAX_WAIT_SECONDS
        while not is_merge_complete(self.spark, self.table.path):
            if time.monotonic() > deadline:
                require_merge_complete(self.spark, self.table.path)
            time.sleep(_POLL_INTERVAL_SECONDS)
        return self.table.version()

    def _current(self) -> DataFrame:
        catalog = self.spark.catalog
        name = self._full_name
        if (
            not catalog.tableExists(name)
            or catalog.getTable(name).description != self.table.catalog_name
        ):
            raise LookupError(
                f"the view {self.name} was dropped, or now shows another table than {self.table.path}"
            )
        if (version := self._settled_version()) != self._version:
            self.table.refresh_catalog()
            self._version = version
        return self.spark.table(name)
