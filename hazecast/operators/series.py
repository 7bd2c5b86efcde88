"""Ordered series that no single task has to hold.

A window partitioned by station sends a station's whole history through one task. `Series` cuts long histories into
consecutive *blocks* and partitions by station and block instead. What a block needs from its neighbours (a row offset,
the nearest known value, the last few rows) is worked out from one summary row per block. Results are exactly those of a
window over the whole station, and when no history is long the plan is that plain window.

A series is a station's by default, but any columns can key it: a city's name, a station and a year, or none at all.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from hazecast.functions.numeric import column_array_sql
from hazecast.operators import batches, skew
from hazecast.operators.batches import IS_OVERLAP, DEPTH
from hazecast.operators.buckets import with_bucket
from hazecast.operators.skew import SkewedKeys, block_rows, find_skewed_keys
from hazecast.schema import STATION_COL, TIME_COL
from hazecast.session import repartition_if_small
from hazecast.sources.files import stage

BLOCK, _PACKED_KEY = "_block", "_series"
BY_STATION = (STATION_COL,)
# Rows find their block in a search tree of cut points, with one join per level and this many branches per node.
BRANCHES = 1024
_SAMPLES_PER_BLOCK = 32

ScanStep = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def with_composite_key(rows: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, str]:
    """The rows with one column that stands for all `keys`, and its name.

    A single key that is never null stands for itself. Others become a struct, whose null fields equal each other in a
    plain equi-join; a null-safe join could not reuse the partitioning of a window, and would shuffle every row again.
    """
    if len(keys) == 1 and (keys[0] == STATION_COL or not rows.schema[keys[0]].nullable):
        return rows, keys[0]
    return (
        rows.withColumn(
            _PACKED_KEY, F.struct(*keys) if keys else F.struct(F.lit(0).alias("all"))
        ),
        _PACKED_KEY,
    )


def time_order_columns(keys: Sequence[str]) -> list[str]:
    """The order of feature rows within `keys`. Where a series spans several stations, they go by id within an hour."""
    return [TIME_COL] if STATION_COL in keys else [TIME_COL, STATION_COL]


def distinct_column_names(*groups: Sequence[str]) -> list[str]:
    """The columns of some groups in order, each once; a key may also be a feature or part of the order."""
    return list(dict.fromkeys(name for group in groups for name in group))


@dataclass(frozen=True)
class Series:
    """Rows that are ordered within a `key` by the `order` columns, which must be unique and not null."""

    rows: DataFrame
    key: str
    order: tuple[str, ...]
    history: int
    long_keys: SkewedKeys | None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        order: Sequence[str],
        history: int = 0,
        keys: Sequence[str] = BY_STATION,
        superset: DataFrame | None = None,
    ) -> "Series":
        """Cut `rows` into blocks. `history` is how many earlier rows `with_history` has to supply.

        The `keys` may be of any types that can be sorted, and null is a value like any other. Long series are found by
        counting. Where `rows` are costly to compute twice, a `superset` with at least their keys is counted instead.
        """
        counted, key = with_composite_key(rows if superset is None else superset, keys)
        own = with_composite_key(rows, keys)[0].withColumn(IS_OVERLAP, F.lit(False))
        return cls(own, key, (), history, find_skewed_keys(counted, key)).ordered_by(
            order
        )

    def ordered_by(self, order: Sequence[str]) -> "Series":
        """The same rows in another order."""
        series = replace(self, order=tuple(order))
        if not self.is_split:
            return series.with_columns({BLOCK: F.lit(0)})
        return replace(series, rows=series._with_blocks())

    @property
    def is_split(self) -> bool:
        """Whether any series has more than one block."""
        return self.long_keys is not None

    def over(self, frame: str = "", backward: bool = False) -> str:
        """The SQL window clause for a block."""
        order = ", ".join(f"{name} DESC" if backward else name for name in self.order)
        return f"OVER (PARTITION BY {self.key}, {BLOCK} ORDER BY {order} {frame})"

    def map(self, change: Callable[[DataFrame], DataFrame]) -> "Series":
        """Apply a DataFrame transformation that keeps the key, order and bookkeeping columns."""
        return replace(self, rows=change(self.rows))

    def with_columns(self, columns: Mapping[str, Column | str]) -> "Series":
        """Add or replace columns, given as Columns or SQL text."""
        parsed = {
            name: F.expr(value) if isinstance(value, str) else value
            for name, value in columns.items()
        }
        return replace(self, rows=self.rows.withColumns(parsed))

    def of_long_keys(self, rows: DataFrame, how: str = "left_semi") -> DataFrame:
        """Of any rows with this key, those that belong to a split series or, with `left_anti`, the others."""
        return rows.join(
            self.long_keys.table.selectExpr("key AS _long"),
            F.col(self.key) == F.col("_long"),
            how,
        )

    def only_long(self) -> "Series":
        """Only the split series. The range of integer keys reaches the scan, which spares it most other rows."""
        bounds = self.long_keys.bounds
        in_range = (
            self.rows.where(F.col(self.key).between(*bounds)) if bounds else self.rows
        )
        return replace(self, rows=self.of_long_keys(in_range))

    def result(self) -> DataFrame:
        """The rows without the ones that blocks borrowed, and without the bookkeeping columns."""
        return self.without_history().rows.drop(BLOCK, IS_OVERLAP, _PACKED_KEY)

    def numbered(
        self, position: str, size: str | None = None, weight: str = "1L"
    ) -> "Series":
        """Add each row's `position` in its series, from 0, and the series' `size`. A row counts `weight` times."""
        return self.with_totals({position: weight}, {size: weight} if size else {})

    def with_totals(
        self, earlier: Mapping[str, str], overall: Mapping[str, str] | None = None
    ) -> "Series":
        """Add, under each name, the sum of a SQL expression that is never null over the earlier rows, or over all."""
        so_far = self.over("ROWS UNBOUNDED PRECEDING")
        whole = self.over("ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING")
        overall = overall or {}
        within = {
            name: f"sum({value}) {so_far} - ({value})"
            for name, value in earlier.items()
        }
        series = self.with_columns(
            within | {name: f"sum({value}) {whole}" for name, value in overall.items()}
        )
        if not self.is_split:
            return series

        sums = self._per_block(
            {name: f"sum({value})" for name, value in {**earlier, **overall}.items()}
        )
        elsewhere = {name: f"sum(`{name}`) {self._over_blocks()}" for name in earlier}
        elsewhere |= {
            name: f"sum(`{name}`) OVER (PARTITION BY {self.key}) - `{name}`"
            for name in overall
        }
        return series._combined(sums, elsewhere, "{own} + coalesce({other}, 0)")

    def with_nearest(
        self, earlier: Mapping[str, str], later: Mapping[str, str] | None = None
    ) -> "Series":
        """Add, under each name, the nearest non-null value of a SQL expression at or before, or at or after, the row.

        Looking ahead runs over the reversed order, because Spark recomputes a frame that ends at the last row.
        """
        wanted = [(name, value, False) for name, value in earlier.items()]
        wanted += [(name, value, True) for name, value in (later or {}).items()]
        series = self.with_columns(
            {
                name: f"last({value}, true) {self.over('ROWS UNBOUNDED PRECEDING', back)}"
                for name, value, back in wanted
            }
        )
        if not self.is_split:
            return series

        edges = self._per_block(
            {name: self.edge_sql(value, first=back) for name, value, back in wanted}
        )
        inherited = {
            name: f"last(`{name}`, true) {self._over_blocks(back)}"
            for name, _, back in wanted
        }
        return series._combined(edges, inherited, "coalesce({own}, {other})")

    def with_history(self) -> "Series":
        """Lend every block the last `history` rows of the block before, so that lags and frames see past the cut."""
        if not (self.is_split and self.history):
            return self
        tails = (
            self.only_long()
            .with_columns({"_from_end": f"row_number() {self.over(backward=True)}"})
            .rows
        )
        lent = tails.where(F.col("_from_end") <= self.history).drop("_from_end")
        lent = lent.withColumns({BLOCK: F.col(BLOCK) + 1, IS_OVERLAP: F.lit(True)})
        return replace(self, rows=self.rows.unionByName(lent))

    def without_history(self) -> "Series":
        """Drop the rows that `with_history` or `with_seeds` added."""
        return replace(self, rows=self.rows.where(f"NOT {IS_OVERLAP}"))

    def with_seeds(self, seeds: DataFrame) -> "Series":
        """Open each block with a borrowed row that holds the block's arrays from `seeds` and is otherwise null."""
        # Other rows get empty arrays, because Spark's Arrow writer is quadratic in a run of null ones.
        blank = self.with_columns(
            {name: "array()" for name in seeds.columns if name not in (self.key, BLOCK)}
        )
        opening = seeds.withColumn(IS_OVERLAP, F.lit(True))
        return blank.map(
            lambda rows: rows.unionByName(opening, allowMissingColumns=True)
        )

    def on_all_cores(self) -> "Series":
        """Keep a small table spread out. Adaptive execution would coalesce it, not knowing how wide it will become."""
        return replace(
            self,
            rows=repartition_if_small(
                self.rows, self.key, *([BLOCK] if self.is_split else [])
            ),
        )

    def scan(self, steps: Sequence[ScanStep], columns: Sequence[str]) -> DataFrame:
        """Stream the blocks, in order, through Arrow `steps` and return `columns`, of which the new ones are doubles.

        One batch holds many short series and a long block spans many batches, so neither size matters.
        """
        ordered = self.with_columns({DEPTH: f"row_number() {self.over()} - 1"}).rows
        ordered = ordered.sortWithinPartitions(self.key, BLOCK, *self.order)
        known = {field.name: field.dataType for field in ordered.schema}
        schema = StructType(
            [StructField(name, known.get(name, DoubleType())) for name in columns]
        )

        def run(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for step in steps:
                stream = step(stream)
            return (
                batches.drop_overlap_rows(batch).select(schema.names)
                for batch in stream
            )

        return ordered.mapInArrow(run, schema)

    def scan_edges(
        self, steps: Sequence[ScanStep], columns: Sequence[str]
    ) -> DataFrame:
        """Per block of the long series, the arrays of `columns` in the `first` and the `last` row after `steps`."""
        edges = self.only_long().scan(
            [*steps, batches.keep_block_boundary_rows],
            [self.key, BLOCK, DEPTH, *columns],
        )
        packed = edges.selectExpr(
            self.key, BLOCK, DEPTH, f"{column_array_sql(columns)} AS values"
        )
        return packed.groupBy(self.key, BLOCK).agg(
            F.min_by("values", DEPTH).alias("first"),
            F.max_by("values", DEPTH).alias("last"),
        )

    def edge_sql(self, value: str, first: bool) -> str:
        """The SQL aggregate for the first or last non-null value of an expression."""
        place = (
            self.order[0]
            if len(self.order) == 1
            else f"struct({', '.join(self.order)})"
        )
        return f"{'min_by' if first else 'max_by'}({value}, {place}) FILTER (WHERE {value} IS NOT NULL)"

    def _per_block(self, aggregates: Mapping[str, str]) -> DataFrame:
        columns = [
            F.expr(f"{aggregate} AS `{name}`") for name, aggregate in aggregates.items()
        ]
        return self.only_long().rows.groupBy(self.key, BLOCK).agg(*columns)

    def _combined(
        self, summaries: DataFrame, others: Mapping[str, str], rule: str
    ) -> "Series":
        """Complete columns computed within blocks by what a window over the block `summaries` yields for them."""
        windows = [f"{sql} AS `_other_{name}`" for name, sql in others.items()]
        joined = self.rows.join(
            summaries.selectExpr(self.key, BLOCK, *windows), [self.key, BLOCK], "left"
        )
        values = {name: f"`{name}`" for name in self.rows.columns}
        values |= {
            name: rule.format(own=f"`{name}`", other=f"`_other_{name}`")
            for name in others
        }
        return replace(
            self,
            rows=joined.selectExpr(
                *[f"{value} AS `{name}`" for name, value in values.items()]
            ),
        )

    def _over_blocks(self, backward: bool = False) -> str:
        order = f"{BLOCK} DESC" if backward else BLOCK
        return f"OVER (PARTITION BY {self.key} ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"

    def _cut_points(self) -> DataFrame:
        """Per long series, the `_cut` that begins each block `_number` from 1; sampled, as for range partitions."""
        size = block_rows(self.rows.sparkSession)
        # A block holds at least its own sampled rows, so one block always covers the history of the next.
        per_block = max(self.history, min(size, _SAMPLES_PER_BLOCK))
        samples = (
            self.only_long()
            .rows.select(self.key, *self.order)
            .sample(min(1.0, per_block / size), seed=0)
        )
        before = (
            F.row_number().over(Window.partitionBy(self.key).orderBy(*self.order)) - 1
        )
        openers = samples.withColumn("_before", before).where(
            f"_before > 0 AND _before % {per_block} = 0"
        )
        number = F.expr(f"int(_before DIV {per_block}) AS _number")
        return stage(
            openers.select(self.key, number, F.struct(*self.order).alias("_cut"))
        )

    def _with_blocks(self) -> DataFrame:
        """The rows with their block. Cut points stay in a table, so there may be any number; they decide no result."""
        cuts = self._cut_points()
        size = block_rows(self.rows.sparkSession)
        rows = self.rows.withColumn(BLOCK, F.lit(0))
        # Sampling makes the number of blocks vary a little.
        most_cuts = 2 * (self.long_keys.most_rows // size)
        strides = [1]
        while strides[0] * BRANCHES <= most_cuts:
            strides.insert(0, strides[0] * BRANCHES)
        for stride in strides:
            first = F.expr(f"int(_number - _number % {stride * BRANCHES}) AS _first")
            nodes = cuts.where(
                f"_number % {stride} = 0 AND _number % {stride * BRANCHES} > 0"
            )
            nodes = nodes.groupBy(F.col(self.key).alias("_key"), first)
            nodes = nodes.agg(F.sort_array(F.collect_list("_cut")).alias("_cuts"))
            is_small = (
                self.long_keys.n_rows // (size * stride) <= skew.MAX_BROADCAST_KEYS
            )
            in_node = F.expr(f"{self.key} = _key AND {BLOCK} = _first")
            rows = rows.join(
                F.broadcast(nodes) if is_small else stage(nodes), in_node, "left"
            )
            n_cuts = min(most_cuts // stride, BRANCHES - 1)
            rows = with_bucket(
                rows, "_passed", F.struct(*self.order), F.col("_cuts"), n_cuts
            )
            rows = rows.withColumn(BLOCK, F.expr(f"{BLOCK} + {stride} * _passed"))
            rows = rows.drop("_key", "_first", "_cuts", "_passed")
        return rows
