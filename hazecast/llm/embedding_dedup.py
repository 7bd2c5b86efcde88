"""Near-duplicate embedding detection by collision counting on sorted projections (Huang et al., 2015, query-aware LSH).

Unit vectors are projected onto many random directions, and each projection is sorted. A vector collides with a query
if it falls in the window centred on the query. Similar vectors collide on almost all projections and unrelated ones on
few, so cosine similarity is computed only for pairs above a collision threshold derived from the target recall.

A window covers a fixed fraction of a projection, so counting over a whole label would take quadratic time. Large labels
are therefore first partitioned into cells (LSH buckets) by random hyperplanes, using as many hash tables as the same
recall requires.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.llm import components, frames, tiles


def _unit_vectors(vectors: pa.Array) -> np.ndarray:
    """L2-normalize equal-length vectors into a float64 matrix. Scaling by the largest component avoids overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _dot(left: Column, right: Column) -> Column:
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a.cast("double") * b),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )


@dataclass(frozen=True)
class LshSearch:
    """LSH search parameters and the search steps that run within a task.

    A pair exactly at `min_cosine` is missed with probability at most `miss_rate`, split evenly between cell assignment
    and collision counting. More similar pairs are missed far less often. `window` is the half-width of the collision
    window, as a multiple of the Euclidean distance of a pair at the threshold.
    """

    min_cosine: float = 0.98
    miss_rate: float = 1e-6
    n_lines: int = 32
    window: float = 2.0
    cell_rows: int = tiles.SLICE_ROWS
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.min_cosine < 1 and 0 < self.miss_rate < 1):
            raise ValueError("min_cosine and miss_rate must lie between 0 and 1")

    @property
    def min_collisions(self) -> int:
        """The highest collision threshold that meets the miss rate; the count of a pair at `min_cosine` is binomial."""
        p_hit = math.erf(self.window / math.sqrt(2))
        n_lines = self.n_lines
        p_miss = 0.0
        for count in range(n_lines):
            p_miss += (
                math.comb(n_lines, count)
                * p_hit**count
                * (1 - p_hit) ** (n_lines - count)
            )
            if p_miss > self.miss_rate / 2:
                return count
        return n_lines

    def n_cuttings(self, n_planes: int) -> int:
        """Return the number of `n_planes`-bit hash tables needed for a pair at the threshold to share some cell."""
        p_same_cell = (1 - math.acos(self.min_cosine) / math.pi) ** n_planes
        return (
            math.ceil(math.log(self.miss_rate / 2) / math.log1p(-p_same_cell))
            if n_planes
            else 1
        )

    def _directions(self, stream_id: int, n_dimensions: int, count: int) -> np.ndarray:
        return np.random.default_rng([self.seed, stream_id]).standard_normal(
            (count, n_dimensions)
        )

    def cells(self, vectors: pa.Array, n_planes: pa.Array) -> pa.Array:
        """Return each vector's cell in every hash table of its label."""
        shapes = np.column_stack(
            [vectors.value_lengths().to_numpy(), n_planes.to_numpy()]
        )
        cells = [None] * len(vectors)
        for n_dimensions, n_bits in np.unique(shapes, axis=0).tolist():
            rows = np.flatnonzero((shapes == (n_dimensions, n_bits)).all(axis=1))
            units, bits = _unit_vectors(vectors.take(rows)), 1 << np.arange(n_bits)
            normals = (
                self._directions(n + 1, n_dimensions, n_bits)
                for n in range(self.n_cuttings(n_bits))
            )
            for row, cell_ids in zip(
                rows,
                np.column_stack([(units @ n.T > 0) @ bits for n in normals]),
                strict=True,
            ):
                cells[row] = cell_ids
        return pa.array(cells, pa.list_(pa.int64()))

    def count_collisions(self, queries: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Count the projections on which each target falls in each query's window. Inputs must be unit vectors."""
        directions = self._directions(0, queries.shape[1], self.n_lines)
        radius = self.window * math.sqrt(2 - 2 * self.min_cosine)
        counts = np.zeros(
            (len(queries), len(targets)), np.min_scalar_type(self.n_lines)
        )
        ranks = np.empty(len(targets), np.min_scalar_type(len(targets)))
        for centres, positions in zip(
            directions @ queries.T, directions @ targets.T, strict=True
        ):
            order = np.argsort(positions)
            ranks[order] = np.arange(len(targets))
            start, end = np.searchsorted(
                positions[order], [centres - radius, centres + radius]
            ).astype(ranks.dtype)
            counts += (ranks >= start[:, None]) & (ranks < end[:, None])
        return counts

    def is_close(self, centre: Column) -> Column:
        """Check that a vector is safely within half the threshold angle of `centre`. False for extreme norms."""
        vector = F.col("embedding")
        centre_vector = centre["embedding"]
        squared_norms = _dot(vector, vector), _dot(centre_vector, centre_vector)
        has_safe_norms = squared_norms[0].between(1e-100, 1e100) & squared_norms[
            1
        ].between(1e-100, 1e100)
        threshold = math.cos(0.499 * math.acos(self.min_cosine))
        return has_safe_norms & (
            _dot(vector, centre_vector)
            >= threshold * F.sqrt(squared_norms[0] * squared_norms[1])
        )

    def find_links(self, tile: tiles.Tile) -> tiles.Pairs:
        units = _unit_vectors(tile.members["embedding"])
        counts = self.count_collisions(units[tile.probes], units[tile.targets])
        pairs = tile.pairs(*np.nonzero(counts >= self.min_collisions))
        # Deduplicate across hash tables: emit a pair only from the first table in which it shares a cell.
        for cells in (
            tile.members["earlier_cells"].flatten().to_numpy().reshape(len(units), -1).T
        ):
            pairs = tiles.where(pairs, cells[pairs[0]] != cells[pairs[1]])
        return tiles.where(
            pairs, tiles.apply_pairwise(np.vecdot, units, pairs) >= self.min_cosine
        )


def _assign_cells(
    points: DataFrame, search: LshSearch, materialize: frames.Stager
) -> DataFrame:
    """Return one row per distinct vector and hash table. `family` identifies the vector's label and dimension."""
    n_planes = F.greatest(F.ceil(F.log2(F.count("*") / search.cell_rows)), F.lit(0))
    groups = points.groupBy("label", "n_dimensions").agg(n_planes.alias("n_planes"))
    assigned = points.join(
        materialize(groups.withColumn("family", F.monotonically_increasing_id())),
        groups.columns[:2],
    )

    @F.arrow_udf("array<long>")
    def compute_cells(vectors: pa.Array, plane_counts: pa.Array) -> pa.Array:
        return search.cells(vectors, plane_counts)

    columns = ["family", "node", "weight", "n_dimensions", "embedding"]
    assigned = materialize(
        assigned.select(*columns, compute_cells("embedding", "n_planes").alias("cells"))
    )
    members = assigned.select("*", F.posexplode("cells").alias("cutting", "cell"))
    return members.withColumn(
        "earlier_cells", F.slice("cells", 1, F.col("cutting"))
    ).drop("cells")


def find_near_duplicates(
    vectors: DataFrame, search: LshSearch | None = None
) -> DataFrame:
    """Return vec_id, `n_links` to other rows, `component_id` and `kept` for each (vec_id, embedding, label) row.

    Rows are linked if they share a label and the search finds that their double-precision cosine similarity meets the
    threshold; there are no false positives. A row has no links if its label is null or its vector is null, empty, zero,
    or has a null or non-finite element. Vectors of different dimensions are never linked. `component_id` is the
    smallest id in the connected component, null only if all its ids are null, and rows with that id are kept.
    Every row is counted regardless of its id. Other columns do not affect the result, and empty input gives empty output.
    """
    search = search or LshSearch()
    is_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    is_valid = (
        F.col("label").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    point_id = F.when(is_valid, frames.fingerprint("label", "embedding")).alias(
        "point_id"
    )
    with frames.scratch_stager(vectors.sparkSession, "embeddings") as materialize:
        points = vectors.where(is_valid).groupBy(
            point_id, "label", F.size("embedding").alias("n_dimensions")
        )
        points = points.agg(
            F.count("*").alias("weight"), F.any_value("embedding").alias("embedding")
        )
        points = materialize(points.withColumn("node", F.monotonically_increasing_id()))
        members = _assign_cells(points, search, materialize)
        cell_keys = ["family", "cutting", "cell"]
        n_bytes = 8 * F.col("n_dimensions")
        linked = tiles.find_connected_components(
            members,
            cell_keys,
            n_bytes,
            search.is_close,
            search.find_links,
            materialize,
            search.cell_rows,
        )
        groups = points.join(linked, "node", "left").select(
            "point_id",
            F.coalesce("root", "node").alias("group"),
            (F.zeroifnull("n_links") + F.col("weight") - 1).alias("n_links"),
        )
        rows = materialize(
            vectors.select(frames.row_key(vectors, "vec_id").alias("row_key"), point_id)
        )
        invalid_rows = rows.where(F.col("point_id").isNull()).withColumn(
            "n_links", F.lit(0)
        )
        all_rows = rows.join(groups, "point_id").unionByName(
            invalid_rows, allowMissingColumns=True
        )
        clustered = components.assign_component_ids(
            all_rows.drop("point_id"), materialize
        )
        vec_id = F.col("row_key.id")
        is_kept = vec_id.eqNullSafe(F.col("component_id"))
        return frames.stage(
            clustered.select(
                vec_id.alias("vec_id"), "n_links", "component_id", is_kept.alias("kept")
            )
        )
