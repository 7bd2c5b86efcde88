"""Tiled similarity self-join: search cells of candidate pairs in bounded tiles, then compute connected components.

A cell that is too large for one task is split into slices, and each pair of slices forms a tile. Linked pairs are never
shuffled. Each task emits one row per linked member, with its link count and the smallest member reachable within the
tile, which is enough to compute global link counts and components.

Very close duplicates need no pairwise comparison. Members within half the distance threshold of a centre form a
*ball*, in which all pairs are linked by the triangle inequality, so those links are counted without a search.

When only components are needed, any set of members known to be connected can act as a ball. Oversized cells are then
first probed in small random buckets, and the components found are contracted. Tiles are needed only for members outside
the largest component, so the cost of a near-duplicate cluster is linear in its size, even if it is far from any centre.
"""

import itertools
import math
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.llm import arrays, components, frames

# A tile holds about two slices.
SLICE_ROWS = 512
SLICE_BYTES = 8 << 20
# Each probing round hashes an oversized cell twice, into buckets of 1/8 of a slice. With few slices, tiling is cheaper.
_DEALS, _HANDS_PER_SLICE, _FEW_SLICES = 2, 8, 4
Pairs = tuple[np.ndarray, np.ndarray]
ProximityPredicate = Callable[[Column], Column]


class Tile(NamedTuple):
    """Members of one cell, with the row indices of the queries (`probes`) and of the rows to search (`targets`)."""

    members: pa.RecordBatch
    probes: np.ndarray
    targets: np.ndarray

    def pairs(self, probe_indices: np.ndarray, target_indices: np.ndarray) -> Pairs:
        """Map search hits to row indices in `members`, dropping self-pairs, mirrored pairs and pairs within a ball."""
        left = self.probes[probe_indices]
        right = self.targets[target_indices]
        balls = self.members["ball"].to_numpy()
        is_same_slice = self.probes is self.targets
        return where(
            (left, right),
            (balls[left] != balls[right]) & ((left < right) | (not is_same_slice)),
        )


def where(pairs: Pairs, condition: np.ndarray) -> Pairs:
    return pairs[0][condition], pairs[1][condition]


def apply_pairwise(
    metric: Callable[[np.ndarray, np.ndarray], np.ndarray],
    rows: np.ndarray,
    pairs: Pairs,
) -> np.ndarray:
    """Apply `metric` to the two matrix rows of every pair, in batches of a few megabytes."""
    left, right = pairs
    batch_size = max(1, (1 << 19) // max(rows.shape[1], 1))
    starts = range(0, max(len(left), 1), batch_size)
    return np.concatenate(
        [
            metric(rows[left[i : i + batch_size]], rows[right[i : i + batch_size]])
            for i in starts
        ]
    )


def _find_local_roots(n_members: int, pairs: Pairs) -> np.ndarray:
    """Return the smallest index in each member's connected component."""
    roots = np.arange(n_members)
    left, right = pairs
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        left, right = where((roots[left], roots[right]), roots[left] != roots[right])
    return roots


def _search_tile(
    members: pa.RecordBatch, find_links: Callable[[Tile], Pairs]
) -> np.ndarray:
    """Return a 3 x N array with the node, root and link count of each member that has a link in this tile."""
    slices = members["slice"].to_numpy()
    low = members["low"][0].as_py()
    high = members["high"][0].as_py()
    probes = np.flatnonzero(slices == low)
    targets = probes if low == high else np.flatnonzero(slices == high)
    if len(members) < 2 or not len(probes) or not len(targets):
        return np.empty((3, 0), np.int64)
    left, right = find_links(Tile(members, probes, targets))
    nodes = members["node"].to_numpy()
    weights = members["weight"].to_numpy()
    n_links = np.bincount(left, weights[right], len(nodes)) + np.bincount(
        right, weights[left], len(nodes)
    )
    return np.stack(
        [
            nodes,
            nodes[_find_local_roots(len(nodes), (left, right))],
            n_links.astype(np.int64),
        ]
    )[:, n_links > 0]


def _assign_balls(
    members: DataFrame,
    centres: DataFrame,
    is_close: ProximityPredicate,
    keep: frames.Stager,
) -> DataFrame:
    """Return (node, weight, ball) for nodes close to the centre of one of their cells. The smallest such centre is used."""
    cell = centres.drop("node").columns
    centre_rows = keep(
        members.join(centres, centres.columns).select(
            *cell, F.struct("*").alias("centre")
        )
    )
    close_members = members.join(centre_rows, cell).where(is_close(F.col("centre")))
    return keep(
        close_members.groupBy("node", "weight").agg(F.min("centre.node").alias("ball"))
    )


def _count_intra_ball_links(balls: DataFrame, keep: frames.Stager) -> DataFrame:
    totals = keep(balls.groupBy("ball").agg(F.sum("weight").alias("total")))
    non_singletons = balls.join(totals, "ball").where("total > weight")
    return non_singletons.selectExpr(
        "node", "ball AS root", "total - weight AS n_links"
    )


def _with_ball_id(members: DataFrame, balls: DataFrame | None = None) -> DataFrame:
    """Add each member's `ball` id. Nodes missing from `balls` get a singleton ball."""
    singleton_id = -F.col("node") - 1
    if balls is None:
        return members.withColumn("ball", singleton_id)
    return members.join(balls.select("node", "ball"), "node", "left").withColumn(
        "ball", F.coalesce("ball", singleton_id)
    )


def _compute_cell_layouts(
    oversized_members: DataFrame, cell: list[str], share: Column
) -> DataFrame:
    """Return each cell's largest ball as `inner`, and the slice counts for that ball and for the remaining members."""
    loads = oversized_members.groupBy(*cell, "ball").agg(F.sum(share).alias("load"))
    return loads.groupBy(*cell).agg(
        F.max_by("ball", "load").alias("inner"),
        F.ceil(F.max("load")).alias("n_inner"),
        F.ceil(F.sum("load") - F.max("load")).alias("n_outer"),
    )


def _search_tiles(
    assignments: DataFrame, cell: list[str], find_links: Callable[[Tile], Pairs]
) -> DataFrame:
    """Return (node, root, n_links) per tile. Each input row has its own `slice` and an `other` slice to compare with."""
    tile_key = [*cell, "low", "high"]

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile_members in arrays.group_batches_by_key(batches, tile_key):
            result = _search_tile(tile_members, find_links)
            if result.size:
                yield pa.record_batch(list(result), names=["node", "root", "n_links"])

    tiles = assignments.withColumns(
        {"low": F.least("slice", "other"), "high": F.greatest("slice", "other")}
    )
    sorted_tiles = tiles.repartition(*tile_key).sortWithinPartitions(*tile_key, "node")
    return sorted_tiles.mapInArrow(
        search_partition, "node long, root long, n_links long"
    )


def _merge_linked_balls(
    oversized_members: DataFrame,
    balls: DataFrame,
    cell: list[str],
    share: Column,
    find_links: Callable[[Tile], Pairs],
    keep: frames.Stager,
) -> DataFrame:
    """Merge `balls` using links found by random probing, as long as each round halves the number of outer slices.

    The tile search finds any links that probing misses, so this step affects only performance, never the result.
    """
    prev_n_outer = math.inf
    for round_no in itertools.count():
        with_balls = _with_ball_id(oversized_members, balls)
        cells_to_probe = keep(
            _compute_cell_layouts(with_balls, cell, share).where(
                F.col("n_outer") > _FEW_SLICES
            )
        )
        (n_outer,) = cells_to_probe.agg(F.zeroifnull(F.sum("n_outer"))).first()
        if not 0 < n_outer <= prev_n_outer / 2:
            return balls
        prev_n_outer, n_buckets = (
            n_outer,
            (F.col("n_inner") + F.col("n_outer")) * _HANDS_PER_SLICE,
        )
        buckets = [
            F.pmod(F.xxhash64(F.lit([round_no, salt]), "node"), n_buckets) * _DEALS
            + salt
            for salt in range(_DEALS)
        ]
        bucketed = with_balls.join(cells_to_probe, cell).select(
            *with_balls.columns, F.explode(F.array(*buckets)).alias("slice")
        )
        links = _search_tiles(
            bucketed.withColumn("other", F.col("slice")), cell, find_links
        )
        node_roots = components.connected_components(
            links.select("node", "root").union(balls.select("node", "ball")), keep
        )
        nodes = node_roots.union(
            node_roots.selectExpr("root AS node", "root").distinct()
        )
        balls = keep(nodes.selectExpr("node", "1L AS weight", "root AS ball"))


def _replicate_to_tiles(
    oversized_members: DataFrame, cell: list[str], share: Column, keep: frames.Stager
) -> DataFrame:
    """Replicate members of oversized cells once per tile. The largest ball's slices pair only with outer slices."""
    is_inner = F.col("ball") == F.col("inner")
    n_inner = F.col("n_inner")
    n_outer = F.col("n_outer")
    own_slice = F.when(is_inner, n_outer + F.pmod(F.hash("node"), n_inner)).otherwise(
        F.pmod(F.hash("node"), n_outer)
    )
    other_slices = F.sequence(
        F.lit(0), n_outer + F.when(is_inner, 0).otherwise(n_inner) - 1
    )
    with_layout = oversized_members.join(
        keep(
            _compute_cell_layouts(oversized_members, cell, share).where("n_outer > 0")
        ),
        cell,
    )
    return with_layout.select(
        *oversized_members.columns,
        own_slice.alias("slice"),
        F.explode(other_slices).alias("other")
    )


def find_connected_components(
    members: DataFrame,
    cell: list[str],
    n_bytes: Column,
    is_close: ProximityPredicate,
    find_links: Callable[[Tile], Pairs],
    keep: frames.Stager,
    slice_rows: int = SLICE_ROWS,
    count_links: bool = True,
) -> DataFrame:
    """Return each linked node's `root` (the smallest node in its component) and `n_links` (its total neighbour weight).

    `members` has one row per `node` and cell, with the integer `cell` columns, the `weight` of the rows that the node
    represents, and any columns that `find_links` reads, whose size is `n_bytes`. Two nodes may share several cells;
    `find_links` must report their link in only one of them. `is_close` receives another member as a struct and returns
    whether the current row is within half the distance threshold of it. If `count_links` is false, `n_links` is null
    and nodes already known to be connected are not compared.
    """
    share = F.greatest(F.lit(1 / slice_rows), n_bytes / SLICE_BYTES)
    loads = members.groupBy(*cell).agg(
        F.min("node").alias("node"), F.sum(share).alias("load")
    )
    centres = keep(loads.where("load > 2").drop("load"))
    # A cell that is not oversized fits in a single tile.
    single_tile = {"slice": F.lit(0), "other": F.lit(0)}
    assignments = _with_ball_id(members).withColumns(single_tile)
    intra_ball_links = []
    if not centres.isEmpty():
        balls = _assign_balls(members, centres, is_close, keep)
        oversized_cells = centres.drop("node")
        if not count_links:
            balls = _merge_linked_balls(
                members.join(oversized_cells, cell, "left_semi"),
                balls,
                cell,
                share,
                find_links,
                keep,
            )
        with_balls = _with_ball_id(members, balls)
        tiled = _replicate_to_tiles(
            with_balls.join(oversized_cells, cell, "left_semi"), cell, share, keep
        )
        assignments = (
            with_balls.join(oversized_cells, cell, "left_anti")
            .withColumns(single_tile)
            .unionByName(tiled)
        )
        intra_ball_links.append(_count_intra_ball_links(balls, keep))
    links = keep(
        reduce(
            DataFrame.union,
            intra_ball_links,
            _search_tiles(assignments, cell, find_links),
        )
    )
    totals = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    linked = totals.join(
        components.connected_components(links, keep), "node", "left"
    ).withColumn("root", F.coalesce("root", "node"))
    return (
        linked
        if count_links
        else linked.withColumn("n_links", F.lit(None).cast("long"))
    )
