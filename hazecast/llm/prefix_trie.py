"""Build a prefix trie of conversations to find shared leading turns and the tokens saved by deduplicating them.

Each node is a distinct prefix of turns. Its hash is a cumulative sum of the turn hashes, each salted with its
depth, so a conversation never has to be collected into a single row.

Subtree totals are rolled up in depth bands. A node is exploded only to its ancestors within the same band. The band
roots form their own trie, shallower by a factor of the band height, which is rolled up recursively; their final totals
are then propagated to the band above. The fan-out of a value is therefore bounded by the band height, and the number
of rounds is logarithmic in the length of the longest conversation.
"""

import hashlib
from collections.abc import Iterator, Sequence
from itertools import groupby, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazecast.llm import frames
from hazecast.operators.series import Series
from hazecast.operators.skew import salted_join

BAND_HEIGHT = 32
# Each turn hash consists of this many 32-bit lanes, so the cumulative sums fit in a long at any depth.
_HASH_LANES = 4
_IDS_PER_PIECE, _DIGESTS_PER_BATCH = 1 << 14, 4096
_TOTAL_COLUMNS = ("n_leaves", "saved_tokens")


class Trie(NamedTuple):
    """The trie's `nodes` and `members`, the latter with one row (conv_id, depth, node, is_end) per conversation node.

    Each node has 128-bit `node` and `parent` hashes, a `depth`, its minimum member `conv_id`, `parent_conv_id`, and
    counts of its members (`n_convs`), conversations ending at it (`n_ends`) and children (`n_children`). Two columns
    aggregate over its subtree, including the node itself: `n_leaves` counts the leaf nodes, and `saved_tokens` sums
    the size of each node's last turn multiplied by `n_convs - 1`.
    """

    nodes: DataFrame
    members: DataFrame


def _normalize_turns(turns: DataFrame, *columns: Column) -> DataFrame:
    """Select non-null conv_id, role and text for each turn, plus `columns` and `content`, a hash of role and text."""
    content_cols = [
        F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")
    ]
    content_hash = frames.fingerprint(*content_cols).alias("content")
    return turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"), *content_cols, content_hash, *columns
    )


def _order_turns(turns: DataFrame, size: Column, keep: frames.Stager) -> Series:
    """Order each conversation's turns, dropping the text and returning `content`, `size`, 0-based `place` and `n_turns`."""
    turn_metadata = _normalize_turns(
        turns,
        F.col("turn").isNotNull().alias("is_numbered"),
        F.zeroifnull("turn").alias("turn"),
        F.zeroifnull(size).cast("long").alias("size"),
        F.monotonically_increasing_id().alias("copy"),
    ).drop("role", "text")
    series = Series.of(
        keep(turn_metadata),
        ["is_numbered", "turn", "content", "copy"],
        keys=["conv_id"],
    )
    return series.numbered("place", "n_turns")


def _build_trie_steps(turns: DataFrame, size: Column, keep: frames.Stager) -> DataFrame:
    """Return one trie edge per turn: conv_id, 1-based `depth`, `node` and `parent` hashes, `size` and `is_end`."""
    lane_exprs = {
        f"lane_{lane}": f"shiftright(xxhash64({lane}, place, content), 32)"
        for lane in range(_HASH_LANES)
    }
    prefix_sums = _order_turns(turns, size, keep).with_totals(lane_exprs).result()
    return prefix_sums.select(
        "conv_id",
        (F.col("place") + 1).alias("depth"),
        frames.fingerprint(
            *(F.expr(f"{name} + {lane_expr}") for name, lane_expr in lane_exprs.items())
        ).alias("node"),
        frames.fingerprint(*lane_exprs).alias("parent"),
        "size",
        F.expr("place + 1 = n_turns AS is_end"),
    )


def _root_steps(steps: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Return the root (depth 0) step of every conversation."""
    conv_ids = steps.where("depth = 1").selectExpr("conv_id", "false AS is_end")
    if conversations is not None:
        listed_ids = conversations.selectExpr(
            "bigint(conv_id) AS conv_id", "true AS is_end"
        ).dropna()
        conv_ids = (
            conv_ids.union(listed_ids)
            .groupBy("conv_id")
            .agg(F.bool_and("is_end").alias("is_end"))
        )
    zero = F.lit(0).cast("long")
    return conv_ids.withColumns(
        {"depth": zero, "size": zero, "node": frames.fingerprint(*[zero] * _HASH_LANES)}
    )


def _lines(members: DataFrame, stride: int, height: int) -> DataFrame:
    """For each node at a depth divisible by `stride`, collect its ancestors at such depths into the array `above`.

    Ancestors are collected up to the nearest band root; a band root gets the entire band above it. Each window
    partition holds one band of one conversation.
    """
    steps = members.where(f"depth % {stride} = 0").selectExpr(
        "conv_id", "node", f"depth DIV {stride} AS step"
    )
    band_expr = f"explode(array_distinct(array(step DIV {height}, (step - 1) DIV {height}))) AS band"
    ancestor_window = (
        Window.partitionBy("conv_id", "band")
        .orderBy("step")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ancestors = steps.selectExpr("*", band_expr).withColumn(
        "above", F.collect_list("node").over(ancestor_window)
    )
    return ancestors.where("size(above) > 0").select("conv_id", "node", "above")


def subtree_totals(
    values: DataFrame,
    members: DataFrame,
    columns: Sequence[str],
    max_depth: int,
    height: int,
    keep: frames.Stager,
    stride: int = 1,
) -> DataFrame:
    """Sum `columns` over the subtree of each `node` whose subtree has a row in `values`.

    Each row of `values` has a node, its depth, and the conv_id of any of its members. Only depths divisible by `stride`
    are considered.
    """

    def roll_up(df: DataFrame, target_nodes: Column) -> DataFrame:
        """Sum each row's values into `target_nodes`, a path that ends `first_gap` strides above the row's node."""
        exploded = df.select(
            "conv_id",
            "depth",
            "first_gap",
            *columns,
            F.posexplode(F.reverse(target_nodes)),
        )
        group_keys = F.col("col").alias("node"), F.expr(
            f"depth - (pos + first_gap) * {stride}L AS depth"
        )
        return exploded.groupBy(*group_keys).agg(
            F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in columns)
        )

    ancestors = _lines(members, stride, height)
    is_band_root = F.col("depth") % (stride * height) == 0
    band_path = F.concat(
        F.when(is_band_root, F.array()).otherwise(F.col("above")), F.array("node")
    )
    band_totals = roll_up(
        values.join(ancestors, ["conv_id", "node"], "left").withColumn(
            "first_gap", F.lit(0)
        ),
        band_path,
    )
    if max_depth < stride * height:
        return band_totals

    band_totals = keep(band_totals)
    root_totals = subtree_totals(
        band_totals.where(is_band_root),
        members,
        columns,
        max_depth,
        height,
        keep,
        stride * height,
    )
    propagated_totals = roll_up(
        root_totals.join(ancestors, ["conv_id", "node"]).withColumn(
            "first_gap", F.lit(1)
        ),
        F.col("above"),
    )
    return roll_up(
        band_totals.unionByName(propagated_totals).withColumn("first_gap", F.lit(0)),
        F.array("node"),
    )


def build(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    size: Column | None = None,
    band_height: int = BAND_HEIGHT,
) -> Trie:
    """Build the trie of `turns` (conv_id, turn, role, text). Two turns are equal if their role and full text match.

    `conversations` may list additional ids, which have no turns and therefore end at the root. `size` is a turn's token
    count and must be the same for equal turns; it defaults to the text length in UTF-8 bytes. `band_height` affects
    performance only.

    A null role or text is treated as empty, and rows with a null conv_id are dropped. Turns are ordered by `turn`,
    nulls first, with ties broken by content hash; duplicate rows count as repeated turns. Texts and conversations may
    be of any length. Other columns are ignored. With no conversations, the trie has no nodes, not even a root.
    """
    if band_height < 2:
        raise ValueError("a band must be at least two depths high")
    with frames.scratch_stager(turns.sparkSession, "trie") as keep:
        steps = frames.stage(
            _build_trie_steps(
                turns, F.octet_length("text") if size is None else size, keep
            )
        )
        members = steps.unionByName(
            frames.stage(_root_steps(steps, conversations)), allowMissingColumns=True
        )
        node_aggs = (
            F.min("conv_id").alias("conv_id"),
            F.count("*").alias("n_convs"),
            F.count_if("is_end").alias("n_ends"),
        )
        nodes = keep(
            members.groupBy("node", "parent", "depth").agg(
                *node_aggs, F.min("size").alias("size")
            )
        )

        node_metrics = nodes.selectExpr(
            "*",
            "bigint(n_convs = n_ends) AS n_leaves",
            "(n_convs - 1) * size AS saved_tokens",
        )
        max_depth = nodes.agg(F.zeroifnull(F.max("depth"))).first()[0]
        values = node_metrics.where("n_leaves > 0 OR saved_tokens != 0")
        totals = keep(
            subtree_totals(
                values, members, _TOTAL_COLUMNS, max_depth, band_height, keep
            ).select("node", *_TOTAL_COLUMNS)
        )

        # A single-member node has that member's id and at most one child, so only shared nodes need a lookup.
        shared_parents = nodes.where("n_convs > 1").selectExpr(
            "node AS parent", "conv_id AS shared_conv_id"
        )
        nodes_with_parent = keep(
            salted_join(nodes, shared_parents, ["parent"], ["node"], "left")
        )
        child_counts = (
            nodes_with_parent.dropna(subset="shared_conv_id")
            .groupBy(F.col("parent").alias("node"))
            .count()
        )
        enriched_nodes = (
            nodes_with_parent.join(totals, "node")
            .join(child_counts, "node", "left")
            .selectExpr(
                "node",
                "parent",
                "conv_id",
                "depth",
                "if(depth = 0, NULL, coalesce(shared_conv_id, conv_id)) AS parent_conv_id",
                "n_convs",
                "n_ends",
                "coalesce(count, n_convs - n_ends) AS n_children",
                *_TOTAL_COLUMNS,
            )
        )
        return Trie(
            frames.stage(enriched_nodes),
            members.select("conv_id", "depth", "node", "is_end"),
        )


def with_turns(nodes: DataFrame, turns: DataFrame) -> DataFrame:
    """Add the `role` and full `text` of each node's last turn to `nodes`, the trie built from `turns`.

    The result is the corpus with shared prefixes deduplicated: a conversation can be reconstructed by following parent
    links from its final node. Texts are joined by content hash from each node's minimum conv_id, so they are never
    carried through the turn ordering.

    The root has a null role and text. Nulls, ties, duplicates, other columns and empty input are handled as in `build`.
    """
    with frames.scratch_stager(turns.sparkSession, "turns") as keep:
        turn_hashes = (
            _order_turns(turns, F.lit(0), keep)
            .result()
            .selectExpr("conv_id", "place + 1 AS depth", "content")
        )
        packed_nodes = frames.pack_row(
            nodes, conv_id=F.col("conv_id"), depth=F.col("depth")
        )
        nodes_with_hash = keep(
            packed_nodes.join(turn_hashes, ["conv_id", "depth"], "left")
        )
        texts = _normalize_turns(turns).dropDuplicates(["conv_id", "content"])
        joined = salted_join(
            nodes_with_hash, texts, ["conv_id", "content"], ["depth"], "left"
        )
        return frames.stage(
            frames.unpack_row(joined, role=F.col("role"), text=F.col("text"))
        )


def leaf_digests(members: DataFrame) -> DataFrame:
    """For each `node` where conversations end, compute `ends_sha256`, the hash of their sorted, comma-separated ids.

    Ids are concatenated in parallel in chunks of bounded id range, and the chunks are streamed through the hash in
    order, so a node may have any number of ids.
    """
    grouped_ends = members.where("is_end").groupBy(
        "node", F.expr(f"conv_id DIV {_IDS_PER_PIECE} AS piece")
    )
    joined_ids = F.array_join(
        F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
    ).cast("binary")
    chunks = grouped_ends.agg(joined_ids.alias("ids")).select("node.*", "piece", "ids")

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = (
            row
            for batch in batches
            for row in zip(
                *(batch[name].to_pylist() for name in ("high", "low", "ids"))
            )
        )
        for (high, low), node_rows in groupby(rows, lambda row: row[:2]):
            digest = hashlib.sha256(next(node_rows)[2])
            for _, _, ids in node_rows:
                digest.update(b"," + ids)
            yield {"high": high, "low": low, "ends_sha256": digest.hexdigest()}

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = iter_digests(batches)
        while batch_records := list(islice(records, _DIGESTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_records)

    sorted_chunks = chunks.repartition("high", "low").sortWithinPartitions(
        "high", "low", "piece"
    )
    digests = sorted_chunks.mapInArrow(
        digest_partition, "high long, low long, ends_sha256 string"
    )
    return digests.select(F.struct("high", "low").alias("node"), "ends_sha256")
