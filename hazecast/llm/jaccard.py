"""Exact Jaccard similarity self-join on word shingles, using R-trees of count vectors.

A corpus does not fit in one tree, so texts are first reduced and partitioned into cells, without losing any link:

1. Identical texts are deduplicated before the search, as are same-size texts that differ only in shingles unique to
   them, such as templated pages. Texts with too many unique shingles to match any other text are pruned.
2. Similar sets share one of their rarest shingles (the prefix filter of Chaudhuri et al., 2006). Each such shingle is
   assigned to the cell of the first text containing it, so a cluster of near-duplicates needs only a few cells.

Within a cell, a `CountTree` finds candidate pairs whose overlap bound is high enough, and these are verified against
their shingles. Shingles are compared by 64-bit hashes.
"""

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.llm import components, count_tree, frames, shingles, tiles

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 75


def _flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened elements of a list column and the row index of each."""
    return lists.flatten().to_numpy(), np.repeat(
        np.arange(len(lists)), lists.value_lengths().to_numpy()
    )


def _intersection_sizes(
    elements: np.ndarray, set_ids: np.ndarray, n_sets: int, pairs: tiles.Pairs
) -> np.ndarray:
    """Compute each pair's intersection size, using bitmaps over the elements that occur more than once."""
    codes = pd.factorize(elements)[0]
    is_shared = np.bincount(codes) > 1
    set_ids = set_ids[is_shared[codes]]
    bit_indices = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]
    bitmaps = np.zeros((n_sets, is_shared.sum() // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitmaps,
        (set_ids, bit_indices >> 6),
        np.uint64(1) << (bit_indices & 63).astype(np.uint64),
    )
    return tiles.apply_pairwise(
        lambda a, b: np.bitwise_count(a & b).sum(axis=1, dtype=np.int64), bitmaps, pairs
    )


def _find_similar_pairs(tile: tiles.Tile, percent: int) -> tiles.Pairs:
    sizes = tile.members["n_shingles"].to_numpy()
    shared, set_ids = _flatten_lists(tile.members["shared"])
    points = count_tree.count_vectors(shared, set_ids, sizes)
    pairs = tile.pairs(
        *count_tree.CountTree(points.take(tile.targets)).search(
            points.take(tile.probes), percent
        )
    )
    if not len(pairs[0]):
        return pairs
    # Deduplicate across cells: emit a pair only from the first cell that contains both points.
    left, right = pairs = tiles.where(
        pairs,
        _intersection_sizes(
            *_flatten_lists(tile.members["earlier_cells"]), len(sizes), pairs
        )
        == 0,
    )
    overlaps = _intersection_sizes(shared, set_ids, len(sizes), pairs)
    return tiles.where(
        pairs,
        count_tree.meets_jaccard_threshold(
            overlaps, sizes[left], sizes[right], percent
        ),
    )


def _is_close(centre: Column, percent: int) -> Column:
    """Check that a point is within half the threshold distance of `centre`. Jaccard distance is a metric."""
    overlap = F.size(F.array_intersect("shared", centre["shared"])).cast("long")
    return count_tree.meets_jaccard_threshold(
        overlap, F.col("n_shingles"), centre["n_shingles"], (100 + percent) / 2
    )


def _assign_cells(
    points: DataFrame, percent: int, materialize: frames.Stager
) -> DataFrame:
    """Return one row per point and cell. A match shares at least `percent` of a set, so it must overlap the prefix."""
    prefix_length = F.expr(
        f"n_shared - ({percent} * n_shingles + 99) DIV 100 + 1"
    ).cast("int")
    prefixes = points.select(
        "node", F.explode(F.slice("shared", 1, prefix_length)).alias("shingle")
    )
    shingle_stats = prefixes.groupBy("shingle").agg(
        F.min("node").alias("cell"), F.count("*").alias("n")
    )
    shingle_cells = materialize(shingle_stats.where("n > 1").drop("n"))
    cells = materialize(
        prefixes.join(shingle_cells, "shingle")
        .groupBy("node")
        .agg(F.sort_array(F.collect_set("cell")).alias("cells"))
    )
    members = points.join(cells, "node").select(
        "*", F.posexplode("cells").alias("n_earlier", "cell")
    )
    earlier_cells = F.slice("cells", 1, F.col("n_earlier")).alias("earlier_cells")
    return members.select(
        "cell", "node", "weight", "n_shingles", "n_shared", "shared", earlier_cells
    )


def _cluster_texts(
    texts: DataFrame,
    width: int,
    percent: int,
    materialize: frames.Stager,
    **tile_options: int,
) -> DataFrame:
    """Return text_id, n_shingles, n_links and `group` id per distinct text. `group` is null if it has no shingles."""
    point_id = F.when(
        F.col("shared").isNotNull(), frames.fingerprint("n_shingles", "shared")
    )
    shingled = shingles.shared_shingles(texts, width, percent, materialize).withColumn(
        "point_id", point_id
    )
    shingled = materialize(
        shingled.join(texts.select("node", "text_id", "copies"), "node")
    )
    candidates = shingled.where(F.col("point_id").isNotNull())
    points = candidates.groupBy("point_id", "n_shingles").agg(
        F.min("node").alias("node"),
        F.sum("copies").alias("weight"),
        F.any_value("shared").alias("shared"),
    )
    points = materialize(points.withColumn("n_shared", F.size("shared").cast("long")))
    members = _assign_cells(points, percent, materialize)
    is_close = partial(_is_close, percent=percent)
    find_links = partial(_find_similar_pairs, percent=percent)
    linked = tiles.find_connected_components(
        members,
        ["cell"],
        8 * F.col("n_shared"),
        is_close,
        find_links,
        materialize,
        **tile_options,
    )

    # Texts collapsed into one point overlap only in their shared shingles, which may or may not meet the threshold.
    is_clique = count_tree.meets_jaccard_threshold(
        F.col("n_shared"), F.col("n_shingles"), F.col("n_shingles"), percent
    )
    point_clusters = points.join(linked, "node", "left").select(
        "point_id",
        F.coalesce("root", F.when(is_clique, F.col("node"))).alias("root"),
        F.when(is_clique, F.col("weight")).alias("n_alike"),
        "n_links",
    )
    all_texts = candidates.join(materialize(point_clusters), "point_id").unionByName(
        shingled.where(F.col("point_id").isNull()), allowMissingColumns=True
    )
    has_words = F.col("n_shingles") > 0
    n_links = F.when(
        has_words, F.zeroifnull("n_links") + F.coalesce("n_alike", "copies") - 1
    ).otherwise(0)
    group = F.when(has_words, F.coalesce("root", "node"))
    return all_texts.select(
        "text_id", "n_shingles", n_links.alias("n_links"), group.alias("group")
    )


def near_duplicates(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    min_percent: int = MIN_SIMILARITY_PERCENT,
    slice_rows: int = tiles.SLICE_ROWS,
    count_links: bool = True,
) -> DataFrame:
    """Return doc_id, n_shingles, `component_id`, `n_links` to other rows, a `kept` flag and row_key for each row.

    Two rows are linked if their sets of ASCII-lowercased `width`-word shingles have a Jaccard similarity of at least
    `min_percent`. A shorter text is a single shingle, and a text without words has no links. `component_id` is the
    smallest id in the connected component, null only if all its ids are null. The first row of each component is kept.
    Every row is a separate document regardless of its id; exact duplicate rows are linked and get the same result.
    Other columns only break ties between equal ids, and empty input gives empty output.

    Counting links compares all pairs in a cluster of distinct near-duplicates. With `count_links=False`, `n_links` is
    omitted, the components are identical, and the cost of such a cluster is linear in its size.
    """
    if not 0 < min_percent <= 100 or width < 1:
        raise ValueError("min_percent must be from 1 to 100, and width at least 1")
    text = F.coalesce("text", F.lit(""))
    with frames.scratch_stager(docs.sparkSession, "jaccard") as materialize:
        texts = docs.groupBy(text.alias("text")).agg(F.count("*").alias("copies"))
        metadata_columns = {
            "text_id": frames.fingerprint("text"),
            "n_bytes": F.octet_length("text"),
        }
        texts = materialize(
            texts.withColumns(
                {"node": F.monotonically_increasing_id(), **metadata_columns}
            )
        )
        groups = _cluster_texts(
            texts,
            width,
            min_percent,
            materialize,
            slice_rows=slice_rows,
            count_links=count_links,
        )
        rows = docs.select(
            frames.row_key(docs).alias("row_key"),
            frames.fingerprint(text).alias("text_id"),
        )
        clustered = components.assign_component_ids(
            rows.join(groups, "text_id").drop("text_id"), materialize
        )
        columns = [
            F.col("row_key.id").alias("doc_id"),
            "n_shingles",
            "component_id",
            "n_links",
            "kept",
            "row_key",
        ]
        return frames.stage(
            clustered.select(*columns)
            if count_links
            else clustered.select(*columns).drop("n_links")
        )


def drop_near_duplicates(docs: DataFrame, **join_options: int) -> DataFrame:
    """Keep the first document of each `near_duplicates` component. Exact duplicate rows are reduced to one copy."""
    kept_keys = (
        near_duplicates(docs, count_links=False, **join_options)
        .where("kept")
        .select("row_key")
        .distinct()
    )
    return frames.replicate_documents(docs, kept_keys.withColumn("copies", F.lit(1)))
