"""Growing the trees of a forest, which differ only in their bootstrap samples and try every feature at every split.

Sums are exact, so two shortcuts change no split. Of two siblings only the smaller is tallied, the other being what
remains of their parent. And nodes of different trees that hold the same rows are tallied together. Rows with a
frequent target, as most are for an ordinal, only need counting, and one integer holds the counts of several trees.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark import RDD

from hazecast.models.histograms import BINS, Block, Growth, Sums, Tree, in_pairs

# Sorting a node's rows by bin pays once so many trees share it, and sorting by two features at once from so many draws.
_MIN_SHARING_TREES = 12
_MIN_PAIRED_DRAWS = 6_000_000
# So many draws, as doubles, stay in a core's cache.
_SLICE_DRAWS = 1 << 16
# A target is frequent from this share of a block. It is counted for two features at once from so many rows on average.
_FREQUENT_SHARE, _MIN_PAIRED_ROWS = 1 / 32, 1024


def _iter_sibling_splits(tree: Tree) -> Iterator[tuple[int, int, int]]:
    """The nodes that have just split, each with its smaller and its larger child."""
    counts = tree.nodes["count"]
    lefts = tree.nodes["left"]
    for parent in np.flatnonzero(lefts >= max(len(tree.nodes) - tree.n_open, 1)):
        yield parent, *sorted(
            (lefts[parent], lefts[parent] + 1), key=counts.__getitem__
        )


def _group_nodes_by_region(
    trees: Sequence[Tree],
) -> dict[frozenset, list[tuple[int, int]]]:
    """The nodes to tally, as (place of the tree, node), by the bounds ((feature, is above), bin) of their rows."""
    found = defaultdict(list)
    for place, tree in enumerate(trees):
        bounds = {0: {}}
        for node, (feature, last_bin, left, *_) in enumerate(tree.nodes.tolist()):
            if left:
                bounds |= {
                    left + above: bounds[node] | {(feature, above): last_bin}
                    for above in (False, True)
                }
        for node in (
            [smaller for _, smaller, _ in _iter_sibling_splits(tree)]
            if tree.levels
            else [0]
        ):
            found[frozenset(bounds[node].items())].append((place, node))
    return found


def _sum_by_code(
    codes: np.ndarray, n_codes: int, values: np.ndarray, times: np.ndarray
) -> np.ndarray:
    """Each tree's sums of the rows' `values` for every code, shaped (codes, values, trees)."""
    order = codes.argsort(kind="stable")
    codes = codes.take(order)
    values = values.take(order, axis=0)
    slices = np.arange(0, len(codes), max(1, _SLICE_DRAWS // times.shape[1]))
    starts = np.union1d(np.flatnonzero(codes[1:] != codes[:-1]) + 1, slices)
    found = np.zeros((n_codes, values.shape[1], times.shape[1]))
    for code, (first, end) in zip(
        codes[starts].tolist(), pairwise([*starts.tolist(), len(codes)])
    ):
        found[code] += values[first:end].T @ times.take(
            order[first:end], axis=0
        ).astype(float)
    return found


def _batch_histograms(
    bins: np.ndarray, targets: np.ndarray, times: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each tree's totals and histograms of the same rows, which it draws `times`, shaped (rows, trees)."""
    powers = np.vander(targets, 3, increasing=True)
    totals = _sum_by_code(np.zeros(len(targets), np.uint8), 1, powers, times)[0]
    values, found = powers[:, :2].copy(), []
    n_paired = len(bins) // 2 * 2 if times.size >= _MIN_PAIRED_DRAWS else 0
    for first, second in zip(bins[:n_paired:2], bins[1:n_paired:2]):
        joint = _sum_by_code(
            first * np.uint16(BINS) + second, BINS**2, values, times
        ).reshape(BINS, BINS, 2, -1)
        found += [joint.sum(axis=1), joint.sum(axis=0)]
    found += [_sum_by_code(own, BINS, values, times) for own in bins[n_paired:]]
    counts, sums = np.transpose(found, (2, 3, 0, 1))
    return zip(totals.T, counts + 1j * sums)


def _batch_histograms_from_counts(
    bins: np.ndarray, targets: np.ndarray, times: Sequence[np.ndarray]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """What `_together` finds, from each tree's counts per bin and value of the target.

    Trees lie side by side in 64-bit words, in lanes wide enough for all their draws, so one addition counts several.
    """
    values = np.unique(targets)
    value_numbers = values.searchsorted(targets)
    width = max(int(own.sum(dtype=np.uint32)) for own in times).bit_length() or 1
    n_lanes = 64 // width
    words = np.zeros((math.ceil(len(times) / n_lanes), len(value_numbers)), np.uint64)
    for place, own in enumerate(times):
        words[place // n_lanes] |= np.left_shift(
            own, place % n_lanes * width, dtype=np.uint64
        )

    step = 2 if len(value_numbers) >= _MIN_PAIRED_ROWS * len(values) else 1
    found = []
    for first in range(0, len(bins), step):
        features, codes = bins[first : first + step], value_numbers
        for own in features:
            codes = codes * BINS + own
        joint = np.zeros(
            (len(words), len(values), BINS, BINS ** (len(features) - 1)), np.uint64
        )
        for tally, word in zip(joint, words):
            np.add.at(tally.reshape(-1), codes, word)
        found += [np.einsum(f"wvab->wv{side}", joint) for side in "ab"[: len(features)]]
    shifts = np.arange(0, n_lanes * width, width, np.uint64)[:, None, None, None]
    lanes = np.stack(found, axis=2)[:, None] >> shifts & np.uint64(2**width - 1)
    counts = lanes.reshape(-1, len(values), len(bins), BINS)[: len(times)].astype(float)
    totals = counts[:, :, 0].sum(axis=2) @ np.vander(values, 3, increasing=True)
    return zip(
        totals, counts.sum(axis=1) + 1j * np.einsum("tvfb,v->tfb", counts, values)
    )


def _single_tree_histograms(
    tally: Callable, targets: np.ndarray, rows: np.ndarray, times: np.ndarray
) -> tuple[tuple, np.ndarray]:
    """One tree's totals and histograms of some `rows` of a block."""
    drawn = np.flatnonzero(times > 0)
    rows = rows.take(drawn)
    own = targets.take(rows)
    weighted = (1 + 1j * own) * times.take(drawn)
    total = weighted.sum()
    return (total.real, total.imag, np.einsum("i,i", weighted.imag, own)), tally(
        rows, weighted
    )


def _compute_level_sums(
    blocks: Iterable[Block], growth: Growth, trees: Sequence[Tree]
) -> Iterator[tuple[int, Sums]]:
    """Each tree's sums over some blocks. A larger sibling gets those of the smaller one, negated."""
    regions = _group_nodes_by_region(trees)
    found = [growth.no_sums(tree) for tree in trees]
    for block in blocks:
        targets = growth.in_units(block.targets)
        tally = partial(in_pairs(block.bins), features=np.arange(growth.n_features))
        draws = [growth.draws(block, tree) for tree in trees]
        values, counts = np.unique(targets, return_counts=True)
        is_frequent = np.isin(targets, values[counts >= _FREQUENT_SHARE * len(targets)])
        for bounds, nodes in regions.items():
            inside = block.trains.copy()
            for (feature, above), last_bin in bounds:
                inside &= (
                    block.bins[feature] > last_bin
                    if above
                    else block.bins[feature] <= last_bin
                )
            counted = (
                inside & is_frequent
                if len(nodes) >= _MIN_SHARING_TREES
                else np.zeros_like(inside)
            )
            for part in (counted, inside ^ counted):
                if not len(rows := np.flatnonzero(part)):
                    continue
                times = [growth.times(draws[place].take(rows)) for place, _ in nodes]
                if part is counted:
                    tallied = _batch_histograms_from_counts(
                        block.bins.take(rows, axis=1), targets.take(rows), times
                    )
                elif len(nodes) >= _MIN_SHARING_TREES:
                    tallied = _batch_histograms(
                        block.bins.take(rows, axis=1),
                        targets.take(rows),
                        np.array(times).T.copy(),
                    )
                else:
                    tallied = (
                        _single_tree_histograms(tally, targets, rows, own)
                        for own in times
                    )
                for (place, node), (totals, histograms) in zip(nodes, tallied):
                    found[place].totals[node] += totals
                    found[place].histograms[
                        node - len(trees[place].nodes)
                    ] += histograms
    for tree, sums in zip(trees, found):
        for _, smaller, larger in _iter_sibling_splits(tree):
            sums.totals[larger] = -sums.totals[smaller]
            sums.histograms[larger - len(tree.nodes)] = -sums.histograms[
                smaller - len(tree.nodes)
            ]
    return enumerate(found)


def _propagate_parent_sums(
    entry: tuple[int, Sums], growth: Growth, trees: Sequence[Tree]
) -> tuple[int, Sums]:
    """The sums of the nodes that have just split, in the places of their larger children."""
    place, above = entry
    tree = trees[place]
    sums = growth.no_sums(trees[place])
    for parent, _, larger in _iter_sibling_splits(tree):
        sums.totals[larger] = above.totals[parent]
        sums.histograms[larger - len(tree.nodes)] = above.histograms[
            parent - len(above.totals)
        ]
    return place, sums


def _deepen_tree(
    entry: tuple[int, Sums], growth: Growth, trees: Sequence[Tree]
) -> Tree:
    return growth.deepened(trees[entry[0]], entry[1])


def grow_trees(
    blocks: RDD, growth: Growth, numbers: Sequence[int], depth: int
) -> list[Tree]:
    """The trees with these numbers, a job a level. Histograms are shuffled by tree, and only splits are collected."""
    trees = [Tree(number) for number in numbers]
    sums = None
    tasks = min(blocks.getNumPartitions(), len(trees))
    for _ in range(depth):
        parts = blocks.mapPartitions(
            partial(_compute_level_sums, growth=growth, trees=trees)
        )
        if sums is not None:
            parts = parts.union(
                sums.map(partial(_propagate_parent_sums, growth=growth, trees=trees))
            )
        sums = parts.reduceByKey(Sums.merged, tasks)
        trees = sorted(
            sums.map(partial(_deepen_tree, growth=growth, trees=trees)).collect(),
            key=lambda tree: tree.number,
        )
    return trees
