"""An R-tree over the count vectors of sets, used to generate candidate pairs for a Jaccard similarity threshold.

Tokens are hashed into groups, and each set is represented by its vector of token counts per group (Zhang et al., 2020,
"A transformation-based framework for KNN set similarity search"). Two sets share at most the smaller count in each
group, so the sum of the element-wise minima is an upper bound on their overlap. Computed against the upper corner of a
bounding box, it bounds the overlap with every set in that box.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

FANOUT = 8
# With more tokens per group, the count vectors of unrelated sets become too similar to prune effectively.
TOKENS_PER_GROUP = 4
MIN_GROUPS, MAX_GROUPS = 16, 1024
_MAX_COUNTS_PER_BATCH = 1 << 22


class Boxes(NamedTuple):
    """Bounding boxes, each with its maximum count per group and minimum set size. A single set is a degenerate box."""

    counts: np.ndarray
    sizes: np.ndarray

    def take(self, indices: np.ndarray) -> "Boxes":
        return Boxes(self.counts[indices], self.sizes[indices])


def count_vectors(tokens: np.ndarray, set_ids: np.ndarray, sizes: np.ndarray) -> Boxes:
    """Build count vectors from hashed `tokens`. Tokens unique to one set may be omitted, but still count in `sizes`."""
    n_groups = int(
        np.clip(len(tokens) // (len(sizes) * TOKENS_PER_GROUP), MIN_GROUPS, MAX_GROUPS)
    )
    counts = np.bincount(
        set_ids * n_groups + tokens % n_groups, minlength=len(sizes) * n_groups
    )
    return Boxes(
        counts.astype(np.min_scalar_type(counts.max())).reshape(len(sizes), n_groups),
        sizes,
    )


def meets_jaccard_threshold(overlap, size, other_size, percent: float):
    """Return whether the Jaccard similarity is at least `percent`. Works on arrays and Columns, and avoids division."""
    return 100 * overlap >= percent * (size + other_size - overlap)


def _bulk_load_order(coordinates: np.ndarray, indices: np.ndarray) -> Sequence[int]:
    """Order points by recursively splitting along the widest dimension, so that nearby points share a bounding box."""
    if len(indices) <= FANOUT:
        return indices
    points = coordinates[indices]
    sorted_indices = indices[
        np.argsort(points[:, np.ptp(points, axis=0).argmax()], kind="stable")
    ]
    split = 1 << ((len(indices) - 1).bit_length() - 1)
    return np.concatenate(
        [
            _bulk_load_order(coordinates, sorted_indices[:split]),
            _bulk_load_order(coordinates, sorted_indices[split:]),
        ]
    )


class CountTree:
    """A bulk-loaded R-tree. The children of box `i` are up to `FANOUT` boxes from `i * FANOUT` in the level below."""

    def __init__(self, points: Boxes):
        self.order = _bulk_load_order(
            np.column_stack([points.sizes, points.counts]), np.arange(len(points.sizes))
        )
        self.levels = [points.take(self.order)]
        while len(self.levels[0].sizes) > FANOUT:
            counts, sizes = self.levels[0]
            child_offsets = np.arange(0, len(sizes), FANOUT)
            self.levels.insert(
                0,
                Boxes(
                    np.maximum.reduceat(counts, child_offsets),
                    np.minimum.reduceat(sizes, child_offsets),
                ),
            )

    def search(self, probes: Boxes, percent: int) -> tuple[np.ndarray, np.ndarray]:
        """Return (probe, point) indices of pairs whose similarity bound reaches `percent`, with no false negatives."""
        batch_size = max(1, _MAX_COUNTS_PER_BATCH // self.levels[-1].counts.size)
        probe_ids = np.arange(len(probes.sizes))
        candidates = [
            self._descend(probes, probe_ids[start : start + batch_size], percent)
            for start in range(0, len(probe_ids), batch_size)
        ]
        return np.concatenate([probe for probe, _ in candidates]), np.concatenate(
            [point for _, point in candidates]
        )

    def _descend(
        self, probes: Boxes, probe_ids: np.ndarray, percent: int
    ) -> tuple[np.ndarray, np.ndarray]:
        box_ids = np.zeros_like(probe_ids)
        for level in self.levels:
            probe_ids = np.repeat(probe_ids, FANOUT)
            box_ids = (box_ids[:, None] * FANOUT + np.arange(FANOUT)).ravel()
            in_range = box_ids < len(level.sizes)
            probe_ids = probe_ids[in_range]
            box_ids = box_ids[in_range]
            max_overlap = np.minimum(
                probes.counts[probe_ids], level.counts[box_ids]
            ).sum(axis=1, dtype=np.int64)
            is_candidate = meets_jaccard_threshold(
                max_overlap, probes.sizes[probe_ids], level.sizes[box_ids], percent
            )
            probe_ids = probe_ids[is_candidate]
            box_ids = box_ids[is_candidate]
        return probe_ids, self.order[box_ids]
