"""Flat-array representation of stored forests and MLlib tree ensembles, used for scoring and explanation."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark.ml.regression import GBTRegressionModel, RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession

from hazecast.sources import files

# Limit the forest size, since it is sent to every executor. This many nodes take about 100 MB.
MAX_NODES = 2_000_000
# Number of split results cached for reuse across trees. Each takes one byte per row.
_SPLIT_CACHE_SIZE = 1024

_NODE_DTYPE = np.dtype(
    [
        ("tree", np.int32),
        ("is_root", bool),
        ("feature", np.int32),
        ("threshold", np.float64),
        ("left", np.int32),
        ("right", np.int32),
        ("value", np.float64),
        ("n_rows", np.float64),
        ("impurity", np.float64),
    ]
)

Ensemble = GBTRegressionModel | RandomForestRegressionModel


def make_leaf_finder(
    feature_matrix: np.ndarray,
) -> Callable[[Sequence[tuple]], np.ndarray]:
    """Return a function equivalent to `find_leaf_indices` on `feature_matrix` that caches split results across trees."""

    @lru_cache(_SPLIT_CACHE_SIZE)
    def goes_right(feature: int, threshold: float) -> np.ndarray:
        return (feature_matrix[feature] > threshold).view(np.uint8)

    return lambda splits: np.broadcast_to(
        _traverse_subtree(0, splits, goes_right), feature_matrix.shape[1]
    )


def _traverse_subtree(
    node: int, splits: Sequence[tuple], goes_right: Callable
) -> np.ndarray:
    feature, threshold, left, right = splits[node]
    if left == right:
        return np.uint8(node) if len(splits) < 256 else np.uint32(node)
    left_leaves = _traverse_subtree(left, splits, goes_right)
    return left_leaves ^ (
        left_leaves ^ _traverse_subtree(right, splits, goes_right)
    ) * goes_right(feature, threshold)


def _traverse_subtree_in_place(
    node: np.unsignedinteger, splits: Sequence[tuple], feature_matrix: np.ndarray
) -> np.ndarray:
    """Like `_traverse_subtree`, but split results are not cached and can therefore be overwritten in place."""
    (feature, threshold, left, right), index_type = splits[node], type(node)
    if left == right:
        return node
    left_leaves, right_leaves = (
        _traverse_subtree_in_place(index_type(child), splits, feature_matrix)
        for child in (left, right)
    )
    leaf_indices = (
        (feature_matrix[feature] > threshold)
        .view(np.uint8)
        .astype(index_type, copy=False)
    )
    right_leaves ^= left_leaves
    leaf_indices *= right_leaves
    leaf_indices ^= left_leaves
    return leaf_indices


def find_leaf_indices(
    feature_matrix: np.ndarray, splits: Sequence[tuple]
) -> np.ndarray:
    """Return the index of the leaf that each row reaches, given a `feature_matrix` of shape (features, rows).

    `splits` lists the nodes as (feature, threshold, left, right), root first; a leaf has `left == right`. Evaluating
    every split on all rows at once is faster than traversing the tree row by row.
    """
    index_type = np.uint8 if len(splits) < 256 else np.uint32
    return np.broadcast_to(
        _traverse_subtree_in_place(index_type(0), splits, feature_matrix),
        feature_matrix.shape[1],
    )


@dataclass(frozen=True)
class Trees:
    """A forest as a node array. A row goes `left` if `feature` <= `threshold`. A leaf's children point to itself."""

    features: tuple[str, ...]
    nodes: np.ndarray

    @classmethod
    def from_table(cls, nodes_df: DataFrame, features: Sequence[str]) -> "Trees":
        """Load a table with the `forest_nodes` schema. A node with any null split field is treated as a leaf."""
        rows = nodes_df.orderBy("tree_id", "node_id").take(MAX_NODES + 1)
        if len(rows) > MAX_NODES:
            raise ValueError(f"the forest has more than {MAX_NODES} nodes")
        node_indices = {(row.tree_id, row.node_id): i for i, row in enumerate(rows)}
        tree_indices = {
            tree_id: i
            for i, tree_id in enumerate(dict.fromkeys(row.tree_id for row in rows))
        }
        records = []
        for i, row in enumerate(rows):
            split = (0, 0.0, i, i)
            if None not in (row.feature, row.threshold, row.left_id, row.right_id):
                children = (
                    node_indices[row.tree_id, row.left_id],
                    node_indices[row.tree_id, row.right_id],
                )
                split = (features.index(row.feature), row.threshold, *children)
            records.append(
                (
                    tree_indices[row.tree_id],
                    row.node_depth == 0,
                    *split,
                    row.mean_target,
                    row.n_rows,
                    row.impurity,
                )
            )
        return cls(tuple(features), np.array(records, _NODE_DTYPE))

    @classmethod
    def from_saved(
        cls, spark: SparkSession, model: Ensemble, features: Sequence[str]
    ) -> "Trees":
        """Save an MLlib model and read its trees back, since only the saved form exposes row counts and impurities."""
        with files.temp_working_dir(spark, "forest") as temp_dir:
            model.save(f"{temp_dir}/model")
            feature_names_sql = ", ".join(f"'{name}'" for name in features)
            nodes_df = spark.read.parquet(f"{temp_dir}/model/data").selectExpr(
                "treeID AS tree_id",
                "nodeData.id AS node_id",
                "if(nodeData.id = 0, 0, NULL) AS node_depth",
                f"get(array({feature_names_sql}), nodeData.split.featureIndex) AS feature",
                "get(nodeData.split.leftCategoriesOrThreshold, 0) AS threshold",
                "nodeData.leftChild AS left_id",
                "nodeData.rightChild AS right_id",
                "nodeData.rawCount AS n_rows",
                "nodeData.prediction AS mean_target",
                "nodeData.impurity AS impurity",
            )
            return cls.from_table(nodes_df, features)

    @property
    def roots(self) -> np.ndarray:
        return np.flatnonzero(self.nodes["is_root"])

    def one_by_one(self) -> list[tuple[list[tuple], np.ndarray]]:
        """Return each tree's splits, in `find_leaf_indices` format, and node values. Each root must be its tree's first node."""
        trees = []
        for root, tree_nodes in zip(self.roots, np.split(self.nodes, self.roots[1:])):
            split_fields = (
                tree_nodes["feature"],
                tree_nodes["threshold"],
                tree_nodes["left"] - root,
                tree_nodes["right"] - root,
            )
            trees.append(
                (
                    list(zip(*(field.tolist() for field in split_fields))),
                    tree_nodes["value"].copy(),
                )
            )
        return trees

    def impurity_importance(self) -> dict[str, float]:
        """Return each feature's fraction of per-tree variance reduction, averaged over trees with positive total gain."""
        nodes = self.nodes
        weighted_impurity = nodes["n_rows"] * nodes["impurity"]
        is_split = nodes["left"] != np.arange(len(nodes))
        split_gains = (
            weighted_impurity
            - weighted_impurity[nodes["left"]]
            - weighted_impurity[nodes["right"]]
        )[is_split]
        tree_gains = np.zeros((len(self.roots), len(self.features)))
        np.add.at(
            tree_gains,
            (nodes["tree"][is_split], nodes["feature"][is_split]),
            split_gains,
        )
        positive_gains = tree_gains[tree_gains.sum(axis=1) > 0]
        importances = (positive_gains / positive_gains.sum(axis=1, keepdims=True)).sum(
            axis=0
        ) / max(len(positive_gains), 1)
        return dict(zip(self.features, importances.tolist()))
