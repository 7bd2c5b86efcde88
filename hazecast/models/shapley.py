"""Compute exact per-row SHAP values for the features of a forest.

Uses the value function of path-dependent TreeSHAP (Lundberg, Erion and Lee, 2018): at a split on an unknown feature, a
tree averages both children, weighted by training row count. Each leaf therefore contributes its value times one factor
per feature on its path. For a known feature, the factor indicates whether the row satisfies that feature's splits; for
an unknown feature, it is the fraction of training rows that did.
"""

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.functions.numeric import (
    array_literal_sql,
    finite_or_default_sql,
    replace_non_finite,
)
from hazecast.models.trees import Trees
from hazecast.operators import batches
from hazecast.operators.selection import rank_features
from hazecast.session import create_small_df, repartition_if_small

# Paths with up to this many features have few enough pass/fail patterns to precompute them all in a lookup table.
_MAX_TABULATED = 8
# Limit on the total size of the lookup tables, since they are sent to every executor.
_MAX_TABLE_CELLS = 8_000_000


class _LeafRegion(NamedTuple):
    """The feature bounds of a leaf. A row reaches the leaf if each of `features` is in the interval (`low`, `high`]."""

    value: float
    features: np.ndarray
    low: np.ndarray
    high: np.ndarray
    share: np.ndarray

    def contributions(self, pass_mask: np.ndarray) -> np.ndarray:
        """Compute Shapley values for pass/fail patterns of shape (features, patterns).

        A feature's Shapley value is the integral of the product's partial derivative as all features go from unknown to
        known (Owen, 1972). The integrand is a polynomial, so Gauss-Legendre quadrature is exact.
        """
        points, weights = _quadrature(len(self.features) // 2 + 1)
        delta = pass_mask - self.share
        factors = self.share + points * delta
        partials = np.divide(
            factors.prod(axis=1, keepdims=True),
            factors,
            out=np.zeros_like(factors),
            where=factors > 0,
        )
        return self.value * delta * (weights * partials).sum(axis=0)


def _quadrature(n_points: int) -> tuple[np.ndarray, np.ndarray]:
    """Return Gauss-Legendre points and weights on the interval [0, 1]."""
    points, weights = np.polynomial.legendre.leggauss(n_points)
    return (points[:, None, None] + 1) / 2, weights[:, None, None] / 2


def _iter_leaves(trees: Trees) -> Iterator[_LeafRegion]:
    """Yield every reachable leaf, with its value divided by the number of trees."""
    nodes = trees.nodes
    roots = trees.roots
    stack = [(root, {}) for root in roots]
    while stack:
        node_index, path = stack.pop()
        node = nodes[node_index]
        if node["left"] == node_index:
            bounds = np.array(list(path.values())).reshape(-1, 3).T[:, :, None]
            yield _LeafRegion(
                node["value"] / len(roots), np.array(list(path), dtype=np.intp), *bounds
            )
            continue
        feature = node["feature"]
        threshold = node["threshold"]
        low, high, fraction = path.get(feature, (-np.inf, np.inf, 1.0))
        n_left, n_right = nodes["n_rows"][[node["left"], node["right"]]]
        left_fraction = n_left / (n_left + n_right) if n_left + n_right else 0.5
        stack.append(
            (
                node["left"],
                {
                    **path,
                    feature: (low, min(high, threshold), fraction * left_fraction),
                },
            )
        )
        stack.append(
            (
                node["right"],
                {
                    **path,
                    feature: (
                        max(low, threshold),
                        high,
                        fraction * (1 - left_fraction),
                    ),
                },
            )
        )


def _build_contribution_table(leaf: _LeafRegion, max_cells: int) -> np.ndarray | None:
    """Precompute contributions for every pass/fail pattern, indexed by bitmask. Return None if there are too many."""
    n_features = len(leaf.features)
    if n_features > _MAX_TABULATED or n_features * 2**n_features > max_cells:
        return None
    return leaf.contributions(
        (np.arange(1 << n_features) >> np.arange(n_features)[:, None]) & 1
    )


def _compute_shap_arrays(
    rows: DataFrame, trees: Trees, identity: Sequence[str]
) -> DataFrame:
    """Return each row's feature `values` and `contributions` as arrays, along with `base` and `prediction`."""
    leaves = list(_iter_leaves(trees))
    n_features = len(trees.features)
    base_value = float(sum(leaf.value * leaf.share.prod() for leaf in leaves))
    leaf_tables = [
        (leaf, _build_contribution_table(leaf, _MAX_TABLE_CELLS // len(leaves)))
        for leaf in leaves
        if len(leaf.features)
    ]

    @F.arrow_udf("array<double>")
    def contributions(feature_arrays: pa.Array) -> pa.Array:
        feature_matrix = np.ascontiguousarray(
            batches.list_array_to_matrix(feature_arrays, n_features).T
        )
        shap_values = np.zeros_like(feature_matrix)
        for leaf, table in leaf_tables:
            values = feature_matrix[leaf.features]
            pass_mask = (values > leaf.low) & (values <= leaf.high)
            if table is None:
                shap_values[leaf.features] += leaf.contributions(pass_mask)
            else:
                shap_values[leaf.features] += table.take(
                    np.packbits(pass_mask, axis=0, bitorder="little")[0], axis=1
                )
        return batches.matrix_to_list_array(shap_values.T)

    values_sql = f"array({', '.join(finite_or_default_sql(name, 0.0) for name in trees.features)}) AS values"
    features_df = repartition_if_small(
        rows.selectExpr(*identity, values_sql), *identity
    )
    shap_df = features_df.withColumns(
        {"contributions": contributions("values"), "base": F.lit(base_value)}
    )
    contribution_exprs = [f"contributions[{i}]" for i in range(n_features)]
    return shap_df.withColumn(
        "prediction", F.expr(" + ".join(["base", *contribution_exprs]))
    )


def explain(rows: DataFrame, trees: Trees, identity: Sequence[str]) -> DataFrame:
    """Return one SHAP value per input row and feature. A row's `base` plus its contributions equals `prediction`."""
    exploded_features = F.posexplode(F.lit(list(trees.features))).alias(
        "slot", "feature"
    )
    element_exprs = [
        "values[slot] AS feature_value",
        "contributions[slot] AS contribution",
    ]
    exploded_df = _compute_shap_arrays(rows, trees, identity).select(
        "*", exploded_features
    )
    return exploded_df.selectExpr(
        *identity, "feature", *element_exprs, "base", "prediction"
    )


def shapley_importance(explanations_df: DataFrame) -> dict[str, float]:
    """Return the mean absolute contribution of each feature."""
    return dict(
        explanations_df.groupBy("feature").agg(F.avg(F.abs("contribution"))).collect()
    )


def summarize_dependence(
    explanations_df: DataFrame,
    rows: DataFrame,
    features: Sequence[str],
    n_bins: int = 10,
) -> DataFrame:
    """Aggregate each feature's contributions by binned feature value, for a dependence plot.

    Bin edges are approximate quantiles of the explained `rows`, so outliers such as fault codes cannot distort them.
    """
    probabilities = [i / n_bins for i in range(1, n_bins)]
    bin_edges = replace_non_finite(rows, features, 0.0).approxQuantile(
        list(features), probabilities, 0.01 / n_bins
    )
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {array_literal_sql(edges)}"
        for name, edges in zip(features, bin_edges)
    )
    bin_no = F.expr(
        " + ".join(
            ["1", *[f"int(feature_value > cuts[{i}])" for i in range(n_bins - 1)]]
        )
    )
    binned_df = explanations_df.withColumn(
        "cuts", F.expr(f"CASE feature {when_clauses} END")
    ).withColumn("bin_no", bin_no)
    return binned_df.groupBy("feature", "bin_no").agg(
        F.count("*").alias("n_rows"),
        F.min("feature_value").alias("min_value"),
        F.max("feature_value").alias("max_value"),
        F.avg("contribution").alias("mean_contribution"),
        F.stddev_pop("contribution").alias("contribution_sd"),
    )


def compare_importances(
    spark: SparkSession, impurity: Mapping[str, float], shapley: Mapping[str, float]
) -> DataFrame:
    """Return each feature's impurity and Shapley importance, with its rank under each."""
    impurity_ranking = rank_features(impurity)
    records = [
        (name, impurity[name], shapley[name], impurity_ranking.index(name) + 1, rank)
        for rank, name in enumerate(rank_features(shapley), start=1)
    ]
    schema = "feature string, impurity_importance double, shapley_importance double, impurity_rank int, shapley_rank int"
    return create_small_df(spark, records, schema)
