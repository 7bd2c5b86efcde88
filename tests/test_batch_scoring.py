import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler

from hazecast.models import trees


def make_feature_grid(spark, step: float):
    df = spark.range(600).selectExpr(
        "id", f"id % 23 * {step}D AS a", f"id % 29 * {step}D AS b", "sin(id) AS label"
    )
    return VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(df)


def test_split_conditions_shared_by_trees_are_evaluated_once():
    accessed_features = []

    class RecordingColumns:
        shape = (2, 4)

        def __getitem__(self, feature: int) -> np.ndarray:
            accessed_features.append(feature)
            return np.array([[0.0, 1, 2, 3], [5, 9, 5, 9]])[feature]

    find_leaves = trees.make_leaf_finder(RecordingColumns())
    leaf = (0, 0.0, 0, 0)
    assert list(find_leaves([(0, 1.0, 1, 2), leaf, leaf])) == [1, 1, 2, 2]
    assert list(find_leaves([(1, 5.0, 1, 2), leaf, (0, 1.0, 3, 4), leaf, leaf])) == [
        1,
        3,
        1,
        4,
    ]
    assert accessed_features == [0, 1]
