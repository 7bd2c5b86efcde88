import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor

from hazecast.models import forests
from hazecast.models.trees import Trees
from hazecast.models.validation import mean_squared_error


@pytest.fixture(scope="module")
def rows(spark):
    df = spark.range(0, 4000, 1, 3).selectExpr(
        "sin(id) AS a", "cos(id * id) AS b", "9 * abs(a) + 5 * b * b AS y"
    )
    return VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(df)


def test_forest_matches_mllib_accuracy_without_per_row_bootstrap_sampling(
    spark, rows, monkeypatch
):
    mllib_model = RandomForestRegressor(
        labelCol="y", numTrees=12, featureSubsetStrategy="all", seed=42
    ).fit(rows)
    monkeypatch.setattr(RandomForestRegressor, "_fit_java", None)
    model = forests.build_regressor("y", trees=12).fit(rows)
    assert mean_squared_error(model, rows, "y") < 1.15 * mean_squared_error(
        mllib_model, rows, "y"
    )
    trees = Trees.from_saved(spark, model, ["a", "b"])
    sample_sizes = trees.nodes["n_rows"][trees.roots]
    assert (
        len(sample_sizes) == 12
        and len(set(sample_sizes)) > 6
        and np.abs(sample_sizes - 4000).max() < 5 * 4000**0.5
    )


def test_forest_is_independent_of_trees_per_job(rows, monkeypatch):
    batched_model = forests.build_regressor("y", trees=3, depth=2).fit(rows)
    monkeypatch.setattr(forests, "_MAX_HISTOGRAM_BYTES", 1)
    unbatched_model = forests.build_regressor("y", trees=3, depth=2).fit(rows)
    assert (
        unbatched_model.toDebugString.splitlines()[1:]
        == batched_model.toDebugString.splitlines()[1:]
    )


def test_forest_respects_additional_params(rows):
    assert (
        forests.build_regressor("y", trees=2)
        .setMinInfoGain(1e9)
        .fit(rows)
        .totalNumNodes
        == 2
    )
