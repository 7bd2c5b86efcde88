import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler

from hazecast.models import forests, validation
from hazecast.schema import ORDINAL_COL
from tests.support import column


def test_fold_report_matches_pipeline_mse_without_feature_vectors(spark, monkeypatch):
    df = spark.range(400).selectExpr(
        "id AS seq", "sin(id) AS a", "int(id % 7) AS b", f"rint(a * b) AS {ORDINAL_COL}"
    )
    stages = [
        VectorAssembler(inputCols=["a", "b"], outputCol="features"),
        forests.build_regressor(ORDINAL_COL, 12, 2),
    ]
    expected = [
        fold.mse
        for fold in validation.cross_validate(df, Pipeline(stages=stages), ["a", "b"])
    ]
    monkeypatch.delattr(forests, "vector_to_array")
    assert column(
        forests.fold_report(df, ["a", "b"], 12, 2), "mse", "fold_no"
    ) == pytest.approx(expected, rel=1e-12)
