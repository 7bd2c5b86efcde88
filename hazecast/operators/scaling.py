"""Standard and min-max scaling of scalar columns.

Unlike MLlib's scalers, these do not require vector columns, do not divide by the sample standard deviation and do not
map constant columns to 0.5. `models.stages.FeatureScaler` exposes them as an MLlib pipeline stage.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.functions.numeric import as_column, double_literal_sql
from hazecast.operators.moments import Moments
from hazecast.operators.profiling import cells
from hazecast.session import create_small_df
from hazecast.sources import files


class ScaleParams(NamedTuple):
    """Parameters that scale a feature as `(x - center) / scale`. Both are None if there were no values to fit on."""

    feature: str
    n_values: int
    center: float | None
    scale: float | None

    def sql(self, value_sql: str) -> str:
        """Return a SQL expression that scales `value_sql`."""
        return f"({value_sql} - {double_literal_sql(self.center)}) / {double_literal_sql(self.scale)}"

    def restore(self, scaled_col: Column | str) -> Column:
        """Inverse-transform a scaled value or prediction to the feature's original units."""
        return as_column(scaled_col) * self.scale + self.center


@dataclass(frozen=True)
class Scaler:
    """A fitted scaler that holds one `ScaleParams` per column, in column order."""

    scales: tuple[ScaleParams, ...]

    @classmethod
    def standard(cls, df: DataFrame, columns: Sequence[str]) -> "Scaler":
        """Fit to zero mean and unit population variance. Nulls are ignored, and constant columns are only centered."""
        return cls._fit(
            df,
            columns,
            "if(min(value) = max(value), min(value), avg(value))",
            "stddev_pop(value)",
        )

    @classmethod
    def min_max(cls, df: DataFrame, columns: Sequence[str]) -> "Scaler":
        """Fit to the range [0, 1]. Unseen values may fall outside it, and constant columns map to 0."""
        return cls._fit(df, columns, "min(value)", "max(value) - min(value)")

    @classmethod
    def from_moments(cls, moments: Moments, columns: Sequence[str]) -> "Scaler":
        """Build a `standard` scaler from precomputed moments."""
        stats = dict(
            zip(
                moments.names,
                zip(moments.mean.tolist(), (moments.variance**0.5).tolist()),
            )
        )
        return cls(
            tuple(
                ScaleParams(name, moments.count, stats[name][0], stats[name][1] or 1.0)
                for name in columns
            )
        )

    @classmethod
    def _fit(
        cls, df: DataFrame, columns: Sequence[str], center_sql: str, scale_sql: str
    ) -> "Scaler":
        agg_exprs = [
            "count(*)",
            center_sql,
            f"if(min(value) = max(value), 1D, {scale_sql})",
        ]
        stats_rows = (
            cells(df, columns)
            .groupBy("column_no")
            .agg(*map(F.expr, agg_exprs))
            .collect()
        )
        stats_by_column = {columns[index]: stats for index, *stats in stats_rows}
        return cls(
            tuple(
                ScaleParams(name, *stats_by_column.get(name, (0, None, None)))
                for name in columns
            )
        )

    @property
    def features(self) -> list[str]:
        return [params.feature for params in self.scales]

    def only(self, features: Sequence[str]) -> "Scaler":
        """Return a scaler restricted to the given features."""
        return Scaler(
            tuple(params for params in self.scales if params.feature in features)
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each fitted column with its scaled values."""
        return df.withColumns(
            {
                params.feature: F.expr(params.sql(f"`{params.feature}`"))
                for params in self.scales
            }
        )

    def restore(self, feature: str, scaled_col: Column | str) -> Column:
        """Inverse-transform the scaled values of one feature. See `ScaleParams.restore`."""
        (params,) = self.only([feature]).scales
        return params.restore(scaled_col)

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return the scaling parameters as a DataFrame with one row per feature."""
        records = [
            (params.feature, feature_no, *params[1:])
            for feature_no, params in enumerate(self.scales, start=1)
        ]
        schema = "feature string, feature_no int, n_values bigint, center double, scale double"
        return create_small_df(spark, records, schema)

    def to_document(self) -> list[dict]:
        return [params._asdict() for params in self.scales]

    @classmethod
    def from_document(cls, document: list[dict]) -> "Scaler":
        return cls(tuple(ScaleParams(**params) for params in document))

    def save(self, spark: SparkSession, path: str) -> None:
        files.write_json(spark, path, self.to_document())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Scaler":
        return cls.from_document(files.read_json(spark, path))
