"""Framework-agnostic sequence models, saved in their native format along with their scalers and window length.

Model files are opaque to the library. They are broadcast as bytes and deserialised once per Python worker by a
caller-supplied `Loader`, so the loaded model may hold sessions, devices or locks that cannot be pickled.
"""

import io
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.functions.numeric import clip, replace_non_finite
from hazecast.models import bundle, evaluation
from hazecast.models.linear import LinearModel
from hazecast.operators import sequences
from hazecast.operators.scaling import ScaleParams, Scaler
from hazecast.operators.sequences import STEPS, WindowModel
from hazecast.schema import FEATURES, STATION_COL, TARGET_COL
from hazecast.sources import files

# Model files are broadcast to every executor, so their total size is capped.
MAX_MODEL_BYTES = 512 << 20
_LINEAR_FILE = "linear.npz"

# Deserialises a model from its file contents, keyed by file name. The model maps scaled windows to scaled targets.
Loader = Callable[[Mapping[str, bytes]], WindowModel]


@dataclass(frozen=True)
class SequenceModel:
    """A serialised model: its `contents` by file name, the scaler for its ordered `inputs`, and its `target` scale."""

    contents: Mapping[str, bytes]
    inputs: Scaler
    target: ScaleParams
    steps: int = STEPS

    @classmethod
    def from_linear(cls, model: LinearModel, steps: int = STEPS) -> "SequenceModel":
        """A stored linear sequence model, for `load_linear`. A feature is scaled as its first term scales it."""
        first_terms = {term.feature: term for term in reversed(model.terms)}
        scale_params = [
            ScaleParams(name, 0, first_terms[name].center, first_terms[name].scale)
            for name in FEATURES
            if name in first_terms
        ]
        scale_params = scale_params or [ScaleParams(FEATURES[0], 0, 0.0, 1.0)]
        names, _, centers, scales = zip(*scale_params)
        weights = model.window_weights(names, steps)
        buffer = io.BytesIO()
        np.savez(
            buffer,
            weights=weights * scales,
            intercept=model.offset + (weights * centers).sum(),
        )
        low, high = model.label_range
        target = (
            ScaleParams(TARGET_COL, 0, None, None)
            if None in (low, high)
            else ScaleParams(TARGET_COL, 0, low, high - low)
        )
        return cls(
            {_LINEAR_FILE: buffer.getvalue()},
            Scaler(tuple(scale_params)),
            target,
            steps,
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Replace the model in `folder`. Files are written to a new subfolder, then committed by writing the manifest."""
        subfolder = f"model-{uuid.uuid4().hex}"
        for name, content in self.contents.items():
            files.write_bytes(spark, f"{folder}/{subfolder}/{name}", content)
        sizes = {name: len(content) for name, content in self.contents.items()}
        scalers = {"inputs": self.inputs.to_document(), "target": self.target._asdict()}
        bundle.write_manifest(
            spark,
            folder,
            {"folder": subfolder, "files": sizes, "steps": self.steps, **scalers},
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "SequenceModel":
        """Read a saved model's files as raw bytes. Raises an error if any file is missing or truncated."""
        manifest = bundle.read_manifest(
            spark, files.require_path(spark, folder, "sequence model")
        )
        if sum(manifest["files"].values()) > MAX_MODEL_BYTES:
            raise ValueError(
                f"the model in {folder} is larger than {MAX_MODEL_BYTES} bytes"
            )
        contents = {}
        for name, size in manifest["files"].items():
            path = files.require_path(
                spark, f"{folder}/{manifest['folder']}/{name}", "model file"
            )
            contents[name] = files.read_bytes(spark, path)
            if len(contents[name]) != size:
                raise ValueError(
                    f"{path} has {len(contents[name])} bytes instead of {size}"
                )
        return cls(
            contents,
            Scaler.from_document(manifest["inputs"]),
            ScaleParams(**manifest["target"]),
            manifest["steps"],
        )

    def predict(self, split_df: DataFrame, loader: Loader) -> DataFrame:
        """Return the `target` and its `prediction`, floored at 0, for each unscaled row with a full lookback window.

        Windows never cross station or split boundaries, and missing features are imputed with 0.
        """
        features = self.inputs.features
        broadcast_contents = split_df.sparkSession.sparkContext.broadcast(
            dict(self.contents)
        )
        scaled_df = self.inputs.transform(replace_non_finite(split_df, features, 0.0))
        windows = sequences.make_sequences(scaled_df, features, self.steps)
        scored_df = sequences.score_sequences(
            windows, lambda: loader(broadcast_contents.value), self.steps, len(features)
        )
        return scored_df.withColumn(
            "prediction", clip(self.target.restore("score"), low=0)
        ).drop("score")

    def evaluate(self, split_df: DataFrame, loader: Loader) -> DataFrame:
        """Compute `n_windows` and error metrics for each station with a window, plus `overall_` metrics for all windows."""
        scored_df = files.stage(
            self.predict(split_df, loader).select(STATION_COL, TARGET_COL, "prediction")
        )
        metric_names = ["rmse", "mae", "r2"]
        overall_metrics = evaluation.evaluate_predictions(scored_df, "prediction")
        station_aggs = F.count("*").alias(
            "n_windows"
        ), *evaluation.error_metric_columns("prediction", metric_names)
        overall_cols = {
            f"overall_{name}": F.lit(overall_metrics[name]).cast("double")
            for name in metric_names
        }
        return (
            scored_df.groupBy(STATION_COL).agg(*station_aggs).withColumns(overall_cols)
        )


def load_linear(contents: Mapping[str, bytes]) -> WindowModel:
    """Deserialise a model created by `SequenceModel.from_linear`. Implements `Loader`."""
    with np.load(io.BytesIO(contents[_LINEAR_FILE])) as arrays:
        weights = arrays["weights"]
        intercept = arrays["intercept"]
    return lambda windows: intercept + np.einsum("nsf,sf->n", windows, weights)
