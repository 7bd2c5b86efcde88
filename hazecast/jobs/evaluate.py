"""Testing a saved sequence model on the feature table."""

from pyspark.sql import DataFrame, SparkSession

from hazecast.jobs.train import read_training_rows
from hazecast.models.sequence_models import Loader, SequenceModel
from hazecast.operators import selection, splits
from hazecast.sources import files


def evaluate_sequence_model(
    spark: SparkSession, table_path: str, model_dir: str, loader: Loader
) -> DataFrame:
    """Compute per-station and overall error metrics for the model in `model_dir` on windows of the test split."""
    model = SequenceModel.load(spark, model_dir)
    split_df = splits.time_split(
        selection.training_matrix(read_training_rows(spark, table_path))
    )
    with files.temp_working_dir(spark, "evaluate") as temp_dir:
        return model.evaluate(
            files.stage(splits.filter_split(split_df, splits.TEST), f"{temp_dir}/test"),
            loader,
        )
