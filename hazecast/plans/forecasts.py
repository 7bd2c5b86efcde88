"""Three-day forecasts for every station."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.jobs import offline, train
from hazecast.models.bundle import Bundle
from hazecast.models.linear import load_model
from hazecast.operators import forecasting
from hazecast.plans import AS_OF, exports
from hazecast.sources.catalog import load, get_table_path
from hazecast.sources.files import create_session_dir

_GUIDANCE_COLUMNS = ("color", "health_implication", "precautionary_advice")


def _run_forecast(
    spark: SparkSession,
    data_dir: str,
    model_name: str,
    required: bool = False,
    **options,
) -> DataFrame:
    model = load_model(load(spark, data_dir, "stored_models"), model_name)
    return forecasting.forecast(
        load(spark, data_dir, "feature_rows"),
        model,
        AS_OF,
        required=required,
        **options,
    )


def forecast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast with the main model from each station's latest row, including health guidance."""
    return _run_forecast(spark, data_dir, "main", required=True).withColumn(
        "n_tips", F.size("precautionary_advice")
    )


def forecast_engineered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast with the model that uses lag, rolling and calendar features."""
    return _run_forecast(spark, data_dir, "wide").drop(*_GUIDANCE_COLUMNS)


def forecast_from_recent_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast with the main model from each station's recent averages, which are less sensitive to a single outlier."""
    return _run_forecast(spark, data_dir, "main", from_means=True).drop(
        *_GUIDANCE_COLUMNS
    )


def forecast_from_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast with the ordinal model, applying per-station calibration and trend and day-of-week adjustments."""
    return _run_forecast(spark, data_dir, "ordinal").drop(*_GUIDANCE_COLUMNS)


def forecast_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the ordinal forecast to one row per station, with a text summary."""
    return forecasting.summarize_forecasts(forecast_from_ordinal(spark, data_dir))


def forecast_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each day of the ordinal forecast as a display card."""
    return forecasting.build_forecast_cards(forecast_from_ordinal(spark, data_dir))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the main model from four days before `AS_OF`, so that every forecast day has fully elapsed."""
    model = load_model(load(spark, data_dir, "stored_models"), "main")
    return forecasting.backtest(
        load(spark, data_dir, "feature_rows"), model, AS_OF - timedelta(days=4), days=3
    )


def forecast_from_trained_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run end to end: train all of the daily job's models, save the best one, and forecast with the saved bundle."""
    bundle_path = create_session_dir(spark, "bundle")
    train.train_and_select(spark, get_table_path(data_dir, "feature_rows"), bundle_path)
    model = Bundle.load(spark, bundle_path)
    return forecasting.forecast(
        load(spark, data_dir, "feature_rows"), model, AS_OF, days=3
    ).drop(*_GUIDANCE_COLUMNS)


def seasonal_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's baseline sensor averages for the reporting month."""
    return forecasting.seasonal_baseline(
        load(spark, data_dir, "cleaned_rows"), AS_OF.year, AS_OF.month
    )


def batch_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the seasonal batch forecast for both labels and return the contents of its results file."""
    work_dir = create_session_dir(spark, "forecast")
    models_df = load(spark, data_dir, "stored_models")
    data_path = exports.export_csv(spark, data_dir, "cleaned_rows", work_dir)
    models = [load_model(models_df, "ordinal"), load_model(models_df, "main")]
    return offline.batch_forecast(
        spark, data_path, models, AS_OF, f"{work_dir}/results"
    )


def forecast_from_two_target_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save forests for both labels, run the seasonal forecast, and return the contents of its results file."""
    work_dir = create_session_dir(spark, "forecast")
    data_path = exports.export_csv(spark, data_dir, "cleaned_rows", work_dir)
    return offline.forecast_with_forests(
        spark, data_path, f"{work_dir}/model", AS_OF, f"{work_dir}/results"
    )
