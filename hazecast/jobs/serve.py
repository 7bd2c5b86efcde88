"""Jobs that serve history, forecasts and lookups from a feature view during concurrent table updates."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.functions import clock
from hazecast.operators import forecasting, lookups, reports
from hazecast.operators.forecasting import CONTEXT_HOURS, Model
from hazecast.schema import AQI_COL, STATION_COL, TIME_COL
from hazecast.sources.feature_store import VIEW_NAME, get_feature_table
from hazecast.sources.views import FeatureView

HISTORY_DAYS = 30


def _read_recent_days(
    view: FeatureView, as_of: datetime, lookback: timedelta
) -> DataFrame:
    return view.read_periods(
        [(clock.to_utc_date(as_of - lookback), clock.to_utc_date(as_of))]
    )


def _build_overview(
    view: FeatureView, requests: DataFrame, model: Model, as_of: datetime
) -> DataFrame:
    counts_df = (
        view.read()
        .groupBy(STATION_COL)
        .agg(F.count("*").alias("n_rows"), F.max(TIME_COL).alias("newest_at"))
    )
    history_df = reports.history(
        _read_recent_days(view, as_of, timedelta(days=HISTORY_DAYS)),
        as_of,
        HISTORY_DAYS,
        required=False,
    )
    context_df = _read_recent_days(view, as_of, timedelta(hours=CONTEXT_HOURS))
    forecast_df = forecasting.forecast(context_df, model, as_of, days=1, required=False)
    lookups_by_station = lookups.lookup_exact_matches(
        requests, view, [AQI_COL]
    ).groupBy(STATION_COL)
    metric_dfs = [
        history_df.groupBy(STATION_COL).agg(F.first("period_avg").alias("period_avg")),
        forecast_df.select(STATION_COL, "predicted_aqi"),
        lookups_by_station.agg(
            F.count("stored").alias("n_hits"),
            F.avg(F.col("stored")[0]).alias("hit_aqi"),
        ),
    ]
    return reduce(
        lambda acc, df: acc.join(df, STATION_COL, "left"), metric_dfs, counts_df
    ).fillna({"n_hits": 0})


def build_station_overview(
    view: FeatureView, requests: DataFrame, model: Model, as_of: datetime
) -> DataFrame:
    """Return the row count, 30-day mean AQI, next-day forecast and lookup hit statistics for each station in the view.

    All metrics come from one consistent snapshot, even during a concurrent merge. Only the row counts need a full scan.
    """
    return view.answer(
        partial(_build_overview, requests=requests, model=model, as_of=as_of)
    )


def merge_and_serve_batches(
    batches: Sequence[DataFrame],
    table_path: str,
    requests: DataFrame,
    model: Model,
    as_of: datetime,
    view_name: str = VIEW_NAME,
) -> DataFrame:
    """Merge batches of feature rows in order and return the station overview after each, numbered by `stage` from 0.

    The view is opened once, after the first batch, and reused for the rest.
    """
    table = get_feature_table(requests.sparkSession, table_path).create()
    view = None
    overview_dfs = []
    for stage, batch_df in enumerate(batches):
        table.merge(batch_df)
        view = view or FeatureView.create(table, view_name)
        overview_dfs.append(
            build_station_overview(view, requests, model, as_of).select(
                F.lit(stage).alias("stage"), "*"
            )
        )
    return reduce(DataFrame.union, overview_dfs)
