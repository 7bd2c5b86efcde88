"""Test feature view consistency across merges, and partition and row pruning in feature lookups."""

import random
import threading
import time
from datetime import timedelta

import pytest
from hazecast.operators import bloom, lookups, pruning
from hazecast.schema import STATION_COL, TIME_COL
from hazecast.sources import files, views
from hazecast.sources.feature_store import get_feature_table
from hazecast.sources.views import FeatureView
from tests.support import (
    NAN,
    time_at,
    column,
    get_scanned_day_partitions,
    get_physical_plan,
    collect_records,
    settings,
    table,
)

HOURS_PER_YEAR = 24 * 365


def make_feature_rows(spark, co_by_hour: dict[int, float]):
    return table(
        spark,
        "feature_rows",
        [{TIME_COL: time_at(hour), "co": co} for hour, co in co_by_hour.items()],
    )


def make_feature_requests(spark, *hours: float):
    records = [
        {"request_id": i, "epoch_seconds": int(time_at(hour).timestamp())}
        for i, hour in enumerate(hours)
    ]
    return table(spark, "feature_requests", records)


@pytest.fixture
def view(spark, tmp_path) -> FeatureView:
    feature_table = get_feature_table(spark, f"{tmp_path}/it's a table")
    feature_table.fill(
        make_feature_rows(spark, {0: 1, 30: NAN, 50: 3, HOURS_PER_YEAR + 1: 4})
    )
    return FeatureView.create(feature_table)


def test_open_view_reflects_merges_from_another_application(spark, view, monkeypatch):
    assert column(view.read(), "co", TIME_COL) == [1, None, 3, 4]
    other_app_table = get_feature_table(spark, view.table.path)
    monkeypatch.setattr(other_app_table, "refresh_catalog", lambda: None)
    other_app_table.merge(make_feature_rows(spark, {30: 2, 100: 9}))
    assert column(view.read(), "co", TIME_COL) == [1, 2, 3, 9, 4]


def test_view_is_restored_from_stored_definition_or_raises_clear_error(spark, view):
    FeatureView.create(view.table, "narrow", ["narrow:co"])
    spark.sql("DROP VIEW narrow")
    spark.sql(f"DROP TABLE {view.table.catalog_name}")
    narrow_view = FeatureView(spark, view.table.path, "narrow")
    assert collect_records(narrow_view.read(), TIME_COL)[0] == {
        STATION_COL: 1,
        TIME_COL: time_at(0),
        "co": 1,
    }
    spark.sql("DROP VIEW narrow")
    for access_missing_view in (
        narrow_view.read,
        lambda: FeatureView(spark, view.table.path, "unknown"),
    ):
        with pytest.raises(LookupError, match="view"):
            access_missing_view()
    with pytest.raises(ValueError, match="lacks the columns: ozone"):
        FeatureView.create(view.table, "wrong", ["ozone"])


def test_query_is_retried_after_concurrent_merge(spark, view):
    pending_updates = [make_feature_rows(spark, {0: 10})]

    def query(feature_view: FeatureView):
        df = feature_view.table.read()
        if pending_updates:
            view.table.merge(pending_updates.pop())
        return df

    result_df = view.answer(query)
    view.table.merge(make_feature_rows(spark, {0: 20}))
    assert column(result_df, "co", TIME_COL)[0] == 10


def test_read_waits_for_pending_merge_with_timeout(spark, view, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "swap_in", lambda *_: 1 / 0)
        view.table.merge(make_feature_rows(spark, {0: 10}))
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="under way"):
        patch.setattr(views, "MAX_WAIT_SECONDS", 0)
        view.read()
    threading.Thread(
        target=lambda: (time.sleep(0.5), view.table.finish_pending_merge())
    ).start()
    assert column(view.read(), "co", TIME_COL)[0] == 10


def test_requests_a_year_apart_scan_only_two_day_partitions(spark, view):
    requests_df = make_feature_requests(spark, 0, HOURS_PER_YEAR + 1)
    for source in (view, view.table):
        exact_df = lookups.lookup_features(requests_df, source, "v")
        as_of_df = lookups.point_in_time_join(requests_df, source)
        assert (
            get_scanned_day_partitions(exact_df)
            == get_scanned_day_partitions(as_of_df)
            == {"2025-04-01", "2026-04-01"}
        )
    assert (
        column(exact_df.where("feature = 'co'"), "feature_value")
        == column(as_of_df, "co")
        == [1, 4]
    )


def test_old_point_in_time_match_adds_only_its_partition_to_scan(spark, view):
    as_of_df = lookups.point_in_time_join(
        make_feature_requests(spark, -5, HOURS_PER_YEAR + 0.5), view
    )
    assert (
        get_scanned_day_partitions(as_of_df),
        column(as_of_df, "co", "request_id"),
    ) == ({"2025-04-03", "2026-04-01"}, [None, 3])
    within_ttl_df = lookups.point_in_time_join(
        make_feature_requests(spark, 73, 75), view, timedelta(hours=24)
    )
    assert (
        get_scanned_day_partitions(within_ttl_df),
        column(within_ttl_df, "co", "request_id"),
    ) == ({"2025-04-03"}, [3, None])
    assert lookups.point_in_time_join(make_feature_requests(spark), view).isEmpty()


def test_dataframe_pruning_keeps_few_rows_per_request(spark):
    features_df = make_feature_rows(
        spark, {hour: hour for hour in range(2000) if not 960 <= hour < 1100}
    )
    requests_df = table(
        spark,
        "feature_requests",
        [{TIME_COL: time_at(1000)}, {TIME_COL: time_at(1500)}],
    )
    assert column(pruning.prune_feature_rows(features_df, requests_df, None), "co") == [
        959,
        *range(1487, 1501),
    ]


def test_pruning_filters_before_shuffle_for_large_request_batch(spark):
    features_df = spark.range(2_000_000).selectExpr(
        "id DIV 100 AS station_id", f"timestamp_seconds(id % 100) AS {TIME_COL}"
    )
    requests_df = features_df.where(
        "(station_id + unix_seconds(event_timestamp)) % 10 < 3"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        pruned_df = pruning.prune_feature_rows(features_df, requests_df, timedelta(0))
        plan = get_physical_plan(pruned_df)
        assert "Exchange hash" not in plan[: plan.index("BroadcastExchange")]
        assert 600_000 <= pruned_df.count() < 601_000


def test_saturated_bloom_filter_has_false_positives_but_no_false_negatives(
    spark, monkeypatch
):
    monkeypatch.setattr(bloom, "MAX_WORDS", 100)
    keys_df = spark.range(0, 10_000, 10).selectExpr("int(id) AS id")
    matched_ids = column(
        bloom.bloom_filter_rows(spark.range(10_000), keys_df, ["id"]), "id"
    )
    assert (
        set(matched_ids) >= set(range(0, 10_000, 10)) and 1100 < len(matched_ids) < 2500
    )


def test_coalesce_ranges_merges_smallest_gaps_first():
    ranges = [(0, 5), (2, 3), (7, 8), (100, 110), (50, 51), (111, 111)]
    assert pruning.coalesce_ranges(random.Random(0).sample(ranges, 6), 3) == [
        (0, 8),
        (50, 51),
        (100, 111),
    ]
    assert (pruning.coalesce_ranges(ranges, 1), pruning.coalesce_ranges([], 3)) == (
        [(0, 111)],
        [],
    )
