import os
from datetime import timedelta
from types import SimpleNamespace

import pytest

from hazecast.jobs import publish
from hazecast.jobs.history import report_history
from hazecast.operators import lookups, pruning
from hazecast.schema import STATION_COL, TIME_COL
from hazecast.sources import feature_store, files
from hazecast.sources.keyed_table import KeyedTable
from tests.support import (
    NAN,
    make_station_series,
    time_at,
    get_bytes_read,
    calendar_fields,
    column,
    get_physical_plan,
    collect_records,
    settings,
    table,
)


@pytest.fixture
def stored(spark, tmp_path) -> KeyedTable:
    """Create a feature table with two hourly rows on one day and one on the next."""
    feature_table = feature_store.get_feature_table(spark, f"{tmp_path}/features")
    rows = [
        {
            TIME_COL: time_at(hours),
            "created": time_at(50),
            **calendar_fields(hours),
            "co": hours,
            "o3": 9,
        }
        for hours in (0, 1, 24)
    ]
    feature_table.fill(table(spark, "feature_rows", rows))
    return feature_table


def test_range_read_prunes_partitions_and_view_selects_columns(spark, tmp_path, stored):
    df = publish.read_feature_range(spark, stored.path, time_at(1), time_at(23))
    assert ["2025-04-01" in path for path in df.inputFiles()] == [True]
    assert collect_records(
        feature_store.create_feature_view(df, "few", ["few:co", "o3"])
    ) == [{"co": 1, "o3": 9}]
    with pytest.raises(ValueError, match="no feature rows"):
        publish.read_feature_range(spark, stored.path, time_at(100), time_at(200))
    with pytest.raises(FileNotFoundError):
        publish.read_feature_range(spark, f"{tmp_path}/none", time_at(0), time_at(1))


@pytest.mark.parametrize(
    ("options", "n_partitions"), [({}, 10), ({"partition_days": 4}, 3)]
)
def test_partitioning_is_daily_after_small_first_write_unless_configured(
    spark, tmp_path, options, n_partitions
):
    df = make_station_series(spark, "feature_rows", co=[1] * 240)
    path = tmp_path / "table"
    feature_store.get_feature_table(spark, str(path)).create(**options).merge(
        df.limit(1)
    )
    reopened_table = feature_store.get_feature_table(spark, str(path)).create()
    assert reopened_table.upsert(df) == (239, 1)
    files_before = set(path.glob("first_day=*/part-*"))
    assert reopened_table.upsert(df.where("day = 5 AND hour = 0")) == (0, 1)
    assert (
        len(files_before),
        len(files_before - set(path.glob("first_day=*/part-*"))),
    ) == (n_partitions, 1)
    assert (
        feature_store.read_range(reopened_table, time_at(95), time_at(145)).count()
        == 51
    )
    assert (
        reopened_table.read_days([time_at(200).date()]).where("day = 9").count() == 24
    )


def test_history_falls_back_to_ordinal_only_when_aqi_column_is_missing(spark, tmp_path):
    df = make_station_series(
        spark, "feature_rows", calculated_aqi=[10, None, None], aqi_index=[1, 2, NAN]
    )
    tables = {
        "full": df,
        "bare": df.drop("calculated_aqi"),
        "blank": df.drop("calculated_aqi").where("hour = 2"),
    }
    for name, table_df in tables.items():
        table_df.write.parquet(f"{tmp_path}/{name}")
    for name, expected in (
        ("full", ("calculated_aqi", 1, 10)),
        ("bare", ("aqi_index", 2, 80)),
    ):
        report_df = report_history(spark, f"{tmp_path}/{name}", time_at(5))
        assert report_df.select("basis", "n_rows", "aqi").collect() == [expected]
    for name, as_of in (("blank", time_at(5)), ("full", time_at(-1))):
        with pytest.raises(ValueError, match="there are no"):
            report_history(spark, f"{tmp_path}/{name}", as_of)


def test_request_time_range_is_pushed_down_to_feature_scan(spark, stored):
    request_rows = [
        {"request_id": n, "epoch_seconds": int(time_at(n).timestamp())} for n in (3, 5)
    ]
    requests_df = table(spark, "feature_requests", request_rows)
    features_df = stored.read()
    with settings(
        spark,
        {
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.datetime.java8API.enabled": "true",
        },
    ):
        exact_plan, as_of_plan, max_age_plan = map(
            get_physical_plan,
            [
                lookups.lookup_features(requests_df, features_df, "view"),
                lookups.point_in_time_join(requests_df, features_df),
                lookups.point_in_time_join(
                    requests_df, features_df, timedelta(hours=2)
                ),
            ],
        )
    assert all(
        f"LessThanOrEqual({TIME_COL},2025-04-01T05:00:00Z)" in plan
        for plan in (exact_plan, as_of_plan, max_age_plan)
    )
    assert f"GreaterThanOrEqual({TIME_COL},2025-04-01T03:00:00Z)" in exact_plan
    assert f"GreaterThanOrEqual({TIME_COL},2025-04-01T00:00:00Z)" in as_of_plan
    assert f"GreaterThanOrEqual({TIME_COL},2025-04-01T01:00:00Z)" in max_age_plan


def test_overwrite_keeps_backup_and_failed_write_leaves_table_unchanged(
    spark, tmp_path
):
    path = f"{tmp_path}/batch=0"
    original_df = files.stage(spark.range(3), path)
    with pytest.raises(Exception, match="bad row"):
        files.stage(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('bad row')) AS id"),
            path,
        )
    assert column(spark.read.parquet(str(tmp_path)), "id", "id") == [0, 1, 2]

    files.stage(original_df.selectExpr("id + 10 AS id"), f"{path}/")
    assert column(spark.read.parquet(str(tmp_path)), "id", "id") == [10, 11, 12]
    (backup_path,) = (tmp_path / "_replaced").iterdir()
    assert column(spark.read.parquet(str(backup_path)), "id", "id") == [0, 1, 2]


def test_snapshot_resumes_from_stored_cutoff(spark, tmp_path):
    df = table(
        spark,
        "feature_rows",
        [
            {TIME_COL: time_at(1), "co": 1},
            {TIME_COL: time_at(5)},
            {STATION_COL: 2, TIME_COL: time_at(2), "co": 2},
        ],
    )
    for cutoff in (0, 2, 6, 6, 3):
        snapshot_df = publish.materialize_latest(df, str(tmp_path), time_at(cutoff))
    assert [
        (row["co"], row["materialized_at"])
        for row in collect_records(snapshot_df, STATION_COL)
    ] == [(None, time_at(6)), (2, time_at(2))]


def test_as_of_join_never_looks_ahead_or_mixes_rows(any_blocks, spark):
    features_df = table(
        spark,
        "feature_rows",
        [
            {TIME_COL: time_at(0), "co": 1},
            {TIME_COL: time_at(2)},
            {STATION_COL: 2, TIME_COL: time_at(-9), "co": 9},
        ],
    )
    request_rows = [
        {"t": time_at(-1)},
        {"t": None},
        {"t": time_at(1), STATION_COL: None},
        {"t": time_at(0)},
        {"t": time_at(2)},
        *[{"t": time_at(1.5)}] * 20,
    ]
    spine_df = table(
        spark,
        "id bigint, station_id bigint, t timestamp",
        [{"id": i, **row} for i, row in enumerate(request_rows)],
    )
    joined_rows = collect_records(
        lookups.as_of_join(spine_df, features_df, "t", "id", ["co"]), "id"
    )
    expected = (
        [(None, None)] * 3
        + [(time_at(0), 1), (time_at(2), None)]
        + [(time_at(0), 1)] * 20
    )
    assert [(row["matched_at"], row["co"]) for row in joined_rows] == expected
    max_age_df = lookups.as_of_join(
        spine_df, features_df, "t", "id", ["co"], max_age=timedelta(hours=1)
    )
    assert column(max_age_df.where("matched_at IS NOT NULL"), "id") == [3, 4]


@pytest.mark.parametrize(("hours", "expected"), [(5, 100), (47, 24), (48, 48)])
def test_fallback_row_count_depends_on_range_length(spark, hours, expected):
    df = make_station_series(
        spark, f"seq bigint, station_id bigint, {TIME_COL} timestamp", co=[0] * 120
    )
    fallback_df = lookups.get_range_or_latest(df, time_at(-100), time_at(-100 + hours))
    assert column(fallback_df.where("is_fallback"), TIME_COL) == [
        time_at(i) for i in range(120 - expected, 120)
    ]


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        files.get_shared_dir(
            SimpleNamespace(
                conf={"spark.checkpoint.dir": "/shared"}, sparkContext=spark_context
            )
        )
        == "/shared"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        files.get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_upsert_scans_source_csv_once(spark, tmp_path, stored):
    lines = [f"{seq},1,2025,4,1,{seq % 25},{'x' * 200}" for seq in range(20_000)]
    path = tmp_path / "cleaned.csv"
    file_size = path.write_text(
        "\n".join(["seq,station_id,year,month,day,hour,note", *lines])
    )
    bytes_before = get_bytes_read(spark)
    result = publish.upsert_feature_table(spark, str(path), stored.path, time_at(60))
    assert result[1:] == (22, 2, 800)
    assert file_size <= get_bytes_read(spark) - bytes_before < 1.5 * file_size


def test_unpartitioned_table_is_pruned_by_key_only_for_selective_requests(
    spark, tmp_path
):
    spark.range(2000).selectExpr(
        f"id % 200 AS {STATION_COL}",
        f"timestamp_seconds({int(time_at(0).timestamp())} + id DIV 200 * 3600) AS {TIME_COL}",
    ).write.parquet(f"{tmp_path}/plain")
    features_df = spark.read.parquet(f"{tmp_path}/plain")

    def prune_for_stations(stations: list[int]):
        requests_df = table(
            spark,
            "feature_requests",
            [{STATION_COL: station, TIME_COL: time_at(4)} for station in stations],
        )
        return pruning.prune_feature_rows(features_df, requests_df, None)

    all_stations_df = prune_for_stations(list(range(200)))
    single_station_df = prune_for_stations([7] * 200)
    assert (
        "Join" not in get_physical_plan(all_stations_df)
        and all_stations_df.count() == 1000
    )
    assert column(single_station_df, STATION_COL) == [7] * 5


def test_list_dir_handles_special_characters(spark, tmp_path):
    assert files.list_dir(spark, str(tmp_path)) == []
    names = ["a, b", "c\nd", "first_day=2025-04-01", "é %20#"]
    for name in names:
        (tmp_path / name).mkdir()
    assert sorted(files.list_dir(spark, str(tmp_path))) == names
