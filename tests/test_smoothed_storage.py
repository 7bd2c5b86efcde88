from hazecast.operators.features import TRAINING
from hazecast.streaming import features


def test_exponential_features_table_is_smaller_than_default_parquet(spark, tmp_path):
    reading_exprs = [
        f"50 + 40 * sin(id * id + {i}) AS {name}"
        for i, name in enumerate(TRAINING.exponential.columns)
    ]
    df = spark.range(20_000).selectExpr("id AS seq", "1L AS station_id", *reading_exprs)
    df.write.parquet(f"{tmp_path}/landing")
    stream_df = spark.readStream.schema(df.schema).parquet(f"{tmp_path}/landing")
    features.start_exponential_features_stream(
        stream_df, f"{tmp_path}/table", f"{tmp_path}/checkpoint"
    ).awaitTermination()
    spark.read.parquet(f"{tmp_path}/table/batch=0").write.parquet(f"{tmp_path}/plain")

    def get_parquet_size(dir_name: str) -> int:
        return sum(
            path.stat().st_size for path in (tmp_path / dir_name).rglob("*.parquet")
        )

    assert (
        features.read_exponential_features(spark, f"{tmp_path}/table").count() == 20_000
    )
    assert get_parquet_size("table") < 0.97 * get_parquet_size("plain")
