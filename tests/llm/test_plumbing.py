import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from hazecast.llm import arrays, components, frames, words
from hazecast.session import create_small_df
from tests.llm.support import brute_force_components
from tests.support import frame, settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_prefix_sums_carry_across_range_partitions_of_hot_key(spark):
    df = spark.range(600).selectExpr(
        "id", "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 3 = 0 THEN 'cold' END AS key"
    )
    with settings(spark, NO_COALESCE_CONF):
        result_pdf = frame(
            frames.with_exclusive_prefix_sums(
                df, [F.desc("id")], {"before": F.col("id")}, within=["key"]
            ),
            "id",
        )
    expected = (
        result_pdf[::-1].groupby("key", dropna=False)["id"].cumsum() - result_pdf["id"]
    )
    assert list(result_pdf["before"]) == list(expected.sort_index())


def test_row_key_distinguishes_null_positions_and_sorts_null_ids_last(spark):
    rows = [
        (None, "a", "b"),
        (2, None, "a"),
        (2, "a", None),
        (2, "a", None),
        (1, "z", "z"),
    ]
    df = create_small_df(spark, rows, "doc_id long, text string, source string")
    keys_df = df.select(frames.row_key(df).alias("key")).distinct().orderBy("key")
    assert [row.key.id for row in keys_df.collect()] == [1, 2, 2, None]


def test_scratch_stager_removes_tables_and_restores_conf(spark, tmp_path):
    original_conf = spark.conf.getAll
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(
            spark, {"spark.checkpoint.dir": str(tmp_path)}
        ), frames.scratch_stager(spark, "test") as stage:
            assert stage(spark.range(3)).count() == 3 and list(tmp_path.iterdir())
    assert not list(tmp_path.iterdir()) and spark.conf.getAll == original_conf


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    chain = rng.sample(range(40), 40)
    edges = [*zip(chain, chain[1:]), *((70, leaf) for leaf in range(40, 80))]
    edges += [(rng.randrange(80, 140), rng.randrange(80, 140)) for _ in range(40)]
    with frames.scratch_stager(spark, "test") as stage:
        roots = dict(
            components.connected_components(
                create_small_df(spark, edges, "node long, root long"), stage
            ).collect()
        )
    _, expected = brute_force_components(
        range(140), lambda a, b: (a, b) in edges or (b, a) in edges
    )
    assert [roots.get(node, node) for node in range(140)] == expected


def test_groups_are_merged_across_batches_and_split_at_max_rows():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 1, 2], [], [2, 2], [2, 3])
    ]
    assert [len(group) for group in arrays.group_batches_by_key(batches, ["key"])] == [
        2,
        4,
        1,
    ]
    assert [
        len(group)
        for group in arrays.group_batches_by_key(batches, ["key"], max_rows=3)
    ] == [2, 3, 1, 1]


def test_tokens_never_span_texts_regardless_of_chunk_size(monkeypatch):
    texts = pa.array(["skipped", "ab", "cd e", None, "", " ab,cd\x0b"]).slice(1)
    for chunk_bytes in (3, 100):
        monkeypatch.setattr(words, "CHUNK_BYTES", chunk_bytes)
        chunk_hashes = [
            words.tokens(chunk, words.WORDS_AND_PUNCTUATION).values
            for chunk in words.iter_chunks(texts)
        ]
        hashes = np.concatenate(chunk_hashes).tolist()
        assert [hashes.index(value) for value in hashes] == [0, 1, 2, 0, 4, 1]
