import math
from collections import Counter

import pytest

from hazecast.functions import draws
from hazecast.llm import mixing
from hazecast.operators.skew import BLOCK_ROWS_CONF_KEY
from hazecast.session import create_small_df
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    assert_clashing_columns_preserved,
    make_documents,
    make_edge_case_documents,
    split_words,
)
from tests.support import column, frame, collect_records, settings


def weights(spark, **weight_by_source):
    return create_small_df(
        spark, weight_by_source.items(), "source string, weight double"
    )


def make_corpus(spark, **sizes_by_source):
    rows = [
        ("word " * size, "en", source)
        for source, sizes in sizes_by_source.items()
        for size in sizes
    ]
    return create_small_df(
        spark, [(doc_id, *row) for doc_id, row in enumerate(rows)], DOCUMENTS_SCHEMA
    )


def test_round_robin_weights_follow_code_point_order_with_nulls_last(spark):
    sources = ["B", "a", "src10", "src2", "￮", "😀", None]
    docs = create_small_df(
        spark,
        [(1, "", "", source) for source in reversed(sources * 2)],
        DOCUMENTS_SCHEMA,
    )
    assert dict(mixing.round_robin_weights(docs).collect()) == dict(
        zip(sources, [1, 2, 3, 1, 2, 3, 1])
    )


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(spark):
    docs = make_corpus(spark, a=[10], b=[90], c=[300], d=[500], unweighted=[100])
    plan_rows = collect_records(
        mixing.plan_mix(docs, weights(spark, a=4, b=1, c=1, d=1)), "doc_id"
    )
    assert [row["target"] for row in plan_rows] == pytest.approx([30, 270, 350, 350, 0])
    assert [row["copies"] for row in plan_rows[:2] + plan_rows[4:]] == [3, 3, 0]


def test_skewed_source_gets_expected_copies_regardless_of_partitioning(
    any_blocks, spark
):
    docs = make_corpus(
        spark, hot=[1 + n * n % 97 for n in range(900)], cold=range(1, 200)
    )
    plan_pdf = frame(mixing.plan_mix(docs, weights(spark, hot=1, cold=2)), "doc_id")
    for _, group in plan_pdf.groupby("source"):
        target = group["target"].max()
        rate = group["target"].max() / group["size"].sum()
        assert set(group["copies"]) == {math.floor(rate), math.ceil(rate)}
        assert abs(group["copies"].sum() - rate * len(group)) < 1
        assert abs(group["taken"].sum() - target) < group["size"].max()
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        mixed_df = mixing.mix(docs.repartition(5), weights(spark, hot=1, cold=2))
        assert Counter(column(mixed_df, "doc_id")) == Counter(
            dict(zip(plan_pdf["doc_id"], plan_pdf["copies"]))
        )


def test_copies_of_hot_row_are_spread_across_tasks(spark):
    docs = spark.range(505).selectExpr(
        "7L AS doc_id", "'a b' AS text", "'web' AS source"
    )
    with settings(spark, {BLOCK_ROWS_CONF_KEY: "20"}):
        mixed_df = mixing.mix(docs, weights(spark, web=1), share=2)
        rows_per_task = Counter(
            column(mixed_df.selectExpr("spark_partition_id() AS task"), "task")
        )
    assert rows_per_task.total() == 1010 and max(rows_per_task.values()) < 350


def test_sampling_offset_is_uniform_across_sources(spark):
    docs = make_corpus(spark, **{f"source{i}": [1] for i in range(1000)})
    plan_df = mixing.plan_mix(docs, mixing.round_robin_weights(docs, [1]), share=0.3)
    assert sum(column(plan_df, "copies")) == pytest.approx(300, abs=50)


def test_edge_case_rows_with_words_are_repeated_twice(spark):
    docs = make_edge_case_documents(spark)
    assert mixing.plan_mix(docs, mixing.round_robin_weights(docs)).count() == len(
        EDGE_CASE_ROWS
    )
    mixed_rows = collect_records(
        mixing.mix(docs, mixing.round_robin_weights(docs), share=5, max_repeats=2)
    )
    assert_clashing_columns_preserved(mixed_rows)
    expected = [
        (doc_id, text) for doc_id, text, *_ in EDGE_CASE_ROWS if split_words(text)
    ]
    assert Counter((row["doc_id"], row["text"]) for row in mixed_rows) == Counter(
        expected * 2
    )


def test_empty_input_returns_empty_mix(spark):
    empty_df = make_documents(spark, [])
    assert mixing.mix(empty_df, mixing.round_robin_weights(empty_df)).isEmpty()


def test_targets_and_copies_match_sequential_systematic_sampling(spark):
    sizes = {"a": list(range(1, 60)), "b": list(range(1, 30)), "c": [2, 3, 5]}
    source_weights, budget, targets = (
        {"a": 1, "b": 2, "c": 3},
        sum(map(sum, sizes.values())),
        {},
    )
    plan_df = mixing.plan_mix(
        make_corpus(spark, **sizes), weights(spark, **source_weights)
    )
    while capped := [
        name
        for name in source_weights
        if budget * source_weights[name] / sum(source_weights.values())
        > 3 * sum(sizes[name])
    ]:
        targets[capped[0]] = 3 * sum(sizes[capped[0]])
        budget -= targets[capped[0]]
        del source_weights[capped[0]]
    targets |= {
        name: budget * weight / sum(source_weights.values())
        for name, weight in source_weights.items()
    }

    rows = collect_records(
        plan_df.withColumn(
            "offset", draws.uniform(draws.seeded_hash(0, "mix offset", ["source"]))
        ),
        "size",
    )
    positions = {row["source"]: row["offset"] for row in rows}
    for row in rows:
        source = row["source"]
        start = positions[row["source"]]
        positions[source] += targets[source] / sum(sizes[source])
        assert row["target"] == pytest.approx(targets[source])
        assert row["copies"] == math.floor(positions[source]) - math.floor(start)
    assert len(rows) == sum(map(len, sizes.values()))
