import math
import random

import numpy as np
import pyarrow as pa
import pytest

from hazecast.llm import hard_negatives
from hazecast.llm.hard_negatives import MiningConfig
from hazecast.session import create_small_df
from tests.llm.support import with_clashing_columns
from tests.support import INF, NAN, settings

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label string"


def brute_force_triplets(
    rows: list[tuple],
    anchor_ids: set,
    config: MiningConfig = MiningConfig(),
    scale: int = 256,
) -> list[tuple]:
    quantized = [
        (row_id, [math.floor(scale * x) for x in vector], label)
        for row_id, vector, label in rows
    ]
    triplets = []
    for anchor_id, anchor, anchor_label in (
        row for row in quantized if row[0] in anchor_ids
    ):
        scored = [
            (-sum(a * b for a, b in zip(anchor, vector)), row_id, label)
            for row_id, vector, label in quantized
        ]
        ranked = [
            (-cost, row_id, label == anchor_label)
            for cost, row_id, label in sorted(scored)
            if row_id != anchor_id
        ]
        for positive_score, positive_id, _ in [pair for pair in ranked if pair[2]][
            : config.n_positives
        ]:
            negatives = [
                p
                for p in ranked
                if not p[2]
                and config.min_percent * positive_score
                <= 100 * p[0]
                <= config.max_percent * positive_score
            ]
            for rank, (negative_score, negative_id, _) in enumerate(
                negatives[: config.n_negatives], start=1
            ):
                triplets.append(
                    (
                        anchor_id,
                        positive_id,
                        rank,
                        negative_id,
                        positive_score,
                        negative_score,
                    )
                )
    return sorted(triplets)


def mined(spark, rows: list[tuple], anchor_ids, **options) -> list[tuple]:
    vectors_df = with_clashing_columns(
        create_small_df(spark, rows, VECTORS_SCHEMA)
    ).selectExpr("*", "1 AS id", "2 AS vector")
    anchors_df = create_small_df(
        spark, [(anchor_id,) for anchor_id in anchor_ids], "vec_id long"
    )
    return sorted(
        map(
            tuple,
            hard_negatives.mine_triplets(vectors_df, anchors_df, **options).collect(),
        )
    )


@pytest.mark.parametrize(
    "rule",
    [
        MiningConfig(),
        MiningConfig(n_positives=2, n_negatives=7, min_percent=0, max_percent=100),
    ],
)
def test_small_tiles_match_brute_force_with_ties_and_duplicates(
    spark, rule, monkeypatch
):
    monkeypatch.setattr(hard_negatives, "BLOCK_COMPONENTS", 900)
    monkeypatch.setattr(hard_negatives, "SLICE_ROWS", 90)
    rng = random.Random(1)
    vectors = [
        [1.0, 2.0, 0.0, 1.0] if n % 3 else [float(rng.randint(-3, 3)) for _ in range(4)]
        for n in range(300)
    ]
    rows = [
        (n - 150, vector, "rare" if n < 3 else rng.choice("aabc"))
        for n, vector in enumerate(vectors)
    ]
    anchor_ids = set(range(-150, 150, 5))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "17"}):
        triplets = mined(spark, rows, anchor_ids, rule=rule, scale=1)
    assert len(triplets) > 300 and triplets == brute_force_triplets(
        rows, anchor_ids, rule, scale=1
    )


def test_multi_chunk_slice_keeps_top_scores_and_breaks_ties_by_id(spark):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-4, 5, (45_000, 3)) / 256
    rows = [(n, vector, "ab"[n % 2]) for n, vector in enumerate(vectors.tolist())]
    assert mined(spark, rows, [7, 44_000]) == brute_force_triplets(rows, {7, 44_000})


def test_score_range_is_inclusive_and_handles_zero_score(spark):
    scores = {10: 96, 11: 95, 12: 50, 13: 49, -5: 0}
    negative_rows = [
        (row_id, [float(score)], "b") for row_id, score in {**scores, 14: -7}.items()
    ]
    rows = [
        (0, [1.0], "a"),
        (1, [100.0], "a"),
        (2, [0.0], "a"),
        (3, [-10.0], "a"),
        *negative_rows,
    ]
    assert mined(spark, rows, [0], scale=1) == [
        (0, 1, 1, 11, 100, 95),
        (0, 1, 2, 12, 100, 50),
        (0, 2, 1, -5, 0, 0),
    ]


def test_scores_beyond_double_precision_are_exact(spark):
    large_value = 2.0**30
    rows = [
        (-(2**63), [large_value + 1, 1.0], "a"),
        (2**63 - 1, [large_value + 3, 0.0], "a"),
    ]
    rows += [(n, [large_value * 0.75, float(n)], "b") for n in range(5)]
    triplets = mined(spark, rows, [-(2**63)], scale=1)
    assert [triplet[3] for triplet in triplets] == [
        4,
        3,
        2,
    ] and triplets == brute_force_triplets(rows, {-(2**63)}, scale=1)


def test_ignores_invalid_rows_and_deduplicates_ids(spark):
    valid_rows = [
        (0, [1.0, 0.5], "a"),
        (1, [1.0, 1.0, 9.0], "a"),
        (2, [1.0], "b"),
        (3, [], "b"),
        (4, [0.9, -0.001], ""),
    ]
    valid_rows += [(5, [0.8] * 5000, "b")]
    invalid_vectors = [
        None,
        [1.0, None],
        [NAN, 1.0],
        [1.0, INF],
        [1e30, 0.0],
        [8e6, 8e6],
    ]
    invalid_rows = [
        (10 + n, vector, "b") for n, vector in enumerate(invalid_vectors)
    ] + [(None, [1.0], "b"), (20, [1.0], None)]
    triplets = mined(
        spark,
        [*valid_rows, *invalid_rows, valid_rows[2], (2, [1.1], "a")],
        [0, 0, None, 10, 99],
    )
    assert len(triplets) == 3 and triplets == brute_force_triplets(valid_rows, {0})
    assert mined(spark, [], [0]) == mined(spark, valid_rows, []) == []


def test_stream_triplets_yields_before_consuming_all_pairs_for_anchor():
    def generate_pairs():
        columns = [[1, 1], [100, 90], [False, True], [2, 3]]
        yield from hard_negatives.encode_sort_keys(*map(pa.array, columns)).to_pylist()
        raise AssertionError("read too far")

    assert next(hard_negatives.stream_triplets(generate_pairs(), MiningConfig())) == (
        1,
        2,
        1,
        3,
        100,
        90,
    )


def test_config_rejects_max_percent_above_100():
    with pytest.raises(ValueError, match="percentages"):
        MiningConfig(max_percent=101)
