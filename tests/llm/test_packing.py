import math
import random
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from hazecast.llm import packing, tokenization
from hazecast.llm.queries import PACKING_VOCABULARY
from hazecast.operators.skew import BLOCK_ROWS_CONF_KEY
from tests import support
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    encode_texts,
    make_edge_case_documents,
    generate_text,
)
from tests.support import collect_records


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 9), max_size=6),
    st.integers(0, 150),
)
def test_subset_sum_finds_largest_sum_within_capacity(length_counts, capacity):
    sums = {0}
    for length in Counter(length_counts).elements():
        sums |= {total + length for total in sums if total + length <= capacity}
    chosen = packing.solve_subset_sum(length_counts.items(), capacity)
    assert chosen <= Counter(length_counts) and sum(chosen.elements()) == max(sums)


@settings(deadline=None)
@given(st.lists(st.integers(1, 32)), st.integers(0, 32))
def test_bin_pack_places_every_token_once_and_respects_max_slack(lengths, max_slack):
    bins = list(packing.bin_pack(lengths, 32, max_slack))
    tokens = [
        (piece, start + i)
        for parts in bins
        for piece, start, length in parts
        for i in range(length)
    ]
    assert sorted(tokens) == [
        (piece, i) for piece, length in enumerate(lengths) for i in range(length)
    ]
    slacks = [32 - sum(part.length for part in parts) for parts in bins]
    assert all(slack >= 0 for slack in slacks) and all(
        slack <= max_slack for slack in slacks[:-1]
    )


def test_bin_pack_finds_exact_fit_where_first_fit_decreasing_needs_extra_bin():
    bins = packing.bin_pack([5, 4, 4, 3, 2, 2], 10, max_slack=10)
    assert [sorted(part.length for part in parts) for parts in bins] == [
        [2, 3, 5],
        [2, 4, 4],
    ]


def test_typical_lengths_pack_into_minimum_bins_with_few_splits():
    rng = random.Random(0)
    lengths = [1 + int(rng.lognormvariate(6, 1)) % 2048 for _ in range(2000)]
    bins = list(packing.bin_pack(lengths, 2048, packing.MAX_PADDING))
    assert len(bins) == math.ceil(sum(lengths) / 2048) and sum(
        map(len, bins)
    ) <= 1.005 * len(lengths)


def pack(docs, **options):
    return packing.pack_documents(
        docs, tokenization.get_vocabulary_path(PACKING_VOCABULARY), 1, **options
    )


def unpack_token_ids(row: dict) -> list[int]:
    return np.frombuffer(row["ids"], "<u4").tolist()


def assert_contiguous(pieces: list[dict], capacity: int) -> dict[int, list[int]]:
    """Assert that each sequence is contiguous and within capacity, and return the token IDs by sequence ID."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert (piece["offset"], piece["length"]) == (
            len(sequences[piece["sequence_id"]]),
            len(unpack_token_ids(piece)),
        )
        sequences[piece["sequence_id"]] += unpack_token_ids(piece)
    assert max(map(len, sequences.values())) <= capacity
    return sequences


def test_pieces_reconstruct_documents_and_sequences(spark):
    texts = [generate_text(seed, seed % 70) for seed in range(300)] + [
        generate_text(0, 17)
    ] * 150
    docs = make_documents(spark, texts)
    packed_df = pack(docs, capacity=64, max_slack=1, pool_pieces=100)
    pieces = collect_records(packed_df, "doc_id", "start")
    tokens_by_doc = defaultdict(list)
    for piece in pieces:
        assert piece["start"] == len(tokens_by_doc[piece["doc_id"]])
        tokens_by_doc[piece["doc_id"]] += unpack_token_ids(piece)
    assert list(tokens_by_doc.values()) == encode_texts(PACKING_VOCABULARY, texts, 1)
    assert all(
        piece["doc_tokens"] == len(tokens_by_doc[piece["doc_id"]]) for piece in pieces
    )

    sequences = assert_contiguous(pieces, 64)
    assert sum(map(len, sequences.values())) > 0.98 * 64 * len(sequences)
    for row in collect_records(packing.assemble_sequences(packed_df, 64, pad_id=7)):
        tokens = sequences.pop(row["sequence_id"])
        assert unpack_token_ids(row) == (
            tokens
            if len(tokens).bit_count() == 1
            else tokens + [7] * (64 - len(tokens))
        )
    assert not sequences
    assert (
        collect_records(
            pack(docs.repartition(3), capacity=64, max_slack=1, pool_pieces=100),
            "doc_id",
            "start",
        )
        == pieces
    )


def test_edge_case_rows_are_packed_without_losing_tokens(spark):
    pieces = collect_records(pack(make_edge_case_documents(spark)))
    assert_contiguous(pieces, packing.SEQUENCE_LENGTH)
    actual = Counter(
        (piece["doc_id"], *token)
        for piece in pieces
        for token in enumerate(unpack_token_ids(piece), piece["start"])
    )
    expected = zip(
        EDGE_CASE_ROWS,
        encode_texts(PACKING_VOCABULARY, [row[1] for row in EDGE_CASE_ROWS], 1),
    )
    assert actual == Counter(
        (row[0], *token) for row, ids in expected for token in enumerate(ids)
    )


def test_duplicate_rows_exceeding_pool_size_get_distinct_positions(spark):
    pieces = collect_records(
        pack(
            spark.range(100).selectExpr("7L AS doc_id", "'a b' AS text"),
            capacity=9,
            pool_pieces=6,
        )
    )
    assert len(pieces) == 100 and len(assert_contiguous(pieces, 9)) == 34


def test_duplicates_of_hot_row_are_spread_across_all_pools(spark):
    docs = spark.range(900).selectExpr(
        "CASE id % 3 WHEN 0 THEN id WHEN 1 THEN -1 END AS doc_id", "'a b' AS text"
    )
    with support.settings(spark, {BLOCK_ROWS_CONF_KEY: "70"}):
        pieces, repartitioned_pieces = (
            collect_records(
                pack(df, capacity=9, pool_pieces=100), "sequence_id", "offset"
            )
            for df in (docs, docs.repartition(3))
        )
    assert pieces == repartitioned_pieces and assert_contiguous(pieces, 9)
    assert Counter(piece["doc_id"] for piece in pieces) == Counter(
        [*range(0, 900, 3), *[-1, None] * 300]
    )
    pieces_per_pool = Counter(piece["sequence_id"] % 10 for piece in pieces)
    assert len(pieces_per_pool) == 10 and max(pieces_per_pool.values()) < 130


def test_empty_input_returns_no_sequences(spark):
    assert packing.assemble_sequences(pack(make_documents(spark, []))).isEmpty()
