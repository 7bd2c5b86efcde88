import io
import json
import math
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hazecast.llm import token_store, tokenization, words
from hazecast.llm.elias_fano import EliasFano
from hazecast.llm.queries import PACKING_VOCABULARY, STORE_VOCABULARY
from tests import support
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    encode_texts,
    make_edge_case_documents,
    generate_text,
)
from tests.support import collect_records

# Strings that could change tokenization near a fragment boundary.
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x00\x7f\x85\xa0   　﻿",
    *"aZ7.,!?)\"'#&*<|éΣİ中😀̸́",
    *("  ", " ", " ", " and", "word", "'s", "'ll", "<|endoftext|>", "<|startoftext|>"),
    *("<|ENDOFTEXT|>", "J\u030c", "I\u0307", " Word", " été"),
]


def encode(encoder: tokenization.Encoder, texts: list[str]) -> list[list[int]]:
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    return [
        doc_tokens.tolist()
        for _, tokens, offsets in encoder.encode(batch)
        for doc_tokens in np.split(tokens, offsets[1:-1])
    ]


@pytest.mark.parametrize("vocabulary", [STORE_VOCABULARY, PACKING_VOCABULARY])
def test_fragment_encoding_matches_full_text_encoding(spark, vocabulary, monkeypatch):
    monkeypatch.setattr(tokenization, "MEMO_SLOTS", 64)
    monkeypatch.setattr(tokenization, "MEMO_IDS", 2000)
    path = tokenization.get_vocabulary_path(vocabulary)
    encoder = tokenization.Encoder(spark, path, 0)
    tokenizer = Tokenizer.from_file(path)

    @settings(max_examples=500, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join), min_size=1
        )
    )
    def check(texts):
        assert encode(encoder, texts) == [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0] for text in texts
        ]

    check()


def test_unrecognized_tokenizer_falls_back_to_full_text_encoding(spark, tmp_path):
    config = json.loads(
        Path(tokenization.get_vocabulary_path(STORE_VOCABULARY)).read_text()
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    encoder = tokenization.Encoder(spark, f"{tmp_path}/other.json", 0)
    assert encode(encoder, ["One, two."]) == encode_texts(
        f"{tmp_path}/other.json", ["One, two."], 0
    )


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 40) | st.integers(0, 2**64 - 1)),
    st.integers(1, 150),
    st.data(),
)
def test_elias_fano_round_trips_any_range(values, repeats, data):
    values = sorted(values * repeats)
    sequence = EliasFano.read(
        io.BytesIO(EliasFano.encode(np.array(values, np.uint64)).to_bytes())
    )
    start, stop = sorted(data.draw(st.integers(0, len(values))) for _ in range(2))
    assert sequence.values(start, stop).tolist() == values[start:stop]
    assert sequence.values(0, len(values)).tolist() == values


def test_elias_fano_encodes_boundaries_in_near_minimal_space():
    boundaries = np.cumsum(np.random.default_rng(0).geometric(1 / 1000, 50_000))
    assert (
        8 * len(EliasFano.encode(boundaries).to_bytes()) / len(boundaries)
        < math.log2(1000) + 2.2
    )


def test_elias_fano_rejects_descending_values_and_out_of_range_reads():
    with pytest.raises(ValueError, match="ascending"):
        EliasFano.encode(np.array([2, 1]))
    with pytest.raises(IndexError):
        EliasFano.encode(np.array([1, 2])).values(1, 3)


def stored(spark, docs, path, **options) -> list[dict]:
    token_store.write(
        docs, str(path), tokenization.get_vocabulary_path(STORE_VOCABULARY), **options
    )
    return collect_records(token_store.read(spark, str(path)), "position")


def assert_stored_tokens_match(
    actual: list[dict], input_rows: list[tuple], end_id: int = 0
) -> None:
    expected = encode_texts(STORE_VOCABULARY, [row[1] for row in input_rows], end_id)
    assert [(row["position"], row["doc_id"]) for row in actual] == [
        (i, row[0]) for i, row in enumerate(input_rows)
    ]
    assert [np.frombuffer(row["ids"], "<u4").tolist() for row in actual] == expected
    assert [row["start"] + row["n_tokens"] for row in actual] == np.cumsum(
        [len(ids) for ids in expected]
    ).tolist()


def test_shards_form_one_flat_array_ordered_by_doc_id(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(words, "CHUNK_BYTES", 2000)
    texts = [generate_text(seed, seed % 50) for seed in range(700)]
    with support.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        records = stored(
            spark,
            make_documents(spark, texts).repartition(3),
            tmp_path / "a store",
            shard_tokens=2000,
        )
    assert_stored_tokens_match(records, list(enumerate(texts)))
    shards = sorted(tmp_path.glob("*/shards/*.bin"))
    assert len(shards) > 8
    all_tokens = np.concatenate([np.fromfile(shard, "<u2") for shard in shards])
    assert all_tokens.tolist() == sum(encode_texts(STORE_VOCABULARY, texts, 0), [])
    first_shard = token_store.Shard(shards[0].with_suffix("").as_uri())
    assert [first_shard.tokens(5, 6).tolist()] == encode_texts(
        STORE_VOCABULARY, texts[5:6], 0
    )


def test_edge_case_rows_and_32_bit_token_ids_round_trip(spark, tmp_path):
    sorted_rows = sorted(
        EDGE_CASE_ROWS, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    )
    assert_stored_tokens_match(
        stored(spark, make_edge_case_documents(spark), tmp_path, end_id=70_000),
        sorted_rows,
        70_000,
    )


def test_store_ignores_files_from_failed_tasks_and_is_never_overwritten(
    spark, tmp_path
):
    records = stored(spark, make_documents(spark, ["one", "two"]), tmp_path)
    # Simulate a partial file left behind by a task that failed mid-write.
    (tmp_path / "shards" / "00000000-000000-lost.bin").write_bytes(b"\x01")
    with pytest.raises(FileExistsError):
        stored(spark, make_documents(spark, ["three"]), tmp_path)
    assert (
        collect_records(token_store.read(spark, str(tmp_path)), "position") == records
    )


def test_empty_table_writes_empty_store(spark, tmp_path):
    assert stored(spark, make_documents(spark, []), tmp_path) == []
