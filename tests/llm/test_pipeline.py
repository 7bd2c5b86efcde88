import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from hazecast.llm import queries, queries_sql
from hazecast.session import create_small_df
from hazecast.sources import files
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    make_documents,
    encode_texts,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_same_table, column, collect_records, run_sql

JUNK = range(100, 110)
EXACT_COPY = 110
NEAR_COPY = 111
FOOTER = "all rights to this page are reserved"


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory) -> str:
    """Return a data directory of clean synthetic documents sharing a footer, plus junk, an exact and a near duplicate."""
    texts = [f"{generate_text(seed, 150)}\n{FOOTER}" for seed in range(100)]
    texts += [generate_text(seed, 150).replace(" ", "### ") for seed in JUNK]
    texts += [texts[3], f"three new words {texts[4]}"]
    rows = [
        (doc_id, text, "en", f"source{doc_id % 3}", len(text))
        for doc_id, text in enumerate(texts)
    ]
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    create_small_df(spark, rows, f"{DOCUMENTS_SCHEMA}, n_chars long").write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels = [(doc_id, int(doc_id not in JUNK)) for doc_id in range(0, 110, 2)]
    create_small_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return data_dir


def collect_stage_results(spark, docs, data_dir: str) -> list[list[dict]]:
    results, input_dtypes = [], docs.dtypes
    for _, run_stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = files.stage(run_stage(spark, docs, data_dir))
        results.append(collect_records(docs, "doc_id"))
    return results


def test_every_stage_takes_effect_and_preserves_clean_documents(spark, planted):
    filtered, line_deduped, doc_deduped, mixed, pieces = collect_stage_results(
        spark, queries.table(spark, planted, "documents"), planted
    )
    assert [row["doc_id"] for row in filtered] == [*range(100), EXACT_COPY, NEAR_COPY]
    assert [row["doc_id"] for row in line_deduped] == [*range(100), NEAR_COPY]
    assert [row["doc_id"] for row in line_deduped if FOOTER in row["text"]] == [0]
    assert all(row["n_chars"] == len(row["text"]) for row in line_deduped)
    assert doc_deduped == line_deduped[:100]
    docs_per_source = Counter(row["source"] for row in mixed)
    assert docs_per_source == pytest.approx(
        {"source0": 17, "source1": 33, "source2": 50}, abs=1
    )

    packed_token_counts = Counter()
    expected_token_counts = Counter()
    for piece in pieces:
        packed_token_counts[piece["doc_id"]] += piece["length"]
    for row, ids in zip(
        mixed,
        encode_texts(queries.PACKING_VOCABULARY, [row["text"] for row in mixed], 1),
    ):
        expected_token_counts[row["doc_id"]] += len(ids)
    assert packed_token_counts == expected_token_counts
    end_to_end_pieces = collect_records(
        corpus_pipeline.run(spark, planted), "sequence_id", "offset"
    )
    assert end_to_end_pieces == sorted(
        pieces, key=lambda piece: (piece["sequence_id"], piece["offset"])
    )


def test_drops_near_duplicate_after_shared_lines_are_removed(spark, tmp_path):
    lines = [generate_text(seed, 30) for seed in range(24)]
    texts = [
        "\n".join(doc_lines)
        for doc_lines in (
            lines[:20],
            [*lines[:19], lines[20]],
            [*lines[:2], *lines[21:]],
        )
    ]
    make_documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    line_deduped_df = files.stage(
        corpus_pipeline.remove_repeated_lines(
            spark, make_documents(spark, texts), str(tmp_path)
        )
    )
    assert column(line_deduped_df, "text", "doc_id")[1] == lines[20]
    assert column(
        corpus_pipeline.drop_near_duplicates(spark, line_deduped_df, str(tmp_path)),
        "doc_id",
    ) == [0, 2]


def test_all_stages_handle_edge_case_rows(spark, planted):
    results = collect_stage_results(spark, make_edge_case_documents(spark), planted)
    filtered, line_deduped, doc_deduped, mixed, pieces = (
        Counter(row["doc_id"] for row in rows) for rows in results
    )
    assert filtered >= Counter(
        [5, 6, 6, 6, None, -(2**63), 2**63 - 1]
    ) and not filtered.keys() & {1, 2, 3}
    assert (filtered - line_deduped, line_deduped - doc_deduped) == (
        {2**63 - 1: 1},
        {6: 1},
    )
    assert mixed == doc_deduped and pieces.keys() == mixed.keys()


def test_all_stages_handle_empty_input(spark, planted):
    assert not any(collect_stage_results(spark, make_documents(spark, []), planted))


def test_reported_checksums_match_tokenizer_output(spark, planted):
    def checksum(ids: list[int]) -> int:
        return zlib.crc32(np.array(ids, "<u4").tobytes())

    texts = column(queries.table(spark, planted, "documents"), "text", "doc_id")
    stored_ids = encode_texts(queries.STORE_VOCABULARY, texts, 0)
    assert column(queries.stored_tokens(spark, planted), "ids_crc32", "doc_id") == list(
        map(checksum, stored_ids)
    )
    packed_ids = encode_texts(queries.PACKING_VOCABULARY, texts, 1)
    pieces = collect_records(queries.packed_pieces(spark, planted))
    assert {piece["doc_id"] for piece in pieces} == set(range(len(texts)))
    for piece in pieces:
        assert piece["ids_crc32"] == checksum(
            packed_ids[piece["doc_id"]][piece["start"] :][: piece["length"]]
        )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.jaccard_components, queries_sql.JACCARD_COMPONENTS),
        (queries.embedding_duplicates, queries_sql.EMBEDDING_DUPLICATES),
    ],
    ids=["jaccard", "embeddings"],
)
def test_similarity_joins_match_reference_sql(spark, small_dir, query, sql):
    assert_same_table(query(spark, small_dir).toArrow(), run_sql(small_dir, sql))
