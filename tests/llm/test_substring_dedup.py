import math
import random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from hazecast.llm import frames, queries, queries_sql, substring_dedup, words
from hazecast.llm.count_min import MAX_COUNT, CountMin
from hazecast.session import create_small_df
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_clashing_columns_preserved,
    make_documents,
    make_edge_case_documents,
    generate_text,
    split_words,
)
from tests.support import assert_same_table, column, collect_records, run_sql


def brute_force_substring_dedup(rows: list[tuple], width: int) -> list[list[str]]:
    """Return the words remaining in each (doc_id, text) row after deduplication."""
    docs = [
        (math.inf if doc_id is None else doc_id, split_words(text))
        for doc_id, text, *_ in rows
    ]
    first_doc_ids = {}
    for doc_id, doc_words in sorted(docs, reverse=True):
        first_doc_ids |= {
            tuple(doc_words[start : start + width]): doc_id
            for start in range(len(doc_words) - width + 1)
        }
    deduplicated = []
    for doc_id, doc_words in docs:
        duplicate_starts = [
            start
            for start in range(len(doc_words) - width + 1)
            if first_doc_ids[tuple(doc_words[start : start + width])] < doc_id
        ]
        removed_positions = {
            pos for start in duplicate_starts for pos in range(start, start + width)
        }
        deduplicated.append(
            [word for pos, word in enumerate(doc_words) if pos not in removed_positions]
        )
    return deduplicated


def generate_overlapping_texts(n_texts: int, max_passage_words: int) -> list[str]:
    """Generate texts that mix random words with passages from a few shared sources, one of which repeats one word."""
    rng = random.Random(5)
    sources = [
        split_words(generate_text(seed, 4 * max_passage_words)) for seed in range(6)
    ] + [["la"] * 4 * max_passage_words]

    def generate_passage() -> str:
        start = rng.randrange(3 * max_passage_words)
        size = rng.randint(1, max_passage_words)
        copied = rng.choice((" ", "\t", " \n")).join(
            rng.choice(sources)[start : start + size]
        )
        return (
            copied if rng.random() < 0.6 else generate_text(rng.randrange(10**9), size)
        )

    return [
        " ".join(generate_passage() for _ in range(rng.randint(0, 5)))
        for _ in range(n_texts)
    ]


@pytest.mark.parametrize(
    ("width", "sketch"),
    [
        (50, CountMin()),
        (50, CountMin(depth=1, width=1)),
        (7, CountMin(2, 300)),
        (1, CountMin()),
    ],
)
def test_dedup_matches_brute_force_for_any_sketch_size(spark, width, sketch):
    texts = generate_overlapping_texts(120, 2 * width + 5)
    deduplicated_df = substring_dedup.remove_repeated_passages(
        make_documents(spark, texts).repartition(5), width, sketch
    )
    rows = collect_records(deduplicated_df, "doc_id")
    expected = brute_force_substring_dedup(list(enumerate(texts)), width)
    assert [split_words(row["text"]) for row in rows] == expected
    for row, text, expected_words in zip(rows, texts, expected, strict=True):
        removed_positions = {
            pos for span in row["removed"] for pos in range(span["start"], span["end"])
        }
        assert [
            word
            for pos, word in enumerate(split_words(text))
            if pos not in removed_positions
        ] == expected_words
        assert (row["n_words"], row["n_removed"]) == (
            len(split_words(text)),
            len(removed_positions),
        )
    assert sum(0 < row["n_removed"] < row["n_words"] for row in rows) > 20


def test_windows_are_matched_on_original_text_and_other_bytes_are_preserved(spark):
    texts = [
        "a b c",
        "x\ta  b\nc d\ne",
        "b c d y",
        "A b c",
        "é a b c",
        "q r s q r s",
        "a b",
    ]
    deduplicated_df = substring_dedup.remove_repeated_passages(
        make_documents(spark, texts), width=3
    )
    assert column(deduplicated_df, "text", "doc_id") == [
        "a b c",
        "x\td\ne",
        "y",
        "A b c",
        "é ",
        "q r s q r s",
        "a b",
    ]


def test_heavy_hitter_passage_is_kept_only_in_first_document(spark):
    passage = generate_text(1, 60)
    short_passage = generate_text(2, 49)
    texts = [
        f"w{n} {passage} x{n} {short_passage} y{n}"
        for n in range(substring_dedup.HEAVY_HITTER_THRESHOLD + 50)
    ]
    deduplicated_df = substring_dedup.remove_repeated_passages(
        make_documents(spark, texts).repartition(6)
    )
    assert column(deduplicated_df, "n_removed", "doc_id") == [0] + [60] * (
        len(texts) - 1
    )


def test_only_documents_with_repeated_passages_are_candidates(spark):
    texts = [generate_text(seed, 300) for seed in range(300)] + [generate_text(8, 70)]
    keyed_df = make_documents(spark, texts).selectExpr(
        "false AS unnamed", "doc_id AS id", "0L AS content", "text"
    )
    assert column(
        substring_dedup.find_candidate_documents(
            keyed_df.repartition(4), 50, CountMin(), frames.stage
        ),
        "id",
    ) == [8, 300]


def test_adjacent_windows_share_keys_but_not_fingerprints():
    (chunk,) = words.iter_chunks(pa.array([generate_text(1, 20_000)]))
    windows = substring_dedup.extract_windows(chunk, 50)
    assert (
        len(np.unique(windows.prints, axis=0)) == 19_951
        and len(np.unique(windows.keys)) < 19_951 / 8
    )


def test_merged_sketches_never_underestimate(spark):
    blocks = np.random.default_rng(0).zipf(1.3, (4, 90_000)).astype(np.uint64)
    distinct_keys, counts = np.unique(blocks, return_counts=True)
    true_counts = np.minimum(
        counts[np.searchsorted(distinct_keys, blocks[0])], MAX_COUNT
    )
    df = create_small_df(
        spark,
        [(n, keys.tobytes()) for n, keys in enumerate(blocks)],
        "block long, keys binary",
    )
    errors = []
    for sketch in (CountMin(2, 500, n_shards=3), CountMin(n_shards=3)):
        counters = sketch.merged_counters(df).toArrow().filter(pc.field("block") == 0)
        errors.append(sketch.estimates(blocks[0], counters) - true_counts)
    assert (
        true_counts.max() == MAX_COUNT
        and errors[0].min() >= 0
        and errors[0].mean() > 1
        and not errors[1].any()
    )


def test_deduplicates_edge_case_rows(spark):
    extra_rows = [
        (7, LONG_TEXT + " end", "en", "web"),
        (None, generate_text(8, 80), "de", "web"),
        (None, generate_text(9, 80), "de", "web"),
    ]
    docs = make_edge_case_documents(spark).unionByName(
        create_small_df(spark, extra_rows, DOCUMENTS_SCHEMA), allowMissingColumns=True
    )
    rows = collect_records(
        substring_dedup.remove_repeated_passages(
            docs.selectExpr("*", "text AS given", "'x' AS n_words")
        )
    )
    assert len(rows) == len(EDGE_CASE_ROWS) + len(extra_rows)
    assert_clashing_columns_preserved([row for row in rows if row["row"]])
    assert [split_words(row["text"]) for row in rows] == brute_force_substring_dedup(
        [(row["doc_id"], row["given"]) for row in rows], 50
    )
    removed_counts = {
        (row["doc_id"], row["n_removed"]) for row in rows if row["text"] != row["given"]
    }
    assert removed_counts == {(7, 200_000), (2**63 - 1, 80), (None, 80)}
    assert all(row["n_words"] == len(split_words(row["given"])) for row in rows)


def test_tables_without_windows_are_unchanged(spark):
    for texts in ([], [None, "", "short"]):
        assert (
            column(
                substring_dedup.remove_repeated_passages(make_documents(spark, texts)),
                "text",
                "doc_id",
            )
            == texts
        )


def test_report_matches_reference_sql(spark, small_dir):
    expected = run_sql(small_dir, queries_sql.DEDUPLICATED_PASSAGES)
    assert pc.sum(expected["n_removed"]).as_py() > 1000
    assert_same_table(
        queries.deduplicated_passages(spark, small_dir).toArrow(), expected
    )
