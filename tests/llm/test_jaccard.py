import random

import numpy as np
import pytest

from hazecast.llm import count_tree, jaccard, tiles
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_clashing_columns_preserved,
    make_documents,
    brute_force_components,
    make_edge_case_documents,
    generate_text,
    split_words,
)
from tests.support import column, collect_records


def make_shingles(text: str | None, width: int) -> set[tuple]:
    words = split_words((text or "").encode().lower().decode())
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    } - {()}


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = rng.choices(
            ["x", "y"], k=rng.randrange(2)
        )
    return " ".join(words)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(0)
    template = generate_text(1, 60)
    corpus = [
        apply_random_edits(generate_text(0, 100), rng.randrange(6), rng)
        for _ in range(200)
    ]
    corpus += [
        apply_random_edits(generate_text(500, 400), rng.choice([1, 1, 2, 8]), rng)
        for _ in range(100)
    ]
    corpus += [
        apply_random_edits(generate_text(seed // 3, 10 + seed // 3), seed % 3, rng)
        for seed in range(9, 200)
    ]
    corpus += [f"{template} {i}" for i in range(30)] + [
        template,
        template.upper(),
        f" {template}\n",
    ]
    corpus += [
        f"{generate_text(2, 40)} {generate_text(seed, 9)}" for seed in range(1000, 1020)
    ] * 2
    corpus += [
        " ".join(f"w{i}" for i in range(start, start + 40)) for start in range(0, 60, 4)
    ]
    corpus += [
        None,
        "",
        " ",
        "a",
        "A",
        "a b",
        "a  b",
        "b a",
        "É",
        "é",
        "a a a a a",
        "a a a a a a a",
        "a a a a",
    ]
    rng.shuffle(corpus)
    return corpus


@pytest.mark.parametrize(
    ("width", "percent", "slice_rows"), [(5, 75, 1024), (5, 75, 16), (2, 40, 64)]
)
def test_links_and_components_match_brute_force(
    spark, texts, width, percent, slice_rows
):
    shingle_sets = [make_shingles(text, width) for text in texts]
    n_links, component_ids = brute_force_components(
        shingle_sets, lambda a, b: a and 100 * len(a & b) >= percent * len(a | b)
    )
    rows = collect_records(
        jaccard.near_duplicates(
            make_documents(spark, texts), width, percent, slice_rows
        ),
        "doc_id",
    )
    assert [row["n_shingles"] for row in rows] == [
        len(shingles) for shingles in shingle_sets
    ]
    assert [row["n_links"] for row in rows] == n_links
    assert [row["component_id"] for row in rows] == component_ids
    assert [row["doc_id"] for row in rows if row["kept"]] == sorted(set(component_ids))


@pytest.fixture
def searched(monkeypatch) -> list[int]:
    """Record the number of rows shuffled into each tile or probe search."""
    original_search = tiles._search_tiles
    row_counts = []

    def search_spy(tiled_df, *args):
        row_counts.append(tiled_df.count())
        return original_search(tiled_df, *args)

    monkeypatch.setattr(tiles, "_search_tiles", search_spy)
    return row_counts


def test_components_match_brute_force_with_contraction(spark, texts, searched):
    shingle_sets = [make_shingles(text, 5) for text in texts]
    _, component_ids = brute_force_components(
        shingle_sets, lambda a, b: a and 100 * len(a & b) >= 75 * len(a | b)
    )
    result_df = jaccard.near_duplicates(
        make_documents(spark, texts), slice_rows=24, count_links=False
    )
    assert len(searched) > 1 and "n_links" not in result_df.columns
    assert column(result_df, "component_id", "doc_id") == component_ids


def test_shuffle_size_scales_roughly_linearly_with_near_duplicates(spark, searched):
    def count_shuffled_rows(n_copies: int) -> int:
        # Each copy has two edits: similar enough to link to many others, but too far to fall within any copy's ball.
        rng = random.Random(0)
        original = [f"w{i}" for i in range(140)]
        edit_positions = [rng.sample(range(140), 2) for _ in range(n_copies)]
        copies = [
            " ".join("x" if i in positions else word for i, word in enumerate(original))
            for positions in edit_positions
        ]
        searched.clear()
        result_df = jaccard.near_duplicates(
            make_documents(spark, copies), slice_rows=96, count_links=False
        )
        assert set(column(result_df, "component_id")) == {0}
        return sum(searched)

    assert count_shuffled_rows(3200) < 6 * count_shuffled_rows(800)


def test_links_pairs_at_exact_threshold_and_very_long_texts(spark):
    texts = [
        "a b c d e f g",
        "a b c d e f g h",
        "k l m n o p",
        "k l m n o p q",
        LONG_TEXT,
        f"new {LONG_TEXT}",
    ]
    assert column(
        jaccard.near_duplicates(make_documents(spark, texts)), "component_id", "doc_id"
    ) == [0, 0, 2, 3, 4, 4]


def test_count_tree_returns_only_pairs_whose_upper_bound_meets_threshold():
    rng = np.random.default_rng(0)
    shingle_sets = [rng.integers(2**62, size=rng.integers(20, 200)) for _ in range(150)]
    shingle_sets += [
        shingles[: int(len(shingles) * rng.uniform(0.6, 1))]
        for shingles in shingle_sets
    ]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    points = count_tree.count_vectors(
        np.concatenate(shingle_sets), np.repeat(np.arange(300), sizes), sizes
    )
    overlap_bounds = np.minimum(points.counts[:, None], points.counts).sum(
        axis=2, dtype=np.int64
    )
    expected = np.argwhere(
        100 * overlap_bounds >= 75 * (sizes[:, None] + sizes - overlap_bounds)
    )
    assert (
        sorted(
            np.column_stack(count_tree.CountTree(points).search(points, 75)).tolist()
        )
        == expected.tolist()
    )
    assert len(expected) < 0.02 * 300**2


def test_edge_case_rows_are_deduplicated_to_one_per_component(spark):
    rows = collect_records(jaccard.near_duplicates(make_edge_case_documents(spark)))
    assert len(rows) == len(EDGE_CASE_ROWS)
    linked = sorted(
        (row["doc_id"], row["component_id"]) for row in rows if row["n_links"]
    )
    assert linked == [(-(2**63), -(2**63)), (6, 6), (6, 6), (2**63 - 1, -(2**63))]
    deduplicated = collect_records(
        jaccard.drop_near_duplicates(make_edge_case_documents(spark))
    )
    assert_clashing_columns_preserved(deduplicated)
    expected = {row[:2] for row in EDGE_CASE_ROWS[:-1]}
    assert (
        len(deduplicated) == len(expected)
        and {(row["doc_id"], row["text"]) for row in deduplicated} == expected
    )


def test_empty_input_has_no_duplicates(spark):
    assert jaccard.drop_near_duplicates(make_documents(spark, [])).isEmpty()
