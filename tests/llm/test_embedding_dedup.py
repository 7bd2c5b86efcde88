import math

import numpy as np
import pyarrow as pa
import pytest

from hazecast.llm import embedding_dedup
from hazecast.llm.embedding_dedup import LshSearch
from hazecast.session import create_small_df
from tests.llm.support import brute_force_components, with_clashing_columns
from tests.support import INF, NAN, collect_records

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def rotate_to_cosine(
    vectors: np.ndarray, cosine: float | np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Return random unit vectors with exactly the given cosine similarity to the input unit vectors."""
    noise = rng.standard_normal(vectors.shape)
    return cosine * vectors + np.sqrt(1 - cosine**2) * normalize_rows(
        noise - np.vecdot(noise, vectors)[:, None] * vectors
    )


@pytest.mark.parametrize("cell_rows", [1024, 40])
def test_links_and_components_match_brute_force(spark, cell_rows):
    rng = np.random.default_rng(0)
    originals = normalize_rows(rng.standard_normal((200, 32)))
    neighbors = rotate_to_cosine(originals, rng.uniform(0.975, 0.985, (200, 1)), rng)
    dense_cluster = rotate_to_cosine(
        originals[[0] * 200], 1 - 0.025 * rng.uniform(0, 1, (200, 1)) ** 4, rng
    )
    vectors = np.vstack([originals, neighbors, dense_cluster]) * rng.uniform(
        0.1, 10, (600, 1)
    )
    vectors = np.vstack([vectors, vectors[[1] * 20]])
    rows = [
        (vec_id, vector, int(vec_id % 7 == 0)) for vec_id, vector in enumerate(vectors)
    ]
    cosines = normalize_rows(vectors) @ normalize_rows(vectors).T
    n_links, component_ids = brute_force_components(
        rows, lambda a, b: a[2] == b[2] and cosines[a[0], b[0]] >= 0.98
    )
    result_df = embedding_dedup.find_near_duplicates(
        create_small_df(spark, rows, EMBEDDINGS_SCHEMA), LshSearch(cell_rows=cell_rows)
    )
    expected = [
        (n, links, component_id, component_id == n)
        for n, (links, component_id) in enumerate(zip(n_links, component_ids))
    ]
    assert [
        tuple(row.values()) for row in collect_records(result_df, "vec_id")
    ] == expected


def test_dense_cluster_is_counted_without_pairwise_comparison(spark, monkeypatch):
    def fail_if_called(self, tile):
        raise AssertionError("a tile was searched")

    monkeypatch.setattr(LshSearch, "find_links", fail_if_called)
    cluster_df = spark.range(20_000).selectExpr(
        "id AS vec_id", "array(1D, 2D, 3 + id * 1e-12D) AS embedding", "1 AS label"
    )
    counts_df = (
        embedding_dedup.find_near_duplicates(cluster_df)
        .groupBy("n_links", "component_id")
        .count()
    )
    assert counts_df.collect() == [(19_999, 0, 20_000)]


def test_pairs_at_threshold_meet_calibrated_recall():
    rng = np.random.default_rng(1)
    search = LshSearch(miss_rate=0.1)
    queries = normalize_rows(rng.standard_normal((2000, 64)))
    neighbors = rotate_to_cosine(queries, search.min_cosine, rng)
    is_candidate = search.count_collisions(queries, neighbors) >= search.min_collisions
    query_cells, neighbor_cells = (
        search.cells(pa.array(list(side)), pa.array([12] * 2000)).to_pylist()
        for side in (queries, neighbors)
    )
    assert (
        0.9
        <= np.mean(
            is_candidate.diagonal() & np.equal(query_cells, neighbor_cells).any(axis=1)
        )
        < 0.99
    )
    assert is_candidate.sum() == is_candidate.diagonal().sum()


def test_invalid_vectors_and_null_labels_have_no_links(spark):
    invalid_rows = [
        (None, 1),
        ([], 1),
        ([0, 0], 1),
        ([1, None], 1),
        ([1, NAN], 1),
        ([1, INF], 1),
        ([1, 0], None),
    ] * 2
    rows = [
        (vec_id, *row)
        for vec_id, row in enumerate(
            [*invalid_rows, ([1, 0, 0], 1), ([1, 0], 2), ([-1, 0], 1)], 10
        )
    ]
    rows += [
        (1, [1e300, 0], 1),
        (2, [1e-300, 0], 1),
        (2, [1e-300, 0], 1),
        (None, [1, 0.1], 1),
        (None, [0, 1], 1),
    ]
    result_df = embedding_dedup.find_near_duplicates(
        with_clashing_columns(create_small_df(spark, rows, EMBEDDINGS_SCHEMA))
    )
    expected = [
        (1, 3, 1, True),
        *[(2, 3, 1, False)] * 2,
        *((vec_id, 0, vec_id, True) for vec_id in range(10, 27)),
    ]
    expected += [(None, 0, None, True), (None, 3, 1, False)]
    assert [
        tuple(row.values()) for row in collect_records(result_df, "vec_id", "n_links")
    ] == expected


def test_empty_input_has_no_duplicates(spark):
    assert embedding_dedup.find_near_duplicates(
        create_small_df(spark, [], EMBEDDINGS_SCHEMA)
    ).isEmpty()


def test_replication_factor_grows_sublinearly_with_rows_per_label():
    search = LshSearch()
    assert [search.n_cuttings(round(math.log2(n / 1024))) for n in (1e3, 1e6, 1e9)] == [
        1,
        20,
        47,
    ]
