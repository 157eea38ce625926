"""Test the learned vector index against brute-force nearest-neighbour search."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from linetally.llm import queries, vector_search
from linetally.llm.vector_router import balanced_partition, find_cosine_neighbours
from linetally.llm.vector_search import VectorIndex, find_nearest_neighbours
from tests.llm.support import with_conflicting_columns
from tests.support.frames import create_df, sorted_rows


def create_vectors_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, rows, "vec_id bigint, embedding array<float>")
    )


def generate_clustered_vectors(num_vectors: int, num_clusters: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(num_clusters, 16))[
        np.arange(num_vectors) % num_clusters
    ]
    return (centroids + rng.normal(0, 0.2, (num_vectors, 16))).astype(np.float32)


def brute_force_knn(vectors: dict[int, list], query_ids, k: int) -> list[tuple]:
    ids = list(vectors)
    matrix = np.array(list(vectors.values()), float)
    rows = []
    for query_id in sorted(query_ids):
        scores = (matrix * vectors[query_id]).cumsum(axis=1)[:, -1]
        top_k = sorted(
            (-score, vec_id) for score, vec_id in zip(scores, ids) if vec_id != query_id
        )[:k]
        rows += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, 1)
        ]
    return rows


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    """Return the fraction of true neighbours retrieved with exactly the expected score."""
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    actual, expected = (
        {(query_id, *hit) for query_id, _, *hit in rows} for rows in (actual, expected)
    )
    return len(actual & expected) / len(expected)


def test_sample_vectors(spark, data_root):
    table = pq.read_table(data_root / "sf0.1" / "embeddings.parquet").to_pydict()
    vectors = dict(zip(table["vec_id"], table["embedding"]))
    actual = sorted_rows(queries.nearest_vectors(spark, str(data_root / "sf0.1")))
    assert (
        recall(
            actual, brute_force_knn(vectors, [n for n in vectors if n % 20 == 0], 20)
        )
        >= 0.9
    )


def test_clustered_vectors_need_few_probes(spark):
    points = generate_clustered_vectors(3200, 32)
    vectors = dict(
        enumerate((points / np.linalg.norm(points, axis=1, keepdims=True)).tolist())
    )
    embeddings = create_vectors_df(spark, vectors.items())
    index = VectorIndex.build(embeddings, partitions=32, max_sample=1600)
    query_vectors = embeddings.filter("vec_id % 50 = 0")
    actual = sorted_rows(index.search(query_vectors, k=10, probes=3))
    actual_recall = recall(actual, brute_force_knn(vectors, range(0, 3200, 50), 10))
    assert index.sizes.sum() == 3200 and index.sizes.max() < 300
    assert (
        actual_recall == pytest.approx(index.recall_by_probes(query_vectors, 10)[2])
        and actual_recall >= 0.95
    )


def test_partitions_are_balanced_and_cut_few_edges():
    points = generate_clustered_vectors(1200, 12)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    graph = find_cosine_neighbours(np.arange(len(points)), points)
    partition_ids = balanced_partition(graph, points, 6)
    assert np.bincount(partition_ids).tolist() == [200] * 6
    assert (partition_ids[graph] != partition_ids[:, None]).mean() < 0.05


def test_duplicate_vectors_are_tiled_and_ranked_by_id(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "_TILE_VECTORS", 40)
    monkeypatch.setattr(vector_search, "_TILE_QUERIES", 7)
    points = generate_clustered_vectors(600, 5)
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    embeddings = create_vectors_df(spark, vectors.items())
    actual = find_nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 20 = 0"), recall=1.0
    )
    assert sorted_rows(actual) == brute_force_knn(vectors, range(0, 600, 20), 20)


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        (0, [1.0, 2.0]),
        (1, [-3.0]),
        (2, [0.0, 1.0]),
        (2, [4.0, 1.0]),
        (2, [4.0, 1.0]),
    ]
    embeddings = create_vectors_df(
        spark, [*rows, (None, [1.0, 1.0]), *enumerate(invalid_vectors, 10)]
    )
    valid_vectors = {0: [1.0, 2.0], 1: [-3.0, 0.0], 2: [4.0, 1.0]}
    actual = find_nearest_neighbours(embeddings, embeddings)
    assert sorted_rows(actual) == brute_force_knn(valid_vectors, valid_vectors, 20)


@pytest.mark.parametrize("indexed, asking", [(0, 0), (0, 1), (1, 0), (1, 1)])
def test_empty_input_or_self_match_returns_no_neighbours(spark, indexed, asking):
    input_dfs = (
        create_vectors_df(spark, [(0, [1.0])] * count) for count in (indexed, asking)
    )
    assert find_nearest_neighbours(*input_dfs).collect() == []
