import math

import numpy as np
import pytest

from lotline.llm import embeddings, jobs
from lotline.workspace import create_small_df
from tests.support import collect_by_key, reference_components, rows, read_table_rows

SCHEMA = "vec_id long, embedding array<double>, node string"


def linked(spark, vectors, **settings):
    vectors_df = create_small_df(
        spark, [(vec_id, vector, "clash") for vec_id, vector in vectors], SCHEMA
    )
    return embeddings.find_duplicate_components(
        vectors_df, embeddings.SimilarityJoinConfig(**settings)
    )


def brute_force_components(vectors: np.ndarray) -> dict:
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (normalized @ normalized.T >= 0.95) & ~np.eye(
        len(normalized), dtype=bool
    )
    components = reference_components(np.argwhere(adjacency).tolist())
    return {
        n: (adjacency[n].sum(), components.get(n, n), components.get(n, n) == n)
        for n in range(len(normalized))
    }


@pytest.mark.parametrize("settings", [{}, {"tile_values": 1500, "sample_values": 700}])
def test_components_match_brute_force_regardless_of_partitioning(spark, settings):
    rng = np.random.default_rng(1)
    centers = rng.normal(size=(40, 20))
    near_threshold = np.repeat(centers, 8, axis=0) + 0.22 * rng.normal(size=(320, 20))
    dense_cluster = centers[0] + 0.01 * rng.normal(size=(170, 20))
    vectors = np.concatenate(
        [near_threshold, dense_cluster, np.tile(centers[1], (60, 1)), 7 * centers]
    )
    actual = collect_by_key(
        linked(spark, enumerate(vectors.tolist()), **settings),
        "vec_id",
        "n_links",
        "component_id",
        "kept",
    )
    assert actual == brute_force_components(vectors)


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    vectors = [
        *enumerate(invalid_vectors * 2),
        (20, [1e200, 1e200]),
        (21, [1e-200, 1e-200]),
        (22, [1.0, 1.0, 0.0]),
    ]
    vectors += [
        (30, [3.0, -4.0]),
        (30, [3.0, -4.0]),
        (None, [3.0, -4.1]),
        (None, [-1.0, 0.0]),
        (31, [2.0]),
    ]
    actual = sorted(
        (tuple(row.values()) for row in rows(linked(spark, vectors))), key=str
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in (*range(12), 22, 31, None)]
    duplicates = [
        (20, 1, 20, True),
        (21, 1, 20, False),
        (30, 2, 30, True),
        (30, 2, 30, True),
        (None, 2, 30, False),
    ]
    assert actual == sorted(singletons + duplicates, key=str)
    assert linked(spark, []).count() == 0


def test_tree_search_finds_cells_of_all_points_within_radius():
    points = np.random.default_rng(2).integers(-20, 20, (300, 4)).astype(np.float32)
    row_indices, cells = embeddings.Tree.fit(points, 32).reach(points, 90)
    candidates = set(zip(row_indices, cells))
    neighbor_pairs = np.argwhere(((points[:, None] - points) ** 2).sum(axis=2) <= 90)
    assert all((left, cells[right]) in candidates for left, right in neighbor_pairs)
    assert len(candidates) < 300 * 32 / 3


def test_job_matches_brute_force(spark, tiny_dir):
    vectors = collect_by_key(
        read_table_rows(tiny_dir, "embeddings"), "vec_id", "embedding"
    )
    expected = brute_force_components(
        np.array([vectors[vec_id] for vec_id in range(len(vectors))])
    )
    assert (
        collect_by_key(
            jobs.dedup_embeddings(spark, tiny_dir),
            "vec_id",
            "n_links",
            "component_id",
            "kept",
        )
        == expected
    )
