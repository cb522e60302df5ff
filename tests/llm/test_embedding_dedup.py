from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from doseflow.llm.embedding_dedup import (
    CrossPolytopeIndex,
    hadamard_transform,
    cluster_near_duplicate_vectors,
)
from doseflow.llm.queries import embedding_duplicates
from tests.builders import create_dataframe
from tests.comparing import assert_rows_equal, collect_tuples
from tests.llm.corpus import (
    find_component_min_ids,
    read_table_rows,
    with_conflicting_columns,
)

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def sample_vectors_at_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """For each unit vector, sample a random unit vector with exactly this cosine similarity."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + (1 - cosine**2) ** 0.5 * orthogonal


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    ids = [row[0] for row in rows]
    labels = np.array([row[2] for row in rows])
    unit_vectors = l2_normalize(np.array([row[1] for row in rows], float))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    cluster_ids = find_component_min_ids(ids, zip(*np.nonzero(adjacency)))
    return [
        (i, int(n) - 1, c, i == c)
        for i, n, c in zip(ids, adjacency.sum(axis=1), cluster_ids)
    ]


def test_hadamard_transform_matches_matrix_multiplication():
    matrix = (
        np.array([[(-1) ** (i & j).bit_count() for j in range(16)] for i in range(16)])
        / 4
    )
    values = np.random.default_rng(0).normal(size=(16, 3))
    assert np.allclose(hadamard_transform(values), matrix @ values)


@pytest.mark.parametrize("dimensions", [3, 64, 200])
def test_pairs_at_threshold_collide_and_multiprobe_increases_collision_rate(dimensions):
    rng = np.random.default_rng(dimensions)
    vectors = l2_normalize(rng.normal(size=(600, dimensions)))
    left_buckets, right_buckets = (
        CrossPolytopeIndex().buckets(pa.array(list(side)))
        for side in (vectors, sample_vectors_at_cosine(vectors, 0.98, rng))
    )
    collisions = (
        (left_buckets[..., :1] == right_buckets)
        | (left_buckets == right_buckets[..., :1])
    ).any(axis=2)
    assert collisions.any(axis=1).mean() >= 0.99
    assert (
        collisions.mean() > 1.5 * (left_buckets[..., 0] == right_buckets[..., 0]).mean()
    )


def test_matches_brute_force_on_sample_data(spark, sample_dir):
    expected = brute_force_dedup(read_table_rows(sample_dir, "embeddings"))
    assert_rows_equal(embedding_duplicates(spark, sample_dir), expected)


def test_skewed_bucket_counts_each_pair_once(spark, no_broadcast):
    rng = np.random.default_rng(5)
    centres = l2_normalize(rng.normal(size=(100, 32)))
    dense_cluster = sample_vectors_at_cosine(
        np.repeat(centres[:1], 150, axis=0), 0.996, rng
    )
    groups = [
        centres,
        dense_cluster,
        dense_cluster[:20],
        3 * centres[1:9],
        sample_vectors_at_cosine(centres[10:], 0.9799, rng),
    ]
    rows = [
        (n, vector.tolist(), int(n == 130))
        for n, vector in enumerate(np.vstack(groups))
    ]
    result_df = cluster_near_duplicate_vectors(
        create_dataframe(spark, rows, EMBEDDINGS_SCHEMA).repartition(4), lane_size=40
    )
    assert_rows_equal(result_df, brute_force_dedup(rows))


def test_recall_just_above_the_threshold(spark):
    rng = np.random.default_rng(6)
    chain = [l2_normalize(rng.normal(size=(300, 64)))]
    for _ in range(2):
        chain.append(sample_vectors_at_cosine(chain[-1], 0.9801, rng))
    rows = [(n, vector.tolist(), 0) for n, vector in enumerate(np.vstack(chain))]
    actual = sorted(
        collect_tuples(
            cluster_near_duplicate_vectors(
                create_dataframe(spark, rows, EMBEDDINGS_SCHEMA)
            )
        )
    )
    expected = brute_force_dedup(rows)
    assert all(
        row[1] <= expected_row[1]
        for row, expected_row in zip(actual, expected, strict=True)
    )
    assert (
        np.mean([row == expected_row for row, expected_row in zip(actual, expected)])
        >= 0.99
    )


def test_invalid_vectors_stay_unmatched_and_duplicates_cluster_together(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [inf, 1.0]]
    singletons = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    singletons += [
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
        (22, [1.0, 1.0, 0.0], 1),
    ]
    duplicates = [
        (31, [1e300] * 2, 1),
        (30, [1.0] * 2, 1),
        (30, [1.0] * 2, 1),
        (None, [1e-300] * 2, 1),
    ]
    vectors_df = with_conflicting_columns(
        create_dataframe(
            spark, [*singletons, *duplicates, (None, None, None)], EMBEDDINGS_SCHEMA
        )
    )
    expected = [(row[0], 0, row[0], True) for row in [*singletons, (None,)]]
    expected += [(row[0], 3, 30, row[0] == 30) for row in duplicates]
    assert_rows_equal(cluster_near_duplicate_vectors(vectors_df), expected)


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicate_vectors(
        create_dataframe(spark, [], EMBEDDINGS_SCHEMA)
    ).isEmpty()
