"""Tests for integer k-means against a brute-force reference implementation."""

import hashlib
import math
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from backtrail.llm.bisectors import CentroidBisectors
from backtrail.llm.clustering import cluster_vectors
from tests.compare import sort_rows, collect_sorted_rows

RESULT_COLUMNS = ("vec_id", "cluster", "distance", "cluster_inertia", "inertia")


def nearest_centroid(point, centroids):
    return min(
        (sum((a - b) ** 2 for a, b in zip(point, c)), n)
        for n, c in enumerate(centroids)
    )


def reference_k_means(vectors, dimensions, num_clusters, iterations):
    def sampling_key(row):
        return (
            row[0] is None,
            hashlib.sha256(f"2:{row[0]}".encode()).hexdigest(),
            row[1],
        )

    def to_long_or_null(value):
        return value if value < 2**63 else None

    valid_points = [
        (vec_id, [math.floor(256 * x) for x in vector])
        for vec_id, vector in vectors
        if vector and len(vector) == dimensions and all(x is not None for x in vector)
        if all(map(math.isfinite, vector))
    ]
    centroids = [
        point for _, point in sorted(valid_points, key=sampling_key)[:num_clusters]
    ]
    for _ in range(iterations):
        members = [[] for _ in centroids]
        for _, point in valid_points:
            members[nearest_centroid(point, centroids)[1]].append(point)
        means = (
            [sum(values) // len(points) for values in zip(*points)]
            for points in members
        )
        centroids = [mean or old for mean, old in zip(means, centroids)]
    assigned = [
        (vec_id, *nearest_centroid(point, centroids)) for vec_id, point in valid_points
    ]
    inertias = [
        sum(d for _, d, cluster in assigned if cluster == n)
        for n in range(len(centroids))
    ]
    rows = [
        (i, n, *map(to_long_or_null, (d, inertias[n], sum(inertias))))
        for i, d, n in assigned
    ]
    return sort_rows(rows), centroids


@pytest.fixture(scope="module")
def check(spark):
    def assert_matches_reference(
        vectors, dimensions, num_clusters, iterations=3, **extra_columns
    ):
        ids, embeddings = zip(*vectors) if vectors else ((), ())
        columns = {
            "vec_id": pa.array(ids, pa.int64()),
            "embedding": pa.array(embeddings, pa.list_(pa.float64())),
            **{
                name: pa.repeat(value, len(ids))
                for name, value in extra_columns.items()
            },
        }
        df = spark.createDataFrame(pa.table(columns)).repartition(3)
        assigned, centroids = cluster_vectors(
            df, dimensions, num_clusters, iterations, 256, seed=2
        )
        expected = reference_k_means(vectors, dimensions, num_clusters, iterations)
        assert (collect_sorted_rows(assigned, *RESULT_COLUMNS), centroids) == expected
        return assigned

    return assert_matches_reference


@pytest.mark.parametrize("largest", [2, 2**29, 2**30, 2**62])
@given(data=st.data())
def test_bisectors_find_nearest_centroid_and_break_ties_by_lowest_index(largest, data):
    vectors = st.lists(
        st.tuples(*[st.integers(-largest, largest)] * 3), min_size=1, max_size=9
    )
    centroids = data.draw(vectors)
    points = data.draw(vectors)
    bisectors = CentroidBisectors(centroids)
    rows = bisectors.exact(np.array(points))
    labels = bisectors.winners(rows)
    actual = zip(bisectors.distances(rows, labels).tolist(), labels.tolist())
    assert list(actual) == [nearest_centroid(point, centroids) for point in points]


def test_k_means_iterations_floor_negative_means(check):
    rng = random.Random(1)
    check(
        [(n, [rng.gauss(n % 4 - 2, 1) for _ in range(8)]) for n in range(400)], 8, 7, 5
    )


def test_handles_invalid_vectors_duplicate_rows_and_column_name_collisions(check):
    invalid = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [None, 1.0],
        [math.nan, 0.0],
        [0.0, -math.inf],
    ]
    valid = [(7, [0.5, 0.5])] * 3 + [
        (7, [-0.001, -0.0]),
        (None, [3.0, 1.0]),
        (-9, [0.5, 0.5]),
    ]
    assigned = check(
        [*enumerate(invalid), *valid], 2, 40, cluster="own", point=1, note="kept"
    )
    assert sorted(assigned.columns) == sorted([*RESULT_COLUMNS, "note"])


def test_overflow_gives_exact_cluster_and_null_distance(check):
    large_vectors = [
        (n, [sign * 2.0**45 + n * 2.0**30, 1.0]) for n in range(6) for sign in (1, -1)
    ]
    assigned = check([*large_vectors, (20, [0.0, 0.0])], 2, 3)
    assert collect_sorted_rows(assigned.select("inertia").distinct()) == [(None,)]


@pytest.mark.parametrize("vectors", [[], [(1, None)]])
def test_returns_no_rows_without_valid_vectors(check, vectors):
    check(vectors, 2, 3)
