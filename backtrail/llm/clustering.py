"""k-means on embeddings, using integer arithmetic so results do not depend on partitioning.

The input has a `vec_id` and an `embedding` array. Rows are not deduplicated: each duplicate adds
weight and gets its own output row. Other columns are preserved unless an output column of the same
name overwrites them. Vectors are never shuffled: in each iteration, a task emits one partial sum
per centroid.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    expr,
    floor,
    forall,
    get,
    lit,
    posexplode,
    sha2,
    transform,
)

from backtrail.llm.bisectors import Centroids, CentroidBisectors
from backtrail.sources.scratch import stage

_LONG_MAX = 2**63 - 1

# Vector components per slice, sized so each centroid comparison fits in the CPU cache.
_SLICE_COMPONENTS = 1 << 15


def cluster_vectors(
    vectors: DataFrame,
    dimensions: int,
    num_clusters: int,
    max_iter: int,
    scale: int,
    seed: int,
) -> tuple[DataFrame, Centroids]:
    """Run k-means and return the cluster assignments of valid vectors and the final centroids.

    `embedding` is replaced by `cluster`, `distance`, `cluster_inertia` and `inertia`. With fewer
    than `num_clusters` valid vectors, there is one centroid per vector; with none, the result is
    empty.
    """
    points = stage(quantise(vectors, dimensions, scale).drop("embedding"))
    centroids = refine_centroids(
        points, init_centroids(points, num_clusters, seed), max_iter
    )
    return with_inertia(assign_clusters(points, centroids).drop("point")), centroids


def quantise(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """Add `point`, the embedding quantised as floor(scale * x) and clamped to the int64 range.

    Drop vectors that are null, have the wrong length, or contain null or non-finite components.
    """

    def is_finite(component: Column) -> Column:
        return F.abs(component) < float("inf")

    embedding = col("embedding").cast("array<double>")
    valid_df = vectors.filter(
        (F.size(embedding) == dimensions) & forall(embedding, is_finite)
    )
    return valid_df.withColumn(
        "point", transform(embedding, lambda x: floor(x * scale))
    )


def init_centroids(points: DataFrame, num_clusters: int, seed: int) -> Centroids:
    """Return the first `num_clusters` points, ordered by the SHA-256 of `<seed>:<vec_id>`.

    Null ids sort last, and ties between duplicate ids are broken by `point`.
    """
    sample_key = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256).alias(
        "draw"
    )
    sorted_points = points.select(sample_key, "point").orderBy(
        asc_nulls_last("draw"), "point"
    )
    return [row.point for row in sorted_points.take(num_clusters)]


def refine_centroids(
    points: DataFrame, centroids: Centroids, max_iter: int
) -> Centroids:
    """Iteratively set each centroid to its cluster's floored mean. Empty clusters are unchanged."""
    for _ in range(max_iter if centroids else 0):
        means = _compute_cluster_means(points, centroids)
        new_centroids = [means.get(i, centroid) for i, centroid in enumerate(centroids)]
        if new_centroids == centroids:
            break
        centroids = new_centroids
    return centroids


def assign_clusters(points: DataFrame, centroids: Centroids) -> DataFrame:
    """Add the nearest centroid's index as `cluster` and the squared `distance` to it.

    Ties resolve to the lowest index. If the distance overflows int64 it is null, but the cluster
    assignment is still exact.
    """

    @arrow_udf("cluster int, distance long")
    def find_nearest_centroid(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bisectors = CentroidBisectors(centroids)
        for matrix in _iter_point_matrices(batches, bisectors):
            labels = bisectors.winners(matrix)
            distances = bisectors.distances(matrix, labels)
            clipped = np.minimum(distances, _LONG_MAX).astype(np.int64)
            columns = [pa.array(labels), pa.array(clipped, mask=distances > _LONG_MAX)]
            yield pa.StructArray.from_arrays(columns, ["cluster", "distance"])

    nearest = find_nearest_centroid("point")
    return points.withColumns(
        {"cluster": nearest["cluster"], "distance": nearest["distance"]}
    )


def with_inertia(assignments: DataFrame) -> DataFrame:
    """Add the per-cluster and overall sums of `distance`. Sums that overflow int64 are null."""

    def to_long_or_null(total: int) -> Column:
        return lit(int(total) if total <= _LONG_MAX else None).cast("long")

    assignments = stage(assignments)
    distance = coalesce(col("distance").cast("decimal(38,0)"), expr(str(_LONG_MAX + 1)))
    totals = dict(assignments.groupBy("cluster").agg(F.sum(distance)).collect())
    inertias = array(
        *(to_long_or_null(totals.get(i, 0)) for i in range(max(totals, default=0) + 1))
    )
    return assignments.withColumns(
        {
            "cluster_inertia": get(inertias, "cluster"),
            "inertia": to_long_or_null(sum(totals.values())),
        }
    )


def _compute_cluster_means(
    points: DataFrame, centroids: Centroids
) -> dict[int, list[int]]:
    """Return each non-empty cluster's floored mean. Counts are summed as an extra component."""
    dimensions = len(centroids[0])

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        bisectors = CentroidBisectors(centroids)
        sums = np.zeros((len(centroids), dimensions + 1), object)
        for matrix in _iter_point_matrices(
            (batch["point"] for batch in batches), bisectors
        ):
            labels = bisectors.winners(matrix)
            order = np.argsort(labels)
            clusters, starts, counts = np.unique(
                labels[order], return_index=True, return_counts=True
            )
            sums[clusters] += np.column_stack(
                [np.add.reduceat(matrix[order], starts), counts]
            )
        non_empty = np.flatnonzero(sums[:, dimensions])
        totals = pa.array(sums[non_empty].tolist(), pa.list_(pa.decimal128(38)))
        yield pa.record_batch({"cluster": non_empty, "sums": totals})

    sums = (
        points.select("point")
        .mapInArrow(compute_partial_sums, "cluster long, sums array<decimal(38,0)>")
        .select("cluster", posexplode("sums"))
        .groupBy("cluster", "pos")
        .agg(F.sum("col"))
    )
    totals = {(cluster, pos): int(total) for cluster, pos, total in sums.collect()}
    sizes = {
        cluster: total for (cluster, pos), total in totals.items() if pos == dimensions
    }
    return {
        i: [totals[i, pos] // size for pos in range(dimensions)]
        for i, size in sizes.items()
    }


def _iter_point_matrices(
    batches: Iterator[pa.Array], bisectors: CentroidBisectors
) -> Iterator[np.ndarray]:
    for batch in filter(len, batches):
        points = batch.flatten().to_numpy().reshape(len(batch), -1)
        rows_per_slice = 1 + _SLICE_COMPONENTS // points.shape[1]
        for start in range(0, len(points), rows_per_slice):
            yield bisectors.exact(points[start : start + rows_per_slice])
