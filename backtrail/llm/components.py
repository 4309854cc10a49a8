"""Connected components of a document graph, using star contraction (Kiveris et al. 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from backtrail.scaling.joins import lookup_join
from backtrail.sources.scratch import ensure_row_bound, inherit_row_bound


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each id to the minimum id in its component, given edges from `high` to `low` ids.

    The result has the same two columns, with no row for the minimum id itself. The number of
    iterations is logarithmic in component size, and the edge count never increases.
    """
    edges, _ = ensure_row_bound(edges.select("high", "low").distinct())
    while not _is_star_forest(edges):
        large_star_edges, _ = ensure_row_bound(_large_star(edges))
        edges, _ = ensure_row_bound(_small_star(large_star_edges))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every vertex with an edge to a lower id has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "id"))
    degrees = endpoints.groupBy("id").agg(
        count("*").alias("links"), F.max("is_high").alias("is_high")
    )
    return degrees.filter("is_high = 1 AND links > 1").count() == 0


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    min_neighbours = edges.groupBy(col("high").alias(join_key)).agg(
        F.min("low").alias("lowest")
    )
    return inherit_row_bound(edges, min_neighbours)


def _large_star(edges: DataFrame) -> DataFrame:
    joined = lookup_join(edges, _min_neighbours(edges, "low"), ["low"], "left")
    return joined.select("high", coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    joined = lookup_join(edges, _min_neighbours(edges, "high"), ["high"])
    return joined.select(new_high.alias("high"), col("lowest").alias("low")).distinct()
