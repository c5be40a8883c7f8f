"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guestlex.llm.tasks import settle
from guestlex.operators.layout import join_skewed


def find_connected_components(pairs: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in the two-column edge list ``pairs`` to its ``root``, the smallest node in its component.

    Converges in a logarithmic number of steps, even for long chains. A node's neighbours are never
    collected, only reduced to their minimum, so high-degree nodes do not create large groups.
    """
    edges = pairs.select(
        F.greatest(*pairs.columns).alias("node"), F.least(*pairs.columns).alias("root")
    )
    edges = settle(edges.filter(F.col("node") != F.col("root")).distinct())
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one root and no root has a root of its own."""
    endpoints = edges.select("node").union(edges.select("root").distinct())
    return endpoints.groupBy("node").count().filter("count > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge from its root to that root's smallest neighbour, if it is smaller."""
    joined = join_skewed(
        edges,
        _min_root_per_node(edges).toDF("root", "lowest"),
        ["root"],
        by="node",
        how="left",
    )
    return settle(joined.select("node", F.coalesce("lowest", "root").alias("root")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its other roots to its smallest root."""
    min_roots = _min_root_per_node(edges)
    other_roots = join_skewed(edges, min_roots, ["node"], by="root").filter(
        F.col("root") != F.col("lowest")
    )
    return settle(
        min_roots.union(other_roots.select("root", "lowest"))
        .toDF("node", "root")
        .distinct()
    )


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return settle(edges.groupBy("node").agg(F.min("root").alias("lowest")))
