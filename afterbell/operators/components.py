"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations grows with the logarithm of a component's size rather than with its
diameter, and no step collects adjacency lists or generates pairs of neighbours.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
)

from afterbell.sources.scratch import checkpoint


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the larger endpoint (`node`) to the smaller (`root`), dropping self-loops and duplicates."""
    oriented = edges.select(
        greatest(*edges.columns).alias("node"), least(*edges.columns).alias("root")
    )
    return oriented.filter(col("node") != col("root")).distinct()


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node to the smallest root of its current root, if there is one."""
    min_roots = _min_root_per_node(edges).withColumnRenamed("node", "root")
    return edges.join(min_roots, "root", "left").select(
        "node", coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its roots to the smallest of those roots."""
    with_min_root = edges.join(_min_root_per_node(edges), "node")
    return _orient_edges(with_min_root.select(explode(array("node", "root")), "lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that each node has exactly one root and that no root has a root of its own."""
    endpoints = edges.unpivot([], ["node", "root"], "role", "name")
    degrees = endpoints.groupBy("name").agg(
        count_if(col("role") == "node").alias("roots"), count("*").alias("edges")
    )
    return degrees.filter((col("roots") > 0) & (col("edges") > 1)).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to `root`, the smallest node in its component.

    Root nodes have no row of their own in the result.
    """
    edges = checkpoint(_orient_edges(edges))
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges
