"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of iterations grows
with the logarithm of a component's size, not with its diameter. Each step is an aggregation joined back to
the edges, so a high-degree node is split across tasks like any other hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from foliomill.operators.groups import join_lookup, broadcast_if_small


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``root``, the smallest node in its component.

    Root nodes have no row of their own in the result.
    """
    endpoints = edges.columns
    graph = edges.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("root")
    )
    graph = broadcast_if_small(graph.filter(col("node") != col("root")).distinct())
    while not _is_star_forest(graph):
        graph = broadcast_if_small(_small_star(_large_star(graph)))
    return graph


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour. Edges always point to the smaller node."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("node", "root")
    return join_lookup(edges, min_neighbours, ["root"], "left").select(
        "node", coalesce("smallest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = when(col("root") == col("smallest"), col("node")).otherwise(
        col("root")
    )
    joined = join_lookup(edges, _get_min_neighbours(edges), ["node"])
    return joined.select(
        source_node.alias("node"), col("smallest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("points", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), count("*").alias("links")
    )
    return degrees.filter((col("points") == 1) & (col("links") > 1)).isEmpty()
