"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never grows,
and the number of iterations is logarithmic in the path length. Each step is an aggregation and a join, so
the nodes of a very large component are never collected in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.joins import join_grouped
from salesmart.sources.scratch import ScratchTable


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``member`` of a two-column edge list to its ``root``, the smallest node in its component.

    Root nodes and nodes that only have self-loops are not returned as members.
    """
    src_col, dst_col = edges.columns
    directed_edges = edges.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    current = ScratchTable(
        directed_edges.filter(F.col("high") != F.col("low")), "links"
    )
    while not _is_star_forest(current.rows):
        current = ScratchTable(
            _small_star(_large_star(current.rows)), "links", supersedes=current
        )
    return current.rows.toDF("member", "root")


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = _smallest_neighbours(edges).toDF("low", "smallest")
    joined = join_grouped(edges, min_neighbours, ["low"], "left")
    return joined.select("high", F.coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its smallest neighbour and reconnect its other smaller neighbours to that one."""
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = join_grouped(edges, _smallest_neighbours(edges), ["high"])
    return joined.select(
        new_high.alias("high"), F.col("smallest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("points_down", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("points_down").alias("points_down"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("points_down") == 1) & (F.col("links") > 1)).isEmpty()
