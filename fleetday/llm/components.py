"""Connected components of a graph given as a table of edges.

Alternates two steps until every component is a star around its smallest node:
each node points its larger neighbours at its smallest neighbour, then its
smaller ones.  Both steps are a minimum per node (combined before the shuffle)
and a join, so a node with a huge number of neighbours is never gathered in
one place, and the edge table never grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetday.session import stored


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """One row per node with an edge: ``node`` and ``component``, the smallest node it reaches.

    ``a`` and ``b`` name two columns of one orderable type.  Edges have no
    direction; loops, repeated edges and edges with a null end add nothing.
    """
    links = stored(edges.filter(F.col(a) != F.col(b))
                   .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).distinct(), "edges")
    while not _all_stars(links):
        links = stored(_point_smaller(_point_larger(links)), "edges")
    roots = links.select(F.col("low").alias("node")).distinct()
    return links.select("node", F.col("low").alias("component")).unionByName(
        roots.withColumn("component", F.col("node")))


def _point_larger(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
    least = both.groupBy("node").agg(F.min("low").alias("least")).withColumn("least", F.least("least", "node"))
    larger = links.select(F.col("low").alias("node"), F.col("node").alias("larger"))
    return larger.join(least, "node").select(F.col("larger").alias("node"), F.col("least").alias("low")).distinct()


def _point_smaller(links: DataFrame) -> DataFrame:
    least = links.groupBy("node").agg(F.min("low").alias("least"))
    others = links.join(least, "node").filter(F.col("low") != F.col("least"))
    return (others.select(F.col("low").alias("node"), F.col("least").alias("low"))
            .unionByName(least.select("node", F.col("least").alias("low"))).distinct())


def _all_stars(links: DataFrame) -> bool:
    """Whether every node points at one other node that itself points nowhere."""
    roles = (links.select("node", F.lit(1).alias("points"), F.lit(0).alias("pointed_at"))
             .unionByName(links.select(F.col("low").alias("node"), F.lit(0).alias("points"),
                                       F.lit(1).alias("pointed_at")))
             .groupBy("node").agg(F.sum("points").alias("points"), F.max("pointed_at").alias("pointed_at")))
    return roles.filter("points > 1 or (points = 1 and pointed_at = 1)").isEmpty()
