"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintra.llm.tables import stored


def state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest id reachable from each node of ``edges`` (u, v): rows (id, component).

    Nodes that are the smallest of their component are left out.  Every round
    hangs each node's neighbours under the smallest one, first the larger
    neighbours and then the smaller, so the number of rounds grows with the
    logarithm of the nodes.
    """
    edges = stored(edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                   .distinct(), "edges")
    before, now = None, state(edges)
    while now != before:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        hung = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        hung = stored(hung, "edges")
        least = hung.groupBy("u").agg(F.min("v").alias("v"))
        moved = (hung.join(least.withColumnRenamed("v", "m"), "u").where("v <> m")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")))
        edges = stored(least.union(moved).distinct(), "edges")
        before, now = now, state(edges)
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
