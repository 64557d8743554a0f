"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import written_once


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``a, b``; a component is named by its smallest node.

    Alternates two steps until every component is a star: each node's larger
    neighbours are linked to its smallest neighbour, then its smaller ones
    are. The minimum per node is combined before the shuffle and written, so a
    hub with very many neighbours meets it in a join of two plain shuffles,
    which adaptive execution can split. The same minima tell whether all
    components are stars. Each round is written to shared storage.
    """
    edges = links.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges = written_once(edges, "component-edges")
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        # In a star, a node with a smaller neighbour has no other one.
        loose = (F.min("v") < F.col("u")) & (F.count("v") > 1)
        lowest = written_once(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"), loose.alias("loose")), "component-lowest")
        if lowest.filter("loose").isEmpty():
            break
        large = both.filter("v > u").join(lowest.drop("loose"), "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(written_once(lowest, "component-lowest"), "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("low").alias("v"))
        edges = written_once(small.filter("u <> v").distinct(), "component-edges")
    centres = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(centres)
