"""Connected components by contracting edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metacohort.sources.scratch import materialize


def connected(edges: DataFrame) -> DataFrame:
    """The component of every node in ``edges`` (``u``, ``v``), named by its smallest node: ``node``, ``component``.

    Each round maps every node to the first of itself and its neighbours in a
    random order, and the edges with it; edges that become loops are done.  The
    random order makes the edges shrink by a constant factor a round whatever
    the graph looks like, and ends only when none is left.
    """
    rank = lambda c: F.struct(F.xxhash64(c).alias("r"), F.col(c).alias("n"))
    links = materialize(edges.select("u", "v").where("u != v").distinct(), "edges")
    nodes = links.select(F.col("u").alias("node")).union(links.select("v")).distinct()
    names = nodes.withColumn("label", F.col("node"))
    while not links.isEmpty():
        both = links.union(links.select("v", "u"))
        first = both.groupBy("u").agg(F.min(rank("v")).alias("m")).select(
            F.col("u").alias("label"), F.when(F.col("m") < rank("u"), F.col("m.n")).otherwise(F.col("u")).alias("next")
        )
        first = materialize(first, "labels")
        names = materialize(names.join(first, "label", "left").select("node", F.coalesce("next", "label").alias("label")), "names")
        u = first.select(F.col("label").alias("u"), F.col("next").alias("nu"))
        v = first.select(F.col("label").alias("v"), F.col("next").alias("nv"))
        moved = links.join(u, "u").join(v, "v").where("nu != nv")
        links = materialize(moved.select(F.col("nu").alias("u"), F.col("nv").alias("v")).distinct(), "edges")
    smallest = names.groupBy("label").agg(F.min("node").alias("component"))
    return names.join(smallest, "label").select("node", "component")
