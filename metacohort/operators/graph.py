"""Assembly graph: exact end overlaps between contigs and their connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metacohort.functions.components import connected
from metacohort.functions.seq import revcomp


def contig_ends(contigs: DataFrame) -> DataFrame:
    """Per contig and orientation: overlap length ``o`` (from the ``k<o>_`` name) and its first and last ``o`` bases."""
    ctg = contigs.dropDuplicates(["sample", "contig"]).select(
        "sample", "contig", "seq", F.regexp_extract("contig", r"^k(\d+)", 1).alias("_o")
    ).where(F.col("_o") != "").withColumn("o", F.col("_o").cast("int")).where(F.length("seq") >= F.col("o"))
    L = F.length("seq")
    head = F.col("seq").substr(F.lit(1), F.col("o"))
    tail = F.col("seq").substr(L - F.col("o") + 1, F.col("o"))
    plus = F.struct(F.lit("+").alias("strand"), head.alias("head"), tail.alias("tail"))
    minus = F.struct(F.lit("-").alias("strand"), revcomp(tail).alias("head"), revcomp(head).alias("tail"))
    return ctg.select("sample", "contig", "o", F.inline(F.array(plus, minus)))


def overlap_graph(contigs: DataFrame) -> DataFrame:
    """Edges ``(src, src_strand) -> (dst, dst_strand)`` where src's last ``o`` bases equal dst's first ``o``.

    An equi-join of end strings within a sample: it emits exactly the edges.
    """
    ends = contig_ends(contigs)
    src = ends.select("sample", "o", F.col("contig").alias("src"), F.col("strand").alias("src_strand"), F.col("tail").alias("_end"))
    dst = ends.select("sample", "o", F.col("contig").alias("dst"), F.col("strand").alias("dst_strand"), F.col("head").alias("_end"))
    return src.join(dst, ["sample", "o", "_end"]).select("sample", "src", "src_strand", "dst", "dst_strand").distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every ``(sample, node)`` with the smallest node name of its connected component.

    Nodes that appear only in ``edges`` are labelled too.  Isolated nodes take
    no part in the search.
    """
    end = lambda c: F.struct("sample", F.col(c).alias("node"))
    linked = connected(edges.select(end("u").alias("u"), end("v").alias("v"))).select(
        "node.sample", "node.node", F.col("component.node").alias("label")
    )
    known = nodes.select("sample", "node").union(edges.select("sample", "u")).distinct()
    alone = known.join(linked, ["sample", "node"], "left_anti").withColumn("label", F.col("node"))
    return linked.unionByName(alone)


def graph_components(contigs: DataFrame) -> DataFrame:
    """Per contig: its component's smallest contig name and the component size."""
    nodes = contigs.select("sample", F.col("contig").alias("node"))
    edges = overlap_graph(contigs).select("sample", F.col("src").alias("u"), F.col("dst").alias("v"))
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("sample", "label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, ["sample", "label"]).select(
        "sample", F.col("node").alias("contig"), F.col("label").alias("component"), "size"
    )
