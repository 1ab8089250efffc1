"""Resistance genes on mobile genetic elements: plasmids, viruses and proviruses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What the element finder appends to a contig's name for a provirus inside it: its first and last base.
PROVIRUS = r"^(.*)\|provirus_(\d+)_(\d+)$"


def mobile_elements(plasmids: DataFrame, viruses: DataFrame) -> DataFrame:
    """``sample``, ``kind``, ``element``, ``contig``, ``first`` and ``last`` base of every element.

    Both inputs are summaries with ``sample``, ``seq_name`` and ``length``; an
    element covers its whole contig unless its name says that it is a provirus.
    """
    name = F.col("seq_name")
    both = plasmids.select("sample", F.lit("plasmid").alias("kind"), name, "length").unionByName(
        viruses.select("sample", F.when(name.rlike(PROVIRUS), "provirus").otherwise("virus").alias("kind"), name, "length")
    )
    part = lambda group: F.regexp_extract(name, PROVIRUS, group)
    inside = F.col("kind") == "provirus"
    return both.distinct().select(
        "sample", "kind", name.alias("element"), F.when(inside, part(1)).otherwise(name).alias("contig"),
        F.when(inside, part(2).try_cast("long")).otherwise(F.lit(1)).alias("first"),
        F.when(inside, part(3).try_cast("long")).otherwise(F.col("length")).alias("last"),
    )


def genes_on_elements(calls: DataFrame, genes: DataFrame, elements: DataFrame) -> DataFrame:
    """Resistance calls whose gene lies wholly within an element, with that element; one row per call and element."""
    places = genes.dropDuplicates(["sample", "gene"]).select("sample", F.col("gene").alias("query"), "contig", "start", "end")
    placed = calls.select("sample", "query", "ARO_ID", "ARO_name", "classes").join(places, ["sample", "query"])
    return placed.join(elements, ["sample", "contig"]).where("start >= first AND end <= last").select(
        "sample", "query", "kind", "element", "contig", "ARO_ID", "ARO_name", "classes"
    )
