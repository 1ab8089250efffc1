"""The resistance catalogue: one row per ARO id, and the vocabulary of matrix features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CATALOGUE_COLUMNS = ["aro_id", "ARO_name", "classes", "antibiotics", "gene_family", "resistance_mechanism", "ref_length"]


def trimmed_pieces(text: Column) -> Column:
    """Split on ``;``, trim white space from each piece, drop empty pieces; NULL text gives an empty list."""
    pieces = F.transform(F.split(F.coalesce(text, F.lit("")), ";"), lambda p: F.regexp_replace(p, r"^\s+|\s+$", ""))
    return F.filter(pieces, lambda p: p != F.lit(""))


def ingest_catalogue(catalogue: DataFrame) -> DataFrame:
    """One row per ``aro_id`` with ``class_list`` and ``antibiotic_list``; ids stay text."""
    return catalogue.select(
        *CATALOGUE_COLUMNS,
        trimmed_pieces(F.col("classes")).alias("class_list"),
        trimmed_pieces(F.col("antibiotics")).alias("antibiotic_list"),
    )


def _exact_pieces(text: Column) -> Column:
    """Pieces of ``text`` split on exactly ``'; '``, untrimmed, empty ones dropped."""
    return F.filter(F.split(text, "; "), lambda p: p != F.lit(""))


def catalogue_vocabulary(catalogue: DataFrame) -> DataFrame:
    """Distinct ``(kind, value)`` over drug classes, gene names and antibiotics; comparison is exact."""
    classes = catalogue.where(F.col("classes").isNotNull()).select(
        F.lit("drug_class").alias("kind"), F.explode(_exact_pieces(F.col("classes"))).alias("value")
    )
    genes = catalogue.where(F.col("ARO_name").isNotNull()).select(F.lit("gene").alias("kind"), F.col("ARO_name").alias("value"))
    antibiotics = catalogue.where(F.col("antibiotics").isNotNull()).select(
        F.lit("antibiotic").alias("kind"), F.explode(_exact_pieces(F.col("antibiotics"))).alias("value")
    )
    return classes.unionByName(genes).unionByName(antibiotics).distinct()


def counted_classes(catalogue: DataFrame) -> DataFrame:
    """Per ARO id, the distinct drug classes a call on it counts for.

    A call's classes are its catalogue classes split on ``;`` and trimmed; a
    piece counts only when it equals a vocabulary class exactly.  Built on the
    catalogue alone, so it is a dimension as small as the catalogue.
    """
    vocab = catalogue_vocabulary(catalogue).where(F.col("kind") == "drug_class").select(F.col("value").alias("drug_class"))
    pieces = catalogue.select("aro_id", F.explode(F.array_distinct(trimmed_pieces(F.col("classes")))).alias("drug_class"))
    return pieces.join(vocab, "drug_class", "left_semi")
