"""Taxonomic calls for reads and contigs by translated k-mers and the lowest common ancestor.

Sequences are translated in six frames; their amino-acid k-mers (stops and
unknown residues excluded), packed into numbers, are equi-joined with those of
reference proteins labelled with taxids; a filter drops most others before they
are shuffled.  For each sequence the taxa sharing the most
distinct k-mers win, and the call is their lowest common ancestor: the
deepest node on which all their root-to-node lineages agree, found by
aggregation, so a k-mer shared by many taxa never gathers them in one row.  Sequences with
no shared k-mer are unclassified (``U``, taxid 0).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metacohort.functions.filters import number_filter
from metacohort.functions.peptides import peptide_kmers
from metacohort.functions.seq import six_frame_translations
from metacohort.sources.scratch import materialize

K = 12


def reference_index(reference: DataFrame, k: int = K) -> DataFrame:
    """Distinct ``(kmer, taxid)`` of reference proteins ``(protein, taxid)``."""
    return peptide_kmers(reference, "protein", k, ["taxid"]).select("kmer", "taxid").distinct()


def classify(seqs: DataFrame, index: DataFrame, lineages: DataFrame, k: int = K) -> DataFrame:
    """Call every ``(sample, seq_kind, seq_id)`` of ``seqs`` (one row per DNA string, mates as two rows).

    ``lineages`` holds ``(taxid, lineage)`` with lineage from the root down.
    Output: ``sample, seq_kind, status, seq_id, taxid, score`` (score = shared k-mers of the winners).
    """
    keys = ["sample", "seq_kind", "seq_id"]
    frames = seqs.select(*keys, F.concat_ws("*", six_frame_translations(F.col("dna"))).alias("aa"))
    index = materialize(index, "taxon_kmers")
    kmers = peptide_kmers(frames, "aa", k, keys, number_filter(index, "kmer")).drop("pos")
    # k-mers that a sequence repeats count once; few are left to compare after the join
    # k-mers take many times the room of the proteins that Spark knows the size of, so they are never broadcast
    found = kmers.join(index.hint("merge"), "kmer").select(*keys, "taxid", "kmer").distinct()
    shared = found.groupBy(*keys, "taxid").agg(F.count(F.lit(1)).alias("score"))
    best = shared.withColumn("_top", F.max("score").over(Window.partitionBy(*keys))).where(F.col("score") == F.col("_top"))
    with_lineage = best.join(lineages.select("taxid", "lineage").where(F.col("lineage").isNotNull()), "taxid")
    with_lineage = materialize(with_lineage, "best_taxa")
    # The LCA without gathering the tied lineages: at each depth, count the tied lineages reaching it and
    # check they agree on the node there; agreement runs from the root down, so the deepest such depth is the LCA.
    tied = with_lineage.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.max("score").alias("score"))
    nodes = with_lineage.select(*keys, F.posexplode("lineage").alias("_d", "_node"))
    per_depth = nodes.groupBy(*keys, "_d").agg(
        F.count(F.lit(1)).alias("_c"), F.min("_node").alias("_lo"), F.max("_node").alias("_hi")
    )
    agreed = per_depth.join(tied, keys).where((F.col("_c") == F.col("_n")) & (F.col("_lo") == F.col("_hi")))
    called = agreed.groupBy(*keys).agg(F.max_by("_lo", "_d").alias("taxid"), F.max("score").alias("score"))
    all_seqs = seqs.select(*keys).distinct()
    out = all_seqs.join(called, keys, "left")
    return out.select(
        "sample", "seq_kind", F.when(F.col("taxid").isNotNull(), F.lit("C")).otherwise(F.lit("U")).alias("status"),
        "seq_id", F.coalesce(F.col("taxid"), F.lit(0).cast("long")).alias("taxid"), F.col("score").cast("long").alias("score"),
    )
