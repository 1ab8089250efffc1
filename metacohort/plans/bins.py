"""Bin jobs: membership, consolidation, quality, the bin report, MAGs and their exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metacohort.operators import abundance, bins, binning, consolidate, contigs as ctg, coverage, dereplicate, hits, quality_model, reads as rd
from metacohort.sources.tables import Tables


def bin_membership(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contig-to-bin rows of both binners, with binner-prefixed bin names."""
    return bins.bin_membership(Tables(spark, tables_dir).bin_lines)


def summary_from(t: Tables) -> DataFrame:
    """The bin report of a table folder: scores, quality and taxonomy of every bin."""
    return bins.bin_summary(t.bin_scores, t.bin_quality, t.bin_taxonomy)


def bin_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sample and bin: consolidation score, quality estimates and taxonomy (full outer join)."""
    return summary_from(Tables(spark, tables_dir))


def select_mags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bins meeting the completeness and contamination limits: the metagenome-assembled genomes."""
    return bins.select_mags(summary_from(Tables(spark, tables_dir)))


def mag_taxonomy_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each MAG's taxonomy string split into one column per rank."""
    return bins.taxonomy_ranks(bins.select_mags(summary_from(Tables(spark, tables_dir))))


def binner_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of bins from the two binners sharing contigs, with shared contigs, bases and Jaccard index."""
    t = Tables(spark, tables_dir)
    return bins.binner_agreement(bins.bin_membership(t.bin_lines), t.contigs)


def consolidated_from(t: Tables) -> DataFrame:
    """The consolidated, disjoint bins of a table folder."""
    return consolidate.consolidate_bins(bins.bin_membership(t.bin_lines), t.genes, t.contigs)


def consolidate_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A disjoint set of high-scoring bins chosen greedily from both binners' candidates."""
    return consolidated_from(Tables(spark, tables_dir))


def bin_marker_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, N50, GC, gene statistics and marker-based completeness and contamination per consolidated bin."""
    t = Tables(spark, tables_dir)
    return bins.marker_quality(consolidated_from(t), t.contigs, t.genes)


def mag_sequences_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every consolidated bin's contig sequences, flagged as MAG or not; each contig once."""
    t = Tables(spark, tables_dir)
    return bins.route_mag_sequences(consolidated_from(t), t.contigs, bins.select_mags(summary_from(t)))


def mag_resistance_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per MAG and drug class: contigs carrying calls in the class and their calls."""
    t = Tables(spark, tables_dir)
    called = hits.call_args(t.protein_hits, t.catalogue)
    return bins.mag_resistance(
        bins.select_mags(summary_from(t)), consolidated_from(t), abundance.drug_class_abundance(called, t.catalogue)
    )


def assembly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sample: clean reads, assembly statistics, reads mapped back, bins and MAGs."""
    t = Tables(spark, tables_dir)
    summary = summary_from(t)
    return bins.assembly_summary(
        rd.quality_summary(t.read_pairs, t.alignments), ctg.contig_stats(t.contigs),
        ctg.mapped_read_count(t.alignments), summary, bins.select_mags(summary),
    )


def label_propagation_binning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bins from seed labels spread along the assembly graph."""
    t = Tables(spark, tables_dir)
    return binning.label_propagation_bins(t.contigs, t.genes)


def tetranucleotide_binning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bins from links between long contigs close in tetranucleotide composition and depth."""
    t = Tables(spark, tables_dir)
    return binning.tetranucleotide_bins(t.contigs, coverage.contig_coverage(t.contigs, t.alignments))


def learned_bin_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completeness and contamination of every scored bin, predicted from the bins that have a quality report."""
    t = Tables(spark, tables_dir)
    return quality_model.predict_quality(t.bin_scores, t.bin_quality)


def bin_relative_abundance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Depth and relative abundance of every consolidated bin, flagged when it is a MAG."""
    t = Tables(spark, tables_dir)
    return bins.bin_relative_abundance(
        consolidated_from(t), coverage.contig_coverage(t.contigs, t.alignments), bins.select_mags(summary_from(t))
    )


def bin_taxonomy_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bin's taxonomic classification, bacteria and archaea in one table, repeated rows once."""
    return bins.taxonomy_report(Tables(spark, tables_dir).bin_taxonomy)


def dereplicate_mags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every MAG of the cohort with the best MAG of its species-level group, across samples."""
    t = Tables(spark, tables_dir)
    return dereplicate.dereplicate(bins.select_mags(summary_from(t)), consolidated_from(t), t.contigs)
