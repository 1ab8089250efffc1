"""End-to-end pipelines that write every output of a stage under one folder.

Each pipeline builds its plans once and writes every output folder once.
Re-running a pipeline on the same output folder skips the outputs already
complete, so a run stopped midway resumes without duplicating or losing a
sample's files.  Wide matrices get their feature
columns from the catalogue vocabulary, the only data brought to the driver.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metacohort.operators import abundance, binning, bins as bn, catalogue as cat, consolidate, contigs as ctg, coverage, dereplicate
from metacohort.operators import hits, mapping, orfs, quality_model, reads as rd, taxonomy as tax
from metacohort.plans import assembly, reads, resistance
from metacohort.plans.resistance import labels_from
from metacohort.sources import sinks
from metacohort.sources.tables import SCHEMAS, Tables

# Column headers of the exported reports, in the order the reports show them.
QUALITY_HEADERS = {
    "sample": "sample", "n_reads": "#reads", "n_reads_after_qc": "#reads_afterQC",
    "pct_filtered_by_quality": "%reads_filtered_by_quality", "bp_after_qc": "#bp_afterQC",
    "pct_q30_after_qc": "%Q30_reads_afterQC", "n_human_reads": "#human_reads", "pct_human": "%human",
    "n_reads_after_filtering": "#reads_after_filtering", "pct_filtered_total": "%reads_filtered_total",
}
ASSEMBLY_HEADERS = {
    "sample": "sample", "n_reads_after_filtering": "#reads_after_filtering", "n_contigs": "#contigs",
    "assembly_size": "assembly_size(bp)", "n_assembled_reads": "#assembled_reads",
    "pct_assembled_reads": "%assembled_reads", "longest_contig": "longest_contig(bp)",
    "average_contig_size": "average_contig_size(bp)", "n50": "N50(bp)", "n_bins": "#bins", "n_mags": "#MAGs",
}
ASSEMBLY_COUNTS = ["n_reads_after_filtering", "n_contigs", "assembly_size", "n_assembled_reads", "longest_contig",
                   "average_contig_size", "n50", "n_bins", "n_mags"]
# Where the columns of the bin quality report come from; it leaves the others empty.
BIN_QUALITY_SOURCES = {
    "sample": "sample", "Name": "bin", "Completeness": "completeness", "Contamination": "contamination",
    "Coding_Density": "coding_density", "Contig_N50": "contig_n50", "Average_Gene_Length": "mean_gene_length",
    "Genome_Size": "genome_size", "GC_Content": "gc_content", "Total_Coding_Sequences": "n_genes",
}


class _Outputs:
    """Writes outputs under one folder, skipping those a previous run completed."""

    def __init__(self, spark: SparkSession, out: str):
        self.spark = spark
        self.out = out

    def __call__(self, name: tuple[str, ...], write, *args, **kwargs) -> str:
        path = os.path.join(self.out, *name)
        if not sinks.is_complete(self.spark, path):
            write(*args[:1], path, *args[1:], **kwargs)
        return path


def _renamed(df: DataFrame, headers: dict[str, str]) -> DataFrame:
    return df.select([F.col(c).alias(h) for c, h in headers.items()])


def _empty_for_missing(df: DataFrame, samples: DataFrame, path: str) -> None:
    """Typed empty Parquet tables for samples that have no rows in ``df``."""
    missing = [r.sample for r in samples.join(df.select("sample").distinct(), "sample", "left_anti").collect()]
    empty = df.drop("sample").limit(0)
    for s in missing:
        target = os.path.join(path, f"sample={s}")
        if not sinks.is_complete(df.sparkSession, target):
            empty.write.mode("errorifexists").parquet(target)


def run_resistance(spark: SparkSession, tables_dir: str, out: str) -> None:
    """Called hits per sample, class and gene counts per sample (wide), cohort matrices possible and present."""
    t = Tables(spark, tables_dir)
    put = _Outputs(spark, out)
    called = hits.call_args(t.protein_hits, t.catalogue)
    samples = t.contigs.select("sample").unionByName(t.read_pairs.select("sample")).distinct()
    put(("called_hits",), sinks.write_table, called)
    _empty_for_missing(called, samples, os.path.join(out, "called_hits"))
    counts = abundance.contig_feature_counts(called, t.catalogue)
    vocab = cat.catalogue_vocabulary(t.catalogue).where(F.col("kind").isin("drug_class", "gene")).collect()
    features = {k: sorted(r.value for r in vocab if r.kind == k) for k in ("drug_class", "gene")}
    for kind, folder in (("drug_class", "class_counts"), ("gene", "gene_counts")):
        per_kind = counts.where(F.col("feature_kind") == kind).withColumnRenamed("n_args", "#ARGs")
        put((folder,), sinks.write_wide, per_kind, ["sample", "contig", "#ARGs"], "feature", "hits", features[kind])
    put(("read_args",), sinks.write_table, assembly.read_arg_summary(spark, tables_dir), "csv")
    matrix = abundance.cohort_matrix(labels_from(t), counts)
    put(("cohort_matrix_long",), sinks.write_table, matrix)
    present = abundance.present_features(matrix).collect()
    keys = ["sampleID", "contig", "contig_len", "level", "classification", "#ARGs"]
    for kind, name in (("drug_class", "classes"), ("gene", "genes")):
        per_kind = matrix.where(F.col("feature_kind") == kind).withColumnRenamed("sample", "sampleID").withColumnRenamed(
            "n_args", "#ARGs"
        )
        kept = sorted(r.feature for r in present if r.feature_kind == kind)
        put((f"cohort_{name}_possible",), sinks.write_wide, per_kind, keys, "feature", "hits", features[kind], ())
        put((f"cohort_{name}_present",), sinks.write_wide, per_kind, keys, "feature", "hits", kept, ())


def run_quality(spark: SparkSession, tables_dir: str, out: str) -> None:
    """Quarantine of bad read records, clean reads as gzip FASTQ per sample and mate, and the QC summary."""
    t = Tables(spark, tables_dir)
    put = _Outputs(spark, out)
    put(("quarantine", "read_pairs",), sinks.write_table, rd.invalid_pairs(t.read_pairs))
    put(("read_profiles",), sinks.write_table, reads.read_quality_profiles(spark, tables_dir))
    put(("clean_reads",), sinks.write_fastq_pairs, rd.clean_pairs(t.read_pairs, t.alignments))
    summary = rd.quality_summary(t.read_pairs, t.alignments)
    put(("quality_summary",), sinks.write_sorted_report, _renamed(summary, QUALITY_HEADERS), ["sample"])
    shown = rd.format_summary(summary, rd.COUNT_COLUMNS, [c for c in summary.columns if c.startswith("pct_")])
    put(("quality_summary_display",), sinks.write_sorted_report, _renamed(shown, QUALITY_HEADERS), ["sample"])


def run_assembly(spark: SparkSession, tables_dir: str, out: str) -> None:
    """Contig depth per sample, ORF proteins as gzip FASTA per sample and the assembly summary."""
    t = Tables(spark, tables_dir)
    put = _Outputs(spark, out)
    put(("contig_depth",), sinks.write_table, coverage.contig_coverage(t.contigs, t.alignments))
    clean = rd.clean_pairs(t.read_pairs, t.alignments)
    placed = mapping.as_alignment_records(mapping.map_mates(clean, t.contigs), clean, t.contigs)
    put(("read_placements",), sinks.write_table, placed)
    genes = orfs.find_orfs(t.contigs)
    put(("proteins",), sinks.write_fasta, genes, ["sample"], header="gene", seq="protein")
    summary_bins = bn.bin_summary(t.bin_scores, t.bin_quality, t.bin_taxonomy)
    summary = bn.assembly_summary(
        rd.quality_summary(t.read_pairs, t.alignments), ctg.contig_stats(t.contigs),
        ctg.mapped_read_count(t.alignments), summary_bins, bn.select_mags(summary_bins),
    )
    put(("assembly_summary",), sinks.write_sorted_report, _renamed(summary, ASSEMBLY_HEADERS), ["sample"])
    shown = rd.format_summary(summary, ASSEMBLY_COUNTS, ["pct_assembled_reads"])
    put(("assembly_summary_display",), sinks.write_sorted_report, _renamed(shown, ASSEMBLY_HEADERS), ["sample"])


def run_bins(spark: SparkSession, tables_dir: str, out: str) -> None:
    """Membership per binner, consolidated bins with FASTA per bin (MAG or other), quality, bin and MAG tables."""
    t = Tables(spark, tables_dir)
    put = _Outputs(spark, out)
    membership = bn.bin_membership(t.bin_lines)
    put(("membership",), sinks.write_table, membership.select("sample", "binner", "contig", "bin"),
                      "csv", ("sample", "binner"))
    chosen = consolidate.consolidate_bins(membership, t.genes, t.contigs)
    put(("consolidated",), sinks.write_table, chosen)
    summary = bn.bin_summary(t.bin_scores, t.bin_quality, t.bin_taxonomy)
    mags = bn.select_mags(summary)
    routed = bn.route_mag_sequences(chosen, t.contigs, mags).withColumn(
        "set", F.when(F.col("is_mag"), F.lit("MAG")).otherwise(F.lit("other"))
    )
    put(("bin_sequences",), sinks.write_fasta, routed, ["sample", "set", "bin"])
    groups = dereplicate.dereplicate(mags, chosen, t.contigs)
    put(("mag_groups",), sinks.write_table, groups)
    put(("representatives",), sinks.write_fasta, dereplicate.representatives(groups, chosen, t.contigs), ["sample", "bin"])
    layout = [
        (F.col(BIN_QUALITY_SOURCES[f.name]) if f.name in BIN_QUALITY_SOURCES else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in SCHEMAS["bin_quality"].fields
    ]
    put(("bin_quality",), sinks.write_table, bn.marker_quality(chosen, t.contigs, t.genes).select(layout))
    predicted = quality_model.predict_quality(t.bin_scores, t.bin_quality)
    put(("predicted_quality",), sinks.write_table, predicted)
    put(("predicted_quality_error",), sinks.write_sorted_report, quality_model.held_out_error(predicted, t.bin_quality), ["value"])
    by_composition = binning.tetranucleotide_bins(t.contigs, coverage.contig_coverage(t.contigs, t.alignments))
    put(("composition_bins",), sinks.write_table, by_composition)
    put(("graph_bins",), sinks.write_table, binning.label_propagation_bins(t.contigs, t.genes))
    put(("bin_taxonomy",), sinks.write_table, bn.taxonomy_report(t.bin_taxonomy), "csv")
    put(("bin_summary",), sinks.write_table, summary, "csv")
    put(("mags",), sinks.write_table, mags, "csv")


def run_taxonomy(spark: SparkSession, tables_dir: str, out: str) -> None:
    """Lineages, per-rank abundance of reads and contigs, the chart table and contig labels."""
    t = Tables(spark, tables_dir)
    put = _Outputs(spark, out)
    features = tax.rank_features(t.taxonomy)
    put(("lineage",), sinks.write_table, tax.taxonomy_lineage(t.taxonomy), partition_by=())
    for kind in ("read", "contig"):
        ab = tax.taxon_abundance(tax.distinct_calls(t.taxon_calls, kind), features)
        put((f"{kind}_abundance",), sinks.write_table, ab, partition_by=("sample", "rank"))
    charts = tax.lineage_counts(tax.distinct_calls(t.taxon_calls, "read"), features)
    put(("read_lineage_counts",), sinks.write_table, charts)
    put(("contig_labels",), sinks.write_table, labels_from(t))


def run_reports(spark: SparkSession, tables_dir: str, out: str) -> None:
    """What other tools reported: run metrics, and a model-based tool's resistance genes of assemblies and of MAGs."""
    put = _Outputs(spark, out)
    put(("run_metrics",), sinks.write_sorted_report, assembly.run_metrics_from_logs(spark, tables_dir), ["sample"])
    put(("assembly_args",), sinks.write_table, resistance.assembly_arg_summary(spark, tables_dir), "csv")
    put(("mag_args",), sinks.write_table, resistance.mag_arg_summary(spark, tables_dir), "csv")


PIPELINES = {
    "quality": run_quality, "assembly": run_assembly, "bins": run_bins,
    "taxonomy": run_taxonomy, "resistance": run_resistance, "reports": run_reports,
}
