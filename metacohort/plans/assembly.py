"""Contig-level jobs: ingest, statistics, coverage, the assembly graph, ORFs, read placement and read-level ARGs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metacohort.operators import abundance, contigs as ctg, coverage, graph, hits, mapping, orfs, reads as rd
from metacohort.sources import metrics
from metacohort.sources.tables import Tables


def ingest_contigs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contigs with a clean sequence and the length and coverage fields of their headers."""
    return ctg.ingest_contigs(Tables(spark, tables_dir).contigs)


def ingest_alignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct alignment records with mate, mapped and primary flags and the reference span."""
    return ctg.ingest_alignments(Tables(spark, tables_dir).alignments)


def contig_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sample: contig count, total size, longest, mean and N50 of contigs of at least 300 bases."""
    return ctg.contig_stats(Tables(spark, tables_dir).contigs)


def mapped_read_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sample: distinct alignment records placed on its own contigs."""
    return ctg.mapped_read_count(Tables(spark, tables_dir).alignments)


def contig_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per contig: mean and variance of read depth over its end-trimmed positions, for binning."""
    t = Tables(spark, tables_dir)
    return coverage.contig_coverage(t.contigs, t.alignments)


def contig_overlap_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assembly-graph edges between contig ends that overlap exactly, on either strand."""
    return graph.overlap_graph(Tables(spark, tables_dir).contigs)


def contig_graph_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per contig: the connected group of the assembly graph it belongs to, and its size."""
    return graph.graph_components(Tables(spark, tables_dir).contigs)


def find_orfs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six-frame open reading frames of every contig, translated into proteins."""
    return orfs.find_orfs(Tables(spark, tables_dir).contigs)


def map_reads_to_contigs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per clean read mate: its best ungapped placement on the sample's contigs by shared k-mers."""
    t = Tables(spark, tables_dir)
    return mapping.map_mates(rd.clean_pairs(t.read_pairs, t.alignments), t.contigs)


def arg_read_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sample and resistance gene: reads mapped to its reference, coverage and mapping quality."""
    t = Tables(spark, tables_dir)
    return coverage.arg_read_mapping(t.alignments, t.catalogue)


def read_arg_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resistance genes found from reads, kept above 15% coverage, ranked by coverage then reads."""
    t = Tables(spark, tables_dir)
    return coverage.read_arg_summary(coverage.arg_read_mapping(t.alignments, t.catalogue), t.catalogue)


def arg_load_per_million_reads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resistance calls per sample per million clean reads."""
    t = Tables(spark, tables_dir)
    summary = rd.quality_summary(t.read_pairs, t.alignments).select(
        "sample", F.col("n_reads_after_filtering").alias("clean_reads")
    )
    per_sample = hits.call_args(t.protein_hits, t.catalogue).groupBy("sample").agg(
        F.count(F.lit(1)).alias("n_calls"), F.countDistinct("contig").alias("n_arg_contigs")
    )
    out = summary.join(per_sample, "sample", "left")
    n = F.coalesce(F.col("n_calls"), F.lit(0))
    return out.select(
        "sample", n.alias("n_calls"), F.coalesce(F.col("n_arg_contigs"), F.lit(0)).alias("n_arg_contigs"), "clean_reads",
        F.when(F.col("clean_reads") > 0, n / F.col("clean_reads") * F.lit(1000000.0)).alias("calls_per_million"),
    )


def arg_contig_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sample and drug class: calls and the summed mean depth of the contigs carrying them."""
    t = Tables(spark, tables_dir)
    pairs = abundance.class_calls(hits.call_args(t.protein_hits, t.catalogue), t.catalogue)
    depth = coverage.contig_coverage(t.contigs, t.alignments).select("sample", "contig", "mean_depth")
    return pairs.join(depth, ["sample", "contig"], "left").groupBy("sample", "drug_class").agg(
        F.count(F.lit(1)).alias("calls"), F.sum(F.coalesce(F.col("mean_depth"), F.lit(0.0))).alias("depth_sum")
    )


def run_metrics_from_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sample: read, base, contig and mapped counts as the tools themselves reported them."""
    texts = Tables(spark, tables_dir).tool_files.dropDuplicates(["sample", "tool"])
    of = lambda tool: texts.where(F.col("tool") == tool)
    return metrics.run_metrics(
        metrics.qc_reports(of("read_filter")), metrics.filter_logs(of("human_filter")),
        metrics.assembler_logs(of("assembler")), metrics.count_files(of("mapped_reads")),
    )
