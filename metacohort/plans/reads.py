"""Read-level jobs: ingest, trimming, filtering, host removal, QC statistics and the quality summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metacohort.operators import host, reads as rd
from metacohort.sources.tables import Tables

PERCENT_COLUMNS = ["pct_filtered_by_quality", "pct_q30_after_qc", "pct_human", "pct_filtered_total"]


def ingest_read_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct valid read pairs; invalid records are left out."""
    return rd.valid_pairs(Tables(spark, tables_dir).read_pairs)


def trim_adapters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid pairs with the 3' adapter and what follows cut from both mates."""
    return rd.trim_adapters(rd.valid_pairs(Tables(spark, tables_dir).read_pairs))


def filter_read_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trimmed pairs whose both mates pass the length, base-quality and unknown-base limits."""
    return rd.filter_read_pairs(rd.trim_adapters(rd.valid_pairs(Tables(spark, tables_dir).read_pairs)))


def read_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sample: mates, bases and Q30 rate before and after filtering, and the surviving share."""
    return rd.read_stats(Tables(spark, tables_dir).read_pairs)


def host_free_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs whose both mates stayed unmapped against the human reference."""
    return rd.host_free_pairs(Tables(spark, tables_dir).alignments)


def clean_reads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean pairs: valid, trimmed, passing the filter and free of human reads."""
    t = Tables(spark, tables_dir)
    return rd.clean_pairs(t.read_pairs, t.alignments)


def quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sample: the read-loss funnel through quality filtering and human-read removal."""
    t = Tables(spark, tables_dir)
    return rd.quality_summary(t.read_pairs, t.alignments)


def formatted_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality summary as display text."""
    return rd.format_summary(quality_summary(spark, tables_dir), rd.COUNT_COLUMNS, PERCENT_COLUMNS)


def read_quality_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sample, mate and read position: quality, unknown-base share and adapter content."""
    return rd.read_quality_profiles(Tables(spark, tables_dir).read_pairs)


def overrepresented_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sample and mate: read sequences making up more than 0.1% of reads."""
    return rd.overrepresented_sequences(Tables(spark, tables_dir).read_pairs)


def approx_duplicate_read_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sample: read pairs and an estimate of their distinct sequence combinations."""
    return rd.approx_duplicate_share(Tables(spark, tables_dir).read_pairs)


def read_mean_quality_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sample and mate: reads at each whole-number mean base quality."""
    return rd.mean_quality_histogram(Tables(spark, tables_dir).read_pairs)


def remove_host_reads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid pairs that share too few k-mers with the host genomes: first a non-human host, then human."""
    t = Tables(spark, tables_dir)
    genomes = [t.reference_sequences.where(F.col("collection") == name) for name in ("host", "human")]
    return host.remove_host_reads(rd.valid_pairs(t.read_pairs), genomes)
