"""Assembled contigs: header fields, assembly statistics and alignment counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metacohort.functions.sam import UNMAPPED, has_none

MIN_CONTIG_LEN = 300


def header_lengths(contigs: DataFrame) -> DataFrame:
    """Per contig header: the name after ``>`` and the length from the first ``len=<digits>``; others skipped."""
    name = F.regexp_extract("header", r"^>(\S+)", 1)
    length = F.regexp_extract("header", r"len=(\d+)", 1)
    return (
        contigs.select("sample", name.alias("contig"), length.alias("_len"))
        .where((F.col("contig") != "") & (F.col("_len") != ""))
        .select("sample", "contig", F.col("_len").cast("long").alias("contig_len"))
        .dropDuplicates(["sample", "contig"])
    )


def ingest_contigs(contigs: DataFrame) -> DataFrame:
    """Contigs with a clean sequence (``A C G T N`` only), header fields parsed; others set aside."""
    header = F.regexp_replace("header", r"\s+$", "")
    header_len = F.regexp_extract(header, r"len=(\d+)", 1)
    multi = F.regexp_extract(header, r"multi=([0-9]*\.?[0-9]+(?:[eE][-+]?[0-9]+)?)", 1)
    return (
        contigs.where(F.col("seq").rlike(r"^[ACGTN]*\z"))
        .dropDuplicates(["sample", "contig"])
        .select(
            "sample", "contig",
            F.length("seq").cast("long").alias("seq_len"),
            F.when(header_len != "", header_len.cast("long")).alias("header_len"),
            F.when(multi != "", multi.cast("double")).alias("multi"),
            "seq",
        )
    )


def n50_by(lengths: DataFrame, keys: list[str], length_col: str = "length") -> DataFrame:
    """N50 per group of ``keys``: the length at which the descending running total first reaches half the total.

    Works on a length histogram, ``(keys, length) -> count``, so a group's
    sort is bounded by its number of distinct lengths, not its number of
    contigs; a sample holding a third of all contigs is no harder than any.
    """
    hist = lengths.groupBy(*keys, F.col(length_col).alias("_l")).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*keys).orderBy(F.col("_l").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*keys)
    running = hist.withColumn("_cum", F.sum(F.col("_l") * F.col("_c")).over(w)).withColumn(
        "_total", F.sum(F.col("_l") * F.col("_c")).over(whole)
    )
    return running.where(F.col("_cum") * 2 >= F.col("_total")).groupBy(*keys).agg(F.max("_l").alias("n50"))


def contig_stats(contigs: DataFrame, min_len: int = MIN_CONTIG_LEN) -> DataFrame:
    """Per sample, contigs of at least ``min_len``: count, total, longest, floor mean and N50."""
    lengths = contigs.select("sample", F.length("seq").cast("long").alias("length")).where(F.col("length") >= min_len)
    basic = lengths.groupBy("sample").agg(
        F.count(F.lit(1)).alias("n_contigs"),
        F.sum("length").cast("long").alias("total_length"),
        F.max("length").alias("longest"),
    )
    basic = basic.withColumn("average", F.floor(F.col("total_length") / F.col("n_contigs")).cast("long"))
    return basic.join(n50_by(lengths, ["sample"]), "sample").select(
        "sample", "n_contigs", "total_length", "longest", "average", "n50"
    )


def distinct_records(alignments: DataFrame, ref_set: str | None = None) -> DataFrame:
    """Alignment records of one reference set with exact repeats removed."""
    df = alignments if ref_set is None else alignments.where(F.col("ref_set") == ref_set)
    return df.distinct()


def mapped_read_count(alignments: DataFrame) -> DataFrame:
    """Per sample, distinct records placed on the sample's own contigs (secondary and supplementary count)."""
    placed = distinct_records(alignments.where(has_none(F.col("flag"), UNMAPPED)), "assembly")
    return placed.groupBy("sample").agg(F.count(F.lit(1)).alias("mapped"))


def ingest_alignments(alignments: DataFrame) -> DataFrame:
    """Distinct alignment records with decoded flag bits and the reference span of the CIGAR."""
    from metacohort.functions.sam import FIRST_MATE, SECOND_MATE, SECONDARY, SUPPLEMENTARY, has_all, ref_span

    flag = F.col("flag")
    return alignments.distinct().select(
        "sample", "ref_set", "read_id", "flag", "target", "pos", "mapq", "cigar",
        F.when(has_all(flag, FIRST_MATE), F.lit(1)).when(has_all(flag, SECOND_MATE), F.lit(2)).cast("int").alias("mate"),
        has_none(flag, UNMAPPED).alias("is_mapped"),
        has_none(flag, SECONDARY | SUPPLEMENTARY).alias("is_primary"),
        ref_span(F.col("cigar")).alias("ref_span"),
    )
