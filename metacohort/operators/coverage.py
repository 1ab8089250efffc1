"""Read depth along references (contigs, resistance genes) from aligned intervals.

Depth is swept from +1/-1 events at interval starts and ends.  Events are
first summed per position (a partial-then-final aggregate), so the sort per
reference is bounded by its length, however many reads pile onto it; a
reference holding a third of all reads costs no more than its own length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metacohort.functions.sam import SECONDARY, SUPPLEMENTARY, UNMAPPED, has_none, ref_span

PRIMARY_MAPPED_EXCLUDED = UNMAPPED | SECONDARY | SUPPLEMENTARY
TRIM_ENDS = 75


def primary_records(alignments: DataFrame, ref_set: str) -> DataFrame:
    """Distinct mapped, primary records of one reference set, with their reference span (0 without a CIGAR)."""
    recs = alignments.where((F.col("ref_set") == ref_set) & has_none(F.col("flag"), PRIMARY_MAPPED_EXCLUDED)).distinct()
    return recs.withColumn("span", F.coalesce(ref_span(F.col("cigar")), F.lit(0)))


def depth_sums(intervals: DataFrame, keys: list[str]) -> DataFrame:
    """Per reference: positions covered, and sums of depth and squared depth over positions.

    ``intervals`` holds ``keys`` plus inclusive, already clipped ``s`` and ``e``.
    """
    starts = intervals.select(*keys, F.col("s").alias("p"), F.lit(1).alias("d"))
    ends = intervals.select(*keys, (F.col("e") + 1).alias("p"), F.lit(-1).alias("d"))
    events = starts.unionByName(ends).groupBy(*keys, "p").agg(F.sum("d").alias("d"))
    w = Window.partitionBy(*keys).orderBy("p")
    seg = (
        events.withColumn("depth", F.sum("d").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .withColumn("_next", F.lead("p").over(w))
        .where(F.col("_next").isNotNull())
        .withColumn("_len", F.col("_next") - F.col("p"))
    )
    return seg.groupBy(*keys).agg(
        F.sum(F.when(F.col("depth") > 0, F.col("_len")).otherwise(0)).cast("long").alias("covered"),
        F.sum(F.col("depth") * F.col("_len")).cast("long").alias("s1"),
        F.sum((F.col("depth").cast("decimal(38,0)") * F.col("depth") * F.col("_len"))).alias("s2"),
    )


def contig_coverage(contigs: DataFrame, alignments: DataFrame, trim_ends: int = TRIM_ENDS) -> DataFrame:
    """Per contig: mean and population variance of per-base depth over the end-trimmed window, zeros included."""
    ctg = contigs.dropDuplicates(["sample", "contig"]).select(
        "sample", "contig", F.length("seq").cast("long").alias("contig_len")
    )
    L = F.col("contig_len")
    trimmed = L > 2 * trim_ends
    ctg = ctg.withColumn("a", F.when(trimmed, F.lit(trim_ends + 1)).otherwise(F.lit(1)).cast("long")).withColumn(
        "b", F.when(trimmed, L - trim_ends).otherwise(L)
    )
    recs = primary_records(alignments, "assembly").select(
        "sample", F.col("target").alias("contig"), "pos", "span"
    )
    iv = recs.join(ctg, ["sample", "contig"]).select(
        "sample", "contig",
        F.greatest(F.col("pos"), F.col("a")).alias("s"),
        F.least(F.col("pos") + F.col("span") - 1, F.col("b")).alias("e"),
    ).where(F.col("s") <= F.col("e"))
    sums = depth_sums(iv, ["sample", "contig"])
    out = ctg.join(sums, ["sample", "contig"], "left")
    W = F.col("b") - F.col("a") + 1
    s1 = F.coalesce(F.col("s1"), F.lit(0))
    s2 = F.coalesce(F.col("s2"), F.lit(0).cast("decimal(38,0)"))
    num = W.cast("decimal(38,0)") * s2 - s1.cast("decimal(38,0)") * s1.cast("decimal(38,0)")
    return out.select(
        "sample", "contig", "contig_len",
        F.when(W > 0, s1 / F.greatest(W, F.lit(1))).otherwise(0.0).alias("mean_depth"),
        F.when(W > 0, num.cast("double") / F.greatest(W * W, F.lit(1)).cast("double")).otherwise(0.0).alias("var_depth"),
    )


def arg_read_mapping(alignments: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Per sample and resistance gene: mapped records, covered bases and percent, mean mapping quality."""
    recs = primary_records(alignments, "catalogue").withColumn(
        "aro_id", F.when(F.col("target").startswith("ARO:"), F.substring("target", 5, 1 << 30)).otherwise(F.col("target"))
    )
    per_gene = recs.groupBy("sample", "aro_id").agg(
        F.count(F.lit(1)).alias("mapped_reads"), F.avg("mapq").alias("mean_mapq")
    )
    lengths = catalogue.select("aro_id", "ref_length")
    iv = recs.join(lengths, "aro_id").select(
        "sample", "aro_id",
        F.greatest(F.col("pos"), F.lit(1)).alias("s"),
        F.least(F.col("pos") + F.col("span") - 1, F.col("ref_length")).alias("e"),
    ).where(F.col("s") <= F.col("e"))
    covered = depth_sums(iv, ["sample", "aro_id"]).select("sample", "aro_id", "covered")
    out = per_gene.join(lengths, "aro_id", "left").join(covered, ["sample", "aro_id"], "left")
    has_len = F.col("ref_length").isNotNull()
    cov = F.when(has_len, F.coalesce(F.col("covered"), F.lit(0)))
    return out.select(
        "sample", "aro_id", "mapped_reads", cov.alias("covered_bases"), "ref_length",
        (cov / F.col("ref_length") * F.lit(100.0)).alias("percent_covered"), "mean_mapq",
    )


def read_arg_summary(mapping: DataFrame, catalogue: DataFrame, min_covered: float = 15.0) -> DataFrame:
    """Resistance genes of ``mapping`` covered beyond ``min_covered`` percent, named by the catalogue, ranked by coverage then reads."""
    m = mapping.where(F.col("percent_covered") > min_covered)
    names = catalogue.select("aro_id", "ARO_name", "gene_family", "classes", "resistance_mechanism")
    return m.join(names, "aro_id", "left").select(
        "sample", F.col("aro_id").alias("aro_accession"), F.col("ARO_name").alias("aro_term"),
        F.col("mapped_reads").alias("all_mapped_reads"), F.col("percent_covered").alias("average_percent_coverage"),
        F.col("covered_bases").alias("average_length_coverage"), F.col("ref_length").alias("reference_length"),
        F.col("mean_mapq").alias("average_mapq"), F.col("gene_family").alias("amr_gene_family"),
        F.col("classes").alias("drug_class"), "resistance_mechanism",
    ).orderBy("sample", F.col("average_percent_coverage").desc(), F.col("all_mapped_reads").desc(), "aro_accession")
