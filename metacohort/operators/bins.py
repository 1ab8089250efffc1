"""Genome bins: binner output, the bin report, MAG selection and per-bin statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metacohort.functions.numeric import ratio, round2
from metacohort.operators.contigs import n50_by

MIN_COMPLETENESS = 50.0
MAX_CONTAMINATION = 30.0
MARKERS_EXPECTED = 51
RANK_PREFIXES = [("domain", "d"), ("phylum", "p"), ("class", "c"), ("order", "o"), ("family", "f"), ("genus", "g"), ("species", "s")]


def bin_membership(bin_lines: DataFrame) -> DataFrame:
    """One row per ``(sample, binner, contig, bin)`` from both binners' raw lines.

    ``metabat``: file ``bin.<n>`` lists contigs, bin ``metabat_bin_<n>``.
    ``metacoag``: lines ``<contig header>,bin_<n>``; the contig is the first
    field and the bin the last with ``len=<digits>,`` replaced by ``metacoag_``.
    """
    line = F.regexp_replace("line", r"^\s+|\s+$", "")
    lines = bin_lines.select("sample", "binner", "file_name", line.alias("line")).where(F.col("line") != "")
    n = F.regexp_extract("file_name", r"^bin\.(.+)$", 1)
    metabat = lines.where((F.col("binner") == "metabat") & (n != "")).select(
        "sample", "binner", F.col("line").alias("contig"), F.concat(F.lit("metabat_bin_"), n).alias("bin")
    )
    fields = F.split("line", r"\s+")
    last = F.element_at(fields, -1)
    metacoag = lines.where(
        (F.col("binner") == "metacoag") & (F.size(fields) >= 2) & last.rlike(r"len=\d+,")
    ).select(
        "sample", "binner", F.element_at(fields, 1).alias("contig"),
        F.regexp_replace(last, r"len=\d+,", "metacoag_").alias("bin"),
    )
    return metabat.unionByName(metacoag).distinct()


def _strip_first(text: Column, literal: str) -> Column:
    at = F.locate(literal, text)
    return F.when(at > 0, F.concat(text.substr(F.lit(1), at - 1), text.substr(at + len(literal), F.lit(1 << 30)))).otherwise(text)


def bin_key(name: Column) -> Column:
    """The bin that a quality report's ``Name`` stands for: the first ``.fa`` in it is the file's ending."""
    return _strip_first(name, ".fa")


def bin_summary(scores: DataFrame, quality: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Full outer join on ``(sample, bin)`` of the consolidation, quality and taxonomy reports."""
    s = scores.dropDuplicates(["sample", "bin"]).select("sample", "bin", "bin_score", "contigs")
    q = quality.dropDuplicates(["sample", "Name"]).select(
        "sample", bin_key(F.col("Name")).alias("bin"),
        F.col("Completeness").alias("completeness"), F.col("Contamination").alias("contamination"),
        F.col("Genome_Size").alias("genome_size"), F.col("Contig_N50").alias("contig_n50"),
        F.col("GC_Content").alias("gc_content"),
    )
    t = taxonomy.distinct().select(
        "sample", F.col("user_genome").alias("bin"), "classification", "closest_genome_reference"
    )
    joined = s.join(q, ["sample", "bin"], "full").join(t, ["sample", "bin"], "full")
    return joined.select(
        "sample", "bin", "completeness", "contamination", "bin_score", "contigs", "genome_size", "contig_n50",
        "gc_content", "classification", "closest_genome_reference",
    )


def select_mags(summary: DataFrame, min_completeness: float = MIN_COMPLETENESS,
                max_contamination: float = MAX_CONTAMINATION) -> DataFrame:
    """Bins with completeness at least and contamination at most the limits (NULL fails); ``bin`` becomes ``MAG``."""
    keep = (F.col("completeness") >= min_completeness) & (F.col("contamination") <= max_contamination)
    return summary.where(keep).withColumnRenamed("bin", "MAG")


def taxonomy_ranks(mags: DataFrame) -> DataFrame:
    """One column per rank from a ``d__..;p__..;..;s__..`` string; empty or missing ranks are NULL."""
    cls = F.col("classification")
    usable = cls.isNotNull() & (cls != "N/A")
    pieces = F.split(cls, ";")
    cols = []
    for name, letter in RANK_PREFIXES:
        prefix = f"{letter}__"
        piece = F.try_element_at(F.filter(pieces, lambda p: p.startswith(prefix)), F.lit(1))
        value = piece.substr(F.lit(len(prefix) + 1), F.lit(1 << 30))
        cols.append(F.when(usable & (value != ""), value).alias(name))
    return mags.select("sample", "MAG", *cols)


def contig_lengths(contigs: DataFrame) -> DataFrame:
    """Sequence length of every distinct contig."""
    return contigs.dropDuplicates(["sample", "contig"]).select("sample", "contig", F.length("seq").cast("long").alias("length"))


def binner_agreement(membership: DataFrame, contigs: DataFrame) -> DataFrame:
    """Per pair of a metabat and a metacoag bin sharing contigs: shared contigs and bases, and the Jaccard index."""
    m = membership.select("sample", "binner", "bin", "contig").distinct()
    sizes = m.groupBy("sample", "binner", "bin").agg(F.count(F.lit(1)).alias("n"))
    a = m.where(F.col("binner") == "metabat").select("sample", "contig", F.col("bin").alias("metabat_bin"))
    b = m.where(F.col("binner") == "metacoag").select("sample", "contig", F.col("bin").alias("metacoag_bin"))
    shared = a.join(b, ["sample", "contig"]).join(contig_lengths(contigs), ["sample", "contig"], "left")
    pairs = shared.groupBy("sample", "metabat_bin", "metacoag_bin").agg(
        F.count(F.lit(1)).alias("shared_contigs"), F.coalesce(F.sum("length"), F.lit(0)).cast("long").alias("shared_bases")
    )
    sa = sizes.where(F.col("binner") == "metabat").select("sample", F.col("bin").alias("metabat_bin"), F.col("n").alias("na"))
    sb = sizes.where(F.col("binner") == "metacoag").select("sample", F.col("bin").alias("metacoag_bin"), F.col("n").alias("nb"))
    out = pairs.join(sa, ["sample", "metabat_bin"]).join(sb, ["sample", "metacoag_bin"])
    union = F.col("na") + F.col("nb") - F.col("shared_contigs")
    return out.select(
        "sample", "metabat_bin", "metacoag_bin", "shared_contigs", "shared_bases",
        (F.col("shared_contigs") / union).alias("jaccard"),
    )


def marker_quality(bin_contigs: DataFrame, contigs: DataFrame, genes: DataFrame,
                   expected: int = MARKERS_EXPECTED) -> DataFrame:
    """Per bin: size, N50, GC, gene count and length, coding density, completeness and contamination."""
    bc = bin_contigs.select("sample", "bin", "contig").distinct()
    seqs = contigs.dropDuplicates(["sample", "contig"]).select(
        "sample", "contig", F.length("seq").cast("long").alias("length"),
        F.regexp_count("seq", F.lit("[GC]")).cast("long").alias("gc"),
        F.regexp_count("seq", F.lit("[ACGT]")).cast("long").alias("acgt"),
    )
    per_contig = bc.join(seqs, ["sample", "contig"], "left")
    size = per_contig.groupBy("sample", "bin").agg(
        F.coalesce(F.sum("length"), F.lit(0)).cast("long").alias("genome_size"),
        ratio(F.sum("gc"), F.sum("acgt")).alias("gc_content"),
    )
    n50 = n50_by(per_contig.where(F.col("length").isNotNull()), ["sample", "bin"]).withColumnRenamed("n50", "contig_n50")
    g = genes.dropDuplicates(["sample", "gene"]).select(
        "sample", "contig", (F.col("end") - F.col("start") + 1).alias("glen"), "marker"
    )
    per_gene = bc.join(g, ["sample", "contig"])
    gene_stats = per_gene.groupBy("sample", "bin").agg(
        F.count(F.lit(1)).alias("n_genes"), F.avg("glen").alias("mean_gene_length"), F.sum("glen").alias("_coding"),
        F.countDistinct("marker").alias("_u"), F.count("marker").alias("_t"),
    )
    out = size.join(n50, ["sample", "bin"], "left").join(gene_stats, ["sample", "bin"], "left")
    u = F.coalesce(F.col("_u"), F.lit(0))
    t = F.coalesce(F.col("_t"), F.lit(0))
    return out.select(
        "sample", "bin", "genome_size", "contig_n50", "gc_content",
        F.coalesce(F.col("n_genes"), F.lit(0)).alias("n_genes"), "mean_gene_length",
        ratio(F.coalesce(F.col("_coding"), F.lit(0)), F.col("genome_size")).alias("coding_density"),
        (F.lit(100.0) * u / F.lit(expected)).alias("completeness"),
        (F.lit(100.0) * (t - u) / F.lit(expected)).alias("contamination"),
    )


def route_mag_sequences(bin_contigs: DataFrame, contigs: DataFrame, mags: DataFrame) -> DataFrame:
    """Each binned contig with its sequence, flagged as MAG or not; each contig appears once."""
    mag_keys = mags.select("sample", F.col("MAG").alias("bin")).distinct().withColumn("is_mag", F.lit(True))
    seqs = contigs.dropDuplicates(["sample", "contig"]).select("sample", "contig", "seq")
    return (
        bin_contigs.select("sample", "bin", "contig")
        .join(mag_keys, ["sample", "bin"], "left")
        .join(seqs, ["sample", "contig"], "left")
        .select("sample", "bin", F.coalesce(F.col("is_mag"), F.lit(False)).alias("is_mag"), "contig", "seq")
    )


def mag_resistance(mags: DataFrame, bin_contigs: DataFrame, class_counts: DataFrame) -> DataFrame:
    """Per MAG and drug class: contigs with calls in the class and their summed hits."""
    mag = mags.groupBy("sample", F.col("MAG").alias("bin")).agg(F.min("classification").alias("classification"))
    contigs_of = bin_contigs.select("sample", "bin", "contig").join(mag, ["sample", "bin"])
    counted = class_counts.where(F.col("drug_class").isNotNull() & (F.col("hits") > 0))
    joined = contigs_of.join(counted, ["sample", "contig"])
    return joined.groupBy("sample", "bin", "classification", "drug_class").agg(
        F.countDistinct("contig").alias("n_contigs"), F.sum("hits").cast("long").alias("hits")
    )


def assembly_summary(quality: DataFrame, stats: DataFrame, mapped: DataFrame, summary: DataFrame,
                     mags: DataFrame) -> DataFrame:
    """Per sample of the quality summary: clean reads, assembly statistics, reads mapped back, bins and MAGs."""
    bins = summary.groupBy("sample").agg(F.count(F.lit(1)).alias("n_bins"))
    n_mags = mags.groupBy("sample").agg(F.count(F.lit(1)).alias("n_mags"))
    q = quality.select("sample", "n_reads_after_filtering")
    out = (
        q.join(stats, "sample", "left").join(mapped, "sample", "left")
        .join(bins, "sample", "left").join(n_mags, "sample", "left")
    )
    zero = F.lit(0).cast("long")
    n_assembled = F.coalesce(F.col("mapped"), zero)
    return out.select(
        "sample", "n_reads_after_filtering",
        F.coalesce(F.col("n_contigs"), zero).alias("n_contigs"),
        F.coalesce(F.col("total_length"), zero).alias("assembly_size"),
        n_assembled.alias("n_assembled_reads"),
        round2(ratio(n_assembled, F.col("n_reads_after_filtering")) * F.lit(100.0)).alias("pct_assembled_reads"),
        F.col("longest").alias("longest_contig"), F.col("average").alias("average_contig_size"), "n50",
        F.coalesce(F.col("n_bins"), zero).alias("n_bins"), F.coalesce(F.col("n_mags"), zero).alias("n_mags"),
    )


def bin_relative_abundance(bin_contigs: DataFrame, depth: DataFrame, mags: DataFrame) -> DataFrame:
    """Per consolidated bin: length-weighted mean depth of its contigs and its share of the sample's binned depth.

    ``depth`` is the contig depth table (``sample, contig, contig_len, mean_depth``).
    """
    joined = bin_contigs.select("sample", "bin", "contig").join(depth, ["sample", "contig"])
    per_bin = joined.groupBy("sample", "bin").agg(
        F.sum("contig_len").alias("bases"),
        (F.sum(F.col("mean_depth") * F.col("contig_len")) / F.sum("contig_len")).alias("mean_depth"),
    )
    total = F.sum("mean_depth").over(Window.partitionBy("sample"))
    mag_keys = mags.select("sample", F.col("MAG").alias("bin")).distinct().withColumn("is_mag", F.lit(True))
    return per_bin.withColumn("relative_abundance", ratio(F.col("mean_depth"), total) * F.lit(100.0)).join(
        mag_keys, ["sample", "bin"], "left"
    ).select("sample", "bin", F.coalesce(F.col("is_mag"), F.lit(False)).alias("is_mag"), "bases", "mean_depth", "relative_abundance")


def taxonomy_report(bin_taxonomy: DataFrame) -> DataFrame:
    """Distinct classifications of every bin: its name and six classification columns."""
    return bin_taxonomy.select(
        "sample", F.col("user_genome").alias("bin"), "classification", "closest_genome_reference",
        "closest_genome_reference_radius", "closest_genome_ani", "closest_genome_af", "classification_method",
    ).distinct()
