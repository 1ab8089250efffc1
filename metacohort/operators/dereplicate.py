"""Group genomes of all samples into species by the k-mers they share, and pick the best of each group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metacohort.functions.components import connected
from metacohort.functions.kmers import dna_kmers
from metacohort.sources.scratch import materialize

K = 21
MAX_DISTANCE = 0.05


def alike_genomes(kmers: DataFrame, k: int = K, max_distance: float = MAX_DISTANCE) -> DataFrame:
    """Pairs ``u < v`` of genomes whose k-mers (distinct ``genome``, ``kmer``) put them within ``max_distance`` substitutions a base.

    K-mers that occur in the same genomes are counted together first, so related
    genomes are paired once per such set and not once per k-mer.
    """
    kmers = materialize(kmers, "genome_kmers")
    sizes = kmers.groupBy("genome").agg(F.count(F.lit(1)).alias("n"))
    owners = kmers.groupBy("kmer").agg(F.sort_array(F.collect_list("genome")).alias("genomes")).where(F.size("genomes") > 1)
    sets = owners.groupBy("genomes").agg(F.count(F.lit(1)).alias("n"))
    firsts = sets.select("n", "genomes", F.posexplode("genomes").alias("at", "u"))
    pairs = firsts.select("n", "u", F.explode(F.slice("genomes", F.col("at") + 2, F.size("genomes"))).alias("v"))
    shared = pairs.groupBy("u", "v").agg(F.sum("n").alias("shared"))
    size = lambda c: sizes.select(F.col("genome").alias(c), F.col("n").alias(f"n_{c}"))
    j = F.col("shared") / (F.col("n_u") + F.col("n_v") - F.col("shared"))
    alike = -F.log(2 * j / (1 + j)) / k <= max_distance
    return shared.join(size("u"), "u").join(size("v"), "v").where(alike).select("u", "v")


def dereplicate(mags: DataFrame, bin_contigs: DataFrame, contigs: DataFrame) -> DataFrame:
    """Per MAG with contigs: ``sample``, ``bin``, its group's best MAG ``rep_sample``, ``rep_bin`` and ``group_size``.

    Groups are chains of alike genomes across samples.  The best MAG has the
    highest completeness less five times its contamination; ties go to the
    smaller sample, then bin.  A MAG without any k-mer stands alone.
    """
    key = F.xxhash64("sample", "bin").alias("genome")
    score = F.max(F.col("completeness") - 5 * F.col("contamination")).alias("score")
    scored = mags.groupBy("sample", F.col("MAG").alias("bin")).agg(score)
    members = materialize(bin_contigs.select("sample", "bin", "contig").distinct().join(scored, ["sample", "bin"]), "mag_contigs")
    seqs = contigs.dropDuplicates(["sample", "contig"]).select("sample", "contig", "seq")
    links = alike_genomes(dna_kmers(members.join(seqs, ["sample", "contig"]).select(key, "seq"), "seq", K, ["genome"]).distinct())
    groups = connected(links).select(F.col("node").alias("genome"), "component")
    genomes = members.select("sample", "bin", "score", key).distinct().join(groups, "genome", "left")
    genomes = materialize(genomes.withColumn("component", F.coalesce("component", "genome")), "mag_groups")
    best = genomes.groupBy("component").agg(
        F.min(F.struct(-F.col("score"), "sample", "bin")).alias("best"), F.count(F.lit(1)).alias("group_size")
    )
    return genomes.join(best, "component").select(
        "sample", "bin", F.col("best.sample").alias("rep_sample"), F.col("best.bin").alias("rep_bin"), "group_size"
    )


def representatives(groups: DataFrame, bin_contigs: DataFrame, contigs: DataFrame) -> DataFrame:
    """Contig sequences of every group's best MAG: ``sample``, ``bin``, ``contig``, ``seq``."""
    best = groups.where("sample = rep_sample AND bin = rep_bin").select("sample", "bin")
    seqs = contigs.dropDuplicates(["sample", "contig"]).select("sample", "contig", "seq")
    return bin_contigs.select("sample", "bin", "contig").join(best, ["sample", "bin"]).join(seqs, ["sample", "contig"])
