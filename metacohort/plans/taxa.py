"""Taxonomy jobs: lineages, per-rank abundance, lineage counts, diversity and prevalence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metacohort.operators import abundance, classify, distances, hits, reads as rd, taxonomy as tax
from metacohort.plans.resistance import cohort_sample_count
from metacohort.sources.tables import Tables


def taxonomy_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every taxonomy node with its path from the root and its ancestor at each main rank."""
    return tax.taxonomy_lineage(Tables(spark, tables_dir).taxonomy)


def _abundance(t: Tables, kind: str) -> DataFrame:
    return tax.taxon_abundance(tax.distinct_calls(t.taxon_calls, kind), tax.rank_features(t.taxonomy))


def read_taxon_abundance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sample, rank and taxon: read counts and shares, with the special rows."""
    return _abundance(Tables(spark, tables_dir), "read")


def contig_taxon_abundance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sample, rank and taxon: contig counts and shares, with the special rows."""
    return _abundance(Tables(spark, tables_dir), "contig")


def read_lineage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sample: read counts per full taxonomic path."""
    t = Tables(spark, tables_dir)
    return tax.lineage_counts(tax.distinct_calls(t.taxon_calls, "read"), tax.rank_features(t.taxonomy))


def sample_species_diversity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sample: species richness and Shannon and Simpson indices of reads."""
    return tax.species_diversity(_abundance(Tables(spark, tables_dir), "read"))


def taxon_prevalence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rank and taxon across the cohort: samples, reads and mean share."""
    t = Tables(spark, tables_dir)
    return tax.taxon_prevalence(_abundance(t, "read"), cohort_sample_count(t))


def approx_taxon_richness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sample and rank: an estimate of the number of distinct taxa."""
    return tax.approx_richness(_abundance(Tables(spark, tables_dir), "read"))


def resistance_by_taxon_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drug-class calls rolled up the taxonomy: per rank, taxon and class, samples, contigs and calls."""
    t = Tables(spark, tables_dir)
    called = hits.call_args(t.protein_hits, t.catalogue)
    classes = abundance.drug_class_abundance(called, t.catalogue).where(F.col("drug_class").isNotNull())
    contig_calls = tax.distinct_calls(t.taxon_calls, "contig").where(F.col("status") == "C").select(
        "sample", F.col("seq_id").alias("contig"), "taxid"
    )
    items = classes.join(contig_calls, ["sample", "contig"])
    ranked = tax.rank_rollup(items, tax.rank_features(t.taxonomy), ["sample", "contig", "drug_class", "hits"])
    return ranked.groupBy("rank", "taxon_id", "drug_class").agg(
        F.first("taxon_name").alias("taxon_name"),
        F.countDistinct("sample").alias("n_samples"),
        F.countDistinct("sample", "contig").alias("n_contigs"),
        F.sum("hits").cast("long").alias("hits"),
    ).select("rank", "taxon_id", "taxon_name", "drug_class", "n_samples", "n_contigs", "hits")


def sample_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every two samples: how different they are in the species and in the resistance genes they hold."""
    t = Tables(spark, tables_dir)
    species = _abundance(t, "read").where("rank = 'species' AND taxon_id IS NOT NULL").select(
        "sample", F.concat_ws(" ", "taxon_id", "taxon_name").alias("feature"), F.col("reads").alias("weight")
    )
    genes = hits.call_args(t.protein_hits, t.catalogue).groupBy("sample", F.col("ARO_ID").alias("feature")).agg(
        F.count(F.lit(1)).alias("weight")
    )
    samples = t.taxon_calls.select("sample").union(t.protein_hits.select("sample"))
    return distances.sample_distances(samples, {"species": species, "resistance": genes})


def classify_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A taxonomic call for every contig and valid read pair, by k-mers shared with reference proteins of known taxa."""
    t = Tables(spark, tables_dir)
    contigs = t.contigs.dropDuplicates(["sample", "contig"]).select(
        "sample", F.lit("contig").alias("seq_kind"), F.col("contig").alias("seq_id"), F.col("seq").alias("dna")
    )
    pairs = rd.valid_pairs(t.read_pairs).select(
        "sample", F.lit("read").alias("seq_kind"), F.col("read_id").alias("seq_id"), F.explode(F.array("seq1", "seq2")).alias("dna")
    )
    lineages = tax.taxonomy_lineage(t.taxonomy).select("taxid", "lineage").where("lineage IS NOT NULL")
    proteins = t.reference_sequences.where("collection = 'taxon'").select("taxid", F.col("seq").alias("protein"))
    return classify.classify(contigs.unionByName(pairs), classify.reference_index(proteins.join(lineages, "taxid", "left_semi")), lineages)
