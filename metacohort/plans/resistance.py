"""Resistance-gene jobs: calls per protein, counts per contig and the cohort matrices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metacohort.operators import abundance, catalogue as cat, contigs as ctg, hits, rgi, search, taxonomy as tax
from metacohort.sources.tables import Tables


def ingest_protein_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cohort hit table: one row per distinct hit, file rank kept."""
    return hits.ingest_hits(Tables(spark, tables_dir).protein_hits)


def top_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First ten hits of every query in file order."""
    return hits.top_hits(Tables(spark, tables_dir).protein_hits)


def candidate_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Queries with a resistance target among their first ten hits."""
    return hits.candidate_queries(hits.top_hits(Tables(spark, tables_dir).protein_hits))


def direct_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidates whose first hit is a resistance target."""
    return hits.direct_hits(hits.top_hits(Tables(spark, tables_dir).protein_hits))


def rescue_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidates rescued by a close non-variant resistance hit."""
    return hits.rescue_hits(hits.top_hits(Tables(spark, tables_dir).protein_hits))


def calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """At most one annotated resistance call per protein."""
    t = Tables(spark, tables_dir)
    return hits.call_args(t.protein_hits, t.catalogue)


def ingest_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The resistance catalogue, one row per ARO id, with drug classes and antibiotics as lists."""
    return cat.ingest_catalogue(Tables(spark, tables_dir).catalogue)


def catalogue_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct drug classes, gene names and antibiotics of the catalogue."""
    return cat.catalogue_vocabulary(Tables(spark, tables_dir).catalogue)


def drug_class_abundance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per contig with calls: calls in all and per drug class."""
    t = Tables(spark, tables_dir)
    return abundance.drug_class_abundance(hits.call_args(t.protein_hits, t.catalogue), t.catalogue)


def gene_abundance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per contig with calls: calls in all and per gene name."""
    t = Tables(spark, tables_dir)
    return abundance.gene_abundance(hits.call_args(t.protein_hits, t.catalogue), t.catalogue)


def contig_header_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contig name and length from each contig's header line."""
    return ctg.header_lengths(Tables(spark, tables_dir).contigs)


def labels_from(t: Tables) -> DataFrame:
    """Species or genus labels of the contigs of a table folder."""
    contig_calls = tax.distinct_calls(t.taxon_calls, "contig")
    return tax.contig_labels(contig_calls, t.taxonomy, ctg.header_lengths(t.contigs))


def contig_taxon_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contigs called at species or genus rank with the taxon name and header length."""
    return labels_from(Tables(spark, tables_dir))


def matrix_from(t: Tables) -> DataFrame:
    """The cohort resistance matrix (long form) of a table folder."""
    called = hits.call_args(t.protein_hits, t.catalogue)
    return abundance.cohort_matrix(labels_from(t), abundance.contig_feature_counts(called, t.catalogue))


def cohort_resistance_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resistance hits per taxon-labelled contig, by drug class and by gene, all samples at once (long form)."""
    return matrix_from(Tables(spark, tables_dir))


def cohort_abundance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 'possible' matrices in long form: every matrix contig against every vocabulary feature."""
    t = Tables(spark, tables_dir)
    return abundance.possible_matrix(matrix_from(t), t.catalogue)


def cohort_present_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features nonzero somewhere in the cohort: the columns of the 'present' tables."""
    return abundance.present_features(matrix_from(Tables(spark, tables_dir)))


def sample_resistance_by_organism(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sample, taxon label and drug class: contigs and calls."""
    return abundance.resistance_by_organism(matrix_from(Tables(spark, tables_dir)))


def cohort_sample_count(t: Tables) -> DataFrame:
    """One row, one column: the number of distinct samples with reads."""
    return t.read_pairs.select(F.countDistinct("sample"))


def drug_class_prevalence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per drug class across the cohort: samples, contigs and calls carrying it."""
    t = Tables(spark, tables_dir)
    called = hits.call_args(t.protein_hits, t.catalogue)
    return abundance.drug_class_prevalence(abundance.drug_class_abundance(called, t.catalogue), cohort_sample_count(t))


def arg_gene_prevalence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Across the cohort, in how many samples each resistance gene is called, with contig and call totals."""
    t = Tables(spark, tables_dir)
    genes = abundance.gene_abundance(hits.call_args(t.protein_hits, t.catalogue), t.catalogue)
    return abundance.gene_prevalence(genes, cohort_sample_count(t))


def sample_resistome_diversity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sample: richness and diversity of the resistance genes called on its contigs."""
    t = Tables(spark, tables_dir)
    return abundance.resistome_diversity(abundance.gene_abundance(hits.call_args(t.protein_hits, t.catalogue), t.catalogue))


def search_proteins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked hits of every predicted protein among the reference proteins for resistance search."""
    t = Tables(spark, tables_dir)
    queries = t.genes.dropDuplicates(["sample", "gene"]).select(
        "sample", F.col("gene").alias("query"), F.regexp_replace("protein", r"\*$", "").alias("protein")
    )
    targets = t.reference_sequences.where("collection = 'search'").select(F.col("seq_id").alias("target"), F.col("seq").alias("protein"))
    return search.search_proteins(queries, targets)


def _model_reports(t: Tables, origin: str) -> tuple[DataFrame, DataFrame]:
    """The model-based tool's calls and e-values, with ``origin`` renamed."""
    columns = [F.col(c.replace(" ", "_")).alias(c) for c in rgi.TOOL_COLUMNS]
    calls = t.model_calls.dropDuplicates(["sample", "origin", "ORF_ID"]).select("sample", F.col("origin").alias(origin), "ORF_ID", "ID", *columns)
    details = t.model_details.dropDuplicates(["sample", "origin"]).withColumnRenamed("origin", origin)
    return calls, rgi.parse_details(details, "detail", ["sample", origin])


def assembly_arg_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sample: resistance genes that a model-based tool called on assembled proteins, with e-values."""
    parts = _model_reports(Tables(spark, tables_dir), "origin")
    return rgi.assembly_arg_summary(*[p.where("origin = 'assembly'").drop("origin") for p in parts])


def mag_arg_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same tool's calls on the proteins of single MAGs, all MAGs together."""
    return rgi.mag_arg_summary(*[p.where("MAG != 'assembly'") for p in _model_reports(Tables(spark, tables_dir), "MAG")])
