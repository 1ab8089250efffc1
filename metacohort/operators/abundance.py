"""Resistance-gene abundance per contig and the cohort matrices.

Counts stay in long form, ``(sample, contig, feature) -> hits``; the wide
matrices (one zero-filled column per catalogue feature) are made only when
written out (:mod:`metacohort.sources.sinks`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metacohort.operators.catalogue import catalogue_vocabulary, counted_classes

LABEL_COLUMNS = ["contig_len", "level", "classification"]
MATRIX_COLUMNS = ["sample", "contig", *LABEL_COLUMNS, "n_args", "feature_kind", "feature", "hits"]


def _whole_contig():
    return Window.partitionBy("sample", "contig").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def contig_feature_counts(calls: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Per contig with calls: ``n_args`` and, per drug class and per gene name, the calls counting for it.

    One pass over the calls serves both kinds: each call becomes one row
    per drug class it counts for and one for its gene name (a NULL feature
    when it has none of a kind), rows are counted per contig and feature, and
    a contig keeps a NULL row of a kind only when it has no feature of that
    kind.  Everything after the shuffle by ``(sample, contig)`` reuses it.
    """
    classes = counted_classes(catalogue).groupBy(F.col("aro_id").alias("_aro")).agg(
        F.collect_list("drug_class").alias("_classes")
    )
    per_call = (
        calls.select("sample", "contig", "ARO_ID", "ARO_name")
        .withColumn("n_args", F.count(F.lit(1)).over(_whole_contig()))
        .join(classes, F.col("ARO_ID") == F.col("_aro"), "left")
    )
    def feat(kind, value):
        return F.struct(F.lit(kind).alias("feature_kind"), value.alias("feature"))
    class_list = F.coalesce(F.col("_classes"), F.array().cast("array<string>"))
    class_feats = F.when(
        F.size(class_list) > 0, F.transform(class_list, lambda c: feat("drug_class", c))
    ).otherwise(F.array(feat("drug_class", F.lit(None).cast("string"))))
    feats = F.concat(class_feats, F.array(feat("gene", F.col("ARO_name"))))
    rows = per_call.select("sample", "contig", "n_args", F.inline(feats))
    grouped = rows.groupBy("sample", "contig", "n_args", "feature_kind", "feature").agg(F.count("feature").alias("hits"))
    named = F.col("feature").isNotNull()
    flagged = grouped.withColumn(
        "_any_class", F.max((F.col("feature_kind") == "drug_class") & named).over(_whole_contig())
    ).withColumn("_any_gene", F.max((F.col("feature_kind") == "gene") & named).over(_whole_contig()))
    keep = (
        named | ((F.col("feature_kind") == "drug_class") & ~F.col("_any_class"))
        | ((F.col("feature_kind") == "gene") & ~F.col("_any_gene"))
    )
    return flagged.where(keep).select(
        "sample", "contig", F.col("n_args").cast("long"), "feature_kind", "feature", F.col("hits").cast("long")
    )


def drug_class_abundance(calls: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Per contig with calls: ``n_args`` and, per drug class, the number of calls counting for it."""
    counts = contig_feature_counts(calls, catalogue).where(F.col("feature_kind") == "drug_class")
    return counts.select("sample", "contig", "n_args", F.col("feature").alias("drug_class"), "hits")


def class_calls(calls: DataFrame, catalogue: DataFrame) -> DataFrame:
    """One row per call and drug class it counts for: ``(sample, contig, query, drug_class)``."""
    classes = counted_classes(catalogue).select(F.col("aro_id").alias("_aro"), "drug_class")
    return calls.select("sample", "contig", "query", "ARO_ID").join(classes, F.col("ARO_ID") == F.col("_aro")).select(
        "sample", "contig", "query", "drug_class"
    )


def gene_abundance(calls: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Per contig with calls: ``n_args`` and, per gene name, the number of calls naming it.

    Calls whose id is missing from the catalogue count only in ``n_args``.
    """
    counts = contig_feature_counts(calls, catalogue).where(F.col("feature_kind") == "gene")
    return counts.select("sample", "contig", "n_args", F.col("feature").alias("gene"), "hits")


def cohort_matrix(labels: DataFrame, counts: DataFrame) -> DataFrame:
    """Inner join of contig labels with the per-contig counts of both kinds: the cohort table in long form."""
    return counts.join(labels.select("sample", "contig", *LABEL_COLUMNS), ["sample", "contig"], "inner").select(MATRIX_COLUMNS)


def feature_vocabulary(catalogue: DataFrame) -> DataFrame:
    """The matrix features: ``(feature_kind, feature)`` for every vocabulary drug class and gene."""
    return catalogue_vocabulary(catalogue).where(F.col("kind").isin("drug_class", "gene")).select(
        F.col("kind").alias("feature_kind"), F.col("value").alias("feature")
    )


def possible_matrix(matrix: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Every matrix contig against every vocabulary feature of each kind, with 0 where it has no hits.

    Each contig's nonzero counts are gathered into a small map (at most its
    calls' features), the contig rows are expanded against the broadcast
    vocabulary (a catalogue-sized dimension) and the map is looked up, so the
    expanded rows are never shuffled.
    """
    per_kind = matrix.groupBy("sample", "contig", *LABEL_COLUMNS, "n_args", "feature_kind").agg(
        F.map_from_entries(
            F.collect_list(F.when(F.col("feature").isNotNull(), F.struct("feature", "hits")))
        ).alias("_hits")
    )
    vocab = feature_vocabulary(catalogue)
    return per_kind.join(vocab, "feature_kind").select(
        "sample", "contig", *LABEL_COLUMNS, "n_args", "feature_kind", "feature",
        F.coalesce(F.try_element_at(F.col("_hits"), F.col("feature")), F.lit(0).cast("long")).alias("hits"),
    )


def present_features(matrix: DataFrame) -> DataFrame:
    """Features with hits somewhere in the cohort: the columns kept in the 'present' tables."""
    return matrix.where((F.col("hits") > 0) & F.col("feature").isNotNull()).select("feature_kind", "feature").distinct()


def resistance_by_organism(matrix: DataFrame) -> DataFrame:
    """Per sample, taxon label and drug class: contigs and calls."""
    return (
        matrix.where((F.col("feature_kind") == "drug_class") & F.col("feature").isNotNull())
        .groupBy("sample", "level", "classification", F.col("feature").alias("drug_class"))
        .agg(F.countDistinct("contig").alias("n_contigs"), F.sum("hits").cast("long").alias("hits"))
    )


def drug_class_prevalence(class_counts: DataFrame, n_samples: DataFrame) -> DataFrame:
    """Per drug class: samples, contigs and calls carrying it, and the share of cohort samples.

    ``n_samples`` is a one-row, one-column DataFrame evaluated as a scalar subquery.
    """
    called = class_counts.where(F.col("drug_class").isNotNull() & (F.col("hits") > 0))
    out = called.groupBy("drug_class").agg(
        F.countDistinct("sample").alias("n_samples"),
        F.count(F.lit(1)).alias("n_contigs"),
        F.sum("hits").cast("long").alias("hits"),
    )
    return out.withColumn("pct_samples", F.col("n_samples") / n_samples.scalar() * F.lit(100.0))


def gene_prevalence(gene_counts: DataFrame, n_samples: DataFrame) -> DataFrame:
    """Per resistance gene name: samples, contigs and calls carrying it, and the share of cohort samples."""
    called = gene_counts.where(F.col("gene").isNotNull() & (F.col("hits") > 0))
    out = called.groupBy("gene").agg(
        F.countDistinct("sample").alias("n_samples"), F.count(F.lit(1)).alias("n_contigs"),
        F.sum("hits").cast("long").alias("hits"),
    )
    return out.withColumn("pct_samples", F.col("n_samples") / n_samples.scalar() * F.lit(100.0))


def resistome_diversity(gene_counts: DataFrame) -> DataFrame:
    """Per sample: distinct resistance genes called, total calls naming a gene, Shannon and Simpson indices."""
    per_gene = gene_counts.where(F.col("gene").isNotNull()).groupBy("sample", "gene").agg(F.sum("hits").alias("n"))
    p = per_gene.withColumn("p", F.col("n") / F.sum("n").over(Window.partitionBy("sample")))
    return p.groupBy("sample").agg(
        F.count(F.lit(1)).alias("n_genes"), F.sum("n").cast("long").alias("n_calls"),
        (-F.sum(F.col("p") * F.log(F.col("p")))).alias("shannon"),
        (F.lit(1.0) - F.sum(F.col("p") * F.col("p"))).alias("simpson"),
    )
