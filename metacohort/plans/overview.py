"""What each sample of a cohort holds, counted over its tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metacohort.operators import abundance, bins as bn, coverage, hits, taxonomy as tax
from metacohort.plans.ingest import Patterns, load_outputs
from metacohort.plans.resistance import labels_from
from metacohort.sources import loads, sinks
from metacohort.sources.tables import Tables

#: Tables whose samples an overview lists.
PER_SAMPLE = ["protein_hits", "taxon_calls", "gene_mapping", "bin_lines", "bin_scores", "bin_quality", "bin_taxonomy"]


def cohort_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sample with any tool output: resistance genes, species, binned contigs, bins and MAGs, zeros included.

    Resistance genes are counted from assemblies (``n_calls``, and ``n_arg_contigs``,
    contigs with a taxon label and a call) and from reads (``n_read_args``).
    """
    t = Tables(spark, tables_dir)
    called = hits.call_args(t.protein_hits, t.catalogue)
    matrix = abundance.cohort_matrix(labels_from(t), abundance.contig_feature_counts(called, t.catalogue))
    taxa = tax.taxon_abundance(tax.distinct_calls(t.taxon_calls, "read"), tax.rank_features(t.taxonomy))
    summary = bn.bin_summary(t.bin_scores, t.bin_quality, t.bin_taxonomy)
    counted = {
        "n_calls": called,
        "n_arg_contigs": matrix.select("sample", "contig").distinct(),
        "n_read_args": coverage.read_arg_summary(t.gene_mapping, t.catalogue),
        "n_species": taxa.where("rank = 'species' AND taxon_id IS NOT NULL"),
        "n_binned": bn.bin_membership(t.bin_lines),
        "n_bins": summary,
        "n_mags": bn.select_mags(summary),
    }
    one = lambda df, name: df.groupBy("sample").agg(F.count(F.lit(1)).alias("n")).select("sample", F.lit(name).alias("what"), "n")
    samples = reduce(DataFrame.union, [getattr(t, name).select("sample") for name in PER_SAMPLE])
    rows = reduce(DataFrame.union, [one(df, name) for name, df in counted.items()]).unionByName(one(samples, "listed"))
    return rows.groupBy("sample").agg(*[F.coalesce(F.sum(F.when(F.col("what") == name, F.col("n"))), F.lit(0)).alias(name) for name in counted])


def refresh_overview(spark: SparkSession, tables_dir: str, samples: list[str], patterns: Patterns) -> DataFrame:
    """Load what is new among the files of ``samples`` and write the overview anew; returns it.

    ``patterns`` names the files as for :func:`metacohort.plans.ingest.load_cohort`.
    Every overview is kept, under ``<tables_dir>/overviews/files=<number of files loaded so far>``.
    """
    load_outputs(spark, tables_dir, samples, patterns)
    n = sum(loads.loaded_files(spark, tables_dir, table).count() for table in patterns)
    path = f"{tables_dir}/overviews/files={n}"
    if not sinks.is_complete(spark, path):
        sinks.write_table(cohort_overview(spark, tables_dir), path, partition_by=())
    return spark.read.parquet(path)
