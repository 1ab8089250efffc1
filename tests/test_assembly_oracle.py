"""Contig-level jobs against their reference SQL."""

import pytest

from metacohort.plans import assembly as R
from metacohort.plans import assembly_sql as Q
from tests.compare import assert_same

CASES = [
    ("ingest_contigs", R.ingest_contigs, Q.INGEST_CONTIGS_SQL),
    ("ingest_alignments", R.ingest_alignments, Q.INGEST_ALIGNMENTS_SQL),
    ("contig_stats", R.contig_stats, Q.CONTIG_STATS_SQL),
    ("mapped_read_count", R.mapped_read_count, Q.MAPPED_READ_COUNT_SQL),
    ("contig_coverage", R.contig_coverage, Q.CONTIG_COVERAGE_SQL),
    ("contig_overlap_graph", R.contig_overlap_graph, Q.CONTIG_OVERLAP_GRAPH_SQL),
    ("contig_graph_components", R.contig_graph_components, Q.CONTIG_GRAPH_COMPONENTS_SQL),
    ("arg_read_mapping", R.arg_read_mapping, Q.ARG_READ_MAPPING_SQL),
    ("read_arg_summary", R.read_arg_summary, Q.READ_ARG_SUMMARY_SQL),
    ("arg_load_per_million_reads", R.arg_load_per_million_reads, Q.ARG_LOAD_PER_MILLION_READS_SQL),
    ("arg_contig_depth", R.arg_contig_depth, Q.ARG_CONTIG_DEPTH_SQL),
    ("map_reads_to_contigs", R.map_reads_to_contigs, Q.MAP_READS_TO_CONTIGS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_reference_sql(spark, sf_dir, odd_dir, which, name, job, sql):
    d = sf_dir if which == "sf" else odd_dir
    assert_same(job(spark, d), d, sql)
