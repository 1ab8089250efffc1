"""Resistance jobs against their reference SQL, on the regular and the odd tables."""

import pytest

from metacohort.plans import resistance as R
from metacohort.plans import resistance_sql as Q
from tests.compare import assert_same

CASES = [
    ("ingest_protein_hits", R.ingest_protein_hits, Q.INGEST_PROTEIN_HITS_SQL),
    ("top_hits", R.top_hits, Q.TOP_HITS_SQL),
    ("candidate_queries", R.candidate_queries, Q.CANDIDATE_QUERIES_SQL),
    ("direct_hits", R.direct_hits, Q.DIRECT_HITS_SQL),
    ("rescue_hits", R.rescue_hits, Q.RESCUE_HITS_SQL),
    ("call_args", R.calls, Q.CALL_ARGS_SQL),
    ("ingest_catalogue", R.ingest_catalogue, Q.INGEST_CATALOGUE_SQL),
    ("catalogue_vocabulary", R.catalogue_vocabulary, Q.CATALOGUE_VOCABULARY_SQL),
    ("drug_class_abundance", R.drug_class_abundance, Q.DRUG_CLASS_ABUNDANCE_SQL),
    ("gene_abundance", R.gene_abundance, Q.GENE_ABUNDANCE_SQL),
    ("contig_header_lengths", R.contig_header_lengths, Q.CONTIG_HEADER_LENGTHS_SQL),
    ("contig_taxon_labels", R.contig_taxon_labels, Q.CONTIG_TAXON_LABELS_SQL),
    ("cohort_resistance_matrix", R.cohort_resistance_matrix, Q.COHORT_RESISTANCE_MATRIX_SQL),
    ("cohort_abundance", R.cohort_abundance, Q.COHORT_ABUNDANCE_SQL),
    ("cohort_present_features", R.cohort_present_features, Q.COHORT_PRESENT_FEATURES_SQL),
    ("sample_resistance_by_organism", R.sample_resistance_by_organism, Q.SAMPLE_RESISTANCE_BY_ORGANISM_SQL),
    ("drug_class_prevalence", R.drug_class_prevalence, Q.DRUG_CLASS_PREVALENCE_SQL),
    ("arg_gene_prevalence", R.arg_gene_prevalence, Q.ARG_GENE_PREVALENCE_SQL),
    ("sample_resistome_diversity", R.sample_resistome_diversity, Q.SAMPLE_RESISTOME_DIVERSITY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_reference_sql(spark, sf_dir, odd_dir, which, name, job, sql):
    d = sf_dir if which == "sf" else odd_dir
    assert_same(job(spark, d), d, sql)
