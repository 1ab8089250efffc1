"""Taxonomy jobs against their reference SQL."""

import pytest

from metacohort.plans import taxa as R
from metacohort.plans import taxa_sql as Q
from tests.compare import assert_same

CASES = [
    ("taxonomy_lineage", R.taxonomy_lineage, Q.TAXONOMY_LINEAGE_SQL),
    ("read_taxon_abundance", R.read_taxon_abundance, Q.READ_TAXON_ABUNDANCE_SQL),
    ("contig_taxon_abundance", R.contig_taxon_abundance, Q.CONTIG_TAXON_ABUNDANCE_SQL),
    ("read_lineage_counts", R.read_lineage_counts, Q.READ_LINEAGE_COUNTS_SQL),
    ("sample_species_diversity", R.sample_species_diversity, Q.SAMPLE_SPECIES_DIVERSITY_SQL),
    ("taxon_prevalence", R.taxon_prevalence, Q.TAXON_PREVALENCE_SQL),
    ("resistance_by_taxon_rollup", R.resistance_by_taxon_rollup, Q.RESISTANCE_BY_TAXON_ROLLUP_SQL),
    ("sample_distances", R.sample_distances, Q.SAMPLE_DISTANCES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_reference_sql(spark, sf_dir, odd_dir, which, name, job, sql):
    d = sf_dir if which == "sf" else odd_dir
    assert_same(job(spark, d), d, sql)
