"""Read-level jobs against their reference SQL."""

import pytest

from metacohort.plans import reads as R
from metacohort.plans import reads_sql as Q
from tests.compare import assert_same

CASES = [
    ("ingest_read_pairs", R.ingest_read_pairs, Q.INGEST_READ_PAIRS_SQL),
    ("trim_adapters", R.trim_adapters, Q.TRIM_ADAPTERS_SQL),
    ("filter_read_pairs", R.filter_read_pairs, Q.FILTER_READ_PAIRS_SQL),
    ("host_free_pairs", R.host_free_pairs, Q.HOST_FREE_PAIRS_SQL),
    ("clean_reads_export", R.clean_reads, Q.CLEAN_READS_EXPORT_SQL),
    ("read_stats", R.read_stats, Q.READ_STATS_SQL),
    ("quality_summary", R.quality_summary, Q.QUALITY_SUMMARY_SQL),
    ("overrepresented_sequences", R.overrepresented_sequences, Q.OVERREPRESENTED_SEQUENCES_SQL),
    ("read_quality_profiles", R.read_quality_profiles, Q.READ_QUALITY_PROFILES_SQL),
    ("read_mean_quality_histogram", R.read_mean_quality_histogram, Q.READ_MEAN_QUALITY_HISTOGRAM_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_reference_sql(spark, sf_dir, odd_dir, which, name, job, sql):
    d = sf_dir if which == "sf" else odd_dir
    assert_same(job(spark, d), d, sql)
