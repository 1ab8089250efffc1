"""Bin jobs against their reference SQL."""

import pytest

from metacohort.plans import bins as R
from metacohort.plans import bins_sql as Q
from tests.compare import assert_same

CASES = [
    ("bin_membership", R.bin_membership, Q.BIN_MEMBERSHIP_SQL),
    ("bin_summary", R.bin_summary, Q.BIN_SUMMARY_SQL),
    ("select_mags", R.select_mags, Q.SELECT_MAGS_SQL),
    ("bin_taxonomy_report", R.bin_taxonomy_report, Q.BIN_TAXONOMY_REPORT_SQL),
    ("mag_taxonomy_ranks", R.mag_taxonomy_ranks, Q.MAG_TAXONOMY_RANKS_SQL),
    ("binner_agreement", R.binner_agreement, Q.BINNER_AGREEMENT_SQL),
    ("assembly_summary", R.assembly_summary, Q.ASSEMBLY_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_reference_sql(spark, sf_dir, odd_dir, which, name, job, sql):
    d = sf_dir if which == "sf" else odd_dir
    assert_same(job(spark, d), d, sql)
