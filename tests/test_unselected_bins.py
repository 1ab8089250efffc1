"""Jobs over consolidated bins when some candidate bins hold no marker, so that nothing near them is selected."""

import pytest

from metacohort.plans import bins
from metacohort.sources.tables import SCHEMAS, table_path

#: A made-up cohort: bin 1 has a marker and is a MAG, bin 2 shares no contig with it and has none.
ROWS = {
    "bin_lines": [("s1", "metabat", "bin.1", "k1_1"), ("s1", "metabat", "bin.2", "k1_2")],
    "contigs": [("s1", "k1_1", ">k1_1", "ACGT" * 500), ("s1", "k1_2", ">k1_2", "AACC" * 500)],
    "genes": [("s1", "k1_1_1", "k1_1", 1, 30, "+", "MKVLAAGIVG", "scg01")],
    "protein_hits": [("s1", "k1_1_1", "CARD:1", 90.0, 100, 0, 0, 1, 100, 1, 100, 1e-30, 200.0, 1)],
    "catalogue": [("1", "geneA", "beta-lactam", None, "familyA", "efflux", 100)],
    "bin_quality": [("s1", "metabat_bin_1", 90.0, 1.0, "general", 11, 0.9, 2000, 300.0, 2000, 0.5, 1, None)],
}


@pytest.fixture(scope="module")
def cohort(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("cohort"))
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(ROWS.get(name, []), schema).write.parquet(table_path(folder, name))
    return folder


def test_consolidate_bins(spark, cohort):
    rows = bins.consolidate_bins(spark, cohort).collect()
    assert [(r.sample, r.bin, r.contig, round(r.score, 6)) for r in rows] == [("s1", "metabat_bin_1", "k1_1", 0.019608)]


def test_bin_marker_quality(spark, cohort):
    assert [(r.sample, r.bin) for r in bins.bin_marker_quality(spark, cohort).collect()] == [("s1", "metabat_bin_1")]


def test_bin_relative_abundance(spark, cohort):
    assert [(r.sample, r.bin) for r in bins.bin_relative_abundance(spark, cohort).collect()] == [("s1", "metabat_bin_1")]


def test_dereplicate_mags(spark, cohort):
    assert [(r.sample, r.bin) for r in bins.dereplicate_mags(spark, cohort).collect()] == [("s1", "metabat_bin_1")]


def test_mag_resistance_profile(spark, cohort):
    assert [(r.sample, r.bin) for r in bins.mag_resistance_profile(spark, cohort).collect()] == [("s1", "metabat_bin_1")]


def test_mag_sequences_export(spark, cohort):
    assert [(r.sample, r.bin, r.contig) for r in bins.mag_sequences_export(spark, cohort).collect()] == [("s1", "metabat_bin_1", "k1_1")]
