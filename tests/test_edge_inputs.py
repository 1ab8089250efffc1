"""Hand-worked cases for unusual but valid inputs; all rows and files are made up for these tests."""

import os

import pytest

from metacohort.operators import coverage, reads, taxonomy
from metacohort.sources import files, sinks

HIT = "g_1\tCARD:1\t90.0\t10\t1\t0\t1\t10\t1\t10\t0.0\t50.0\n"


def test_files_are_found_by_relative_and_unusual_paths(spark, tmp_path):
    (tmp_path / "a b%20c.tsv").write_text(HIT)
    (tmp_path / "plain.tsv").write_text(HIT)
    # the JVM keeps the folder it started in, so the relative path leads there from its own

    start = spark.sparkContext._jvm.java.lang.System.getProperty("user.dir")
    sheet = spark.createDataFrame(
        [("s1", str(tmp_path / "a b%20c.tsv")), ("s2", os.path.relpath(tmp_path / "plain.tsv", start))], "sample string, path string"
    )
    assert sorted(r.sample for r in files.read_hits(spark, sheet).rows.collect()) == ["s1", "s2"]


def test_a_missing_file_is_an_error(spark, tmp_path):
    sheet = spark.createDataFrame([("s1", str(tmp_path / "none.tsv"))], "sample string, path string")
    with pytest.raises(FileNotFoundError):
        files.read_hits(spark, sheet)


def test_fasta_headers_may_hold_the_record_sign(spark, tmp_path):
    (tmp_path / "x.fa").write_text(">p1 3'->5' exonuclease\nAC\nGT\n>p2\nTT\n")
    got = {(r.id, r.header, r.seq) for r in files.read_fasta(spark, [str(tmp_path / "x.fa")]).collect()}
    assert got == {("p1", "p1 3'->5' exonuclease", "ACGT"), ("p2", "p2", "TT")}


ALIGNMENT = "sample string, ref_set string, read_id string, flag int, target string, pos long, mapq int, cigar string"


def test_a_record_without_cigar_covers_nothing(spark):
    contigs = spark.createDataFrame([("s", "c", "ACGTACGTAC"), ("s", "empty", "")], "sample string, contig string, seq string")
    rows = spark.createDataFrame([("s", "assembly", "r", 0, "c", 1, 9, "*"), ("s", "catalogue", "r", 0, "ARO:7", 1, 9, "*")], ALIGNMENT)
    depth = {r.contig: (r.mean_depth, r.var_depth) for r in coverage.contig_coverage(contigs, rows).collect()}
    assert depth == {"c": (0.0, 0.0), "empty": (0.0, 0.0)}
    catalogue = spark.createDataFrame([("7", 100)], "aro_id string, ref_length long")
    gene = coverage.arg_read_mapping(rows, catalogue).collect()[0]
    assert (gene.mapped_reads, gene.covered_bases, gene.percent_covered) == (1, 0, 0.0)


PAIR = "sample string, read_id string, seq1 string, qual1 string, seq2 string, qual2 string"


def test_empty_reads_have_no_positions(spark):
    pairs = spark.createDataFrame([("s", "a", "", "", "A", "I"), ("s", "b", "A", "I", "A", "I")], PAIR)
    first = [r for r in reads.read_quality_profiles(pairs).collect() if r.mate == 1]
    assert [(r.position, r.n_bases, r.mean_quality) for r in first] == [(1, 1, 40.0)]


def test_a_sequence_may_not_end_in_a_line_break(spark):
    pairs = spark.createDataFrame([("s", "a", "AC\n", "III", "A", "I")], PAIR)
    assert reads.valid_pairs(pairs).count() == 0


def test_one_fasta_file_per_bin(spark, tmp_path):
    rows = spark.createDataFrame([("s", f"c{k}", "ACGT") for k in range(40)], "sample string, contig string, seq string").repartition(4)
    sinks.write_fasta(rows, str(tmp_path / "out"), ["sample"])
    assert len(list((tmp_path / "out" / "sample=s").glob("part-*.gz"))) == 1


def test_a_taxon_with_a_broken_chain_counts_for_the_ancestors_it_has(spark):
    tree = spark.createDataFrame(
        [(1, 1, "no rank", "root"), (5, 99, "genus", "Genus"), (6, 5, "species", "Species")], "taxid long, parent long, rank string, name string"
    )
    calls = spark.createDataFrame([("s", "C", 6), ("s", "C", 6), ("s", "U", 0), ("s", "C", 77)], "sample string, status string, taxid long")
    got = taxonomy.taxon_abundance(calls, taxonomy.rank_features(tree)).collect()
    assert {(r.rank, r.taxon_name, r.reads) for r in got if r.rank in ("species", "genus", "family")} == {
        ("species", "Species", 2), ("species", "unclassified", 2), ("genus", "Genus", 2), ("genus", "unclassified", 2),
        ("family", "cannot be assigned to a (non-viral) family", 2), ("family", "unclassified", 2),
    }
