"""Algorithmic jobs checked against plain-Python versions and hand-built graphs."""

import duckdb
from pyspark.sql import functions as F

from metacohort.operators import binning, consolidate
from metacohort.plans import assembly, bins
from metacohort.plans.bins_sql import BIN_MEMBERSHIP_SQL
from tests import brute
from tests.compare import duck


def test_find_orfs_matches_codon_scan(spark, sf_dir):
    got = sorted(tuple(r) for r in assembly.find_orfs(spark, sf_dir).collect())
    con = duckdb.connect()
    rows = con.execute(f"SELECT DISTINCT sample, contig, seq FROM read_parquet('{sf_dir}/contigs.parquet')").fetchall()
    expected = sorted(r for s, c, q in rows for r in brute.orfs(s, c, q))
    assert len(got) > 0
    assert got == expected


def _inputs(tables_dir):
    con = duck(tables_dir)
    members, lengths, markers = {}, {}, {}
    for s, _, c, b in con.execute(BIN_MEMBERSHIP_SQL).fetchall():
        members.setdefault(s, {}).setdefault(b, set()).add(c)
    for s, c, n in con.execute("SELECT DISTINCT sample, contig, length(seq) FROM contigs").fetchall():
        lengths.setdefault(s, {})[c] = n
    for s, c, m in con.execute("SELECT sample, contig, marker FROM (SELECT DISTINCT * FROM genes) WHERE marker IS NOT NULL").fetchall():
        markers.setdefault(s, {}).setdefault(c, []).append(m)
    return members, lengths, markers


def test_consolidate_bins_matches_whole_sample_greedy(spark, sf_dir, odd_dir):
    for d in (sf_dir, odd_dir):
        members, lengths, markers = _inputs(d)
        expected = sorted(
            (s, b, c, round(score, 12))
            for s in members
            for b, c, score in brute.greedy_bins(members[s], lengths.get(s, {}), markers.get(s, {}))
        )
        got = sorted((r.sample, r.bin, r.contig, round(r.score, 12)) for r in bins.consolidate_bins(spark, d).collect())
        assert got == expected
        keys = [(s, c) for s, _, c, _ in got]
        assert len(keys) == len(set(keys)), "selected bins must be disjoint"


def test_greedy_rescoring_after_removal():
    # Bin A has two copies of m1 and m2: removing contig c2 (taken by B) makes it clean.
    members = {"A": {"c1", "c2", "c3"}, "B": {"c2", "c4"}}
    lengths = {"c1": 10, "c2": 10, "c3": 10, "c4": 10}
    markers = {"c1": ["m1"], "c2": ["m1", "m2"], "c3": ["m2", "m3"], "c4": ["m4", "m5", "m6"]}
    rows = consolidate.greedy_select(members, lengths, markers)
    assert rows == brute.greedy_bins(members, lengths, markers) or sorted(rows) == sorted(brute.greedy_bins(members, lengths, markers))
    picked = {b for b, _, _ in rows}
    assert picked == {"A", "B"}


def test_bin_marker_quality_counts(spark, sf_dir):
    q = bins.bin_marker_quality(spark, sf_dir)
    c = bins.consolidate_bins(spark, sf_dir)
    assert q.count() == c.select("sample", "bin").distinct().count()
    bad = q.where((F.col("completeness") < 0) | (F.col("contamination") < 0) | (F.col("gc_content") > 1))
    assert bad.count() == 0


def test_mag_sequences_are_disjoint(spark, sf_dir):
    df = bins.mag_sequences_export(spark, sf_dir)
    assert df.count() == df.select("sample", "contig").distinct().count()
    mags = {(r.sample, r.MAG) for r in bins.select_mags(spark, sf_dir).collect()}
    for r in df.select("sample", "bin", "is_mag").distinct().collect():
        assert r.is_mag == ((r.sample, r.bin) in mags)


def _contigs(spark, rows):
    return spark.createDataFrame(rows, "sample string, contig string, header string, seq string")


def test_label_propagation_on_a_chain(spark):
    # Three contigs chained by exact 5-base end overlaps (names give o = 5), plus an isolated one.
    a = "ACGTA" + "C" * 60 + "GGATC"
    b = "GGATC" + "T" * 60 + "CCAGT"
    c = "CCAGT" + "A" * 60 + "TTGCA"
    d = "GATTACA" * 10
    contigs = _contigs(spark, [("s1", "k5_1", ">k5_1", a), ("s1", "k5_2", ">k5_2", b), ("s1", "k5_3", ">k5_3", c),
                               ("s1", "k5_4", ">k5_4", d)])
    genes = spark.createDataFrame(
        [("s1", "k5_1_1", "k5_1", 1, 30, "+", "M", "scg01"), ("s1", "k5_4_1", "k5_4", 1, 30, "+", "M", "scg02")],
        "sample string, gene string, contig string, start long, end long, strand string, protein string, marker string",
    )
    out = binning.label_propagation_bins(contigs, genes, min_len=10, min_bin=100)
    got = sorted((r.contig, r.bin) for r in out.collect())
    # scg01 and scg02 tie on one carrier each: the smaller id seeds, and the label spreads along the chain.
    assert got == [("k5_1", "bin_k5_1"), ("k5_2", "bin_k5_1"), ("k5_3", "bin_k5_1")]


def test_tetranucleotide_links_match_all_pairs(spark, sf_dir):
    from metacohort.operators.coverage import contig_coverage
    from metacohort.operators.graph import connected_components
    from metacohort.sources.tables import Tables

    t = Tables(spark, sf_dir)
    got = {(r.sample, r.contig): r.bin for r in bins.tetranucleotide_binning(spark, sf_dir).collect()}
    depth = {(r.sample, r.contig): r.mean_depth for r in contig_coverage(t.contigs, t.alignments).collect()}
    rows = [(r.sample, r.contig, r.seq) for r in t.contigs.dropDuplicates(["sample", "contig"]).collect() if len(r.seq) >= 1500]
    vec = {(s, c): brute.tetra_vector(q) for s, c, q in rows}
    lengths = {(s, c): len(q) for s, c, q in rows}
    edges = []
    keys = sorted(vec)
    for i, x in enumerate(keys):
        for y in keys[i + 1:]:
            if x[0] != y[0]:
                continue
            dx, dy = depth.get(x, 0), depth.get(y, 0)
            if dx > 0 and dy > 0 and max(dx, dy) <= 1.5 * min(dx, dy) and brute.distance(vec[x], vec[y]) <= 0.04:
                edges.append((x[0], x[1], y[1]))
    nodes = spark.createDataFrame([(s, c) for s, c in keys], "sample string, node string")
    e = spark.createDataFrame(edges or [("s", "a", "b")], "sample string, u string, v string")
    if not edges:
        e = e.limit(0)
    comp = {(r.sample, r.node): r.label for r in connected_components(nodes, e).collect()}
    size = {}
    for k, lab in comp.items():
        size[(k[0], lab)] = size.get((k[0], lab), 0) + lengths[k]
    expected = {k: f"bin_{lab}" for k, lab in comp.items() if size[(k[0], lab)] >= 100000}
    assert got == expected


def test_bin_relative_abundance_sums_to_100(spark, sf_dir):
    df = bins.bin_relative_abundance(spark, sf_dir)
    sums = df.groupBy("sample").agg(F.sum("relative_abundance").alias("s")).collect()
    assert sums and all(abs(r.s - 100.0) < 1e-9 for r in sums)
    assert df.count() == bins.consolidate_bins(spark, sf_dir).select("sample", "bin").distinct().count()


def test_label_propagation_rounds_are_synchronous(spark):
    # Made-up contigs whose 5-base ends overlap (names give o = 5): A-X, X-B, Y-X and B-Y.
    mid = "T" * 30
    seqs = {
        "k5_1": "GGTTG" + mid + "ACGTA",  # A, seed
        "k5_2": "CATGC" + mid + "TTCAG",  # B, seed
        "k5_3": "ACGTA" + mid + "CATGC",  # X: neighbours A, B and Y
        "k5_4": "TTCAG" + mid + "ACGTA",  # Y: neighbours X and B
    }
    contigs = _contigs(spark, [("s1", c, f">{c}", s) for c, s in seqs.items()])
    genes = spark.createDataFrame(
        [("s1", "k5_1_1", "k5_1", 1, 30, "+", "M", "scg01"), ("s1", "k5_2_1", "k5_2", 1, 30, "+", "M", "scg01")],
        "sample string, gene string, contig string, start long, end long, strand string, protein string, marker string",
    )
    got = sorted((r.contig, r.bin) for r in binning.label_propagation_bins(contigs, genes, min_len=10, min_bin=10).collect())
    # Round one: X ties between both seeds and takes the smaller label; Y sees only B labelled, not X's new label.
    assert got == [("k5_1", "bin_k5_1"), ("k5_2", "bin_k5_2"), ("k5_3", "bin_k5_1"), ("k5_4", "bin_k5_2")]
