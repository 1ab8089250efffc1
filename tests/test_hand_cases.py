"""Hand-worked cases on tiny made-up tables: each rule of the jobs and each deliberate edge."""

from pyspark.sql import functions as F

from metacohort.functions.numeric import format_count, format_percent, round2
from metacohort.operators import abundance, bins, catalogue, contigs, hits, reads, taxonomy

HIT_SCHEMA = (
    "sample string, query string, target string, pident double, length long, mismatch long, gapopen long, "
    "qstart long, qend long, sstart long, send long, evalue double, bitscore double, hit_rank long"
)
CATALOGUE_SCHEMA = (
    "aro_id string, ARO_name string, classes string, antibiotics string, gene_family string, "
    "resistance_mechanism string, ref_length long"
)


def _hits(spark, table):
    rows, rank = [], 0
    for query, targets in table:
        for target, pident, bits in targets:
            rank += 1
            rows.append(("s1", query, target, pident, 100, 0, 0, 1, 100, 1, 100, 1e-30, bits, rank))
    return spark.createDataFrame(rows, HIT_SCHEMA)


def test_best_hit_rules(spark):
    table = [
        ("k141_1_1", [("CARD:1", 90.0, 200.0)]),
        ("k141_1_2", [("CARD:2_snp_A1B", 90.0, 200.0)]),
        ("k141_2_1", [("CARD_WT:1", 100.0, 200.0), ("CARD:1", 100.0, 200.0)]),
        ("k141_2_2", [("U1", 100.0, 200.0), ("CARD:1", 99.0, 198.0)]),
        ("k141_2_3", [("U1", 100.0, 200.0), ("CARD:1", 99.0, 197.9)]),
        ("k141_3_1", [("U1", 100.0, 200.0), ("CARD:2_snp_A1B", 100.0, 200.0)]),
        ("k141_3_2", [("U1", 100.0, 200.0), ("CARD_WT:1", 100.0, 200.0), ("CARD:2", 99.5, 199.0), ("CARD:1", 100.0, 200.0)]),
        ("k141_3_3", [("U1", 100.0, 200.0)] * 10 + [("CARD:1", 100.0, 200.0)]),
        ("k141_4_1", [("CARD:9", 80.0, 100.0)]),
        ("nounderscore", [("CARD:1", 80.0, 100.0)]),
    ]
    cat = spark.createDataFrame(
        [("1", "geneA", "a; b", None, "f", "m", 900), ("2", "geneB", "b", None, "f", "m", 800)], CATALOGUE_SCHEMA
    )
    got = {r.query: r for r in hits.call_args(_hits(spark, table), cat).collect()}
    assert sorted(got) == ["k141_1_1", "k141_1_2", "k141_2_2", "k141_3_2", "k141_4_1", "nounderscore"]
    assert got["k141_1_2"].ARO_ID == "2"
    assert got["k141_3_2"].target == "CARD:2"
    assert got["k141_2_2"].contig == "k141_2"
    assert got["nounderscore"].contig == "nounderscore"
    assert got["k141_4_1"].ARO_name is None and got["k141_4_1"].ARO_ID == "9"


def test_candidates_exclude_rank_eleven(spark):
    table = [("q_1", [("U1", 100.0, 200.0)] * 10 + [("CARD:1", 100.0, 200.0)]), ("q_2", [("U1", 1.0, 1.0), ("CARD:1", 1.0, 1.0)])]
    top = hits.top_hits(_hits(spark, table))
    assert [r.query for r in hits.candidate_queries(top).collect()] == ["q_2"]
    assert top.where(F.col("query") == "q_1").agg(F.max("pos")).first()[0] == 10


def test_repeated_rows_count_once_and_samples_never_mix(spark):
    rows = [
        ("s1", "k_1", "U1", 100.0, 1, 0, 0, 1, 1, 1, 1, 0.0, 200.0, 1),
        ("s1", "k_1", "U1", 100.0, 1, 0, 0, 1, 1, 1, 1, 0.0, 200.0, 1),
        ("s1", "k_1", "CARD:1", 99.5, 1, 0, 0, 1, 1, 1, 1, 0.0, 199.0, 2),
        ("s10", "k_1", "CARD_WT:1", 100.0, 1, 0, 0, 1, 1, 1, 1, 0.0, 200.0, 1),
        ("s10", "k_1", "CARD:1", 100.0, 1, 0, 0, 1, 1, 1, 1, 0.0, 200.0, 2),
    ]
    df = spark.createDataFrame(rows, HIT_SCHEMA)
    top = hits.top_hits(df)
    assert top.count() == 4
    cat = spark.createDataFrame([("1", "geneA", "a", None, "f", "m", 900)], CATALOGUE_SCHEMA)
    calls = hits.call_args(df, cat).collect()
    assert [(r.sample, r.target) for r in calls] == [("s1", "CARD:1")]


def test_abundance_example(spark):
    cat = spark.createDataFrame(
        [("1", "geneA", "a; b", None, "f", "m", 900), ("2", "geneB", "b", None, "f", "m", 800),
         ("3", "geneC", "c", None, "f", "m", 700)], CATALOGUE_SCHEMA,
    )
    calls = spark.createDataFrame(
        [("s1", "k141_1", "k141_1_1", "1", "geneA"), ("s1", "k141_1", "k141_1_2", "2", "geneB"),
         ("s1", "k141_2", "k141_2_1", "1", "geneA"), ("s1", "k141_3", "k141_3_1", "2", "geneB"),
         ("s1", "k141_4", "k141_4_1", "9", None)],
        "sample string, contig string, query string, ARO_ID string, ARO_name string",
    )
    dca = {(r.contig, r.drug_class): (r.n_args, r.hits) for r in abundance.drug_class_abundance(calls, cat).collect()}
    assert dca == {
        ("k141_1", "a"): (2, 1), ("k141_1", "b"): (2, 2), ("k141_2", "a"): (1, 1), ("k141_2", "b"): (1, 1),
        ("k141_3", "b"): (1, 1), ("k141_4", None): (1, 0),
    }
    ga = {(r.contig, r.gene): (r.n_args, r.hits) for r in abundance.gene_abundance(calls, cat).collect()}
    assert ga[("k141_4", None)] == (1, 0) and ga[("k141_1", "geneA")] == (2, 1)
    labels = spark.createDataFrame([("s1", "k141_3", 500, "species", "X y")],
                                   "sample string, contig string, contig_len long, level string, classification string")
    matrix = abundance.cohort_matrix(labels, abundance.contig_feature_counts(calls, cat))
    present = sorted((r.feature_kind, r.feature) for r in abundance.present_features(matrix).collect())
    assert present == [("drug_class", "b"), ("gene", "geneB")]
    possible = abundance.possible_matrix(matrix, cat)
    assert possible.count() == 3 + 3
    assert possible.agg(F.sum("hits")).first()[0] == 2


def test_vocabulary_splits_exactly_and_calls_trim(spark):
    cat = spark.createDataFrame(
        [("1", "g", "x; y;", None, "f", "m", 1), ("2", "g", " z", None, "f", "m", 1), ("3", "h", "Y; y", None, "f", "m", 1),
         ("4", "k", None, None, "f", "m", 1), ("5", "k", "", None, "f", "m", 1)], CATALOGUE_SCHEMA,
    )
    vocab = sorted(r.feature for r in abundance.feature_vocabulary(cat).where(F.col("feature_kind") == "drug_class").collect())
    assert vocab == [" z", "Y", "x", "y", "y;"]
    counted = sorted((r.aro_id, r.drug_class) for r in catalogue.counted_classes(cat).collect())
    # 'y;' trims to 'y' (in the vocabulary); ' z' trims to 'z' (not in it).
    assert counted == [("1", "x"), ("1", "y"), ("3", "Y"), ("3", "y")]


def test_quality_funnel_and_rounding(spark):
    assert spark.range(1).select(round2(F.lit(2.675)), format_percent(F.lit(2.675)), format_count(F.lit(1234567))).first() == (
        2.67, "2.67%", "1,234,567")
    assert spark.range(1).select(format_percent(F.lit(10.0))).first()[0] == "10.00%"


def test_host_free_flags(spark):
    flags = [77, 141, 73, 133, 589, 1101, 2125]
    rows = [("s1", "human", f"r{f}", f, "*", 0, 0, "*") for f in flags] + [
        ("s1", "human", "pair", 77, "*", 0, 0, "*"), ("s1", "human", "pair", 141, "*", 0, 0, "*")]
    al = spark.createDataFrame(rows, "sample string, ref_set string, read_id string, flag int, target string, pos long, mapq int, cigar string")
    assert [r.read_id for r in reads.host_free_pairs(al).collect()] == ["pair"]


def test_mapped_count_flags(spark):
    rows = [("s1", "assembly", f"r{f}", f, "k", 1, 0, "10M") for f in [0, 4, 77, 99, 256, 2048]]
    al = spark.createDataFrame(rows, "sample string, ref_set string, read_id string, flag int, target string, pos long, mapq int, cigar string")
    assert contigs.mapped_read_count(al).first().mapped == 4


def test_contig_stats_example(spark):
    rows = [("s1", f"k141_{n}", ">x", "A" * n) for n in (700, 500, 300, 299)]
    df = spark.createDataFrame(rows, "sample string, contig string, header string, seq string")
    r = contigs.contig_stats(df).first()
    assert (r.n_contigs, r.total_length, r.longest, r.average, r.n50) == (3, 1500, 700, 500, 500)


def test_trim_and_filter(spark):
    adapter = reads.ADAPTER
    rows = [
        ("s1", "a", "ACGT" * 10 + adapter + "GGGG", "I" * (40 + len(adapter) + 4), "ACGT" * 10 + adapter[:4], "I" * 44),
        ("s1", "b", "ACGT" * 10 + adapter[:3], "I" * 43, "N" * 6 + "A" * 34, "I" * 40),
        ("s1", "c", "A" * 40, "#" * 17 + "I" * 23, "A" * 40, "I" * 40),
    ]
    df = spark.createDataFrame(rows, "sample string, read_id string, seq1 string, qual1 string, seq2 string, qual2 string")
    t = {r.read_id: r for r in reads.trim_adapters(df).collect()}
    assert t["a"].seq1 == "ACGT" * 10 and len(t["a"].qual1) == 40 and t["a"].seq2 == "ACGT" * 10
    assert t["b"].seq1 == "ACGT" * 10 + adapter[:3]
    kept = [r.read_id for r in reads.filter_read_pairs(reads.trim_adapters(df)).collect()]
    assert kept == ["a"]


def test_bin_summary_and_mags(spark):
    scores = spark.createDataFrame(
        [("s1", "y", "set", "bac", 0.5, 1.0, 1.0, 3, 10, 5, 1, 0), ("s1", "x", "set", "bac", 0.9, 1.0, 1.0, 2, 10, 5, 1, 0)],
        "sample string, bin string, bin_set string, SCG_set string, bin_score double, SCG_completeness double, "
        "SCG_redundancy double, contigs long, size long, N50 long, unique_SCGs long, redundant_SCGs long",
    )
    quality = spark.createDataFrame(
        [("s1", "x.fa", 50.0, 30.0), ("s1", "z.fa.fa", 49.99, 0.0), ("s10", "x.fa", 90.0, 30.01)],
        "sample string, Name string, Completeness double, Contamination double",
    ).select("*", *[F.lit(None).cast(t).alias(n) for n, t in [
        ("Completeness_Model_Used", "string"), ("Translation_Table_Used", "long"), ("Coding_Density", "double"),
        ("Contig_N50", "long"), ("Average_Gene_Length", "double"), ("Genome_Size", "long"), ("GC_Content", "double"),
        ("Total_Coding_Sequences", "long"), ("Additional_Notes", "string")]])
    tax = spark.createDataFrame(
        [("s1", "x", "d__B;p__P;c__;o__O;f__F;g__G;s__G s", "N/A")],
        "sample string, user_genome string, classification string, closest_genome_reference string",
    )
    summary = bins.bin_summary(scores, quality, tax)
    rows = {(r.sample, r.bin): r for r in summary.collect()}
    assert set(rows) == {("s1", "x"), ("s1", "y"), ("s1", "z.fa"), ("s10", "x")}
    assert rows[("s1", "y")].completeness is None and rows[("s1", "x")].closest_genome_reference == "N/A"
    mags = bins.select_mags(summary)
    assert [(r.sample, r.MAG) for r in mags.collect()] == [("s1", "x")]
    ranks = bins.taxonomy_ranks(mags).first()
    assert (ranks.domain, ranks["class"], ranks.species) == ("B", None, "G s")


def test_membership_lines(spark):
    lines = spark.createDataFrame(
        [("s1", "metacoag", "c.csv", "k141_7 flag=0 multi=2.0000 len=450,bin_3"), ("s1", "metabat", "bin.2", " k141_9 "),
         ("s1", "metabat", "bin.2", ""), ("s1", "metacoag", "c.csv", "junk")],
        "sample string, binner string, file_name string, line string",
    )
    got = sorted((r.contig, r.bin) for r in bins.bin_membership(lines).collect())
    assert got == [("k141_7", "metacoag_bin_3"), ("k141_9", "metabat_bin_2")]


def test_contig_labels_lookup_is_exact(spark):
    tax = spark.createDataFrame(
        [(1, 1, "no rank", "root"), (10, 1, "genus", "G"), (11, 10, "species", "G s"), (12, 11, "strain", "G s x"),
         (9, 1, "family", "F")], "taxid long, parent long, rank string, name string",
    )
    calls = spark.createDataFrame(
        [("s1", "contig", "C", "c1", 11, 1), ("s1", "contig", "C", "c2", 10, 1), ("s1", "contig", "C", "c3", 12, 1),
         ("s1", "contig", "C", "c4", 9, 1), ("s1", "contig", "U", "c5", 0, None)],
        "sample string, seq_kind string, status string, seq_id string, taxid long, score long",
    )
    lengths = spark.createDataFrame([("s1", "c1", 500)], "sample string, contig string, contig_len long")
    got = sorted((r.contig, r.level, r.classification, r.contig_len) for r in taxonomy.contig_labels(calls, tax, lengths).collect())
    assert got == [("c1", "species", "G s", 500), ("c2", "genus", "G", None)]


def test_empty_cohort_keeps_key_columns(spark, tmp_path):
    from metacohort.sources import sinks

    df = spark.createDataFrame([], "sampleID string, contig string, n_args long, feature string, hits long")
    out = str(tmp_path / "present")
    sinks.write_wide(df, out, ["sampleID", "contig", "n_args"], "feature", "hits", [], ())
    assert spark.read.option("header", True).csv(out).columns == ["sampleID", "contig", "n_args"]


def test_marker_quality_of_two_bins(spark):
    contigs = spark.createDataFrame(
        [("s1", "c1", "GGGGCCAATT"), ("s1", "c2", "ACGTN"), ("s1", "c3", "AAAA"), ("s2", "c1", "GG")], "sample string, contig string, seq string"
    )
    members = spark.createDataFrame([("s1", "a", "c1"), ("s1", "a", "c2"), ("s1", "b", "c3")], "sample string, bin string, contig string")
    genes = spark.createDataFrame(
        [("s1", "c1_1", "c1", 1, 6, "scg01"), ("s1", "c1_2", "c1", 7, 9, None), ("s1", "c2_1", "c2", 1, 3, "scg01"), ("s2", "c1_1", "c1", 1, 2, "scg02")],
        "sample string, gene string, contig string, start long, end long, marker string",
    )
    got = {r.bin: tuple(r)[2:] for r in bins.marker_quality(members, contigs, genes).collect()}
    assert got == {
        "a": (15, 10, 8 / 14, 3, 4.0, 12 / 15, 100 / 51, 100 / 51),
        "b": (4, 4, 0.0, 0, None, 0.0, 0.0, 0.0),
    }


def test_resistance_of_a_mag(spark):
    mags = spark.createDataFrame([("s1", "a", "d__B"), ("s1", "a", "d__A"), ("s2", "a", None)], "sample string, MAG string, classification string")
    members = spark.createDataFrame(
        [("s1", "a", "c1"), ("s1", "a", "c2"), ("s1", "b", "c3"), ("s2", "a", "c1")], "sample string, bin string, contig string"
    )
    counts = spark.createDataFrame(
        [("s1", "c1", "x", 2), ("s1", "c2", "x", 1), ("s1", "c1", "y", 0), ("s1", "c1", None, 1), ("s1", "c3", "x", 9), ("s2", "c1", "z", 1)],
        "sample string, contig string, drug_class string, hits long",
    )
    got = sorted(tuple(r) for r in bins.mag_resistance(mags, members, counts).collect())
    assert got == [("s1", "a", "d__A", "x", 2, 3), ("s2", "a", None, "z", 1, 1)]
