"""Operators whose outputs are not fixed by a table: planted truth on tiny made-up inputs, and held-out accuracy."""

import math
import os
import random
import tempfile

from pyspark.sql import functions as F

from metacohort.operators import classify, host, quality_model, rgi
from metacohort.plans import bins
from metacohort.sources import metrics
from metacohort.sources.tables import load


def _random_dna(n, seed):
    rnd = random.Random(seed)
    return "".join(rnd.choice("ACGT") for _ in range(n))


def test_host_reads_are_removed(spark):
    genome = _random_dna(5000, 1)
    other = _random_dna(5000, 2)
    # Made-up reads: r1 is cut from the host genome, r2 from another genome, r3 has one host mate.
    rows = [("s1", "r1", genome[100:250], "I" * 150, genome[400:550], "I" * 150),
            ("s1", "r2", other[100:250], "I" * 150, other[400:550], "I" * 150),
            ("s1", "r3", other[600:750], "I" * 150, genome[2000:2150], "I" * 150)]
    pairs = spark.createDataFrame(rows, "sample string, read_id string, seq1 string, qual1 string, seq2 string, qual2 string")
    genomes = spark.createDataFrame([("chr1", genome)], "id string, seq string")
    kept = host.remove_host_reads(pairs, [genomes], k=31, min_hits=2)
    assert [r.read_id for r in kept.collect()] == ["r2"]
    # Chunking keeps k-mers that straddle a chunk border.
    assert host.host_kmers(genomes, k=31, chunk=1000).count() == host.host_kmers(genomes, k=31, chunk=100000).count()


def test_classification_takes_lca_of_tied_taxa(spark):
    tax = spark.createDataFrame(
        [(1, [1]), (10, [1, 10]), (11, [1, 10, 11]), (12, [1, 10, 12])], "taxid long, lineage array<bigint>"
    )
    p1 = "MKVLAAGIVGLLLAWQTRSEHP"
    p2 = "MWTTRREEQQPPLLKKHHGGFF"
    ref = spark.createDataFrame([(p1, 11), (p1, 12), (p2, 11)], "protein string, taxid long")
    codon = {"M": "ATG", "K": "AAA", "V": "GTT", "L": "CTT", "A": "GCT", "G": "GGT", "I": "ATT", "W": "TGG",
             "Q": "CAA", "T": "ACT", "R": "CGT", "S": "TCT", "E": "GAA", "H": "CAT", "P": "CCT", "F": "TTT"}
    dna1 = "".join(codon[a] for a in p1)
    dna2 = "".join(codon[a] for a in p2)
    seqs = spark.createDataFrame(
        [("s1", "contig", "c1", dna1), ("s1", "contig", "c2", dna2), ("s1", "contig", "c3", "ACGT" * 20)],
        "sample string, seq_kind string, seq_id string, dna string",
    )
    got = {r.seq_id: (r.status, r.taxid) for r in classify.classify(seqs, classify.reference_index(ref, 8), tax, k=8).collect()}
    assert got == {"c1": ("C", 10), "c2": ("C", 11), "c3": ("U", 0)}


def test_tool_logs_are_parsed(spark):
    d = tempfile.mkdtemp(prefix="logs-", dir="/tmp")
    files = {}
    # Made-up tool outputs.
    texts = {
        "qc.json": '{"summary": {"before_filtering": {"total_reads": 1000},\n "after_filtering": {"total_reads": 900, "total_bases": 135000, "q30_rate": 0.9}}}',
        "filter.log": "[M::x] discarded 3 singletons\n[M::bam2fq_mainloop] processed 350 reads\n[M::bam2fq_mainloop] processed 999 reads\n",
        "asm.log": "total 0\n3 contigs, total 1500 bp, min 300 bp, max 700 bp, avg 500 bp, N50 500 bp\nnothing\n",
        "mapped.txt": "4321\n",
    }
    for name, text in texts.items():
        files[name] = os.path.join(d, name)
        with open(files[name], "w") as f:
            f.write(text)
    def text(name):
        return metrics.read_contents(spark, spark.createDataFrame([("s1", files[name])], "sample string, path string"))
    out = metrics.run_metrics(
        metrics.qc_reports(text("qc.json")), metrics.filter_logs(text("filter.log")),
        metrics.assembler_logs(text("asm.log")), metrics.count_files(text("mapped.txt")),
    ).first()
    assert (out.reads_before, out.reads_after_qc, out.bases_after_qc, out.q30_rate_after_qc) == (1000, 900, 135000, 0.9)
    assert out.reads_after_filter == 700
    assert (out.n_contigs, out.assembly_size, out.min_contig, out.longest_contig, out.average_contig, out.n50) == (3, 1500, 300, 700, 500, 500)
    assert out.mapped_reads == 4321


def test_tool_report_summaries(spark):
    cols = ["sample", "ORF_ID", "ID"] + list(rgi.TOOL_COLUMNS)
    def row(orf, cut, ident, share, bits):
        return ("s1", orf, f"h{orf}", cut, "g", "1", ident, share, bits * 0.8, bits, "fam", "cls", "mech", "ab")
    order = ["sample", "ORF_ID", "ID", "Cut_Off", "Best_Hit_ARO", "ARO", "Best_Identities",
             "Percentage Length of Reference Sequence", "Pass_Bitscore", "Best_Hit_Bitscore", "AMR Gene Family",
             "Drug Class", "Resistance Mechanism", "Antibiotic"]
    calls = spark.createDataFrame([row("a", "Strict", 90.0, 50.0, 300.0), row("b", "Perfect", 100.0, 15.0, 400.0),
                                   row("c", "Strict", 95.0, 80.0, 200.0), row("d", "Loose", 60.0, 99.0, 100.0)],
                                  [c.replace(" ", "_") for c in order])
    calls = calls.toDF(*order).select(cols)
    details = spark.createDataFrame([("s1", o, f"h{o}", float(i)) for i, o in enumerate("abcd")], "sample string, ORF_ID string, ID string, evalue double")
    got = [(r.orf_id, r.evalue) for r in rgi.assembly_arg_summary(calls, details).collect()]
    assert got == [("d", 3.0), ("c", 2.0), ("a", 0.0)]
    mags = calls.withColumn("MAG", F.lit("m1"))
    assert [r.orf_id for r in rgi.mag_arg_summary(mags, details).collect()] == ["d", "b", "a", "c"]


def test_predicted_bin_quality_is_held_out_and_close(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores, quality = load(spark, d, "bin_scores"), load(spark, d, "bin_quality")
    predicted = bins.learned_bin_completeness(spark, d)
    assert predicted.columns == ["sample", "bin", "completeness", "contamination"]
    rows = predicted.collect()
    assert sorted(r[:2] for r in rows) == sorted(tuple(r) for r in scores.select("sample", "bin").collect())
    assert all(0 <= r.completeness <= 100 and 0 <= r.contamination < math.inf for r in rows)
    errors = {r.value: r for r in quality_model.held_out_error(predicted, quality).collect()}
    assert all(errors[v].bins >= 20 and errors[v].error <= errors[v].error_of_mean / 2 for v in ("completeness", "contamination"))


def test_a_report_never_predicts_its_own_bin(spark):
    scores = spark.createDataFrame([("s1", n, 10.0 * k, 0.0) for k, n in enumerate("abcd")], "sample string, bin string, SCG_completeness double, SCG_redundancy double")
    predictions = []
    for reported in (62.0, 5.0):
        rows = [("s1", n + ".fa", 20.0 * k, 1.0) for k, n in enumerate("abc")] + [("s1", "d.fa", reported, 1.0)]
        quality = spark.createDataFrame(rows, "sample string, Name string, Completeness double, Contamination double")
        predictions.append({r.bin: r.completeness for r in quality_model.predict_quality(scores, quality).collect()})
    assert predictions[0]["d"] == predictions[1]["d"] == 60.0
    assert predictions[0]["a"] != predictions[1]["a"]


def test_predictions_without_reports_are_finite(spark):
    scores = spark.createDataFrame([("s1", "a", 50.0, 1.0), ("s1", "b", None, None)], "sample string, bin string, SCG_completeness double, SCG_redundancy double")
    none = spark.createDataFrame([], "sample string, Name string, Completeness double, Contamination double")
    assert {tuple(r) for r in quality_model.predict_quality(scores, none).collect()} == {("s1", "a", 0.0, 0.0), ("s1", "b", 0.0, 0.0)}
    one = spark.createDataFrame([("s1", "a.fa", 40.0, None)], none.schema)
    assert {tuple(r) for r in quality_model.predict_quality(scores, one).collect()} == {("s1", "a", 0.0, 0.0), ("s1", "b", 40.0, 0.0)}


def test_approximate_counts_within_bounds(spark):
    from metacohort.operators import reads as rd
    from metacohort.plans import reads, taxa

    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    pairs = load(spark, d, "read_pairs").where(rd.pair_is_valid())
    exact = {r[0]: r[1] for r in pairs.select("sample", "seq1", "seq2").distinct().groupBy("sample").count().collect()}
    for r in reads.approx_duplicate_read_share(spark, d).collect():
        assert abs(r.distinct_sequences - exact[r.sample]) <= 0.02 * exact[r.sample]
    ab = taxa.read_taxon_abundance(spark, d).where(F.col("taxon_id").isNotNull())
    exact_taxa = {(r[0], r[1]): r[2] for r in ab.groupBy("sample", "rank").count().collect()}
    for r in taxa.approx_taxon_richness(spark, d).collect():
        assert abs(r.n_taxa - exact_taxa[(r.sample, r["rank"])]) <= 0.05 * exact_taxa[(r.sample, r["rank"])]
