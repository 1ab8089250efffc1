"""Jobs over tool reports and reference sequences, against the tables read with plain Python."""

import json
import re

import duckdb
import pytest

from metacohort.plans import assembly, reads, resistance, taxa


def _table(folder, name):
    return duckdb.sql(f"FROM '{folder}/{name}.parquet'").fetchall()


@pytest.fixture(params=["sf", "odd"])
def folder(request, sf_dir, odd_dir):
    return sf_dir if request.param == "sf" else odd_dir


def test_run_metrics(spark, folder):
    texts = {(s, tool): text for s, tool, _, text in _table(folder, "tool_files")}
    got = {r.sample: r for r in assembly.run_metrics_from_logs(spark, folder).collect()}
    assert set(got) == {s for s, _ in texts}
    for (sample, tool), text in texts.items():
        r = got[sample]
        if tool == "read_filter":
            summary = json.loads(text)["summary"]
            assert r.reads_before == summary["before_filtering"]["total_reads"]
            assert r.bases_after_qc == summary["after_filtering"]["total_bases"]
        elif tool == "human_filter":
            assert r.reads_after_filter == 2 * int(re.search(r"processed (\d+)", text)[1])
        elif tool == "assembler":
            assert r.n_contigs == int(re.findall(r"(\d+) contigs, total", text)[-1])
        else:
            assert r.mapped_reads == int(text.split()[0])


def test_model_reports(spark, folder):
    evalues = {
        (s, origin, orf, hit): d["evalue"]
        for s, origin, text in _table(folder, "model_details") for orf, found in json.loads(text).items() for hit, d in found.items()
    }
    calls = duckdb.sql(f"SELECT sample, origin, ORF_ID, ID, Percentage_Length_of_Reference_Sequence FROM '{folder}/model_calls.parquet'").fetchall()
    expected = {(s, o, orf): (evalues.get((s, o, orf, hit)), share) for s, o, orf, hit, share in calls}
    got = {(r.sample, "assembly", r.orf_id): (r.evalue, r.pct_length_of_reference) for r in resistance.assembly_arg_summary(spark, folder).collect()}
    assert got == {k: v for k, v in expected.items() if k[1] == "assembly" and v[1] > 15}
    got = {(r.sample, r.MAG, r.orf_id): (r.evalue, r.pct_length_of_reference) for r in resistance.mag_arg_summary(spark, folder).collect()}
    assert got == {k: v for k, v in expected.items() if k[1] != "assembly"}


def test_host_reads_share_two_kmers(spark, folder):
    flip = str.maketrans("ACGT", "TGCA")
    host = set()
    for _, collection, _, seq in _table(folder, "reference_sequences"):
        if collection in ("host", "human"):
            for s in (seq.upper(), seq.upper().translate(flip)[::-1]):
                host |= {s[i : i + 31] for i in range(len(s) - 30)}
    host = {k for k in host if set(k) <= set("ACGT")}
    known = lambda s: len({min(k, k.translate(flip)[::-1]) for i in range(len(s) - 30) if (k := s[i : i + 31]) in host})
    pairs = {(r.sample, r.read_id): (r.seq1, r.seq2) for r in reads.ingest_read_pairs(spark, folder).collect()}
    expected = {key for key, mates in pairs.items() if max(map(known, mates)) < 2}
    assert {(r.sample, r.read_id) for r in reads.remove_host_reads(spark, folder).collect()} == expected
    if "odd" not in folder:
        assert len(expected) < len(pairs)


def test_calls_name_known_taxa(spark, sf_dir):
    known = {r[0] for r in _table(sf_dir, "taxonomy")}
    calls = taxa.classify_sequences(spark, sf_dir).collect()
    assert len({(r.sample, r.seq_kind, r.seq_id) for r in calls}) == len(calls)
    assert all((r.status == "C" and r.taxid in known and r.score > 0) or (r.status, r.taxid, r.score) == ("U", 0, None) for r in calls)


def test_equal_proteins_are_found(spark, sf_dir):
    rows = resistance.search_proteins(spark, sf_dir).collect()
    targets = {name: seq for name, collection, _, seq in _table(sf_dir, "reference_sequences") if collection == "search"}
    proteins = {(r[0], r[1]): r[6].rstrip("*") for r in _table(sf_dir, "genes")}
    assert rows and all(r.target in targets for r in rows)
    for r in rows[:500]:
        a, b = proteins[r.sample, r.query][r.qstart - 1 : r.qend], targets[r.target][r.sstart - 1 : r.send]
        assert len(a) == len(b) == r.length and r.mismatch == sum(x != y for x, y in zip(a, b))
