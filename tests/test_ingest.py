"""Loading a cohort from its sample sheet, on made-up files."""

import json
import os

import pytest

from metacohort.__main__ import main
from metacohort.operators import hits, mobile, reads
from metacohort.plans import overview
from metacohort.plans.ingest import load_cohort, load_files, load_outputs
from metacohort.sources import files, loads
from metacohort.sources.tables import Tables

HIT = "90.0\t100\t0\t0\t1\t100\t1\t100\t1e-30\t200.0"


def _cohort(root):
    """Two samples whose names share a prefix: ``s1`` has all files, one path relative, and ``s10`` only reads."""
    folder = root / "my cohort"
    folder.mkdir()
    good, bad = "@{0}\nACGT\n+\nIIII\n", "@{0}\nACGT\n+\nIII\n"
    (folder / "s1_1.fq").write_text(good.format("r1/1") + bad.format("r2/1"))
    (folder / "s1_2.fq").write_text(good.format("r1/2") + good.format("r2/2"))
    for mate in "12":
        (folder / f"s10_{mate}.fq").write_text("".join(good.format(f"r{n}/{mate}") for n in range(3)))
    (folder / "s1.fa").write_text(">k141_0 flag=1 multi=2.0 len=8\nACGT\nACGT\n>k141_1 3'->5' len=4\nACGU\n")
    (folder / "s1.human.sam").write_text("@HD\tVN:1.6\nr1\t77\t*\t0\t0\t*\t*\t0\t0\tACGT\tIIII\nr1\tx\t*\t0\t0\t*\n")
    (folder / "s1.tsv").write_text(f"k141_0_1\tCARD:1\t{HIT}\nk141_0_1\tU1\n")
    near = os.path.relpath(folder)
    sheet = root / "sheet.csv"
    sheet.write_text(f"sample_name,fq1,fq2\ns1,{near}/s1_1.fq,{folder}/s1_2.fq\ns10,{folder}/s10_1.fq,{folder}/s10_2.fq\n")
    patterns = {"contigs": f"{folder}/{{sample}}.fa", "alignments": {"human": f"{folder}/{{sample}}.human.sam"}, "protein_hits": f"{near}/{{sample}}.tsv"}
    return folder, str(sheet), patterns


def test_files_become_tables(spark, tmp_path):
    _, sheet, patterns = _cohort(tmp_path)
    out = str(tmp_path / "tables")
    for _ in range(2):  # the second run finds everything done
        got = {(r.sample, r.kind): (r.n_rows, r.n_quarantined) for r in load_cohort(spark, sheet, out, **patterns).collect()}
        assert got == {
            ("s1", "read_pairs"): (1, 1), ("s1", "contigs"): (1, 1), ("s1", "alignments"): (1, 1), ("s1", "protein_hits"): (1, 1),
            ("s10", "read_pairs"): (3, 0), ("s10", "contigs"): (0, 0), ("s10", "alignments"): (0, 0), ("s10", "protein_hits"): (0, 0),
        }
    t = Tables(spark, out)
    catalogue = spark.createDataFrame(
        [("1", "geneA", "a", None, "f", "m", 900)],
        "aro_id string, ARO_name string, classes string, antibiotics string, gene_family string, resistance_mechanism string, ref_length long",
    )
    assert [(r.sample, r.query, r.ARO_name) for r in hits.call_args(t.protein_hits, catalogue).collect()] == [("s1", "k141_0_1", "geneA")]
    assert {r.sample: r.n_reads for r in reads.quality_summary(t.read_pairs, t.alignments).collect()} == {"s1": 2, "s10": 6}


def test_ingest_command(spark, tmp_path, capsys):
    _, sheet, patterns = _cohort(tmp_path)
    human = "human=" + patterns["alignments"]["human"]
    main(["ingest", "--sheet", sheet, "--out", str(tmp_path / "made"), "--contigs", patterns["contigs"],
          "--hits", patterns["protein_hits"], "--alignments", human])
    assert Tables(spark, str(tmp_path / "made")).read_pairs.count() == 4
    with pytest.raises(SystemExit):
        main(["ingest", "--out", str(tmp_path / "other")])


def test_a_missing_file_stops_the_load(spark, tmp_path):
    folder, sheet, patterns = _cohort(tmp_path)
    with open(sheet, "a") as f:
        f.write(f"s2,{folder}/absent_1.fq,{folder}/absent_2.fq\n")
    with pytest.raises(FileNotFoundError, match="absent_1.fq"):
        load_cohort(spark, sheet, str(tmp_path / "tables"), **patterns)
    assert not (tmp_path / "tables").exists()


def test_genes_must_lie_wholly_within_an_element(spark):
    names = "sample string, seq_name string, length long"
    plasmids = spark.createDataFrame([("s1", "k141_0", 900)], names)
    viruses = spark.createDataFrame([("s1", "k141_2|provirus_101_400", 300), ("s2", "k141_1", 500)], names)
    elements = mobile.mobile_elements(plasmids, viruses)
    genes = [("k141_0_1", "k141_0", 1, 900), ("k141_2_1", "k141_2", 101, 400), ("k141_2_2", "k141_2", 100, 300), ("k141_1_1", "k141_1", 1, 90)]
    placed = spark.createDataFrame([("s1", *g) for g in genes], "sample string, gene string, contig string, start long, end long")
    calls = spark.createDataFrame([("s1", g[0], "1", None, None) for g in genes], "sample string, query string, ARO_ID string, ARO_name string, classes string")
    got = {(r.query, r.kind, r.element, r.contig) for r in mobile.genes_on_elements(calls, placed, elements).collect()}
    assert got == {("k141_0_1", "plasmid", "k141_0", "k141_0"), ("k141_2_1", "provirus", "k141_2|provirus_101_400", "k141_2")}


def _all_files(folder, sample, hit="CARD:1"):
    """Made-up outputs of every tool for one sample: one contig of a species, one resistance gene, one good bin."""
    d = folder / sample
    (d / "hits").mkdir(parents=True)
    (d / "hits" / "1.tsv").write_text(f"k141_0_1\tU1\t{HIT}\nk141_0_1\tbroken\n")
    (d / "reads.out").write_text("C\tr1\t3\t20\nU\tr2\t0\nX\tr3\t3\n")
    (d / "contigs.out").write_text("C\tk141_0\t3\n")
    (d / "genes.tsv").write_text("aro_id\tmapped_reads\tcovered_bases\tref_length\tpercent_covered\tmean_mapq\n1\t9\t90\t100\t90.0\t60.0\n2\t1\t5\t100\t5.0\t60.0\n")
    (d / "metabat").mkdir()
    (d / "metabat" / "bin.1").write_text("k141_0\n")
    (d / "scores.tsv").write_text("bin\tbin_score\tcontigs\nmetabat_bin_1\t0.9\t1\n")
    (d / "quality.tsv").write_text("Name\tCompleteness\tContamination\nmetabat_bin_1.fa\t95.0\t1.0\n")
    (d / "x.bac120.summary.tsv").write_text("user_genome\tclassification\nmetabat_bin_1\td__Bacteria\n")
    steps = [{"name": "classify", "output_files": {"bac120": [f"{d}/x.bac120.summary.tsv", f"{d}/x.tree"]}}]
    (d / "manifest.json").write_text(json.dumps({"steps": steps}))


def _patterns(folder):
    own = f"{folder}/{{sample}}/"
    return {
        "protein_hits": own + "hits", "taxon_calls": {"read": own + "reads.out", "contig": own + "contigs.out"}, "gene_mapping": own + "genes.tsv",
        "bin_lines": {"metabat": own + "metabat"}, "bin_scores": own + "scores.tsv", "bin_quality": own + "quality.tsv", "bin_taxonomy": own + "manifest.json",
        "contigs": own + "contigs.fa", "catalogue": f"{folder}/card.json", "taxonomy": {"nodes": f"{folder}/nodes.dmp", "names": f"{folder}/names.dmp"},
    }


def test_new_samples_and_files_are_added_once(spark, tmp_path):
    (tmp_path / "card.json").write_text(json.dumps({"1": {"ARO_name": "geneA", "classes": "a; b", "gene_family": "f"}}))
    (tmp_path / "nodes.dmp").write_text("".join(f"{n}\t|\t{up}\t|\t{rank}\t|\n" for n, up, rank in ((1, 1, "no rank"), (2, 1, "genus"), (3, 2, "species"))))
    (tmp_path / "names.dmp").write_text("".join(f"{n}\t|\tname {n}\t|\t\t|\tscientific name\t|\n" for n in (1, 2, 3)))
    _all_files(tmp_path, "s1")
    out, patterns = str(tmp_path / "tables"), _patterns(tmp_path)
    found = lambda: {tuple(r) for r in overview.cohort_overview(spark, out).collect()}

    assert load_outputs(spark, out, ["s1", "s10"], patterns) == 11
    assert found() == {("s1", 0, 0, 1, 1, 1, 1, 1)}
    rejected = [r.reason for t in ("protein_hits", "taxon_calls") for r in loads.rejected_records(spark, out, t).collect()]
    assert rejected == ["fields do not match the hit schema", "no call of a sequence"]

    # a second hit file brings s1 its gene, and s10 arrives
    (tmp_path / "s1" / "hits" / "2.tsv").write_text(f"k141_0_1\tCARD:1\t{HIT}\n")
    _all_files(tmp_path, "s10")
    assert load_outputs(spark, out, ["s1", "s10"], patterns) == 9
    assert found() == {("s1", 1, 1, 1, 1, 1, 1, 1), ("s10", 0, 0, 1, 1, 1, 1, 1)}
    assert sorted(r.hit_rank for r in Tables(spark, out).protein_hits.where("sample = 's1'").collect()) == [1, 2]
    assert load_outputs(spark, out, ["s1", "s10"], patterns) == 0

    (tmp_path / "s1" / "genes.tsv").write_text("aro_id\n1\n")
    with pytest.raises(ValueError, match="genes.tsv"):
        load_outputs(spark, out, ["s1"], patterns)


def test_a_load_that_stopped_leaves_no_trace(spark, tmp_path, monkeypatch):
    _all_files(tmp_path, "s1")
    out, listed = str(tmp_path / "tables"), [("s1", "", str(tmp_path / "s1" / "hits"))]
    with monkeypatch.context() as m:
        m.setattr(loads, "start_table", lambda *_: 1 / 0)  # stops before the load takes effect
        with pytest.raises(ZeroDivisionError):
            load_files(spark, out, "protein_hits", listed)
    assert load_files(spark, out, "protein_hits", listed) == 1
    assert Tables(spark, out).protein_hits.count() == 1 and loads.rejected_records(spark, out, "protein_hits").count() == 1


def test_files_of_one_sample_share_one_numbering(spark, tmp_path):
    for name in "ab":
        (tmp_path / f"{name}.tsv").write_text(f"q\t{name}1\t{HIT}\nq\t{name}2\t{HIT}\n")
    listed = spark.createDataFrame([("s1", str(tmp_path / f"{n}.tsv")) for n in "ab"], "sample string, path string")
    assert sorted((r.hit_rank, r.target) for r in files.read_hits(spark, listed).rows.collect()) == [(1, "a1"), (2, "a2"), (3, "b1"), (4, "b2")]
