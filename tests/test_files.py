"""Round trips through the file formats: what is written and read back equals the table it came from."""

import gzip
import json
import os
import tempfile

from pyspark.sql import functions as F

from metacohort.operators import reads as rd
from metacohort.sources import files, sinks
from metacohort.sources.tables import load


def _tmp(prefix):
    return tempfile.mkdtemp(prefix=prefix, dir="/tmp")


def _rows(df):
    return sorted(str(tuple(r)) for r in df.collect())


def test_fastq_pairs_round_trip(spark, sf_dir):
    pairs = rd.valid_pairs(load(spark, sf_dir, "read_pairs"))
    out = os.path.join(_tmp("fastq-"), "out")
    sinks.write_fastq_pairs(pairs, out, partitions=5)
    samples = [r.sample for r in pairs.select("sample").distinct().collect()]
    sheet = spark.createDataFrame(
        [(s, f"{out}/sample={s}/mate=1", f"{out}/sample={s}/mate=2") for s in samples], "sample string, fq1 string, fq2 string"
    )
    loaded = files.read_fastq_pairs(spark, sheet)
    assert _rows(loaded.rows) == _rows(pairs)
    assert loaded.quarantine.count() == 0
    # Part files of the two mates hold the same reads in the same order.
    s = samples[0]
    names = sorted(os.listdir(f"{out}/sample={s}/mate=1"))
    part = [n for n in names if n.startswith("part-")][0]
    with gzip.open(f"{out}/sample={s}/mate=1/{part}", "rt") as a:
        ids1 = [line for i, line in enumerate(a) if i % 4 == 0]
    twin = [n for n in os.listdir(f"{out}/sample={s}/mate=2") if n.startswith(part[:10])][0]
    with gzip.open(f"{out}/sample={s}/mate=2/{twin}", "rt") as b:
        ids2 = [line for i, line in enumerate(b) if i % 4 == 0]
    assert ids1 == ids2 and len(ids1) > 0


def test_fastq_gzip_files_with_bad_records(spark):
    d = _tmp("fastq-gz-")
    # Made-up reads: the quality of r2 starts with '@' (Phred 31), r3's quality is too short, r4 lacks a mate.
    mate1 = ["@r1/1", "ACGT", "+", "IIII", "@r2/1", "GGCC", "+", "@III", "@r3/1", "ACGT", "+", "II", "@r4/1", "AAAA", "+", "IIII"]
    mate2 = ["@r1/2", "TTTT", "+", "IIII", "@r2/2", "CCAA", "+", "IIII", "@r3/2", "ACGT", "+", "IIII"]
    for name, lines in (("a_1.fq.gz", mate1), ("a_2.fq.gz", mate2)):
        with gzip.open(os.path.join(d, name), "wt") as f:
            f.write("\n".join(lines) + "\n")
    sheet = spark.createDataFrame([("a", f"{d}/a_1.fq.gz", f"{d}/a_2.fq.gz")], "sample string, fq1 string, fq2 string")
    loaded = files.read_fastq_pairs(spark, sheet)
    assert sorted((r.read_id, r.qual1) for r in loaded.rows.collect()) == [("r1", "IIII"), ("r2", "@III")]
    assert sorted((r.read_id, r.reason) for r in loaded.quarantine.collect()) == [
        ("r3", "mate1: quality length differs"), ("r4", "mate missing")]


def test_hits_round_trip_over_many_splits(spark, sf_dir):
    hits = load(spark, sf_dir, "protein_hits").dropDuplicates(["sample", "hit_rank"])
    d = _tmp("hits-")
    paths = []
    for s in [r.sample for r in hits.select("sample").distinct().collect()]:
        rows = hits.where(F.col("sample") == s).orderBy("hit_rank").collect()
        text = "".join("\t".join(str(getattr(r, c)) for c in hits.columns[1:-1]) + "\n" for r in rows)
        if s == "s1":
            path = os.path.join(d, f"{s}.tsv")
            with open(path, "w") as f:
                f.write(text + "not\ta\thit\n")
        else:
            path = os.path.join(d, f"{s}.tsv.gz")
            with gzip.open(path, "wt") as f:
                f.write(text)
        paths.append((s, path))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "32k")
    try:
        loaded = files.read_hits(spark, spark.createDataFrame(paths, "sample string, path string"))
        assert _rows(loaded.rows.select(hits.columns)) == _rows(hits.select(hits.columns))
        assert [r.value for r in loaded.quarantine.collect()] == ["not\ta\thit"]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_loaded_rows_do_not_read_the_files_again(spark):
    d = _tmp("read-once-")
    # Made-up reads and hits.
    for name, text in (("1.fq", "@r1\nACGT\n+\nIIII\n"), ("2.fq", "@r1\nTTTT\n+\nIIII\n"), ("hits.tsv", "q\tt\t90\t9\t0\t0\t1\t9\t1\t9\t0.1\t50\n")):
        with open(os.path.join(d, name), "w") as f:
            f.write(text)
    reads = files.read_fastq_pairs(spark, spark.createDataFrame([("a", f"{d}/1.fq", f"{d}/2.fq")], "sample string, fq1 string, fq2 string"))
    hits = files.read_hits(spark, spark.createDataFrame([("a", f"{d}/hits.tsv")], "sample string, path string"))
    for loaded in (reads, hits):
        assert loaded.rows.count() == 1 and loaded.quarantine.count() == 0
        assert not [f for df in (loaded.rows, loaded.quarantine) for f in df.inputFiles() if d in f]


def test_contigs_fasta_round_trip(spark, sf_dir):
    contigs = load(spark, sf_dir, "contigs")
    out = os.path.join(_tmp("fasta-"), "out")
    clean = contigs.where(F.col("seq").rlike("^[ACGTN]*$")).withColumn("h", F.regexp_replace("header", "^>", ""))
    sinks.write_fasta(clean, out, ["sample"], header="h")
    samples = [r.sample for r in contigs.select("sample").distinct().collect()]
    sheet = spark.createDataFrame([(s, f"{out}/sample={s}") for s in samples], "sample string, path string")
    loaded = files.read_contigs_fasta(spark, sheet)
    # A carriage return ending a header line is a line-end artifact: the reader drops it.
    expected = clean.select(
        "sample", F.regexp_extract("header", r"^>(\S+)", 1).alias("contig"), F.regexp_replace("header", "\r$", "").alias("header"), "seq"
    )
    assert _rows(loaded.rows) == _rows(expected)


def test_sam_round_trip(spark, sf_dir):
    al = load(spark, sf_dir, "alignments")
    d = _tmp("sam-")
    sheet = []
    for key in al.select("sample", "ref_set").distinct().collect():
        rows = al.where((F.col("sample") == key.sample) & (F.col("ref_set") == key.ref_set)).collect()
        path = os.path.join(d, f"{key.sample}.{key.ref_set}.sam")
        with open(path, "w") as f:
            f.write("@HD\tVN:1.6\n@SQ\tSN:x\tLN:10\n")
            for r in rows:
                f.write("\t".join([r.read_id, str(r.flag), r.target, str(r.pos), str(r.mapq), r.cigar, "*", "0", "0", "*", "*"]) + "\n")
        sheet.append((key.sample, key.ref_set, path))
    got = files.read_sam(spark, spark.createDataFrame(sheet, "sample string, ref_set string, path string"))
    assert _rows(got) == _rows(al)


def test_catalogue_json_and_taxdump(spark, sf_dir):
    cat = load(spark, sf_dir, "catalogue")
    d = _tmp("dims-")
    doc = {r.aro_id: {**{k: v for k, v in r.asDict().items() if k != "aro_id" and v is not None}, "model_id": "7"} for r in cat.collect()}
    with open(os.path.join(d, "card.json"), "w", encoding="utf-8") as f:
        json.dump(doc, f, ensure_ascii=False)
    got = files.read_catalogue_json(spark, os.path.join(d, "card.json"))
    assert _rows(got.drop("extra")) == _rows(cat)
    assert got.where(F.col("extra")["model_id"] == "7").count() == cat.count()

    tax = load(spark, sf_dir, "taxonomy")
    with open(os.path.join(d, "nodes.dmp"), "w") as n, open(os.path.join(d, "names.dmp"), "w", encoding="utf-8") as m:
        for r in tax.collect():
            n.write(f"{r.taxid}\t|\t{r.parent}\t|\t{r['rank']}\t|\t\t|\n")
            m.write(f"{r.taxid}\t|\t{r.name}\t|\t\t|\tscientific name\t|\n")
            m.write(f"{r.taxid}\t|\tother {r.taxid}\t|\t\t|\tsynonym\t|\n")
    got = files.read_taxdump(spark, os.path.join(d, "nodes.dmp"), os.path.join(d, "names.dmp"))
    assert _rows(got) == _rows(tax)


def test_bin_files_round_trip(spark, sf_dir):
    lines = load(spark, sf_dir, "bin_lines")
    d = _tmp("bins-")
    dirs = []
    for key in lines.select("sample", "binner").distinct().collect():
        folder = os.path.join(d, key.sample, key.binner)
        os.makedirs(folder)
        dirs.append((key.sample, key.binner, folder))
        by_file = {}
        for r in lines.where((F.col("sample") == key.sample) & (F.col("binner") == key.binner)).collect():
            by_file.setdefault(r.file_name, []).append(r.line)
        for name, ls in by_file.items():
            with open(os.path.join(folder, name), "w") as f:
                f.write("\n".join(ls) + "\n")
    got = files.read_bin_files(spark, spark.createDataFrame(dirs, "sample string, binner string, path string"))
    assert _rows(got) == _rows(lines)


def test_wide_export_zero_fills_in_code_point_order(spark):
    long_df = spark.createDataFrame(
        [("s1", "c1", 2, "b", 1), ("s1", "c1", 2, "B", 2), ("s1", "c2", 1, None, 0)],
        "sample string, contig string, n_args long, drug_class string, hits long",
    )
    out = os.path.join(_tmp("wide-"), "out")
    sinks.write_wide(long_df, out, ["sample", "contig", "n_args"], "drug_class", "hits", ["b", "a", "B"])
    with sinks.case_sensitive_names(spark):
        back = spark.read.option("header", True).csv(out)
        assert back.columns == ["contig", "n_args", "B", "a", "b", "sample"]
        rows = sorted(tuple(r) for r in back.collect())
    assert rows == [("c1", "2", "2", "0", "1", "s1"), ("c2", "1", "0", "0", "0", "s1")]


def _write_tsv(df, path, header_case=str):
    rows = df.collect()
    with open(path, "w", encoding="utf-8") as f:
        f.write("\t".join(header_case(c) for c in df.columns) + "\n")
        for r in rows:
            f.write("\t".join("N/A" if v is None else str(v) for v in r) + "\n")


def test_report_tables_load_by_header(spark, sf_dir):
    from metacohort.sources import reports

    d = _tmp("reports-")
    for kind, case in (("bin_scores", str), ("bin_quality", str.lower), ("bin_taxonomy", str)):
        table = load(spark, sf_dir, kind)
        sheet = []
        for s in [r.sample for r in table.select("sample").distinct().collect()]:
            part = table.where(F.col("sample") == s).drop("sample")
            cols = list(reversed(part.columns))  # columns in another order still load
            path = os.path.join(d, f"{kind}.{s}.tsv")
            _write_tsv(part.select(cols), path, case)
            sheet.append((s, path))
        got = reports.read_result_table(spark, kind, spark.createDataFrame(sheet, "sample string, path string"))
        # The files write a missing value as N/A: text columns keep it, numeric columns read it as NULL.
        expected = table.select(got.columns).fillna("N/A", subset=[f.name for f in table.schema.fields
                                                                    if f.dataType.simpleString() == "string"])
        assert _rows(got) == _rows(expected), kind


def test_abundance_trailers_and_manifest(spark, sf_dir):
    from metacohort.sources import reports

    d = _tmp("reports-")
    # Made-up abundance table: two taxa, then the three summary rows the classifier appends.
    with open(os.path.join(d, "genus.tsv"), "w") as f:
        f.write("file\tpercent\treads\ttaxon_id\ttaxon_name\n")
        f.write("x\t60.0\t6\t10\tAlpha\nx\t30.0\t3\t11\tBeta\n")
        f.write("x\t5.0\t1\tNA\tViruses\nx\t3.0\t0\tNA\tcannot be assigned to a genus\nx\t2.0\t0\tNA\tunclassified\n")
    ab = reports.read_result_table(spark, "taxon_abundance", spark.createDataFrame([("s1", os.path.join(d, "genus.tsv"))], "sample string, path string"))
    assert sorted((r.taxon_name, r.is_trailer) for r in ab.collect()) == [
        ("Alpha", False), ("Beta", False), ("Viruses", True), ("cannot be assigned to a genus", True), ("unclassified", True)]

    tax = load(spark, sf_dir, "bin_taxonomy").where(F.col("sample") == "s1").drop("sample")
    bac, arc = os.path.join(d, "gtdbtk.bac120.summary.tsv"), os.path.join(d, "gtdbtk.ar53.summary.tsv")
    _write_tsv(tax, bac)
    _write_tsv(tax.limit(2), arc)
    manifest = {"steps": [{"name": "identify", "output_files": {}},
                          {"name": "classify", "output_files": {"bac120": [bac, bac + ".tree"], "ar53": [arc], "other": [bac]}}]}
    with open(os.path.join(d, "manifest.json"), "w") as f:
        json.dump(manifest, f)
    merged = reports.merge_bin_taxonomy(spark, spark.createDataFrame([("s1", os.path.join(d, "manifest.json"))], "sample string, path string"))
    assert merged.count() == tax.count() + 2
