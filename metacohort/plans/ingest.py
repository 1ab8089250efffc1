"""Start a cohort from files, and keep it current as samples and files arrive: tool outputs become the cohort tables."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metacohort.operators import hits, mobile
from metacohort.sources import files, loads, reports, sinks
from metacohort.sources.files import Loaded
from metacohort.sources.tables import SCHEMAS, Tables

#: What a cohort's files are loaded with: a path with ``{sample}`` in it, or one for each part of a table.
Patterns = dict[str, str | dict[str, str]]


def _checked(rows: DataFrame, ok: Column, reason: str) -> Loaded:
    ok = F.coalesce(ok, F.lit(False))
    return Loaded(rows.where(ok), rows.where(~ok).withColumn("reason", F.lit(reason)))


def _alignments(spark: SparkSession, listed: DataFrame) -> Loaded:
    records = files.read_sam(spark, listed.withColumnRenamed("part", "ref_set"))
    whole = F.forall(F.array("flag", "pos", "mapq"), lambda v: v.isNotNull()) & F.col("cigar").isNotNull()
    found = _checked(records, whole, "fields are missing or no numbers")
    return Loaded(found.rows.distinct(), found.quarantine)


def _taxon_calls(spark: SparkSession, listed: DataFrame) -> Loaded:
    calls = None
    for kind in ("read", "contig"):
        some = listed.where(F.col("part") == kind)
        if not some.isEmpty():
            found = reports.read_result_table(spark, "taxon_calls", some).withColumn("seq_kind", F.lit(kind))
            calls = found if calls is None else calls.unionByName(found)
    ok = F.col("status").isin("C", "U") & (F.col("seq_id") != "") & F.col("taxid").isNotNull()
    return _checked(calls, ok, "no call of a sequence")


def _report(kind: str, *needed: str) -> Callable[[SparkSession, DataFrame], Loaded]:
    def read(spark: SparkSession, listed: DataFrame) -> Loaded:
        rows = reports.read_result_table(spark, kind, listed)
        return _checked(rows, F.forall(F.array(*[F.col(c).cast("string") for c in needed]), lambda v: v.isNotNull()), f"no {' or '.join(needed)}")

    return read


def _tool_files(spark: SparkSession, listed: DataFrame) -> Loaded:
    named, paths = files.listed_files(listed, "sample", "part")
    texts = spark.read.text(paths, wholetext=True).select(
        files.normalize_path(F.col("_metadata.file_path")).alias("file"), F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("content")
    )
    return _checked(texts.join(named, "file").withColumnRenamed("part", "tool").drop("file"), F.col("content") != "", "empty file")


def _taxonomy(spark: SparkSession, listed: DataFrame) -> Loaded:
    paths = {r.part: r.path for r in listed.collect()}
    return _checked(files.read_taxdump(spark, paths["nodes"], paths["names"]), F.col("taxid").isNotNull() & F.col("parent").isNotNull(), "ids are no numbers")


@dataclass(frozen=True)
class Source:
    """How the files of one table are read.

    ``read`` takes the listed files (``sample``, ``part``, ``path``).  ``order`` puts
    neighbours in one range, so that a task writes few samples and a large sample
    is spread over many tasks.  Of rows that agree in ``key``, a sample holds one.
    """

    read: Callable[[SparkSession, DataFrame], Loaded]
    order: tuple[str, ...]
    by: tuple[str, ...] = ("sample",)
    key: tuple[str, ...] = ()


SOURCES = {
    "read_pairs": Source(
        lambda spark, f: files.read_fastq_mates(spark, f.select("sample", F.col("part").cast("int").alias("mate"), "path")),
        ("sample", "read_id"), key=("sample", "read_id"),
    ),
    "contigs": Source(files.read_contigs_fasta, ("sample", "contig"), key=("sample", "contig")),
    "alignments": Source(_alignments, ("sample", "ref_set", "read_id"), by=("sample", "ref_set")),
    "protein_hits": Source(files.read_hits, ("sample", "hit_rank")),
    "taxon_calls": Source(_taxon_calls, ("sample", "seq_id"), by=("sample", "seq_kind")),
    "gene_mapping": Source(_report("gene_mapping", "aro_id"), ("sample",)),
    "bin_lines": Source(lambda spark, f: Loaded(files.read_bin_files(spark, f.withColumnRenamed("part", "binner")), None), ("sample", "line")),
    "bin_scores": Source(_report("bin_scores", "bin"), ("sample",)),
    "bin_quality": Source(_report("bin_quality", "Name"), ("sample",)),
    "bin_taxonomy": Source(_report("bin_taxonomy", "user_genome"), ("sample",)),
    "tool_files": Source(_tool_files, ("sample",)),
    "catalogue": Source(lambda spark, f: Loaded(files.read_catalogue_json(spark, f.first().path), None), ("aro_id",), by=()),
    "taxonomy": Source(_taxonomy, ("taxid",), by=()),
}
#: Tables of the cohort as a whole; their files are loaded once.
SHARED = ("catalogue", "taxonomy")


def read_sample_sheet(spark: SparkSession, path: str) -> DataFrame:
    """``sample``, ``fq1`` and ``fq2`` of every line of a CSV sheet with the header ``sample_name,fq1,fq2``."""
    sheet = spark.read.option("header", True).csv(path)
    return sheet.select(F.col("sample_name").alias("sample"), "fq1", "fq2")


def sample_files(sheet: DataFrame, pattern: str) -> DataFrame:
    """``sample`` and ``path`` of the samples for which ``pattern``, with their name for ``{sample}``, names something."""
    spark = sheet.sparkSession
    paths = [(r.sample, pattern.replace("{sample}", r.sample)) for r in sheet.select("sample").distinct().collect()]
    return spark.createDataFrame([p for p in paths if files.path_kind(spark, p[1])], "sample string, path string")


def load_files(spark: SparkSession, out: str, table: str, listed: list[tuple[str, str, str]]) -> int:
    """Load what is new under ``listed`` paths (``sample``, ``part``, ``path``) into ``table``; returns the number of files.

    ``part`` is what the path tells of its rows beside the sample: the mate of
    reads, the reference set of alignments, the binner, the tool, or ``read`` or
    ``contig`` for taxon calls.  Nothing is read twice: see ``metacohort.sources.loads``.
    """
    source, (new, started) = SOURCES[table], loads.new_files(spark, out, table, listed)
    if not new:
        loads.start_table(spark, out, table)
        return 0
    before = getattr(Tables(spark, out), table) if started else None
    if table in SHARED and before is not None:
        raise ValueError(f"{table} is loaded already, load {', '.join(f[2] for f in new)} into a new folder")
    if before is not None:
        before = before.where(F.col("sample").isin(sorted({f[0] for f in new})))
    named = spark.createDataFrame([f[:3] for f in new], "sample string, part string, path string")
    if table == "protein_hits" and before is not None:
        found = files.read_hits(spark, named, before.groupBy("sample").agg(F.max("hit_rank").alias("last_rank")))
    else:
        found = source.read(spark, named)
    rows = found.rows.select(SCHEMAS[table].fieldNames())
    if source.key:
        rows = rows.dropDuplicates([*source.key])
        if before is not None:
            rows = rows.join(before.select(*source.key), [*source.key], "left_anti")
    rejected = spark.createDataFrame([], loads.REJECTED)
    if found.quarantine is not None:
        bad = found.quarantine
        record = F.to_json(F.struct(*[c for c in bad.columns if c not in ("sample", "reason")]))
        sample = F.col("sample") if "sample" in bad.columns else F.lit(None).cast("string")
        rejected = bad.select(sample.alias("sample"), record.alias("record"), "reason").distinct()
    loads.add_load(out, table, new, rows.repartitionByRange(*source.order), rejected, source.by)
    return len(new)


def load_cohort(spark: SparkSession, sheet_path: str, out: str, **patterns: str | dict[str, str]) -> DataFrame:
    """Load the files of every listed sample into cohort tables that every other job reads.

    ``sheet_path`` names each sample's FASTQ files; one that is missing raises
    FileNotFoundError before anything is written.  ``patterns`` gives, for any table
    of ``SOURCES``, the path of a sample's file or folder with ``{sample}`` for its name:
    ``contigs="/runs/{sample}/contigs.fa"``.  Tables with parts take a path for each:
    ``alignments={"human": ...}``, ``taxon_calls={"read": ..., "contig": ...}``,
    ``bin_lines={"metabat": ...}``, ``taxonomy={"nodes": ..., "names": ...}``.
    ``bin_taxonomy`` names the classifier's manifest, which names the files.  A sample
    may lack any of these.

    A repeated run loads samples and files that are new, and nothing twice.
    Returns ``sample``, ``kind``, ``n_rows`` and ``n_quarantined`` of all loads, zeros included.
    """
    sheet = read_sample_sheet(spark, sheet_path)
    lines = sheet.distinct().collect()
    mates = [(r.sample, mate, path) for r in lines for mate, path in (("1", r.fq1), ("2", r.fq2))]
    if missing := sorted({path for *_, path in mates if files.path_kind(spark, path) is None}):
        raise FileNotFoundError(", ".join(missing))
    load_files(spark, out, "read_pairs", mates)
    load_outputs(spark, out, sorted({r.sample for r in lines}), patterns)
    kinds = ["read_pairs", *[k for k in patterns if k not in SHARED]]
    listed = sheet.select("sample").distinct().select("sample", F.explode(F.array(*map(F.lit, kinds))).alias("kind"))
    counts = loaded_rows(spark, out, kinds)
    return listed.join(counts, ["sample", "kind"], "left").na.fill(0, ["n_rows", "n_quarantined"])


def load_outputs(spark: SparkSession, out: str, samples: list[str], patterns: Patterns) -> int:
    """Load new files of ``samples`` by ``patterns``, as :func:`load_cohort` does; returns the number of files.

    Most tables are small next to reads and alignments, so some are loaded side by side.
    """

    def load(table: str) -> int:
        pattern = patterns[table]
        parts = pattern if isinstance(pattern, dict) else {"": pattern}
        names = [""] if table in SHARED else samples
        listed = [(s, part, p.replace("{sample}", s)) for s in names for part, p in parts.items()]
        if table == "bin_taxonomy":
            manifests = [(s, path) for s, _, path in listed if files.path_kind(spark, path)]
            named = reports.classifier_outputs(spark, spark.createDataFrame(manifests, "sample string, path string")).distinct() if manifests else None
            listed = [(r.sample, "", r.path) for r in named.collect()] if manifests else []
        return load_files(spark, out, table, listed)

    with ThreadPoolExecutor(4) as pool:
        return sum(pool.map(load, patterns))


def loaded_rows(spark: SparkSession, out: str, kinds: list[str]) -> DataFrame:
    """Rows loaded and records set aside, per sample and table: ``sample``, ``kind``, ``n_rows``, ``n_quarantined``."""
    counts = None
    for kind in kinds:
        good = getattr(Tables(spark, out), kind).select("sample", F.lit(1).alias("n_rows"), F.lit(0).alias("n_quarantined"))
        bad = loads.rejected_records(spark, out, kind).distinct().select("sample", F.lit(0).alias("n_rows"), F.lit(1).alias("n_quarantined"))
        found = good.unionByName(bad).groupBy("sample", F.lit(kind).alias("kind")).agg(
            F.sum("n_rows").alias("n_rows"), F.sum("n_quarantined").alias("n_quarantined")
        )
        counts = found if counts is None else counts.unionByName(found)
    return counts


def mobile_resistance_genes(spark: SparkSession, tables_dir: str, plasmids: DataFrame, viruses: DataFrame, out: str) -> DataFrame:
    """Resistance calls on plasmids, viruses and proviruses, written to ``out`` per sample and read back.

    ``plasmids`` and ``viruses`` name each sample's summary file (``sample``, ``path``).
    """
    t = Tables(spark, tables_dir)
    elements = mobile.mobile_elements(
        reports.read_result_table(spark, "plasmids", plasmids), reports.read_result_table(spark, "viruses", viruses)
    )
    found = mobile.genes_on_elements(hits.call_args(t.protein_hits, t.catalogue), t.genes, elements)
    sinks.write_table(found, out)
    return spark.read.schema(found.schema).parquet(out).select(found.columns)
