"""Readers for the files the tools write: FASTQ, FASTA, SAM, search hits, the catalogue and taxonomy dumps.

Text files are read with Spark's text source.  Where line order matters
(FASTQ records, hit ranks), each line's number inside its file is rebuilt
without funnelling a file through one task: every split records its line
count, split offsets are summed per file (a group as large as the file's
number of splits) and each line adds its position inside its split.  A
gzip file is a single split, so convert large gzip inputs to Parquet once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metacohort.operators.reads import invalid_pairs, pair_is_valid
from metacohort.sources.scratch import materialize
from metacohort.sources.tables import HIT_FIELDS


def qualified_uri(spark: SparkSession, path: str) -> str:
    """``path`` as an absolute, encoded URI with its scheme, the way Spark names scanned files."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.makeQualified(hadoop_path).toUri().toString()


def path_kind(spark: SparkSession, path: str) -> str | None:
    """``file``, ``folder``, or None when nothing is there."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(hadoop_path):
        return None
    return "file" if files.getFileStatus(hadoop_path).isFile() else "folder"


def files_at(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Path, size and time of change (ms) of the file at ``path``, or of every file in that folder but hidden ones."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(hadoop_path):
        return []
    depth = files.makeQualified(hadoop_path).depth()
    listed, found = files.listFiles(hadoop_path, True), []
    while listed.hasNext():
        status = listed.next()
        at = status.getPath()
        names = str(at).split("/")[depth - at.depth() :] if at.depth() > depth else []
        if not any(n.startswith(("_", ".")) for n in names):
            found.append((str(at), status.getLen(), status.getModificationTime()))
    return sorted(found)


def listed_files(sheet: DataFrame, *keys: str) -> tuple[DataFrame, list[str]]:
    """The files that ``sheet`` lists in ``path``: rows of ``keys`` and ``file``, the name it has in a scan, and the paths.

    Raises FileNotFoundError when a listed path doesn't exist.
    """
    spark = sheet.sparkSession
    paths = [r.path for r in sheet.select("path").distinct().collect()]
    if missing := [p for p in paths if path_kind(spark, p) is None]:
        raise FileNotFoundError(", ".join(sorted(missing)))
    names = spark.createDataFrame([(p, qualified_uri(spark, p).rstrip("/")) for p in paths], "path string, file string")
    return sheet.select(*keys, "path").join(names, "path").select(*keys, normalize_path(F.col("file")).alias("file")), paths


def normalize_path(path: Column) -> Column:
    """Path text without a ``file:`` scheme, so sheet paths and scanned paths compare equal."""
    return F.regexp_replace(path, r"^file:(//)?", "")


def parent_dir(path: Column) -> Column:
    """The folder part of a path."""
    return F.left(path, F.length(path) - F.length(F.substring_index(path, "/", -1)) - 1)


def _match_files(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Attach the sheet row naming each scanned file, either the file itself or its folder (an equi-join)."""
    keyed = lines.withColumn("_key", F.explode(F.array_distinct(F.array(F.col("file"), parent_dir(F.col("file"))))))
    return keyed.join(files.withColumnRenamed("file", "_key"), "_key").drop("_key")


def _lines_and_splits(spark: SparkSession, paths: list[str]) -> tuple[DataFrame, DataFrame]:
    """Lines of text files, and for every split of a file its number of lines (``size``) and of those before it (``before``)."""
    lines = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_id"), "value"
    )
    splits = lines.groupBy("_path", "_block").agg(F.count(F.lit(1)).alias("size"), F.min("_id").alias("_first"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    return lines, splits.select("*", normalize_path(F.col("_path")).alias("file"), F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))


def _numbered(lines: DataFrame, splits: DataFrame) -> DataFrame:
    """``lines`` with what ``splits`` tell of theirs, and ``line_no`` from ``before`` on; lines aren't shuffled for it, as splits are few."""
    found = lines.join(F.broadcast(splits), ["_path", "_block"])
    return found.withColumn("line_no", F.col("before") + F.col("_id") - F.col("_first")).drop("_path", "_block", "_id", "_first", "size", "before")


def numbered_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Lines of text files as ``(file, line_no, value)`` with 0-based line numbers inside each file."""
    return _numbered(*_lines_and_splits(spark, paths)).select("file", "line_no", "value")


@dataclass
class Loaded:
    """Rows that passed validation and rows set aside with a reason."""

    rows: DataFrame
    quarantine: DataFrame


def _fastq_records(lines: DataFrame) -> DataFrame:
    rec = lines.select(
        "sample", "mate", "file", F.floor(F.col("line_no") / 4).alias("record"), (F.col("line_no") % 4).alias("field"),
        F.regexp_replace("value", r"\r$", "").alias("value"),
    )
    per = rec.groupBy("sample", "mate", "file", "record").agg(
        *[F.max(F.when(F.col("field") == i, F.col("value"))).alias(n) for i, n in enumerate(["head", "seq", "plus", "qual"])]
    )
    read_id = F.regexp_replace(F.regexp_extract("head", r"^@(\S+)", 1), r"/[12]$", "")
    return per.select("sample", "mate", read_id.alias("read_id"), "head", "seq", "plus", "qual")


def read_fastq_pairs(spark: SparkSession, sheet: DataFrame) -> Loaded:
    """Read pairs of every sample of ``sheet`` (``sample``, ``fq1``, ``fq2``: files or folders of plain or gzip FASTQ).

    Records are four lines; mates are joined on read id within a sample.
    Malformed records, unpaired mates and pairs failing validation go to the
    quarantine with a reason.
    """
    return read_fastq_mates(spark, sheet.select("sample", F.lit(1).alias("mate"), F.col("fq1").alias("path")).unionByName(
        sheet.select("sample", F.lit(2).alias("mate"), F.col("fq2").alias("path"))
    ))


def read_fastq_mates(spark: SparkSession, mates: DataFrame) -> Loaded:
    """:func:`read_fastq_pairs` for files listed one by one (``sample``, ``mate``: 1 or 2, ``path``).

    Records are kept with the job's state, so that nothing later reads the files again.
    """
    files, paths = listed_files(mates, "sample", "mate")
    lines, splits = _lines_and_splits(spark, paths)
    records = materialize(_fastq_records(_numbered(lines, _match_files(splits, files))), "fastq_records")
    well_formed = (
        F.col("head").startswith("@") & F.col("plus").startswith("+") & F.col("seq").isNotNull()
        & F.col("qual").isNotNull() & (F.col("read_id") != "")
    )
    bad_records = records.where(~F.coalesce(well_formed, F.lit(False))).select(
        "sample", "read_id", F.lit("malformed FASTQ record").alias("reason")
    )
    good = records.where(well_formed)
    m1 = good.where(F.col("mate") == 1).select("sample", "read_id", F.col("seq").alias("seq1"), F.col("qual").alias("qual1"))
    m2 = good.where(F.col("mate") == 2).select("sample", "read_id", F.col("seq").alias("seq2"), F.col("qual").alias("qual2"))
    pairs = m1.join(m2, ["sample", "read_id"], "full")
    unpaired = pairs.where(F.col("seq1").isNull() | F.col("seq2").isNull()).select(
        "sample", "read_id", F.lit("mate missing").alias("reason")
    )
    complete = pairs.where(F.col("seq1").isNotNull() & F.col("seq2").isNotNull())
    invalid = invalid_pairs(complete).select("sample", "read_id", "reason")
    quarantine = bad_records.unionByName(unpaired).unionByName(invalid)
    return Loaded(complete.where(pair_is_valid()).dropDuplicates(["sample", "read_id"]), quarantine)


def read_fasta(spark: SparkSession, paths: list[str]) -> DataFrame:
    """FASTA records as ``(file, id, header, seq)``: ``header`` is the line after ``>``, ``seq`` joins the rest."""
    # A record starts with ">" at the start of a line; only a file's first record keeps it.
    recs = spark.read.option("lineSep", "\n>").text(paths).select(
        normalize_path(F.col("_metadata.file_path")).alias("file"), F.regexp_replace("value", r"^\s*>", "").alias("value")
    )
    recs = recs.where(F.col("value") != "")
    header = F.regexp_replace(F.substring_index("value", "\n", 1), r"\r$", "")
    body = F.expr("substr(value, instr(value, '\n') + 1)")
    seq = F.when(F.instr("value", "\n") > 0, F.regexp_replace(body, r"\s+", "")).otherwise(F.lit(""))
    return recs.select("file", F.regexp_extract(header, r"^(\S+)", 1).alias("id"), header.alias("header"), seq.alias("seq"))


def read_contigs_fasta(spark: SparkSession, sample_files: DataFrame) -> Loaded:
    """Contigs of each sample (``sample``, ``path``); records whose sequence is not ``ACGTN`` are quarantined."""
    files, paths = listed_files(sample_files, "sample")
    recs = _match_files(read_fasta(spark, paths), files).select(
        "sample", F.col("id").alias("contig"), F.concat(F.lit(">"), F.col("header")).alias("header"), "seq"
    )
    ok = F.col("seq").rlike(r"^[ACGTN]*\z")
    return Loaded(recs.where(ok), recs.where(~ok).withColumn("reason", F.lit("sequence letter outside ACGTN")))


def read_sam(spark: SparkSession, sample_files: DataFrame) -> DataFrame:
    """Alignment records from SAM text (``sample``, ``ref_set``, ``path``); header lines starting with ``@`` are skipped."""
    files, paths = listed_files(sample_files, "sample", "ref_set")
    lines = spark.read.text(paths).select(normalize_path(F.col("_metadata.file_path")).alias("file"), "value")
    body = lines.where(~F.col("value").startswith("@") & (F.col("value") != ""))
    f = F.split("value", "\t")
    return _match_files(body, files).select(
        "sample", "ref_set", f[0].alias("read_id"), f[1].try_cast("int").alias("flag"), f[2].alias("target"),
        f[3].try_cast("long").alias("pos"), f[4].try_cast("int").alias("mapq"), f[5].alias("cigar"),
    )


def read_hits(spark: SparkSession, sample_files: DataFrame, ranked: DataFrame | None = None) -> Loaded:
    """Headerless 12-column tab-separated hits (plain or gzip) per sample; the line number (from 1) is ``hit_rank``.

    The lines of a sample's files are numbered on from file to file, in name
    order.  ``ranked`` (``sample``, ``last_rank``) gives the rank after which a
    sample's numbers go on, for files that follow earlier ones.  Rows whose fields
    do not parse into the hit schema are quarantined.  Parsed lines are kept with the job's
    state, so that nothing later reads the files again.
    """
    files, paths = listed_files(sample_files, "sample")
    lines, splits = _lines_and_splits(spark, paths)
    splits = _match_files(splits, files)
    in_order = Window.partitionBy("sample").orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.groupBy("sample", "file").agg(F.max(F.col("before") + F.col("size")).alias("n")).select(
        "sample", "file", F.coalesce(F.sum("n").over(in_order), F.lit(0)).alias("start")
    )
    if ranked is not None:
        starts = starts.join(ranked, "sample", "left").select("sample", "file", (F.col("start") + F.coalesce("last_rank", F.lit(0))).alias("start"))
    lines = _numbered(lines, splits.join(starts, ["sample", "file"]))
    f = F.split(F.regexp_replace("value", r"\r$", ""), "\t")
    cols = [F.get(f, i).try_cast(t).alias(n) if not isinstance(t, T.StringType) else F.get(f, i).alias(n) for i, (n, t) in enumerate(HIT_FIELDS)]
    parsed = lines.select("sample", *cols, (F.col("start") + F.col("line_no") + 1).alias("hit_rank"), F.size(f).alias("_n"), "value")
    ok = F.col("_n") == len(HIT_FIELDS)
    for n, _ in HIT_FIELDS:
        ok = ok & F.col(n).isNotNull()
    parsed = materialize(parsed.withColumn("value", F.when(~ok, F.col("value"))), "parsed_hits")
    rows = parsed.where(ok).select("sample", *[n for n, _ in HIT_FIELDS], "hit_rank")
    bad = parsed.where(~ok).select("sample", "hit_rank", "value", F.lit("fields do not match the hit schema").alias("reason"))
    return Loaded(rows, bad)


CATALOGUE_FIELDS = ["ARO_name", "classes", "antibiotics", "gene_family", "resistance_mechanism", "ref_length"]


def read_catalogue_json(spark: SparkSession, path: str) -> DataFrame:
    """One JSON object keyed by ARO id -> one row per id; other fields kept in ``extra`` as JSON text."""
    doc = spark.read.text(path, wholetext=True)
    entries = doc.select(F.explode(F.from_json("value", "map<string, map<string, string>>")).alias("aro_id", "f"))
    known = F.array(*[F.lit(c) for c in CATALOGUE_FIELDS])
    return entries.select(
        "aro_id",
        *[F.col("f")[c].alias(c) for c in CATALOGUE_FIELDS[:-1]],
        F.col("f")["ref_length"].try_cast("long").alias("ref_length"),
        F.map_filter("f", lambda k, v: ~F.array_contains(known, k)).alias("extra"),
    )


def read_taxdump(spark: SparkSession, nodes_path: str, names_path: str) -> DataFrame:
    """Taxonomy from ``nodes.dmp`` and ``names.dmp`` (fields separated by ``\\t|\\t``); scientific names only."""
    def fields(path):
        return spark.read.text(path).select(F.split(F.regexp_replace("value", r"\t\|$", ""), r"\t\|\t").alias("f"))
    nodes = fields(nodes_path).select(
        F.col("f")[0].try_cast("long").alias("taxid"), F.col("f")[1].try_cast("long").alias("parent"),
        F.col("f")[2].alias("rank"),
    )
    names = fields(names_path).where(F.col("f")[3] == "scientific name").select(
        F.col("f")[0].try_cast("long").alias("taxid"), F.col("f")[1].alias("name")
    )
    return nodes.join(names, "taxid", "left").select("taxid", "parent", "rank", "name")


def read_bin_files(spark: SparkSession, sample_files: DataFrame) -> DataFrame:
    """Raw binner output as ``bin_lines``: every line of the files listed (``sample``, ``binner``, ``path``: a file or folder)."""
    files, paths = listed_files(sample_files, "sample", "binner")
    lines = spark.read.text(paths).select(
        normalize_path(F.col("_metadata.file_path")).alias("file"), F.col("_metadata.file_name").alias("file_name"),
        F.col("value").alias("line"),
    )
    return _match_files(lines, files).select("sample", "binner", "file_name", "line")
