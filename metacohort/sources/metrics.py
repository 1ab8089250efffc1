"""Per-sample run metrics from the tools' JSON reports and text logs.

* QC report (JSON): ``summary.before_filtering.total_reads`` and, after
  filtering, ``total_reads``, ``total_bases`` and ``q30_rate``.
* Filter log: the first line containing ``processed``; its third token is
  the number of pairs kept, so reads are twice it.
* Assembler log: the last line containing ``total``, like
  ``3 contigs, total 1500 bp, min 300 bp, max 700 bp, avg 500 bp, N50 500 bp``.
* Count file: one integer on its first line (records mapped back).

Each parser takes ``sample`` and ``content``, a tool's whole text; these texts
are small.  :func:`read_contents` loads them from files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metacohort.sources.files import _match_files, listed_files, normalize_path

QC_SCHEMA = (
    "summary struct<before_filtering: struct<total_reads: bigint>, "
    "after_filtering: struct<total_reads: bigint, total_bases: bigint, q30_rate: double>>"
)
ASSEMBLY_LINE = r"(\d+) contigs, total (\d+) bp, min (\d+) bp, max (\d+) bp, avg (\d+) bp, N50 (\d+) bp"


def read_contents(spark: SparkSession, sample_files: DataFrame) -> DataFrame:
    """``sample`` and ``content`` of each ``(sample, path)`` row; the files of a folder are joined in name order."""
    files, paths = listed_files(sample_files, "sample")
    texts = spark.read.text(paths, wholetext=True).select(normalize_path(F.col("_metadata.file_path")).alias("file"), "value")
    parts = _match_files(texts, files).groupBy("sample").agg(F.array_sort(F.collect_list(F.struct("file", "value"))).alias("parts"))
    return parts.select("sample", F.array_join("parts.value", "").alias("content"))


def qc_reports(contents: DataFrame) -> DataFrame:
    """Read and base counts and Q30 rate from each sample's QC JSON report."""
    summary = contents.select("sample", F.from_json("content", QC_SCHEMA)["summary"].alias("summary"))
    return summary.select(
        "sample",
        F.col("summary.before_filtering.total_reads").alias("reads_before"),
        F.col("summary.after_filtering.total_reads").alias("reads_after_qc"),
        F.col("summary.after_filtering.total_bases").alias("bases_after_qc"),
        F.col("summary.after_filtering.q30_rate").alias("q30_rate_after_qc"),
    )


def filter_logs(contents: DataFrame) -> DataFrame:
    """Reads left after a filter: twice the third token of the first line containing ``processed``."""
    line = F.regexp_extract("content", r"(?m)^.*processed.*$", 0)
    token = F.try_element_at(F.split(F.trim(line), r"\s+"), F.lit(3))
    return contents.select("sample", (token.try_cast("long") * 2).alias("reads_after_filter"))


def assembler_logs(contents: DataFrame) -> DataFrame:
    """Contig count, total, min, max, mean and N50 from the last line containing ``total``."""
    last = F.try_element_at(F.regexp_extract_all("content", F.lit(r"(?m)^.*total.*$"), 0), F.lit(-1))
    names = ["n_contigs", "assembly_size", "min_contig", "longest_contig", "average_contig", "n50"]
    return contents.select("sample", last.alias("line")).select(
        "sample", *[F.regexp_extract("line", ASSEMBLY_LINE, i + 1).try_cast("long").alias(n) for i, n in enumerate(names)]
    )


def count_files(contents: DataFrame, name: str = "mapped_reads") -> DataFrame:
    """The integer on the first line of each sample's count file."""
    return contents.select("sample", F.trim(F.substring_index("content", "\n", 1)).try_cast("long").alias(name))


def run_metrics(qc: DataFrame, filtered: DataFrame, assembly: DataFrame, mapped: DataFrame) -> DataFrame:
    """All metrics per sample; a metric whose source is missing stays NULL."""
    samples = qc.select("sample").unionByName(filtered.select("sample")).unionByName(
        assembly.select("sample")).unionByName(mapped.select("sample")).distinct()
    return (
        samples.join(qc, "sample", "left").join(filtered, "sample", "left")
        .join(assembly, "sample", "left").join(mapped, "sample", "left")
    )
