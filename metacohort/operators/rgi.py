"""Reports of a model-based resistance-gene tool run on assembled proteins and on MAGs.

The tool writes, per sample (or per MAG), a table with one row per open
reading frame (``ORF_ID``, hit ``ID``, ``Cut_Off`` class, best-hit names,
identity, reference length share and bit scores) and a JSON detail file
keyed by ``ORF_ID`` then ``ID`` holding each hit's e-value.  The summaries
add the e-value, keep the useful columns and sort as the reports do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metacohort.sources.files import _match_files, listed_files, normalize_path

MIN_REFERENCE_SHARE = 15.0
TOOL_COLUMNS = {
    "Best_Identities": "best_identities",
    "Percentage Length of Reference Sequence": "pct_length_of_reference",
    "Cut_Off": "cut_off",
    "Best_Hit_ARO": "best_hit_aro",
    "ARO": "aro",
    "Pass_Bitscore": "pass_bitscore",
    "Best_Hit_Bitscore": "best_hit_bitscore",
    "AMR Gene Family": "amr_gene_family",
    "Drug Class": "drug_class",
    "Resistance Mechanism": "resistance_mechanism",
    "Antibiotic": "antibiotic",
}
DOUBLE_COLUMNS = {"Best_Identities", "Percentage Length of Reference Sequence", "Pass_Bitscore", "Best_Hit_Bitscore"}


def read_tool_tables(spark: SparkSession, files: DataFrame, keys: list[str]) -> DataFrame:
    """Tab-separated tool tables with a header; ``files`` names ``keys`` (e.g. sample, MAG) and ``path``."""
    f, paths = listed_files(files, *keys)
    raw = spark.read.option("header", True).option("sep", "\t").csv(paths).withColumn(
        "file", normalize_path(F.col("_metadata.file_path"))
    )
    rows = _match_files(raw, f)
    cols = [F.col(f"`{c}`").try_cast("double").alias(c) if c in DOUBLE_COLUMNS else F.col(f"`{c}`") for c in TOOL_COLUMNS]
    return rows.select(*keys, "ORF_ID", "ID", *cols)


def read_details(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Detail JSON files (one object per file: ``ORF_ID -> ID -> {evalue}``) as ``(sample, ORF_ID, ID, evalue)``."""
    f, paths = listed_files(files, "sample")
    docs = spark.read.text(paths, wholetext=True).select(normalize_path(F.col("_metadata.file_path")).alias("file"), "value")
    return parse_details(_match_files(docs, f), "value", ["sample"])


def parse_details(docs: DataFrame, text: str, keys: list[str]) -> DataFrame:
    """E-value of every hit in detail JSON texts: ``keys``, ``ORF_ID``, ``ID``, ``evalue``."""
    parsed = docs.select(*keys, F.explode(F.from_json(text, "map<string, map<string, struct<evalue: double>>>")).alias("ORF_ID", "hits"))
    return parsed.select(*keys, "ORF_ID", F.explode("hits").alias("ID", "d")).select(*keys, "ORF_ID", "ID", "d.evalue")


def _report(calls: DataFrame, details: DataFrame, keys: list[str]) -> DataFrame:
    # one protein may lie in several MAGs, each with details of its own
    same = [c for c in (*keys, "ORF_ID", "ID") if c in details.columns]
    joined = calls.join(details.withColumnRenamed("evalue", "_e"), same, "left")
    return joined.select(
        *keys, F.col("ORF_ID").alias("orf_id"), F.col("_e").alias("evalue"),
        *[F.col(f"`{c}`").alias(n) for c, n in TOOL_COLUMNS.items()],
    )


def assembly_arg_summary(calls: DataFrame, details: DataFrame, min_share: float = MIN_REFERENCE_SHARE) -> DataFrame:
    """Per sample: calls covering more than ``min_share`` percent of the reference, with e-values.

    Sorted by cut-off class (alphabetically), then identity and reference share, both descending.
    """
    out = _report(calls, details, ["sample"]).where(F.col("pct_length_of_reference") > min_share)
    return out.orderBy("sample", "cut_off", F.col("best_identities").desc(), F.col("pct_length_of_reference").desc(), "orf_id")


def mag_arg_summary(calls: DataFrame, details: DataFrame) -> DataFrame:
    """The per-MAG tables of all samples together, with e-values; sorted by cut-off, then bit score descending."""
    out = _report(calls, details, ["sample", "MAG"])
    return out.orderBy("sample", "cut_off", F.col("best_hit_bitscore").desc(), "MAG", "orf_id")
