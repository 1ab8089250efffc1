"""Per-sample tool report tables (tab-separated) loaded as cohort tables.

Columns are matched by header name, case-insensitively and in any order,
so reports that rename case or reorder columns still load; values are cast
to the cohort schema (``N/A`` and other unparsable numbers become NULL).
Abundance tables end with three summary rows, flagged ``is_trailer``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metacohort.sources.files import _match_files, listed_files, normalize_path, numbered_lines
from metacohort.sources.tables import SCHEMAS

TRAILER_ROWS = 3
ABUNDANCE_SCHEMA = T.StructType([
    T.StructField("file", T.StringType()), T.StructField("percent", T.DoubleType()), T.StructField("reads", T.LongType()),
    T.StructField("taxon_id", T.LongType()), T.StructField("taxon_name", T.StringType()),
])
ELEMENT_SCHEMA = T.StructType([T.StructField("seq_name", T.StringType()), T.StructField("length", T.LongType())])
OTHER_REPORTS = {"taxon_abundance": ABUNDANCE_SCHEMA, "plasmids": ELEMENT_SCHEMA, "viruses": ELEMENT_SCHEMA}
CALL_COLUMNS = [("status", T.StringType()), ("seq_id", T.StringType()), ("taxid", T.LongType()), ("score", T.LongType())]


def _lines(spark: SparkSession, sample_files: DataFrame) -> DataFrame:
    files, paths = listed_files(sample_files, "sample")
    lines = _match_files(numbered_lines(spark, paths), files)
    return lines.withColumn("fields", F.split(F.regexp_replace("value", r"\r$", ""), "\t"))


def _typed(value, dtype):
    return value if isinstance(dtype, T.StringType) else value.try_cast(dtype)


def read_result_table(spark: SparkSession, kind: str, sample_files: DataFrame) -> DataFrame:
    """Load one kind of report (``bin_scores``, ``bin_quality``, ``bin_taxonomy``, ``taxon_abundance``,
    ``taxon_calls``, ``plasmids``, ``viruses``) for every ``(sample, path)`` row; ``sample`` comes from the row naming the file."""
    lines = _lines(spark, sample_files)
    if kind == "taxon_calls":
        return lines.where(F.col("value") != "").select(
            "sample", *[_typed(F.get("fields", F.lit(i)), t).alias(n) for i, (n, t) in enumerate(CALL_COLUMNS)]
        )
    schema = OTHER_REPORTS.get(kind) or T.StructType([f for f in SCHEMAS[kind].fields if f.name != "sample"])
    headers = lines.where(F.col("line_no") == 0).select(
        "file", F.transform("fields", lambda h: F.lower(F.trim(h))).alias("header")
    )
    sizes = lines.groupBy("file").agg(F.max("line_no").alias("last"))
    body = lines.where((F.col("line_no") > 0) & (F.col("value") != "")).join(headers, "file").join(sizes, "file")
    cols = []
    for f in schema.fields:
        at = F.array_position(F.col("header"), F.lit(f.name.lower()))
        cols.append(_typed(F.when(at > 0, F.element_at(F.col("fields"), at.cast("int"))), f.dataType).alias(f.name))
    out = body.select("sample", *cols, (F.col("line_no") > F.col("last") - TRAILER_ROWS).alias("is_trailer"))
    return out if kind == "taxon_abundance" else out.drop("is_trailer")


MANIFEST_SCHEMA = "steps array<struct<name: string, output_files: map<string, array<string>>>>"


def classifier_outputs(spark: SparkSession, manifests: DataFrame) -> DataFrame:
    """The bin taxonomy files (``sample``, ``path``) that each sample's classifier manifest (``sample``, ``path``) names.

    They are the output files of the first step named ``classify`` that end in
    ``.<key>.summary.tsv`` (one per marker set, e.g. bacteria and archaea).
    """
    files, paths = listed_files(manifests, "sample")
    docs = spark.read.schema(MANIFEST_SCHEMA).option("multiLine", True).json(paths).select(
        normalize_path(F.col("_metadata.file_path")).alias("file"), "steps"
    )
    step = F.try_element_at(F.filter("steps", lambda s: s["name"] == "classify"), F.lit(1))
    outputs = _match_files(docs, files).select("sample", F.explode_outer(step["output_files"]).alias("key", "paths"))
    listed = outputs.select("sample", "key", F.explode("paths").alias("path")).where(
        F.col("path").endswith(F.concat(F.lit("."), F.col("key"), F.lit(".summary.tsv")))
    )
    return listed.select("sample", "path")


def merge_bin_taxonomy(spark: SparkSession, manifests: DataFrame) -> DataFrame:
    """Bin taxonomy of every sample from its classifier manifest (``sample``, ``path``).

    The tables of all marker sets are stacked, repeated rows kept.  A sample
    without classified bins contributes no rows.
    """
    found = classifier_outputs(spark, manifests)
    if found.isEmpty():
        return spark.createDataFrame([], SCHEMAS["bin_taxonomy"])
    return read_result_table(spark, "bin_taxonomy", found).select(SCHEMAS["bin_taxonomy"].fieldNames())
