"""Keep a stored cohort resistance matrix current as samples are added, re-delivered or withdrawn.

Each run fingerprints every sample's inputs (hits, taxon calls, contigs)
together with the shared catalogue and taxonomy, compares them with the
manifest of the last committed run, recomputes the matrix only for samples
whose fingerprint changed, and commits by writing a new manifest last:

* ``<store>/data/run=<id>/sample=<s>/`` rows written by run ``<id>``;
* ``<store>/manifest/run=<id>/`` per live sample, its fingerprint and the
  run holding its rows.

A run stopped before its manifest is written leaves the stored table as it
was (its data folder is never referenced), so repeating it is safe.  Nothing
is deleted: a withdrawn sample is simply absent from the new manifest.
"""

from __future__ import annotations

import hashlib
import os
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metacohort.operators.abundance import MATRIX_COLUMNS
from metacohort.plans.resistance import matrix_from
from metacohort.session import scratch_path
from metacohort.sources.files import qualified_uri
from metacohort.sources.tables import SCHEMAS, Tables

PER_SAMPLE_INPUTS = ["protein_hits", "taxon_calls", "contigs"]
# Part of every fingerprint: changing how the matrix is computed recomputes every sample.
MATRIX_LOGIC_VERSION = "1"
SHARED_INPUTS = ["catalogue", "taxonomy"]
MANIFEST_SCHEMA = T.StructType(
    [T.StructField("sample", T.StringType()), T.StructField("fingerprint", T.StringType()),
     T.StructField("data_run", T.StringType()), T.StructField("run", T.StringType())]
)


def _row_hash(df: DataFrame):
    return F.xxhash64(*[F.col(c) for c in df.columns]).cast("decimal(38,0)")


def sample_fingerprints(t: Tables) -> DataFrame:
    """Per sample: a digest of its rows in every per-sample input plus the shared inputs.

    Row hashes are summed per sample, so the digest ignores row order and
    file layout; one partial-then-final aggregate per input.
    """
    shared = []
    for name in SHARED_INPUTS:
        df = getattr(t, name)
        shared.append(df.select(F.lit(name).alias("t"), F.sum(_row_hash(df)).cast("string").alias("h"), F.count(F.lit(1)).alias("n")))
    shared_digest = shared[0].unionByName(shared[1]).select(
        F.sha2(F.concat(F.lit(MATRIX_LOGIC_VERSION), F.to_json(F.sort_array(F.collect_list(F.struct("t", "h", "n"))))), 256)
    )
    parts = []
    for name in PER_SAMPLE_INPUTS:
        df = getattr(t, name)
        parts.append(df.groupBy("sample").agg(
            F.lit(name).alias("t"), F.sum(_row_hash(df)).cast("string").alias("h"), F.count(F.lit(1)).alias("n")
        ))
    allp = parts[0].unionByName(parts[1]).unionByName(parts[2]).where(F.col("sample").isNotNull())
    return allp.groupBy("sample").agg(
        F.sha2(F.concat(F.to_json(F.sort_array(F.collect_list(F.struct("t", "h", "n")))), shared_digest.scalar()), 256)
        .alias("fingerprint")
    )


def _manifests(spark: SparkSession, store: str) -> DataFrame | None:
    try:
        return spark.read.schema(MANIFEST_SCHEMA).parquet(os.path.join(store, "manifest"))
    except AnalysisException:
        return None


def current_manifest(spark: SparkSession, store: str) -> DataFrame:
    """The manifest of the latest committed run (empty before the first, and when no sample is left).

    Every run also has a row without a sample, so that a run which removed all samples counts as the latest.
    """
    m = _manifests(spark, store)
    if m is None:
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    return m.where((F.col("run") == m.select(F.max("run")).scalar()) & F.col("sample").isNotNull())


def stored_matrix(spark: SparkSession, store: str) -> DataFrame:
    """The stored cohort matrix as of the latest committed run."""
    schema = T.StructType(
        [f for f in _matrix_schema().fields if f.name != "sample"]
        + [T.StructField("run", T.StringType()), T.StructField("sample", T.StringType())]
    )
    manifest = current_manifest(spark, store).select("sample", F.col("data_run").alias("run"))
    try:
        data = spark.read.schema(schema).parquet(os.path.join(store, "data"))
    except AnalysisException:
        return spark.createDataFrame([], _matrix_schema())
    return data.join(manifest, ["run", "sample"], "left_semi").select(MATRIX_COLUMNS)


def _matrix_schema() -> T.StructType:
    s, l = T.StringType(), T.LongType()
    types = {"contig_len": l, "n_args": l, "hits": l}
    return T.StructType([T.StructField(c, types.get(c, s)) for c in MATRIX_COLUMNS])


class _SampleSubset(Tables):
    """The cohort tables restricted to some samples (the filter reaches the Parquet scan)."""

    def __init__(self, spark, tables_dir, samples):
        super().__init__(spark, tables_dir)
        self._samples = samples

    def __getattr__(self, name):
        df = super().__getattr__(name)
        if name in SCHEMAS and "sample" in SCHEMAS[name].fieldNames():
            df = df.where(F.col("sample").isin(self._samples))
        return df


def upsert_cohort_matrix(spark: SparkSession, tables_dir: str, store: str) -> dict[str, list[str]]:
    """Bring the stored matrix in ``store`` up to date with the inputs in ``tables_dir``.

    Returns the samples recomputed and removed; both empty when nothing changed
    (then no new run is recorded).  Only the per-sample fingerprints, one row
    per sample, come to the driver.
    """
    t = Tables(spark, tables_dir)
    new = sample_fingerprints(t)
    old = current_manifest(spark, store).select("sample", F.col("fingerprint").alias("old"), "data_run")
    diff = new.join(old, "sample", "full").collect()
    changed = sorted(r.sample for r in diff if r.fingerprint is not None and r.fingerprint != r.old)
    removed = sorted(r.sample for r in diff if r.fingerprint is None)
    if not changed and not removed:
        return {"recomputed": [], "removed": []}
    run = f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    if changed:
        rows = matrix_from(_SampleSubset(spark, tables_dir, changed))
        rows.write.partitionBy("sample").parquet(os.path.join(store, "data", f"run={run}"))
    manifest = [
        (r.sample, r.fingerprint, run if r.sample in set(changed) else r.data_run, run)
        for r in diff if r.fingerprint is not None
    ]
    manifest.append((None, None, run, run))
    (
        spark.createDataFrame(manifest, MANIFEST_SCHEMA).drop("run").coalesce(1)
        .write.parquet(os.path.join(store, "manifest", f"run={run}"))
    )
    return {"recomputed": changed, "removed": removed}


def store_dir(spark: SparkSession, tables_dir: str) -> str:
    """Where the stored matrix for a table folder lives, under the checkpoint root."""
    tag = hashlib.sha1(qualified_uri(spark, tables_dir).encode()).hexdigest()[:16]
    return scratch_path(spark, "cohort_matrix", tag)


def cohort_matrix_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Update the stored matrix for ``tables_dir`` (under the checkpoint root) and return it."""
    store = store_dir(spark, tables_dir)
    upsert_cohort_matrix(spark, tables_dir, store)
    return stored_matrix(spark, store)
