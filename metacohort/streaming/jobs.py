"""Streaming jobs over files that keep arriving in a table folder.

Each job reads its input folder as a file stream, keeps state in the
checkpoint folder (so a restart neither loses nor repeats input) and
upserts changed rows into a :class:`ChangelogTable`.  ``run_*`` functions
process everything available and stop (``availableNow``); the same
queries can run continuously with another trigger.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metacohort.operators import hits, reads as rd, taxonomy as tax
from metacohort.session import scratch_path
from metacohort.sources.files import path_kind, qualified_uri
from metacohort.sources.tables import SCHEMAS, load, table_path
from metacohort.streaming.changelog import DELETED, ChangelogTable

CALL_SCHEMA = T.StructType(
    [T.StructField(n, t) for n, t in [
        ("sample", T.StringType()), ("query", T.StringType()), ("contig", T.StringType()), ("target", T.StringType()),
        ("ARO_ID", T.StringType()), ("pident", T.DoubleType()), ("length", T.LongType()), ("mismatch", T.LongType()),
        ("gapopen", T.LongType()), ("qstart", T.LongType()), ("qend", T.LongType()), ("sstart", T.LongType()),
        ("send", T.LongType()), ("evalue", T.DoubleType()), ("bitscore", T.DoubleType()), ("hit_rank", T.LongType()),
        ("ARO_name", T.StringType()), ("classes", T.StringType()), ("antibiotics", T.StringType()),
        ("gene_family", T.StringType()), ("resistance_mechanism", T.StringType()), ("ref_length", T.LongType()),
    ]]
)
QC_SUMS_SCHEMA = T.StructType(
    [T.StructField("sample", T.StringType())]
    + [T.StructField(n, T.LongType()) for n in
       ["reads_before", "bases_before", "_q30_before", "reads_after", "bases_after", "_q30_after"]]
)
TAXON_COUNT_SCHEMA = T.StructType(
    [T.StructField("sample", T.StringType()), T.StructField("rank", T.StringType()),
     T.StructField("taxon_id", T.LongType()), T.StructField("taxon_name", T.StringType()),
     T.StructField("reads", T.LongType())]
)


def stream_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one cohort table as a file stream: a folder of Parquet files, or a single file in ``tables_dir``."""
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if path_kind(spark, path) == "file":
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(tables_dir)
    return reader.parquet(path)


# Bumped whenever a job's query changes shape, so old state is never resumed by a different query.
STATE_VERSION = "2"


def job_dir(spark: SparkSession, job: str, tables_dir: str) -> str:
    """State folder of one streaming job over one input folder, under the checkpoint root."""
    tag = hashlib.sha1(qualified_uri(spark, tables_dir).encode()).hexdigest()[:16]
    return scratch_path(spark, "streams", f"{job}-v{STATE_VERSION}", tag)


def _run(query_df: DataFrame, mode: str, checkpoint: str, handler) -> None:
    q = (
        query_df.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def best_hits_table(spark: SparkSession, tables_dir: str) -> ChangelogTable:
    """The maintained call table of a hit folder."""
    return ChangelogTable(os.path.join(job_dir(spark, "best_hits", tables_dir), "table"), ["sample", "query"], CALL_SCHEMA)


def run_best_hits(spark: SparkSession, tables_dir: str) -> ChangelogTable:
    """Keep one resistance call per protein current while hit files arrive in any order.

    State per ``(sample, query)`` is its set of distinct hits (at most a
    query's search hits).  Each batch recomputes the calls of the queries it
    touched with the batch rules of :func:`metacohort.operators.hits.call_args`;
    queries that lost their call are recorded as deletions.
    """
    table = best_hits_table(spark, tables_dir)
    catalogue = load(spark, tables_dir, "catalogue")
    stream = stream_table(spark, tables_dir, "protein_hits")
    complete = F.lit(True)
    for c in hits.HIT_OUTPUT:
        complete = complete & F.col(c).isNotNull()
    per_query = stream.where(complete).groupBy("sample", "query").agg(
        F.collect_set(F.struct(*hits.HIT_OUTPUT)).alias("hits")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        touched = batch.select("sample", "query")
        batch_hits = batch.select(F.inline("hits")).select(hits.HIT_OUTPUT)
        calls = hits.call_args(batch_hits, catalogue).withColumn(DELETED, F.lit(False))
        gone = touched.join(calls.select("sample", "query"), ["sample", "query"], "left_anti")
        deletions = gone.select(
            *[F.col(f.name) if f.name in ("sample", "query") else F.lit(None).cast(f.dataType).alias(f.name)
              for f in CALL_SCHEMA.fields],
            F.lit(True).alias(DELETED),
        )
        table.write_batch(calls.unionByName(deletions), batch_id)

    _run(per_query, "update", os.path.join(job_dir(spark, "best_hits", tables_dir), "checkpoint"), handle)
    return table


def streaming_best_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Process all available hit files, then return the maintained call table."""
    return run_best_hits(spark, tables_dir).current(spark)


def qc_counts_table(spark: SparkSession, tables_dir: str) -> ChangelogTable:
    """The maintained per-sample QC sums of a read folder."""
    return ChangelogTable(os.path.join(job_dir(spark, "read_qc", tables_dir), "table"), ["sample"], QC_SUMS_SCHEMA)


def run_read_qc_counts(spark: SparkSession, tables_dir: str) -> ChangelogTable:
    """Keep per-sample read, base and Q30 sums before and after filtering current as read pairs arrive.

    Pairs are reduced to a few numbers per record first; the stream state
    holds the pair keys seen (so re-delivered pairs count once) and one row
    of sums per sample.
    """
    table = qc_counts_table(spark, tables_dir)
    metrics = rd.pair_metric_rows(stream_table(spark, tables_dir, "read_pairs")).dropDuplicates(["sample", "read_id"])
    sums = metrics.groupBy("sample").agg(*rd.stats_aggs())

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(batch.withColumn(DELETED, F.lit(False)), batch_id)

    _run(sums, "update", os.path.join(job_dir(spark, "read_qc", tables_dir), "checkpoint"), handle)
    return table


def streaming_read_qc_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Process all available read files, then return per-sample QC counts (the ``read_stats`` columns)."""
    sums = run_read_qc_counts(spark, tables_dir).current(spark)
    return rd.stats_from_sums(sums)


def taxon_counts_table(spark: SparkSession, tables_dir: str) -> ChangelogTable:
    """The maintained per-sample taxon counts of a classification folder."""
    return ChangelogTable(
        os.path.join(job_dir(spark, "taxon_counts", tables_dir), "table"),
        ["sample", "rank", "taxon_id", "taxon_name"], TAXON_COUNT_SCHEMA,
    )


def run_taxon_counts(spark: SparkSession, tables_dir: str) -> ChangelogTable:
    """Keep per-sample read counts per taxon at six ranks current as read classifications arrive."""
    table = taxon_counts_table(spark, tables_dir)
    features = tax.rank_features(load(spark, tables_dir, "taxonomy"))
    calls = stream_table(spark, tables_dir, "taxon_calls").where(F.col("seq_kind") == "read")
    distinct = calls.dropDuplicates(["sample", "seq_kind", "seq_id"])
    rows = tax.classify_by_rank(distinct.withColumn("n", F.lit(1)), features)
    counts = rows.groupBy("sample", "rank", "taxon_id", "taxon_name").agg(F.count(F.lit(1)).alias("reads"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(batch.withColumn(DELETED, F.lit(False)), batch_id)

    _run(counts, "update", os.path.join(job_dir(spark, "taxon_counts", tables_dir), "checkpoint"), handle)
    return table


def streaming_taxon_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Process all available classification files, then return counts and percentages per taxon and rank."""
    return tax.with_percent(run_taxon_counts(spark, tables_dir).current(spark))
