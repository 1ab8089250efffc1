"""Streaming jobs fed in several deliveries (late lines, repeated lines) end where the batch jobs are."""

import os
import tempfile

from pyspark.sql import functions as F

from metacohort.operators import hits, reads as rd
from metacohort.plans import taxa
from metacohort.sources.tables import load
from metacohort.streaming import jobs


def _copy(spark, src, dst, name):
    load(spark, src, name).write.parquet(os.path.join(dst, f"{name}.parquet"))


def _deliver(df, dst, name, part):
    df.write.mode("append").parquet(os.path.join(dst, f"{name}.parquet"))


def _rows(df):
    return sorted(str(tuple(round(x, 9) if isinstance(x, float) else x for x in r)) for r in df.collect())


def test_best_hits_follow_late_and_repeated_lines(spark, sf_dir):
    d = tempfile.mkdtemp(prefix="stream-hits-", dir="/tmp")
    _copy(spark, sf_dir, d, "catalogue")
    all_hits = load(spark, sf_dir, "protein_hits")
    bucket = F.col("hit_rank") % 3
    # Later deliveries hold lower ranks of queries already seen, so calls change after the first run.
    _deliver(all_hits.where(bucket == 2), d, "protein_hits", 0)
    first = jobs.streaming_best_hits(spark, d)
    assert first.count() > 0
    _deliver(all_hits.where(bucket == 0), d, "protein_hits", 1)
    _deliver(all_hits.where(bucket == 1).unionByName(all_hits.where(bucket == 2).limit(200)), d, "protein_hits", 2)
    maintained = jobs.streaming_best_hits(spark, d)
    expected = hits.call_args(all_hits, load(spark, sf_dir, "catalogue"))
    assert _rows(maintained) == _rows(expected)
    again = jobs.streaming_best_hits(spark, d)
    assert _rows(again) == _rows(expected)


def test_read_qc_counts_after_split_delivery(spark, sf_dir):
    d = tempfile.mkdtemp(prefix="stream-reads-", dir="/tmp")
    pairs = load(spark, sf_dir, "read_pairs")
    half = F.xxhash64("read_id") % 2 == 0
    _deliver(pairs.where(half), d, "read_pairs", 0)
    jobs.streaming_read_qc_counts(spark, d)
    _deliver(pairs.where(~half).unionByName(pairs.limit(50)), d, "read_pairs", 1)
    got = jobs.streaming_read_qc_counts(spark, d)
    assert _rows(got) == _rows(rd.read_stats(pairs))


def test_taxon_counts_after_split_delivery(spark, sf_dir):
    d = tempfile.mkdtemp(prefix="stream-taxa-", dir="/tmp")
    _copy(spark, sf_dir, d, "taxonomy")
    calls = load(spark, sf_dir, "taxon_calls")
    half = F.xxhash64("seq_id") % 2 == 0
    _deliver(calls.where(half), d, "taxon_calls", 0)
    jobs.streaming_taxon_counts(spark, d)
    _deliver(calls.where(~half).unionByName(calls.limit(30)), d, "taxon_calls", 1)
    got = jobs.streaming_taxon_counts(spark, d)
    assert _rows(got) == _rows(taxa.read_taxon_abundance(spark, sf_dir))
