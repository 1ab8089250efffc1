"""The stored cohort matrix follows added, changed and withdrawn samples, recomputing only those."""

import os
import tempfile

from pyspark.sql import functions as F

from metacohort.plans import resistance, upsert
from metacohort.sources.tables import load

INPUTS = ["protein_hits", "taxon_calls", "contigs", "catalogue", "taxonomy"]


def _variant(spark, src, change):
    d = tempfile.mkdtemp(prefix="upsert-in-", dir="/tmp")
    for name in INPUTS:
        change(name, load(spark, src, name)).write.parquet(os.path.join(d, f"{name}.parquet"))
    return d


def _rows(df):
    return sorted(map(str, df.collect()))


def test_upsert_follows_changes(spark, sf_dir):
    store = tempfile.mkdtemp(prefix="upsert-store-", dir="/tmp")
    first = upsert.upsert_cohort_matrix(spark, sf_dir, store)
    assert first["recomputed"] == ["s1", "s2"]
    assert _rows(upsert.stored_matrix(spark, store)) == _rows(resistance.cohort_resistance_matrix(spark, sf_dir))
    runs = {r.sample: r.data_run for r in upsert.current_manifest(spark, store).collect()}

    def drop_some_s2_hits(name, df):
        if name == "protein_hits":
            return df.where(~((F.col("sample") == "s2") & (F.col("hit_rank") % 3 == 0)))
        return df

    changed = _variant(spark, sf_dir, drop_some_s2_hits)
    second = upsert.upsert_cohort_matrix(spark, changed, store)
    assert second == {"recomputed": ["s2"], "removed": []}
    assert _rows(upsert.stored_matrix(spark, store)) == _rows(resistance.cohort_resistance_matrix(spark, changed))
    now = {r.sample: r.data_run for r in upsert.current_manifest(spark, store).collect()}
    assert now["s1"] == runs["s1"] and now["s2"] != runs["s2"]

    without_s1 = _variant(spark, changed, lambda name, df: df.where(F.col("sample") != "s1") if "sample" in df.columns else df)
    third = upsert.upsert_cohort_matrix(spark, without_s1, store)
    assert third == {"recomputed": [], "removed": ["s1"]}
    assert _rows(upsert.stored_matrix(spark, store)) == _rows(resistance.cohort_resistance_matrix(spark, without_s1))
    assert upsert.upsert_cohort_matrix(spark, without_s1, store) == {"recomputed": [], "removed": []}


def test_interrupted_run_leaves_table_unchanged(spark, sf_dir):
    store = tempfile.mkdtemp(prefix="upsert-store-", dir="/tmp")
    upsert.upsert_cohort_matrix(spark, sf_dir, store)
    before = _rows(upsert.stored_matrix(spark, store))
    # Data written by a run that stopped before its manifest: never referenced.
    orphan = os.path.join(store, "data", "run=999999999999999-deadbeef")
    resistance.cohort_resistance_matrix(spark, sf_dir).limit(5).write.partitionBy("sample").parquet(orphan)
    assert _rows(upsert.stored_matrix(spark, store)) == before
    assert upsert.upsert_cohort_matrix(spark, sf_dir, store) == {"recomputed": [], "removed": []}


def test_withdrawing_every_sample_empties_the_table(spark, sf_dir):
    store = tempfile.mkdtemp(prefix="upsert-store-", dir="/tmp")
    upsert.upsert_cohort_matrix(spark, sf_dir, store)
    none = _variant(spark, sf_dir, lambda name, df: df.limit(0) if "sample" in df.columns else df)
    assert upsert.upsert_cohort_matrix(spark, none, store) == {"recomputed": [], "removed": ["s1", "s2"]}
    assert upsert.stored_matrix(spark, store).count() == 0
    assert upsert.upsert_cohort_matrix(spark, none, store) == {"recomputed": [], "removed": []}
