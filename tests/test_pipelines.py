"""Pipelines write their outputs; a few are read back and checked."""

import glob
import gzip
import os
import tempfile

from metacohort.plans import pipelines
from metacohort.sources.sinks import case_sensitive_names
from metacohort.sources.tables import SCHEMAS


def test_all_pipelines_write(spark, sf_dir):
    out = tempfile.mkdtemp(prefix="pipelines-", dir="/tmp")
    for name, run in pipelines.PIPELINES.items():
        run(spark, sf_dir, os.path.join(out, name))
    q = spark.read.option("header", True).csv(os.path.join(out, "quality", "quality_summary"))
    assert q.columns[:3] == ["sample", "#reads", "#reads_afterQC"] and q.count() == 2
    shown = spark.read.option("header", True).csv(os.path.join(out, "quality", "quality_summary_display")).collect()
    assert all(r["%human"].endswith("%") for r in shown)
    fq = glob.glob(os.path.join(out, "quality", "clean_reads", "sample=*", "mate=1", "part-*"))
    with gzip.open(fq[0], "rt") as f:
        assert f.readline().startswith("@")
    with case_sensitive_names(spark):
        possible = spark.read.option("header", True).csv(os.path.join(out, "resistance", "cohort_classes_possible"))
        present = spark.read.option("header", True).csv(os.path.join(out, "resistance", "cohort_classes_present"))
        assert possible.columns[:6] == ["sampleID", "contig", "contig_len", "level", "classification", "#ARGs"]
        assert possible.count() == present.count() > 0
        assert len(present.columns) < len(possible.columns)
        assert possible.columns[6:] == sorted(possible.columns[6:])
    assert glob.glob(os.path.join(out, "bins", "bin_sequences", "sample=*", "set=MAG", "bin=*", "part-*"))
    assert glob.glob(os.path.join(out, "assembly", "proteins", "sample=*", "part-*"))
    bins = glob.glob(os.path.join(out, "bins", "representatives", "sample=*", "bin=*"))
    assert bins and all(len(glob.glob(os.path.join(b, "part-*"))) == 1 for b in bins)
    quality = spark.read.parquet(os.path.join(out, "bins", "bin_quality"))
    assert set(quality.columns) == set(SCHEMAS["bin_quality"].fieldNames()) and quality.count() > 0
    for report in ("resistance/read_args", "reports/run_metrics", "reports/assembly_args", "reports/mag_args", "bins/bin_taxonomy"):
        assert spark.read.option("header", True).csv(os.path.join(out, report)).count() > 0, report
    for table in ("quality/read_profiles", "assembly/read_placements"):
        assert spark.read.parquet(os.path.join(out, table)).count() > 0, table


def test_rerun_resumes_without_touching_finished_outputs(spark, sf_dir):
    out = tempfile.mkdtemp(prefix="resume-", dir="/tmp")
    pipelines.run_quality(spark, sf_dir, out)
    marker = os.path.join(out, "clean_reads", "_SUCCESS")
    before = os.path.getmtime(marker)
    pipelines.run_quality(spark, sf_dir, out)
    assert os.path.getmtime(marker) == before
