"""Physical plans: no Cartesian products or nested-loop joins, no row-at-a-time Python, filters pushed to scans."""

import contextlib
import io

import pytest

from metacohort.plans import assembly, bins, reads, resistance, taxa

JOBS = [
    resistance.calls, resistance.cohort_resistance_matrix, resistance.cohort_abundance, resistance.drug_class_prevalence,
    reads.quality_summary, reads.read_quality_profiles, reads.overrepresented_sequences,
    taxa.read_taxon_abundance, taxa.resistance_by_taxon_rollup, assembly.contig_coverage, assembly.contig_stats,
    assembly.map_reads_to_contigs, assembly.arg_read_mapping, assembly.find_orfs, bins.bin_summary, bins.assembly_summary,
    bins.binner_agreement,
]


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_shape(spark, sf_dir, job):
    plan = plan_of(job(spark, sf_dir))
    for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert banned not in plan, banned


def test_hits_are_shuffled_once_and_filters_reach_the_scan(spark, sf_dir):
    plan = plan_of(resistance.calls(spark, sf_dir))
    head = plan.split("\n\n")[0]
    assert "WindowGroupLimit" in head
    scan = [b for b in plan.split("\n\n") if b.strip().startswith("(") and "Scan parquet" in b and "protein_hits" in b][0]
    assert "PushedFilters: [IsNotNull(sample), IsNotNull(query)" in scan or "IsNotNull(hit_rank)" in scan
    hits_exchanges = [b for b in plan.split("\n\n") if b.lstrip().startswith("(") and "Exchange" in b.split("\n")[0]
                      and "hashpartitioning(sample" in b and "query" in b]
    assert len(hits_exchanges) == 1


def test_column_pruning_at_the_read_scan(spark, sf_dir):
    plan = plan_of(reads.host_free_pairs(spark, sf_dir))
    scan = [b for b in plan.split("\n\n") if b.strip().startswith("(") and "Scan parquet" in b][0]
    assert "ReadSchema: struct<sample:string,ref_set:string,read_id:string,flag:int>" in scan
