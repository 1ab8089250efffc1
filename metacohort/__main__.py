"""Command line.

``python -m metacohort ingest --sheet FILE --out DIR ...`` makes the tables from the samples' files, and
``python -m metacohort <pipeline|all> --tables DIR --out DIR`` runs pipelines over them.
"""

from __future__ import annotations

import argparse
import os

from metacohort.plans.ingest import load_cohort
from metacohort.plans.pipelines import PIPELINES


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run the chosen pipelines."""
    p = argparse.ArgumentParser(prog="metacohort", description="Run cohort pipelines over a folder of tables.")
    p.add_argument("pipeline", choices=["ingest", *PIPELINES, "all"])
    p.add_argument("--tables", help="folder holding <table>.parquet inputs")
    p.add_argument("--sheet", help="ingest: sample sheet, a CSV file with sample_name, fq1 and fq2")
    p.add_argument("--contigs", default="{sample}.fa.gz", help="ingest: FASTA of each sample, with {sample} for its name")
    p.add_argument("--hits", default="{sample}.tsv.gz", help="ingest: protein search hits of each sample")
    p.add_argument("--alignments", nargs="*", default=["human={sample}.human.sam", "assembly={sample}.assembly.sam"],
                   help="ingest: SAM files of each sample, as <reference set>=<path>")
    p.add_argument("--files", nargs="*", default=[],
                   help="ingest: files of any other table, as <table>=<path> or <table>.<part>=<path>, e.g. taxon_calls.read={sample}.out")
    p.add_argument("--out", required=True, help="output folder")
    p.add_argument("--master", default=None, help="run locally with this master, e.g. local[8]")
    args = p.parse_args(argv)
    if not (args.sheet if args.pipeline == "ingest" else args.tables):
        p.error("ingest needs --sheet, every other pipeline --tables")
    if args.master:
        from metacohort.session import local_session

        cores = args.master[6:-1] if args.master.startswith("local[") else "8"
        spark = local_session(int(cores) if cores.isdigit() else os.cpu_count() or 8)
    else:
        from pyspark.sql import SparkSession

        spark = SparkSession.builder.appName("metacohort").getOrCreate()
    if args.pipeline == "ingest":
        patterns = {"contigs": args.contigs, "alignments": dict(a.split("=", 1) for a in args.alignments), "protein_hits": args.hits}
        for name, path in (f.split("=", 1) for f in args.files):
            table, _, part = name.partition(".")
            patterns[table] = {**patterns.get(table, {}), part: path} if part else path
        load_cohort(spark, args.sheet, args.out, **patterns).orderBy("sample", "kind").show(1000, False)
        return
    names = list(PIPELINES) if args.pipeline == "all" else [args.pipeline]
    for name in names:
        PIPELINES[name](spark, args.tables, os.path.join(args.out, name))


if __name__ == "__main__":
    main()
