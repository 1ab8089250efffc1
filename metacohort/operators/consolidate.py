"""Consolidate candidate bins of several binners into one disjoint set by greedy best-bin selection.

A bin's score comes from its single-copy markers: with ``u`` distinct
markers, ``d`` markers present more than once, ``t`` copies in all and
``r`` markers expected, ``score = u/r - 0.6*d/u - 0.5*(t-u)/r``.  The best
bin is taken, its contigs are removed from every other candidate, the rest
are rescored, and so on until no bin reaches the threshold.

Taking a bin changes only candidates that share contigs with it, so the
candidates split into independent overlap groups (connected components of
the bin-contig graph, found with Spark).  Only within a group is the
selection sequential; each group is handed to one pandas call with just
contig lengths and marker lists, and groups run in parallel.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metacohort.operators.graph import connected_components

MARKERS_EXPECTED = 51
SCORE_THRESHOLD = 0.001
OUTPUT_SCHEMA = "sample string, bin string, contig string, score double"


def bin_score(marker_counts: dict[str, int], expected: int = MARKERS_EXPECTED) -> float | None:
    """Score of a contig set from its marker copy numbers; None without markers."""
    u = len(marker_counts)
    if u == 0:
        return None
    t = sum(marker_counts.values())
    d = sum(1 for c in marker_counts.values() if c > 1)
    return u / expected - 0.6 * d / u - 0.5 * (t - u) / expected


def n50(lengths: list[int]) -> int:
    """N50 of a list of lengths."""
    total = sum(lengths)
    running = 0
    for x in sorted(lengths, reverse=True):
        running += x
        if 2 * running >= total:
            return x
    return 0


def greedy_select(members: dict[str, set[str]], lengths: dict[str, int], markers: dict[str, list[str]],
                  threshold: float = SCORE_THRESHOLD, expected: int = MARKERS_EXPECTED) -> list[tuple[str, str, float]]:
    """Greedy selection over one overlap group: ``(bin, contig, score)`` rows of the selected bins."""
    live = {b: set(cs) for b, cs in members.items()}
    out: list[tuple[str, str, float]] = []

    def rank(b: str):
        counts: dict[str, int] = {}
        for c in live[b]:
            for m in markers.get(c, ()):
                counts[m] = counts.get(m, 0) + 1
        s = bin_score(counts, expected)
        if s is None:
            return None
        ls = [lengths.get(c, 0) for c in live[b]]
        return (s, n50(ls), sum(ls))

    scores = {b: rank(b) for b in live}
    while live:
        best = None
        for b, r in scores.items():
            if r is None:
                continue
            if best is None or (r[0], r[1], r[2]) > (best[1][0], best[1][1], best[1][2]) or (
                (r[0], r[1], r[2]) == (best[1][0], best[1][1], best[1][2]) and b < best[0]
            ):
                best = (b, r)
        if best is None or best[1][0] < threshold:
            break
        name, (score, _, _) = best
        taken = live.pop(name)
        scores.pop(name)
        out.extend((name, c, score) for c in sorted(taken))
        for b in list(live):
            if live[b] & taken:
                live[b] -= taken
                scores[b] = rank(b)
    return out


def _select_group(pdf: pd.DataFrame) -> pd.DataFrame:
    sample = pdf["sample"].iloc[0]
    members: dict[str, set[str]] = {}
    lengths: dict[str, int] = {}
    markers: dict[str, list[str]] = {}
    for b, c, ln, ms in zip(pdf["bin"], pdf["contig"], pdf["length"], pdf["markers"]):
        members.setdefault(b, set()).add(c)
        lengths[c] = int(ln)
        markers[c] = list(ms) if ms is not None else []
    rows = greedy_select(members, lengths, markers)
    # a group without a selected bin has no rows to tell the columns' types by
    return pd.DataFrame({
        "sample": pd.Series([sample] * len(rows), dtype=object), "bin": pd.Series([r[0] for r in rows], dtype=object),
        "contig": pd.Series([r[1] for r in rows], dtype=object), "score": pd.Series([r[2] for r in rows], dtype=float),
    })


def consolidate_bins(membership: DataFrame, genes: DataFrame, contigs: DataFrame) -> DataFrame:
    """A disjoint set of bins per sample, one row per selected bin and contig, with the bin's score when taken."""
    cand = membership.select("sample", "bin", "contig").distinct()
    nodes = cand.select("sample", F.concat(F.lit("b:"), "bin").alias("node")).unionByName(
        cand.select("sample", F.concat(F.lit("c:"), "contig").alias("node"))
    )
    edges = cand.select("sample", F.concat(F.lit("b:"), "bin").alias("u"), F.concat(F.lit("c:"), "contig").alias("v"))
    groups = connected_components(nodes, edges).where(F.col("node").startswith("b:")).select(
        "sample", F.substring("node", 3, 1 << 30).alias("bin"), F.col("label").alias("group")
    )
    lengths = contigs.dropDuplicates(["sample", "contig"]).select("sample", "contig", F.length("seq").cast("long").alias("length"))
    markers = (
        genes.dropDuplicates(["sample", "gene"]).where(F.col("marker").isNotNull())
        .groupBy("sample", "contig").agg(F.collect_list("marker").alias("markers"))
    )
    rows = (
        cand.join(groups, ["sample", "bin"])
        .join(lengths, ["sample", "contig"], "left")
        .join(markers, ["sample", "contig"], "left")
        .select("sample", "group", "bin", "contig", F.coalesce(F.col("length"), F.lit(0)).alias("length"), "markers")
    )
    return rows.groupBy("sample", "group").applyInPandas(_select_group, OUTPUT_SCHEMA)
