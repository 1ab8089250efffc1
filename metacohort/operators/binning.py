"""Binning contigs into genomes: label propagation over the assembly graph, and composition-and-depth linking."""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metacohort.functions.seq import revcomp
from metacohort.operators.graph import connected_components, overlap_graph
from metacohort.sources.scratch import materialize

MIN_BIN_BASES = 100_000


def label_propagation_bins(contigs: DataFrame, genes: DataFrame, min_len: int = 300,
                           min_bin: int = MIN_BIN_BASES) -> DataFrame:
    """Spread labels from seed contigs along the overlap graph; label groups of ``min_bin`` bases become bins.

    Seeds are the contigs carrying the sample's most widespread marker (ties
    to the smallest marker id), each labelled with its own name.  Each round,
    every unlabelled contig with labelled neighbours takes their most frequent
    label (ties to the smallest), all from the previous round's labels; set
    labels never change.  Rounds run until nothing changes.
    """
    ctg = contigs.dropDuplicates(["sample", "contig"]).select(
        "sample", "contig", F.length("seq").cast("long").alias("length")
    ).where(F.col("length") >= min_len)
    kept = ctg.select("sample", "contig")
    g = overlap_graph(contigs).select("sample", F.col("src").alias("u"), F.col("dst").alias("v"))
    g = g.join(kept.withColumnRenamed("contig", "u"), ["sample", "u"], "left_semi").join(
        kept.withColumnRenamed("contig", "v"), ["sample", "v"], "left_semi"
    )
    edges = g.unionByName(g.select("sample", F.col("v").alias("u"), F.col("u").alias("v")))
    edges = materialize(edges.where(F.col("u") != F.col("v")).distinct(), "lp-edges")

    carriers = genes.dropDuplicates(["sample", "gene"]).where(F.col("marker").isNotNull()).select(
        "sample", "marker", "contig"
    ).join(kept, ["sample", "contig"], "left_semi").distinct()
    spread = carriers.groupBy("sample", "marker").agg(F.count(F.lit(1)).alias("n"))
    pick = Window.partitionBy("sample").orderBy(F.col("n").desc(), "marker")
    seed_marker = spread.withColumn("_r", F.row_number().over(pick)).where(F.col("_r") == 1).select("sample", "marker")
    seeds = carriers.join(seed_marker, ["sample", "marker"]).select("sample", "contig", F.col("contig").alias("label"))
    labels = materialize(seeds.distinct(), "lp-labels")

    def advance(current: DataFrame) -> DataFrame:
        votes = edges.join(current.select("sample", F.col("contig").alias("v"), "label"), ["sample", "v"])
        votes = votes.join(current.select("sample", F.col("contig").alias("u")), ["sample", "u"], "left_anti")
        tally = votes.groupBy("sample", "u", "label").agg(F.count(F.lit(1)).alias("n"))
        best = Window.partitionBy("sample", "u").orderBy(F.col("n").desc(), "label")
        new = tally.withColumn("_r", F.row_number().over(best)).where(F.col("_r") == 1).select(
            "sample", F.col("u").alias("contig"), "label"
        )
        return current.unionByName(new)

    # Labels never change once set, so the count of labelled contigs tells when a round changed nothing;
    # two rounds are composed per written state.
    n_labelled = labels.count()
    while True:
        nxt = materialize(advance(advance(labels)), "lp-labels")
        n = nxt.count()
        if n == n_labelled:
            break
        labels, n_labelled = nxt, n

    sized = labels.join(ctg, ["sample", "contig"])
    totals = sized.groupBy("sample", "label").agg(F.sum("length").alias("_bases"))
    big = totals.where(F.col("_bases") >= min_bin)
    return sized.join(big, ["sample", "label"]).select(
        "sample", "contig", F.concat(F.lit("bin_"), F.col("label")).alias("bin")
    )


def canonical_tetramers() -> list[str]:
    """The 136 canonical tetranucleotides: each 4-mer merged with its reverse complement (smaller spelling kept)."""
    comp = {"A": "T", "C": "G", "G": "C", "T": "A"}
    seen = set()
    for kmer in ("".join(p) for p in product("ACGT", repeat=4)):
        rc = "".join(comp[b] for b in reversed(kmer))
        seen.add(min(kmer, rc))
    return sorted(seen)


def tetranucleotide_bins(contigs: DataFrame, depths: DataFrame, min_len: int = 1500, max_distance: float = 0.04,
                         max_depth_ratio: float = 1.5, min_bin: int = MIN_BIN_BASES) -> DataFrame:
    """Bins as connected groups of long contigs close in tetranucleotide composition and depth.

    Two contigs link when the Euclidean distance of their composition
    vectors is at most ``max_distance`` and their depths differ by at most
    ``max_depth_ratio``.  Candidate pairs are found by exact blocking: depths
    in log buckets of width ``log(max_depth_ratio)`` (a linked pair sits in
    the same or adjacent buckets) and the composition projected on a GC axis
    in cells of width ``max_distance`` (a projection never exceeds the
    distance); only pairs sharing a neighbourhood are compared in full.
    """
    tetra = canonical_tetramers()
    ctg = contigs.dropDuplicates(["sample", "contig"]).select("sample", "contig", "seq", F.length("seq").cast("long").alias("length"))
    ctg = ctg.where(F.col("length") >= min_len)
    kmers = ctg.select(
        "sample", "contig", F.explode(F.regexp_extract_all("seq", F.lit("(?=([ACGT]{4}))"), 1)).alias("k")
    )
    canon = kmers.select("sample", "contig", F.least(F.col("k"), revcomp(F.col("k"))).alias("k"))
    counts = canon.groupBy("sample", "contig", "k").agg(F.count(F.lit(1)).alias("n"))
    vec = counts.groupBy("sample", "contig").agg(F.map_from_entries(F.collect_list(F.struct("k", "n"))).alias("m"))
    total = F.aggregate(F.map_values("m"), F.lit(0).cast("long"), lambda a, x: a + x)
    comp = F.array(*[F.coalesce(F.try_element_at(F.col("m"), F.lit(t)), F.lit(0)) / total for t in tetra])
    gc_weights = [sum(1 for b in t if b in "GC") - 2.0 for t in tetra]
    norm = math.sqrt(sum(w * w for w in gc_weights))
    proj = sum(F.element_at(F.col("comp"), i + 1) * F.lit(w / norm) for i, w in enumerate(gc_weights))
    feats = vec.select("sample", "contig", comp.alias("comp")).withColumn("proj", proj)
    feats = feats.join(depths.select("sample", "contig", "mean_depth").where(F.col("mean_depth") > 0), ["sample", "contig"])
    feats = feats.withColumn("db", F.floor(F.log(F.col("mean_depth")) / F.lit(math.log(max_depth_ratio)))).withColumn(
        "pb", F.floor(F.col("proj") / F.lit(max_distance))
    )
    feats = materialize(feats, "tnf-features")
    home = feats.select("sample", "contig", "comp", "mean_depth", "db", "pb")
    near = feats.select(
        "sample", F.col("contig").alias("other"), F.col("comp").alias("ocomp"), F.col("mean_depth").alias("odepth"),
        F.explode(F.array([F.struct((F.col("db") + a).alias("db"), (F.col("pb") + b).alias("pb"))
                           for a in (-1, 0, 1) for b in (-1, 0, 1)])).alias("cell"),
    ).select("sample", "other", "ocomp", "odepth", F.col("cell.db").alias("db"), F.col("cell.pb").alias("pb"))
    pairs = home.join(near, ["sample", "db", "pb"]).where(F.col("contig") < F.col("other"))
    dist2 = F.aggregate(
        F.zip_with("comp", "ocomp", lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda a, x: a + x
    )
    hi = F.greatest("mean_depth", "odepth")
    lo = F.least("mean_depth", "odepth")
    links = pairs.where((F.sqrt(dist2) <= F.lit(max_distance)) & (hi <= lo * F.lit(max_depth_ratio))).select(
        "sample", F.col("contig").alias("u"), F.col("other").alias("v")
    )
    nodes = ctg.select("sample", F.col("contig").alias("node"))
    comps = connected_components(nodes, links).join(
        ctg.select("sample", F.col("contig").alias("node"), "length"), ["sample", "node"]
    )
    totals = comps.groupBy("sample", "label").agg(F.sum("length").alias("_bases"))
    big = totals.where(F.col("_bases") >= min_bin)
    return comps.join(big, ["sample", "label"]).select(
        "sample", F.col("node").alias("contig"), F.concat(F.lit("bin_"), F.col("label")).alias("bin")
    )
