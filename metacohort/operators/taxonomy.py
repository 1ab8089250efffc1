"""Taxonomy: lineages, taxon labels for contigs, and per-rank abundance.

The taxonomy is a fixed dimension (one row per node).  Lineages are found by
pointer doubling: each round a node appends the path already known for its
current top ancestor, so paths double in length per round and a tree of
depth ``h`` needs about ``log2(h)`` rounds, whatever its shape.  Each round's state
is written to the checkpoint folder, which keeps the plan short.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metacohort.sources.scratch import materialize, materialize_at

ROOT = 1
MAIN_RANKS = ["species", "genus", "family", "order", "class", "phylum"]
LINEAGE_RANKS = ["phylum", "class", "order", "family", "genus", "species"]
VIRUS_SUPERKINGDOM = "Viruses"
UNCLASSIFIED = "unclassified"


def unassigned_label(rank: str) -> str:
    """Name of the row counting calls with no ancestor at ``rank``."""
    return f"cannot be assigned to a (non-viral) {rank}"


_PATHS: dict[tuple[str, str], str] = {}


def lineage_paths(taxonomy: DataFrame) -> DataFrame:
    """Per taxid, ``path``: taxids from the node up to the root (root last), or NULL when the chain is broken.

    A chain is broken when a parent is missing or the parent links cycle.
    ``known`` holds the same as far as the chain goes.  The result is materialised once per session and taxonomy content.
    """
    spark = taxonomy.sparkSession
    key = (spark.sparkContext.applicationId, taxonomy_fingerprint(taxonomy))
    if key in _PATHS:
        return spark.read.parquet(_PATHS[key])
    built, path = _build_lineage_paths(taxonomy)
    _PATHS[key] = path
    return built


def _build_lineage_paths(taxonomy: DataFrame) -> DataFrame:
    nodes = taxonomy.select("taxid", "parent").dropDuplicates(["taxid"])
    state = nodes.select(
        "taxid",
        F.array("taxid").alias("path"),
        F.when(F.col("taxid") == ROOT, F.lit(None).cast("long")).otherwise(F.col("parent")).alias("top"),
        (F.col("taxid") == ROOT).alias("done"),
        F.lit(False).alias("broken"),
    )
    state = materialize(state, "lineage")
    for step in count():
        pending = state.where(~F.col("done") & ~F.col("broken"))
        if step % 2 == 0 and pending.limit(1).count() == 0:
            break
        up = state.select(
            F.col("taxid").alias("u"), F.col("path").alias("u_path"), F.col("top").alias("u_top"),
            F.col("done").alias("u_done"), F.col("broken").alias("u_broken"),
        )
        step_df = pending.join(up, F.col("top") == F.col("u"), "left")
        joined_path = F.concat("path", "u_path")
        missing = F.col("u").isNull()
        cycle = F.size(F.array_distinct(joined_path)) < F.size(joined_path)
        advanced = step_df.select(
            "taxid",
            F.when(missing, F.col("path")).otherwise(joined_path).alias("path"),
            F.when(missing, F.col("top")).otherwise(F.col("u_top")).alias("top"),
            (~missing & F.col("u_done") & ~cycle).alias("done"),
            (missing | F.coalesce(F.col("u_broken"), F.lit(False)) | cycle).alias("broken"),
        )
        settled = state.where(F.col("done") | F.col("broken"))
        state = settled.unionByName(advanced)
        if step % 2 == 1:
            # Two doubling steps per written round: the plan stays short and half the writes are saved.
            state = materialize(state, "lineage")
    whole = F.when(F.col("done"), F.col("path"))
    return materialize_at(state.select("taxid", whole.alias("path"), F.array_distinct("path").alias("known")), "lineage-paths")


def taxonomy_lineage(taxonomy: DataFrame) -> DataFrame:
    """Per taxid: ``lineage`` from the root down, ``depth`` and the ancestor id at each main rank."""
    paths = lineage_paths(taxonomy)
    ranks = taxonomy.select(F.col("taxid").alias("_t"), F.col("rank").alias("_r"))
    exploded = paths.select("taxid", F.posexplode_outer("path").alias("_i", "_t"))
    tagged = exploded.join(ranks, "_t", "left")
    agg = [
        F.min_by(F.col("_t"), F.when(F.col("_r") == r, F.col("_i"))).alias(f"{r}_id") for r in LINEAGE_RANKS
    ]
    per_node = tagged.groupBy("taxid").agg(*agg)
    out = paths.join(per_node, "taxid", "left").select(
        "taxid",
        F.reverse("path").alias("lineage"),
        (F.size("path") - 1).cast("int").alias("depth"),
        *[F.when(F.col("path").isNotNull(), F.col(f"{r}_id")).alias(f"{r}_id") for r in LINEAGE_RANKS],
    )
    return out.withColumn("depth", F.when(F.col("lineage").isNotNull(), F.col("depth")))


_FEATURES: dict[tuple[str, str], str] = {}


def taxonomy_fingerprint(taxonomy: DataFrame) -> str:
    """A digest of the taxonomy's rows, independent of their order and file layout."""
    h = F.xxhash64("taxid", "parent", "rank", "name").cast("decimal(38,0)")
    row = taxonomy.agg(F.sum(h).alias("h"), F.count(F.lit(1)).alias("n")).first()
    return f"{row.h}:{row.n}"


def rank_features(taxonomy: DataFrame) -> DataFrame:
    """Per taxid, the facts a call needs: ``(id, name)`` of its ancestor at each main rank and a virus flag.

    ``lineage_names`` lists names from the root's child down to the node.
    A dimension the size of the taxonomy.  It is materialised once per
    session and taxonomy content (keyed by a fingerprint of the rows), since
    many jobs share it and it takes several rounds to build.
    """
    spark = taxonomy.sparkSession
    key = (spark.sparkContext.applicationId, taxonomy_fingerprint(taxonomy))
    if key in _FEATURES:
        return spark.read.parquet(_FEATURES[key])
    built, path = materialize_at(_build_rank_features(taxonomy), "taxonomy-features")
    _FEATURES[key] = path
    return built


def _build_rank_features(taxonomy: DataFrame) -> DataFrame:
    paths = lineage_paths(taxonomy)
    info = taxonomy.select(F.col("taxid").alias("_t"), F.col("rank").alias("_r"), F.col("name").alias("_n"))
    exploded = paths.select("taxid", F.posexplode("known").alias("_i", "_t")).join(info, "_t", "left")
    agg = []
    for r in MAIN_RANKS:
        agg.append(F.max_by(F.struct(F.col("_t").alias("id"), F.col("_n").alias("name")), F.when(F.col("_r") == r, -F.col("_i"))).alias(r))
    agg.append(F.max((F.col("_r") == "superkingdom") & (F.col("_n") == VIRUS_SUPERKINGDOM)).alias("is_virus"))
    agg.append(
        F.transform(
            F.array_sort(F.collect_list(F.when(F.col("_t") != ROOT, F.struct((-F.col("_i")).alias("o"), F.col("_n").alias("n"))))),
            lambda x: x["n"],
        ).alias("lineage_names")
    )
    return exploded.groupBy("taxid").agg(*agg)


def distinct_calls(calls: DataFrame, seq_kind: str) -> DataFrame:
    """Calls of one kind (``read`` or ``contig``), one per ``(sample, seq_id)``: repeats are exact copies."""
    return calls.where(F.col("seq_kind") == seq_kind).dropDuplicates(["sample", "seq_kind", "seq_id"])


def count_calls(calls: DataFrame) -> DataFrame:
    """``n`` calls per sample, status and taxid: few rows, so that what follows never moves the calls."""
    return calls.groupBy("sample", "status", "taxid").agg(F.count(F.lit(1)).alias("n"))


def classify_by_rank(calls: DataFrame, features: DataFrame) -> DataFrame:
    """One row per row of ``calls`` and main rank: the taxon it counts for, or one of the three special rows.

    ``calls`` has ``sample``, ``status``, ``taxid`` and ``n``, the number of calls that a row stands for.
    """
    dim = features
    classified = F.col("status") == "C"
    joined = calls.select("sample", "status", "taxid", "n").join(dim, "taxid", "left")
    known = classified & F.col("is_virus").isNotNull()
    per_rank = []
    for r in MAIN_RANKS:
        taxon = F.col(r)
        tid = F.when(known & ~F.col("is_virus") & taxon.isNotNull(), taxon["id"])
        tname = (
            F.when(~known, F.lit(UNCLASSIFIED))
            .when(F.col("is_virus"), F.lit(VIRUS_SUPERKINGDOM))
            .when(taxon.isNull(), F.lit(unassigned_label(r)))
            .otherwise(taxon["name"])
        )
        per_rank.append(F.struct(F.lit(r).alias("rank"), tid.alias("taxon_id"), tname.alias("taxon_name")))
    return joined.select("sample", "n", F.inline(F.array(*per_rank)))


def with_percent(counts: DataFrame) -> DataFrame:
    """Add ``percent`` of the sample's calls; every call counts once per rank, so a rank's rows sum to them."""
    total = F.sum("reads").over(Window.partitionBy("sample", "rank"))
    return counts.select(
        "sample", "rank", "taxon_id", "taxon_name", "reads", (F.col("reads") / total * F.lit(100.0)).alias("percent")
    )


def taxon_abundance(calls: DataFrame, features: DataFrame) -> DataFrame:
    """Per sample, rank and taxon: counts and percent of the sample's calls, with the three special rows.

    ``calls`` are distinct calls of one kind; ``features`` comes from :func:`rank_features`.
    Counting is a partial-then-final aggregate, so a dominant taxon costs no more than any other.
    """
    counts = classify_by_rank(count_calls(calls), features).groupBy("sample", "rank", "taxon_id", "taxon_name").agg(
        F.sum("n").alias("reads")
    )
    return with_percent(counts)


def lineage_counts(calls: DataFrame, features: DataFrame) -> DataFrame:
    """Per sample and full name path (root's child down to the node): calls at exactly that path.

    Unclassified calls and unknown taxids count under a NULL lineage; nothing is propagated to ancestors.
    """
    dim = features.select("taxid", "lineage_names")
    joined = count_calls(calls).join(dim, "taxid", "left")
    lineage = F.when(F.col("status") == "C", F.col("lineage_names"))
    return joined.groupBy("sample", lineage.alias("lineage")).agg(F.sum("n").alias("reads"))


def contig_labels(contig_calls: DataFrame, taxonomy: DataFrame, header_lengths: DataFrame) -> DataFrame:
    """Contigs called at species or genus rank, labelled with that node's name and their header length.

    The taxid is looked up exactly, with no climb up the tree.
    """
    dim = taxonomy.where(F.col("rank").isin("species", "genus")).select(
        "taxid", F.col("rank").alias("level"), F.col("name").alias("classification")
    )
    called = contig_calls.where(F.col("status") != "U").select("sample", F.col("seq_id").alias("contig"), "taxid")
    labelled = called.join(dim, "taxid", "inner")
    return labelled.join(header_lengths, ["sample", "contig"], "left").select(
        "sample", "contig", "contig_len", "level", "classification"
    )


def species_diversity(abundance: DataFrame) -> DataFrame:
    """Per sample: species richness, Shannon (natural log) and Simpson indices from read counts."""
    species = abundance.where((F.col("rank") == "species") & F.col("taxon_id").isNotNull())
    total = F.sum("reads").over(Window.partitionBy("sample"))
    p = species.withColumn("p", F.col("reads") / total)
    return p.groupBy("sample").agg(
        F.count(F.lit(1)).alias("richness"),
        (-F.sum(F.col("p") * F.log(F.col("p")))).alias("shannon"),
        (F.lit(1.0) - F.sum(F.col("p") * F.col("p"))).alias("simpson"),
    )


def taxon_prevalence(abundance: DataFrame, n_samples: DataFrame) -> DataFrame:
    """Per rank and taxon: samples holding it, total reads and mean percent over all cohort samples."""
    named = abundance.where(F.col("taxon_id").isNotNull())
    out = named.groupBy("rank", "taxon_id").agg(
        F.first("taxon_name").alias("taxon_name"),
        F.countDistinct("sample").alias("n_samples"),
        F.sum("reads").cast("long").alias("reads"),
        F.sum("percent").alias("_pct"),
    )
    return out.select(
        "rank", "taxon_id", "taxon_name", "n_samples", "reads", (F.col("_pct") / n_samples.scalar()).alias("mean_percent")
    )


def approx_richness(abundance_rows: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per sample and rank, an HLL sketch estimate of the number of distinct taxa (relative error near 0.8%)."""
    named = abundance_rows.where(F.col("taxon_id").isNotNull())
    return named.groupBy("sample", "rank").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("taxon_id", lg_k)).cast("double").alias("n_taxa")
    )


def rank_rollup(items: DataFrame, features: DataFrame, key_cols: list[str]) -> DataFrame:
    """Explode rows carrying a ``taxid`` into one row per main rank with that rank's ancestor ``(taxon_id, taxon_name)``."""
    dim = features.select("taxid", *MAIN_RANKS)
    joined = items.join(dim, "taxid", "inner")
    per_rank = [F.struct(F.lit(r).alias("rank"), F.col(r)["id"].alias("taxon_id"), F.col(r)["name"].alias("taxon_name")) for r in MAIN_RANKS]
    return joined.select(*key_cols, F.inline(F.array(*per_rank))).where(F.col("taxon_id").isNotNull())
