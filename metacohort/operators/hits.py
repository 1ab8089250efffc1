"""Resistance-gene calls from ranked protein search hits.

A query (a predicted protein, named ``<contig>_<n>``) has up to 15 hits whose
file line, ``hit_rank``, is the only meaningful order.  A call is drawn from
its first ten hits: a first hit on a resistance target (``CARD:``) is taken;
a first hit on a wild type (``CARD_WT:``) vetoes the query; otherwise the
first non-variant resistance hit scoring within a relative window of the
first hit is rescued.

All steps share one partitioning, by ``(sample, query)``: the hits are
shuffled once, and every later window reuses that layout.  Groups are at
most a query's hits, so the plan holds however the targets are skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metacohort.sources.tables import HIT_FIELDS

HIT_COLUMNS = [n for n, _ in HIT_FIELDS]
HIT_OUTPUT = ["sample", *HIT_COLUMNS, "hit_rank"]
RESISTANCE_PREFIX = "CARD:"
WILD_TYPE_PREFIX = "CARD_WT:"
VARIANT_MARK = "_snp_"
TOP_N = 10
RESCUE_WINDOW = 0.01
CATALOGUE_FIELDS = ["ARO_name", "classes", "antibiotics", "gene_family", "resistance_mechanism", "ref_length"]



def _query_window():
    return Window.partitionBy("sample", "query")


def ingest_hits(hits: DataFrame) -> DataFrame:
    """One row per distinct hit; rows with a NULL search column, sample or rank are set aside.

    Repeated rows are re-delivered lines: equal ``(sample, hit_rank)`` means an exact copy.
    """
    complete = F.lit(True)
    for c in HIT_OUTPUT:
        complete = complete & F.col(c).isNotNull()
    return hits.where(complete).select(HIT_OUTPUT).dropDuplicates(["sample", "hit_rank"])


def top_hits(hits: DataFrame, n: int = TOP_N) -> DataFrame:
    """First ``n`` distinct hits of each ``(sample, query)`` in file order, with ``pos`` 1..n.

    Copies share a rank, so ``dense_rank`` numbers distinct hits; copies are
    dropped afterwards within the same partitioning (no second shuffle), and
    the rank filter becomes a per-group limit applied before the shuffle.
    """
    complete = F.lit(True)
    for c in HIT_OUTPUT:
        complete = complete & F.col(c).isNotNull()
    ranked = (
        hits.where(complete)
        .select(HIT_OUTPUT)
        .withColumn("pos", F.dense_rank().over(_query_window().orderBy("hit_rank")))
        .where(F.col("pos") <= n)
    )
    return ranked.dropDuplicates(["sample", "query", "hit_rank"]).withColumn("pos", F.col("pos").cast("int"))


def _with_first_hit(top: DataFrame) -> DataFrame:
    """Add, per query, the first hit's target, identity and bit score and whether any hit is a resistance target."""
    whole = _query_window().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    first = F.min_by(F.struct("target", "pident", "bitscore"), F.col("pos")).over(whole)
    return (
        top.withColumn("_first", first)
        .withColumn("is_candidate", F.max(F.col("target").startswith(RESISTANCE_PREFIX)).over(whole))
    )


def candidate_queries(top: DataFrame) -> DataFrame:
    """Queries whose first ten hits include a ``CARD:`` target."""
    return (
        top.where(F.col("target").startswith(RESISTANCE_PREFIX))
        .select("sample", "query")
        .distinct()
    )


def _direct(flagged: DataFrame) -> DataFrame:
    return flagged.where(
        F.col("is_candidate") & (F.col("pos") == 1) & F.col("target").startswith(RESISTANCE_PREFIX)
    )


def _rescued(flagged: DataFrame, window: float) -> DataFrame:
    first_target = F.col("_first.target")
    keep = 1.0 - float(window)
    eligible = (
        F.col("is_candidate")
        & ~first_target.startswith(RESISTANCE_PREFIX)
        & ~first_target.startswith(WILD_TYPE_PREFIX)
        & F.col("target").startswith(RESISTANCE_PREFIX)
        & ~F.col("target").contains(VARIANT_MARK)
        & (F.col("pident") >= F.col("_first.pident") * F.lit(keep))
        & (F.col("bitscore") >= F.col("_first.bitscore") * F.lit(keep))
    )
    whole = _query_window().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        flagged.withColumn("_eligible", eligible)
        .withColumn("_first_ok", F.min(F.when(F.col("_eligible"), F.col("pos"))).over(whole))
        .where(F.col("_eligible") & (F.col("pos") == F.col("_first_ok")))
    )


def direct_hits(top: DataFrame) -> DataFrame:
    """A candidate's first hit when it is a ``CARD:`` target (variants included)."""
    return _direct(_with_first_hit(top)).select(HIT_OUTPUT)


def rescue_hits(top: DataFrame, window: float = RESCUE_WINDOW) -> DataFrame:
    """For candidates whose first hit is another protein, the first non-variant ``CARD:`` hit within ``window``.

    Both identity and bit score must reach ``first * (1 - window)``, inclusive, in doubles.
    """
    return _rescued(_with_first_hit(top), window).select(HIT_OUTPUT)


def called_hits(top: DataFrame, window: float = RESCUE_WINDOW) -> DataFrame:
    """Direct and rescued hits together: at most one row per ``(sample, query)``."""
    flagged = _with_first_hit(top)
    first_target = F.col("_first.target")
    keep = 1.0 - float(window)
    direct = (F.col("pos") == 1) & F.col("target").startswith(RESISTANCE_PREFIX)
    rescuable = (
        ~first_target.startswith(RESISTANCE_PREFIX)
        & ~first_target.startswith(WILD_TYPE_PREFIX)
        & F.col("target").startswith(RESISTANCE_PREFIX)
        & ~F.col("target").contains(VARIANT_MARK)
        & (F.col("pident") >= F.col("_first.pident") * F.lit(keep))
        & (F.col("bitscore") >= F.col("_first.bitscore") * F.lit(keep))
    )
    whole = _query_window().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    accepted = F.col("is_candidate") & (direct | rescuable)
    return (
        flagged.withColumn("_ok", accepted)
        .withColumn("_first_ok", F.min(F.when(F.col("_ok"), F.col("pos"))).over(whole))
        .where(F.col("_ok") & (F.col("pos") == F.col("_first_ok")))
        .select(HIT_OUTPUT)
    )


def contig_of(query):
    """The contig of a gene name: text up to its last ``_``, or all of it without one."""
    return F.when(query.contains("_"), F.regexp_extract(query, r"^(.*)_", 1)).otherwise(query)


def aro_of(target):
    """ARO id of a resistance target: the text after the first ``CARD:`` up to the next ``_``."""
    return F.regexp_extract(target, r"CARD:([^_]*)", 1)


def annotate_calls(calls: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Add ``contig`` and ``ARO_ID`` and the catalogue fields (NULL for ids the catalogue lacks)."""
    dim = catalogue.select(F.col("aro_id").alias("ARO_ID"), *CATALOGUE_FIELDS)
    enriched = calls.withColumn("contig", contig_of(F.col("query"))).withColumn("ARO_ID", aro_of(F.col("target")))
    return enriched.join(dim, "ARO_ID", "left").select(
        "sample", "query", "contig", "target", "ARO_ID", *HIT_COLUMNS[2:], "hit_rank", *CATALOGUE_FIELDS
    )


def call_args(hits: DataFrame, catalogue: DataFrame, window: float = RESCUE_WINDOW, n: int = TOP_N) -> DataFrame:
    """At most one resistance-gene call per ``(sample, query)``, annotated from the catalogue."""
    return annotate_calls(called_hits(top_hits(hits, n), window), catalogue)
