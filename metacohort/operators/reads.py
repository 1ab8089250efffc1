"""Read pairs: validation, adapter trimming, quality filtering, host removal and QC statistics.

Read pairs are the largest table.  Jobs that only need numbers derive them
per pair first and de-duplicate the narrow result, so the shuffle that
removes re-delivered copies carries a few longs per pair instead of the
sequences.  Pairs are keyed by ``(sample, read_id)``; copies share that key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metacohort.functions.numeric import format_count, format_percent, ratio, round2
from metacohort.functions.sam import has_all, has_none
from metacohort.functions.seq import count_matches

ADAPTER = "CTGTCTCTTATACACATCT"
MIN_OVERLAP = 4
PHRED = 20
MIN_LEN = 30
MAX_LOW_QUALITY_PERCENT = 40
MAX_N = 5
PAIR_COLUMNS = ["sample", "read_id", "seq1", "qual1", "seq2", "qual2"]
# Flag bits of an unmapped mate 1 and mate 2 of a pair whose mate is unmapped too,
# and the bits of QC-failed, duplicate and supplementary records.
MATE1_UNMAPPED, MATE2_UNMAPPED, EXCLUDED_BITS = 77, 141, 3584


def _phred_at_least(q: int) -> str:
    """Regex class of Phred+33 characters with quality >= q."""
    return f"[\\x{33 + q:02x}-~]"


def _phred_below(q: int) -> str:
    """Regex class of Phred+33 characters with quality < q."""
    return f"[!-\\x{32 + q:02x}]"


def mate_is_valid(seq: Column, qual: Column) -> Column:
    """Sequence of ``ACGTN``, Phred+33 quality ``!``..``J`` of the same length."""
    return (F.length(seq) == F.length(qual)) & seq.rlike(r"^[ACGTN]*\z") & qual.rlike(r"^[!-J]*\z")


def pair_is_valid() -> Column:
    """Both mates pass :func:`mate_is_valid`."""
    return mate_is_valid(F.col("seq1"), F.col("qual1")) & mate_is_valid(F.col("seq2"), F.col("qual2"))


def valid_pairs(read_pairs: DataFrame) -> DataFrame:
    """One row per distinct valid pair; invalid records are left out (see :func:`invalid_pairs`)."""
    return read_pairs.where(pair_is_valid()).select(PAIR_COLUMNS).dropDuplicates(["sample", "read_id"])


def invalid_pairs(read_pairs: DataFrame) -> DataFrame:
    """Records failing validation, with the first reason found: the quarantine table."""
    def reason(seq, qual, mate):
        return (
            F.when(F.length(seq) != F.length(qual), F.lit(f"mate{mate}: quality length differs"))
            .when(~seq.rlike(r"^[ACGTN]*\z"), F.lit(f"mate{mate}: sequence letter outside ACGTN"))
            .when(~qual.rlike(r"^[!-J]*\z"), F.lit(f"mate{mate}: quality outside Phred+33 0..41"))
        )
    why = F.coalesce(reason(F.col("seq1"), F.col("qual1"), 1), reason(F.col("seq2"), F.col("qual2"), 2))
    nulls = F.when(F.col("seq1").isNull() | F.col("qual1").isNull() | F.col("seq2").isNull() | F.col("qual2").isNull(),
                   F.lit("missing field"))
    return read_pairs.select(*PAIR_COLUMNS, F.coalesce(nulls, why).alias("reason")).where(F.col("reason").isNotNull())


def trim_point(seq: Column, adapter: str = ADAPTER, min_overlap: int = MIN_OVERLAP) -> Column:
    """Length to keep: before the first exact adapter, else before the longest adapter prefix ending the read."""
    found = F.locate(adapter, seq)
    tail = F.coalesce(
        *[F.when(seq.endswith(adapter[:k]), F.lit(k)) for k in range(len(adapter) - 1, min_overlap - 1, -1)],
        F.lit(0),
    )
    return F.when(found > 0, found - 1).otherwise(F.length(seq) - tail)


def trim_adapters(pairs: DataFrame, adapter: str = ADAPTER, min_overlap: int = MIN_OVERLAP) -> DataFrame:
    """Cut the 3' adapter, and everything after it, from both mates; quality is cut at the same place."""
    out = pairs
    for m in (1, 2):
        cut = trim_point(F.col(f"seq{m}"), adapter, min_overlap)
        out = out.withColumn(f"_cut{m}", cut)
    return out.select(
        "sample", "read_id",
        F.col("seq1").substr(F.lit(1), F.col("_cut1")).alias("seq1"),
        F.col("qual1").substr(F.lit(1), F.col("_cut1")).alias("qual1"),
        F.col("seq2").substr(F.lit(1), F.col("_cut2")).alias("seq2"),
        F.col("qual2").substr(F.lit(1), F.col("_cut2")).alias("qual2"),
    )


def mate_passes(seq: Column, qual: Column, phred: int = PHRED, min_len: int = MIN_LEN) -> Column:
    """Long enough, at most 40% of bases below ``phred`` and at most five ``N``."""
    n = F.length(seq)
    low = count_matches(qual, _phred_below(phred))
    ns = count_matches(seq, "N")
    return (n >= min_len) & (low * 100 <= n * MAX_LOW_QUALITY_PERCENT) & (ns <= MAX_N)


def pair_passes(phred: int = PHRED, min_len: int = MIN_LEN) -> Column:
    """Both mates pass :func:`mate_passes`."""
    return mate_passes(F.col("seq1"), F.col("qual1"), phred, min_len) & mate_passes(
        F.col("seq2"), F.col("qual2"), phred, min_len
    )


def filter_read_pairs(trimmed: DataFrame, phred: int = PHRED, min_len: int = MIN_LEN) -> DataFrame:
    """Pairs whose both trimmed mates pass the length, low-quality and ``N`` limits."""
    return trimmed.where(pair_passes(phred, min_len))


def host_free_pairs(alignments: DataFrame, ref_set: str = "human") -> DataFrame:
    """Pairs with an unmapped, clean mate-1 record and an unmapped, clean mate-2 record against ``ref_set``."""
    flag = F.col("flag")
    m1 = has_all(flag, MATE1_UNMAPPED) & has_none(flag, EXCLUDED_BITS)
    m2 = has_all(flag, MATE2_UNMAPPED) & has_none(flag, EXCLUDED_BITS)
    recs = alignments.where((F.col("ref_set") == ref_set) & (m1 | m2))
    per_read = recs.groupBy("sample", "read_id").agg(F.max(m1).alias("_m1"), F.max(m2).alias("_m2"))
    return per_read.where(F.col("_m1") & F.col("_m2")).select("sample", "read_id")


def clean_pairs(read_pairs: DataFrame, alignments: DataFrame) -> DataFrame:
    """Valid, adapter-trimmed, quality-passing pairs that stayed unmapped against the human reference."""
    kept = filter_read_pairs(trim_adapters(valid_pairs(read_pairs)))
    return kept.join(host_free_pairs(alignments), ["sample", "read_id"], "left_semi")


def _q30(qual: Column) -> Column:
    return count_matches(qual, _phred_at_least(30))


def pair_metric_rows(read_pairs: DataFrame) -> DataFrame:
    """Per pair record: validity, bases and Q30 bases before and after trimming, and the filter verdict."""
    cut1 = trim_point(F.col("seq1"))
    cut2 = trim_point(F.col("seq2"))
    t = read_pairs.select(
        "sample", "read_id", pair_is_valid().alias("valid"), "seq1", "qual1", "seq2", "qual2",
        F.col("seq1").substr(F.lit(1), cut1).alias("t1"), F.col("qual1").substr(F.lit(1), cut1).alias("tq1"),
        F.col("seq2").substr(F.lit(1), cut2).alias("t2"), F.col("qual2").substr(F.lit(1), cut2).alias("tq2"),
    )
    metrics = t.select(
        "sample", "read_id", F.coalesce(F.col("valid"), F.lit(False)).alias("valid"),
        (F.length("seq1") + F.length("seq2")).cast("long").alias("bases_before"),
        (_q30(F.col("qual1")) + _q30(F.col("qual2"))).alias("q30_before"),
        (mate_passes(F.col("t1"), F.col("tq1")) & mate_passes(F.col("t2"), F.col("tq2"))).alias("kept"),
        (F.length("t1") + F.length("t2")).cast("long").alias("bases_after"),
        (_q30(F.col("tq1")) + _q30(F.col("tq2"))).alias("q30_after"),
    )
    return metrics


def pair_metrics(read_pairs: DataFrame) -> DataFrame:
    """:func:`pair_metric_rows` of distinct pairs.

    The numbers are derived before de-duplication, so the de-duplicating
    shuffle moves only this narrow row.
    """
    return pair_metric_rows(read_pairs).dropDuplicates(["sample", "read_id"])


def stats_aggs() -> list[Column]:
    """Per-sample sums behind the read statistics, from :func:`pair_metric_rows` rows."""
    valid, kept = F.col("valid"), F.col("valid") & F.col("kept")
    return [
        (F.count_if(valid) * 2).alias("reads_before"),
        F.coalesce(F.sum(F.when(valid, F.col("bases_before"))), F.lit(0)).cast("long").alias("bases_before"),
        F.sum(F.when(valid, F.col("q30_before"))).alias("_q30_before"),
        (F.count_if(kept) * 2).alias("reads_after"),
        F.coalesce(F.sum(F.when(kept, F.col("bases_after"))), F.lit(0)).cast("long").alias("bases_after"),
        F.sum(F.when(kept, F.col("q30_after"))).alias("_q30_after"),
    ]


def read_stats(read_pairs: DataFrame) -> DataFrame:
    """Per sample with a valid pair: mates, bases and Q30 rate before and after filtering, and the pass rate."""
    return stats_from_sums(pair_metrics(read_pairs).groupBy("sample").agg(*stats_aggs()))


def stats_from_sums(agg: DataFrame) -> DataFrame:
    """Rates of :func:`read_stats` from the per-sample sums of :func:`stats_aggs`."""
    return agg.where(F.col("reads_before") > 0).select(
        "sample", "reads_before", "bases_before", ratio(F.col("_q30_before"), F.col("bases_before")).alias("q30_rate_before"),
        "reads_after", "bases_after", ratio(F.col("_q30_after"), F.col("bases_after")).alias("q30_rate_after"),
        ratio(F.col("reads_after"), F.col("reads_before")).alias("pass_rate"),
    )


def quality_summary(read_pairs: DataFrame, alignments: DataFrame) -> DataFrame:
    """Per sample of ``read_pairs``: the read-loss funnel through quality filtering and human-read removal.

    Percentages are rounded to two places, half to even on the double value;
    a zero denominator gives NULL.
    """
    metrics = pair_metrics(read_pairs)
    free = host_free_pairs(alignments).withColumn("_free", F.lit(True))
    joined = metrics.join(free, ["sample", "read_id"], "left")
    clean = F.col("valid") & F.col("kept") & F.coalesce(F.col("_free"), F.lit(False))
    agg = joined.groupBy("sample").agg(*stats_aggs(), (F.count_if(clean) * 2).alias("U"))
    B, A, U = F.col("reads_before"), F.col("reads_after"), F.col("U")
    one, hundred = F.lit(1.0), F.lit(100.0)
    return agg.select(
        "sample",
        B.alias("n_reads"),
        A.alias("n_reads_after_qc"),
        round2((one - ratio(A, B)) * hundred).alias("pct_filtered_by_quality"),
        F.col("bases_after").alias("bp_after_qc"),
        round2(hundred * ratio(F.col("_q30_after"), F.col("bases_after"))).alias("pct_q30_after_qc"),
        (A - U).alias("n_human_reads"),
        round2(ratio(A - U, A) * hundred).alias("pct_human"),
        U.alias("n_reads_after_filtering"),
        round2((one - ratio(U, B)) * hundred).alias("pct_filtered_total"),
    )


COUNT_COLUMNS = ["n_reads", "n_reads_after_qc", "bp_after_qc", "n_human_reads", "n_reads_after_filtering"]


def format_summary(summary: DataFrame, count_columns: list[str], percent_columns: list[str]) -> DataFrame:
    """Display text: counts with thousands separators, percentages with two decimals and ``%``."""
    cols = []
    for c in summary.columns:
        if c in count_columns:
            cols.append(format_count(F.col(c)).alias(c))
        elif c in percent_columns:
            cols.append(format_percent(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return summary.select(cols)


def read_quality_profiles(read_pairs: DataFrame, adapter: str = ADAPTER) -> DataFrame:
    """Per sample, mate and read position: bases, mean quality, ``N`` share and cumulative adapter percent.

    Bases are exploded by position and summed with a partial-then-final
    aggregate, so the shuffle is one small row per partition and position.
    """
    pairs = valid_pairs(read_pairs)
    mates = pairs.select(
        "sample",
        F.inline(F.array(
            F.struct(F.lit(1).alias("mate"), F.col("seq1").alias("seq"), F.col("qual1").alias("qual")),
            F.struct(F.lit(2).alias("mate"), F.col("seq2").alias("seq"), F.col("qual2").alias("qual")),
        )),
    )
    # Bases and qualities are split once and zipped: cutting one base at a time would rescan the read.
    zipped = F.arrays_zip(F.split("seq", "").alias("b"), F.split("qual", "").alias("q"))
    bases = mates.where(F.length("seq") > 0).select("sample", "mate", F.posexplode(zipped).alias("_i", "_bq"))
    per_pos = bases.groupBy("sample", "mate", (F.col("_i") + 1).alias("position")).agg(
        F.count(F.lit(1)).alias("n_bases"),
        F.sum(F.ascii(F.col("_bq")["q"]) - 33).alias("_qsum"),
        F.count_if(F.col("_bq")["b"] == "N").alias("_n"),
    )
    starts = mates.select("sample", "mate", F.locate(adapter, F.col("seq")).alias("position")).where(F.col("position") > 0)
    adapter_counts = starts.groupBy("sample", "mate", "position").agg(F.count(F.lit(1)).alias("_a"))
    totals = mates.groupBy("sample", "mate").agg(F.count(F.lit(1)).alias("_reads"))
    w = Window.partitionBy("sample", "mate").orderBy("position").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = (
        per_pos.join(adapter_counts, ["sample", "mate", "position"], "left")
        .join(totals, ["sample", "mate"])
        .withColumn("_cum", F.sum(F.coalesce(F.col("_a"), F.lit(0))).over(w))
    )
    return out.select(
        "sample", F.col("mate").cast("int"), F.col("position").cast("int"), "n_bases",
        (F.col("_qsum") / F.col("n_bases")).alias("mean_quality"),
        (F.col("_n") / F.col("n_bases")).alias("n_share"),
        (F.col("_cum") / F.col("_reads") * F.lit(100.0)).alias("adapter_pct"),
    )


def overrepresented_sequences(read_pairs: DataFrame, min_fraction_per_mille: int = 1) -> DataFrame:
    """Per sample and mate, whole-read sequences seen at least twice and in more than 0.1% of reads.

    Re-delivered copies share a read id, so counting distinct read ids per
    sequence needs no separate de-duplication: the sequences are shuffled
    once, after a map-side partial aggregate.
    """
    valid = read_pairs.where(pair_is_valid())
    mates = valid.select(
        "sample", "read_id",
        F.inline(F.array(
            F.struct(F.lit(1).alias("mate"), F.col("seq1").alias("sequence")),
            F.struct(F.lit(2).alias("mate"), F.col("seq2").alias("sequence")),
        )),
    )
    totals = valid.groupBy("sample").agg(F.countDistinct("read_id").alias("_reads"))
    counts = mates.where(F.col("sequence") != "").groupBy("sample", "mate", "sequence").agg(
        F.countDistinct("read_id").alias("count")
    )
    frequent = counts.where(F.col("count") >= 2).join(totals, "sample")
    return frequent.where(F.col("count") * 1000 > F.col("_reads") * min_fraction_per_mille).select(
        "sample", F.col("mate").cast("int"), "sequence", "count",
        (F.col("count") / F.col("_reads") * F.lit(100.0)).alias("percent"),
    )


def approx_duplicate_share(read_pairs: DataFrame, lg_k: int = 16) -> DataFrame:
    """Per sample: exact distinct pairs and an HLL sketch estimate of distinct ``(seq1, seq2)``.

    ``lg_k = 16`` gives a relative standard error near 0.4%; sketches are
    merged across partitions, so no sequence is shuffled for the estimate.
    """
    valid = read_pairs.where(pair_is_valid())
    return valid.groupBy("sample").agg(
        F.countDistinct("read_id").alias("pairs"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat_ws("|", "seq1", "seq2"), lg_k)).cast("double").alias("distinct_sequences"),
    )


def mean_quality_histogram(read_pairs: DataFrame) -> DataFrame:
    """Per sample and mate, how many reads have each whole-number mean Phred quality (rounded down).

    Empty reads have no mean and are left out.  Counting is a partial-then-final aggregate.
    """
    pairs = valid_pairs(read_pairs)
    mates = pairs.select(
        "sample",
        F.inline(F.array(
            F.struct(F.lit(1).alias("mate"), F.col("qual1").alias("qual")),
            F.struct(F.lit(2).alias("mate"), F.col("qual2").alias("qual")),
        )),
    ).where(F.length("qual") > 0)
    total = F.aggregate(F.transform(F.split("qual", ""), lambda c: F.ascii(c) - 33), F.lit(0).cast("long"), lambda a, x: a + x)
    per_read = mates.select("sample", "mate", F.floor(total / F.length("qual")).cast("int").alias("mean_quality"))
    return per_read.groupBy("sample", F.col("mate").cast("int").alias("mate"), "mean_quality").agg(
        F.count(F.lit(1)).alias("reads")
    )
