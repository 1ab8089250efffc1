"""Six-frame open reading frames on contigs, translated with the standard genetic code.

Each contig is translated in six frames at once (a vectorised lookup),
expanded to six rows (strand x frame), and each frame is split at stop codons.
Every segment but the last ends in a stop; its ORF starts at the segment's
first ``M`` (ATG is the only codon for M).  Segment offsets come from a
running sum over the segments of one frame, a group bounded by the contig's
length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metacohort.functions.seq import six_frame_translations

MIN_CODONS = 100


def find_orfs(contigs: DataFrame, min_codons: int = MIN_CODONS) -> DataFrame:
    """ORFs from an ATG to the next in-frame stop with at least ``min_codons`` codons before the stop.

    ``start``/``end`` are 1-based forward coordinates including the stop;
    genes are named ``<contig>_<n>``, numbered by start, ``+`` first.
    """
    ctg = contigs.dropDuplicates(["sample", "contig"]).select(
        "sample", "contig", F.length("seq").cast("long").alias("L"), six_frame_translations(F.col("seq")).alias("_six")
    )
    frames = F.array(*[
        F.struct(F.lit(strand).alias("strand"), F.lit(f).cast("long").alias("frame"), F.col("_six")[i].alias("aa"))
        for i, (strand, f) in enumerate([("+", 0), ("+", 1), ("+", 2), ("-", 0), ("-", 1), ("-", 2)])
    ])
    aa = ctg.select("sample", "contig", "L", F.inline(frames))
    segs = aa.select(
        "sample", "contig", "L", "strand", "frame",
        F.size(F.split("aa", r"\*", -1)).alias("n_seg"),
        F.posexplode(F.split("aa", r"\*", -1)).alias("i", "seg"),
    ).where(F.col("i") < F.col("n_seg") - 1)
    w = Window.partitionBy("sample", "contig", "strand", "frame").orderBy("i").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    segs = segs.withColumn("_seg_end", F.sum(F.length("seg") + 1).over(w)).withColumn(
        "c0", F.col("_seg_end") - F.length("seg") - 1
    )
    m = F.instr(F.col("seg"), "M")
    orfs = segs.where(m > 0).select(
        "sample", "contig", "L", "strand", "frame",
        F.col("seg").substr(m, F.lit(1 << 30)).alias("protein"),
        (F.col("c0") + m - 1).cast("long").alias("js"),
        (F.col("c0") + F.length("seg")).cast("long").alias("je"),
    ).where(F.length("protein") >= min_codons)
    p_start = F.col("frame") + 3 * F.col("js") + 1
    p_end = F.col("frame") + 3 * F.col("je") + 3
    located = orfs.select(
        "sample", "contig", "strand", "protein",
        F.when(F.col("strand") == "+", p_start).otherwise(F.col("L") - p_end + 1).alias("start"),
        F.when(F.col("strand") == "+", p_end).otherwise(F.col("L") - p_start + 1).alias("end"),
    )
    number = F.row_number().over(Window.partitionBy("sample", "contig").orderBy("start", "strand"))
    return located.withColumn("_n", number).select(
        "sample", F.concat_ws("_", F.col("contig"), F.col("_n").cast("string")).alias("gene"),
        "contig", "start", "end", "strand", "protein",
    )
