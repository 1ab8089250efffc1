"""Writers: partitioned tables, wide matrices, and gzip FASTQ / FASTA per sample, mate or bin.

Writers never overwrite: an output folder is written once, through Spark's
commit protocol, so it either appears complete (with ``_SUCCESS``) or not at
all.  :func:`is_complete` lets a pipeline skip outputs a stopped run already
finished and write only the rest.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _writer(df: DataFrame, partition_by: list[str]):
    w = df.write.mode("errorifexists")
    return w.partitionBy(*partition_by) if partition_by else w


def is_complete(spark, path: str) -> bool:
    """True when ``path`` holds a finished output (its ``_SUCCESS`` marker exists)."""
    from pyspark.errors import AnalysisException

    try:
        spark.read.text(f"{path.rstrip('/')}/_SUCCESS").limit(1).collect()
        return True
    except AnalysisException:
        return False


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: tuple[str, ...] = ("sample",)) -> None:
    """Write a table partitioned by ``partition_by`` as Parquet or CSV with a header."""
    w = _writer(df, list(partition_by))
    if fmt == "csv":
        w.option("header", True).csv(path)
    else:
        w.parquet(path)


def write_sorted_report(df: DataFrame, path: str, order: list) -> None:
    """A small report as one CSV with a header, sorted (per-sample summaries)."""
    df.orderBy(*order).coalesce(1).write.mode("errorifexists").option("header", True).csv(path)


@contextmanager
def case_sensitive_names(spark):
    """Let column names that differ only in case coexist while a wide table is written."""
    before = spark.conf.get("spark.sql.caseSensitive")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.caseSensitive", before)


def to_wide(long_df: DataFrame, keys: list[str], feature: str, value: str, features: list[str]) -> DataFrame:
    """One zero-filled column per feature, in code-point order, from ``(keys, feature, value)`` rows.

    Each key's features are gathered into a map (bounded by its own rows)
    and looked up per column; rows with a NULL feature keep only their keys.
    """
    per_key = long_df.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.when(F.col(feature).isNotNull(), F.struct(feature, value)))).alias("_m")
    )
    ordered = sorted(features)
    cols = [F.coalesce(F.try_element_at(F.col("_m"), F.lit(f)), F.lit(0)).alias(f) for f in ordered]
    return per_key.select(*keys, *cols)


def write_wide(long_df: DataFrame, path: str, keys: list[str], feature: str, value: str, features: list[str],
               partition_by: tuple[str, ...] = ("sample",)) -> None:
    """Write the wide form of a long count table as CSV with a header, partitioned by sample.

    ``features`` is the column list (a catalogue-sized vocabulary, held by the Spark driver).
    """
    spark = long_df.sparkSession
    with case_sensitive_names(spark):
        wide = to_wide(long_df, keys, feature, value, features)
        write_table(wide, path, "csv", partition_by)


def fastq_lines(read_id, seq, qual):
    """The four FASTQ lines of one record."""
    return F.concat_ws("\n", F.concat(F.lit("@"), read_id), seq, F.lit("+"), qual)


def write_fastq_pairs(pairs: DataFrame, path: str, partitions: int | None = None) -> None:
    """Gzip FASTQ per sample and mate, ``<path>/sample=<s>/mate=<1|2>/part-*``, mates in the same record order.

    Pairs are hash-partitioned by ``(sample, read_id)`` and each task writes
    its mate-1 and mate-2 files from the same rows sorted the same way, so the
    k-th part files of both mates hold the same pairs in the same order, and
    concatenating a mate's parts in name order keeps the two files aligned.
    """
    parts = pairs.repartition(partitions, "sample", "read_id") if partitions else pairs.repartition("sample", "read_id")
    mates = parts.select(
        "sample", "read_id",
        F.inline(F.array(
            F.struct(F.lit(1).alias("mate"), fastq_lines(F.col("read_id"), F.col("seq1"), F.col("qual1")).alias("value")),
            F.struct(F.lit(2).alias("mate"), fastq_lines(F.col("read_id"), F.col("seq2"), F.col("qual2")).alias("value")),
        )),
    ).sortWithinPartitions("sample", "mate", "read_id")
    _writer(mates.select("sample", "mate", "value"), ["sample", "mate"]).option("compression", "gzip").text(path)


def write_fasta(records: DataFrame, path: str, partition_by: list[str], header: str = "contig", seq: str = "seq") -> None:
    """Gzip FASTA, one file per value of ``partition_by`` (e.g. sample and bin); ``header`` follows ``>``."""
    value = F.concat(F.lit(">"), F.col(header), F.lit("\n"), F.col(seq))
    out = records.select(*partition_by, F.col(header).alias("_h"), value.alias("value"))
    out = out.repartition(*partition_by).sortWithinPartitions(*partition_by, "_h")
    _writer(out.select(*partition_by, "value"), partition_by).option("compression", "gzip").text(path)
