"""Remove read pairs that share enough k-mers with a host genome.

A genome is indexed once and the index kept for later runs:

- its distinct k-mers as 64-bit numbers (a k-mer equals its reverse
  complement), in a table bucketed by k-mer, which joins without a shuffle;
- a filter of its minimizers, the smallest hashed ``M``-mer of every k-mer.
  Neighbouring k-mers mostly share theirs, so a genome has several times fewer
  minimizers than k-mers, and the filter is small enough for every worker.

Reads drop the k-mers that the filter rules out, and all of them if fewer than
``min_hits`` are left, before anything is shuffled; the table decides the rest.
Masked (lower-case) host bases count like any other.  A pair is dropped when
either mate shares at least ``min_hits`` distinct k-mers with the host.  Hosts
are applied in order (an optional non-human host first, then human).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metacohort.functions.kmers import dna_kmers, minimizers
from metacohort.session import scratch_path

K = 31
M = 19
MIN_HITS = 2
CHUNK = 100_000
#: Most bits of a minimizer filter (256 MB); a human genome sets about a third of them.
FILTER_BITS = 1 << 31
BUCKET_BASES = 16_000_000
_BITMAP = 32_768  # bits in a row of Spark's bitmap functions


def _chunks(genomes: DataFrame, k: int, chunk: int) -> DataFrame:
    """Host sequences in pieces that overlap by ``k - 1`` bases."""
    pieces = F.regexp_extract_all(F.upper("seq"), F.lit(f"(?s)(.{{1,{chunk}}})"), 1)
    overlapped = F.zip_with(
        pieces, F.concat(F.slice(pieces, 2, 1 << 30), F.array(F.lit(""))),
        lambda a, b: F.concat(a, F.substring(b, 1, k - 1)),
    )
    return genomes.select(F.explode(overlapped).alias("chunk"))


def _places(text: str, k: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The two places in a filter of ``bits`` (a power of two, at most 2**31) of every k-mer's minimizer."""
    found = minimizers(text, k, M)
    return found & (bits - 1), (found >> 32) & (bits - 1)


def host_kmers(genomes: DataFrame, k: int = K, chunk: int = CHUNK) -> DataFrame:
    """Distinct canonical k-mers of host sequences ``(id, seq)``; long sequences are chunked first."""
    return dna_kmers(_chunks(genomes, k, chunk), "chunk", k, []).distinct()


@dataclass(frozen=True)
class HostIndex:
    """A stored index: the catalogue's name of the k-mer table, and the folder of the filter's rows."""

    spark: SparkSession
    table: str
    filter_path: str
    filter_bits: int
    k: int

    def kmers(self) -> DataFrame:
        return self.spark.table(self.table)

    def minimizer_filter(self) -> np.ndarray:
        """The filter's bytes, at most ``FILTER_BITS / 8``."""
        out = np.zeros(max(self.filter_bits, _BITMAP) // 8, np.uint8)
        for r in self.spark.read.parquet(self.filter_path).toLocalIterator():
            start = (r.bucket - 1) * _BITMAP // 8
            out[start : start + _BITMAP // 8] = np.frombuffer(r.bits, np.uint8)
        return out


def _record(spark: SparkSession, folder: str) -> tuple[str, int, int] | None:
    """Place, buckets and filter size of the finished index in ``folder``; None without one."""
    try:
        row = spark.read.parquet(f"{folder}/finished").orderBy("name").first()
    except AnalysisException:
        return None
    return row and (row["name"], row["buckets"], row["filter_bits"])


def host_index(genomes: DataFrame, k: int = K, folder: str | None = None) -> HostIndex:
    """The index of host sequences ``(seq)``, built unless ``folder`` holds that of the same sequences.

    ``folder`` defaults to one in the session's shared checkpoint folder.  An
    index counts once its record is written, so a build that broke off is never
    read, and builds at the same time don't disturb each other.
    """
    spark = genomes.sparkSession
    total = genomes.select(
        F.count("seq").alias("n"), F.sum(F.length("seq")).alias("bases"), F.sum(F.xxhash64("seq").cast("decimal(20,0)")).alias("print")
    ).first()
    bases = total["bases"] or 0
    home = f"{folder or scratch_path(spark, 'host_index')}/k{k}_m{M}_{total['n']}_{bases}_{total['print'] or 0}"
    found = _record(spark, home)
    if found is None:
        name, buckets = f"host_{uuid.uuid4().hex}", -(-bases // BUCKET_BASES) or 1
        bits = min(FILTER_BITS, 1 << max(15, (8 * bases).bit_length()))
        stored = host_kmers(genomes, k).repartition(buckets, "kmer").write.bucketBy(buckets, "kmer").sortBy("kmer")
        stored.option("path", f"{home}/{name}/kmers").saveAsTable(name)

        def places(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for f in frames:
                for chunk in f["chunk"]:
                    yield pd.DataFrame({"place": np.unique(np.concatenate(_places(chunk, k, bits))) + 1})

        place = _chunks(genomes, k, CHUNK).mapInPandas(places, "place long")
        rows = place.groupBy(F.bitmap_bucket_number("place").alias("bucket")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")
        )
        rows.write.parquet(f"{home}/{name}/filter")
        spark.createDataFrame([(name, buckets, bits)], "name string, buckets int, filter_bits long").write.mode("append").parquet(f"{home}/finished")
        found = name, buckets, bits
    name, buckets, bits = found
    if not spark.catalog.tableExists(name):  # stored by another session
        spark.sql(
            f"CREATE TABLE {name} (kmer BIGINT) USING parquet CLUSTERED BY (kmer) SORTED BY (kmer) INTO {buckets} BUCKETS "
            f"LOCATION '{home}/{name}/kmers'"
        )
    return HostIndex(spark, name, f"{home}/{name}/filter", bits, k)


def possible_host_kmers(pairs: DataFrame, index: HostIndex, min_hits: int = MIN_HITS) -> DataFrame:
    """``(sample, read_id, mate, kmer)`` of mates with at least ``min_hits`` k-mers that the filter lets through."""
    mates = pairs.select("sample", "read_id", F.inline(F.array(
        F.struct(F.lit(1).alias("mate"), F.col("seq1").alias("s")), F.struct(F.lit(2).alias("mate"), F.col("seq2").alias("s"))
    )))
    shared, k, bits = index.spark.sparkContext.broadcast(index.minimizer_filter()), index.k, index.filter_bits

    def may_be_host(seqs: str) -> np.ndarray:
        a, b = ((shared.value[p >> 3] >> (p & 7).astype(np.uint8)) & 1 for p in _places(seqs, k, bits))
        return (a & b) == 1

    return dna_kmers(mates, "s", k, ["sample", "read_id", "mate"], may_be_host, min_hits)


def host_hit_pairs(pairs: DataFrame, index: HostIndex, min_hits: int = MIN_HITS) -> DataFrame:
    """``(sample, read_id)`` of pairs with a mate sharing at least ``min_hits`` distinct k-mers with the host."""
    found = possible_host_kmers(pairs, index, min_hits).join(index.kmers(), "kmer", "left_semi")
    counted = found.groupBy("sample", "read_id", "mate").agg(F.count(F.lit(1)).alias("n"))
    return counted.where(F.col("n") >= min_hits).select("sample", "read_id").distinct()


def remove_host_reads(
    pairs: DataFrame, hosts: list[DataFrame], k: int = K, min_hits: int = MIN_HITS, folder: str | None = None
) -> DataFrame:
    """Pairs left after removing, host by host, those sharing ``min_hits`` k-mers with it.

    ``folder`` keeps the hosts' indexes for later runs; see ``host_index``.
    """
    out = pairs
    for genome in hosts:
        out = out.join(host_hit_pairs(out, host_index(genome, k, folder), min_hits), ["sample", "read_id"], "left_anti")
    return out
