"""Remove passages that an earlier document already holds, word for word.

A passage counts from ``width`` words on.  Any stretch of that length, wherever
it starts, covers one of the blocks of half its length that a text divides into.
So it is enough to index every text's blocks, which do not overlap, and to probe
them with every rolling window of a block's length:

1. Blocks and windows are hashed as the texts are read.  Windows travel as sorted
   lists of differences, which take about three bytes each; blocks also carry
   their place.  A block that another text's window equals is marked.
2. Marked blocks are extended in both directions by every stretch of ``width``
   words that covers them.  The first document of each stretch keeps it; in later
   ones, overlapping stretches make up the maximal repeat that goes.

Exact copies of whole texts are settled by one hash before that, so a group of
thousands of them costs next to nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metacohort.llm.pieces import in_groups
from metacohort.llm.text import read_table
from metacohort.llm.word_hashes import Rolling, mix, words
from metacohort.sources.scratch import materialize

#: Text bytes behind one bucket of window hashes; its task holds a few bytes for each word of them.
BUCKET_BYTES = 32_000_000
#: Windows that a task gathers before it sends them on.
GATHERED = 1_000_000


def _pack(numbers: np.ndarray) -> bytes:
    """Ascending 32-bit numbers as differences, the low bytes of all first, so that they compress well."""
    steps = np.diff(numbers, prepend=np.uint32(0)).astype("<u4")
    return steps.view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpack(data: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel()
    return np.cumsum(steps, dtype=np.uint32)


def _windows(texts: list[str], size: int):
    """Hashes of all stretches of ``size`` words: hash, text, and first word in that text."""
    w = words(texts)
    start = np.arange(max(0, len(w.hashes) - size + 1))
    start = start[w.text[start] == w.text[start + size - 1]]
    first = np.searchsorted(w.text, np.arange(len(texts)))
    return mix(Rolling(w.hashes).hash(start, start + size)), w.text[start], start - first[w.text[start]]


def _at_most_twice(h: np.ndarray, text: np.ndarray) -> np.ndarray:
    """The sorted hashes, each once or, if several texts have it, twice."""
    order = np.argsort(h, kind="stable")
    h, text = h[order], text[order]
    new = np.append(True, h[1:] != h[:-1])
    other = new | np.append(True, text[1:] != text[:-1])
    h, new = h[other], new[other]
    at = np.arange(len(h))
    return h[at - np.maximum.accumulate(np.where(new, at, 0)) < 2]


def marked_blocks(texts: DataFrame, size: int) -> DataFrame:
    """Blocks of ``texts`` (``key``, ``text``) that another text holds anywhere: ``key``, ``block`` (its number)."""
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = min(65_000, 8 + total // BUCKET_BYTES)

    def place(h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bucket of each hash and 32 bits of what is left of it; both ascend with the hash."""
        x = (h >> np.uint64(16)) * np.uint64(buckets)
        return (x >> np.uint64(48)).astype(np.int64), (x >> np.uint64(16)).astype(np.uint32)

    def packed(h: np.ndarray, text: np.ndarray, start: np.ndarray, keys: np.ndarray) -> pd.DataFrame:
        is_block = start % size == 0
        block_bucket, block_hash = place(h[is_block])
        order = np.argsort(block_bucket, kind="stable")
        block_bucket, key, number = block_bucket[order], keys[text[is_block]][order], (start[is_block] // size)[order].astype(np.int32)
        bucket, probe = place(_at_most_twice(h, text))
        a, b = (np.searchsorted(x, np.arange(buckets + 1)) for x in (bucket, block_bucket))
        full = np.flatnonzero(np.diff(a))
        return pd.DataFrame({
            "bucket": full.astype(np.int32), "probes": [_pack(probe[a[k] : a[k + 1]]) for k in full],
            "blocks": [block_hash[order][b[k] : b[k + 1]].tobytes() for k in full],
            "keys": [key[b[k] : b[k + 1]].tobytes() for k in full], "numbers": [number[b[k] : b[k + 1]].tobytes() for k in full],
        })

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, rows = [], 0

        def join():
            h, text, start, keys = (np.concatenate(x) for x in zip(*waiting))
            return packed(h, text, start, keys)

        done = 0
        for f in frames:
            keys, at = f["key"].to_numpy(np.int64), 0
            for group in in_groups(f["text"].tolist()):
                h, text, start = _windows(group, size)
                waiting.append((h, text + done, start, keys[at : at + len(group)]))
                done, at, rows = done + len(group), at + len(group), rows + len(h)
                if rows >= GATHERED:
                    yield join()
                    waiting, rows, done = [], 0, 0
        if rows:
            yield join()

    def marked(rows: pd.DataFrame) -> pd.DataFrame:
        probes = np.concatenate([_unpack(p) for p in rows["probes"]])
        probes.sort()
        shared = np.append(probes[1:][probes[1:] == probes[:-1]], np.uint32(2**32 - 1))
        blocks, keys, numbers = (np.frombuffer(b"".join(rows[c]), t) for c, t in (("blocks", np.uint32), ("keys", np.int64), ("numbers", np.int32)))
        hit = shared[np.searchsorted(shared, blocks)] == blocks
        return pd.DataFrame({"key": keys[hit], "block": numbers[hit]})

    sent = texts.mapInPandas(batches, "bucket int, probes binary, blocks binary, keys binary, numbers binary")
    return sent.groupBy("bucket").applyInPandas(marked, "key long, block int")


def repeated_later(rows: DataFrame, *same: str, parts: int = 64) -> DataFrame:
    """Those of ``rows`` whose columns ``same`` also stand in a row with a smaller ``doc_id``.

    Equal rows are first merged within parts, so that a value which a third of
    all rows share still spreads over many tasks.
    """
    rows = rows.withColumn("part", F.pmod("key", F.lit(parts)))
    least = rows.groupBy(*same, "part").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"))
    everywhere = Window.partitionBy(*same)
    first = least.select(*same, "part", "most", F.min("least").over(everywhere).alias("first")).where("most > first")
    return rows.join(first.drop("most"), [*same, "part"]).where("doc_id > first").drop("part", "first")


def _stretches(texts: DataFrame, width: int, size: int) -> DataFrame:
    """Every stretch of ``width`` words that covers one of a text's ``blocks``, given with its first block."""

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            at, blocks = 0, f["blocks"].tolist()
            for group in in_groups(f["text"].tolist()):
                w = words(group)
                edge = np.searchsorted(w.text, np.arange(len(group) + 1))
                firsts, rows = [], []
                for k in range(len(group)):
                    start = (np.asarray(blocks[at + k], np.int64)[:, None] * size - np.arange(size)).ravel()
                    start = start[(start >= 0) & (start + width <= edge[k + 1] - edge[k])]
                    firsts.append(start)
                    rows.append(np.full(len(start), k))
                start, row = np.concatenate(firsts), np.concatenate(rows)
                a = start + edge[row]
                part = f.iloc[at : at + len(group)]
                yield pd.DataFrame({
                    "key": part["key"].to_numpy()[row], "doc_id": part["doc_id"].to_numpy()[row],
                    "stretch": mix(Rolling(w.hashes).hash(a, a + width)).view(np.int64), "start": start.astype(np.int32),
                })
                at += len(group)

    return texts.mapInPandas(batches, "key long, doc_id long, stretch long, start int")


def _without(texts: DataFrame, width: int) -> DataFrame:
    """``texts`` without the stretches listed in ``starts``, or without any word where ``copy`` is set."""

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            kept, sizes, removed, repeats = [], [], [], []
            for text, starts, copy in zip(f["text"], f["starts"], f["copy"]):
                found = (text or "").encode("utf-8", "surrogatepass").split()  # splits bytes at ASCII white space only
                n, gone = len(found), np.zeros(0, bool)
                if copy and n >= width:
                    gone = np.ones(n, bool)
                elif starts is not None and len(starts):
                    depth = np.zeros(n + 1, np.int64)
                    np.add.at(depth, starts, 1)
                    np.add.at(depth, np.asarray(starts) + width, -1)
                    gone = np.cumsum(depth)[:n] > 0
                if len(gone):
                    found = [w for w, g in zip(found, gone.tolist()) if not g]
                kept.append(b" ".join(found).decode("utf-8", "surrogatepass"))
                sizes.append(n)
                removed.append(int(gone.sum()))
                repeats.append(int(np.diff(gone.astype(np.int8), prepend=0).clip(0).sum()))
            yield pd.DataFrame({"doc_id": f["doc_id"], "text": kept, "n_words": sizes, "n_removed": removed, "n_repeats": repeats})

    return texts.mapInPandas(batches, "doc_id long, text string, n_words long, n_removed long, n_repeats long")


def drop_repeated_passages(docs: DataFrame, width: int = 50) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) without passages of ``width`` words or more that a smaller ``doc_id`` holds.

    Words are what stands between ASCII white space.  What goes is judged on the
    texts as given, not on what is left of earlier ones.  Returns ``doc_id``,
    ``text`` (the words kept, one space between them), ``n_words``, ``n_removed``
    and ``n_repeats`` (maximal repeats removed), a row for every row with an id.

    A null text counts as empty; repeated rows are judged alike, and rows that
    share an id but not a text never repeat each other; a repeat inside one text
    stays; other columns are ignored.
    """
    size = (width + 1) // 2
    text = F.coalesce("text", F.lit(""))
    texts = docs.where("doc_id IS NOT NULL").select(F.xxhash64("doc_id", text).alias("key"), F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    whole = texts.select("key", "doc_id", F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b"))
    copies = materialize(repeated_later(whole, "a", "b").select("key").distinct(), "copied_texts")
    blocks = marked_blocks(texts.select("key", "text"), size).join(copies, "key", "left_anti")
    blocks = materialize(blocks.groupBy("key").agg(F.collect_set("block").alias("blocks")), "marked_blocks")
    # both joins below read one shuffle of the texts
    placed = texts.repartition("key")
    stretches = _stretches(placed.hint("merge").join(blocks, "key"), width, size)
    starts = repeated_later(stretches, "stretch").groupBy("key").agg(F.collect_set("start").alias("starts"))
    gone = starts.withColumn("copy", F.lit(False)).unionByName(
        copies.select("key", F.lit(None).cast("array<int>").alias("starts"), F.lit(True).alias("copy"))
    )
    return _without(placed.hint("merge").join(gone, "key", "left").select("doc_id", "text", "starts", F.coalesce("copy", F.lit(False)).alias("copy")), width)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document loses as repeated passages, with a digest of the words it keeps."""
    left = drop_repeated_passages(read_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"), "n_repeats")
