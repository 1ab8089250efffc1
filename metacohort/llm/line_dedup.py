"""Remove lines that repeat an earlier line, longer ones up to one changed word.

Lines with the same words are found by their hashes, however short they are.
One changed word would join short lines that have nothing to do with each
other, so near copies are looked for among longer lines only.

Two lines lie one word apart exactly if leaving out one word of either, or of
one of them, gives the same line.  So every line emits its variants with one
word left out as hashed keys, and equal keys meet.  A key's rows are never
paired with each other: each is compared with the first of its kind only.

Most lines have no near copy.  One changed word leaves the first or the last
half of a line as it was, so only lines that share such a half with another
line emit variants.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metacohort.llm.pieces import in_groups
from metacohort.llm.text import read_table
from metacohort.llm.word_hashes import BASES, Rolling, mix, powers, words
from metacohort.sources.scratch import materialize

WHOLE = -1


def _lines(texts: list[str], min_words: int):
    """Lines of at least ``min_words`` words: text, line number, first word, end, and the two hashers."""
    w = words(texts)
    new = np.flatnonzero(np.diff(w.text, prepend=-1) | np.diff(w.line, prepend=-1)) if len(w.text) else np.empty(0, np.int64)
    end = np.append(new[1:], len(w.text))
    long = end - new >= min_words
    start, end = new[long], end[long]
    return w.text[start], w.line[start], start, end, [Rolling(w.hashes, b) for b in BASES]


def _signed(h: np.ndarray) -> np.ndarray:
    return h.view(np.int64)


def line_keys(docs: DataFrame, min_words: int) -> DataFrame:
    """The hash of every line with a word, a second hash to check it, and from ``min_words`` words on the hashes of its halves."""

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            done = 0
            for texts in in_groups(f["text"].tolist()):
                text, line, a, b, (first, second) = _lines(texts, 1)
                halves, long = [], b - a >= min_words
                for size in ((b - a) // 2, (b - a + 1) // 2):  # of the longer line, if the other has a word less or more
                    tag = size.astype(np.uint64) * np.uint64(2)
                    halves += [mix(first.hash(a, a + size) + tag), mix(first.hash(b - size, b) + tag + np.uint64(1))]
                of_long = iter(_signed(np.stack(halves, axis=1)[long]))
                yield pd.DataFrame({
                    "doc_id": f["doc_id"].to_numpy(np.int64)[done + text], "doc": f["doc"].to_numpy(np.int64)[done + text], "line": line.astype(np.int32),
                    "hash": _signed(first.hash(a, b)), "check": _signed(second.hash(a, b)),
                    "halves": [next(of_long) if x else None for x in long.tolist()],
                })
                done += len(texts)

    return docs.mapInPandas(batches, "doc_id long, doc long, line int, hash long, check long, halves array<long>")


def variants(docs: DataFrame, min_words: int) -> DataFrame:
    """The lines listed in ``docs.lines``, whole and with each word left out, as hashed keys."""

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            done, ids, docs, wanted = 0, f["doc_id"].to_numpy(np.int64), f["doc"].to_numpy(np.int64), f["lines"].tolist()
            for texts in in_groups(f["text"].tolist()):
                text, line, a, b, hashers = _lines(texts, min_words)
                asked = {(k, n) for k in range(len(texts)) for n in wanted[done + k]}
                keep = np.fromiter(((k, n) in asked for k, n in zip(text.tolist(), line.tolist())), bool, len(text))
                text, line, a, b = text[keep], line[keep], a[keep], b[keep]
                size = b - a
                row = np.repeat(np.arange(len(a)), size)
                out = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)  # the word left out
                keys = []
                for h in hashers:
                    before, after = h.hash(a[row], a[row] + out), h.hash(a[row] + out + 1, b[row])
                    keys.append(np.concatenate([h.hash(a, b), before + after * powers(h.base, len(h.sums))[out]]))
                row = np.concatenate([np.arange(len(a)), row])
                yield pd.DataFrame({
                    "doc_id": ids[done + text[row]], "doc": docs[done + text[row]], "line": line[row].astype(np.int32),
                    "key": _signed(keys[0]), "check": _signed(keys[1]),
                    "left_out": np.concatenate([np.full(len(a), WHOLE), out]).astype(np.int32),
                })
                done += len(texts)

    return docs.mapInPandas(batches, "doc_id long, doc long, line int, key long, check long, left_out int")


def _named(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``doc``, which tells texts that share an id apart; all other columns lie in ``row``."""
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("doc"), *([F.struct(*rest).alias("row")] if rest else []))


def _repeated(texts: DataFrame, placed: DataFrame, min_words: int) -> DataFrame:
    """Lines to drop (``doc_id``, ``doc``, ``line``) of ``texts``; ``placed`` are the same rows, dealt by ``doc``."""
    lines = materialize(line_keys(texts.select("doc_id", "doc", "text"), min_words), "line_keys")
    place = F.struct("doc_id", "doc", "line")
    firsts = lines.groupBy("hash", "check").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n"))
    firsts = materialize(firsts, "first_lines")
    copies = lines.join(firsts.where("n > 1"), ["hash", "check"]).where(place > F.col("first")).select("doc_id", "doc", "line")
    halves = lines.where("halves IS NOT NULL").join(firsts, ["hash", "check"]).where(place == F.col("first")).select(
        "doc", "line", "hash", F.explode(F.array_distinct("halves")).alias("half")
    )
    shared = halves.groupBy("half").agg(F.min("hash").alias("a"), F.max("hash").alias("b")).where("a < b").select("half")
    asked = halves.join(shared, "half").groupBy("doc").agg(F.collect_set("line").alias("lines"))
    keys = variants(placed.hint("merge").join(materialize(asked, "lines_with_shared_half"), "doc"), min_words)
    # whole lines come first within a key, then variants by the word left out
    by_key = Window.partitionBy("key", "check")
    order = ["doc_id", "doc", "line"]
    met = keys.select(
        *order, "left_out",
        F.first(place).over(by_key.orderBy("left_out", *order)).alias("first"),
        F.first("left_out").over(by_key.orderBy("left_out", *order)).alias("first_kind"),
        F.first(place).over(Window.partitionBy("key", "check", "left_out").orderBy(*order)).alias("first_alike"),
        F.min(F.when(F.col("left_out") != WHOLE, place)).over(by_key.orderBy(F.desc("left_out"))).alias("first_variant"),
    )
    earlier = (
        ((F.col("first_kind") == WHOLE) & (F.col("first") < place))
        | (F.col("first_alike") < place)
        | ((F.col("left_out") == WHOLE) & (F.col("first_variant") < place))
    )
    return copies.unionByName(met.where(earlier).select(*order)).distinct()


def repeated_lines(docs: DataFrame, min_words: int = 10) -> DataFrame:
    """Lines of ``docs`` (``doc_id``, ``text``) to drop: ``doc_id``, ``line`` (from 0), distinct.

    A line goes if an earlier one, by document id and then line number, has the
    same words, or if both have at least ``min_words`` words and differ by one
    that is changed, added or missing.  Lines without words stay.
    """
    texts = _named(docs.select("doc_id", "text")).where("doc_id IS NOT NULL AND text IS NOT NULL")
    return _repeated(texts, texts, min_words).select("doc_id", "line").distinct()


def drop_repeated_lines(docs: DataFrame, min_words: int = 10) -> DataFrame:
    """``docs`` without the lines that ``repeated_lines`` finds, and ``n_dropped``, the number of them.

    A text that loses all its lines becomes empty.  Rows without an id or text
    stay as they are; equal rows are one document and lose the same lines, while
    different texts of one id are told apart; all other columns are kept, whatever
    their names.
    """

    @F.pandas_udf("array<boolean>")
    def flags(lines: pd.Series) -> pd.Series:
        return pd.Series([np.isin(np.arange(max(x) + 1), x) for x in lines])

    named = _named(docs)
    # finding variants and dropping lines read one shuffle of the texts
    placed = named.repartition("doc")
    gone = _repeated(named.where("doc_id IS NOT NULL AND text IS NOT NULL"), placed, min_words).groupBy("doc").agg(F.collect_list("line").alias("lines"))
    gone = gone.select("doc", flags("lines").alias("gone"), F.size("lines").cast("long").alias("n"))
    joined = placed.hint("merge").join(gone, "doc", "left")
    left = F.filter(F.split("text", "\n"), lambda line, k: ~F.coalesce(F.get("gone", k), F.lit(False)))
    kept = {"doc_id": F.col("doc_id"), "text": F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))}
    columns = [kept[c].alias(c) if c in kept else F.col("row").getField(c).alias(c) for c in docs.columns]
    return joined.select(*columns, F.coalesce("n", F.lit(0).cast("long")).alias("n_dropped"))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without repeated lines."""
    return drop_repeated_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
