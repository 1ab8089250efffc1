"""Find the set phrases of each language: words that stand together more often than their parts explain.

A phrase can only be frequent if its parts are.  So phrases grow word by word:

1. The frequent phrases of one length are dealt by their ids among double-array
   tries of bounded size, and a bounded number of these is broadcast.
2. Every task looks each place of its texts up in the one trie that would hold the
   phrase there.  It lists the phrases of one more word whose first and last words
   are both frequent, or belong to a trie that wasn't sent.
3. The counts of all tasks are summed.  Phrases seen often enough are the next
   length's.

So the texts are read once for each length, and a place costs the same however many
phrases there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from metacohort.llm.pieces import in_groups
from metacohort.llm.text import read_table
from metacohort.llm.tries import Trie
from metacohort.llm.word_hashes import Rolling, mix
from metacohort.sources.scratch import materialize

#: Phrases in one trie, at most; each takes some 40 bytes, and ten times as much while the trie is built.
TRIE_SIZE = 150_000
#: Tries that a task holds; phrases of further ones count as frequent until the counts are summed.
TRIES = 24
#: Longer phrases that a task gathers before it counts them and sends them on.
GATHERED = 2_000_000

_BREAK = np.zeros(256, bool)
_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_GAP = _BREAK.copy()
_GAP[[0x20, 0x09]] = True
_BYTE = mix(np.arange(1, 257, dtype=np.uint64))


class _Words:
    """The words of some texts: a hash that tells languages apart, their piece, and where they stand in ``data``."""

    def __init__(self, texts: list[str], langs: list[str]):
        raw = [t.encode("utf-8", "surrogatepass") for t in texts]
        self.data = (b"\n".join(raw) + b"\n").lower()  # bytes.lower changes A-Z only
        data = np.frombuffer(self.data, np.uint8)
        edges = np.flatnonzero(np.diff(_GAP[data], prepend=True))
        self.start, self.end = edges[::2], edges[1::2]
        self.piece = np.cumsum(_BREAK[data])[self.start]
        self.text = np.searchsorted(np.cumsum([0] + [len(r) + 1 for r in raw]), self.start, side="right") - 1
        of_lang = {x: int.from_bytes(blake2b(x.encode(), digest_size=8).digest(), "little") for x in set(langs)}
        lang = np.array([of_lang[x] for x in langs], np.uint64)[self.text]
        self.ids = mix(mix(Rolling(_BYTE[data]).hash(self.start, self.end) + (self.end - self.start).astype(np.uint64)) ^ lang)


def _grouped(f: pd.DataFrame) -> Iterator[tuple[_Words, list[str]]]:
    at, langs = 0, f["lang"].tolist()
    for texts in in_groups(f["text"].tolist()):
        yield _Words(texts, langs[at : at + len(texts)]), langs[at : at + len(texts)]
        at += len(texts)


def _joined(head: np.ndarray, tail: np.ndarray) -> np.ndarray:
    """The id of the phrase that starts with ``head`` and ends with ``tail``, which overlap in all but a word each."""
    return mix(head * np.uint64(3) + mix(tail))


def _counted(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A place of every id and how often it occurs there; now and then an id comes in several parts.

    Sorting numbers is much faster than sorting their places, so each place stands in the low bits of its id.
    """
    low = np.uint64((1 << len(ids).bit_length()) - 1)
    order = (np.sort(ids & ~low | np.arange(len(ids), dtype=np.uint64)) & low).astype(np.int64)
    ids = ids[order]
    first = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]])[: len(ids)])
    return order[first], np.diff(first, append=len(ids))


def _word_counts(docs: DataFrame) -> DataFrame:
    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            for w, langs in _grouped(f):
                at, n = _counted(w.ids)
                found = [w.data[a:b].decode("utf-8", "surrogatepass") for a, b in zip(w.start[at].tolist(), w.end[at].tolist())]
                if found:
                    yield pd.DataFrame({"lang": np.array(langs, object)[w.text[at]], "phrase": found, "id": w.ids[at].view(np.int64), "n": n})

    counted = docs.mapInPandas(batches, "lang string, phrase string, id long, n long")
    return counted.groupBy("lang", "phrase", "id").agg(F.sum("n").alias("n"))


def _trie(phrases: DataFrame, length: int) -> Trie:
    return Trie(phrases.select(*[F.col("words")[k] for k in range(length)]).toPandas().to_numpy(np.int64).view(np.uint64))


def _longer_phrases(docs: DataFrame, phrases: DataFrame, length: int) -> DataFrame:
    """Count what one more word makes of ``phrases`` of ``length`` words: ``head`` and ``tail`` (ids of all words but the last or first), ``n``.

    All phrases with both parts in ``phrases`` are there, and some others if these need more than ``TRIES`` tries.
    """
    tries = max(1, -(-phrases.count() // TRIE_SIZE))
    parts = [phrases.where(F.pmod("id", F.lit(tries)) == k) for k in range(min(tries, TRIES))]
    sent = [docs.sparkSession.sparkContext.broadcast(_trie(part, length)) for part in parts]

    def summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> pd.DataFrame:
        head, tail = (np.concatenate(x) for x in zip(*parts))
        at, n = _counted(_joined(head, tail))
        return pd.DataFrame({"head": head[at].view(np.int64), "tail": tail[at].view(np.int64), "n": n})

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = [s.value for s in sent]
        parts, waiting = [], 0
        for f in frames:
            for w, _ in _grouped(f):
                name = w.ids
                for _ in range(length - 1):
                    name = _joined(name[:-1], name[1:])
                of_trie = name.view(np.int64) % tries
                frequent = of_trie >= len(held)
                for k, trie in enumerate(held):
                    frequent[trie.find(w.ids, w.piece, np.flatnonzero(of_trie == k))[0]] = True
                at = np.flatnonzero(frequent[:-1] & frequent[1:])
                at = at[w.piece[at] == w.piece[at + length]]
                parts.append((name[at], name[at + 1]))
                waiting += len(at)
                if waiting >= GATHERED:
                    yield summed(parts)
                    parts, waiting = [], 0
        if waiting:
            yield summed(parts)

    return docs.mapInPandas(batches, "head long, tail long, n long").groupBy("head", "tail").agg(F.sum("n").alias("n"))


def frequent_phrases(docs: DataFrame, max_words: int = 3, min_count: int = 10) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``max_words`` words with at least ``min_count`` occurrences, and the words of each language.

    A phrase has ``lang``, ``phrase``, ``id``, ``n``, ``words`` (their ids), and for
    every place where it can be cut the ids of the ``heads`` and ``tails``.
    """

    @F.pandas_udf(LongType())
    def joined(head: pd.Series, tail: pd.Series) -> pd.Series:
        return pd.Series(_joined(head.to_numpy(np.int64).view(np.uint64), tail.to_numpy(np.int64).view(np.uint64)).view(np.int64))

    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    words = materialize(_word_counts(docs), "words")
    none = F.array().cast("array<long>")
    level = words.where(F.col("n") >= min_count).withColumns({"words": F.array("id"), "heads": none, "tails": none})
    levels = [level]
    for length in range(1, max_words):
        found = _longer_phrases(docs, level, length).where(F.col("n") >= min_count)
        head = level.select("lang", F.col("id").alias("head"), F.col("phrase").alias("first"), F.col("words").alias("before"), "heads")
        tail = level.select(F.col("id").alias("tail"), F.substring_index("phrase", " ", -1).alias("last"), F.element_at("words", -1).alias("word"), "tails")
        level = found.join(head, "head").join(tail, "tail").select(
            "lang", F.concat_ws(" ", "first", "last").alias("phrase"), joined("head", "tail").alias("id"), "n", F.array_append("before", F.col("word")).alias("words"),
            F.array_append("heads", F.col("head")).alias("heads"), F.array_prepend("tails", F.col("tail")).alias("tails"),
        )
        level = materialize(level, "frequent_phrases")
        levels.append(level)
    return reduce(DataFrame.unionByName, levels), words


def collocations(docs: DataFrame, max_words: int = 3, min_count: int = 10, part_of: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` set phrases of each language of ``docs`` (``lang``, ``text``).

    Text is lower-cased (A-Z) and ends a piece at ``.,;:!?`` and line breaks;
    phrases stand within pieces.  With ``a`` occurrences of the phrase, and ``l``
    and ``r`` of the parts it is cut into, its score is ``a * a / (l * r)`` in
    millionths, at the cut where that is least (of equals, the first).  Phrases that
    stand inside one longer phrase in ``part_of`` percent of cases or more are left out.
    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the language), ``score``.

    A null language is ``und``; null and empty texts have no words; repeated rows
    count again; other columns are ignored; equal scores are ranked by ``a``, then by phrase.
    """
    found, words = frequent_phrases(docs, max_words, min_count)
    count = found.select("id", "n")
    whole = found.where(F.size("words") > 1)
    holders = whole.select(F.explode(F.array(F.element_at("heads", -1), F.element_at("tails", 1))).alias("id"), F.col("n").alias("longer"))
    holders = holders.groupBy("id").agg(F.max("longer").alias("longer"))
    free = whole.join(holders, "id", "left").where(F.coalesce(100 * F.col("longer") < part_of * F.col("n"), F.lit(True)))
    cuts = free.select("lang", "phrase", F.col("n").alias("a"), F.posexplode(F.arrays_zip("heads", "tails")).alias("cut", "parts"))
    cuts = cuts.join(count.toDF("head", "l"), F.col("parts.heads") == F.col("head")).join(count.toDF("tail", "r"), F.col("parts.tails") == F.col("tail"))
    big = lambda c: f"CAST({c} AS DECIMAL(15, 0))"
    score = F.expr(f"({big('a')} * {big('a')} * 1000000) div ({big('l')} * {big('r')})")
    least = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("least")).select("lang", "phrase", "a", "least.*")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    total = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return least.withColumn("rank", rank).where(F.col("rank") <= top).join(total, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The set phrases of every language of the documents."""
    return collocations(read_table(spark, tables_dir, "documents"))
