"""Group the spelling variants of a corpus's words.

Letters are hashed to a few symbols, so that many words share a reduced word.
One edit of a word is at most one edit of its reduced word.  Every distinct
reduced word therefore lists all that one edit can make of it, these meet the
reduced vocabulary, and the words behind each meeting are compared as they are
written.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from metacohort.llm.text import UPPER
from metacohort.llm.word_hashes import BASES, Rolling, mix, powers
from metacohort.sources.scratch import materialize

LETTERS = "A-Za-zÀ-ÿ"
#: Few symbols make short lists of edits and many words to compare, many symbols the reverse.
SYMBOLS = 6
_LOWER = str.maketrans(UPPER, UPPER.lower())
_VALUES = mix(np.arange(1, SYMBOLS + 1, dtype=np.uint64))
_SYMBOL = np.array([crc32(chr(c).encode()) % SYMBOLS for c in range(256)])


def word_counts(docs: DataFrame) -> DataFrame:
    """Runs of Latin letters in ``docs.text``, A-Z lower-cased: ``word``, ``n``."""
    run = re.compile(f"[{LETTERS}]+")

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            found = Counter()
            for text in f["text"].dropna():
                found.update(run.findall(text.translate(_LOWER) if not text.isascii() else text.lower()))
            if found:
                yield pd.DataFrame({"word": list(found), "n": list(found.values())})

    return docs.select("text").mapInPandas(batches, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _reduced(words: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of all ``words`` in a row, and where each word starts and the last one ends."""
    letters = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
    return _SYMBOL[letters], np.cumsum([0, *map(len, words)])


@F.pandas_udf(LongType())
def reduced_key(words: pd.Series) -> pd.Series:
    """The hash of every word's reduced word."""
    symbols, at = _reduced(words)
    return pd.Series(Rolling(_VALUES[symbols], BASES[0]).hash(at[:-1], at[1:]).view(np.int64))


def edits(words: DataFrame) -> DataFrame:
    """All that one edit, or none, makes of each reduced word: ``reduced``, ``other`` (hashes).

    ``words`` holds one ``word`` of every ``reduced`` word.
    """

    def of(part: pd.DataFrame) -> pd.DataFrame:
        symbols, at = _reduced(part["word"])
        h = Rolling(_VALUES[symbols], BASES[0])
        size = np.diff(at) + 1  # the places of a word, and the one after its end
        row = np.repeat(np.arange(len(part)), size)
        k = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
        place, end, inside = at[row] + k, at[row + 1], k + 1 < size[row]
        shift = powers(h.base, int(size.max()) + 1)
        before, rest = h.hash(at[row], place), h.hash(place, end)
        after = h.hash(np.minimum(place + 1, end), end)
        made = [(row[inside], (before + after * shift[k])[inside])]  # left out
        for v in _VALUES:
            put = before + v * shift[k]
            made.append((row, put + rest * shift[k + 1]))  # put in
            made.append((row[inside], (put + after * shift[k + 1])[inside]))  # replaced
        rows, others = (np.concatenate(x) for x in zip(*made))
        out = pd.DataFrame({"reduced": part["reduced"].to_numpy()[rows], "other": others.view(np.int64)})
        return out.drop_duplicates()

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            group = f["word"].str.len().cumsum() // 20_000
            for _, part in f.groupby(group):
                yield of(part.reset_index(drop=True))

    return words.select("word", "reduced").mapInPandas(batches, "reduced long, other long")


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Pairs of words of ``vocabulary`` (``word``, ``n``, ``reduced``) one edit apart, in both orders: ``word``, ``n``, ``near``, ``near_n``."""
    one_each = vocabulary.groupBy("reduced").agg(F.min("word").alias("word"))
    one_each = materialize(one_each, "reduced_words")
    # an edit can be undone by another, so each pair of reduced words is needed in one order only
    made = edits(one_each).where("reduced <= other")
    met = materialize(made.join(one_each.select(F.col("reduced").alias("other")), "other"), "reduced_pairs")
    left = vocabulary.select("reduced", F.col("word").alias("a"), F.col("n").alias("a_n"))
    right = vocabulary.select(F.col("reduced").alias("other"), F.col("word").alias("b"), F.col("n").alias("b_n"))
    both = met.join(left, "reduced").join(right, "other").where((F.col("reduced") != F.col("other")) | (F.col("a") < F.col("b")))
    found = materialize(both.where(F.levenshtein("a", "b", 1) == 1).select("a", "a_n", "b", "b_n"), "near_words")
    return found.toDF("word", "n", "near", "near_n").unionByName(found.toDF("near", "near_n", "word", "n"))


def roots_of(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from word to word to the last: ``word``, ``root``.

    ``forms`` lists words that have a form.  Every round doubles the steps taken,
    and a form is at least twice as frequent as its word, so few are needed.
    """
    ways = materialize(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        on = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = materialize(ways.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        ways = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            return ways


def variant_groups(docs: DataFrame, min_length: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """The words of ``docs.text`` with the spelling each is probably a variant of.

    Words are runs of Latin letters, A-Z lower-cased, of at least ``min_length``
    letters and ``min_count`` occurrences.  Two are near if one letter put in,
    left out or replaced makes one of the other.  A word's ``form`` is its most
    frequent near word (of equals, the first in code-point order), if that one is
    at least ``ratio`` times as frequent; ``root`` is where forms end, or the word
    itself.  Returns ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.

    Null and empty texts have no words, repeated rows count again, and other
    columns are ignored; without words the result is empty.
    """
    kept = word_counts(docs).where((F.char_length("word") >= min_length) & (F.col("n") >= min_count))
    vocabulary = materialize(kept.withColumn("reduced", reduced_key("word")), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("word")))
    near = near_words(vocabulary).groupBy("word", "n").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    enough = -F.col("best.less") >= ratio * F.col("n")
    near = materialize(
        near.select("word", "n_near", F.when(enough, F.col("best.word")).alias("form"), F.when(enough, -F.col("best.less")).alias("form_n")), "word_forms"
    )
    roots = roots_of(near.where("form IS NOT NULL"))
    return vocabulary.join(near, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), "form_n"
    )
