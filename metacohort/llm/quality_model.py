"""Score texts for quality with random-indexing word vectors and a small network.

Every word of the training sample gets a sparse random index vector, and a
context vector that sums the index vectors of its neighbours; both together
are its word vector.  A text is the mean of its words' vectors, with its size
and two shares that tell how much it repeats itself: distinct words, and words
that follow their like.  A two-layer network learns the labels from that, and a temperature fitted on
rows it didn't see makes its outputs probabilities.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metacohort.llm.text import read_table

#: Words, runs of one sign, and line ends.
_TOKEN = re.compile(r"\w+|\n|([^\w\s])\1*")
_SHAPES = ["<upper>", "<title>", "<lower>", "<digits>", "<mixed>"]


def tokens(text: str) -> list[str]:
    return [m[0] for m in _TOKEN.finditer(text)]


def shape(token: str) -> str:
    """Stands for a word that the vocabulary lacks."""
    if token.isdigit():
        return "<digits>"
    if token.isupper():
        return "<upper>"
    return "<lower>" if token.islower() else "<title>" if token.istitle() else "<mixed>"


@dataclass
class QualityModel:
    vocabulary: dict[str, int]
    vectors: np.ndarray
    layers: tuple[np.ndarray, ...]
    temperature: float = 1.0

    def pool(self, texts: list[str]) -> np.ndarray:
        """Mean word vector, log size, and shares of distinct and of doubled words of every text; zeros for a text without words."""
        size = self.vectors.shape[1]
        get, out = self.vocabulary.get, np.zeros((len(texts), size + 3), np.float32)
        for k, text in enumerate(texts):
            # a text's distinct tokens, with their counts
            words = tokens(text)
            distinct, counts = Counter(words), Counter()
            for token, n in distinct.items():
                counts[i if (i := get(token)) is not None else get(shape(token))] += n
            if counts:
                weights = np.fromiter(counts.values(), np.float32)
                n = weights.sum()
                out[k, :size] = weights @ self.vectors[np.fromiter(counts, np.int64)] / n
                out[k, size:] = np.log(n), len(distinct) / n, sum(map(eq, words, words[1:])) / n
        return out

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh(pooled @ w1 + b1) @ w2 + b2

    def scores(self, texts: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(self.pool(texts)) / self.temperature, -30, 30)))


def word_vectors(texts: list[list[str]], size: int, min_count: int, max_words: int, rng) -> tuple[dict[str, int], np.ndarray]:
    """Vocabulary and vectors by random indexing over neighbours at distance one and two."""
    counts = Counter(chain.from_iterable(texts))
    words = _SHAPES + [w for w, n in counts.most_common(max_words) if n >= min_count]
    vocabulary = {w: k for k, w in enumerate(words)}
    index = np.zeros((len(words), size), np.float32)
    for _ in range(4):
        index[np.arange(len(words)), rng.integers(0, size, len(words))] += rng.choice([-1, 1], len(words))
    context = np.zeros_like(index)
    for text in texts:
        ids = np.fromiter((vocabulary[t] if t in vocabulary else vocabulary[shape(t)] for t in text), np.int64, len(text))
        for gap in (1, 2):
            np.add.at(context, ids[gap:], index[ids[:-gap]])
            np.add.at(context, ids[:-gap], index[ids[gap:]])
    return vocabulary, index + context / np.maximum(np.linalg.norm(context, axis=1, keepdims=True), 1)


def train(texts: list[str], labels: list[int], size: int = 64, hidden: int = 32, steps: int = 600, seed: int = 7) -> QualityModel:
    """Fit the vectors, the network (Adam on four fifths of the rows) and the temperature (on the rest)."""
    rng = np.random.default_rng(seed)
    vocabulary, vectors = word_vectors([tokens(t) for t in texts], size, min_count=3, max_words=30_000, rng=rng)
    layers = [rng.normal(0, size**-0.5, (size + 3, hidden)), np.zeros(hidden), rng.normal(0, hidden**-0.5, hidden), np.zeros(1)]
    model = QualityModel(vocabulary, vectors, tuple(layers))
    x, y = model.pool(texts).astype(np.float64), np.asarray(labels, np.float64)
    centre, scale = x.mean(axis=0), x.std(axis=0) + 1e-3
    x = (x - centre) / scale
    held = rng.random(len(y)) < 0.2
    xt, yt = x[~held], y[~held]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in layers]
    for step in range(1, steps + 1 if len(yt) else 1):
        w1, b1, w2, b2 = layers
        h = np.tanh(xt @ w1 + b1)
        d = (1 / (1 + np.exp(-np.clip(h @ w2 + b2, -30, 30))) - yt) / len(yt)
        dh = np.outer(d, w2) * (1 - h * h)
        gradients = [xt.T @ dh + 1e-4 * w1, dh.sum(0), h.T @ d + 1e-4 * w2, d.sum(keepdims=True)]
        for k, g in enumerate(gradients):
            m, v = moments[k]
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            layers[k] = layers[k] - 0.02 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    w1 = layers[0] / scale[:, None]
    model.layers = (w1, layers[1] - centre @ w1, *layers[2:])
    if held.any():
        z, truth = model.logits(x[held] * scale + centre), y[held]
        loss = lambda t: np.mean(np.logaddexp(0, z / t) - truth * z / t)
        model.temperature = float(min(np.geomspace(0.25, 16, 40), key=loss))
    return model


def is_held_out(doc_id: Column) -> Column:
    """A fifth of the documents, never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = 4000) -> QualityModel | None:
    """A model of ``labels.quality``, from at most ``max_rows`` labelled documents that aren't held out.

    The rows are drawn by a hash of their ids.  None without rows of both labels.
    """
    usable = labels.select("doc_id", "quality").where("quality IS NOT NULL AND doc_id IS NOT NULL").where(~is_held_out(F.col("doc_id")))
    drawn = usable.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").orderBy("doc_id").limit(max_rows).collect()
    quality = [int(r.quality > 0) for r in rows]
    return train([r.text or "" for r in rows], quality) if len(set(quality)) == 2 else None


def score(text: Column, model: QualityModel | None) -> Column:
    """The score of every ``text``, 0 to 1; null counts as empty.  Without a model every score is 1."""
    if model is None:
        return F.lit(1.0)
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for t in texts:
            yield pd.Series(shared.value.scores([x or "" for x in t]), dtype="float64")

    return scored(text)


def quality_scores(spark: SparkSession, tables_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality scores of every document, by a model of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit(docs, read_table(spark, tables_dir, "labels"))
    scored = docs.select("doc_id", score(F.col("text"), model).alias("score"))
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
