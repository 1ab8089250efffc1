"""Group documents whose word n-grams overlap by a given Jaccard similarity.

The overlaps are those of a sparse document-by-n-gram matrix with itself,
multiplied in blocks of documents that are worth comparing:

1. Two similar sets share one of the first few n-grams of either, in any fixed
   order; how few follows from the set's size.  N-grams of short words and
   those that many texts share come last in the order, so they rarely bring
   documents together.
2. Documents that share such an n-gram and are of similar size are held
   together by bit vectors of every n-gram's parity: these differ in no more
   bits than the sets do in n-grams, so what differs too much is parted without
   touching the sets.  Larger sets have longer vectors, as short ones would be
   full and tell nothing.
3. What is left falls into small clusters.  Blocks of a cluster's rows of the
   matrix are multiplied, which counts the n-grams that each pair shares; pairs
   with fewer than their sizes ask for are discarded, the rest are links.

Large groups are split into parts, and every two parts are compared in a task
of their own.  A block hands on only the links that connect its documents,
never all pairs, and documents with equal sets are compared once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metacohort.functions.components import connected
from metacohort.functions.filters import number_filter
from metacohort.llm.pieces import in_groups
from metacohort.llm.text import read_table
from metacohort.llm.word_hashes import mix, words
from metacohort.sources.scratch import materialize

BITS = 1024  # of a small set's parity
MOST_BITS = 8192
FEW = 64  # holders of an n-gram that are compared without regard to size
SIDE = 8000  # documents of a large group whose bits are compared with as many others in one task
BLOCK = 2000  # documents of a large cluster that are multiplied with as many others in one task
BLOCK_GRAMS = 4_000_000  # n-grams that these documents have together
COMMON = 20_000  # n-grams that may be moved to the end of the order


def ngrams(texts: list[str], n: int) -> list[np.ndarray]:
    """The sorted distinct n-gram hashes of every text; a shorter text is one n-gram.

    A hash starts with a number that falls with the words' length, so the
    n-grams of long words, which tend to be rare, come first.
    """
    w = words(texts, ignore_case=True)
    ends = np.searchsorted(w.text, np.arange(len(texts) + 1))
    grams, size = (np.zeros(max(0, len(w.hashes) - n + 1), t) for t in (np.uint64, np.int64))
    for k in range(n):
        grams = mix(grams + w.hashes[k : k + len(grams)])
        size += w.size[k : k + len(grams)]
    grams = (grams >> np.uint64(6)) | ((63 - np.minimum(size, 63)).astype(np.uint64) << np.uint64(58))
    out = []
    for a, b in zip(ends[:-1], ends[1:]):
        if b - a >= n:
            out.append(np.unique(grams[a : b - n + 1]))
        else:
            whole = np.full(min(1, b - a), b - a, np.uint64)
            for k in range(a, b):
                whole = mix(whole + w.hashes[k : k + 1])
            out.append(whole)
    return out


def parity(grams: np.ndarray, bits: int = BITS) -> np.ndarray:
    """One bit per hash class: set if an odd number of ``grams`` falls there.

    The two halves of a vector differ where one of half the length is set.
    """
    odd = np.bincount((grams >> np.uint64(20)).astype(np.int64) & (bits - 1), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


class Similarity:
    """At least ``percent`` of the union is shared."""

    def __init__(self, percent: int):
        self.percent = percent

    def first(self, n: int) -> int:
        """How many n-grams of a set of ``n`` may be missing from a similar set, and one more."""
        return n - -(-n * self.percent // 100) + 1

    def may(self, a, b, differ):
        """Whether sets of sizes ``a`` and ``b`` can be similar if they differ in ``differ`` n-grams at least."""
        return (100 + self.percent) * differ <= (100 - self.percent) * (a + b)

    def bits(self, n: int) -> int:
        """Length of the parity of ``n`` n-grams: sets of this size that aren't similar mostly differ in more bits than ``may`` allows."""
        allowed = 2 * n * (100 - self.percent) / (100 + self.percent)
        return min(MOST_BITS, max(BITS, 1 << int(allowed / 0.4).bit_length()))

    def enough(self, shared, a, b):
        """Whether sets of sizes ``a`` and ``b`` that share so many n-grams are similar."""
        return (100 + self.percent) * shared >= self.percent * (a + b)


class Parities:
    """Parity vectors of different lengths; two are compared at the length of the shorter one."""

    def __init__(self, vectors: list[bytes]):
        self.length = np.array([len(v) // 8 for v in vectors])
        self.folded: dict[int, np.ndarray] = {}
        length, rows = int(self.length.max()), None
        while length >= self.length.min():
            rows = np.zeros((len(vectors), length), np.uint64) if rows is None else rows[:, :length] ^ rows[:, length:]
            own = np.flatnonzero(self.length == length)
            rows[own] = np.frombuffer(b"".join([vectors[i] for i in own]), np.uint64).reshape(len(own), length)
            self.folded[length] = rows
            length //= 2

    def differ(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """In how many bits the vectors ``i`` differ from the vectors ``j``."""
        shorter = np.minimum(self.length[i], self.length[j])
        out = np.zeros(len(shorter), np.int64)
        for length, rows in self.folded.items():
            at = np.flatnonzero(shorter == length)
            if len(at):
                out[at] = np.bitwise_count(rows[i[at]] ^ rows[j[at]]).sum(axis=1, dtype=np.int64)
        return out


def overlaps(sets: list[np.ndarray], left: int, panel: int = 1024) -> np.ndarray:
    """How many n-grams the first ``left`` sets share with each of the others, or all with all if these are all.

    Multiplies the sparse incidence matrix of ``sets`` by its transpose.  Equal
    columns count as one with a weight; columns of few entries add to the pairs
    they name, full ones are multiplied as dense panels.  Columns of one entry
    are left out, so a set's overlap with itself lacks the n-grams it has alone.
    """
    m, right = len(sets), left if left < len(sets) else 0
    size = np.array([len(s) for s in sets])
    kind = np.float32 if size.max(initial=0) < 1 << 24 else np.float64  # whole numbers stay exact
    row, gram = np.repeat(np.arange(m), size), np.concatenate(sets)
    order = np.argsort(gram, kind="stable")
    row, gram = row[order], gram[order]
    begin = np.flatnonzero(np.append(True, gram[1:] != gram[:-1])[: len(gram)])
    count = np.diff(np.append(begin, len(gram)))
    begin, count = begin[count > 1], count[count > 1]
    # sums of hashed row numbers tell columns apart
    sums = np.append(np.uint64(0), np.cumsum(mix(mix(np.arange(1, m + 1, dtype=np.uint64)))[row]))
    _, at, weight = np.unique(sums[begin + count] - sums[begin], return_index=True, return_counts=True)
    begin, count = begin[at], count[at]
    shared = np.zeros((left, m - right), kind)
    light = count <= m // 12
    for c in np.unique(count[light]):
        here = np.flatnonzero(count == c)
        for part in np.array_split(here, -(-len(here) * c * c // 1_000_000)):
            rows = row[begin[part, None] + np.arange(c)]
            i, j = np.repeat(rows, c, axis=1).ravel(), np.tile(rows, c).ravel()
            ours = (i < left) & (j >= right)
            np.add.at(shared, (i[ours], j[ours] - right), np.repeat(weight[part], c * c)[ours].astype(kind))
    full = np.flatnonzero(~light)
    for k in range(0, len(full), panel):
        part = full[k : k + panel]
        entries = np.repeat(begin[part] - np.cumsum(count[part]) + count[part], count[part]) + np.arange(count[part].sum())
        block = np.zeros((m, len(part)), kind)
        block[row[entries], np.repeat(np.arange(len(part)), count[part])] = 1
        shared += (block[:left] * weight[part].astype(kind)) @ block[right:].T
    return shared


def spanning_links(linked: np.ndarray) -> list[tuple[int, int]]:
    """Entries (row, column) of a boolean matrix that connect all rows and columns that its entries connect."""
    rows, columns = np.ones(linked.shape[0], bool), np.ones(linked.shape[1], bool)
    links = []
    for start in range(len(rows)):
        todo = [start] if rows[start] else []
        rows[start] = False
        while todo:
            i = todo.pop()
            for j in np.flatnonzero(linked[i] & columns):
                columns[j] = False
                links.append((i, int(j)))
                new = np.flatnonzero(linked[:, j] & rows)
                rows[new] = False
                links += [(int(k), int(j)) for k in new]
                todo += new.tolist()
    return links


def connecting_links(size: np.ndarray, bits: Parities, near: Similarity, start: int = 0) -> list[tuple[int, int]]:
    """Links that connect all rows that may be similar by their ``bits``, from ``start`` on; rows come in ascending ``size``."""
    label, links = np.arange(len(size)), []
    low = np.searchsorted(size, -(-size * near.percent // 100))
    for i in range(1, len(size)):
        at = np.arange(low[i], i)
        at = at[label[at] != label[i]]
        if len(at):
            at = at[near.may(size[at], size[i], bits.differ(start + at, np.full(len(at), start + i)))]
        while len(at):
            links.append((i, int(at[0])))
            label[label == label[at[0]]] = label[i]
            at = at[label[at] != label[i]]
    return links


def _sets(docs: DataFrame, n: int) -> DataFrame:
    """Size and fingerprint of every document's set, and n-grams that many texts of a batch share."""

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            done = 0
            for texts in in_groups(f["text"].tolist()):
                sets = ngrams(texts, n)
                found, count = np.unique(np.concatenate(sets), return_counts=True)
                common = found[count >= max(4, len(texts) // 100)]
                sums = lambda salt: [int(mix(s + np.uint64(salt)).sum(dtype=np.uint64).view(np.int64)) for s in sets]
                yield pd.DataFrame({
                    "doc_id": f["doc_id"].to_numpy(np.int64)[done : done + len(texts)], "text_hash": f["text_hash"].to_numpy(np.int64)[done : done + len(texts)],
                    "n": [len(s) for s in sets], "a": sums(1), "b": sums(2),
                    "common": [common.view(np.int64)] + [np.empty(0, np.int64)] * (len(texts) - 1),
                })
                done += len(texts)

    return docs.mapInPandas(batches, "doc_id long, text_hash long, n long, a long, b long, common array<long>")


def _firsts(docs: DataFrame, n: int, near: Similarity, common: np.ndarray) -> DataFrame:
    """The first n-grams of every document, common ones last, and its parity bits."""
    # the largest number ends the list, so that every search finds a place
    shared = docs.sparkSession.sparkContext.broadcast(np.append(np.sort(common), np.uint64(2**64 - 1)))

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = shared.value
        for f in frames:
            done = 0
            for texts in in_groups(f["text"].tolist()):
                keys, bits = [], []
                for s in ngrams(texts, n):
                    late = last[np.searchsorted(last, s)] == s
                    keys.append(np.concatenate([s[~late], s[late]])[: near.first(len(s)) if len(s) else 0].view(np.int64))
                    bits.append(parity(s, near.bits(len(s))).tobytes())
                here = slice(done, done + len(texts))
                yield f[["doc_id", "text_hash"]].iloc[here].assign(keys=keys, bits=bits)
                done += len(texts)

    return docs.mapInPandas(batches, "doc_id long, text_hash long, keys array<long>, bits binary")


def _possible_links(blocks: DataFrame, near: Similarity) -> DataFrame:
    """Links by parity bits within every ``block``; rows of a block lie together, by size."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        ids, size = rows["node"].to_numpy(), rows["n"].to_numpy()
        bits = Parities(rows["bits"].tolist())
        block = rows["block"].to_numpy()
        start = np.flatnonzero(np.diff(block, prepend=block[0] - 1))
        length = np.diff(np.append(start, len(block)))
        links = []
        small = np.repeat(length <= 8, length)
        for lag in range(1, 8):
            i = np.flatnonzero((block[lag:] == block[:-lag]) & small[lag:])
            i = i[near.may(size[i], size[i + lag], np.maximum(bits.differ(i, i + lag), size[i + lag] - size[i]))]
            links.append(np.stack([ids[i], ids[i + lag]], axis=1))
        for a, m in zip(start[length > 8], length[length > 8]):
            found = connecting_links(size[a : a + m], bits, near, a)
            links.append(ids[a + np.array(found, np.int64).reshape(-1, 2)])
        return pd.DataFrame(np.concatenate(links), columns=["u", "v"]).drop_duplicates()

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for f in frames:
            f = f if rest is None else pd.concat([rest, f], ignore_index=True)
            last = f["block"].to_numpy() == f["block"].iloc[-1] if len(f) else np.empty(0, bool)
            rest, f = f[last], f[~last]  # the last block may go on in the next batch
            if len(f):
                yield compare(f)
        if rest is not None and len(rest):
            yield compare(rest)

    return blocks.repartition("block").sortWithinPartitions("block", "n", "node").mapInPandas(batches, "u long, v long")


def _sure_links(members: DataFrame, n: int, near: Similarity) -> DataFrame:
    """Links by shared n-grams between the parts ``left`` and ``right`` of every ``component``."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("part", kind="stable")
        sets = [s for texts in in_groups(rows["text"].tolist()) for s in ngrams(texts, n)]
        ids, size = rows["node"].to_numpy(), np.array([len(s) for s in sets])
        left = int((rows["part"] == rows["left"]).sum())  # all rows, if both parts are the same
        right = left if left < len(ids) else 0
        shared = overlaps(sets, left)
        linked = np.stack([near.enough(shared[i].astype(np.int64), size[i], size[right:]) for i in range(left)]) if left else np.empty((0, 0), bool)
        links = np.array(spanning_links(linked), np.int64).reshape(-1, 2)
        return pd.DataFrame({"u": ids[links[:, 0]], "v": ids[right + links[:, 1]]})

    return members.groupBy("component", "left", "right").applyInPandas(compare, "u long, v long")


def _in_series(test: Callable[[np.ndarray], np.ndarray]) -> Callable[[pd.Series], pd.Series]:
    def tested(numbers: pd.Series) -> pd.Series:
        return pd.Series(test(numbers.to_numpy()))

    return tested


def _paired_parts(parts: Column, node: Column) -> Column:
    """A row's ``part`` of so many, once for each part that it is compared with: structs of part, left and right."""
    part = F.pmod(F.xxhash64(node), parts)
    pair = lambda other: F.struct(part.alias("part"), F.least(part, other).alias("left"), F.greatest(part, other).alias("right"))
    return F.transform(F.sequence(F.lit(0).cast("long"), parts - 1), pair)


def similar_groups(docs: DataFrame, n: int = 3, percent: int = 90) -> DataFrame:
    """Every document's group: ``doc_id``, ``n_shingles`` (its set's size), ``component_id``.

    Documents (``doc_id``, ``text``) are linked when they share at least
    ``percent`` of the union of their distinct word ``n``-grams; a group is all
    that links reach, named by its smallest id.  A text of fewer words is one
    n-gram; a text without words and a null text have none and stay alone.
    Rows without an id are left out, equal rows of one id count once, different
    texts of one id are documents of their own, and other columns are ignored.
    """
    near = Similarity(percent)
    text = F.coalesce("text", F.lit(""))
    docs = docs.where("doc_id IS NOT NULL").select("doc_id", F.xxhash64(text).alias("text_hash"), text.alias("text"))
    sets = materialize(_sets(docs, n), "ngram_sets")
    common = sets.select(F.explode("common").alias("gram")).groupBy("gram").count().orderBy(F.desc("count"), "gram").limit(COMMON)
    first = sets.where("n > 0").groupBy("a", "b", "n").agg(F.min(F.struct("doc_id", "text_hash")).alias("first"))
    first = materialize(first.select("a", "b", "n", "first.*", F.monotonically_increasing_id().alias("node")), "distinct_sets")
    grams = np.array([r.gram for r in common.collect()], np.int64).view(np.uint64)
    text_key = ["doc_id", "text_hash"]
    keyed = _firsts(docs, n, near, grams).join(first.select(*text_key, "node", "n"), text_key).dropDuplicates(text_key).drop(*text_key)
    keyed = materialize(keyed, "first_ngrams")
    keys = keyed.select("node", F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    # similar sets have sizes in the same band or in neighbouring ones; a few holders are one block whatever their sizes
    band = F.floor(F.log(F.col("n")) / float(np.log(100 / percent) + 0.01))
    bands = F.when(F.col("holders") > FEW, F.array(band, band + 1)).otherwise(F.array(F.lit(-1).cast("long")))
    pairs = _paired_parts(F.ceil(F.col("holders") / SIDE), F.col("node"))
    blocks = keys.join(shared, "key").join(keyed.select("node", "n", "bits"), "node")
    blocks = blocks.select("node", "n", "bits", "key", bands.alias("bands"), F.explode(pairs).alias("p"))
    block = F.transform("bands", lambda b: F.xxhash64("key", b, "p.left", "p.right"))
    blocks = blocks.select("node", "n", "bits", F.explode(block).alias("block"))
    clusters = materialize(connected(_possible_links(blocks, near)), "possible_groups")
    sized = clusters.join(first.select("node", "n", *text_key), "node")
    parts = sized.groupBy("component").agg(F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK, F.sum("n") / BLOCK_GRAMS)).alias("parts"))
    placed = sized.join(parts, "component").select("node", *text_key, "component", F.inline(_paired_parts(F.col("parts"), F.col("node"))))
    placed = materialize(placed, "blocks")
    # most texts are in no cluster and are spared the shuffle
    number = F.col("text_hash").bitwiseAND((1 << 63) - 1)
    may_be_placed = F.pandas_udf(_in_series(number_filter(placed.select(number.alias("number")), "number")), "boolean")
    groups = connected(_sure_links(docs.where(may_be_placed(number)).join(placed, text_key), n, near))
    names = groups.join(first.select("node", "doc_id"), "node").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = first.join(groups.join(names, "component"), "node", "left").select("a", "b", "n", F.coalesce("component_id", "doc_id").alias("component_id"))
    known = sets.select("doc_id", "a", "b", "n").distinct().join(named, ["a", "b", "n"], "left")
    return known.select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-equal documents."""
    return similar_groups(read_table(spark, tables_dir, "documents"))
