"""Encode and decode text with a SentencePiece model, sharing work between words.

Words are taken with their leading space mark.  The distinct ones of a group
of texts are sorted, which lays them out as a trie in depth-first order, and a
forward pass finds the last piece of every prefix; a word starts from the
passes of the prefix it shares with the word before it.

For a unigram model the best last piece is the one with the highest total
score.  A BPE model ranks merges instead, and a sequence of pieces is its
encoding exactly if no two neighbours would have merged across their border
earlier; so the forward pass keeps the one last piece that fits its
predecessor.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from metacohort.llm.pieces import PieceStore, in_groups
from metacohort.llm.text import read_table

MARK = "▁"
_WORD = re.compile(f"{MARK}+[^{MARK}]*|[^{MARK}]+")


class PieceModel:
    """A vocabulary with scores; ``bpe`` says that scores rank merges."""

    def __init__(self, scores: dict[str, float], ids: dict[str, int], byte_ids: list[int], unknown_id: int, bpe: bool):
        self.ids, self.byte_ids, self.unknown_id, self.bpe = ids, byte_ids, unknown_id, bpe
        self.scores = scores
        by_end: dict[str, set[int]] = {}
        for piece in scores:
            by_end.setdefault(piece[-2:], set()).add(len(piece))
        #: How long the pieces are that end in these two characters, longest first.
        self.sizes = {end: sorted(sizes, reverse=True) for end, sizes in by_end.items()}
        if bpe:
            self.parts = {p: parts for p in scores if len(p) > 1 and (parts := self._last_merge(p))}
            self.rank = {p: -scores[p] for p in self.parts}
            self.fits: dict[tuple[str, str], bool] = {}

    def merge(self, text: str, to: int = 1) -> list[str]:
        """Merge neighbours by score, leftmost first, until ``to`` pieces or none can merge."""
        left, right, piece = list(range(-1, len(text) - 1)), list(range(1, len(text) + 1)), list(text)
        queue: list[tuple[float, int, str]] = []

        def offer(a: int, b: int) -> None:
            if a >= 0 and b < len(text) and (both := piece[a] + piece[b]) in self.scores:
                heapq.heappush(queue, (-self.scores[both], a, both))

        for k in range(len(text) - 1):
            offer(k, k + 1)
        n = len(text)
        while queue and n > to:
            _, a, both = heapq.heappop(queue)
            b = right[a]
            if not piece[a] or b >= len(text) or piece[a] + piece[b] != both:
                continue
            piece[a], piece[b], right[a], n = both, "", right[b], n - 1
            if right[a] < len(text):
                left[right[a]] = a
            offer(left[a], a)
            offer(a, right[a])
        return [p for p in piece if p]

    def _last_merge(self, piece: str) -> tuple[str, str] | None:
        parts = self.merge(piece, to=2)
        return (parts[0], parts[1]) if len(parts) == 2 else None

    def fit(self, a: str, b: str) -> bool:
        """Whether ``a`` and ``b`` stay apart: taking their merges back from the latest on, none across the border came first."""
        if (known := self.fits.get((a, b))) is not None:
            return known
        key, before, apart = (a, b), float("inf"), True
        while apart:
            if self.rank.get(a + b, float("inf")) < before:
                apart = False
            elif (made_a := self.rank.get(a, -1.0)) > (made_b := self.rank.get(b, -1.0)):
                before, a = made_a, self.parts[a][1]
            elif made_b >= 0:
                before, b = np.nextafter(made_b, np.inf), self.parts[b][0]
            else:
                break
        if len(self.fits) > 300_000:
            self.fits.clear()
        self.fits[key] = apart
        return apart

    def encode(self, words: list[str]) -> list[list[int]]:
        """The ids of every word."""
        found: dict[str, list[int]] = {}
        last = [(0, "", 0.0)]  # per prefix of the current word: where its last piece starts, that piece, the total score
        before = ""
        for word in sorted(words):
            if self.bpe and word.startswith(MARK * 2):  # runs of marks share one rank: only merging tells their order
                found[word] = [i for p in self.merge(word) for i in self._ids(p)]
                continue
            shared = 0
            for x, y in zip(word, before):
                if x != y:
                    break
                shared += 1
            del last[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                last.append(self._step(word, end, last))
            before = word
            pieces, end = [], len(word)
            while end:
                start, piece, _ = last[end]
                pieces.append(piece)
                end = start
            found[word] = [i for p in reversed(pieces) for i in self._ids(p)]
        return [found[w] for w in words]

    def _step(self, word: str, end: int, last: list) -> tuple[int, str, float]:
        """The last piece of ``word[:end]``, from those of its prefixes."""
        best = None
        for size in self.sizes.get(word[max(0, end - 2) : end], ()):
            if (start := end - size) < 0:
                continue
            piece = word[start:end]
            if self.bpe:
                if piece in self.parts and (start == 0 or self.fit(last[start][1], piece)):
                    return start, piece, 0.0
            elif (score := self.scores.get(piece)) is not None and (best is None or last[start][2] + score > best[2]):
                best = (start, piece, last[start][2] + score)
        # a single character always stands, at a high cost if the vocabulary lacks it
        piece = word[end - 1]
        total = last[end - 1][2] + self.scores.get(piece, -1e6)
        return best if best and best[2] >= total else (end - 1, piece, total)

    def _ids(self, piece: str) -> list[int]:
        if (i := self.ids.get(piece)) is not None:
            return [i]
        return [self.byte_ids[b] for b in piece.encode("utf-8", "surrogatepass")] if self.byte_ids else [self.unknown_id]

    def table(self) -> list[bytes]:
        """The text of every id, for ``decode``."""
        out = [b""] * (max([*self.ids.values(), *self.byte_ids, self.unknown_id]) + 1)
        for piece, i in self.ids.items():
            out[i] = piece.replace(MARK, " ").encode()
        for b, i in enumerate(self.byte_ids):
            out[i] = bytes([b])
        return out


@lru_cache(maxsize=2)
def load(model_file: str) -> tuple[PieceModel, PieceStore, list[bytes]]:
    """The model, its store of known words and its decoding table: once per Python worker."""
    from sentencepiece import SentencePieceProcessor

    p = SentencePieceProcessor(model_file=model_file)
    pieces = [p.id_to_piece(i) for i in range(p.get_piece_size())]
    normal = {x: i for i, x in enumerate(pieces) if not (p.is_control(i) or p.is_unknown(i) or p.is_byte(i) or p.is_unused(i))}
    byte_ids = [i for i in range(len(pieces)) if p.is_byte(i)]
    scores = {x: p.get_score(i) for x, i in normal.items()}
    # trained merges are numbered downwards from 0; log probabilities are not whole numbers
    bpe = all(s == int(s) for s in scores.values())
    model = PieceModel(scores, normal, byte_ids, p.unk_id(), bpe)
    return model, PieceStore(model.encode, max_ids=2_000_000), model.table()


def words_of(text: str) -> list[str]:
    """Marked words: every space becomes a mark, and so does the start of the text."""
    return _WORD.findall(MARK + text.replace(" ", MARK)) if text else []


def decode(ids: np.ndarray, table: list[bytes]) -> str:
    return b"".join(map(table.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


def encode_texts(docs: DataFrame, model_file: str, keep_words: bool = True) -> DataFrame:
    """``doc_id``, ``ids``, ``n_tokens`` and ``restored`` for every row of ``docs`` (``doc_id``, ``text``).

    ``restored`` tells whether decoding the ids gives the text again; only a
    text that holds the space mark itself doesn't.  Null and empty texts have no
    ids; repeated rows are encoded alike; other columns are ignored.  With
    ``keep_words``, Python workers keep the words they know (some 300 MB) for the
    next task, which is faster; without, they free that memory for other work.
    """

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        _, store, table = load(model_file)
        for f in frames:
            start = 0
            for texts in in_groups(f["text"].tolist()):
                ids = store.lookup([words_of(t) for t in texts])
                yield pd.DataFrame({
                    "doc_id": f["doc_id"].iloc[start : start + len(texts)].astype("Int64").array,
                    "ids": ids,
                    "n_tokens": [len(i) for i in ids],
                    "restored": [decode(i, table) == t for i, t in zip(ids, texts)],
                })
                start += len(texts)
        if not keep_words:
            store._clear()

    return docs.select("doc_id", "text").mapInPandas(batches, "doc_id long, ids array<int>, n_tokens long, restored boolean")


def piece_encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as SentencePiece ids."""
    return encode_texts(read_table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
